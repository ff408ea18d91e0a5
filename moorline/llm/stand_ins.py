"""Generate format-preserving surrogates for PII values, derived deterministically from a secret key."""

import hmac
import re
from collections.abc import Sequence
from ipaddress import IPv4Address, IPv4Network
from itertools import count
from string import ascii_lowercase, digits, hexdigits

from moorline.llm.names import (
    SCRIPTS,
    STREET_SUFFIXES,
    STREET_PARTICLES,
    STREET_TYPES_AFTER_NAME,
    STREET_TYPES_BEFORE_NAME,
    detect_script,
)

# Surrogates grow by one character after this many attempts, in case the format has no unused values left.
_ATTEMPTS_PER_LENGTH = 32
# Attempts that use a known given name before falling back to a synthetic one.
_KNOWN_NAME_ATTEMPTS = 3
# Attempts that keep a private IP address in its network. These only run out when the network is nearly full.
_SAME_NETWORK_ATTEMPTS = 8

_PRIVATE_NETWORKS = tuple(
    map(IPv4Network, ("10.0.0.0/8", "127.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"))
)
_STREET_PART = re.compile(
    rf"(?P<marker>(?:{STREET_TYPES_AFTER_NAME}|{STREET_TYPES_BEFORE_NAME}|{STREET_SUFFIXES}|{STREET_PARTICLES})\b)"
    rf"|(?P<number>[0-9]+)|(?P<name>\w+?(?=(?:{STREET_SUFFIXES})?\b))"
)


class _KeyedRandom:
    """Keyed pseudorandom generator (HMAC-SHA-256 in counter mode) whose output is unpredictable without the key."""

    def __init__(self, key: bytes, *context: object):
        seed = hmac.digest(key, "\0".join(map(str, context)).encode(), "sha256")
        blocks = (
            hmac.digest(seed, str(counter).encode(), "sha256") for counter in count()
        )
        self._rolls = (
            int.from_bytes(block[i : i + 4])
            for block in blocks
            for i in range(0, len(block), 4)
        )

    def pick[Option](self, options: Sequence[Option]) -> Option:
        return options[next(self._rolls) % len(options)]

    def like(self, template: str, letters: str = ascii_lowercase) -> str:
        """Randomize the digits and letters in ``template``, preserving script, case and all other characters."""

        def replace_char(character: str) -> str:
            if character.isalpha():
                script = "latin" if character.isascii() else detect_script(character)
                alphabet = (
                    letters
                    if script == "latin"
                    else SCRIPTS[script].consonants + SCRIPTS[script].vowels
                )
                return self.pick(alphabet.upper() if character.isupper() else alphabet)
            return self.pick(digits) if character.isdigit() else character

        return "".join(map(replace_char, template))


def generate_surrogate(key: bytes, entity_type: str, value: str, attempt: int) -> str:
    """Generate a surrogate in the same normalized form as ``value``. Each ``attempt`` yields a new candidate."""
    rng = _KeyedRandom(key, entity_type, value, attempt)
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    padded = value + "0" * extra_length
    match entity_type.split("/"):
        case ["email"]:
            mailbox, _, domain = value.rpartition("@")
            # Addresses with the same domain get the same surrogate domain, under the reserved .example TLD.
            labels = _KeyedRandom(key, "domain", domain).like(domain.rpartition(".")[0])
            return f"{rng.like(mailbox + '0' * extra_length)}@{labels}.example"
        case ["ipv4"] if not extra_length:
            return _generate_ip_address(rng, value, attempt)
        case ["phone"] if len(padded) == 10:
            # In North America, neither the area code nor the exchange begins with 0 or 1.
            return f"{rng.pick(range(200, 1000))}{rng.pick(range(200, 1000))}{rng.like(value[6:])}"
        case ["ssn"] if not extra_length:
            area = rng.pick(range(1, 899))
            return f"{area + (area >= 666):03d}{rng.pick(range(1, 100)):02d}{rng.pick(range(1, 10_000)):04d}"
        case ["street"]:
            return _STREET_PART.sub(
                lambda part: _generate_street_part(rng, part, attempt), value
            )
        case ["card"]:
            payload = value[0] + rng.like(padded[1:-1])
            return payload + str(
                (_luhn_remainder(value) - _luhn_remainder(payload + "0")) % 10
            )
        case ["iban"]:
            account = rng.like(padded[4:])
            numeric_iban = int(
                "".join(
                    str(int(character, 36)) for character in f"{account}{value[:2]}00"
                )
            )
            return f"{value[:2]}{98 - numeric_iban % 97:02d}{account}"
        case ["given_name", script, gender]:
            gender = rng.pick(["female", "male"]) if gender == "any" else gender
            if attempt < _KNOWN_NAME_ATTEMPTS:
                return rng.pick(SCRIPTS[script].given_names[gender]).lower()
            return _generate_syllables(rng, script, 2 + attempt // 8) + rng.pick(
                SCRIPTS[script].given_endings[gender]
            )
        case ["family_name", script]:
            parts = (
                _generate_syllables(rng, script, max(2, len(part) // 2) + attempt // 8)
                for part in value.split("-")
            )
            return "-".join(
                part + rng.pick(SCRIPTS[script].consonants) for part in parts
            )
    return rng.like(
        padded, "abcdef" if set(value) <= set(hexdigits + ":") else ascii_lowercase
    )


def match_original_format(original: str, entity_type: str, surrogate: str) -> str:
    """Apply the punctuation or letter case of the ``original`` mention to ``surrogate``."""
    if entity_type in ("phone", "card", "ssn", "iban"):
        characters = iter(surrogate)
        return "".join(
            next(characters) if char.isalnum() else char for char in original
        ) + "".join(characters)
    if entity_type != "secret" and original.isupper():
        return surrogate.upper()
    return surrogate.title() if "_name/" in entity_type else surrogate


def _generate_ip_address(rng: _KeyedRandom, value: str, attempt: int) -> str:
    """Generate an address in the same private network as ``value``, falling back to a public address."""
    original = IPv4Address(bytes(map(int, value.split("."))))
    for network in _PRIVATE_NETWORKS:
        if original in network and attempt < _SAME_NETWORK_ATTEMPTS:
            return str(network[rng.pick(range(1, network.num_addresses - 1))])
    candidates = (
        IPv4Address(bytes(rng.pick(range(1, limit)) for limit in (224, 255, 255, 255)))
        for _ in count()
    )
    return str(next(address for address in candidates if address.is_global))


def _generate_street_part(rng: _KeyedRandom, part: re.Match, attempt: int) -> str:
    if part["number"]:
        return rng.pick(digits[1:]) + rng.like(part[0][1:])
    return (
        part["marker"]
        or _generate_syllables(
            rng, "latin", max(2, len(part[0]) // 2) + attempt // 8
        ).title()
    )


def _generate_syllables(rng: _KeyedRandom, script: str, n_syllables: int) -> str:
    return "".join(
        rng.pick(SCRIPTS[script].consonants) + rng.pick(SCRIPTS[script].vowels)
        for _ in range(n_syllables)
    )


def _luhn_remainder(number: str) -> int:
    """Return the Luhn sum modulo 10, which is zero for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(number))
        )
        % 10
    )
