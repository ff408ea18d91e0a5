"""Detection of personally identifiable information (PII) in text.

Each mention has a ``kind`` and a normalized ``value``: numbers are stripped of punctuation, and email
addresses, IPv6 addresses and names are lowercased. Mentions of the same entity therefore share a value.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from moorline.llm.names import (
    GENDER_OF_GIVEN_NAME,
    INTRODUCTIONS,
    SCRIPTS,
    STREET_SUFFIXES,
    STREET_PARTICLES,
    STREET_TYPES_AFTER_NAME,
    STREET_TYPES_BEFORE_NAME,
    TITLES,
    detect_script,
)
from moorline.llm.tasks import text_arrow_column

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTETS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
_BASE64 = "[A-Za-z0-9+/]"
_PLACE_NAME = "[A-ZÀ-Þ][a-zß-ÿ]{1,30}"
_PREFIXED_STREET = rf"(?:{STREET_TYPES_BEFORE_NAME})(?:\ (?:{STREET_PARTICLES})){{0,2}}(?:\ {_PLACE_NAME}){{1,3}}"

# Only the named group of each alternative is replaced, so country codes and key prefixes are preserved.
_STRUCTURED_PII_PATTERN = re.compile(
    rf"""(?<!\w)(?:
        (?P<email>\w[\w.%+-]{{0,127}}+@(?:[\w-]{{1,63}}+\.){{1,8}}[^\W\d_]{{2,24}})
      | BEGIN\ (?:[A-Z]{{1,12}}\ )?PRIVATE\ KEY-----\s{{1,8}}
        (?P<private_key>{_BASE64}{{16,}}+(?:\s{{1,8}}(?:{_BASE64}{{16,}}+|{_BASE64}++(?=[=\s]{{1,10}}-----)))*+)
      | (?i:(?:\w{{1,40}}_)?(?:secret|password|passwd))["']?\s?[:=]\s?["']
        (?P<quoted_secret>[^\W_][^\s"']{{5,}}+)(?=["'])
      | (?:AKIA|gh[pousr]_|sk-|xox[abp]-|eyJ
          | (?i:(?:\w{{1,40}}_)?(?:token|secret|password|passwd|(?:api|access|secret)[_-]?key))["']?\s?[:=]\s?["']?
          | Bearer\ )
        (?P<secret>(?=[A-Za-z_+/-]{{0,64}}[0-9])[A-Za-z0-9_+/-]{{8,}}(?:\.[A-Za-z0-9_-]{{16,}}){{0,4}})
      | (?P<hex_secret>(?=[0-9]{{0,64}}[A-Fa-f])(?=[A-Fa-f]{{0,64}}[0-9])[0-9A-Fa-f]{{32,}}+)
      | (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:\ ?[A-Z0-9]{{4}}){{3,7}}(?:\ ?[0-9]{{1,3}})?)
      | (?<![0-9]\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.[0-9])
      | (?P<ipv6>{_HEXTETS}{{7}}|(?=[0-9A-Fa-f:]{{0,8}}[0-9]){_HEXTETS}{{1,5}}::{_HEXTETS}{{0,4}})
      | (?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
      | (?<![0-9]\.)(?P<card>[0-9]{{4}}(?:[ -]?[0-9]{{4}}){{3}}|3[47][0-9]{{2}}[ -]?[0-9]{{6}}[ -]?[0-9]{{5}})
      | (?:\+?1[ .-]?)?(?P<phone>(?:\([0-9]{{3}}\)\s?|[0-9]{{3}}[.-])[0-9]{{3}}[ .-][0-9]{{4}})
      | \+(?:[0-9]{{1,3}}[ .-]|[0-9])(?P<world_phone>\(?[0-9](?:[ .()-]{{0,2}}[0-9]){{6,12}})
      | (?P<street>[0-9]{{1,5}}(?:(?:\ {_PLACE_NAME}){{1,3}}\ (?:{STREET_TYPES_AFTER_NAME})|,?\ {_PREFIXED_STREET})
          | (?:{_PLACE_NAME}(?:{STREET_SUFFIXES})|{_PREFIXED_STREET},?)\ [0-9]{{1,3}})
    )(?!\w)""",
    re.VERBOSE,
)
_KIND_ALIASES = {
    "private_key": "secret",
    "quoted_secret": "secret",
    "hex_secret": "secret",
    "world_phone": "phone",
}

_NAME_PART = (
    r"(?:[OD]['’]|Ma?c)?\p{Lu}(?:\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?|\p{Lu}{2,30})\b"
)
_GIVEN_NAME = "|".join([*GENDER_OF_GIVEN_NAME, *map(str.upper, GENDER_OF_GIVEN_NAME)])
_TITLE = "|".join(TITLES)
_PERSON_PATTERN = regex.compile(
    rf"\b(?:(?P<title>{_TITLE})\.? (?:(?P<given>{_NAME_PART}) )?|(?P<given>{_GIVEN_NAME}) )"
    rf"(?:\p{{Lu}}\. |(?P<given>{_GIVEN_NAME}) )?(?P<family>{_NAME_PART})"
    rf"|\b(?i:{INTRODUCTIONS}) (?!(?:{_TITLE})\b)(?P<given>{_NAME_PART})"
    rf"(?: (?:\p{{Lu}}\. |(?P<given>{_GIVEN_NAME}) )?(?P<family>{_NAME_PART}))?"
)
_CAPITALISED_PATTERN = regex.compile(rf"\b{_NAME_PART}")

# Arrow evaluates these prefilters on a whole batch much faster than the full patterns above can scan it.
_STRUCTURED_PII_PREFILTER = r"""[0-9@]|[:=]\s?["']|PRIVATE KEY"""
_PERSON_PREFILTER = rf"(?:{_TITLE}|{_GIVEN_NAME}|(?i:{INTRODUCTIONS}))\.? \p{{Lu}}"


class Mention(NamedTuple):
    """An entity span in a text, with ``start`` and ``end`` as code point offsets."""

    start: int
    end: int
    kind: str
    value: str


def mentions(text: Column | str) -> Column:
    """Return an array of the non-overlapping PII mentions in each text, ordered by position."""
    mention_type = pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "value": pa.string(),
        }
    )

    def detect_batch(texts: pa.Array) -> pa.Array:
        prefilter_masks = (
            pc.match_substring_regex(texts, pattern).to_pylist()
            for pattern in (_STRUCTURED_PII_PREFILTER, _PERSON_PREFILTER)
        )
        mentions_per_text = [
            (
                find_mentions(text.as_py(), scan_structured, scan_names)
                if scan_structured or scan_names
                else []
            )
            for text, scan_structured, scan_names in zip(texts, *prefilter_masks)
        ]
        return pa.array(mentions_per_text, pa.list_(mention_type))

    return text_arrow_column(
        detect_batch,
        "array<struct<start: int, end: int, kind: string, value: string>>",
        text,
    )


def find_mentions(
    text: str, scan_structured: bool = True, scan_names: bool = True
) -> list[Mention]:
    """Return the PII mentions in ``text``, resolving overlaps by earliest start, then longest span."""
    candidates = [
        *(_find_structured_pii(text) if scan_structured else ()),
        *(_find_person_names(text) if scan_names else ()),
    ]
    selected = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not selected or selected[-1].end <= mention.start:
            selected.append(mention)
    return selected


def _find_structured_pii(text: str) -> Iterator[Mention]:
    for match in _STRUCTURED_PII_PATTERN.finditer(text):
        kind = _KIND_ALIASES.get(match.lastgroup, match.lastgroup)
        value = match[match.lastgroup]
        if kind in ("phone", "card", "ssn", "iban"):
            value = "".join(filter(str.isalnum, value))
        yield Mention(
            *match.span(match.lastgroup),
            kind,
            value.lower() if kind in ("email", "ipv6") else value,
        )


def _find_person_names(text: str) -> Iterator[Mention]:
    """Detect names by a title, known given name or introduction, then yield each capitalized occurrence of their parts."""
    name_parts = {}
    for match in _PERSON_PATTERN.finditer(text):
        for given in match.captures("given"):
            gender = GENDER_OF_GIVEN_NAME.get(given.title()) or TITLES.get(
                match["title"], "any"
            )
            name_parts.setdefault(
                given.lower(), (f"given_name/{detect_script(given)}/{gender}", 0)
            )
        for family in map(str.lower, match.captures("family")):
            script = detect_script(family)
            suffix_lengths = (
                len(suffix)
                for suffix in SCRIPTS[script].family_endings
                if family[2:].endswith(suffix)
            )
            name_parts.setdefault(
                family, (f"family_name/{script}", next(suffix_lengths, 0))
            )
    for match in _CAPITALISED_PATTERN.finditer(text) if name_parts else ():
        if name_part := name_parts.get(match[0].lower()):
            kind, suffix_length = name_part
            end = match.end() - suffix_length
            yield Mention(match.start(), end, kind, text[match.start() : end].lower())
