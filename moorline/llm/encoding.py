"""Batch tokenization of texts using a Hugging Face ``tokenizers`` file.

Most words in a corpus repeat. Texts are therefore split at boundaries where the tokenizer is guaranteed to
split too, and each executor process caches token ids per word, calling the tokenizer only on cache misses.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from moorline.llm.tasks import to_binary_array, to_bytes_and_offsets, text_arrow_column

_REMEMBERED_BYTES = 40 << 20

# Pre-tokenizer patterns that never merge a word with a following space, period or comma.
_WORD_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
# Normalizers whose output for a word does not depend on its context.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Fast path: the steps above map these letters individually and never split them, so matches go straight to the model.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_VISIBLE_ASCII = (_BYTES > 0x20) & (_BYTES < 0x7F)
# UTF-8 lead bytes of the two-byte characters from U+00C0 onward, none of which is whitespace.
_LEADS_VISIBLE_PAIR = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encodes documents without special tokens and appends ``end_id`` to each.

    Special token strings in the input are encoded as ordinary text. The tokenizer file is read on the
    driver, so executors need no copy. Broadcast the encoder to reuse its cache across tasks.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self._by_word = _supports_wordwise_encoding(json.loads(self._definition))
        max_token_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_bytes_and_offsets(texts)
        boundaries = (
            _word_boundaries(data, text_offsets) if self._by_word else text_offsets
        )
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded, word_offsets = to_bytes_and_offsets(
            self._recall(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // self.dtype.itemsize
        )
        return np.insert(
            encoded.view(self.dtype), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any misses.

        A full cache evicts its newer half, because the older half holds the most common words.
        """
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            older_half = slice(len(self._words) // 2)
            self._words, self._word_ids = (
                self._words[older_half],
                self._word_ids[older_half],
            )
        input_idx = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = np.flatnonzero(
            input_idx.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        new_ids = pa.array(
            list(map(self._ask_library, misses.to_numpy(zero_copy_only=False))),
            pa.binary(),
        )
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._word_ids, new_ids])
        return self._word_ids.take(cache_idx)

    @cached_property
    def _ask_library(self) -> Callable[[bytes], bytes]:
        tokenizer = Tokenizer.from_str(self._definition)
        typecode = self.dtype.char
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize = tokenizer.model.tokenize
        char_map = _plain_char_mapping(tokenizer) if self._by_word else None

        def encode_word(word: bytes) -> bytes:
            text = word.decode()
            if char_map and _PLAIN_WORD.fullmatch(text):
                return array(
                    typecode, [token.id for token in tokenize(text.translate(char_map))]
                ).tobytes()
            return array(
                typecode, tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()

        return encode_word


def token_count(text: Column | str, encoder: Encoder) -> Column:
    """Return the number of tokens in each text, including the end token."""
    encoder_bc = SparkSession.active().sparkContext.broadcast(encoder)
    return text_arrow_column(
        lambda texts: pa.array(np.diff(encoder_bc.value.encode(texts)[1])),
        "bigint",
        text,
    )


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding word by word is known to produce the same ids as encoding the whole text."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    has_added_words = any(not token["special"] for token in config["added_tokens"])
    if not pre_tokenizers or has_added_words or config["model"].get("dropout"):
        return False
    first = pre_tokenizers[0]
    keeps_matches = (first.get("behavior"), first.get("invert")) in (
        ("Removed", True),
        ("Isolated", False),
    )
    uses_word_pattern = (
        keeps_matches and first.get("pattern", {}).get("Regex") in _WORD_PATTERNS
    )
    byte_level_steps = pre_tokenizers[1:] if uses_word_pattern else pre_tokenizers
    return (
        (uses_word_pattern or first.get("use_regex", False))
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in byte_level_steps
        )
        and all(
            step in _WORD_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
    )


def _plain_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each ``_PLAIN_WORD`` character to its normalized, pre-tokenized form, for use with ``str.translate``."""

    def preprocess(text: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(ord("я") + 1)))
    return {ord(letter): preprocess(letter) for letter in letters} | {
        ord(" "): preprocess(" a").removesuffix("a")
    }


def _word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return safe split offsets: around texts and single newlines, and between a word and a space, period or comma."""
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_idx = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    is_boundary[whitespace_idx] = (
        _IS_VISIBLE_ASCII[data[whitespace_idx - 1]]
        | _LEADS_VISIBLE_PAIR[data[whitespace_idx - 2]]
    )
    line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
    is_boundary[line_starts] = (
        _IS_VISIBLE_ASCII[data[line_starts - 2]] & _IS_LETTER[data[line_starts]]
    )
    punctuation_idx = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_boundary[punctuation_idx] = _IS_LETTER[data[punctuation_idx - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
