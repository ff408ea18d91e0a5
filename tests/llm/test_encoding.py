import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moorline.llm import encoding
from moorline.llm.encoding import Encoder, token_count, resolve_tokenizer_path
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_TEXTS, reference_token_ids, random_text

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aZsÉßЙ×1.,'!é́Σ漢🙂 \n\t\r\x1c\x85\xa0 　",
    "'re",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


@cache
def both(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return Encoder(resolve_tokenizer_path(name), 2), tokenizer


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = both(name)
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 2000)
    encoder = Encoder(resolve_tokenizer_path(TOKENIZERS[0]), 2)
    texts = [random_text(seed % 3, 300) for seed in range(7)]
    assert [encode_texts(encoder, [text])[0] for text in texts] == reference_token_ids(
        TOKENIZERS[0], texts
    )


def test_falls_back_to_full_text_when_tokenizer_may_merge_across_words(tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(TOKENIZERS[0])).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    path = str(tmp_path / "other.json")
    text = "Stop, then go.\nOn"
    assert encode_texts(Encoder(path, 2), [text]) == [
        Tokenizer.from_file(path).encode(text).ids + [2]
    ]


def test_token_count_covers_full_text_and_replaces_invalid_utf8(spark):
    texts_df = spark.createDataFrame(
        pa.table(
            {"text": [text and text.encode() for text in EDGE_CASE_TEXTS] + [b"a\xff"]}
        )
    )
    counts_df = texts_df.select(
        token_count(
            texts_df.text.cast("string"),
            Encoder(resolve_tokenizer_path(TOKENIZERS[0]), 2),
        )
    )
    assert_rows_equal(
        counts_df,
        [
            (len(ids),)
            for ids in reference_token_ids(TOKENIZERS[0], [*EDGE_CASE_TEXTS, "a�"])
        ],
    )
