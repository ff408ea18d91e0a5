"""Small corpora. All their texts are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moorline.llm.encoding import resolve_tokenizer_path
from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = """budget cell component copy document domain epoch fingerprint host identity ids kept label length license
              mentions n_tokens n_words node offset piece place row score section signals spans vector _slice""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  Words",
    "ÉCOLE école Straße İ, é. 漢字 🙂\x00 it's\x1f\n\nend.\nNext <|endoftext|>, 12.5 ",
    "x" * 5000,
    "ab cd ef " * 40_000,
]


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeinorsthl", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine")))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples and add ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        make_df(spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA)
    )


def whole(rows) -> list[tuple]:
    """Pad rows to the full schema produced by ``documents``."""
    return [(*row, None, None)[:4] + ("mine",) * len(CLASHING_COLUMNS) for row in rows]


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    """Encode each full text with the reference tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
