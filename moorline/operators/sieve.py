"""Bloom filter pruning, to avoid shuffling all of a wide table when only a few rows are affected.

The filter is a broadcast table of 64-bit words, in which each key sets a few bits of a single word. It has no
false negatives and a false positive rate of about 2%, so it is always followed by an exact operation. Its size
is capped: beyond twelve million keys, the false positive rate rises instead.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.operators.joins import null_safe_join

_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
_MAX_WORDS = 1 << 21


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], max_words: int = _MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``other_df`` and rows whose keys are not.

    Matching is null-safe. ``other_df`` is counted eagerly and read again later, and each output rescans ``df``.
    """
    num_words = min(other_df.count() // _KEYS_PER_WORD + 1, max_words)
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_positions = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.expr("1L"), position)
            for position in bit_positions
        ),
    )
    bloom_filter_df = F.broadcast(
        other_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    might_contain = (F.col("_word") == word_index) & (
        F.bitwise_not("_bits").bitwiseAND(bitmask) == 0
    )
    return df.join(bloom_filter_df, might_contain, "left_semi"), df.join(
        bloom_filter_df, might_contain, "left_anti"
    )


def bloom_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe anti join that shuffles only the rows of ``df`` that match the Bloom filter."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, other_df, keys)
    return unmatched_df.unionByName(
        null_safe_join(candidates_df, other_df.select(*keys), keys, "left_anti")
    )


def drop_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``df.distinct()`` for mostly unique ``keys``. Only possible duplicates are shuffled as full rows."""
    candidates_df, unique_df = split_by_bloom_filter(
        df, df.groupBy(*keys).agg(F.expr("count(*) AS _rows")).filter("_rows > 1"), keys
    )
    return unique_df.unionByName(candidates_df.distinct())
