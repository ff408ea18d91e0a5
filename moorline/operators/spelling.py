"""Find words at edit distance 1 without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(
    words_df: DataFrame, word_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return pairs of words in the same group that differ by one inserted or substituted character.

    The result has ``group_cols`` and one row per pair, with ``word_a`` sorting before ``word_b``.

    Two different words are one edit apart exactly when deleting a character from one gives the other,
    or deleting the same position from both gives the same string. Each word and its single-character
    deletions therefore serve as blocking keys, and only words that share a key are compared. The keys
    are hashed, so a long word costs one row per character without being copied into each row.
    """
    group_prefix_sql = "".join(f"{name}, " for name in group_cols)
    distinct_df = (
        words_df.filter(f"length({word_col}) > 0")
        .select(*group_cols, word_col)
        .distinct()
    )
    vocabulary_df = distinct_df.selectExpr(
        f"xxhash64({group_prefix_sql}{word_col}) AS id",
        f"struct({group_prefix_sql}{word_col}) AS entry",
    )
    # ``gap`` is the position of the deleted character; 0 means no deletion.
    deletion_index_df = distinct_df.selectExpr(
        "*", f"explode(sequence(0, length({word_col}))) AS gap"
    ).selectExpr(
        f"xxhash64({group_prefix_sql}concat(left({word_col}, gap - 1), substr({word_col}, gap + 1))) AS file",
        f"xxhash64({group_prefix_sql}{word_col}) AS id",
        "gap",
    )
    candidates_df = (
        deletion_index_df.toDF("file", "id_a", "gap_a")
        .join(deletion_index_df.toDF("file", "id_b", "gap_b").hint("merge"), "file")
        .filter("id_a < id_b AND (gap_a = gap_b OR gap_a = 0 OR gap_b = 0)")
        .select("id_a", "id_b")
    )
    # Words whose hashes collide share an id, and must still be compared with each other.
    collisions_df = (
        vocabulary_df.groupBy("id")
        .count()
        .filter("count > 1")
        .selectExpr("id AS id_a", "id AS id_b")
    )
    same_group_sql = "".join(f"a.{name} <=> b.{name} AND " for name in group_cols)
    return (
        candidates_df.unionByName(collisions_df)
        .join(vocabulary_df.toDF("id_a", "a"), "id_a")
        .join(vocabulary_df.toDF("id_b", "b"), "id_b")
        .filter(f"{same_group_sql}levenshtein(a.{word_col}, b.{word_col}, 1) = 1")
        .select(
            *(f"a.{name}" for name in group_cols),
            F.least(f"a.{word_col}", f"b.{word_col}").alias("word_a"),
            F.greatest(f"a.{word_col}", f"b.{word_col}").alias("word_b"),
        )
        .distinct()
    )
