"""Select the first or latest rows per key."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to the keys. Spark sorts fastest when the first eight bytes differ, but names share prefixes."""
    return [F.hash(*keys).alias("_hash"), *keys]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in the column ``rank`` if given.

    Spark applies the limit both before and after the shuffle, so even a heavily skewed key
    shuffles only ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_hash_prefixed_keys(keys)).orderBy(*order_by)
    )
    top_n_df = df.withColumn("_place", row_number).filter(f"_place <= {n:d}")
    return (
        top_n_df.withColumnRenamed("_place", rank) if rank else top_n_df.drop("_place")
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    n: int = 1,
    rank: str | None = None,
    null_keys: Literal["group", "keep", "drop"] = "group",
) -> DataFrame:
    """Return the ``n`` most recently edited rows per key.

    A null ``editdate`` counts as the latest, and ties are broken by the highest ``objectid``.
    ``null_keys`` controls rows with a null in their key: ``"group"`` treats null as a regular key
    value, ``"keep"`` treats each distinct row as its own group, and ``"drop"`` filters them out.
    """
    newest_first = [F.desc_nulls_first("editdate"), F.desc("objectid")]
    if null_keys == "group":
        return first_per_key(df, keys, newest_first, n, rank)
    if null_keys not in ("keep", "drop"):
        raise ValueError(
            f"null_keys must be 'group', 'keep' or 'drop', not {null_keys!r}"
        )
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    if null_keys == "drop":
        return first_per_key(df.filter(keys_not_null), keys, newest_first, n, rank)
    # Use the whole row as a surrogate for a null key, so one pass over ``df`` handles both cases.
    keyed_df = df.withColumn("_itself", F.expr(f"if({keys_not_null}, NULL, struct(*))"))
    latest_df = first_per_key(keyed_df, [*keys, "_itself"], newest_first, n, "_rank")
    result_df = latest_df.filter("_itself IS NULL OR _rank = 1").drop("_itself")
    return (
        result_df.withColumnRenamed("_rank", rank) if rank else result_df.drop("_rank")
    )


def aggregate_min_max_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimized for the sort-based min and max of structs or strings."""
    return df.groupBy(*_hash_prefixed_keys(keys)).agg(*aggregates).drop("_hash")


def recency(*payload_cols: str, ties: Sequence[str] = ("objectid",)) -> Column:
    """Build a struct holding ``payload_cols`` that sorts oldest to latest, by the ``latest_per_key`` rules.

    Take its ``max`` to select the latest record within an aggregation that also computes other values.
    """
    return F.expr(
        f"struct(editdate IS NULL AS undated, editdate, {', '.join([*ties, *payload_cols])})"
    )
