"""Skew-tolerant row numbering and lag/lead per key.

An ordered window sorts each key in a single task, which fails when one key holds a large share of the table.
To avoid this, hot keys are detected and their rows are range-partitioned into even slices. Windows run within
each slice, and the results are corrected using a summary of the keys that span multiple slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moorline.operators.joins import null_safe_join
from moorline.session import get_shuffle_partitions
from moorline.sources.scratch import materialize

_BUCKETS_PER_TASK = 8


def with_sequence_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    carry: Sequence[str] = (),
    hot_key_threshold: int = 50_000,
) -> DataFrame:
    """Add ``number``, a 1-based row number per key, or over the whole table if ``keys`` is empty.

    ``order_by`` sorts ascending with nulls first and must uniquely identify the rows within a key.
    If ``carry`` lists columns, the structs ``previous`` and ``following`` hold their lag and lead
    values, and are null on a key's first and last row respectively.

    Keys with more than ``hot_key_threshold`` rows and over half the average rows per task are range-partitioned.
    """
    sort_cols = [f"_order_{index}" for index in range(len(order_by))]
    sort_exprs = (F.col(expr) if isinstance(expr, str) else expr for expr in order_by)
    sortable_df = df.withColumns(dict(zip(sort_cols, sort_exprs)))
    output_cols = [*df.columns, "number", *(["previous", "following"] if carry else [])]
    if not keys:
        return _sequence_by_slices(sortable_df, keys, sort_cols, carry).select(
            *output_cols
        )

    # Count by hash bucket rather than by key to keep the shuffle small. At most two buckets per task can be hot.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hashed_df = materialize(sortable_df.withColumn("_hash", F.xxhash64(*keys)))
    bucket = F.pmod("_hash", F.lit(num_partitions * _BUCKETS_PER_TASK))
    hot_buckets_df = (
        hashed_df.groupBy(bucket)
        .count()
        .filter(
            f"count > {max(hot_key_threshold, hashed_df.count() // (2 * num_partitions))}"
        )
    )
    hot_buckets = [bucket_id for bucket_id, _ in hot_buckets_df.collect()]

    hashed_keys = ["_hash", *keys]
    unskewed_df = _sequence_by_window(
        hashed_df.filter(~bucket.isin(hot_buckets)), hashed_keys, sort_cols, carry
    ).select(*output_cols)
    if not hot_buckets:
        return unskewed_df
    return unskewed_df.unionByName(
        _sequence_by_slices(
            hashed_df.filter(bucket.isin(hot_buckets)), hashed_keys, sort_cols, carry
        ).select(*output_cols)
    )


def _sequence_by_window(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*sort_cols)
    window_exprs = {"number": F.row_number().over(window).cast("bigint")}
    if carry:
        window_exprs["previous"] = F.lag(F.struct(*carry)).over(window)
        window_exprs["following"] = F.lead(F.struct(*carry)).over(window)
    return df.withColumns(window_exprs)


def _sequence_by_slices(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so materialize to ensure both consumers see the same partitioning.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *sort_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = ["_slice", *keys]
    corrections = {"number": F.expr("number + coalesce(_rows_before, 0L)")}
    if carry:
        corrections["previous"] = F.coalesce("previous", "_row_before")
        corrections["following"] = F.coalesce("following", "_row_after")
    # Only a slice's first and last keys can span slices, so this broadcasts at most two rows per shuffle partition.
    boundaries_df = F.broadcast(_slice_boundaries(sliced_df, keys, sort_cols, carry))
    return null_safe_join(
        _sequence_by_window(sliced_df, slice_keys, sort_cols, carry),
        boundaries_df,
        slice_keys,
        "left",
    ).withColumns(corrections)


def _slice_boundaries(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """For keys that span slices, return each slice's row offset and the rows just before and after it."""
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("_slice")
    aggregates = [F.expr("count(*) AS _rows")]
    boundary_exprs = {
        "_pieces": F.count("*").over(key_window),
        "_rows_before": F.sum("_rows").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    if carry:
        aggregates.append(
            F.min_by(F.struct(*carry), F.struct(*sort_cols)).alias("_first")
        )
        aggregates.append(
            F.max_by(F.struct(*carry), F.struct(*sort_cols)).alias("_last")
        )
        boundary_exprs["_row_before"] = F.lag("_last").over(ordered_window)
        boundary_exprs["_row_after"] = F.lead("_first").over(ordered_window)
    return (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*aggregates)
        .withColumns(boundary_exprs)
        .filter("_pieces > 1")
    )
