"""Skew-resistant running totals per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moorline.operators.joins import null_safe_join
from moorline.sources.scratch import materialize


def with_exclusive_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over preceding rows with the same key. Scans ``df`` twice.

    A plain window would sort a hot key in a single task. Instead, the data is range-partitioned on the sort order,
    the window runs within each partition, and each key's totals from earlier partitions are added as an offset.
    """

    def sum_preceding(
        value: Column | str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    # Range bounds are sampled, so materialize to ensure both branches see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_keys = ["_slice", *keys]
    totals = partitioned.groupBy(*group_keys).agg(F.sum(amount).alias("_total"))
    # Only a partition's first key can continue from an earlier one, so at most one row per partition is broadcast.
    offsets = totals.select(
        *group_keys, sum_preceding("_total", keys, ["_slice"]).alias("_carried")
    ).filter("_carried != 0")
    joined = null_safe_join(
        partitioned.withColumn(output_col, sum_preceding(amount, group_keys, order_by)),
        F.broadcast(offsets),
        group_keys,
        "left",
    )
    return joined.withColumn(
        output_col, F.col(output_col) + F.coalesce("_carried", F.lit(0))
    ).drop("_slice", "_carried")
