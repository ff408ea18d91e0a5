"""Data profiling of the raw input tables, before any joins or repairs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.families import FAMILIES, UTR
from moorline.operators.joins import union_by_name
from moorline.sources.export import Export

# Mooring columns that often contain test entries and placeholder values.
PROFILED_COLUMNS = (
    "utr_deployment",
    "station",
    "utr_service_group",
    "hobo_pos_1",
    "accoustic_release_code",
)

_MERGE_BUCKETS = 512


def profile_completeness(df: DataFrame) -> DataFrame:
    """Count rows, nulls, blank strings, space-padded strings and exact distinct values for each column.

    A single scan computes the value counts of all columns. They are partially aggregated before the
    shuffle, so a dominant value does not cause skew. Values keep their original data types.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes} | {"string"})
    value_columns = [f"value_{index}" for index in range(len(dtypes))]
    string_column = value_columns[dtypes.index("string")]
    stack_args = ", ".join(
        f"{index}, "
        + ", ".join(
            f"`{name}`" if dtype == column_type else f"CAST(NULL AS {dtype})"
            for dtype in dtypes
        )
        for index, (name, column_type) in enumerate(df.dtypes)
    )
    num_columns = len(df.columns)
    unpivoted = df.selectExpr(
        f"stack({num_columns}, {stack_args}) AS (place, {', '.join(value_columns)})"
    )
    # Add a zero count for each column so that an empty table still reports its columns.
    zero_counts = df.sparkSession.range(0, num_columns, 1, 1).selectExpr(
        "int(id) AS place", "0L AS count"
    )
    value_counts = union_by_name(
        [unpivoted.groupBy("place", *value_columns).count(), zero_counts]
    )

    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns)
    profile = value_counts.groupBy("place").agg(
        F.expr("sum(count) AS row_count"),
        F.expr(f"sum(if({is_null}, count, 0)) AS null_count"),
        F.expr(f"sum(if(trim({string_column}) = '', count, 0)) AS blank_count"),
        F.expr(
            f"sum(if(trim({string_column}) NOT IN ('', {string_column}), count, 0)) AS padded_count"
        ),
        F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
    )
    return profile.select(
        F.get(F.lit(df.columns), "place").alias("column_name"), *profile.columns[1:]
    )


def column_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Profile the completeness of each column in the visit table and the four record tables."""
    names = ["visits", *(family.table for family in FAMILIES)]
    tables = Export(spark, source).read_all(*names)
    return union_by_name(
        profile_completeness(table).selectExpr(f"'{name}' AS table_name", "*")
        for name, table in zip(names, tables)
    )


def find_heavy_hitters(
    df: DataFrame, columns: tuple[str, ...], share: float
) -> DataFrame:
    """Find the non-null values that occur in at least ``share`` of the rows, for each given string column.

    A single pass builds frequent-items sketches, and only the sketches are shuffled. They are sized to keep
    the error below ``share / 4``, so no frequent value is missed and no value with a frequency below
    ``share / 2`` is reported.
    """
    max_items = math.ceil(24 / share)
    sketch_exprs = ", ".join(
        f"'{name}', approx_top_k({name}, {max_items}, {max_items})" for name in columns
    )
    # Merge sketches in buckets so that no single task receives a sketch from every input partition.
    return (
        df.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(F.expr(f"map({sketch_exprs}) AS sketches"))
        .selectExpr("explode(sketches) AS (column_name, found)")
        .selectExpr("column_name", "inline(found) AS (field_value, count)")
        .groupBy("column_name", "field_value")
        .agg(F.expr("sum(count) AS estimated_rows"))
        .filter(
            f"field_value IS NOT NULL AND estimated_rows >= {0.75 * share * df.count()}D"
        )
    )


def frequent_values(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Find frequent values in the mooring records, which indicate test entries and placeholder serial numbers."""
    return find_heavy_hitters(
        Export(spark, source).read(UTR.table), PROFILED_COLUMNS, share
    )
