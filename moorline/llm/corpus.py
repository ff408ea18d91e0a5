"""Read corpus tables and join selected document keys back to the full documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.sources.paths import SharedPath

_REPARTITION_MIN_BYTES = 4 << 20
_REPARTITION_MAX_BYTES_PER_CORE = 32 << 20


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a Parquet table from ``source``. A single file too small to split is repartitioned across all cores."""
    path = SharedPath(spark, source) / f"{table}.parquet"
    df = spark.read.parquet(str(path))
    num_cores = spark.sparkContext.defaultParallelism
    if (
        _REPARTITION_MIN_BYTES
        < path.size()
        < _REPARTITION_MAX_BYTES_PER_CORE * num_cores
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def identity(*extra_cols: Column | str) -> Column:
    """Build a compact, non-null key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"), *extra_cols).alias(
        "identity"
    )


def select_documents(
    selected_keys: DataFrame, docs: DataFrame, key: Column
) -> DataFrame:
    """Return one full row of ``docs`` per ``identity`` in ``selected_keys``, which must be derived from ``key``.

    Text is shuffled only once, and duplicate rows are dropped within each input partition before the shuffle.
    """
    # With identical key types on both sides, the join needs no cast and can reuse the window's shuffle.
    keyed_df = docs.select(
        key.cast(selected_keys.schema["identity"].dataType).alias("identity"),
        F.struct("*").alias("document"),
    )
    row_num = F.row_number().over(Window.partitionBy("identity").orderBy(F.lit(0)))
    deduplicated_df = keyed_df.withColumn("place", row_num).filter("place = 1")
    return deduplicated_df.join(selected_keys.select("identity"), "identity").select(
        "document.*"
    )
