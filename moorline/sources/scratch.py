"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Writing a result there cuts its lineage in a way that survives lost executors. Parquet is used rather
than ``DataFrame.checkpoint`` because it is compressed, can be read a column at a time, and gives the
optimizer a true size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from moorline.sources.paths import ScratchPath, SharedPath

_current_scope: ContextVar[ScratchPath | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> SharedPath:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return SharedPath(spark, root)


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchPath:
    """Return a unique scratch directory path, inside the enclosing ``scratch_scope`` if there is one."""
    return ScratchPath(
        _current_scope.get() or _get_scratch_root(spark), f"moorline-{label}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context on exit, invalidating DataFrames that read them."""
    scope_dir = create_scratch_folder(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scope_dir.remove()


def resolve_target_folder(
    spark: SparkSession, target: str | SharedPath | None
) -> SharedPath:
    """Return a job's output directory, or a scratch directory for a trial run if no target is given."""
    return (
        create_scratch_folder(spark, "trial")
        if target is None
        else SharedPath(spark, target)
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads the result."""
    spark = rows.sparkSession
    scratch_dir = str(create_scratch_folder(spark, "step"))
    rows.write.parquet(scratch_dir, compression=compression)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context so several writes can reuse them. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
