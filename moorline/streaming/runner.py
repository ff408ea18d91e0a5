"""Runs streaming queries against stored tables using ``foreachBatch``.

Forms can arrive weeks late and must still be counted, so no stream here has a watermark. State is
therefore unbounded, and is mostly kept in Parquet tables rather than in a state store. That also
leaves adaptive query execution enabled, so skewed join partitions within a micro-batch are split.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from moorline.sources.paths import SharedPath
from moorline.sources.scratch import scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        every: A trigger interval such as ``"5 minutes"``, to run until stopped. If unset, the stream
            processes the available files and terminates; the next run resumes from the checkpoint.
        max_files: The maximum number of files per table in one micro-batch.
    """

    every: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()

# Streaming state grows with the number of forms, so use RocksDB unless the session configures another provider.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB defaults. A query copies the session config, so only startup needs them."""
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    target: SharedPath,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, storing the checkpoint under ``target``.

    Spark replays the last batch after a failure, so ``process_batch`` must be idempotent.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_in_scratch_scope)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.option(
            "checkpointLocation", str(target / "_streams" / name)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
