"""Hash-bucketed tables for efficient incremental reads and writes.

Rows are written with ``partitionBy`` on a hash of the bucketing columns, and the commit metadata lists each
bucket's folders. A batch reads only the buckets that contain its keys, and only buckets with too many deltas
are compacted. A new table gets ``spark.moorline.buckets`` buckets, defaulting to one per shuffle partition.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from moorline.operators.joins import null_safe_join
from moorline.operators.latest import first_per_key
from moorline.operators.sieve import bloom_anti_join
from moorline.session import get_shuffle_partitions
from moorline.sources.paths import SharedPath
from moorline.sources.tables import COMPACT_CODEC, DELTA, FULL, Table

BUCKETS_CONF_KEY = "spark.moorline.buckets"

_KEY_OVERHEAD_BYTES = 64

_Filter = Callable[[DataFrame], DataFrame]


class BucketedTable(Table):
    """A Parquet table that supports overwrite, append and lookups on the ``by`` bucketing columns.

    ``buckets`` overrides the configured count for a new table. A single bucket is written by all tasks, without a shuffle.
    """

    def __init__(
        self,
        path: SharedPath,
        schema: StructType,
        by: Sequence[str],
        max_deltas: int = 24,
        buckets: int | None = None,
    ):
        super().__init__(path, schema, max_deltas)
        self.by = list(by)
        self._buckets = buckets

    def read(self) -> DataFrame:
        layout = self._layout()
        return self._all_rows(self._folders(layout, range(len(layout))))

    def read_for(
        self, batch_df: DataFrame, exact: bool = False, max_bytes: int = 32 << 20
    ) -> DataFrame:
        """Return the rows that match ``batch_df`` on the ``by`` columns, scanning only their buckets.

        If the estimated size of the batch's distinct keys fits in ``max_bytes``, they are broadcast so that
        non-matching rows are dropped during the scan instead of being shuffled. Otherwise whole buckets are
        returned for the caller's own join to filter, unless ``exact`` is set.
        """
        layout = self._layout()
        if not any(layout):
            return self.nothing()
        keys_df = batch_df.select(*self.by).distinct()
        key_bytes = F.octet_length(F.concat_ws("", *self.by)) + _KEY_OVERHEAD_BYTES
        bucket_ids, total_bytes = keys_df.agg(
            F.collect_set(self._bucket(layout)), F.sum(key_bytes)
        ).head()
        folders = self._folders(layout, bucket_ids)
        if (total_bytes or 0) <= max_bytes:
            return self._rows(
                folders,
                lambda df: null_safe_join(
                    df, F.broadcast(keys_df), self.by, "left_semi"
                ),
            )
        return (
            null_safe_join(self._rows(folders), keys_df, self.by, "left_semi")
            if exact
            else self._rows(folders)
        )

    def append(self, df: DataFrame, **metadata) -> None:
        self._add_delta(self._conform(df), metadata)

    def _add_delta(self, df: DataFrame, metadata: dict) -> None:
        layout = self._layout()
        delta_counts = (sum(name.endswith(DELTA) for name in names) for names in layout)
        if buckets_to_compact := [
            bucket
            for bucket, count in enumerate(delta_counts)
            if count >= self.max_deltas
        ]:
            self._store(
                self._rows(self._folders(layout, buckets_to_compact)),
                self.note(),
                FULL,
                buckets_to_compact,
            )
        self._store(df, metadata, DELTA, replaced=[])

    def _store(
        self,
        df: DataFrame,
        metadata: dict,
        kind: str,
        replaced: Iterable[int] | None = None,
    ) -> None:
        layout = self._layout()

        def write_buckets(folder: SharedPath) -> dict:
            if len(layout) == 1:
                self.write(df, str(folder / "_bucket=0"))
            else:
                # Rebalancing keeps the file count per bucket low while still splitting buckets skewed by a hot key.
                bucketed_df = df.withColumn("_bucket", self._bucket(layout)).hint(
                    "rebalance", "_bucket"
                )
                bucketed_df.write.partitionBy("_bucket").parquet(
                    str(folder), compression=COMPACT_CODEC
                )
            for bucket in range(len(layout)) if replaced is None else replaced:
                layout[bucket] = []
            for name in folder.names():
                if name.startswith("_bucket="):
                    layout[int(name.partition("=")[2])].append(
                        str(folder).rpartition("/")[2]
                    )
            return {"_layout": layout}

        self.commit(write_buckets, metadata, kind)

    def _layout(self) -> list[list[str]]:
        """Return the data folder names for each bucket, oldest first."""
        commit_record = self._record()
        if "_layout" in commit_record:
            return commit_record["_layout"]
        if self.exists():
            raise RuntimeError(
                f"{self.path} was stored without buckets; rebuild it in a new target"
            )
        num_buckets = (
            self._buckets
            or self.spark.conf.get(BUCKETS_CONF_KEY, None)
            or get_shuffle_partitions(self.spark)
        )
        return [[] for _ in range(int(num_buckets))]

    def _bucket(self, layout: list) -> Column:
        typed_columns = (
            F.col(name).cast(self.schema[name].dataType) for name in self.by
        )
        return F.pmod(F.xxhash64(*typed_columns), F.lit(len(layout)))

    def _folders(self, layout: list[list[str]], buckets: Iterable[int]) -> list[str]:
        return [
            f"{self.path}/{name}/_bucket={bucket}"
            for bucket in buckets
            for name in layout[bucket]
        ]

    def _rows(
        self, folders: list[str], row_filter: _Filter = lambda df: df
    ) -> DataFrame:
        return row_filter(self._read(folders))

    def _all_rows(self, folders: list[str]) -> DataFrame:
        return self._rows(folders)

    def _in_force(self) -> list[str]:
        head = self._head()[0]
        return sorted({head}.union(*self._layout())) if head else []


class KeyedTable(BucketedTable):
    """A bucketed table with one row per key, where null is treated as a regular key value.

    Upserts write only the changed rows as deltas, which are merged on read. ``by`` may be a subset
    of ``keys``.
    """

    def __init__(
        self,
        path: SharedPath,
        schema: StructType,
        keys: Sequence[str],
        by: Sequence[str] = (),
        max_deltas: int = 24,
        buckets: int | None = None,
    ):
        super().__init__(path, schema, by or keys, max_deltas, buckets)
        self.keys = list(keys)

    def append(self, df: DataFrame, **metadata) -> None:
        self.upsert(df, **metadata)

    def upsert(
        self, df: DataFrame, deleted: DataFrame | None = None, **metadata
    ) -> None:
        """Upsert the rows of ``df`` and delete the keys in ``deleted``. Keys must be unique across both inputs."""
        delta_df = df.selectExpr(*self.schema.names, "false AS _deleted")
        if deleted is not None:
            delta_df = delta_df.unionByName(
                deleted.selectExpr(*self.keys, "true AS _deleted"),
                allowMissingColumns=True,
            )
        self._add_delta(delta_df, metadata)

    def apply(self, diff_df: DataFrame, **metadata) -> None:
        """Apply the upserts and deletes from a ``diff_rows`` result in a single commit."""
        select_exprs = (
            name if name in self.keys else f"new.{name}" for name in self.schema.names
        )
        self._add_delta(
            diff_df.selectExpr(*select_exprs, "new IS NULL AS _deleted"), metadata
        )

    def last_written(self) -> DataFrame:
        """Return the rows written by the most recent upsert."""
        layout, head = self._layout(), self._head()[0]
        bucket_ids = (bucket for bucket, names in enumerate(layout) if head in names)
        folders = self._folders([[head]] * len(layout), bucket_ids)
        return (
            self._marked(folders).filter("NOT _deleted").drop("_deleted")
            if folders
            else self.nothing()
        )

    def _marked(self, delta_folders: list[str]) -> DataFrame:
        delta_schema = StructType(
            [*self.schema, StructField("_deleted", BooleanType())]
        )
        return self.spark.read.schema(delta_schema).parquet(*delta_folders)

    def _all_rows(self, folders: list[str]) -> DataFrame:
        """Read the full table, using a Bloom filter to avoid shuffling the majority of rows that no delta changes."""
        return self._rows(folders, sifted=True)

    def _rows(
        self,
        folders: list[str],
        row_filter: _Filter = lambda df: df,
        sifted: bool = False,
    ) -> DataFrame:
        base_folders = [folder for folder in folders if f".{FULL}/_bucket=" in folder]
        base_df = row_filter(self._read(base_folders))
        delta_folders = [folder for folder in folders if f".{DELTA}/_bucket=" in folder]
        if not delta_folders:
            return base_df
        changes_df = row_filter(
            self._marked(delta_folders).selectExpr("*", "_metadata.file_path AS _file")
        )
        if sifted and base_folders:
            unchanged_df = bloom_anti_join(base_df, changes_df, self.keys)
        else:
            unchanged_df = null_safe_join(
                base_df, changes_df.select(*self.keys), self.keys, "left_anti"
            )
        if len({folder.rpartition("/")[0] for folder in delta_folders}) > 1:
            changes_df = first_per_key(changes_df, self.keys, [F.desc("_file")])
        return unchanged_df.unionByName(
            changes_df.filter("NOT _deleted").select(*self.schema.names)
        )
