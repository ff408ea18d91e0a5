"""Store token ids in raw binary shards, with an index that retrieves any document in three reads.

::

    shards/*.bin    raw little-endian token ids, in ascending doc_id order
    index/*.mph     one index partition: its perfect hash pilots, followed by one entry per slot
    contents/       Parquet table with the location of each document
    store.json      manifest with the token dtype and the ordered shards and index partitions; written last

A row's key is its ``doc_id`` plus ``copy``, the number of earlier rows with the same id (usually 0).

Executors write directly to shared storage, using a unique file name per task attempt. ``store.json`` lists only
files from attempts that Spark accepted, so failed or retried tasks cannot corrupt the store.
"""

import json
import zlib
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from moorline.llm.encoding import Encoder
from moorline.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    bucket_indices,
    find_pilots,
    slot_indices,
)
from moorline.llm.running_totals import with_exclusive_running_total
from moorline.llm.tasks import (
    Batches,
    arrow_column,
    chunk_by_size,
    sizes_to_offsets,
    equal_value_slices,
    map_batches,
    iter_text_slices,
    sanitize_text,
)
from moorline.session import get_shuffle_partitions
from moorline.sources.paths import SharedPath
from moorline.sources.scratch import materialize

_MANIFEST = "store.json"
_ENTRY = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)

# Reads at most _READ_GAP_BYTES apart are coalesced into one request of up to about _READ_BYTES.
_READ_GAP_BYTES, _READ_BYTES = 64 << 10, 8 << 20
_IDS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. ``shards`` lists (file, token count) pairs and ``index`` (file, key count) pairs."""

    uri: str
    dtype: str
    shards: list[tuple[str, int]]
    index: list[tuple[str | None, int]]

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open a store by URI or absolute path. Like ``get``, this works without Spark, e.g. in data loaders."""
        filesystem, path = _locate(f"{uri}/{_MANIFEST}")
        with filesystem.open_input_stream(path) as manifest:
            return cls(uri, **json.load(manifest))

    def get(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray:
        """Return a document's token ids. Raise ``KeyError`` for an unknown key, detected by fingerprint mismatch."""
        key = (str(copy) if doc_id is None else f"{copy}:{doc_id}").encode()
        (entry,) = self._entries(zlib.crc32(key) % len(self.index), [key])
        if not entry["n_tokens"]:
            raise KeyError(doc_id)
        return self._payloads(
            entry["shard"], entry["offset"][None], entry["n_tokens"][None]
        )[0]

    def read_all(self, spark: SparkSession, dtype: str | None = None) -> DataFrame:
        """Read every stored row through the index, with the same output schema as ``look_up``."""
        return self._look_up(
            spark.read.parquet(f"{self.uri}/contents"), _index_key("copy"), dtype
        )

    def look_up(self, queries: DataFrame, dtype: str | None = None) -> DataFrame:
        """Return the store-wide token offset ``start``, ``n_tokens`` and raw ``ids`` for each row's ``doc_id``.

        Token ids use the store's dtype, or are widened to ``dtype``. All three columns are null for a null or
        unknown ``doc_id``. A ``doc_id`` shared by several stored rows resolves to the first.
        """
        return self._look_up(
            queries, F.when(F.isnotnull("doc_id"), _index_key(F.lit(0))), dtype
        )

    def _look_up(self, queries: DataFrame, key: Column, dtype: str | None) -> DataFrame:
        """Group keys by index partition, then by shard, so reads are sequential and token ids are never shuffled."""
        spark = queries.sparkSession
        broadcast_store = spark.sparkContext.broadcast(self)
        keys = queries.select(
            "doc_id",
            key.alias("key"),
            _index_partition(key, len(self.index)).alias("part"),
        )
        entry_schema = "shard bigint, offset bigint, n_tokens bigint"
        entry = arrow_column(
            lambda *columns: broadcast_store.value._resolve(*columns),
            entry_schema,
            "part",
            "key",
        )
        partitioned_keys = keys.withColumn(
            "task", F.spark_partition_id()
        ).repartitionByRange("part", "key", "task")
        resolved = partitioned_keys.sortWithinPartitions("part").select(
            "doc_id", "task", entry.alias("entry")
        )

        # These narrow rows expand into full token payloads, so fix the partition count to stop AQE coalescing them.
        read_block = F.expr(f"if(n_tokens = 0, task, offset DIV {_IDS_AT_ONCE:d})")
        repartitioned = resolved.select("doc_id", "task", "entry.*").repartition(
            get_shuffle_partitions(spark), "shard", read_block
        )
        schema = f"{_id_column_ddl(queries)}, start bigint, n_tokens bigint, ids binary"
        sorted_entries = repartitioned.sortWithinPartitions("shard", "offset")
        return map_batches(
            sorted_entries,
            lambda batches: broadcast_store.value._fetch(batches, dtype),
            schema,
        )

    def _entries(self, part: int, keys: list[bytes]) -> np.ndarray:
        """Read the entries for keys in one index partition. Missing keys get an all-zero entry."""
        file_name, num_keys = self.index[part]
        if not num_keys:
            return np.zeros(len(keys), _ENTRY)
        file_uri = f"{self.uri}/{file_name}"
        hashes = _hash_keys(keys)
        pilots = _read_records(
            file_uri, 0, PILOT_DTYPE, bucket_indices(hashes, num_keys)
        )
        entries = _read_records(
            file_uri,
            bucket_count(num_keys) * PILOT_DTYPE.itemsize,
            _ENTRY,
            slot_indices(hashes, pilots, num_keys),
        )
        entries[entries["fingerprint"] != hashes[:, 1]] = 0
        return entries

    def _payloads(
        self, shard: int, offsets: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        itemsize = np.dtype(self.dtype).itemsize
        starts = offsets.astype(np.int64) * itemsize
        sizes = counts.astype(np.int64) * itemsize
        payloads = _read_ranges(f"{self.uri}/{self.shards[shard][0]}", starts, sizes)
        return [np.frombuffer(payload, self.dtype) for payload in payloads]

    def _resolve(self, parts: pa.Array, keys: pa.Array) -> pa.Array:
        parts = parts.fill_null(-1).to_numpy()
        entries = np.zeros(len(keys), _ENTRY)
        for run in equal_value_slices(parts):
            if parts[run.start] >= 0:
                entries[run] = self._entries(parts[run.start], keys[run].to_pylist())
        field_names = _ENTRY.names[1:]
        return pa.StructArray.from_arrays(
            [entries[name].astype(np.int64) for name in field_names], field_names
        )

    def _fetch(self, batches: Batches, dtype: str | None) -> Batches:
        shard_starts = sizes_to_offsets([size for _, size in self.shards])
        for input_batch in batches:
            for batch in (
                input_batch[chunk]
                for chunk in chunk_by_size(
                    input_batch["n_tokens"].to_numpy(), _IDS_AT_ONCE
                )
            ):
                shards, offsets, counts = (
                    batch[name].to_numpy() for name in _ENTRY.names[1:]
                )
                missing, ids = counts == 0, [None] * len(batch)
                for run in equal_value_slices(np.where(missing, -1, shards)):
                    if not missing[run.start]:
                        payloads = self._payloads(
                            shards[run.start], offsets[run], counts[run]
                        )
                        ids[run] = [
                            payload.astype(dtype or self.dtype).tobytes()
                            for payload in payloads
                        ]
                starts, counts = (
                    pa.array(values, mask=missing)
                    for values in (shard_starts[shards] + offsets, counts)
                )
                columns = [batch["doc_id"], starts, counts, pa.array(ids, pa.binary())]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )


def write_token_store(
    docs: DataFrame, folder: str, encoder: Encoder, keys_per_part: int = 100_000
) -> TokenStore:
    """Tokenize each document's ``text`` and write a new store, with one shard per shuffle partition.

    ``doc_id`` is an integer or a string. A null or empty text is stored as just the end token. Every row is
    written and indexed, null ids first. Rows with a duplicate id, including null, get ``copy`` numbers in order
    of text hash. ``folder`` must be on storage that both Arrow and Spark can access.
    """
    spark = docs.sparkSession
    root = SharedPath(spark, folder)
    uri = root.qualified()
    source = docs.select("doc_id", "text", F.spark_partition_id().alias("origin"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    # The source partition id acts as a salt, so even exact duplicates can be spread over several shards.
    sorted_docs = source.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    texts = sorted_docs.select("doc_id", sanitize_text("text").alias("text"))
    shard_writer = partial(_write_shard, uri, spark.sparkContext.broadcast(encoder))
    locations = map_batches(
        texts,
        shard_writer,
        f"{_id_column_ddl(docs)}, task int, file string, offset bigint, n_tokens bigint",
    )
    numbered = with_exclusive_running_total(
        materialize(locations), ["doc_id"], ["task", "offset"], F.lit(1), "copy"
    )
    numbered.write.parquet(f"{uri}/contents")

    # Collect only one row per file to the driver, never one per document.
    contents = spark.read.schema(numbered.schema).parquet(f"{uri}/contents")
    shards = sorted(contents.groupBy("task", "file").sum("n_tokens").collect())
    num_parts = contents.count() // keys_per_part + 1
    key = _index_key("copy")
    entries = contents.select(
        key.alias("key"),
        _index_partition(key, num_parts).alias("part"),
        "task",
        "offset",
        "n_tokens",
    )
    task_ids = np.array([task_id for task_id, _, _ in shards])
    index_files = entries.groupBy("part").applyInArrow(
        lambda part: _write_index_part(uri, task_ids, part),
        "part bigint, file string, size bigint",
    )
    index = {part: (file, size) for part, file, size in index_files.collect()}
    manifest = {
        "dtype": encoder.dtype.str,
        "shards": [(file, size) for _, file, size in shards],
        "index": [index.get(part, (None, 0)) for part in range(num_parts)],
    }
    (root / _MANIFEST).write_note(manifest)
    return TokenStore.open(uri)


def _id_column_ddl(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def _index_key(copy: Column | str) -> Column:
    return F.concat_ws(":", copy, "doc_id").cast("binary")


def _index_partition(key: Column, num_parts: int) -> Column:
    return F.crc32(key) % num_parts


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def _write_shard(uri: str, encoder: Broadcast, batches: Batches) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"shards/{TaskContext.get().partitionId():06d}-{uuid4().hex}.bin"
    tokens_written = 0
    with _open_output_stream(f"{uri}/{file_name}") as shard:
        for batch in chain([first_batch], batches):
            counts = []
            for texts in iter_text_slices(batch["text"]):
                ids, offsets = encoder.value.encode(texts)
                shard.write(ids.data)
                counts.append(np.diff(offsets))
            offsets = tokens_written + sizes_to_offsets(np.concatenate(counts))
            task_ids = np.full(len(batch), TaskContext.get().partitionId(), np.int32)
            columns = [
                batch["doc_id"],
                task_ids,
                pa.repeat(file_name, len(batch)),
                offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "task", "file", "offset", "n_tokens"]
            )
            tokens_written = offsets[-1]


def _write_index_part(uri: str, task_ids: np.ndarray, part: pa.Table) -> pa.Table:
    hashes = _hash_keys(part["key"].to_pylist())
    num_keys = len(part)
    pilots = find_pilots(hashes)
    fields = [
        hashes[:, 1],
        np.searchsorted(task_ids, part["task"]),
        part["offset"],
        part["n_tokens"],
    ]
    entries = np.empty(num_keys, _ENTRY)
    entries[
        slot_indices(hashes, pilots[bucket_indices(hashes, num_keys)], num_keys)
    ] = np.rec.fromarrays(fields, _ENTRY)
    part_id = part["part"][0].as_py()
    file_name = f"index/{part_id:06d}-{uuid4().hex}.mph"
    with _open_output_stream(f"{uri}/{file_name}") as file:
        file.write(pilots.tobytes() + entries.tobytes())
    return pa.table({"part": [part_id], "file": [file_name], "size": [num_keys]})


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI (unescaped, with ``s3a://`` for S3) to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        uri if uri.startswith("/") else quote(uri, ":/@").replace("s3a://", "s3://", 1)
    )


def _open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def _read_ranges(uri: str, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Read byte ranges from a file, coalescing nearby reads. ``starts`` must be in ascending order."""
    ends = starts + sizes
    request_ids = (
        np.cumsum(np.r_[0, starts[1:] - ends[:-1]] > _READ_GAP_BYTES)
        + starts // _READ_BYTES
    )
    filesystem, path = _locate(uri)
    chunks = []
    with filesystem.open_input_file(path) as file:
        for run in equal_value_slices(request_ids):
            read_start = starts[run.start]
            data = file.read_at(ends[run].max() - read_start, read_start)
            chunks += [
                data[start:end]
                for start, end in zip(starts[run] - read_start, ends[run] - read_start)
            ]
    return chunks


def _read_records(
    uri: str, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    unique_indices, inverse = np.unique(indices, return_inverse=True)
    records = _read_ranges(
        uri,
        base_offset + unique_indices * dtype.itemsize,
        np.full(len(unique_indices), dtype.itemsize),
    )
    return np.frombuffer(b"".join(records), dtype)[inverse]
