"""Helpers for running Python kernels over Arrow batches on the executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 4 << 20

_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed there."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    # Write the archive under Spark's own directory, which Spark cleans up on shutdown.
    archive_path = Path(
        SparkFiles.getRootDirectory(),
        "outgoing",
        f"{package_dir.name}-{uuid4().hex}.zip",
    )
    archive_path.parent.mkdir(exist_ok=True)
    with ZipFile(archive_path, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    context.addPyFile(str(archive_path))
    _contexts_with_package.add(context)


def arrow_column(
    kernel: Callable[..., pa.Array], return_type: str, *inputs: Column | str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF, passing it one Arrow array per input column."""
    ship_package(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        return kernel(*arrays)

    # The kernels are deterministic, but marking them nondeterministic stops a later filter from re-evaluating them.
    return F.arrow_udf(apply, return_type).asNondeterministic()(*inputs)


def text_arrow_column(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Like ``arrow_column``, but pass the kernel a few megabytes of complete, sanitized texts at a time."""
    return arrow_column(
        lambda texts: pa.concat_arrays(map(kernel, iter_text_slices(texts))),
        return_type,
        sanitize_text(text),
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of a few megabytes each, to bound kernel memory regardless of Spark's batch size."""
    return (
        texts[chunk].cast(pa.string())
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
    )


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``kernel`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive chunks, each exceeding ``limit`` by at most the size of its last item."""
    return equal_value_slices((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)


def equal_value_slices(values: np.ndarray) -> list[slice]:
    """Return one slice for each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
        if end > start
    ]


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the zero-based offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value for the items between each pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
