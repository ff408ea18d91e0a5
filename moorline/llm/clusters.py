"""Cluster near duplicates by finding the connected components of their similarity graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.llm.tasks import Batches, map_batches
from moorline.operators.components import with_component
from moorline.operators.joins import null_safe_join

_MAX_BUFFERED_EDGES = 500_000


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each component's minimum node to the rest."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_child = root != np.arange(len(nodes))
    return nodes[root[is_child]], nodes[is_child]


def with_cluster(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the connected component of each row's ``node_col`` in the materialized ``edges``.

    Different hash tables find mostly the same edges. Like a map-side combine, each task first reduces its edges
    in bounded chunks, which eliminates most iterations of the distributed graph contraction.
    """
    num_partitions = edges.count() // _MAX_BUFFERED_EDGES + 1
    reduced_edges = map_batches(
        edges.select("a", "b").coalesce(num_partitions),
        _reduce_edges,
        "a bigint, b bigint",
    )
    return with_component(df, node_col, reduced_edges)


def with_component_id(clustered_df: DataFrame, key_col: str) -> DataFrame:
    """Replace ``component`` with ``component_id``, the minimum ``key_col`` value in the component."""
    component_ids = clustered_df.groupBy("component").agg(
        F.min(key_col).alias("component_id")
    )
    return null_safe_join(clustered_df, component_ids, ["component"]).drop("component")


def _reduce_edges(batches: Batches) -> Batches:
    def reduce_buffer() -> pa.RecordBatch:
        endpoints = (column.to_numpy() for column in pa.concat_batches(buffer).columns)
        return pa.record_batch(
            list(spanning_forest_edges(*endpoints)), names=["a", "b"]
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_EDGES:
            yield reduce_buffer()
            buffer = []
    if buffer:
        yield reduce_buffer()
