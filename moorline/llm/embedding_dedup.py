"""Find near-duplicate embeddings: generate candidates with E8 lattice LSH, then verify by exact cosine similarity."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.llm.cliques import find_hot_cell_nodes, find_cliques
from moorline.llm.clusters import spanning_forest_edges, with_cluster, with_component_id
from moorline.llm.lattice import LatticeHash, table_index
from moorline.llm.tasks import Batches, map_batches
from moorline.llm.tiles import (
    TILE_SIZE,
    build_cell_memberships,
    find_close_pairs,
    assign_tiles_with_cliques,
    collect_tile_members,
)
from moorline.operators.joins import null_safe_join
from moorline.sources.scratch import materialize

_IS_FINITE_NONZERO = "forall(embedding, x -> abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"

_VECTOR_BATCH_SIZE = 2048

# Aggregated form of the verified pairs. Each row is an edge from a to b that adds `partners` to a's neighbor count.
_MATCH_SCHEMA = "a bigint, b bigint, partners bigint"


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    hashing: LatticeHash = LatticeHash(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster rows by ``embedding`` and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two rows are linked if they collide under ``hashing`` and their double-precision cosine similarity is at
    least ``min_cosine``. The component ID is its minimum ``vec_id``, and the row with that ID is kept. Identical
    vectors are deduplicated before the search and always link, as do duplicate rows, which each get an output row.
    Vectors that are null, empty, all zero or contain a null or non-finite value never link, nor do vectors
    with different dimensions. A component ID is null only if all IDs in the component are null.

    In cells with more than ``tile_size`` vectors, those near the centroid are linked as a clique in linear time.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must be from -1 to 1, not {min_cosine}")
    cleaned_df = vectors.selectExpr(
        "vec_id", f"if({_IS_FINITE_NONZERO}, embedding, NULL) AS vector"
    )
    # Vectors are expensive to sort, so every grouping and join key starts with their hash.
    valid_df = cleaned_df.filter("vector IS NOT NULL").withColumn(
        "hash", F.xxhash64("vector")
    )
    vector_counts = valid_df.groupBy("hash", "vector").agg(F.count("*").alias("copies"))
    nodes = materialize(
        vector_counts.withColumn("node", F.monotonically_increasing_id())
    )

    def hash_nodes(probed: bool) -> DataFrame:
        return map_batches(
            nodes.select("node", "vector"),
            partial(_assign_cells, hashing, probed),
            "cell bigint, node bigint",
        )

    memberships = build_cell_memberships(
        hash_nodes(probed=False), hash_nodes(probed=True)
    )
    hot_nodes = (
        find_hot_cell_nodes(memberships, tile_size)
        .join(nodes, "node")
        .select("node", "cell", "copies", "vector")
    )
    hot_nodes = map_batches(
        hot_nodes,
        _normalize_batches,
        "node bigint, cell bigint, copies bigint, unit array<double>",
    )
    cliques = find_cliques(materialize(hot_nodes), min_cosine)

    tile_assignments = assign_tiles_with_cliques(memberships, nodes, cliques, tile_size)
    tiles = collect_tile_members(
        tile_assignments, ["vector", "copies", "clique"], apart=[F.size("vector")]
    )
    verified_matches = materialize(
        map_batches(
            tiles, partial(_verify_candidates, hashing, min_cosine), _MATCH_SCHEMA
        )
    )
    matches = verified_matches.union(cliques.select("node", "clique", "partners"))

    neighbor_counts = matches.groupBy(F.col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    clustered_df = with_cluster(
        nodes.join(neighbor_counts, "node", "left"), "node", matches.filter("a != b")
    )
    members = null_safe_join(valid_df, clustered_df, ["hash", "vector"]).selectExpr(
        "vec_id", "copies - 1 + coalesce(partners, 0) AS n_links", "component"
    )
    invalid_df = cleaned_df.filter("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result_df = with_component_id(materialize(members), "vec_id").unionByName(
        invalid_df
    )
    return result_df.withColumn("kept", F.expr("vec_id <=> component_id"))


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalized rows."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _split_by_dimension(batch: pa.RecordBatch, vectors: pa.ListArray) -> Batches:
    dims = pc.list_value_length(vectors)
    return (batch.filter(pc.equal(dims, dim)) for dim in dims.unique())


def _normalize_batches(batches: Batches) -> Batches:
    for input_batch in batches:
        for batch in _split_by_dimension(input_batch, input_batch["vector"]):
            unit_vectors = pa.ListArray.from_arrays(
                batch["vector"].offsets, _l2_normalize(batch["vector"]).ravel()
            )
            yield batch.drop_columns("vector").append_column("unit", unit_vectors)


def _hash_to_cells(
    hashing: LatticeHash, unit_vectors: np.ndarray, table: int
) -> np.ndarray:
    starts = range(0, len(unit_vectors), _VECTOR_BATCH_SIZE)
    return np.vstack(
        [
            hashing.cells(unit_vectors[start : start + _VECTOR_BATCH_SIZE], table)
            for start in starts
        ]
    )


def _assign_cells(hashing: LatticeHash, probed: bool, batches: Batches) -> Batches:
    for input_batch in batches:
        for batch in _split_by_dimension(input_batch, input_batch["vector"]):
            unit_vectors = _l2_normalize(batch["vector"])
            for table in range(hashing.tables):
                cells = (
                    _hash_to_cells(hashing, unit_vectors, table)[:, 1:]
                    if probed
                    else hashing.home(unit_vectors, table)
                )
                nodes = np.repeat(batch["node"].to_numpy(), cells.shape[1])
                yield pa.record_batch([cells.ravel(), nodes], names=["cell", "node"])


def _verify_candidates(
    hashing: LatticeHash, min_cosine: float, batches: Batches
) -> Batches:
    def is_match(
        unit_vectors: np.ndarray,
        cliques: np.ndarray,
        home_idx: np.ndarray,
        probe_idx: np.ndarray,
    ) -> np.ndarray:
        return (unit_vectors[home_idx] @ unit_vectors[probe_idx].T >= min_cosine) & (
            cliques[home_idx, None] != cliques[probe_idx]
        )

    for input_batch in batches:
        for batch in _split_by_dimension(
            input_batch, pc.list_element(input_batch["members"], 0).field("vector")
        ):
            members = batch["members"].flatten()
            nodes, copies, cliques = (
                members.field(name).to_numpy() for name in ("node", "copies", "clique")
            )
            tables = np.repeat(
                table_index(batch["cell"].to_numpy()),
                pc.list_value_length(batch["members"]),
            )
            unit_vectors = _l2_normalize(members.field("vector"))
            for left, right in find_close_pairs(
                batch["members"], partial(is_match, unit_vectors, cliques)
            ):
                left, right = _deduplicate_pairs(
                    hashing, unit_vectors, nodes, tables, left, right
                )
                neighbor_counts = np.bincount(
                    np.r_[left, right], copies[np.r_[right, left]]
                ).astype(np.int64)
                matched_idx = np.flatnonzero(neighbor_counts)
                src, dst = spanning_forest_edges(nodes[left], nodes[right])
                matches = np.hstack(
                    [
                        [src, dst, np.zeros_like(src)],
                        [
                            nodes[matched_idx],
                            nodes[matched_idx],
                            neighbor_counts[matched_idx],
                        ],
                    ]
                )
                yield pa.record_batch(list(matches), names=["a", "b", "partners"])


def _deduplicate_pairs(
    hashing: LatticeHash,
    unit_vectors: np.ndarray,
    nodes: np.ndarray,
    tables: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the (home, probe) pairs that are counted in another hash table or cell.

    Two vectors may collide in several tables, and in the home cell of either one. A pair is counted only in the
    first table where it collides, preferring the home cell of the lower node ID. Cells can be recomputed from
    the vectors, so each task can decide this locally.
    """
    for table in range(hashing.tables):
        pending_pairs = np.flatnonzero(tables[left] >= table)
        if not len(pending_pairs):
            break
        home_idx = left[pending_pairs]
        probe_idx = right[pending_pairs]
        vector_idx = np.flatnonzero(np.bincount(np.r_[home_idx, probe_idx]))
        cells = np.zeros((1 + hashing.probes, len(unit_vectors)), np.int64)
        cells[:, vector_idx] = _hash_to_cells(
            hashing, unit_vectors[vector_idx], table
        ).T
        forward_hit = (cells[:, probe_idx] == cells[0, home_idx]).any(axis=0)
        reverse_hit = (cells[:, home_idx] == cells[0, probe_idx]).any(axis=0)
        is_earlier_table = tables[home_idx] > table
        is_duplicate = np.where(
            is_earlier_table,
            forward_hit | reverse_hit,
            reverse_hit & (nodes[probe_idx] < nodes[home_idx]),
        )
        left = np.delete(left, pending_pairs[is_duplicate])
        right = np.delete(right, pending_pairs[is_duplicate])
    return left, right
