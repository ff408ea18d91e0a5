"""Near-duplicate text detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012)."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moorline.llm.clusters import spanning_forest_edges, with_cluster, with_component_id
from moorline.llm.corpus import select_documents, identity
from moorline.llm.tasks import Batches, map_batches, text_arrow_column
from moorline.llm.tiles import (
    TILE_SIZE,
    build_cell_memberships,
    find_close_pairs,
    assign_tiles,
    collect_tile_members,
)
from moorline.operators.latest import first_per_key
from moorline.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Repeated shingles count each time. Words are split on ASCII whitespace, and only A to Z are lowercased. Text
    with fewer than ``shingle_words`` words forms a single shingle. Null text or text with no words hashes to zero.
    """

    def hash_text(raw: bytes) -> bytes:
        words = raw.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(batch)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist())), np.int64
            )
        )

    return text_arrow_column(hash_texts, "bigint", text)


def cluster_by_hamming_distance(
    df: DataFrame, max_distance: int = 3, segments: int = 2, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``component``, the connected component formed by linking ``fingerprint`` values within ``max_distance``.

    The search is exact. Fingerprints are split into ``segments``, each with its own hash table. Two fingerprints
    within ``max_distance`` bits differ by at most ``max_distance // segments`` bits in some segment. Each distinct
    fingerprint therefore probes that Hamming ball around each segment, and candidates are verified on all 64 bits.
    """
    if not 2 <= segments <= 64 or max_distance < 0:
        raise ValueError(
            "segments must be from 2 to 64, and max_distance must not be negative"
        )
    bounds = [64 * index // segments for index in range(segments + 1)]
    cells = (
        F.shiftright("node", low)
        .bitwiseAND((1 << (high - low)) - 1)
        .bitwiseOR(table << 32)
        for table, (low, high) in enumerate(zip(bounds, bounds[1:]))
    )
    nodes = df.select(F.col("fingerprint").alias("node")).distinct()
    index_entries = nodes.select("node", F.explode(F.array(*cells)).alias("cell"))
    flip_masks = F.lit(
        list(_hamming_ball_masks(bounds[-1] - bounds[-2], max_distance // segments))
    ).cast("array<bigint>")
    # Hamming distance is symmetric, so only the higher cell of each pair probes the lower one.
    flipped = index_entries.withColumn("flips", F.explode(flip_masks)).filter(
        "cell ^ flips < cell"
    )
    probes = flipped.selectExpr("node", "cell ^ flips AS cell")
    tiles = collect_tile_members(
        assign_tiles(build_cell_memberships(index_entries, probes), tile_size)
    )
    edges = map_batches(
        tiles, partial(_verify_candidates, max_distance), "a bigint, b bigint"
    )
    return with_cluster(df, "fingerprint", materialize(edges))


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster documents by ``text``, returning each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` in the cluster. Texts with no words form one cluster. Duplicate
    rows are preserved. A row with a null id is clustered normally, but its id is never chosen as the minimum.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return with_component_id(
        cluster_by_hamming_distance(fingerprints, max_distance), "doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per cluster: the smallest ``doc_id`` (nulls last), even if that row is duplicated."""
    fingerprints = materialize(
        docs.select(identity(), fingerprint("text", shingle_words).alias("fingerprint"))
    )
    order_by = [F.asc_nulls_last("identity.doc_id"), "identity.text_hash"]
    return select_documents(
        first_per_key(
            cluster_by_hamming_distance(fingerprints, max_distance),
            ["component"],
            order_by,
        ),
        docs,
        identity(),
    )


def _hamming_ball_masks(width: int, radius: int) -> Iterator[int]:
    """Yield every ``width``-bit XOR mask with between one and ``radius`` bits set."""
    for n_flips in range(1, radius + 1):
        yield from map(sum, combinations([1 << bit for bit in range(width)], n_flips))


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    def is_within_distance(
        fingerprints: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        return (
            np.bitwise_count(fingerprints[left_idx, None] ^ fingerprints[right_idx])
            <= max_distance
        )

    for batch in batches:
        nodes = batch["members"].flatten().field("node").to_numpy()
        for left, right in find_close_pairs(
            batch["members"], partial(is_within_distance, nodes.view(np.uint64))
        ):
            yield pa.record_batch(
                list(spanning_forest_edges(nodes[left], nodes[right])), names=["a", "b"]
            )
