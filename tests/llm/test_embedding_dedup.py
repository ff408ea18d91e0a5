import numpy as np

from moorline.llm.embedding_dedup import cluster_embeddings
from moorline.llm.lattice import NEIGHBOUR_OFFSETS, LatticeHash, nearest_e8_point
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    make_df,
    reference_connected_components,
    settings,
)
from tests.llm.samples import with_clashing_columns


def make_vectors_df(spark, rows, element_type="float"):
    return with_clashing_columns(
        make_df(spark, list(rows), f"vec_id bigint, embedding array<{element_type}>")
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        noise - (noise * unit_vectors).sum(-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    normalized = unit(vectors.astype(np.float64))
    adjacency = normalized @ normalized.T >= 0.95
    clusters = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, min(cluster), i == min(cluster))
        for cluster in clusters
        for i in cluster
    ]


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8_point(points)
    assert (
        NEIGHBOUR_OFFSETS.shape == (240, 8)
        and (np.square(NEIGHBOUR_OFFSETS).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ NEIGHBOUR_OFFSETS.T <= 1 + 1e-12).all()


def test_dense_clusters_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(300, 64)))
    chain = [base[1]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.968))
    cluster = make_vectors_at_cosine(rng, base[[0] * 200], 0.99)
    below_threshold = make_vectors_at_cosine(rng, base[100:], 0.9499)
    vectors = np.vstack(
        [base, cluster, chain, below_threshold, cluster[:5], 3 * base[[2, 2]]]
    ).astype(np.float32)
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        assert_rows_equal(
            cluster_embeddings(
                make_vectors_df(spark, enumerate(vectors.tolist())), tile_size=32
            ),
            brute_force_dedup(vectors),
        )


def test_adjacent_cliques_with_outliers_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = unit(rng.normal(size=(1, 64)))
    nearby_centre = make_vectors_at_cosine(rng, centre, 0.98)
    specs = [
        (centre, 250, 0.9999),
        (centre, 40, 0.986),
        (centre, 10, 0.93),
        (nearby_centre, 60, 0.9999),
    ]
    vectors = np.vstack(
        [
            make_vectors_at_cosine(rng, anchor[[0] * count], cosine)
            for anchor, count, cosine in specs
        ]
    )
    vectors = np.vstack([vectors, vectors[::25]]).astype(np.float32)
    result_df = cluster_embeddings(
        make_vectors_df(spark, enumerate(vectors.tolist())),
        hashing=LatticeHash(tables=24),
        tile_size=48,
    )
    assert_rows_equal(result_df, brute_force_dedup(vectors))


def test_multi_probe_improves_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(1000, 64)))
    pairs_df = make_vectors_df(
        spark,
        enumerate(
            np.vstack([base, make_vectors_at_cosine(rng, base, 0.9501)]).tolist()
        ),
    )

    def compute_recall(hashing: LatticeHash) -> float:
        link_counts = cluster_embeddings(pairs_df, hashing=hashing).toPandas().n_links
        assert link_counts.max() == 1
        return link_counts.mean()

    assert compute_recall(LatticeHash()) > 0.97 > compute_recall(LatticeHash(probes=0))


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-320, 1e-320]),
        (22, [1.0, 1.0, 0.0]),
        (None, [2.0, 2.0]),
    ]
    rows += [(30, [-1.0, 0.0]), (30, [-1.0, -0.0]), (None, [0.0, -1.0])]
    assert_rows_equal(
        cluster_embeddings(
            make_vectors_df(spark, [*enumerate(invalid_vectors), *rows], "double")
        ),
        [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
        + [
            (20, 2, 20, True),
            (21, 2, 20, False),
            (22, 0, 22, True),
            (None, 2, 20, False),
        ]
        + [(30, 1, 30, True), (30, 1, 30, True), (None, 0, None, True)],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(make_vectors_df(spark, [])).isEmpty()
