"""Check the grid-based spatial searches against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from moorline.operators.proximity import (
    find_nearest_neighbours,
    find_pairs_within_radius,
    with_area,
)
from tests.helpers import (
    assert_rows_equal,
    make_df,
    group_by_label,
    reference_connected_components,
    great_circle_m,
)

METRES_PER_DEGREE = math.pi * 6_371_000 / 180
POLES = [(90.0, 0.0), (90.0, 120.0), (89.9996, -60.0), (-90.0, 5.0)]
EDGE_CASES = [*POLES, (10.0, 180.0), (10.0, -180.0), (10.0, -179.9995)]


def generate_random_points(rng, count, latitude, longitude, spread_m):
    spread_deg = spread_m / METRES_PER_DEGREE
    return [
        (
            latitude + rng.uniform(-spread_deg, spread_deg),
            (longitude + rng.uniform(-spread_deg, spread_deg) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def spots(spark, points):
    return make_df(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "id int, latitude double, longitude double",
    )


def find_pairs_within_distance(points, max_distance_m):
    pair_distances = (
        (a, b, great_circle_m(points[a], points[b]))
        for a, b in combinations(range(len(points)), 2)
    )
    return [pair for pair in pair_distances if pair[2] <= max_distance_m]


def test_radius_search_handles_dense_clusters_poles_and_antimeridian(spark):
    rng = random.Random(1)
    polar_points = [
        (90 - rng.uniform(0, 0.003), rng.uniform(-180, 180)) for _ in range(60)
    ]
    points = (
        EDGE_CASES
        + polar_points
        + generate_random_points(rng, 200, -20, 180, 500)
        + [(45.0, 45.0)] * 30
    )
    assert_rows_equal(
        find_pairs_within_radius(spots(spark, points), 100, block_size=7),
        find_pairs_within_distance(points, 100),
    )


def test_areas_match_connected_components(spark):
    rng = random.Random(2)
    chain = [(5 + n * 1990 / METRES_PER_DEGREE, 60.0) for n in range(40)]
    disconnected_points = [(-5 - n * 2010 / METRES_PER_DEGREE, 60.0) for n in range(10)]
    points = (
        EDGE_CASES
        + chain
        + disconnected_points
        + generate_random_points(rng, 250, 3, 180, 17_000)
    )
    expected = reference_connected_components(
        range(len(points)),
        [pair[:2] for pair in find_pairs_within_distance(points, 2000)],
    )
    assert (
        group_by_label(with_area(spots(spark, points), 2000).select("id", "area"))
        == expected
    )


def test_dense_clusters_merge_based_on_closest_pair(spark):
    """Two parallel lines of points just outside the radius merge only if a final offset point bridges the gap."""
    points = []
    for longitude, offset_m in ((30.0, 0.5), (40.0, 1.5)):
        for north_m in (0, 2001):
            points += [
                (
                    35 + north_m / METRES_PER_DEGREE,
                    longitude + n * 4 / METRES_PER_DEGREE,
                )
                for n in range(150)
            ]
        points.append(
            (35 + offset_m / METRES_PER_DEGREE, longitude + 300 / METRES_PER_DEGREE)
        )
    expected = reference_connected_components(
        range(len(points)),
        [pair[:2] for pair in find_pairs_within_distance(points, 2000)],
    )
    assert len(expected) == 3
    assert (
        group_by_label(with_area(spots(spark, points), 2000).select("id", "area"))
        == expected
    )


def test_points_match_only_within_the_same_zone(spark):
    zoned_df = spots(spark, [(1.0, 1.0)] * 4).withColumn(
        "zone", F.expr("if(id < 2, 'a', NULL)")
    )
    assert group_by_label(with_area(zoned_df, 50).select("id", "area")) == {
        frozenset({0, 1}),
        frozenset({2, 3}),
    }
    assert_rows_equal(
        find_pairs_within_radius(zoned_df, 50), [(0, 1, 0.0), (2, 3, 0.0)]
    )


def test_nearest_neighbours_inside_near_and_far_from_dense_clusters(spark):
    rng = random.Random(4)
    clustered_points = (
        generate_random_points(rng, 500, -30, 179.99, 40)
        + generate_random_points(rng, 100, -30.03, 180, 0.2)
        + [(-29.95, 180.0)] * 40
    )
    boundary_points = [
        (10_000.4 / METRES_PER_DEGREE, 70.0),
        (-10_000.6 / METRES_PER_DEGREE, 70.0),
    ]
    candidates = (
        EDGE_CASES
        + clustered_points
        + generate_random_points(rng, 60, -30, 180, 30_000)
        + boundary_points
    )
    rng.shuffle(candidates)
    query_points = generate_random_points(
        rng, 40, -30, 179.99, 60
    ) + generate_random_points(rng, 120, -30, 180, 9000)
    query_points += generate_random_points(rng, 30, -30, 180, 60_000) + [
        (89.99, 33.0),
        (0.0, 70.0),
        (-29.95, -180.0),
    ]

    expected = []
    for query_id, point in enumerate(query_points):
        ranked = sorted(
            (math.floor(great_circle_m(point, candidate) + 0.5), n)
            for n, candidate in enumerate(candidates)
        )
        expected += [
            (query_id, n, distance) for distance, n in ranked[:3] if distance <= 10_000
        ]
    assert_rows_equal(
        find_nearest_neighbours(
            spots(spark, query_points), spots(spark, candidates), 3, 10_000
        ),
        expected,
    )
