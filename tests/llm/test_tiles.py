from collections import Counter
from math import cos, radians, sin

from moorline.llm.cliques import find_cliques
from moorline.llm.tiles import assign_tiles_with_cliques, collect_tile_members
from tests.helpers import assert_rows_equal, make_df

CELL_MEMBERSHIP_SCHEMA = "cell bigint, node bigint, home boolean"
CLIQUES_SCHEMA = "node bigint, clique bigint"


def test_generates_each_pair_once_except_within_largest_clique(spark):
    nodes, largest_clique = range(40), range(25)
    cells_df = make_df(
        spark, [(7, node, node % 3 > 0) for node in nodes], CELL_MEMBERSHIP_SCHEMA
    )
    cliques_df = make_df(
        spark,
        [(node, 0) for node in largest_clique] + [(30, 30), (31, 30)],
        CLIQUES_SCHEMA,
    )
    pair_counts = Counter(
        (left.node, right.node)
        for tile in collect_tile_members(
            assign_tiles_with_cliques(cells_df, cells_df.select("node"), cliques_df, 4)
        ).collect()
        for left in tile.members
        for right in tile.members
        if left.resident and right.visitor
    )
    expected = (
        (left, right)
        for left in nodes
        for right in nodes
        if left % 3 and max(left, right) not in largest_clique
    )
    assert pair_counts == Counter(expected)


def test_tile_assignments_scale_linearly_with_clique_size(spark):
    cliques_df = spark.range(20_000).selectExpr("id AS node", "0L AS clique")
    cells_df = cliques_df.selectExpr("7L AS cell", "node", "true AS home")
    assert assign_tiles_with_cliques(
        cells_df, cells_df.select("node"), cliques_df, 100
    ).isEmpty()
    with_non_member_df = cells_df.union(
        make_df(spark, [(7, -1, True)], CELL_MEMBERSHIP_SCHEMA)
    )
    assignments_df = assign_tiles_with_cliques(
        with_non_member_df, with_non_member_df.select("node"), cliques_df, 100
    )
    assert assignments_df.count() == 2 * 20_000 + 2 * 200 + 1


def test_clique_radius_is_half_the_threshold_angle(spark):
    angles_and_copies = [(10.1, 1), (-10.1, 1), (9.9, 1), (-9.9, 2), (0, 4)]
    rows = [
        (node, 7, copies, [cos(radians(angle)), sin(radians(angle))])
        for node, (angle, copies) in enumerate(angles_and_copies)
    ]
    antipodal_rows = [(5, 8, 1, [1.0, 0.0]), (6, 8, 1, [-1.0, 0.0])]
    vectors_df = make_df(
        spark,
        rows + antipodal_rows,
        "node bigint, cell bigint, copies bigint, unit array<double>",
    )
    assert_rows_equal(
        find_cliques(vectors_df, cos(radians(20))), [(2, 2, 6), (3, 2, 5), (4, 2, 3)]
    )
