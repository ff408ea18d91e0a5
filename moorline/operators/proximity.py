"""Exact spatial searches: radius self-join, distance-based clustering and k-nearest neighbours.

All three take locations in the format described in ``moorline.operators.grid``. Only
``find_pairs_within_radius`` scales with the number of pairs in a dense cluster, because it returns those pairs.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.functions.geo import distance_m
from moorline.operators import grid
from moorline.operators.components import with_component
from moorline.operators.joins import null_safe_join, salted_join, union_by_name
from moorline.operators.latest import first_per_key
from moorline.sources.scratch import materialize

_BOX_DISTANCE_SQL = grid.gap("a.low", "a.high", "b.low", "b.high")


def find_pairs_within_radius(
    locations_df: DataFrame, radius_m: float, block_size: int = 256
) -> DataFrame:
    """Return all pairs of locations at most ``radius_m`` apart as ``a`` (the lower id), ``b`` and ``distance_m``.

    Each location is compared only with the grid cells that its radius intersects. Dense cells are salted
    into blocks of about ``block_size`` locations to spread their pairs across tasks.
    """
    cell_size = 4 * grid.surface_to_chord_m(radius_m)
    points_df = grid.with_cartesian_point(locations_df).selectExpr(
        "zone", "point", "struct(id, latitude, longitude) AS spot"
    )
    indexed_df = points_df.selectExpr(
        f"{grid.cell_sql(cell_size)} AS cell", "spot AS b"
    )
    probes_df = grid.explode_cells_in_range(
        points_df, "cell", "zone", "point", "point", radius_m * 1.001, cell_size
    )
    pairs_df = salted_join(
        indexed_df,
        probes_df.selectExpr("cell", "spot AS a"),
        ["cell"],
        "b.id",
        block_size,
    )
    distance = distance_m(F.col("a"), F.col("b")).alias("distance_m")
    distances_df = pairs_df.filter("a.id < b.id").select(
        F.expr("a.id AS a"), F.expr("b.id AS b"), distance
    )
    return distances_df.filter(F.col("distance_m") <= radius_m)


def with_area(locations_df: DataFrame, max_hop_m: float) -> DataFrame:
    """Add ``area``, an opaque cluster id shared by locations connected by hops of at most ``max_hop_m``.

    Grid cells are small enough that all locations in a cell are within one hop of each other. The graph
    therefore connects cells rather than locations, and a dense cell needs no more edges than a single location.
    """
    max_chord_m = grid.surface_to_chord_m(max_hop_m)
    cell_size = max_chord_m / math.sqrt(3) * 0.999
    points_df = grid.with_cartesian_point(locations_df)
    indexed_df = points_df.withColumn("cell", F.expr(grid.cell_sql(cell_size)))
    clustered_df = with_component(
        indexed_df, "cell", _find_connected_cells(points_df, cell_size, max_chord_m)
    )
    return clustered_df.select(*locations_df.columns, F.col("component").alias("area"))


def _find_connected_cells(
    points_df: DataFrame, cell_size: float, max_chord_m: float
) -> DataFrame:
    """Return the cell pairs that have a pair of points within Euclidean distance ``max_chord_m``.

    Checking a few members of each cell resolves almost every pair. For unresolved pairs, both cells are
    subdivided, and only the subcells whose bounding boxes are close enough are checked again.
    """

    def as_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            f"struct(*) AS {side}", f"{grid.parent_cell_sql('cell')} AS parent_{side}"
        )

    boxes_df = materialize(grid.build_bounding_boxes(points_df, cell_size))
    probes_df = grid.explode_cells_in_range(
        as_join_side(boxes_df, "a"),
        "parent_b",
        "a.cell.zone",
        "a.low",
        "a.high",
        max_chord_m * 1.001,
        cell_size * grid.SPLIT_FACTOR,
    )
    pairs_df = probes_df.join(as_join_side(boxes_df, "b"), "parent_b").filter(
        "a.cell < b.cell"
    )
    pairs_df = pairs_df.selectExpr(
        "named_struct('a', a.cell, 'b', b.cell) AS link", "a", "b"
    )
    is_connected_sql = f"exists(a.members, p -> exists(b.members, q -> {grid.euclidean_distance_sql('p.point', 'q.point')} <= {max_chord_m!r}D))"

    edge_dfs = []
    while True:
        checked_df = materialize(
            pairs_df.filter(f"{_BOX_DISTANCE_SQL} <= {max_chord_m!r}D").selectExpr(
                "link",
                f"{is_connected_sql} AS linked",
                "a.whole AND b.whole AS settled",
                "a.cell AS parent_a",
                "b.cell AS parent_b",
            )
        )
        edge_dfs.append(checked_df.filter("linked").select("link"))
        unresolved_df = checked_df.filter("NOT linked AND NOT settled").join(
            edge_dfs[-1], "link", "left_anti"
        )
        if unresolved_df.isEmpty():
            return union_by_name(edge_dfs).select("link.*")
        unresolved_cells_df = unresolved_df.selectExpr(
            "explode(array(parent_a, parent_b)) AS cell"
        )
        points_df = _filter_points_by_cells(points_df, unresolved_cells_df, cell_size)
        cell_size /= grid.SPLIT_FACTOR
        boxes_df = materialize(grid.build_bounding_boxes(points_df, cell_size))
        pairs_df = unresolved_df.join(as_join_side(boxes_df, "a"), "parent_a").join(
            as_join_side(boxes_df, "b"), "parent_b"
        )


def find_nearest_neighbours(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, radius_m: int
) -> DataFrame:
    """Return each query point's ``k`` nearest candidates within ``radius_m`` as ``id``, ``neighbour``, ``distance_m``.

    Distances are in whole metres, and ties are broken by the lower candidate id.

    The search starts with a few members of each coarse grid cell. The k-th smallest distance so far bounds
    the remaining search radius, and only cells within that bound are subdivided and searched again. The
    cost per query point is therefore logarithmic rather than linear in the size of a dense cluster.
    """
    cell_size = grid.surface_to_chord_m(radius_m)
    points_df = grid.with_cartesian_point(candidates_df)
    probes_df = grid.with_cartesian_point(queries_df).selectExpr(
        "id", "zone", "point", f"{radius_m:d}L AS bound"
    )
    probes_df = grid.explode_cells_in_range(
        probes_df,
        "parent",
        "zone",
        "point",
        "point",
        radius_m + 1.0,
        cell_size * grid.SPLIT_FACTOR,
    )
    best_so_far = []
    while True:
        matches_df = materialize(
            _probe_cells(
                probes_df,
                grid.build_bounding_boxes(
                    points_df, cell_size, max(k, grid.MAX_BOX_MEMBERS)
                ),
                k,
            )
        )
        neighbours_df = (
            union_by_name([*best_so_far, matches_df.selectExpr("id", "inline(offers)")])
            .repartition("id")
            .distinct()
        )
        top_k_df = first_per_key(
            neighbours_df, ["id"], ["distance_m", "neighbour"], k
        ).select("id", "neighbour", "distance_m")
        unresolved_df = matches_df.filter("NOT settled")
        if unresolved_df.isEmpty():
            return top_k_df
        best_so_far = [materialize(top_k_df)]
        bounds_df = (
            best_so_far[0]
            .groupBy("id")
            .agg(F.expr(f"if(count(*) = {k:d}, max(distance_m), NULL) AS bound"))
        )
        within_bound_df = (
            unresolved_df.join(bounds_df, "id", "left")
            .na.fill({"bound": radius_m})
            .filter("at_least <= bound")
        )
        probes_df = materialize(
            within_bound_df.selectExpr("id", "point", "bound", "cell AS parent")
        )
        points_df = _filter_points_by_cells(
            points_df, probes_df.selectExpr("parent AS cell"), cell_size
        )
        cell_size /= grid.SPLIT_FACTOR


def _probe_cells(probes_df: DataFrame, boxes_df: DataFrame, k: int) -> DataFrame:
    """For each query point and cell in range, return the top ``k`` members (``offers``) and whether they are final."""
    box_distance_sql = grid.gap("point", "point", "low", "high")
    min_distance_sql = grid.chord_to_surface_m_sql(box_distance_sql)
    max_distance_sql = grid.chord_to_surface_m_sql(
        f"{box_distance_sql} + {grid.euclidean_distance_sql('low', 'high')}"
    )
    member_distance_sql = grid.chord_to_surface_m_sql(
        grid.euclidean_distance_sql("point", "m.point")
    )
    neighbours_sql = f"transform(members, m -> named_struct('distance_m', {member_distance_sql}, 'neighbour', m.id))"
    subcells_df = boxes_df.withColumn("parent", F.expr(grid.parent_cell_sql("cell")))
    joined_df = salted_join(probes_df, subcells_df, ["parent"], "id")
    return joined_df.filter(f"{min_distance_sql} <= bound").selectExpr(
        "id",
        "point",
        "cell",
        f"{min_distance_sql} AS at_least",
        # If all points in a cell tie in whole metres, the lowest ids win, and ``members`` already holds those.
        f"whole OR {min_distance_sql} = {max_distance_sql} AS settled",
        f"slice(sort_array(filter({neighbours_sql}, m -> m.distance_m <= bound)), 1, {k:d}) AS offers",
    )


def _filter_points_by_cells(
    points_df: DataFrame, cells_df: DataFrame, cell_size: float
) -> DataFrame:
    indexed_df = points_df.selectExpr(
        "id", "zone", "point", f"{grid.cell_sql(cell_size)} AS cell"
    )
    return materialize(
        null_safe_join(indexed_df, cells_df.distinct(), ["cell"], "left_semi").drop(
            "cell"
        )
    )
