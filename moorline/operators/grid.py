"""Hierarchical grid of cubic cells covering the Earth, shared by the proximity searches.

Coordinates are converted to 3D Cartesian points, so the antimeridian and the poles need no special handling.
Chord distance never exceeds great-circle distance, so it is a safe lower bound for pruning.

The searches take *locations*: DataFrames with a unique sortable ``id``, a valid ``latitude`` and
``longitude``, and optionally a ``zone``. Locations in different zones never match.

The helpers that return strings build SQL expressions over structs with the fields x, y and z.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.functions.geo import EARTH_RADIUS_M
from moorline.operators.latest import first_per_key

# Each cell splits into four along each axis. A power of two keeps the grid levels exactly nested.
_SPLIT_BITS = 2
SPLIT_FACTOR = 2**_SPLIT_BITS

MAX_BOX_MEMBERS = 16

# Points within this distance are treated as coincident, as double precision cannot resolve anything finer.
_POSITION_TOLERANCE_M = 1e-8


def _format_per_axis(template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("@", axis) for axis in "xyz")


def with_cartesian_point(locations: DataFrame) -> DataFrame:
    """Add a ``point`` column with each location's Earth-centred Cartesian coordinates, in metres."""
    with_zone = (
        locations
        if "zone" in locations.columns
        else locations.withColumn("zone", F.lit(0))
    )
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians(latitude))"
    return with_zone.selectExpr(
        "*",
        f"""named_struct('x', {xy_radius} * cos(radians(longitude)),
                         'y', {xy_radius} * sin(radians(longitude)),
                         'z', {EARTH_RADIUS_M} * sin(radians(latitude))) AS point""",
    )


def surface_to_chord_m(surface_m: float) -> float:
    """Convert a great-circle distance to a chord distance, both in metres."""
    if not 0 < surface_m <= math.pi * EARTH_RADIUS_M:
        raise ValueError(
            "a search distance must be positive and at most half the way around the Earth"
        )
    return 2 * EARTH_RADIUS_M * math.sin(surface_m / (2 * EARTH_RADIUS_M))


def chord_to_surface_m_sql(chord: str) -> str:
    """Return SQL that converts a chord distance to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return f"floor({diameter} * asin(least(1D, ({chord}) / {diameter})) + 0.5D)"


def euclidean_distance_sql(a: str, b: str) -> str:
    return f"sqrt({_format_per_axis(f'pow({a}.@ - {b}.@, 2)', ' + ')})"


def gap(low_a: str, high_a: str, low_b: str, high_b: str) -> str:
    """Return SQL for the minimum Euclidean distance between two bounding boxes, given their opposite corners."""
    squared_gap = (
        f"pow(greatest(0D, {low_a}.@ - {high_b}.@, {low_b}.@ - {high_a}.@), 2)"
    )
    return f"sqrt({_format_per_axis(squared_gap, ' + ')})"


def cell_sql(cell_size: float) -> str:
    """Return SQL for the cell of edge length ``cell_size`` that contains a row's ``point``."""
    return (
        "named_struct('zone', zone, "
        + _format_per_axis(f"'@', floor(point.@ / {cell_size!r}D)")
        + ")"
    )


def parent_cell_sql(cell: str) -> str:
    """Return SQL for the cell that contains ``cell`` at the next coarser grid level."""
    indexes = _format_per_axis(f"'@', shiftright({cell}.@, {_SPLIT_BITS})")
    return f"named_struct('zone', {cell}.zone, {indexes})"


def explode_cells_in_range(
    df: DataFrame,
    output_column: str,
    zone: str,
    low: str,
    high: str,
    radius: float,
    cell_size: float,
) -> DataFrame:
    """Explode each row into one per cell within ``radius`` of its bounding box, stored in ``output_column``."""
    input_columns = df.columns
    for axis in "xyz":
        min_index = f"floor(({low}.{axis} - {radius!r}D) / {cell_size!r}D)"
        max_index = f"floor(({high}.{axis} + {radius!r}D) / {cell_size!r}D)"
        df = df.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS _{axis}"
        )
    indexes = _format_per_axis("'@', _@")
    return df.selectExpr(
        *input_columns, f"named_struct('zone', {zone}, {indexes}) AS {output_column}"
    )


def build_bounding_boxes(
    points: DataFrame, cell_size: float, max_members: int = MAX_BOX_MEMBERS
) -> DataFrame:
    """Aggregate the points of each non-empty cell into one row of bounded size.

    ``low`` and ``high`` are the bounding box corners, and ``members`` lists up to ``max_members`` points with the
    lowest ids. ``whole`` is true if the members cover every distinct position, so the cell need not be split.
    """
    with_cell = points.selectExpr(f"{cell_sql(cell_size)} AS cell", "id", "point")
    extents = with_cell.groupBy("cell").agg(
        F.expr("count(*) AS spots"),
        F.expr("named_struct(" + _format_per_axis("'@', min(point.@)") + ") AS low"),
        F.expr("named_struct(" + _format_per_axis("'@', max(point.@)") + ") AS high"),
    )
    lowest_id_points = first_per_key(with_cell, ["cell"], ["id"], max_members)
    cell_members = lowest_id_points.groupBy("cell").agg(
        F.expr("collect_list(struct(id, point)) AS members")
    )
    is_complete = f"spots <= {max_members} OR {euclidean_distance_sql('low', 'high')} <= {_POSITION_TOLERANCE_M}"
    return extents.join(cell_members, "cell").selectExpr(
        "cell", "low", "high", "members", f"{is_complete} AS whole"
    )
