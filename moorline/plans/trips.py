"""Plan boat trips to retrieve the deployments that are due.

1. Cluster each site's due deployments into areas of stops connected by short hops. Deployments that
   never had a valid position are grouped by service group instead.
2. Split any area that exceeds the boat's capacity into evenly sized trips along a Z-order curve, which
   keeps the stops of a trip close together.
3. Route each trip greedily, starting from the site's harbour or else the most overdue deployment, and choosing
   each next stop by distance and lateness. A site's trips are numbered by their most overdue deployment.

No row ever collects more than one trip, so row size is bounded by the boat's capacity.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.functions.geo import distance_m, position, is_valid_position
from moorline.operators.joins import null_safe_join, union_by_name
from moorline.operators.latest import first_per_key
from moorline.operators.proximity import with_area
from moorline.operators.schedule import (
    DEFAULT_AS_OF,
    PLANNING_DAYS,
    with_retrieval_schedule,
)
from moorline.operators.sequence import with_sequence_number
from moorline.plans.fleet import DEPLOYMENT_KEY, read_keyed_records
from moorline.plans.history import get_last_known_records
from moorline.sources.export import Export
from moorline.sources.scratch import materialize

# Fields of the stop struct. Order matters: stops sort by earliest retrieval date, and the other fields break ties.
_STOP_COLUMNS = [
    "retrieval_date",
    *DEPLOYMENT_KEY,
    "deployment",
    "latitude",
    "longitude",
    "days_late",
]
_AREA_KEY = ["site", "area", "unplaced_group"]

# Cap on a boat's registered capacity, so that a trip collected into one row stays small.
_MAX_STOPS = 100


def get_due_stops(keyed_df: DataFrame, as_of: datetime, within_days: int) -> DataFrame:
    """Return the deployments that are overdue or due within ``within_days``, with their last known positions."""
    last_known_df = get_last_known_records(keyed_df).select(
        *DEPLOYMENT_KEY,
        "current.site",
        "current.deployment",
        "current.anchor_date",
        "located.latitude",
        "located.longitude",
        "grouped.service_group",
    )
    due_df = with_retrieval_schedule(last_known_df, "anchor_date", as_of).filter(
        f"days_retrieval <= {within_days:d}"
    )
    return due_df.withColumn("days_late", F.expr("0 - days_retrieval")).select(
        "site", "service_group", *_STOP_COLUMNS
    )


def _z_order(bits: int = 22) -> Column:
    """Compute a Z-order code by interleaving the bits of both coordinates, on a grid of about ten metres."""
    scale = 2**bits / 361
    grid_x = f"floor((longitude + 180) * {scale}D)"
    grid_y = f"floor((latitude + 90) * {scale}D)"
    return F.expr(
        f"""aggregate(sequence({bits - 1}, 0), 0L,
                      (code, bit) -> code * 4 + getbit({grid_y}, bit) * 2 + getbit({grid_x}, bit))"""
    )


def group_stops_into_trips(stops_df: DataFrame, hop_m: float) -> DataFrame:
    """Return one row per trip, with its ``site`` and an array of at most ``capacity`` ``stops``."""
    located_df = stops_df.filter("latitude IS NOT NULL").selectExpr(
        "*", "struct(family, unique_id) AS id", "site AS zone"
    )
    unlocated_df = stops_df.filter("latitude IS NULL").withColumnRenamed(
        "service_group", "unplaced_group"
    )
    members_df = materialize(
        union_by_name([with_area(located_df, hop_m), unlocated_df]).select(
            *_AREA_KEY, *_STOP_COLUMNS, "capacity"
        )
    )
    numbered_df = with_sequence_number(
        members_df, _AREA_KEY, [_z_order(), "retrieval_date", *DEPLOYMENT_KEY]
    )
    with_counts_df = null_safe_join(
        numbered_df,
        members_df.groupBy(*_AREA_KEY).agg(F.count("*").alias("stops")),
        _AREA_KEY,
    )
    trip_index = F.expr(
        "(CAST(number - 1 AS DECIMAL(19, 0)) * ceil(stops / capacity)) DIV stops AS load"
    )
    trips_df = with_counts_df.groupBy(*_AREA_KEY, trip_index).agg(
        F.sort_array(F.collect_list(F.struct(*_STOP_COLUMNS))).alias("stops")
    )
    return trips_df.select("site", "stops")


def order_stops(stops: Column, harbour: Column, detour_m_per_day: float) -> Column:
    """Greedily route a sorted array of stops. Each day overdue cuts a stop's cost by ``detour_m_per_day`` metres."""

    def append_next_stop(route: Column, _: Column) -> Column:
        def score_stop(stop: Column) -> Column:
            leg_m = F.coalesce(
                _leg_distance_m(F.get(route, F.size(route) - 1), harbour, stop),
                F.lit(0.0),
            )
            return F.struct(
                (leg_m - stop.days_late * detour_m_per_day).alias("cost"),
                stop.alias("stop"),
            )

        return F.array_append(
            route,
            F.array_min(F.transform(F.array_except(stops, route), score_stop)).stop,
        )

    return F.aggregate(stops, F.slice(stops, 1, 0), append_next_stop)


def _leg_distance_m(previous_stop: Column, harbour: Column, stop: Column) -> Column:
    return F.when(previous_stop.isNull(), distance_m(harbour, stop)).otherwise(
        distance_m(previous_stop, stop)
    )


def get_current_harbours(harbours_df: DataFrame) -> DataFrame:
    """Return ``harbour`` and ``boat_capacity`` from each site's latest entry, with invalid values set to null."""
    latest_df = first_per_key(
        harbours_df.filter("site IS NOT NULL"), ["site"], [F.desc("harbour_id")]
    )
    capped_capacity = F.when(
        F.col("boat_capacity") > 0, F.least("boat_capacity", F.lit(_MAX_STOPS))
    )
    return latest_df.select(
        "site",
        F.when(is_valid_position(), position()).alias("harbour"),
        capped_capacity.alias("boat_capacity"),
    )


def _build_numbered_trips(
    stops_df: DataFrame,
    capacity: int,
    hop_m: float,
    site_capacity: Column | None = None,
) -> DataFrame:
    if capacity < 1:
        raise ValueError("a boat must take at least one deployment")
    stops_df = materialize(
        stops_df.withColumn(
            "capacity", F.coalesce(F.lit(site_capacity), F.lit(capacity))
        )
    )
    return with_sequence_number(
        group_stops_into_trips(stops_df, hop_m), ["site"], [F.expr("stops[0]")]
    )


def _explode_legs(trips_df: DataFrame, detour_m_per_day: float) -> DataFrame:
    harbour = F.col("harbour")
    current_stop = F.col("here")
    routed_df = trips_df.withColumn(
        "route", order_stops(F.col("stops"), harbour, detour_m_per_day)
    )
    legs_df = routed_df.selectExpr(
        "site",
        "number AS trip",
        "harbour",
        "route",
        "posexplode(route) AS (place, here)",
    )
    return legs_df.select(
        "site",
        "trip",
        F.expr("place + 1 AS stop"),
        "here.*",
        _leg_distance_m(F.expr("get(route, place - 1)"), harbour, current_stop).alias(
            "leg_m"
        ),
        F.when(
            F.expr("place + 1 = size(route)"), distance_m(current_stop, harbour)
        ).alias("home_m"),
    )


def retrieval_trip_plan(
    spark: SparkSession,
    source: str,
    as_of: datetime = DEFAULT_AS_OF,
    within_days: int = PLANNING_DAYS,
    capacity: int = 8,
    hop_m: float = 10_000.0,
    detour_m_per_day: float = 5.0,
) -> DataFrame:
    """Group each site's due deployments into boat trips and order the stops, returning one row per stop.

    ``leg_m`` is the distance from the previous stop. It is null for the first stop and for unknown positions.
    """
    trips_df = _build_numbered_trips(
        get_due_stops(read_keyed_records(spark, source), as_of, within_days),
        capacity,
        hop_m,
    )
    null_position = F.lit(None).cast("struct<latitude: double, longitude: double>")
    return _explode_legs(
        trips_df.withColumn("harbour", null_position), detour_m_per_day
    ).drop("home_m")


def harbour_trip_plan(
    spark: SparkSession,
    source: str,
    as_of: datetime = DEFAULT_AS_OF,
    within_days: int = PLANNING_DAYS,
    capacity: int = 8,
    hop_m: float = 10_000.0,
    detour_m_per_day: float = 5.0,
) -> DataFrame:
    """Plan round trips from each site's registered harbour, limited by that site's boat capacity.

    ``leg_m`` is the distance from the previous stop or the harbour, and ``home_m`` is the return distance from a
    trip's last stop; both are null for unknown positions. ``capacity`` is the default for sites without their own.
    """
    harbours_df = materialize(
        get_current_harbours(Export(spark, source).read("site_harbours"))
    )
    stops_df = null_safe_join(
        get_due_stops(read_keyed_records(spark, source), as_of, within_days),
        harbours_df,
        ["site"],
        "left",
    )
    trips_df = _build_numbered_trips(stops_df, capacity, hop_m, F.col("boat_capacity"))
    return _explode_legs(
        null_safe_join(trips_df, harbours_df, ["site"], "left"), detour_m_per_day
    )
