"""Suggested corrections for office staff to apply in the portal. These jobs do not modify any records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.families import FAMILIES
from moorline.functions.geo import distance_m, position, is_valid_position
from moorline.operators.joins import null_safe_join
from moorline.operators.latest import aggregate_min_max_per_key, first_per_key
from moorline.operators.schedule import DEFAULT_AS_OF
from moorline.plans.fleet import (
    DEPLOYMENT_KEY,
    RECORD_KEY,
    deduplicate_records,
    read_keyed_records,
)
from moorline.plans.history import get_modal_positions, with_service_day
from moorline.plans.quality import read_link_keys
from moorline.sources.scratch import materialize

# Fixes for a decimal point misplaced by up to seven places to the right or two to the left.
_DECIMAL_SHIFTS = [f"/ 1e{places}" for places in range(1, 8)] + ["* 1e1", "* 1e2"]

# Common coordinate entry errors, as (error type, corrected latitude SQL, corrected longitude SQL).
POSITION_ERROR_FIXES = [
    ("swapped", "longitude", "latitude"),
    ("latitude_sign", "-latitude", "longitude"),
    ("longitude_sign", "latitude", "-longitude"),
    ("both_signs", "-latitude", "-longitude"),
    *(("decimal_point", f"latitude {shift}", "longitude") for shift in _DECIMAL_SHIFTS),
    *(("decimal_point", "latitude", f"longitude {shift}") for shift in _DECIMAL_SHIFTS),
    *(
        ("decimal_point", f"latitude {shift}", f"longitude {shift}")
        for shift in _DECIMAL_SHIFTS
    ),
]


def relinkable_records(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a visit id for orphan records whose parent id differs from it only in case, braces or spaces.

    Records that match more than one visit after normalization are excluded.
    """
    records, visits = read_link_keys(spark, source)

    def with_normalized_id(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("tidy_id", F.lower(F.translate(column, "{} ", "")))

    visit_ids = aggregate_min_max_per_key(
        with_normalized_id(visits, "globalid"),
        ["tidy_id"],
        F.min("globalid").alias("visit"),
        F.max("globalid").alias("rival"),
    )
    normalized = with_normalized_id(
        records.filter("parentglobalid IS NOT NULL"), "parentglobalid"
    )
    orphans = null_safe_join(
        normalized, visit_ids.filter("visit = rival"), ["tidy_id"]
    ).filter("parentglobalid != visit")
    return orphans.selectExpr(
        "source AS family", "objectid", "parentglobalid", "visit AS visit_globalid"
    ).distinct()


def position_corrections(
    spark: SparkSession, source: str, near_m: float = 3000.0, far_m: float = 50_000.0
) -> DataFrame:
    """Suggest fixes for positions that are invalid or more than ``far_m`` from the deployment's modal position.

    A fix must give a valid position within ``near_m`` of the modal position. If several fixes qualify,
    the first in ``POSITION_ERROR_FIXES`` is used.
    """
    located = read_keyed_records(spark, source).filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    records = materialize(
        deduplicate_records(located, "unique_id", "latitude", "longitude")
    )
    joined = null_safe_join(records, get_modal_positions(records), DEPLOYMENT_KEY)
    outliers = joined.filter(
        ~is_valid_position() | (distance_m(F.col("usual"), position()) > far_m)
    )

    fix_exprs = (
        f"{rank}, '{error_type}', {lat}, {lon}"
        for rank, (error_type, lat, lon) in enumerate(POSITION_ERROR_FIXES)
    )
    fixed_cols = ("meant_latitude", "meant_longitude")
    candidates = outliers.selectExpr(
        "*",
        f"stack({len(POSITION_ERROR_FIXES)}, {', '.join(fix_exprs)}) AS (rank, slip, {', '.join(fixed_cols)})",
    )
    valid_fixes = candidates.filter(
        is_valid_position(*fixed_cols)
        & (distance_m(F.col("usual"), position(*fixed_cols)) <= near_m)
    )
    best_fixes = first_per_key(valid_fixes, RECORD_KEY, ["rank"])
    return best_fixes.select(
        *RECORD_KEY, "unique_id", "latitude", "longitude", "slip", *fixed_cols
    )


def dormant_deployments(
    spark: SparkSession,
    source: str,
    as_of: datetime = DEFAULT_AS_OF,
    missed_trips: int = 3,
) -> DataFrame:
    """Return deployments that were not serviced on their service group's last ``missed_trips`` trips.

    These are probably retired or misspelled, but they top the overdue lists because deployments never expire.
    A trip is a day before ``as_of`` on which the group serviced any deployment of the same family.
    """
    group_key = ["family", "site", "service_group"]
    records = read_keyed_records(
        spark, source, [family for family in FAMILIES if family.service_group]
    )
    past_records = with_service_day(records).filter(
        f"service_group != '' AND service_day < DATE '{as_of.date()}'"
    )
    services = materialize(
        past_records.select("unique_id", *group_key, "service_day", "objectid")
    )

    # Each window partition has only one row per trip day.
    later_trips = (
        F.row_number().over(
            Window.partitionBy(*group_key).orderBy(F.desc("service_day"))
        )
        - 1
    )
    trips = (
        services.select(*group_key, "service_day")
        .distinct()
        .withColumn("trips_missed", later_trips)
    )
    last_services = first_per_key(
        services, DEPLOYMENT_KEY, [F.desc("service_day"), F.desc("objectid")]
    )
    dormant = null_safe_join(
        last_services,
        trips.filter(F.col("trips_missed") >= missed_trips),
        [*group_key, "service_day"],
    )
    return dormant.selectExpr(
        *DEPLOYMENT_KEY,
        "site",
        "service_group",
        "service_day AS last_service",
        "trips_missed",
    )
