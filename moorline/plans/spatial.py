"""Spatial queries over deployments: proximity, clustering and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.families import GTP, UTR
from moorline.functions.geo import is_valid_position
from moorline.operators.joins import null_safe_join
from moorline.operators.latest import latest_per_key
from moorline.operators.proximity import (
    find_nearest_neighbours,
    find_pairs_within_radius,
    with_area,
)
from moorline.plans.fleet import DEPLOYMENT_KEY, fleet_schedule, read_keyed_records
from moorline.sources.scratch import materialize


def _materialize_located_fleet(
    spark: SparkSession, source: str, *extra_columns: str
) -> DataFrame:
    located_df = fleet_schedule(spark, source).filter(is_valid_position())
    return materialize(
        located_df.selectExpr(
            "struct(family, unique_id) AS id", "latitude", "longitude", *extra_columns
        )
    )


def nearby_deployments(
    spark: SparkSession, source: str, radius_m: float = 100.0
) -> DataFrame:
    """Return pairs of deployments within ``radius_m``, which may be duplicate entries or at risk of tangling."""
    return find_pairs_within_radius(
        _materialize_located_fleet(spark, source), radius_m
    ).selectExpr(
        "a.family AS family_a",
        "a.unique_id AS unique_id_a",
        "b.family AS family_b",
        "b.unique_id AS unique_id_b",
        "distance_m",
    )


def service_areas(spark: SparkSession, source: str, hop_m: float = 2000.0) -> DataFrame:
    """Cluster deployments into areas connected by hops of at most ``hop_m``, to validate the service groups."""
    points_df = _materialize_located_fleet(spark, source, "retrieval_date")
    members_df = materialize(
        with_area(points_df, hop_m).select("id.*", "retrieval_date", "area")
    )
    areas_df = members_df.groupBy("area").agg(
        F.expr("min(family || ':' || unique_id) AS area_id"),
        F.expr("count(*) AS area_size"),
        F.expr("min(retrieval_date) AS area_due"),
    )
    return null_safe_join(members_df, areas_df, ["area"]).select(
        *DEPLOYMENT_KEY, "area_id", "area_size", "area_due"
    )


def suggest_service_groups(
    spark: SparkSession, source: str, neighbours: int = 3, radius_m: int = 10_000
) -> DataFrame:
    """Suggest a service group for each ungrouped mooring or shore logger by k-nearest-neighbour vote.

    Only grouped deployments at the same site vote. Ties go to the tied group with the nearest neighbour.
    """
    current_df = latest_per_key(
        read_keyed_records(spark, source, [UTR, GTP]), DEPLOYMENT_KEY
    )
    located_df = current_df.filter(is_valid_position()).withColumnRenamed(
        "site", "zone"
    )
    location_columns = ["zone", "latitude", "longitude"]
    fleet_df = materialize(
        located_df.select(
            *DEPLOYMENT_KEY, "objectid", "service_group", *location_columns
        )
    )
    is_ungrouped = F.expr("coalesce(service_group, '') = ''")
    ungrouped_df = fleet_df.filter(is_ungrouped).selectExpr(
        "struct(family, unique_id) AS id", *location_columns
    )
    grouped_df = fleet_df.filter(~is_ungrouped).selectExpr(
        "struct(family, objectid, service_group) AS id", *location_columns
    )

    vote_counts_df = (
        find_nearest_neighbours(ungrouped_df, grouped_df, neighbours, radius_m)
        .groupBy("id", "neighbour.service_group")
        .agg(
            F.expr("int(count(*)) AS votes"),
            F.expr("min(struct(distance_m, neighbour)) AS nearest"),
        )
    )
    suggestions_df = vote_counts_df.groupBy("id").agg(
        F.expr("min_by(service_group, struct(-votes, nearest)) AS suggested_group"),
        F.expr("int(sum(votes)) AS neighbours"),
        F.expr("max(votes) AS votes"),
    )
    result_df = ungrouped_df.join(suggestions_df, "id", "left").select(
        "id.*", "suggested_group", "neighbours", "votes"
    )
    return result_df.na.fill({"neighbours": 0, "votes": 0})
