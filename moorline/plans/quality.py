"""Data quality checks for invalid records and records that the refresh drops or supersedes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.families import FAMILIES, UTR
from moorline.functions.geo import is_valid_position
from moorline.functions.rules import matching_condition_names
from moorline.functions.times import timestamp_ntz_literal
from moorline.operators.joins import null_safe_join, union_by_name
from moorline.operators.latest import aggregate_min_max_per_key, latest_per_key, recency
from moorline.operators.schedule import DEFAULT_AS_OF
from moorline.plans.fleet import (
    DEPLOYMENT_KEY,
    HISTORY_COLUMNS,
    RECORD_KEY,
    deduplicate_records,
    join_visits,
    read_keyed_records,
    read_records,
    read_records_and_visits,
)
from moorline.schemas import LOGGER_SLOTS
from moorline.sources.export import Export
from moorline.sources.scratch import materialize, scratch_scope, resolve_target_folder
from moorline.sources.tables import Table, replace_all

# Expected number of loggers for each array type.
LOGGERS_PER_ARRAY = {"30m": 4, "60m": 5, "80m": 7}

LOGGER_COUNT_EXPR = " + ".join(f"int({slot} IS NOT NULL)" for slot in LOGGER_SLOTS)


def with_failed_checks(records: DataFrame, as_of: datetime) -> DataFrame:
    """Add a ``faults`` column listing the failed checks. ``records`` must already be joined to visits."""
    expected_count_cases = " ".join(
        f"WHEN '{array_type}' THEN {count}"
        for array_type, count in LOGGERS_PER_ARRAY.items()
    )
    checks = {
        "no_key": F.isnull("unique_id"),
        "no_anchor": F.isnull("anchor_date"),
        "bad_position": F.isnotnull(F.coalesce("latitude", "longitude"))
        & ~is_valid_position(),
        "future_date": F.col("deployment_date") > timestamp_ntz_literal(as_of),
        "late_activation": F.expr("activation_date > deployment_date"),
        "logger_count": F.expr(
            f"{LOGGER_COUNT_EXPR} != CASE array_type {expected_count_cases} END"
        ),
    }
    return records.withColumn("faults", matching_condition_names(checks))


def validate_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write valid records to a clean table and quarantine invalid records with their failed checks."""
    folder = resolve_target_folder(spark, target)
    checked_df = with_failed_checks(read_records(spark, source), as_of)
    with scratch_scope(spark):
        deduplicated_df = materialize(
            deduplicate_records(checked_df, *HISTORY_COLUMNS, "faults")
        )
        valid_df = deduplicated_df.filter("size(faults) = 0").drop("faults")
        invalid_df = deduplicated_df.filter("size(faults) > 0")
        clean_table = Table(folder / "clean_records", valid_df.schema)
        quarantine_table = Table(folder / "quarantined_records", invalid_df.schema)
        replace_all({clean_table: valid_df, quarantine_table: invalid_df})
    passed_df = clean_table.read().selectExpr(
        *RECORD_KEY, "true AS valid", "CAST(array() AS ARRAY<STRING>) AS faults"
    )
    return passed_df.unionByName(
        quarantine_table.read().selectExpr(*RECORD_KEY, "false AS valid", "faults")
    )


def read_link_keys(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Return the IDs and creator of all records and all visits, with a ``source`` column identifying their table."""
    visits, *family_dfs = Export(spark, source).read_all(
        "visits", *(family.table for family in FAMILIES)
    )
    records = union_by_name(
        df.selectExpr(
            f"'{family.name}' AS source",
            "objectid",
            "globalid",
            "parentglobalid",
            "creator",
        )
        for family, df in zip(FAMILIES, family_dfs)
    )
    return records, visits.selectExpr(
        "'visits' AS source", "objectid", "globalid", "creator"
    )


def unlinked_records(spark: SparkSession, source: str) -> DataFrame:
    """Return orphaned records and visits with no records, both of which the refresh silently drops."""
    records, visits = read_link_keys(spark, source)
    # Filter out null join keys, which would all land in one partition and skew the join.
    records_with_parent = records.filter("parentglobalid IS NOT NULL")
    visit_ids = visits.selectExpr("globalid AS parentglobalid").distinct()
    referenced_visit_ids = records_with_parent.selectExpr(
        "parentglobalid AS globalid"
    ).distinct()
    unlinked_by_reason = {
        "no_parent": records.filter("parentglobalid IS NULL"),
        "unknown_parent": null_safe_join(
            records_with_parent, visit_ids, ["parentglobalid"], "left_anti"
        ),
        "no_records": null_safe_join(
            visits, referenced_visit_ids, ["globalid"], "left_anti"
        ),
    }
    return union_by_name(
        df.withColumn("reason", F.lit(reason))
        for reason, df in unlinked_by_reason.items()
    ).distinct()


def incomplete_key_records(spark: SparkSession, source: str) -> DataFrame:
    """Return records with a null key component, flagging the one per family that is published."""
    null_key_df = read_records(spark, source).filter("unique_id IS NULL")
    null_checks = {
        column: F.isnull(column) for column in ("cmp_type", "site", "deployment")
    }
    null_checks["array_type"] = F.expr(f"family = '{UTR.name}' AND array_type IS NULL")
    checked_df = null_key_df.withColumn(
        "missing", matching_condition_names(null_checks)
    )
    records = deduplicate_records(
        checked_df, "site", "deployment", "missing", "editdate"
    )
    # One row per family, so it is safe to broadcast.
    published_ids = F.broadcast(
        latest_per_key(records, ["family"]).selectExpr("family", "objectid AS shown")
    )
    joined_df = null_safe_join(records, published_ids, ["family"])
    return joined_df.selectExpr(
        *RECORD_KEY, "site", "deployment", "missing", "objectid = shown AS published"
    )


def key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Return distinct deployments whose concatenated keys collide because their names contain underscores."""
    key_columns = ["cmp_type", "site", "deployment"]
    # A key is ambiguous only if one of its components contains the underscore delimiter.
    ambiguous_df = read_keyed_records(spark, source).filter(
        F.concat_ws("", *key_columns, "array_type").contains("_")
    )
    key_variants = (
        deduplicate_records(ambiguous_df, "unique_id", *key_columns, "editdate")
        .groupBy(*DEPLOYMENT_KEY, *key_columns)
        .agg(F.count("*").alias("records"), F.max(recency()).alias("latest"))
    )
    # Each window partition has one row per combination of key components, not one per record.
    key_window = Window.partitionBy(*DEPLOYMENT_KEY)
    flagged_df = key_variants.withColumns(
        {
            "rivals": F.count("*").over(key_window),
            "is_current": F.col("latest") == F.max("latest").over(key_window),
        }
    )
    return flagged_df.filter("rivals > 1").drop("rivals", "latest")


def stale_edit_winners(spark: SparkSession, source: str) -> DataFrame:
    """Return deployments whose current record is an older service that was edited after a newer one arrived."""
    deployment_order = F.expr(
        "if(deployment_date IS NULL, NULL, struct(deployment_date, objectid))"
    )
    latest_df = aggregate_min_max_per_key(
        read_keyed_records(spark, source),
        DEPLOYMENT_KEY,
        F.max(recency("deployment_date")).alias("shown"),
        F.max(deployment_order).alias("newest"),
    )
    return latest_df.selectExpr(
        *DEPLOYMENT_KEY,
        "shown.objectid AS current_objectid",
        "shown.deployment_date AS current_deployed",
        "newest.objectid AS newest_objectid",
        "newest.deployment_date AS newest_deployed",
        "datediff(newest.deployment_date, shown.deployment_date) AS days_behind",
    ).filter("days_behind > 0")


def duplicate_submissions(spark: SparkSession, source: str) -> DataFrame:
    """Return mooring records that were resubmitted under new IDs, each with the ID of its original."""
    value_columns = ["deployment_date", "activation_date", *UTR.equipment]
    dedup_columns = ["unique_id", *value_columns]
    submissions, visits = read_records_and_visits(spark, source, [UTR])
    # Prefilter by hash: few records share one, and only those are joined to visits and compared in full.
    dated_df = submissions.filter("deployment_date IS NOT NULL")
    hashed_df = dated_df.select(
        "objectid",
        "parentglobalid",
        "own_key",
        *value_columns,
        F.xxhash64(*value_columns).alias("digest"),
    )
    duplicate_hashes = (
        hashed_df.groupBy("digest")
        .agg(F.expr("min(objectid) < max(objectid) AS shared"))
        .filter("shared")
    )
    candidates = join_visits(
        null_safe_join(hashed_df, duplicate_hashes, ["digest"]).distinct(), visits
    )
    records = materialize(
        candidates.filter("unique_id IS NOT NULL").select(
            "objectid", "parentglobalid", *dedup_columns
        )
    )
    groups = records.groupBy(*dedup_columns).agg(
        F.expr("count(*) AS set_size"),
        F.expr("min(objectid) AS original_objectid"),
        F.expr("min_by(parentglobalid, objectid) AS original_visit"),
    )
    duplicates = null_safe_join(
        records, groups.filter("set_size > 1"), dedup_columns
    ).filter("objectid != original_objectid")
    return duplicates.selectExpr(
        "objectid",
        "unique_id",
        "original_objectid",
        "set_size",
        "parentglobalid = original_visit AS same_visit",
    )
