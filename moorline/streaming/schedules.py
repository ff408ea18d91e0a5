"""Streaming jobs that incrementally update retrieval schedules and overdue alerts.

Visits are treated as a static table and are only reloaded when a stream restarts. Records with no matching visit
on arrival are dropped.
"""

from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.families import FAMILIES, UTR
from moorline.functions.times import timestamp_ntz_literal
from moorline.operators.joins import diff_rows, union_by_name
from moorline.operators.latest import latest_per_key, recency
from moorline.operators.schedule import DEFAULT_AS_OF, retrieval_date, with_urgency
from moorline.plans.changes import MooringState
from moorline.plans.current import build_keyed_records, stored_places, visit_places
from moorline.plans.fleet import DEPLOYMENT_KEY, common_columns, join_visits
from moorline.session import run_concurrently
from moorline.sources.buckets import BucketedTable, KeyedTable
from moorline.sources.export import Export
from moorline.sources.scratch import materialize, resolve_target_folder
from moorline.sources.tables import append_batch
from moorline.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# Default as-of time for the change feed, which extends one month past the export.
CHANGES_AS_OF = datetime(2025, 2, 1)


def stream_fleet_schedule(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each deployment's latest record and retrieval date into the schedule table.

    Urgency changes over time even without new records, so it is computed at read time.
    """
    folder = resolve_target_folder(spark, target)
    export = Export(spark, source)
    all_places_df = visit_places(export.read("visits"))
    get_places_table = cache(partial(stored_places, export, folder / "_fleet_schedule"))
    streams = run_concurrently(
        spark,
        lambda family: common_columns(
            family, export.stream(family.table, pace.max_files)
        ),
        FAMILIES,
    )
    stream_df = union_by_name(streams).withColumn(
        "retrieval_date", retrieval_date("anchor_date")
    )
    output_cols = ["objectid", "site", "deployment", "retrieval_date"]

    def get_latest_records(records_df: DataFrame, places_df: DataFrame) -> DataFrame:
        keyed_df = join_visits(records_df, places_df).filter("unique_id IS NOT NULL")
        return latest_per_key(
            keyed_df.select(*DEPLOYMENT_KEY, *output_cols, "editdate"), DEPLOYMENT_KEY
        )

    input_cols = [
        "family",
        "objectid",
        "parentglobalid",
        "own_key",
        "deployment",
        "retrieval_date",
        "editdate",
    ]
    schedule = KeyedTable(
        folder / "live_schedule",
        get_latest_records(stream_df, all_places_df).schema,
        DEPLOYMENT_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if schedule.exists():
            updates_df = materialize(
                get_latest_records(batch_df, get_places_table().read_for(batch_df))
            )
            existing_df = schedule.read_for(updates_df).select(
                *DEPLOYMENT_KEY, recency().alias("standing")
            )
            joined_df = updates_df.join(existing_df, DEPLOYMENT_KEY, "left")
            schedule.upsert(
                joined_df.filter(
                    F.isnull("standing") | (recency() > F.col("standing"))
                ),
                batch=batch_id,
            )
        else:
            # The first batch is the backfill, which needs nearly all visits, so skip bucket pruning.
            schedule.replace(
                get_latest_records(batch_df, all_places_df), batch=batch_id
            )

    run_stream(
        stream_df.select(*input_cols), folder, "fleet_schedule", process_batch, pace
    )
    return with_urgency(schedule.read(), as_of).select(
        *DEPLOYMENT_KEY, *output_cols, "Retrieval_Clas"
    )


def stream_utr_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = CHANGES_AS_OF,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply a CDC feed of inserts, updates and deletes to the mooring dashboard."""
    folder = resolve_target_folder(spark, target)
    export = Export(spark, source)
    output_cols = ["unique_id", "objectid", "site", UTR.deployment]
    dashboard = MooringState(
        folder / "utr_dashboard",
        export,
        columns=[*output_cols, "editdate", UTR.anchor_date],
        present=lambda current_df: current_df.withColumn(
            "retrieval_date", retrieval_date(UTR.anchor_date)
        ),
    )
    changes_df = export.stream("utr_changes", pace.max_files)
    run_stream(
        changes_df,
        folder,
        "utr_changes",
        lambda batch_df, batch_id: dashboard.apply(batch_df),
        pace,
    )
    return with_urgency(dashboard.table.read(), as_of).select(
        *output_cols, "retrieval_date", "Retrieval_Clas"
    )


def activation_spans(records_df: DataFrame, places_df: DataFrame) -> DataFrame:
    """Return the first and last release activation per mooring and calendar quarter.

    Activations within a quarter are less than 180 days apart, so intermediate ones can never raise or
    clear an alert. This bounds the output to a few rows per mooring and year, regardless of record count.
    """
    df = build_keyed_records(UTR, records_df, places_df).filter(
        f"unique_id IS NOT NULL AND {UTR.anchor_date} IS NOT NULL"
    )
    return _merge_spans(
        df.selectExpr(
            "unique_id", f"{UTR.anchor_date} AS first", f"{UTR.anchor_date} AS last"
        )
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    by_quarter = spans_df.groupBy(
        "unique_id", F.expr("trunc(date(first), 'quarter') AS quarter")
    )
    return by_quarter.agg(
        F.expr("min(first) AS first"), F.expr("max(last) AS last")
    ).drop("quarter")


def find_uncleared_activations(spans_df: DataFrame) -> DataFrame:
    """Return activations with no subsequent activation within 180 days. Each becomes an alert at ``due_at``."""
    window = Window.partitionBy("unique_id").orderBy("first")
    activations_df = _merge_spans(spans_df).select(
        "unique_id",
        F.col("last").alias("activated_at"),
        retrieval_date("last").alias("due_at"),
        F.lead("first").over(window).alias("cleared_at"),
    )
    return activations_df.filter("cleared_at IS NULL OR cleared_at > due_at")


def stream_overdue_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert for each release active for more than 180 days; later records clear or retract the alert.

    Alerts are written before they are due and filtered at read time, so they appear even if no new record arrives.
    """
    folder = resolve_target_folder(spark, target)
    export = Export(spark, source)
    places = stored_places(export, folder / "_overdue_alerts")
    key_input_cols = [UTR.service_group, *UTR.key_parts, *UTR.follow_ups]
    stream_df = export.stream(UTR.table, pace.max_files).select(
        "parentglobalid", UTR.anchor_date, *key_input_cols
    )
    bucket_key = ["unique_id"]
    alert_key = ["unique_id", "activated_at"]
    spans = BucketedTable(
        folder / "activation_spans",
        activation_spans(stream_df, places.nothing()).schema,
        bucket_key,
    )
    alerts = KeyedTable(
        folder / "overdue_alerts",
        find_uncleared_activations(spans.nothing()).schema,
        alert_key,
        by=bucket_key,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_spans_df = materialize(
            activation_spans(batch_df, places.read_for(batch_df))
        )
        append_batch({spans: new_spans_df}, batch_id)
        old_alerts_df = alerts.read_for(new_spans_df, exact=True)
        new_alerts_df = find_uncleared_activations(
            spans.read_for(new_spans_df, exact=True)
        )
        alerts.apply(diff_rows(old_alerts_df, new_alerts_df, alert_key), batch=batch_id)

    run_stream(stream_df, folder, "overdue_alerts", process_batch, pace)
    return alerts.read().filter(F.col("due_at") < timestamp_ntz_literal(as_of))
