"""Historical analysis of deployments: version history, service intervals and position drift."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.functions.geo import distance_m, position, is_valid_position
from moorline.functions.times import timestamp_ntz_literal
from moorline.operators.latest import (
    aggregate_min_max_per_key,
    first_per_key,
    latest_per_key,
    recency,
)
from moorline.operators.schedule import (
    DEFAULT_AS_OF,
    SERVICE_INTERVAL_DAYS,
    retrieval_date,
)
from moorline.operators.sequence import with_sequence_number
from moorline.plans.fleet import (
    DEPLOYMENT_KEY,
    RECORD_KEY,
    deduplicate_records,
    read_keyed_records,
)
from moorline.sources.scratch import resolve_target_folder
from moorline.sources.tables import Table

SERVICE_KEY = [*DEPLOYMENT_KEY, "service_day"]


def deployment_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each record with its validity period (SCD Type 2) for point-in-time lookups.

    A version is valid from its edit time (inclusive) to the next version's edit time (exclusive).
    """
    records = deduplicate_records(
        read_keyed_records(spark, source),
        "unique_id",
        "editdate",
        "service_group",
        "anchor_date",
    )
    oldest_first = [F.isnull("editdate"), "editdate", "objectid"]
    ordered = with_sequence_number(
        records, DEPLOYMENT_KEY, oldest_first, carry=["editdate"]
    )
    versions = ordered.withColumn(
        "retrieval_date", retrieval_date("anchor_date")
    ).selectExpr(
        *RECORD_KEY,
        "unique_id",
        "number AS version",
        "editdate AS valid_from",
        "following.editdate AS valid_to",
        "following IS NULL AS is_current",
        "service_group",
        "retrieval_date",
    )
    table = Table(
        resolve_target_folder(spark, target) / "deployment_versions", versions.schema
    )
    table.replace(versions)
    return table.read()


def overdue_backlog_by_month(
    spark: SparkSession,
    source: str,
    as_of: datetime = DEFAULT_AS_OF,
    since: date = date(2019, 1, 1),
) -> DataFrame:
    """Count total, overdue and unscheduled deployments per site at the start of each month.

    To avoid expanding every deployment to one row per month, each record emits +1 when it becomes current
    and -1 when it is superseded. Running sums of these deltas give the monthly counts.
    """
    last_month = (as_of.year - since.year) * 12 + as_of.month - since.month

    def next_month_sql(time_expr: str) -> str:
        """Return SQL for the index of the first month starting strictly after ``time_expr`` (``since`` is month 0)."""
        return f"greatest(0, (year({time_expr}) - {since.year}) * 12 + month({time_expr}) - {since.month} + 1)"

    records = read_keyed_records(spark, source).filter(
        F.col("editdate") <= timestamp_ntz_literal(as_of)
    )
    with_start = records.withColumn(
        "start", F.expr(next_month_sql("editdate - INTERVAL 1 MICROSECOND"))
    )
    # Keep at most one row per deployment and month, which bounds the size of the window partitions below.
    monthly_latest = latest_per_key(
        with_start.filter(f"start <= {last_month}"), [*DEPLOYMENT_KEY, "start"]
    )
    periods = monthly_latest.withColumn(
        "due", retrieval_date("anchor_date")
    ).withColumns(
        {
            "stop": F.lead("start", default=last_month + 1).over(
                Window.partitionBy(*DEPLOYMENT_KEY).orderBy("start")
            ),
            "undated": F.expr("int(due IS NULL)"),
            "late_from": F.expr(
                f"if(due IS NULL, {last_month + 1}, greatest(start, {next_month_sql('due')}))"
            ),
        }
    )
    deltas = periods.selectExpr(
        "site",
        """stack(3, start, 1, 0, undated,
                    least(late_from, stop), 0, 1, 0,
                    stop, -1, -1, -undated) AS (step, deployments, overdue, unscheduled)""",
    )
    metrics = ["deployments", "overdue", "unscheduled"]
    net_deltas = (
        deltas.filter(f"step <= {last_month}")
        .groupBy("site", "step")
        .agg(*(F.sum(n).alias(n) for n in metrics))
    )
    site_window = Window.partitionBy("site").orderBy("step")
    totals = net_deltas.withColumns(
        {"next_step": F.lead("step", default=last_month + 1).over(site_window)}
        | {name: F.sum(name).over(site_window) for name in metrics}
    )
    months = totals.filter("deployments > 0").withColumn(
        "month", F.expr("explode(sequence(step, next_step - 1))")
    )
    return months.selectExpr(
        f"add_months(DATE '{since:%Y-%m}-01', month) AS month_start", "site", *metrics
    )


def with_service_day(records: DataFrame) -> DataFrame:
    """Drop undated records and add ``service_day``. Records sharing a deployment and day form one service."""
    return records.filter("deployment_date IS NOT NULL").withColumn(
        "service_day", F.to_date("deployment_date")
    )


def with_next_service(services: DataFrame) -> DataFrame:
    """Add ``next_day`` and ``interval_days`` to a DataFrame with one row per service.

    A plain window is safe from skew here: each partition has at most one row per calendar day.
    """
    next_day = F.lead("service_day").over(
        Window.partitionBy(*DEPLOYMENT_KEY).orderBy("service_day")
    )
    with_next_day = services.withColumn("next_day", next_day)
    return with_next_day.withColumn(
        "interval_days", F.datediff("next_day", "service_day")
    )


def service_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the days between consecutive services and flag gaps longer than the planned interval."""
    records = deduplicate_records(
        with_service_day(read_keyed_records(spark, source)),
        "unique_id",
        "service_day",
        "site",
    )
    services = aggregate_min_max_per_key(
        records,
        SERVICE_KEY,
        F.expr("max_by(site, objectid) AS site"),
        F.expr("count(*) AS records"),
    )
    return with_next_service(services).withColumn(
        "late", F.col("interval_days") > SERVICE_INTERVAL_DAYS
    )


def approx_interval_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 service intervals by family and year using a mergeable quantile sketch."""
    services = (
        with_service_day(read_keyed_records(spark, source))
        .select(*SERVICE_KEY)
        .distinct()
    )
    intervals = with_next_service(services).filter("interval_days IS NOT NULL")
    yearly_stats = intervals.groupBy(
        "family", F.year("service_day").alias("service_year")
    ).agg(
        F.expr("count(*) AS intervals"),
        F.expr(f"count_if(interval_days > {SERVICE_INTERVAL_DAYS}) AS late_intervals"),
        F.expr(
            "percentile_approx(interval_days, array(0.5, 0.9, 0.99), 1000) AS found"
        ),
    )
    return yearly_stats.selectExpr(
        "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
    )


def get_last_known_records(keyed_records: DataFrame) -> DataFrame:
    """Return each deployment's latest record overall and latest with a valid position, label or service group."""
    return aggregate_min_max_per_key(
        keyed_records,
        DEPLOYMENT_KEY,
        F.max(recency("site", "deployment", "anchor_date")).alias("current"),
        F.max(F.when(is_valid_position(), recency("latitude", "longitude"))).alias(
            "located"
        ),
        F.max(F.when(F.col("label") != "", recency("label"))).alias("labelled"),
        F.max(F.when(F.col("service_group") != "", recency("service_group"))).alias(
            "grouped"
        ),
    )


def last_known_values(spark: SparkSession, source: str) -> DataFrame:
    """Return each deployment's latest valid position, label and service group across all of its records."""
    return get_last_known_records(read_keyed_records(spark, source)).selectExpr(
        *DEPLOYMENT_KEY,
        "current.objectid",
        "located.latitude",
        "located.longitude",
        "located.objectid AS position_objectid",
        "labelled.label",
        "grouped.service_group",
    )


def get_modal_positions(records: DataFrame) -> DataFrame:
    """Return each deployment's most frequent 0.01-degree grid cell as ``usual``, if it occurs at least twice."""
    valid_records = records.filter("unique_id IS NOT NULL").filter(is_valid_position())
    grid_cell = F.expr(
        "struct(floor(latitude * 100) / 100D AS latitude, floor(longitude * 100) / 100D AS longitude)"
    )
    cell_counts = (
        valid_records.groupBy(*DEPLOYMENT_KEY, grid_cell.alias("usual"))
        .count()
        .filter("count > 1")
    )
    return first_per_key(cell_counts, DEPLOYMENT_KEY, [F.desc("count"), "usual"]).drop(
        "count"
    )


def position_drift(
    spark: SparkSession, source: str, tolerance_m: float = 500.0
) -> DataFrame:
    """Find services more than ``tolerance_m`` from the deployment's previous position.

    These indicate dragged anchors or mistyped coordinates.
    """
    valid_records = (
        read_keyed_records(spark, source)
        .filter("deployment_date IS NOT NULL")
        .filter(is_valid_position())
    )
    positions = deduplicate_records(
        valid_records, "unique_id", "deployment_date", "latitude", "longitude"
    )
    ordered = with_sequence_number(
        positions,
        DEPLOYMENT_KEY,
        ["deployment_date", "objectid"],
        ["objectid", "latitude", "longitude"],
    )
    distances = ordered.select(
        *RECORD_KEY,
        "unique_id",
        "deployment_date",
        F.expr("previous.objectid AS previous_objectid"),
        distance_m(F.col("previous"), position()).alias("distance_m"),
    )
    return distances.filter(F.col("distance_m") > tolerance_m)
