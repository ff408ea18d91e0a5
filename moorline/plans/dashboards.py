"""Dashboard aggregates and worklists derived from the fleet's retrieval schedule."""

from datetime import datetime, timedelta
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.families import FAMILIES, UTR
from moorline.functions.geo import is_valid_position
from moorline.functions.rules import last_match
from moorline.functions.times import timestamp_ntz_literal
from moorline.operators.joins import union_by_name
from moorline.operators.latest import first_per_key
from moorline.operators.schedule import (
    DEFAULT_AS_OF,
    MOST_URGENT,
    PLANNING_DAYS,
    URGENCY_CLASSES,
    days_until_due,
    retrieval_date,
    with_urgency,
)
from moorline.plans.fleet import (
    DEPLOYMENT_KEY,
    fleet_schedule,
    read_keyed_records,
    schedule,
)
from moorline.schemas import FLEET_SCHEDULE
from moorline.sources.export import Export
from moorline.sources.scratch import resolve_target_folder
from moorline.sources.tables import Table

# Map grid cell size in degrees, at zoom levels 0, 1 and 2.
MAP_CELL_DEGREES = (8.0, 1.0, 0.125)

# Trial urgency rules in evaluation order, as (min days left inclusive, max days left exclusive, class).
TRIAL_URGENCY_RULES = ((28, None, 1), (14, 21, 3), (7, 14, 4), (1, 7, 5), (None, 1, 6))


def urgency_by_site(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count deployments per urgency class for each site and family, with site subtotals and a grand total."""
    count_conditions = {
        "deployments": "family IS NOT NULL",
        **{
            f"class_{urgency}": f"Retrieval_Clas = {urgency}"
            for urgency in sorted(URGENCY_CLASSES)
        },
        "unscheduled": "family IS NOT NULL AND Retrieval_Clas IS NULL",
        "overdue": "days_retrieval < 0",
    }
    # A rollup over empty input has no grand total, so add a placeholder row that affects no counts.
    padded = union_by_name(
        [fleet_schedule(spark, source, as_of), spark.range(0, 1, 1, 1).drop("id")]
    )
    totals = padded.rollup("site", "family").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'site_family' WHEN 1 THEN 'site' ELSE 'all' END AS level"
        ),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
        F.expr(
            "min(retrieval_date) FILTER (WHERE days_retrieval >= 0) AS next_retrieval"
        ),
    )
    filtered = totals.filter("deployments > 0 OR level = 'all'")
    return filtered.select(
        "level", "site", "family", *count_conditions, "next_retrieval"
    )


def next_due_per_site(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF, count: int = 10
) -> DataFrame:
    """Return two worklists per site: the ``count`` most overdue deployments and the ``count`` due next."""
    scheduled = fleet_schedule(spark, source, as_of).filter(
        "retrieval_date IS NOT NULL"
    )
    labeled = scheduled.withColumn(
        "worklist", F.expr("if(days_retrieval < 0, 'overdue', 'upcoming')")
    )
    worklist_key = ["site", "worklist"]
    top_n = first_per_key(
        labeled,
        worklist_key,
        ["retrieval_date", "family", "objectid"],
        count,
        "priority",
    )
    detail_cols = ["deployment", "service_group", "retrieval_date", "Retrieval_Clas"]
    return top_n.select(*worklist_key, "priority", *DEPLOYMENT_KEY, *detail_cols)


def service_group_due(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize when each service group's next trip is due and which deployments to retrieve within four weeks."""
    families_with_groups = [family for family in FAMILIES if family.service_group]
    fleet = schedule(read_keyed_records(spark, source, families_with_groups), as_of)
    is_due = F.col("retrieval_date") <= timestamp_ntz_literal(
        as_of + timedelta(days=PLANNING_DAYS)
    )
    return fleet.groupBy("site", "service_group").agg(
        F.count("*").alias("deployments"),
        F.min("retrieval_date").alias("first_retrieval"),
        F.max("retrieval_date").alias("last_retrieval"),
        F.max("Retrieval_Clas").alias("top_class"),
        F.count_if(is_due).alias("due"),
        F.sort_array(F.collect_set(F.when(is_due, F.col("deployment")))).alias(
            "due_names"
        ),
    )


def retrieval_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Count retrievals per site and week, by family and as a running total, for planning boat time."""
    scheduled = fleet_schedule(spark, source).filter("retrieval_date IS NOT NULL")
    week_start = F.expr(
        "date_sub(date(retrieval_date), weekday(date(retrieval_date))) AS week_start"
    )
    weekly_counts = scheduled.groupBy("site", week_start).agg(
        *(
            F.expr(f"count_if(family = '{family.name}') AS {family.name}_due")
            for family in FAMILIES
        ),
        F.expr("count(*) AS total_due"),
    )
    # Each window partition has one row per week, regardless of how many deployments the site has.
    running_window = Window.partitionBy("site").orderBy("week_start")
    return weekly_counts.withColumn(
        "running_due", F.sum("total_due").over(running_window)
    )


def dashboard_map_cells(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate deployment counts and urgency per map grid cell at each zoom level."""
    cell_sizes = ", ".join(f"{degrees}D" for degrees in MAP_CELL_DEGREES)
    located = fleet_schedule(spark, source, as_of).filter(is_valid_position())
    return (
        located.selectExpr("*", f"posexplode(array({cell_sizes})) AS (zoom, degrees)")
        .groupBy(
            "zoom",
            F.expr("int(floor(longitude / degrees)) AS cell_x"),
            F.expr("int(floor(latitude / degrees)) AS cell_y"),
        )
        .agg(
            F.expr("count(*) AS deployments"),
            F.expr(f"count_if(Retrieval_Clas = {MOST_URGENT}) AS urgent"),
            F.expr("max(Retrieval_Clas) AS top_class"),
            F.expr("min(retrieval_date) AS first_retrieval"),
        )
    )


def reclassify_schedule(table: Table, as_of: datetime) -> DataFrame:
    """Update a stored schedule's urgency to ``as_of`` without reading other data; return rows that changed class."""
    reclassified = with_urgency(
        table.read().withColumn("old_class", F.col("Retrieval_Clas")), as_of
    )
    table.replace(reclassified, as_of=as_of.isoformat())
    detail_cols = ["site", "deployment", "retrieval_date", "days_retrieval"]
    changed = reclassified.filter("old_class != Retrieval_Clas")
    return changed.selectExpr(
        *DEPLOYMENT_KEY, *detail_cols, "old_class", "Retrieval_Clas AS new_class"
    )


def urgency_escalations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days_ahead: int = 7,
) -> DataFrame:
    """Advance the stored schedule to ``days_ahead`` days after ``as_of`` and return rows that became more urgent.

    If the target has no schedule yet, it is first initialized with the schedule at ``as_of``.
    """
    table = Table(
        resolve_target_folder(spark, target) / "fleet_schedule", FLEET_SCHEDULE
    )
    if not table.exists():
        table.replace(fleet_schedule(spark, source, as_of), as_of=as_of.isoformat())
    return reclassify_schedule(table, as_of + timedelta(days=days_ahead))


def urgency_by_rules(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify every mooring record with the trial range rules instead of the standard urgency bins.

    The last matching rule wins. ``range_class`` combines the bounds of each range with AND, while
    ``rule_class`` uses OR to show how much that mistake distorts the classes.
    """
    days = F.col("days_retrieval")

    def classify(combine) -> Column:
        def range_condition(low: int | None, high: int | None) -> Column:
            if low is None:
                return days < high
            return days >= low if high is None else combine(days >= low, days < high)

        return last_match(
            [
                (range_condition(low, high), urgency)
                for low, high, urgency in TRIAL_URGENCY_RULES
            ]
        )

    records = (
        Export(spark, source)
        .read(UTR.table)
        .select("objectid", UTR.anchor_date)
        .distinct()
    )
    with_days = records.select(
        "objectid",
        days_until_due(retrieval_date(UTR.anchor_date), as_of).alias("days_retrieval"),
    )
    return with_days.withColumns(
        {"rule_class": classify(or_), "range_class": classify(and_)}
    )
