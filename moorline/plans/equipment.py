"""Track loggers, releases, beacons and sensors across deployments."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.families import EQUIPMENT_KINDS, FAMILIES, UTR
from moorline.functions.text import equipment_code
from moorline.operators.components import with_component
from moorline.operators.joins import null_safe_join, union_by_name
from moorline.operators.latest import aggregate_min_max_per_key, latest_per_key, recency
from moorline.operators.schedule import DEFAULT_AS_OF
from moorline.plans.fleet import (
    DEPLOYMENT_KEY,
    RECORD_KEY,
    deduplicate_records,
    read_keyed_records,
)
from moorline.plans.history import SERVICE_KEY, with_next_service, with_service_day
from moorline.schemas import LOGGER_SLOTS
from moorline.sources.scratch import materialize

ITEM_KEY = ["kind", "code"]

_ALL_LOGGER_SLOTS = [slot for slot, kind in EQUIPMENT_KINDS.items() if kind == "logger"]
_LOGGER_FAMILIES = [
    family for family in FAMILIES if "logger" in family.equipment.values()
]


def _normalize_equipment_codes(records: DataFrame) -> DataFrame:
    return records.withColumns({slot: equipment_code(slot) for slot in EQUIPMENT_KINDS})


def _explode_equipment_items(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per record and equipment item, deduplicating items that appear in multiple slots."""
    item_structs = ", ".join(
        f"struct('{kind}' AS kind, {slot} AS code)"
        for slot, kind in EQUIPMENT_KINDS.items()
    )
    exploded = _normalize_equipment_codes(records).selectExpr(
        *keep_cols, f"inline(array_distinct(array({item_structs})))"
    )
    return exploded.filter("code IS NOT NULL")


def _equipment_code_array(slots: list[str] | tuple[str, ...]) -> Column:
    return F.array_compact(F.array(*map(equipment_code, slots)))


def equipment_usage(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot equipment slots to one row per use, so that a data download can be matched to its deployment."""
    detail_cols = ["unique_id", "site", "deployment_date", "editdate"]
    records = deduplicate_records(
        read_keyed_records(spark, source), *detail_cols, *EQUIPMENT_KINDS
    )
    stack_args = ", ".join(
        f"'{slot}', '{kind}', {slot}" for slot, kind in EQUIPMENT_KINDS.items()
    )
    unpivot_expr = f"stack({len(EQUIPMENT_KINDS)}, {stack_args}) AS (slot, kind, code)"
    return (
        _normalize_equipment_codes(records)
        .selectExpr(*RECORD_KEY, unpivot_expr, *detail_cols)
        .filter("code IS NOT NULL")
    )


def equipment_whereabouts(spark: SparkSession, source: str) -> DataFrame:
    """Build the equipment inventory: each item's usage counts, last deployment and whether it is still deployed."""
    detail_cols = ["unique_id", "site", "deployment_date", "editdate"]
    records = deduplicate_records(
        read_keyed_records(spark, source), *detail_cols, *EQUIPMENT_KINDS
    )
    usage_by_deployment = aggregate_min_max_per_key(
        _explode_equipment_items(records, *RECORD_KEY, *detail_cols),
        [*ITEM_KEY, *DEPLOYMENT_KEY],
        F.expr("count(*) AS records"),
        F.expr("min(deployment_date) AS first_deployed"),
        F.max(recency("unique_id", "site", ties=RECORD_KEY)).alias("last"),
    )
    inventory = aggregate_min_max_per_key(
        usage_by_deployment,
        ITEM_KEY,
        F.expr("sum(records) AS records"),
        F.expr("count(*) AS deployments"),
        F.expr("min(first_deployed) AS first_deployed"),
        F.expr("max(last) AS last"),
    )
    inventory = inventory.selectExpr(
        "* EXCEPT (last)", "last.family", "last.unique_id", "last.site", "last.objectid"
    )
    current = latest_per_key(records, DEPLOYMENT_KEY).selectExpr(
        *RECORD_KEY, "true AS still_out"
    )
    return null_safe_join(inventory, current, RECORD_KEY, "left").na.fill(
        {"still_out": False}
    )


def double_booked_equipment(spark: SparkSession, source: str) -> DataFrame:
    """Return items currently assigned to multiple deployments, with one row per item and deployment."""
    current = latest_per_key(read_keyed_records(spark, source), DEPLOYMENT_KEY)
    detail_cols = [*DEPLOYMENT_KEY, "site", "objectid", "deployment_date"]
    assignments = materialize(_explode_equipment_items(current, *detail_cols))
    conflicts = (
        assignments.groupBy(*ITEM_KEY)
        .agg(F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    return null_safe_join(assignments, conflicts, ITEM_KEY).select(
        *ITEM_KEY, *detail_cols, "holders"
    )


def logger_days_deployed(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the number of days each logger was deployed, for planning battery changes and calibration.

    A logger is deployed from one service until that deployment's next service. Overlapping intervals are merged.
    """
    as_of_sql = f"DATE '{as_of.date()}'"
    past_records = with_service_day(
        read_keyed_records(spark, source, _LOGGER_FAMILIES)
    ).filter(f"service_day < {as_of_sql}")
    installed_loggers = materialize(
        past_records.select(
            *SERVICE_KEY, _equipment_code_array(_ALL_LOGGER_SLOTS).alias("codes")
        )
    )
    services = with_next_service(installed_loggers.select(*SERVICE_KEY).distinct())
    intervals = (
        null_safe_join(installed_loggers, services, SERVICE_KEY)
        .selectExpr(
            "explode(codes) AS code",
            "service_day",
            f"coalesce(next_day, {as_of_sql}) AS ends",
        )
        .groupBy("code", "service_day")
        .agg(F.max("ends").alias("ends"))
    )
    # Each logger now has at most one interval per start day, so window partitions are small.
    logger_window = Window.partitionBy("code").orderBy("service_day")
    previous_max_end = F.max("ends").over(
        logger_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = intervals.withColumn(
        "after_break", F.col("service_day") > previous_max_end
    )
    merged_intervals = (
        with_gap_flag.withColumn("spell", F.count_if("after_break").over(logger_window))
        .groupBy("code", "spell")
        .agg(F.min("service_day").alias("begins"), F.max("ends").alias("ends"))
    )
    return merged_intervals.groupBy("code").agg(
        F.expr("sum(datediff(ends, begins)) AS days_out"),
        F.expr("count(*) AS spells"),
        F.expr("bigint(max(datediff(ends, begins))) AS longest_spell"),
        F.expr("min(begins) AS first_day"),
        F.expr("date_sub(max(ends), 1) AS last_day"),
    )


def approx_distinct_loggers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct loggers used per site and year, per site, and overall.

    Codes are aggregated into one HyperLogLog sketch per site and year, and the higher rollup levels merge
    sketches, so the distinct count does not shuffle individual codes. The standard error is below 1%.
    """
    dated_records = read_keyed_records(spark, source, _LOGGER_FAMILIES).filter(
        "deployment_date IS NOT NULL"
    )
    with_year = dated_records.withColumn("deployment_year", F.year("deployment_date"))
    records = deduplicate_records(
        with_year, "site", "deployment_year", *_ALL_LOGGER_SLOTS
    )
    usage = records.select(
        "site",
        "deployment_year",
        F.explode(_equipment_code_array(_ALL_LOGGER_SLOTS)).alias("code"),
    )
    sketches = usage.groupBy("site", "deployment_year").agg(
        F.expr("count(*) AS uses"), F.expr("hll_sketch_agg(code, 14) AS sketch")
    )
    # A rollup over empty input has no grand total, so add a placeholder row that affects no counts.
    rollup = union_by_name([sketches, spark.range(0, 1, 1, 1).toDF("uses")]).rollup(
        "site", "deployment_year"
    )
    totals = rollup.agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'site_year' WHEN 1 THEN 'site' ELSE 'all' END AS level"
        ),
        F.expr("sum(uses) AS uses"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS loggers"),
    )
    return totals.filter("uses > 0 OR level = 'all'").select(
        "level", "site", "deployment_year", "uses", "loggers"
    )


def build_alias_edges(logger_sets: DataFrame, min_shared_loggers: int) -> DataFrame:
    """Build edges between ids whose records share enough loggers at the same site and deployment time.

    Records have at least ``min_shared_loggers`` codes in common exactly when they share a subset of that
    size, and seven slots give at most 35 subsets. Linking each id to the lowest id with the same subset,
    rather than pairwise, yields the same connected components with a linear number of edges.
    """
    code_key, subset_key = (
        ["site", "deployment_date", column] for column in ("code", "subset")
    )

    def find_shared_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        id_bounds = aggregate_min_max_per_key(
            df, keys, F.min("unique_id").alias("a"), F.max("unique_id").alias("z")
        )
        return id_bounds.filter("a != z")

    # Most records share no logger with another id, so filter them out before generating subsets.
    eligible = logger_sets.filter(
        f"deployment_date IS NOT NULL AND size(codes) >= {min_shared_loggers}"
    )
    # Prefix filtering: the lowest shared code cannot be among a record's last min_shared_loggers - 1 sorted codes.
    prefix_codes = eligible.withColumn(
        "code",
        F.expr(f"explode(slice(codes, 1, size(codes) - {min_shared_loggers - 1}))"),
    )
    candidates = (
        null_safe_join(
            prefix_codes,
            find_shared_keys(prefix_codes, code_key),
            code_key,
            "left_semi",
        )
        .select(*logger_sets.columns)
        .distinct()
    )
    index_arrays = ", ".join(
        f"array({', '.join(map(str, indices))})"
        for indices in combinations(range(len(LOGGER_SLOTS)), min_shared_loggers)
    )
    exploded = materialize(candidates).withColumn(
        "pick", F.expr(f"explode(array({index_arrays}))")
    )
    subset = F.expr("transform(pick, place -> codes[place])")
    subsets = exploded.filter("array_max(pick) < size(codes)").withColumn(
        "subset", subset
    )
    # Spark's size estimate ignores the explode into subsets, so force a sort-merge join to prevent a broadcast.
    min_ids = find_shared_keys(subsets, subset_key).hint("merge")
    return null_safe_join(subsets, min_ids, subset_key).selectExpr(
        "a", "unique_id AS b"
    )


def mooring_alias_groups(
    spark: SparkSession, source: str, min_shared_loggers: int = 3
) -> DataFrame:
    """Group ids that refer to the same physical mooring, using connected components to follow chains of renames."""
    codes = F.sort_array(F.array_distinct(_equipment_code_array(LOGGER_SLOTS))).alias(
        "codes"
    )
    records = read_keyed_records(spark, source, [UTR])
    logger_sets = materialize(
        records.select("unique_id", "site", "deployment_date", codes)
    )
    edges = build_alias_edges(logger_sets, min_shared_loggers)
    members = materialize(
        with_component(logger_sets.select("unique_id").distinct(), "unique_id", edges)
    )
    groups = members.groupBy("component").agg(
        F.expr("min(unique_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return null_safe_join(members, groups, ["component"]).drop("component")
