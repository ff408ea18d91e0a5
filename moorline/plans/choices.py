"""Audit the form's choice lists to check that each deployment is selectable and unambiguous."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.families import ADCP
from moorline.functions.text import empty_as_null, normalize_name
from moorline.operators.joins import null_safe_join, salted_join, union_by_name
from moorline.operators.latest import latest_per_key
from moorline.operators.lookups import merge_lookup
from moorline.operators.spelling import find_one_edit_pairs
from moorline.plans.current import read_current
from moorline.plans.fleet import DEPLOYMENT_KEY, fleet_schedule, read_records
from moorline.plans.publishing import OUTPUTS, get_registered_sites
from moorline.sources.export import Export
from moorline.sources.scratch import materialize


def _build_site_choices(spark: SparkSession, source: str) -> DataFrame:
    site_list_df, visits_df = Export(spark, source).read_all("site_list", "visits")
    return merge_lookup(site_list_df, get_registered_sites(visits_df))


def choice_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return names that appear more than once in a choice list with different labels or parents."""
    deployments_df = latest_per_key(
        read_records(spark, source), DEPLOYMENT_KEY
    ).selectExpr(
        "family || '_deployments' AS list_name",
        "deployment AS name",
        "label",
        f"if(family = '{ADCP.name}', site, service_group) AS parent",
    )
    sites_df = _build_site_choices(spark, source).withColumn(
        "list_name", F.lit("sites")
    )
    entries_df = (
        union_by_name([deployments_df, sites_df]).filter("name IS NOT NULL").distinct()
    )
    name_counts_df = entries_df.groupBy("list_name", "name").agg(
        F.expr("count(*) AS entries"),
        F.expr("sort_array(collect_set(label)) AS labels"),
        F.expr("sort_array(collect_set(parent)) AS parents"),
    )
    return name_counts_df.filter("entries > 1")


def choice_cascade(spark: SparkSession, source: str) -> DataFrame:
    """Check that each deployment is reachable through the cascading select of site, service group and name."""
    path_cols = ["family", "site", "service_group", "deployment"]
    fleet_df = materialize(
        fleet_schedule(spark, source).select("unique_id", *path_cols)
    )
    duplicate_paths_df = (
        fleet_df.groupBy(*path_cols)
        .count()
        .filter("count > 1")
        .selectExpr(*path_cols, "true AS shared")
    )
    sites_df = (
        _build_site_choices(spark, source)
        .groupBy(F.col("name").alias("site"))
        .agg(F.min("label").alias("site_label"), F.lit(True).alias("listed"))
    )
    joined_df = null_safe_join(
        null_safe_join(fleet_df, duplicate_paths_df, path_cols, "left"),
        sites_df,
        ["site"],
        "left",
    )
    status_sql = f"""CASE WHEN listed IS NULL THEN 'unknown_site'
                      WHEN family != '{ADCP.name}' AND coalesce(service_group, '') = '' THEN 'no_group'
                      WHEN shared THEN 'ambiguous'
                      ELSE 'ok' END AS status"""
    return joined_df.selectExpr(
        *DEPLOYMENT_KEY, "site", "site_label", "service_group", "deployment", status_sql
    )


def adcp_list_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return the entries that publishing the profiler list would add, drop or relabel, as a dry run."""
    entry_cols = ["name", "label", "sites"]
    station_cols = ["name", "sites"]
    new_df = (
        OUTPUTS["adcp_deployments"]
        .derive(read_current(spark, source, ADCP))
        .withColumn("in_new", F.lit(True))
    )
    old_df = Export(spark, source).read("adcp_list").withColumn("in_old", F.lit(True))
    combined_df = union_by_name([new_df, old_df]).withColumns(
        {name: empty_as_null(name) for name in entry_cols}
    )
    entries_df = combined_df.groupBy(*entry_cols).agg(
        F.expr("count(in_new) > 0 AS in_new"), F.expr("count(in_old) > 0 AS in_old")
    )
    stations_df = entries_df.groupBy(*station_cols).agg(
        F.expr("any(in_new) AND any(in_old) AS station_stays")
    )
    difference_sql = """CASE WHEN in_new THEN if(station_stays, 'new_label', 'added')
                         ELSE if(station_stays, 'old_label', 'dropped') END AS difference"""
    return null_safe_join(
        entries_df.filter("in_new != in_old"), stations_df, station_cols
    ).selectExpr(*entry_cols, difference_sql)


def name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Return name pairs in the same site and family that are at most one edit apart, ignoring case and punctuation."""
    group_cols = ["family", "site"]
    distinct_df = (
        fleet_schedule(spark, source).select(*group_cols, "deployment").distinct()
    )
    names_df = materialize(
        distinct_df.withColumn("word", normalize_name("deployment")).filter(
            "word != ''"
        )
    )
    left_df = names_df.toDF(*group_cols, "a", "word_a")
    right_df = names_df.toDF(*group_cols, "b", "word_b")

    exact_matches_df = salted_join(
        left_df,
        right_df.withColumnRenamed("word_b", "word_a"),
        [*group_cols, "word_a"],
        "a",
    ).filter("a < b")
    # Salt both joins, since many names may normalize to either word of a pair.
    left_matches_df = materialize(
        salted_join(
            left_df,
            find_one_edit_pairs(names_df, "word", group_cols),
            [*group_cols, "word_a"],
            "a",
        )
    )
    fuzzy_matches_df = salted_join(
        left_matches_df, right_df, [*group_cols, "word_b"], "a"
    )
    return union_by_name(
        pairs_df.selectExpr(
            *group_cols,
            "least(a, b) AS name_a",
            "greatest(a, b) AS name_b",
            f"{edit_distance} AS distance",
        )
        for edit_distance, pairs_df in enumerate([exact_matches_df, fuzzy_matches_df])
    )
