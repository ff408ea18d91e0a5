"""Tests for query plan properties that matter only on large or skewed tables."""

import random
import re

import pytest
from pyspark.sql import functions as F

from moorline.families import GTP
from moorline.operators.joins import null_safe_join, salted_join
from moorline.operators.sequence import with_sequence_number
from moorline.plans.current import build_keyed_records, utr_current, visit_places
from moorline.plans.dashboards import retrieval_calendar
from moorline.plans.steps import site_offers
from moorline.sources.buckets import BucketedTable
from moorline.sources.export import Export
from moorline.sources.paths import SharedPath
from tests.helpers import LARGE_DATA_CONF, get_final_plan, settings, write_export

ROW_COUNT = 120_000

# AQE splits skewed partitions above 256 MB by default; lower the threshold to a few kilobytes for test data.
LOW_SKEW_THRESHOLD_CONF = LARGE_DATA_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
}


@pytest.fixture
def half_under_one_key(spark):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        yield spark.range(0, ROW_COUNT, 1, 16).selectExpr(
            "id", "if(id % 2 = 0, 'hot', string(id)) AS key"
        )


def largest_task_share(df) -> float:
    """Return the row count of the largest task in the final stage as a fraction of ROW_COUNT."""
    task_counts = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .column("task")
        .value_counts()
    )
    return max(task_counts.field("counts").to_pylist()) / ROW_COUNT


def test_sequence_numbering_distributes_hot_key_across_tasks(half_under_one_key):
    assert (
        largest_task_share(
            with_sequence_number(half_under_one_key, ["key"], ["id"], ["id"])
        )
        < 0.2
    )


def test_join_to_aggregate_distributes_hot_key_across_tasks(half_under_one_key):
    totals_df = half_under_one_key.groupBy("key").count()
    assert (
        largest_task_share(null_safe_join(half_under_one_key, totals_df, ["key"])) < 0.1
    )


def test_visit_join_distributes_hot_key_across_tasks(half_under_one_key):
    record_columns = [GTP.deployment, GTP.service_group, *GTP.follow_ups]
    records_df = half_under_one_key.selectExpr(
        "key AS parentglobalid", *(f"string(id) AS {name}" for name in record_columns)
    )
    visit_columns = ["site", "cmp_type", "satellite_short"]
    visits_df = half_under_one_key.selectExpr(
        "key AS globalid", *(f"upper(key) AS {name}" for name in visit_columns)
    )
    joined_df = build_keyed_records(GTP, records_df, visit_places(visits_df))
    assert joined_df.count() == ROW_COUNT
    assert largest_task_share(joined_df) < 0.1


def test_salted_join_distributes_high_fanout_key_across_tasks(spark):
    left_df = spark.range(ROW_COUNT // 100).selectExpr("id", "least(id, 0) AS key")
    right_df = spark.range(100).selectExpr("id AS partner", "least(id, 0) AS key")
    joined_df = salted_join(left_df, right_df, ["key"], "id", block_size=10)
    assert joined_df.distinct().count() == joined_df.count() == ROW_COUNT
    assert largest_task_share(joined_df) < 0.25


def test_single_raw_file_is_partitioned_across_all_cores(spark, tmp_path):
    rng = random.Random(1)
    lines = [
        {"line_id": n, "layer": "utr", "feature_json": rng.randbytes(500).hex()}
        for n in range(2000)
    ]
    export = Export(spark, write_export(tmp_path, survey_export=lines))
    partition_ids = (
        export.read("survey_export").select(F.spark_partition_id()).toArrow().column(0)
    )
    assert len(partition_ids) == len(lines)
    assert len(partition_ids.unique()) == spark.sparkContext.defaultParallelism


def test_batch_is_broadcast_only_below_size_threshold(
    spark, half_under_one_key, target
):
    table = BucketedTable(SharedPath(spark, target), half_under_one_key.schema, ["id"])
    table.replace(half_under_one_key)
    filtered_df = table.read_for(
        half_under_one_key.selectExpr("id % 10 AS id"), max_bytes=1000
    )
    plan = get_final_plan(filtered_df)
    assert filtered_df.count() == 10
    assert (
        plan.index("BroadcastHashJoin")
        < plan.index("FileScan")
        < plan.index("Exchange")
    ), "the table must stay put"
    unfiltered_df = table.read_for(half_under_one_key, max_bytes=1000)
    assert (
        "Broadcast" not in get_final_plan(unfiltered_df)
        and unfiltered_df.count() == ROW_COUNT
    )
    exact_df = table.read_for(
        half_under_one_key.filter("id < 500"), exact=True, max_bytes=1000
    )
    assert "Broadcast" not in get_final_plan(exact_df) and exact_df.count() == 500


def test_older_records_are_dropped_before_shuffle(spark, typical):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(utr_current(spark, typical))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "Broadcast" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, typical):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        read_schemas = " ".join(
            re.findall(
                r"ReadSchema: \S+", get_final_plan(retrieval_calendar(spark, typical))
            )
        )
        utr_current_plan = get_final_plan(utr_current(spark, typical))
        site_offers_plan = get_final_plan(site_offers(spark, typical))
    assert "acoustic_activation_date" in read_schemas
    assert not re.search("notes|hobo|latitude|creator|station", read_schemas)
    assert "PushedFilters: [IsNotNull(parentglobalid)]" in utr_current_plan
    assert (
        "ReadSchema: struct<satellite_short:string,satellite_long:string>"
        in site_offers_plan
    )
