from datetime import datetime

import pytest

from moorline.plans import changes_sql
from moorline.plans.changes import (
    MooringState,
    incremental_utr_refresh,
    merge_utr_changes,
)
from moorline.plans.fleet_sql import FLEET_SCHEDULE
from moorline.plans.site_changes import StoredSchedule
from moorline.sources.buckets import BUCKETS_CONF_KEY
from moorline.sources.export import Export
from moorline.sources.paths import SharedPath
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    PowerCut,
    assert_matches_sql,
    assert_rows_equal,
    buckets_opened,
    make_df,
    mooring,
    power_cut,
    make_record,
    settings,
    visit,
    write_export,
)

CORRECTIONS_SCHEMA = "globalid string, site string"


def make_change(change_id, change_type, record):
    return record | {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": datetime(2025, 1, 5),
    }


def edited(record_id, name, year, **columns):
    return mooring(record_id, name, editdate=datetime(year, 1, 1), **columns)


def read_stored_state(spark, source, target):
    return MooringState(
        SharedPath(spark, target) / "utr_current", Export(spark, source)
    ).table.read()


def test_merge_is_idempotent_and_failed_merge_leaves_table_unchanged(
    spark, awkward, empty, tmp_path, target
):
    merge_utr_changes(spark, awkward, target)
    assert_matches_sql(
        merge_utr_changes(spark, awkward, target),
        awkward,
        changes_sql.MERGE_UTR_CHANGES,
    )

    next_source = write_export(
        tmp_path / "more", utr_changes=[make_change(900, "add", mooring(900))]
    )
    with power_cut("utr_ledger"), pytest.raises(PowerCut):
        merge_utr_changes(spark, next_source, target)
    assert_matches_sql(
        merge_utr_changes(spark, empty, target), awkward, changes_sql.MERGE_UTR_CHANGES
    )


def test_late_arriving_older_change_does_not_undo_delete(spark, tmp_path, target):
    first_source = write_export(
        tmp_path / "a",
        utr_records=[mooring(1)],
        utr_changes=[make_change(7, "delete", mooring(1))],
    )
    late_source = write_export(
        tmp_path / "b",
        utr_changes=[
            make_change(6, "update", mooring(1)),
            make_change(5, "add", mooring(2)),
        ],
    )
    merge_utr_changes(spark, first_source, target)
    assert_rows_equal(
        merge_utr_changes(spark, late_source, target).select("objectid"), [(2,)]
    )


def test_stored_state_matches_full_rebuild(spark, awkward, target):
    incremental_utr_refresh(spark, awkward, target)
    assert_matches_sql(
        read_stored_state(spark, awkward, target),
        awkward,
        changes_sql.CHANGED_UTR_CURRENT,
    )
    assert incremental_utr_refresh(spark, awkward, target).isEmpty()


def test_falls_back_to_older_record_after_delete_rename_or_missing_visit(
    spark, tmp_path
):
    source = write_export(
        tmp_path,
        visits=[visit(1)],
        utr_records=[
            edited(1, "A", 2020),
            edited(2, "A", 2021),
            edited(3, "B", 2020),
            edited(4, "D", 2020),
        ]
        + [edited(5, "D", 2021), edited(6, "E", 2021), edited(7, "F", 2021)],
        utr_changes=[
            make_change(1, "delete", {"objectid": 2, "globalid": "r2"}),
            make_change(2, "update", edited(3, None, 2020)),
            make_change(3, "update", edited(5, "D", 2021, parent=99)),
            make_change(4, "update", edited(6, "E", 2021, station="Relabelled")),
            make_change(
                5, "update", edited(7, "F", 2021, notes="not part of the state")
            ),
        ],
    )
    assert_rows_equal(
        incremental_utr_refresh(spark, source),
        [
            ("mooring_BAY_A_30m", "update", 2, 1),
            ("mooring_BAY_B_30m", "delete", 3, None),
            (None, "insert", None, 3),
            ("mooring_BAY_D_30m", "update", 5, 4),
            ("mooring_BAY_E_30m", "update", 6, 6),
        ],
    )


@pytest.mark.parametrize("victim", ["ledger", "members", "state"])
def test_recovers_from_crash_between_commits_when_record_changes_again(
    spark, tmp_path, target, victim
):
    tables = {
        "visits": [visit(1)],
        "utr_records": [edited(1, "A", 2020), edited(2, "A", 2021)],
    }
    renames = [
        make_change(1, "update", edited(2, "B", 2021)),
        make_change(2, "update", edited(2, "C", 2021)),
    ]
    incremental_utr_refresh(spark, write_export(tmp_path / "none", **tables), target)
    with power_cut(victim), pytest.raises(PowerCut):
        incremental_utr_refresh(
            spark,
            write_export(tmp_path / "one", **tables, utr_changes=renames[:1]),
            target,
        )
    final_source = write_export(tmp_path / "both", **tables, utr_changes=renames)
    incremental_utr_refresh(spark, final_source, target)
    assert_matches_sql(
        read_stored_state(spark, final_source, target),
        final_source,
        changes_sql.CHANGED_UTR_CURRENT,
    )


def test_small_batch_reads_only_affected_buckets(spark, tmp_path, target):
    records = [
        edited(n, f"M{n % 300}", 2000 + n // 300, parent=n % 300) for n in range(900)
    ]
    export = Export(
        spark,
        write_export(
            tmp_path / "all", visits=list(map(visit, range(300))), utr_records=records
        ),
    )
    batch_source = write_export(
        tmp_path / "batch",
        utr_changes=[make_change(1, "update", edited(607, "New", 2024, parent=7))],
    )
    with settings(spark, {BUCKETS_CONF_KEY: "32"}):
        MooringState(SharedPath(spark, target), export)
    with buckets_opened() as opened:
        changes_df = MooringState(SharedPath(spark, target), export).apply(
            Export(spark, batch_source).read("utr_changes")
        )
    assert_rows_equal(
        changes_df.selectExpr("old.objectid AS old", "new.objectid AS new"),
        [(607, 307), (None, 607)],
    )
    bucket_counts = {table: len(buckets) for table, buckets in opened.items()}
    assert bucket_counts == {"ledger": 1, "visit_places": 1, "state": 2, "members": 1}


def test_site_correction_propagates_to_all_records_of_visit(spark, export, target):
    source = export(
        visits=[visit(1), visit(2), visit(3, None)],
        utr_records=[
            edited(1, "A", 2020),
            edited(2, "A", 2021, parent=2),
            edited(3, "B", 2020, parent=3),
        ],
        gtp_records=[
            make_record(
                1,
                parent=2,
                gtp_deployment="Pool",
                gtp_deployment_date=datetime(2024, 1, 1),
            )
        ],
    )
    schedule = StoredSchedule(spark, source, SharedPath(spark, target))
    batch_df = make_df(
        spark,
        [("v1", "BAY"), ("v2", "COVE"), ("v2", "COVE"), ("v3", "BAY"), ("v9", "X")],
        CORRECTIONS_SCHEMA,
    )
    assert_rows_equal(
        schedule.correct_sites(batch_df),
        [
            ("utr", "mooring_BAY_A_30m", "update", 2, 1, "BAY", None),
            ("utr", "mooring_COVE_A_30m", "insert", None, 2, "COVE", None),
            ("utr", "mooring_BAY_B_30m", "insert", None, 3, "BAY", None),
            ("gtp", "mooring_BAY_Pool", "delete", 1, None, None, None),
            (
                "gtp",
                "mooring_COVE_Pool",
                "insert",
                None,
                1,
                "COVE",
                datetime(2024, 6, 29),
            ),
        ],
    )
    assert schedule.correct_sites(batch_df).isEmpty()


def test_schedule_matches_full_rebuild_after_crash_and_further_corrections(
    spark, awkward, tmp_path, target
):
    first = {f"v{n}": "ELSEWHERE" for n in range(1, 30)}
    second = {f"v{n}": (None, "BAY")[n % 2] for n in range(20, 45)}
    schedule = StoredSchedule(spark, awkward, SharedPath(spark, target))
    with power_cut("schedule"), pytest.raises(PowerCut):
        schedule.correct_sites(make_df(spark, list(first.items()), CORRECTIONS_SCHEMA))
    schedule.correct_sites(make_df(spark, list(second.items()), CORRECTIONS_SCHEMA))

    tables = generate_edge_case_tables(seed=1)
    tables["visits"] = [
        row | {"site": (first | second).get(row["globalid"], row["site"])}
        for row in tables["visits"]
    ]
    assert_matches_sql(
        schedule.read(datetime(2025, 1, 1)),
        write_export(tmp_path / "after", **tables),
        FLEET_SCHEDULE,
    )
