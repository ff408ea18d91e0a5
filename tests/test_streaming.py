"""Streaming results match batch results regardless of arrival order, restarts and failures."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moorline.schemas import INPUT_SCHEMAS
from moorline.sources.paths import SharedPath
from moorline.sources.tables import Versions
from moorline.streaming import intake, schedules
from moorline.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    buckets_opened,
    mooring,
    power_cut,
    get_reference_sql,
    visit,
)

RECORD_TABLES = ["utr_records", "gtp_records", "adcp_records", "ct_records"]

# Each entry lists a streaming job, its streaming source tables, and the tables to inject commit failures into.
STREAMS = [
    (intake.stream_export_load, ["survey_export"], ["quarantined_features"]),
    (intake.stream_sites, ["visits"], ["site_choices"]),
    (
        intake.stream_attach_visits,
        ["visits", "utr_records"],
        ["matched_records", "waiting_records"],
    ),
    (intake.stream_daily_submissions, ["visits"], ["daily_submissions"]),
    (schedules.stream_fleet_schedule, RECORD_TABLES, ["live_schedule"]),
    (schedules.stream_utr_changes, ["utr_changes"], ["ledger", "state"]),
    (schedules.stream_overdue_alerts, ["utr_records"], ["overdue_alerts"]),
]


class StreamingSourceFolder:
    """A source folder whose tables receive files one at a time."""

    def __init__(self, folder: Path, **initial_tables: list[dict]):
        self.source = str(folder)
        for table in INPUT_SCHEMAS:
            self.deliver(table, initial_tables.get(table, []))

    def deliver(self, table: str, rows: list[dict]) -> None:
        folder = Path(self.source) / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table, rows), folder / "_arriving")
        (folder / "_arriving").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def remove_last_checkpoint_commit(target: str) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(target).glob("_streams/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job, followed, victims", STREAMS, ids=[entry[0].__name__ for entry in STREAMS]
)
def test_matches_batch_despite_out_of_order_input_failures_and_restarts(
    spark, tmp_path, target, job, followed, victims
):
    tables = generate_edge_case_tables(seed=2)
    landing = StreamingSourceFolder(
        tmp_path / "source",
        **{name: rows for name, rows in tables.items() if name not in followed},
    )
    for table in followed:
        random.Random(7).shuffle(tables[table])

    def deliver_chunks(*chunk_indexes):
        for chunk_index in chunk_indexes:
            for table in followed:
                landing.deliver(table, tables[table][chunk_index::4])

    def run_stream():
        return job(spark, landing.source, target, pace=Pace(max_files=2))

    deliver_chunks(0)
    assert_matches_sql(run_stream(), landing.source, get_reference_sql(job))

    deliver_chunks(1, 2)
    for failing_table in victims:
        with power_cut(failing_table), pytest.raises(
            StreamingQueryException, match="PowerCut"
        ):
            run_stream()
    run_stream()

    remove_last_checkpoint_commit(target)
    deliver_chunks(3)
    assert_matches_sql(run_stream(), landing.source, get_reference_sql(job))
    assert not spark.streams.active


def test_unmatched_record_joins_late_visit_after_restart(spark, tmp_path, target):
    landing = StreamingSourceFolder(
        tmp_path / "source", utr_records=[mooring(1, parent=5)]
    )
    assert intake.stream_attach_visits(spark, landing.source, target).isEmpty()
    landing.deliver("visits", [visit(5)])
    assert_rows_equal(
        intake.stream_attach_visits(spark, landing.source, target).select(
            "objectid", "site"
        ),
        [(1, "BAY")],
    )


def test_still_unmatched_records_are_not_reread_or_rewritten(spark, tmp_path, target):
    unmatched_records = [mooring(n, parent=n) for n in range(100)]
    landing = StreamingSourceFolder(
        tmp_path / "source",
        visits=list(map(visit, range(100, 200))),
        utr_records=unmatched_records,
    )
    intake.stream_attach_visits(spark, landing.source, target)
    landing.deliver("visits", [visit(5)])
    with buckets_opened() as scanned_buckets:
        assert intake.stream_attach_visits(spark, landing.source, target).count() == 1
    assert (
        len(scanned_buckets["waiting_records"])
        == len(scanned_buckets["arrived_visits"])
        == 1
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(target, "waiting_records").rglob("*.parquet")
        )
        == 101
    )


@pytest.mark.parametrize(
    "job", [schedules.stream_fleet_schedule, schedules.stream_overdue_alerts]
)
def test_visits_are_written_once_and_batch_lookups_prune_buckets(
    spark, tmp_path, target, job
):
    landing = StreamingSourceFolder(
        tmp_path / "source", visits=list(map(visit, range(100)))
    )
    job(spark, landing.source, target)
    for n in (1, 2):
        landing.deliver(
            "utr_records",
            [mooring(n, str(n), acoustic_activation_date=datetime(2020, 1, 1))],
        )
        with buckets_opened() as scanned_buckets:
            assert job(spark, landing.source, target).count() == n
        assert len(scanned_buckets["visit_places"]) == 1
    assert len(list(Path(target).glob("*/visit_places/*.full"))) == 1


def test_daily_submissions_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path, target
):
    landing = StreamingSourceFolder(
        tmp_path / "source", visits=[visit(1, creationdate=datetime(2024, 1, 1))]
    )
    intake.stream_daily_submissions(spark, landing.source, target)
    assert (
        "RocksDBStateStoreProvider"
        in Path(target, "_streams/daily_submissions/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_file_with_old_modification_time_is_processed(spark, tmp_path, target):
    landing = StreamingSourceFolder(tmp_path / "source")
    intake.stream_sites(spark, landing.source, target)
    landing.deliver("visits", [visit(1, satellite_short="C", satellite_long="Cove")])
    os.utime(Path(landing.source) / "visits.parquet" / "1.parquet", (1e9, 1e9))
    assert_rows_equal(
        intake.stream_sites(spark, landing.source, target).select("label"), [("Cove",)]
    )


def test_overdue_alert_is_raised_then_cleared_then_retracted(spark, tmp_path, target):
    landing = StreamingSourceFolder(tmp_path / "source", visits=[visit(1)])
    start = datetime(2024, 1, 1)
    late = datetime(2024, 9, 1)
    on_time = datetime(2024, 6, 29)

    def process_activation(object_id, activated_at, as_of=datetime(2024, 10, 1)):
        landing.deliver(
            "utr_records", [mooring(object_id, acoustic_activation_date=activated_at)]
        )
        return schedules.stream_overdue_alerts(
            spark, landing.source, target, as_of
        ).select("activated_at", "cleared_at")

    assert_rows_equal(process_activation(1, start, as_of=on_time), [])
    assert_rows_equal(
        schedules.stream_overdue_alerts(spark, landing.source, target).select(
            "cleared_at"
        ),
        [(None,)],
    )
    assert_rows_equal(process_activation(2, late), [(start, late)])
    assert_rows_equal(process_activation(3, on_time), [])


def test_long_running_stream_starts_on_empty_folder_and_picks_up_new_files(
    spark, tmp_path, target
):
    (tmp_path / "visits.parquet").mkdir()
    pq.write_table(make_arrow_table("site_list", []), tmp_path / "site_list.parquet")
    pq.write_table(
        make_arrow_table(
            "visits", [visit(1, satellite_short="C", satellite_long="Cove")]
        ),
        tmp_path / "form",
    )

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            intake.stream_sites,
            spark,
            str(tmp_path),
            target,
            Pace(every="200 milliseconds"),
        )
        try:
            wait_until(lambda: spark.streams.active)
            (tmp_path / "form").rename(tmp_path / "visits.parquet" / "form.parquet")
            wait_until(
                lambda: Versions(SharedPath(spark, target) / "site_choices").has_batch(
                    0
                )
            )
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result(), [("C", "Cove", "survey")])
