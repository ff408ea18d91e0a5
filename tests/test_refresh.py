"""Tests for the outputs of the publishing jobs, including interrupted and repeated runs."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from moorline.plans import publishing, publishing_sql, steps
from moorline.plans.publishing import LAYERS, get_published_table
from moorline.plans.refresh import OUTPUT_NAMES, full_refresh, refresh
from moorline.plans.republishing import republish_in_place
from moorline.schemas import MissingColumnsError
from moorline.sources.csv import read_csv
from moorline.sources.paths import SharedPath
from tests.helpers import (
    LARGE_DATA_CONF,
    PowerCut,
    assert_rows_equal,
    mooring,
    power_cut,
    make_record,
    rows_of,
    run_sql,
    settings,
    visit,
    write_export,
)

AS_OF = datetime(2025, 1, 1)

SCHEDULE_HEADER = "deployment_date,retrieval_date,days_retrieval,Retrieval_Clas"

# CSV headers expected by the survey form and the dashboards.
HEADERS = {
    "sites": "name,label",
    "utr_service_groups": "name,label,sites",
    "utr_deployments": "name,label,utr_service_group",
    "utr_details": "utr_deployments,deployment_longname,UTR_array_type,latitude,longitude,"
    + "".join(f"HOBO_Pos_{position}," for position in range(1, 8))
    + f"Accoustic_release_code,Acoustic_activation_date,{SCHEDULE_HEADER}",
    "gtp_service_groups": "name,label,sites",
    "gtp_deployments": "name,label,gtp_service_group",
    "gtp_details": f"gtp_deployments,latitude,longitude,HOBO_SN,{SCHEDULE_HEADER}",
    "adcp_deployments": "name,label,sites",
    "adcp_details": "adcp_deployments,adcp_longname,ADCP_type,latitude,longitude,beacon_IMEI,"
    + f"acoustic_release_code,acoustic_activation_date,{SCHEDULE_HEADER}",
    "ct_service_groups": "name,label,sites",
    "ct_deployments": "name,label,ct_service_group",
    "ct_details": f"ct_deployments,latitude,longitude,ct_serial,battery,{SCHEDULE_HEADER}",
}


def stored(spark, target, name):
    return get_published_table(SharedPath(spark, target), name)


def assert_all_outputs_published(spark, source, target):
    for name in OUTPUT_NAMES:
        sql = getattr(
            publishing_sql, (LAYERS[name].name if name in LAYERS else name).upper()
        )
        expected = [
            tuple(None if value == "" else value for value in row)
            for row in rows_of(run_sql(source, sql))
        ]
        assert_rows_equal(stored(spark, target, name).read(), expected)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_refresh_publishes_all_rows_with_expected_headers(
    spark, request, target, tables
):
    source = request.getfixturevalue(tables)
    refresh(spark, source, target, AS_OF)
    assert_all_outputs_published(spark, source, target)
    for name, header in HEADERS.items():
        assert {
            file.read_text().partition("\n")[0]
            for file in Path(target, name).glob("*.csv")
        } == {header}


@pytest.mark.parametrize("victim", ["sites", "gtp_details", "ct_layer"])
def test_interrupted_run_resumes_with_original_as_of(spark, awkward, target, victim):
    publishing.sites(spark, awkward, target)
    with power_cut(victim), pytest.raises(PowerCut):
        refresh(spark, awkward, target, AS_OF)

    assert_rows_equal(
        stored(spark, target, "sites").read(),
        rows_of(run_sql(awkward, publishing_sql.SITES)),
    )
    completed_outputs = {
        name: set(Path(target, name).iterdir())
        for name in OUTPUT_NAMES
        if stored(spark, target, name).note()
    }
    assert completed_outputs and victim not in completed_outputs
    assert victim in LAYERS or not completed_outputs.keys() & LAYERS.keys()

    resumed_run = refresh(spark, awkward, target, datetime(2026, 6, 6))
    assert (resumed_run.run, resumed_run.attempt, resumed_run.as_of) == (1, 2, AS_OF)
    assert {
        name: set(Path(target, name).iterdir()) for name in completed_outputs
    } == completed_outputs
    assert_all_outputs_published(spark, awkward, target)


def test_next_run_retains_existing_sites_and_overwrites_other_outputs(
    spark, tmp_path, target
):
    first_source = write_export(
        tmp_path / "first",
        visits=[visit(1, "new", satellite_short="COVE", satellite_long="The Cove")],
        utr_records=[mooring(1, acoustic_activation_date=datetime(2024, 12, 1))],
        gtp_records=[make_record(1, gtp_deployment="Pool")],
        site_list=[{"name": "new", "label": "New site"}],
        adcp_list=[{"name": "Retired", "label": "Retired", "sites": "BAY"}],
    )
    second_source = write_export(
        tmp_path / "second",
        visits=[visit(1)],
        utr_records=[mooring(1, acoustic_activation_date=datetime(2024, 12, 1))],
    )
    first_report = rows_of(full_refresh(spark, first_source, target))
    assert rows_of(full_refresh(spark, first_source, target)) == first_report

    second_report_df = full_refresh(spark, second_source, target, datetime(2025, 6, 1))
    counts = {
        row.output_name: (row.row_count, row.urgent_rows)
        for row in second_report_df.collect()
    }
    assert counts["sites"] == (2, None)
    assert counts["utr_layer"] == (1, 1)
    assert counts["gtp_layer"] == (0, 0)
    assert counts["adcp_deployments"] == (0, None)


def test_catalog_table_names_are_stable_across_runs(spark, awkward, empty, target):
    spark.sql("CREATE DATABASE operations")
    full_refresh(spark, awkward, target, database="operations")
    for name in ("utr_details", "utr_layer"):
        assert_rows_equal(
            spark.table(f"operations.{name}"),
            rows_of(stored(spark, target, name).read()),
        )
    full_refresh(spark, empty, target, database="operations")
    assert spark.table("operations.utr_layer").isEmpty()


def test_retired_profilers_can_be_retained(spark, awkward, target):
    expected = rows_of(run_sql(awkward, publishing_sql.ADCP_DEPLOYMENTS_MERGED))
    refresh(
        spark,
        awkward,
        target,
        AS_OF,
        only=["adcp_deployments"],
        keep_retired_profilers=True,
    )
    assert_rows_equal(stored(spark, target, "adcp_deployments").read(), expected)
    assert_rows_equal(
        publishing.adcp_deployments_merged(spark, awkward, target), expected
    )


def test_layer_is_skipped_until_its_details_table_is_published(spark, awkward, target):
    refresh(spark, awkward, target, AS_OF, only=["utr_layer", "ct_details", "ct_layer"])
    assert stored(spark, target, "ct_layer").exists()
    assert not stored(spark, target, "utr_layer").exists()


def test_missing_column_fails_before_any_write(spark, tmp_path, target):
    source = write_export(tmp_path / "source", visits=[visit(1)])
    file = Path(source) / "ct_records.parquet"
    pq.write_table(pq.read_table(file).drop_columns("ct_place"), file)
    with pytest.raises(MissingColumnsError, match="ct_place"):
        refresh(spark, source, target, AS_OF)
    assert not Path(target).exists()


def test_json_missing_key_column_fails_before_any_write(spark, tmp_path, target):
    source = Path(write_export(tmp_path / "source", utr_records=[mooring(1)]))
    (source / "visits.parquet").unlink()
    (source / "visits.json").write_text(
        json.dumps({"objectid": 1, "GlobalID": "v1", "site": "BAY"})
    )
    with pytest.raises(
        MissingColumnsError, match="visits lacks required columns: cmp_type$"
    ):
        full_refresh(spark, str(source), target)
    assert not Path(target).exists()


def test_incomplete_run_is_not_resumed_after_export_changes(spark, export, target):
    refresh(
        spark,
        export(utr_records=[mooring(1, "Old")]),
        target,
        AS_OF,
        only=OUTPUT_NAMES[:4],
    )
    source = export(utr_records=[mooring(1, "New")])
    new_as_of = datetime(2025, 3, 1)
    second_run = refresh(spark, source, target, new_as_of)
    assert (second_run.run, second_run.attempt) == (2, 1)
    assert {stored(spark, target, name).note()["as_of"] for name in OUTPUT_NAMES} == {
        new_as_of.isoformat()
    }
    assert_all_outputs_published(spark, source, target)


def test_publishing_jobs_share_output_paths_and_catalog_names(spark, export, target):
    def make_source(name: str) -> str:
        return export(
            visits=[visit(1, satellite_short=name, satellite_long=name)],
            utr_records=[mooring(1, name)],
        )

    def assert_published_names(output: str, *names: str) -> None:
        file_format = "parquet" if output in LAYERS else "csv"
        for df in (
            spark.read.load(f"{target}/{output}", file_format, header=True),
            spark.table(f"field.{output}"),
        ):
            assert sorted(row[0] for row in df.collect()) == list(names)

    spark.sql("CREATE DATABASE field")
    full_refresh(spark, make_source("A"), target, database="field")
    for output in ("sites", "utr_details", "utr_layer"):
        assert_published_names(output, "A")
    publishing.sites(spark, make_source("B"), target)
    assert_published_names("sites", "A", "B")
    publishing.utr_details(spark, make_source("C"), target)
    assert_published_names("utr_details", "C")
    publishing.dashboard_layers(spark, make_source("D"), target)
    assert_published_names("utr_layer", "D")
    steps.single_layer(spark, make_source("E"), target)
    with power_cut("utr_layer"), pytest.raises(PowerCut):
        steps.single_layer(spark, make_source("F"), target)
    assert_published_names("utr_layer", "E")


def test_republish_in_place_applies_changes_and_form_submissions(spark, export, target):
    def make_export_line(line_id: int, name: str) -> dict:
        return {
            "line_id": line_id,
            "layer": "utr",
            "feature_json": json.dumps({"attributes": mooring(3, name)}),
        }

    source = export(
        utr_records=[
            mooring(1, "Due", acoustic_activation_date=datetime(2024, 7, 20)),
            mooring(2),
            mooring(3, "Was"),
        ],
        utr_changes=[
            make_record(2)
            | {"change_id": 1, "change_type": "delete", "changed_at": AS_OF}
        ],
        survey_export=[
            make_export_line(2, "Last"),
            make_export_line(1, "First"),
            {"line_id": 3, "layer": "utr", "feature_json": "{"},
        ],
    )
    report_df = republish_in_place(spark, source, target)
    assert_rows_equal(
        report_df.filter("output_name IN ('utr_layer', 'ct_details', 'sites')"),
        [
            (1, "utr_layer", 3, 0, None, None),
            (1, "ct_details", 0, 0, None, None),
            (1, "sites", 0, None, None, None),
        ]
        + [
            (2, "utr_layer", 2, 1, 1, 2),
            (2, "ct_details", 0, 0, 0, 0),
            (2, "sites", 0, None, 0, 0),
        ],
    )
    assert sorted(pq.read_table(f"{target}/utr_layer")[0].to_pylist()) == [
        "Due",
        "Last",
    ]


@pytest.mark.parametrize("table", ["adcp_deployments", "ct_service_groups"])
def test_single_file_export_matches_published_choice_list(
    spark, awkward, target, table
):
    publishing.ordered_choice_export(spark, awkward, target, table=table)
    getattr(publishing, table)(spark, awkward, target)
    published = stored(spark, target, table)
    assert_rows_equal(
        read_csv(spark, f"{target}/{table}.csv", published.schema),
        rows_of(published.read()),
    )


def test_single_file_export_rejects_details_tables(spark, awkward, target):
    with pytest.raises(ValueError, match="details table"):
        publishing.ordered_choice_export(spark, awkward, target, table="utr_details")


def test_choice_export_writes_one_sorted_file_to_a_fixed_path(
    spark, awkward, empty, target
):
    file = Path(target, "utr_deployments.csv")
    publishing.ordered_choice_export(spark, empty, target)
    assert file.read_text() == f"{HEADERS['utr_deployments']}\n"
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.files.maxRecordsPerFile": "7"}):
        publishing.ordered_choice_export(spark, awkward, target)
    records = sorted(rows_of(run_sql(awkward, publishing_sql.ORDERED_CHOICE_EXPORT)))
    assert file.read_bytes() == "".join(f"{text}\n" for _, text in records).encode()
    assert list(Path(target).rglob("*.csv")) == [file]
