import csv
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moorline.operators.joins import diff_rows
from moorline.schemas import SITE_LIST, VISITS, MissingColumnsError
from moorline.session import run_concurrently
from moorline.sources.buckets import BUCKETS_CONF_KEY, KeyedTable
from moorline.sources.csv import read_csv, write_csv
from moorline.sources.export import Export
from moorline.sources.paths import SharedPath
from moorline.sources.published import PublishedTable
from moorline.sources.scratch import materialize, create_scratch_folder, scratch_scope
from moorline.sources.tables import CsvTable, Table, append_batch
from moorline.streaming.intake import stream_sites
from tests.awkward import TEXTS
from tests.helpers import PowerCut, assert_rows_equal, make_df, rows_of, settings, visit

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def path(spark, target):
    return SharedPath(spark, target)


def test_csv_round_trip_preserves_values_except_empty_strings(spark, path):
    schema = "text string, number double, time timestamp_ntz"
    numbers = [None, 0.1 + 0.2, -1e-7, 12345678.0]
    times = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 1, 1),
    ]
    rows = [
        (text, numbers[n % 4], times[n % 4])
        for n, text in enumerate([*TEXTS, "\r", '"', '\\"', "\t"])
    ]
    table = CsvTable(path, StructType.fromDDL(schema))
    table.replace(make_df(spark, rows, schema))
    assert_rows_equal(
        table.read(), [(text or None, number, time) for text, number, time in rows]
    )


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    rows = [
        (' a "b", ', datetime(2024, 1, 2, 9)),
        (None, datetime(2024, 1, 2, 9, 0, 0, 250000)),
    ]
    write_csv(
        make_df(spark, rows, "Name string, time timestamp_ntz").coalesce(1),
        str(tmp_path / "out"),
    )
    (file,) = (tmp_path / "out").glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["Name", "time"],
        [' a "b", ', "2024-01-02 09:00:00"],
        ["", "2024-01-02 09:00:00.25"],
    ]


@pytest.mark.parametrize("text", ["label,name\nA,a\n", "name,label\na,A,extra\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "sites.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "sites.csv"), SITE_LIST).collect()


@pytest.mark.parametrize("form", ["parquet", "orc", "json", "csv"])
def test_export_reads_any_format_and_column_order(spark, awkward, tmp_path, form):
    visits_df = Export(spark, awkward).read("visits").replace("", None)
    reordered_df = visits_df.select(
        F.lit("POINT (1 2)").alias("geometry"), *reversed(VISITS.names)
    )
    renamed_df = reordered_df.withColumnRenamed("editdate", "EditDate")
    folder = str(tmp_path / f"visits.{form}")
    if form == "csv":
        write_csv(renamed_df, folder)
    else:
        renamed_df.write.save(
            folder, form, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
    result_df = Export(spark, str(tmp_path)).read("visits")
    assert result_df.schema == VISITS
    assert_rows_equal(result_df, rows_of(visits_df))


def test_spreadsheet_csv_with_bom_and_crlf_is_read_verbatim(spark, tmp_path):
    (tmp_path / "site_list.csv").write_bytes(
        'name,label\r\nNA,"Skär, north "\r\n007,\r\n'.encode("utf-8-sig")
    )
    assert_rows_equal(
        Export(spark, str(tmp_path)).read("site_list"),
        [("NA", "Skär, north "), ("007", None)],
    )


@pytest.mark.parametrize("form", ["parquet", "csv", "json"])
def test_missing_column_or_table_raises(spark, awkward, tmp_path, form):
    Export(spark, awkward).read("visits").drop("site").write.save(
        str(tmp_path / f"visits.{form}"), form, header=True
    )
    export = Export(spark, str(tmp_path))
    for read in (export.read, export.stream):
        with pytest.raises(
            MissingColumnsError, match="visits lacks required columns: site"
        ):
            read("visits")
    with pytest.raises(FileNotFoundError, match="utr_records"):
        export.read("utr_records")


def test_json_fields_match_case_insensitively_even_when_first_seen_late(
    spark, tmp_path, target
):
    trailing_rows = [
        visit(0, Satellite_Short="A", SATELLITE_LONG="Late", satellite_long=None),
        visit(
            0,
            satellite_short=7,
            satellite_long="Lower",
            geometry={"satellite_short": "no"},
        ),
    ]
    id_only_rows = [
        {"objectid": object_id, "globalid": f"v{object_id}"}
        for object_id in range(12_000)
    ]
    (tmp_path / "visits.json").write_text(
        "\n".join(map(json.dumps, id_only_rows + trailing_rows)) + "\n\n"
    )
    (tmp_path / "site_list.json").write_text("")
    expected_sites = [("A", "Late"), ("7", "Lower")]
    result_df = Export(spark, str(tmp_path)).read("visits")
    assert result_df.count() == 12_002
    assert_rows_equal(
        result_df.select("satellite_short", "satellite_long").dropna(), expected_sites
    )
    assert_rows_equal(
        stream_sites(spark, str(tmp_path), target).drop("origin"), expected_sites
    )


@pytest.mark.parametrize(
    "line, error",
    [('{"EditDate": "soon"}', "editdate is no"), ('{"site": ', "MALFORMED")],
)
def test_malformed_json_fails_instead_of_reading_as_null(spark, tmp_path, line, error):
    (tmp_path / "visits.json").write_text(f"{json.dumps(visit(1))}\n{line}")
    with pytest.raises(Exception, match=error):
        Export(spark, str(tmp_path)).read("visits").collect()


@pytest.mark.parametrize("failure", [PowerCut, KeyboardInterrupt])
def test_published_table_recovers_from_failure_between_renames(spark, path, failure):
    table = PublishedTable(
        path, "pairs", StructType.fromDDL(KEY_VALUE_SCHEMA), "parquet"
    )
    table.replace(make_df(spark, [("old", 1)], KEY_VALUE_SCHEMA))
    original_move_to = SharedPath.move_to

    def failing_move_to(source, destination):
        if str(source).endswith("/new"):
            raise failure
        original_move_to(source, destination)

    with patch.object(SharedPath, "move_to", failing_move_to), pytest.raises(failure):
        table.replace(make_df(spark, [("new", 2)], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [("old", 1) if failure is PowerCut else ("new", 2)])


def test_versioned_table_can_migrate_to_fixed_path(spark, path):
    CsvTable(path / "pairs", StructType.fromDDL(KEY_VALUE_SCHEMA)).replace(
        make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    )
    table = PublishedTable(path, "pairs", StructType.fromDDL(KEY_VALUE_SCHEMA), "csv")
    table.replace(table.read().union(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA)))
    assert_rows_equal(
        spark.read.csv(str(path / "pairs"), header=True), [("a", "1"), ("b", "2")]
    )


def test_append_and_read_do_not_list_commit_history(spark, path):
    for version in range(1, 3001):
        (Path(str(path)) / f"{version:08d}.full").mkdir(parents=True)
        (Path(str(path)) / f"{version:08d}.full" / "_commit.json").write_text("{}")
    table = Table(path, StructType.fromDDL(KEY_VALUE_SCHEMA))
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), batch=0)
    (Path(str(path)) / "00003002.delta").mkdir()
    with (
        patch.object(SharedPath, "names", side_effect=AssertionError),
        patch.object(
            SharedPath, "exists", autospec=True, side_effect=SharedPath.exists
        ) as exists_spy,
    ):
        append_batch({table: make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA)}, 1)
        assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert exists_spy.call_count < 60
    for stale_or_broken_pointer in ({"folder": "00002990.full"}, {"folder": "gone"}):
        (path / "_latest.json").jot(stale_or_broken_pointer)
        assert table.has_batch(1)


def test_compaction_rewrites_only_buckets_with_too_many_deltas(spark, path):
    table = KeyedTable(
        path, StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"], max_deltas=2
    )
    with settings(spark, {BUCKETS_CONF_KEY: "20"}):
        table.replace(
            make_df(spark, [(str(n), 0) for n in range(400)], KEY_VALUE_SCHEMA)
        )
    initial_files = set(table.read().inputFiles())
    for value in (1, 2, 3):
        table.upsert(make_df(spark, [("7", value)], KEY_VALUE_SCHEMA))
    current_files = set(table.read().inputFiles())
    assert (
        len(initial_files),
        len(initial_files - current_files),
        len(current_files - initial_files),
    ) == (20, 1, 2)
    assert [folder.rpartition("/")[2] for folder in table.superseded()] == [
        "00000002.delta",
        "00000003.delta",
    ]
    assert_rows_equal(table.read(), [(str(n), 3 * (n == 7)) for n in range(400)])


def test_self_overwrite_preserves_snapshot_for_existing_readers(spark, path):
    table = Table(path, StructType.fromDDL(KEY_VALUE_SCHEMA))
    assert not table.exists() and table.read().isEmpty()
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    snapshot_df, (snapshot_location,) = table.read(), table.locations()
    table.replace(snapshot_df.selectExpr("value + 1 AS value", "key"))
    assert_rows_equal(table.read(), [("a", 2)])
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert table.superseded() == [snapshot_location]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, path):
    table = CsvTable(path, StructType.fromDDL(KEY_VALUE_SCHEMA))
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), run=1)
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'b' AS key", "if(id = 3, raise_error('disk full'), 1) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, run=2)
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.note() == {"run": 1}
    table.replace(make_df(spark, [("c", 3)], KEY_VALUE_SCHEMA), run=2)
    assert_rows_equal(table.read(), [("c", 3)])


def test_append_batch_is_idempotent(spark, path):
    table = Table(path, StructType.fromDDL(KEY_VALUE_SCHEMA), max_deltas=2)
    for batch_id in (0, 0, 1, 1, 2):
        append_batch(
            {table: make_df(spark, [("a", batch_id)], KEY_VALUE_SCHEMA)}, batch_id
        )
    assert_rows_equal(table.read(), [("a", 0), ("a", 1), ("a", 2)])
    assert len(table.locations()) == 2
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        append_batch({table: table.read()}, 0)


def test_keyed_table_applies_changes_across_compactions(spark, path):
    table = KeyedTable(
        path, StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"], max_deltas=3
    )
    states = [
        {"a": 1, None: 1},
        {"a": 2, None: 1, "": 1},
        {"": None},
        {"a": 3, None: 3},
        {"a": 3},
        {},
        {None: 4},
    ]
    for state in states:
        table.apply(
            diff_rows(
                table.read(),
                make_df(spark, list(state.items()), KEY_VALUE_SCHEMA),
                ["key"],
            )
        )
        assert_rows_equal(table.read(), state.items())
        delta_buckets = [
            Path(file).parent.name
            for file in table.read().inputFiles()
            if ".delta/" in file
        ]
        assert max(map(delta_buckets.count, delta_buckets)) <= 3
    table.upsert(make_df(spark, [(None, 5), ("b", 6)], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [(None, 5), ("b", 6)])


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    def get_folder(df):
        return SharedPath(spark, df.inputFiles()[0].rpartition("/")[0])

    unscoped_folder = get_folder(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_folders = run_concurrently(
            spark, lambda size: get_folder(materialize(spark.range(size))), [1, 2]
        )
        assert all(folder.exists() for folder in scoped_folders)
    assert unscoped_folder.exists()
    assert not any(folder.exists() for folder in scoped_folders)


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(str(create_scratch_folder(spark, "test"))).is_relative_to(
        checkpoint_dir
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
