"""Hand-checked lines for the raw loaders. All corrupted text here is made up for the test."""

from datetime import datetime

import pytest

from moorline.plans.current import gtp_current
from moorline.plans.ingest import (
    FeatureTables,
    import_saved_details,
    load_layers_case_insensitive,
    load_record_export,
    load_visit_export,
)
from moorline.sources.export import Export
from moorline.sources.paths import SharedPath
from moorline.sources.tables import Versions
from tests.helpers import assert_rows_equal, rows_of, write_export


def feature(members: str = "") -> str:
    return (
        '{"attributes":{"objectid":1,"globalid":"g"'
        + (members and f",{members}")
        + "}}"
    )


def write_layer_export(directory, layer: str, features) -> str:
    lines = [
        {"line_id": line_id, "layer": layer, "feature_json": text}
        for line_id, text in enumerate(features)
    ]
    return write_export(directory, survey_export=lines)


def test_invalid_features_are_quarantined_with_raw_json(spark, tmp_path, target):
    statuses = {
        feature('"form_version":{"site":true},"SITE":1.5'): "ok",
        feature('"site":null'): "ok",
        feature('"extra":1,"extra":{"a":1,"a":2}'): "ok",
        '{"geometry":{"x":1,"x":2},' + feature()[1:]: "ok",
        feature(f'"site":{"9" * 40}'): "ok",
        None: "malformed",
        feature('"site":"A","site":"B"'): "malformed",
        feature('"extra":tru'): "malformed",
        feature('"extra":NaN'): "malformed",
        feature() + ',"end"': "malformed",
        feature() + ',{"end":true}]}': "malformed",
        feature() + '],"more":[1': "malformed",
        feature()[:-1]: "malformed",
        feature() + " trailing": "malformed",
        feature() + "]": "malformed",
        feature().replace('"', "'"): "malformed",
        '{"error":{"code":504}}': "malformed",
        '{"attributes":null}': "malformed",
        feature('"site":1.0'): "bad_type",
        feature('"site":12345678901234567890.0'): "bad_type",
        feature('"site":1e2'): "bad_type",
        feature('"editdate":1.0'): "bad_type",
        feature('"site":true'): "bad_type",
        feature('"editdate":"1735689600000"'): "bad_type",
        feature('"editdate":9223372036854775807'): "bad_type",
        '{"attributes":{"objectid":9223372036854775808}}': "bad_type",
        '{"attributes":{"objectid":null,"globalid":"g"}}': "no_id",
        '{"attributes":{}}': "no_id",
    }
    report_df = load_visit_export(
        spark, write_layer_export(tmp_path / "source", "visits", statuses), target
    )
    assert_rows_equal(
        report_df.select("line_id", "status"), enumerate(statuses.values())
    )
    tables = FeatureTables(
        SharedPath(spark, target), ["visits"], "quarantined_visit_features"
    )
    rejected = [entry for entry in statuses.items() if entry[1] != "ok"]
    assert_rows_equal(
        tables.quarantine.read().select("feature_json", "status"), rejected
    )


def test_valid_feature_is_stored_with_all_columns(spark, tmp_path, target):
    members = r""""hobo_sn":1234567890123456789012345678901234567890,"gtp_latitude":-34,"gtp_station":" \"A\"\né ",
                  "gtp_deployment":"","editdate":1710037800123,"gtp_deployment_date":-1"""
    load_record_export(
        spark,
        write_layer_export(tmp_path / "source", "gtp", [feature(members)]),
        target,
    )
    tables = FeatureTables(
        SharedPath(spark, target), ["gtp"], "quarantined_record_features"
    )
    (row,) = tables.typed["gtp"].read().toArrow().to_pylist()
    assert {name: value for name, value in row.items() if value is not None} == {
        "line_id": 0,
        "objectid": 1,
        "globalid": "g",
        "hobo_sn": "1234567890" * 4,
        "gtp_latitude": -34.0,
        "gtp_station": ' "A"\né ',
        "gtp_deployment": "",
        "editdate": datetime(2024, 3, 10, 2, 30, 0, 123000),
        "gtp_deployment_date": datetime(1969, 12, 31, 23, 59, 59, 999000),
    }


def test_loaded_tables_are_readable_by_downstream_batch_jobs(spark, tmp_path, target):
    lines = [
        {
            "line_id": 1,
            "layer": "visits",
            "feature_json": feature('"site":"BAY","cmp_type":"shore"'),
        },
        {
            "line_id": 2,
            "layer": "gtp",
            "feature_json": feature('"parentglobalid":"g","gtp_gps_name":"Pool"'),
        },
    ]
    raw_source = write_export(tmp_path / "raw", survey_export=lines)
    load_visit_export(spark, raw_source, target)
    load_record_export(spark, raw_source, target)
    assert_rows_equal(
        gtp_current(spark, target).select("unique_id"), [("shore_BAY_Pool",)]
    )
    with pytest.raises(ValueError, match="only batch jobs"):
        Export(spark, target).stream("visits")


def test_case_insensitive_attribute_matching_is_opt_in(spark, tmp_path):
    source = write_layer_export(
        tmp_path, "utr", [feature('"EditDate":1000,"HOBO_Pos_1":7')]
    )
    columns = ["status", "editdate", "first_serial"]
    assert_rows_equal(
        load_record_export(spark, source).select(*columns), [("ok", None, None)]
    )
    case_insensitive_df = load_record_export(spark, source, any_case=True)
    assert_rows_equal(
        case_insensitive_df.select(*columns),
        [("ok", datetime(1970, 1, 1, 0, 0, 1), "7")],
    )


def test_each_attribute_name_variant_is_reported_with_its_target_column(
    spark, tmp_path, target
):
    valid_members = [
        '"HOBO_SN":7',
        '"HOBO_SN":"7"',
        '"HOBO_SN":null,"Extra":1,"Extra":2',
        '"hobo_sn":""',
    ]
    valid_members += ['"GTP_latitude":0', '"GTP_latitude":-0.0']
    rejected = {
        feature('"HOBO_SN":1,"hobo_sn":1'): "malformed",
        feature('"EditDate":"soon"'): "bad_type",
    }
    lines_df = Export(
        spark,
        write_layer_export(
            tmp_path / "raw", "gtp", [*map(feature, valid_members), *rejected]
        ),
    ).read("survey_export")
    assert_rows_equal(
        load_layers_case_insensitive(lines_df, SharedPath(spark, target)).drop("layer"),
        [
            ("objectid", "objectid", 6, 6, 1),
            ("globalid", "globalid", 6, 6, 1),
            ("HOBO_SN", "hobo_sn", 3, 2, 1),
            ("hobo_sn", "hobo_sn", 1, 1, 1),
            ("GTP_latitude", "gtp_latitude", 2, 2, 1),
            ("Extra", None, 1, 0, 0),
        ],
    )
    quarantine = FeatureTables(
        SharedPath(spark, target), ["gtp"], "quarantined_features"
    ).quarantine
    assert_rows_equal(
        quarantine.read().select("feature_json", "status"), rejected.items()
    )


def test_saved_details_are_archived_or_quarantined(spark, tmp_path, target):
    valid_line = 'NA,"Reef, ""old""\nside ",30m,-34.5,,12.0,NA,,,,,,7.0,2023/07/01 09:05,2023-07-02,1e1'
    rejected = {
        "": "blank",
        "utr_deployments,x": "header",
        valid_line + ",": "field_count",
    }
    rejected |= {
        valid_line.replace("1e1", "NaN"): "bad_number",
        valid_line.replace("07-02", "02-30"): "bad_date",
    }
    lines = [
        {"line_id": line_id, "saved_at": datetime(2023, 8, 1), "csv_text": text}
        for line_id, text in enumerate([valid_line, *rejected])
    ]
    import_saved_details(
        spark, write_export(tmp_path / "source", saved_details=lines), target
    )

    def read_table(name):
        return spark.read.parquet(
            *Versions(SharedPath(spark, target) / name).locations()
        )

    (archived,) = rows_of(read_table("details_archive"))
    assert archived[2:9] == ("NA", 'Reef, "old"\nside ', "30m", -34.5, None, "12", "NA")
    assert archived[14:] == (
        "7",
        datetime(2023, 7, 1, 9, 5),
        datetime(2023, 7, 2),
        10.0,
    )
    assert_rows_equal(
        read_table("quarantined_details").select("csv_text", "status"), rejected.items()
    )
