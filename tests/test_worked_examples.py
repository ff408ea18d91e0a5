"""Small hand-computed cases that catch logic errors shared by a job and its reference SQL."""

from datetime import date, datetime, timedelta

from moorline.plans import (
    corrections,
    current,
    dashboards,
    equipment,
    history,
    publishing,
    quality,
)
from moorline.sources.paths import SharedPath
from moorline.sources.tables import Versions
from tests.helpers import assert_rows_equal, mooring, make_record, visit

AS_OF = datetime(2025, 1, 1)


def stored(spark, target, table_name):
    return spark.read.parquet(
        *Versions(SharedPath(spark, target) / table_name).locations()
    )


def test_records_of_new_site_without_code_share_one_null_key(spark, export):
    visits = [
        visit(1, "new"),
        visit(2, "new", satellite_short="COVE"),
        visit(3, "New", satellite_short="COVE"),
    ]
    records = [
        mooring(1, "A"),
        mooring(2, "B"),
        mooring(3, parent=2),
        mooring(4, parent=3),
        mooring(5, parent=9),
    ]
    assert_rows_equal(
        current.utr_current(spark, export(visits=visits, utr_records=records)).select(
            "unique_id", "objectid"
        ),
        [(None, 2), ("mooring_COVE_Reef_30m", 3), ("mooring_New_Reef_30m", 4)],
    )


def test_only_null_names_are_filled_and_array_type_is_part_of_key(spark, export):
    records = [
        mooring(1, None, gps_name="Reef"),
        mooring(2, "", gps_name="Reef"),
        mooring(3, utr_array_type="60m"),
    ]
    assert_rows_equal(
        current.utr_current(spark, export(utr_records=records)).select("unique_id"),
        [("mooring_BAY_Reef_30m",), ("mooring_BAY__30m",), ("mooring_BAY_Reef_60m",)],
    )


def test_ct_deployment_names_are_always_derived_from_group_and_place(spark, export):
    records = [
        make_record(
            1, ct_place="tributary", ct_deployment="Old_mid", ct_service_group="G"
        ),
        make_record(
            2, ct_place="tributary", tributary_shortname="brook", ct_service_group="G"
        ),
        make_record(3, ct_deployment="G_east_upper", ct_service_group="G_east"),
        make_record(
            4, ct_place="lower", ct_service_group="G", new_ct_service_group="yes"
        ),
        make_record(
            5,
            ct_place="lower",
            new_ct_service_group="yes",
            new_ct_service_group_name="N",
        ),
    ]
    assert_rows_equal(
        publishing.ct_deployments(spark, export(ct_records=records)),
        [
            ("G_mid", "mid", "G"),
            ("G_brook", "brook", "G"),
            ("G_east_east", "east", "G_east"),
            (None, "lower", None),
            ("N_lower", "lower", "N"),
        ],
    )


def test_any_visit_with_both_satellite_fields_registers_a_site(spark, export):
    visits = [
        visit(1, satellite_short="A", satellite_long="Second label"),
        visit(2, "new", satellite_short="B"),
    ]
    site_rows = [{"name": "A", "label": "First label"}, {"name": "NA"}]
    expected = [("A", "First label"), ("A", "Second label"), ("NA", None)]
    assert_rows_equal(
        publishing.sites(spark, export(visits=visits, site_list=site_rows)), expected
    )


def test_retrieval_date_uses_activation_for_utr_and_deployment_for_adcp(spark, export):
    activated_at = datetime(2024, 7, 1)
    deployed_at = datetime(2024, 7, 20, 12)
    source = export(
        utr_records=[
            mooring(
                1,
                "A",
                acoustic_activation_date=activated_at,
                deployment_date=deployed_at,
            ),
            mooring(2, "B", deployment_date=deployed_at),
        ],
        adcp_records=[
            make_record(
                1,
                adcp_acoustic_activation_date=activated_at,
                adcp_deployment_date=deployed_at,
            )
        ],
    )
    schedule_columns = ["retrieval_date", "days_retrieval", "Retrieval_Clas"]
    moorings_df = publishing.utr_details(spark, source).select(*schedule_columns)
    assert_rows_equal(
        moorings_df, [(datetime(2024, 12, 28), -4.0, 6), (None, None, None)]
    )
    assert_rows_equal(
        publishing.adcp_details(spark, source).select(*schedule_columns),
        [(datetime(2025, 1, 16, 12), 15.5, 3)],
    )


def test_duplicate_adcp_rows_are_published_twice_but_deduplicated_on_merge(
    spark, export, target
):
    source = export(
        visits=[visit(1), visit(2, cmp_type="mixed")],
        adcp_records=[
            make_record(n, parent=n, adcp_deployment="Frame", adcp_station="")
            for n in (1, 2)
        ],
    )
    assert_rows_equal(
        publishing.adcp_deployments(spark, source, target), [("Frame", "", "BAY")] * 2
    )
    published_table = publishing.get_published_table(
        SharedPath(spark, target), "adcp_deployments"
    )
    assert_rows_equal(published_table.read(), [("Frame", None, "BAY")] * 2)
    assert_rows_equal(
        publishing.adcp_deployments_merged(spark, source, target),
        [("Frame", None, "BAY")],
    )


def test_stored_schedule_updates_without_reading_source(spark, export, target):
    days_until_due = {"soon": 10, "far": 100}
    records = [
        mooring(days, name, acoustic_activation_date=AS_OF + timedelta(days=days - 180))
        for name, days in days_until_due.items()
    ]
    source = export(utr_records=[*records, mooring(1, "unscheduled")])
    columns = ["deployment", "old_class", "new_class"]
    assert_rows_equal(
        dashboards.urgency_escalations(spark, source, target).select(*columns),
        [("soon", 4, 5)],
    )
    next_week_df = dashboards.urgency_escalations(
        spark, "/nowhere", target, AS_OF + timedelta(days=7)
    )
    assert_rows_equal(next_week_df.select(*columns), [("soon", 5, 6)])
    assert_rows_equal(
        stored(spark, target, "fleet_schedule").select(
            "deployment", "days_retrieval", "Retrieval_Clas"
        ),
        [("soon", -4.0, 6), ("far", 86.0, 1), ("unscheduled", None, None)],
    )


def test_invalid_records_are_quarantined_with_all_failed_checks(spark, export, target):
    blank_loggers = {f"hobo_pos_{slot}": "" for slot in (1, 2, 3, 7)}
    future_dates = {
        "deployment_date": datetime(2030, 1, 1),
        "acoustic_activation_date": datetime(2031, 1, 1),
    }
    records = [
        mooring(1, acoustic_activation_date=AS_OF, **blank_loggers),
        mooring(2, None, latitude=1.0, **future_dates),
    ]
    quality.validate_records(spark, export(utr_records=records * 2), target)
    assert_rows_equal(
        stored(spark, target, "clean_records").select("objectid", "deployment"),
        [(1, "Reef")],
    )
    assert_rows_equal(
        stored(spark, target, "quarantined_records").select("objectid", "faults"),
        [
            (
                2,
                [
                    "no_key",
                    "bad_position",
                    "future_date",
                    "late_activation",
                    "logger_count",
                ],
            )
        ],
    )


def test_backlog_counts_records_from_edit_time_and_as_overdue_strictly_after_due_time(
    spark, export
):
    activation_for_october_due_date = datetime(2024, 10, 1) - timedelta(days=180)
    records = [
        mooring(
            1,
            editdate=datetime(2024, 9, 1, 0, 0, 1),
            acoustic_activation_date=activation_for_october_due_date,
        ),
        mooring(2, editdate=datetime(2025, 1, 1)),
    ]
    assert_rows_equal(
        history.overdue_backlog_by_month(spark, export(utr_records=records)).drop(
            "site", "deployments"
        ),
        [
            (date(2024, 10, 1), 0, 0),
            (date(2024, 11, 1), 1, 0),
            (date(2024, 12, 1), 1, 0),
            (date(2025, 1, 1), 0, 1),
        ],
    )


def test_overlapping_and_adjacent_logger_intervals_are_merged(spark, export):
    services = [
        ("A", 1, "7"),
        ("A", 11, "8"),
        ("B", 6, "7.0"),
        ("B", 16, None),
        ("C", 16, " 7"),
        ("C", 18, "0"),
    ]
    records = [
        mooring(
            object_id, name, deployment_date=datetime(2024, 12, day, 9), hobo_pos_1=code
        )
        for object_id, (name, day, code) in enumerate([*services, ("D", 30, "7")])
    ]
    assert_rows_equal(
        equipment.logger_days_deployed(spark, export(utr_records=records)),
        [
            ("7", 19, 2, 17, date(2024, 12, 1), date(2024, 12, 31)),
            ("8", 21, 1, 21, date(2024, 12, 11), date(2024, 12, 31)),
        ],
    )


def test_alias_groups_are_transitive_and_require_three_shared_loggers(spark, export):
    services = [
        ("A", 1, "1234"),
        ("B", 1, "4932"),
        ("B", 2, "567"),
        ("C", 2, "7650"),
        ("D", 2, "5566"),
    ]
    records = [
        mooring(object_id, name, deployment_date=datetime(2024, month, 1))
        | {f"hobo_pos_{slot}": code for slot, code in enumerate(codes, start=1)}
        for object_id, (name, month, codes) in enumerate(services)
    ]
    groups_df = equipment.mooring_alias_groups(spark, export(utr_records=records))
    make_key = "mooring_BAY_{}_30m".format
    assert_rows_equal(
        groups_df,
        [(make_key(name), make_key("A"), 3) for name in "ABC"]
        + [(make_key("D"), make_key("D"), 1)],
    )


def test_corrects_each_type_of_coordinate_entry_error(spark, export):
    errors_by_position = {
        (25.25, -34.5): "swapped",
        (34.5, 25.25): "latitude_sign",
        (-34.5, -25.25): "longitude_sign",
        (34.5, -25.25): "both_signs",
        (-3450.0, 25.25): "decimal_point",
        (-345.0, 25.25): "decimal_point",
        (-3.45, 25.25): "decimal_point",
        (-34.5, 2525.0): "decimal_point",
        (-34500.0, 25250.0): "decimal_point",
    }
    positions = [(-34.5, 25.25), (-34.5, 25.25), (10.0, 10.0), *errors_by_position]
    records = [
        mooring(object_id, latitude=lat, longitude=lon)
        for object_id, (lat, lon) in enumerate(positions)
    ]
    result_df = corrections.position_corrections(spark, export(utr_records=records))
    expected = [
        (*position, error_type, -34.5, 25.25)
        for position, error_type in errors_by_position.items()
    ]
    assert_rows_equal(result_df.drop("family", "objectid", "unique_id"), expected)
