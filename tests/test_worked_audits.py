"""Test the record, choice and equipment audits against hand-computed cases, including ties and nulls."""

from datetime import date, datetime

from moorline.plans import choices, corrections, equipment, profiling, quality
from tests.helpers import assert_rows_equal, mooring, make_record, visit

key = "mooring_BAY_{}_30m".format


def make_timestamp(month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(2024, month, day, hour)


def test_reports_orphan_records_and_visits_without_records(spark, export):
    source = export(
        visits=[visit(1), visit(2, creator="crew"), visit(2, creator="crew")],
        utr_records=[mooring(1, parentglobalid=None), mooring(2, parentglobalid="V2")]
        * 2,
        ct_records=[make_record(1)],
    )
    assert_rows_equal(
        quality.unlinked_records(spark, source),
        [
            ("utr", 1, "r1", None, None, "no_parent"),
            ("utr", 2, "r2", "V2", None, "unknown_parent"),
            ("visits", 2, "v2", None, "crew", "no_records"),
        ],
    )


def test_latest_incomplete_key_record_per_family_is_flagged_as_published(spark, export):
    source = export(
        visits=[visit(1), visit(2, "new", cmp_type=None)],
        utr_records=[
            mooring(1, None, editdate=make_timestamp(1)),
            mooring(2, "", parent=2, utr_array_type=None, editdate=make_timestamp(1)),
            mooring(3, "", editdate=make_timestamp(2)),
        ],
        gtp_records=[make_record(1), make_record(2, editdate=make_timestamp(9))],
    )
    assert_rows_equal(
        quality.incomplete_key_records(spark, source),
        [
            ("utr", 1, "BAY", None, ["deployment"], False),
            ("utr", 2, None, "", ["cmp_type", "site", "array_type"], True),
            ("gtp", 1, "BAY", None, ["deployment"], True),
            ("gtp", 2, "BAY", None, ["deployment"], False),
        ],
    )


def test_underscores_in_key_parts_cause_key_collision(spark, export):
    records = [
        mooring(1, "c"),
        mooring(2, "b_c", 2),
        mooring(3, "c", editdate=make_timestamp(1)),
        mooring(4, "Apart"),
    ]
    source = export(visits=[visit(1, "a_b"), visit(2, "a")], utr_records=records * 2)
    assert_rows_equal(
        quality.key_collisions(spark, source).drop("family", "cmp_type"),
        [
            ("mooring_a_b_c_30m", "a_b", "c", 2, False),
            ("mooring_a_b_c_30m", "a", "b_c", 1, True),
        ],
    )


def test_reports_last_edited_record_that_supersedes_newer_service(spark, export):
    services = [
        ("A", None, make_timestamp(1, 1, 23)),
        ("A", make_timestamp(5), make_timestamp(1, 3)),
        ("A", make_timestamp(4), make_timestamp(1, 3)),
    ]
    services += [
        ("Same day", make_timestamp(9), make_timestamp(1)),
        ("Same day", make_timestamp(2), make_timestamp(1, 1, 9)),
    ]
    services += [
        ("Undated", make_timestamp(9), None),
        ("Undated", make_timestamp(2), make_timestamp(2)),
    ]
    records = [
        mooring(object_id, name, editdate=edited_at, deployment_date=deployed_at)
        for object_id, (name, edited_at, deployed_at) in enumerate(services, start=1)
    ]
    result_df = quality.stale_edit_winners(spark, export(utr_records=records))
    assert_rows_equal(
        result_df,
        [("utr", key("A"), 1, make_timestamp(1, 1, 23), 3, make_timestamp(1, 3), 2)],
    )


def test_duplicate_submissions_reference_original_record(spark, export):
    duplicates = [
        mooring(object_id, parent=parent, deployment_date=make_timestamp(1))
        for object_id, parent in ((5, 1), (3, 1), (9, 2))
    ]
    non_duplicates = [
        mooring(10, deployment_date=make_timestamp(1), hobo_pos_7=""),
        mooring(11),
        mooring(12),
    ]
    result_df = quality.duplicate_submissions(
        spark,
        export(
            visits=[visit(1), visit(2)], utr_records=duplicates * 2 + non_duplicates
        ),
    )
    assert_rows_equal(
        result_df, [(5, key("Reef"), 3, 3, True), (9, key("Reef"), 3, 3, False)]
    )


def test_choice_cascade_reports_first_failing_check(spark, export):
    grouped_records = [
        mooring(1, "A"),
        mooring(2, "B"),
        mooring(3, "B", utr_array_type="60m"),
    ]
    source = export(
        visits=[visit(1), visit(2, "bay")],
        site_list=[
            {"name": "BAY", "label": label} for label in ("bay", "Zed Bay", None)
        ],
        utr_records=[row | {"utr_service_group": "G"} for row in grouped_records]
        + [mooring(4, "C", utr_service_group=""), mooring(5, "D", parent=2)],
        adcp_records=[make_record(1, adcp_deployment="Frame")],
    )
    assert_rows_equal(
        choices.choice_cascade(spark, source).select(
            "deployment", "site_label", "status"
        ),
        [
            ("A", "Zed Bay", "ok"),
            ("B", "Zed Bay", "ambiguous"),
            ("B", "Zed Bay", "ambiguous"),
        ]
        + [
            ("C", "Zed Bay", "no_group"),
            ("D", None, "unknown_site"),
            ("Frame", "Zed Bay", "ok"),
        ],
    )


def test_choice_name_conflicts_even_when_rows_differ_only_by_null(spark, export):
    site_rows = [
        ("BAY", "Bay"),
        ("BAY", "Bay"),
        ("BAY", None),
        ("bay", "Other"),
        (None, "One"),
        (None, "Two"),
    ]
    source = export(
        site_list=[{"name": name, "label": label} for name, label in site_rows],
        utr_records=[
            mooring(1, station="reef", utr_service_group="G"),
            mooring(2, station="Reef", utr_array_type=""),
        ],
    )
    assert_rows_equal(
        choices.choice_conflicts(spark, source),
        [
            ("sites", "BAY", 2, ["Bay"], []),
            ("utr_deployments", "Reef", 2, ["Reef", "reef"], ["G"]),
        ],
    )


def test_adcp_list_diff_ignores_duplicates_and_treats_empty_strings_as_null(
    spark, export
):
    old_rows = [("Same", None), ("Same", None), ("Moved", "Before"), (None, "Nameless")]
    new_rows = [("Same", ""), ("Moved", "After"), ("Fresh", None)]
    source = export(
        adcp_list=[
            {"name": name, "label": label, "sites": "BAY"} for name, label in old_rows
        ],
        adcp_records=[
            make_record(n, adcp_deployment=name, adcp_station=label)
            for n, (name, label) in enumerate(new_rows)
        ],
    )
    assert_rows_equal(
        choices.adcp_list_diff(spark, source).drop("sites"),
        [("Moved", "Before", "old_label"), ("Moved", "After", "new_label")]
        + [(None, "Nameless", "dropped"), ("Fresh", None, "added")],
    )


def test_blank_padded_and_distinct_counts_use_raw_values(spark, export):
    visits = [
        visit(object_id, site)
        for object_id, site in enumerate([None, "", "  ", " A", "A", "A", "\t"])
    ]
    result_df = profiling.column_completeness(spark, export(visits=visits + visits[:1]))
    assert_rows_equal(
        result_df.filter(
            "column_name IN ('site', 'hobo_sn') OR table_name = 'visits' AND column_name = 'objectid'"
        ),
        [("visits", "site", 8, 2, 2, 1, 5), ("visits", "objectid", 8, 0, 0, 0, 7)]
        + [("gtp_records", "hobo_sn", 0, 0, 0, 0, 0)],
    )


EQUIPPED_MOORING_TABLES = {
    "utr_records": [
        mooring(
            1,
            "A",
            editdate=make_timestamp(1),
            deployment_date=make_timestamp(1),
            hobo_pos_1="7",
            hobo_pos_2="8",
        ),
        mooring(
            2,
            "A",
            editdate=make_timestamp(2),
            hobo_pos_1="7.0",
            hobo_pos_2=" 7",
            hobo_pos_3="0",
        ),
        mooring(3, "B", editdate=None, hobo_pos_1="0", accoustic_release_code="7"),
    ],
    "gtp_records": [
        make_record(
            9,
            gtp_deployment="Pool",
            editdate=make_timestamp(2),
            gtp_deployment_date=make_timestamp(3),
            hobo_sn="7",
        ),
        make_record(
            10, gtp_deployment="Rock", editdate=datetime(2020, 1, 1), hobo_sn="8"
        ),
    ],
}


def test_equipment_location_comes_from_latest_record(spark, export):
    assert_rows_equal(
        equipment.equipment_whereabouts(spark, export(**EQUIPPED_MOORING_TABLES)),
        [
            ("logger", "7", 3, 2, make_timestamp(1), "utr", key("A"), "BAY", 2, True),
            ("logger", "8", 2, 2, make_timestamp(1), "utr", key("A"), "BAY", 1, False),
            ("release", "7", 1, 1, None, "utr", key("B"), "BAY", 3, True),
        ],
    )


def test_double_booking_ignores_superseded_records_and_placeholder_codes(spark, export):
    assert_rows_equal(
        equipment.double_booked_equipment(spark, export(**EQUIPPED_MOORING_TABLES)),
        [
            ("logger", "7", "utr", key("A"), "BAY", 2, None, 2),
            ("logger", "7", "gtp", "mooring_BAY_Pool", "BAY", 9, make_timestamp(3), 2),
        ],
    )


def test_relink_is_suggested_only_when_exactly_one_visit_matches(spark, export):
    parent_ids = ["{V1} ", "v1", None, "{V2}", "{V9}"]
    records = [
        mooring(object_id, parentglobalid=parent_id)
        for object_id, parent_id in enumerate(parent_ids)
    ]
    source = export(
        visits=[visit(1), visit(1), visit(2), visit(3, globalid="V2")],
        utr_records=records * 2,
    )
    assert_rows_equal(
        corrections.relinkable_records(spark, source), [("utr", 0, "{V1} ", "v1")]
    )


def test_deployment_is_dormant_after_three_missed_trips(spark, export):
    services = [
        ("Left", make_timestamp(1)),
        ("Left", None),
        ("Slow", make_timestamp(2)),
        ("Busy", make_timestamp(2, 1, 9)),
        ("Busy", make_timestamp(3)),
    ]
    services += [("Busy", make_timestamp(4)), ("Busy", datetime(2025, 1, 1))]
    records = [
        mooring(object_id, name, deployment_date=deployed_at, utr_service_group="G")
        for object_id, (name, deployed_at) in enumerate(services)
    ]
    source = export(
        utr_records=[
            *records,
            mooring(9, "Ungrouped", deployment_date=make_timestamp(1)),
        ]
    )
    assert_rows_equal(
        corrections.dormant_deployments(spark, source),
        [("utr", key("Left"), "BAY", "G", date(2024, 1, 1), 3)],
    )
