"""Test dashboard and history reports against hand-computed results, including ties and nulls."""

from datetime import date, datetime, timedelta
from math import pi

from moorline.plans import dashboards, history, ingest, spatial
from tests.helpers import assert_rows_equal, mooring, make_record, visit

AS_OF = datetime(2025, 1, 1)
METRES_PER_DEGREE = 6_371_000 * pi / 180

key = "mooring_BAY_{}_30m".format


def day(offset: float) -> datetime:
    return AS_OF + timedelta(days=offset)


def due(object_id: int, name: str, days_until_due: float | None, **columns) -> dict:
    """Build a mooring record due for retrieval the given number of days after AS_OF."""
    return mooring(
        object_id,
        name,
        acoustic_activation_date=(
            None if days_until_due is None else day(days_until_due - 180)
        ),
        **columns,
    )


def pool(object_id: int, days_until_due: float, **columns) -> dict:
    return make_record(
        object_id,
        gtp_deployment="Pool",
        gtp_deployment_date=day(days_until_due - 180),
        **columns,
    )


def test_urgency_rules_at_boundary_values(spark, export):
    expected = {
        0.5: (6, 6),
        1.0: (5, 5),
        7.0: (5, 4),
        14.0: (5, 3),
        21.0: (5, None),
        27.5: (5, None),
        28.0: (5, 1),
    }
    expected[None] = (None, None)
    records = [
        due(object_id, "Orphan", days, parent=9)
        for object_id, days in enumerate(expected)
    ]
    result_df = dashboards.urgency_by_rules(spark, export(utr_records=records * 2))
    assert_rows_equal(
        result_df.drop("objectid"),
        [(days, *classes) for days, classes in expected.items()],
    )


def test_reclassifies_saved_details_at_boundary_values(spark, export):
    cases = {
        "1": (1.0, 6),
        "1.001": (1.001, 5),
        "7.0": (7.0, 5),
        "+14": (14.0, 4),
        "21": (21.0, 3),
    }
    cases |= {
        "2.8e1": (28.0, 2),
        "28.001": (28.001, 1),
        "": (None, None),
        "NaN": (None, None),
    }
    csv_lines = [f'" a,b"{"," * 15}{days}' for days in cases] + [
        None,
        f"utr_deployments{',' * 15}1",
        "short,1",
    ]
    rows = [
        {"line_id": line_id, "saved_at": AS_OF, "csv_text": line}
        for line_id, line in enumerate(csv_lines * 2)
    ]
    result_df = ingest.reclassify_saved_details(spark, export(saved_details=rows))
    assert_rows_equal(
        result_df.drop("line_id"),
        [(AS_OF, " a,b", *expected) for expected in cases.values()] * 2,
    )


def test_urgency_rolls_up_to_site_family_site_and_grand_total(spark, export):
    source = export(
        visits=[visit(1), visit(2, "bay")],
        utr_records=[
            due(1, "A", -1),
            due(2, "B", 0),
            due(3, "C", 7),
            due(4, "D", None, parent=2),
            due(5, None, 1),
        ],
        gtp_records=[pool(1, 29)],
    )
    assert_rows_equal(
        dashboards.urgency_by_site(spark, source),
        [
            ("site_family", "BAY", "utr", 3, 0, 0, 0, 0, 1, 2, 0, 1, AS_OF),
            ("site_family", "BAY", "gtp", 1, 1, 0, 0, 0, 0, 0, 0, 0, day(29)),
            ("site_family", "bay", "utr", 1, 0, 0, 0, 0, 0, 0, 1, 0, None),
            ("site", "BAY", None, 4, 1, 0, 0, 0, 1, 2, 0, 1, AS_OF),
            ("site", "bay", None, 1, 0, 0, 0, 0, 0, 0, 1, 0, None),
            ("all", None, None, 5, 1, 0, 0, 0, 1, 2, 1, 1, AS_OF),
        ],
    )


def test_worklists_limit_to_ten_rows_and_break_ties_by_family_then_id(spark, export):
    records = [due(i, f"M{i}", -5) for i in range(1, 12)] + [
        due(20, "Now", 0),
        due(21, "Never", None),
    ]
    result_df = dashboards.next_due_per_site(
        spark, export(utr_records=records, gtp_records=[pool(99, -5)])
    )
    assert_rows_equal(
        result_df.select("worklist", "priority", "deployment"),
        [
            ("overdue", 1, "Pool"),
            *(("overdue", n + 1, f"M{n}") for n in range(1, 10)),
            ("upcoming", 1, "Now"),
        ],
    )


def test_service_group_next_trip_includes_deployments_due_within_28_days_inclusive(
    spark, export
):
    group_records = [
        due(1, "b", 28),
        due(2, "Pool", -3),
        due(3, "Late", 28.5),
        due(4, "Undated", None),
    ]
    source = export(
        utr_records=[row | {"utr_service_group": "G"} for row in group_records]
        + [due(5, "Alone", None)],
        gtp_records=[pool(1, -3, gtp_service_group="G")],
        adcp_records=[
            make_record(1, adcp_deployment="Frame", adcp_deployment_date=day(-180))
        ],
    )
    assert_rows_equal(
        dashboards.service_group_due(spark, source),
        [
            ("BAY", "G", 5, day(-3), day(28.5), 6, 3, ["Pool", "b"]),
            ("BAY", None, 1, None, None, None, 0, []),
        ],
    )


def test_map_cells_floor_coordinates_with_inclusive_lower_bounds(spark, export):
    records = [
        due(1, "A", 1, latitude=-0.1, longitude=8.0),
        due(2, "B", 30, latitude=-0.125, longitude=8.1),
        due(3, "C", None, latitude=-1.0, longitude=8.5),
        due(4, "Zero", 1, latitude=0.0, longitude=0.0),
        due(5, "Half", 1, latitude=5.0),
    ]
    assert_rows_equal(
        dashboards.dashboard_map_cells(spark, export(utr_records=records)),
        [(0, 1, -1, 3, 1, 6, day(1)), (1, 8, -1, 3, 1, 6, day(1))]
        + [(2, 64, -1, 2, 1, 6, day(1)), (2, 68, -8, 1, 0, None, None)],
    )


def test_tied_edit_dates_give_empty_validity_interval_and_nulls_sort_last(
    spark, export
):
    edit_dates = {1: None, 2: day(-9), 3: day(-9), 4: day(-20)}
    records = [
        mooring(object_id, editdate=edit_date)
        for object_id, edit_date in edit_dates.items()
    ]
    result_df = history.deployment_versions(
        spark, export(utr_records=records * 2 + [mooring(5, None)])
    )
    assert_rows_equal(
        result_df.select("objectid", "version", "valid_from", "valid_to", "is_current"),
        [(4, 1, day(-20), day(-9), False), (2, 2, day(-9), day(-9), False)]
        + [(3, 3, day(-9), None, False), (1, 4, None, None, True)],
    )


def test_service_intervals_group_by_day_and_treat_180_days_as_on_time(spark, export):
    timestamps = [
        datetime(2023, 1, 1),
        datetime(2023, 1, 1, 23),
        datetime(2023, 6, 30),
        datetime(2023, 12, 28),
        None,
    ]
    records = [
        mooring(object_id, deployment_date=timestamp)
        for object_id, timestamp in enumerate(timestamps)
    ]
    assert_rows_equal(
        history.service_intervals(spark, export(utr_records=records * 2)).drop(
            "family", "unique_id", "site"
        ),
        [
            (date(2023, 1, 1), 2, date(2023, 6, 30), 180, False),
            (date(2023, 6, 30), 1, date(2023, 12, 28), 181, True),
            (date(2023, 12, 28), 1, None, None, None),
        ],
    )


def test_last_known_values_forward_fills_each_field_independently(spark, export):
    records = [
        mooring(
            1,
            editdate=day(-9),
            latitude=1.0,
            longitude=1.0,
            station="Old",
            utr_service_group="G",
        ),
        mooring(2, editdate=day(-9), latitude=2.0, longitude=2.0, utr_service_group=""),
        mooring(3, editdate=None, latitude=3.0, station=""),
        mooring(4, editdate=day(-1), latitude=0.0, longitude=0.0, station=" New"),
        mooring(5, "Blank"),
    ]
    assert_rows_equal(
        history.last_known_values(spark, export(utr_records=records)),
        [
            ("utr", key("Reef"), 3, 2.0, 2.0, 2, " New", "G"),
            ("utr", key("Blank"), 5, None, None, None, None, None),
        ],
    )


def test_position_drift_skips_incomplete_records_and_handles_antimeridian(
    spark, export
):
    positions = {
        1: (-9, 179.999),
        2: (-9, -179.999),
        3: (-8, None),
        4: (None, 10.0),
        5: (-7, -179.499),
    }
    records = [
        mooring(
            object_id,
            deployment_date=offset and day(offset),
            latitude=0.0,
            longitude=longitude,
        )
        for object_id, (offset, longitude) in positions.items()
    ]
    result_df = history.position_drift(spark, export(utr_records=records))
    rounded_df = result_df.selectExpr(
        "objectid", "deployment_date", "previous_objectid", "round(distance_m, 3)"
    )
    assert_rows_equal(rounded_df, [(5, day(-7), 2, round(METRES_PER_DEGREE / 2, 3))])


def test_suggests_majority_group_of_three_nearest_neighbours_and_breaks_ties_by_distance(
    spark, export
):
    def mooring_at(
        object_id: int, name: str, east_km: float, group: str | None, parent: int = 1
    ) -> dict:
        longitude = 10 + 1000 * east_km / METRES_PER_DEGREE
        return mooring(
            object_id,
            name,
            parent,
            latitude=0.0,
            longitude=longitude,
            utr_service_group=group,
        )

    majority_records = [
        mooring_at(1, "X", 0, None),
        mooring_at(2, "a", 1, "A"),
        mooring_at(3, "b", 2, "B"),
        mooring_at(4, "c", 3, "B"),
        mooring_at(5, "d", -3, "A"),
    ]
    tied_records = [
        mooring_at(6, "Y", 100, ""),
        mooring_at(7, "e", 102, "A"),
        mooring_at(8, "f", 101, "B"),
        mooring_at(9, "g", 110.01, "A"),
    ]
    cross_site_records = [
        mooring_at(10, "Z", 200, None),
        mooring_at(11, "h", 200, "A", parent=2),
    ]
    source = export(
        visits=[visit(1), visit(2, "COVE")],
        utr_records=majority_records + tied_records + cross_site_records,
    )
    assert_rows_equal(
        spatial.suggest_service_groups(spark, source).drop("family"),
        [(key("X"), "B", 3, 2), (key("Y"), "B", 2, 1), (key("Z"), None, 0, 0)],
    )
