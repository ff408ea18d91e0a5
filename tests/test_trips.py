from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from moorline.plans.fleet_sql import FLEET_SCHEDULE
from moorline.plans.trips import harbour_trip_plan, retrieval_trip_plan
from tests.helpers import (
    assert_matches_sql,
    great_circle_m,
    mooring,
    rows_of,
    run_sql,
    visit,
    write_export,
)

DUE_MOORINGS_SQL = f"SELECT site, family, unique_id, retrieval_date FROM ({FLEET_SCHEDULE}) WHERE days_retrieval <= 28"


def group_by_trip(plan_df) -> dict[tuple, list[dict]]:
    trips = defaultdict(list)
    for stop in plan_df.orderBy("site", "trip", "stop").toArrow().to_pylist():
        trips[stop["site"], stop["trip"]].append(stop)
    return trips


def length_of(stops: list[dict]) -> float:
    return sum(
        great_circle_m(*pair)
        for pair in pairwise((stop["latitude"], stop["longitude"]) for stop in stops)
    )


def make_equator_moorings(moorings: dict[str, tuple]) -> list[dict]:
    """Build mooring records on the equator from a mapping of name to (kilometres east, days late)."""
    return [
        mooring(
            object_id,
            name,
            latitude=None if east_km is None else 0.0,
            longitude=None if east_km is None else 10 + east_km / 111.2,
            acoustic_activation_date=datetime(2025, 1, 1)
            - timedelta(days=180 + days_late),
        )
        for object_id, (name, (east_km, days_late)) in enumerate(moorings.items())
    ]


def run_trip_planner(spark, folder, moorings: dict[str, tuple], **options) -> list[str]:
    """Plan retrieval trips and return each trip's deployment names, concatenated in stop order."""
    records = make_equator_moorings(moorings)
    plan_df = retrieval_trip_plan(
        spark, write_export(folder, visits=[visit(1)], utr_records=records), **options
    )
    return [
        "".join(stop["deployment"] for stop in stops)
        for stops in group_by_trip(plan_df).values()
    ]


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_every_due_deployment_is_on_exactly_one_valid_trip(spark, request, tables):
    source = request.getfixturevalue(tables)
    plan_df = retrieval_trip_plan(spark, source)
    assert_matches_sql(
        plan_df.select("site", "family", "unique_id", "retrieval_date"),
        source,
        DUE_MOORINGS_SQL,
    )

    trips = group_by_trip(plan_df)
    for (site, trip_number), stops in trips.items():
        assert [stop["stop"] for stop in stops] == list(
            range(1, len(stops) + 1)
        ) and len(stops) <= 8
        assert stops[0]["days_late"] == max(stop["days_late"] for stop in stops)
        assert (
            trip_number == 1
            or trips[site, trip_number - 1][0]["days_late"] >= stops[0]["days_late"]
        )

    routed_trips = [
        stops for stops in trips.values() if stops[0]["latitude"] is not None
    ]
    for stops in routed_trips:
        assert stops[0]["leg_m"] is None
        assert sum(stop["leg_m"] for stop in stops[1:]) == pytest.approx(
            length_of(stops), abs=1e-6
        )
    most_overdue_first = [
        sorted(stops, key=lambda stop: -stop["days_late"]) for stops in routed_trips
    ]
    assert sum(map(length_of, routed_trips)) <= sum(map(length_of, most_overdue_first))


def test_route_detours_to_overdue_stop_only_within_detour_allowance(spark, tmp_path):
    moorings = {"A": (0, 300), "B": (1, 0), "C": (3, 200), "N": (2, -29)}
    assert run_trip_planner(
        spark, tmp_path / "thrifty", moorings, detour_m_per_day=5.0
    ) == ["ABC"]
    assert run_trip_planner(
        spark, tmp_path / "hurried", moorings, detour_m_per_day=20.0
    ) == ["ACB"]


def test_over_capacity_trips_are_split_by_position_and_most_overdue_comes_first(
    spark, tmp_path
):
    west = {"A": (0, 5), "B": (0.1, 1)}
    east = {"C": (8, 9), "D": (8.1, 2)}
    far_away = {"F": (500, 7)}
    no_position = {"U": (None, 3), "V": (None, 4)}
    assert run_trip_planner(
        spark, tmp_path, west | east | far_away | no_position, capacity=3
    ) == ["CD", "F", "AB", "VU"]


def test_round_trips_use_position_and_boat_capacity_of_latest_harbour(spark, export):
    old_harbour = {
        "harbour_id": 1,
        "site": "BAY",
        "latitude": 0.0,
        "longitude": 9.0,
        "boat_capacity": 9,
    }
    new_harbour = old_harbour | {
        "harbour_id": 2,
        "longitude": 10 + 10 / 111.2,
        "boat_capacity": 2,
    }
    records = make_equator_moorings(
        {"A": (0, 9), "B": (1, 1), "C": (7, 5), "D": (8, 2)}
    )
    trips = group_by_trip(
        harbour_trip_plan(
            spark, export(utr_records=records, site_harbours=[new_harbour, old_harbour])
        )
    )
    legs = [
        [(stop["deployment"], round(stop["leg_m"], -2)) for stop in stops]
        for stops in trips.values()
    ]
    assert legs == [[("B", 9000), ("A", 1000)], [("D", 2000), ("C", 1000)]]
    assert [
        (stops[0]["home_m"], round(stops[1]["home_m"], -2)) for stops in trips.values()
    ] == [
        (None, 10_000),
        (None, 3000),
    ]


@pytest.mark.parametrize("tables", ["typical", "empty"])
def test_round_trips_cover_all_due_deployments_within_boat_capacity(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    plan_df = harbour_trip_plan(spark, source)
    assert_matches_sql(
        plan_df.select("site", "family", "unique_id", "retrieval_date"),
        source,
        DUE_MOORINGS_SQL,
    )
    capacity_sql = "SELECT site, arg_max_null(boat_capacity, harbour_id) FROM site_harbours GROUP BY site"
    capacity_by_site = dict(rows_of(run_sql(source, capacity_sql)))
    assert all(
        len(stops) <= (capacity_by_site.get(site) or 8)
        for (site, _), stops in group_by_trip(plan_df).items()
    )
