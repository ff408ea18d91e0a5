import math
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql import functions as F

from moorline.functions import geo, rules, text, times
from moorline.operators.schedule import urgency_class, with_retrieval_schedule
from tests.helpers import make_df, rows_of


def evaluate(spark, expression, schema, *inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return (
        make_df(spark, rows, schema).select(expression).toArrow().column(0).to_pylist()
    )


def assert_evaluates_to(spark, expression, schema, cases: dict):
    assert dict(zip(cases, evaluate(spark, expression, schema, *cases))) == cases


def test_composite_key_propagates_nulls_and_can_collide_on_underscores(spark):
    cases = {
        ("a_b", "c"): "a_b_c",
        ("a", "b_c"): "a_b_c",
        ("a", None): None,
        ("", ""): "_",
    }
    assert_evaluates_to(
        spark, text.composite_key("a", "b"), "a string, b string", cases
    )


def test_split_token_distinguishes_empty_from_missing_tokens(spark):
    assert_evaluates_to(
        spark,
        text.split_token("a", 1),
        "a string",
        {"a_b_c": "b", "a_": "", "a": None, None: None},
    )
    assert_evaluates_to(
        spark, text.split_token("a", 1, "."), "a string", {"a.b": "b", "ab": None}
    )


def test_equipment_code_accepts_only_nonzero_digit_strings(spark):
    codes = {
        "12": "12",
        " 12.0 ": "12",
        "0012": "0012",
        "10.0": "10",
        "9" * 30: "9" * 30,
    }
    placeholders = [
        None,
        "",
        "0",
        "00.0",
        "NA",
        "1.0.0",
        "1.5",
        "12 .0",
        "\t12",
        "12\n",
        "-1",
        "٣",
    ]
    assert_evaluates_to(
        spark, text.equipment_code("a"), "a string", codes | dict.fromkeys(placeholders)
    )


def test_normalize_serial_strips_decimal_suffix_only_from_digit_strings(spark):
    unchanged = {
        value: value for value in [None, "12", "NA.0", ".0", "1.00", " 1.0", "1.0\n"]
    }
    assert_evaluates_to(
        spark,
        text.normalize_serial("a"),
        "a string",
        {"012.0": "012", "0.0": "0"} | unchanged,
    )


def test_parse_decimal_is_strict(spark):
    valid = {"1": 1.0, "-1.5": -1.5, "+.5": 0.5, "2.": 2.0, "1E-2": 0.01}
    invalid = [None, "", "NaN", "Infinity", "1d", " 1", "1,5", "0x10", "."]
    assert_evaluates_to(
        spark,
        text.parse_decimal(F.col("a")),
        "a string",
        valid | dict.fromkeys(invalid),
    )


def test_normalize_name_changes_only_ascii_uppercase_and_separators(spark):
    assert_evaluates_to(
        spark,
        text.normalize_name("a"),
        "a string",
        {"Old_Reef - B": "oldreefb", "ÉA\t": "Éa\t", "_ -": ""},
    )


def test_to_csv_record_uses_minimal_quoting(spark):
    cases = {
        ("#1", " a\\"): "#1, a\\",
        (None, ""): ",",
        ("a,b", '"'): '"a,b",""""',
        ("\r", "\n"): '"\r","\n"',
    }
    assert_evaluates_to(
        spark, text.to_csv_record("a", "b"), "a string, b string", cases
    )


def test_replace_sentinel_applies_even_when_replacement_is_null(spark):
    cases = {
        ("new", "X"): "X",
        ("new", None): None,
        ("New", "X"): "New",
        (None, "X"): None,
    }
    assert_evaluates_to(
        spark, rules.replace_sentinel("a", "new", "b"), "a string, b string", cases
    )


def test_override_on_flag_requires_exact_match(spark):
    cases = {
        ("G", "yes", "N"): "N",
        ("G", "yes", None): None,
        ("G", "Yes", "N"): "G",
        ("G", None, "N"): "G",
    }
    assert_evaluates_to(
        spark,
        rules.override_on_flag("a", "flag", "b"),
        "a string, flag string, b string",
        cases,
    )


def test_last_matching_rule_takes_precedence(spark):
    expression = rules.last_match([(F.col("x") >= 0, 1), (F.col("x") >= 5, 2)])
    assert_evaluates_to(spark, expression, "x int", {-1: None, 3: 1, 7: 2, None: None})


def test_urgency_bins_are_closed_on_the_right(spark):
    cases = {
        -math.inf: 6,
        -3.0: 6,
        1.0: 6,
        1.001: 5,
        7.0: 5,
        7.001: 4,
        14.0: 4,
        21.0: 3,
        28.0: 2,
        28.001: 1,
    }
    assert_evaluates_to(
        spark,
        urgency_class("x"),
        "x double",
        cases | {math.inf: 1, None: None, math.nan: None},
    )


def test_urgency_is_non_decreasing_as_due_date_approaches(spark):
    classes = evaluate(
        spark,
        urgency_class("x"),
        "x double",
        *(hours / 24 for hours in range(800, -50, -1)),
    )
    assert classes == sorted(classes) and set(classes) == {1, 2, 3, 4, 5, 6}


@pytest.mark.parametrize(
    "edges, labels", [((1, 2), "ab"), ((2, 1), "abc"), ((1, 1), "abc")]
)
def test_bin_values_rejects_invalid_bins(spark, edges, labels):
    with pytest.raises(ValueError):
        rules.bin_values("x", edges, labels)


def test_parse_timestamp_accepts_only_three_formats(spark):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "2023/07/01 09:05": datetime(2023, 7, 1, 9, 5),
    }
    invalid = [
        None,
        "2023-02-29",
        "2023-1-5",
        "2023/07/01",
        "2023-07-01 09:05",
        "2023-07-01 24:00:00",
        "0000-01-01",
    ]
    assert_evaluates_to(
        spark,
        times.parse_timestamp(F.col("a")),
        "a string",
        valid | dict.fromkeys(invalid),
    )


def test_micros_until_ignores_dst_gap(spark):
    micros = times.micros_until(F.col("t"), datetime(2024, 3, 10))
    cases = {
        datetime(2024, 3, 10, 2, 30): 9_000_000_000,
        datetime(2024, 3, 9, 23, 59, 59, 999999): -1,
        None: None,
    }
    assert_evaluates_to(spark, micros, "t timestamp_ntz", cases)


def test_schedule_preserves_time_of_day_and_microsecond_precision(spark):
    anchors_df = make_df(
        spark, [(datetime(2023, 10, 1, 10),), (None,)], "anchor timestamp_ntz"
    )
    as_of = datetime(2024, 2, 10, 10, 15, 30, 531126)
    due_date = datetime(2024, 3, 29, 10)
    assert rows_of(
        with_retrieval_schedule(anchors_df, "anchor", as_of).drop("anchor")
    ) == [
        (None, None, None),
        (due_date, 4_146_269_468_874 / 86_400e6, 1),
    ]


def test_schedule_accepts_string_and_date_anchors_but_rejects_unparseable_strings(
    spark,
):
    def compute_schedule(value, data_type):
        scheduled_df = with_retrieval_schedule(
            make_df(spark, [(value,)], f"a {data_type}"),
            "a",
            datetime(2024, 1, 1),
            days=10,
        )
        return rows_of(scheduled_df.select("retrieval_date", "Retrieval_Clas"))

    assert compute_schedule("2024-01-01 09:00:00", "string") == [
        (datetime(2024, 1, 11, 9), 4)
    ]
    assert compute_schedule(date(2024, 1, 1), "date") == [(datetime(2024, 1, 11), 4)]
    with pytest.raises(DateTimeException):
        compute_schedule("last Tuesday", "string")


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError):
        times.timestamp_ntz_literal(datetime(2025, 1, 1, tzinfo=UTC))


def test_is_valid_position(spark):
    valid = [(90.0, -180.0), (0.0, 1.0), (-1.0, 0.0)]
    invalid = [
        (0.0, -0.0),
        (90.1, 1.0),
        (1.0, 180.1),
        (None, 1.0),
        (None, None),
        (math.nan, 1.0),
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_evaluates_to(
        spark, geo.is_valid_position(), "latitude double, longitude double", cases
    )


def test_distance_handles_antimeridian_pole_and_antipodes(spark):
    metres_per_degree = math.pi * geo.EARTH_RADIUS_M / 180
    distance = geo.distance_m(geo.position("a", "b"), geo.position("c", "d"))
    point_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.0, 0.0, 89.0, 180.0),
        (12.0, 5.0, -12.0, -175.0),
        (1.0, 1.0, None, 1.0),
    ]
    actual = evaluate(
        spark, distance, "a double, b double, c double, d double", *point_pairs
    )
    assert actual == pytest.approx(
        [metres_per_degree, 2 * metres_per_degree, 180 * metres_per_degree, None]
    )
