import random
from datetime import datetime
from itertools import combinations, groupby, product

import pytest

from moorline.operators.components import with_component
from moorline.operators.joins import (
    join_parent,
    diff_rows,
    drop_columns,
    null_safe_join,
)
from moorline.operators.latest import latest_per_key
from moorline.operators.lookups import merge_lookup
from moorline.operators.sequence import with_sequence_number
from moorline.operators.spelling import find_one_edit_pairs
from moorline.schemas import MissingColumnsError
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    make_df,
    group_by_label,
    reference_connected_components,
    settings,
)

EDITS_SCHEMA = "key string, objectid bigint, editdate timestamp_ntz, serial string"
EARLY = datetime(2020, 1, 1)
LATE = datetime(2021, 1, 1)


def test_latest_per_key_returns_the_entire_latest_row(spark):
    rows = [
        ("newer", 2, EARLY, "s"),
        ("newer", 1, LATE, None),
        ("undated", 4, LATE, "s"),
        ("undated", 3, None, "t"),
        ("tied", 5, LATE, "s"),
        ("tied", 6, LATE, "t"),
        ("tied", 6, LATE, "t"),
    ]
    assert_rows_equal(
        latest_per_key(make_df(spark, rows, EDITS_SCHEMA), ["key"]),
        [rows[1], rows[3], rows[5]],
    )


@pytest.mark.parametrize(
    "null_keys, kept",
    [
        ("group", [(3, 1), (2, 2), (4, 1)]),
        ("keep", [(1, 1), (2, 1), (3, 1), (4, 1)]),
        ("drop", [(4, 1)]),
    ],
)
def test_latest_per_key_handles_null_keys(spark, null_keys, kept):
    rows = [
        (None, 1, EARLY, None),
        (None, 2, EARLY, None),
        (None, 3, EARLY, None),
        ("a", 4, EARLY, None),
    ]
    latest_df = latest_per_key(
        make_df(spark, rows, EDITS_SCHEMA),
        ["key"],
        n=2,
        rank="recency",
        null_keys=null_keys,
    )
    assert_rows_equal(latest_df.select("objectid", "recency"), kept)


def test_join_parent_drops_orphans_and_resolves_column_conflicts(spark):
    child_df = make_df(
        spark,
        [
            ("c1", "p1", None, "own"),
            ("c2", "gone", LATE, "own"),
            ("c3", None, LATE, "own"),
        ],
        "id string, parent string, edited timestamp_ntz, notes string",
    )
    parent_df = make_df(
        spark,
        [("p1", EARLY, "theirs", "BAY")] * 2
        + [(None, EARLY, "theirs", "BAY"), ("p2", EARLY, "theirs", "BAY")],
        "id string, edited timestamp_ntz, notes string, site string",
    )
    joined_df = join_parent(
        child_df, parent_df, "parent", "id", child_wins=["id", "edited"]
    )
    assert joined_df.columns == ["id", "parent", "edited", "notes_x", "notes_y", "site"]
    assert_rows_equal(joined_df, [("c1", "p1", None, "own", "theirs", "BAY")] * 2)

    for join_inputs in (
        (child_df.drop("edited"), parent_df),
        (child_df, parent_df.drop("edited")),
    ):
        with pytest.raises(MissingColumnsError, match="edited"):
            join_parent(*join_inputs, "parent", "id", child_wins=["id", "edited"])


def test_drop_columns_raises_on_missing_column(spark):
    with pytest.raises(MissingColumnsError, match="other"):
        drop_columns(spark.range(1), ["id", "other"])


def test_null_safe_join_matches_null_to_null_but_not_to_empty_string(spark):
    keys_df = make_df(spark, [(None,), ("",), ("a",)], "key string")
    totals_df = make_df(spark, [(None, 1), ("a", 2)], "key string, total int")
    assert_rows_equal(
        null_safe_join(keys_df, totals_df, ["key"], "left"),
        [(None, 1), ("", None), ("a", 2)],
    )


def test_diff_rows_detects_inserts_updates_and_deletes(spark):
    schema = "key string, value int"
    old_df = make_df(spark, [("same", None), ("edited", 1), (None, 1)], schema)
    new_df = make_df(spark, [("same", None), ("edited", None), ("added", 2)], schema)
    diff_df = diff_rows(old_df, new_df, ["key"]).selectExpr(
        "key", "old IS NULL", "new IS NULL"
    )
    assert_rows_equal(
        diff_df, [("edited", False, False), ("added", True, False), (None, False, True)]
    )


def test_merge_lookup_is_append_only_and_idempotent(spark):
    existing_df = make_df(
        spark, [("a", "A"), ("gone", "G"), ("b", None)], "name string, label string"
    )
    incoming_df = make_df(
        spark, [("A", "a"), ("B", "a"), ("", "b")], "label string, name string"
    )
    expected = [("a", "A"), ("a", "B"), ("gone", "G"), ("b", None)]
    merged_df = merge_lookup(existing_df, incoming_df)
    assert_rows_equal(merged_df, expected)
    assert_rows_equal(merge_lookup(merged_df, incoming_df), expected)


@pytest.mark.parametrize(
    "keys, hot_rows", [(["key"], 0), (["key"], 50), (["key"], 1000), ([], 1000)]
)
def test_sequence_numbers_are_independent_of_hot_key_threshold(spark, keys, hot_rows):
    rng = random.Random(5)
    key_values = ["hot"] * 9 + [None] * 3 + list("abcxyz")
    rows = [
        (rng.choice(key_values), rng.choice([None, 1, 1, 2]), n) for n in range(400)
    ]

    def get_partition_key(row):
        return (row[0] or "") if keys else ""

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (get_partition_key(row), row[1] or 0, row[2])),
        get_partition_key,
    ):
        ids = [None, *(row[2] for row in group), None]
        expected += [
            (ids[n], n, ids[n - 1], ids[n + 1]) for n in range(1, len(ids) - 1)
        ]

    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "23"}):
        sequenced_df = with_sequence_number(
            make_df(spark, rows, "key string, day int, id int"),
            keys,
            ["day", "id"],
            ["id"],
            hot_rows,
        )
        assert_rows_equal(
            sequenced_df.select("id", "number", "previous.id", "following.id"), expected
        )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_edges = [(n, n + 1) for n in range(299)]
    star_edges = [(n, 300) for n in range(300, 500)]
    random_edges = [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)
    ]
    edges = path_edges + star_edges + random_edges + path_edges[:5]
    components_df = with_component(
        spark.range(720), "id", make_df(spark, edges, "a bigint, b bigint")
    )
    assert group_by_label(components_df) == reference_connected_components(
        range(720), edges
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, start=1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def test_one_edit_pairs_match_brute_force(spark):
    short_words = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("aé😀", repeat=size)
    ]
    long_words = ["xy" * 150, "xy" * 150 + "z", "xy" * 149 + "yx"]
    rows = [("here", word) for word in short_words + long_words + short_words[:9]] + [
        (None, "a"),
        (None, "ab"),
        ("there", "aa"),
    ]
    expected = [
        (site, *sorted((a, b)))
        for (site, a), (other_site, b) in combinations(set(rows), 2)
        if site == other_site and edit_distance(a, b) == 1
    ]
    words_df = make_df(
        spark, rows + [("here", ""), ("here", None)], "site string, word string"
    )
    assert_rows_equal(find_one_edit_pairs(words_df, "word", ["site"]), expected)
