"""Pre-filtering rows before a shuffle preserves results and avoids shuffling wide rows."""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta

import pytest

from moorline.families import FAMILIES, UTR
from moorline.operators.sieve import (
    split_by_bloom_filter,
    drop_duplicate_rows,
    bloom_anti_join,
)
from moorline.plans.current import CurrentCandidates, build_current_state, read_family
from moorline.plans.publishing import get_published_table
from moorline.plans.refresh import refresh
from moorline.plans.republishing import update_survey
from moorline.sources.export import Export
from moorline.sources.paths import SharedPath
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    make_df,
    mooring,
    make_record,
    rows_of,
    settings,
    visit,
)

AS_OF = datetime(2025, 1, 1)
RECORDS, WIDTH = 2000, 2000


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with settings(spark, LARGE_DATA_CONF):
        job()
    return get_total_shuffle_bytes() - bytes_before


@pytest.fixture
def wide(export) -> str:
    """Twenty moorings with long histories. Their long names are noise made up for the test, which cannot compress."""
    rng = random.Random(1)
    return export(
        utr_records=[
            mooring(
                n,
                f"Reef {n % 20}",
                station=rng.randbytes(WIDTH // 2).hex(),
                editdate=AS_OF + timedelta(hours=n),
            )
            for n in range(RECORDS)
        ],
        utr_changes=[
            make_record(2)
            | {"change_id": 1, "change_type": "delete", "changed_at": AS_OF}
        ],
        survey_export=[
            {
                "line_id": 1,
                "layer": "utr",
                "feature_json": json.dumps({"attributes": mooring(3, "New")}),
            }
        ],
    )


def test_refresh_does_not_shuffle_full_superseded_rows(spark, wide, target):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: refresh(spark, wide, target, AS_OF, only=["utr_details"])
    )
    assert (
        get_published_table(SharedPath(spark, target), "utr_details").read().count()
        == 20
    )
    assert 0 < shuffle_bytes < 0.25 * RECORDS * WIDTH


def test_update_survey_does_not_shuffle_full_unchanged_rows(spark, wide, target):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: update_survey(spark, wide, SharedPath(spark, target))
    )
    deployments_df = (
        Export(spark, target).read("utr_records").select("objectid", "utr_deployment")
    )
    assert_rows_equal(
        deployments_df,
        [(n, "New" if n == 3 else f"Reef {n % 20}") for n in range(RECORDS) if n != 2],
    )
    assert 0 < shuffle_bytes < 0.25 * RECORDS * WIDTH


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 10).selectExpr("int(id) AS id")
    for max_words, max_candidates in ((1000, 1400), (1, 10_000)):
        candidates, non_matches = map(
            rows_of, split_by_bloom_filter(df, keys_df, ["id"], max_words)
        )
        assert sorted(candidates + non_matches) == [(n,) for n in range(10_000)]
        assert (
            set(rows_of(keys_df)) <= set(candidates)
            and len(candidates) <= max_candidates
        )


def test_deduplication_and_anti_join_handle_null_duplicate_and_missing_keys(spark):
    pairs = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("b", 3),
        (None, 4),
        (None, 4),
        (None, 5),
        ("", 6),
    ]
    df = make_df(spark, pairs, "key string, value int")
    keys_df = make_df(spark, [("b",), ("b",), (None,)], "key string")
    assert_rows_equal(drop_duplicate_rows(df, ["key"]), set(pairs))
    assert_rows_equal(
        bloom_anti_join(df, keys_df, ["key"]), [("a", 1), ("a", 1), ("a", 2), ("", 6)]
    )
    assert_rows_equal(bloom_anti_join(df, keys_df.limit(0), ["key"]), pairs)


def test_current_candidates_produce_same_state_as_all_records(spark, awkward):
    inputs = {family: read_family(spark, awkward, family) for family in FAMILIES}
    candidates = CurrentCandidates(
        {family: records_df for family, (records_df, _) in inputs.items()},
        inputs[UTR][1],
    )
    for family in FAMILIES:
        assert_rows_equal(
            build_current_state(family, *candidates.of(family)),
            rows_of(build_current_state(family, *inputs[family])),
        )


def test_current_candidates_do_not_require_unique_ids(spark, export):
    source = export(
        visits=[visit(1), visit(1, "COVE")],
        utr_records=[
            mooring(1, station="Old", editdate=datetime(2020, 1, 1)),
            mooring(1, station="New", editdate=AS_OF),
            mooring(2, "Bank", station="No id", objectid=None),
        ],
    )
    records_df, places_df = read_family(spark, source, UTR)
    state_df = build_current_state(
        UTR, *CurrentCandidates({UTR: records_df}, places_df).of(UTR)
    )
    assert_rows_equal(
        state_df.select("site", "station"),
        [("BAY", "New"), ("BAY", "No id"), ("COVE", "New"), ("COVE", "No id")],
    )
