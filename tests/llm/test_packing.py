import random
import zlib
from collections import Counter
from functools import cache
from math import ceil

import numpy as np
import pyarrow.parquet as pq
import pytest

from moorline.llm import settings as production
from moorline.llm.packing import pack_documents
from moorline.llm.packing_plan import solve_knapsack, plan_sequences, solve_relaxation
from moorline.llm.queries import packed_pieces
from tests.helpers import LARGE_DATA_CONF, assert_rows_equal, settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)


def cut(ids: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """Split a document's token IDs into (start offset, piece) pairs of at most `capacity` tokens each."""
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    return [(max(end - capacity, 0), ids[max(end - capacity, 0) : end]) for end in ends]


def best_fit_decreasing(histogram: dict[int, int], capacity: int) -> int:
    bins_by_space = Counter()
    for length in sorted(Counter(histogram).elements(), reverse=True):
        space = min(
            (space for space in +bins_by_space if space >= length), default=capacity
        )
        bins_by_space.update({space: -(space < capacity), space - length: 1})
    return bins_by_space.total()


@pytest.mark.parametrize("seed", range(10))
def test_knapsack_finds_optimal_value(seed):
    rng = random.Random(seed)
    prices = np.full(41, -np.inf)
    lengths = rng.sample(range(1 + seed, 41), 6)
    prices[lengths] = [length * rng.uniform(0.5, 1.5) for length in lengths]

    @cache
    def max_value(space: int) -> float:
        return max(
            (
                prices[length] + max_value(space - length)
                for length in lengths
                if length <= space
            ),
            default=0,
        )

    selected = solve_knapsack(prices)
    assert sum(selected) <= 40 and prices[list(selected)].sum() == pytest.approx(
        max_value(40)
    )


def test_relaxation_satisfies_all_demand():
    demand = {50: 7, 31: 100, 20: 33, 9: 1}
    solution = solve_relaxation(demand, 64, passes=8, premium=0.1, rate=0.03)
    for length, count in demand.items():
        assert (
            sum(weight * pattern.count(length) for pattern, weight in solution.items())
            >= count - 1e-6
        )


@pytest.mark.parametrize(
    "shortest, longest", [(1, 128), (1, 20), (25, 70), (33, 64), (40, 100), (65, 128)]
)
def test_plan_matches_histogram_and_is_competitive_with_best_fit(shortest, longest):
    rng = random.Random(shortest)
    histogram = Counter(rng.randint(shortest, longest) for _ in range(3000))
    plan = plan_sequences(histogram, 128)
    assert (
        Counter(length for pattern in plan.elements() for length in pattern)
        == histogram
    )
    assert max(map(sum, plan)) <= 128
    assert plan.total() <= ceil(1.003 * best_fit_decreasing(histogram, 128))


def test_plan_beats_best_fit_on_adversarial_input_at_any_scale():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert best_fit_decreasing(histogram, 100) == 1100
    assert plan_sequences(histogram, 100).total() <= 910
    assert (
        plan_sequences(
            {length: count * 10**9 for length, count in histogram.items()}, 100
        ).total()
        <= 910 * 10**9
    )


def test_splits_and_packs_sample_and_edge_case_texts_without_gaps(
    spark, data_dir, tmp_path
):
    texts = (
        pq.read_table(data_dir / "sf0.001" / "documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )
    texts += [" a" * 1023, " a" * 1024, " a" * 2047]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with settings(spark, LARGE_DATA_CONF):
        packed = packed_pieces(spark, str(tmp_path)).toArrow()
    expected = [
        (doc_id, piece, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, all_ids in enumerate(
            reference_token_ids(production.TRAINING_TOKENIZER, texts)
        )
        for piece, (start, ids) in enumerate(cut(all_ids, 1024))
    ]
    assert_rows_equal(packed.drop_columns(["sequence_id", "offset"]), expected)
    pieces = packed.to_pandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (pieces.offset == ends - pieces.length).all() and ends.max() == 1024
    assert (
        pieces.sequence_id.nunique()
        == pieces.sequence_id.max() + 1
        <= 1.02 * pieces.length.sum() / 1024
    )


def test_sequences_include_duplicate_and_null_id_rows(spark):
    rows = [
        (1, random_text(1, 30)),
        (1, random_text(1, 30)),
        (None, random_text(2, 3)),
        (2, None),
        (3, random_text(3, 2)),
    ]
    actual = []
    for sequence in (
        pack_documents(documents(spark, rows), production.create_encoder(), capacity=16)
        .sequences()
        .collect()
    ):
        assert sequence.n_tokens == len(sequence.input_ids) <= 16
        parts = np.split(sequence.input_ids, np.cumsum(sequence.lengths)[:-1])
        actual += zip(sequence.doc_ids, sequence.pieces, map(tuple, parts))
    encoded = zip(
        rows,
        reference_token_ids(production.TRAINING_TOKENIZER, [text for _, text in rows]),
    )
    expected = [
        (row[0], piece, tuple(ids))
        for row, all_ids in encoded
        for piece, (_, ids) in enumerate(cut(all_ids, 16))
    ]
    assert Counter(actual) == Counter(expected)


def test_handles_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), production.create_encoder())
        .sequences()
        .isEmpty()
    )
