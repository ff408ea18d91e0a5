import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from moorline.llm.classifier import (
    fit_classifier,
    log_count_ratios,
    ngrams,
    fit_linear_svm,
)
from moorline.llm.queries import quality_scores
from tests.helpers import assert_rows_equal, make_df, rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def scores(spark, typical) -> pa.Table:
    return quality_scores(spark, typical).toArrow()


def test_held_out_recall_is_high_for_both_classes(scores, typical):
    scores_pdf = scores.to_pandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{typical}/labels.parquet")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, scores, typical, tmp_path
):
    docs, labels = (
        pd.read_parquet(f"{typical}/{table}.parquet")
        for table in ("documents", "labels")
    )
    is_held_out = labels.doc_id.isin(
        scores.filter(scores["held_out"])["doc_id"].to_pylist()
    )
    labels.assign(
        quality=labels.quality.mask(is_held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source="other")[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_rows_equal(quality_scores(spark, str(tmp_path)), rows_of(scores))


def test_log_count_ratios_match_hand_computed_values():
    ratios = log_count_ratios(
        pa.array([[0, 1], [0], [1, 2]], pa.list_(pa.int32())), np.array([1, 1, -1])
    )
    assert ratios[:4] == pytest.approx(
        [*np.log(np.array([3, 2, 1]) / 6 / (np.array([1, 2, 2]) / 5)), 0]
    )


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    labels = rng.choice([-1.0, 1.0], 60)
    feature_mask = rng.random((60, 6)) < 0.5 + 0.2 * labels[:, None] * np.array(
        [1, 1, 1, -1, -1, 0]
    )
    features = pa.array(
        [np.flatnonzero(row) for row in feature_mask], pa.list_(pa.int32())
    )
    model = fit_linear_svm(
        features, labels, cost=1.0, seed=0, tolerance=1e-7, max_passes=5000
    )
    inputs = feature_mask * model.ratios[:6]
    inputs = np.column_stack(
        [
            inputs / np.linalg.norm(inputs, axis=1, keepdims=True).clip(1e-12),
            np.ones(60),
        ]
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2 + np.maximum(0, 1 - labels * (inputs @ weights)).sum()
        )

    fitted = np.r_[model.weights[:6], model.bias]
    assert (
        min(objective(fitted + noise) for noise in rng.normal(0, 0.01, (500, 7)))
        > objective(fitted) - 1e-4
    )


def test_ngrams_cover_full_text_and_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "same",
        "same",
        EDGE_CASE_TEXTS[-1] + "tail",
    ]
    batch_ngrams = ngrams(pa.array(texts)).to_pylist()
    assert batch_ngrams == [ngrams(pa.array([text]))[0].as_py() for text in texts]
    assert batch_ngrams[:3] == [[], [], []] and set(batch_ngrams[-1]) > set(
        batch_ngrams[-4]
    )


def test_handles_edge_case_rows_with_capped_training_sample(spark):
    rows = [
        (doc_id, random_text(doc_id, 60) if doc_id % 2 else f"w{doc_id} " * 60)
        for doc_id in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (None, 1),
        (0, None),
        (2, 7),
        (1, 1),
        (999, 0),
    ]
    docs_df = documents(
        spark, [*rows, *rows[:5], (None, "stray"), *enumerate(EDGE_CASE_TEXTS, 300)]
    )
    model = fit_classifier(
        docs_df,
        make_df(spark, labels, LABELS_SCHEMA),
        max_examples=60,
        max_indicators=3000,
    )
    assert np.count_nonzero(model.ratios) <= 3000
    scored_rows = rows_of(docs_df.select("doc_id", model.probability("text")))
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert all(round(dict(scored_rows)[doc_id]) == doc_id % 2 for doc_id in range(200))


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(0, 1), (1, 1)], 0.6, 1), ([(0, 0)], 0, 0.4)],
)
def test_falls_back_to_class_prior_with_too_few_labels(spark, labels, low, high):
    docs_df = documents(spark, [(0, "a b"), (1, None), (2, "c")])
    model = fit_classifier(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert all(
        low <= score <= high
        for (score,) in rows_of(docs_df.select(model.probability("text")))
    )
    assert documents(spark, []).select(model.probability("text")).isEmpty()
