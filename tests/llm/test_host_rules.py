import duckdb
import numpy as np
import pyarrow as pa
import pytest

from moorline.llm.host_rules import (
    fit_beta_prior,
    extract_host,
    drop_low_quality,
    evaluate_documents,
)
from moorline.llm.host_rules_sql import QUALITY_VERDICTS
from moorline.llm.queries import quality_verdicts
from tests.helpers import assert_rows_equal, make_df, rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text, whole

GOOD, JUNK = random_text(0, 80), "buy now"


def make_host_documents(**host_counts: tuple[int, int]) -> list[tuple]:
    """Build document rows from a ``(good, bad)`` pair of document counts per host."""
    texts = [
        (text, host)
        for host, (good, bad) in host_counts.items()
        for text in [GOOD] * good + [JUNK] * bad
    ]
    return [(doc_id, text, "en", host) for doc_id, (text, host) in enumerate(texts)]


MIXED_HOST_DOCUMENTS = make_host_documents(
    farm=(2, 18), unlucky=(1, 2), **{f"site{n}": (19, 1) for n in range(40)}
)


def assert_verdicts_match_sql(spark, source):
    conn = duckdb.connect()
    conn.register(
        "documents", spark.read.parquet(f"{source}/documents.parquet").toArrow()
    )
    assert_rows_equal(
        quality_verdicts(spark, str(source)),
        rows_of(pa.table(conn.sql(QUALITY_VERDICTS))),
    )


def test_sample_corpus_matches_reference_sql(spark, typical):
    assert_verdicts_match_sql(spark, typical)


def test_edge_case_texts_and_low_quality_host_match_reference_sql(spark, tmp_path):
    documents(
        spark, [*MIXED_HOST_DOCUMENTS, *enumerate(EDGE_CASE_TEXTS, 5000)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert_verdicts_match_sql(spark, tmp_path)


def test_quality_signals_match_hand_computed_values(spark):
    texts = ["a b c a b c d", "x x x x", "é#\n \né#\né# \n \n<>", None]
    signal_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert_rows_equal(
        evaluate_documents(documents(spark, enumerate(texts))).select(*signal_cols),
        [
            (0, 7, 7, 0, 0, 6),
            (1, 4, 4, 0, 0, 4),
            (2, 4, 8, 5, 1, 0),
            (3, 0, 0, 0, 0, 0),
        ],
    )


def test_rule_thresholds_are_inclusive(spark):
    failures_by_text = {
        random_text(1, 50): [],
        random_text(1, 49): ["too_short"],
        random_text(1, 30) + " x" * 30: [],
        random_text(1, 30) + " x" * 31: ["repetitive"],
        random_text(1, 50) + "#" * 5: [],
        random_text(1, 50) + "#" * 6: ["symbol_heavy"],
    }
    evaluated_df = evaluate_documents(documents(spark, enumerate(failures_by_text)))
    assert_rows_equal(
        evaluated_df.select("doc_id", "failed_rules"),
        enumerate(failures_by_text.values()),
    )


def test_drops_low_quality_host_but_keeps_host_with_small_sample(spark):
    filtered_df = drop_low_quality(documents(spark, MIXED_HOST_DOCUMENTS))
    assert_rows_equal(
        filtered_df,
        whole(
            row for row in MIXED_HOST_DOCUMENTS if row[1] == GOOD and row[3] != "farm"
        ),
    )


def test_handles_null_sources_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, GOOD),
        (1, GOOD),
        (1, GOOD),
        *((doc_id, JUNK) for doc_id in range(2, 30)),
    ]
    assert_rows_equal(drop_low_quality(documents(spark, rows)), whole(rows[:3]))
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    host_sizes = rng.integers(1, 60, 20_000)
    counts = zip(
        host_sizes.tolist(),
        rng.binomial(host_sizes, rng.beta(2, 8, len(host_sizes))).tolist(),
    )
    prior = fit_beta_prior(
        make_df(spark, list(counts), "host_docs bigint, host_failures bigint")
    )
    assert prior == pytest.approx((2, 8), rel=0.05)


def test_extracts_normalized_host_from_url(spark):
    host_by_url = {
        "https://WWW.Shop.example:8080/a b": "shop.example",
        "http://me@x.example?q": "x.example",
    }
    host_by_url |= {"Books": "Books", None: None}
    urls_df = make_df(spark, [(url,) for url in host_by_url], "url string")
    assert_rows_equal(urls_df.select("url", extract_host("url")), host_by_url.items())
