"""Document-level quality rules and host-level filtering.

If a host serves mostly low-quality documents, all of its documents are rejected, even those that pass the rules.
Each host's failure rate is first shrunk towards the global rate, so a few bad documents cannot get a host rejected.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.llm.tasks import text_arrow_column
from moorline.operators.joins import null_safe_join
from moorline.sources.scratch import materialize

_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_SYMBOLS = b"#*$%&|<>"

# Prior strength as a document pseudo-count. The upper bound ensures that a large host's own data dominates.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality and for a host's smoothed failure rate."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.7
    max_host_failure_rate: float = 0.5

    def base(self) -> dict[str, Column]:
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": F.col("n_repeat_words")
            > self.max_repeat_share * F.col("n_words"),
        }

    def all(self) -> dict[str, Column]:
        return self.base() | {
            "symbol_heavy": F.col("n_symbols")
            > self.max_symbols_per_word * F.col("n_words"),
            "repeated_lines": F.col("n_dup_lines")
            > self.max_dup_line_share * F.col("n_lines"),
        }


def text_signals(text: Column | str) -> Column:
    """Return a struct of exact counts for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by any repeated word trigram.
    """
    signals_type = pa.struct([(name, pa.int64()) for name in _SIGNALS])
    return text_arrow_column(
        lambda texts: pa.array(
            map(_compute_signals, texts.cast(pa.binary()).to_pylist()), signals_type
        ),
        ", ".join(f"{name} bigint" for name in _SIGNALS),
        text,
    )


def extract_host(origin: Column | str) -> Column:
    """Return a URL's lowercased host without ``www.``. Other values, such as source names, are returned unchanged."""
    host = F.regexp_extract(
        origin, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]+)", 1
    )
    return F.when(host != "", F.lower(host)).otherwise(F.concat(origin))


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates by the method of moments (Kleinman, 1973).

    ``host_stats`` must have ``host_docs`` and ``host_failures``. The fit corrects for binomial sampling variance.
    """
    n_hosts, n_docs, n_failures, squared_docs, squared_failures = host_stats.selectExpr(
        "count(*)",
        "sum(host_docs)",
        "sum(host_failures)",
        "sum(pow(host_docs, 2))",
        "sum(pow(host_failures, 2) / host_docs)",
    ).head()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    mean = n_failures / n_docs if n_hosts else 0.0
    strength = max_strength
    if 1 < n_hosts < n_docs and 0 < mean < 1:
        chi_squared = (squared_failures - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / (
            n_docs - squared_docs / n_docs - (n_hosts - 1)
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate per-document ``failed_rules`` by ``host`` into a smoothed ``host_rate`` and ``host_rejected`` flag."""
    counts = F.expr("count(*) AS host_docs"), F.expr(
        "count_if(size(failed_rules) > 0) AS host_failures"
    )
    host_stats = materialize(
        rule_results.filter("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    alpha, beta = fit_beta_prior(host_stats)
    rate = (F.col("host_failures") + alpha) / (F.col("host_docs") + alpha + beta)
    return host_stats.withColumns(
        {"host_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def evaluate_documents(
    docs: DataFrame, origin: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` signals, failed rules, host failure rate and ``kept`` flag.

    The ``origin`` column holds a URL or a source name. A document is kept if it fails no rule and its host is
    not rejected; a value exactly at a threshold passes. Null and empty texts fail as too short. Documents with
    a null origin skip the host check. Duplicate rows are counted separately, and ids may be null.
    """
    return _with_quality_verdict(docs, F.col("doc_id"), origin, rules)


def drop_low_quality(
    docs: DataFrame, origin: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows ``evaluate_documents`` keeps. Texts are shuffled only if the host table is too large to broadcast."""
    return (
        _with_quality_verdict(docs, F.struct("*").alias("document"), origin, rules)
        .filter("kept")
        .select("document.*")
    )


def _with_quality_verdict(
    docs: DataFrame, passthrough_col: Column, origin: str, rules: QualityRules
) -> DataFrame:
    with_signals = docs.select(
        passthrough_col,
        extract_host(origin).alias("host"),
        text_signals("text").alias("signals"),
    )
    rule_cols = {
        "base_failed": F.greatest(*rules.base().values()),
        "failed_rules": F.array_compact(
            F.array(*(F.when(fails, name) for name, fails in rules.all().items()))
        ),
    }
    rule_results = materialize(
        with_signals.select("*", "signals.*").drop("signals").withColumns(rule_cols)
    )
    host_results = evaluate_hosts(rule_results, rules).select(
        "host", "host_rate", "host_rejected"
    )
    joined = null_safe_join(rule_results, host_results, ["host"], "left").fillna(
        {"host_rejected": False}
    )
    return joined.withColumn(
        "kept", F.expr("size(failed_rules) = 0 AND NOT host_rejected")
    )


def _compute_signals(raw: bytes) -> tuple[int, ...]:
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = covered_end = 0
    if len(trigram_counts) < len(trigrams):
        for start, count in enumerate(map(trigram_counts.get, trigrams)):
            if count > 1:
                n_repeat_words += start + 3 - max(start, covered_end)
                covered_end = start + 3
    word_chars = len(b"".join(words).decode())
    n_symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(lines),
    )
