"""Sample a corpus to match target weights over a domain > language > source hierarchy."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moorline.llm.corpus import select_documents, identity
from moorline.llm.running_totals import with_exclusive_running_total
from moorline.operators.joins import null_safe_join
from moorline.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Weights:
    """Weights of the nodes at one level, relative to their siblings. A weight of zero excludes a node.

    A key is either a node name or a full path from the domain, such as ``("web", "en")``. Paths take precedence.
    """

    named: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    others: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf") for weight in [*self.named.values(), self.others]
        ):
            raise ValueError("weights must be finite and not negative")

    def at(self, level: str) -> Column:
        path = LEVELS[: LEVELS.index(level) + 1]
        by_path = {
            key: float(weight)
            for key, weight in self.named.items()
            if isinstance(key, tuple)
        }
        by_name = {
            key: float(weight)
            for key, weight in self.named.items()
            if key not in by_path
        }
        return F.coalesce(
            _map_lookup(by_path, F.array(*path)),
            _map_lookup(by_name, F.col(level)),
            F.lit(self.others),
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``domain_of_source`` maps sources to domains; unmapped sources fall back to ``default_domain``. The budget
    is ``tokens`` if set, otherwise ``corpus_share`` times the corpus token count. Each document is sampled at
    most ``max_epochs`` times.
    """

    domains: Weights = Weights()
    languages: Weights = Weights()
    sources: Weights = Weights()
    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def allocate_leaf_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``leaf_tokens`` (the sum of ``n_tokens``) and ``budget`` per ``domain``, ``lang`` and ``source``.

    Each node splits its budget among its children by weight. A child's shortfall is redistributed to its siblings
    first, and only the remainder goes to the parent's siblings. Budgets are integers that sum to the configured
    total, capped by what ``max_epochs`` allows. A node may have any number of children, such as one per host.
    """
    weights = dict(zip(LEVELS, (config.domains, config.languages, config.sources)))
    is_included = F.least(*(weights[level].at(level) for level in LEVELS)) > 0
    leaves = token_counts.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("leaf_tokens"))
    supply = F.when(is_included, F.col("leaf_tokens") * config.max_epochs).otherwise(0)
    leaves = materialize(leaves.withColumn("supply", supply))

    total_budget = config.tokens
    if total_budget is None:
        total_budget = round(
            config.corpus_share * (leaves.agg(F.sum("leaf_tokens")).head()[0] or 0)
        )
    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_keys = list(LEVELS[:depth])
        sums = (F.sum(name).alias(name) for name in ("supply", "leaf_tokens"))
        nodes = leaves.filter("supply > 0").groupBy(*parent_keys, level).agg(*sums)
        nodes = nodes.withColumn("weight", weights[level].at(level))
        group_keys = [*parent_keys, "weight", "supply"]
        groups = nodes.groupBy(*group_keys).agg(F.count("*").alias("alike"))
        if parent_keys:
            groups = null_safe_join(
                groups,
                budgets.select(*parent_keys, F.col("budget").alias("pool")),
                parent_keys,
            )
        else:
            groups = groups.withColumn("pool", F.lit(total_budget))
        ranked = null_safe_join(
            with_exclusive_running_total(nodes, group_keys, [level], F.lit(1), "turn"),
            _allocate_budget(groups, parent_keys),
            group_keys,
        )
        budgets = ranked.withColumn(
            "budget", F.expr("allowance DIV alike + int(turn < allowance % alike)")
        )
    return budgets.select(*LEVELS, "leaf_tokens", "budget")


def sample_mixture(
    docs: DataFrame, n_tokens: Column, config: MixtureConfig
) -> DataFrame:
    """Return one row per sample, with ``doc_id``, its leaf, ``epoch``, ``n_tokens`` and ``shuffle_key``.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``. Each epoch is a seeded shuffle of a leaf, ordered by
    ascending ``shuffle_key``. Documents that start within the leaf's ``budget`` are selected. They are never
    truncated, so the last one may exceed the budget; ``budgeted_tokens`` counts the tokens that fall within it.

    A null language or source is treated as a regular node with the ``others`` weight. Rows are deduplicated on
    the four input columns. Documents with no tokens are never sampled.
    """
    output_cols = ["epoch", "n_tokens", "budgeted_tokens", "budget", "shuffle_key"]
    return _sample_documents(docs, n_tokens, config).select(
        "identity.doc_id", *LEVELS, *output_cols
    )


def mix_documents(
    docs: DataFrame, n_tokens: Column, config: MixtureConfig
) -> DataFrame:
    """Return each document's full row once for every time ``sample_mixture`` samples it."""
    return select_documents(
        _sample_documents(docs, n_tokens, config), docs, identity("lang", "source")
    )


def _sample_documents(
    docs: DataFrame, n_tokens: Column, config: MixtureConfig
) -> DataFrame:
    domain = F.coalesce(
        _map_lookup(config.domain_of_source, F.col("source")),
        F.lit(config.default_domain),
    )
    n_tokens_col = n_tokens.cast("bigint").alias("n_tokens")
    token_counts = docs.select(
        identity("lang", "source"),
        domain.alias("domain"),
        "lang",
        "source",
        n_tokens_col,
    )
    token_counts = materialize(token_counts.filter("n_tokens > 0").distinct())
    budgeted = null_safe_join(
        token_counts, materialize(allocate_leaf_budgets(token_counts, config)), LEVELS
    )
    shuffle_key = F.xxhash64(F.lit(config.seed), "epoch", "identity")

    # Full epochs include every document, so only each leaf's final, partial epoch needs sorting.
    full_epochs = budgeted.filter("budget >= leaf_tokens").selectExpr(
        "*",
        "n_tokens AS budgeted_tokens",
        "explode(sequence(0L, budget DIV leaf_tokens - 1)) AS epoch",
    )
    partial_epoch = budgeted.filter("budget % leaf_tokens > 0").selectExpr(
        "*", "budget DIV leaf_tokens AS epoch"
    )
    partial_epoch = partial_epoch.withColumn("shuffle_key", shuffle_key)
    ordered = with_exclusive_running_total(
        partial_epoch, LEVELS, ["shuffle_key", "identity"], F.col("n_tokens"), "before"
    )
    capped = ordered.withColumn(
        "budgeted_tokens", F.expr("least(n_tokens, budget % leaf_tokens - before)")
    )
    return (
        capped.filter("budgeted_tokens > 0")
        .drop("before")
        .unionByName(full_epochs.withColumn("shuffle_key", shuffle_key))
    )


def _allocate_budget(groups: DataFrame, parent_keys: list[str]) -> DataFrame:
    """Allocate ``min(supply, rate * weight)`` to each node, at the rate that exhausts its parent's ``pool``.

    Siblings with equal weight and supply arrive as one row, counted in ``alike``, and share one ``allowance``.
    This keeps window partitions small for any number of siblings: n tokens yield fewer than sqrt(2n) distinct supplies.

    Siblings exhaust their supply in order of supply / weight. Assuming that all preceding rows are exhausted gives
    a lower bound on the rate, and that bound is exact for one of the rows.
    """
    sibling_window = Window.partitionBy(*parent_keys or [F.lit(0)])
    asc_window = sibling_window.orderBy(
        F.col("supply") / F.col("weight"), "supply", "weight"
    )
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    desc_window = sibling_window.orderBy(
        F.desc(F.col("supply") / F.col("weight")), F.desc("supply"), F.desc("weight")
    )

    def sum_preceding(expr: str) -> Column:
        return F.coalesce(F.sum(F.expr(expr)).over(preceding_window), F.lit(0))

    rate = (F.col("pool") - sum_preceding("alike * supply")) / F.sum(
        F.expr("alike * weight")
    ).over(desc_window)
    share = F.col("alike") * F.least(
        "supply", F.max("rate").over(sibling_window) * F.col("weight")
    )
    with_shares = groups.withColumn("rate", rate).withColumn("share", share)
    rounded = F.round(sum_preceding("share") + F.col("share")) - F.round(
        sum_preceding("share")
    )
    return with_shares.withColumn(
        "allowance", F.least(rounded.cast("bigint"), F.expr("alike * supply"))
    )


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    entries = (
        F.lit(list(part) if isinstance(part, tuple) else part)
        for entry in mapping.items()
        for part in entry
    )
    return F.try_element_at(F.create_map(*entries), key) if mapping else F.lit(None)
