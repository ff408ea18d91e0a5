import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moorline.llm.mixing import (
    MixtureConfig,
    Weights,
    sample_mixture,
    allocate_leaf_budgets,
    mix_documents,
)
from moorline.llm.running_totals import with_exclusive_running_total
from tests.helpers import LARGE_DATA_CONF, assert_rows_equal, make_df, rows_of, settings
from tests.llm.samples import EDGE_CASE_TEXTS, documents, whole

LEAVES = [
    ("web", "en", "a", 10),
    ("web", "en", "b", 900),
    ("web", "de", "c", 500),
    ("books", "en", "d", 300),
]


@pytest.mark.parametrize(
    "recipe, budgets",
    [
        pytest.param(MixtureConfig(tokens=80), [10, 10, 20, 40], id="no shortage"),
        pytest.param(
            MixtureConfig(tokens=400),
            [10, 90, 100, 200],
            id="a sibling source steps in, nobody else",
        ),
        pytest.param(
            MixtureConfig(tokens=1000),
            [10, 340, 350, 300],
            id="a short domain passes its share on",
        ),
        pytest.param(
            MixtureConfig(tokens=1500),
            [10, 690, 500, 300],
            id="and then a short language",
        ),
        pytest.param(
            MixtureConfig(tokens=9999),
            [10, 900, 500, 300],
            id="too little of everything",
        ),
        pytest.param(
            MixtureConfig(tokens=1000, max_epochs=3),
            [30, 220, 250, 500],
            id="epochs raise the supply",
        ),
        pytest.param(
            MixtureConfig(tokens=400, sources=Weights({"c": 0})),
            [10, 190, None, 200],
            id="zero leaves out",
        ),
        pytest.param(
            MixtureConfig(
                Weights({"web": 4}), Weights({"de": 9, ("web", "de"): 3}), tokens=100
            ),
            [10, 10, 60, 20],
            id="a path prevails over a name",
        ),
    ],
)
def test_budgets_match_hand_computed_values(spark, recipe, budgets):
    sizes_df = make_df(
        spark, LEAVES, "domain string, lang string, source string, n_tokens bigint"
    )
    expected = [(source, budget) for source, budget in zip("abcd", budgets) if budget]
    assert_rows_equal(
        allocate_leaf_budgets(sizes_df, recipe).select("source", "budget"), expected
    )


def test_tied_siblings_get_integer_budgets_that_sum_to_total(spark):
    sizes_df = spark.range(21).selectExpr(
        "'web' AS domain", "string(id % 3) AS lang", "string(id) source", "50 n_tokens"
    )
    budgets = (
        allocate_leaf_budgets(sizes_df, MixtureConfig(tokens=100)).toPandas().budget
    )
    assert budgets.sum() == 100 and set(budgets) == {4, 5}


def test_budgets_are_exact_with_many_siblings(spark):
    columns = (
        "'web' AS domain",
        "'en' AS lang",
        "string(id) AS source",
        "if(id % 3 = 0, 2, 50 + id % 2) AS n_tokens",
    )
    with settings(spark, LARGE_DATA_CONF):
        budgets_df = allocate_leaf_budgets(
            spark.range(30_000).selectExpr(*columns), MixtureConfig(tokens=225_001)
        )
        assert_rows_equal(
            budgets_df.groupBy("budget").count(),
            [(2, 10_000), (10, 14_999), (11, 5_001)],
        )


def test_each_leaf_samples_a_prefix_of_its_shuffled_epochs(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            "x" * rng.randint(1, 40),
            rng.choice(["en", None]),
            "rare" if n < 30 else None,
        )
        for n in range(400)
    ]
    docs_df = documents(spark, rows)

    def collect_sample(df=docs_df, **options) -> pd.DataFrame:
        samples = (
            sample_mixture(df, F.length("text"), MixtureConfig(max_epochs=4, **options))
            .fillna("-")
            .toPandas()
        )
        return samples.sort_values(
            ["lang", "source", "epoch", "shuffle_key"], ignore_index=True
        )

    leaf_cols = ["lang", "source"]
    all_epochs = collect_sample(corpus_share=4)
    with settings(spark, LARGE_DATA_CONF):
        mixture = collect_sample(docs_df.repartition(5), tokens=3000)
    assert len(all_epochs) == 4 * len(rows) and mixture.epoch.max() >= 2
    assert list(mixture.groupby(leaf_cols).budgeted_tokens.sum()) == [750] * 4
    prefix = all_epochs[
        all_epochs.groupby(leaf_cols).n_tokens.cumsum() - all_epochs.n_tokens < 750
    ]
    assert list(zip(mixture.doc_id, mixture.epoch)) == list(
        zip(prefix.doc_id, prefix.epoch)
    )
    assert list(all_epochs.doc_id[all_epochs.epoch == 0]) != list(
        all_epochs.doc_id[all_epochs.epoch == 1]
    )
    assert set(collect_sample(tokens=3000, seed=1).doc_id) != set(mixture.doc_id)


def test_returns_one_full_document_per_sample(spark):
    rows = [
        (None, "no id", "en", "a"),
        (1, "reused id"),
        (1, "another text"),
        (2, EDGE_CASE_TEXTS[-1]),
    ]
    docs_df = documents(spark, [*rows, rows[1], (3, None), (4, "")])
    config = MixtureConfig(corpus_share=2, max_epochs=2)
    assert_rows_equal(mix_documents(docs_df, F.length("text"), config), whole(rows * 2))
    assert mix_documents(documents(spark, []), F.length("text"), config).isEmpty()


def test_running_total_spreads_skewed_key_across_partitions(spark):
    df = spark.range(0, 9000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, NULL, 'hot') AS key"
    )
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "32"}):
        totals_df = with_exclusive_running_total(df, ["key"], ["id"], F.lit(2), "sum")
        totals = rows_of(totals_df.withColumn("task", F.spark_partition_id()))
    assert all(
        total == 2 * (id_ - id_ // 3 - 1 if key else id_ // 3)
        for id_, key, total, _ in totals
    )
    assert pd.Series(
        [partition_id for *_, partition_id in totals]
    ).value_counts().max() < 0.2 * len(totals)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Weights({"en": -1})
