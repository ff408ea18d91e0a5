import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from moorline.llm import settings as production
from moorline.llm.encoding import resolve_tokenizer_path
from moorline.sources.scratch import materialize
from tests.helpers import LARGE_DATA_CONF, get_final_plan, settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(autouse=True)
def keyed(spark):
    with settings(spark, {production.SURROGATE_SECRET_CONF: "made up for the test"}):
        yield


def test_each_stage_transforms_previous_stage_output(spark, typical):
    # The email address is synthetic.
    pii_text = f"{random_text(1, 80)} nobody@mail.example.com"
    edge_cases_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS, -20), (None, pii_text), (None, pii_text)]
    )
    docs_df = with_clashing_columns(spark.read.parquet(f"{typical}/documents.parquet"))
    stage_dfs = [docs_df.unionByName(edge_cases_df, allowMissingColumns=True)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], typical)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    raw, filtered, deduped, masked, mixed, packed = (
        df.toArrow().to_pandas().fillna({"doc_id": -1}) for df in stage_dfs
    )

    assert (
        0.7 * len(raw) < len(filtered) < len(raw)
        and filtered.text.str.split().str.len().min() >= 50
    )
    assert (
        set(deduped.doc_id) < set(filtered.doc_id)
        and deduped.text.is_unique
        and pii_text in set(deduped.text)
    )
    assert (
        sorted(masked.doc_id) == sorted(deduped.doc_id)
        and not masked.text.str.contains("example.com").any()
    )
    assert (masked.n_chars == masked.text.str.len()).all()
    assert set(mixed.text) < set(masked.text) and mixed.doc_id.value_counts().max() == 2

    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(production.TRAINING_TOKENIZER)
    )
    n_tokens = mixed.text.map(lambda text: len(tokenizer.encode(text)) + 1)
    shares = (
        n_tokens.groupby(
            mixed.source.map(production.MIXTURE.domain_of_source).fillna("web")
        ).sum()
        / n_tokens.sum()
    )
    assert shares.to_dict() == pytest.approx(production.MIXTURE.domains.named, abs=0.04)
    assert packed.n_tokens.sum() == n_tokens.sum() > 0.99 * 1024 * len(packed)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_near_duplicates, corpus_pipeline.mix_sources]
)
def test_full_documents_are_shuffled_only_once(spark, typical, stage):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(
            stage(spark, spark.read.parquet(f"{typical}/documents.parquet"), typical)
        )
    assert (
        len(re.findall(r"Exchange hashpartitioning\((cast\()?identity", plan)) == 2
    ), "once for each side of the join"


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert sequences_df.isEmpty() and "input_ids" in sequences_df.columns
