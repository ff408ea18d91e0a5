"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py SOURCE TARGET``.

Each stage takes the Spark session, the output of the previous stage, and the source directory. All stages
except the last return documents with the same columns as their input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.llm import settings
from moorline.llm.corpus import read_table
from moorline.llm.encoding import token_count
from moorline.llm.host_rules import drop_low_quality
from moorline.llm.mixing import mix_documents
from moorline.llm.packing import pack_documents
from moorline.llm.simhash import drop_near_duplicates
from moorline.llm.surrogates import replace_pii
from moorline.session import build_session
from moorline.sources.scratch import materialize, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and all documents from sources where most fail."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_DIFFERING_BITS
    )


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if present."""
    masked_df = replace_pii(docs, settings.get_surrogate_key(spark))
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target domain, language and source weights."""
    return mix_documents(
        docs, token_count("text", settings.create_encoder()), settings.MIXTURE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per training sequence."""
    return pack_documents(
        docs, settings.create_encoder(), settings.SEQUENCE_TOKENS
    ).sequences()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_surrogates", protect_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("target", help="new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
