"""Preconfigured jobs that run each operator over the full tables in a source folder."""

import zlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.llm import settings
from moorline.llm.classifier import fit_classifier
from moorline.llm.corpus import read_table
from moorline.llm.embedding_dedup import cluster_embeddings
from moorline.llm.encoding import token_count, resolve_tokenizer_path
from moorline.llm.host_rules import evaluate_documents
from moorline.llm.mixing import sample_mixture
from moorline.llm.packing import pack_documents
from moorline.llm.simhash import cluster_near_duplicates
from moorline.llm.surrogates import pseudonymize
from moorline.llm.tasks import arrow_column, to_bytes_and_offsets
from moorline.llm.token_store import write_token_store
from moorline.llm.word_pieces import PieceAutomaton, count_pieces
from moorline.sources.scratch import resolve_target_folder

# Checksums are computed over token ids as little-endian 32-bit integers, regardless of storage width.
_CHECKSUM_DTYPE = "<u4"


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Sample documents to match the target domain, language and source weights."""
    docs = read_table(spark, source, "documents")
    return sample_mixture(
        docs, token_count("text", settings.create_encoder()), settings.MIXTURE
    )


def stored_token_ids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read each back through the index and checksum its token ids."""
    folder = str(resolve_target_folder(spark, target) / "tokens")
    encoder = settings.create_encoder(settings.STORE_TOKENIZER)
    store = write_token_store(read_table(spark, source, "documents"), folder, encoder)
    return (
        store.read_all(spark, _CHECKSUM_DTYPE)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality. One fifth are ``held_out``, with their labels excluded from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, source, "documents")
    labels = (
        read_table(spark, source, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    score = fit_classifier(docs, labels).probability("text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= settings.MIN_QUALITY_SCORE).cast("int")
    )


def word_piece_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the word pieces in each document using greedy tokenization."""
    automaton = PieceAutomaton.from_file(
        resolve_tokenizer_path(settings.PIECE_VOCABULARY)
    )
    return count_pieces(read_table(spark, source, "documents"), automaton)


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster and whether it is the cluster's representative."""
    return cluster_embeddings(
        read_table(spark, source, "embeddings"), settings.MIN_COSINE
    )


def text_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate cluster."""
    docs = read_table(spark, source, "documents")
    clusters = cluster_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_DIFFERING_BITS
    )
    return clusters.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def pseudonymized_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    return pseudonymize(
        read_table(spark, source, "documents"), settings.get_surrogate_key(spark)
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    packing = pack_documents(
        read_table(spark, source, "documents"),
        settings.create_encoder(),
        settings.SEQUENCE_TOKENS,
    )
    pieces = packing.pieces.withColumn(
        "ids_crc32", arrow_column(partial(_crc32, packing.dtype), "bigint", "ids")
    )
    return pieces.drop("ids").join(packing.places, "piece_key").drop("piece_key")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the document- and host-level quality filters."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_documents(read_table(spark, source, "documents"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "host", "host_rejected"
    )


def _crc32(dtype: np.dtype, payloads: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(payloads)
    token_ids, offsets = (
        data.view(dtype).astype(_CHECKSUM_DTYPE),
        (offsets // dtype.itemsize).tolist(),
    )
    return pa.array(
        [zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)],
        pa.int64(),
    )
