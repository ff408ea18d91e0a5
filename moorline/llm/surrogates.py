"""Pseudonymize PII with keyed surrogates that keep the text natural and the entities distinct.

Detects e-mail, street and IP addresses; phone, card, account and social security numbers; secrets and private
keys; and names that have a title, a common given name or an introduction. Scratch tables contain the original PII,
so run this inside ``scratch_scope`` or protect ``spark.checkpoint.dir`` as strictly as the corpus itself.
"""

from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorline.llm.entities import mentions
from moorline.llm.stand_ins import generate_surrogate, match_original_format
from moorline.llm.tasks import arrow_column, sanitize_text
from moorline.operators.joins import null_safe_join, union_by_name
from moorline.sources.scratch import materialize

_ATTEMPTS_PER_PASS = 4
_ENTITY_KEYS = ["kind", "value"]


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` that collides with no real value.

    Each pass generates a few candidates per unassigned entity. An unused candidate goes to exactly one entity,
    and each entity keeps the earliest candidate it wins. Nearly all entities are assigned in the first pass.
    """
    pending = materialize(entities.select(*_ENTITY_KEYS).distinct())
    reserved = pending.select(F.col("value").alias("surrogate"))
    assigned = []
    for first in count(0, _ATTEMPTS_PER_PASS):
        candidate_array = arrow_column(
            partial(_generate_candidates, key, first), "array<string>", *_ENTITY_KEYS
        )
        candidates = pending.withColumn("proposals", candidate_array)
        candidates = candidates.select(
            *_ENTITY_KEYS, F.posexplode("proposals").alias("attempt", "surrogate")
        )
        # Reserved values have a null attempt, so they rank first and block any colliding candidate.
        rank = F.row_number().over(
            Window.partitionBy("surrogate").orderBy(
                F.asc_nulls_first("attempt"), *_ENTITY_KEYS
            )
        )
        ranked = (
            union_by_name([candidates, reserved])
            .withColumn("place", rank)
            .filter("attempt IS NOT NULL")
        )
        selected = F.expr(
            "min_by(surrogate, attempt) FILTER (WHERE place = 1) AS surrogate"
        )
        result = materialize(ranked.groupBy(*_ENTITY_KEYS).agg(selected))
        assigned.append(result.filter("surrogate IS NOT NULL"))
        reserved = reserved.union(assigned[-1].select("surrogate"))
        pending = result.filter("surrogate IS NULL").drop("surrogate")
        if pending.isEmpty():
            return union_by_name(assigned)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each row's ``doc_id``, its pseudonymized ``text``, and the ``spans`` of the surrogates in that text.

    A surrogate preserves the kind, format, script and gender of the original value. The mapping from entities to
    surrogates is one-to-one across the corpus. Texts without PII, including null and empty ones, are returned
    unchanged. Duplicate rows and rows with null ids are preserved.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), key).select(
        "document.*", "spans"
    )


def replace_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` rewritten as in ``pseudonymize``."""
    return _rewrite_documents(docs, key).select("document.*")


def _rewrite_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """Materialize, shuffle and rewrite only documents with PII. The rest pass through on a second scan."""
    scanned = docs.select(
        F.struct("*").alias("document"), mentions("text").alias("mentions")
    )
    pii_docs = materialize(
        scanned.filter("size(mentions) > 0").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    pii_mentions = pii_docs.select("row", F.inline("mentions"))
    edits = null_safe_join(
        pii_mentions, assign_surrogates(pii_mentions, key), _ENTITY_KEYS
    ).groupBy("row")
    edits = edits.agg(
        F.array_sort(
            F.collect_list(F.struct("start", "end", "kind", "surrogate"))
        ).alias("edits")
    )

    spans_type = "array<struct<start: bigint, end: bigint, kind: string>>"
    result = arrow_column(
        _apply_edits,
        f"text string, spans {spans_type}",
        sanitize_text("document.text"),
        "edits",
    )
    edited = pii_docs.join(edits, "row").select("document", result.alias("new"))
    rewritten = edited.select(
        F.col("document").withField("text", F.col("new.text")).alias("document"),
        "new.spans",
    )
    return rewritten.union(
        scanned.filter("size(mentions) = 0").select(
            "document", F.array().cast(spans_type)
        )
    )


def _generate_candidates(
    key: bytes, first: int, kinds: pa.Array, values: pa.Array
) -> pa.Array:
    attempts = range(first, first + _ATTEMPTS_PER_PASS)
    entities = zip(kinds.to_pylist(), values.to_pylist())
    return pa.array(
        [
            [generate_surrogate(key, *entity, attempt) for attempt in attempts]
            for entity in entities
        ]
    )


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def rewrite_text(text: str, doc_edits: list[dict]) -> dict:
        parts, spans, cursor, shift = [], [], 0, 0
        for start, end, kind, surrogate in map(dict.values, doc_edits):
            replacement = match_original_format(text[start:end], kind, surrogate)
            parts += [text[cursor:start], replacement]
            spans.append(
                {
                    "start": start + shift,
                    "end": start + shift + len(replacement),
                    "kind": kind.split("/")[0],
                }
            )
            cursor = end
            shift = shift + len(replacement) - (end - start)
        return {"text": "".join(parts) + text[cursor:], "spans": spans}

    return pa.array(
        [
            rewrite_text(text.as_py(), doc_edits.as_py())
            for text, doc_edits in zip(texts, edits)
        ]
    )
