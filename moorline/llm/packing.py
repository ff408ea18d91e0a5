"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Only the histogram of piece lengths is passed to ``packing_plan``. The plan defines an ordered list of slots for
each length, so Spark only has to rank the pieces of each length and assign the n-th piece to the n-th slot.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.llm.encoding import Encoder
from moorline.llm.packing_plan import Configuration, plan_sequences
from moorline.llm.running_totals import with_exclusive_running_total
from moorline.llm.tasks import (
    arrow_column,
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    text_arrow_column,
)
from moorline.sources.scratch import materialize


@dataclass(frozen=True)
class PackingResult:
    """Document pieces and their assigned slots, with ``piece_key`` as the join key.

    ``pieces`` has ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (token ids of ``dtype`` as raw bytes).
    ``places`` has the zero-based ``sequence_id`` and ``offset``.
    """

    pieces: DataFrame
    places: DataFrame
    dtype: np.dtype

    def sequences(self) -> DataFrame:
        """Return one row per sequence, with its unpadded ``input_ids``, ``doc_ids``, ``pieces`` and ``lengths``."""
        assigned = self.pieces.join(self.places, "piece_key")
        parts = F.array_sort(
            F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
        ).alias("parts")
        concatenated_ids = F.expr(
            "aggregate(parts.ids, binary(''), (whole, part) -> concat(whole, part))"
        )
        return (
            assigned.groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"), parts)
            .select(
                "sequence_id",
                "n_tokens",
                *(
                    F.col(f"parts.{name}").alias(f"{name}s")
                    for name in ("doc_id", "piece", "length")
                ),
                arrow_column(
                    partial(_decode_id_lists, self.dtype),
                    "array<int>",
                    concatenated_ids,
                ).alias("input_ids"),
            )
        )


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 1024
) -> PackingResult:
    """Tokenize the ``text`` of each ``doc_id`` and pack the pieces into a near-minimal number of sequences.

    A document longer than ``capacity`` is split into a leading remainder followed by full-length pieces. Null or
    empty text encodes to just the EOS token. Every row is packed, including duplicates and null ids. Pieces of
    equal length are assigned to slots in pseudo-random order, so adjacent pieces in a sequence are unrelated.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    schema = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    split_docs = docs.select(
        "doc_id",
        text_arrow_column(
            partial(_pieces, broadcast_encoder, capacity), schema, "text"
        ).alias("pieces"),
    )
    pieces = split_docs.select("doc_id", F.inline("pieces"))
    pieces = materialize(
        pieces.withColumn("piece_key", F.monotonically_increasing_id())
    )

    # Safe to collect: the histogram has at most one row per length up to the capacity.
    plan = plan_sequences(dict(pieces.groupBy("length").count().collect()), capacity)
    hashed = pieces.select(
        "piece_key", "length", F.xxhash64("doc_id", "piece").alias("draw")
    )
    ranked = with_exclusive_running_total(
        hashed, ["length"], ["draw", "piece_key"], F.lit(1), "rank"
    )
    slot = arrow_column(
        partial(_places, _slots_by_length(plan)),
        "sequence_id bigint, offset bigint",
        "length",
        "rank",
    )
    return PackingResult(
        pieces,
        ranked.select("piece_key", slot.alias("at")).select("piece_key", "at.*"),
        encoder.dtype,
    )


def _pieces(encoder: Broadcast, capacity: int, texts: pa.Array) -> pa.Array:
    ids, text_offsets = encoder.value.encode(texts)
    piece_counts = -(-np.diff(text_offsets) // capacity)
    list_offsets = sizes_to_offsets(piece_counts)
    text_idx = np.repeat(np.arange(len(texts)), piece_counts)
    piece_idx = np.arange(len(text_idx)) - list_offsets[text_idx]
    piece_offsets = np.r_[
        0,
        text_offsets[text_idx + 1]
        - (piece_counts[text_idx] - 1 - piece_idx) * capacity,
    ]
    fields = {
        "piece": piece_idx.astype(np.int32),
        "start": piece_offsets[:-1] - text_offsets[text_idx],
        "length": np.diff(piece_offsets),
        "ids": to_binary_array(ids, piece_offsets),
    }
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )


def _slots_by_length(plan: Counter[Configuration]) -> dict[int, np.ndarray]:
    """Map each length to its run-length encoded slots, as rows of (count, first sequence id, offset in sequence)."""
    slot_runs = defaultdict(list)
    first_sequence_id = 0
    for configuration, count in sorted(plan.items()):
        for length, offset in zip(configuration, accumulate(configuration, initial=0)):
            slot_runs[length].append((count, first_sequence_id, offset))
        first_sequence_id += count
    return {length: np.array(runs) for length, runs in slot_runs.items()}


def _places(
    offers: dict[int, np.ndarray], lengths: pa.Array, ranks: pa.Array
) -> pa.Array:
    lengths = lengths.to_numpy()
    ranks = ranks.to_numpy()
    sequence_ids, offsets = np.empty((2, len(ranks)), np.int64)
    for length in np.unique(lengths):
        counts, first_ids, run_offsets = offers[length].T
        mask = lengths == length
        first_ranks = sizes_to_offsets(counts)
        run = np.searchsorted(first_ranks, ranks[mask], side="right") - 1
        sequence_ids[mask], offsets[mask] = (
            first_ids[run] + ranks[mask] - first_ranks[run],
            run_offsets[run],
        )
    return pa.StructArray.from_arrays(
        [sequence_ids, offsets], ["sequence_id", "offset"]
    )


def _decode_id_lists(dtype: np.dtype, payloads: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(payloads)
    return pa.ListArray.from_arrays(
        (offsets // dtype.itemsize).astype(np.int32), data.view(dtype).astype(np.int32)
    )
