"""Count greedy WordPiece tokens in linear time, based on LinMaxMatch (Song et al., EMNLP 2021)."""

import json
from collections import deque
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from moorline.llm.tasks import text_arrow_column

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_WORD_CACHE_SIZE = 1 << 18

# The trie has two roots: one for word-initial pieces and one for continuation pieces.
_WORD_ROOT, _REST_ROOT, _NOWHERE = 0, 1, -1


class PieceAutomaton:
    """A vocabulary trie with a failure link and a pop count on each node, used when no edge matches.

    The failure link points to the suffix that remains after popping the longest matching pieces off the front,
    and the pop count is the number of those pieces. Each byte is read once, and pieces are never materialized.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_ROOT, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._insert(_REST_ROOT, piece) for piece in continuation_pieces if piece
        }
        self._fails, self._pops = [_NOWHERE] * len(self._edges), [0] * len(self._edges)
        queue = deque([_WORD_ROOT, _REST_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                self._fails[node], self._pops[node] = (
                    (_REST_ROOT, 1)
                    if node in terminal_nodes
                    else self._fall(parent, byte)
                )
                queue.append(node)

    @classmethod
    def from_file(cls, path: str) -> "PieceAutomaton":
        """Load a SentencePiece ``.model``, a ``tokenizers`` WordPiece ``.json``, or a list with ``##`` prefixes."""
        if path.endswith(".model"):
            model = SentencePieceProcessor(model_file=path)
            special_checks = (model.is_control, model.is_unknown, model.is_byte)
            pieces = [
                model.id_to_piece(id_)
                for id_ in range(len(model))
                if not any(check(id_) for check in special_checks)
            ]
            return cls(*_split_by_prefix(pieces, "▁"))
        content = Path(path).read_text(encoding="utf-8")
        if not path.endswith(".json"):
            return cls(*reversed(_split_by_prefix(content.split(), "##")))
        model = json.loads(content)["model"]
        if model["type"] != "WordPiece":
            raise ValueError(
                f"{path} holds a {model['type']} vocabulary, which does not mark where words begin"
            )
        return cls(
            *reversed(
                _split_by_prefix(
                    list(model["vocab"]), model["continuing_subword_prefix"]
                )
            )
        )

    def count(self, word: bytes) -> int:
        """Count a word's pieces using greedy longest-match-first. Return 0 if the word cannot be tokenized."""
        edges = self._edges
        failure_links = self._fails
        pop_counts = self._pops
        node, num_pieces = _WORD_ROOT, 0
        for byte in word:
            while byte not in edges[node]:
                num_pieces = num_pieces + pop_counts[node]
                node = failure_links[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][byte]
        while node > _REST_ROOT:
            num_pieces = num_pieces + pop_counts[node]
            node = failure_links[node]
        return num_pieces if node == _REST_ROOT else 0

    def measure(self, text: bytes) -> tuple[int, int, int]:
        """Return a text's word, token and unknown-word counts. Each unknown word counts as one token."""
        counts = list(map(self._remembered_count, text.split()))
        num_unknown = counts.count(0)
        return len(counts), sum(counts) + num_unknown, num_unknown

    @cached_property
    def _remembered_count(self) -> Callable[[bytes], int]:
        return lru_cache(_WORD_CACHE_SIZE)(self.count)

    def _insert(self, node: int, piece: str) -> int:
        for byte in piece.encode():
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall(self, parent: int, byte: int) -> tuple[int, int]:
        node = self._fails[parent]
        pop_count = self._pops[parent]
        while node != _NOWHERE and byte not in self._edges[node]:
            node, pop_count = self._fails[node], pop_count + self._pops[node]
        return (
            (_NOWHERE, 0) if node == _NOWHERE else (self._edges[node][byte], pop_count)
        )


def count_pieces(
    docs: DataFrame, automaton: PieceAutomaton, keys: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keys`` with the ``n_words``, ``n_tokens`` and ``n_unknown`` of its full ``text``.

    Words are split on ASCII whitespace and have no length limit. A null or empty text has zero counts. Rows are
    processed independently, without a shuffle, so null keys and duplicate rows are preserved.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)
    counts_type = pa.struct([(name, pa.int64()) for name in _COUNT_COLUMNS])
    counts = text_arrow_column(
        lambda texts: pa.array(
            map(broadcast_automaton.value.measure, texts.cast(pa.binary()).to_pylist()),
            counts_type,
        ),
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
        "text",
    )
    return docs.select(F.struct(*keys).alias("keys"), counts.alias("counts")).select(
        "keys.*", "counts.*"
    )


def aggregate_piece_counts(
    docs: DataFrame, automaton: PieceAutomaton, group_by: Iterable[str]
) -> DataFrame:
    """Sum the ``count_pieces`` counts per group (e.g. language), adding ``n_docs`` and ``tokens_per_word``."""
    group_by = list(group_by)
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    totals = (
        count_pieces(docs, automaton, group_by)
        .groupBy(*group_by)
        .agg(F.count("*").alias("n_docs"), *sums)
    )
    return totals.withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))


def _split_by_prefix(pieces: list[str], prefix: str) -> tuple[list[str], list[str]]:
    """Return the pieces that start with ``prefix``, with the prefix stripped, and the remaining pieces."""
    stripped = [
        piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
    ]
    return stripped, [piece for piece in pieces if not piece.startswith(prefix)]
