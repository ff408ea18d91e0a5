import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from moorline.llm.encoding import resolve_tokenizer_path
from moorline.llm.queries import word_piece_counts
from moorline.llm.settings import PIECE_VOCABULARY, TRAINING_TOKENIZER
from moorline.llm.word_pieces import (
    PieceAutomaton,
    count_pieces,
    aggregate_piece_counts,
)
from tests.helpers import assert_rows_equal
from tests.llm.samples import documents

PIECES_STRATEGY = st.sets(st.text("abé", min_size=1, max_size=4), max_size=12)
TINY_VOCAB = (["a", "abcdx"], ["b", "c", "cdy", "dz"])


def count_pieces_greedy(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count, pieces = 0, initial_pieces
    while word:
        longest = max(
            (piece for piece in pieces if word.startswith(piece)), key=len, default=None
        )
        if longest is None:
            return 0
        count, word, pieces = count + 1, word[len(longest) :], continuation_pieces
    return count


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    PIECES_STRATEGY,
    PIECES_STRATEGY,
    st.lists(st.text("abé", min_size=1, max_size=10), min_size=5, max_size=10),
)
def test_automaton_matches_greedy_reference(initial_pieces, continuation_pieces, words):
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    for word in words:
        assert automaton.count(word.encode()) == count_pieces_greedy(
            word, initial_pieces, continuation_pieces
        )


def test_sample_corpus_counts_match_tokenizers_library(spark, data_dir):
    model = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_VOCABULARY))
    pieces = [
        model.id_to_piece(id_) for id_ in range(3, len(model)) if not model.is_byte(id_)
    ]
    vocab = [
        "[UNK]",
        *(piece[1:] if piece[0] == "▁" else f"##{piece}" for piece in pieces),
    ]
    reference_model = WordPiece(
        {piece: id_ for id_, piece in enumerate(vocab)}, unk_token="[UNK]"
    )

    def expected_counts(text: str) -> tuple[int, int, int]:
        words = [reference_model.tokenize(word) for word in text.split()]
        return len(words), sum(map(len, words)), sum(word[0].id == 0 for word in words)

    source = data_dir / "sf0.001"
    docs = pq.read_table(source / "documents.parquet").to_pylist()
    assert_rows_equal(
        word_piece_counts(spark, str(source)),
        [(doc["doc_id"], *expected_counts(doc["text"])) for doc in docs],
    )


def test_handles_edge_case_rows_and_million_character_word(spark):
    rows = [
        (1, "abcdz abcd\ta", "en"),
        (1, "abcdz abcd\ta", "en"),
        (None, None),
        (2, " "),
        (3, "a" + "b" * 10**6),
    ]
    docs_df = documents(spark, rows)
    automaton = PieceAutomaton(*TINY_VOCAB)
    expected = [
        (1, 3, 6, 1),
        (1, 3, 6, 1),
        (None, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 1, 10**6 + 1, 0),
    ]
    assert_rows_equal(count_pieces(docs_df, automaton), expected)
    expected_totals = [("en", 2, 6, 12, 2, 2.0), (None, 3, 1, 10**6 + 1, 0, 1e6 + 1)]
    assert_rows_equal(
        aggregate_piece_counts(docs_df, automaton, ["lang"]), expected_totals
    )
    assert count_pieces(documents(spark, []), automaton).isEmpty()


def test_loads_txt_and_json_vocabularies_and_rejects_bpe(tmp_path):
    pieces = [*TINY_VOCAB[0], *(f"##{piece}" for piece in TINY_VOCAB[1])]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces))
    Tokenizer(WordPiece({piece: id_ for id_, piece in enumerate(pieces)})).save(
        str(tmp_path / "vocab.json")
    )
    assert [
        PieceAutomaton.from_file(str(file)).count(b"abcdz")
        for file in tmp_path.iterdir()
    ] == [4, 4]
    with pytest.raises(ValueError, match="BPE"):
        PieceAutomaton.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))
