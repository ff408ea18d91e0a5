import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from moorline.llm import settings as production
from moorline.llm import token_store
from moorline.llm.perfect_hash import bucket_indices, find_pilots, slot_indices
from moorline.llm.queries import stored_token_ids
from moorline.llm.token_store import TokenStore, write_token_store
from tests.helpers import LARGE_DATA_CONF, assert_rows_equal, make_df, settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)

TEXTS = {doc_id: random_text(doc_id, doc_id % 17) for doc_id in range(-300, 900, 3)}


def expected_token_ids(*texts: str | None) -> list[list[int]]:
    return reference_token_ids(production.TRAINING_TOKENIZER, list(texts))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    store_path = tmp_path_factory.mktemp("stores") / "with space"
    docs_df = documents(spark, reversed(TEXTS.items()))
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        write_token_store(
            docs_df, str(store_path), production.create_encoder(), keys_per_part=50
        )
    return store_path


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000, 50_000])
def test_hash_is_minimal_and_perfect(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    pilots = find_pilots(hashes)
    assert (
        np.sort(slot_indices(hashes, pilots[bucket_indices(hashes, size)], size))
        == np.arange(size)
    ).all()


def test_sample_and_edge_case_texts_round_trip_exactly(spark, data_dir, tmp_path):
    texts = (
        pq.read_table(data_dir / "sf0.001" / "documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )
    documents(spark, enumerate(texts)).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded = reference_token_ids(production.STORE_TOKENIZER, texts)
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (n, next(starts), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for n, ids in enumerate(encoded)
    ]
    with settings(spark, LARGE_DATA_CONF):
        assert_rows_equal(stored_token_ids(spark, str(tmp_path)), expected)


def test_shards_contain_raw_token_ids_in_key_order(folder):
    store = TokenStore.open(str(folder))
    stored_ids = np.concatenate(
        [np.fromfile(folder / name, "<u2") for name, _ in store.shards]
    )
    assert len(store.shards) > 1 and len(store.index) > 1
    assert stored_ids.tolist() == list(chain(*expected_token_ids(*TEXTS.values())))


def test_lookup_takes_three_reads_and_raises_on_missing_keys(folder, monkeypatch):
    store = TokenStore.open(f"file:{folder}")
    read_calls = []
    read_ranges = token_store._read_ranges
    monkeypatch.setattr(
        token_store,
        "_read_ranges",
        lambda *args: read_calls.append(args) or read_ranges(*args),
    )
    assert [store.get(doc_id).tolist() for doc_id in TEXTS] == expected_token_ids(
        *TEXTS.values()
    )
    assert [len(starts) for _, starts, _ in read_calls] == [1] * 3 * len(TEXTS)
    for missing_key in range(1, 600, 3):
        with pytest.raises(KeyError):
            store.get(missing_key)


def test_ignores_orphaned_files_and_never_overwrites_store(spark, folder):
    (folder / "shards" / "000000-lost.bin").write_bytes(b"half")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            documents(spark, [(0, "other")]), str(folder), production.create_encoder()
        )
    assert [TokenStore.open(str(folder)).get(3).tolist()] == expected_token_ids(
        TEXTS[3]
    )


def test_handles_string_keys_null_keys_and_duplicate_rows(spark, target):
    rows = [("b", "twice"), (None, "nameless"), ("b", "twice"), ("é", None)]
    store = write_token_store(
        make_df(spark, rows, "doc_id string, text string"),
        target,
        production.create_encoder(),
        1,
    )
    null_key_ids, duplicate_ids = expected_token_ids("nameless", "twice")
    b_row = (
        "b",
        len(null_key_ids),
        len(duplicate_ids),
        np.array(duplicate_ids, "<u2").tobytes(),
    )
    assert_rows_equal(
        store.look_up(
            make_df(spark, [*rows, ("unknown", None)], "doc_id string, text string")
        ),
        [
            b_row,
            b_row,
            ("é", len(null_key_ids + duplicate_ids * 2), 1, b"\x02\x00"),
            (None,) * 4,
            ("unknown", None, None, None),
        ],
    )


def test_rows_with_duplicate_or_null_ids_are_read_from_distinct_offsets(spark, target):
    rows = [
        ((None, 7, 7, 1000 + i)[i % 4], random_text(i, 3 + i % 5)) for i in range(200)
    ]
    with settings(spark, LARGE_DATA_CONF):
        store = write_token_store(
            documents(spark, rows + rows[:9]),
            target,
            production.create_encoder(),
            keys_per_part=40,
        )
        actual = sorted(store.read_all(spark).collect(), key=lambda row: row.start)
    assert len(store.shards) > 4 and max(size for _, size in store.index) < 80
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    doc_ids, texts = zip(*rows + rows[:9])
    expected = zip(
        doc_ids, (np.array(ids, "<u2").tobytes() for ids in expected_token_ids(*texts))
    )
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(expected)
    for doc_id in (None, 7):
        copies = [row.ids for row in actual if row.doc_id == doc_id]
        assert [
            store.get(doc_id, copy_index).tobytes() for copy_index in range(len(copies))
        ] == copies


def test_handles_empty_input(spark, target):
    store = write_token_store(documents(spark, []), target, production.create_encoder())
    assert store.read_all(spark).isEmpty()
    assert_rows_equal(
        store.look_up(documents(spark, [(1, "")])), [(1, None, None, None)]
    )
