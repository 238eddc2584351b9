from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from barwright.llm.files import RangeReader
from barwright.llm.perfect_hash import buckets_of, find_pilots, slots_of
from barwright.llm.token_store import TokenStore, document_keys
from barwright.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from barwright.locations import Location
from tests.llm.corpus import make_docs_df, make_edge_case_rows, prose

ROWS = [(3 * i, prose(i % 40, i)) for i in reversed(range(400))] + make_edge_case_rows()


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(resolve_tokenizer_path("byte_bpe_50k.json"), 2)


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    return [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in ROWS
    ]


@pytest.fixture(scope="module")
def written(spark, encoder, tmp_path_factory):
    path = tmp_path_factory.mktemp("token store")
    folder = Location(spark, str(path))
    TokenStore.write(make_docs_df(spark, ROWS), folder, encoder, keys_per_partition=50)
    return path, TokenStore.open(folder.qualified())


@pytest.mark.parametrize("keys", [1, 2, 3, 10, 100_000])
def test_hash_is_perfect_and_minimal(keys):
    hashes = np.random.default_rng(keys).integers(0, 2**64, keys, np.uint64)
    slots = slots_of(hashes, find_pilots(hashes)[buckets_of(hashes, keys)], keys)
    assert sorted(slots) == list(range(keys))


def test_all_rows_round_trip_through_shards_in_doc_id_order(spark, written, expected):
    path, store = written
    rows = sorted(
        store.read(document_keys(make_docs_df(spark, ROWS))).collect(),
        key=lambda row: row.start,
    )
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows
    ) == Counter(expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows[:-1]]
    ).tolist()
    stored_tokens = np.concatenate(
        [np.fromfile(file, "<u2") for file in sorted(path.glob("tokens-*.bin"))]
    )
    assert stored_tokens.astype("<u4").tobytes() == b"".join(row.ids for row in rows)


def test_point_lookup_uses_three_small_range_reads(written, expected, monkeypatch):
    read_lengths, original_read = [], RangeReader.read
    monkeypatch.setattr(
        RangeReader,
        "read",
        lambda *args: read_lengths.append(args[3]) or original_read(*args),
    )
    doc_id, ids = expected[5]
    assert tuple(written[1].get(doc_id)) == ids
    assert read_lengths == [4, 24, 2 * len(ids)]


def test_fingerprints_reject_missing_keys(spark, written):
    store = written[1]
    assert all(store.get(3 * i + 1) is None for i in range(200))
    assert store.get(9_101, copy=1) is not None and store.get(9_101, copy=2) is None
    result_df = store.read(spark.range(30).toDF("doc_id"))
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(0, 30, 3))


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, folder, encoder):
    store = TokenStore.write(make_docs_df(spark, []), folder, encoder)
    assert store.get(1) is None
    assert store.read(spark.range(3).toDF("doc_id")).isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(make_docs_df(spark, []), folder, encoder)
