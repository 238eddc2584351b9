import subprocess
import sys
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from barwright.llm.cutting_stock import choose_patterns, price_patterns
from barwright.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from barwright.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tests.llm.corpus import make_docs_df, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


def count_bins(demand, capacity):
    patterns = choose_patterns(demand, capacity)
    packed_counts = Counter()
    for items, n_bins in patterns:
        assert sum(width * count for width, count in items.items()) <= capacity
        packed_counts.update({width: count * n_bins for width, count in items.items()})
    assert packed_counts == demand
    return sum(pattern.bins for pattern in patterns)


def test_column_generation_finds_optimum_missed_by_first_fit_decreasing():
    assert count_bins({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100) == 9_000


@pytest.mark.parametrize("scale", [1, 10**3, 10**9])
def test_demand_is_met_exactly_with_near_optimal_bin_count(scale):
    counts = np.random.default_rng(scale).integers(1, 4 * scale, 60)
    demand = dict(enumerate(counts.tolist(), 1))
    assert (
        count_bins(demand, 128)
        <= 1.001 * sum(width * count for width, count in demand.items()) / 128 + 2
    )


def test_choose_patterns_completes_after_fork_in_fresh_process():
    script = """
import os
from barwright.llm.cutting_stock import choose_patterns
if not os.fork():
    os._exit(0)
choose_patterns(dict.fromkeys(range(1, 513), 100), 512)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=60,
    )


def test_pricing_finds_highest_value_pattern():
    widths = np.array([3, 5, 7, 11])
    prices = np.array([0.11, -0.2, 0.33, 0.5])
    feasible = [
        counts for counts in product(range(8), repeat=4) if widths @ counts <= 23
    ]
    assert (price_patterns(widths, prices, 23) @ prices).max() == pytest.approx(
        (feasible @ prices).max()
    )


def test_every_token_is_packed_exactly_once(spark, path):
    rows = [(i, prose(5 + i * 7 % 900, i)) for i in range(300)] + make_edge_case_rows()
    packed_df = pack_pieces(
        chunk_documents(make_docs_df(spark, rows), DocumentEncoder(path, 2))
    )
    pieces = packed_df.collect()

    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        expected.update(
            (doc_id, i, len(ids), ids[i : i + 4096].tobytes())
            for i in range(0, len(ids), 4096)
        )
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces)
        == expected
    )

    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset * 4, piece.length * 4) == (
            len(sequences[piece.sequence_id]),
            len(piece.ids),
        )
        sequences[piece.sequence_id] += piece.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(map(len, sequences.values())) > 0.99 * 4 * 4096 * len(sequences)
    padded = {
        sequence_id: ids.ljust(4 * 4096, b"\0")
        for sequence_id, ids in sequences.items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == padded


def test_identical_pieces_fill_sequences_and_preserve_columns(spark):
    columns = (
        "7L AS doc_id",
        "0L AS start",
        "25L AS length",
        "'w' AS width",
        "'s' AS serial",
        "-1 AS offset",
    )
    packed_rows = pack_pieces(
        spark.range(1_000).selectExpr(*columns), capacity=100
    ).collect()
    assert {(row.sequence_id, row.offset) for row in packed_rows} == set(
        product(range(250), (0, 25, 50, 75))
    )
    assert {(row.width, row.serial) for row in packed_rows} == {("w", "s")}


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.range(3).selectExpr(
                "id AS doc_id", "0L AS start", "id * 60 AS length"
            ),
            capacity=100,
        )


def test_empty_input_returns_no_sequences(spark, path):
    assert pack_pieces(
        chunk_documents(make_docs_df(spark, []), DocumentEncoder(path, 2))
    ).isEmpty()
