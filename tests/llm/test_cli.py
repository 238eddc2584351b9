"""End-to-end tests for the corpus CLI commands, from input tables on disk to written output."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barwright.llm.cli import main
from barwright.llm.token_store import TokenStore
from barwright.llm.tokens import resolve_tokenizer_path
from barwright.llm.web_archive import WebArchive
from tests.builders import collect_sorted_rows
from tests.llm.corpus import replace_words, prose

TEXTS = [
    prose(80, 0),
    prose(80, 0),
    replace_words(prose(80, 0), 1, 1),
    prose(80, 1),
    None,
]


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(spark, tmp_path, stored):
    docs_path = stored("docs", doc_id=range(len(TEXTS)), text=TEXTS)

    def run_command(name, *options, source=docs_path):
        assert main([name, source, str(tmp_path / name), *options]) == 0
        return str(tmp_path / name)

    return run_command


def test_commands_can_be_chained(spark, run, stored):
    benchmark_path = stored("benchmark", item_id=[0], text=[TEXTS[3]])
    clean_path = run(
        "decontaminate",
        "--benchmark",
        benchmark_path,
        source=run("dedup", source=run("dedup-lines")),
    )
    assert collect_sorted_rows(spark.read.parquet(clean_path), "doc_id", "text") == [
        (0, TEXTS[0]),
        (4, ""),
    ]


def test_pairs_command_writes_pairs_and_members(spark, run):
    output_dir = run("pairs", "--threshold", "0.8")
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/pairs"), "first_id", "second_id"
    ) == [(0, 2)]
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/members")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


@pytest.mark.parametrize(
    "command", [["screen"], ["licences"], ["shard", "--shards", "2"]], ids=" ".join
)
def test_writes_one_row_per_document(spark, run, command):
    assert collect_sorted_rows(spark.read.parquet(run(*command)), "doc_id") == [
        (i,) for i in range(len(TEXTS))
    ]


def test_filter_quality_uses_saved_classifier(spark, run, stored):
    texts = [
        prose(40, i) if i < 20 else "!! ".join(prose(40, i).upper().split())
        for i in range(40)
    ]
    path = stored("labelled", doc_id=range(40), text=texts, quality=[1] * 20 + [0] * 20)
    filtered_path = run(
        "filter-quality",
        "--model",
        run("fit-quality", "--labels", path, source=path),
        source=path,
    )
    assert collect_sorted_rows(spark.read.parquet(filtered_path), "doc_id") == [
        (i,) for i in range(20)
    ]


def test_token_store_and_packed_sequences_match_tokenizer(spark, run):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    options = ["--tokenizer", tokenizer_path, "--end-id", "50256"]
    expected = [[*tokenizer.encode(text or "").ids, 50256] for text in TEXTS]
    assert (
        TokenStore.open(f"file:{run('tokenize', *options)}").get(3).tolist()
        == expected[3]
    )

    sequences = spark.read.parquet(
        run("pack", *options, "--sequence-tokens", "128")
    ).collect()
    assert {len(row.ids) for row in sequences} == {4 * 128}
    packed_ids = np.concatenate(
        [np.frombuffer(row.ids, "<u4", row.n_tokens) for row in sequences]
    )
    assert sorted(packed_ids) == sorted(np.concatenate(expected))


def test_archived_page_round_trips(run, stored):
    # Synthetic test page.
    pages_path = stored(
        "pages", page_id=[1], url=["https://example.org/a"], html=["<p>one</p>"]
    )
    output_dir = run("archive", "--captured-at", "2025-01-01T00:00Z", source=pages_path)
    assert [
        record.payload
        for record in WebArchive.open(f"file:{output_dir}").captures("org,")
    ] == [b"<p>one</p>"]


def test_fails_on_existing_output_or_missing_input(spark, stored, tmp_path, capsys):
    docs_path = stored("docs", doc_id=[1], text=["one"])
    assert main(["dedup", docs_path, docs_path]) == 1
    assert "exists already" in capsys.readouterr().err
    assert main(["dedup", str(tmp_path / "missing"), str(tmp_path / "new")]) == 1
