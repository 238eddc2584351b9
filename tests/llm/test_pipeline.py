import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barwright.scaling.scratch import materialize
from tests.llm.corpus import make_docs_df, replace_words, make_edge_case_rows, prose

FOOTER = "this made-up footer closes many of the pages of the test"
BENCHMARK_ITEM = prose(40, 900)
CLEAN_DOCS = [(i, f"{prose(60, i)}\n{FOOTER}") for i in range(60)]
LOW_QUALITY_DOCS = [
    (i, "!! ".join(prose(40, i).upper().split())) for i in range(100, 130)
]
DUPLICATE_DOCS = [(200, prose(60, 0)), (201, replace_words(prose(60, 1), 1, 1))]
CONTAMINATED_DOCS = [(300, f"{prose(50, 300)} {BENCHMARK_ITEM} {prose(50, 301)}")]
ROWS = CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    doc_ids, texts = zip(*ROWS)
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), directory / "documents.parquet"
    )
    labels = [int(row not in LOW_QUALITY_DOCS) for row in ROWS]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "quality": labels}), directory / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        directory / "benchmark.parquet",
    )
    return str(directory)


def test_packs_only_clean_documents(spark, corpus_dir):
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    ) == list(range(60))


def test_cli_reports_row_count_per_stage(spark, corpus_dir, tmp_path, capsys):
    corpus_pipeline.main([corpus_dir, str(tmp_path)])
    assert [
        int(line.split("\t")[1]) for line in capsys.readouterr().out.splitlines()
    ] == [63, 63, 61, 60, 60]


def test_stages_preserve_all_columns_of_edge_case_rows(spark, corpus_dir):
    docs_df = make_docs_df(spark, CLEAN_DOCS + make_edge_case_rows()).withColumns(
        {"n_chars": F.lit(-1), "n_dropped": F.lit("own")}
    )
    docs_df = materialize(docs_df)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs_df, corpus_dir)
        assert output_df.dtypes == docs_df.dtypes
        changed_rows = {
            (row.doc_id, row.text, row.n_chars)
            for row in output_df.subtract(docs_df).collect()
        }
        rows_without_footer = {(i, prose(60, i), len(prose(60, i))) for i in range(59)}
        assert changed_rows == (rows_without_footer if name == "line_dedup" else set())


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, corpus_dir, stage):
    assert stage(spark, make_docs_df(spark, []), corpus_dir).isEmpty()
