from collections import Counter, defaultdict

from pyspark.sql import functions as F

from barwright.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    ascii_lower,
    make_docs_df,
    make_edge_case_rows,
    prose,
)


def reference_dedup(rows, min_characters, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    max_doc_id_by_line = {
        line: max(doc_ids - {None}, default=None)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= min_characters and len(doc_ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_drops_only_long_lines_shared_by_five_documents_except_from_highest_id(spark):
    footer = "é" * 39 + "z"
    short = "é" * 39
    rare = "a line that is long enough but in only four documents"
    rows = [(i, f"{short}\n\t{footer[:-1]}Z \r\n{rare}\n{footer}") for i in range(4)]
    rows += [rows[0], (4, f"{footer}\n{short}\n{footer}"), (5, footer.upper())]
    cleaned = {
        (row.doc_id, row.text, row.n_dropped)
        for row in drop_common_lines(make_docs_df(spark, rows)).collect()
    }
    assert cleaned == {
        *((i, f"{short}\n{rare}", 2) for i in range(4)),
        (*rows[-2], 0),
        (*rows[-1], 0),
    }


def test_edge_case_rows_match_reference_and_preserve_columns(spark):
    shared_lines = [" ".join(prose(9, seed).split()) for seed in range(6)]
    rows = [
        (i, f"{shared_lines[i % 6]}\n{prose(30, i + 10)}\n{shared_lines[i % 2]}\n")
        for i in range(24)
    ]
    rows += [*make_edge_case_rows(), (None, shared_lines[0]), (3, shared_lines[1])]
    docs_df = make_docs_df(spark, rows).withColumn("n_lines", F.lit("old"))
    for thresholds in ((40, 5), (0, 2)):
        cleaned = drop_common_lines(docs_df, *thresholds).collect()
        actual = Counter(
            (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in cleaned
        )
        assert actual == Counter(reference_dedup(rows, *thresholds))
        assert all(row[name] == name for row in cleaned for name in CLASHING_COLUMNS)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_docs_df(spark, [])).isEmpty()
