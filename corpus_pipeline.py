"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the folder containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns, treat null text as empty, and return no rows for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.decontamination import drop_contaminated, split_continuations
from barwright.llm.line_dedup import drop_common_lines
from barwright.llm.near_duplicates import JaccardJoin
from barwright.llm.queries import (
    fit_quality_classifier,
    packing_plan,
    read_corpus_table,
)
from barwright.llm.stages import StageResult, run_stages
from barwright.locations import Location
from barwright.scaling.scratch import scratch_folder
from barwright.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents in ``sf_dir`` and drop the documents it rejects."""
    return fit_quality_classifier(spark, sf_dir).accepted(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, keeping all rows and updating ``n_chars`` for changed ones."""
    # Pass the other columns through in one struct, which also records whether the text was null.
    passthrough = (
        F.struct("*").withField("text", F.left("text", F.lit(0))).alias("others")
    )
    is_changed = F.col("n_dropped") > 0
    output_row = F.col("others").withField("text", F.concat("others.text", "text"))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        output_row = output_row.withField(
            "n_chars",
            F.when(is_changed, text_length).otherwise(F.col("others.n_chars")),
        )
    return (
        drop_common_lines(docs.select("doc_id", "text", passthrough))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the lowest ID, from each group of exact and near duplicates."""
    return JaccardJoin().keep_first(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(
        docs, split_continuations(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences and return one row per document segment."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_common_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def prepare_corpus(
    spark: SparkSession, data_dir: str, output_dir: Location
) -> list[StageResult]:
    """Run all stages on ``documents``, writing each result as Parquet to ``output_dir``. Reruns resume from there."""
    return run_stages(
        STAGES, read_corpus_table(spark, data_dir, "documents"), data_dir, output_dir
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start a new pipeline run in the shared checkpoint folder and return the packed segments."""
    return prepare_corpus(spark, sf_dir, scratch_folder(spark, "corpus"))[-1].rows


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print the rows and seconds of each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder of the input tables, each named <table>.parquet"
    )
    parser.add_argument("output", help="folder for the results of the stages")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for stage in prepare_corpus(spark, args.data, Location(spark, args.output)):
        print(f"{stage.name}\t{stage.row_count}\t{stage.seconds:.1f}")


if __name__ == "__main__":
    main()
