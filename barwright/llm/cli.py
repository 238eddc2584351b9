"""Run a corpus operator on a Parquet table and write the result to a new path. Commands can be chained."""

import argparse
import datetime
import sys
from collections.abc import Sequence
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.cascade import screen_documents
from barwright.llm.decontamination import drop_contaminated, split_continuations
from barwright.llm.licences import LicenceScanner
from barwright.llm.line_dedup import MIN_CHARACTERS, MIN_DOCUMENTS, drop_common_lines
from barwright.llm.near_duplicates import JaccardJoin
from barwright.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from barwright.llm.quality_classifier import ACCEPT_SCORE, QualityClassifier
from barwright.llm.sharding import write_shards
from barwright.llm.similar_pairs import find_similar_pairs
from barwright.llm.token_store import TokenStore
from barwright.llm.tokens import DocumentEncoder
from barwright.llm.web_archive import WebArchive
from barwright.locations import Location
from barwright.scaling.scratch import scratch_scope
from barwright.session import build_session

ARGUMENTS = {
    "input": {"help": "Parquet table of documents, or of pages for the archive"},
    "output": {"help": "path that does not exist yet"},
    "--labels": {"required": True, "help": "Parquet table of doc_id and quality"},
    "--model": {"required": True, "help": "file written by fit-quality"},
    "--min-score": {
        "type": float,
        "default": ACCEPT_SCORE,
        "help": "least probability of being good",
    },
    "--min-characters": {
        "type": int,
        "default": MIN_CHARACTERS,
        "help": "shorter lines always stay",
    },
    "--min-documents": {
        "type": int,
        "default": MIN_DOCUMENTS,
        "help": "documents that make a line common",
    },
    "--shingle-words": {
        "type": int,
        "default": JaccardJoin.shingle_words,
        "help": "words in a shingle",
    },
    "--threshold": {
        "type": Fraction,
        "default": JaccardJoin.threshold,
        "help": "least Jaccard similarity",
    },
    "--benchmark": {
        "required": True,
        "help": "Parquet table of item_id, and text or question and answer",
    },
    "--shards": {"type": int, "required": True, "help": "number of shards"},
    "--tokenizer": {
        "required": True,
        "help": "vocabulary file of the tokenizers library",
    },
    "--end-id": {"type": int, "required": True, "help": "id that ends each document"},
    "--pad-id": {"type": int, "default": 0, "help": "id that fills a sequence"},
    "--sequence-tokens": {
        "type": int,
        "default": SEQUENCE_TOKENS,
        "help": "length of a sequence",
    },
    "--captured-at": {
        "type": datetime.datetime.fromisoformat,
        "required": True,
        "help": "time of the crawl",
    },
}


def screen(docs: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Write each document's text statistics and the quality rule that rejects it, if any."""
    screen_documents(docs).write.parquet(output.path)


def fit_quality(docs: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Fit the quality classifier and save it as one file."""
    QualityClassifier.fit(docs, docs.sparkSession.read.parquet(args.labels)).save(
        output
    )


def filter_quality(docs: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Filter documents with a saved quality classifier."""
    classifier = QualityClassifier.load(Location(docs.sparkSession, args.model))
    classifier.accepted(docs, args.min_score).write.parquet(output.path)


def dedup_lines(docs: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Remove lines that are duplicated across many documents."""
    drop_common_lines(docs, args.min_characters, args.min_documents).write.parquet(
        output.path
    )


def dedup(docs: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Remove exact and near duplicates, keeping one document per group."""
    JaccardJoin(args.shingle_words, args.threshold).keep_first(docs).write.parquet(
        output.path
    )


def pairs(docs: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Write similar pairs of distinct texts and the documents that each text represents."""
    result = find_similar_pairs(docs, JaccardJoin(args.shingle_words, args.threshold))
    for name, df in result._asdict().items():
        df.write.parquet((output / name).path)


def decontaminate(docs: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Drop documents that contain a benchmark item."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    items = (
        benchmark if "question" in benchmark.columns else split_continuations(benchmark)
    )
    drop_contaminated(docs, items).write.parquet(output.path)


def licences(docs: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Write the licence families detected in each document."""
    LicenceScanner.fit(docs).scan(docs).write.parquet(output.path)


def shard(docs: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Shuffle the documents and write them as shards of roughly equal byte size."""
    sort_key = F.struct(F.xxhash64("doc_id").alias("draw"), "doc_id")
    write_shards(docs, output, args.shards, sort_key, F.octet_length("text"))


def tokenize(docs: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Write token ids as raw shards with a document index."""
    TokenStore.write(docs, output, DocumentEncoder(args.tokenizer, args.end_id))


def pack(docs: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Write padded training sequences of token ids."""
    chunks = chunk_documents(
        docs, DocumentEncoder(args.tokenizer, args.end_id), args.sequence_tokens
    )
    packed = pack_pieces(chunks, args.sequence_tokens)
    assemble_sequences(packed, args.sequence_tokens, args.pad_id).write.parquet(
        output.path
    )


def archive(pages: DataFrame, output: Location, args: argparse.Namespace) -> None:
    """Write pages as WARC files with a capture index."""
    WebArchive.write(pages, output, args.captured_at)


COMMANDS = {
    screen: [],
    fit_quality: ["--labels"],
    filter_quality: ["--model", "--min-score"],
    dedup_lines: ["--min-characters", "--min-documents"],
    dedup: ["--shingle-words", "--threshold"],
    pairs: ["--shingle-words", "--threshold"],
    decontaminate: ["--benchmark"],
    licences: [],
    shard: ["--shards"],
    tokenize: ["--tokenizer", "--end-id"],
    pack: ["--tokenizer", "--end-id", "--pad-id", "--sequence-tokens"],
    archive: ["--captured-at"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="barwright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for argument in ["input", "output", *arguments]:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    output = Location(spark, args.output)
    try:
        if output.exists():
            raise FileExistsError(f"{output.path} exists already")
        with scratch_scope():
            args.run(spark.read.parquet(args.input), output, args)
    except (FileExistsError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
