"""Queries that run each corpus operator with its production settings, given ``(spark, data_dir)``.

For operators that output token ids, texts or payloads, the query returns their checksums instead.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.cascade import screen_documents
from barwright.llm.decontamination import find_leaks, split_continuations
from barwright.llm.licences import LicenceScanner
from barwright.llm.line_dedup import drop_common_lines
from barwright.llm.near_duplicates import JaccardJoin
from barwright.llm.packing import chunk_documents, pack_pieces
from barwright.llm.quality_classifier import ACCEPT_SCORE, QualityClassifier
from barwright.llm.sharding import assign_shards
from barwright.llm.text import documents
from barwright.llm.token_store import TokenStore, document_keys
from barwright.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from barwright.llm.web_archive import WebArchive, page_prefix
from barwright.scaling.scratch import scratch_folder
from barwright.sources.tables import table_path

END_OF_DOCUMENT_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
STORE_TOKENIZER = "byte_bpe_50k.json"
NUM_SHARDS = 16

# Pages have no capture timestamp. A fixed value keeps the written records identical across runs.
UNKNOWN_CAPTURE_TIME = datetime.datetime.fromtimestamp(0, datetime.UTC)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the 25% of ids whose labels are never used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the labelled documents outside the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return QualityClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Chunk the documents and return each chunk's token id checksum and position in a packed sequence."""
    chunks = chunk_documents(
        docs,
        DocumentEncoder(resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID),
    )
    return pack_pieces(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of 4,096 tokens."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, and read each back through the capture index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = WebArchive.write(
        pages, scratch_folder(spark, "archive"), UNKNOWN_CAPTURE_TIME
    )
    return archive.fetch(pages.select(page_prefix().alias("prefix"))).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVE_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
           coalesce(payload_bytes >= 100 AND page_id > first_id, false) AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_id, NULL) AS refers_to
FROM firsts
"""


def screen_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the cascade of quality rules."""
    return screen_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "rejected_by"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by bytes, keeping identical texts adjacent."""
    sized_docs = documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded_docs = assign_shards(
        sized_docs, NUM_SHARDS, F.struct("text_hash", "doc_id"), F.col("size")
    )
    return sharded_docs.drop("text_hash").withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of common lines dropped from each document and a checksum of the remaining text."""
    deduplicated_docs = drop_common_lines(
        documents(read_corpus_table(spark, data_dir, "documents"))
    )
    return deduplicated_docs.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

DEDUP_LINES_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_ASCII_LOWER}) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT [doc_id]) OVER same >= 5
              AND doc_id IS DISTINCT FROM max(doc_id) OVER same AS dropped
    FROM keyed
    WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on 5-word shingles."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    score = fit_quality_classifier(spark, data_dir).score().alias("score")
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and highest BM25 score."""
    benchmark_items = split_continuations(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"), benchmark_items
    ).select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        F.coalesce(F.array_max("leaks.score"), F.lit(0.0)).alias("score"),
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each back by its key."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store_dir = scratch_folder(spark, "tokens")
    TokenStore.write(
        docs,
        store_dir,
        DocumentEncoder(resolve_tokenizer_path(STORE_TOKENIZER), END_OF_DOCUMENT_ID),
    )
    stored_tokens = TokenStore.open(store_dir.qualified()).read(document_keys(docs))
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document, with the matching paragraphs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return LicenceScanner.fit(docs).scan(docs)
