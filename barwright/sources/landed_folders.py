"""Read a landing zone with one ``ticker=<T>`` folder of CSV or Parquet downloads per ticker."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.functions.numeric import finite_or_null
from barwright.functions.vendor_text import field_name
from barwright.operators.bars import union_bars
from barwright.schemas import BARS_SCHEMA, PRICE_COLUMNS, STRING, schema
from barwright.session import default_settings
from barwright.sources.vendor_files import STATUS_OK, parse_vendor_files

_TICKER_FOLDER_PATTERN = ".*/ticker=([^/]+)/"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

# Matches a quoted field with no comma. A field containing a comma is not numeric, so its line is rejected.
_QUOTED_FIELD_PATTERN = r'(?m)(?<=^|,)"([^",\r\n]*)"(?=,|$)'

_DECODED_SCHEMA = schema(*BARS_SCHEMA, path=STRING, status=STRING)


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read all bars under ``root``, including duplicates, plus rejected records with the reason in ``status``.

    Supports ``.parquet`` and ``.csv`` files; CSV may be compressed as ``.gz``, ``.bz2`` or ``.zst``.
    File-level rejection reasons are ``no_ticker_folder``, ``unknown_format`` and ``unreadable``. As
    usual, Spark skips empty files and names that begin with a dot or an underscore.

    Two-level Parquet column names include the ticker, so no single schema fits all files, and one
    scan per ticker would make the query plan grow with the number of tickers. Instead, the files are
    distributed across tasks as binary content and each is decoded using its own header.
    """
    # Limit listing parallelism: by default Spark starts one task per folder.
    with default_settings(
        spark, {_LISTING_PARALLELISM_CONF: 4 * spark.sparkContext.defaultParallelism}
    ):
        files = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    # Extract the ticker as a string so that 0700 is not inferred as a number. Folder names are percent-encoded.
    encoded_ticker = F.nullif(
        F.regexp_extract("path", _TICKER_FOLDER_PATTERN, 1), F.lit("")
    )
    ticker = F.coalesce(
        F.try_url_decode(F.replace(encoded_ticker, F.lit("+"), F.lit("%2B"))),
        encoded_ticker,
    ).alias("ticker")
    extension_patterns = "csv", rf"csv\.({'|'.join(_CODECS)})", "parquet"
    is_format = [
        F.col("_metadata.file_name").rlike(rf"(?i)\.{pattern}$")
        for pattern in extension_patterns
    ]
    csv_files, compressed_files, parquet_files = (
        files.where(condition & encoded_ticker.isNotNull()).select(
            "path", ticker, "content"
        )
        for condition in is_format
    )

    decompressed_files = compressed_files.mapInArrow(
        _decompress_files, "path string, ticker string, content binary"
    )
    unquoted_content = F.regexp_replace(
        F.col("content").cast("string"), _QUOTED_FIELD_PATTERN, "$1"
    )
    reject_reason = F.when(encoded_ticker.isNull(), "no_ticker_folder").when(
        ~(is_format[0] | is_format[1] | is_format[2]), "unknown_format"
    )
    return union_bars(
        [
            parse_vendor_files(
                csv_files.union(decompressed_files).withColumn(
                    "content", unquoted_content
                )
            ),
            parquet_files.mapInArrow(_decode_parquet, _DECODED_SCHEMA).withColumns(
                {name: finite_or_null(name) for name in PRICE_COLUMNS}
            ),
            decompressed_files.where(F.isnull("content")).select(
                "path", "ticker", F.lit("unreadable").alias("status")
            ),
            files.select("path", ticker, reject_reason.alias("status")).where(
                F.isnotnull("status")
            ),
        ]
    )


def _decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file with its content decompressed, or with null content if the file is corrupt."""
    for batch in batches:
        for file in batch.to_pylist():
            codec = _CODECS[file["path"].rpartition(".")[2].lower()]
            try:
                content = pa.input_stream(pa.py_buffer(file["content"]), codec).read()
            except OSError:
                content = None
            yield pa.RecordBatch.from_pylist(
                [file | {"content": content}], batch.schema
            )


def _decode_parquet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, ticker, content in zip(*batch.columns):
            file_metadata = {"ticker": ticker.as_py(), "path": path.as_py()}
            try:
                bars = _to_bars_table(
                    pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(
                        use_threads=False
                    ),
                    file_metadata,
                )
            except (pa.ArrowException, OSError, KeyError):
                bars = pa.Table.from_pylist(
                    [file_metadata | {"status": "unreadable"}],
                    to_arrow_schema(_DECODED_SCHEMA),
                )
            yield from bars.to_batches()


def _to_bars_table(table: pa.Table, file_metadata: dict[str, str]) -> pa.Table:
    columns = dict(zip(map(field_name, table.schema.names), table.columns))
    dates = columns["date"].cast(pa.date32())
    null_column = pa.nulls(len(table))
    volume = columns.get("volume", null_column)
    if pa.types.is_floating(volume.type):
        volume = pc.if_else(pc.is_finite(volume), pc.trunc(volume), None)
    return pa.table(
        {
            "date": dates,
            **{
                name: columns.get(name, null_column).cast(pa.float64())
                for name in PRICE_COLUMNS
            },
            "volume": volume.cast(pa.int64()),
            **{
                name: pa.repeat(value, len(table))
                for name, value in (file_metadata | {"status": STATUS_OK}).items()
            },
        }
    )
