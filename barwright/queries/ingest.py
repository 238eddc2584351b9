"""Queries that ingest and normalize vendor downloads and stored bars."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import bars as operators
from barwright.operators.feed import get_keyed_deliveries
from barwright.plans.lake import Lake
from barwright.queries import sql
from barwright.queries.defaults import AS_OF
from barwright.schemas import BARS_SCHEMA, INPUT_SCHEMAS
from barwright.sources.catalog import count_table_rows
from barwright.sources.tables import read_table
from barwright.sources.vendor_files import (
    filter_accepted_lines,
    extract_data_lines,
    get_latest_downloaded_bars,
    build_file_report,
    parse_header_names,
    parse_vendor_files,
    find_revised_closes,
)

SCAN_BARS_SQL = "SELECT date, open, high, low, close, volume, ticker FROM bars"


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bars with the declared schema."""
    return read_table(spark, data_dir, "bars")


WRITE_RAW_BARS_SQL = SCAN_BARS_SQL


def write_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars to the raw layer of a scratch lake and return the written rows."""
    return Lake.scratch(spark).raw.replace(read_table(spark, data_dir, "bars"))


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in INPUT_SCHEMAS
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table."""
    return count_table_rows(
        {name: read_table(spark, data_dir, name) for name in INPUT_SCHEMAS}
    )


NORMALIZE_COLUMNS_SQL = f"""
WITH {sql.VENDOR_HEADERS_CTE}
SELECT file_id, generate_subscripts(names, 1)::INT AS field_no, unnest(names) AS column_name
FROM files WHERE content <> ''
"""


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized, lowercase column names from each vendor file's header."""
    files = read_table(spark, data_dir, "vendor_files").filter(F.col("content") != "")
    fields = files.select(
        "file_id", F.posexplode(parse_header_names()).alias("field_no", "column_name")
    )
    return fields.withColumn("field_no", F.col("field_no") + 1)


TAG_TICKER_SQL = (
    f"WITH {sql.VENDOR_LINES_CTE} SELECT file_id, line_no, line, ticker FROM texts"
)


def tag_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each unparsed vendor data line with its source file's ticker."""
    lines = extract_data_lines(read_table(spark, data_dir, "vendor_files"))
    return lines.select("file_id", "line_no", "line", "ticker")


UNION_VENDOR_FILES_SQL = (
    f"WITH {sql.VENDOR_LINES_CTE} SELECT * EXCLUDE (fetched_at) FROM lines"
)


def union_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed data lines of all vendor files with their file ID, line number and parse status."""
    lines = parse_vendor_files(read_table(spark, data_dir, "vendor_files"))
    return lines.select("file_id", "line_no", "status", *BARS_SCHEMA.names)


UNION_BARS_SQL = f"""
WITH {sql.VENDOR_LINES_CTE}, {sql.DELIVERIES_CTE}
SELECT * FROM bars
UNION ALL BY NAME
SELECT * EXCLUDE (line_no, fetched_at, status) FROM lines WHERE status = 'ok'
UNION ALL BY NAME
SELECT deliveries.* EXCLUDE (quoted_at, received_at) FROM deliveries JOIN bar_feed USING (delivery_id)
"""


def union_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored, downloaded and feed bars, keeping duplicates and any file or delivery ID."""
    return operators.union_bars(
        [
            read_table(spark, data_dir, "bars"),
            _parse_accepted_lines(read_table(spark, data_dir, "vendor_files")).select(
                *BARS_SCHEMA.names, "file_id"
            ),
            get_keyed_deliveries(read_table(spark, data_dir, "bar_feed")).select(
                *BARS_SCHEMA.names, "delivery_id"
            ),
        ]
    )


FILTER_UNIVERSE_SQL = f"{SCAN_BARS_SQL} WHERE ticker IN (SELECT ticker FROM universes)"


def filter_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw bars to tickers that belong to at least one universe."""
    bars = read_table(spark, data_dir, "bars")
    return operators.filter_universe(bars, read_table(spark, data_dir, "universes"))


FILTER_LOOKBACK_SQL = f"""
WITH {sql.VENDOR_LINES_CTE}
SELECT date, open, high, low, close, volume, ticker FROM lines WHERE {sql.LOOKBACK_FILTER}
"""


def filter_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Filter the downloaded bars to the two years before ``as_of``, keeping duplicates."""
    bars = _parse_accepted_lines(read_table(spark, data_dir, "vendor_files"))
    return operators.filter_lookback(bars, as_of).select(*BARS_SCHEMA.names)


INGEST_BARS_SQL = f"WITH {sql.DEDUPED_DOWNLOADS_CTE} SELECT * FROM kept"


def ingest_bars(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Dry-run the extract for ``as_of`` and return the bars it would write."""
    files = read_table(spark, data_dir, "vendor_files")
    return get_latest_downloaded_bars(
        files, read_table(spark, data_dir, "universes"), as_of
    )


VENDOR_FILE_REPORT_SQL = f"""
WITH {sql.VENDOR_LINES_CTE}
SELECT file_id, ticker, fetched_at, count(date) AS bar_count, count(line_no) - count(date) AS rejected_lines,
       min(date) AS first_date, max(date) AS last_date,
       CASE WHEN bar_count = 0 THEN 'failed' WHEN rejected_lines > 0 THEN 'partial'
            ELSE 'complete' END AS outcome
FROM vendor_files LEFT JOIN lines USING (file_id, ticker, fetched_at) GROUP BY file_id, ticker, fetched_at
"""


def vendor_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor file's bar count, rejected line count and date range to identify downloads to retry."""
    return build_file_report(read_table(spark, data_dir, "vendor_files"))


REVISED_DOWNLOADS_SQL = f"""
WITH {sql.VENDOR_LINES_CTE}
SELECT ticker, date, count(*) AS line_count,
       first(close ORDER BY fetched_at, file_id, line_no) AS first_close,
       last(close ORDER BY fetched_at, file_id, line_no) AS final_close,
       (final_close - first_close) / nullif(first_close, 0) * 100 AS change_pct
FROM lines WHERE status = 'ok' GROUP BY ticker, date HAVING first_close IS DISTINCT FROM final_close
"""


def revised_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes revised by a later download. The extract applies these revisions silently."""
    return find_revised_closes(read_table(spark, data_dir, "vendor_files"))


def _parse_accepted_lines(vendor_files: DataFrame) -> DataFrame:
    return filter_accepted_lines(parse_vendor_files(vendor_files))
