"""Parse vendor CSV downloads stored one file per row in a ``content`` column.

Each file has its own header, which Spark's CSV reader cannot handle in a single scan. Instead, each
header is resolved to field positions once, and those positions are attached to the file's lines.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import percent_change
from barwright.functions.vendor_text import (
    parse_header,
    parse_double,
    parse_date_prefix,
    parse_long,
)
from barwright.operators.bars import filter_universe, in_lookback
from barwright.scaling.groups import (
    deduplicate_by_key,
    measure_groups,
    repartition_for_compute,
)
from barwright.schemas import BAR_KEY, OHLCV_COLUMNS, BARS_SCHEMA, PRICE_COLUMNS
from barwright.settings import LOOKBACK_DAYS

STATUS_OK = "ok"

# Matches the second and third lines of a three-line header.
_HEADER_CONTINUATION = "^(?:Ticker|Date),"

# When downloads overlap, prefer the latest file, then the last line within that file.
DOWNLOAD_PRECEDENCE = ("fetched_at", "file_id", "line_no")

FILES_PER_TASK = 500


def parse_header_names(content_column: str = "content") -> Column:
    """Return the normalised field names from a file's header."""
    return parse_header(F.substring_index(content_column, "\n", 1))


def extract_data_lines(files: DataFrame) -> DataFrame:
    """Explode files into one ``line_no, line`` row per data line, keeping the file's metadata columns.

    ``line_no`` is 1-based and counts every line in the file, including header and empty lines.
    """
    metadata_columns = [name for name in files.columns if name != "content"]
    lines = F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n")
    line, index = F.col("line"), F.col("index")
    return (
        files.select(*metadata_columns, F.posexplode(lines).alias("index", "line"))
        .filter((index > 0) & (line != "") & ~line.rlike(_HEADER_CONTINUATION))
        .select(*metadata_columns, (index + 1).alias("line_no"), line)
    )


def parse_vendor_files(files: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and, if that is ``ok``, its date and OHLCV values.

    A line is ``bad_width`` if its field count differs from the header's, or else ``bad_date`` if it
    does not start with a valid date. Missing fields and values that are not finite numbers become null.
    """
    files_with_positions = (
        files.withColumn("_names", parse_header_names())
        .withColumns(
            {
                "_width": F.size("_names"),
                **{
                    f"_{name}_at": F.array_position("_names", name)
                    for name in OHLCV_COLUMNS
                },
            }
        )
        .drop("_names")
    )
    # Use a generator so these expressions are evaluated once instead of being inlined into every filter.
    fields_and_date = F.stack(
        F.lit(1), F.split("line", ","), parse_date_prefix(F.col("line"))
    )
    lines = extract_data_lines(files_with_positions).select(
        "*", fields_and_date.alias("_fields", "_day")
    )
    status = (
        F.when(F.size("_fields") != F.col("_width"), "bad_width")
        .when(F.isnull("_day"), "bad_date")
        .otherwise(STATUS_OK)
    )
    raw_values = {
        name: F.get("_fields", F.col(f"_{name}_at").cast("int") - 1)
        for name in OHLCV_COLUMNS
    }
    parsed_values = {
        "date": F.col("_day"),
        **{name: parse_double(raw_values[name]) for name in PRICE_COLUMNS},
        "volume": parse_long(raw_values["volume"]),
    }
    is_accepted = F.col("status") == STATUS_OK
    return lines.withColumn("status", status).select(
        *(name for name in files.columns if name != "content"),
        "line_no",
        "line",
        "status",
        *(
            F.when(is_accepted, value).alias(name)
            for name, value in parsed_values.items()
        ),
    )


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that were successfully parsed as bars."""
    return lines.filter(F.col("status") == STATUS_OK).drop("status", "line")


def rejected_lines(lines: DataFrame, file_column: str = "file_id") -> DataFrame:
    """Return quarantine records: each rejected line's text, source file and rejection reason."""
    return lines.filter(F.col("status") != STATUS_OK).select(
        file_column, "ticker", "line_no", "line", F.col("status").alias("reason")
    )


def parse_tracked_files(
    files: DataFrame, universes: DataFrame, files_per_task: int = FILES_PER_TASK
) -> DataFrame:
    """Parse the files of tracked tickers. Other files are filtered out before being split into lines.

    Normally a single shuffle by ticker serves both the universe lookup and any per-ticker
    deduplication. If a skewed ticker has more than ``files_per_task`` files, the files are partitioned
    evenly by ``file_id`` instead, and each task pre-aggregates its lines before they are shuffled.
    """
    group_sizes = measure_groups(files, ["ticker"])
    partition_key = "ticker" if group_sizes.largest <= files_per_task else "file_id"
    return parse_vendor_files(
        repartition_for_compute(
            filter_universe(files, universes),
            partition_key,
            group_sizes.total,
            files_per_task,
        )
    )


def deduplicate_lines(
    lines: DataFrame, as_of: datetime.date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep the latest bar per ticker and date in the lookback window, plus all rejected lines and their locations."""
    is_rejected = F.col("status") != STATUS_OK
    reject_details = F.when(
        is_rejected, F.struct("file_id", "line_no", "line", "status")
    ).alias("_reject")
    candidates = lines.filter(is_rejected | in_lookback(as_of, lookback_days)).select(
        "*", reject_details
    )
    deduplicated = deduplicate_by_key(
        candidates,
        [*BAR_KEY, "_reject"],
        DOWNLOAD_PRECEDENCE,
        columns=[*BARS_SCHEMA.names, "_reject"],
    )
    return deduplicated.select(*BARS_SCHEMA.names, "_reject.*").fillna(
        STATUS_OK, "status"
    )


def get_latest_downloaded_bars(
    files: DataFrame,
    universes: DataFrame,
    as_of: datetime.date,
    lookback_days: int = LOOKBACK_DAYS,
    files_per_task: int = FILES_PER_TASK,
) -> DataFrame:
    """Return one bar per tracked ticker and date in the lookback window, with all values from its latest line."""
    lines = deduplicate_lines(
        parse_tracked_files(files, universes, files_per_task), as_of, lookback_days
    )
    return filter_accepted_lines(lines).select(*BARS_SCHEMA.names)


def build_file_report(files: DataFrame) -> DataFrame:
    """Report each download's line counts, date range and outcome: ``complete``, ``partial`` or ``failed``."""
    is_accepted = F.col("status") == STATUS_OK
    file_stats = (
        parse_vendor_files(files)
        .groupBy("file_id")
        .agg(
            F.count_if(is_accepted).alias("bar_count"),
            F.count_if(~is_accepted).alias("rejected_lines"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    outcome = (
        F.when(F.col("bar_count") == 0, "failed")
        .when(F.col("rejected_lines") > 0, "partial")
        .otherwise("complete")
    )
    return (
        files.drop("content")
        .join(file_stats, "file_id", "left")
        .fillna(0)
        .withColumn("outcome", outcome)
    )


def find_revised_closes(files: DataFrame) -> DataFrame:
    """Return the bars whose close differs between their earliest and latest downloads."""
    download_order = F.struct(*DOWNLOAD_PRECEDENCE)
    return (
        filter_accepted_lines(parse_vendor_files(files))
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.min_by("close", download_order).alias("first_close"),
            F.max_by("close", download_order).alias("final_close"),
        )
        .filter("first_close IS DISTINCT FROM final_close")
        .withColumn("change_pct", percent_change("final_close", "first_close"))
    )
