"""Data quality checks for the raw layer and the indicators computed from it."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barwright.functions.series import DAILY
from barwright.functions.times import month_start
from barwright.locations import Location
from barwright.operators.calendars import (
    build_date_bitmaps,
    date_bitmap_index,
    with_calendar_flag,
)
from barwright.scaling.joins import lookup_join, salted_join
from barwright.schemas import BAR_KEY, OHLCV_COLUMNS, BARS_SCHEMA
from barwright.settings import TOLERANCE

# Conditions that make a bar invalid, in reporting order. A condition that evaluates to null is not a violation.
VALIDATION_RULES = {
    "missing_value": " OR ".join(f"{name} IS NULL" for name in OHLCV_COLUMNS),
    "bad_price": "least(open, high, low, close) <= 0",
    "bad_range": "high < greatest(low, open, close) OR low > least(open, close)",
    "bad_volume": "volume < 0",
    "off_calendar": "NOT on_calendar",
    "unlisted": "unlisted",
}

# The expected (min, max) of each column when all prices are valid.
KPI_RANGES = {
    "close": (0, None),
    "daily_return": (-100, None),
    "ma7": (0, None),
    "ma30": (0, None),
    "volatility_30d": (0, None),
    "sharpe_ratio": (None, None),
    "max_drawdown": (-100, 0),
    "rsi": (0, 100),
}

# For each type in the bars schema, a sentinel value that never occurs in real data.
_NULL_SENTINELS = {
    "date": "DATE '9999-12-29'",
    "double": "-1.25E307",
    "bigint": "-9223372036854775783L",
    "string": "'\\0\\0'",
}


def find_schema_errors(bars: DataFrame) -> list[str]:
    """List column name and type mismatches against the bars schema, ignoring column order."""
    expected = {field.name: field.dataType.simpleString() for field in BARS_SCHEMA}
    actual = dict(bars.dtypes)
    return [
        f"{name}: expected {expected.get(name, 'no such column')}, found {actual.get(name, 'none')}"
        for name in {**expected, **actual}
        if expected.get(name) != actual.get(name)
    ]


def find_stored_schema_errors(layer: Location) -> list[str]:
    """Like ``find_schema_errors``, but check all files of a stored Parquet layer."""
    try:
        merged = layer.spark.read.parquet(layer.path, mergeSchema=True)
    except (Py4JJavaError, PySparkException) as exc:
        if "CANNOT_MERGE_SCHEMAS" not in str(exc):
            raise
        return ["the files give one column different types"]
    if errors := find_schema_errors(merged):
        return errors

    # Schema merging hides columns missing from only some files. Spark fills them with the declared default,
    # so a sentinel default exposes them.
    sentinels = {
        field.name: _NULL_SENTINELS[field.dataType.simpleString()]
        for field in BARS_SCHEMA
    }
    sentinel_fields = [
        StructField(
            field.name, field.dataType, True, {"EXISTS_DEFAULT": sentinels[field.name]}
        )
        for field in BARS_SCHEMA
    ]
    missing_checks = [f"{name} = {value}" for name, value in sentinels.items()]
    incomplete = (
        layer.spark.read.schema(StructType(sentinel_fields))
        .parquet(layer.path)
        .filter(" OR ".join(missing_checks))
    )
    files = incomplete.agg(
        *(
            F.min(F.when(F.expr(check), F.col("_metadata.file_name")))
            for check in missing_checks
        )
    ).first()
    return [
        f"{name}: missing from {file}" for name, file in zip(sentinels, files) if file
    ]


def build_schema_report(spark: SparkSession, errors: Sequence[str]) -> DataFrame:
    """Report schema errors in the output format of ``find_key_violations``, with null keys and counts."""
    report_schema = "ticker string, date date, row_count bigint, distinct_rows bigint, problem string"
    return spark.createDataFrame(
        [(None, None, None, None, error) for error in errors], report_schema
    )


def find_key_violations(bars: DataFrame) -> DataFrame:
    """Find duplicate or null keys, labeled ``repeated`` (exact duplicates), ``conflicting`` or ``null_key``.

    A first pass finds the date buckets where a ticker has null keys or more rows than distinct dates.
    Only those rows are compared, so checking a valid layer shuffles very little data.
    """
    # Wrap the join keys in a struct to make the join null-safe.
    candidate_buckets = (
        build_date_bitmaps(bars)
        .filter("ticker IS NULL OR row_count IS DISTINCT FROM bit_count(bits)")
        .select(F.struct("ticker", "word").alias("stretch"))
    )
    has_null_key = F.isnull("ticker") | F.isnull("date")
    violation_type = (
        F.when(has_null_key, "null_key")
        .when(F.col("distinct_rows") == 1, "repeated")
        .otherwise("conflicting")
    )
    return (
        lookup_join(
            bars.withColumn("stretch", F.struct("ticker", date_bitmap_index())),
            candidate_buckets,
            ["stretch"],
        )
        .groupBy(*bars.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*BAR_KEY)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter((F.col("row_count") > 1) | has_null_key)
        .withColumn("problem", violation_type)
    )


def with_validation_errors(
    bars: DataFrame, trading_days: DataFrame, listings: DataFrame
) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the violated rules, empty for a valid bar.

    Unlisted tickers are found from the ticker column alone. As long as there are few of them, the
    bars themselves are not shuffled.
    """
    unlisted = bars.select("ticker").distinct().join(listings, "ticker", "left_anti")
    flagged = lookup_join(
        bars, unlisted.withColumn("unlisted", F.lit(True)), ["ticker"], "left"
    )
    reasons = F.concat_ws(
        ",",
        *(
            F.when(F.expr(condition), rule)
            for rule, condition in VALIDATION_RULES.items()
        ),
    )
    return with_calendar_flag(flagged, trading_days).select(
        *bars.columns, reasons.alias("reasons")
    )


def count_validation_errors(quarantine: DataFrame) -> DataFrame:
    """Count the quarantined rows that violate each validation rule."""
    errors = quarantine.select(F.explode(F.split("reasons", ",")).alias("fault"))
    return errors.groupBy("fault").agg(F.count("*").alias("row_count"))


def stale_price_runs(closes: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive rows in which a ticker's close is unchanged.

    Each run is derived from its last row. Nearly every row starts a run, so grouping by run would
    keep aggregation state for almost every row.
    """
    partial_runs = closes.select(
        "ticker",
        DAILY.run_start("close").alias("start_date"),
        F.col("date").alias("end_date"),
        DAILY.run_rows("close").alias("row_count"),
        "close",
        DAILY.among_last().alias("ongoing"),
        DAILY.following("close").alias("next_close"),
    )
    is_run_end = F.isnotnull("close") & ~F.col("close").eqNullSafe(F.col("next_close"))
    return partial_runs.filter(is_run_end & (F.col("row_count") >= min_rows)).drop(
        "next_close"
    )


def universe_coverage(universes: DataFrame, bars: DataFrame) -> DataFrame:
    """Measure the completeness and freshness of the bars for each ticker universe."""
    members = universes.groupBy("universe_id", "ticker").agg(
        F.count("*").alias("entries")
    )
    universe_sizes = members.groupBy("universe_id").agg(
        F.sum("entries").alias("entries"), F.count("*").alias("tickers")
    )
    ticker_bitmaps = (
        build_date_bitmaps(bars)
        .groupBy("ticker")
        .agg(
            F.collect_list(F.struct("word", "bits")).alias("words"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn("old", F.col("last_date") < bars.agg(F.max("date")).scalar())
    )
    # Count each ticker only on its first bitmap word to avoid double counting.
    is_first_word = F.col("word_no") == 0
    word_stats = (
        salted_join(members, ticker_bitmaps, ["ticker"])
        .select("universe_id", "old", F.posexplode("words").alias("word_no", "dates"))
        .groupBy("universe_id", "dates.word")
        .agg(
            F.count_if(is_first_word).alias("with_bars"),
            F.count_if(is_first_word & F.col("old")).alias("stale"),
            F.sum(F.bit_count("dates.bits")).alias("bar_count"),
            F.count("*").alias("holders"),
            F.bit_count(F.bit_and("dates.bits")).alias("shared"),
        )
    )
    common_date_count = F.when(F.col("holders") == F.col("tickers"), F.col("shared"))
    return (
        universe_sizes.join(word_stats, "universe_id", "left")
        .groupBy("universe_id", "entries", "tickers")
        .agg(
            (F.col("tickers") - F.zeroifnull(F.sum("with_bars"))).alias("without_bars"),
            F.zeroifnull(F.sum("stale")).alias("stale"),
            F.zeroifnull(F.sum("bar_count")).alias("bar_count"),
            F.zeroifnull(F.sum(common_date_count)).alias("common_dates"),
        )
    )


def profile_kpis(kpis: DataFrame) -> DataFrame:
    """Profile each column by month: null count, min, max and number of values outside ``KPI_RANGES``.

    All columns are aggregated in a single pass, and only the monthly aggregates are unpivoted.
    """
    profiles = F.array(
        *(_profile_column(name, *bounds) for name, bounds in KPI_RANGES.items())
    )
    monthly_profiles = kpis.groupBy(month_start("date")).agg(profiles.alias("profiles"))
    return monthly_profiles.select("month_start", F.inline("profiles"))


def _profile_column(
    name: str, expected_min: float | None, expected_max: float | None
) -> Column:
    lower_bound = float("-inf") if expected_min is None else expected_min - TOLERANCE
    upper_bound = float("inf") if expected_max is None else expected_max + TOLERANCE
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(name)).alias("null_count"),
        F.min(name).alias("min_value"),
        F.max(name).alias("max_value"),
        F.count_if(~F.col(name).between(lower_bound, upper_bound)).alias(
            "out_of_range"
        ),
    )


def compare_refreshes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the dropped rows, added rows and changed drawdowns per ticker between two refreshes."""
    old = before.select(*BAR_KEY, F.struct("max_drawdown").alias("old"))
    new = after.select(*BAR_KEY, F.struct("max_drawdown").alias("new"))
    old_drawdown = F.col("old.max_drawdown")
    new_drawdown = F.col("new.max_drawdown")
    has_changed = (old_drawdown.isNull() != new_drawdown.isNull()) | (
        F.abs(old_drawdown - new_drawdown) > TOLERANCE
    )
    return (
        old.join(new, BAR_KEY, "full")
        .groupBy("ticker")
        .agg(
            F.count("new").alias("row_count"),
            F.count_if(F.isnull("new")).alias("dropped_rows"),
            F.count_if(F.isnull("old")).alias("added_rows"),
            F.count_if(F.isnotnull("old") & F.isnotnull("new") & has_changed).alias(
                "changed_drawdowns"
            ),
        )
    )
