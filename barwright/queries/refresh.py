"""Queries that run the daily refresh or its stages, each in an isolated scratch lake."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.locations import Location
from barwright.operators.quality import compare_refreshes
from barwright.plans import refresh as job
from barwright.plans.lake import Lake
from barwright.plans.snapshots import SnapshotTable
from barwright.queries import sql
from barwright.queries.defaults import AS_OF, DEFAULT_TICKERS
from barwright.settings import LOOKBACK_DAYS
from barwright.sources.catalog import count_table_rows
from barwright.sources.tables import read_table, table_path, build_universe


def _build_transformed_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    job.transform(
        read_table(spark, data_dir, "bars"),
        read_table(spark, data_dir, "universes"),
        lake,
    )
    return lake


def _prepare_refresh_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Lake]:
    files, universes = (
        read_table(spark, data_dir, name) for name in ("vendor_files", "universes")
    )
    return files, universes, Lake.scratch(spark)


EXTRACT_RAW_BARS_SQL = f"WITH {sql.DEDUPED_DOWNLOADS_CTE} SELECT * FROM kept"


def extract_raw_bars(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Run the extract stage on the vendor files, and return the raw layer."""
    files, universes, lake = _prepare_refresh_inputs(spark, data_dir)
    job.extract(files, universes, lake, as_of, lookback_days)
    return lake.raw.read()


REFRESH_KEY_CHECK_SQL = """
SELECT ticker, date, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       CASE WHEN count(*) = 1 THEN 'repeated' ELSE 'conflicting' END AS problem
FROM (SELECT *, count(*) AS copies FROM bars GROUP BY ALL)
GROUP BY ticker, date HAVING sum(copies) > 1
"""


def refresh_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh with the bars as its raw layer, and return the schema and key validation report."""
    lake = Lake.scratch(spark)
    bars_location = Location(spark, table_path(data_dir, "bars"))
    try:
        job.refresh_from_raw(
            bars_location, build_universe(spark, DEFAULT_TICKERS), lake
        )
    except job.RawLayerRefused as error:
        return error.report
    return lake.key_report.read()


KPI_TABLE_SQL = f"WITH {sql.DEDUPED_BARS_CTE}, {sql.KPIS_CTE} SELECT * FROM kpis"


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage on the bars, and return every bar with its seven indicators."""
    return _build_transformed_lake(spark, data_dir).kpis.read()


WRITE_CLEAN_LAYER_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {sql.LIST_ORDER_PAIRS_CTE}
SELECT 'kpis' AS table_name, count(*) AS row_count FROM kept
UNION ALL SELECT 'correlations', count(*) FROM pairs
"""


def write_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage on the bars, and return the row counts of both clean datasets."""
    lake = _build_transformed_lake(spark, data_dir)
    return count_table_rows(
        {name: dataset.read() for name, dataset in lake.clean.items()}
    )


PUBLISH_TABLES_SQL = WRITE_CLEAN_LAYER_SQL


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both serving tables, replace them by loading again, and return their row counts."""
    lake = _build_transformed_lake(spark, data_dir)
    job.load(lake)
    return job.load(lake)


DAILY_REFRESH_SQL = (
    f"WITH {sql.DEDUPED_DOWNLOADS_CTE}, {sql.KPIS_CTE} SELECT * FROM kpis"
)


def daily_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Run the refresh end to end from the vendor files, and return the published ``kpis``."""
    files, universes, lake = _prepare_refresh_inputs(spark, data_dir)
    job.refresh(files, universes, lake, as_of)
    return lake.table("kpis")


RESUME_REFRESH_SQL = f"WITH {sql.DEDUPED_DOWNLOADS_CTE}, {sql.UNIVERSE_CORRELATIONS_CTE} SELECT * FROM correlations"


def resume_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Stop a refresh between its two clean-layer writes, resume it, and return ``correlations``."""
    files, universes, lake = _prepare_refresh_inputs(spark, data_dir)
    job.refresh(files, universes, lake, as_of, stop_after="kpis")
    job.refresh(files, universes, lake, as_of)
    return lake.table("correlations")


REFRESH_NEXT_DAY_SQL = f"""
WITH {sql.VENDOR_LINES_CTE},
newest AS (
    SELECT ticker, date, close FROM lines WHERE ticker IN (SELECT ticker FROM universes)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
),
runs AS (
    SELECT *, max(close) OVER (PARTITION BY run, ticker ORDER BY date) AS peak,
           (close - peak) / nullif(peak, 0) * 100 AS drawdown
    FROM (SELECT *, unnest([0, 1]) AS run FROM newest)
    WHERE date - run BETWEEN DATE '2023-10-02' AND DATE '2025-09-30'
)
SELECT ticker, count(b.run) AS row_count,
       count(*) FILTER (b.run IS NULL) AS dropped_rows, count(*) FILTER (a.run IS NULL) AS added_rows,
       count(*) FILTER (a.run < b.run AND (abs(a.drawdown - b.drawdown) > 1e-9
           OR (a.drawdown IS NULL) <> (b.drawdown IS NULL))) AS changed_drawdowns
FROM (FROM runs WHERE run = 0) a FULL JOIN (FROM runs WHERE run = 1) b USING (ticker, date)
GROUP BY ticker
"""


def refresh_next_day(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Refresh a lake on two consecutive days, and report the changes as the lookback window advances."""
    files, universes, lake = _prepare_refresh_inputs(spark, data_dir)
    job.refresh(files, universes, lake, as_of)
    previous_kpis = lake.table("kpis")
    job.refresh(files, universes, lake, as_of + datetime.timedelta(days=1))
    return compare_refreshes(previous_kpis, lake.table("kpis"))


RECLAIM_LAKE_SPACE_SQL = f"""
WITH {sql.VENDOR_LINES_CTE}, {sql.LIST_ORDER_PAIRS_CTE},
layer AS (
    SELECT DISTINCT ticker, date FROM lines
    WHERE ticker IN (SELECT ticker FROM universes) AND date BETWEEN DATE '2023-10-03' AND DATE '2025-10-01'
)
SELECT unnest(['raw_bars', 'clean_kpis']) AS dataset, count(*) AS row_count, count(*) AS stored_rows,
       min(date) AS first_date, max(date) AS last_date
FROM layer
UNION ALL SELECT 'clean_correlations', count(*), count(*), NULL, NULL FROM pairs
"""


def reclaim_lake_space(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Refresh a new lake on two consecutive days, vacuum superseded data, and report storage usage."""
    files, universes, lake = _prepare_refresh_inputs(spark, data_dir)
    for run_date in (as_of, as_of + datetime.timedelta(days=1)):
        job.refresh(files, universes, lake, run_date)
    lake.reclaim()
    return lake.usage()


POINT_IN_TIME_SNAPSHOTS_SQL = f"""
WITH {sql.VENDOR_LINES_CTE},
kept AS (
    SELECT date, open, high, low, close, volume, {{'as_of': as_of, 'name': lines.ticker}} AS ticker
    FROM lines JOIN (SELECT DISTINCT fetched_at::DATE AS as_of FROM vendor_files)
        ON fetched_at::DATE <= as_of AND date >= as_of - 730 AND date < as_of
    WHERE lines.ticker IN (SELECT ticker FROM universes)
    QUALIFY row_number() OVER (
        PARTITION BY as_of, lines.ticker, date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
), {sql.KPIS_CTE}
SELECT k.ticker.as_of, k.ticker.name AS ticker, count(*) OVER (PARTITION BY k.ticker) AS bar_count, date, close,
       daily_return, ma7, ma30, volatility_30d, sharpe_ratio, max_drawdown, rsi
FROM kpis k QUALIFY date = max(date) OVER (PARTITION BY k.ticker)
"""


def point_in_time_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked ticker's latest indicators as of each download date."""
    files, universes, lake = _prepare_refresh_inputs(spark, data_dir)
    return SnapshotTable(lake.root).rebuild(files, universes)
