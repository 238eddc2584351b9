"""The daily refresh: extract, check, transform and load. Each stage can also run independently.

The lookback window advances with every run and old peaks drop out of it, so the refresh fully
overwrites its layers. See ``plans.feed`` for incremental jobs over a history that is never truncated.
"""

import datetime
import logging
from collections.abc import Callable, Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barwright.correlation.pairs import pairwise_correlations
from barwright.correlation.panel import Panel
from barwright.locations import Location
from barwright.operators.bars import get_daily_bars
from barwright.operators.indicators import with_indicators
from barwright.operators.quality import (
    find_key_violations,
    find_schema_errors,
    build_schema_report,
    find_stored_schema_errors,
)
from barwright.plans.journal import RunJournal
from barwright.plans.lake import Lake
from barwright.plans.published import record_publication
from barwright.schemas import BARS_SCHEMA
from barwright.session import run_concurrently
from barwright.settings import DAILY_INDICATORS, LOOKBACK_DAYS, IndicatorSettings
from barwright.sources import catalog
from barwright.sources.datasets import get_bucket_count, get_default_bucket_count
from barwright.sources.landed_folders import read_landing_folder
from barwright.sources.vendor_files import (
    STATUS_OK,
    filter_accepted_lines,
    deduplicate_lines,
    rejected_lines,
    parse_tracked_files,
)

log = logging.getLogger(__name__)

STAGES = ("extract", "check", "kpis", "correlations", "load")


class RawLayerRefused(ValueError):
    """The raw layer failed validation and must not be published. ``report`` lists the invalid keys or columns."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def extract(
    vendor_files: DataFrame,
    universes: DataFrame,
    lake: Lake,
    as_of: datetime.date,
    lookback_days: int = LOOKBACK_DAYS,
    dates_callback: Callable[[DataFrame], object] | None = None,
) -> int:
    """Overwrite the raw layer with the tracked tickers' bars in the lookback window; return its row count.

    Invalid lines are quarantined and do not fail the run. ``dates_callback`` receives the new
    layer's distinct dates, which come from the same aggregation as the row count.
    """
    lines = deduplicate_lines(
        parse_tracked_files(vendor_files, universes), as_of, lookback_days
    )
    return _replace_raw_layer(lines, "file_id", lake, dates_callback)


def ingest_folders(landing: str, lake: Lake) -> int:
    """Overwrite the raw layer with all bars from per-ticker folders, unmodified; return its row count.

    Unreadable lines and files are quarantined.
    """
    return _replace_raw_layer(read_landing_folder(lake.spark, landing), "path", lake)


def _replace_raw_layer(
    lines: DataFrame,
    file_column: str,
    lake: Lake,
    dates_callback: Callable[[DataFrame], object] | None = None,
) -> int:
    """Write bars and rejected lines from one cached parse. Only partitions lost by an executor are reparsed."""
    lines.persist()
    try:
        counts = lines.groupBy("status", "date").count().toArrow()
        run_concurrently(
            lake.spark,
            lambda: lake.raw.replace(filter_accepted_lines(lines)),
            lambda: lake.rejected_lines.replace(rejected_lines(lines, file_column)),
        )
    finally:
        lines.unpersist()
    accepted_counts = counts.filter(pc.equal(counts["status"], STATUS_OK))
    row_count, line_count = (
        sum(table["count"].to_pylist()) for table in (accepted_counts, counts)
    )
    if dates_callback:
        dates_callback(
            lake.spark.createDataFrame(accepted_counts.select(["date"])).coalesce(1)
        )
    log.info(
        "raw layer: %d bars written, %d lines quarantined",
        row_count,
        line_count - row_count,
    )
    return row_count


def check_raw_layer(raw: Location | DataFrame, lake: Lake) -> DataFrame:
    """Validate the raw layer, write the key report and return the bars, or raise ``RawLayerRefused``.

    Pass a stored layer by location so that the files' actual schema is validated. Reading them
    with the declared schema would silently fill a missing column with nulls.
    """
    is_stored = isinstance(raw, Location)
    if schema_errors := (
        find_stored_schema_errors(raw) if is_stored else find_schema_errors(raw)
    ):
        report = lake.key_report.replace(build_schema_report(lake.spark, schema_errors))
        raise RawLayerRefused(
            f"the raw layer has the wrong columns: {'; '.join(schema_errors)}", report
        )
    bars = lake.spark.read.schema(BARS_SCHEMA).parquet(raw.path) if is_stored else raw
    report = lake.key_report.replace(find_key_violations(bars))
    if not report.isEmpty():
        report_path = lake.key_report.current().path
        raise RawLayerRefused(
            f"the raw layer has null or repeated keys; see {report_path}", report
        )
    return bars


def transform(
    bars: DataFrame,
    universes: DataFrame,
    lake: Lake,
    settings: IndicatorSettings = DAILY_INDICATORS,
) -> DataFrame:
    """Overwrite both clean datasets and return the written indicators.

    When run on its own, this stage has no upstream validation, so it deduplicates bars, keeping the most complete.
    """
    replace_kpis(bars, lake, settings)
    replace_correlations(universes, lake)
    return lake.kpis.read()


def replace_kpis(
    bars: DataFrame,
    lake: Lake,
    settings: IndicatorSettings = DAILY_INDICATORS,
    checked: bool = False,
) -> None:
    """Overwrite the KPI dataset (the first step of ``transform``). Deduplication is skipped if ``checked`` is true.

    A single shuffle partitions the data for both the indicator windows and the bucketed write.
    """
    buckets = get_default_bucket_count(lake.spark)
    series = (
        bars.select(*BARS_SCHEMA.names).repartition(buckets, "ticker")
        if checked
        else get_daily_bars(bars, buckets)
    )
    lake.kpis.replace(with_indicators(series, settings))


def replace_correlations(
    universes: DataFrame, lake: Lake, panel: Panel | None = None
) -> None:
    """Overwrite the correlations (the second step of ``transform``), using the KPI dataset's returns by default.

    The universes are stored with their correlations so the lake can be served without the input tables.
    """
    panel = panel or Panel.from_returns(lake.kpis.read(), only=universes)
    lake.correlations.replace(
        pairwise_correlations(panel, universes), attachments={"lists": universes}
    )


def load(lake: Lake, tables: Sequence[str] = ("kpis", "correlations")) -> DataFrame:
    """Publish clean datasets as tables of the same names, and return the tables' row counts.

    Preconditions for all tables are checked before any table is modified. The publication is also
    recorded in the lake, for readers that do not share this catalog.
    """
    versions = {
        name: (lake.clean[name].current(), lake.clean[name].read().schema)
        for name in tables
    }
    for name in versions:
        catalog.require_replaceable(lake.spark, lake.table_name(name))
    catalog.create_database(lake.database, lake.root / "warehouse")
    for name, (folder, schema) in versions.items():
        catalog.publish_table(
            lake.table_name(name), folder, schema, get_bucket_count(folder)
        )
    record_publication(
        lake.root, {name: folder for name, (folder, _) in versions.items()}
    )
    return catalog.count_table_rows({name: lake.table(name) for name in versions})


def refresh_from_raw(
    raw: Location | DataFrame, universes: DataFrame, lake: Lake
) -> DataFrame:
    """Validate, transform and load an externally produced raw layer; return the tables' row counts."""
    replace_kpis(check_raw_layer(raw, lake), lake, checked=True)
    replace_correlations(universes, lake)
    return load(lake)


def refresh(
    vendor_files: DataFrame,
    universes: DataFrame,
    lake: Lake,
    as_of: datetime.date,
    lookback_days: int = LOOKBACK_DAYS,
    settings: IndicatorSettings = DAILY_INDICATORS,
    stop_after: str = STAGES[-1],
) -> dict[str, int]:
    """Run the ``STAGES`` in order and return the row count of each published table.

    A failed stage aborts the run. When rerun with the same arguments, a failed or stopped run
    resumes after its last completed stage, while a completed run starts from the beginning.
    """
    row_counts: dict[str, int] = {}
    dates: list[DataFrame] = []

    def run_correlations() -> None:
        # Bars extracted in this call have known dates and only tracked tickers. Neither is guaranteed after a restart.
        panel = Panel.from_returns(lake.kpis.read(), dates=dates[0]) if dates else None
        replace_correlations(universes, lake, panel)

    stages = {
        "extract": (
            lake.raw,
            lambda: extract(
                vendor_files, universes, lake, as_of, lookback_days, dates.append
            ),
        ),
        "check": (lake.key_report, lambda: check_raw_layer(lake.raw.current(), lake)),
        "kpis": (
            lake.kpis,
            lambda: replace_kpis(lake.raw.read(), lake, settings, checked=True),
        ),
        "correlations": (lake.correlations, run_correlations),
        "load": (None, lambda: row_counts.update(load(lake).collect())),
    }
    journal = RunJournal.open(
        lake.root / "runs" / as_of.isoformat(),
        f"lookback_days={lookback_days} {settings}",
        {stage: output for stage, (output, _) in stages.items()},
    )
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        if journal.is_finished(stage):
            log.info("refresh %s: %s was finished earlier", as_of, stage)
            continue
        _, run_stage = stages[stage]
        run_stage()
        journal.finish(stage)
        log.info("refresh %s: %s finished", as_of, stage)
    log.info("refresh %s: published %s", as_of, row_counts or "nothing")
    return row_counts
