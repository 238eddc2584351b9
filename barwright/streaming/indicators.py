"""Streaming jobs that incrementally update indicators over a stored history of closes.

A late correction can change any later row, and streams do not support row-based window functions.
Each micro-batch is therefore upserted into the history, and the batch operators are rerun for the
affected tickers. The datasets are bucketed by ticker, so a micro-batch reads only the buckets it needs.
"""

import json
from abc import abstractmethod

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, BooleanType

from barwright.correlation.pairs import incremental_correlations, pairwise_correlations
from barwright.correlation.panel import Panel, market_calendar, pack_returns
from barwright.functions.series import DAILY
from barwright.locations import Location
from barwright.operators.bars import (
    CLOSE_DEDUP_ORDER,
    get_daily_closes,
    filter_universe,
    union_bars,
)
from barwright.operators.feed import (
    VERSION_ORDER,
    with_null_version_columns,
    get_keyed_deliveries,
)
from barwright.operators.indicators import (
    get_indicator_names,
    with_indicators,
    with_returns,
)
from barwright.operators.signals import rsi_alerts
from barwright.scaling.groups import deduplicate_by_key
from barwright.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    schema,
)
from barwright.settings import DAILY_INDICATORS
from barwright.sources.datasets import KeyedDataset
from barwright.streaming.job import StreamJob, foreach_batch_writer

_KEY_SCHEMA = schema(ticker=STRING, date=DATE)
_DELIVERED_CLOSES_SCHEMA = schema(
    *_KEY_SCHEMA, close=DOUBLE, quoted_at=TIMESTAMP_NTZ, delivery_id=LONG
)
_RAW_CLOSES_SCHEMA = schema(*_KEY_SCHEMA, close=DOUBLE, volume=LONG)
_SNAPSHOT_SCHEMA = schema(
    *_KEY_SCHEMA,
    **dict.fromkeys(["close", *get_indicator_names()], DOUBLE),
    basis=ArrayType(_DELIVERED_CLOSES_SCHEMA),
    recent_from=DATE,
)
_SERIES_SCHEMA = schema(ticker=STRING, days=ArrayType(INT), returns=ArrayType(DOUBLE))
_CORRELATIONS_SCHEMA = schema(
    universe_id=LONG, ticker1=STRING, ticker2=STRING, correlation=DOUBLE
)
_ALERTS_SCHEMA = schema(*_KEY_SCHEMA, action=STRING, rsi=DOUBLE, standing=BooleanType())


class _FeedOverlayJob(StreamJob):
    """Base class for jobs that upsert feed closes into a history seeded from raw bars on first start."""

    def __init__(self, root: Location, bars: DataFrame):
        super().__init__(root)
        self.bars = bars
        self.history = KeyedDataset(
            root / "history",
            _DELIVERED_CLOSES_SCHEMA,
            BAR_KEY,
            VERSION_ORDER,
            bucketed=True,
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        if not self.history.exists():
            self.history.replace(with_null_version_columns(get_daily_closes(self.bars)))
        deliveries = get_keyed_deliveries(feed).select(*_DELIVERED_CLOSES_SCHEMA.names)
        return foreach_batch_writer(
            deliveries, lambda batch: self.update(self.history.upsert(batch))
        )

    @abstractmethod
    def update(self, changes: DataFrame) -> None:
        """Update the stored result, given the history rows that may have changed."""


class KpiSnapshot(_FeedOverlayJob):
    """Maintains the latest close and indicators for each ticker.

    These depend only on the most recent rows and the highest earlier close, which are stored in the
    ``basis`` column. The history is read only for tickers with a correction that predates the recent rows.
    """

    def __init__(self, root: Location, bars: DataFrame):
        super().__init__(root, bars)
        self.snapshot = KeyedDataset(
            root / "snapshot", _SNAPSHOT_SCHEMA, ["ticker"], bucketed=True
        )

    def update(self, changes: DataFrame) -> None:
        if not self.snapshot.exists():
            self.snapshot.replace(_build_snapshot(self.history.all_versions()))
            return
        current_snapshot = self.snapshot.read_tickers(changes)
        window_starts = current_snapshot.select("ticker", "recent_from")
        changes_before_window = changes.join(window_starts, "ticker").filter(
            "date < recent_from"
        )
        versions = [
            current_snapshot.select(F.inline("basis")),
            changes,
            self.history.read_tickers(changes_before_window),
        ]
        self.snapshot.upsert(_build_snapshot(union_bars(versions)))

    def result(self) -> DataFrame:
        has_snapshot = self.snapshot.exists()
        snapshot = (
            self.snapshot.read()
            if has_snapshot
            else _build_snapshot(self.history.all_versions())
        )
        return snapshot.drop("basis", "recent_from")


def _build_snapshot(versions: DataFrame) -> DataFrame:
    closes = deduplicate_by_key(versions.repartition("ticker"), BAR_KEY, VERSION_ORDER)
    # Include one extra close to compute the first return in the longest window frame.
    flagged_closes = closes.withColumn(
        "recent", DAILY.among_last(DAILY_INDICATORS.longest_frame + 1)
    )
    prior_peak = F.max(F.when(~F.col("recent"), F.struct("close", "date"))).over(
        DAILY.whole
    )
    basis = flagged_closes.withColumn("peak", prior_peak).filter(
        "recent OR date = peak.date"
    )
    return (
        with_indicators(basis)
        .groupBy("ticker")
        .agg(
            F.max(F.struct("date", "close", *get_indicator_names())).alias("latest"),
            F.collect_list(F.struct(*_DELIVERED_CLOSES_SCHEMA.names)).alias("basis"),
            F.min(F.when(F.col("recent"), F.col("date"))).alias("recent_from"),
        )
        .select("ticker", "latest.*", "basis", "recent_from")
    )


class LiveCorrelations(_FeedOverlayJob):
    """Maintains correlations for a fixed set of universes, plus the market calendar and members' packed returns."""

    def __init__(self, root: Location, bars: DataFrame, universes: DataFrame):
        super().__init__(root, bars)
        self.universes = universes
        self.series = KeyedDataset(
            root / "series", _SERIES_SCHEMA, ["ticker"], bucketed=True
        )
        self.correlations = KeyedDataset(
            root / "correlations", _CORRELATIONS_SCHEMA, _CORRELATIONS_SCHEMA.names[:3]
        )
        self._calendars = root / "calendars"

    def update(self, changes: DataFrame) -> None:
        """Recompute pairs involving the changed tickers, or all pairs if the market calendar has a new date.

        A new date affects every series. The calendar is saved only after all pairs have been recomputed,
        so a micro-batch retried after a failure still detects its dates as new.
        """
        previous_calendar = self._last_calendar()
        if previous_calendar is None:
            calendar = market_calendar(self.history.all_versions())
            self.series.replace(self._packed(self.universes))
        else:
            calendar = np.union1d(previous_calendar, market_calendar(changes))
            changes = self.series.upsert(
                self._packed(filter_universe(changes, self.universes))
            )

        if previous_calendar is None or len(calendar) > len(previous_calendar):
            self.correlations.replace(
                pairwise_correlations(
                    Panel(self.series.read(), calendar), self.universes
                )
            )
            (self._calendars / f"{len(calendar):08d}.json").create_text(
                json.dumps(calendar.tolist())
            )
        else:
            affected_ids = filter_universe(self.universes, changes).select(
                "universe_id"
            )
            affected_universes = self.universes.join(
                affected_ids, "universe_id", "left_semi"
            )
            panel = Panel(self.series.read_tickers(affected_universes), calendar)
            self.correlations.upsert(
                incremental_correlations(panel, affected_universes, changes)
            )

    def result(self) -> DataFrame:
        if self.correlations.exists():
            return self.correlations.read()
        panel = Panel(
            self._packed(self.universes), market_calendar(self.history.all_versions())
        )
        return pairwise_correlations(panel, self.universes)

    def _packed(self, tickers: DataFrame) -> DataFrame:
        return pack_returns(with_returns(self.history.read_tickers(tickers)))

    def _last_calendar(self) -> np.ndarray | None:
        calendar_files = [
            file for file in self._calendars.children() if file.name.endswith(".json")
        ]
        return (
            np.array(json.loads(calendar_files[-1].read_text()), np.int32)
            if calendar_files
            else None
        )


class RsiAlerts(StreamJob):
    """Raises an alert when the RSI enters a zone, and retracts it if a late or conflicting bar invalidates it.

    A retracted alert stays in ``alerts`` with ``standing`` set to false, so consumers see the retraction.
    """

    def __init__(self, root: Location):
        super().__init__(root)
        self.history = KeyedDataset(
            root / "history",
            _RAW_CLOSES_SCHEMA,
            BAR_KEY,
            CLOSE_DEDUP_ORDER,
            bucketed=True,
        )
        self.alerts = KeyedDataset(
            root / "alerts", _ALERTS_SCHEMA, BAR_KEY, bucketed=True
        )

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        closes = bars.select(*_RAW_CLOSES_SCHEMA.names)
        return foreach_batch_writer(
            closes, lambda batch: self.update(self.history.upsert(batch))
        )

    def update(self, changes: DataFrame) -> None:
        """Upsert the differences between expected and active alerts, from each ticker's earliest change onward.

        An alert compares two consecutive RSI values, so it needs only the preceding RSI window plus one close.
        """
        alert = F.struct("action", "rsi")
        is_affected = F.col("date") >= F.col("first_change")
        first_changes = changes.groupBy("ticker").agg(
            F.min("date").alias("first_change")
        )
        is_needed = F.lead(is_affected, DAILY_INDICATORS.rsi_rows + 1, True).over(
            DAILY.ordered
        )
        closes = (
            self.history.read_tickers(changes)
            .join(first_changes, "ticker")
            .withColumn("needed", is_needed)
        )
        expected_alerts = (
            rsi_alerts(closes.filter("needed"))
            .join(first_changes, "ticker")
            .filter(is_affected)
        )
        expected_alerts = expected_alerts.select(*BAR_KEY, alert.alias("due"))
        active_alerts = (
            self.alerts.read_tickers(changes)
            .join(first_changes, "ticker")
            .filter(is_affected & F.col("standing"))
        )
        self.alerts.upsert(
            expected_alerts.join(
                active_alerts.select(*BAR_KEY, alert.alias("raised")), BAR_KEY, "full"
            )
            .filter("due IS DISTINCT FROM raised")
            .withColumns(
                {"alert": F.coalesce("due", "raised"), "standing": F.isnotnull("due")}
            )
            .select(*BAR_KEY, "alert.*", "standing")
        )

    def result(self) -> DataFrame:
        return self.alerts.read().filter("standing").drop("standing")
