"""Each past day's headline indicators, rebuilt from only the downloads that were known by then."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from barwright.functions.series import Series
from barwright.locations import Location
from barwright.operators.indicators import get_indicator_names, with_indicators
from barwright.scaling.groups import deduplicate_by_key
from barwright.schemas import BAR_KEY, DATE, DOUBLE, LONG, STRING, schema
from barwright.settings import DAILY_INDICATORS, LOOKBACK_DAYS
from barwright.sources.datasets import KeyedDataset
from barwright.sources.vendor_files import (
    DOWNLOAD_PRECEDENCE,
    filter_accepted_lines,
    parse_tracked_files,
)

_SNAPSHOT_KEY = ["as_of", "ticker"]
_SNAPSHOTS_SCHEMA = schema(
    *schema(as_of=DATE, ticker=STRING, bar_count=LONG, date=DATE, close=DOUBLE),
    **dict.fromkeys(get_indicator_names(), DOUBLE),
    present=BooleanType(),
)


def get_download_dates(vendor_files: DataFrame) -> list[datetime.date]:
    """The days on which any file was fetched. The calendar bounds their number."""
    return sorted(
        day
        for (day,) in vendor_files.select(F.col("fetched_at").cast("date"))
        .distinct()
        .collect()
    )


def build_snapshots_as_of(
    vendor_files: DataFrame,
    universes: DataFrame,
    days: Sequence[datetime.date],
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Per day and tracked ticker: the bars that a refresh would have had, and the last one's indicators.

    The files are parsed once. A ticker's closes travel as one row, each with the days on which it
    was the latest known, and only the few rows that the last indicators depend on are unpacked.
    """
    as_of, layer = F.col("as_of"), F.col("layer")

    def is_in_layer(bar: Column) -> Column:
        known = (bar.known_from <= as_of) & F.coalesce(
            as_of < bar.known_until, F.lit(True)
        )
        return (
            known & (bar.date >= F.date_sub(as_of, lookback_days)) & (bar.date < as_of)
        )

    # The oldest return of the longest frame needs one more close; of earlier rows only the peak counts.
    recent_rows = DAILY_INDICATORS.longest_frame + 1
    earlier = F.slice(layer, 1, F.greatest(F.size(layer) - recent_rows, F.lit(0)))
    peak_place = F.nullifzero(
        F.array_position(earlier["close"], F.array_max(earlier["close"]))
    ).cast("int")
    peak = F.array_compact(F.array(F.try_element_at(layer, peak_place)))
    basis = (
        _build_close_history(vendor_files, universes)
        .groupBy("ticker")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("date", "close", "known_from", "known_until"))
            ).alias("closes")
        )
        .withColumn("as_of", F.explode(F.lit(sorted(set(days))).cast("array<date>")))
        # Coming from a generator, the layer is filtered once and not again for each use.
        .select(
            *_SNAPSHOT_KEY,
            F.explode(F.array(F.filter("closes", is_in_layer))).alias("layer"),
        )
        .select(
            F.struct(*_SNAPSHOT_KEY).alias("snapshot"),
            F.size(layer).cast("bigint").alias("bar_count"),
            F.concat(peak, F.slice(layer, F.size(earlier) + 1, recent_rows)).alias(
                "basis"
            ),
        )
        .select("snapshot", "bar_count", F.inline("basis"))
    )
    series = Series(key="snapshot")
    return (
        with_indicators(basis.withColumn("is_last", series.among_last()), series=series)
        .filter("is_last")
        .select("snapshot.*", "bar_count", "date", "close", *get_indicator_names())
    )


def _build_close_history(vendor_files: DataFrame, universes: DataFrame) -> DataFrame:
    """Each close that a bar has had, from the day of its download until that of a different one."""
    lines = filter_accepted_lines(parse_tracked_files(vendor_files, universes))
    keys = [*BAR_KEY, "known_from"]
    dated = lines.withColumn("known_from", F.col("fetched_at").cast("date"))
    revisions = Window.partitionBy(*BAR_KEY).orderBy("known_from")
    return (
        deduplicate_by_key(dated, keys, DOWNLOAD_PRECEDENCE, columns=[*keys, "close"])
        .withColumn(
            "is_repeat",
            F.lag(F.struct("close")).over(revisions).eqNullSafe(F.struct("close")),
        )
        .filter("NOT is_repeat")
        .withColumn("known_until", F.lead("known_from").over(revisions))
    )


class SnapshotTable:
    """The stored snapshots. They lie apart from a lake's layers, which rebuilding them never touches."""

    def __init__(self, root: Location):
        self._rows = KeyedDataset(root / "snapshots", _SNAPSHOTS_SCHEMA, _SNAPSHOT_KEY)

    def rebuild(
        self,
        vendor_files: DataFrame,
        universes: DataFrame,
        days: Sequence[datetime.date] | None = None,
    ) -> DataFrame:
        """Replace the rows of some days, by default all on which files were fetched; return the table."""
        days = get_download_dates(vendor_files) if days is None else days
        rows = build_snapshots_as_of(vendor_files, universes, days).withColumn(
            "present", F.lit(True)
        )
        if self._rows.exists():
            # A stored key that has no row any more is written without the mark, which withdraws it.
            rows = rows.join(
                self.read()
                .filter(F.col("as_of").isin(list(days)))
                .select(*_SNAPSHOT_KEY),
                _SNAPSHOT_KEY,
                "full",
            )
        self._rows.upsert(rows)
        return self.read()

    def read(self) -> DataFrame:
        return self._rows.read().filter("present").drop("present")
