"""Match each dashboard request to the latest quote received within its lookback window.

A stream-stream outer join would require a watermark, and would pair every request for a hot ticker
with all of its recent prices. Instead, time is divided into tumbling windows (slots) of the lookback
length. A request's lookback window then covers the start of its own slot and the end of the previous
one, and each part is resolved with a running maximum within a single slot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions.times import floor_minutes, minutes
from barwright.locations import Location
from barwright.operators.feed import VERSION_ORDER, get_priced_deliveries
from barwright.scaling.joins import lookup_join
from barwright.schemas import DATE, DOUBLE, LONG, TIMESTAMP_NTZ, STRING, schema
from barwright.sources.datasets import KeyedDataset
from barwright.streaming.job import StreamJob, foreach_batch_writer

_SLOT_COLUMNS = ["ticker", "date", "slot"]

_QUOTE_SCHEMA = schema(delivery_id=LONG, close=DOUBLE, quoted_at=TIMESTAMP_NTZ)
_ANSWERS_SCHEMA = schema(
    *schema(request_id=LONG, requested_at=TIMESTAMP_NTZ, ticker=STRING), *_QUOTE_SCHEMA
)

# A "price" event is the latest quote version received at a timestamp. The "since" and "until" events
# mark the start and end of a request's lookback window.
_EVENT_KEY_SCHEMA = schema(
    at=TIMESTAMP_NTZ,
    ticker=STRING,
    date=DATE,
    slot=TIMESTAMP_NTZ,
    kind=STRING,
    request_id=LONG,
)
_EVENTS_SCHEMA = schema(*_EVENT_KEY_SCHEMA, *_QUOTE_SCHEMA)

# Upserts write rows in key order. Sorting by kind first lets request scans skip Parquet pages of price events.
_KEY_ORDER = ["kind", "at", *_SLOT_COLUMNS, "request_id"]


class RequestQuotes(StreamJob):
    """Answers each request immediately, and updates the answer if a newer matching quote arrives later.

    ``lookback_minutes`` must divide a day evenly.
    """

    def __init__(self, root: Location, lookback_minutes: int = 15):
        if 24 * 60 % lookback_minutes:
            raise ValueError("lookback_minutes must divide a day evenly")
        super().__init__(root)
        self.lookback_minutes = lookback_minutes
        self.events = KeyedDataset(
            root / "events", _EVENTS_SCHEMA, _KEY_ORDER, VERSION_ORDER
        )
        self.answers = KeyedDataset(
            root / "answers", _ANSWERS_SCHEMA, ["request_id"], VERSION_ORDER
        )

    def writer(self, requests: DataFrame, feed: DataFrame) -> DataStreamWriter:
        price_events = get_priced_deliveries(feed).select(
            "ticker",
            "date",
            F.lit("price").alias("kind"),
            F.col("received_at").alias("at"),
            *_QUOTE_SCHEMA.names
        )
        requested_at = F.col("requested_at")
        bounds = F.create_map(
            F.lit("since"),
            requested_at - minutes(self.lookback_minutes),
            F.lit("until"),
            requested_at,
        )
        request_events = requests.select(
            "ticker",
            requested_at.cast("date").alias("date"),
            F.explode(bounds).alias("kind", "at"),
            "request_id",
        )
        events = price_events.unionByName(
            request_events, allowMissingColumns=True
        ).withColumn("slot", floor_minutes("at", self.lookback_minutes))
        return foreach_batch_writer(
            events, lambda batch: self.update(self.events.upsert(batch))
        )

    def update(self, new_events: DataFrame) -> None:
        """Recompute answers for the slots containing new events, keeping the latest quote per request."""
        events_in_range = self.events.all_versions().filter(_in_event_range(new_events))
        is_request = F.col("kind") != "price"
        events = _filter_by_slots(
            events_in_range,
            _find_common_slots(events_in_range.filter(is_request), new_events),
        )
        self.answers.upsert(self._partial_answers(events.filter(is_request), events))

    def _partial_answers(
        self, request_events: DataFrame, events: DataFrame
    ) -> DataFrame:
        """Return the latest matching quote within the slot of each lookback boundary.

        Events are pre-aggregated so the window functions process one row per timestamp.
        """
        is_price = F.col("kind") == "price"
        is_since = F.col("kind") == "since"
        price = F.when(is_price, F.struct(*VERSION_ORDER, "close"))
        slot_window = Window.partitionBy(*_SLOT_COLUMNS)
        quotes_by_timestamp = (
            events.groupBy("at", *_SLOT_COLUMNS)
            .agg(F.max(price).alias("price"))
            .withColumns(
                {
                    "best_until": F.max("price").over(slot_window.orderBy("at")),
                    "best_since": F.max("price").over(
                        slot_window.orderBy(F.desc("at"))
                    ),
                }
            )
        )
        request_offset = minutes(F.when(is_since, self.lookback_minutes).otherwise(0))
        return (
            request_events.join(quotes_by_timestamp, [*_SLOT_COLUMNS, "at"], "left")
            .withColumn(
                "best",
                F.when(is_since, F.col("best_since")).otherwise(F.col("best_until")),
            )
            .select(
                "request_id",
                (F.col("at") + request_offset).alias("requested_at"),
                "ticker",
                "best.*",
            )
        )

    def result(self) -> DataFrame:
        return self.answers.read()


def _in_event_range(events: DataFrame) -> Column:
    """Return a predicate for rows whose date and slot are within the min/max range of ``events``."""
    # Collect the slots as strings, because a Python timestamp would be interpreted in a time zone.
    bounds = events.agg(
        F.min("date"),
        F.max("date"),
        F.min("slot").cast(STRING),
        F.max("slot").cast(STRING),
    )
    min_date, max_date, *slot_bounds = bounds.first()
    return F.col("date").between(min_date, max_date) & F.col("slot").between(
        *(F.lit(slot).cast(TIMESTAMP_NTZ) for slot in slot_bounds)
    )


def _find_common_slots(request_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the distinct slots present in both DataFrames.

    Partial aggregation reduces a skewed slot to one row per task before the shuffle.
    """
    tagged_slots = request_events.select(
        *_SLOT_COLUMNS, F.lit(True).alias("asked")
    ).union(new_events.select(*_SLOT_COLUMNS, F.lit(False)))
    return (
        tagged_slots.groupBy(*_SLOT_COLUMNS)
        .agg((F.min("asked") != F.max("asked")).alias("in_both"))
        .filter("in_both")[_SLOT_COLUMNS]
    )


def _filter_by_slots(events: DataFrame, slots: DataFrame) -> DataFrame:
    """Filter events to the given distinct ``slots`` without shuffling a skewed slot into a single task."""
    # A struct join key is null-safe, so requests with a null ticker still get an empty answer.
    join_key = F.struct(*_SLOT_COLUMNS).alias("wanted")
    return lookup_join(
        events.select("*", join_key), slots.select(join_key), ["wanted"]
    ).drop("wanted")
