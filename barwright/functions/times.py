"""Date and time arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.functions.numeric import ColumnOrName, to_column
from barwright.settings import REFRESH_HOUR

_MINUTES_TO_PUBLICATION = (24 + REFRESH_HOUR) * 60


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def floor_minutes(timestamp: ColumnOrName, bucket_minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``bucket_minutes`` minutes since midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    midnight = to_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + minutes(minute_of_day - minute_of_day % bucket_minutes)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)").cast("double")


def published_at(day: ColumnOrName) -> Column:
    """Return the timestamp of the first refresh that includes the given day's bar."""
    return to_column(day).cast("timestamp_ntz") + minutes(_MINUTES_TO_PUBLICATION)


def last_published_day(timestamp: ColumnOrName) -> Column:
    """Return the latest day whose bars have been published as of ``timestamp``."""
    return (to_column(timestamp) - minutes(_MINUTES_TO_PUBLICATION)).cast("date")


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month, aliased as ``month_start``."""
    return F.trunc(to_column(day).cast("date"), "month").alias("month_start")


def explode_periods(day: ColumnOrName, *kinds: str) -> Column:
    """Explode a date into one ``period_kind, period_start`` row per kind. Weeks start on Monday."""
    periods = [
        F.struct(
            F.lit(kind).alias("period_kind"),
            (to_column(day) if kind == "day" else F.trunc(day, kind)).alias(
                "period_start"
            ),
        )
        for kind in kinds
    ]
    return F.inline(F.array(*periods))
