"""Column names and window specifications for a price series."""

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.numeric import ColumnOrName, to_column


@dataclass(frozen=True)
class Series:
    """Column names for a time series table with one row per key and point in time.

    Window frames are row-based, so they span calendar gaps without filling them. Times are unique
    per key, so window partition size is bounded by the calendar length regardless of table size.
    """

    key: str = "ticker"
    time: str = "date"
    price: str = "close"
    returns: str = "daily_return"

    @property
    def ordered(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(self.time)

    @property
    def so_far(self) -> WindowSpec:
        """Expanding window over all rows up to and including the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def last(self, window_size: int) -> WindowSpec:
        """Return a trailing window of up to ``window_size`` rows, including the current row."""
        return self.ordered.rowsBetween(1 - window_size, Window.currentRow)

    def before(self, window_size: int) -> WindowSpec:
        """Return a trailing window of up to ``window_size`` rows, excluding the current row."""
        return self.ordered.rowsBetween(-window_size, -1)

    def previous(self, value: ColumnOrName, offset: int = 1) -> Column:
        return F.lag(value, offset).over(self.ordered)

    def following(self, value: ColumnOrName, offset: int = 1) -> Column:
        return F.lead(value, offset).over(self.ordered)

    def latest(self, value: ColumnOrName) -> Column:
        """Forward-fill nulls with the most recent non-null value."""
        return F.last(value, ignorenulls=True).over(self.so_far)

    def row_number(self) -> Column:
        return F.row_number().over(self.ordered)

    def among_last(self, n: int = 1) -> Column:
        """Return whether the row is one of the last ``n`` rows of its series."""
        return self.following(self.time, n).isNull()

    def run_start(self, value: ColumnOrName) -> Column:
        """Return the start time of the current run of consecutive equal values."""
        return self._at_run_start(value, F.col(self.time))

    def run_rows(self, value: ColumnOrName) -> Column:
        """Return the length of the run of consecutive equal values, up to the current row."""
        return self.row_number() - self._at_run_start(value, self.row_number()) + 1

    def _at_run_start(self, value: ColumnOrName, result_col: Column) -> Column:
        is_same_run = to_column(value) == self.previous(value)
        return self.latest(F.when(is_same_run, None).otherwise(result_col))


DAILY = Series()
WEEKLY = Series(time="week_start", returns="weekly_return")
