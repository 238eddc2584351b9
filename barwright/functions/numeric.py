"""Numeric expressions that return null for undefined results instead of raising or returning NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.settings import DECIMALS, TOLERANCE

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from ``base``; null if either input is null or the base is 0."""
    base = to_column(base)
    return F.try_divide(to_column(value) - base, base) * 100


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round a value to the precision used for rankings and threshold checks.

    This uses the same arithmetic as ``numpy.round``, so tasks that rank in NumPy agree with Spark,
    and it avoids the decimal conversion that makes ``round`` slow.
    """
    scale = 10.0**DECIMALS
    return F.rint(to_column(value) * scale) / scale


def snap_to_zero(value: ColumnOrName) -> Column:
    """Replace values within ``TOLERANCE`` of zero with 0 to remove floating-point error."""
    value = to_column(value)
    return F.when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    value = to_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def varies(value: ColumnOrName) -> Column:
    """Aggregate function: return whether the group has at least two distinct non-null values."""
    return F.min(value) < F.max(value)


def sample_stddev(value: ColumnOrName) -> Column:
    """Aggregate function: return the sample standard deviation; null with fewer than two values.

    A constant series yields exactly 0. Merging partial aggregates could otherwise leave a rounding
    error of 1e-16, which would turn any ratio derived from it into noise.
    """
    return F.when(varies(value), F.stddev_samp(value)).when(F.count(value) > 1, 0.0)


def zero_padded_variance(value: ColumnOrName, length: int) -> Column:
    """Aggregate function: return the sample variance of the non-null values, zero-padded to ``length``."""
    count = F.count(value)
    adjusted_variance = F.var_pop(value) + F.pow(F.avg(value), 2) * F.try_divide(
        length - count, F.lit(length)
    )
    return F.try_divide(adjusted_variance * count, F.lit(length - 1))
