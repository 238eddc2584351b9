"""Expressions that parse headers, dates and numbers in vendor downloads."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.functions.numeric import finite_or_null

# Matches a two-level column name such as ('Close', 'ACME') and captures the first level.
_TWO_LEVEL_NAME = r"""\(\s*'([^']*)'\s*,\s*(?:'[^']*'|"+[^"]*"+)\s*\)"""
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*+[^"]*$)'
_DATE_PREFIX = r"^(?!0000)\d{4}-\d\d-\d\d"
_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def field_name(name: str) -> str:
    """Normalize a flat or two-level column name to a flat, lowercase name."""
    return re.sub(_TWO_LEVEL_NAME, r"\1", name).strip().lower()


def parse_header(header: Column) -> Column:
    """Parse a CSV header line into flat, lowercase column names. The first is always ``date``."""
    normalized = F.lower(F.regexp_replace(header, _TWO_LEVEL_NAME, "$1"))
    return F.transform(
        F.split(normalized, _COMMA_OUTSIDE_QUOTES),
        lambda name, index: F.when(index == 0, "date").otherwise(
            F.btrim(name, F.lit('" \r'))
        ),
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any time and time zone; null if invalid."""
    return F.when(text.rlike(_DATE_PREFIX), text.substr(1, 10).try_cast("date"))


def parse_double(text: Column) -> Column:
    """Parse a string as a finite double; null if invalid.

    The regex rejects values that a cast alone would accept, such as ``5d`` and ``0x1p3``.
    """
    return F.when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def parse_long(text: Column) -> Column:
    """Parse a long, truncating any fraction; null if invalid. Exact over the full 64-bit range."""
    return F.when(
        text.rlike(_DECIMAL_NUMBER), text.try_cast("decimal(38,18)").try_cast("bigint")
    )
