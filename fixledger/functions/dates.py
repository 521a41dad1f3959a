"""Lenient date parsing. Results are timezone-naive and independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    datediff,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from fixledger.functions.expressions import ColumnOrName, as_column
from fixledger.functions.text import matches, strip, upper

# Sentinel values that tracking files use for a missing date.
NULL_DATES = ("1900-01-01",)

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

_YEAR = r"(?!0000)\d{4}"
ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO = rf"{ISO_DATE}(?:[ T]\d\d:\d\d:\d\d)?"
_MONTH_FIRST = rf"(\d\d?)/(\d\d?)/({_YEAR})( \d\d?:\d\d)?"
_MONTH_NAME = rf"[A-Za-z]{{3}} (\d\d?), {_YEAR}"

# Epoch for spreadsheet serial dates. The range covers the years 1 to 9999.
SERIAL_EPOCH = "1899-12-30"
_SERIAL_RANGE = (-693_593, 2_958_466)
_SECONDS_PER_DAY = 86_400


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``2025-03-05``, ``2025-03-05 14:30:00``, ``3/5/2025``, ``3/5/2025 14:30`` or ``Mar 5, 2025``.

    Return null for any other format or an invalid date.
    """
    text = as_column(text)
    month = array_position(lit(list(MONTHS)), upper(substring(text, 1, 3))).cast(
        "string"
    )
    from_month_name = concat_ws(
        "-", substring(text, -4, 4), month, regexp_extract(text, _MONTH_NAME, 1)
    )
    normalized = (
        when(matches(text, _ISO), text)
        .when(
            matches(text, _MONTH_FIRST),
            regexp_replace(text, _MONTH_FIRST, "$3-$1-$2$4"),
        )
        .when(matches(text, _MONTH_NAME), from_month_name)
    )
    return normalized.try_cast("timestamp_ntz")


def has_date_value(
    text: ColumnOrName, null_dates: Sequence[str] = NULL_DATES
) -> Column:
    """Check that a value is neither blank nor a sentinel date. Sentinels are compared as strings."""
    return ~strip(text).isin("", *null_dates)


def safe_date(text: ColumnOrName, null_dates: Sequence[str] = NULL_DATES) -> Column:
    """Parse a user-entered date as a timestamp, or return null if it is blank, a sentinel or unparseable."""
    return when(has_date_value(text, null_dates), parse_timestamp(strip(text)))


def serial_to_timestamp(days: ColumnOrName) -> Column:
    """Convert a spreadsheet serial date to a timestamp rounded to the nearest second, or null if out of range."""
    seconds = F.round(
        as_column(days).try_cast("decimal(30, 22)") * _SECONDS_PER_DAY
    ).cast("long")
    lower_bound, upper_bound = (day * _SECONDS_PER_DAY for day in _SERIAL_RANGE)
    timestamp = lit(SERIAL_EPOCH).cast("timestamp_ntz") + seconds * expr(
        "INTERVAL 1 SECOND"
    )
    return when((seconds >= lower_bound) & (seconds < upper_bound), timestamp)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring time of day. Negative if ``end`` is earlier."""
    return datediff(as_column(end).cast("date"), as_column(start).cast("date"))
