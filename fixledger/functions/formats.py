"""Named display formats for exports, independent of the system locale and time zone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    day,
    format_string,
    hour,
    lit,
    lpad,
    minute,
    month,
    regexp_replace,
    second,
    try_multiply,
    when,
    year,
)

from fixledger.errors import InputError
from fixledger.functions.expressions import ColumnOrName, as_column


def format_value(value: ColumnOrName, format_name: str) -> Column:
    """Format a number or timestamp as a string using one of ``FORMATS``. Nulls are preserved.

    Numbers of any size are rounded to two decimals, half away from zero. Times are truncated to the displayed unit.
    """
    if format_name not in FORMATS:
        raise InputError(
            f"unknown format {format_name!r}; choose from {', '.join(FORMATS)}"
        )
    value = as_column(value)
    return when(value.isNotNull(), FORMATS[format_name](value))


def _format_two_decimals(number: Column, shift: int = 0) -> Column:
    """Format ``number * 10**shift`` in fixed-point notation. Values that overflow a decimal end in ``.00``."""
    rounded = [
        try_multiply(number.try_cast(f"decimal{precision_scale}"), lit(10**shift))
        .try_cast("decimal(38, 2)")
        .cast("string")
        for precision_scale in ((34, 12), (38, 2 + shift))
    ]
    integer_part = coalesce(
        number.try_cast("decimal(38, 0)").cast("string"),
        format_string("%.0f", number.cast("double")),
    )
    return coalesce(
        *rounded, regexp_replace(integer_part, r"(?<=\d)$", "0" * shift + ".00")
    )


def _format_currency(number: Column) -> Column:
    with_commas = regexp_replace(
        _format_two_decimals(number), r"(?<=\d)(?=(?:\d{3})+\.)", ","
    )
    return regexp_replace(concat(lit("$"), with_commas), r"^\$-(.*)", r"(\$$1)")


def _format_two_digits(part: Column) -> Column:
    return lpad((part % 100).cast("string"), 2, "0")


def _join_parts(separator: str, *parts: Column) -> Column:
    return concat_ws(separator, *(part.cast("string") for part in parts))


# Build time strings from their components because date_format converts through the session time
# zone, which shifts times that fall in a daylight saving gap.
def _format_short_time(time: Column) -> Column:
    return _join_parts(":", hour(time), _format_two_digits(minute(time)))


def _format_datetime(time: Column) -> Column:
    return _join_parts(
        " ",
        _join_parts("/", month(time), day(time), _format_two_digits(year(time))),
        _format_short_time(time),
    )


FORMATS: dict[str, Callable[[Column], Column]] = {
    "number": _format_two_decimals,
    "currency": _format_currency,
    "percentage": lambda number: concat(_format_two_decimals(number, 2), lit("%")),
    "scientific": lambda number: format_string("%.2E", number.cast("double")),
    "short_date": lambda time: _join_parts(
        "-", *(_format_two_digits(extract(time)) for extract in (month, day, year))
    ),
    "short_time": _format_short_time,
    "long_time": lambda time: _join_parts(
        ":", _format_short_time(time), _format_two_digits(second(time))
    ),
    "date_time": _format_datetime,
    "text": lambda value: value.cast("string"),
}
