"""String helpers for trimming, blank handling, pattern matching and ``;``-delimited values.

There are two kinds of trimming. ``strip`` removes any Unicode whitespace and is used on user-entered
text. Spark's ``trim`` removes only spaces and is used on the individual values of a delimited string.
"""

import re
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    btrim,
    coalesce,
    collate,
    concat,
    lit,
    nullif,
    nullifzero,
    replace,
    rlike,
    split,
    trim,
)

from fixledger.functions.expressions import ColumnOrName

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def upper(text: ColumnOrName) -> Column:
    """Uppercase text using Unicode's default rules. Spark's built-in ``upper`` depends on the JVM locale."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def safe_string(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return empty_to_null(strip(text))


def value_or_default(text: ColumnOrName, default: Any) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return coalesce(empty_to_null(text), lit(default))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def is_one_of(text: ColumnOrName, words: Iterable[str]) -> Column:
    """Check whether text equals any of ``words``, ignoring case but not whitespace."""
    return upper(text).isin([word.upper() for word in words])


def position_among(text: ColumnOrName, words: Iterable[str]) -> Column:
    """Return the 1-based index of text in ``words``, ignoring case, or null if not found."""
    return nullifzero(
        array_position(lit([word.upper() for word in words]), upper(text))
    ).cast("int")


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches a regular expression."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def matches_wildcard(text: ColumnOrName, pattern: str) -> Column:
    """Match text against a pattern with ``*`` (any sequence) and ``?`` (one character) wildcards, ignoring case."""
    like_pattern = (
        re.sub(r"[%_\\]", r"\\\g<0>", pattern.upper())
        .replace("*", "%")
        .replace("?", "_")
    )
    return upper(text).like(like_pattern)


def quote_text(text: ColumnOrName, quote: str) -> Column:
    """Wrap text in quotes, escaping embedded quotes by doubling them. Nulls are preserved."""
    return concat(lit(quote), replace(text, lit(quote), lit(quote * 2)), lit(quote))


def count_delimited_values(text: ColumnOrName) -> Column:
    """Count the ``;``-delimited values that are neither empty nor only spaces. Return 0 for null."""
    return coalesce(
        array_size(array_remove(split(replace(text, lit(" ")), ";"), "")), lit(0)
    )
