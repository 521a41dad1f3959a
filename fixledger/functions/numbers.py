"""Parse user-entered numbers in US notation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, replace, translate, trim, when

from fixledger.functions.expressions import ColumnOrName
from fixledger.functions.text import matches, strip

# Digits with optional thousands separators, fraction and exponent.
UNSIGNED_NUMBER = r"\d[\d,]*(?:\.\d+)?(?:[eE][+-]?\d+)?"
_AMOUNT = rf"\A(?:[+-]?\$?{UNSIGNED_NUMBER}|\(\$?{UNSIGNED_NUMBER}\))\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse ``1,200``, ``-$3.50``, ``2e3`` or the accounting-style negative ``(5)`` as a double.

    Return null for any other format or on overflow.
    """
    amount = regexp_extract(strip(text), _AMOUNT, 0)
    number = when(amount != "", translate(amount, "($,)", "-").try_cast("double"))
    return when(F.abs(number) < math.inf, number)


def plain_number(text: ColumnOrName) -> Column:
    """Parse a double with optional sign, commas, decimal point and exponent. Return null if invalid or on overflow."""
    is_number = matches(
        trim(text), r"[+-]?(?:\d[\d,]*+(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
    )
    number = replace(text, lit(",")).try_cast("double")
    return when(is_number & (F.abs(number) < float("inf")), number)
