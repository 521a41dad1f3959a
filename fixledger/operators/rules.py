"""Column-level validation rules and violation reporting.

The same ``Rule`` serves as a table constraint and as a data-entry check. Nulls violate only the rules
that require a value. Use the ``Rule`` methods to also allow empty strings or to make a rule conditional.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, time
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hour,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    minute,
    regexp_extract,
    rtrim,
    second,
    signum,
    when,
)

from fixledger.functions.dates import ISO_DATE
from fixledger.functions.expressions import (
    non_null_array,
    quoted,
    make_struct,
    sql_string_literal,
)
from fixledger.functions.text import is_one_of, matches


@dataclass(frozen=True, eq=False)
class Rule:
    """A named constraint on a column, violated by the rows where ``broken`` is true."""

    name: str
    column: str
    broken: Column

    def named(self, name: str) -> "Rule":
        """Return a copy with the name to show in reports."""
        return replace(self, name=name)

    def only_when(self, condition: Column) -> "Rule":
        """Return a copy that applies only to rows matching ``condition``."""
        return replace(self, broken=condition & self.broken)

    def unless_empty(self) -> "Rule":
        """Return a copy that allows nulls and empty strings."""
        return self.only_when(~_is_empty(self.column))

    def and_required(self) -> "Rule":
        """Return a copy that also rejects nulls and empty strings."""
        return replace(self, broken=_is_empty(self.column) | self.broken)

    def negated(self) -> "Rule":
        """Return the inverse rule, e.g. to require values outside a range."""
        return replace(self, broken=col(self.column).isNotNull() & ~self.broken)


def custom_rule(name: str, column: str, predicate: Column | str) -> Rule:
    """Require non-null values to satisfy a Column or Spark SQL predicate. A null result is a violation."""
    predicate = expr(predicate) if isinstance(predicate, str) else predicate
    return Rule(name, column, isnotnull(column) & ~coalesce(predicate, lit(False)))


def not_null(column: str) -> Rule:
    """Require a non-null value; empty strings are allowed."""
    return Rule("not_null", column, isnull(column))


def required(column: str) -> Rule:
    """Require a non-null, non-empty value."""
    return Rule("required", column, _is_empty(column))


def allowed_values(column: str, values: Iterable[str]) -> Rule:
    """Require one of ``values``, ignoring case but not whitespace."""
    return custom_rule("allowed_values", column, is_one_of(column, values))


def max_length(column: str, limit: int) -> Rule:
    """Require a string of at most ``limit`` code points."""
    identifier = quoted(column)
    return custom_rule(
        "max_length",
        column,
        f"octet_length({identifier}) <= {limit} OR length({identifier}) <= {limit}",
    )


def whole_number(column: str, low: int | None = None, high: int | None = None) -> Rule:
    """Require an integer string within inclusive bounds; a minus sign is valid only if the bounds allow negatives."""
    return _number_rule("whole_number", column, r"\d+", low, high)


def decimal_number(
    column: str, low: float | None = None, high: float | None = None
) -> Rule:
    """Like ``whole_number``, but allow an optional fractional part."""
    return _number_rule("decimal_number", column, r"\d+(?:\.\d+)?", low, high)


def date_between(
    column: str, start: date | None = None, end: date | None = None
) -> Rule:
    """Require a valid ``yyyy-MM-dd`` date string within inclusive bounds."""
    predicate = matches(column, ISO_DATE) & _in_range(
        col(column).try_cast("date"), start or date.min, end
    )
    return custom_rule("date_between", column, predicate)


def time_between(column: str, start: time, end: time) -> Rule:
    """Require a timestamp's time of day, truncated to seconds, to be within inclusive bounds."""
    seconds = hour(column) * 3600 + minute(column) * 60 + second(column)
    low, high = (
        bound.hour * 3600 + bound.minute * 60 + bound.second for bound in (start, end)
    )
    return custom_rule("time_between", column, _in_range(seconds, low, high))


def violates_any(rules: Iterable[Rule]) -> Column:
    """Return whether the row violates at least one rule; never null."""
    has_violation = lit(False)
    for rule in rules:
        has_violation |= rule.broken
    return coalesce(has_violation, lit(False))


def rule_violations(rules: Iterable[Rule]) -> Column:
    """Return the row's violations as an array of (``column_name``, ``rule_name``, ``bad_value``) structs."""
    return non_null_array(when(rule.broken, _violation_struct(rule)) for rule in rules)


def validate_rules(
    df: DataFrame, rules: Iterable[Rule], keys: Sequence[str]
) -> DataFrame:
    """Return one row per violation, with the ``keys`` that identify the failing row of ``df``."""
    return df.select(*keys, inline(rule_violations(rules)))


def _violation_struct(rule: Rule) -> Column:
    name_fields = f"{sql_string_literal(rule.column)} AS column_name, {sql_string_literal(rule.name)} AS rule_name"
    return expr(f"struct({name_fields}, string({quoted(rule.column)}) AS bad_value)")


def _is_empty(column: str) -> Column:
    return coalesce(col(column).cast("string") == "", lit(True))


def _in_range(value: Column, low: Any, high: Any) -> Column:
    meets_lower_bound = lit(True) if low is None else value >= lit(low)
    return (
        meets_lower_bound if high is None else meets_lower_bound & (value <= lit(high))
    )


def _number_rule(
    name: str, column: str, unsigned_pattern: str, low: float | None, high: float | None
) -> Rule:
    predicate = matches(
        column, ("-?" if low is None or low < 0 else "") + unsigned_pattern
    )
    if low is not None:
        predicate &= _compare_to_bound(column, low) >= 0
    if high is not None:
        predicate &= _compare_to_bound(column, high) <= 0
    return custom_rule(name, column, predicate)


def _compare_to_bound(column: str, bound: float) -> Column:
    """Return -1, 0 or 1 if a numeric string is less than, equal to or greater than ``bound``.

    Digits are compared as strings to support arbitrary precision.
    """

    def parse_magnitude(text: Column) -> Column:
        integer_part = regexp_extract(text, r"^-?0*(\d*)", 1)
        fractional_part = rtrim(regexp_extract(text, r"\.(\d*)", 1), lit("0"))
        return make_struct(
            width=length(integer_part), whole=integer_part, fraction=fractional_part
        )

    value = col(column).cast("string")
    bound_sign = (bound > 0) - (bound < 0)
    sign = when(~value.rlike("[1-9]"), 0).when(value.startswith("-"), -1).otherwise(1)
    abs_value = parse_magnitude(value)
    abs_bound = parse_magnitude(lit(f"{Decimal(str(bound)):f}"))
    sign_comparison = when(sign != bound_sign, signum(sign - bound_sign))
    return (
        sign_comparison.when(abs_value > abs_bound, sign)
        .when(abs_value < abs_bound, -sign)
        .otherwise(0)
    )
