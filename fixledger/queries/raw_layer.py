"""Validation, cleaning and type conversion for the raw layer's string columns."""

import re
from collections.abc import Iterator, Sequence
from datetime import time
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fixledger.functions.dates import safe_date, serial_to_timestamp
from fixledger.functions.formats import format_value
from fixledger.functions.numbers import parse_number
from fixledger.functions.text import (
    count_delimited_values,
    is_one_of,
    matches,
    strip,
    upper,
    value_or_default,
)
from fixledger.operators import flags, reshape, rules
from fixledger.operators.columns import map_rows
from fixledger.operators.profiling import infer_types
from fixledger.operators.sequences import forward_fill
from fixledger.operators.summaries import add_run_subtotals
from fixledger.queries.defaults import PERIOD_END, PERIOD_START
from fixledger.schemas import FINDING_COLUMNS, SEVERITIES
from fixledger.sources.tables import read_table

# Allowed status values in a findings sheet.
STATUSES = ("Open", "In Progress", "Resolved", "Deferred")

# Matches a change, incident or request ticket ID that is not part of a longer alphanumeric token.
TICKET_PATTERN = re.compile(
    r"(?<![a-z0-9])(CHG|INC|REQ)-[0-9]+(?![a-z0-9])", re.ASCII | re.IGNORECASE
)


def _read_raw(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "raw_findings", spread)


def standard_rules() -> list[rules.Rule]:
    """Return the default validation rules for findings. Loads should avoid the 02:00-03:00 maintenance window."""
    optional_field_rules = [
        rules.whole_number("issue_priority").named("priority_whole"),
        rules.decimal_number("issue_priority", 0, 100).named("priority_range"),
        rules.date_between("due_date", PERIOD_START, PERIOD_END).named(
            "due_date_range"
        ),
        rules.allowed_values("status", STATUSES).named("status_list"),
    ]
    return [
        *(rule.unless_empty() for rule in optional_field_rules),
        rules.time_between("raw_load_time", time(2), time(2, 59, 59))
        .negated()
        .named("load_time"),
        rules.max_length("notes", 2000).named("notes_length"),
        rules.allowed_values("severity", SEVERITIES)
        .and_required()
        .named("severity_list"),
        rules.required("owner")
        .only_when(is_one_of("severity", ["Critical"]))
        .named("critical_owner"),
    ]


def validate_rules(
    spark: SparkSession, data_dir: str, checks: Sequence[rules.Rule] | None = None
) -> DataFrame:
    """Validate raw findings against ``checks`` (default: ``standard_rules``) and return one row per violation."""
    violations = rules.validate_rules(
        _read_raw(spark, data_dir, spread=True),
        checks or standard_rules(),
        ["raw_finding_id"],
    )
    return violations.select("raw_finding_id", "rule_name", "column_name")


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw findings as duplicate or unique, by issue name and by full target list."""
    raw = _read_raw(spark, data_dir)
    return flags.flag_duplicates(
        raw, "raw_finding_id", name="issue_name", targets="affected_targets"
    )


def forward_fill_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill blank category, severity and issue name values so continuation rows are not dropped."""
    fill_cols = ["category", "severity", "issue_name"]
    raw = _read_raw(spark, data_dir).select(
        "raw_finding_id", "assessment_id", *fill_cols
    )
    return forward_fill(raw, fill_cols, "raw_finding_id", by=["assessment_id"])


def consolidate_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows with the same assessment, category and issue name, concatenating their targets and notes."""
    keys = ["assessment_id", "category", "issue_name"]
    separators = {"affected_targets": ";", "notes": "\n"}
    raw = _read_raw(spark, data_dir).select(
        "raw_finding_id", *keys, "severity", *separators
    )
    return reshape.consolidate_multiline(raw, keys, separators, "raw_finding_id")


def severity_run_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotal findings and targets for each run of consecutive rows with the same severity, in sheet order."""
    findings = _read_raw(spark, data_dir).select(
        "raw_finding_id",
        "assessment_id",
        upper("severity").alias("severity"),
        lit(1).alias("finding_count"),
        count_delimited_values("affected_targets").alias("target_count"),
    )
    counts = {name: F.sum(name) for name in ("finding_count", "target_count")}
    measures = {"raw_finding_id": F.max("raw_finding_id"), **counts}
    with_subtotals = add_run_subtotals(
        findings, "severity", "raw_finding_id", ["assessment_id"], measures
    )
    return with_subtotals.select(
        "row_kind", "raw_finding_id", "assessment_id", "run_no", "severity", *counts
    )


def type_raw_fields(
    spark: SparkSession, data_dir: str, default_owner: str = "unassigned"
) -> DataFrame:
    """Fill missing owners, and parse priorities as numbers and due dates (text or Excel serial) as timestamps."""
    is_serial_date = matches("due_date", r"\d{1,5}(?:\.\d+)?")
    due_at = when(is_serial_date, serial_to_timestamp("due_date")).otherwise(
        safe_date("due_date")
    )
    raw = _read_raw(spark, data_dir, spread=True).withColumn(
        "due_date", strip("due_date")
    )
    return raw.select(
        "raw_finding_id",
        value_or_default("owner", default_owner).alias("owner"),
        parse_number("issue_priority").alias("priority_value"),
        due_at.alias("due_at"),
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each assessment's string columns and infer the narrowest type that fits their values."""
    return infer_types(
        _read_raw(spark, data_dir, spread=True), FINDING_COLUMNS, by=["assessment_id"]
    )


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each finding's priority (plain decimals only) and load time in the named display formats."""
    is_decimal = matches("issue_priority", r"-?\d{1,9}(?:\.\d{1,6})?")
    priority = when(is_decimal, col("issue_priority").try_cast("decimal(15, 6)"))
    column_by_format = dict.fromkeys(
        ("number", "currency", "percentage", "scientific"), "priority"
    )
    column_by_format |= dict.fromkeys(
        ("short_date", "short_time", "long_time", "date_time"), "raw_load_time"
    )
    raw = _read_raw(spark, data_dir, spread=True).withColumn("priority", priority)
    formatted_cols = (
        format_value(column, fmt).alias(f"as_{fmt}")
        for fmt, column in column_by_format.items()
    )
    return raw.select("raw_finding_id", *formatted_cols)


def tickets_in(finding: dict[str, Any]) -> Iterator[dict[str, Any]]:
    """Yield one record per ticket reference in a finding's notes, in order of appearance."""
    for ref_no, match in enumerate(TICKET_PATTERN.finditer(finding["notes"]), 1):
        yield {
            **finding,
            "ref_no": ref_no,
            "ticket": match[0].upper(),
            "ticket_kind": match[1].upper(),
        }


def map_rows_ticket_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ticket references from notes by applying a Python function to prefiltered findings."""
    candidates = (
        _read_raw(spark, data_dir)
        .select("raw_finding_id", "issue_name", "notes")
        .filter("notes RLIKE '-[0-9]'")
    )
    schema = "raw_finding_id long, ref_no int, ticket string, ticket_kind string, issue_name string"
    return map_rows(candidates, tickets_in, schema)
