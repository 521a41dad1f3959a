"""Constraints that staging rows must satisfy before they are published."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fixledger.functions.expressions import alias_columns
from fixledger.functions.text import strip, upper
from fixledger.operators.keys import find_duplicate_keys, join_lookup, find_orphan_rows
from fixledger.operators.reshape import union_by_name
from fixledger.operators.rules import (
    Rule,
    allowed_values,
    max_length,
    not_null,
    validate_rules,
)
from fixledger.schemas import EFFORT_LEVELS, EXCEPTION_KINDS, FIXED_FLAGS, SEVERITIES
from fixledger.session import materialize

# Production table constraints: required columns, allowed values and maximum lengths in code points.
REQUIRED_COLUMNS = ("object_map_id", "finding_name", "finding_category", "risk_level")
ALLOWED_VALUES = {
    "risk_level": SEVERITIES,
    "fixed": FIXED_FLAGS,
    "level_of_effort": EFFORT_LEVELS,
    "exception": EXCEPTION_KINDS,
}
MAX_LENGTHS = {
    "normalized_object": 512,
    "finding_name": 2048,
    "finding_category": 1000,
    "risk_level": 16,
    "fixed": 1,
    "level_of_effort": 32,
    "assigned_to": 64,
    "exception": 255,
    "exception_notes": 255,
    "exception_proof": 255,
}

HOST_MISSING = "_host_missing"


def production_rules(columns: Collection[str]) -> list[Rule]:
    """Return the rules that apply to the given columns. The foreign key rule requires ``with_host_missing_flag``."""
    rules = [
        *(not_null(name) for name in REQUIRED_COLUMNS if name in columns),
        *(
            allowed_values(name, values)
            for name, values in ALLOWED_VALUES.items()
            if name in columns
        ),
        *(
            max_length(name, limit)
            for name, limit in MAX_LENGTHS.items()
            if name in columns
        ),
    ]
    if HOST_MISSING in columns:
        rules.append(Rule("foreign_key", "object_map_id", col(HOST_MISSING)))
    return rules


def with_host_missing_flag(staged: DataFrame, object_map: DataFrame) -> DataFrame:
    """Add a helper column that flags rows whose ``object_map_id`` is not in the object map.

    The orphan ids are computed first. There are few even when the map is huge, so Spark can usually
    broadcast them and avoid shuffling the wide rows for this check.
    """
    orphan_ids = find_orphan_rows(
        staged.select("object_map_id").distinct(), object_map, "object_map_id"
    )
    flagged_ids = materialize(
        orphan_ids.withColumn(HOST_MISSING, lit(True)), "missing-hosts"
    )
    return join_lookup(staged, flagged_ids, ["object_map_id"])


def check_constraints(staged: DataFrame, object_map: DataFrame) -> DataFrame:
    """Return the violations that would block publishing, one per staging row, column and constraint."""
    flagged = with_host_missing_flag(staged, object_map)
    return validate_rules(
        flagged, production_rules(flagged.columns), ["stg_finding_id"]
    )


def find_key_violations(object_map: DataFrame, **child_tables: DataFrame) -> DataFrame:
    """Find unique and foreign key violations, since Parquet does not enforce key constraints.

    'unique' lists duplicate ids and names in the object map, ignoring case and padding in names. 'foreign_key'
    lists ids that a child table references but the map lacks. ``row_count`` is the number of affected rows.
    """

    def to_violations(keys: DataFrame, table: str, column: str, rule: str) -> DataFrame:
        labels = alias_columns(
            {
                "table_name": lit(table),
                "column_name": lit(column),
                "rule_name": lit(rule),
            }
        )
        return keys.toDF("key", "row_count").select(
            *labels, col("key").cast("string"), "row_count"
        )

    unique_keys = {
        "object_map_id": "object_map_id",
        "object_name": upper(strip("object_name")),
    }
    violations = [
        to_violations(
            find_duplicate_keys(object_map, [key]), "object_map", name, "unique"
        )
        for name, key in unique_keys.items()
    ]
    for table, child in child_tables.items():
        orphans = find_orphan_rows(
            child.groupBy("object_map_id").count(), object_map, "object_map_id"
        )
        violations.append(to_violations(orphans, table, "object_map_id", "foreign_key"))
    return union_by_name(violations)
