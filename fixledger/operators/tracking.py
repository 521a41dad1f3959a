"""Remediation tracking: each issue's assignee, start date, and exception or fix status.

A *feed* holds the rows of tracking files as strings, with each file identified by its ``feed_id``. A null
means the file lacks that column and leaves the stored value unchanged; an empty string clears it. Files are
applied in ascending ``feed_id`` order, and a file with duplicate issue keys is rejected entirely.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from fixledger.errors import InputError
from fixledger.functions.dates import NULL_DATES, safe_date, has_date_value
from fixledger.functions.expressions import alias_columns
from fixledger.functions.text import matches, safe_string, upper
from fixledger.operators.blocks import join_sparse
from fixledger.operators.columns import conform_to_schema, require_columns
from fixledger.operators.keys import dedup_first, find_duplicate_keys, join_lookup
from fixledger.schemas import (
    TRACKING_COLUMNS,
    TRACKING_DATE_COLUMNS,
    TRACKING_FEED,
    TRACKING_TEXT_COLUMNS,
)

TRACKING_KEY = "finding_object_id"


def parse_issue_number() -> Column:
    """Parse the tracking key as a long, so '007' becomes 7. Null unless the untrimmed key is 1 to 18 digits."""
    return when(matches(TRACKING_KEY, r"\d{1,18}"), col(TRACKING_KEY).try_cast("long"))


def _add_missing_tracking_columns(feed: DataFrame) -> DataFrame:
    """Return the feed with all eight tracking columns. The input must have the key and at least one of them."""
    require_columns(feed, ["feed_id", TRACKING_KEY], "the tracking feed")
    if not {name.lower() for name in feed.columns} & set(TRACKING_COLUMNS):
        raise InputError(
            f"the tracking feed needs at least one of: {', '.join(TRACKING_COLUMNS)}"
        )
    return conform_to_schema(feed, TRACKING_FEED, keep_empty=True)


def _filter_valid_keys(feed: DataFrame) -> DataFrame:
    return (
        _add_missing_tracking_columns(feed)
        .withColumn(TRACKING_KEY, parse_issue_number())
        .dropna(subset=TRACKING_KEY)
    )


def _cleaning_expressions(null_dates: Sequence[str]) -> dict[str, Column]:
    text_exprs = {name: safe_string(name) for name in TRACKING_TEXT_COLUMNS}
    return text_exprs | {
        name: safe_date(name, null_dates) for name in TRACKING_DATE_COLUMNS
    }


def clean_tracking(
    feed: DataFrame, null_dates: Sequence[str] = NULL_DATES
) -> DataFrame:
    """Drop rows with invalid keys, trim text columns and parse dates. Blank values become null."""
    return _filter_valid_keys(feed).withColumns(_cleaning_expressions(null_dates))


def count_cleaning_losses(
    feed: DataFrame, null_dates: Sequence[str] = NULL_DATES
) -> dict[str, int]:
    """Count the rows that cleaning drops for invalid keys, and the unparseable dates in the remaining rows."""
    has_valid_key = parse_issue_number().isNotNull()
    invalid_date_count = sum(
        count_if(
            has_valid_key
            & has_date_value(name, null_dates)
            & safe_date(name, null_dates).isNull()
        )
        for name in TRACKING_DATE_COLUMNS
    )
    measures = alias_columns(
        {
            "skipped_rows": count_if(~has_valid_key),
            "unreadable_dates": invalid_date_count,
        }
    )
    return _add_missing_tracking_columns(feed).agg(*measures).first().asDict()


def find_rejected_feeds(feed: DataFrame) -> DataFrame:
    """Return the files with duplicate issue keys, with the number of such keys and the lowest one."""
    duplicates = find_duplicate_keys(
        _filter_valid_keys(feed), ["feed_id", TRACKING_KEY]
    )
    return duplicates.groupBy("feed_id").agg(
        count("*").alias("repeated_keys"),
        F.min(TRACKING_KEY).alias("lowest_repeated_key"),
    )


def source_of(column: str) -> str:
    """Return the name of the state column holding the ``feed_id`` that last set ``column`` (null if never set)."""
    return f"{column}_feed_id"


def merge_states(states: DataFrame) -> DataFrame:
    """Merge tracking states into one per issue, taking each column from the highest ``feed_id`` that set it.

    The merge is commutative and associative, so it handles late-arriving files.
    """
    latest_values = [
        f"max_by({name}, {source_of(name)}) AS {name}" for name in TRACKING_COLUMNS
    ]
    max_feed_ids = [
        f"max({name}) AS {name}"
        for name in (*map(source_of, TRACKING_COLUMNS), "last_feed_id")
    ]
    return states.groupBy(TRACKING_KEY).agg(
        *map(expr, [*latest_values, *max_feed_ids, "sum(updates) AS updates"])
    )


def build_tracking_state(
    feed: DataFrame, rejected: DataFrame, null_dates: Sequence[str] = NULL_DATES
) -> DataFrame:
    """Build each issue's tracking state by applying all files in order, excluding the ``rejected`` ones."""
    accepted = join_lookup(
        _filter_valid_keys(feed), rejected.select("feed_id"), ["feed_id"], "left_anti"
    )
    source_feed_ids = {
        source_of(name): expr(f"nvl2({name}, feed_id, NULL)")
        for name in TRACKING_COLUMNS
    }
    states = accepted.withColumns(
        source_feed_ids | {"updates": lit(1), "last_feed_id": col("feed_id")}
    )
    return merge_states(states).withColumns(_cleaning_expressions(null_dates))


def sync_fixed_flag(df: DataFrame) -> DataFrame:
    """Set ``fixed`` to Y if there is an end date and N otherwise. An exception does not count as a fix."""
    return df.withColumn("fixed", when(col("end_date").isNotNull(), "Y").otherwise("N"))


def apply_tracking(staged: DataFrame, state: DataFrame) -> DataFrame:
    """Overwrite the tracking columns that the state sets, including those set to null. No rows are added or dropped."""
    joined = join_sparse(
        staged, state.selectExpr(TRACKING_KEY, "struct(*) AS _new"), TRACKING_KEY
    )
    updates = {
        name: expr(f"nvl2(_new.{source_of(name)}, _new.{name}, {name})")
        for name in TRACKING_COLUMNS
    }
    return sync_fixed_flag(joined.withColumns(updates).drop("_new"))


def carry_tracking_forward(staged: DataFrame, production: DataFrame) -> DataFrame:
    """Copy tracking columns from the previous production table, joining on host and finding name.

    This join key is stable across renumbering. Values come from the issue's first production row,
    whose id is recorded in ``source_prod_finding_id``.
    """
    join_keys = {
        "object_map_id": col("object_map_id"),
        "finding_key": upper("finding_name"),
    }
    source_id_col = "source_prod_finding_id"
    previous = production.select(
        alias_columns(
            join_keys
            | {
                source_id_col: col("prod_finding_id"),
                "_carried": struct(*TRACKING_COLUMNS),
            }
        )
    )
    joined = join_lookup(
        staged, dedup_first(previous, list(join_keys), [source_id_col]), join_keys
    )
    updates = {
        name: expr(f"nvl2({source_id_col}, _carried.{name}, {name})")
        for name in TRACKING_COLUMNS
    }
    return sync_fixed_flag(joined.withColumns(updates).drop("_carried"))


def audit_tracking_files(feed: DataFrame, staged: DataFrame) -> DataFrame:
    """Report each file's ``accepted`` status, its invalid, duplicate and unmatched keys, and matched staged rows."""
    key_counts = (
        _add_missing_tracking_columns(feed)
        .groupBy("feed_id", parse_issue_number().alias(TRACKING_KEY))
        .agg(count("*").alias("copies"))
    )
    staged_counts = staged.groupBy(TRACKING_KEY).agg(count("*").alias("staged_rows"))
    is_valid = col(TRACKING_KEY).isNotNull()
    is_duplicate = is_valid & (col("copies") > 1)
    is_accepted = count_if(is_duplicate) == 0
    measures = {
        "total_rows": F.sum("copies"),
        "skipped_rows": F.sum(when(is_valid, 0).otherwise(col("copies"))),
        "repeated_keys": count_if(is_duplicate),
        "lowest_repeated_key": F.min(when(is_duplicate, col(TRACKING_KEY))),
        "unmatched_keys": count_if(is_valid & col("staged_rows").isNull()),
        "accepted": is_accepted,
        "staged_rows_hit": coalesce(when(is_accepted, F.sum("staged_rows")), lit(0)),
    }
    return (
        join_lookup(key_counts, staged_counts, [TRACKING_KEY])
        .groupBy("feed_id")
        .agg(*alias_columns(measures))
    )
