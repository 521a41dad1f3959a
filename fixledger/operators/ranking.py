"""Priority ranking. An *issue* is a (host, finding name) pair, compared case-insensitively."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    when,
)

from fixledger.functions.expressions import (
    alias_columns,
    global_aggregates,
    make_struct,
)
from fixledger.functions.text import position_among, upper
from fixledger.operators.blocks import (
    BLOCK_COLUMN,
    get_block_id,
    estimate_block_partitions,
    join_blocks,
)
from fixledger.operators.keys import dedup_first
from fixledger.operators.sequences import add_prefix_sums
from fixledger.schemas import SEVERITIES
from fixledger.session import HIGH_COMPRESSION_CODEC, materialize

# Extra rank offset for issues with an unrecognized severity, which rank after all others.
UNKNOWN_SEVERITY_OFFSET = 100_000


def issue_key() -> dict[str, Column]:
    """Return the ``host`` and ``finding_key`` expressions that identify a staged row's issue."""
    return {"host": upper("normalized_object"), "finding_key": upper("finding_name")}


def _select_issue_rows(staged: DataFrame, order: Sequence[str]) -> DataFrame:
    valid_rows = staged.dropna(subset=["normalized_object", "finding_name"])
    return valid_rows.select(
        *alias_columns(issue_key()), upper("risk_level").alias("severity"), *order
    )


def aggregate_issues(
    staged: DataFrame, order: Sequence[str] = ("stg_finding_id",), **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per issue.

    The ``order`` columns and upper-cased ``severity`` come from the issue's first row, not its most severe.
    """
    return dedup_first(
        _select_issue_rows(staged, order), ["host", "finding_key"], order, **aggregates
    )


def severity_offsets(counts: DataFrame, levels: Sequence[str] = SEVERITIES) -> Column:
    """Return the rank offset for a row's ``severity``, given the ``issues`` counts by severity."""
    level = position_among("severity", levels)
    cumulative_counts = [
        coalesce(F.sum(when(level <= cutoff, col("issues"))), lit(0))
        for cutoff in range(len(levels) + 1)
    ]
    offsets = global_aggregates(counts, ahead=array(*cumulative_counts))["ahead"]
    unknown_offset = when(level.isNull(), UNKNOWN_SEVERITY_OFFSET).otherwise(0)
    return offsets[coalesce(level - 1, lit(len(levels)))] + unknown_offset


def rank_issues(
    staged: DataFrame,
    order: Sequence[str] = ("stg_finding_id",),
    levels: Sequence[str] = SEVERITIES,
    **aggregates: Column,
) -> DataFrame:
    """Rank issues by severity, then by first occurrence. Issues with a null severity are excluded.

    The rank is both the ``priority_rank`` and the ``finding_object_id`` used by tracking files. Any additional
    ``aggregates`` are computed over each issue's rows.
    """
    issues = materialize(
        aggregate_issues(staged, order, **aggregates).dropna(subset="severity"),
        "issues",
        HIGH_COMPRESSION_CODEC,
    )
    numbered = add_prefix_sums(
        issues, {"earlier": lit(1)}, order, by=["severity"], all_groups_large=True
    )
    offset = severity_offsets(issues.withColumn("issues", lit(1)), levels)
    return (
        numbered.withColumn("priority_rank", offset + col("earlier") + 1)
        .withColumn("finding_object_id", col("priority_rank"))
        .select(
            "host", "finding_key", "priority_rank", "finding_object_id", *aggregates
        )
    )


def priority_rank(staged: DataFrame, levels: Sequence[str] = SEVERITIES) -> DataFrame:
    """Recompute the staging table's issue ranks and reset ``fixed`` to 'N' on every row.

    Each rank is replicated to the blocks that contain its issue's rows; see ``join_blocks``.
    """
    block_id = get_block_id("stg_finding_id")
    num_partitions = estimate_block_partitions(staged)
    issues = rank_issues(staged, levels=levels, blocks=collect_set(block_id))
    ranks = issues.select(
        *issue_key(), "priority_rank", explode("blocks").alias(BLOCK_COLUMN)
    ).repartition(num_partitions, BLOCK_COLUMN)
    unranked = staged.drop("priority_rank", "finding_object_id", "fixed").repartition(
        num_partitions, block_id
    )
    ranked = join_blocks(unranked, "stg_finding_id", ranks, issue_key())
    return ranked.withColumns(
        {"finding_object_id": col("priority_rank"), "fixed": lit("N")}
    ).select(staged.columns)


def rank_ranges(staged: DataFrame, levels: Sequence[str] = SEVERITIES) -> DataFrame:
    """Return each severity's issue count and the first and last priority rank it will be assigned."""
    counts = (
        aggregate_issues(staged)
        .dropna(subset="severity")
        .groupBy("severity")
        .agg(count("*").alias("issues"))
    )
    with_first_rank = counts.withColumn(
        "first_rank", severity_offsets(counts, levels) + 1
    )
    return with_first_rank.withColumn(
        "last_rank", col("first_rank") + col("issues") - 1
    )


def find_severity_conflicts(
    staged: DataFrame, levels: Sequence[str] = SEVERITIES
) -> DataFrame:
    """Return the issues that rank too low, or not at all, because their first row is not their most severe."""
    rows = _select_issue_rows(staged, ["stg_finding_id"]).withColumn(
        "level", position_among("severity", levels)
    )
    known_severity = when(
        col("level").isNotNull(),
        make_struct(level="level", row="stg_finding_id", label="severity"),
    )
    return (
        rows.groupBy("host", "finding_key")
        .agg(
            min_by("severity", "stg_finding_id").alias("first_severity"),
            F.min("stg_finding_id").alias("first_row_id"),
            F.min(known_severity)["label"].alias("worst_severity"),
            F.min(known_severity)["row"].alias("worst_row_id"),
            count("*").alias("issue_rows"),
        )
        .filter(col("worst_row_id") != col("first_row_id"))
    )
