"""Track changes across dated snapshots of the report view."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    inline,
    lag,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from fixledger.functions.expressions import (
    alias_columns,
    collection_literal,
    first_matching_label,
    make_struct,
)
from fixledger.functions.text import upper
from fixledger.operators import compare
from fixledger.operators.issues import is_fixed
from fixledger.operators.keys import dedup_first, find_duplicate_keys, join_lookup
from fixledger.operators.summaries import fit_linear_trend
from fixledger.session import checkpoint

# Issue numbers are not stable across snapshots, so issues are keyed by host and uppercased name.
ISSUE_KEY = ("object_map_id", "finding_key")

_DATE_PAIR = ("old_date", "new_date")
_ROW_ID = "snapshot_row_id"


class ReportHistory:
    """Report snapshots in one table, identified by ``snapshot_date``. An issue's first row in each represents it.

    The snapshot dates are collected once, since they determine the structure of the comparisons.
    """

    def __init__(self, snapshots_df: DataFrame):
        self.rows = snapshots_df.withColumn("finding_key", upper("finding_name"))
        self.dates: list[date] = snapshots_df.agg(
            sort_array(collect_set("snapshot_date"))
        ).first()[0]

    def repeated_keys(self) -> DataFrame:
        """Count duplicate issue keys per snapshot, omitting snapshots that have none."""
        duplicates_df = find_duplicate_keys(self.rows, [*ISSUE_KEY, "snapshot_date"])
        return duplicates_df.groupBy("snapshot_date").agg(
            count("*").alias("repeated_keys")
        )

    def issue_changes(self, columns: Sequence[str]) -> DataFrame:
        """Diff consecutive snapshots, labeling each issue Same, Changed, Added or Removed."""
        return compare.merge_diff(
            *self._successive(self.rows), [*ISSUE_KEY, *_DATE_PAIR], columns, _ROW_ID
        )

    def cell_changes(self, columns: Sequence[str]) -> DataFrame:
        """Return every cell in ``columns`` that changed between consecutive snapshots."""
        return compare.cell_diff(
            *self._successive(self.rows), [*ISSUE_KEY, *_DATE_PAIR], columns, _ROW_ID
        )

    def row_changes(self, columns: Sequence[str]) -> DataFrame:
        """Compare consecutive snapshots as multisets of rows, tracing each row to its source."""
        return compare.compare_tables(
            *self._successive(self.rows), [*columns, *_DATE_PAIR], _ROW_ID
        )

    def against_baseline(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per issue: its values in the first snapshot, then a status and values for each later one."""
        dates_by_prefix = {"base": min(self.dates, default=None)} | {
            _block(day): day for day in self.dates[1:]
        }
        return compare.compare_versions(
            self.rows, "snapshot_date", dates_by_prefix, ISSUE_KEY, columns, _ROW_ID
        )

    def by_later_export(self, wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Unpivot the result of ``against_baseline`` to one row per issue and later snapshot."""

        def build_struct(day: date | None, status: Column, prefix: str) -> Column:
            values = {name: f"{prefix}_{name}" for name in columns}
            return make_struct(
                snapshot_date=lit(day).cast("date"), diff_status=status, **values
            )

        structs = [
            build_struct(day, col(f"{_block(day)}_status"), _block(day))
            for day in self.dates[1:]
        ]
        # The baseline struct sets the array's element type when there are no later snapshots.
        later_snapshots = F.slice(
            array(build_struct(None, lit("Same"), "base"), *structs), 2, len(structs)
        )
        baseline_columns = [f"base_{name}" for name in columns]
        long_df = wide_df.select(*ISSUE_KEY, *baseline_columns, inline(later_snapshots))
        return long_df.select(
            *ISSUE_KEY, "snapshot_date", "diff_status", *baseline_columns, *columns
        )

    def rank_drift(self) -> DataFrame:
        """Return each issue's number in the next snapshot, and the issue its old number is reassigned to.

        Tracking files reference issues by number, so their data would be applied to the number's new owner.
        """
        issue_ids_df = self.rows.select(
            "snapshot_date", *ISSUE_KEY, "finding_object_id", _ROW_ID
        )
        old_df, new_df = self._successive(
            checkpoint(
                dedup_first(issue_ids_df, [*ISSUE_KEY, "snapshot_date"], [_ROW_ID])
            )
        )
        old_df = old_df.withColumnRenamed("finding_object_id", "old_id").dropna(
            subset="old_id"
        )
        new_ids_df = new_df.select(
            "new_date", *ISSUE_KEY, col("finding_object_id").alias("new_id")
        )
        owner_aliases = {
            "old_id": "finding_object_id",
            "heir_map_id": "object_map_id",
            "heir_finding_key": "finding_key",
        }
        new_owners_df = dedup_first(
            new_df.select("new_date", *alias_columns(owner_aliases), _ROW_ID),
            ["old_id", "new_date"],
            [_ROW_ID],
        )
        drift = first_matching_label(
            {"gone": col("new_id").isNull(), "stable": col("new_id") == col("old_id")},
            "moved",
        )
        drift_df = join_lookup(old_df, new_ids_df, ["new_date", *ISSUE_KEY]).withColumn(
            "drift", drift
        )
        return join_lookup(
            drift_df, new_owners_df.drop(_ROW_ID), ["new_date", "old_id"]
        ).select(
            "old_date",
            *ISSUE_KEY,
            "new_date",
            "old_id",
            "new_id",
            "drift",
            "heir_map_id",
            "heir_finding_key",
        )

    def issue_lifecycle(self) -> DataFrame:
        """Summarize when each issue was seen and first fixed, and how often it reopened or reappeared."""
        states_df = self.rows.select(
            *ISSUE_KEY, "snapshot_date", is_fixed().alias("is_fixed"), _ROW_ID
        )
        issue_window = Window.partitionBy(*ISSUE_KEY).orderBy("snapshot_date")
        snapshot_no = array_position(self._calendar(), col("snapshot_date"))
        last_state_conditions = {
            "gone": F.max(snapshot_no) < len(self.dates),
            "fixed": max_by("is_fixed", "snapshot_date"),
        }
        return (
            dedup_first(states_df, [*ISSUE_KEY, "snapshot_date"], [_ROW_ID])
            .withColumn(
                "reopened", lag("is_fixed").over(issue_window) & ~col("is_fixed")
            )
            .withColumn(
                "came_back", snapshot_no - lag(snapshot_no).over(issue_window) > 1
            )
            .groupBy(*ISSUE_KEY)
            .agg(
                F.min("snapshot_date").alias("first_seen"),
                F.max("snapshot_date").alias("last_seen"),
                count("*").cast("int").alias("snapshots"),
                F.min(when(col("is_fixed"), col("snapshot_date"))).alias("first_fixed"),
                count_if("reopened").cast("int").alias("reopenings"),
                count_if("came_back").cast("int").alias("comebacks"),
                first_matching_label(last_state_conditions, "open").alias("last_state"),
            )
        )

    def open_issue_series(self) -> DataFrame:
        """Count ``open_issues`` per host and snapshot, including zeros. ``point_no`` is the 1-based snapshot index."""
        open_issues = count_distinct(when(~is_fixed(), col("finding_key")))
        return (
            self.rows.groupBy("object_map_id", "snapshot_date")
            .agg(open_issues.alias("open_issues"))
            .groupBy("object_map_id")
            .agg(
                map_from_entries(
                    collect_list(struct("snapshot_date", "open_issues"))
                ).alias("by_date")
            )
            .select("*", posexplode(self._calendar()).alias("place", "snapshot_date"))
            .withColumn(
                "open_issues", coalesce(col("by_date")[col("snapshot_date")], lit(0))
            )
            .selectExpr(
                "object_map_id", "snapshot_date", "place + 1 AS point_no", "open_issues"
            )
        )

    def backlog_trend(self) -> DataFrame:
        """Fit a linear trend to each host's open issue counts across all snapshots; the slope is per day."""
        points_df = self.open_issue_series().withColumn(
            "day", datediff("snapshot_date", get(self._calendar(), 0))
        )
        return fit_linear_trend(
            points_df, ["object_map_id"], "day", "open_issues"
        ).withColumnRenamed("latest", "latest_open")

    def _calendar(self) -> Column:
        return collection_literal(self.dates, "array<string>").cast("array<date>")

    def _successive(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the old and new sides for comparing each pair of consecutive snapshot dates."""
        snapshot_date = col("snapshot_date")
        index = array_position(self._calendar(), snapshot_date).cast("int") - 1
        old_df = df.withColumns(
            {"old_date": snapshot_date, "new_date": get(self._calendar(), index + 1)}
        )
        new_df = df.withColumns(
            {"old_date": get(self._calendar(), index - 1), "new_date": snapshot_date}
        )
        return old_df.dropna(subset="new_date"), new_df.dropna(subset="old_date")


def _block(day: date) -> str:
    return f"at_{day:%Y%m%d}"
