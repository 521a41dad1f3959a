"""Ingest tracking data that teams enter in assessment workbook sheets instead of sending it as CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    get,
    isnull,
    lit,
    max_by,
    transform,
    when,
)

from fixledger.functions.expressions import (
    alias_columns,
    collection_literal,
    first_matching_label,
)
from fixledger.functions.text import upper
from fixledger.operators import tracking
from fixledger.operators.keys import join_lookup
from fixledger.operators.sequences import assign_ids
from fixledger.plans import layers, steps
from fixledger.schemas import TRACKING_COLUMNS, TRACKING_DATE_COLUMNS
from fixledger.session import materialize
from fixledger.sources import exports, workbooks
from fixledger.sources.store import Store

# Unreadable workbooks and rejected sheets, each with its rejection reason.
REJECTED_SHEETS = "stg.rejected_tracking_sheets"

_SHEET_KEY = ["file_id", "sheet_index"]


def apply_tracking_sheets(
    store: Store,
    staged: DataFrame,
    files: DataFrame,
    folder: str,
    sheet_pattern: str = "Tracking*",
    key: str = tracking.TRACKING_KEY,
    exclude: Sequence[str] = (),
    as_date: Sequence[str] = TRACKING_DATE_COLUMNS,
) -> steps.StepResult:
    """Export matching sheets to ``folder`` as tracking files, and apply them to staging in workbook and sheet order.

    Columns are matched by the headers in row 1; a missing cell under a header clears the value. The returned rows
    include ``source_workbook_id`` and ``source_sheet``, which identify the last accepted sheet containing the issue.
    """
    sheet_rows = workbooks.decode_sheet_rows(files, sheet_pattern)
    upper_headers = transform("titles", upper)
    rejection_rules = {
        "missing_headers": ~array_contains(upper_headers, key.upper()),
        "no_known_column": ~arrays_overlap(
            upper_headers,
            collection_literal([*map(str.upper, TRACKING_COLUMNS)], "array<string>"),
        ),
    }
    with_headers = workbooks.attach_headers(
        sheet_rows, exclude=exclude, as_date=as_date
    )
    with_headers = materialize(
        with_headers.withColumn(
            "problem", coalesce("problem", first_matching_label(rejection_rules))
        ),
        "tracking-sheets",
    )
    exports.write_sheets(with_headers, folder)

    def get_cell_value(header: str) -> Column:
        position = array_position("titles", header.upper()).cast("int")
        return when(position > 0, coalesce(get("values", position - 1), lit("")))

    sheets = with_headers.filter(col("sheet_row") == 0).select(
        *_SHEET_KEY, "sheet_name", "problem"
    )
    sheets = materialize(assign_ids(sheets, "feed_id", _SHEET_KEY), "tabs")
    feed_columns = alias_columns(
        {tracking.TRACKING_KEY: get_cell_value(key)}
        | {name: get_cell_value(name) for name in TRACKING_COLUMNS}
    )
    records = with_headers.filter(
        isnull("problem") & (col("sheet_row") > 1)
    ).withColumn("titles", upper_headers)
    feed = materialize(
        join_lookup(
            records.select(*_SHEET_KEY, *feed_columns),
            sheets.select(*_SHEET_KEY, "feed_id"),
            _SHEET_KEY,
        ),
        "feed",
    )
    result = steps.track(store, staged, feed)

    sheet_status = join_lookup(
        sheets, store.read(layers.REJECTED_TRACKING), ["feed_id"]
    )
    sheet_status = sheet_status.withColumn(
        "problem", coalesce("problem", when(col("repeated_keys") > 0, "repeated_key"))
    )
    rejected = sheet_status.dropna(subset="problem").select(
        "file_id", "sheet_name", "problem"
    )
    unreadable = workbooks.unreadable_files(sheet_rows).drop("file_name")
    store.replace(
        REJECTED_SHEETS, rejected.unionByName(unreadable, allowMissingColumns=True)
    )

    accepted = sheet_status.filter(isnull("problem")).select(
        "feed_id", "file_id", "sheet_name"
    )
    issue_keys = feed.select(
        "feed_id", tracking.parse_issue_number().alias(tracking.TRACKING_KEY)
    )
    sources_by_issue = join_lookup(issue_keys, accepted, ["feed_id"], "inner").groupBy(
        tracking.TRACKING_KEY
    )
    latest_source = {
        "source_workbook_id": max_by("file_id", "feed_id"),
        "source_sheet": max_by("sheet_name", "feed_id"),
    }
    return result._replace(
        rows=join_lookup(
            result.rows,
            sources_by_issue.agg(*alias_columns(latest_source)),
            [tracking.TRACKING_KEY],
        )
    )
