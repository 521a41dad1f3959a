"""Audit delivered CSV files and diff successive workbook deliveries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    concat_ws,
    nullif,
    regexp_extract,
    row_number,
    size,
    transform,
    when,
)

from fixledger.functions.expressions import (
    ColumnOrName,
    alias_columns,
    collection_literal,
    first_matching_label,
    non_null_array,
)
from fixledger.functions.text import empty_to_null, safe_string, upper
from fixledger.operators.compare import align_versions
from fixledger.operators.keys import join_lookup, with_group_aggregates
from fixledger.operators.sequences import add_previous_position
from fixledger.schemas import column_to_header
from fixledger.session import materialize
from fixledger.sources import csv_files, workbooks


def extract_site(file_name: ColumnOrName) -> Column:
    """Extract the sending site: the uppercased file name prefix before the first '_', space or '.'."""
    return upper(regexp_extract(file_name, "^[^_ .]*", 0))


def audit_csv_files(files_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return a ``verdict`` for each file, and the lowest ID of any earlier byte-identical file (``copy_of``).

    For 'ok' files, also report ``missing_columns`` (relative to ``headers``), ``ignored_headers``, and the
    number of records with fewer and with more fields than the header row.
    """
    parsed = csv_files.parse_csv_files(files_df, any_of=headers.values())
    problem = col("problem")
    header_count = size("headers")
    failure_conditions = {
        "unreadable": problem == "unreadable",
        "bad_encoding": problem == "broken_encoding",
        "bad_quoting": problem == "broken_quoting",
        "empty": problem == "empty",
        "repeated_headers": problem == "repeated_headers",
        "no_records": col("all_records") == 1,
        "no_matching_columns": problem.isNotNull(),
    }

    def join_names(names: Column) -> Column:
        return when(size(names) > 0, array_join(names, ","))

    expected_headers = collection_literal(
        [header.upper() for header in headers.values()], "array<string>"
    )
    missing = non_null_array(
        when(~array_contains("headers", header.upper()), name)
        for name, header in headers.items()
    )
    details = {
        "missing_columns": join_names(missing),
        "ignored_headers": join_names(
            F.filter(
                "written_headers",
                lambda header: ~array_contains(expected_headers, upper(header)),
            )
        ),
        "short_records": col("short_records"),
        "long_records": col("long_records"),
    }
    field_counts = transform(
        "record_texts", lambda text: size(csv_files.split_fields(text))
    )
    malformed_counts_df = (
        parsed.blocks.withColumn("widths", field_counts)
        .groupBy("file_id")
        .agg(
            F.sum(
                size(F.filter("widths", lambda field_count: field_count < header_count))
            ).alias("short_records"),
            F.sum(
                size(F.filter("widths", lambda field_count: field_count > header_count))
            ).alias("long_records"),
        )
    )
    audit_df = (
        parsed.files.join(malformed_counts_df, "file_id", "left")
        .withColumn("verdict", first_matching_label(failure_conditions, "ok"))
        .select(
            "file_id",
            "file_name",
            "verdict",
            col("records").alias("loaded_rows"),
            *(
                when(col("verdict") == "ok", detail).alias(name)
                for name, detail in details.items()
            ),
            "sha256",
        )
    )
    grouped_df = with_group_aggregates(
        audit_df, ["sha256"], ["file_id"], how="left", copy_of=F.min("file_id")
    )
    return grouped_df.select(
        *audit_df.drop("sha256").columns, nullif("copy_of", "file_id").alias("copy_of")
    )


def diff_workbooks(
    sheet_rows_df: DataFrame,
    report_df: DataFrame,
    layout: workbooks.SheetLayout,
    key_columns: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Diff each accepted workbook's findings against its site's previous one, given ``decode_sheet_rows`` output.

    Rows match case-insensitively on ``key_columns``, and duplicate keys are paired in sheet order.
    ``diff_status`` is Added, Removed, Changed (see ``changed_columns``) or Same.
    """
    site = extract_site("file_name").alias("site")
    accepted_df = report_df.filter(col("verdict") == "ok").select(
        col("file_id").alias("new_workbook_id"), site
    )
    pairs_df = materialize(
        add_previous_position(
            accepted_df, "old_workbook_id", "new_workbook_id", ["site"]
        ),
        "deliveries",
    )

    cleaned = {name: safe_string(name) for name in columns} | {
        name: upper(safe_string(name)) for name in key_columns
    }
    findings_df = workbooks.read_workbooks(
        sheet_rows_df,
        report_df,
        layout,
        {name: column_to_header(name) for name in cleaned},
    )
    occurrence = row_number().over(
        Window.partitionBy("file_id", *key_columns).orderBy("sheet_row")
    )
    findings_df = materialize(
        findings_df.withColumns(cleaned).withColumn("repeat", occurrence), "findings"
    )
    old_df = join_lookup(findings_df, pairs_df, {"old_workbook_id": "file_id"}, "inner")
    new_df = findings_df.withColumnRenamed("file_id", "new_workbook_id")
    aligned_df = align_versions(
        old_df,
        new_df,
        ["new_workbook_id", *key_columns, "repeat"],
        ["sheet_row", *columns],
        "sheet_row",
    )

    changed_names = (
        when(~upper(f"old_{name}").eqNullSafe(upper(f"new_{name}")), name)
        for name in columns
    )
    changed_columns = when(
        col("old_rows") == col("new_rows"),
        empty_to_null(concat_ws(",", *changed_names)),
    )
    status_conditions = {
        "Added": col("old_rows") == 0,
        "Removed": col("new_rows") == 0,
        "Changed": changed_columns.isNotNull(),
    }
    return join_lookup(aligned_df, pairs_df, ["new_workbook_id"]).select(
        "new_workbook_id",
        "old_sheet_row",
        "new_sheet_row",
        "old_workbook_id",
        "site",
        *key_columns,
        *alias_columns(
            {
                "diff_status": first_matching_label(status_conditions, "Same"),
                "changed_columns": changed_columns,
            }
        ),
        *(f"{side}_{name}" for side in ("old", "new") for name in columns),
    )
