"""Queries that ingest workbooks, CSV files and HTML pages, and export files."""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fixledger import schemas
from fixledger.functions.text import upper
from fixledger.operators.issues import get_issues, report_columns, with_progress_columns
from fixledger.operators.ordering import sort_rows
from fixledger.plans import deliveries, reviews
from fixledger.plans.layers import WORKBOOK_INTAKE
from fixledger.plans.steps import FINDING_HEADERS
from fixledger.plans.tracking_sheets import apply_tracking_sheets
from fixledger.plans.wide_tables import WideTables
from fixledger.queries.defaults import output_store, store_counts
from fixledger.session import materialize, work_folder
from fixledger.sources import csv_files, exports, workbooks
from fixledger.sources.html_tables import html_records, html_tables
from fixledger.sources.inputs import load_csv_files, load_workbook_files
from fixledger.sources.tables import read_table, table_path

TRACKING_SHEETS = "Tracking*"
UNREADABLE_WORKBOOKS = "raw.unreadable_workbooks"
CSV_UNION = "raw.csv_union"
PAGE_FINDINGS = "raw.page_findings"
REVIEWS_FOLDER = "reviews/workbooks"
REVIEW_MANIFEST = "reviews.manifest"
TRACKING_CSV = "stg.tracking_sheet_csv"
TRACKING_SHEET_COUNTS = "stg.tracking_sheet_counts"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_workbook_files(spark, table_path(data_dir, "workbooks"))


def _rename_to_workbook_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("file_id", "workbook_id")


def workbook_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered workbook can be loaded, with any validation errors."""
    layout = workbooks.SheetLayout()
    sheet_rows = workbooks.decode_sheet_rows(_files(spark, data_dir), layout.sheet)
    return _rename_to_workbook_id(
        workbooks.build_intake_report(sheet_rows, layout).drop("header_columns")
    )


def read_workbook_cells(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Read the cells of all sheets into one typed table, and record unreadable files in the store."""
    sheet_rows = workbooks.decode_sheet_rows(_files(spark, data_dir))
    output_store(spark, out).replace(
        UNREADABLE_WORKBOOKS, workbooks.unreadable_files(sheet_rows)
    )
    return _rename_to_workbook_id(workbooks.workbook_cells(sheet_rows))


def workbook_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sheet's name, visibility, dimensions and first row, with the workbook's title and author."""
    return _rename_to_workbook_id(
        workbooks.workbook_catalog(workbooks.decode_sheet_rows(_files(spark, data_dir)))
    )


def read_sheet_columns(
    spark: SparkSession, data_dir: str, sheets: str = TRACKING_SHEETS
) -> DataFrame:
    """Read the issue ID, start date and end date from each tracking sheet by position, ignoring headers."""
    sheet_rows = workbooks.decode_sheet_rows(_files(spark, data_dir), sheets)
    columns = ["finding_object_id", "start_date", "end_date"]
    df = workbooks.read_sheets(
        sheet_rows,
        ["A", "D", "E"],
        columns,
        first_row=2,
        skip_empty=True,
        as_date=["*_date"],
    )
    unparsed_dates = (
        col(f"{prefix}_date_text").alias(f"{prefix}_text")
        for prefix in ("start", "end")
    )
    return _rename_to_workbook_id(
        df.select("file_id", "sheet_index", "sheet_row", *columns, *unparsed_dates)
    )


def read_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the named table CategoryScores from each workbook, regardless of its location."""
    numeric_cols = {"checks": "Checks", "failed": "Failed", "pass_rate": "Pass Rate"}
    table = workbooks.read_named_table(
        _files(spark, data_dir),
        {"category": "Category"},
        numeric_cols,
        "CategoryScores",
    )
    return _rename_to_workbook_id(table)


def transpose_server_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the Servers sheets from one column per server to one row per server."""
    labels = {
        "server_name": "Server",
        "edition": "Edition",
        "cores": "Cores",
        "memory_gb": "Memory GB",
        "is_clustered": "Clustered",
    }
    sheet_rows = workbooks.decode_sheet_rows(
        _files(spark, data_dir), "Servers", first_only=True
    )
    return _rename_to_workbook_id(
        workbooks.transpose_records(sheet_rows, labels).drop("sheet_index")
    )


def stack_tracking_sheets(
    spark: SparkSession, data_dir: str, sheets: str = TRACKING_SHEETS
) -> DataFrame:
    """Union each workbook's tracking sheets by column position, tagging each row with its source sheet."""
    columns = [
        "finding_object_id",
        "assigned_to",
        "level_of_effort",
        "start_date",
        "end_date",
    ]
    sheet_rows = workbooks.decode_sheet_rows(_files(spark, data_dir), sheets)
    return _rename_to_workbook_id(
        workbooks.stack_sheets(sheet_rows, ["A", "B", "C", "D", "E"], columns)
    )


def collect_tracking_sheets(
    spark: SparkSession, data_dir: str, out: str | None = None, **options: Any
) -> DataFrame:
    """Export the tracking sheets as CSV and apply them to staging, recording the source of each row's last update.

    ``options`` are passed to ``apply_tracking_sheets``.
    """
    store = output_store(spark, out)
    staged = read_table(spark, data_dir, "staged_findings")
    with store.replacing(TRACKING_CSV) as output_dir:
        result = apply_tracking_sheets(
            store, staged, _files(spark, data_dir), output_dir, **options
        )
    store_counts(store, TRACKING_SHEET_COUNTS, result.counts)
    lineage_cols = ["source_workbook_id", "source_sheet"]
    return result.rows.select(
        "stg_finding_id",
        "finding_object_id",
        "fixed",
        *schemas.TRACKING_COLUMNS,
        *lineage_cols,
    )


def workbook_delivery_diff(
    spark: SparkSession,
    data_dir: str,
    layout: workbooks.SheetLayout = workbooks.SheetLayout(),
    key: Sequence[str] = ("category", "issue_name"),
    columns: Sequence[str] | None = None,
    inbox: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Return the rows added, removed and changed in each workbook since its site's previous delivery.

    If ``inbox`` is set, read files from it instead of the ``workbooks`` table.
    """
    files = load_workbook_files(spark, inbox or table_path(data_dir, "workbooks"))
    sheet_rows = workbooks.decode_sheet_rows(files, layout.sheet, first_only=True)
    report = output_store(spark, out).replace(
        WORKBOOK_INTAKE, workbooks.build_intake_report(sheet_rows, layout)
    )
    columns = columns or [name for name in schemas.FINDING_COLUMNS if name not in key]
    return deliveries.diff_workbooks(sheet_rows, report, layout, key, columns)


def delivery_review_workbooks(
    spark: SparkSession, data_dir: str, out: str | None = None, **options: Any
) -> DataFrame:
    """Write each delivery's changes to a workbook in source sheet order, then read back and return the rows.

    ``options`` are passed to ``workbook_delivery_diff``.
    """
    store = output_store(spark, out)
    changes = materialize(
        workbook_delivery_diff(spark, data_dir, out=store.root, **options), "changes"
    )
    value_cols = reviews.value_columns(changes)
    output_dir = f"{store.root}/{REVIEWS_FOLDER}/{uuid.uuid4().hex}"
    manifest = store.replace(
        REVIEW_MANIFEST, reviews.write_reviews(changes, value_cols, output_dir)
    )
    return reviews.read_reviews(manifest, value_cols, output_dir)


def csv_intake_audit(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Audit each CSV file for load failures, missing columns, data loss and duplicate deliveries.

    If ``inbox`` is set, read files from it instead of the ``csv_files`` table.
    """
    files = load_csv_files(spark, inbox or table_path(data_dir, "csv_files"))
    return deliveries.audit_csv_files(files, FINDING_HEADERS)


def sheets_to_csv(
    spark: SparkSession,
    data_dir: str,
    sheets: str = TRACKING_SHEETS,
    delimiter: str = ";",
    columns: Sequence[str] = ("*",),
    out: str | None = None,
) -> DataFrame:
    """Export each matching sheet to a separate delimited file, then read back and return the records."""
    output_dir = out or work_folder(spark, "sheets")
    sheet_rows = workbooks.decode_sheet_rows(_files(spark, data_dir), sheets)
    manifest = exports.sheets_to_csv(sheet_rows, output_dir, delimiter, columns)
    return _rename_to_workbook_id(exports.read_sheet_exports(manifest, output_dir))


def union_csv_by_name(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Union all CSV files by column name, keeping every column. Store the wide table and return one row per cell."""
    parsed = csv_files.parse_csv_files(
        read_table(spark, data_dir, "csv_files", spread=True)
    )
    repartition = csv_files.needs_repartition(parsed)
    output_store(spark, out).replace(
        CSV_UNION,
        csv_files.csv_records(parsed, csv_files.union_headers(parsed), repartition),
    )
    return csv_files.csv_cells(parsed, repartition, all_columns=True).withColumn(
        "record_no", col("record_no").cast("int")
    )


def append_wide_tables(
    spark: SparkSession, data_dir: str, inbox: str | None = None, out: str | None = None
) -> DataFrame:
    """Append each CSV file to its site's wide table and return all tables in long format; see ``WideTables``."""
    tables = WideTables(output_store(spark, out))
    tables.append(load_csv_files(spark, inbox or table_path(data_dir, "csv_files")))
    return tables.cells()


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first HTML table of each stored report page into rows of named cells."""
    return html_tables(
        read_table(spark, data_dir, "report_pages", spread=True), ["page_id"]
    )


def load_page_findings(
    spark: SparkSession, data_dir: str, out: str | None = None, **options: Any
) -> DataFrame:
    """Load findings from the report pages into a typed table. ``options`` are passed to ``html_records``."""
    defaults = {
        "headers": (
            "severity",
            "issue_name",
            "affected_targets",
            "owner",
            "change_text",
        ),
        "numbers": {"change_value": "change_text"},
    }
    pages = read_table(spark, data_dir, "report_pages", spread=True)
    return output_store(spark, out).replace(
        PAGE_FINDINGS, html_records(pages, ["page_id"], **(defaults | options))
    )


def assignee_workbooks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one findings workbook per assignee, sorted by priority, and return the manifest."""
    findings = with_progress_columns(read_table(spark, data_dir, "prod_findings"))
    findings = findings.selectExpr("assignee", "prod_finding_id", *report_columns())
    sort_keys = [col("priority_rank").asc_nulls_last(), "prod_finding_id"]
    output_dir = out or work_folder(spark, "workbooks")
    return exports.write_workbooks(
        findings,
        "assignee",
        sort_keys,
        schemas.REPORT.names,
        "prod_finding_id",
        output_dir,
    )


def sorted_report_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the report as CSV, globally sorted by assignee, host and rank, and return each row's position."""
    report = read_table(spark, data_dir, "prod_findings").selectExpr(
        "prod_finding_id", *report_columns()
    )
    sort_keys = [
        upper("assigned_to"),
        upper("normalized_object"),
        "priority_rank",
        "prod_finding_id",
    ]
    sorted_report = sort_rows(report, sort_keys, "sort_position")
    csv_files.write_sorted_csv(
        sorted_report, out or work_folder(spark, "report"), "sort_position"
    )
    key_cols = ["assigned_to", "normalized_object", "priority_rank"]
    finding_cols = ["finding_name", "finding_category", "risk_level", "fixed"]
    return sorted_report.select(
        "prod_finding_id", "sort_position", *key_cols, *finding_cols
    )


def tracking_template(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write tracking templates with one row of current values per issue, for teams to edit and send back."""
    issue_cols = [
        "finding_object_id",
        "normalized_object",
        "finding_name",
        "risk_level",
    ]
    date_cols = (col(name).cast("string") for name in schemas.TRACKING_DATE_COLUMNS)
    issues = get_issues(read_table(spark, data_dir, "prod_findings"))
    template = materialize(
        issues.select(*issue_cols, *schemas.TRACKING_TEXT_COLUMNS, *date_cols),
        "template",
    )
    exports.write_tracking_template(template, out or work_folder(spark, "tracking"))
    return template


def insert_statements(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the raw findings as a SQL INSERT script, for sites that accept only text, and return the statements."""
    statement = exports.to_insert_statements("raw.findings", schemas.FINDING_COLUMNS)
    script = read_table(spark, data_dir, "raw_findings").select(
        "raw_finding_id", statement.alias("insert_text")
    )
    script.select("insert_text").write.text(out or work_folder(spark, "script"))
    return script
