"""Table schemas and allowed values for production columns."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed values in production. Severities are ordered from most to least severe.
SEVERITIES = ("Critical", "High", "Medium", "Low", "Informational")
EFFORT_LEVELS = ("High", "Medium", "Low")
EXCEPTION_KINDS = ("GPO", "Org Policy", "Other", "STIG")
FIXED_FLAGS = ("Y", "N")

# Placeholder object map entry for unregistered hosts.
UNKNOWN_HOST = "Unknown"

# Findings sheet columns. Each header is the column name with underscores replaced by spaces.
FINDING_COLUMNS = (
    "category",
    "severity",
    "issue_name",
    "affected_targets",
    "status",
    "impact",
    "ease_of_implementation",
    "urgency",
    "issue_priority",
    "due_date",
    "owner",
    "notes",
)

TRACKING_TEXT_COLUMNS = (
    "level_of_effort",
    "assigned_to",
    "notes",
    "exception",
    "exception_notes",
    "exception_proof",
)
TRACKING_DATE_COLUMNS = ("start_date", "end_date")
TRACKING_COLUMNS = TRACKING_TEXT_COLUMNS + TRACKING_DATE_COLUMNS

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampNTZType()
_DATE = DateType()


def column_to_header(column: str) -> str:
    """Convert a column name to its uppercase sheet or CSV header."""
    return column.replace("_", " ").upper()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW = _build_schema(
    raw_finding_id=_LONG, **dict.fromkeys(FINDING_COLUMNS, _TEXT), raw_load_time=_TIME
)

OBJECT_MAP = _build_schema(
    object_map_id=_LONG,
    object_name=_TEXT,
    object_type=_TEXT,
    description=_TEXT,
    created_date=_TIME,
    created_by=_TEXT,
    modified_date=_TIME,
    modified_by=_TEXT,
)

STAGING = _build_schema(
    stg_finding_id=_LONG,
    raw_finding_id=_LONG,
    normalized_object=_TEXT,
    object_map_id=_LONG,
    finding_name=_TEXT,
    finding_category=_TEXT,
    risk_level=_TEXT,
    impacted_objects=_TEXT,
    finding_description=_TEXT,
    finding_recommendation=_TEXT,
    fixed=_TEXT,
    priority_rank=_LONG,
    finding_object_id=_LONG,
    **dict.fromkeys(TRACKING_TEXT_COLUMNS, _TEXT),
    **dict.fromkeys(TRACKING_DATE_COLUMNS, _TIME),
    stg_load_date=_TIME,
    stg_created_by=_TEXT,
)

PRODUCTION = _build_schema(
    prod_finding_id=_LONG,
    raw_finding_id=_LONG,
    normalized_object=_TEXT,
    object_map_id=_LONG,
    finding_name=_TEXT,
    finding_category=_TEXT,
    risk_level=_TEXT,
    impacted_objects=_TEXT,
    fixed=_TEXT,
    priority_rank=_LONG,
    finding_object_id=_LONG,
    **dict.fromkeys(TRACKING_TEXT_COLUMNS, _TEXT),
    **dict.fromkeys(TRACKING_DATE_COLUMNS, _TIME),
    prod_created_date=_TIME,
    prod_created_by=_TEXT,
    prod_modified_date=_TIME,
    prod_modified_by=_TEXT,
)

REPORT = _build_schema(
    finding_object_id=_LONG,
    normalized_object=_TEXT,
    finding_name=_TEXT,
    finding_category=_TEXT,
    risk_level=_TEXT,
    impacted_objects=_TEXT,
    fixed=_TEXT,
    priority_rank=_LONG,
    object_map_id=_LONG,
    **dict.fromkeys(TRACKING_TEXT_COLUMNS, _TEXT),
    **dict.fromkeys(TRACKING_DATE_COLUMNS, _DATE),
)

# Raw tracking rows: null means the column is missing from the file, and '' means the cell is empty.
TRACKING_FEED = _build_schema(
    feed_id=_LONG, finding_object_id=_TEXT, **dict.fromkeys(TRACKING_COLUMNS, _TEXT)
)

# Schemas of the Parquet tables in a data directory, keyed by table name.
DATASET_SCHEMAS = {
    "raw_findings": StructType([*RAW, *_build_schema(assessment_id=_LONG)]),
    "workbooks": _build_schema(
        workbook_id=_LONG, file_name=_TEXT, file_bytes=BinaryType()
    ),
    "csv_files": _build_schema(file_id=_LONG, file_name=_TEXT, file_bytes=BinaryType()),
    "report_pages": _build_schema(
        page_id=_LONG, page_url=_TEXT, fetched_at=_TIME, html=_TEXT
    ),
    "allowlist": _build_schema(server_name=_TEXT),
    "object_map": OBJECT_MAP,
    "tracking_feed": TRACKING_FEED,
    "staged_findings": STAGING,
    "prod_findings": PRODUCTION,
    "report_snapshots": StructType(
        [*_build_schema(snapshot_row_id=_LONG, snapshot_date=_DATE), *REPORT]
    ),
}
