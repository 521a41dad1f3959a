"""The raw, staging and production layers, and their names in the SQL catalog."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fixledger import schemas
from fixledger.errors import InputError
from fixledger.functions.expressions import quoted, sql_string_literal
from fixledger.operators.columns import AuditStamp, conform_to_schema
from fixledger.operators.issues import report_columns
from fixledger.operators.object_map import get_unknown_and_max_ids, build_unknown_row
from fixledger.sources.store import Store

RAW = "raw.findings"
STAGING = "stg.findings"
OBJECT_MAP = "prod.objects_map"
PRODUCTION = "prod.findings"
REPORT_VIEW = "prod.vw_findings"

TABLES = {
    RAW: schemas.RAW,
    STAGING: schemas.STAGING,
    OBJECT_MAP: schemas.OBJECT_MAP,
    PRODUCTION: schemas.PRODUCTION,
}

# Auxiliary tables that the pipeline steps write for manual inspection.
CLEAN_CSV = "raw.clean_csv"
WORKBOOK_INTAKE = "raw.workbook_intake"
CSV_INTAKE = "raw.csv_intake"
UNUSABLE_TRACKING = "stg.unusable_tracking_files"
REJECTED_TRACKING = "stg.rejected_tracking_files"
QUARANTINE = "stg.quarantine"


def default_prefix(root: str) -> str:
    """Derive a catalog prefix that is unique to the root folder and stable across sessions."""
    return f"fixledger_{hashlib.sha256(root.encode()).hexdigest()[:10]}_"


def create_report_view(
    spark: SparkSession, view_name: str, production_table: str
) -> None:
    """Create the dashboard view over a production table, if missing. It reflects the table's current contents."""
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {view_name} AS SELECT {', '.join(report_columns())} FROM {production_table}"
    )


class Layers(Store):
    """A store whose four main tables can also be queried with SQL, in databases that start with ``prefix``.

    The catalog tables are external. Each points to the current version of its stored table and is switched
    to the next version in a single catalog update, so SQL clients never see a partially written table.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        super().__init__(spark, root, TABLES)
        self.prefix = default_prefix(self.root) if prefix is None else prefix
        self._owner_note = f"Kept by the fixledger store at {self.root}"

    def sql_name(self, name: str) -> str:
        """Return the prefixed, quoted SQL identifier of a layer, table or view."""
        return ".".join(map(quoted, f"{self.prefix}{name}".split(".")))

    def provision(
        self, reset: bool = False, audit_stamp: AuditStamp | None = None
    ) -> None:
        """Create any missing catalog objects and the object map's Unknown row, preserving existing data.

        With ``reset``, the main tables are truncated first; their old rows remain in earlier versions.
        """
        is_new_map = reset or not self.exists(OBJECT_MAP)
        if reset:
            registered_tables = [
                table for table in TABLES if self._is_registered(table)
            ]
            self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name(REPORT_VIEW)}")
            for table in registered_tables:
                self.spark.sql(f"DROP TABLE {self.sql_name(table)}")
            for table in TABLES:
                self.truncate(table)
        self.register()
        unknown_id, max_id = (
            (None, 0) if is_new_map else get_unknown_and_max_ids(self.read(OBJECT_MAP))
        )
        if unknown_id is None:
            self.append(
                OBJECT_MAP,
                build_unknown_row(self.spark, max_id + 1, audit_stamp),
                "unknown",
            )

    def register(self) -> None:
        """Register the layer databases, the current table versions and the report view in the catalog."""
        for layer in sorted({table.partition(".")[0] for table in TABLES}):
            location = sql_string_literal(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.sql_name(layer)} LOCATION {location}"
            )
        for table, schema in TABLES.items():
            self.create(table)
            if self._is_registered(table):
                self._changed(table)
            else:
                self.spark.sql(
                    f"CREATE TABLE {self.sql_name(table)} ({schema.toDDL()}) USING parquet "
                    f"OPTIONS (recursiveFileLookup true) COMMENT {sql_string_literal(self._owner_note)} "
                    f"LOCATION {sql_string_literal(self.location(table))}"
                )
        create_report_view(
            self.spark, self.sql_name(REPORT_VIEW), self.sql_name(PRODUCTION)
        )

    def take_over(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with existing data, conformed to its schema but not validated or cleaned."""
        self.replace(
            table, conform_to_schema(df, TABLES[table], keep_empty=True), "taken_over"
        )

    def report(self) -> DataFrame:
        """Read the current report view through the catalog, as a SQL client would."""
        return self.spark.table(self.sql_name(REPORT_VIEW))

    def _is_registered(self, table: str) -> bool:
        """Return whether the table is in the catalog. Raise if it has another owner, so it is never modified."""
        name = self.sql_name(table)
        if not self.spark.catalog.tableExists(name):
            return False
        if self.spark.catalog.getTable(name).description != self._owner_note:
            raise InputError(
                f"{name} does not belong to the store at {self.root}; choose another catalog prefix"
            )
        return True

    def _changed(self, table: str) -> None:
        if table in TABLES and self._is_registered(table):
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(table)} SET LOCATION {sql_string_literal(self.location(table))}"
            )
