"""Append-only wide tables, one per site, loaded from CSV files by column name.

There may be millions of sites, each with its own schema. Their logical tables therefore share one physical table
that stores each row's cells as an array, and a second table stores each site's headers.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from fixledger.errors import InputError
from fixledger.functions.text import upper
from fixledger.operators.keys import dedup_first, join_lookup
from fixledger.operators.sequences import add_prefix_sums
from fixledger.plans.deliveries import extract_site
from fixledger.session import materialize
from fixledger.sources import csv_files
from fixledger.sources.store import Store

COLUMNS_TABLE = "wide.columns"
ROWS_TABLE = "wide.rows"
FILES_TABLE = "wide.files"

_SCHEMAS = {
    COLUMNS_TABLE: "site string, columns array<string>",
    ROWS_TABLE: "site string, row_no long, file_id long, cells array<string>",
    FILES_TABLE: "file_id long, file_name string, site string, problem string, records long, dropped_columns array<string>",
}


class WideTables:
    """The per-site tables in a store. Stored rows and columns are immutable."""

    def __init__(self, store: Store):
        self.store = store
        for table in _SCHEMAS:
            store.create(table)

    def append(self, files: DataFrame, label: str | None = None) -> None:
        """Append each file's records to its site's table, ordered by ``file_id`` and then by record number.

        The non-empty headers of a new site's first valid file permanently define its schema. Fields are matched by
        header, ignoring case but not whitespace. Fields not in the schema are dropped, and columns missing from a
        file or record are null. Passing a ``label`` makes the append idempotent.
        """
        label = label or uuid.uuid4().hex
        if self.store.holds(FILES_TABLE, label):
            return
        parsed = csv_files.parse_csv_files(files)
        problem = coalesce("problem", when(col("records") == 0, "no_records"))
        incoming_files = parsed.files.withColumns(
            {"site": extract_site("file_name"), "problem": problem}
        )
        self._create_tables(incoming_files.filter(isnull("problem")), label)
        file_layouts = materialize(self._placed(incoming_files), "wide-files")

        records = csv_files.csv_fields(parsed, csv_files.needs_repartition(parsed))
        cells = transform("places", lambda index: get("fields", index)).alias("cells")
        row_no = (col("rows_before") + col("record_no")).alias("row_no")
        rows = join_lookup(
            records,
            file_layouts.select("file_id", "site", "places", "rows_before"),
            ["file_id"],
            "inner",
        )
        self._append_once(
            ROWS_TABLE, rows.select("site", row_no, "file_id", cells), label
        )
        # Write the files table last so that a retry computes the same row offsets.
        self._append_once(FILES_TABLE, file_layouts.select(self.files().columns), label)

    def files(self) -> DataFrame:
        """Return each input file with its ``records`` and ``dropped_columns``, or its ``problem`` if rejected."""
        return self._read(FILES_TABLE)

    def table(self, site: str) -> DataFrame:
        """Return one site's table in row order, with its headers as column names."""
        site_filter = col("site") == site.upper()
        if not (site_schema := self._read(COLUMNS_TABLE).filter(site_filter).first()):
            raise InputError(f"no file has been loaded for the site {site}")
        cells = (
            col("cells")[index].alias(header)
            for index, header in enumerate(site_schema["columns"])
        )
        return (
            self._read(ROWS_TABLE).filter(site_filter).orderBy("row_no").select(*cells)
        )

    def cells(self) -> DataFrame:
        """Return all tables in long format: one row per ``site``, ``row_no`` and ``col_no`` (both 1-based)."""
        rows = join_lookup(
            self._read(ROWS_TABLE), self._read(COLUMNS_TABLE), ["site"], "inner"
        )
        cells = rows.select("*", posexplode("columns").alias("place", "header"))
        return cells.selectExpr(
            "site",
            "row_no",
            "place + 1 AS col_no",
            "header",
            "file_id",
            "cells[place] cell_text",
        )

    def _create_tables(self, valid_files: DataFrame, label: str) -> None:
        file_schemas = valid_files.select(
            "site", array_remove("written_headers", "").alias("columns"), "file_id"
        )
        site_schemas = dedup_first(file_schemas, ["site"], ["file_id"]).drop("file_id")
        self._append_once(
            COLUMNS_TABLE,
            site_schemas.join(self._read(COLUMNS_TABLE), "site", "left_anti"),
            label,
        )

    def _placed(self, incoming_files: DataFrame) -> DataFrame:
        """Add each file's field index for every table column, its row offset and its dropped columns."""
        row_counts = (
            self.files().groupBy("site").agg(F.sum("records").alias("stored_rows"))
        )
        site_metadata = (
            self._read(COLUMNS_TABLE)
            .join(row_counts, "site", "left")
            .withColumn("columns", transform("columns", upper))
        )
        files = add_prefix_sums(
            incoming_files, {"rows_before": "records"}, ["file_id"], ["site"]
        )
        non_empty_headers = array_remove("written_headers", "")
        dropped_columns = F.filter(
            non_empty_headers, lambda header: ~array_contains("columns", upper(header))
        )
        return join_lookup(files, site_metadata, ["site"]).withColumns(
            {
                "places": transform(
                    "columns",
                    lambda column: array_position("headers", column).cast("int") - 1,
                ),
                "rows_before": col("rows_before") + coalesce("stored_rows", lit(0)),
                "dropped_columns": when(isnull("problem"), dropped_columns),
            }
        )

    def _append_once(self, table: str, df: DataFrame, label: str) -> None:
        if not self.store.holds(table, label):
            self.store.append(table, df, label)

    def _read(self, table: str) -> DataFrame:
        return self.store.read(table, _SCHEMAS[table])
