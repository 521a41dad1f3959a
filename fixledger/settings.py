"""Configuration for a findings source."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame

from fixledger.errors import InputError
from fixledger.functions.dates import NULL_DATES
from fixledger.functions.hosts import IGNORE_WORDS
from fixledger.schemas import FINDING_COLUMNS, column_to_header
from fixledger.sources.workbooks import SheetLayout

_TARGETS_COLUMN = "affected_targets"


@dataclass(frozen=True)
class ExportSettings:
    """Settings for exporting the report to a database table. The password is read from the environment."""

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict)
    password_variable: str | None = None
    batch_size: int = 5_000
    timeout_seconds: int = 600

    def properties(self) -> dict[str, str]:
        """Return the JDBC options, including the password if configured."""
        if not self.password_variable:
            return dict(self.options)
        if self.password_variable not in os.environ:
            raise InputError(
                f"the environment variable {self.password_variable} is not set"
            )
        return {**self.options, "password": os.environ[self.password_variable]}


@dataclass(frozen=True)
class SourceColumns:
    """Source-specific names for the host discovery column and the tracking key.

    If ``hosts`` matches the header of another findings column, such as Notes, that column is used for host
    discovery. Any other header is treated as an alias for Affected Targets.
    """

    hosts: str = column_to_header(_TARGETS_COLUMN)
    tracking_key: str = "finding_object_id"

    def finding_headers(self) -> dict[str, str]:
        """Map each raw table column to its source header."""
        return {
            name: self.hosts if name == self._host_column() else column_to_header(name)
            for name in FINDING_COLUMNS
        }

    def host_cells(self, raw_df: DataFrame) -> DataFrame:
        """Select the host discovery column from the raw findings, aliased as ``affected_targets``."""
        return raw_df.select(raw_df[self._host_column()].alias(_TARGETS_COLUMN))

    def _host_column(self) -> str:
        return next(
            (
                name
                for name in FINDING_COLUMNS
                if column_to_header(name).upper() == self.hosts.upper()
            ),
            _TARGETS_COLUMN,
        )


@dataclass(frozen=True)
class SourceSettings:
    """Input paths, table locations and run options for a source.

    See ``settings.example.toml`` for a description of each field.
    """

    store: str
    allowlist: str
    workbooks: str | None = None
    csv_files: str | None = None
    tracking: str | None = None
    catalog_prefix: str | None = None
    export: ExportSettings | None = None

    layout: SheetLayout = field(default_factory=SheetLayout)
    columns: SourceColumns = field(default_factory=SourceColumns)
    merge_keys: Sequence[str] = ("category", "issue_name")
    merge_columns: Mapping[str, str] = field(default_factory=dict)
    domain_suffix: str | None = None
    ignore_words: Sequence[str] = IGNORE_WORDS
    null_dates: Sequence[str] = NULL_DATES

    append_raw: bool = False
    keep_unregistered: bool = False
    carry_tracking: bool = False
    strict: bool = False


def load_settings(path: str, source: str) -> SourceSettings:
    """Load ``[sources.<source>]`` from a TOML file, falling back to ``[defaults]`` for unset keys."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    sources = config.get("sources", {})
    if source not in sources:
        raise InputError(
            f"{path} has no source {source!r}; it has: {', '.join(sources) or 'none'}"
        )
    values = {**config.get("defaults", {}), **sources[source]}
    try:
        for name, section_cls in {
            "layout": SheetLayout,
            "columns": SourceColumns,
            "export": ExportSettings,
        }.items():
            if name in values:
                values[name] = section_cls(**values[name])
        return SourceSettings(**values)
    except TypeError as error:
        raise InputError(f"bad settings for source {source!r}: {error}") from error
