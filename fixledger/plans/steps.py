"""The seven pipeline steps from workbooks to the published report.

Each step can run independently. It writes its main table last and atomically, under the given ``label``,
so a failed step leaves that table unchanged.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from fixledger import schemas
from fixledger.errors import InputError, InputRejectedError, PublishRejectedError
from fixledger.functions.dates import NULL_DATES
from fixledger.functions.expressions import alias_columns
from fixledger.functions.hosts import IGNORE_WORDS
from fixledger.functions.text import empty_to_null
from fixledger.operators import staging, tracking
from fixledger.operators.blocks import renumber
from fixledger.operators.columns import require_columns, trim_all, with_audit_columns
from fixledger.operators.constraints import production_rules, with_host_missing_flag
from fixledger.operators.keys import join_lookup
from fixledger.operators.object_map import build_map_inserts, get_unknown_and_max_ids
from fixledger.operators.ranking import priority_rank
from fixledger.operators.reshape import consolidate_multiline
from fixledger.operators.rules import violates_any, rule_violations
from fixledger.operators.sequences import assign_ids, add_prefix_sums
from fixledger.plans import layers
from fixledger.session import joins_in_place
from fixledger.settings import SourceColumns
from fixledger.sources import csv_files, workbooks
from fixledger.sources.store import Store

log = logging.getLogger(__name__)

FINDING_HEADERS = SourceColumns().finding_headers()

_CLEAN_CSV_SCHEMA = f"workbook_id long, sheet_row int, {' string, '.join(FINDING_HEADERS)} string, finding_no long"


class StepResult(NamedTuple):
    """A step's output rows and its count metrics."""

    rows: DataFrame
    counts: dict[str, int]


def _build_step_result(
    step: str, df: DataFrame, counts: Mapping[str, int]
) -> StepResult:
    log.info(
        "%s: %s", step, ", ".join(f"{name}={count}" for name, count in counts.items())
    )
    return StepResult(df, dict(counts))


def _observe_counts(df: DataFrame, **counts: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects counts while ``df`` is written, avoiding an extra pass.

    There must be no shuffle between this call and the write: Spark drops the metrics if a shuffle is empty.
    """
    observation = Observation()
    return df.observe(observation, *alias_columns(counts)), observation


def clean_workbooks(
    store: Store,
    files: DataFrame,
    layout: workbooks.SheetLayout,
    headers: Mapping[str, str] = FINDING_HEADERS,
    merge_keys: Sequence[str] = (),
    merge_columns: Mapping[str, str] | None = None,
    strict: bool = False,
    withdrawn: DataFrame | None = None,
    label: str = "clean",
) -> StepResult:
    """Step 1: write the trimmed findings of all valid workbooks as CSV, plus a validation result per file.

    ``finding_no`` is assigned in workbook and sheet row order. With ``merge_columns``, rows of a workbook that share
    ``merge_keys`` are merged into one finding. Strict mode fails on any rejected workbook not in ``withdrawn``.
    """
    sheet_rows = workbooks.decode_sheet_rows(files, layout.sheet, first_only=True)
    is_ok = col("verdict") == "ok"
    report, observation = _observe_counts(
        workbooks.build_intake_report(sheet_rows, layout),
        accepted_files=count_if(is_ok),
        rejected_files=count_if(~is_ok),
    )
    report = store.replace(layers.WORKBOOK_INTAKE, report, label)
    if strict:
        InputRejectedError.raise_if_any(
            "bad_workbook", report.filter(~is_ok), withdrawn
        )
    report = add_prefix_sums(
        report.filter(is_ok), {"finding_no": "data_rows"}, ["file_id"]
    )
    findings = workbooks.read_workbooks(
        sheet_rows, report, layout, headers, carried=["finding_no"]
    )
    findings = trim_all(findings, schemas.FINDING_COLUMNS).withColumnRenamed(
        "file_id", "workbook_id"
    )
    if merge_columns:
        merged = consolidate_multiline(
            findings, ["workbook_id", *merge_keys], merge_columns, "sheet_row"
        )
        findings = assign_ids(
            merged.drop("merged_rows", "finding_no"),
            "finding_no",
            ["workbook_id", "sheet_row"],
        )
    else:
        findings = findings.withColumn(
            "finding_no", col("finding_no") + col("sheet_row") - layout.header_row
        )
    with store.replacing(layers.CLEAN_CSV, label) as folder:
        csv_files.write_clean_csv(findings, folder)
    return _build_step_result("clean", findings.drop("finding_no"), observation.get)


def read_clean_csv(store: Store) -> DataFrame:
    """Read the cleaned CSV output of step 1."""
    [folder] = store.loads(layers.CLEAN_CSV)
    return csv_files.read_csv(store.spark, folder, _CLEAN_CSV_SCHEMA)


def load_clean_csv(
    store: Store, append: bool = False, label: str = "load"
) -> StepResult:
    """Step 2: load the output of step 1 into the raw table. Rows are already numbered, so no shuffle is needed."""
    findings = read_clean_csv(store)
    if findings.isEmpty():
        return _build_step_result("load", _skip_empty_load(store), {"records": 0})
    findings, observation = _observe_counts(findings, records=F.count("*"))
    return _build_step_result(
        "load", load_raw_table(store, findings, append, label), observation.get
    )


def load_csv_files(
    store: Store,
    files: DataFrame,
    append: bool = False,
    headers: Mapping[str, str] = FINDING_HEADERS,
    strict: bool = False,
    withdrawn: DataFrame | None = None,
    label: str = "load",
    range_bytes: int | None = None,
) -> StepResult:
    """Step 2 for CSV input: load each file using its own header, and record the rejected files.

    Strict mode fails on any rejected file not in ``withdrawn``. Large files are split across tasks in ranges of
    ``range_bytes``, which does not affect the result.
    """
    parsed = csv_files.parse_csv_files(
        files, any_of=headers.values(), range_bytes=range_bytes
    )
    report, observation = _observe_counts(
        csv_files.build_csv_report(parsed), **delivery_counts()
    )
    report = store.replace(layers.CSV_INTAKE, report, label)
    counts = observation.get
    if strict:
        InputRejectedError.raise_if_any(
            "bad_csv_file", report.dropna(subset="problem"), withdrawn
        )
    if counts["records"] == 0:
        return _build_step_result("load", _skip_empty_load(store), counts)
    numbered = number_accepted_records(parsed, report, headers, counts["largest_file"])
    return _build_step_result(
        "load", load_raw_table(store, numbered, append, label), counts
    )


def delivery_counts() -> dict[str, Column]:
    """Return aggregate expressions for a CSV report: rejected files, total records and maximum records per file."""
    return {
        "rejected_files": F.count("problem"),
        "records": coalesce(F.sum("records"), lit(0)),
        "largest_file": coalesce(F.max("records"), lit(0)),
    }


def number_accepted_records(
    parsed: csv_files.ParsedCsv,
    report: DataFrame,
    headers: Mapping[str, str],
    max_file_records: int,
    key: str = "file_id",
) -> DataFrame:
    """Return the findings of the accepted CSV files, with ``finding_no`` assigned in file and record order.

    Uses prefix sums of the per-file counts to avoid sorting the records. ``key`` uniquely identifies a file.
    """
    accepted = report.filter(isnull("problem")).select(
        *dict.fromkeys([key, "file_id"]), "records"
    )
    offsets = add_prefix_sums(accepted, {"offset": "records"}, ["file_id"])
    records = csv_files.csv_records(
        parsed, headers, max_file_records > csv_files.LARGE_FILE_RECORDS, [key]
    )
    return join_lookup(records, offsets, [key], "inner").withColumn(
        "finding_no", col("offset") + col("record_no")
    )


def _skip_empty_load(store: Store) -> DataFrame:
    """Return the raw table unchanged, since empty input is more likely a mistake than a real absence of findings."""
    log.warning("there are no findings to load; the raw table is unchanged")
    store.create(layers.RAW)
    return store.read(layers.RAW, schemas.RAW)


def load_raw_table(
    store: Store,
    findings: DataFrame,
    append: bool,
    label: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the raw table with numbered findings, or append them with ids continuing from its maximum id."""
    store.create(layers.RAW)
    last_id = _last_raw_id(store) if append else 0
    normalized_columns = {name: empty_to_null(name) for name in schemas.FINDING_COLUMNS}
    raw = findings.withColumns(
        {**normalized_columns, "raw_finding_id": col("finding_no") + last_id}
    )
    raw = with_audit_columns(raw, ["raw_load_time"]).select(
        *schemas.RAW.names, *extra_columns
    )
    (store.append if append else store.replace)(layers.RAW, raw, label)
    return store.read(layers.RAW, schemas.RAW)


def _last_raw_id(store: Store) -> int:
    """Return the maximum raw finding id, or 0. Ids increase across loads, so only the latest load is read."""
    latest_load = store.loads(layers.RAW)[-1:]
    if not latest_load:
        return 0
    return (
        store.spark.read.schema(schemas.RAW)
        .parquet(*latest_load)
        .agg(F.max("raw_finding_id"))
        .first()[0]
        or 0
    )


def extend_map(
    store: Store,
    raw: DataFrame,
    allowlist: DataFrame,
    ignore_words: Sequence[str] = IGNORE_WORDS,
    label: str = "map",
) -> StepResult:
    """Step 3: register allow-listed hosts that appear in the findings but not in the object map. Insert only."""
    require_columns(raw, ["affected_targets"], "the raw findings")
    store.create(layers.OBJECT_MAP)
    inserts = build_map_inserts(
        store.read(layers.OBJECT_MAP, schemas.OBJECT_MAP), raw, allowlist, ignore_words
    )
    counts = {"added_rows": 0}
    if not inserts.isEmpty():
        inserts, observation = _observe_counts(inserts, added_rows=F.count("*"))
        store.append(layers.OBJECT_MAP, inserts, label)
        counts = observation.get
    return _build_step_result(
        "map", store.read(layers.OBJECT_MAP, schemas.OBJECT_MAP), counts
    )


def stage(
    store: Store,
    raw: DataFrame,
    object_map: DataFrame,
    domain_suffix: str | None,
    keep_unregistered: bool = False,
    strict: bool = False,
    label: str = "stage",
) -> StepResult:
    """Step 4: overwrite staging with one row per finding, registered host and category.

    ``keep_unregistered`` maps findings on valid but unregistered hosts to Unknown instead of dropping them.
    """
    require_columns(raw, staging.SOURCE_COLUMNS, "the raw findings")
    unknown_id, _ = get_unknown_and_max_ids(object_map)
    if unknown_id is None and (strict or keep_unregistered):
        raise InputError(
            "the object map has no Unknown row; provision the store or extend the map first"
        )
    if unknown_id is None:
        log.warning("the object map has no Unknown row")
    fallback_id = unknown_id if keep_unregistered else None
    with joins_in_place(store.spark):
        pairs = staging.build_target_category_pairs(
            raw, object_map, domain_suffix, fallback_id, by_block=True
        )
        pairs, pair_observation = _observe_counts(pairs, **staging.pair_counts())
        staged = staging.as_staging_table(staging.filter_staged_pairs(pairs))
    staged, write_observation = _observe_counts(staged, staged=F.count("*"))
    output = store.replace(layers.STAGING, staged, label)
    # With no findings the shuffle is empty, and Spark drops the observed metrics.
    counts = (
        dict.fromkeys(staging.pair_counts(), 0)
        if raw.isEmpty()
        else pair_observation.get
    )
    duplicate_count = counts["linked"] - write_observation.get["staged"]
    return _build_step_result(
        "stage",
        output,
        {**counts, "duplicates_removed": duplicate_count, **write_observation.get},
    )


def rank(store: Store, staged: DataFrame, label: str = "rank") -> StepResult:
    """Step 5: assign each staged row the priority rank of its issue."""
    ranked, observation = _observe_counts(
        priority_rank(staged), rows=F.count("*"), ranked=F.count("priority_rank")
    )
    with joins_in_place(store.spark):
        return _build_step_result(
            "rank", store.replace(layers.STAGING, ranked, label), observation.get
        )


def track(
    store: Store,
    staged: DataFrame,
    feed: DataFrame | None,
    null_dates: Sequence[str] = NULL_DATES,
    strict: bool = False,
    withdrawn: DataFrame | None = None,
    label: str = "track",
) -> StepResult:
    """Step 6: merge the tracking files, if any, into staging and sync the fixed flag with the end date.

    Files with duplicate issue keys are recorded and skipped; strict mode fails on any not in ``withdrawn``.
    """
    counts = {}
    if feed is not None:
        rejected, rejected_observation = _observe_counts(
            tracking.find_rejected_feeds(feed), rejected_files=F.count("*")
        )
        rejected = store.replace(layers.REJECTED_TRACKING, rejected, label)
        counts = {
            **rejected_observation.get,
            **tracking.count_cleaning_losses(feed, null_dates),
        }
        if strict:
            InputRejectedError.raise_if_any(
                "repeated_key", rejected, withdrawn, "name an issue twice"
            )
        staged = tracking.apply_tracking(
            staged, tracking.build_tracking_state(feed, rejected, null_dates)
        )
    tracked, write_observation = _observe_counts(
        tracking.sync_fixed_flag(staged), fixed_rows=F.count("end_date")
    )
    output = store.replace(layers.STAGING, tracked, label)
    return _build_step_result("track", output, {**counts, **write_observation.get})


def publish(
    store: Store,
    staged: DataFrame,
    object_map: DataFrame,
    strict: bool = False,
    label: str = "publish",
) -> StepResult:
    """Step 7: overwrite production with the staged rows that satisfy its constraints, and quarantine the rest.

    Strict mode raises ``PublishRejectedError`` if any row is invalid, leaving production unchanged.
    """
    flagged = with_host_missing_flag(staged, object_map)
    rules = production_rules(flagged.columns)
    invalid = flagged.filter(violates_any(rules)).select(
        *staged.columns, rule_violations(rules).alias("broken_rules")
    )
    invalid, quarantine_observation = _observe_counts(invalid, bad_rows=F.count("*"))
    quarantine = store.replace(layers.QUARANTINE, invalid, label)
    invalid_count = quarantine_observation.get["bad_rows"]
    if strict and invalid_count:
        raise PublishRejectedError(staged.count(), invalid_count, quarantine)
    valid = renumber(
        flagged.filter(~violates_any(rules)), "prod_finding_id", "stg_finding_id"
    )
    valid = with_audit_columns(
        valid,
        ["prod_created_date", "prod_modified_date"],
        ["prod_created_by", "prod_modified_by"],
    )
    valid, write_observation = _observe_counts(
        valid.select(schemas.PRODUCTION.names), published_rows=F.count("*")
    )
    output = store.replace(layers.PRODUCTION, valid, label)
    return _build_step_result(
        "publish", output, {**write_observation.get, "bad_rows": invalid_count}
    )
