"""Orchestrate an end-to-end assessment run that can be stopped after any step and resumed."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fixledger.errors import InputError, InputRejectedError
from fixledger.operators.tracking import carry_tracking_forward
from fixledger.plans import layers, steps
from fixledger.settings import SourceSettings
from fixledger.sources import inputs

# Steps in execution order, each mapped to the last table it writes.
STEP_TABLES = {
    "clean": layers.CLEAN_CSV,
    "load": layers.RAW,
    "map": layers.OBJECT_MAP,
    "stage": layers.STAGING,
    "rank": layers.STAGING,
    "track": layers.STAGING,
    "publish": layers.PRODUCTION,
}
STEPS = tuple(STEP_TABLES)

# For each rejection reason: the table listing the rejects, the filter that selects them, and their key columns.
REJECT_SOURCES = {
    "bad_workbook": (
        layers.WORKBOOK_INTAKE,
        "verdict <> 'ok'",
        ["file_id", "file_name"],
    ),
    "bad_csv_file": (
        layers.CSV_INTAKE,
        "problem IS NOT NULL",
        ["file_id", "file_name"],
    ),
    "bad_tracking_file": (layers.UNUSABLE_TRACKING, "true", ["file_id", "file_name"]),
    "repeated_key": (
        layers.REJECTED_TRACKING,
        "true",
        ["feed_id", "lowest_repeated_key"],
    ),
    "bad_row": (layers.QUARANTINE, "true", ["stg_finding_id"]),
}


class AssessmentRun:
    """A single run of some or all steps. Its journal in the store holds all the state needed to resume."""

    def __init__(self, store: layers.Layers, settings: SourceSettings, name: str):
        self.store = store
        self.settings = settings
        self.name = name
        self._journal = f"{store.root}/runs/{name}"

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        settings: SourceSettings,
        selected_steps: Sequence[str] = STEPS,
    ) -> "AssessmentRun":
        """Create the journal for a new run of ``selected_steps``. Nothing runs until ``proceed`` is called."""
        if unknown := set(selected_steps) - set(STEPS):
            raise InputError(
                f"unknown steps {sorted(unknown)}; choose from {', '.join(STEPS)}"
            )
        if settings.workbooks and settings.csv_files:
            raise InputError(
                "a source delivers either workbooks or csv_files, not both"
            )
        planned_steps = [
            step
            for step in STEPS
            if step in selected_steps and not (step == "clean" and settings.csv_files)
        ]
        if "clean" in planned_steps and not settings.workbooks:
            raise InputError("the settings name neither workbooks nor csv_files")
        store, previous_runs = cls._open(spark, settings)
        run_number = (
            int(previous_runs[-1].removeprefix("run")) + 1 if previous_runs else 1
        )
        run = cls(store, settings, f"run{run_number:06d}")
        run._record("plan", planned_steps)
        return run

    @classmethod
    def latest(cls, spark: SparkSession, settings: SourceSettings) -> "AssessmentRun":
        """Return the store's most recent run, whether or not it completed."""
        store, previous_runs = cls._open(spark, settings)
        if not previous_runs:
            raise InputError(f"no run was ever started in {store.root}")
        return cls(store, settings, previous_runs[-1])

    def finished(self) -> dict[str, dict[str, int]]:
        """Return the counts recorded for each completed step."""
        journal_files = self.store.files.names(self._journal)
        return {
            step: self._recall(step)
            for step in STEPS
            if f"{step}.json" in journal_files
        }

    def pending(self) -> list[str]:
        """Return the planned steps that have not completed, in order."""
        finished = self.finished()
        return [step for step in self._recall("plan") if step not in finished]

    def proceed(self, stop_after: str = STEPS[-1]) -> DataFrame:
        """Run the pending steps through ``stop_after`` and return the report view. A failure stops the run."""
        self.store.register()
        for step in self.pending():
            if STEPS.index(step) > STEPS.index(stop_after):
                break
            label = f"{self.name}_{step}"
            # A run can be interrupted between a step's last write and its journal entry.
            is_committed = self.store.holds(STEP_TABLES[step], label)
            try:
                self._record(
                    step, {} if is_committed else self._perform(step, label).counts
                )
            except InputRejectedError as error:
                self._record(
                    f"stop{len(self.store.files.names(self._journal)):06d}",
                    [step, error.reason],
                )
                raise
        return self.store.report()

    def withdraw_offenders(self) -> None:
        """Exclude the rejected files or rows that stopped the run, so ``proceed`` can continue without them.

        This never happens automatically. Rejected rows are removed from staging. Rejected files stay in place and
        remain listed, but no longer block this run; a file that is fixed in the meantime is read normally.
        """
        stop_entries = [
            name.removesuffix(".json")
            for name in self.store.files.names(self._journal)
            if "stop" in name
        ]
        step, reason = self._recall(stop_entries[-1]) if stop_entries else (None, None)
        if step not in self.pending():
            raise InputError(f"{self.name} is not stopped by any file or row")
        reject_table, reject_filter, key_columns = REJECT_SOURCES[reason]
        rejected_df = self.store.read(reject_table).filter(reject_filter)
        self.store.append(f"withdrawn.{self.name}_{reason}", rejected_df)
        if step == "publish":
            remaining_df = self.store.read(layers.STAGING).join(
                rejected_df, key_columns, "left_anti"
            )
            self.store.replace(layers.STAGING, remaining_df, stop_entries[-1])

    def _withdrawn(self, reason: str) -> DataFrame | None:
        table, (_, _, key_columns) = (
            f"withdrawn.{self.name}_{reason}",
            REJECT_SOURCES[reason],
        )
        return (
            self.store.read(table).select(key_columns)
            if self.store.exists(table)
            else None
        )

    def _tracking_feed(self, label: str) -> DataFrame:
        store, settings = self.store, self.settings
        feed_df, unusable_df = inputs.read_tracking(
            store.spark, settings.tracking, settings.columns.tracking_key
        )
        if unusable_df is not None:
            unusable_df = store.replace(layers.UNUSABLE_TRACKING, unusable_df, label)
            InputRejectedError.raise_if_any(
                "bad_tracking_file", unusable_df, self._withdrawn("bad_tracking_file")
            )
        return feed_df

    def _perform(self, step: str, label: str) -> steps.StepResult:
        store = self.store
        spark = self.store.spark
        settings = self.settings
        headers = settings.columns.finding_headers()
        strict = settings.strict
        match step:
            case "clean":
                files_df = inputs.load_workbook_files(spark, settings.workbooks)
                read_args = (
                    settings.layout,
                    headers,
                    settings.merge_keys,
                    settings.merge_columns,
                )
                return steps.clean_workbooks(
                    store,
                    files_df,
                    *read_args,
                    strict,
                    self._withdrawn("bad_workbook"),
                    label,
                )
            case "load" if settings.csv_files:
                files_df = inputs.load_csv_files(spark, settings.csv_files)
                withdrawn_df = self._withdrawn("bad_csv_file")
                return steps.load_csv_files(
                    store,
                    files_df,
                    settings.append_raw,
                    headers,
                    strict,
                    withdrawn_df,
                    label,
                )
            case "load":
                return steps.load_clean_csv(store, settings.append_raw, label)
            case "map":
                allowlist_df = inputs.load_allowlist(spark, settings.allowlist)
                host_cells_df = settings.columns.host_cells(store.read(layers.RAW))
                return steps.extend_map(
                    store, host_cells_df, allowlist_df, settings.ignore_words, label
                )
            case "stage":
                raw_df = store.read(layers.RAW)
                hosts_df = store.read(layers.OBJECT_MAP)
                return steps.stage(
                    store,
                    raw_df,
                    hosts_df,
                    settings.domain_suffix,
                    settings.keep_unregistered,
                    strict,
                    label,
                )
            case "rank":
                return steps.rank(store, store.read(layers.STAGING), label)
            case "track":
                staged_df = store.read(layers.STAGING)
                if settings.carry_tracking:
                    staged_df = carry_tracking_forward(
                        staged_df, store.read(layers.PRODUCTION)
                    ).select(staged_df.columns)
                feed_df = self._tracking_feed(label) if settings.tracking else None
                withdrawn_df = self._withdrawn("repeated_key")
                return steps.track(
                    store,
                    staged_df,
                    feed_df,
                    settings.null_dates,
                    strict,
                    withdrawn_df,
                    label,
                )
            case _:
                staged_df = store.read(layers.STAGING)
                hosts_df = store.read(layers.OBJECT_MAP)
                return steps.publish(store, staged_df, hosts_df, strict, label)

    @staticmethod
    def _open(
        spark: SparkSession, settings: SourceSettings
    ) -> tuple[layers.Layers, list[str]]:
        store = layers.Layers(spark, settings.store, settings.catalog_prefix)
        return store, store.files.names(f"{store.root}/runs")

    def _record(self, entry: str, value: object) -> None:
        self.store.files.write_text(
            f"{self._journal}/{entry}.json", [json.dumps(value)]
        )

    def _recall(self, entry: str) -> dict[str, int] | list[str]:
        return json.loads(self.store.files.read_text(f"{self._journal}/{entry}.json"))


def run_assessment(spark: SparkSession, settings: SourceSettings) -> DataFrame:
    """Run all steps for one source and return the published report."""
    return AssessmentRun.start(spark, settings).proceed()
