"""End-to-end pipeline tests on a folder of input files, with hand-computed expected results."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from fixledger.cli import main
from fixledger.errors import InputError, InputRejectedError, PublishRejectedError
from fixledger.plans import layers
from fixledger.plans.report import findings_report
from fixledger.plans.run import STEPS, AssessmentRun, run_assessment
from fixledger.settings import SourceColumns, SourceSettings, load_settings
from fixledger.sources.workbooks import SheetLayout
from tests.support import assert_same_rows, collect_rows, table
from tests.workbook_builder import SheetSpec, build_workbook, cells_from_rows

HEADERS = ["Category", "Severity", "Issue Name", "Affected Targets"]
FINDINGS = [
    [
        "Security; Operations",
        "High",
        "Weak auth",
        "sql01.corp.example:master; SQL01:msdb;SQL02",
    ],
    ["Availability", "Critical", "No backup", r"SQL02\INST1;SALESDB;;None"],
    ["Security", "Critical", "Weak auth", "SQL01"],
    [None, "Low", "Old build", "APPDBL"],
    ["Performance", "Low", "Autogrow", r"APPDBL\C:\data;ROGUE01;SQL03\INST1"],
    ["Performance", "Medium", "Tempdb", None],
]
APPROVED_HOSTS = ["SQL01", "SQL02", "SQL03", "APPDBL", "SALESDB"]
TRACKING = """finding_object_id,assigned_to,start_date,end_date
1," team-a ",2024-01-15,2024-02-01
2,team-b,invalid-date,1900-01-01
x7,team-c,,
99,team-d,,2024-03-01
"""

REPORT_COLUMNS = (
    "priority_rank",
    "normalized_object",
    "finding_category",
    "risk_level",
    "assigned_to",
    "end_date",
    "fixed",
)
# Issue 2 ranks as High although it has a Critical row, because its first row is High.
EXPECTED_REPORT = [
    (1, "SQL02", "Availability", "Critical", "team-a", date(2024, 2, 1), "Y"),
    (2, "SQL01", "Operations", "High", "team-b", None, "N"),
    (2, "SQL01", "Security", "Critical", "team-b", None, "N"),
    (2, "SQL01", "Security", "High", "team-b", None, "N"),
    (3, "SQL02", "Operations", "High", None, None, "N"),
    (3, "SQL02", "Security", "High", None, None, "N"),
    (4, "APPDBL", "Performance", "Low", None, None, "N"),
]


def deliver(folder: Path, file_name: str, content: str | bytes) -> str:
    folder.mkdir(exist_ok=True)
    (folder / file_name).write_bytes(
        content.encode() if isinstance(content, str) else content
    )
    return str(folder)


@pytest.fixture
def settings(tmp_path) -> SourceSettings:
    deliver(
        tmp_path / "inbox",
        "b.xlsx",
        build_workbook(
            SheetSpec("Findings", cells_from_rows([HEADERS, *FINDINGS[2:]], 2))
        ),
    )
    deliver(
        tmp_path / "inbox",
        "a.xlsx",
        build_workbook(
            SheetSpec("Findings", cells_from_rows([HEADERS, *FINDINGS[:2]], 2))
        ),
    )
    return SourceSettings(
        store=str(tmp_path / "store"),
        workbooks=deliver(tmp_path / "inbox", "c.xlsx", "not a workbook"),
        allowlist=deliver(
            tmp_path / "approved",
            "hosts.csv",
            "\r\n".join(["\ufeffservername", *APPROVED_HOSTS]),
        ),
        tracking=deliver(tmp_path / "tracking", "week1.csv", TRACKING),
        domain_suffix=".corp.example",
    )


def with_csv_source(
    settings: SourceSettings, folder: Path, *lines: str, **overrides
) -> SourceSettings:
    csv_dir = deliver(folder, "findings.csv", "\n".join([",".join(HEADERS), *lines]))
    return replace(settings, workbooks=None, csv_files=csv_dir, **overrides)


def test_run_resumes_after_interruption_at_every_step(spark, settings, monkeypatch):
    """Interrupt each attempt between writing a step's output and recording it, where a retry could append twice."""

    def interrupt_after_new_write(run, entry, counts):
        if counts:
            raise KeyboardInterrupt
        original_record(run, entry, counts)

    settings = replace(settings, append_raw=True)
    store = AssessmentRun.start(spark, settings).store
    original_record = AssessmentRun._record
    monkeypatch.setattr(AssessmentRun, "_record", interrupt_after_new_write)
    for step in STEPS:
        with pytest.raises(KeyboardInterrupt):
            AssessmentRun.latest(spark, settings).proceed()
        assert AssessmentRun.latest(spark, settings).pending()[0] == step
        assert store.report().isEmpty() == (step != "publish")
    assert (
        collect_rows(AssessmentRun.latest(spark, settings).proceed(), *REPORT_COLUMNS)
        == EXPECTED_REPORT
    )
    assert collect_rows(store.read(layers.RAW), "raw_finding_id", "issue_name") == [
        (finding_id, finding[2]) for finding_id, finding in enumerate(FINDINGS, 1)
    ]
    hosts = collect_rows(store.read(layers.OBJECT_MAP), "object_map_id", "object_name")
    assert hosts == [(1, "Unknown"), (2, "APPDBL"), (3, "SQL01"), (4, "SQL02")]
    assert collect_rows(store.read(layers.WORKBOOK_INTAKE), "verdict") == [
        ("ok",),
        ("ok",),
        ("unreadable",),
    ]
    assert len(store.versions(layers.PRODUCTION)) == 2


def test_cli_runs_stops_and_resumes(spark, settings, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("fixledger.cli.build_session", lambda: spark)
    path_keys = ("store", "workbooks", "allowlist", "tracking")
    paths = "\n".join(f"{name} = '{getattr(settings, name)}'" for name in path_keys)
    toml = f"[defaults]\ndomain_suffix = '.corp.example'\n[sources.fleet]\ncatalog_prefix = 'fleet_'\n{paths}"
    source_args = [f"{deliver(tmp_path, 'settings.toml', toml)}/settings.toml", "fleet"]
    assert main(["resume", *source_args]) == 1
    assert (
        main(["provision", *source_args])
        == main(["run", *source_args, "--stop-after", "rank"])
        == 0
    )
    assert json.loads(capsys.readouterr().out)["pending"] == ["track", "publish"]
    assert main(["resume", *source_args]) == 0
    assert json.loads(capsys.readouterr().out)["finished"] == {
        "clean": {"accepted_files": 2, "rejected_files": 1},
        "load": {"records": 6},
        "map": {"added_rows": 3},
        "stage": {
            "exploded": 13,
            "rejected": 4,
            "linked": 9,
            "duplicates_removed": 2,
            "staged": 7,
        },
        "rank": {"rows": 7, "ranked": 7},
        "track": {
            "rejected_files": 0,
            "skipped_rows": 1,
            "unreadable_dates": 1,
            "fixed_rows": 1,
        },
        "publish": {"published_rows": 7, "bad_rows": 0},
    }
    assert (
        collect_rows(spark.table("fleet_prod.vw_findings"), *REPORT_COLUMNS)
        == EXPECTED_REPORT
    )


def test_subsequent_runs_append_preserve_tracking_and_reject_invalid_rows(
    spark, settings, tmp_path
):
    columns = (
        "priority_rank",
        "normalized_object",
        "object_map_id",
        "assigned_to",
        "fixed",
    )
    first_settings = with_csv_source(
        settings, tmp_path / "one", "Ops,Low,Old build,SQL02"
    )
    assert collect_rows(run_assessment(spark, first_settings), *columns) == [
        (1, "SQL02", 2, "team-a", "Y")
    ]

    options = {
        "append_raw": True,
        "carry_tracking": True,
        "keep_unregistered": True,
        "tracking": None,
    }
    second_settings = with_csv_source(
        settings,
        tmp_path / "two",
        "Ops,Critical,No backup,SQL01;ROGUE01;ROGUE02",
        **options,
    )
    expected = [
        (1, "SQL01", 3, None, "N"),
        (2, "ROGUE01", 1, None, "N"),
        (3, "SQL02", 2, "team-a", "Y"),
    ]
    assert collect_rows(run_assessment(spark, second_settings), *columns) == expected

    third_run = AssessmentRun.start(
        spark,
        with_csv_source(
            settings, tmp_path / "three", "Ops,Severe,Odd,SQL01", strict=True
        ),
    )
    with pytest.raises(PublishRejectedError) as exc_info:
        third_run.proceed()
    assert collect_rows(
        exc_info.value.quarantine, "priority_rank", "broken_rules.bad_value"
    ) == [(100_001, ["Severe"])]
    assert collect_rows(third_run.store.report(), *columns) == expected
    assert third_run.pending() == ["publish"]


def test_empty_input_leaves_raw_table_unchanged(spark, settings, tmp_path, caplog):
    for name, lines in {"full": ["Ops,Low,Old build,SQL02"], "empty": []}.items():
        run = AssessmentRun.start(
            spark, with_csv_source(settings, tmp_path / name, *lines), ["load"]
        )
        run.proceed()
        assert collect_rows(
            run.store.read(layers.RAW), "raw_finding_id", "issue_name"
        ) == [(1, "Old build")]
    assert "the raw table is unchanged" in caplog.text


def test_first_run_without_findings_publishes_empty_report(spark, settings, tmp_path):
    (tmp_path / "empty").mkdir()
    folders = dict.fromkeys(("workbooks", "tracking"), str(tmp_path / "empty"))
    assert run_assessment(
        spark, replace(settings, keep_unregistered=True, **folders)
    ).isEmpty()


def test_reads_custom_layout_and_merges_multiline_findings(spark, settings, tmp_path):
    rows = [
        ["Issue Name", "Notes", "Owner"],
        ["Old", "one", "ann"],
        ["New", "two"],
        ["OLD", "three"],
    ]
    workbook = build_workbook(
        SheetSpec("Cover", {"A1": "x"}),
        SheetSpec("Results 2025", cells_from_rows(rows, 4, "C")),
    )
    layout = SheetLayout("results*", 4, "C:D", ["Issue Name"])
    input_dir = deliver(tmp_path / "other", "book.xlsx", workbook)
    merge_settings = replace(
        settings, workbooks=input_dir, layout=layout, merge_columns={"notes": "\n"}
    )
    run = AssessmentRun.start(spark, merge_settings, ["clean", "load"])
    run.proceed()
    raw_rows = collect_rows(
        run.store.read(layers.RAW), "raw_finding_id", "issue_name", "notes", "owner"
    )
    assert raw_rows == [(1, "Old", "one\nthree", None), (2, "New", "two", None)]


@pytest.mark.parametrize(
    ("step", "setting", "content", "message"),
    [
        ("map", "allowlist", "ServerName\n \n", "names no host"),
        ("map", "allowlist", "ServerName,Site\nSQL01,x\n", "single header"),
        ("track", "tracking", "notes\nx\n", "missing_headers"),
        ("track", "tracking", "finding_object_id,other\n1,x\n", "no_known_column"),
        ("track", "tracking", "finding_object_id,notes\n1,a\n01,b\n", "twice"),
        ("stage", "tracking", "", "no Unknown row"),
    ],
)
def test_strict_run_stops_on_invalid_input(
    spark, settings, tmp_path, step, setting, content, message
):
    bad_input_settings = replace(
        settings,
        strict=True,
        **{setting: deliver(tmp_path / "faulty", "file.csv", content)},
    )
    run = AssessmentRun.start(spark, bad_input_settings, [step, "publish"])
    with pytest.raises(InputError, match=message):
        run.proceed()
    assert run.pending() == [step, "publish"]
    assert not any(run.store.loads(name) for name in layers.TABLES)


def test_strict_run_preserves_production_until_all_rejected_inputs_are_excluded(
    spark, settings, tmp_path
):
    deliver(
        tmp_path / "inbox",
        "d.xlsx",
        build_workbook(
            SheetSpec(
                "One", cells_from_rows([HEADERS, ["Ops", "Odd", "X", "SQL01"]], 2)
            )
        ),
    )
    deliver(
        tmp_path / "tracking", "week2.csv", "finding_object_id,assigned_to\n1,a\n1,b\n"
    )
    for number in range(12):
        deliver(tmp_path / "tracking", f"week3-{number}.csv", "")
    run = AssessmentRun.start(spark, replace(settings, strict=True))
    run.store.take_over(
        layers.PRODUCTION, table(spark, "finding_name string", [("old",)])
    )
    with pytest.raises(InputError, match="not stopped"):
        run.withdraw_offenders()
    rejections = [
        ("clean", "bad_workbook", 1),
        ("track", "bad_tracking_file", 12),
        ("track", "repeated_key", 1),
    ]
    for step, reason, count in [*rejections, ("publish", "bad_row", 1)]:
        with pytest.raises(InputRejectedError) as exc_info:
            run.proceed()
        assert (
            run.pending()[0],
            exc_info.value.reason,
            exc_info.value.offenders.count(),
        ) == (step, reason, count)
        assert collect_rows(run.store.report(), "finding_name") == [("old",)]
        run.withdraw_offenders()
    assert collect_rows(run.proceed(), *REPORT_COLUMNS) == EXPECTED_REPORT


def test_strict_run_stops_on_rejected_csv_file(spark, settings, tmp_path):
    deliver(tmp_path / "csv", "other.csv", "ServerName\nSQL01")
    run = AssessmentRun.start(
        spark,
        with_csv_source(
            settings, tmp_path / "csv", "Ops,Low,Old build,SQL02", strict=True
        ),
    )
    with pytest.raises(InputRejectedError, match="bad_csv_file"):
        run.proceed()
    assert not run.store.loads(layers.RAW)
    assert collect_rows(run.store.read(layers.CSV_INTAKE), "problem", "records") == [
        ("no_known_column", 0),
        (None, 1),
    ]


def test_maps_custom_source_columns_and_populates_audit_columns(
    spark, settings, tmp_path
):
    start_time = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    custom_settings = replace(
        settings,
        workbooks=None,
        csv_files=deliver(
            tmp_path / "csv",
            "a.csv",
            "Category,Severity,Issue Name,Servers\nOps,Low,Old,SQL02",
        ),
        tracking=deliver(tmp_path / "own", "a.csv", "Ticket No,assigned_to\n1,ann"),
        columns=SourceColumns(hosts="Servers", tracking_key="ticket no"),
    )
    assert collect_rows(
        run_assessment(spark, custom_settings), "normalized_object", "assigned_to"
    ) == [("SQL02", "ann")]

    store, [(user,)] = (
        layers.Layers(spark, custom_settings.store),
        spark.sql("SELECT current_user()").collect(),
    )
    audit_columns = {
        layers.RAW: ["raw_load_time"],
        layers.STAGING: ["stg_load_date", "stg_created_by"],
        layers.PRODUCTION: [
            "prod_created_date",
            "prod_created_by",
            "prod_modified_date",
            "prod_modified_by",
        ],
    }
    for name, columns in audit_columns.items():
        for column, value in zip(columns, *collect_rows(store.read(name), *columns)):
            assert (
                value == user
                if column.endswith("_by")
                else start_time <= value <= datetime.now(UTC).replace(tzinfo=None)
            )
    raw_df = table(spark, "affected_targets string, notes string", [("a", "b")])
    assert collect_rows(
        SourceColumns(hosts="notes").host_cells(raw_df), "affected_targets"
    ) == [("b",)]


def test_builds_report_without_store_or_tracking(spark):
    schema = "raw_finding_id long, category string, severity string, issue_name string, affected_targets string"
    raw_df = table(
        spark,
        schema,
        [(finding_id, *finding) for finding_id, finding in enumerate(FINDINGS)][::-1],
    )
    allowlist_df = table(
        spark, "server_name string", [(name,) for name in APPROVED_HOSTS]
    )
    report_df = findings_report(raw_df, allowlist_df, domain_suffix=".corp.example")
    assert_same_rows(
        collect_rows(report_df, *REPORT_COLUMNS),
        [(*row[:4], None, None, "N") for row in EXPECTED_REPORT],
    )
    with pytest.raises(InputError, match="severity"):
        findings_report(raw_df.drop("severity"), allowlist_df)


def test_loads_example_settings_and_rejects_unknown_keys(tmp_path):
    example_path = Path(__file__).parents[1] / "settings.example.toml"
    assert load_settings(str(example_path), "databases").layout.column_range() == (
        1,
        12,
    )
    invalid_config_dir = deliver(
        tmp_path,
        "settings.toml",
        example_path.read_text().replace("append_raw", "apend_raw"),
    )
    with pytest.raises(InputError, match="apend_raw"):
        load_settings(f"{invalid_config_dir}/settings.toml", "databases")
