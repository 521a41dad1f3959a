"""Generate a small test dataset in which nearly every value is an edge case.

All data is synthetic, including the deliberately corrupted files.
"""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fixledger.schemas import DATASET_SCHEMAS
from tests.workbook_builder import RawCell, SheetSpec, build_workbook, cells_from_rows

HOSTS = [
    "SQL01",
    "sql02",
    "SQL03",
    "SQL1",
    "SQL011",
    "SQL10",
    "APPDBL",
    "SALESDB",
    "AB",
    "new-01",
    "unknown",
    "X_1",
]
TARGET_TEMPLATES = [
    *(
        "{}",
        "{}",
        "{}",
        " {} ",
        "\t{}",
        "{}\n",
        "{}\xa0",
        '"{}"',
        '" "{}" "',
        '" " {}:x" "',
        "",
        " ",
    ),
    *(
        "{}.corp.example",
        "{}.CORP.example:master",
        "{}.corp.example.corp.example",
        "{} .corp.example",
        "{}.other",
    ),
    *(
        "{}:master",
        "{} :x",
        "{}:FILE:log",
        r"{}\INST1",
        r"{}\C:\data",
        r"{}:C:\x",
        "{}\\",
        r"{} \D:",
        ":{}",
    ),
    *(r"C:\temp", "None", "errorlog", "10.1.2.3", "sérveur", "A:B"),
]
SEVERITIES = [
    "Critical",
    "critical",
    "High",
    "Medium",
    "LOW",
    "Informational",
    " High",
    "Severe",
    "Info",
    "",
    None,
]
NAMES = [
    "Weak login",
    "WEAK LOGIN",
    "Weak login ",
    "Backup missing",
    "Login 100%_*",
    "Élevé",
    "élevé",
    "",
]
CATEGORIES = [
    "Security",
    "security; Ops;SECURITY",
    "Ops;",
    " ; ",
    "a;b;B;c",
    "Ops\t",
    "x" * 1001,
    "",
    None,
]
NUMBERS = [
    *(
        "5",
        "-5",
        "+5",
        "007",
        "100",
        "100.0",
        "100.01",
        "100.0000000000000000000001",
        "-0",
        "0",
        "2147483648",
    ),
    *(
        "1,200",
        "(5)",
        "($1,2.5e2)",
        "(-5)",
        "$-5",
        "-$3",
        "1e999",
        "50%",
        "NaN",
        "1.",
        ".5",
        " 7\xa0",
        "5\n",
        "٣",
    ),
    *(
        "0.005",
        "-0.004",
        "-1234.565",
        "999.5",
        "1.005",
        "0.000001",
        "999999999.999999",
        "9" * 45,
        "TRUE",
        "",
        None,
    ),
]
DATES = [
    *(
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00",
        "2024-02-29",
        "2025-02-29",
        "2025-3-9",
        "2025-12-31",
        "45000",
    ),
    *(
        "2026-01-01",
        "3/9/2025 2:30",
        "03/09/2025",
        "13/1/2025",
        "1/1/2025 24:00",
        "Mar 5, 2025",
        "mAY 31, 2024",
    ),
    *(
        "Foo 5, 2025",
        "March 5, 2025",
        "1900-01-01",
        " 1900-01-01\t",
        "1/1/1900",
        "1900-01-01 00:00:00",
        "0000-01-01",
    ),
    *(
        "45000.00015625",
        "123456",
        "2025-01-01\n",
        "2025-01-01 10:00",
        "1500-06-01",
        "soon",
        " ",
        "",
        None,
    ),
]
NOTES = [
    "See chg-007, INC-1x,\nxREQ-2 _REQ-3_",
    'it\'s \\ "URGENT"\r\n',
    "🔒" * 2000,
    "é" * 2001,
    " ",
    "",
    None,
]
PEOPLE = [
    "ann",
    "ANN",
    " ann ",
    "bob",
    "../../etc",
    "[missing]",
    "Ünal",
    "🔒",
    "\uffee",
    "p" * 65,
    " ",
    "",
    None,
]
TIMESTAMPS = [
    *(
        datetime(1900, 1, 1),
        datetime(2023, 12, 31, 23),
        datetime(2024, 1, 1),
        datetime(2024, 1, 31, 12),
    ),
    *(
        datetime(2025, 3, 9, 2, 30, 59, 999_999),
        datetime(2025, 11, 30),
        datetime(2025, 12, 7),
        datetime(2026, 1, 1),
    ),
    *(
        datetime(2025, 12, day, hour)
        for day in (10, 13, 14, 17, 18, 31)
        for hour in (1, 22)
    ),
    *[None] * 8,
]
KEYS = [
    *map(str, range(1, 41)),
    "07",
    "0",
    " 1",
    "1\n",
    "-1",
    "x",
    "9" * 18,
    "9" * 19,
    "",
    None,
]

HEADERS = ["Category", "Severity", "Issue Name", "Affected Targets", "Notes"]
FINDING = [
    "Security; Ops",
    " High\xa0",
    "Weak login",
    "sql01.corp.example;NEW-01",
    'a "b"\\,\r\nc\rd\n\ne',
]
ALL_CELL_TYPES = {
    "A3": RawCell(
        't="inlineStr"',
        "<is><r><t>Sec</t></r><r><t>urity</t></r><rPh><t>guide</t></rPh></is>",
    ),
    "B3": RawCell('t="str"', '<f>"Lo"&amp;"w"</f><v>Low</v>'),
    "C3": RawCell('t="e"', "<v>#N/A</v>"),
    "D3": "SQL02",
    "E3": RawCell('s="1"', "<v>45000.9999999</v>"),
    "A5": RawCell('t="b"', "<v>1</v>"),
    "B5": RawCell('s="2"', "<v>45000.5</v>"),
    "C5": RawCell('s="3"', "<v>30</v>"),
    "D5": RawCell('s="4"', "<v>1.50E-3</v>"),
    "E5": " \t",
    "AAA7": "far right",
    "A9": RawCell('s="1"'),
    "B9": "",
}
SCORES = [
    ["Failed", "Category", "Checks", "beside"],
    [1, "Ops", "many"],
    [],
    [RawCell('t="e"', "<v>#DIV/0!</v>"), 7, 2.5],
]
SERVERS = [
    ["Cores", 4, 8],
    ["server", "A", "B"],
    ["Other", None, None, "x"],
    ["CORES", None, 16],
    ["Edition ", "y"],
]
TRACKING_ROWS = [
    ["id", None, "who", "from", "to"],
    [7, "x", 'a;"b"\n', 45000.25, "soon"],
    [],
    ["007", *[None] * 4, "z"],
]

CSV_FILES = [
    b'\xef\xbb\xbf"Category",SEVERITY,Affected Targets,raw_finding_id\r\n"a,""b""\r\nc",,sql01;NEW-01;SQL01,9\r\n',
    b'\n\nNotes,Issue Name,,\n\nback\\,"slash\\"\nshort\n""\n,\n1,2,3,4,5\n padded , x',
    "File_Id,a.b,`x`,é,Status\n1,2,3,台帳,Open".encode(),
    b"Status,STATUS\n1,2\n",
    b"ServerName\nSQL01\n",
    b" Category\nx\n",
    b"Category,Unused\n",
    b"Category\n\xff\xfe\n",
    b'Category\n"never closed\n',
    b'Category\n"closed"early\n',
    b"",
]
PAGES = [
    "<!-- <table><tr><td>draft</td></tr></table> --><TABLE id='a>b'><thead><TR><TH>Owner / Team</TH><th>Change "
    "(30&nbsp;days)</th><th><b>É</b>quipe_</th></TR></thead><tr><th>row head</th><td>&minus;5<br> <br>x &lt;b&gt;"
    "</td></tr><tr><th>a</th><th>b</th></tr><tr></tr><tr><td></td><td>&nbsp;</td><td>1 < 2</td><td>more</td></tr>"
    "</TABLE><table><tr><td>second</td></tr></table>",
    "<script>'<table>'</script><table><tr><td>a</td><td><a title=\"x>y\">b</a></td></tr>"
    "<tr><td>&#x27;</td></tr></table>",
    "<table><tr><th>only headers</th></tr></table>",
    "<table></table>",
    "<p>no table</p>",
    "",
    None,
]


def workbooks() -> list[tuple[str, bytes]]:
    """Return a (file name, content) pair for each test workbook."""
    findings = SheetSpec(
        "Findings", cells_from_rows([["Title"], HEADERS, FINDING, [], FINDING])
    )
    valid_workbook = build_workbook(
        findings,
        SheetSpec("tracking Q2", cells_from_rows(TRACKING_ROWS), "hidden"),
        SheetSpec("Tracking: Q1/%", cells_from_rows(TRACKING_ROWS[:2]), "veryHidden"),
        SheetSpec("Tracking twice", cells_from_rows([["id", "ID"], [1, 2]])),
        SheetSpec("Tracking headless", cells_from_rows([[1]], top=3)),
        SheetSpec("Tracking empty"),
        SheetSpec("SERVERS", cells_from_rows(SERVERS)),
        SheetSpec(
            "S & L",
            {**cells_from_rows(SCORES, 2, "B"), "B6": "below"},
            tables={"Other": "H1:H2", "categoryscores": "B2:D5"},
        ),
        title="Review",
    )
    header_cells = {
        **cells_from_rows(
            [["category", "SEVERITY", "Issue Name", "Affected Targets", "Due Date"]], 2
        ),
        "M2": "Category",
    }
    return [
        ("sound.xlsx", valid_workbook),
        ("sent again.XLSM", valid_workbook),
        (
            "cells.xlsx",
            build_workbook(
                SheetSpec("One", header_cells | ALL_CELL_TYPES), author="Ann"
            ),
        ),
        (
            "blank rest.xlsx",
            build_workbook(
                SheetSpec(
                    "T", cells_from_rows(SCORES[:2]), tables={"CategoryScores": "A1:C4"}
                )
            ),
        ),
        (
            "no rows.xlsx",
            build_workbook(SheetSpec("One", cells_from_rows([HEADERS], 2))),
        ),
        ("cover.xlsx", build_workbook(SheetSpec("Cover", {"Z1": "x"}), findings)),
        (
            "repeats.xlsx",
            build_workbook(
                SheetSpec("One", cells_from_rows([[*HEADERS, "NOTES"], FINDING], 2))
            ),
        ),
        (
            "missing.xlsx",
            build_workbook(
                SheetSpec(
                    "One", cells_from_rows([["Category ", "Severity"], FINDING], 2)
                )
            ),
        ),
        (
            "bad tab.xlsx",
            build_workbook(
                findings,
                SheetSpec("Two"),
                parts={"xl/worksheets/sheet1.xml": "<worksheet"},
            ),
        ),
        ("cut off.xlsx", valid_workbook[: len(valid_workbook) // 2]),
        ("empty.xlsx", b""),
        ("sound.xlsx.bak", valid_workbook),
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table. IDs are shuffled and range from large negative to large positive values."""
    rng = random.Random(seed)
    pick = rng.choice

    def sample_ids(count: int) -> list[int]:
        return rng.sample(
            [
                base + n
                for base in (-(2**45), -9, 2**14 - 9, 2**60)
                for n in range(count)
            ],
            count,
        )

    def make_raw_finding() -> dict:
        targets = ";".join(
            pick(TARGET_TEMPLATES).format(pick(HOSTS)) for _ in range(rng.randrange(7))
        )
        return {
            "category": pick(CATEGORIES),
            "severity": pick(SEVERITIES),
            "issue_name": pick([*NAMES, None]),
            "affected_targets": pick([targets] * 8 + [None]),
            "status": pick(["Open", "in progress", "Open ", "false", "", None]),
            "impact": pick(["Major", "1", "", None]),
            "urgency": pick(["1", "1.5", None]),
            "issue_priority": pick(NUMBERS),
            "due_date": pick(DATES),
            "owner": pick(PEOPLE),
            "notes": pick(NOTES),
            "raw_load_time": pick(TIMESTAMPS),
            "assessment_id": pick([1, 1, 2, None, rng.randrange(60)]),
        }

    def make_tracking_fields(dates: list) -> dict:
        return {
            "level_of_effort": pick(["Low", "HIGH"] * 5 + [" Low ", "Huge", "", None]),
            "assigned_to": pick(PEOPLE),
            "notes": pick(NOTES),
            "exception": pick([None] * 12 + ["STIG", "org policy", "Whim", " ", ""]),
            "exception_notes": pick(["why", "🔒" * 255, " ", "", None]),
            "exception_proof": pick(["doc", "\t", None] * 5 + ["p" * 256]),
            "start_date": pick(dates),
            "end_date": pick(dates),
        }

    def make_report_row(dates: list) -> dict:
        return {
            "normalized_object": pick(["SQL01", "sql01", "SQL02", "SQL02 ", None]),
            "object_map_id": pick([2, 2, 3, 5, 9, 404]),
            "finding_name": pick(NAMES),
            "finding_category": pick(["Security", "SECURITY", "Ops", "Ops ", ""]),
            "risk_level": pick(SEVERITIES[:-1] + SEVERITIES[:6]),
            "impacted_objects": pick(["=1+1", "<a>&\x01_x0041_", None]),
            "fixed": pick(["Y", "y", "N", "N", "N", "n", "Y ", "", None]),
            "priority_rank": pick([0, 1, 100, 101, None, rng.randrange(300)]),
            "finding_object_id": pick([1, None, *rng.sample(range(150), 6)]),
            **make_tracking_fields(dates),
        }

    def make_staged_finding() -> dict:
        return make_report_row(TIMESTAMPS) | {
            pick(["object_map_id", "finding_name", "risk_level", *"abcdefg"]): None
        }

    snapshot_dates = [
        date(2025, 1, 31),
        date(2025, 2, 28),
        date(2025, 6, 30),
        date(2025, 7, 1),
    ]
    tracking_dates = [date(1900, 1, 1), date(2025, 1, 1), None]
    object_map = {
        5: "SQL01",
        2: "sql01",
        3: "SQL02",
        9: " SQL03",
        11: "SALESDB",
        12: "AB",
        40: "APPDBL",
        41: "X_1",
    }
    allowlist = [
        "sql01",
        "SQL01",
        "SQL02\xa0",
        "SQL03",
        "SQL11",
        "NEW-01",
        "SQLÉ1",
        "AB",
        "10",
        "UNKNOWN",
    ]
    feed_ids = [
        feed_id for feed_id in sample_ids(40) for _ in range(rng.randrange(1, 7))
    ]
    return {
        "raw_findings": [
            {"raw_finding_id": id, **make_raw_finding()} for id in sample_ids(400)
        ],
        "staged_findings": [
            {"stg_finding_id": id, **make_staged_finding()} for id in sample_ids(200)
        ],
        "prod_findings": [
            {"prod_finding_id": id, **make_report_row(TIMESTAMPS)}
            for id in sample_ids(300)
        ],
        "report_snapshots": [
            {
                "snapshot_row_id": id,
                "snapshot_date": pick(snapshot_dates),
                **make_report_row(tracking_dates),
            }
            for id in sample_ids(200)
        ],
        "tracking_feed": [
            {
                "feed_id": feed_id,
                "finding_object_id": pick(KEYS),
                **make_tracking_fields(DATES),
            }
            for feed_id in feed_ids
        ],
        "object_map": [
            {"object_map_id": id, "object_name": name}
            for id, name in object_map.items()
        ],
        "allowlist": [{"server_name": name} for name in [*allowlist, " ", "", None]],
        "workbooks": [
            {"workbook_id": id, "file_name": name, "file_bytes": content}
            for id, (name, content) in zip(sample_ids(20), workbooks())
        ],
        "csv_files": [
            {"file_id": id, "file_name": "../same name.csv", "file_bytes": content}
            for id, content in zip(sample_ids(30), CSV_FILES + CSV_FILES[:3])
        ],
        "report_pages": [
            {"page_id": id, "html": page} for id, page in zip(sample_ids(20), PAGES)
        ],
    }


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every dataset table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)
