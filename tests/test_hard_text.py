"""Fuzz queries with random and very long strings to expose regex gaps and superlinear runtime.

All test data is synthetic.
"""

import csv
import io
import random

import pytest

from fixledger.queries import sql
from fixledger.queries.catalog import all_queries
from tests import brute_force
from tests.awkward_data import write_data_folder
from tests.support import assert_same_rows, connect_duckdb, collect_rows
from tests.workbook_builder import SheetSpec, build_workbook, cells_from_rows

TARGET_PARTS = [
    *'aB1-_ \t\xa0"":::\\\\..;',
    "db",
    "abc",
    "none",
    "file",
    "C:",
    ".corp.example",
    "é",
]
NUMBER_PARTS = [*"0015599.,e-+$() "]
DATE_PARTS = [
    "2024",
    "2024-02-",
    "2/",
    "12/",
    "29",
    "30",
    "1",
    "-",
    "/",
    " ",
    "T",
    "23:59",
    ":00",
    "feb ",
    ", ",
]
LONG_TEXT_LENGTH = 30_000


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = random.Random(11)

    def fuzz(parts) -> str:
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    raw = [
        {
            "affected_targets": fuzz(TARGET_PARTS),
            "issue_priority": fuzz(NUMBER_PARTS),
            "due_date": fuzz(DATE_PARTS),
        }
        for _ in range(40_000)
    ]
    raw += [
        dict.fromkeys(raw[0], f"1{token * LONG_TEXT_LENGTH}x")
        for token in ("1", " ", '"', ":", "1,")
    ]
    raw.append(
        {
            "affected_targets": ";".join(
                f"h{n % 20_000}" for n in range(LONG_TEXT_LENGTH)
            )
        }
    )

    csv_buffer = io.StringIO()
    records = [
        [fuzz([*'a,""\r\n\\ é']) for _ in range(rng.randrange(4))]
        for _ in range(3 * LONG_TEXT_LENGTH)
    ]
    csv.writer(csv_buffer).writerows(
        [["Notes", "Owner"], *records, ['a"\n' * LONG_TEXT_LENGTH]]
    )
    rows = (
        "<tr><td>a<br>b</td><td x='>'>&amp;</td></tr>" * 5_000
        + f"<tr><td>{'<b>x</b>' * LONG_TEXT_LENGTH}</td></tr>"
    )
    workbook = build_workbook(
        SheetSpec("Long", cells_from_rows([[f"text {n}", n] for n in range(5_000)]))
    )
    tables = {
        "raw_findings": [
            {
                "raw_finding_id": id,
                "assessment_id": id % 500,
                "category": "a;A;b",
                **row,
            }
            for id, row in enumerate(raw)
        ],
        "object_map": [
            {"object_map_id": id, "object_name": name}
            for id, name in enumerate(["abc", "H77", "ABCA"])
        ],
        "allowlist": [{"server_name": name} for name in ("abc", "A", "H77")],
        "csv_files": [
            {
                "file_id": 1,
                "file_name": "long.csv",
                "file_bytes": csv_buffer.getvalue().encode(),
            }
        ],
        "report_pages": [
            {
                "page_id": 1,
                "html": f"<!-- {'filler ' * 400_000} --><table>{rows}</table>",
            }
        ],
        "workbooks": [
            {"workbook_id": 1, "file_name": "long.xlsx", "file_bytes": workbook}
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("hard-text"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "discover_hosts",
        "explode_findings",
        "rejected_targets",
        "suggest_host_matches",
        "type_raw_fields",
        "infer_column_types",
        "validate_rules",
        "format_values",
    ],
)
def test_query_matches_sql_reference(spark, folder, name):
    assert_same_rows(
        collect_rows(all_queries()[name](spark, folder)),
        connect_duckdb(folder).sql(sql.render_statement(name)).fetchall(),
    )


@pytest.mark.parametrize(
    "name", ["union_csv_by_name", "html_table_cells", "read_workbook_cells"]
)
def test_query_matches_brute_force_reference(spark, folder, name):
    assert_same_rows(
        collect_rows(all_queries()[name](spark, folder)),
        getattr(brute_force, name)(folder),
    )
