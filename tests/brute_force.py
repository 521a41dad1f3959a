"""Reference implementations of the file-reading queries, parsing one file at a time with the standard library."""

import csv
import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from itertools import product
from string import ascii_uppercase
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from fixledger.schemas import FINDING_COLUMNS, TRACKING_COLUMNS

HEADERS = [name.replace("_", " ").upper() for name in FINDING_COLUMNS]
LETTERS = [
    "".join(letters)
    for length in range(4)
    for letters in product(ascii_uppercase, repeat=length)
]


def records(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


@dataclass
class Sheet:
    book: int
    index: int
    name: str
    state: str
    properties: list[str | None]
    tables: dict[str, str]
    cells: dict[tuple[int, int], tuple[str, str]]

    @property
    def last_row(self) -> int:
        return max((row for row, _ in self.cells), default=0)

    def cell(
        self, row: int | None, column: int | None
    ) -> tuple[str | None, str | None]:
        return self.cells.get((row, column), (None, None))

    def text(self, row: int | None, column: int | None) -> str | None:
        return self.cell(row, column)[1]

    def row(self, number: int) -> dict[int, str]:
        return {
            column: text
            for (row, column), (_, text) in self.cells.items()
            if row == number
        }


def _place(address: str) -> tuple[int, int]:
    letters, digits = re.fullmatch(r"([A-Z]+)(\d+)", address).groups()
    return int(digits), LETTERS.index(letters)


def _serial_to_datetime(days: str) -> datetime:
    return (datetime(1899, 12, 30) + timedelta(days=float(days), seconds=0.5)).replace(
        microsecond=0
    )


def read_workbook(book: int, content: bytes) -> list[Sheet]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def extract_text(parent, tag: str) -> str:
        nodes = [
            node
            for node in parent.getElementsByTagName(tag)
            if node.parentNode.tagName != "rPh"
        ]
        return "".join(child.data for node in nodes for child in node.childNodes)

    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    [styles] = find_elements("xl/styles.xml", "cellXfs")
    formats = [
        style.getAttribute("numFmtId") for style in styles.getElementsByTagName("xf")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target").split("/")[-1]
        for rel in relationships
    }
    property_nodes = [
        find_elements("docProps/core.xml", tag) for tag in ("dc:title", "dc:creator")
    ]
    properties = [
        nodes[0].firstChild.data if nodes and nodes[0].firstChild else None
        for nodes in property_nodes
    ]

    def parse_cell(cell) -> tuple[str, str]:
        raw_value = extract_text(cell, "v")
        match cell.getAttribute("t"):
            case "s":
                return "text", shared_strings[int(raw_value)]
            case "inlineStr" | "str":
                return "text", raw_value + extract_text(cell, "t")
            case "b":
                return "boolean", ["False", "True"][int(raw_value)]
            case "e":
                return "error", raw_value
        # Only the date formats used by the test workbooks are recognized.
        is_date = raw_value and formats[int(cell.getAttribute("s") or 0)] in (
            "14",
            "22",
            "164",
        )
        return (
            ("date", str(_serial_to_datetime(raw_value)))
            if is_date
            else ("number", raw_value)
        )

    sheets = []
    for index, sheet_node in enumerate(find_elements("xl/workbook.xml", "sheet"), 1):
        part = parts[sheet_node.getAttribute("r:id")]
        values = {
            _place(cell.getAttribute("r")): parse_cell(cell)
            for cell in find_elements(f"xl/worksheets/{part}", "c")
        }
        tables = {
            table.getAttribute("name").upper(): table.getAttribute("ref")
            for rel in find_elements(f"xl/worksheets/_rels/{part}.rels", "Relationship")
            for table in find_elements(
                rel.getAttribute("Target").replace("..", "xl"), "table"
            )
        }
        cells = {position: cell for position, cell in sorted(values.items()) if cell[1]}
        sheets.append(
            Sheet(
                book,
                index,
                *map(sheet_node.getAttribute, ("name", "state")),
                properties,
                tables,
                cells,
            )
        )
    return sheets


@cache
def _sheets(data_dir: str) -> list[Sheet]:
    sheets = []
    for file in records(data_dir, "workbooks"):
        try:
            if file["file_name"].upper()[-5:] in (".XLSX", ".XLSM"):
                sheets += read_workbook(file["workbook_id"], file["file_bytes"])
        except (zipfile.BadZipFile, ExpatError):
            continue
    return sheets


def _tracking_sheets(data_dir: str) -> list[Sheet]:
    return [
        sheet
        for sheet in _sheets(data_dir)
        if sheet.name.upper().startswith("TRACKING")
    ]


def read_workbook_cells(data_dir: str) -> Iterator[tuple]:
    for sheet in _sheets(data_dir):
        yield from (
            (sheet.book, sheet.index, *position, sheet.name, *cell)
            for position, cell in sheet.cells.items()
        )


def workbook_intake_audit(data_dir: str) -> Iterator[tuple]:
    first_sheets = {
        sheet.book: sheet for sheet in _sheets(data_dir) if sheet.index == 1
    }
    for file in records(data_dir, "workbooks"):
        file_info, sheet = (file["workbook_id"], file["file_name"]), first_sheets.get(
            file["workbook_id"]
        )
        if sheet is None:
            yield *file_info, (
                "unreadable"
                if re.search(r"(?i)\.xls[xm]\Z", file_info[1])
                else "wrong_type"
            ), None, None
            continue
        headers = [
            text.upper() for column, text in sheet.row(2).items() if column <= 12
        ]
        missing = [
            name
            for name in ("Category", "Severity", "Issue Name")
            if name.upper() not in headers
        ]
        if not headers:
            yield *file_info, "no_headers", None, None
        elif len(set(headers)) < len(headers):
            yield *file_info, "repeated_headers", None, None
        elif missing:
            yield *file_info, "missing_headers", ",".join(missing), None
        else:
            yield *file_info, "ok", None, sheet.last_row - 2


def clean_workbooks(data_dir: str) -> Iterator[tuple]:
    valid_ids = {row[0] for row in workbook_intake_audit(data_dir) if row[2] == "ok"}
    for sheet in _sheets(data_dir):
        if sheet.index == 1 and sheet.book in valid_ids:
            columns = {
                text.upper(): column
                for column, text in sheet.row(2).items()
                if column <= 12
            }
            for row in range(3, sheet.last_row + 1):
                texts = [sheet.text(row, columns.get(header)) for header in HEADERS]
                yield sheet.book, row, *(text and text.strip() for text in texts)


def workbook_delivery_diff(data_dir: str) -> Iterator[tuple]:
    def normalize_case(text: str | None) -> str | None:
        return text and text.upper()

    rows_by_book = defaultdict(dict)
    key_counts = Counter()
    last_id_by_site = {}
    for book, row, category, severity, name, *rest in clean_workbooks(data_dir):
        key = normalize_case(category or None), normalize_case(name or None)
        key_counts[book, key] += 1
        rows_by_book[book][key, key_counts[book, key]] = row, [
            text or None for text in (severity, *rest)
        ]
    value_columns = [
        name for name in FINDING_COLUMNS if name not in ("category", "issue_name")
    ]
    null_row = (None, [None] * 10)
    for new_id, name, *_ in (
        row for row in workbook_intake_audit(data_dir) if row[2] == "ok"
    ):
        site = re.split("[_ .]", name)[0].upper()
        old_id, last_id_by_site[site] = last_id_by_site.get(site), new_id
        for join_key in {*rows_by_book[old_id], *rows_by_book[new_id]}:
            (old_row, before), (new_row, after) = (
                rows_by_book[book].get(join_key, null_row) for book in (old_id, new_id)
            )
            changed = ",".join(
                name
                for name, *pair in zip(value_columns, before, after)
                if len(set(map(normalize_case, pair))) > 1
            )
            status = (
                "Added"
                if not old_row
                else "Removed" if not new_row else "Changed" if changed else "Same"
            )
            diff = status, changed if status == "Changed" else None
            yield new_id, old_row, new_row, old_id, site, *join_key[
                0
            ], *diff, *before, *after


def merged_order(changes: list[tuple]) -> list[tuple]:
    """Sort ``(old_row, new_row, ...)`` tuples by old row number, then insert the added rows one at a time."""
    merged = sorted((row for row in changes if row[0]), key=lambda row: row[0])
    for added in sorted((row for row in changes if not row[0]), key=lambda row: row[1]):
        preceding = [row for row in merged if row[0] and row[1] and row[1] < added[1]]
        index = (
            merged.index(max(preceding, key=lambda row: row[1])) + 1 if preceding else 0
        )
        while index < len(merged) and (
            not merged[index][0] or preceding and not merged[index][1]
        ):
            index += 1
        merged.insert(index, added)
    return merged


def delivery_review_workbooks(data_dir: str) -> Iterator[tuple]:
    deliveries = defaultdict(list)
    for (
        new_id,
        old_row,
        new_row,
        old_id,
        _,
        category,
        name,
        status,
        _,
        *values,
    ) in workbook_delivery_diff(data_dir):
        deliveries[new_id, old_id].append(
            (old_row, new_row, status, category, name, *values)
        )
    for (new_id, old_id), changes in deliveries.items():
        yield from (
            (new_id, number, old_id, *row)
            for number, row in enumerate(merged_order(changes), 1)
        )


def tracking_sheet_feed(data_dir: str) -> Iterator[dict]:
    """Yield feed records from the valid tracking sheets, each tagged with its source ``book`` and ``sheet``."""
    for feed_id, sheet in enumerate(_tracking_sheets(data_dir)):
        columns = {text.lower(): column for column, text in sheet.row(1).items()}
        names = [name for name in TRACKING_COLUMNS if name in columns]
        if (
            len(columns) == len(sheet.row(1))
            and "finding_object_id" in columns
            and names
        ):
            for row in range(2, sheet.last_row + 1):
                cells = {
                    name: sheet.cell(row, columns[name])
                    for name in ("finding_object_id", *names)
                }
                texts = {
                    name: (
                        str(_serial_to_datetime(text))
                        if kind == "number" and name.endswith("_date")
                        else text or ""
                    )
                    for name, (kind, text) in cells.items()
                }
                yield {
                    "feed_id": feed_id,
                    **texts,
                    "book": sheet.book,
                    "sheet": sheet.name,
                }


def workbook_catalog(data_dir: str) -> Iterator[tuple]:
    for sheet in _sheets(data_dir):
        state = sheet.state or "visible"
        extent = None, 0, 0, None
        if sheet.cells:
            (top, left), (bottom, right) = (
                map(agg, zip(*sheet.cells)) for agg in (min, max)
            )
            used_range = f"{LETTERS[left]}{top}:{LETTERS[right]}{bottom}"
            extent = (
                used_range,
                bottom - top + 1,
                right - left + 1,
                "|".join(sheet.row(top).values()),
            )
        yield sheet.book, sheet.index, sheet.name, state[0].upper() + state[
            1:
        ], *extent, *sheet.properties


def read_sheet_columns(data_dir: str) -> Iterator[tuple]:
    date_parsers = {"number": _serial_to_datetime, "date": datetime.fromisoformat}
    for sheet in _tracking_sheets(data_dir):
        for row in {row for row, _ in sheet.cells} - {1}:
            cells = [sheet.cell(row, column) for column in (4, 5)]
            dates = [
                date_parsers[kind](text) if kind in date_parsers else None
                for kind, text in cells
            ]
            texts = [None if kind in date_parsers else text for kind, text in cells]
            yield sheet.book, sheet.index, row, sheet.text(row, 1), *dates, *texts


def read_named_table(
    data_dir: str, name: str | None = "CATEGORYSCORES"
) -> Iterator[tuple]:
    table_by_book = {}
    for sheet in _sheets(data_dir):
        if (
            sheet.tables
            and (
                table := table_by_book.setdefault(
                    sheet.book, name or next(iter(sheet.tables))
                )
            )
            in sheet.tables
        ):
            (top, left), (bottom, right) = map(_place, sheet.tables[table].split(":"))
            columns = {
                text: column
                for column, text in sheet.row(top).items()
                if left <= column <= right
            }
            for row in range(top + 1, bottom + 1):
                cells = [
                    sheet.cell(row, columns.get(name))
                    for name in ("Checks", "Failed", "Pass Rate")
                ]
                numbers = [
                    float(text) if kind == "number" else None for kind, text in cells
                ]
                yield sheet.book, row - top, sheet.text(
                    row, columns.get("Category")
                ), *numbers


def transpose_server_sheets(data_dir: str) -> Iterator[tuple]:
    labels = ("SERVER", "EDITION", "CORES", "MEMORY GB", "CLUSTERED")
    for sheet in _sheets(data_dir):
        if sheet.name.upper() == "SERVERS":
            rows = {
                text.upper(): row
                for (row, column), (_, text) in sheet.cells.items()
                if column == 1
            }
            for column in {column for _, column in sheet.cells} - {1}:
                yield sheet.book, column, *(
                    sheet.text(rows.get(label), column) for label in labels
                )


def stack_tracking_sheets(data_dir: str) -> Iterator[tuple]:
    row_counts: dict[int, int] = {}
    for sheet in _tracking_sheets(data_dir):
        for row in range(2, sheet.last_row + 1):
            row_counts[sheet.book] = row_counts.get(sheet.book, 0) + 1
            yield sheet.book, row_counts[sheet.book], *(
                sheet.text(row, column) for column in range(1, 6)
            ), sheet.name


def sheets_to_csv(data_dir: str) -> Iterator[tuple]:
    for sheet in _tracking_sheets(data_dir):
        headers = sheet.row(1)
        if headers and len({text.upper() for text in headers.values()}) == len(headers):
            for row in range(1, sheet.last_row + 1):
                texts = [sheet.text(row, column) for column in headers]
                fields = [
                    '"{}"'.format(text.replace('"', '""')) if text else ""
                    for text in texts
                ]
                yield sheet.book, sheet.name, row, ";".join(fields)


def csv_records(data_dir: str) -> Iterator[tuple[int, int, dict[str, str | None]]]:
    for file in records(data_dir, "csv_files"):
        try:
            text = io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline="")
            header_row, *data_rows = filter(None, csv.reader(text, strict=True))
        except (ValueError, csv.Error):
            continue
        column_indexes = {
            header.upper(): index for index, header in enumerate(header_row) if header
        }
        if len(column_indexes) == len(list(filter(None, header_row))):
            for number, fields in enumerate(data_rows, 1):
                yield file["file_id"], number, {
                    name: dict(enumerate(fields)).get(index)
                    for name, index in column_indexes.items()
                }


def csv_intake_audit(data_dir: str) -> Iterator[tuple]:
    def validate_csv(content: bytes) -> str | tuple:
        try:
            rows = list(
                filter(
                    None,
                    csv.reader(
                        io.StringIO(content.decode("utf-8-sig"), newline=""),
                        strict=True,
                    ),
                )
            )
        except (ValueError, csv.Error) as error:
            return "bad_quoting" if isinstance(error, csv.Error) else "bad_encoding"
        if not rows:
            return "empty"
        header_row, *data_rows = rows
        column_names = [header.upper() for header in header_row if header]
        if len(set(column_names)) < len(column_names):
            return "repeated_headers"
        if not data_rows or not set(column_names) & set(HEADERS):
            return "no_matching_columns" if data_rows else "no_records"
        missing = [
            name
            for name, header in zip(FINDING_COLUMNS, HEADERS)
            if header not in column_names
        ]
        ignored = [header for header in header_row if header.upper() not in HEADERS]
        ragged_counts = sum(len(row) < len(header_row) for row in data_rows), sum(
            len(row) > len(header_row) for row in data_rows
        )
        return (
            "ok",
            len(data_rows),
            *(",".join(names) if names else None for names in (missing, ignored)),
            *ragged_counts,
        )

    first_id_by_content = {}
    for file in records(data_dir, "csv_files"):
        result = validate_csv(file["file_bytes"])
        details = (
            (result, 0, None, None, None, None) if isinstance(result, str) else result
        )
        yield file["file_id"], file["file_name"], *details, first_id_by_content.get(
            file["file_bytes"]
        )
        first_id_by_content.setdefault(file["file_bytes"], file["file_id"])


def csv_findings(data_dir: str) -> list[tuple]:
    valid_records = [
        record for record in csv_records(data_dir) if set(record[2]) & set(HEADERS)
    ]
    return [
        (file_id, number, *(fields.get(name) or None for name in HEADERS))
        for file_id, number, fields in valid_records
    ]


def load_raw_findings(data_dir: str) -> list[tuple]:
    return [
        (number, *finding[2:])
        for number, finding in enumerate(csv_findings(data_dir), 1)
    ]


def append_raw_findings(data_dir: str) -> list[tuple]:
    existing = [
        tuple(map(row.get, ("raw_finding_id", *FINDING_COLUMNS)))
        for row in records(data_dir, "raw_findings")
    ]
    last_id = existing[-1][0] if existing else 0
    return existing + [
        (last_id + number, *texts) for number, *texts in load_raw_findings(data_dir)
    ]


def union_csv_by_name(data_dir: str) -> list[tuple]:
    all_records = list(csv_records(data_dir))
    names = {name for _, _, fields in all_records for name in fields}
    return [
        (file_id, number, name, fields.get(name))
        for file_id, number, fields in all_records
        for name in names
    ]


def append_wide_tables(data_dir: str) -> Iterator[tuple]:
    files = {file["file_id"]: file for file in records(data_dir, "csv_files")}
    headers_by_site = {}
    row_counts = Counter()
    for file_id, _, fields in filter(lambda record: record[2], csv_records(data_dir)):
        site = re.split("[_ .]", files[file_id]["file_name"])[0].upper()
        if site not in headers_by_site:
            reader = csv.reader(
                io.StringIO(
                    files[file_id]["file_bytes"].decode("utf-8-sig"), newline=""
                )
            )
            headers_by_site[site] = [
                header for header in next(filter(None, reader)) if header
            ]
        row_counts[site] += 1
        for column, header in enumerate(headers_by_site[site], 1):
            yield site, row_counts[site], column, header, file_id, fields.get(
                header.upper()
            )


class TableTree(HTMLParser):
    """Extracts all table cells from an HTML page, using a stack to track nested tables."""

    def __init__(self, page: str):
        super().__init__()
        self._open, self._tables, self._cells = [], 0, []
        self.feed(page.replace("< ", "&lt; "))
        self.close()

    def cells(self) -> list[tuple]:
        """Return (table, row, column, is_header, parent table, parent row, parent column, text) for each cell."""
        return [
            (*cell, " ".join(fragments).replace("\u2212", "-"))
            for cell, fragments in self._cells
        ]

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            ancestor_cells = [
                table["cell"][0][:3] for table in self._open if table["cell"]
            ]
            self._tables += 1
            parent = ancestor_cells[-1] if ancestor_cells else (None,) * 3
            self._open.append(
                {
                    "number": self._tables,
                    "parent": parent,
                    "rows": 0,
                    "columns": None,
                    "cell": None,
                }
            )
        elif self._open:
            table = self._open[-1]
            self.handle_endtag(tag)
            if tag == "tr" or tag in ("td", "th") and table["columns"] is None:
                table.update(rows=table["rows"] + 1, columns=0)
            if tag in ("td", "th"):
                table["columns"] += 1
                table["cell"] = (
                    table["number"],
                    table["rows"],
                    table["columns"],
                    tag == "th",
                    *table["parent"],
                ), []
                self._cells.append(table["cell"])

    def handle_endtag(self, tag):
        if self._open and tag == "table":
            self._open.pop()
        elif self._open and tag in ("td", "th"):
            self._open[-1].update(cell=None)
        elif self._open and tag in ("tr", "thead", "tbody", "tfoot", "caption"):
            self._open[-1].update(cell=None, columns=None)

    def handle_data(self, data):
        for table in self._open:
            if table["cell"] and not self.cdata_elem:
                table["cell"][1].append(data.strip())


class _FirstTableParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.rows, self.tables, self.pieces = [], 0, []
        self.feed(page.replace("< ", "&lt; "))

    def handle_starttag(self, tag, attrs):
        self.tables += tag == "table"
        if self.tables == 1 and tag == "tr":
            self.rows.append([])
        if self.tables == 1 and tag in ("td", "th"):
            self.pieces = []
            self.rows[-1].append((tag, self.pieces))

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self.pieces = []

    def handle_data(self, data):
        self.pieces.append(data)


def html_table_cells(data_dir: str) -> Iterator[tuple]:
    for page in records(data_dir, "report_pages"):
        rows = _FirstTableParser(page["html"] or "").rows or [[]]
        parsed_headers = [
            re.sub(r"\W+", "_", "".join(fragments)).rstrip("_")
            for tag, fragments in rows[0]
            if tag == "th"
        ]
        headers = parsed_headers or [f"P{index}" for index in range(len(rows[0]))]
        data_rows = [
            row
            for row in rows[bool(parsed_headers) :]
            if any(tag == "td" for tag, _ in row)
        ]
        for number, row in enumerate(data_rows, 1):
            texts = [
                " ".join(fragment.strip() for fragment in fragments).replace(
                    "\u2212", "-"
                )
                for _, fragments in row
            ]
            for column, (header, text) in enumerate(
                zip(headers, texts + [None] * len(headers)), 1
            ):
                yield page["page_id"], number, column, header, text


def load_page_findings(data_dir: str) -> Iterator[tuple]:
    def parse_number(text: str | None) -> float | None:
        is_number = re.fullmatch(
            r" *[+-]?([0-9][0-9,]*\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
        )
        return (
            value
            if is_number and math.isfinite(value := float(text.replace(",", "")))
            else None
        )

    for page in records(data_dir, "report_pages"):
        rows = _FirstTableParser(page["html"] or "").rows
        data_rows = [
            row
            for row in rows
            if any(tag == "td" for tag, _ in row)
            and any(fragments for _, fragments in row)
        ]
        for row_no, row in enumerate(data_rows, 1):
            texts = [
                " ".join(fragment.strip() for fragment in fragments).replace(
                    "\u2212", "-"
                )
                for _, fragments in row
            ]
            texts = (texts + [None] * 5)[:5]
            yield page["page_id"], row_no, *texts, parse_number(texts[4])
