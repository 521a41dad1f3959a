"""Builds small workbooks for tests, with features that the library's own writer never uses."""

import io
import zipfile
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import groupby
from xml.sax.saxutils import escape, quoteattr

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Styles 1 and 2 are date formats; 3 and 4 are number formats that could be mistaken for dates.
STYLES_XML = f"""<styleSheet xmlns="{MAIN_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="[$-409]d\\-mmm\\-yy"/><numFmt numFmtId="165" formatCode="0&quot; days&quot;"/>
<numFmt numFmtId="166" formatCode="[Red]0.0\\d"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/>
<xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs></styleSheet>"""


@dataclass
class RawCell:
    """A cell defined by its attributes and inner XML."""

    attributes: str
    inner: str = ""


@dataclass
class SheetSpec:
    """A worksheet. ``cells`` maps addresses to text, numbers or ``RawCell`` values; ``tables`` maps names to ranges."""

    name: str
    cells: Mapping[str, object] = field(default_factory=dict)
    state: str = "visible"
    tables: Mapping[str, str] = field(default_factory=dict)


def cells_from_rows(
    rows: list[list], top: int = 1, left: str = "A"
) -> dict[str, object]:
    """Convert rows to a mapping of cell address to value, skipping None values."""
    return {
        f"{chr(ord(left) + column_offset)}{row_number}": value
        for row_number, row in enumerate(rows, top)
        for column_offset, value in enumerate(row)
        if value is not None
    }


def build_workbook(
    *sheets: SheetSpec,
    title: str = "",
    author: str = "",
    parts: Mapping[str, str] | None = None,
) -> bytes:
    """Build an XLSX workbook with sheet files numbered in reverse tab order. ``parts`` overrides archive files."""
    shared_strings: list[str] = []
    files = {}
    sheets_xml = ""
    relationships = [
        ("styles", "styles.xml"),
        ("sharedStrings", "/xl/sharedStrings.xml"),
    ]
    for sheet_id, sheet in zip(range(len(sheets), 0, -1), sheets):
        sheets_xml += f'<sheet name={quoteattr(sheet.name)} state="{sheet.state}" sheetId="{sheet_id}" r:id="r{len(relationships)}"/>'
        relationships.append(("worksheet", f"worksheets/sheet{sheet_id}.xml"))
        files[f"xl/worksheets/sheet{sheet_id}.xml"] = _sheet_xml(
            sheet.cells, shared_strings
        )
        table_relationships = [
            ("table", f"../tables/{name}.xml") for name in sheet.tables
        ]
        files[f"xl/worksheets/_rels/sheet{sheet_id}.xml.rels"] = _relationships_xml(
            table_relationships
        )
        for name, cell_range in sheet.tables.items():
            files[f"xl/tables/{name}.xml"] = (
                f'<table xmlns="{MAIN_NS}" name="{name}" ref="{cell_range}"/>'
            )
    files |= {
        "_rels/.rels": _relationships_xml(
            [
                ("officeDocument", "xl/workbook.xml"),
                ("core-properties", "docProps/core.xml"),
            ]
        ),
        "docProps/core.xml": f'<p xmlns:dc="dc"><dc:title>{title}</dc:title><dc:creator>{author}</dc:creator></p>',
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(relationships),
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{"".join(shared_strings)}</sst>',
        **(parts or {}),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in files.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _relationships_xml(relationships: list[tuple[str, str]]) -> str:
    entries = (
        f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{PACKAGE_NS}">{"".join(entries)}</Relationships>'


def _sheet_xml(cells: Mapping[str, object], shared_strings: list[str]) -> str:
    def parse_row_number(address: str) -> int:
        return int("".join(filter(str.isdigit, address)))

    def render_cell(address: str) -> str:
        value = cells[address]
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value, {"\r": "&#13;"})}</t></si>'
            )
            value = RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{address}" {value.attributes}>{value.inner}</c>'

    addresses = sorted(
        cells, key=lambda address: (parse_row_number(address), len(address), address)
    )
    rows = (
        f'<row r="{row}">{"".join(map(render_cell, group))}</row>'
        for row, group in groupby(addresses, parse_row_number)
    )
    return f'<worksheet xmlns="{MAIN_NS}"><sheetData>{"".join(rows)}</sheetData></worksheet>'
