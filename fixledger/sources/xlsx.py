"""Low-level XLSX reader and writer for the ZIP archive and XML parts, which Spark cannot handle natively.

This code runs inside Spark tasks and does not interpret headers, ranges or findings.
"""

import math
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import batched, chain, islice
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Cell type for a value that is an unresolved index into the shared string table.
SHARED_STRING_INDEX = "string_number"

_CHUNK_BYTES = 1 << 16

# Built-in number formats for dates and times (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]|general', re.IGNORECASE
)

# Characters that are invalid in XML are escaped as _xHHHH_, as is an underscore that would start such a sequence.
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff_](?:(?<!_)|(?=x[0-9a-fA-F]{4}))"
)

_VISIBILITY = {"hidden": "Hidden", "veryHidden": "VeryHidden"}

# A cell's 1-based column, its type and its text.
Cell = tuple[int, str, str]


class Sheet(NamedTuple):
    """Worksheet metadata, including its 1-based index and the name and range of each named table."""

    index: int
    name: str
    visibility: str
    tables: list[tuple[str, str]]
    part: str


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based number, e.g. A to 1 and AA to 27."""
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def column_letters(number: int) -> str:
    """Convert a 1-based column number to letters, e.g. 1 to A and 27 to AA."""
    quotient, remainder = divmod(number - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


class Workbook:
    """Reader for a workbook in a seekable file. A corrupt file raises on construction or when its parts are read."""

    def __init__(self, file: BinaryIO):
        self._archive = zipfile.ZipFile(file)
        package = dict(self._links("").values())
        root = self._xml(package["officeDocument"])
        rels = self._links(package["officeDocument"])
        parts = dict(rels.values())
        self._ns = root.tag.removesuffix("workbook")
        self._string_part = parts.get("sharedStrings")
        self._strings: list[str] = []
        self._has_text = bytearray()
        self._date_styles = self._find_date_styles(self._xml(parts.get("styles")))
        properties = self._xml(package.get("core-properties"))
        self.title = properties.findtext("{*}title") or None
        self.author = properties.findtext("{*}creator") or None
        self.sheets = [
            self._sheet(index, element, rels)
            for index, element in enumerate(root.find("{*}sheets"), 1)
        ]

    def strings(self) -> Iterator[str]:
        """Iterate over the shared strings, which cells reference by 0-based index."""
        return map(
            self._text,
            self._children(self._string_part, "*", "si") if self._string_part else (),
        )

    def load_strings(self, max_bytes: int) -> bool:
        """Load the shared strings for ``rows``. Above ``max_bytes``, return False and leave cells as string indexes."""
        if (
            self._string_part
            and self._archive.getinfo(self._string_part).file_size > max_bytes
        ):
            self._has_text = bytearray(map(bool, self.strings()))
            return False
        self._strings = list(self.strings())
        return True

    def rows(self, sheet: Sheet) -> Iterator[tuple[int, list[Cell]]]:
        """Yield the row number and non-empty cells of every row from 1 to the last non-empty row."""
        row_number = last_yielded_row = 0
        for row in self._children(sheet.part, f"*/{self._ns}sheetData", "row"):
            row_number, column, cells = int(row.get("r", row_number + 1)), 0, []
            for cell in row.findall(self._ns + "c"):
                address = cell.get("r")
                column = (
                    column_number(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                cell_type, text = self._value(cell)
                if text:
                    cells.append((column, cell_type, text))
            if not cells:
                continue
            valid_columns = {cell[0] for cell in cells if 0 < cell[0] <= MAX_COLUMNS}
            if not last_yielded_row < row_number <= MAX_ROWS or len(
                valid_columns
            ) < len(cells):
                raise ValueError(
                    f"row {row_number} or one of its cells is out of place"
                )
            yield from (
                (blank_row, []) for blank_row in range(last_yielded_row + 1, row_number)
            )
            yield row_number, sorted(cells)
            last_yielded_row = row_number

    def verify(self, sheet: Sheet) -> None:
        """Check that a sheet's XML is well-formed. This is much faster than reading its cells."""
        with self._archive.open(sheet.part) as stream:
            expat.ParserCreate().ParseFile(stream)

    def _xml(self, part: str | None) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part) if part else "<absent/>")

    def _children(
        self, part: str, parent_path: str, tag: str
    ) -> Iterator[ElementTree.Element]:
        """Yield an element's ``tag`` children, parsing incrementally and dropping completed ones to bound memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)

        def pop_children(end: int | None) -> list[ElementTree.Element]:
            if (parent := document.find(parent_path)) is None:
                return []
            completed = [child for child in parent[:end] if child.tag == self._ns + tag]
            del parent[:end]
            return completed

        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                yield from pop_children(-1)
        parser.close()
        yield from pop_children(None)

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target of each of a part's relationships, keyed by relationship ID."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        return {
            rel.get("Id"): (
                posixpath.basename(rel.get("Type")),
                posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
                    "/"
                ),
            )
            for rel in self._xml(
                rels_path if rels_path in self._archive.NameToInfo else None
            )
        }

    def _sheet(
        self, index: int, element: ElementTree.Element, rels: dict[str, tuple[str, str]]
    ) -> Sheet:
        [part] = [
            rels[value][1] for key, value in element.items() if key.endswith("}id")
        ]
        tables = [
            self._xml(target)
            for rel_type, target in self._links(part).values()
            if rel_type == "table"
        ]
        ranges = [
            (table.get("displayName") or table.attrib["name"], table.attrib["ref"])
            for table in tables
        ]
        return Sheet(
            index,
            element.attrib["name"],
            _VISIBILITY.get(element.get("state"), "Visible"),
            ranges,
            part,
        )

    @staticmethod
    def _find_date_styles(styles: ElementTree.Element) -> set[str]:
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date[int(custom_format.get("numFmtId"))] = any(
                letter in "ymdhs" for letter in format_code.lower()
            )
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date.get(format_id)
        }

    def _text(self, element: ElementTree.Element) -> str:
        """Extract plain and rich text, excluding phonetic guides."""
        runs = (element, *element.findall(self._ns + "r"))
        text = "".join([run.findtext(self._ns + "t", "") for run in runs])
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _value(self, cell: ElementTree.Element) -> tuple[str, str | None]:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(self._ns + "v")
        if cell_type == "inlineStr":
            return "text", "".join(map(self._text, cell.findall(self._ns + "is")))
        if not raw_value or cell_type == "str":
            return "text", raw_value
        if cell_type == "s" and self._has_text:
            return SHARED_STRING_INDEX, (
                str(int(raw_value)) if self._has_text[int(raw_value)] else None
            )
        if cell_type == "s":
            return "text", self._strings[int(raw_value)]
        if cell_type == "b":
            return "boolean", str(raw_value in ("1", "true"))
        if cell_type == "e":
            return "error", raw_value
        if cell_type == "d":
            return "date", datetime.fromisoformat(raw_value).replace(
                tzinfo=None
            ).isoformat(" ", "seconds")
        if cell.get("s", "0") not in self._date_styles:
            return "number", raw_value
        try:
            return "date", str(
                datetime(1899, 12, 30)
                + timedelta(seconds=math.floor(float(raw_value) * 86_400 + 0.5))
            )
        except OverflowError:
            return "number", raw_value


# Style indexes that ``write_workbook`` defines for date and datetime cells.
DATE_STYLE, TIME_STYLE = 1, 2

_ROWS_PER_CHUNK = 20_000
_SCHEMAS_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMAS_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMAS_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMAS_URL}/package/2006/content-types">
        <Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Default Extension="xml" ContentType="application/xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
    </Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMAS_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
    </Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
        <sheets><sheet name={{sheet_name}} sheetId="1" r:id="rId1"/></sheets>
    </workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMAS_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>
    </Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NS}">
        <fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>
        <fills><fill><patternFill patternType="none"/></fill></fills>
        <borders><border/></borders>
        <cellStyleXfs><xf/></cellStyleXfs>
        <cellXfs>
            <xf numFmtId="0"/>
            <xf numFmtId="14" applyNumberFormat="1"/>
            <xf numFmtId="22" applyNumberFormat="1"/>
        </cellXfs>
    </styleSheet>""",
}


def write_workbook(file: BinaryIO, rows: Iterable[bytes], sheet_name: str) -> None:
    """Write serialized ``<row>`` elements to a single-sheet workbook."""
    chunks = map(b"".join, batched(rows, _ROWS_PER_CHUNK))
    first_chunks = list(islice(chunks, 2))
    # Older programs cannot open ZIP64, so use it only when the sheet might exceed the standard ZIP size limit.
    use_zip64 = (
        len(first_chunks) > 1 or sum(map(len, first_chunks)) > zipfile.ZIP64_LIMIT // 8
    )
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _FIXED_PARTS.items():
            archive.writestr(
                zipfile.ZipInfo(name), xml.format(sheet_name=quoteattr(sheet_name))
            )
        with archive.open(
            "xl/worksheets/sheet1.xml", "w", force_zip64=use_zip64
        ) as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
            for chunk in chain(first_chunks, chunks):
                sheet.write(
                    _NEEDS_ESCAPE.sub(
                        lambda match: f"_x{ord(match[0]):04X}_", chunk.decode()
                    ).encode()
                )
            sheet.write(b"</sheetData></worksheet>")
