"""Package pre-rendered row XML as XLSX files. Runs on executors, so it has no chartmill imports."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

TEXT_OPEN = '<c t="inlineStr"><is><t xml:space="preserve">'
TEXT_CLOSE = "</t></is></c>"
DATE_STYLE = 1

# Minimal package parts for a single-sheet workbook (ECMA-376).
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">
        <Default Extension="rels"
                 ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
        </Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
        </Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>
        </Relationships>""",
    "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">
        <sheets><sheet name={{sheet}} sheetId="1" r:id="rId1"/></sheets>
        </workbook>""",
    "xl/styles.xml": f"""<styleSheet {_MAIN_XMLNS}>
        <fonts><font/></fonts><fills><fill/></fills><borders><border/></borders>
        <cellStyleXfs><xf/></cellStyleXfs>
        <cellXfs><xf/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs>
        </styleSheet>""",
}

# Characters XML cannot represent are escaped as _xHHHH_, as is a literal underscore that would
# otherwise start an escape sequence.
_ESCAPE_PATTERN = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")


def workbooks(
    sheet: str, header: Sequence[str], rows: Iterator[str], rows_per_file: int
) -> Iterator[tuple[int, bytes]]:
    """Build workbooks from the row XML in `rows`, yielding (row count, file bytes) for each."""
    header_xml = "".join(TEXT_OPEN + escape(name) + TEXT_CLOSE for name in header)
    for first_row in rows:
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, compresslevel=1) as archive:
            for path, text in _PARTS.items():
                archive.writestr(path, text.format(sheet=quoteattr(sheet)))
            sheet_part = archive.open("xl/worksheets/sheet1.xml", "w")
            with io.TextIOWrapper(sheet_part, "utf-8", newline="") as text:
                text.write(
                    f"<worksheet {_MAIN_XMLNS}><sheetData><row>{_escape_characters(header_xml)}</row>"
                )
                for row_count, row in enumerate(
                    chain([first_row], islice(rows, rows_per_file - 1)), 1
                ):
                    text.write(_escape_characters(row))
                text.write("</sheetData></worksheet>")
        yield row_count, buffer.getvalue()


def _escape_characters(xml: str) -> str:
    if xml.isprintable() and "_x" not in xml:
        return xml
    return _ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", xml)
