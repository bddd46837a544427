"""Write small XLSX files for the tests."""

from __future__ import annotations

import io
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Cell styles 1 and 2 are date formats; 3 is a number format containing date-like characters.
STYLES = rf"""<styleSheet {MAIN_XMLNS}>
<numFmts><numFmt numFmtId="164" formatCode="yyyy\-mm\-dd"/>
<numFmt numFmtId="165" formatCode='[Red]0.0 "days"\m'/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def text_rows_xml(rows: list[list[str | None]]) -> str:
    """Serialize rows to worksheet XML as inline strings, omitting cells that are None."""
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            f'<c r="{chr(ord("A") + i)}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for i, text in enumerate(cells)
            if text is not None
        )
        + "</row>"
        for row_no, cells in enumerate(rows, 1)
    )


def build_workbook(
    sheets: dict[str, str], shared_strings_xml: str = "", options: str = ""
) -> bytes:
    """Build an XLSX file from each sheet's row XML, numbering worksheet parts in reverse order."""
    targets = [f"/xl/worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{options}<sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(
            [("worksheet", target) for target in targets]
            + [("styles", "styles.xml"), ("sharedStrings", "sharedStrings.xml")]
        ),
        "xl/styles.xml": STYLES,
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{shared_strings_xml}</sst>",
    }
    for target, rows_xml in zip(targets, sheets.values()):
        parts[target[1:]] = (
            f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    return build_zip(parts)


def build_zip(parts: dict[str, str]) -> bytes:
    """Build an in-memory ZIP archive from a mapping of paths to text content."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def _links(relationships: list[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{entries}</Relationships>"
