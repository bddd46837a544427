"""Read an XLSX file's cell values as strings. Runs on executors, so it has no chartmill imports."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

# Exceptions that reading an empty, truncated, non-XLSX or password-protected file can raise.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
)

# Built-in date/time number format IDs and the column limit per sheet (ECMA-376).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_MAX_COLUMNS = 16384

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
# Matches the _xHHHH_ escape sequences used for characters XML cannot represent.
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x((?i:00[01][0-9A-F]|005F|FFF[EF]))_")

SheetRow = tuple[int, list[str | None]]


class Workbook:
    """An XLSX file reader. Any method may raise one of `CORRUPT_FILE_ERRORS` on a corrupt file."""

    def __init__(self, content: bytes) -> None:
        self._archive = ZipFile(io.BytesIO(content))
        workbook_path = dict(self._links("").values())["officeDocument"]
        self._book = self._part(workbook_path)
        self._parts = self._links(workbook_path)
        paths_by_type = dict(self._parts.values())
        self._strings = [
            _parse_rich_text(item)
            for item in self._part(paths_by_type.get("sharedStrings"))
        ]
        self._date_styles = _date_styles(self._part(paths_by_type.get("styles")))
        properties = self._book.iterfind("{*}workbookPr")
        uses_1904_epoch = any(
            prop.get("date1904") in ("1", "true") for prop in properties
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def sheets(self) -> Iterator[tuple[str, Iterator[SheetRow]]]:
        """Yield each sheet's name and its non-empty rows with row numbers, in workbook order."""
        if not self._book.tag.endswith("workbook"):
            raise ValueError("The file is a document of another kind.")
        for sheet in self._book.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            _, path = self._parts[attributes["id"]]
            yield attributes["name"], self._rows(path)

    def _rows(self, path: str) -> Iterator[SheetRow]:
        row_no = 0
        for _, row in ElementTree.iterparse(self._archive.open(path)):
            if not row.tag.endswith("}row"):
                continue
            namespace = row.tag.removesuffix("row")
            row_no = int(row.get("r", row_no + 1))
            cell_values, column = {}, 0
            for cell in row.findall(f"{namespace}c"):
                column = (
                    _column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
                )
                if text := self._cell_text(cell, namespace):
                    cell_values[column] = text
            row.clear()
            if not 0 < row_no < 2**31 or max(cell_values, default=0) > _MAX_COLUMNS:
                raise ValueError("A cell lies outside the sheet.")
            if cell_values:
                yield row_no, [
                    cell_values.get(column) for column in range(1, max(cell_values) + 1)
                ]

    def _cell_text(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(f"{namespace}is")))
        if not raw_value:
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value in ("1", "true") else "FALSE"
        if cell_type == "d" or (
            cell_type == "n" and cell.get("s", "0") in self._date_styles
        ):
            return self._date_text(raw_value, is_iso=cell_type == "d")
        return raw_value

    def _date_text(self, raw_value: str, is_iso: bool) -> str:
        """Format a date cell as a second-precision timestamp; return invalid values unchanged."""
        try:
            if is_iso:
                timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None)
            else:
                timestamp = self._epoch + timedelta(
                    seconds=math.floor(float(raw_value) * 86400 + 0.5)
                )
        except (OverflowError, ValueError):
            return raw_value
        return timestamp.isoformat(" ", "seconds")

    def _part(self, path: str | None) -> Element:
        return (
            ElementTree.fromstring(self._archive.read(path))
            if path
            else Element("absent")
        )

    def _links(self, path: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of the part at `path` to its (type, target path)."""
        directory, name = posixpath.split(path)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in self._part(posixpath.join(directory, "_rels", f"{name}.rels"))
        }


def _parse_rich_text(item: Element) -> str:
    """Concatenate a string item's rich text runs into plain text, skipping phonetic hints."""
    return "".join(
        (
            _unescape_characters(child.text or "")
            if child.tag.endswith("}t")
            else _parse_rich_text(child)
        )
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )


def _unescape_characters(text: str) -> str:
    return (
        _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date or time number format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            token in format_code for token in "ymdhs"
        )
    return {
        str(index)
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", "0")))
    }


def _column_number(letters: str) -> int:
    """Convert column letters to a one-based index (`C` is 3). An empty string returns 0."""
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number
