"""Naive pure-Python reference implementations of the library's Spark logic."""

from __future__ import annotations

from chartmill.functions.text import MISSING_TOKENS
from chartmill.layout import ENTITIES, get_column_aliases


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between `a` and `b`, in code points."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def split_record(line: str) -> list[str | None] | None:
    """Parse an RFC 4180 record character by character; return its fields, or None if malformed."""
    values, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            values[-1] += "" if char == '"' else char
        elif char == ",":
            values.append("")
            state = "start"
        elif char == '"' and state != "bare":
            values[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char in '"\r\n' or state == "closed":
            return None
        else:
            values[-1] += char
            state = "bare"
    return None if state == "quoted" else [value or None for value in values]


def components(edges) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    groups: list[set] = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return {node: min(group) for group in groups for node in group}


def load_workbook(
    sheets: list[tuple[str, list]],
) -> tuple[str, str | None, list[tuple]]:
    """Return a readable workbook's status, the failing entity if any, and its records if accepted."""
    rows_by_sheet = {name.strip(): rows for name, rows in sheets}
    errors = {"MISSING_SHEET": [], "HEADER_CLASH": [], "MISSING_COLUMN": []}
    records = []
    for entity in ENTITIES:
        rows = rows_by_sheet.get(entity.sheet, [])
        is_csv = all(len(row) == 1 for _, row in rows) and any(
            "," in row[0] for _, row in rows
        )
        rows = [
            (row_no, split_record(row[0]) if is_csv else row) for row_no, row in rows
        ]
        header = [(name or "").strip().lower() for name in (rows and rows[0][1]) or []]
        column_map = {
            column: next(
                (name for name in get_column_aliases(column) if name in header), None
            )
            for column in entity.columns
        }
        if entity.sheet not in rows_by_sheet:
            errors["MISSING_SHEET"].append(entity.name)
        if any(name and header.count(name) > 1 for name in header):
            errors["HEADER_CLASH"].append(entity.name)
        if not all(column_map[column] for column in entity.required):
            errors["MISSING_COLUMN"].append(entity.name)
        for row_no, row in rows[1:]:
            cells = {
                n: text
                for n, text in zip(header, row or [])
                if text not in MISSING_TOKENS
            }
            malformed = is_csv and len(row or []) != len(header)
            records.append(
                (entity.name, row_no, malformed, [*map(cells.get, column_map.values())])
            )
    for status, entities in errors.items():
        if entities:
            return status, entities[0], []
    return "ACCEPTED", None, records
