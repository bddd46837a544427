"""DuckDB SQL reference implementations of the jobs, used as a readable, independent cross-check.

Each `.sql` file in the package is one SELECT over the input tables. A `-- needs:` line lists the
other files that it uses as tables, and `$name(column)` expands to one of the `SNIPPETS`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from chartmill.functions.text import MISSING_TOKENS

_SPACE = r"[\t-\r\x{{85}}\p{{Z}}]"
_STRIP = f"regexp_replace({{0}}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
# DuckDB maps case one code point at a time, so the sharp s must be expanded explicitly.
_UPPER = "upper(replace({0}, 'ß', 'SS'))"
_CSV_FIELD = r'"(?:[^"]|"")*"|[^",\r\n]*'

SNIPPETS = {
    "present": f"CASE WHEN {{0}} NOT IN {MISSING_TOKENS} THEN {{0}} END",
    "strip": _STRIP,
    "upper": _UPPER,
    "code": _UPPER.replace("{0}", _STRIP),
    "title": r"""array_to_string(list_transform(
        regexp_extract_all({0}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+'),
        lambda run: IF(run[1] = 'ß', 'Ss', upper(run[1])) || lower(run[2:])), '')""",
    "moment": r"""CASE
        WHEN regexp_matches({0}, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN try_cast({0} AS timestamp)
        WHEN regexp_full_match({0}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({0}, '%m/%d/%Y') END""",
    "number": r"""CASE WHEN regexp_full_match({0}, '-?\d{{1,15}}(\.\d{{1,15}})?')
        THEN try_cast({0} AS double) END""",
    "csv": f"""CASE WHEN regexp_full_match({{0}}, '(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*')
        THEN list_transform(regexp_extract_all({{0}} || ',', '({_CSV_FIELD}),', 1),
            lambda f: nullif(IF(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) END""",
}


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """Load `<name>.sql` as a self-contained statement, with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        if query_name in sql_by_name:
            return
        sql = _find_sql_files()[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- needs: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        sql_by_name[query_name] = re.sub(
            r"\$(\w+)\(([^()]+)\)",
            lambda match: SNIPPETS[match[1]].format(match[2]),
            sql,
        )

    load_with_dependencies(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in sql_by_name.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
