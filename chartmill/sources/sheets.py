"""Extract headers and records from parsed sheet rows, which have `row_no` and `cells` columns.

Some sites paste CSV text into a sheet's first column. These sheets are detected, split into fields
and then handled like any other. No step collects a whole sheet in a single task: sheet-level
metadata is aggregated and joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.parsing import prevent_inlining, split_csv
from chartmill.functions.text import null_if_empty, null_if_missing, sql_strings, strip
from chartmill.layout import ENTITIES, Entity, get_column_aliases
from chartmill.operators.joins import lookup

OK = "OK"
SHORT = "SHORT"
LONG = "LONG"
MALFORMED = "BROKEN"


def describe_sheets(rows_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one metadata row per sheet, keyed by `key_cols`, which must include `sheet_name`.

    Columns:
        width: The position of the rightmost non-empty cell in any row.
        filled_rows: The number of non-empty rows.
        embedded_csv: Whether the sheet has a single column with at least one comma in it.
        header_row: The row number of the first non-empty row.
        names: The stripped, lowercased header values by position, with blanks as null.
            Null if the sheet is empty or the header has invalid CSV quoting.
        entity: The entity matching the stripped sheet name, if any.
    """
    row_width = F.expr(
        "coalesce(array_max(transform(cells, (c, i) -> IF(c != '', i + 1, 0))), 0)"
    )
    stats_df = (
        rows_df.withColumn("row_width", row_width)
        .groupBy(*key_cols)
        .agg(
            F.expr("max(row_width) AS width"),
            F.expr("count_if(row_width > 0) AS filled_rows"),
            F.expr(
                "width = 1 AND count_if(contains(get(cells, 0), ',')) > 0 AS embedded_csv"
            ),
            F.expr("min(IF(row_width > 0, struct(row_no, cells), NULL)) AS header"),
        )
    )
    header = _row_values(F.col("header.cells"))
    sheet_entity_pairs = sql_strings(
        name for entity in ENTITIES for name in (entity.sheet, entity.name)
    )
    return stats_df.withColumns(
        {
            "header_row": F.col("header.row_no"),
            "names": F.transform(
                header, lambda name: null_if_empty(F.lower(strip(name)))
            ),
            "entity": F.try_element_at(
                F.expr(f"map({sheet_entity_pairs})"), strip("sheet_name")
            ),
        }
    ).drop("header")


def check_headers(sheets_df: DataFrame) -> DataFrame:
    """Filter the sheet metadata to entity sheets and validate their headers.

    Adds `column_names`, `clashing` (duplicate names) and `absent` (missing required columns).
    """
    required_aliases = _accepted_names_by_entity(lambda entity: entity.required)
    return sheets_df.filter("entity IS NOT NULL").selectExpr(
        "*",
        "coalesce(array_compact(names), array()) AS column_names",
        """array_sort(array_distinct(
            filter(column_names, (name, at) -> array_position(column_names, name) <= at)
        )) AS clashing""",
        f"""transform(
            filter({required_aliases}, accepted -> NOT arrays_overlap(accepted, column_names)),
            accepted -> accepted[0]
        ) AS absent""",
    )


def locate_columns(sheets_df: DataFrame) -> DataFrame:
    """Add `positions`: the zero-based header index of each entity column, or null if missing.

    The highest-priority matching alias is used. Duplicate headers resolve to the leftmost one.
    """
    aliases_sql = _accepted_names_by_entity(lambda entity: entity.columns)
    indices_sql = "transform(accepted, name -> int(array_position(names, name)) - 1)"
    first_match_sql = f"get(filter({indices_sql}, place -> place >= 0), 0)"
    return sheets_df.selectExpr(
        "*", f"transform({aliases_sql}, accepted -> {first_match_sql}) AS positions"
    )


def read_records(
    rows_df: DataFrame,
    sheets_df: DataFrame,
    key_cols: Sequence[str],
    *,
    with_header: bool = False,
) -> DataFrame:
    """Return the non-empty data rows of the sheets in `sheets_df`, joined to their metadata.

    `status` is the result of validating an embedded CSV line against its header, and is always OK
    for regular sheets. `field_values` is padded or truncated to the header length, with empty
    values as null; the whole array is null for BROKEN lines. Set `with_header` to include each
    header row as a record.
    """
    non_empty_df = rows_df.filter("exists(cells, cell -> cell != '')")
    # Avoid an inner join: Spark could broadcast the rows and then parse a whole sheet in one task.
    joined_df = lookup(non_empty_df, sheets_df, key_cols)
    records_df = joined_df.filter(
        f"row_no > coalesce(header_row - {int(with_header)}, row_no)"
    )
    return (
        records_df.withColumn("found", prevent_inlining(_row_values(F.col("cells"))))
        .selectExpr(
            "*",
            f"""CASE WHEN NOT embedded_csv THEN '{OK}'
                     WHEN found IS NULL OR names IS NULL THEN '{MALFORMED}'
                     WHEN size(found) < size(names) THEN '{SHORT}'
                     WHEN size(found) > size(names) THEN '{LONG}'
                     ELSE '{OK}' END AS status""",
            """IF(found IS NULL, NULL, transform(names, (name, at) -> nullif(get(found, at), '')))
               AS field_values""",
        )
        .drop("found")
    )


def entity_values() -> Column:
    """Return a record's values in entity column order, with null for missing columns or values.

    Requires the `positions` column from `locate_columns`.
    """
    return F.transform(
        "positions", lambda index: null_if_missing(F.get("field_values", index))
    )


def extra_values() -> Column:
    """Return a name-to-value map of a record's non-entity columns, omitting missing values.

    Requires the `positions` column from `locate_columns`.
    """

    def to_map_entry(name: Column, index: Column) -> Column:
        is_extra = name.isNotNull() & ~F.array_contains("positions", index).eqNullSafe(
            True
        )
        value = F.when(is_extra, null_if_missing(F.get("field_values", index)))
        return F.struct(name.alias("key"), value.alias("value"))

    entries = F.filter(
        F.transform("names", to_map_entry), lambda entry: entry["value"].isNotNull()
    )
    return F.map_from_entries(entries)


def _row_values(cells: Column) -> Column:
    return F.when(F.col("embedded_csv"), split_csv(F.get(cells, 0))).otherwise(cells)


def _accepted_names_by_entity(get_columns: Callable[[Entity], Sequence[str]]) -> str:
    """Build a SQL CASE on `entity` that returns an array of aliases for each selected column."""
    when_clauses = []
    for entity in ENTITIES:
        alias_arrays = (
            f"array({sql_strings(get_column_aliases(name))})"
            for name in get_columns(entity)
        )
        when_clauses.append(
            f"WHEN '{entity.name}' THEN array({', '.join(alias_arrays)})"
        )
    return f"CASE entity {' '.join(when_clauses)} END"
