"""Ordered data-quality rules that route failing rows to a quarantine.

Rows are flagged rather than filtered: each rule adds one boolean column to a single DataFrame.
Valid rows, quarantined rows and counts all derive from it, so no row is lost between outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import sql_strings
from chartmill.operators.columns import quoted
from chartmill.operators.joins import lookup, mark_members
from chartmill.scratch import cached, materialize

ERROR = "ERROR"
WARN = "WARN"

# Temporary column that a rule's `prepare` may add; dropped after the rule is evaluated.
EVIDENCE_COLUMN = "_evidence"
# Number of source rows that each row represents after `unique_collapsing`.
COPY_COUNT_COLUMN = "_copies"

_VIOLATION_FLAG_PREFIX = "_offends_"


@dataclass(frozen=True)
class Rule:
    """A named row-level data-quality check.

    A row fails when `condition` (a Column or SQL expression) is true; null counts as passing.
    Rows that fail an ERROR rule are rejected and excluded from later rules. Rows that fail a WARN
    rule are copied to the quarantine and continue to later rules.

    Attributes:
        prepare: Joins in any data that the rule needs beyond the row itself.
        tally: For cross-row rules, aggregates the rows not yet rejected. The result is passed as
            the second argument of `prepare`.
        collapses: Whether `prepare` merges duplicate rows. Otherwise it preserves every row.
    """

    name: str
    condition: Column | str
    severity: str = ERROR
    prepare: Callable[..., DataFrame] | None = None
    tally: Callable[[DataFrame], DataFrame] | None = None
    collapses: bool = False

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARN):
            raise ValueError(
                f"Rule {self.name} has the unknown severity {self.severity!r}."
            )


@dataclass(frozen=True)
class RuleResults:
    """The results of applying `rules`. `rows` holds the `source` rows with one flag per rule."""

    source: DataFrame
    rows: DataFrame
    rules: tuple[Rule, ...]
    tallies: tuple[DataFrame, ...]
    independent: bool

    def failed(self, name: str) -> Column:
        """Return a predicate on `rows` that is true where a row reached and failed rule `name`."""
        return F.expr(self._failure([rule.name for rule in self.rules].index(name)))

    def kept(self) -> DataFrame:
        """Return the rows that passed all ERROR rules."""
        return self.rows.filter(_passed_rules_sql(self.rules)).drop(
            *self._tags(), COPY_COUNT_COLUMN
        )

    def failing(self, name: str) -> DataFrame:
        """Return the rows that reached and failed rule `name`."""
        return self.rows.filter(self.failed(name)).drop(
            *self._tags(), COPY_COUNT_COLUMN
        )

    def quarantined(self) -> DataFrame:
        """Return one row per rule violation, with `quarantine_rule` and `severity` columns."""
        if self._is_collapsed():
            raise ValueError(
                "Repeats were collapsed, so not every failing row is at hand."
            )
        violations_sql = ", ".join(
            f"IF({self._failure(i)}, struct({sql_strings([rule.name, rule.severity])}), NULL)"
            for i, rule in enumerate(self.rules)
        )
        return (
            self.rows.filter(" OR ".join(self._tags()))
            .selectExpr(
                "*", f"inline(array({violations_sql})) AS (quarantine_rule, severity)"
            )
            .filter("quarantine_rule IS NOT NULL")
            .drop(*self._tags())
        )

    def outcomes(self, name: str, pass_label: str) -> DataFrame:
        """Return all rows, with column `name` set to the first failed rule or else `pass_label`."""
        cases = (
            F.when(F.col(flag), rule.name)
            for flag, rule in zip(self._tags(), self.rules)
        )
        return self.rows.withColumn(name, F.coalesce(*cases, F.lit(pass_label))).drop(
            *self._tags()
        )

    def counts(self, group_cols: Sequence[str] = ()) -> DataFrame:
        """Count checked rows and violations per rule, including zeros, optionally by `group_cols`."""
        metrics_sql = ", ".join(
            f"struct({i + 1}, {sql_strings([rule.name, rule.severity])},"
            f" {self._count(self._reached(i))}, {self._count(self._failure(i))})"
            for i, rule in enumerate(self.rules)
        )
        totals_df = self.rows.groupBy(*group_cols).agg(
            F.expr(f"array({metrics_sql}) AS _figures")
        )
        return totals_df.selectExpr(
            *group_cols,
            "inline(_figures) AS (rule_no, rule, severity, rows_checked, violations)",
        )

    def combinations(self) -> DataFrame:
        """Return the `row_count` per observed combination of `failed_rules`, including none."""
        rule_names = (F.when(self.failed(rule.name), rule.name) for rule in self.rules)
        flag_counts_df = self.rows.groupBy(*self._tags()).agg(
            F.expr(f"{self._count('true')} AS row_count")
        )
        return flag_counts_df.groupBy(
            F.array_compact(F.array(*rule_names)).alias("failed_rules")
        ).agg(F.sum("row_count").alias("row_count"))

    def stored(self, *columns: str) -> RuleResults:
        """Materialize the violation flags and `columns`. All other columns become null."""
        materialized_df = materialize(
            self.rows.select(*map(quoted, columns), *self._tags()), "verdicts"
        )
        return replace(
            self,
            rows=self.rows.limit(0).unionByName(
                materialized_df, allowMissingColumns=True
            ),
        )

    def _count(self, condition: str) -> str:
        if self._is_collapsed():
            return f"coalesce(sum(IF({condition}, {COPY_COUNT_COLUMN}, 0)), 0)"
        return f"count_if({condition})"

    def _is_collapsed(self) -> bool:
        return any(rule.collapses for rule in self.rules)

    def _reached(self, position: int) -> str:
        return _passed_rules_sql(() if self.independent else self.rules[:position])

    def _failure(self, position: int) -> str:
        return f"{self._reached(position)} AND {_violation_flag_name(position)}"

    def _tags(self) -> list[str]:
        return [_violation_flag_name(position) for position in range(len(self.rules))]


def apply_rules(
    source: DataFrame, rules: Sequence[Rule], *, independent: bool = False
) -> RuleResults:
    """Apply `rules` in order. If `independent`, check every row regardless of earlier failures."""
    if not rules:
        raise ValueError("At least one rule is needed.")
    df, aggregates = source, []
    for position, rule in enumerate(rules):
        follows_plain_error_rules = all(
            r.severity == ERROR and not r.collapses for r in rules[:position]
        )
        if rule.collapses and (independent or not follows_plain_error_rules):
            raise ValueError(
                f"{rule.name} collapses rows and can only follow plain ERROR rules."
            )
        if isinstance(rule.condition, str):
            is_violation = F.expr(f"({rule.condition}) <=> true")
        else:
            is_violation = rule.condition.eqNullSafe(True)
        if rule.tally:
            aggregates.append(
                rule.tally(
                    df.filter(
                        _passed_rules_sql(() if independent else rules[:position])
                    )
                )
            )
            df = rule.prepare(df, aggregates[-1])
        elif rule.prepare:
            df = rule.prepare(df)
        df = df.withColumn(_violation_flag_name(position), is_violation).drop(
            EVIDENCE_COLUMN
        )
    return RuleResults(source, df, tuple(rules), tuple(aggregates), independent)


@contextmanager
def tallied(*judged: RuleResults) -> Iterator[None]:
    """Cache the rules' aggregates up front so queries in the block have accurate size statistics.

    When there are few duplicate keys, Spark can then broadcast them and avoid shuffling the rows.
    """
    with cached(
        *(aggregate_df for results in judged for aggregate_df in results.tallies)
    ):
        yield


@contextmanager
def judged_once(*chain: RuleResults) -> Iterator[None]:
    """Cache rule results so each row is validated once for all outputs written in the block.

    Each result in `chain` must build on the previous one.
    """
    with tallied(*chain), cached(
        chain[-1].rows, on_the_way=[results.rows for results in chain[:-1]]
    ):
        yield


def not_null(name: str, columns: Sequence[str], severity: str = ERROR) -> Rule:
    """Fail rows in which any of `columns` is null."""
    return Rule(
        name, " OR ".join(f"{quoted(column)} IS NULL" for column in columns), severity
    )


def unique(
    name: str, key: Sequence[str], severity: str = ERROR, *, nulls_match: bool = False
) -> Rule:
    """Fail every row whose `key` is duplicated among the rows not yet rejected.

    Keys are partially aggregated before the shuffle and only duplicates are joined back. Unlike a
    window, this does not require all rows of a hot key to be processed in one task.
    """

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        keys_df = df.groupBy(*map(quoted, key)).agg(
            F.expr(f"count(*) > 1 AS {EVIDENCE_COLUMN}")
        )
        return keys_df.filter(EVIDENCE_COLUMN).drop(EVIDENCE_COLUMN)

    flag_duplicates = partial(
        mark_members, on=key, flag=EVIDENCE_COLUMN, nulls_match=nulls_match
    )
    return Rule(name, EVIDENCE_COLUMN, severity, flag_duplicates, find_duplicate_keys)


def unique_collapsing(name: str, key: Sequence[str]) -> Rule:
    """Build an ERROR-level `unique` rule that supports valid rows and counts, but no quarantine.

    Rows with the same key are collapsed into one row with a count. This needs a single
    aggregation, whereas flagging every row needs a second scan and a join.
    """

    def collapse_duplicates(df: DataFrame) -> DataFrame:
        group_cols = [
            *key,
            *(
                column
                for column in df.columns
                if column.startswith(_VIOLATION_FLAG_PREFIX)
            ),
        ]
        other_cols = (column for column in df.columns if column not in group_cols)
        first_values = (F.first(quoted(column)).alias(column) for column in other_cols)
        collapsed_df = df.groupBy(*group_cols).agg(
            F.count("*").alias(COPY_COUNT_COLUMN), *first_values
        )
        return collapsed_df.select(*map(quoted, df.columns), COPY_COUNT_COLUMN)

    conditions = [
        f"{COPY_COUNT_COLUMN} > 1",
        *(f"{quoted(column)} IS NOT NULL" for column in key),
    ]
    return Rule(
        name, " AND ".join(conditions), ERROR, collapse_duplicates, collapses=True
    )


def not_after(
    name: str, column: str, upper_bound: Column, severity: str = ERROR
) -> Rule:
    """Fail rows whose `column` is strictly later than `upper_bound`."""
    return Rule(name, F.col(column) > upper_bound, severity)


def not_before_parent(
    name: str,
    column: str,
    parents: DataFrame,
    on: Sequence[str],
    parent_column: str,
    severity: str = ERROR,
) -> Rule:
    """Fail rows whose `column` is strictly earlier than `parent_column`. Orphan rows pass.

    `parents` must have one row per key. Its other columns are retained to avoid a second join.
    """
    is_before_parent = f"{quoted(column)} < {quoted(parent_column)}"
    return Rule(name, is_before_parent, severity, lambda df: lookup(df, parents, on))


def has_parent(
    name: str, parents: DataFrame, on: Sequence[str], severity: str = ERROR
) -> Rule:
    """Fail rows whose foreign key is not in `parents`. As in SQL, keys containing a null pass.

    `parents` must have one row per key. Its other columns are retained to avoid a second join.
    """
    flagged_parents_df = parents.withColumn(EVIDENCE_COLUMN, F.lit(True))
    conditions = [
        f"{EVIDENCE_COLUMN} IS NULL",
        *(f"{quoted(column)} IS NOT NULL" for column in on),
    ]
    return Rule(
        name,
        " AND ".join(conditions),
        severity,
        lambda df: lookup(df, flagged_parents_df, on),
    )


def listed(
    name: str,
    allowlist_df: DataFrame,
    on: Sequence[str],
    flag: str,
    severity: str = WARN,
) -> Rule:
    """Fail rows whose `on` values are null or not in `allowlist_df`; record membership in `flag`."""
    return Rule(
        name,
        ~F.col(flag),
        severity,
        lambda df: mark_members(df, allowlist_df, on, flag),
    )


def not_in_blocklist(
    name: str, blocklist_df: DataFrame, on: Sequence[str], severity: str = ERROR
) -> Rule:
    """Fail rows whose `on` values appear in `blocklist_df`."""
    return Rule(
        name,
        EVIDENCE_COLUMN,
        severity,
        lambda df: mark_members(df, blocklist_df, on, EVIDENCE_COLUMN),
    )


def _violation_flag_name(position: int) -> str:
    """Return a rule's flag column name. The flag is computed even for rows already rejected."""
    return f"{_VIOLATION_FLAG_PREFIX}{position}"


def _passed_rules_sql(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate for passing all ERROR rules in `rules`, a prefix of the rule chain."""
    conditions = [
        f"NOT {_violation_flag_name(i)}"
        for i, rule in enumerate(rules)
        if rule.severity == ERROR
    ]
    return " AND ".join(conditions) or "true"
