"""Incrementally maintain the stored star schema from periodic loads of new visits and labs.

Visit and lab rules only compare rows with the same visit id, so a load reprocesses only the ids
it contains. Their rows are validated both as they were before the load (sign -1) and as they are
after it (sign 1), and the net changes are merged into the tables.

Each load stores its cleaned rows and the running totals, unmasked, in `quarantine/loads/<load_no>`.
Its changes are derived only from this state, so an interrupted load can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill import files
from chartmill.functions.parsing import timestamp_literal
from chartmill.functions.text import sql_strings
from chartmill.layout import (
    CURATED,
    LABS,
    QUARANTINE,
    QUARANTINE_KEYS,
    TABLE_KEYS,
    VISITS,
    Entity,
)
from chartmill.operators.columns import quoted
from chartmill.operators.joins import lookup, split_by_bloom_filter
from chartmill.operators.rules import RuleResults, apply_rules, judged_once, unique
from chartmill.parallel import run_concurrently
from chartmill.plans import star, validation
from chartmill.plans.cleaning import standardize_labs, standardize_visits
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.validation import DUPLICATE_RECORD, STANDARD_RULES, Validation
from chartmill.scratch import materialize, resolve_output_dir, scratch_space
from chartmill.sinks import audit
from chartmill.sinks.tables import stored_table, write_table
from chartmill.sources.extracts import Extracts, read_extracts

LOAD_STARTS = (datetime(2025, 7, 1), datetime(2025, 12, 1))

_SIGN = "_sign"
_STATIC_TABLES = ("dim_patient", "dim_icd", "patients_quarantine")


def apply_load(
    extracts: Extracts,
    load_no: int,
    output_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> None:
    """Load the visits and labs in `extracts` into the ten tables and audit trail in `output_dir`.

    The first load overwrites the tables and snapshots the patients and codes; later loads ignore
    both extracts. Loads are idempotent. Raises `ValueError` if a load number is reused with
    different rows, if it is out of order, or if another load is unfinished.
    """
    spark = extracts.visits.sparkSession
    incoming = {
        VISITS.name: standardize_visits(extracts.visits, settings),
        LABS.name: standardize_labs(extracts.labs, settings),
    }
    journal = _LoadJournal(spark, output_dir)
    finished = journal.finished()
    if load_no in finished:
        if not all(
            _same(df, journal.read(name, load_no)) for name, df in incoming.items()
        ):
            raise ValueError(
                f"Load {load_no} has already been applied with other rows."
            )
        return
    if unfinished := set(journal.begun()) - {*finished, load_no}:
        raise ValueError(
            f"Load {min(unfinished)} is unfinished and must be applied again first."
        )
    if finished and load_no < finished[-1]:
        raise ValueError(f"Load {load_no} cannot follow load {finished[-1]}.")
    with scratch_space(spark):
        _IncrementalLoad(journal, load_no, finished, settings).apply(incoming, extracts)


def get_load_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return `rows_added`, `rows_removed` and the resulting `row_count` per load and table."""
    journal = _LoadJournal(spark, output_dir)
    running_window = Window.partitionBy("table_name").orderBy("load_no")
    row_count = (
        F.expr("sum(rows_added - rows_removed)").over(running_window).alias("row_count")
    )
    changes = journal.read("changes", *journal.finished())
    return changes.select(
        "load_no", "table_name", row_count, "rows_added", "rows_removed"
    )


def incremental_batch_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    load_starts: Sequence[datetime] = LOAD_STARTS,
) -> DataFrame:
    """Build the star schema incrementally, and return each load's added and removed row counts.

    Visits and labs are split into loads by `received_at`, with `load_starts` as the boundaries.
    After each load, the ten tables match a full run over all rows so far: a late-arriving duplicate
    retracts a visit or lab, a retracted visit's labs become orphans, and a late-arriving visit
    releases its orphaned labs from quarantine. An updated row counts as both removed and added.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    extracts = read_extracts(spark, input_dir)
    starts = sorted(load_starts)

    def read_period(
        start: datetime | None, end: datetime | None, entity: Entity
    ) -> DataFrame:
        df = extracts.table(entity)
        if entity in (VISITS, LABS) and start:
            df = df.filter(F.col("received_at") >= timestamp_literal(start))
        if entity in (VISITS, LABS) and end:
            is_before_end = F.col("received_at") < timestamp_literal(end)
            df = df.filter(is_before_end | F.isnull("received_at"))
        return df

    for load_no, period in enumerate(zip([None, *starts], [*starts, None]), 1):
        apply_load(
            Extracts(partial(read_period, *period)), load_no, output_dir, settings
        )
    return get_load_history(spark, output_dir)


class _LoadJournal:
    """State persisted between loads. A load is finished once its `changes` table is written."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self._folder = f"{output_dir}/{QUARANTINE}/loads"

    def begun(self) -> list[int]:
        return sorted(map(int, files.list_names(self.spark, self._folder)))

    def finished(self) -> list[int]:
        markers = {
            load_no: f"{self._folder}/{load_no}/changes/_SUCCESS"
            for load_no in self.begun()
        }
        return [
            load_no
            for load_no, marker in markers.items()
            if files.exists(self.spark, marker)
        ]

    def read(self, name: str, *load_numbers: int) -> DataFrame:
        paths = (f"{self._folder}/{load_no}/{name}" for load_no in load_numbers)
        return self.spark.read.parquet(*paths, mergeSchema=True)

    def write(self, name: str, load_no: int, rows: DataFrame) -> DataFrame:
        return write_table(rows, f"{self._folder}/{load_no}/{name}")


@dataclass(frozen=True)
class _IncrementalLoad:
    """A single incremental load, applied on top of the finished loads listed in `earlier`."""

    journal: _LoadJournal
    number: int
    earlier: Sequence[int]
    settings: RunSettings

    def apply(self, incoming: Mapping[str, DataFrame], extracts: Extracts) -> None:
        spark, inputs, signed = self.journal.spark, dict(incoming), {}
        if not self.earlier:
            validated = Validation(extracts, self.settings)
            inputs |= {"births": validated.births(), "codes": validated.codes}
            static_tables = star.LazyStarSchema(validated).tables(_STATIC_TABLES)
            signed = {name: _with_sign(df, 1) for name, df in static_tables.items()}
        writes = (
            partial(self.journal.write, name, self.number, inputs[name])
            for name in inputs
        )
        visits, labs = self._judge(*run_concurrently(spark, *writes)[:2])
        trail = audit.AuditTrail(spark, self.journal.output_dir)
        trail.log_ingest()

        with judged_once(visits, labs):
            signed |= {
                "fact_visit": star.build_visit_fact(visits, self.settings),
                "fact_lab": star.build_lab_fact(labs, self.settings),
                "visits_quarantine": validation.quarantined_visits(visits),
                "labs_quarantine": validation.quarantined_labs(labs),
            }
            fact = signed["fact_visit"]
            signed["provider_metrics"], signed["diagnosis_metrics"], _ = (
                run_concurrently(
                    spark,
                    partial(
                        self._move_totals,
                        "total_visits",
                        fact.select("provider_id", _SIGN),
                    ),
                    partial(
                        self._move_totals,
                        "diagnosis_count",
                        fact.select("icd_code", _SIGN),
                    ),
                    partial(self._log_violations, dict(signed), trail),
                )
            )
            signed["dim_provider"] = signed["provider_metrics"].drop("total_visits")
            counts = run_concurrently(
                spark, *(partial(self._merge, *item) for item in signed.items())
            )
        trail.log_export(audit.CURATED_OUTPUT, CURATED)
        trail.log_export(audit.QUARANTINE_OUTPUT, QUARANTINE)

        table_counts = dict.fromkeys(TABLE_KEYS, (0, 0)) | dict(zip(signed, counts))
        rows = (
            f"({self.number}, '{name}', {added}L, {removed}L)"
            for name, (added, removed) in table_counts.items()
        )
        columns = "load_no, table_name, rows_added, rows_removed"
        changes = spark.sql(f"VALUES {', '.join(rows)} AS changes({columns})")
        self.journal.write("changes", self.number, changes.coalesce(1))

    def _judge(
        self, visits: DataFrame, labs: DataFrame
    ) -> tuple[RuleResults, RuleResults]:
        """Validate new rows and earlier rows with the same visit ids, and return signed results."""
        visits = _with_sign(visits, 1)
        labs = _with_sign(labs, 1)
        if self.earlier:
            visit_ids = (
                visits.select("visit_id").union(labs.select("visit_id")).distinct()
            )
            visit_ids = materialize(visit_ids, "named-visits")
            visits, labs = run_concurrently(
                self.journal.spark,
                partial(self._reopen, VISITS, visits, visit_ids),
                partial(self._reopen, LABS, labs, visit_ids),
            )
        first_load_no = min([*self.earlier, self.number])
        births, codes = (
            self.journal.read(name, first_load_no) for name in ("births", "codes")
        )
        unique_rule = unique(DUPLICATE_RECORD, [_SIGN, "visit_id"])
        rules = validation.visit_rules(births, codes)
        visit_results = apply_rules(
            visits, [unique_rule if r.name == unique_rule.name else r for r in rules]
        )
        visit_lookup = validation.build_visit_lookup(
            visit_results, self.settings, [_SIGN]
        )
        return visit_results, apply_rules(
            labs, validation.lab_rules(visit_lookup, [_SIGN])
        )

    def _reopen(
        self, entity: Entity, rows: DataFrame, visit_ids: DataFrame
    ) -> DataFrame:
        history, _ = split_by_bloom_filter(
            self.journal.read(entity.name, *self.earlier), visit_ids, ["visit_id"]
        )
        affected = lookup(
            history, visit_ids, ["visit_id"], "left_semi", nulls_match=True
        )
        signed = materialize(affected, "reopened").withColumn(
            _SIGN, F.explode(F.lit([-1, 1]))
        )
        return rows.unionByName(signed, allowMissingColumns=True)

    def _move_totals(self, metric: str, keys: DataFrame) -> DataFrame:
        """Add the signs in `keys` to the running totals; return the old (-1) and new (1) totals."""
        key_columns = keys.drop(_SIGN).columns
        deltas = keys.selectExpr(*key_columns, f"bigint({_SIGN}) AS {metric}")
        before = (
            self.journal.read(metric, self.earlier[-1])
            if self.earlier
            else deltas.limit(0)
        )
        totals = (
            before.union(deltas).groupBy(*key_columns).agg(F.sum(metric).alias(metric))
        )
        after = self.journal.write(
            metric, self.number, totals.filter(F.col(metric) > 0)
        )
        return _with_sign(before, -1).union(_with_sign(after, 1))

    def _log_violations(
        self, signed: Mapping[str, DataFrame], trail: audit.AuditTrail
    ) -> None:
        """Log each rule's cumulative violation count across all loads, matching a full run."""
        failures = (
            df.select(
                F.lit(name.split("_")[0]).alias("entity"), "quarantine_rule", _SIGN
            )
            for name, df in signed.items()
            if name in QUARANTINE_KEYS
        )
        totals = self._move_totals("violations", reduce(DataFrame.union, failures))
        rows = (
            f"({n}, {sql_strings(rule)})" for n, rule in enumerate(STANDARD_RULES, 1)
        )
        rules = trail.spark.sql(
            f"VALUES {', '.join(rows)} AS r(rule_no, entity, rule, severity)"
        )
        current = _current(totals).withColumnRenamed("quarantine_rule", "rule")
        summary = rules.join(current, ["entity", "rule"], "left").fillna(0)
        trail.log_validation(summary.coalesce(1), len(STANDARD_RULES))

    def _merge(self, name: str, signed: DataFrame) -> tuple[int, int]:
        """Rewrite a table's rows for changed keys, and return the added and removed row counts."""
        table = stored_table(self.journal.spark, self.journal.output_dir, name)
        current = _current(signed)
        if not self.earlier:
            return write_table(current, table.path).count(), 0
        # Rows with new keys have no retractions to net against, so they can skip the shuffle.
        candidates, inserts = split_by_bloom_filter(
            signed, signed.filter(F.col(_SIGN) == -1), table.key
        )
        netted = candidates.groupBy(*map(quoted, current.columns)).agg(
            F.sum(_SIGN).alias(_SIGN)
        )
        deltas = materialize(
            netted.filter(f"{_SIGN} != 0").select(*table.key, _SIGN), "moved"
        )
        changed_keys = deltas.select(*table.key).distinct()
        upserts = lookup(
            _current(candidates), changed_keys, table.key, "left_semi", nulls_match=True
        )
        table.merge(upserts.union(_current(inserts)), delete=changed_keys)
        table.consolidate()
        count_exprs = (
            f"nvl(sum(greatest({sign} * {_SIGN}, 0)), 0)" for sign in (1, -1)
        )
        return tuple(
            deltas.select(_SIGN)
            .union(inserts.select(_SIGN))
            .selectExpr(*count_exprs)
            .first()
        )


def _with_sign(rows: DataFrame, sign: int) -> DataFrame:
    return rows.withColumn(_SIGN, F.lit(sign))


def _current(signed: DataFrame) -> DataFrame:
    return signed.filter(F.col(_SIGN) == 1).drop(_SIGN)


def _same(rows: DataFrame, others: DataFrame) -> bool:
    if rows.dtypes != others.dtypes:
        return False
    return rows.exceptAll(others).union(others.exceptAll(rows)).isEmpty()
