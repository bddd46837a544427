"""Validate streaming visits, keeping the fact and quarantine tables consistent with a batch run.

Only the duplicate rule needs state across micro-batches. The state store holds two values per visit
ID: its row count so far and the batch in which it first arrived. Rows are written to a journal
partitioned by batch, so when a duplicate arrives late, the original row can be found and retracted
by reading only that batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmill.layout import VISITS
from chartmill.operators.joins import lookup
from chartmill.operators.rules import apply_rules, judged_once, not_in_blocklist
from chartmill.parallel import run_concurrently
from chartmill.plans import validation
from chartmill.plans.cleaning import standardize_visits
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import build_visit_fact
from chartmill.plans.validation import DUPLICATE_RECORD, INVALID_ICD_CODE
from chartmill.scratch import materialize, resolve_output_dir
from chartmill.sinks.tables import KeyedTable, stored_table, write_table
from chartmill.streaming import feeds
from chartmill.streaming.feeds import AVAILABLE_NOW, TriggerConfig


def open_visit_tables(
    spark: SparkSession, output_dir: str
) -> tuple[KeyedTable, KeyedTable]:
    """Open the visit fact table and the quarantine table, which also stores the `arrival` batch."""
    return (
        stored_table(spark, output_dir, "fact_visit"),
        stored_table(
            spark, output_dir, "visit_feed_quarantine", ["visit_id", "arrival"]
        ),
    )


def start_visit_validation(
    spark: SparkSession,
    landing_dir: str,
    births: DataFrame,
    codes: DataFrame,
    output_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start validating incoming visits against the `births` and `codes` from a `Validation`."""
    fact, quarantine = open_visit_tables(spark, output_dir)
    journal_dir = f"{output_dir}/quarantine/visit_journal"
    standard_rules = validation.visit_rules(births, codes)

    raw_visits = feeds.read_feed(spark, landing_dir, feeds.VISIT_FEED_SCHEMA, pace)
    visits = standardize_visits(raw_visits, settings)
    duplicate_counts = (
        feeds.with_arrival_id(
            visits.dropna(subset=list(validation.VISIT_NOT_NULL_COLUMNS))
        )
        .groupBy("visit_id")
        .agg(F.count("*").alias("copies"), F.min("arrival").alias("first_arrival"))
        .filter("copies > 1")
    )
    # Each batch holds its visit rows plus a count row (non-null `copies`) per duplicated ID in them.
    updates = feeds.with_arrival_id(
        visits.unionByName(duplicate_counts, allowMissingColumns=True)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, f"{journal_dir}/batch={batch_id}", ["arrival"])
        journal = spark.read.schema(f"{batch_df.schema.toDDL()}, batch bigint").parquet(
            journal_dir
        )
        visit_rows = journal.filter("copies IS NULL").drop("copies", "first_arrival")
        is_new = F.col("batch") == batch_id
        duplicates = journal.filter(is_new & F.isnotnull("copies"))
        retractions = duplicates.filter("first_arrival != arrival").selectExpr(
            "visit_id", "first_arrival AS arrival"
        )
        # Filter on the journal's partition column to prune batches with no rows to retract.
        affected_batches = retractions.select(F.collect_set("arrival")).scalar()
        candidates = visit_rows.filter(
            F.array_contains(affected_batches, F.col("arrival"))
        )
        originals = lookup(
            candidates, retractions, ["visit_id", "arrival"], "left_semi"
        )

        duplicate_rule = not_in_blocklist(DUPLICATE_RECORD, duplicates, ["visit_id"])
        rules = [
            duplicate_rule if rule.name == DUPLICATE_RECORD else rule
            for rule in standard_rules
        ]
        validated = apply_rules(
            visit_rows.filter(is_new).union(originals).drop("batch"), rules
        )
        with judged_once(validated):
            run_concurrently(
                spark,
                lambda: fact.merge(
                    build_visit_fact(validated, settings).drop("arrival"),
                    delete=retractions,
                ),
                lambda: quarantine.merge(validation.quarantined_visits(validated)),
            )
        fact.consolidate()
        quarantine.consolidate()

    return feeds.start_stream(
        updates, process_batch, f"{output_dir}/checkpoints/visit_validation", pace
    )


def read_visit_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every visit row received so far with the rule it currently fails, or PASSED."""
    fact, quarantine = open_visit_tables(spark, output_dir)
    published = fact.read().selectExpr(
        "visit_id",
        "received_at",
        f"IF(icd_valid_flag, 'PASSED', '{INVALID_ICD_CODE}') AS outcome",
        "patient_id_hash",
    )
    rejected = quarantine.read().filter("severity = 'ERROR'")
    return published.union(
        rejected.selectExpr("visit_id", "received_at", "quarantine_rule", "NULL")
    )


def stream_visit_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate the visit feed in micro-batches and return the current outcome of each row.

    The outcome is PASSED or the name of the failed rule. A duplicate retracts an already published
    visit, no matter how late it arrives.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    validated = validation.validate(spark, input_dir, settings)
    lookups = {
        "births": materialize(validated.births(), "births"),
        "codes": validated.codes,
    }
    feeds.run_until_caught_up(
        partial(
            start_visit_validation,
            spark,
            **lookups,
            output_dir=output_dir,
            settings=settings,
        ),
        {VISITS.table: validated.extracts.visits},
        feeds.received_date(),
        input_dir,
        output_dir,
    )
    return read_visit_outcomes(spark, output_dir)
