"""Parse and analyse text audit logs in the format `time | user | action | entity | details`.

Log sizes are heavily skewed, so order-dependent operations are partitioned into blocks of lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chartmill.functions.parsing import prevent_inlining, parse_timestamp
from chartmill.operators.sequences import add_lookback_column
from chartmill.scratch import materialize, resolve_output_dir
from chartmill.sinks import audit
from chartmill.sinks.tables import write_table
from chartmill.sources.logs import read_log_lines

TIME_FORMATS = ("yyyy-MM-ddTHH:mm:ss.SSSSSS", "yyyy-MM-ddTHH:mm:ss")
LINES_PER_BLOCK = 100_000

# A spike is a count that is at least SPIKE_MINIMUM and exceeds SPIKE_FACTOR times the rolling mean.
BASELINE_RUNS = 5
SPIKE_FACTOR = 3
SPIKE_MINIMUM = 10

_SEPARATOR = re.escape(audit.SEPARATOR)
_RULE_COUNT_PATTERN = _SEPARATOR.join(
    (r"\A[A-Z_]+", "[0-9]{1,12}", r"(?:ERROR|WARN)\z")
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate log lines and parse them into typed columns.

    Malformed lines have null parsed fields and keep their raw text in `damaged_text`.
    """
    unique_lines = lines.select("log_id", "line_no", "line_text").distinct()
    unique_lines = unique_lines.withColumn(
        "pieces", F.split("line_text", _SEPARATOR, 5)
    )
    raw_time, user_name, action, entity, details = (
        F.get("pieces", index) for index in range(5)
    )
    is_validation = action == audit.VALIDATION
    parsed = unique_lines.withColumns(
        {
            "event_time": parse_timestamp(raw_time, TIME_FORMATS),
            "count": F.when(
                is_validation & details.rlike(_RULE_COUNT_PATTERN),
                F.split(details, _SEPARATOR),
            ),
        }
    )
    is_well_formed = (
        details.isNotNull()
        & F.isnotnull("event_time")
        & action.isin(*audit.ACTIONS)
        & (~is_validation | F.isnotnull("count"))
    )
    flagged = parsed.withColumn("is_event", prevent_inlining(is_well_formed))
    event_cols = {
        "event_time": F.col("event_time"),
        "user_name": user_name,
        "action": action,
        "entity": entity,
        "details": details,
        "rule": F.get("count", 0),
        "violations": F.get("count", 1).cast("bigint"),
        "severity": F.get("count", 2),
    }
    is_event = F.col("is_event")
    return flagged.select(
        "log_id",
        "line_no",
        "is_event",
        *(F.when(is_event, value).alias(name) for name, value in event_cols.items()),
        F.when(~is_event, F.col("line_text")).alias("damaged_text"),
    )


def summarize_runs(
    events: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Sessionise each log's events into runs and summarise each run.

    Each block of lines is split into run segments independently. A per-log window over one row per
    block then determines whether a block's first segment continues the previous block's last run.
    """
    segments = materialize(_build_run_segments(events, lines_per_block), "stretches")
    log_window = Window.partitionBy("log_id").orderBy("block")
    starts_run = _is_run_start(
        F.lag("last.action").over(log_window), F.col("first.action")
    )
    block_offsets = (
        segments.groupBy("log_id", "block")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("stretch").alias("cuts"),
        )
        .withColumn("new_runs", starts_run.cast("int") + F.col("cuts"))
        .select(
            "log_id",
            "block",
            (F.sum("new_runs").over(log_window) - F.col("cuts")).alias("offset"),
        )
    )
    sum_cols = ("event_count", "error_rows", "warn_rows")
    return (
        segments.join(block_offsets, ["log_id", "block"])
        .groupBy("log_id", F.expr("offset + stretch AS run_no"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.bool_or("finished").alias("finished"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .selectExpr(
            "log_id",
            "run_no",
            "first.user_name",
            "first.event_time AS started_at",
            "bigint(CAST(last.event_time - first.event_time AS decimal(20, 6)) * 1000000)"
            " AS duration_us",
            *sum_cols,
            "last.action AS last_action",
            "last.entity AS last_entity",
            "finished",
        )
    )


def compute_rule_trend(
    events: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Compare each violation count with the mean of the rule's recent counts in the same log."""

    def compute_baseline_stats(window: WindowSpec) -> Column:
        frame = window.rowsBetween(-BASELINE_RUNS, -1)
        total = F.sum("violations").over(frame)
        run_count = F.count("violations").over(frame)
        return F.struct(total.alias("total"), run_count.alias("runs"))

    columns = ("log_id", "line_no", "entity", "rule", "violations")
    with_baseline = add_lookback_column(
        events.filter(F.col("action") == audit.VALIDATION).select(*columns),
        "recent",
        compute_baseline_stats,
        keys=["log_id", "entity", "rule"],
        order=["line_no"],
        block=_block_id(lines_per_block),
        depth=BASELINE_RUNS,
    )
    return with_baseline.selectExpr(
        *columns,
        "try_divide(recent.total, recent.runs) AS baseline",
        f"""violations >= {SPIKE_MINIMUM} AND recent.runs > 0
            AND violations * recent.runs > {SPIKE_FACTOR} * recent.total AS spike""",
    )


def audit_log_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the text logs into the `audit_history` table and return all parsed lines.

    The table is partitioned by `is_event`, so malformed lines are stored separately with their raw
    text.
    """
    parsed = parse_lines(read_log_lines(spark, input_dir))
    path = f"{resolve_output_dir(spark, output_dir)}/audit_history"
    return (
        write_table(parsed, path, ["is_event"])
        .select(*parsed.columns)
        .drop("damaged_text")
    )


def audit_run_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct the runs in each log to show which ones stopped early and where.

    A run starts with its DETECT or INGEST events and is `finished` once it has exported its
    quarantine output. Events are ordered by line number because clocks are not monotonic.
    """
    lines = read_log_lines(spark, input_dir)
    return summarize_runs(parse_lines(lines).filter("is_event"))


def audit_rule_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect spikes in each rule's violation count relative to previous runs.

    `baseline` is the mean of the rule's five previous counts in the same log. A `spike` is a count
    of 10 or more that exceeds three times the baseline.
    """
    lines = read_log_lines(spark, input_dir)
    return compute_rule_trend(
        parse_lines(lines.filter(F.col("line_text").contains(audit.VALIDATION)))
    )


def _build_run_segments(events: DataFrame, lines_per_block: int) -> DataFrame:
    """Aggregate events into run segments, numbered from 0 within each block."""
    block_window = Window.partitionBy("log_id", "block").orderBy("line_no")
    is_run_boundary = F.isnotnull("previous") & _is_run_start(
        F.col("previous"), F.col("action")
    )
    event = F.struct("line_no", "event_time", "user_name", "action", "entity")
    finishes_run = (F.col("action") == audit.EXPORT) & (
        F.col("entity") == audit.QUARANTINE_OUTPUT
    )
    return (
        events.withColumn("block", _block_id(lines_per_block))
        .withColumn("previous", F.lag("action").over(block_window))
        .withColumn("stretch", F.count_if(is_run_boundary).over(block_window))
        .groupBy("log_id", "block", "stretch")
        .agg(
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            F.bool_or(finishes_run).alias("finished"),
            F.expr("count(*) AS event_count"),
            F.expr("sum(IF(severity = 'ERROR', violations, 0)) AS error_rows"),
            F.expr("sum(IF(severity = 'WARN', violations, 0)) AS warn_rows"),
        )
    )


def _is_run_start(previous_action: Column, action: Column) -> Column:
    """Check if an event starts a run: the first event, or a DETECT or INGEST not after a DETECT."""
    is_start_action = action.isin(audit.DETECT, audit.INGEST)
    return previous_action.isNull() | (
        is_start_action & (previous_action != audit.DETECT)
    )


def _block_id(lines_per_block: int) -> Column:
    return F.expr(f"line_no DIV {lines_per_block}")
