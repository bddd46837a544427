"""Incrementally join the lab stream to the visit stream.

A watermarked stream-stream join would drop rows from a lagging feed, delay the last week's
unmatched labs, and skew a catch-all visit's labs into one state partition. Instead, both feeds are
written to a journal partitioned by month, and each micro-batch is joined to the journal rows within
a week of it. The output is append-only. A lab without a visit is written immediately as unmatched,
and readers filter out that row once a later batch has matched the lab.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmill.layout import LABS, VISITS, table_path
from chartmill.operators.columns import missing_to_null
from chartmill.operators.joins import lookup
from chartmill.plans.cleaning import standardize_labs
from chartmill.scratch import resolve_output_dir
from chartmill.sinks.tables import write_table
from chartmill.sources.extracts import read_entity
from chartmill.streaming import feeds
from chartmill.streaming.feeds import AVAILABLE_NOW, TriggerConfig

MATCH_WINDOW_DAYS = 7

_WINDOW = f"INTERVAL {MATCH_WINDOW_DAYS * 24} HOURS"
_RESULT_TABLE = "lab_visit_matches"
_RESULT_SCHEMA = """visit_id string, test_name string, test_value string,
    lab_received_at timestamp_ntz, provider_id string, visit_received_at timestamp_ntz,
    matched boolean, belated boolean"""


def read_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the lab-visit pairs matched so far and the labs that are still unmatched."""
    results = spark.read.schema(_RESULT_SCHEMA).parquet(
        table_path(output_dir, _RESULT_TABLE)
    )
    join_keys = ["visit_id", "lab_received_at"]
    late_matches = results.filter("belated").select(*join_keys).distinct()
    unmatched = lookup(
        results.filter("NOT matched"), late_matches, join_keys, "left_anti"
    )
    return results.filter("matched").union(unmatched).drop("belated", "batch")


def match_labs(labs: DataFrame, visits: DataFrame, how: str = "left") -> DataFrame:
    """Join labs from the journal to visits with the same ID received within the match window.

    The join key includes a two-week bucket of `received_at`, so the rows of a hot key are spread
    across buckets and compared only with rows that are close in time.
    """
    bucket_expr = f"floor(unix_date(date({{}})) / {2 * MATCH_WINDOW_DAYS})".format
    labs = labs.selectExpr(
        "visit_id",
        "test_name",
        "test_value",
        "received_at AS lab_received_at",
        f"{bucket_expr('received_at')} AS period",
    )
    first_bucket, last_bucket = (
        bucket_expr(f"received_at {sign} {_WINDOW}") for sign in "-+"
    )
    visits = visits.selectExpr(
        "visit_id",
        "provider_id",
        "received_at AS visit_received_at",
        f"explode(sequence({first_bucket}, {last_bucket})) AS period",
    )
    in_window = F.expr(f"abs(lab_received_at - visit_received_at) <= {_WINDOW}")
    return lookup(labs, visits, ["visit_id", "period"], how, where=in_window).drop(
        "period"
    )


def start_lab_matching(
    spark: SparkSession,
    labs_dir: str,
    visits_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a streaming query that matches labs in `labs_dir` to visits in `visits_dir`."""
    results_dir = table_path(output_dir, _RESULT_TABLE)
    journal_dir = f"{output_dir}/journals/lab_matching"
    labs = standardize_labs(
        feeds.read_feed(spark, labs_dir, feeds.LAB_FEED_SCHEMA, pace)
    )
    visits = missing_to_null(
        feeds.read_feed(spark, visits_dir, feeds.VISIT_FEED_SCHEMA, pace)
    )
    events = (
        labs.selectExpr("*", "true AS is_lab")
        .unionByName(
            visits.selectExpr(
                "visit_id", "provider_id", "received_at", "false AS is_lab"
            ),
            True,
        )
        .filter("visit_id IS NOT NULL")
        .withColumn("month", F.trunc("received_at", "month"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, f"{journal_dir}/batch={batch_id}", ["month"])
        journal = spark.read.schema(f"{batch_df.schema.toDDL()}, batch bigint").parquet(
            journal_dir
        )
        new_rows = journal.filter(F.col("batch") == batch_id)
        candidates = _filter_to_match_window(journal, new_rows)
        new_lab_results = match_labs(
            new_rows.filter("is_lab"), candidates.filter("NOT is_lab")
        )
        late_matches = match_labs(
            candidates.filter(f"is_lab AND batch < {batch_id}"),
            new_rows.filter("NOT is_lab"),
            "inner",
        )
        results = new_lab_results.selectExpr(
            "*", "visit_received_at IS NOT NULL AS matched", "false AS belated"
        ).union(late_matches.selectExpr("*", "true", "true"))
        write_table(results, f"{results_dir}/batch={batch_id}")

    return feeds.start_stream(
        events, process_batch, f"{output_dir}/checkpoints/lab_matching", pace
    )


def stream_lab_visit_match(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the lab and visit feeds in micro-batches and return matched pairs and unmatched labs.

    A lab matches a visit row when they have the same `visit_id` and were received within a week of
    each other, in either order.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    feeds.run_until_caught_up(
        partial(start_lab_matching, spark, output_dir=output_dir),
        {
            entity.table: read_entity(spark, input_dir, entity)
            for entity in (LABS, VISITS)
        },
        feeds.received_date(),
        input_dir,
        output_dir,
    )
    return read_matches(spark, output_dir)


def _filter_to_match_window(journal: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Filter the journal to rows that could match `new_rows`, pruning other month partitions."""
    start, end = new_rows.selectExpr(
        f"string(min(received_at) - {_WINDOW})", f"string(max(received_at) + {_WINDOW})"
    ).first()
    start, end = (F.lit(bound).cast("timestamp_ntz") for bound in (start, end))
    partition_filter = F.col("month").between(F.trunc(start, "month"), F.to_date(end))
    return journal.filter(partition_filter & F.col("received_at").between(start, end))
