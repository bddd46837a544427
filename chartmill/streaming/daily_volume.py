"""Streaming visit counts per site and visit day, tolerant of duplicate and late-arriving rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmill.layout import VISITS
from chartmill.plans.cleaning import standardize_visits
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.scratch import resolve_output_dir
from chartmill.sinks.tables import KeyedTable, stored_table
from chartmill.sources.extracts import read_entity
from chartmill.streaming import feeds
from chartmill.streaming.feeds import AVAILABLE_NOW, TriggerConfig
from chartmill.streaming.totals import add_to_totals

# A visit is late if none of its rows was received within this many days of the visit day.
ON_TIME_DAYS = 3


def open_volume_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the stream's output table of daily visit counts."""
    return stored_table(spark, output_dir, "daily_volume", ["location", "visit_day"])


def start_daily_volume(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a streaming query that counts distinct visits and late visits in `landing_dir`.

    State is keyed by visit, which avoids skew from busy sites and lets duplicates be partially
    aggregated before the shuffle. A visit increments `visits` and `late_visits` when it is first
    seen, and decrements `late_visits` when its first on-time row arrives.
    """
    visits_df = (
        standardize_visits(
            feeds.read_feed(spark, landing_dir, feeds.VISIT_FEED_SCHEMA, pace), settings
        )
        .dropna(subset=["visit_id", "visit_date"])
        .withColumn("visit_day", F.to_date("visit_date"))
    )
    on_time_arrival_sql = (
        f"IF(datediff(received_at, visit_day) <= {ON_TIME_DAYS}, arrival, NULL)"
    )
    visit_state_df = (
        feeds.with_arrival_id(visits_df)
        .groupBy("location", "visit_day", "visit_id")
        .agg(
            F.expr(f"{_single_value_sql('arrival')} AS seen_in"),
            F.expr(f"{_single_value_sql(on_time_arrival_sql)} AS on_time_in"),
            F.expr("max(received_at) AS last_received_at"),
        )
    )
    increments_df = feeds.with_arrival_id(visit_state_df).selectExpr(
        "location",
        "visit_day",
        "bigint(seen_in <=> arrival) AS visits",
        "visits - bigint(on_time_in <=> arrival) AS late_visits",
        "last_received_at",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        volume_table = open_volume_table(batch_df.sparkSession, output_dir)
        add_to_totals(volume_table, batch_df, batch_id, maxima=["last_received_at"])

    return feeds.start_stream(
        increments_df, write_batch, f"{output_dir}/checkpoints/daily_volume", pace
    )


def stream_daily_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Process the visit feed in micro-batches and return current counts per site and visit day.

    Each visit is counted once, on its visit day, regardless of duplicates or late arrival. It
    counts toward `late_visits` if none of its rows was received within three days.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    feeds.run_until_caught_up(
        partial(start_daily_volume, spark, output_dir=output_dir, settings=settings),
        {VISITS.table: read_entity(spark, input_dir, VISITS)},
        feeds.received_date(),
        input_dir,
        output_dir,
    )
    return open_volume_table(spark, output_dir).read().drop("last_batch")


def _single_value_sql(expr: str) -> str:
    """Build SQL for a group's only distinct non-null `expr` value, or null if none or several."""
    return f"IF(min({expr}) = max({expr}), min({expr}), NULL)"
