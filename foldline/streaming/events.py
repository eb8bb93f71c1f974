"""Browsing and game telemetry streams. Each batch is written as a summary, and summaries add up in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.columns import canonical_action, epoch_ms_to_day
from foldline.sources.tables import BROWSE_SCHEMA
from foldline.streaming.common import file_stream, write_summaries

COUNTS = {"n_clicks": "clicks", "n_carts": "carts", "n_orders": "orders"}


def count_actions(events: DataFrame) -> DataFrame:
    """Actions of a batch per item, day and session."""
    return (events.groupBy("aid", epoch_ms_to_day("ts").alias("day"), "session")
                  .agg(*[F.count_if(F.col("type") == t).alias(c) for c, t in COUNTS.items()]))


def run_item_day_counts(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = 1) -> DataFrame:
    """Apply available browse files; return per item and day counts and distinct sessions.

    Late events add to the day they belong to.
    """
    events = file_stream(spark, source, BROWSE_SCHEMA, max_files)
    clean = events.withColumn("type", canonical_action("type")).filter(F.col("type").isNotNull())
    sums = [F.sum(c).alias(c) for c in COUNTS]
    return (write_summaries(clean, ["session", "aid", "ts", "type"], count_actions, sink, checkpoint)
            .groupBy("aid", "day", "session").agg(*sums)
            .groupBy("aid", "day").agg(*sums, F.count(F.lit(1)).alias("n_sessions")))


# ---------------------------------------------------------------------------
GAME_SCHEMA = ("event_id string, game_session string, timestamp timestamp, event_data string, "
               "installation_id string, event_count int, event_code int, game_time long, title string, "
               "type string, world string")


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Size, duration, attempts and the earliest event of each game session in a batch."""
    code = F.when(F.col("title").startswith("Owl Ruler"), F.lit(4110)).otherwise(F.lit(4100))
    attempt = (F.col("type") == "Assessment") & (F.col("event_code") == code)
    correct = F.from_json("event_data", "correct boolean")["correct"]
    return events.groupBy("game_session").agg(
        F.min(F.struct("timestamp", "event_count", "title", "installation_id")).alias("first"), F.count(F.lit(1)).alias("n_events"),
        F.max("game_time").alias("duration_ms"), F.count_if(attempt).alias("n_attempts"), F.count_if(attempt & correct).alias("n_correct"))


def run_game_sessions(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = 1) -> DataFrame:
    """Apply available telemetry files (copies of an event once); return one summary row per game session."""
    events = file_stream(spark, source, GAME_SCHEMA, max_files)
    both = write_summaries(events, ["game_session", "event_count"], summarise_sessions, sink, checkpoint).groupBy("game_session").agg(
        F.min("first").alias("first"), F.sum("n_events").alias("n_events"), F.max("duration_ms").alias("duration_ms"),
        F.sum("n_attempts").alias("n_attempts"), F.sum("n_correct").alias("n_correct"))
    return both.select("game_session", "first.installation_id", "first.title", F.col("first.timestamp").alias("start"), "n_events",
                       "duration_ms", "n_attempts", "n_correct")
