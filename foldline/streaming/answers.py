"""Answer-log streams: per-user state and first-seen flags, correct under any batching.

Each batch is written as a summary of its own. Summaries add up in any order, so late rows
need no special care, and a batch that runs again after a restart replaces its own summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldline.operators.recommend import top_k
from foldline.sources.tables import ANSWERS_SCHEMA
from foldline.streaming.common import file_stream, write_summaries

RECENT = 7


def summarise_users(rows: DataFrame) -> DataFrame:
    """Counts, latest time and the latest question rows of each user in a batch."""
    question = F.col("content_type_id") == 0
    counts = rows.groupBy("user_id").agg(
        F.count_if(question).alias("n_questions"), F.count_if(question & (F.col("answered_correctly") == 1)).alias("n_correct"),
        F.count_if(F.col("content_type_id") == 1).alias("n_lectures"), F.max("timestamp").alias("last_timestamp"))
    latest = top_k(rows.filter(question), ["user_id"], [F.col("timestamp").desc(), F.col("row_id").desc()], RECENT)
    recent = latest.groupBy("user_id").agg(F.collect_list(F.struct("timestamp", "row_id", "answered_correctly")).alias("recent"))
    return counts.join(recent, "user_id", "left")


def user_state(summaries: DataFrame) -> DataFrame:
    """The current state of each user from the summaries of all batches."""
    # A user without questions has no list at all, which collect_list leaves out.
    recent = F.slice(F.sort_array(F.flatten(F.collect_list("recent")), asc=False), 1, RECENT)
    return summaries.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ("n_questions", "n_correct", "n_lectures")], F.max("last_timestamp").alias("last_timestamp"),
        F.transform(F.reverse(recent), lambda r: r["answered_correctly"]).alias("recent_outcomes"))


def run_user_state(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = 1) -> DataFrame:
    """Apply every available answer file to the user state and return the current table."""
    rows = file_stream(spark, source, ANSWERS_SCHEMA, max_files)
    return user_state(write_summaries(rows, ["row_id"], summarise_users, sink, checkpoint))


# ---------------------------------------------------------------------------
def _is_first() -> F.Column:
    w = Window.partitionBy("user_id", "content_id").orderBy("timestamp", "row_id")
    return F.row_number().over(w) == 1


def flag_first(rows: DataFrame) -> DataFrame:
    """The rows of a batch, with the earliest of each user and content flagged."""
    return rows.select("row_id", "user_id", "content_id", "timestamp", _is_first().alias("first_seen"))


def first_seen(flagged: DataFrame) -> DataFrame:
    """Flags over all batches: of the firsts of each batch, only the earliest keeps its flag."""
    cols = ["row_id", "user_id", "content_id"]
    firsts = flagged.filter("first_seen").select(*cols, _is_first().alias("first_seen"))
    return firsts.unionByName(flagged.filter("not first_seen").select(*cols, "first_seen"))


def run_first_seen(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = 1) -> DataFrame:
    """Flag every available answer row and return the current flags; a late earlier row takes the flag over."""
    rows = file_stream(spark, source, ANSWERS_SCHEMA, max_files)
    return first_seen(write_summaries(rows, ["row_id"], flag_first, sink, checkpoint))
