"""Success per user and test part from outcomes that become known one bundle late.

An outcome counts once any later row of its user has arrived. Each batch, and the
snapshot the stream starts from, is summarised as totals and the newest bundle of
each user and part. Such summaries add up in any order, so late rows need no special
care, and a batch that runs again after a restart replaces its own summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.sources.tables import ANSWERS_SCHEMA
from foldline.streaming.common import file_stream, run_batches

KEY = ["user_id", "part"]


def add_up(parts: DataFrame) -> DataFrame:
    """Combine summaries ``user_id, part, n, correct, at, at_n, at_correct``; ``at`` is the time of the newest bundle."""
    sums = [F.sum(c).alias(c) for c in ("n", "correct", "at_n", "at_correct")]
    newest = F.max(F.struct("at", "at_n", "at_correct")).alias("_top")
    return (parts.groupBy(*KEY, "at").agg(*sums).groupBy(*KEY).agg(*sums[:2], newest)
                 .select(*KEY, "n", "correct", "_top.*"))


def summarise(rows: DataFrame, questions: DataFrame) -> DataFrame:
    """The summary of answer rows; rows without a part only tell that time went on."""
    q = questions.select(F.col("question_id").alias("_q"), F.col("part").cast("int").alias("part")).dropDuplicates(["_q"])
    rows = rows.join(q, (F.col("content_type_id") == 0) & (F.col("content_id") == F.col("_q")), "left")
    n = F.count("part")
    right = F.count_if(F.col("part").isNotNull() & (F.col("answered_correctly") == 1))
    each = rows.groupBy(*KEY, F.col("timestamp").alias("at")).agg(n.alias("n"), right.alias("correct"))
    return add_up(each.withColumns({"at_n": F.col("n"), "at_correct": F.col("correct")}))


def start_from(history: DataFrame, questions: DataFrame, path: str) -> None:
    """Write the snapshot that the stream continues: its summary and the row ids it holds."""
    history = history.dropDuplicates(["row_id"])
    history.select("row_id").write.mode("overwrite").parquet(f"{path}/known")
    summarise(history, questions).write.mode("overwrite").parquet(f"{path}/state/batch=-1")


def run_revealed_success(spark: SparkSession, source: str, questions: DataFrame, path: str,
                         max_files: int | None = 1) -> DataFrame:
    """Apply all answer files that have arrived and return the current success per user and part."""
    known = spark.read.parquet(f"{path}/known")

    def apply(batch: DataFrame, number: int) -> None:
        new = batch.join(known, "row_id", "left_anti")
        summarise(new, questions).write.mode("overwrite").parquet(f"{path}/state/batch={number}")

    run_batches(file_stream(spark, source, ANSWERS_SCHEMA, max_files), ["row_id"], apply, f"{path}/checkpoint")
    return revealed_success(spark.read.parquet(f"{path}/state"))


def revealed_success(state: DataFrame) -> DataFrame:
    """``user_id, part, n_seen, n_revealed, n_correct`` from all summaries."""
    state = add_up(state)
    last = state.groupBy("user_id").agg(F.max("at").alias("_last"))
    pending = F.col("at") == F.col("_last")
    return state.filter(F.col("part").isNotNull()).join(last, "user_id").select(
        *KEY, F.col("n").alias("n_seen"), (F.col("n") - F.when(pending, F.col("at_n")).otherwise(0)).alias("n_revealed"),
        (F.col("correct") - F.when(pending, F.col("at_correct")).otherwise(0)).alias("n_correct"))
