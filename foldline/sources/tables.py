"""Readers for the raw tables, with declared schemas and light cleaning.

Every loader takes the folder that holds the tables; a table ``name`` is read
from ``{folder}/{name}.parquet`` (a file or a folder of shards).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType)

from foldline.functions.columns import canonical_action

# Declared schema of the answer log, for text sources.
ANSWERS_SCHEMA = StructType([
    StructField("row_id", LongType()), StructField("timestamp", LongType()),
    StructField("user_id", LongType()), StructField("content_id", IntegerType()),
    StructField("content_type_id", ByteType()), StructField("task_container_id", IntegerType()),
    StructField("user_answer", ByteType()), StructField("answered_correctly", ByteType()),
    StructField("prior_question_elapsed_time", FloatType()),
    StructField("prior_question_had_explanation", BooleanType()),
])

BROWSE_SCHEMA = StructType([
    StructField("session", LongType()), StructField("aid", LongType()),
    StructField("ts", LongType()), StructField("type", StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read one table; ``columns`` prunes at the scan."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_csv(spark: SparkSession, path: str, schema: StructType, columns=None,
             sep: str = ",") -> DataFrame:
    """Delimited text with a header, read with a declared schema."""
    df = spark.read.schema(schema).option("header", True).option("sep", sep).csv(path)
    return df.select(*columns) if columns else df


def read_shards(spark: SparkSession, paths, casts: dict[str, str]) -> DataFrame:
    """Read shards that disagree on types: cast each to ``casts``, then stack."""
    frames = []
    for p in paths:
        df = spark.read.parquet(p)
        frames.append(df.select(*[F.col(c).try_cast(casts[c]).alias(c) if c in casts else F.col(c)
                                  for c in df.columns]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def with_source_key(df: DataFrame, pattern: str, name: str) -> DataFrame:
    """Take a key from the source file name with a regular expression group."""
    return df.withColumn(name, F.regexp_extract(F.col("_metadata.file_name"), pattern, 1))


# ---- answer log -------------------------------------------------------------

def answers(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """The answer log with repeated row_ids kept once.

    Rows that share a row_id are copies, so any one of them may stay. Few rows repeat, so
    they are dealt out before copies are dropped: a task that looked for copies in its
    own part of the file first would hold all of that part in memory.
    """
    df = read_table(spark, folder, "answers").repartition("row_id").dropDuplicates(["row_id"])
    return df.select(*columns) if columns else df


def questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


def lectures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lectures")


# ---- browsing sessions ------------------------------------------------------

def browse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Browse events with a canonical type, exact repeats once, unknown types left out."""
    df = read_table(spark, folder, "browse_events")
    return (df.withColumn("type", canonical_action("type"))
              .filter(F.col("type").isNotNull())
              .dropDuplicates(["session", "aid", "ts", "type"]))


def session_truth(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "session_truth")


# ---- fashion retail ---------------------------------------------------------

def purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases; identical rows are separate units and all stay."""
    return read_table(spark, folder, "purchases")


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "articles")


def shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shoppers")


# ---- credit -----------------------------------------------------------------

def loan_cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_cases")


# ---- game telemetry ---------------------------------------------------------

def game_events(spark: SparkSession, folder: str) -> DataFrame:
    """Game events; rows equal in game_session and event_count are copies, kept once."""
    return read_table(spark, folder, "game_events").dropDuplicates(["game_session", "event_count"])
