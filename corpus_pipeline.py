"""From raw documents to packed training sequences, one operator at a time.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table, which is written
before the next stage reads it. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.llm import contamination, language, lines, packing, simhash
from foldline.llm.text import tokenizer_file
from foldline.sources.sinks import stage_table
from foldline.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter and texts of which no language holds half."""
    found = language.detect_languages(docs, *language.train_languages(docs))
    return found.filter("lang_pred != 'und' and score >= 0.5").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete lines that an earlier document has; a document of which nothing is left goes."""
    found = lines.drop_repeated_lines(docs).filter(~((F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the token ids of each document into pieces and place them in sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file()))


STAGES = [
    ("language identification", keep_known_languages),
    ("line removal", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
