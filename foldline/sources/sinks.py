"""Writers: keyed feature tables, quarantine tables and submission files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, sort_by: Sequence[str] = (),
                partition_by: Sequence[str] = (), cluster_by: Sequence[str] = (), range_by: Sequence[str] = ()) -> None:
    """Write a table so that a rerun replaces it rather than adding to it.

    ``cluster_by`` hash-partitions the output by a key, ``sort_by`` orders rows
    within each file, ``partition_by`` makes one folder per value. ``range_by`` sorts
    the whole table: each file holds one range, so a frequent key spreads over several.
    """
    out = df.repartitionByRange(*range_by).sortWithinPartitions(*range_by) if range_by else df
    if cluster_by:
        out = out.repartition(*[F.col(c) for c in cluster_by])
    if partition_by and not cluster_by:
        out = out.repartition(*[F.col(c) for c in partition_by])
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, **kw) -> DataFrame:
    """Write ``df`` (see :func:`write_table`) and return the written table.

    Reading the written table back also cuts the lineage for later stages.
    """
    write_table(df, path, **kw)
    return spark.read.parquet(path)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a new folder under ``spark.checkpoint.dir`` and read it back.

    For intermediate tables that later stages read several times: the plan
    runs once (a plain ``checkpoint()`` would run it twice unless cached), the
    lineage is cut, and a lost executor only costs a re-read of the folder.
    """
    import uuid

    from foldline.session import ensure_checkpoint_dir
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def split_valid(df: DataFrame, reason: F.Column) -> tuple[DataFrame, DataFrame]:
    """Split rows by a reason expression: NULL means valid.

    Returns the valid rows and the quarantined rows with a ``reason`` column.
    """
    tagged = df.withColumn("__reason", reason)
    good = tagged.filter(F.col("__reason").isNull()).drop("__reason")
    bad = tagged.filter(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return good, bad


def write_submission(df: DataFrame, path: str, key: str, items: str, sep: str = ",") -> None:
    """One line per key with the ranked items joined by single spaces."""
    (df.select(F.col(key).cast("string").alias(key),
               F.array_join(F.transform(items, lambda x: x.cast("string")), " ").alias(items))
       .write.mode("overwrite").option("header", True).option("sep", sep).csv(path))
