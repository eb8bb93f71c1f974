"""Profiling, drift and feature selection, each one wide aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType, NumericType,
                               ShortType, StringType)

_INT_TYPES = (ByteType, ShortType, IntegerType, LongType)
# Integer type bounds, narrowest first.
_INT_BOUNDS = [("tinyint", -128, 127), ("smallint", -32768, 32767),
               ("int", -2147483648, 2147483647), ("bigint", -9223372036854775808, 9223372036854775807)]
_FLOAT_MAX = 3.4028234663852886e38


def downcast_plan(df: DataFrame) -> DataFrame:
    """For each numeric column, the narrowest type whose bounds strictly contain its range."""
    spark = df.sparkSession
    cols = [f for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    row = df.agg(*[F.min(f.name).cast("double").alias(f"mn{i}") for i, f in enumerate(cols)],
                 *[F.max(f.name).cast("double").alias(f"mx{i}") for i, f in enumerate(cols)]).first()
    out = []
    for i, f in enumerate(cols):
        lo, hi = row[f"mn{i}"], row[f"mx{i}"]
        if lo is None:
            chosen = f.dataType.simpleString()
        elif isinstance(f.dataType, _INT_TYPES):
            chosen = next((n for n, a, b in _INT_BOUNDS if lo > a and hi < b), "bigint")
        else:
            chosen = "float" if (lo > -_FLOAT_MAX and hi < _FLOAT_MAX) else "double"
        out.append((f.name, lo, hi, chosen))
    return spark.createDataFrame(out, "column_name string, col_min double, col_max double, chosen_type string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, nulls, distinct values, top value and numeric range.

    All columns are reduced in one pass per statistic family; the per-value
    counts for the top value are one aggregate over the unpivoted table.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    n_rows = F.count(F.lit(1))
    row = df.agg(n_rows.alias("n"),
                 *[F.count_if(F.col(f.name).isNull()).alias(f"nn{i}") for i, f in enumerate(fields)],
                 *[F.count_distinct(F.col(f.name)).alias(f"nd{i}") for i, f in enumerate(fields)],
                 *[F.min(F.col(f.name)).cast("string").alias(f"mn{i}") for i, f in enumerate(fields)
                   if isinstance(f.dataType, NumericType)],
                 *[F.max(F.col(f.name)).cast("string").alias(f"mx{i}") for i, f in enumerate(fields)
                   if isinstance(f.dataType, NumericType)],
                 *[F.avg(F.col(f.name)).alias(f"av{i}") for i, f in enumerate(fields)
                   if isinstance(f.dataType, NumericType)]).first()
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.col(f.name).cast("string").alias("v")) for i, f in enumerate(fields)
    ])).alias("e")).select("e.pos", "e.v").filter(F.col("v").isNotNull())
    counts = long.groupBy("pos", "v").agg(F.count(F.lit(1)).alias("c"))
    top = counts.groupBy("pos").agg(F.min_by(F.struct(F.col("v")), F.struct(-F.col("c"), F.col("v"))).alias("t"),
                                    F.max("c").alias("top_count"))
    top = {r["pos"]: (r["t"]["v"], r["top_count"]) for r in top.collect()}
    rows = []
    for i, f in enumerate(fields):
        num = isinstance(f.dataType, NumericType)
        tv, tc = top.get(i, (None, None))
        rows.append((f.name, i, f.dataType.simpleString(), row["n"], row[f"nn{i}"], row[f"nd{i}"], tv, tc,
                     row[f"mn{i}"] if num else None, row[f"mx{i}"] if num else None,
                     float(row[f"av{i}"]) if num and row[f"av{i}"] is not None else None))
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, n_rows bigint, "
                                       "n_null bigint, n_distinct bigint, top_value string, top_count bigint, "
                                       "min_value string, max_value string, mean double")


def drop_uninformative(df: DataFrame, cols: Sequence[str], max_levels: int = 200,
                       min_variance: float = 1e-8) -> DataFrame:
    """Judge each column: all_null, constant, many_levels (strings) or low_variance (numbers)."""
    spark = df.sparkSession
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    row = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
                 *[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(cols)],
                 *[F.var_pop(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)
                   if isinstance(types[c], NumericType)]).first()
    out = []
    for i, c in enumerate(cols):
        reason = None
        if row[f"n{i}"] == 0:
            reason = "all_null"
        elif row[f"d{i}"] == 1:
            reason = "constant"
        elif isinstance(types[c], StringType) and row[f"d{i}"] > max_levels:
            reason = "many_levels"
        elif isinstance(types[c], NumericType) and row[f"v{i}"] is not None and row[f"v{i}"] < min_variance:
            reason = "low_variance"
        out.append((c, reason is None, reason))
    return spark.createDataFrame(out, "column_name string, keep boolean, reason string")


def key_overlap(spark: SparkSession, pairs: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Left-only, shared and right-only distinct values of each key pair."""
    frames = []
    for name, left, lcol, right, rcol in pairs:
        l = left.select(F.col(lcol).alias("k")).filter(F.col("k").isNotNull()).distinct().withColumn("l", F.lit(1))
        r = right.select(F.col(rcol).alias("k")).filter(F.col("k").isNotNull()).distinct().withColumn("r", F.lit(1))
        j = l.join(r, "k", "full")
        frames.append(j.agg(F.count_if(F.col("r").isNull()).alias("left_only"),
                            F.count_if(F.col("l").isNotNull() & F.col("r").isNotNull()).alias("shared"),
                            F.count_if(F.col("l").isNull()).alias("right_only"))
                       .select(F.lit(name).alias("pair"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("contained", F.col("left_only") == 0)
