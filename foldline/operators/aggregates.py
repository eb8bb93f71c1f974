"""Aggregations and reshaping: grouped statistics that reduce before they join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions.columns import logit, safe_div


def aggregate(df: DataFrame, keys: Sequence[str], spec: dict[str, Sequence[str]]) -> DataFrame:
    """Per-column statistics named ``{op}_{col}``: min, max, mean, median, std, sum, count."""
    ops = {"min": F.min, "max": F.max, "mean": F.avg, "sum": F.sum, "std": F.stddev_samp,
           "median": F.median, "count": F.count, "nunique": F.count_distinct}
    return df.groupBy(*keys).agg(*[ops[op](F.col(c)).alias(f"{op}_{c}")
                                   for c, op_list in spec.items() for op in op_list])


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count, share and cumulative share of each value, most frequent first.

    NULL is a value of its own. Positions break ties by value, NULL last. The
    window runs over the reduced value table only.
    """
    c = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    w = Window.orderBy(F.col("n").desc(), F.col(col).asc_nulls_last())
    return (c.withColumn("share", F.col("n") / total)
             .withColumn("position", F.row_number().over(w).cast("int"))
             .withColumn("cum_share", F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def modes(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """All most frequent non-null values per key, sorted, with their count."""
    c = df.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys)
    top = c.withColumn("_m", F.max("_n").over(w)).filter(F.col("_n") == F.col("_m"))
    return top.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias("modes"),
                                  F.max("_n").alias("mode_count"))


def share_profile(df: DataFrame, entity: str, category: str, weight: str,
                  levels: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Each category's share of the entity's total weight; 0 for absent levels.

    Shares are NULL when the total is 0.
    """
    names = list(names or [str(v).lower() for v in levels])
    w = F.col(weight).cast("double")
    aggs = [F.sum(w).alias("_total")] + [
        F.sum(F.when(F.col(category) == F.lit(v), w).otherwise(F.lit(0.0))).alias(f"_s{i}")
        for i, v in enumerate(levels)]
    g = df.groupBy(entity).agg(*aggs)
    return g.select(entity, F.col("_total").alias("spend"),
                    *[F.when(F.col("_total") != 0, F.col(f"_s{i}") / F.col("_total")).alias(n)
                      for i, n in enumerate(names)])


def transition_matrix(moves: DataFrame, src: str, dst: str) -> DataFrame:
    """Row-normalised move counts, with the likeliest destination(s) marked."""
    c = moves.groupBy(src, dst).agg(F.count(F.lit(1)).alias("n_moves"))
    w = Window.partitionBy(src)
    return (c.withColumn("prob", F.col("n_moves") / F.sum("n_moves").over(w))
             .withColumn("is_top", F.col("n_moves") == F.max("n_moves").over(w)))


def logit_ability(df: DataFrame, user: str, item: str, outcome: str) -> DataFrame:
    """difficulty = 1 - logit(item rate); ability = logit(user rate on the item) + difficulty."""
    y = F.col(outcome).cast("double")
    items = df.groupBy(item).agg((F.lit(1.0) - logit(F.avg(y))).alias("difficulty"))
    pairs = df.groupBy(user, item).agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("user_rate"))
    return (pairs.join(items, item, "left")
                 .withColumn("ability", logit("user_rate") + F.col("difficulty"))
                 .select(user, item, "n", "user_rate", "difficulty", "ability"))


def linear_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float],
                     names: Sequence[str]) -> DataFrame:
    """Linearly interpolated quantiles per group (exact)."""
    x = F.col(col).cast("double")
    return df.groupBy(*keys).agg(F.count(x).alias("n"),
                                 *[F.percentile(x, p).alias(n) for p, n in zip(probs, names)])


def grade_accuracy(acc) -> F.Column:
    """Accuracy group: 0 at accuracy 0, 3 at 1, 2 at 0.5, else 1."""
    acc = F.col(acc) if isinstance(acc, str) else acc
    return (F.when(acc == 0, 0).when(acc == 1, 3).when(acc == 0.5, 2).otherwise(1)).cast("int")


def ratio(a: str, b: str, name: str):
    return safe_div(a, b).alias(name)
