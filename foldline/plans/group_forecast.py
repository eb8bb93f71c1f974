"""Which product groups shoppers buy from next week."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators.models import save_models
from foldline.operators.multilabel import cross_fit_combinations, cross_fit_labels, marginals
from foldline.operators.splits import kfold
from foldline.plans.fashion import _weeks
from foldline.session import work_path
from foldline.sources import tables as T
from foldline.sources.sinks import stage_table, write_and_reload


def _habits(name: str, held: F.Column) -> list[F.Column]:
    """How much, how much lately and how long ago a shopper bought, from purchases where ``held`` is true."""
    recent = F.when(held & (F.col("ago") <= 28), 1)
    return [F.log1p(F.count(F.when(held, 1))).alias(f"{name}_n"), F.log1p(F.count(recent)).alias(f"{name}_recent"),
            F.coalesce(F.exp(-F.min(F.when(held, F.col("ago"))) / 30), F.lit(0.0)).alias(f"{name}_fresh")]


def shopper_table(purchases: DataFrame, articles: DataFrame, groups: list[str]) -> tuple[DataFrame, list[str], list[str]]:
    """A row for each shopper with a history purchase: habits before the test week, and the groups bought in it."""
    p = _weeks(purchases).join(articles.select("article_id", "index_group_name"), "article_id", "left")
    start = p.agg(F.date_sub(F.max("t_dat"), 6).alias("start"))
    history = p.filter("not is_test").crossJoin(F.broadcast(start)).withColumn("ago", F.datediff("start", "t_dat"))
    own = [F.coalesce(F.col("index_group_name") == g, F.lit(False)) for g in groups]
    habits = history.groupBy("customer_id").agg(*_habits("all", F.lit(True)), *[h for k, o in enumerate(own) for h in _habits(f"g{k}", o)])
    labels = [f"bought_{k}" for k in range(len(groups))]
    bought = p.filter("is_test").groupBy("customer_id").agg(*[F.max(o.cast("int")).alias(c) for c, o in zip(labels, own)])
    features = [c for c in habits.columns if c != "customer_id"]
    return habits.join(bought, "customer_id", "left").fillna(0, labels), features, labels


def shopper_group_forecast(spark: SparkSession, d: str, k: int = 5) -> DataFrame:
    """The chance that a shopper buys from each product group in the test week, out of fold.

    ``score`` comes from one model for each group, ``joint_score`` from one model over the combinations of
    groups. Combination probabilities and all fold models are written for the next week.
    """
    articles = T.articles(spark, d)
    groups = sorted(r[0] for r in articles.select("index_group_name").distinct().collect())
    rows, features, labels = shopper_table(T.purchases(spark, d), articles, groups)
    rows = stage_table(kfold(rows, "customer_id", k), "shoppers").persist()

    def model(label: str) -> LogisticRegression:
        return LogisticRegression(labelCol=label, maxIter=50, regParam=0.02)

    alone, by_label = cross_fit_labels(rows, "customer_id", features, labels, "fold", model)
    joint, joined, classes = cross_fit_combinations(rows, "customer_id", features, labels, "fold", model)
    base = work_path(spark, "shopper_group_forecast")
    for label, models in [*by_label.items(), ("joint", joined)]:
        save_models(models, f"{base}/models/{label}")
    names = [",".join(g for bit, g in enumerate(groups) if c >> bit & 1) for c in classes]
    joint = write_and_reload(spark, joint.withColumn("combinations", F.array(*map(F.lit, names))), f"{base}/combinations")
    together = joint.select("customer_id", marginals(F.col("probability"), classes, len(groups)).alias("joint"))
    wide = rows.select("customer_id", "fold", F.array(*labels).alias("bought")).join(alone, "customer_id").join(together, "customer_id")
    each = F.explode(F.arrays_zip(F.array(*map(F.lit, groups)).alias("name"), "bought", "scores", "joint")).alias("g")
    return wide.select("customer_id", "fold", each).select("customer_id", F.col("g.name").alias("index_group_name"), "fold", F.col("g.bought").alias("bought"),
                                                           F.col("g.scores").alias("score"), F.col("g.joint").alias("joint_score"))
