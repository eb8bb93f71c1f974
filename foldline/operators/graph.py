"""Graph tables as vertex and edge DataFrames: co-occurrence, degree and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.sources.sinks import stage_table


def cooccurrence_edges(item_tags: DataFrame, item: str, tag: str) -> DataFrame:
    """Undirected weighted edges (a < b) between tags carried by the same item.

    Items carry few tags, so pairs are formed within each item only.
    """
    t = item_tags.select(item, tag).distinct()
    a, b = t.alias("a"), t.alias("b")
    return (a.join(b, (F.col(f"a.{item}") == F.col(f"b.{item}")) & (F.col(f"a.{tag}") < F.col(f"b.{tag}")))
             .groupBy(F.col(f"a.{tag}").alias("a"), F.col(f"b.{tag}").alias("b"))
             .agg(F.count(F.lit(1)).alias("weight")))


def degree_table(vertices: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    both = (edges.select(F.col("a").alias(name), "weight")
            .unionByName(edges.select(F.col("b").alias(name), "weight")))
    deg = both.groupBy(name).agg(F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("strength"))
    return (vertices.join(deg, name, "left")
                    .withColumn("degree", F.coalesce("degree", F.lit(0)).cast("long"))
                    .withColumn("strength", F.coalesce("strength", F.lit(0)).cast("long"))
                    .withColumn("isolated", F.col("degree") == 0)
                    .withColumn("leaf", F.col("degree") == 1))


def label_propagation(vertices: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Weighted label propagation on an undirected graph.

    Every vertex starts with its own id as label; each round it takes the
    label with the largest total edge weight among its neighbours (ties to
    the smallest label), keeping its own label when it has no neighbour.
    Rounds end when a state comes back: labels are then stable, or two states
    alternate for ever. Each state is staged as a table, which cuts the lineage.
    """
    und = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight")
           .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")))
    labels = vertices.select(F.col(name).alias("v"), F.col(name).alias("label"))
    seen = set()
    while True:
        votes = (und.join(labels.withColumnRenamed("v", "dst"), "dst")
                    .groupBy("src", "label").agg(F.sum("weight").alias("w")))
        best = (votes.withColumn("_r", F.row_number().over(
                    Window.partitionBy("src").orderBy(F.col("w").desc(), F.col("label"))))
                     .filter(F.col("_r") == 1).select(F.col("src").alias("v"), F.col("label").alias("new")))
        labels = (labels.join(best, "v", "left")
                        .select("v", F.coalesce("new", "label").alias("label")))
        labels = stage_table(labels, "labels")
        state = labels.agg(F.bit_xor(F.xxhash64("v", "label"))).first()[0]
        if state in seen:
            break
        seen.add(state)
    return labels.select(F.col("v").alias(name), F.col("label").alias("community"))


def least_connected(edges: DataFrame) -> DataFrame:
    """``node, least``: the smallest node that each linked node is connected to.

    ``edges`` has columns ``a`` and ``b``. In each round a node takes the smallest value
    among its neighbours, then the value of the node that this names. Every round is
    staged as a table; they end when nothing changes.
    """
    both = stage_table(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    found = stage_table(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("least")), "connected")
    while True:
        offered = both.join(found.select(F.col("node").alias("b"), "least"), "b").groupBy(F.col("a").alias("node")).agg(F.min("least").alias("offer"))
        taken = found.join(offered, "node").select("node", F.least("least", "offer").alias("to"), F.col("least").alias("before"))
        named = found.select(F.col("node").alias("to"), F.col("least").alias("next"))
        found = stage_table(taken.join(named, "to").select("node", F.least("to", "next").alias("least"), "before"), "connected")
        if found.filter("least <> before").isEmpty():
            return found.select("node", "least")
        found = found.select("node", "least")
