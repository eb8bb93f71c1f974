"""Question tags as a graph: co-occurrence, per-tag index and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldline.functions.columns import split_int_tags
from foldline.operators.graph import cooccurrence_edges, degree_table, label_propagation
from foldline.sources import tables as T


def question_tags(spark: SparkSession, d: str) -> DataFrame:
    return T.questions(spark, d).select("question_id", F.col("part").cast("int").alias("part"),
                                        F.explode(split_int_tags("tags")).alias("tag"))


def question_tag_graph(spark: SparkSession, d: str) -> DataFrame:
    """Weighted co-occurrence graph of question tags with degree and strength."""
    qt = question_tags(spark, d)
    v = qt.groupBy("tag").agg(F.count_distinct("question_id").alias("n_questions"))
    return degree_table(v, cooccurrence_edges(qt, "question_id", "tag"), "tag").select(
        "tag", "n_questions", "degree", "strength", "isolated", "leaf")


_QTAGS_SQL = """
qt as (select distinct question_id, part::int part, t::int tag
       from (select question_id, part, unnest(string_split_regex(trim(tags), '\\s+')) t from questions where tags is not null)
       where t <> '')
"""

QUESTION_TAG_GRAPH_SQL = "with " + _QTAGS_SQL + """,
e as (select x.tag a, y.tag b, count(*) w from qt x join qt y on x.question_id = y.question_id and x.tag < y.tag group by 1, 2),
u as (select a tag, w from e union all select b, w from e),
d as (select tag, count(*) degree, sum(w) strength from u group by 1),
v as (select tag, count(distinct question_id) n_questions from qt group by 1)
select v.tag, n_questions, coalesce(degree, 0) degree, coalesce(strength, 0)::bigint strength,
  coalesce(degree, 0) = 0 isolated, coalesce(degree, 0) = 1 leaf
from v left join d using (tag)
"""


def tag_index(spark: SparkSession, d: str) -> DataFrame:
    """Per tag: questions and lectures carrying it, share of multi-tag questions, parts covered."""
    qt = question_tags(spark, d)
    n_tags = qt.groupBy("question_id").agg(F.count(F.lit(1)).alias("_k"))
    q = (qt.join(n_tags, "question_id").groupBy("tag")
           .agg(F.count(F.lit(1)).alias("n_questions"), F.count_if(F.col("_k") > 1).alias("_multi"),
                F.collect_set("part").alias("_qp")))
    lec = T.lectures(spark, d).select(F.col("tag").cast("int").alias("tag"), F.col("part").cast("int").alias("part"))
    l = lec.groupBy("tag").agg(F.count(F.lit(1)).alias("n_lectures"), F.collect_set("part").alias("_lp"))
    return (q.join(l, "tag", "full")
             .select("tag", F.coalesce("n_questions", F.lit(0)).alias("n_questions"),
                     F.coalesce("n_lectures", F.lit(0)).alias("n_lectures"),
                     F.try_divide(F.col("_multi").cast("double"), F.col("n_questions").cast("double")).alias("multi_share"),
                     F.array_sort(F.array_distinct(F.concat(F.coalesce("_qp", F.array().cast("array<int>")),
                                                            F.coalesce("_lp", F.array().cast("array<int>"))))).alias("parts")))


TAG_INDEX_SQL = "with " + _QTAGS_SQL + """,
k as (select question_id, count(*) k from qt group by 1),
q as (select tag, count(*) n_questions, count(*) filter (where k > 1) m from qt join k using (question_id) group by 1),
p as (select tag, list_sort(list(distinct part)) parts from
        (select tag, part from qt union all select tag::int, part::int from lectures) group by 1),
l as (select tag::int tag, count(*) n_lectures from lectures group by 1)
select p.tag, coalesce(n_questions, 0) n_questions, coalesce(n_lectures, 0) n_lectures, m / n_questions multi_share, parts
from p left join q using (tag) left join l using (tag)
"""


def tag_communities(spark: SparkSession, d: str) -> DataFrame:
    """Tag communities by weighted label propagation, and each question's majority community.

    Isolated and leaf tags are set aside during propagation: a leaf joins its
    single neighbour's community afterwards, an isolated tag keeps its own.
    A question takes the most common community of its tags (ties to the
    smallest), ignoring hub tags unless they are its only tags.
    """
    qt = question_tags(spark, d)
    edges = cooccurrence_edges(qt, "question_id", "tag")
    v = qt.select("tag").distinct()
    deg = degree_table(v, edges, "tag")
    core = deg.filter(F.col("degree") > 1).select("tag")
    core_edges = (edges.join(core.withColumnRenamed("tag", "a"), "a", "left_semi")
                       .join(core.withColumnRenamed("tag", "b"), "b", "left_semi"))
    comm = label_propagation(core, core_edges, "tag")
    leaves = deg.filter("leaf").select("tag")
    leaf_nb = (edges.select(F.col("a").alias("tag"), F.col("b").alias("nb"))
               .unionByName(edges.select(F.col("b").alias("tag"), F.col("a").alias("nb")))
               .join(leaves, "tag", "left_semi"))
    leaf_comm = (leaf_nb.join(comm.withColumnRenamed("tag", "nb"), "nb", "left")
                        .select("tag", F.coalesce("community", "nb").alias("community")))
    isolated = deg.filter("isolated").select("tag", F.col("tag").alias("community"))
    tags = comm.unionByName(leaf_comm).unionByName(isolated)
    hub_cut = deg.agg(F.percentile("degree", 0.99).alias("_h"))
    hubs = deg.crossJoin(F.broadcast(hub_cut)).filter(F.col("degree") > F.col("_h")).select("tag", F.lit(True).alias("hub"))
    x = (qt.join(tags, "tag").join(hubs, "tag", "left").withColumn("hub", F.coalesce("hub", F.lit(False)))
           .withColumn("_nonhub", F.sum((~F.col("hub")).cast("int")).over(Window.partitionBy("question_id"))))
    x = x.filter(~F.col("hub") | (F.col("_nonhub") == 0))
    votes = x.groupBy("question_id", "community").agg(F.count(F.lit(1)).alias("_n"))
    best = (votes.withColumn("_r", F.row_number().over(
        Window.partitionBy("question_id").orderBy(F.col("_n").desc(), F.col("community")))).filter("_r = 1"))
    return best.select("question_id", F.col("community").cast("int").alias("community"))
