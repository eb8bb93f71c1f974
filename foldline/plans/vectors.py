"""Jobs over the embedding table: per-row statistics and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators.vectors import cosine_neighbors, row_stats
from foldline.sources import tables as T

VECTOR_LENGTH = 64


def embedding_row_stats(spark: SparkSession, d: str) -> DataFrame:
    """Statistics across the values of every embedding vector."""
    e = T.read_table(spark, d, "embeddings")
    return e.select("vec_id", *row_stats("embedding"))


EMBEDDING_ROW_STATS_SQL = """
with u as (select vec_id, embedding, unnest(embedding)::double x from embeddings),
s as (select vec_id, count(x) n, sum(x) total, avg(x) mean, min(x) mn, max(x) mx, median(x) med, stddev_samp(x) sd,
        skewness(x) sk, kurtosis(x) ku, count(*) filter (where x = 0) nz from u group by 1)
select e.vec_id, case when e.embedding is not null then coalesce(total, 0) end total, mean, mn "min", mx "max",
  med median, sd std, case when n >= 3 then sk end skew, case when n >= 4 then ku end kurt,
  case when e.embedding is not null then coalesce(nz, 0) end::int n_zero
from embeddings e left join s using (vec_id)
"""


def valid_vectors(e: DataFrame, length: int = VECTOR_LENGTH) -> DataFrame:
    """Vectors that are present, of the expected length and not all zero."""
    has_nonzero = F.exists("embedding", lambda v: v.isNotNull() & (v != 0))
    no_nulls = ~F.exists("embedding", lambda v: v.isNull())
    return e.filter(F.col("embedding").isNotNull() & (F.size("embedding") == length) & has_nonzero & no_nulls)


def embedding_neighbors(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    """Ten nearest vectors by cosine similarity for every valid vector."""
    e = valid_vectors(T.read_table(spark, d, "embeddings"))
    return cosine_neighbors(e, "vec_id", "embedding", k).select("vec_id", "neighbor", "rank", "cosine")


EMBEDDING_NEIGHBORS_SQL = """
with v as (select vec_id, embedding::double[] e from embeddings
           where embedding is not null and len(embedding) = 64 and list_bool_or(list_transform(embedding, lambda x: x <> 0))
             and not list_bool_or(list_transform(embedding, lambda x: x is null))),
s as (select a.vec_id, b.vec_id neighbor, list_cosine_similarity(a.e, b.e) cosine from v a join v b on a.vec_id <> b.vec_id)
select * from (select vec_id, neighbor, (row_number() over (partition by vec_id order by cosine desc, neighbor))::int rank,
  cosine from s) where rank <= 10
"""
