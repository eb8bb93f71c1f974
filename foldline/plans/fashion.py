"""Fashion retail: shopper profiles, article statistics, candidates and MAP@12.

Purchase rows that are identical are separate units and all count. Articles
are ids with leading zeros and stay text. The test week is the seven days
ending on the latest purchase date; history is everything before it; last week
is the seven days before the test week.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldline.functions.columns import safe_div, week_start_wednesday
from foldline.operators.aggregates import share_profile, value_counts
from foldline.operators.item_weights import item_weights, recommend_by_weights
from foldline.operators.recommend import (coverage, expand, fuse_rankings, global_top, map_at_k, top_k,
                                          user_cf)
from foldline.operators.series import CURVATURE_UNIT, busiest, curvatures, daily_series, share_around, slopes
from foldline.sources import tables as T
from foldline.sources.sinks import stage_table, write_and_reload
from foldline.session import work_path

# Index groups of the article table, and their share column names.
INDEX_GROUPS = ("Womens", "Kids", "Young", "Mens", "Active")


def _weeks(p: DataFrame) -> DataFrame:
    """Add ``period``: test, last_week (also history) or history, from the latest date."""
    latest = p.agg(F.max("t_dat").alias("_latest"))
    p = p.crossJoin(F.broadcast(latest))
    test_start = F.date_sub("_latest", 6)
    return (p.withColumn("is_test", F.col("t_dat") >= test_start)
             .withColumn("is_last_week", (F.col("t_dat") < test_start) & (F.col("t_dat") >= F.date_sub("_latest", 13)))
             .drop("_latest"))


_WEEKS_SQL = """
pw as (select p.*, t_dat >= m - 6 is_test, t_dat < m - 6 and t_dat >= m - 13 is_last_week
       from purchases p, (select max(t_dat) m from purchases))
"""


def _with_group(spark: SparkSession, d: str, p: DataFrame) -> DataFrame:
    a = T.articles(spark, d).select("article_id", "index_group_name", "product_type_name")
    return p.join(a, "article_id", "left")


# ---------------------------------------------------------------------------
def active_day_runs(spark: SparkSession, d: str) -> DataFrame:
    """Buying days per shopper and their longest run of consecutive days."""
    days = T.purchases(spark, d).select("customer_id", "t_dat").distinct()
    w = Window.partitionBy("customer_id").orderBy("t_dat")
    runs = (days.withColumn("_island", F.date_sub("t_dat", F.row_number().over(w).cast("int")))
                .groupBy("customer_id", "_island").agg(F.count(F.lit(1)).alias("_len"),
                                                       F.min("t_dat").alias("_a"), F.max("t_dat").alias("_b")))
    return runs.groupBy("customer_id").agg(F.sum("_len").alias("active_days"), F.max("_len").alias("longest_run"),
                                           F.min("_a").alias("first_date"), F.max("_b").alias("last_date"))


ACTIVE_DAY_RUNS_SQL = """
with d as (select distinct customer_id, t_dat from purchases),
i as (select customer_id, t_dat, t_dat - (row_number() over (partition by customer_id order by t_dat))::int g from d),
r as (select customer_id, g, count(*) n, min(t_dat) a, max(t_dat) b from i group by 1, 2)
select customer_id, sum(n)::bigint active_days, max(n) longest_run, min(a) first_date, max(b) last_date
from r group by 1
"""


# ---------------------------------------------------------------------------
def group_purchase_recurrence(spark: SparkSession, d: str) -> DataFrame:
    """How regularly a shopper bought from a product group before each buying day."""
    p = _with_group(spark, d, T.purchases(spark, d))
    days = p.select("customer_id", "t_dat").distinct()
    days = days.withColumn("days_so_far", F.row_number().over(
        Window.partitionBy("customer_id").orderBy("t_dat")).cast("long"))
    gd = p.select("customer_id", "t_dat", "index_group_name").distinct()
    wg = Window.partitionBy("customer_id", "index_group_name").orderBy("t_dat")
    gd = (gd.withColumn("prior_group_days", (F.row_number().over(wg) - 1).cast("long"))
            .withColumn("days_since_group", F.datediff("t_dat", F.lag("t_dat").over(wg))))
    return (gd.join(days, ["customer_id", "t_dat"])
              .select("customer_id", "t_dat", "index_group_name", "days_so_far", "prior_group_days",
                      safe_div("prior_group_days", "days_so_far").alias("recurrence"), "days_since_group"))


GROUP_PURCHASE_RECURRENCE_SQL = """
with p as (select p.customer_id, p.t_dat, a.index_group_name from purchases p left join articles a using (article_id)),
dd as (select customer_id, t_dat, row_number() over (partition by customer_id order by t_dat) days_so_far
       from (select distinct customer_id, t_dat from p)),
g as (select customer_id, t_dat, index_group_name,
        row_number() over w - 1 prior_group_days, (t_dat - lag(t_dat) over w)::int days_since_group
      from (select distinct customer_id, t_dat, index_group_name from p)
      window w as (partition by customer_id, index_group_name order by t_dat))
select customer_id, t_dat, index_group_name, days_so_far, prior_group_days,
  prior_group_days / days_so_far recurrence, days_since_group
from g join dd using (customer_id, t_dat)
"""


# ---------------------------------------------------------------------------
def article_count_encode(spark: SparkSession, d: str) -> DataFrame:
    """Each purchase with how often its article occurs and how many shoppers share its postcode."""
    p = T.purchases(spark, d)
    freq = p.groupBy("article_id").agg(F.count(F.lit(1)).alias("article_freq"))
    s = T.shoppers(spark, d).select("customer_id", "postal_code")
    pc = s.groupBy("postal_code").agg(F.count(F.lit(1)).alias("postcode_freq"))
    buyer_pc = s.join(pc, "postal_code").select("customer_id", "postcode_freq")
    return (p.join(freq, "article_id").join(buyer_pc, "customer_id", "left")
             .select("t_dat", "customer_id", "article_id", "price", "article_freq", "postcode_freq"))


ARTICLE_COUNT_ENCODE_SQL = """
select p.t_dat, p.customer_id, p.article_id, p.price,
  count(*) over (partition by p.article_id) article_freq, pc.n postcode_freq
from purchases p left join shoppers s using (customer_id)
left join (select postal_code, count(*) n from shoppers group by 1) pc using (postal_code)
"""


# ---------------------------------------------------------------------------
def group_shares(spark: SparkSession, d: str) -> DataFrame:
    p = T.purchases(spark, d).join(T.articles(spark, d).select("article_id", "index_group_name"), "article_id")
    return share_profile(p, "customer_id", "index_group_name", "price", INDEX_GROUPS)


def customer_group_shares(spark: SparkSession, d: str) -> DataFrame:
    """Each shopper's spend split across the five index groups."""
    return group_shares(spark, d)


CUSTOMER_GROUP_SHARES_SQL = """
with p as (select p.customer_id, p.price, a.index_group_name g from purchases p join articles a using (article_id))
select customer_id, sum(price) spend,
  case when sum(price) <> 0 then sum(case when g = 'Womens' then price else 0 end) / sum(price) end womens,
  case when sum(price) <> 0 then sum(case when g = 'Kids' then price else 0 end) / sum(price) end kids,
  case when sum(price) <> 0 then sum(case when g = 'Young' then price else 0 end) / sum(price) end young,
  case when sum(price) <> 0 then sum(case when g = 'Mens' then price else 0 end) / sum(price) end mens,
  case when sum(price) <> 0 then sum(case when g = 'Active' then price else 0 end) / sum(price) end active
from p group by 1
"""


# ---------------------------------------------------------------------------
def customer_purchase_profile(spark: SparkSession, d: str) -> DataFrame:
    """One row per shopper describing their buying history and attributes."""
    p = _with_group(spark, d, T.purchases(spark, d))
    agg = p.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("article_id").alias("n_articles"),
        F.count_distinct(week_start_wednesday("t_dat")).alias("n_weeks"), F.max("t_dat").alias("last_date"),
        F.avg("price").alias("mean_price"),
        (F.count_if(F.col("sales_channel_id") == 1) / (F.count_if(F.col("sales_channel_id") == 2) + F.lit(0.1)))
        .alias("channel_ratio"),
        (F.count_if(F.col("index_group_name") == "Womens") / F.count(F.lit(1))).alias("womens_share"))
    s = T.shoppers(spark, d)
    return (s.join(agg, "customer_id", "left")
             .select("customer_id", "age", "postal_code", F.upper("fashion_news_frequency").alias("news"),
                     F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                     F.coalesce("n_articles", F.lit(0)).alias("n_articles"),
                     F.coalesce("n_weeks", F.lit(0)).alias("n_weeks"),
                     "last_date", "mean_price", "channel_ratio", "womens_share"))


CUSTOMER_PURCHASE_PROFILE_SQL = """
with p as (select p.*, a.index_group_name from purchases p left join articles a using (article_id)),
g as (select customer_id, count(*) n_rows, count(distinct article_id) n_articles,
        count(distinct t_dat - ((isodow(t_dat) - 3 + 7) % 7)::int) n_weeks, max(t_dat) last_date, avg(price) mean_price,
        count(*) filter (where sales_channel_id = 1) / (count(*) filter (where sales_channel_id = 2) + 0.1) channel_ratio,
        count(*) filter (where index_group_name = 'Womens') / count(*) womens_share
      from p group by 1)
select s.customer_id, s.age, s.postal_code, upper(s.fashion_news_frequency) news,
  coalesce(n_rows, 0) n_rows, coalesce(n_articles, 0) n_articles, coalesce(n_weeks, 0) n_weeks,
  last_date, mean_price, channel_ratio, womens_share
from shoppers s left join g using (customer_id)
"""


# ---------------------------------------------------------------------------
def article_week_features(spark: SparkSession, d: str) -> DataFrame:
    """Weekly units, revenue, buyers and rank of each article, with last week's units."""
    p = T.purchases(spark, d).withColumn("week_start", week_start_wednesday("t_dat"))
    g = p.groupBy("article_id", "week_start").agg(F.count(F.lit(1)).alias("n_units"), F.sum("price").alias("revenue"),
                                                  F.count_distinct("customer_id").alias("n_buyers"))
    g = g.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("week_start").orderBy(F.col("n_units").desc())).cast("int"))
    prev = g.select("article_id", F.date_add("week_start", 7).alias("week_start"), F.col("n_units").alias("prev_units"))
    return (g.join(prev, ["article_id", "week_start"], "left")
             .withColumn("prev_units", F.coalesce("prev_units", F.lit(0)).cast("long")))


ARTICLE_WEEK_FEATURES_SQL = """
with p as (select *, t_dat - ((isodow(t_dat) - 3 + 7) % 7)::int week_start from purchases),
g as (select article_id, week_start, count(*) n_units, sum(price) revenue, count(distinct customer_id) n_buyers
      from p group by 1, 2)
select g.article_id, g.week_start, g.n_units, g.revenue, g.n_buyers,
  (dense_rank() over (partition by g.week_start order by g.n_units desc))::int rank,
  coalesce(h.n_units, 0) prev_units
from g left join g h on h.article_id = g.article_id and h.week_start = g.week_start - 7
"""


# ---------------------------------------------------------------------------
def price_quantiles_by_group(spark: SparkSession, d: str) -> DataFrame:
    """Deciles and median of purchase prices per index group, linearly interpolated.

    Prices are reduced to (group, price, count) first; the interpolation reads
    the two sorted neighbours at position q (n - 1) from running counts.
    """
    p = T.purchases(spark, d).join(T.articles(spark, d).select("article_id", "index_group_name"), "article_id")
    v = p.groupBy("index_group_name", "price").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("index_group_name").orderBy("price")
    v = (v.withColumn("hi", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
          .withColumn("lo", F.col("hi") - F.col("c") + 1)
          .withColumn("n", F.sum("c").over(Window.partitionBy("index_group_name"))))
    names = (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))
    for name, q in names:
        v = v.withColumn(f"_h_{name}", F.lit(q) * (F.col("n") - 1))

    def at(pos):
        return F.min(F.when((F.col("lo") <= pos) & (F.col("hi") >= pos), F.col("price")))

    out = v.groupBy("index_group_name").agg(
        F.first("n").alias("n"),
        *[x for name, _q in names for x in (
            at(F.floor(f"_h_{name}")).alias(f"_a_{name}"), at(F.ceil(f"_h_{name}")).alias(f"_b_{name}"),
            F.first(f"_h_{name}").alias(f"_h_{name}"))])
    for name, _q in names:
        h = F.col(f"_h_{name}")
        out = out.withColumn(name, F.col(f"_a_{name}") + (h - F.floor(h)) * (F.col(f"_b_{name}") - F.col(f"_a_{name}")))
    return out.select("index_group_name", "n", "p10", "p50", "p90")


PRICE_QUANTILES_BY_GROUP_SQL = """
select a.index_group_name, count(*) n, quantile_cont(price, 0.1) p10, quantile_cont(price, 0.5) p50,
  quantile_cont(price, 0.9) p90
from purchases p join articles a using (article_id) group by 1
"""


# ---------------------------------------------------------------------------
def product_type_value_counts(spark: SparkSession, d: str) -> DataFrame:
    """Purchase rows per product type with share and cumulative share."""
    p = _with_group(spark, d, T.purchases(spark, d))
    return value_counts(p, "product_type_name").select("product_type_name", "n", "share", "position", "cum_share")


PRODUCT_TYPE_VALUE_COUNTS_SQL = """
with c as (select a.product_type_name, count(*) n from purchases p left join articles a using (article_id) group by 1),
r as (select *, n / sum(n) over () share,
        row_number() over (order by n desc, product_type_name asc nulls last)::int position from c)
select product_type_name, n, share, position,
  sum(share) over (order by position rows between unbounded preceding and current row) cum_share from r
"""


# ---------------------------------------------------------------------------
def last_week_popular(p: DataFrame, k: int = 12) -> DataFrame:
    lw = p.filter("is_last_week").groupBy("article_id").agg(F.count(F.lit(1)).alias("n"))
    return global_top(lw, [F.col("n").desc(), F.col("article_id")], k)


def popular_article_candidates(spark: SparkSession, d: str) -> DataFrame:
    """The twelve most bought articles of the week before the test week."""
    return last_week_popular(_weeks(T.purchases(spark, d))).select("rank", "article_id", "n")


POPULAR_ARTICLE_CANDIDATES_SQL = "with " + _WEEKS_SQL + """
select * from (select (row_number() over (order by count(*) desc, article_id))::int rank, article_id, count(*) n
  from pw where is_last_week group by article_id) where rank <= 12
"""


# ---------------------------------------------------------------------------
def postcode_candidates(spark: SparkSession, d: str, days: int = 28, k: int = 12) -> DataFrame:
    """Top recent articles of each shopper's postcode, or of the busiest postcode."""
    p = T.purchases(spark, d)
    latest = p.agg(F.max("t_dat").alias("_m"))
    s = T.shoppers(spark, d).select("customer_id", "postal_code")
    recent = (p.crossJoin(F.broadcast(latest)).filter(F.col("t_dat") > F.date_sub("_m", days))
               .join(s, "customer_id"))
    counts = recent.groupBy("postal_code", "article_id").agg(F.count(F.lit(1)).alias("n"))
    lists = top_k(counts, ["postal_code"], [F.col("n").desc(), F.col("article_id")], k)
    busiest = (recent.groupBy("postal_code").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("postal_code")).limit(1).select(F.col("postal_code").alias("_fb")))
    fallback = lists.join(F.broadcast(busiest), lists.postal_code == busiest._fb).select("rank", "article_id")
    has = lists.select("postal_code").distinct().withColumn("_has", F.lit(True))
    sh = s.join(has, "postal_code", "left")
    own = sh.filter(F.col("_has").isNotNull()).join(lists, "postal_code").select(
        "customer_id", "rank", "article_id", F.lit(False).alias("from_fallback"))
    fb = expand(sh.filter(F.col("_has").isNull()).select("customer_id"), fallback, max_rows=k).select(
        "customer_id", "rank", "article_id", F.lit(True).alias("from_fallback"))
    return own.unionByName(fb)


POSTCODE_CANDIDATES_SQL = """
with r as (select p.*, s.postal_code from purchases p join shoppers s using (customer_id)
           where t_dat > (select max(t_dat) from purchases) - 28),
c as (select postal_code, article_id, count(*) n from r group by 1, 2),
l as (select * from (select postal_code, article_id,
        (row_number() over (partition by postal_code order by n desc, article_id))::int rank from c) where rank <= 12),
b as (select postal_code from r group by 1 order by count(*) desc, postal_code limit 1)
select s.customer_id, l.rank, l.article_id, false from_fallback from shoppers s join l using (postal_code)
union all
select s.customer_id, l.rank, l.article_id, true from shoppers s, b join l using (postal_code)
where s.postal_code not in (select postal_code from l)
"""


# ---------------------------------------------------------------------------
def _history_lists(p: DataFrame, k: int = 12) -> DataFrame:
    h = p.filter(~F.col("is_test")).groupBy("customer_id", "article_id").agg(
        F.max("t_dat").alias("_last"), F.count(F.lit(1)).alias("_n"))
    return top_k(h, ["customer_id"], [F.col("_last").desc(), F.col("_n").desc(), F.col("article_id")], k, "position")


def repurchase_with_popular(p: DataFrame, customers: DataFrame, k: int = 12) -> DataFrame:
    """Own recent articles first, filled to k with last week's best sellers not yet listed."""
    hist = _history_lists(p, k).join(customers, "customer_id", "left_semi")
    pop = last_week_popular(p, 2 * k).select("article_id", F.col("rank").alias("_pr"))
    fill = expand(customers, pop, max_rows=2 * k)
    fill = fill.join(hist.select("customer_id", "article_id"), ["customer_id", "article_id"], "left_anti")
    merged = (hist.select("customer_id", "article_id", F.struct(F.lit(0).alias("s"), F.col("position").alias("r")).alias("_o"))
              .unionByName(fill.select("customer_id", "article_id",
                                       F.struct(F.lit(1).alias("s"), F.col("_pr").alias("r")).alias("_o"))))
    return top_k(merged, ["customer_id"], [F.col("_o")], k, "position").drop("_o")


def fashion_last_week_map12(spark: SparkSession, d: str) -> DataFrame:
    """MAP@12 of 'own history, then last week's best sellers' on the test week."""
    p = _weeks(T.purchases(spark, d))
    actual = p.filter("is_test").select("customer_id", "article_id").distinct()
    customers = actual.select("customer_id").distinct()
    pred = repurchase_with_popular(p, customers)
    return map_at_k(pred, actual, "customer_id", "article_id", 12)


FASHION_LAST_WEEK_MAP12_SQL = "with " + _WEEKS_SQL + """,
act as (select distinct customer_id, article_id from pw where is_test),
h as (select customer_id, article_id, row_number() over (partition by customer_id
        order by max(t_dat) desc, count(*) desc, article_id) pos from pw where not is_test group by 1, 2),
pop as (select article_id, row_number() over (order by count(*) desc, article_id) pr from pw where is_last_week
        group by 1 qualify pr <= 24),
c as (select distinct customer_id from act),
f as (select c.customer_id, pop.article_id, 1 s, pr r from c, pop
      where not exists (select 1 from h where h.customer_id = c.customer_id and h.article_id = pop.article_id and h.pos <= 12)),
l as (select customer_id, article_id, row_number() over (partition by customer_id order by s, r) position from
       (select customer_id, article_id, 0 s, pos r from h where pos <= 12 and customer_id in (select customer_id from c)
        union all select * from f) qualify position <= 12),
hits as (select l.customer_id, l.position, row_number() over (partition by l.customer_id order by l.position) k
         from l join act using (customer_id, article_id)),
n as (select customer_id, count(*) n_actual from act group by 1)
select n.customer_id, n.n_actual::int n_actual, coalesce(sum(k / position), 0) / least(n.n_actual, 12) ap
from n left join hits using (customer_id) group by n.customer_id, n.n_actual
"""


# ---------------------------------------------------------------------------
def map_at_12_scoring(spark: SparkSession, d: str, lists: DataFrame | None = None) -> DataFrame:
    """Mean average precision at 12 of submitted lists (default: last 12 purchase rows)."""
    p = _weeks(T.purchases(spark, d))
    actual = p.filter("is_test").select("customer_id", "article_id").distinct()
    if lists is None:
        lists = top_k(p.filter(~F.col("is_test")), ["customer_id"],
                      [F.col("t_dat").desc(), F.col("article_id")], 12, "position")
    ap = map_at_k(lists, actual, "customer_id", "article_id", 12)
    return ap.agg(F.count(F.lit(1)).alias("n_customers"), F.avg("ap").alias("map"))


MAP_AT_12_SCORING_SQL = "with " + _WEEKS_SQL + """,
act as (select distinct customer_id, article_id from pw where is_test),
l as (select customer_id, article_id, row_number() over (partition by customer_id order by t_dat desc, article_id) position
      from pw where not is_test qualify position <= 12),
fst as (select customer_id, article_id, min(position) position from l group by 1, 2),
hits as (select customer_id, position, row_number() over (partition by customer_id order by position) k
         from fst join act using (customer_id, article_id)),
n as (select customer_id, count(*) n_actual from act group by 1),
ap as (select n.customer_id, coalesce(sum(k / position), 0) / least(n.n_actual, 12) ap
       from n left join hits using (customer_id) group by n.customer_id, n.n_actual)
select count(*) n_customers, avg(ap) map from ap
"""


# ---------------------------------------------------------------------------
def candidate_coverage(spark: SparkSession, d: str) -> DataFrame:
    """How much of the test week the history-plus-popular candidates would retrieve."""
    p = _weeks(T.purchases(spark, d))
    truth = p.filter("is_test").select("customer_id", "article_id").distinct()
    customers = truth.select("customer_id").distinct()
    hist = p.filter(~F.col("is_test"))
    own = hist.select("customer_id", "article_id").distinct()
    pop = last_week_popular(p).select("article_id")
    cands = own.unionByName(expand(customers, pop, max_rows=12).select("customer_id", "article_id"))
    test_start = p.agg(F.date_sub(F.max("t_dat"), 6).alias("_ts"))
    seg = (hist.groupBy("customer_id").agg(F.max("t_dat").alias("_last")).crossJoin(F.broadcast(test_start))
               .select("customer_id", F.when(F.col("_last") >= F.date_sub("_ts", 28), "active")
                       .otherwise("lapsed").alias("segment")))
    seg = customers.join(seg, "customer_id", "left").select(
        "customer_id", F.coalesce("segment", F.lit("cold")).alias("segment"))
    return coverage(cands, truth, "customer_id", "article_id", seg)


CANDIDATE_COVERAGE_SQL = "with " + _WEEKS_SQL + """,
t as (select distinct customer_id, article_id from pw where is_test),
ts as (select max(t_dat) - 6 ts from pw),
pop as (select article_id from pw where is_last_week group by 1 order by count(*) desc, article_id limit 12),
cand as (select distinct customer_id, article_id from pw where not is_test
         union select c.customer_id, pop.article_id from (select distinct customer_id from t) c, pop),
seg as (select c.customer_id, case when h.l is null then 'cold' when h.l >= (select ts from ts) - 28 then 'active'
          else 'lapsed' end segment
        from (select distinct customer_id from t) c
        left join (select customer_id, max(t_dat) l from pw where not is_test group by 1) h using (customer_id)),
x as (select t.*, seg.segment, cand.article_id is not null hit from t join seg using (customer_id)
      left join cand using (customer_id, article_id)),
g as (select segment, count(distinct customer_id) n_customers, count(*) n_truth, count(*) filter (where hit) retrieved,
        count(distinct case when hit then article_id end) items_hit from x group by 1
      union all
      select 'all', count(distinct customer_id), count(*), count(*) filter (where hit),
        count(distinct case when hit then article_id end) from x)
select segment, n_customers, n_truth, retrieved, retrieved / n_truth recall, items_hit from g
"""


# ---------------------------------------------------------------------------
def user_cf_recommend(spark: SparkSession, d: str) -> DataFrame:
    """Articles of the twenty most similar shoppers by shared history purchases."""
    p = _weeks(T.purchases(spark, d))
    baskets = p.filter(~F.col("is_test")).select("customer_id", "article_id").distinct()
    return user_cf(baskets, "customer_id", "article_id", 20, 12)


USER_CF_RECOMMEND_SQL = "with " + _WEEKS_SQL + """,
b as (select distinct customer_id, article_id from pw where not is_test),
n as (select customer_id, count(*) n from b group by 1),
s as (select x.customer_id u, y.customer_id v, count(*) / sqrt(any_value(nu.n) * any_value(nv.n)) sim
      from b x join b y on x.article_id = y.article_id and x.customer_id <> y.customer_id
      join n nu on nu.customer_id = x.customer_id join n nv on nv.customer_id = y.customer_id group by 1, 2),
nb as (select u, v, sim from (select *, row_number() over (partition by u order by sim desc, v) r from s where sim > 0)
       where r <= 20 union all select customer_id, customer_id, 1.0 from n),
sc as (select u, article_id, sum(sim) score from nb join b on b.customer_id = nb.v group by 1, 2)
select * from (select u customer_id, (row_number() over (partition by u order by round(score, 10) desc, article_id))::int rank,
  article_id, score from sc) where rank <= 12
"""


# ---------------------------------------------------------------------------
def fuse_recommendation_lists(spark: SparkSession, d: str) -> DataFrame:
    """Collaborative list (weight 1) fused with the popular list (weight 0.5), top twelve."""
    p = _weeks(T.purchases(spark, d))
    baskets = p.filter(~F.col("is_test")).select("customer_id", "article_id").distinct()
    cf = stage_table(user_cf(baskets, "customer_id", "article_id", 20, 12), "collaborative-lists")
    pop = last_week_popular(p).select("article_id", "rank")
    pop_lists = expand(cf.select("customer_id").distinct(), pop, max_rows=12)
    fused = fuse_rankings([(cf, 1.0), (pop_lists, 0.5)], "customer_id", "article_id", 12)
    return fused.select("customer_id", "rank", "article_id", "score")


# ---------------------------------------------------------------------------
def weekly_table(p: DataFrame) -> DataFrame:
    """Customer-by-article weekly units, spend and channels."""
    return (p.withColumn("week_start", week_start_wednesday("t_dat"))
             .groupBy("customer_id", "article_id", "week_start")
             .agg(F.count(F.lit(1)).alias("n_units"), F.sum("price").alias("spend"),
                  F.sort_array(F.collect_set("sales_channel_id")).alias("channels")))


def upsert_week(spark: SparkSession, table_path: str, week_rows: DataFrame) -> None:
    """Merge loaded purchases into the weekly table by customer, article and week.

    Rows of the touched weeks whose keys the load does not carry stay as they are,
    so a rerun leaves the table unchanged. Only folders of touched weeks are
    rewritten; the mode is set on this writer and not on the session.
    """
    new = merged = weekly_table(week_rows)
    weeks = [r[0] for r in week_rows.select(week_start_wednesday("t_dat")).distinct().collect()]
    try:
        old = spark.read.schema(new.schema).parquet(table_path).filter(F.col("week_start").isin(weeks))
        if not old.isEmpty():
            kept = old.join(new, ["customer_id", "article_id", "week_start"], "left_anti")
            merged = stage_table(new.unionByName(kept), "merged_weeks")  # the write replaces what this reads
    except AnalysisException as missing:  # the first load creates the table
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    (merged.repartition("week_start", F.pmod(F.xxhash64("customer_id"), F.lit(8)))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week_start").parquet(table_path))


def purchases_weekly_upsert(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Build the weekly purchase table by merging each week, in reverse order, then one week again."""
    p = T.purchases(spark, d)
    path = out or work_path(spark, "purchases_weekly", fresh=True)
    weeks = [r[0] for r in p.select(week_start_wednesday("t_dat").alias("w")).distinct().orderBy(F.col("w").desc()).collect()]
    for w in weeks + weeks[:1]:
        upsert_week(spark, path, p.filter(F.col("t_dat").between(F.lit(w), F.date_add(F.lit(w), 6))))
    return spark.read.parquet(path).select("customer_id", "article_id", "week_start", "n_units", "spend", "channels")


PURCHASES_WEEKLY_UPSERT_SQL = """
select customer_id, article_id, t_dat - ((isodow(t_dat) - 3 + 7) % 7)::int week_start, count(*) n_units,
  sum(price) spend, list_sort(list(distinct sales_channel_id)) channels
from purchases group by 1, 2, 3
"""


# ---------------------------------------------------------------------------
def shopper_column_profile(spark: SparkSession, d: str) -> DataFrame:
    """Type, nulls, distinct values, top value and range of every shopper column."""
    from foldline.operators.profiling import column_profile
    return column_profile(T.shoppers(spark, d))


# ---------------------------------------------------------------------------
def key_overlap_report(spark: SparkSession, d: str) -> DataFrame:
    """How the key columns of related tables overlap: foreign keys and orphans."""
    from foldline.operators.profiling import key_overlap
    p, s, a = T.purchases(spark, d), T.shoppers(spark, d), T.articles(spark, d)
    b, c = T.read_table(spark, d, "bureau_records"), T.loan_cases(spark, d)
    e, t = T.read_table(spark, d, "browse_events"), T.session_truth(spark, d)
    return key_overlap(spark, [
        ("purchases.customer_id/shoppers.customer_id", p, "customer_id", s, "customer_id"),
        ("purchases.article_id/articles.article_id", p, "article_id", a, "article_id"),
        ("bureau_records.case_id/loan_cases.case_id", b, "case_id", c, "case_id"),
        ("session_truth.session/browse_events.session", t, "session", e, "session"),
    ])


KEY_OVERLAP_REPORT_SQL = """
with pairs as (
  select 'purchases.customer_id/shoppers.customer_id' pair,
    (select count(*) from (select distinct customer_id from purchases except select customer_id from shoppers)) lo,
    (select count(*) from (select distinct customer_id from purchases intersect select customer_id from shoppers)) sh,
    (select count(*) from (select distinct customer_id from shoppers except select customer_id from purchases)) ro
  union all select 'purchases.article_id/articles.article_id',
    (select count(*) from (select distinct article_id from purchases except select article_id from articles)),
    (select count(*) from (select distinct article_id from purchases intersect select article_id from articles)),
    (select count(*) from (select distinct article_id from articles except select article_id from purchases))
  union all select 'bureau_records.case_id/loan_cases.case_id',
    (select count(*) from (select distinct case_id from bureau_records except select case_id from loan_cases)),
    (select count(*) from (select distinct case_id from bureau_records intersect select case_id from loan_cases)),
    (select count(*) from (select distinct case_id from loan_cases except select case_id from bureau_records))
  union all select 'session_truth.session/browse_events.session',
    (select count(*) from (select distinct session from session_truth except select session from browse_events)),
    (select count(*) from (select distinct session from session_truth intersect select session from browse_events)),
    (select count(*) from (select distinct session from browse_events except select session from session_truth)))
select pair, lo left_only, sh shared, ro right_only, lo = 0 contained from pairs
"""


# ---------------------------------------------------------------------------
def linear_item_recommend(spark: SparkSession, d: str) -> DataFrame:
    """Each shopper's twelve best articles under linear weights learned between all history articles."""
    baskets = stage_table(_weeks(T.purchases(spark, d)).filter("not is_test").select("customer_id", "article_id").distinct(), "baskets")
    weights = item_weights(baskets, "customer_id", "article_id", penalty=500.0)
    return recommend_by_weights(baskets, "customer_id", "article_id", weights)


# ---------------------------------------------------------------------------
def article_sales_curves(spark: SparkSession, d: str) -> DataFrame:
    """The shape of each article's daily sales: its peaks, how sharp they are, how steeply sales rise and fall."""
    sales = daily_series(T.purchases(spark, d), "article_id", "t_dat")
    shaped = sales.withColumns({"days": busiest(F.col("series")), "long": F.size("series") >= 5})
    shaped = shaped.withColumns({"slopes": F.when(F.col("long"), slopes(F.col("series"))), "bends": F.when(F.col("long"), curvatures(F.col("series")))})

    def around(rank: int, days: int) -> F.Column:
        return share_around(F.col("series"), F.get("days", F.lit(rank - 1)), days)

    gap = F.array_position("slopes", F.array_max("slopes")) - F.array_position("slopes", F.array_min("slopes"))
    return shaped.select("article_id", F.date_add("start", F.get("days", F.lit(0))).alias("peak_day"), around(1, 10).alias("peak_ratio"),
                         around(2, 3).alias("second_ratio"), around(4, 3).alias("fourth_ratio"), gap.cast("int").alias("slope_gap"),
                         ((F.array_max("bends") - F.array_min("bends")) / CURVATURE_UNIT).alias("curvature_range"))


ARTICLE_SALES_CURVES_SQL = """
with e as (select min(t_dat) a, datediff('day', min(t_dat), max(t_dat)) m from purchases),
g as (select article_id, i::int i, m from (select distinct article_id from purchases), e, unnest(range(m + 1)) r(i)),
s as (select g.*, coalesce(n, 0) y from g left join (select article_id, datediff('day', a, t_dat) i, count(*) n from purchases, e group by all)
      using (article_id, i)),
k as (select *, row_number() over (partition by article_id order by y desc, i) rank,
        sum(y) over (partition by article_id order by i rows between 10 preceding and 9 following) / nullif(y, 0) r10,
        sum(y) over (partition by article_id order by i rows between 3 preceding and 2 following) / nullif(y, 0) r3 from s),
p as (select article_id, min(i) filter (rank = 1) peak, max(r10) filter (rank = 1) p1, max(r3) filter (rank = 2) p2, max(r3) filter (rank = 4) p4
      from k group by 1),
f as (select article_id, i, m, 2 * a2 - a1 - 2 * y - b1 + 2 * b2 bend, 2 * b2 + b1 - a1 - 2 * a2 rise from (select *,
        lag(y, 2) over w a2, lag(y) over w a1, lead(y) over w b1, lead(y, 2) over w b2 from s window w as (partition by article_id order by i))
      where i between 2 and m - 2),
l as (select article_id, i + t i, 7 * rise + 10 * t * bend slope from f, (select unnest([-2, -1, 0, 1, 2]) t)
      where t = 0 or (t < 0 and i = 2) or (t > 0 and i = m - 2)),
c as (select article_id, arg_min(i, (-slope, i)) - arg_min(i, (slope, i)) gap from l group by 1),
b as (select article_id, (max(bend) - min(bend)) / 7 curve from f group by 1)
select p.article_id, (a + peak)::date peak_day, p1::double peak_ratio, p2::double second_ratio, p4::double fourth_ratio, gap::int slope_gap,
  curve::double curvature_range from p cross join e left join c using (article_id) left join b using (article_id)
"""


# ---------------------------------------------------------------------------
def weekly_basket_examples(spark: SparkSession, d: str, back: int = 5) -> DataFrame:
    """Each shopper's basket of a week with what they bought in the ``back`` weeks before; the latest week is held out."""
    p = T.purchases(spark, d)
    latest = p.agg(F.max("t_dat").alias("_latest"))
    p = p.crossJoin(F.broadcast(latest)).withColumn("bought", F.floor(F.datediff("_latest", "t_dat") / 7).cast("int"))
    # A purchase belongs to its own week's basket and to the history of the weeks after it.
    serves = p.withColumn("age", F.explode(F.sequence(F.lit(0), F.least(F.lit(back), F.col("bought"))))).withColumn("week", F.col("bought") - F.col("age"))
    sides = serves.groupBy("customer_id", "week").agg(
        F.collect_set(F.when(F.col("age") == 0, F.col("article_id"))).alias("target"),
        F.collect_list(F.when(F.col("age") > 0, F.struct("t_dat", "article_id", "age"))).alias("past"))
    past = F.array_sort("past")
    return sides.filter(F.size("target") > 0).select(
        "customer_id", "week", F.array_sort("target").alias("target"), F.transform(past, lambda x: x["article_id"]).alias("history"),
        F.transform(past, lambda x: x["age"]).alias("history_age"), (F.col("week") == 0).alias("is_valid"))


WEEKLY_BASKET_EXAMPLES_SQL = """
with p as (select customer_id, article_id, t_dat, ((select max(t_dat) from purchases) - t_dat) // 7 as week from purchases),
t as (select customer_id, week, list_sort(list(distinct article_id)) target from p group by 1, 2),
h as (select t.customer_id, t.week, list(article_id order by t_dat, article_id) history, list((p.week - t.week)::int order by t_dat, article_id) history_age
      from t join p on p.customer_id = t.customer_id and p.week between t.week + 1 and t.week + 5 group by 1, 2)
select customer_id, week::int as week, target, coalesce(history, []) history, coalesce(history_age, []) history_age, week = 0 is_valid
from t left join h using (customer_id, week)
"""


# ---------------------------------------------------------------------------
def group_label_history(spark: SparkSession, d: str, days: int = 32) -> DataFrame:
    """The product groups of each buying day as 0/1 labels, with those of the shopper's ``days`` buying days before it."""
    groups = sorted(r[0] for r in T.articles(spark, d).select("index_group_name").distinct().collect())
    p = _with_group(spark, d, T.purchases(spark, d))
    label = [F.max(F.coalesce((F.col("index_group_name") == g).cast("int"), F.lit(0))) for g in groups]
    day = p.groupBy("customer_id", "t_dat").agg(F.array(*label).alias("labels"))
    before = Window.partitionBy("customer_id").orderBy("t_dat").rowsBetween(-days, -1)
    known = F.flatten(F.collect_list("labels").over(before))
    return day.withColumn("_known", known).select("customer_id", "t_dat", "labels", F.concat(
        F.array_repeat(F.lit(-1), F.lit(days * len(groups)) - F.size("_known")), "_known").alias("history"))


GROUP_LABEL_HISTORY_SQL = """
with g as (select list(distinct index_group_name order by index_group_name) names from articles),
b as (select customer_id, t_dat, list(index_group_name) own from purchases left join articles using (article_id) group by 1, 2),
l as (select customer_id, t_dat, [list_contains(own, x)::int for x in names] labels, len(names) n from b, g),
h as (select *, flatten(coalesce(list(labels) over (partition by customer_id order by t_dat rows between 32 preceding and 1 preceding), [])) known from l)
select customer_id, t_dat, labels, [-1 for x in range(32 * n - len(known))] || known history from h
"""
