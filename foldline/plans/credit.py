"""Credit risk: typed child rows, one feature row per loan case, folds by week.

``bureau_records`` are depth-2 child rows of ``loan_cases`` keyed by
(case_id, num_group1, num_group2). Column types follow the last letter of the
name: A amounts and P days past due are numbers, M codes are text, D dates
arrive as yyyy-mm-dd text, L holds text booleans or numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldline.functions.columns import text_bool
from foldline.operators.encoders import label_encode, rank_gauss, scale, target_encode_fitted
from foldline.operators.metrics import gini_stability
from foldline.operators.profiling import drop_uninformative
from foldline.operators.splits import balanced_group_folds
from foldline.sources import tables as T
from foldline.sources.sinks import split_valid, write_and_reload
from foldline.session import work_path

KEYS = ["case_id", "num_group1", "num_group2"]
FIT_WEEKS = 60


def cast_by_suffix(df: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Type every column by exact name, then by the last letter of its name.

    A and P become double; M stays text; D becomes a date from yyyy-mm-dd text
    (other text NULL); L becomes 1/0 from text true/false, numeric L stays
    double. Other columns are kept as they are.
    """
    out = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in df.columns:
        x = F.col(c)
        if c in keys:
            out.append(x.cast(keys[c]).alias(c))
        elif c[-1] in "AP":
            out.append(x.try_cast("double").alias(c))
        elif c[-1] == "M":
            out.append(x.cast("string").alias(c))
        elif c[-1] == "D":
            s = x.cast("string")
            out.append(F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                              F.try_to_timestamp(s, F.lit("yyyy-MM-dd")).cast("date")).alias(c))
        elif c[-1] == "L":
            out.append(x.cast("double").alias(c) if isinstance(types[c], NumericType) else text_bool(x).alias(c))
        else:
            out.append(x)
    return df.select(*out)


def typed_bureau(spark: SparkSession, d: str) -> DataFrame:
    """Child rows typed by suffix with exact repeats kept once."""
    raw = T.read_table(spark, d, "bureau_records").distinct()
    return cast_by_suffix(raw, {"case_id": "bigint", "num_group1": "int", "num_group2": "int"})


# ---------------------------------------------------------------------------
def bureau_typed_load(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Type child rows, drop exact repeats, quarantine rows with an unknown case or bad index."""
    raw = T.read_table(spark, d, "bureau_records").distinct()
    cases = T.loan_cases(spark, d).select(F.col("case_id").alias("_case")).distinct()
    x = raw.join(cases, raw.case_id == F.col("_case"), "left")
    reason = (F.when(F.col("_case").isNull(), F.lit("unknown case"))
              .when(F.col("num_group1").isNull() | (F.col("num_group1") < 0), F.lit("bad num_group1"))
              .when(F.col("num_group2").isNull() | (F.col("num_group2") < 0), F.lit("bad num_group2")))
    good, bad = split_valid(x.withColumn("_why", reason).drop("_case"), F.col("_why"))
    base = out or work_path(spark, "bureau_typed")
    write_and_reload(spark, bad.drop("_why"), f"{base}/quarantine")
    typed = cast_by_suffix(good.drop("_why"), {"case_id": "bigint", "num_group1": "int", "num_group2": "int"})
    return write_and_reload(spark, typed, f"{base}/typed", cluster_by=["case_id"], sort_by=KEYS)


BUREAU_TYPED_LOAD_SQL = """
select case_id::bigint case_id, num_group1::int num_group1, num_group2::int num_group2,
  try_cast(amount_1115A as double) amount_1115A, try_cast(credlmt_230A as double) credlmt_230A,
  try_cast(dpdmax_139P as double) dpdmax_139P, contractst_964M, purposeofcred_426M,
  case when regexp_full_match(dateofcredstart_739D, '\\d{4}-\\d{2}-\\d{2}') then try_cast(dateofcredstart_739D as date) end dateofcredstart_739D,
  case when regexp_full_match(refreshdate_3813885D, '\\d{4}-\\d{2}-\\d{2}') then try_cast(refreshdate_3813885D as date) end refreshdate_3813885D,
  case lower(trim(isbidproduct_390L)) when 'true' then 1 when 'false' then 0 end isbidproduct_390L,
  numberofinstls_229L::double numberofinstls_229L, description_351M::varchar description_351M
from (select distinct * from bureau_records) b
where case_id in (select case_id from loan_cases) and num_group1 >= 0 and num_group2 >= 0
"""


# ---------------------------------------------------------------------------
def case_features(spark: SparkSession, d: str) -> DataFrame:
    """Roll child rows up to one row per case, then attach them to every case."""
    b = typed_bureau(spark, d)
    agg = b.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("num_group1").alias("n_contracts"),
        F.sum("amount_1115A").alias("amount_sum"), F.avg("amount_1115A").alias("amount_mean"),
        F.max("amount_1115A").alias("amount_max"), F.avg("credlmt_230A").alias("credlmt_mean"),
        F.max("dpdmax_139P").alias("dpd_max"), F.min("dateofcredstart_739D").alias("_first"),
        F.avg(F.col("isbidproduct_390L").cast("double")).alias("bid_share"))
    c = T.loan_cases(spark, d)
    return (c.join(agg, "case_id", "left")
             .select("case_id", "WEEK_NUM", "target",
                     F.coalesce("n_records", F.lit(0)).alias("n_records"),
                     F.coalesce("n_contracts", F.lit(0)).alias("n_contracts"),
                     "amount_sum", "amount_mean", "amount_max", "credlmt_mean", "dpd_max",
                     F.datediff("date_decision", "_first").alias("first_credit_days"), "bid_share"))


def credit_case_features(spark: SparkSession, d: str) -> DataFrame:
    """Write one feature row per loan case and return the table."""
    return write_and_reload(spark, case_features(spark, d), work_path(spark, "credit_case_features"),
                            cluster_by=["case_id"])


CREDIT_CASE_FEATURES_SQL = """
with b as (select distinct * from bureau_records),
g as (select case_id, count(*) n_records, count(distinct num_group1) n_contracts, sum(amount_1115A) amount_sum,
        avg(amount_1115A) amount_mean, max(amount_1115A) amount_max, avg(credlmt_230A) credlmt_mean,
        max(dpdmax_139P) dpd_max,
        min(case when regexp_full_match(dateofcredstart_739D, '\\d{4}-\\d{2}-\\d{2}') then try_cast(dateofcredstart_739D as date) end) f,
        avg(case lower(trim(isbidproduct_390L)) when 'true' then 1.0 when 'false' then 0.0 end) bid_share
      from b group by 1)
select c.case_id, c.WEEK_NUM, c.target, coalesce(n_records, 0) n_records, coalesce(n_contracts, 0) n_contracts,
  amount_sum, amount_mean, amount_max, credlmt_mean, dpd_max, (c.date_decision - f)::int first_credit_days, bid_share
from loan_cases c left join g using (case_id)
"""

# Numeric feature columns of the case table, in table order.
CASE_NUMERIC = ["target", "n_records", "n_contracts", "amount_sum", "amount_mean", "amount_max",
                "credlmt_mean", "dpd_max", "first_credit_days", "bid_share"]


# ---------------------------------------------------------------------------
def bureau_contract_modes(spark: SparkSession, d: str) -> DataFrame:
    """All most frequent contract status codes per case, and distinct purposes."""
    from foldline.operators.aggregates import modes
    b = T.read_table(spark, d, "bureau_records").distinct()
    m = modes(b, ["case_id"], "contractst_964M")
    p = b.groupBy("case_id").agg(F.count_distinct("purposeofcred_426M").alias("n_purposes"))
    return p.join(m, "case_id", "left").select("case_id", "modes", "mode_count", "n_purposes")


BUREAU_CONTRACT_MODES_SQL = """
with b as (select distinct * from bureau_records),
c as (select case_id, contractst_964M v, count(*) n from b where contractst_964M is not null group by 1, 2),
m as (select case_id, list_sort(list(v)) modes, max(n) mode_count from
        (select *, max(n) over (partition by case_id) mx from c) where n = mx group by 1),
p as (select case_id, count(distinct purposeofcred_426M) n_purposes from b group by 1)
select case_id, modes, mode_count, n_purposes from p left join m using (case_id)
"""


# ---------------------------------------------------------------------------
def label_encode_codes(spark: SparkSession, d: str) -> DataFrame:
    """Contract and purpose codes encoded from the rows of earlier weeks."""
    b = T.read_table(spark, d, "bureau_records").distinct()
    weeks = T.loan_cases(spark, d).select("case_id", "WEEK_NUM")
    fit = b.join(weeks, "case_id").filter(F.col("WEEK_NUM") < FIT_WEEKS)
    out = label_encode(fit, b, ["contractst_964M", "purposeofcred_426M"])
    return out.select(*KEYS, F.col("contractst_964M_code").alias("contract_code"),
                      F.col("purposeofcred_426M_code").alias("purpose_code"))


LABEL_ENCODE_CODES_SQL = """
with b as (select distinct * from bureau_records),
f as (select b.* from b join loan_cases c using (case_id) where c.WEEK_NUM < 60),
c1 as (select v, (row_number() over (order by v) - 1)::int code from (select distinct contractst_964M::varchar v from f where contractst_964M is not null)),
c2 as (select v, (row_number() over (order by v) - 1)::int code from (select distinct purposeofcred_426M::varchar v from f where purposeofcred_426M is not null))
select case_id, num_group1, num_group2,
  case when contractst_964M is null then null else coalesce(c1.code, (select count(*) from c1))::int end contract_code,
  case when purposeofcred_426M is null then null else coalesce(c2.code, (select count(*) from c2))::int end purpose_code
from b left join c1 on b.contractst_964M = c1.v left join c2 on b.purposeofcred_426M = c2.v
"""


# ---------------------------------------------------------------------------
def rare_value_target_encode(spark: SparkSession, d: str, min_support: int = 10) -> DataFrame:
    """Default rate per main purpose code, fitted on earlier weeks; rare and unseen get -1."""
    b = T.read_table(spark, d, "bureau_records").distinct().filter(F.col("purposeofcred_426M").isNotNull())
    counts = b.groupBy("case_id", "purposeofcred_426M").agg(F.count(F.lit(1)).alias("_n"))
    code = counts.groupBy("case_id").agg(
        F.min_by("purposeofcred_426M", F.struct(-F.col("_n"), F.col("purposeofcred_426M"))).alias("code"))
    cases = T.loan_cases(spark, d).join(code, "case_id", "left")
    fit = cases.filter(F.col("WEEK_NUM") < FIT_WEEKS)
    overall = fit.agg(F.avg(F.col("target").cast("double")).alias("_all"))
    enc = target_encode_fitted(fit, cases, "code", "target", min_support=min_support)
    return (enc.crossJoin(F.broadcast(overall))
               .select("case_id", "code", F.when(F.col("code").isNull(), F.lit(-1.0)).otherwise(F.col("te")).alias("te"),
                       (F.coalesce(F.col("support") >= min_support, F.lit(False))
                        & F.coalesce(F.col("rate") >= 2 * F.col("_all"), F.lit(False))).alias("flag")))


RARE_VALUE_TARGET_ENCODE_SQL = """
with b as (select distinct * from bureau_records where purposeofcred_426M is not null),
c as (select case_id, v code from (select case_id, purposeofcred_426M v, count(*) n from b group by 1, 2)
      qualify row_number() over (partition by case_id order by n desc, v) = 1),
k as (select l.*, c.code from loan_cases l left join c using (case_id)),
s as (select code, count(*) support, avg(target) rate from k where WEEK_NUM < 60 and code is not null group by 1),
o as (select avg(target) r from k where WEEK_NUM < 60)
select k.case_id, k.code, case when k.code is null then -1 when s.support >= 10 then s.rate else -1 end te,
  coalesce(s.support >= 10 and s.rate >= 2 * (select r from o), false) flag
from k left join s using (code)
"""


# ---------------------------------------------------------------------------
def rank_gauss_features(spark: SparkSession, d: str) -> DataFrame:
    """Case features mapped through their ranks onto the normal scale."""
    cols = ["amount_sum", "amount_mean", "dpd_max", "first_credit_days"]
    f = case_features(spark, d).select("case_id", *cols)
    return rank_gauss(f, cols).select("case_id", *[f"g_{c}" for c in cols])


# ---------------------------------------------------------------------------
def scale_case_features(spark: SparkSession, d: str) -> DataFrame:
    """Standard, min-max, robust and log scaling of the mean amount."""
    f = case_features(spark, d).select("case_id", "amount_mean")
    return scale(f, "amount_mean").select("case_id", "z", "minmax", "robust", "log_scaled")


SCALE_CASE_FEATURES_SQL = ("with f as (" + CREDIT_CASE_FEATURES_SQL + """),
s as (select avg(amount_mean) m, stddev_samp(amount_mean) sd, min(amount_mean) mn, max(amount_mean) mx,
        quantile_cont(amount_mean, 0.5) med, quantile_cont(amount_mean, 0.25) q1, quantile_cont(amount_mean, 0.75) q3 from f)
select case_id, (amount_mean - m) / nullif(sd, 0) z, (amount_mean - mn) / nullif(mx - mn, 0) minmax,
  (amount_mean - med) / nullif(q3 - q1, 0) robust,
  least(greatest(ln(amount_mean + abs(mn) + 1) / nullif(ln(mx + abs(mn) + 1), 0), 0), 1) log_scaled
from f, s
""")


# ---------------------------------------------------------------------------
def drop_uninformative_columns(spark: SparkSession, d: str) -> DataFrame:
    """Which bureau columns to keep: drop all-null, constant, many-level or near-constant ones."""
    b = typed_bureau(spark, d)
    return drop_uninformative(b, [c for c in b.columns if c not in KEYS])


# ---------------------------------------------------------------------------
def feature_correlations(spark: SparkSession, d: str, threshold: float = 0.995) -> DataFrame:
    """Pearson correlation of every pair of numeric case features, ranked, with drop marks.

    All pair correlations come from one aggregate; the greedy drop pass runs
    over the small pair list in column order.
    """
    f = case_features(spark, d)
    cols = CASE_NUMERIC
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    row = f.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{i}")
                  for i, (a, b) in enumerate(pairs)]).first()
    rs = [row[f"r{i}"] for i in range(len(pairs))]
    rs = [None if r is None or r != r else r for r in rs]
    order = sorted(range(len(pairs)), key=lambda i: (rs[i] is None, -abs(rs[i]) if rs[i] is not None else 0, i))
    rank = {i: k + 1 for k, i in enumerate(order)}
    dropped, out = set(), []
    for i, (a, b) in enumerate(pairs):
        r = rs[i]
        flag = (r is not None and abs(r) > threshold and "target" not in (a, b)
                and a not in dropped and b not in dropped)
        if flag:
            dropped.add(b)
        out.append((a, b, r, rank[i], flag))
    return spark.createDataFrame(out, "a string, b string, r double, abs_rank int, drop_b boolean")


# ---------------------------------------------------------------------------
def train_test_drift(spark: SparkSession, d: str, bins: int = 10) -> DataFrame:
    """Mean ratio and histogram distance of each case feature between earlier and later weeks."""
    f = case_features(spark, d)
    feats = [c for c in CASE_NUMERIC if c != "target"]
    med = f.agg(F.percentile_disc(0.5, F.col("WEEK_NUM")) if hasattr(F, "percentile_disc")
                else F.expr("percentile_disc(0.5) within group (order by WEEK_NUM)")).first()[0]
    f = f.withColumn("_train", F.col("WEEK_NUM") < F.lit(med))
    out = []
    for c in feats:
        x = F.col(c).cast("double")
        st = f.agg(F.avg(F.when(F.col("_train"), x)).alias("tm"), F.avg(F.when(~F.col("_train"), x)).alias("sm"),
                   F.min(F.when(F.col("_train"), x)).alias("lo"),
                   F.percentile(F.when(F.col("_train"), x), 0.95).alias("hi")).first()
        tm, sm, lo, hi = st["tm"], st["sm"], st["lo"], st["hi"]
        factor = None if (tm is None or sm in (None, 0)) else tm / sm
        action = "drop" if factor is None or not (0.1 <= factor <= 10) else "rescale"
        mse = None
        if lo is not None and hi is not None:
            width = (hi - lo) / bins
            b = (F.when(x >= F.lit(hi), F.lit(bins - 1)) if width == 0 else
                 F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)))
            h = (f.filter(x.isNotNull()).groupBy(b.cast("int").alias("bin"))
                  .agg(F.count_if(F.col("_train")).alias("a"), F.count_if(~F.col("_train")).alias("b")).collect())
            ta, tb = sum(r["a"] for r in h), sum(r["b"] for r in h)
            if ta and tb:
                da = {r["bin"]: r["a"] / ta for r in h}
                db = {r["bin"]: r["b"] / tb for r in h}
                mse = sum((da.get(i, 0.0) - db.get(i, 0.0)) ** 2 for i in range(bins)) / bins
        out.append((c, tm, sm, factor, action, mse))
    return spark.createDataFrame(out, "feature string, train_mean double, test_mean double, factor double, "
                                      "action string, hist_mse double")


# ---------------------------------------------------------------------------
def week_folds(spark: SparkSession, d: str, k: int = 5) -> DataFrame:
    """Whole weeks assigned to folds with even default shares.

    Cases are reduced to one row per week in Spark; the greedy assignment runs
    over that week table, whose size is the number of distinct weeks.
    """
    weeks = (T.loan_cases(spark, d).groupBy("WEEK_NUM")
             .agg(F.count(F.lit(1)).alias("n_cases"), F.sum("target").alias("n_defaults")))
    rows = weeks.collect()
    folds = balanced_group_folds([(r["WEEK_NUM"], r["n_cases"] - r["n_defaults"], r["n_defaults"]) for r in rows], k)
    mapping = spark.createDataFrame([(w, f) for w, f in folds.items()], "WEEK_NUM int, fold int")
    return weeks.join(F.broadcast(mapping), "WEEK_NUM").select("WEEK_NUM", "fold", "n_cases",
                                                               F.col("n_defaults").cast("long"))


def week_group_folds(spark: SparkSession, d: str) -> DataFrame:
    """Five week-grouped folds balanced in default share."""
    return week_folds(spark, d)


def fold_balance_report(spark: SparkSession, d: str) -> DataFrame:
    """Weeks, cases and defaults per fold, and folds without defaults."""
    w = week_folds(spark, d)
    return (w.groupBy("fold").agg(F.count(F.lit(1)).alias("n_weeks"), F.sum("n_cases").alias("n_cases"),
                                  F.sum("n_defaults").alias("n_defaults"))
             .withColumn("default_share", F.col("n_defaults") / F.col("n_cases"))
             .withColumn("no_defaults", F.col("n_defaults") == 0))


def default_class_weights(spark: SparkSession, d: str) -> DataFrame:
    """Balanced class weights and undersampling sizes for the default label."""
    c = T.loan_cases(spark, d).groupBy("target").agg(F.count(F.lit(1)).alias("n_class"))
    tot = c.agg(F.sum("n_class").alias("_n"), F.count(F.lit(1)).alias("_k"), F.min("n_class").alias("_min"))
    return (c.crossJoin(F.broadcast(tot))
             .select("target", "n_class", (F.col("_n") / (F.col("_k") * F.col("n_class"))).alias("weight"),
                     F.col("_min").alias("keep_under")))


DEFAULT_CLASS_WEIGHTS_SQL = """
with c as (select target, count(*) n_class from loan_cases group by 1)
select target, n_class, (select sum(n_class) from c) / ((select count(*) from c) * n_class) weight,
  (select min(n_class) from c) keep_under from c
"""


# ---------------------------------------------------------------------------
def past_due_scores(spark: SparkSession, d: str) -> DataFrame:
    """Loan cases with ``score``: the most days past due of any child row, 0 without one."""
    b = typed_bureau(spark, d).groupBy("case_id").agg(F.max("dpdmax_139P").alias("_s"))
    return T.loan_cases(spark, d).join(b, "case_id", "left").withColumn("score", F.coalesce("_s", F.lit(0.0))).drop("_s")


def gini_stability_by_week(spark: SparkSession, d: str) -> DataFrame:
    """Weekly Gini stability of the 'worst days past due' ranking."""
    return gini_stability(past_due_scores(spark, d), "target", "score", "WEEK_NUM")


GINI_STABILITY_BY_WEEK_SQL = """
with b as (select distinct * from bureau_records),
s as (select case_id, max(dpdmax_139P) s from b group by 1),
c as (select l.WEEK_NUM, l.target, coalesce(s.s, 0) score from loan_cases l left join s using (case_id)),
sc as (select WEEK_NUM, score, sum(target) pos, sum(1 - target) neg from c group by 1, 2),
a as (select WEEK_NUM, sum(pos * coalesce(nb, 0) + 0.5 * pos * neg) u, sum(pos) p, sum(neg) q from
        (select *, sum(neg) over (partition by WEEK_NUM order by score rows between unbounded preceding and 1 preceding) nb
         from sc) group by 1),
g as (select WEEK_NUM, 2 * u / (p * q) - 1 gini, (row_number() over (order by WEEK_NUM) - 1)::double x
      from a where p > 0 and q > 0),
f as (select count(*) n, avg(gini) m, min(gini) mn, coalesce(regr_slope(gini, x), 0) sl,
        coalesce(regr_intercept(gini, x), avg(gini)) b from g),
r as (select stddev_pop(gini - (sl * x + b)) rs from g, f)
select n n_weeks, m mean_gini, mn min_gini, case when n > 0 then sl end slope,
  case when n > 0 then coalesce(rs, 0) end residual_std, m + 88 * least(0, sl) - 0.5 * coalesce(rs, 0) stability
from f, r
"""
