"""Game telemetry: parsed payloads, per-session summaries and assessment snapshots.

Rows equal in (game_session, event_count) are copies and count once. An
assessment attempt is an Assessment event with code 4110 for titles starting
with "Owl Ruler" and 4100 otherwise; its outcome is the payload's ``correct``.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldline.operators.aggregates import grade_accuracy, transition_matrix
from foldline.operators.history import add_time_bucket, running
from foldline.operators.metrics import quadratic_kappa
from foldline.operators.prefix import ordered_prefix
from foldline.operators.splits import sample_one_per_group
from foldline.sources import tables as T
from foldline.session import use_utc

DAY_US = 86_400_000_000
PAYLOAD_SCHEMA = ("correct boolean, round int, misses int, event_code int, "
                  "coordinates struct<x: int, y: int>")


def _events(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return T.game_events(spark, d)


def attempt_flag() -> F.Column:
    code = F.when(F.col("title").startswith("Owl Ruler"), F.lit(4110)).otherwise(F.lit(4100))
    return (F.col("type") == "Assessment") & (F.col("event_code") == code)


def parse_payload(df: DataFrame) -> DataFrame:
    """Typed optional fields of the JSON payload; absent keys give NULL."""
    p = F.from_json("event_data", PAYLOAD_SCHEMA)
    return df.withColumn("_p", p).select(
        "*", F.col("_p.correct").alias("correct"), F.col("_p.round").alias("round"),
        F.col("_p.misses").alias("misses"), F.col("_p.coordinates.x").alias("x"),
        F.col("_p.coordinates.y").alias("y"), F.col("_p.event_code").alias("payload_event_code")).drop("_p")


# ---------------------------------------------------------------------------
def game_events_parse(spark: SparkSession, d: str) -> DataFrame:
    """Game events with the payload parsed into typed columns."""
    return parse_payload(_events(spark, d)).select(
        "game_session", "event_count", "installation_id", "timestamp", "event_code", "title", "type",
        "correct", "round", "misses", "x", "y", "payload_event_code")


GAME_EVENTS_PARSE_SQL = """
with g as (select * from game_events qualify row_number() over (partition by game_session, event_count) = 1)
select game_session, event_count, installation_id, timestamp, event_code, title, type,
  try_cast(json_extract(event_data, '$.correct') as boolean) correct,
  try_cast(json_extract(event_data, '$.round') as int) round,
  try_cast(json_extract(event_data, '$.misses') as int) misses,
  try_cast(json_extract(event_data, '$.coordinates.x') as int) x,
  try_cast(json_extract(event_data, '$.coordinates.y') as int) y,
  try_cast(json_extract(event_data, '$.event_code') as int) payload_event_code
from g
"""


# ---------------------------------------------------------------------------
def session_table(e: DataFrame) -> DataFrame:
    """One row per game session: start, title of its first event, size, duration and attempts."""
    e = parse_payload(e).withColumn("_att", attempt_flag())
    return e.groupBy("installation_id", "game_session").agg(
        F.min("timestamp").alias("start"),
        F.min_by("title", F.struct("timestamp", "event_count")).alias("title"),
        F.min_by("type", F.struct("timestamp", "event_count")).alias("type"),
        F.count(F.lit(1)).alias("n_events"), F.max("game_time").alias("duration_ms"),
        F.count_if(F.col("_att")).alias("n_attempts"),
        F.count_if(F.col("_att") & (F.col("correct") == F.lit(True))).alias("n_correct"),
        F.count_if(F.col("_att") & (F.col("correct") == F.lit(False))).alias("n_incorrect"))


def assessment_snapshot(e: DataFrame) -> DataFrame:
    """Graded assessments with the same player's earlier sessions summarised as of the start."""
    s = session_table(e)
    s = (s.withColumn("_is_att", (F.col("type") == "Assessment") & (F.col("n_attempts") > 0))
          .withColumn("accuracy", F.when(F.col("_is_att"), F.col("n_correct") / F.col("n_attempts")))
          .withColumn("_t", F.unix_micros("start")))
    s = add_time_bucket(s, "_t", DAY_US)
    s = running(s, ["installation_id"], ["_t", "game_session"], {
        "prior_sessions": ("sum", F.lit(1)),
        "prior_assessments": ("sum", F.col("_is_att").cast("long")),
        "_acc_sum": ("sum", F.coalesce(F.col("accuracy"), F.lit(0.0))),
        "_last": ("max", F.when(F.col("_is_att"), F.struct("_t", "game_session", grade_accuracy("accuracy").alias("g")))),
    })
    return (s.filter("_is_att")
             .select("game_session", "installation_id", "title", "start", "n_correct", "n_incorrect", "accuracy",
                     grade_accuracy("accuracy").alias("accuracy_group"), "prior_sessions", "prior_assessments",
                     F.coalesce(F.col("_acc_sum") / F.when(F.col("prior_assessments") > 0, F.col("prior_assessments")),
                                F.lit(0.0)).alias("prior_mean_accuracy"),
                     F.col("_last.g").alias("prev_group")))


def game_assessment_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Every assessment session with an attempt, graded, with its player's earlier history."""
    return assessment_snapshot(_events(spark, d)).drop("prev_group")


_SESSIONS_SQL = """
g as (select * from game_events qualify row_number() over (partition by game_session, event_count) = 1),
ga as (select *, type = 'Assessment' and event_code = case when starts_with(title, 'Owl Ruler') then 4110 else 4100 end att,
         try_cast(json_extract(event_data, '$.correct') as boolean) correct from g),
s as (select installation_id, game_session, min(timestamp) start, arg_min(title, [epoch_us(timestamp), event_count]) title,
        arg_min(type, [epoch_us(timestamp), event_count]) type, count(*) n_events, max(game_time) duration_ms,
        count(*) filter (where att) n_attempts, count(*) filter (where att and correct) n_correct,
        count(*) filter (where att and not correct) n_incorrect
      from ga group by 1, 2),
a as (select *, n_correct / n_attempts accuracy,
        case when n_correct / n_attempts = 0 then 0 when n_correct / n_attempts = 1 then 3
             when n_correct / n_attempts = 0.5 then 2 else 1 end::int accuracy_group
      from s where type = 'Assessment' and n_attempts > 0)
"""

GAME_ASSESSMENT_SNAPSHOT_SQL = "with " + _SESSIONS_SQL + """
select a.game_session, a.installation_id, a.title, a.start, a.n_correct, a.n_incorrect, a.accuracy, a.accuracy_group,
  (select count(*) from s x where x.installation_id = a.installation_id and x.start < a.start) prior_sessions,
  (select count(*) from a x where x.installation_id = a.installation_id and x.start < a.start) prior_assessments,
  coalesce((select avg(x.accuracy) from a x where x.installation_id = a.installation_id and x.start < a.start), 0)
    prior_mean_accuracy
from a
"""


# ---------------------------------------------------------------------------
def installation_session_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per player: sessions, their mean and spread of duration, size and active days."""
    e = _events(spark, d)
    s = session_table(e)
    days = e.groupBy("installation_id").agg(F.count_distinct(F.to_date("timestamp")).alias("active_days"),
                                            F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    g = s.groupBy("installation_id").agg(F.count(F.lit(1)).alias("n_sessions"), F.avg("duration_ms").alias("mean_duration"),
                                         F.stddev_samp("duration_ms").alias("std_duration"),
                                         F.avg("n_events").alias("mean_events"))
    return g.join(days, "installation_id").select("installation_id", "n_sessions", "mean_duration", "std_duration",
                                                  "mean_events", "active_days", "first_seen", "last_seen")


INSTALLATION_SESSION_STATS_SQL = "with " + _SESSIONS_SQL + """,
d as (select installation_id, count(distinct timestamp::date) active_days, min(timestamp) first_seen,
        max(timestamp) last_seen from g group by 1)
select installation_id, count(*) n_sessions, avg(duration_ms) mean_duration, stddev_samp(duration_ms) std_duration,
  avg(n_events) mean_events, any_value(active_days) active_days, any_value(first_seen) first_seen,
  any_value(last_seen) last_seen
from s join d using (installation_id) group by 1
"""


# ---------------------------------------------------------------------------
def session_type_presence(spark: SparkSession, d: str) -> DataFrame:
    """Share of each player's sessions per type, and of assessments with an attempt."""
    s = session_table(_events(spark, d))
    n = F.count(F.lit(1))
    return s.groupBy("installation_id").agg(
        *[(F.count_if(F.col("type") == t) / n).alias(f"{t.lower()}_share")
          for t in ("Clip", "Activity", "Game", "Assessment")],
        F.try_divide(F.count_if((F.col("type") == "Assessment") & (F.col("n_attempts") > 0)).cast("double"),
                     F.count_if(F.col("type") == "Assessment").cast("double")).alias("attempt_share"))


SESSION_TYPE_PRESENCE_SQL = "with " + _SESSIONS_SQL + """
select installation_id, count(*) filter (where type = 'Clip') / count(*) clip_share,
  count(*) filter (where type = 'Activity') / count(*) activity_share,
  count(*) filter (where type = 'Game') / count(*) game_share,
  count(*) filter (where type = 'Assessment') / count(*) assessment_share,
  count(*) filter (where type = 'Assessment' and n_attempts > 0) / nullif(count(*) filter (where type = 'Assessment'), 0)
    attempt_share
from s group by 1
"""


# ---------------------------------------------------------------------------
def title_moves(spark: SparkSession, d: str) -> DataFrame:
    s = session_table(_events(spark, d))
    w = Window.partitionBy("installation_id").orderBy("start", "game_session")
    return s.withColumn("prev_title", F.lag("title").over(w))


def title_transitions(spark: SparkSession, d: str) -> DataFrame:
    """Previous session's title per player session, a same-title flag and a transition token."""
    s = title_moves(spark, d)
    return s.select("game_session", "installation_id", "title", "prev_title",
                    F.coalesce(F.col("prev_title") == F.col("title"), F.lit(False)).alias("same_title"),
                    F.when(F.col("prev_title").isNotNull(), F.concat_ws("-", "prev_title", "title")).alias("token"))


TITLE_TRANSITIONS_SQL = "with " + _SESSIONS_SQL + """,
t as (select *, lag(title) over (partition by installation_id order by start, game_session) prev_title from s)
select game_session, installation_id, title, prev_title, coalesce(prev_title = title, false) same_title,
  case when prev_title is not null then prev_title || '-' || title end token from t
"""


def title_transition_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Row-normalised probabilities of moving from one title to the next."""
    m = title_moves(spark, d).filter(F.col("prev_title").isNotNull())
    return transition_matrix(m.select(F.col("prev_title").alias("from_title"), F.col("title").alias("to_title")),
                             "from_title", "to_title")


TITLE_TRANSITION_MATRIX_SQL = "with " + _SESSIONS_SQL + """,
t as (select lag(title) over (partition by installation_id order by start, game_session) from_title, title to_title from s),
c as (select from_title, to_title, count(*) n_moves from t where from_title is not null group by 1, 2)
select from_title, to_title, n_moves, n_moves / sum(n_moves) over (partition by from_title) prob,
  n_moves = max(n_moves) over (partition by from_title) is_top from c
"""


# ---------------------------------------------------------------------------
def quadratic_kappa_eval(spark: SparkSession, d: str) -> DataFrame:
    """Kappa of 'same grade as the player's previous assessment' against the grades."""
    s = assessment_snapshot(_events(spark, d)).withColumn("pred", F.coalesce("prev_group", F.lit(3)))
    return quadratic_kappa(s, "accuracy_group", "pred")


QUADRATIC_KAPPA_EVAL_SQL = "with " + _SESSIONS_SQL + """,
p as (select a.accuracy_group x, coalesce((select arg_max(b.accuracy_group, [epoch_us(b.start)::varchar, b.game_session])
        from a b where b.installation_id = a.installation_id and b.start < a.start), 3) y from a),
h as (select count(*) n, sum((x - y) ^ 2) o, sum(x * x) a2, sum(y * y) b2, sum(x) sa, sum(y) sb,
        avg((x = y)::int) exact_share from p)
select n, case when a2 + b2 - 2 * sa * sb / n <> 0 then 1 - o / (a2 + b2 - 2 * sa * sb / n) end kappa, exact_share from h
"""


# ---------------------------------------------------------------------------
def distribution_cuts(scores: DataFrame, score: str, label: str) -> list:
    """Cut points at the score quantiles given by the cumulative label shares.

    The quantile at q is the sorted value at position floor(q (n - 1)) (no
    interpolation), read from running counts over the distinct scores.
    """
    shares = scores.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()
    n = sum(r["c"] for r in shares)
    counts = {r[label]: r["c"] for r in shares}
    cum, qs = 0, []
    for g in range(3):
        cum += counts.get(g, 0)
        qs.append(cum / n)
    v = scores.groupBy(score).agg(F.count(F.lit(1)).alias("c"))
    v = ordered_prefix(v, score, ["c"], inclusive=True)
    cuts = []
    for q in qs:
        pos = int(np.floor(q * (n - 1)))
        row = v.filter(F.col("c_cum") > pos).agg(F.min(score)).first()[0]
        cuts.append(row)
    return cuts


def group_by_cuts(score: F.Column, cuts: list) -> F.Column:
    return (F.when(score <= F.lit(cuts[0]), 0).when(score <= F.lit(cuts[1]), 1)
             .when(score <= F.lit(cuts[2]), 2).otherwise(3)).cast("int")


def match_distribution_groups(spark: SparkSession, d: str) -> DataFrame:
    """Accuracy groups from scores so that predicted shares match the observed ones."""
    s = assessment_snapshot(_events(spark, d)).withColumn("score", F.col("prior_mean_accuracy"))
    cuts = distribution_cuts(s, "score", "accuracy_group")
    return s.select("game_session", "score", group_by_cuts(F.col("score"), cuts).alias("predicted"))


MATCH_DISTRIBUTION_GROUPS_SQL = "with " + _SESSIONS_SQL + """,
sc as (select a.game_session, a.accuracy_group,
  coalesce((select avg(x.accuracy) from a x where x.installation_id = a.installation_id and x.start < a.start), 0) score
  from a),
n as (select count(*) n from sc),
sh as (select sum(case when accuracy_group = 0 then 1 else 0 end) / any_value(n) s0,
              sum(case when accuracy_group <= 1 then 1 else 0 end) / any_value(n) s1,
              sum(case when accuracy_group <= 2 then 1 else 0 end) / any_value(n) s2 from sc, n),
o as (select score, row_number() over (order by score) - 1 pos from sc),
c as (select (select score from o where pos = floor(s0 * (n - 1))) c0, (select score from o where pos = floor(s1 * (n - 1))) c1,
             (select score from o where pos = floor(s2 * (n - 1))) c2 from sh, n)
select game_session, score, case when score <= c0 then 0 when score <= c1 then 1 when score <= c2 then 2 else 3 end::int predicted
from sc, c
"""


# ---------------------------------------------------------------------------
def _kappa_from_hist(cum: np.ndarray, idx: tuple) -> float:
    """Kappa for cut indices into sorted distinct scores; cum[i, g] counts labels g in scores < i."""
    n_vals = cum.shape[0] - 1
    bounds = [0, *[i + 1 for i in idx], n_vals]
    conf = np.stack([cum[bounds[p + 1]] - cum[bounds[p]] for p in range(4)])  # predicted x actual
    n = conf.sum()
    if n == 0:
        return float("nan")
    g = np.arange(4)
    w = (g[:, None] - g[None, :]) ** 2
    o = (conf * w).sum()
    e = (np.outer(conf.sum(1), conf.sum(0)) * w).sum() / n
    return float(1 - o / e) if e else float("nan")


def optimize_cuts(hist: list, start: list, max_rounds: int = 50) -> tuple:
    """Coordinate ascent of three cut points over the observed scores.

    ``hist`` is (score, label, count) reduced in Spark; cuts move one at a time
    to the best observed score given the other two, until nothing improves.
    """
    vals = sorted(set(h[0] for h in hist))
    pos = {v: i for i, v in enumerate(vals)}
    counts = np.zeros((len(vals), 4))
    for v, lab, c in hist:
        counts[pos[v], int(lab)] += c
    cum = np.vstack([np.zeros((1, 4)), np.cumsum(counts, 0)])

    def index_of(c):
        return int(np.searchsorted(vals, c, side="right") - 1)

    cur = [max(0, min(len(vals) - 1, index_of(c))) for c in sorted(start)]
    best = _kappa_from_hist(cum, tuple(cur))
    start_kappa = best
    for _ in range(max_rounds):
        improved = False
        for j in range(3):
            lo = cur[j - 1] if j > 0 else -1
            hi = cur[j + 1] if j < 2 else len(vals) - 1
            for cand in range(max(lo, 0) if j > 0 else 0, hi + 1):
                trial = cur[:]
                trial[j] = cand
                k = _kappa_from_hist(cum, tuple(trial))
                if k > best + 1e-12:
                    best, cur, improved = k, trial, True
        if not improved:
            break
    return [vals[i] for i in cur], best, start_kappa


def search_cuts(df: DataFrame, score: str, label: str, start: list, bins: int = 1000) -> tuple:
    """:func:`optimize_cuts` for any number of scores: ``(cuts, kappa, start kappa)``.

    Spark counts labels in ranges of scores, and the search moves the cuts between ranges. Then
    the ranges on both sides of each cut are divided again, until they hold one
    score each. The driver only sees a few counts for each range.
    """
    inf = float("inf")
    scores = df.select(F.col(score).cast("double").alias("s"), F.col(label).alias("l")).persist()
    edges = {float(np.nextafter(c, inf)) for c in start}  # a range ends with each first cut, so its kappa is exact
    finer, first = [scores], None
    while True:
        for part in finer:
            for q in part.approxQuantile("s", list(np.linspace(0, 1, bins // (2 * len(finer)) + 2)), 0.1 / bins):
                edges |= {q, float(np.nextafter(q, inf))}  # the score itself gets a range of its own
        cut = Bucketizer(splits=[-inf, *sorted(edges), inf], inputCol="s", outputCol="range").transform(scores)
        ranges = cut.groupBy("range", "l").agg(F.count(F.lit(1)).alias("n"), F.min("s").alias("low"), F.max("s").alias("high")).collect()
        low, high = {}, {}
        for r in ranges:
            low[r["range"]] = min(r["low"], low.get(r["range"], inf))
            high[r["range"]] = max(r["high"], high.get(r["range"], -inf))
        cuts, kappa, before = optimize_cuts([(high[r["range"]], r["l"], r["n"]) for r in ranges], start)
        first = before if first is None else first
        order = sorted(high, key=high.get)
        at = [order.index(k) for k in order if high[k] in cuts]
        beside = {order[k] for i in at for k in (i, i + 1) if k < len(order)}
        finer = [scores.filter(F.col("s").between(low[k], high[k])) for k in sorted(beside) if low[k] < high[k]]
        if not finer:
            scores.unpersist()
            return cuts, kappa, first
        start = cuts


def optimize_kappa_thresholds(spark: SparkSession, d: str) -> DataFrame:
    """Three cut points on assessment scores that maximise quadratic weighted kappa."""
    s = assessment_snapshot(_events(spark, d)).withColumn("score", F.col("prior_mean_accuracy"))
    start = distribution_cuts(s, "score", "accuracy_group")
    cuts, kappa, start_kappa = search_cuts(s, "score", "accuracy_group", start)
    return spark.createDataFrame([(float(cuts[0]), float(cuts[1]), float(cuts[2]), kappa, start_kappa)],
                                 "c0 double, c1 double, c2 double, kappa double, start_kappa double")


# ---------------------------------------------------------------------------
def assessment_validation_sample(spark: SparkSession, d: str, seed: int = 42) -> DataFrame:
    """One seeded random assessment per player, as a held-out test set would hold."""
    s = assessment_snapshot(_events(spark, d))
    return sample_one_per_group(s, "installation_id", "game_session", seed).select(
        "installation_id", "game_session", "n_candidates")
