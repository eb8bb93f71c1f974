"""Knowledge-tracing features over the tutoring answer log.

The log holds question rows (content_type_id 0) and lecture rows (1) per user,
with a millisecond ``timestamp``. Rows of one user with equal timestamp form a
bundle and must not see each other's outcomes. Every per-user step is split by
hour buckets (see :mod:`foldline.operators.history`) so that one very active
user is processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldline.functions.columns import safe_div, split_int_tags
from foldline.operators.history import BUCKET, add_time_bucket, lookback, running
from foldline.sources import tables as T
from foldline.sources.sinks import split_valid, write_and_reload
from foldline.session import use_utc, work_path

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
USER = ["user_id"]
ROW_ORDER = ["timestamp", "row_id"]



def is_q():
    return (F.col("content_type_id") == 0).cast("int")


def is_l():
    return (F.col("content_type_id") == 1).cast("int")


def correct():
    return F.col("answered_correctly").cast("long")


def _answers(spark: SparkSession, d: str, questions_only: bool = False) -> DataFrame:
    use_utc(spark)
    df = T.answers(spark, d)
    if questions_only:
        df = df.filter(F.col("content_type_id") == 0)
    return add_time_bucket(df, "timestamp", HOUR_MS)


def _with_part(spark: SparkSession, d: str, df: DataFrame) -> DataFrame:
    q = T.questions(spark, d).select(F.col("question_id").alias("content_id"),
                                     F.col("part").cast("int").alias("part"))
    return df.join(q, "content_id", "left")


def _reverse(df: DataFrame) -> DataFrame:
    """Negated time and row id, to run 'later' frames as 'earlier' ones."""
    return add_time_bucket(df.withColumn("_nts", -F.col("timestamp"))
                             .withColumn("_nrow", -F.col("row_id")), "_nts", HOUR_MS)


# ---------------------------------------------------------------------------
def history_features(spark: SparkSession, d: str) -> DataFrame:
    """Past-only features of every question row; bundle peers are blind to each other.

    prior_count / prior_correct_mean: earlier question rows and their success
    rate; part_prior_mean: the same within the question's part (-1 if none);
    gap_ms: time since the latest earlier row of any kind; prior_lectures;
    streak: consecutive correct answers counted back from the last earlier one.
    """
    a = _with_part(spark, d, _answers(spark, d))
    a = running(a, USER, ROW_ORDER, {"qpos": ("sum", is_q())}, frame="through_row")
    a = running(a, USER, ROW_ORDER, {
        "prior_count": ("sum", is_q()),
        "prior_correct": ("sum", is_q() * correct()),
        "prior_lectures": ("sum", is_l()),
        "last_ts": ("max", F.col("timestamp")),
        "last_wrong_qpos": ("max", F.when((is_q() == 1) & (F.col("answered_correctly") == 0),
                                          F.col("qpos"))),
    })
    q = a.filter(F.col("content_type_id") == 0)
    q = running(q, ["user_id", "part"], ROW_ORDER, {
        "part_count": ("sum", F.lit(1)), "part_correct": ("sum", correct())})
    return q.select(
        "row_id", "user_id", "content_id", "answered_correctly", "prior_count",
        safe_div("prior_correct", "prior_count").alias("prior_correct_mean"),
        F.coalesce(safe_div("part_correct", "part_count"), F.lit(-1.0)).alias("part_prior_mean"),
        (F.col("timestamp") - F.col("last_ts")).alias("gap_ms"),
        "prior_lectures",
        (F.col("prior_count") - F.coalesce(F.col("last_wrong_qpos"), F.lit(0))).alias("streak"),
    )


def answer_history_features(spark: SparkSession, d: str) -> DataFrame:
    """Write the history feature table keyed by row_id and return it."""
    out = history_features(spark, d)
    return write_and_reload(spark, out, work_path(spark, "answer_history_features"),
                            cluster_by=["row_id"], sort_by=["row_id"])


ANSWER_HISTORY_FEATURES_SQL = """
with a as (select distinct * from answers),
q as (select a.*, qs.part from a join questions qs on a.content_id = qs.question_id
      where a.content_type_id = 0),
ord as (select *, row_number() over (partition by user_id order by timestamp, row_id) qpos from q)
select x.row_id, x.user_id, x.content_id, x.answered_correctly,
  (select count(*) from q y where y.user_id = x.user_id and y.timestamp < x.timestamp) prior_count,
  (select avg(y.answered_correctly) from q y where y.user_id = x.user_id and y.timestamp < x.timestamp) prior_correct_mean,
  coalesce((select avg(y.answered_correctly) from q y where y.user_id = x.user_id and y.part = x.part
            and y.timestamp < x.timestamp), -1) part_prior_mean,
  x.timestamp - (select max(y.timestamp) from a y where y.user_id = x.user_id and y.timestamp < x.timestamp) gap_ms,
  (select count(*) from a y where y.user_id = x.user_id and y.content_type_id = 1
     and y.timestamp < x.timestamp) prior_lectures,
  (select count(*) from q y where y.user_id = x.user_id and y.timestamp < x.timestamp)
    - coalesce((select max(o.qpos) from ord o where o.user_id = x.user_id and o.timestamp < x.timestamp
                and o.answered_correctly = 0), 0) streak
from q x
"""


# ---------------------------------------------------------------------------
def running_counts_by_part(spark: SparkSession, d: str) -> DataFrame:
    """1-based answer number of each question row overall and within its part."""
    q = _with_part(spark, d, _answers(spark, d, questions_only=True))
    q = running(q, USER, ROW_ORDER, {"n_all": ("sum", F.lit(1))}, frame="through_row")
    q = running(q, ["user_id", "part"], ROW_ORDER, {"n_part": ("sum", F.lit(1))}, frame="through_row")
    return q.select("row_id", "n_all", "n_part", safe_div("n_part", "n_all").alias("part_ratio"))


RUNNING_COUNTS_BY_PART_SQL = """
with q as (select a.*, qs.part from (select distinct * from answers) a
           left join questions qs on a.content_id = qs.question_id where a.content_type_id = 0)
select row_id,
  row_number() over (partition by user_id order by timestamp, row_id) n_all,
  row_number() over (partition by user_id, part order by timestamp, row_id) n_part,
  (row_number() over (partition by user_id, part order by timestamp, row_id))::double
   / row_number() over (partition by user_id order by timestamp, row_id) part_ratio
from q
"""


# ---------------------------------------------------------------------------
def around_lecture_outcomes(spark: SparkSession, d: str) -> DataFrame:
    """Mean success on the question just before and just after each lecture view."""
    a = _answers(spark, d)
    last_q = F.when(F.col("content_type_id") == 0,
                    F.struct("timestamp", "row_id", F.col("answered_correctly").alias("y")))
    a = running(a, USER, ROW_ORDER, {"before": ("max", last_q)}, frame="before_row")
    r = _reverse(a.drop(BUCKET))
    next_q = F.when(F.col("content_type_id") == 0,
                    F.struct("_nts", "_nrow", F.col("answered_correctly").alias("y")))
    r = running(r, USER, ["_nts", "_nrow"], {"after": ("max", next_q)}, frame="before_row")
    lec = r.filter(F.col("content_type_id") == 1)
    return (lec.groupBy(F.col("content_id").alias("lecture_id"))
               .agg(F.count(F.lit(1)).alias("n_views"),
                    F.avg(F.col("before.y").cast("double")).alias("before_rate"),
                    F.avg(F.col("after.y").cast("double")).alias("after_rate")))


AROUND_LECTURE_OUTCOMES_SQL = """
with a as (select distinct * from answers),
o as (select *,
  last_value(case when content_type_id = 0 then answered_correctly end ignore nulls) over
    (partition by user_id order by timestamp, row_id rows between unbounded preceding and 1 preceding) b,
  first_value(case when content_type_id = 0 then answered_correctly end ignore nulls) over
    (partition by user_id order by timestamp, row_id rows between 1 following and unbounded following) f
  from a)
select content_id lecture_id, count(*) n_views, avg(b) before_rate, avg(f) after_rate
from o where content_type_id = 1 group by 1
"""


# ---------------------------------------------------------------------------
def bundle_time_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Time since each of the four previous distinct timestamps, and to the next one."""
    a = _answers(spark, d)
    times = a.select("user_id", BUCKET, "timestamp").distinct()
    back = lookback(times, USER, ["timestamp"], ["timestamp"], 4)
    rev = add_time_bucket(times.withColumn("_nts", -F.col("timestamp")), "_nts", HOUR_MS, "_tbr")
    fwd = lookback(rev, USER, ["_nts"], ["_nts"], 1, bucket="_tbr", prefix="lead")
    gaps = back.select("user_id", "timestamp", *[
        (F.col("timestamp") - F.col(f"lag{j}_timestamp")).alias(f"gap{j}") for j in range(1, 5)])
    nxt = fwd.select("user_id", "timestamp", (-F.col("lead1__nts") - F.col("timestamp")).alias("next_gap"))
    return (a.select("row_id", "user_id", "timestamp")
             .join(gaps, ["user_id", "timestamp"]).join(nxt, ["user_id", "timestamp"])
             .select("row_id", "gap1", "gap2", "gap3", "gap4", "next_gap"))


BUNDLE_TIME_GAPS_SQL = """
with a as (select distinct * from answers),
t as (select distinct user_id, timestamp from a),
g as (select user_id, timestamp,
  timestamp - lag(timestamp, 1) over w gap1, timestamp - lag(timestamp, 2) over w gap2,
  timestamp - lag(timestamp, 3) over w gap3, timestamp - lag(timestamp, 4) over w gap4,
  lead(timestamp) over w - timestamp next_gap
  from t window w as (partition by user_id order by timestamp))
select a.row_id, gap1, gap2, gap3, gap4, next_gap from a join g using (user_id, timestamp)
"""


# ---------------------------------------------------------------------------
def trailing_day_rate(spark: SparkSession, d: str) -> DataFrame:
    """Count and success rate of a user's questions in the 24 hours before each row.

    Each row counts once from its own time on and is taken back a day later, so running
    sums give the window. Buckets are one day wide: the rows of the previous one enter as
    a single total and leave during the present one.
    """
    q = add_time_bucket(T.answers(spark, d).filter(F.col("content_type_id") == 0), "timestamp", DAY_MS, "_db")
    q = q.select("row_id", "user_id", "_db", "timestamp", F.lit(1).cast("long").alias("_n"),
                 F.coalesce(correct().cast("long"), F.lit(0)).alias("_y"))
    no_row, next_day = F.lit(None).cast("long").alias("row_id"), (F.col("_db") + 1).alias("_db")
    leave = q.select(no_row, "user_id", next_day, (F.col("timestamp") + DAY_MS).alias("timestamp"), (-F.col("_n")).alias("_n"), (-F.col("_y")).alias("_y"))
    enter = (q.groupBy("user_id", "_db").agg(F.sum("_n").alias("_n"), F.sum("_y").alias("_y"))
              .select(no_row, "user_id", next_day, ((F.col("_db") + 1) * DAY_MS - 1).alias("timestamp"), "_n", "_y"))
    moves = q.withColumn("_own", F.lit(True)).unionByName(leave.unionByName(enter).withColumn("_own", F.lit(False)))
    w = Window.partitionBy("user_id", "_db").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    return (moves.withColumn("n_day", F.coalesce(F.sum("_n").over(w), F.lit(0))).withColumn("_s", F.sum("_y").over(w))
                 .filter("_own").select("row_id", "n_day", safe_div("_s", "n_day").alias("rate_day")))


TRAILING_DAY_RATE_SQL = """
with q as (select distinct * from answers where content_type_id = 0)
select row_id,
  count(*) over w - count(*) over w0 n_day,
  (sum(answered_correctly) over w - coalesce(sum(answered_correctly) over w0, 0))::double
    / nullif(count(*) over w - count(*) over w0, 0) rate_day
from q window
  w as (partition by user_id order by timestamp range between 86400000 preceding and current row),
  w0 as (partition by user_id order by timestamp range between current row and current row)
"""


# ---------------------------------------------------------------------------
DECAY = 0.9
DECAY_BLOCK = 512


def decayed_correct_sum(spark: SparkSession, d: str) -> DataFrame:
    """Exponentially decayed count of earlier correct answers, by bundle.

    decayed(b) = sum over bundles j < b of 0.9^(b - 1 - j) * correct(j). Bundles
    are numbered per user, then cut into blocks of 512 so that powers stay in
    range and no block is large; a block needs only the two blocks before it,
    since 0.9^1024 is far below double precision.
    """
    q = _answers(spark, d, questions_only=True)
    b = q.groupBy("user_id", BUCKET, "timestamp").agg(
        F.sum(correct()).alias("c"), F.count(F.lit(1)).alias("n"))
    b = running(b, USER, ["timestamp"], {"bno": ("sum", F.lit(1))}, frame="through_row")
    b = (b.withColumn("blk", F.floor((F.col("bno") - 1) / DECAY_BLOCK))
          .withColumn("p", F.col("bno") - 1 - F.col("blk") * DECAY_BLOCK))
    r = F.lit(DECAY)
    wb = Window.partitionBy("user_id", "blk").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    for v in ("c", "n"):
        b = b.withColumn(f"w_{v}", F.coalesce(F.sum(F.col(v) * F.pow(r, -F.col("p"))).over(wb), F.lit(0.0))
                         * F.pow(r, F.col("p") - 1))
    carry = b.groupBy("user_id", "blk").agg(
        *[F.sum(F.col(v) * F.pow(r, F.lit(DECAY_BLOCK - 1) - F.col("p"))).alias(f"t_{v}") for v in ("c", "n")])
    wk = Window.partitionBy("user_id").orderBy("blk")
    carry = carry.select("user_id", "blk", *[
        (F.coalesce(F.lag(f"t_{v}", 1).over(wk), F.lit(0.0))
         + F.coalesce(F.lag(f"t_{v}", 2).over(wk), F.lit(0.0)) * F.pow(r, F.lit(DECAY_BLOCK)))
        .alias(f"k_{v}") for v in ("c", "n")])
    b = b.join(carry, ["user_id", "blk"])
    b = b.select("user_id", "timestamp", *[
        (F.col(f"w_{v}") + F.pow(r, F.col("p")) * F.col(f"k_{v}")).alias(name)
        for v, name in (("c", "decayed"), ("n", "decayed_total"))])
    return q.select("row_id", "user_id", "timestamp").join(b, ["user_id", "timestamp"]).select(
        "row_id", "decayed", "decayed_total")


DECAYED_CORRECT_SUM_SQL = """
with q as (select distinct * from answers where content_type_id = 0),
b as (select user_id, timestamp, sum(answered_correctly) c, count(*) n,
        row_number() over (partition by user_id order by timestamp) bno
      from q group by user_id, timestamp),
s as (select x.user_id, x.timestamp,
        coalesce(sum(power(0.9, x.bno - 1 - y.bno) * y.c), 0) decayed,
        coalesce(sum(power(0.9, x.bno - 1 - y.bno) * y.n), 0) decayed_total
      from b x left join b y on x.user_id = y.user_id and y.bno < x.bno and y.bno >= x.bno - 400
      group by x.user_id, x.timestamp)
select q.row_id, decayed, decayed_total from q join s using (user_id, timestamp)
"""


# ---------------------------------------------------------------------------
def part_mastery_count(spark: SparkSession, d: str, min_count: int = 5,
                       min_rate: float = 0.7) -> DataFrame:
    """Parts mastered before each answer: more than 5 earlier answers above 70% success.

    Each (user, part, time) step records how the part's mastered status changes
    (+1, 0 or -1); summing the changes over earlier time counts mastered parts.
    """
    q = _with_part(spark, d, _answers(spark, d, questions_only=True))
    steps = q.groupBy("user_id", "part", BUCKET, "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum(correct()).alias("s"))
    steps = running(steps, ["user_id", "part"], ["timestamp"],
                    {"cn": ("sum", F.col("n")), "cs": ("sum", F.col("s"))})

    def mastered(n, s):
        # Compare the mean itself: s > rate * n differs from s / n > rate once rounding enters.
        return ((n > min_count) & (s.cast("double") / n > F.lit(min_rate))).cast("int")

    steps = (steps.withColumn("before", mastered(F.col("cn"), F.col("cs")))
                  .withColumn("delta", mastered(F.col("cn") + F.col("n"), F.col("cs") + F.col("s"))
                              - F.col("before")))
    counts = running(steps, USER, ["timestamp"], {"mastered_parts": ("sum", F.col("delta"))})
    per_time = counts.groupBy("user_id", "timestamp").agg(
        F.first("mastered_parts").cast("int").alias("mastered_parts"))
    own = steps.select("user_id", "part", "timestamp", (F.col("before") == 1).alias("current_part_mastered"))
    return (q.select("row_id", "user_id", "part", "timestamp")
             .join(per_time, ["user_id", "timestamp"])
             .join(own, ["user_id", "part", "timestamp"], "left")
             .select("row_id", "mastered_parts",
                     F.coalesce("current_part_mastered", F.lit(False)).alias("current_part_mastered")))


PART_MASTERY_COUNT_SQL = """
with q as (select a.*, qs.part from (select distinct * from answers) a
           left join questions qs on a.content_id = qs.question_id where a.content_type_id = 0),
p as (select x.row_id, y.part, count(*) n, avg(y.answered_correctly) r, max((y.part is not distinct from x.part)::int) own
      from q x join q y on x.user_id = y.user_id and y.timestamp < x.timestamp group by x.row_id, y.part)
select q.row_id,
  coalesce((select count(*) from p where p.row_id = q.row_id and n > 5 and r > 0.7), 0)::int mastered_parts,
  coalesce((select bool_or(own = 1) from p where p.row_id = q.row_id and n > 5 and r > 0.7), false) current_part_mastered
from q
"""


# ---------------------------------------------------------------------------
def lecture_recency(spark: SparkSession, d: str) -> DataFrame:
    """Time since the latest earlier lecture and questions answered since it."""
    a = _answers(spark, d)
    a = running(a, USER, ROW_ORDER, {"q_before": ("sum", is_q())})
    a = a.withColumn("q_through", F.col("q_before") + F.sum(is_q()).over(
        Window.partitionBy("user_id", BUCKET, "timestamp")))
    a = running(a, USER, ROW_ORDER, {
        "lec_ts": ("max", F.when(is_l() == 1, F.col("timestamp"))),
        "lec_q": ("max", F.when(is_l() == 1, F.col("q_through"))),
        "n_lectures_before": ("sum", is_l()),
    })
    return (a.filter(F.col("content_type_id") == 0)
             .select("row_id", (F.col("timestamp") - F.col("lec_ts")).alias("last_lecture_gap"),
                     F.when(F.col("lec_ts").isNotNull(), F.col("q_before") - F.col("lec_q")).alias("since_lecture"),
                     "n_lectures_before"))


LECTURE_RECENCY_SQL = """
with a as (select distinct * from answers),
x as (select x.row_id, x.user_id, x.timestamp,
   (select max(l.timestamp) from a l where l.user_id = x.user_id and l.content_type_id = 1
      and l.timestamp < x.timestamp) lts,
   (select count(*) from a l where l.user_id = x.user_id and l.content_type_id = 1
      and l.timestamp < x.timestamp) n_lectures_before
   from a x where x.content_type_id = 0)
select row_id, timestamp - lts last_lecture_gap,
  case when lts is not null then (select count(*) from a y where y.user_id = x.user_id and y.content_type_id = 0
      and y.timestamp > lts and y.timestamp < x.timestamp) end since_lecture,
  n_lectures_before
from x
"""


# ---------------------------------------------------------------------------
def first_attempt_flags(spark: SparkSession, d: str) -> DataFrame:
    """First attempt at a question, attempt number and distinct questions met so far."""
    q = _answers(spark, d, questions_only=True)
    w = Window.partitionBy("user_id", "content_id").orderBy(*ROW_ORDER)
    q = q.withColumn("attempt_no", F.row_number().over(w).cast("long"))
    q = running(q, USER, ROW_ORDER, {"distinct_so_far": ("sum", (F.col("attempt_no") == 1).cast("long"))},
                frame="through_row")
    return q.select("row_id", (F.col("attempt_no") == 1).alias("first_attempt"), "attempt_no",
                    "distinct_so_far")


FIRST_ATTEMPT_FLAGS_SQL = """
with q as (select distinct * from answers where content_type_id = 0),
r as (select *, row_number() over (partition by user_id, content_id order by timestamp, row_id) attempt_no from q)
select row_id, attempt_no = 1 first_attempt, attempt_no,
  sum((attempt_no = 1)::int) over (partition by user_id order by timestamp, row_id
      rows between unbounded preceding and current row) distinct_so_far
from r
"""


# ---------------------------------------------------------------------------
def difficulty_points(spark: SparkSession, d: str) -> DataFrame:
    """Past-only sum and mean of answers weighted by how hard each question is."""
    q = _answers(spark, d, questions_only=True)
    rates = q.groupBy("content_id").agg(F.avg(correct()).alias("rate"))
    q = q.join(rates, "content_id").withColumn("pts", correct() / (F.col("rate") + F.lit(0.1)))
    q = running(q, USER, ROW_ORDER, {"points_sum": ("sum", F.col("pts")), "n": ("sum", F.lit(1))})
    return q.select("row_id", F.col("points_sum").cast("double").alias("points_sum"),
                    safe_div("points_sum", "n").alias("points_mean"))


DIFFICULTY_POINTS_SQL = """
with q as (select distinct * from answers where content_type_id = 0),
p as (select q.*, answered_correctly / (avg(answered_correctly) over (partition by content_id) + 0.1) pts from q)
select row_id,
  coalesce(sum(pts) over w, 0)::double points_sum, avg(pts) over w points_mean
from p window w as (partition by user_id order by timestamp range between unbounded preceding and 1 preceding)
"""


# ---------------------------------------------------------------------------
def initial_level(spark: SparkSession, d: str, n_first: int = 7) -> DataFrame:
    """Mean success over the user's first seven answers, shown only on later rows."""
    q = _answers(spark, d, questions_only=True)
    q = running(q, USER, ROW_ORDER, {"position": ("sum", F.lit(1))}, frame="through_row")
    first = F.col("position") <= n_first
    q = running(q, USER, ROW_ORDER, {"s7": ("sum", F.when(first, correct())),
                                     "n7": ("sum", F.when(first, F.lit(1)))}, frame="through_row")
    return q.select("row_id", "position",
                    F.when(F.col("position") > n_first, safe_div("s7", "n7")).alias("initial_level"))


INITIAL_LEVEL_SQL = """
with q as (select distinct * from answers where content_type_id = 0),
p as (select *, row_number() over (partition by user_id order by timestamp, row_id) position from q),
f as (select user_id, avg(answered_correctly) lvl from p where position <= 7 group by 1)
select row_id, position, case when position > 7 then lvl end initial_level from p join f using (user_id)
"""


# ---------------------------------------------------------------------------
def choice_rarity(spark: SparkSession, d: str) -> DataFrame:
    """Cumulative share of choices from the rarest up to the chosen one, per question."""
    q = T.answers(spark, d).filter(F.col("content_type_id") == 0)
    counts = q.groupBy("content_id", "user_answer").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("content_id").orderBy("n", "user_answer").rowsBetween(Window.unboundedPreceding, 0)
    shares = counts.select("content_id", "user_answer", safe_div(
        F.sum("n").over(w), F.sum("n").over(Window.partitionBy("content_id"))).alias("choice_share"))
    return q.join(shares, ["content_id", "user_answer"]).select("row_id", "choice_share")


CHOICE_RARITY_SQL = """
with q as (select distinct * from answers where content_type_id = 0),
c as (select content_id, user_answer, count(*) n from q group by 1, 2),
s as (select content_id, user_answer,
  sum(n) over (partition by content_id order by n, user_answer rows between unbounded preceding and current row)::double
  / sum(n) over (partition by content_id) choice_share from c)
select row_id, choice_share from q join s using (content_id, user_answer)
"""


# ---------------------------------------------------------------------------
def content_target_encode_oof(spark: SparkSession, d: str, k: int = 5) -> DataFrame:
    """Out-of-fold mean success per question (folds by user), and the full mean."""
    from foldline.operators.encoders import target_encode_oof
    q = T.answers(spark, d).filter(F.col("content_type_id") == 0).withColumn(
        "fold", F.pmod(F.col("user_id"), F.lit(k)).cast("int"))
    out = target_encode_oof(q, "content_id", "answered_correctly", "fold")
    return out.select("row_id", "fold", "te_oof", "te_sum_oof", "te_full")


CONTENT_TARGET_ENCODE_OOF_SQL = """
with q as (select distinct *, (user_id % 5)::int fold from answers where content_type_id = 0),
f as (select content_id, fold, sum(answered_correctly) s, count(*) n from q group by 1, 2),
t as (select content_id, sum(s) s, sum(n) n from f group by 1)
select q.row_id, q.fold, (t.s - f.s)::double / nullif(t.n - f.n, 0) te_oof,
  (t.s - f.s)::bigint te_sum_oof, t.s::double / t.n te_full
from q join f using (content_id, fold) join t using (content_id)
"""


# ---------------------------------------------------------------------------
def logit_ability(spark: SparkSession, d: str) -> DataFrame:
    """Question difficulty and user ability on the logit scale."""
    from foldline.operators.aggregates import logit_ability as op
    q = T.answers(spark, d).filter(F.col("content_type_id") == 0)
    return op(q, "user_id", "content_id", "answered_correctly")


LOGIT_ABILITY_SQL = """
with q as (select distinct * from answers where content_type_id = 0),
c as (select content_id, 1 - case when avg(answered_correctly) > 0 and avg(answered_correctly) < 1
      then ln(avg(answered_correctly) / (1 - avg(answered_correctly))) end difficulty from q group by 1),
u as (select user_id, content_id, count(*) n, avg(answered_correctly) user_rate from q group by 1, 2)
select user_id, content_id, n, user_rate, difficulty,
  case when user_rate > 0 and user_rate < 1 then ln(user_rate / (1 - user_rate)) end + difficulty ability
from u join c using (content_id)
"""


# ---------------------------------------------------------------------------
def answer_token_sequences(spark: SparkSession, d: str, length: int = 100) -> DataFrame:
    """Each user's latest answers as a left-padded token sequence.

    token = content_id + 1 + answered_correctly * n_items, so 0 is padding.
    Rows are counted back from the latest one, so only the last ``length`` rows
    of a user are ever collected.
    """
    n_items = T.questions(spark, d).count()
    r = _reverse(_answers(spark, d, questions_only=True).drop(BUCKET))
    r = running(r, USER, ["_nts", "_nrow"], {"back": ("sum", F.lit(1))}, frame="through_row")
    tok = (F.col("content_id") + F.lit(1) + correct() * F.lit(n_items)).cast("long")
    last = (r.filter(F.col("back") <= length)
             .groupBy("user_id")
             .agg(F.sort_array(F.collect_list(F.struct(F.col("timestamp"), F.col("row_id"), tok.alias("t"))))
                  .alias("seq")))
    pad = F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("seq"))
    return last.select("user_id", F.concat(pad, F.transform("seq", lambda s: s["t"])).alias("tokens"),
                       F.size("seq").cast("int").alias("length"))


ANSWER_TOKEN_SEQUENCES_SQL = """
with q as (select distinct * from answers where content_type_id = 0),
n as (select count(*) n_items from questions),
r as (select *, row_number() over (partition by user_id order by timestamp desc, row_id desc) back from q)
select user_id,
  list_concat(list_transform(range(100 - count(*)::bigint), lambda x: 0::bigint),
              list((content_id + 1 + answered_correctly * (select n_items from n))::bigint order by timestamp, row_id)) tokens,
  count(*)::int length
from r where back <= 100 group by user_id
"""


# ---------------------------------------------------------------------------
def answers_time_holdout(spark: SparkSession, d: str, fraction: float = 0.1) -> DataFrame:
    """Hold out each user's latest tenth of bundles (at least one from two bundles)."""
    a = _answers(spark, d)
    times = a.select("user_id", BUCKET, "timestamp").distinct()
    times = running(times, USER, ["timestamp"], {"bundle_no": ("sum", F.lit(1))}, frame="through_row")
    rev = add_time_bucket(times.withColumn("_nts", -F.col("timestamp")), "_nts", HOUR_MS, "_tbr")
    rev = running(rev, USER, ["_nts"], {"back": ("sum", F.lit(1))}, frame="through_row", bucket="_tbr")
    n = F.col("bundle_no") + F.col("back") - 1
    k = F.when(n >= 2, F.greatest(F.lit(1), F.floor(n * F.lit(fraction)))).otherwise(F.lit(0))
    rev = rev.select("user_id", "timestamp", "bundle_no", (F.col("back") <= k).alias("is_valid"))
    return a.select("row_id", "user_id", "timestamp").join(rev, ["user_id", "timestamp"]).select(
        "row_id", "user_id", F.col("bundle_no").cast("long"), "is_valid")


ANSWERS_TIME_HOLDOUT_SQL = """
with a as (select distinct * from answers),
t as (select user_id, timestamp, row_number() over (partition by user_id order by timestamp) bundle_no,
      count(*) over (partition by user_id) n from (select distinct user_id, timestamp from a))
select row_id, user_id, bundle_no,
  bundle_no > n - case when n >= 2 then greatest(1, floor(0.1 * n)) else 0 end is_valid
from a join t using (user_id, timestamp)
"""


# ---------------------------------------------------------------------------
def virtual_time_split(spark: SparkSession, d: str, seed: int = 42,
                       valid_fraction: float = 0.025) -> DataFrame:
    """Place users on one virtual time line by seeded offsets; hold out the latest rows."""
    from foldline.operators.splits import virtual_time_split as op
    a = T.answers(spark, d)
    return op(a, "user_id", "timestamp", seed=seed, valid_fraction=valid_fraction).select(
        "row_id", "user_id", "offset", "virtual_time", "is_valid")


# ---------------------------------------------------------------------------
def rolling_bundle_rate(spark: SparkSession, d: str, n: int = 7) -> DataFrame:
    """Success over the previous seven question rows and the previous seven bundles."""
    q = _answers(spark, d, questions_only=True)
    rows = lookback(q.select("row_id", "user_id", BUCKET, "timestamp", "answered_correctly"),
                    USER, ROW_ORDER, ["answered_correctly"], n)
    lags = [F.col(f"lag{j}_answered_correctly") for j in range(1, n + 1)]
    first_of_bundle = Window.partitionBy("user_id", BUCKET, "timestamp").orderBy("row_id")
    rows = (rows.withColumn("_first", F.row_number().over(first_of_bundle) == 1)
                .filter("_first")
                .select("user_id", "timestamp",
                        F.when(lags[-1].isNotNull(), sum(x.cast("double") for x in lags) / n)
                        .alias("rows_rate7")))
    b = q.groupBy("user_id", BUCKET, "timestamp").agg(F.sum(correct()).alias("s"), F.count(F.lit(1)).alias("c"))
    b = lookback(b, USER, ["timestamp"], ["s", "c"], n)
    s = sum(F.col(f"lag{j}_s") for j in range(1, n + 1))
    c = sum(F.col(f"lag{j}_c") for j in range(1, n + 1))
    b = b.select("user_id", "timestamp", F.when(F.col(f"lag{n}_c").isNotNull(), safe_div(s, c)).alias("bundle_rate7"))
    return (q.select("row_id", "user_id", "timestamp").join(rows, ["user_id", "timestamp"])
             .join(b, ["user_id", "timestamp"]).select("row_id", "rows_rate7", "bundle_rate7"))


ROLLING_BUNDLE_RATE_SQL = """
with q as (select distinct * from answers where content_type_id = 0),
o as (select *, row_number() over (partition by user_id order by timestamp, row_id) pos from q),
f as (select user_id, timestamp, min(pos) fpos from o group by 1, 2),
r as (select f.user_id, f.timestamp,
        case when count(o.pos) = 7 then avg(o.answered_correctly) end rows_rate7
      from f left join o on o.user_id = f.user_id and o.pos between f.fpos - 7 and f.fpos - 1 group by 1, 2),
b as (select user_id, timestamp, sum(answered_correctly) s, count(*) c,
        row_number() over (partition by user_id order by timestamp) bno from q group by 1, 2),
br as (select x.user_id, x.timestamp,
        case when count(y.bno) = 7 then sum(y.s)::double / sum(y.c) end bundle_rate7
      from b x left join b y on y.user_id = x.user_id and y.bno between x.bno - 7 and x.bno - 1 group by 1, 2)
select q.row_id, rows_rate7, bundle_rate7 from q join r using (user_id, timestamp) join br using (user_id, timestamp)
"""


# ---------------------------------------------------------------------------
def lecture_tag_exposure(spark: SparkSession, d: str) -> DataFrame:
    """Whether a question's tags were taught in one of the user's earlier lectures."""
    a = T.answers(spark, d)
    qtags = T.questions(spark, d).select(F.col("question_id").alias("content_id"),
                                         F.explode(split_int_tags("tags")).alias("tag"))
    ltag = T.lectures(spark, d).select(F.col("lecture_id").alias("content_id"), F.col("tag").cast("int"))
    first_seen = (a.filter(F.col("content_type_id") == 1).join(ltag, "content_id")
                   .groupBy("user_id", "tag").agg(F.min("timestamp").alias("taught_at")))
    q = a.filter(F.col("content_type_id") == 0)
    hits = (q.select("row_id", "user_id", "timestamp", "content_id").join(qtags, "content_id")
             .join(first_seen, ["user_id", "tag"])
             .filter(F.col("taught_at") < F.col("timestamp"))
             .groupBy("row_id").agg(F.count_distinct("tag").cast("int").alias("n_seen_tags")))
    return (q.select("row_id", "user_id").join(hits, "row_id", "left")
             .select("row_id", "user_id", (F.coalesce("n_seen_tags", F.lit(0)) > 0).alias("seen_tag"),
                     F.coalesce("n_seen_tags", F.lit(0)).alias("n_seen_tags")))


LECTURE_TAG_EXPOSURE_SQL = """
with a as (select distinct * from answers),
qt as (select distinct question_id content_id, t::int tag
       from (select question_id, unnest(string_split_regex(trim(tags), '\\s+')) t from questions where tags is not null)
       where t <> ''),
ls as (select a.user_id, l.tag::int tag, min(a.timestamp) taught_at from a join lectures l on a.content_id = l.lecture_id
       where a.content_type_id = 1 group by 1, 2),
h as (select q.row_id, count(distinct qt.tag) n from a q join qt on q.content_id = qt.content_id
      join ls on ls.user_id = q.user_id and ls.tag = qt.tag and ls.taught_at < q.timestamp
      where q.content_type_id = 0 group by 1)
select a.row_id, a.user_id, coalesce(h.n, 0) > 0 seen_tag, coalesce(h.n, 0)::int n_seen_tags
from a left join h using (row_id) where a.content_type_id = 0
"""


# ---------------------------------------------------------------------------
def answers_clean_load(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Validate answer codes against the question and lecture tables and write a clean table.

    Invalid rows go to a quarantine table with a reason. The clean table is
    replaced on each run, so reloading never duplicates rows.
    """
    raw = T.read_table(spark, d, "answers")
    raw = raw.select(*[F.col(f.name).cast(f.dataType) for f in T.ANSWERS_SCHEMA.fields])
    raw = raw.dropDuplicates(["row_id"])
    qids = T.questions(spark, d).select(F.col("question_id").alias("_qid")).distinct()
    lids = T.lectures(spark, d).select(F.col("lecture_id").alias("_lid")).distinct()
    x = raw.join(qids, raw.content_id == F.col("_qid"), "left").join(lids, raw.content_id == F.col("_lid"), "left")
    ct, ua, ac = F.col("content_type_id"), F.col("user_answer"), F.col("answered_correctly")
    reason = (F.when(~ct.isin(0, 1) | ct.isNull(), F.lit("unknown content_type_id"))
              .when((ct == 0) & F.col("_qid").isNull(), F.lit("unknown question"))
              .when((ct == 1) & F.col("_lid").isNull(), F.lit("unknown lecture"))
              .when((ct == 0) & ~(ua.between(0, 3) & ac.isin(0, 1)), F.lit("bad question codes"))
              .when((ct == 1) & ~((ua == -1) & (ac == -1)), F.lit("bad lecture codes")))
    good, bad = split_valid(x.withColumn("_why", reason).drop("_qid", "_lid"), F.col("_why"))
    good, bad = good.drop("_why"), bad.drop("_why")
    base = out or work_path(spark, "answers_clean")
    write_and_reload(spark, bad, f"{base}/quarantine")
    return write_and_reload(spark, good, f"{base}/clean", range_by=["user_id", "timestamp", "row_id"])


ANSWERS_CLEAN_LOAD_SQL = """
select a.* from (select distinct * from answers) a
where (content_type_id = 0 and content_id in (select question_id from questions)
       and user_answer between 0 and 3 and answered_correctly in (0, 1))
   or (content_type_id = 1 and content_id in (select lecture_id from lectures)
       and user_answer = -1 and answered_correctly = -1)
"""


# ---------------------------------------------------------------------------
def downcast_answer_columns(spark: SparkSession, d: str) -> DataFrame:
    """Narrowest numeric type for each answer column from its observed range."""
    from foldline.operators.profiling import downcast_plan
    return downcast_plan(T.read_table(spark, d, "answers"))


DOWNCAST_ANSWER_COLUMNS_SQL = """
with s as (
  select 'row_id' column_name, min(row_id)::double col_min, max(row_id)::double col_max, 'i' k from answers union all
  select 'timestamp', min(timestamp), max(timestamp), 'i' from answers union all
  select 'user_id', min(user_id), max(user_id), 'i' from answers union all
  select 'content_id', min(content_id), max(content_id), 'i' from answers union all
  select 'content_type_id', min(content_type_id), max(content_type_id), 'i' from answers union all
  select 'task_container_id', min(task_container_id), max(task_container_id), 'i' from answers union all
  select 'user_answer', min(user_answer), max(user_answer), 'i' from answers union all
  select 'answered_correctly', min(answered_correctly), max(answered_correctly), 'i' from answers union all
  select 'prior_question_elapsed_time', min(prior_question_elapsed_time), max(prior_question_elapsed_time), 'f' from answers)
select column_name, col_min, col_max,
  case when k = 'i' then case when col_min > -128 and col_max < 127 then 'tinyint'
                              when col_min > -32768 and col_max < 32767 then 'smallint'
                              when col_min > -2147483648 and col_max < 2147483647 then 'int' else 'bigint' end
       else case when col_min > -3.4028234663852886e38 and col_max < 3.4028234663852886e38 then 'float' else 'double' end
  end chosen_type
from s
"""


# ---------------------------------------------------------------------------
def answer_score_metrics(spark: SparkSession, d: str) -> DataFrame:
    """AUC, average precision and log losses of a per-question success score, per part.

    The score of a row is its question's mean success over the table. Part 0
    holds the unweighted mean over parts of each metric and the total count.
    """
    from foldline.operators.metrics import average_precision, log_losses, roc_auc
    q = _with_part(spark, d, T.answers(spark, d).filter(F.col("content_type_id") == 0))
    rate = q.groupBy("content_id").agg(F.avg(correct().cast("double")).alias("s"))
    q = q.join(rate, "content_id")
    by = ["part"]
    m = (log_losses(q, "answered_correctly", "s", by).join(roc_auc(q, "answered_correctly", "s", by), by)
         .join(average_precision(q, "answered_correctly", "s", by), by))
    m = m.select(F.col("part").cast("int"), "n", "auc", "ap", "log_loss", "balanced_log_loss")
    overall = m.agg(F.lit(0).alias("part"), F.sum("n").alias("n"), F.avg("auc").alias("auc"), F.avg("ap").alias("ap"),
                    F.avg("log_loss").alias("log_loss"), F.avg("balanced_log_loss").alias("balanced_log_loss"))
    return m.unionByName(overall)


ANSWER_SCORE_METRICS_SQL = """
with q as (select a.*, qs.part::int part from (select distinct * from answers) a join questions qs on a.content_id = qs.question_id
           where a.content_type_id = 0),
s as (select q.*, avg(answered_correctly) over (partition by content_id) s from q),
l as (select *, -(answered_correctly * ln(least(greatest(s, 1e-15), 1 - 1e-15))
                 + (1 - answered_correctly) * ln(1 - least(greatest(s, 1e-15), 1 - 1e-15))) loss from s),
c as (select part, s, sum(answered_correctly) pos, sum(1 - answered_correctly) neg from s group by 1, 2),
auc as (select part, case when sum(pos) > 0 and sum(neg) > 0 then sum(pos * coalesce(nb, 0) + 0.5 * pos * neg) / (sum(pos) * sum(neg)) end auc
        from (select *, sum(neg) over (partition by part order by s rows between unbounded preceding and 1 preceding) nb from c) group by 1),
ap as (select part, sum(tp / (tp + fp) * pos) / nullif(sum(pos), 0) ap from
        (select *, sum(pos) over w tp, sum(neg) over w fp from c
         window w as (partition by part order by s desc rows between unbounded preceding and current row)) group by 1),
ll as (select part, count(*) n, avg(loss) log_loss from l group by 1),
bl as (select part, avg(m) balanced_log_loss from (select part, answered_correctly, avg(loss) m from l group by 1, 2) group by 1),
m as (select part, n, auc, ap, log_loss, balanced_log_loss from ll join auc using (part) join ap using (part) join bl using (part))
select * from m union all
select 0, sum(n), avg(auc), avg(ap), avg(log_loss), avg(balanced_log_loss) from m
"""
