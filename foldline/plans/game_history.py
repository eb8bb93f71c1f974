"""What a player did before each graded assessment: event counts by value, and session statistics.

Earlier sessions start strictly before the assessment. Windows here run over one
row per session, never over events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldline.operators.aggregates import grade_accuracy
from foldline.plans.games import _SESSIONS_SQL, _events, parse_payload, session_table

PLAYER = "installation_id"


def graded_sessions(e: DataFrame) -> DataFrame:
    """One row per session, with the kind of its first event and whether it is a graded assessment."""
    kinds = parse_payload(e).groupBy(PLAYER, "game_session").agg(
        F.min_by("type", "event_count").alias("kind"), F.sum(F.coalesce("misses", F.lit(0))).alias("misses"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / 1e6).alias("duration"))
    graded = (F.col("type") == "Assessment") & (F.col("n_attempts") > 0)
    return (session_table(e).join(kinds, [PLAYER, "game_session"]).withColumn("graded", F.coalesce(graded, F.lit(False)))
            .withColumn("accuracy", F.when(F.col("graded"), F.col("n_correct") / F.col("n_attempts"))))


def assessment_prior_counts(spark: SparkSession, d: str) -> DataFrame:
    """Events of earlier sessions by title and code, event kind and world, and earlier sessions by type.

    Sessions between two assessments are added up first. Each value's running
    total then holds until the player's next change of it, so no session is
    paired with every later assessment.
    """
    e = _events(spark, d)
    start = Window.partitionBy(PLAYER).orderBy("start")
    first = F.row_number().over(Window.partitionBy(PLAYER, "start", "graded").orderBy("game_session")) == 1
    s = (graded_sessions(e).withColumn("_first", (F.col("graded") & first).cast("long"))
         .withColumn("place", F.sum("_first").over(start.rangeBetween(Window.unboundedPreceding, Window.currentRow))))
    tests = s.filter("graded").select(PLAYER, "place", F.col("game_session").alias("test"))

    def value(name: str, v: Column) -> Column:
        return F.struct(F.lit(name).alias("category"), v.alias("value"))

    events = (e.groupBy(PLAYER, "game_session", "title", "event_code", "event_id", "world").agg(F.count(F.lit(1)).alias("n"))
              .select(PLAYER, "game_session", "n", F.explode(F.array(
                  value("title_code", F.concat("title", F.lit("_"), F.col("event_code").cast("string"))),
                  value("event_id", F.col("event_id")), value("world", F.col("world")))).alias("v")))
    found = (events.join(s.select(PLAYER, "game_session", "place"), [PLAYER, "game_session"]).select(PLAYER, "place", "v.*", "n")
             .unionByName(s.select(PLAYER, "place", F.lit("type").alias("category"), F.col("kind").alias("value"), F.lit(1).cast("long").alias("n")))
             .groupBy(PLAYER, "category", "value", "place").agg(F.sum("n").alias("n")))
    by_value = Window.partitionBy(PLAYER, "category", "value").orderBy("place")
    last = s.groupBy(PLAYER).agg(F.max("place").alias("last"))
    held = (found.withColumn("n", F.sum("n").over(by_value)).withColumn("until", F.lead("place").over(by_value)).join(last, PLAYER)
            .withColumn("until", F.coalesce("until", "last")).filter("place < until")
            .select(PLAYER, "category", "value", "n", F.explode(F.sequence(F.col("place") + 1, F.col("until"))).alias("place")))
    return held.join(tests, [PLAYER, "place"]).select(F.col("test").alias("game_session"), "category", "value", "n")


_KINDS_SQL = """,
k as (select installation_id, game_session, arg_min(type, event_count) kind, epoch(max(timestamp) - min(timestamp)) duration,
        sum(coalesce(try_cast(json_extract(event_data, '$.misses') as int), 0)) misses from g group by 1, 2)"""

ASSESSMENT_PRIOR_COUNTS_SQL = "with " + _SESSIONS_SQL + _KINDS_SQL + """,
v as (select installation_id, game_session, 'title_code' category, title || '_' || event_code as value from g
      union all select installation_id, game_session, 'event_id', event_id from g
      union all select installation_id, game_session, 'world', world from g
      union all select installation_id, game_session, 'type', kind from k),
c as (select *, count(*) n from v group by all)
select a.game_session, category, value, sum(n)::bigint n
from a join s on s.installation_id = a.installation_id and s.start < a.start
  join c on c.installation_id = s.installation_id and c.game_session = s.game_session
group by 1, 2, 3
"""


def assessment_prior_stats(spark: SparkSession, d: str) -> DataFrame:
    """Durations, accuracies, misses and grades of the player's earlier sessions; 0 where there are none."""
    s = graded_sessions(_events(spark, d)).withColumn("_t", F.unix_micros("start"))
    past = Window.partitionBy(PLAYER).orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)

    def summary(name: str, x: Column) -> list[Column]:
        latest = F.max(F.when(x.isNotNull(), F.struct(F.col("_t"), F.col("game_session"), x.alias("x")))).over(past)["x"]
        each = {"mean": F.avg(x).over(past), "std": F.stddev_pop(x).over(past), "max": F.max(x).over(past), "last": latest}
        return [F.coalesce(v.cast("double"), F.lit(0.0)).alias(f"{name}_{k}") for k, v in each.items()]

    took, group = F.col("duration"), grade_accuracy("accuracy")
    stats = s.select("game_session", "graded", *summary("game", F.when(F.col("kind") == "Game", took)),
                     *summary("activity", F.when(F.col("kind") == "Activity", took)),
                     *summary("assessment", F.when(F.col("graded"), took)), *summary("accuracy", F.col("accuracy")),
                     F.coalesce(F.sum("misses").over(past), F.lit(0)).cast("long").alias("misses"),
                     *[F.count_if(F.col("graded") & (group == k)).over(past).alias(f"group_{k}") for k in range(4)])
    return stats.filter("graded").drop("graded")


def _summary_sql(name: str, x: str, when: str) -> str:
    return (f"coalesce(avg({x}) filter ({when}), 0) {name}_mean, coalesce(stddev_pop({x}) filter ({when}), 0) {name}_std, "
            f"coalesce(max({x}) filter ({when}), 0) {name}_max, "
            f"coalesce(last({x} order by e.start, e.game_session) filter ({when}), 0) {name}_last")


ASSESSMENT_PRIOR_STATS_SQL = "with " + _SESSIONS_SQL + _KINDS_SQL + f""",
e as (select s.installation_id, s.game_session, s.start, kind, duration, misses, accuracy, accuracy_group
      from s join k using (installation_id, game_session) left join a using (installation_id, game_session))
select a.game_session, {_summary_sql("game", "e.duration", "e.kind = 'Game'")},
  {_summary_sql("activity", "e.duration", "e.kind = 'Activity'")},
  {_summary_sql("assessment", "e.duration", "e.accuracy is not null")},
  {_summary_sql("accuracy", "e.accuracy", "e.accuracy is not null")},
  coalesce(sum(e.misses), 0)::bigint misses, count(*) filter (e.accuracy_group = 0) group_0, count(*) filter (e.accuracy_group = 1) group_1,
  count(*) filter (e.accuracy_group = 2) group_2, count(*) filter (e.accuracy_group = 3) group_3
from a left join e on e.installation_id = a.installation_id and e.start < a.start group by 1
"""
