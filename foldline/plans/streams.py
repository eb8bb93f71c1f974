"""Streaming jobs over the given tables: the files of a table are read as a stream of arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.session import use_utc, work_path
from foldline.sources import tables as T
from foldline.streaming.answers import run_first_seen, run_user_state
from foldline.streaming.common import table_arrivals
from foldline.streaming.events import run_game_sessions, run_item_day_counts
from foldline.streaming.revealed import run_revealed_success, start_from


def _paths(spark, name):
    base = work_path(spark, name, fresh=True)
    return f"{base}/sink", f"{base}/checkpoint"


def answers_stream_state(spark: SparkSession, d: str) -> DataFrame:
    """Per-user answer state kept current as answer files arrive."""
    sink, ckpt = _paths(spark, "answers_stream_state")
    return run_user_state(spark, table_arrivals(d, "answers"), sink, ckpt, max_files=None)


def stream_first_seen_pairs(spark: SparkSession, d: str) -> DataFrame:
    """First meeting of each user with each question or lecture, flagged as answers stream in."""
    sink, ckpt = _paths(spark, "stream_first_seen_pairs")
    return run_first_seen(spark, table_arrivals(d, "answers"), sink, ckpt, max_files=None)


def stream_revealed_part_success(spark: SparkSession, d: str) -> DataFrame:
    """Success per user and part from outcomes revealed so far; half of the log is history, the stream brings the rest."""
    path = work_path(spark, "revealed_part_success", fresh=True)
    log, questions = T.read_table(spark, d, "answers"), T.questions(spark, d)
    half = log.agg(F.percentile_approx("row_id", 0.5)).first()[0]
    start_from(log.filter(F.col("row_id") <= F.lit(half)), questions, path)
    return run_revealed_success(spark, table_arrivals(d, "answers"), questions, path, max_files=None)


def browse_stream_item_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per item and day action counts kept current as browse events stream in."""
    use_utc(spark)
    sink, ckpt = _paths(spark, "browse_stream_item_counts")
    return run_item_day_counts(spark, table_arrivals(d, "browse_events"), sink, ckpt, max_files=None)


def game_session_stream_summary(spark: SparkSession, d: str) -> DataFrame:
    """One summary row per game session, maintained as telemetry streams in."""
    use_utc(spark)
    sink, ckpt = _paths(spark, "game_session_stream_summary")
    return run_game_sessions(spark, table_arrivals(d, "game_events"), sink, ckpt, max_files=None)


ANSWERS_STREAM_STATE_SQL = """
with a as (select distinct * from answers),
r as (select user_id, list(answered_correctly order by timestamp, row_id) filter (where content_type_id = 0) ys from a group by 1)
select user_id, count(*) filter (where content_type_id = 0) n_questions,
  count(*) filter (where content_type_id = 0 and answered_correctly = 1) n_correct,
  count(*) filter (where content_type_id = 1) n_lectures, max(timestamp) last_timestamp,
  coalesce(any_value(ys[greatest(len(ys) - 6, 1):]), []::tinyint[]) recent_outcomes
from a join r using (user_id) group by 1
"""

STREAM_FIRST_SEEN_PAIRS_SQL = """
with a as (select distinct * from answers)
select row_id, user_id, content_id,
  row_number() over (partition by user_id, content_id order by timestamp, row_id) = 1 first_seen from a
"""

BROWSE_STREAM_ITEM_COUNTS_SQL = """
with e as (select distinct session, aid, ts,
        case when lower(trim(type)) = 'click' then 'clicks' else lower(trim(type)) end type from browse_events
      where (case when lower(trim(type)) = 'click' then 'clicks' else lower(trim(type)) end) in ('clicks', 'carts', 'orders'))
select aid, make_timestamp(ts // 86400000 * 86400000 * 1000)::date "day", count(*) filter (where type = 'clicks') n_clicks,
  count(*) filter (where type = 'carts') n_carts, count(*) filter (where type = 'orders') n_orders,
  count(distinct session) n_sessions
from e group by 1, 2
"""

GAME_SESSION_STREAM_SUMMARY_SQL = """
with g as (select * from game_events qualify row_number() over (partition by game_session, event_count) = 1),
ga as (select *, type = 'Assessment' and event_code = case when starts_with(title, 'Owl Ruler') then 4110 else 4100 end att,
         try_cast(json_extract(event_data, '$.correct') as boolean) correct from g)
select game_session, any_value(installation_id) installation_id, arg_min(title, [epoch_us(timestamp), event_count]) title,
  min(timestamp) start, count(*) n_events, max(game_time) duration_ms, count(*) filter (where att) n_attempts,
  count(*) filter (where att and correct) n_correct
from ga group by 1
"""

STREAM_REVEALED_PART_SUCCESS_SQL = """
with a as (select * from answers qualify row_number() over (partition by row_id) = 1),
m as (select *, timestamp < max(timestamp) over (partition by user_id) known from a)
select user_id, q.part::int part, count(*) n_seen, count(*) filter (known) n_revealed,
  count(*) filter (known and answered_correctly = 1) n_correct
from m join questions q on q.question_id = m.content_id where content_type_id = 0 group by 1, 2
"""
