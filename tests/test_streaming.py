"""Streams give the batch answer whatever the batching, across a stop and restart."""

import os
import tempfile

import pandas as pd

from foldline.plans import streams
from foldline.streaming.answers import run_first_seen, run_user_state
from foldline.streaming.events import run_item_day_counts
from foldline.streaming.revealed import run_revealed_success, start_from


def _answers():
    # Made-up answer rows: two users, a lecture, a repeated row_id and a late earlier row.
    rows = [
        (1, 100, 7, 11, 0, 1), (2, 100, 7, 12, 0, 0), (3, 200, 7, 11, 0, 1), (4, 250, 7, 900, 1, -1),
        (5, 300, 7, 13, 0, 1), (6, 10, 8, 11, 0, 0), (7, 20, 8, 11, 0, 1), (2, 100, 7, 12, 0, 0),
        (8, 50, 7, 11, 0, 0), (9, 400, 7, 14, 0, 1), (10, 500, 7, 15, 0, 1), (11, 600, 7, 16, 0, 0),
        (12, 700, 7, 17, 0, 1), (13, 800, 7, 18, 0, 1),
    ]
    df = pd.DataFrame(rows, columns=["row_id", "timestamp", "user_id", "content_id", "content_type_id",
                                     "answered_correctly"])
    df["task_container_id"] = 0
    df["user_answer"] = df["answered_correctly"].clip(lower=-1)
    df["prior_question_elapsed_time"] = None
    df["prior_question_had_explanation"] = None
    return df


def _write(df, folder, name):
    out = df.copy()
    for c, t in (("row_id", "int64"), ("timestamp", "int64"), ("user_id", "int64"), ("content_id", "int32"),
                 ("content_type_id", "int8"), ("task_container_id", "int32"), ("user_answer", "int8"),
                 ("answered_correctly", "int8")):
        out[c] = out[c].astype(t)
    out["prior_question_elapsed_time"] = out["prior_question_elapsed_time"].astype("float32")
    out["prior_question_had_explanation"] = out["prior_question_had_explanation"].astype("boolean")
    out.to_parquet(os.path.join(folder, name), index=False)


def _expected_state(df):
    d = df.drop_duplicates("row_id")
    out = {}
    for u, g in d.groupby("user_id"):
        q = g[g.content_type_id == 0].sort_values(["timestamp", "row_id"])
        out[u] = (len(q), int((q.answered_correctly == 1).sum()), int((g.content_type_id == 1).sum()),
                  int(g.timestamp.max()), list(q.answered_correctly.tail(7)))
    return out


def test_user_state_survives_restart_and_any_split(spark):
    df = _answers()
    for cuts in ([5, 10], [1, 2, 3, 13]):
        src, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
        parts = [df.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, len(df)])]
        half = len(parts) // 2
        for i, p in enumerate(parts[:half]):
            _write(p, src, f"part{i:03d}.parquet")
        run_user_state(spark, src, f"{work}/sink", f"{work}/ckpt")
        for i, p in enumerate(parts[half:], start=half):
            _write(p, src, f"part{i:03d}.parquet")
        got = run_user_state(spark, src, f"{work}/sink", f"{work}/ckpt").collect()
        got = {r["user_id"]: (r["n_questions"], r["n_correct"], r["n_lectures"], r["last_timestamp"],
                              list(r["recent_outcomes"])) for r in got}
        assert got == _expected_state(df)


def test_first_seen_moves_to_a_late_earlier_row(spark):
    df = _answers()
    src, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    _write(df.iloc[:7], src, "a.parquet")
    run_first_seen(spark, src, f"{work}/sink", f"{work}/ckpt")
    _write(df.iloc[7:], src, "b.parquet")
    got = {r["row_id"]: r["first_seen"] for r in run_first_seen(spark, src, f"{work}/sink", f"{work}/ckpt").collect()}
    d = df.drop_duplicates("row_id").sort_values(["timestamp", "row_id"])
    want = {r: True for r in d.groupby(["user_id", "content_id"]).head(1)["row_id"]}
    assert got == {r: want.get(r, False) for r in d["row_id"]}
    assert got[8] is True and got[1] is False


def test_item_day_counts_count_repeats_once(spark):
    # Made-up browse events with a spelling variant, a repeat and a late row.
    ev = pd.DataFrame([(1, 5, 1_000, "clicks"), (1, 5, 1_000, " Clicks "), (1, 5, 2_000, "carts"),
                       (2, 5, 3_000, "click"), (2, 6, 86_400_500, "orders"), (3, 5, 500, "clicks"),
                       (3, 5, 600, "junk")], columns=["session", "aid", "ts", "type"])
    src, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    ev.iloc[:4].to_parquet(os.path.join(src, "a.parquet"), index=False)
    run_item_day_counts(spark, src, f"{work}/sink", f"{work}/ckpt")
    ev.iloc[4:].to_parquet(os.path.join(src, "b.parquet"), index=False)
    got = {(r["aid"], str(r["day"])): (r["n_clicks"], r["n_carts"], r["n_orders"], r["n_sessions"])
           for r in run_item_day_counts(spark, src, f"{work}/sink", f"{work}/ckpt").collect()}
    assert got == {(5, "1970-01-01"): (3, 1, 0, 3), (6, "1970-01-02"): (0, 0, 1, 1)}


def test_revealed_success_is_the_same_for_any_snapshot_and_restart(spark):
    df = _answers()
    part = {11: 1, 12: 1, 13: 2, 14: 2, 15: 2, 16: 1, 17: 3, 18: 3}
    questions = spark.createDataFrame(list(part.items()), "question_id int, part int")
    rows = df.drop_duplicates("row_id")
    last = rows.groupby("user_id").timestamp.max()
    want = {}
    for r in rows[rows.content_type_id == 0].itertuples():
        seen, revealed, right = want.get((r.user_id, part[r.content_id]), (0, 0, 0))
        known = int(r.timestamp < last[r.user_id])
        want[r.user_id, part[r.content_id]] = (seen + 1, revealed + known, right + known * r.answered_correctly)
    for cut, stop in ((0, 4), (3, 9), (10, 12)):
        old, src, work = (tempfile.mkdtemp(prefix="stream-") for _ in range(3))
        _write(df.iloc[:cut], old, "history.parquet")
        start_from(spark.read.parquet(old), questions, work)
        _write(df.iloc[:stop], src, "a.parquet")  # repeats what the snapshot holds
        run_revealed_success(spark, src, questions, work)
        _write(df.iloc[stop:], src, "b.parquet")
        got = run_revealed_success(spark, src, questions, work).collect()
        assert {(r["user_id"], r["part"]): (r["n_seen"], r["n_revealed"], r["n_correct"]) for r in got} == want


def _score(rows):
    return rows.select("row_id", "prior_count", "prior_correct_mean", "gap_ms")


def _file_and_shards(spark, job, name, df):
    # The job's rows for the same table as one file and as a folder of two files.
    got = []
    for cuts in ([0, len(df)], [0, len(df) // 2, len(df)]):
        d = tempfile.mkdtemp(prefix="stream-")
        spark.createDataFrame([(c, 1) for c in range(11, 19)], "question_id int, part int").write.parquet(f"{d}/questions.parquet")
        folder = d
        if len(cuts) > 2:
            folder = f"{d}/{name}.parquet"
            os.mkdir(folder)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            file = f"part-{i}.parquet" if len(cuts) > 2 else f"{name}.parquet"
            _write(df[a:b], folder, file) if name == "answers" else df[a:b].to_parquet(f"{folder}/{file}", index=False, coerce_timestamps="us")
        got.append(sorted(map(str, job(spark, d).collect())))
    assert got[0] == got[1]
    return len(got[1])


def test_answer_streams_read_a_folder_of_shards(spark):
    assert _file_and_shards(spark, streams.answers_stream_state, "answers", _answers()) == 2
    assert _file_and_shards(spark, streams.stream_revealed_part_success, "answers", _answers()) == 2


def test_browse_streams_read_a_folder_of_shards(spark):
    # Made-up browse events.
    ev = pd.DataFrame([(1, 5, 1_000, "clicks"), (1, 5, 2_000, "carts"), (2, 5, 3_000, "click"), (2, 6, 86_400_500, "orders")],
                      columns=["session", "aid", "ts", "type"])
    assert _file_and_shards(spark, streams.browse_stream_item_counts, "browse_events", ev) == 2


def test_game_streams_read_a_folder_of_shards(spark):
    # Made-up telemetry: two sessions, one with a right attempt and a repeated event.
    rows = [("s1", 1, 2000, "{}"), ("s1", 2, 4100, '{"correct": true}'), ("s2", 1, 2000, "{}"), ("s1", 2, 4100, '{"correct": true}')]
    ev = pd.DataFrame(rows, columns=["game_session", "event_count", "event_code", "event_data"])
    ev = ev.assign(event_id="e", timestamp=pd.Timestamp("2026-01-01"), installation_id="i", game_time=5, title="Cart", type="Assessment", world="W")
    ev = ev.astype({"event_count": "int32", "event_code": "int32"})
    assert _file_and_shards(spark, streams.game_session_stream_summary, "game_events", ev) == 2


def test_first_seen_stream_reads_a_folder_of_shards(spark):
    assert _file_and_shards(spark, streams.stream_first_seen_pairs, "answers", _answers()) == 13
