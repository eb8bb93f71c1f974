"""Jobs without a reference query, held to what their results promise on the small tables."""

import math

import pytest
from foldline.operators.prefix import range_prefix
from foldline.operators.tables import record_run
from foldline.plans import field
from foldline.sources import tables as T


def test_running_sums_by_group_match_plain_ones(spark):
    rows = [(g, k, k % 5) for g in ("a", "b", None) for k in range(100)]
    got = {(r["g"], r["k"]): r["w_cum"] for r in range_prefix(spark.createDataFrame(rows, "g string, k long, w long"), "k", ["w"], ["g"]).collect()}
    assert got == {(g, k): sum(x % 5 for x in range(k + 1)) for g, k, _ in rows}


def test_a_run_replaces_only_itself(spark, tmp_path):
    path = str(tmp_path / "ledger")
    for run, score in (("a", 1.0), ("b", 2.0), ("a", 3.0)):
        record_run(spark.createDataFrame([(1, score)], "id long, s double"), path, run, "id", "s")
    assert sorted((r["run_id"], r["score"]) for r in spark.read.parquet(path).collect()) == [("a", 3.0), ("b", 2.0)]


def test_controlled_areas_cover_each_player_once(spark, tables):
    rows = field.player_controlled_area(spark, tables).collect()
    assert len({(r["play_id"], r["player_id"]) for r in rows}) == len(rows) > 0
    assert any(r["area"] is None for r in rows) and all(r["area"] is None or r["area"] >= 0 for r in rows)
