"""Operators checked against brute force on small made-up rows."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from foldline.operators.geometry import controlled_area, path_length
from foldline.operators.prefix import exact_threshold_from_top, ordered_prefix
from foldline.operators import recommend
from foldline.operators.recommend import basket_neighbors, nearest_sets, user_cf
from foldline.operators.tables import dedupe, join_asof


def test_voronoi_area_of_a_grid(spark):
    # Made-up frame: a 3 x 3 grid of unit spacing; only the centre cell is bounded.
    rows = [("f", f"m{i}{j}", float(i), float(j)) for i in range(3) for j in range(3)]
    out = {r["member"]: r["area"] for r in controlled_area(spark.createDataFrame(rows, "frame string, member string, x double, y double"),
                                                           "frame", "member", "x", "y").collect()}
    assert out["m11"] == pytest.approx(1.0)
    assert all(v is None for k, v in out.items() if k != "m11")


def test_path_length(spark):
    df = spark.createDataFrame([("r", 1, 0.0, 0.0), ("r", 2, 3.0, 4.0), ("r", 3, 3.0, 0.0)], "route string, o int, x double, y double")
    assert path_length(df, "route", "o", "x", "y").first()["length"] == pytest.approx(9.0)
    assert path_length(df, "route", "o", "x", "y", closed=True).first()["length"] == pytest.approx(12.0)


def test_ordered_prefix_matches_a_running_sum(spark):
    rnd = random.Random(3)
    vals = rnd.sample(range(100_000), 500)
    df = spark.createDataFrame([(v, v % 7) for v in vals], "k long, w long")
    got = {r["k"]: r["w_cum"] for r in ordered_prefix(df, "k", ["w"], n_ranges=8).collect()}
    run, want = 0, {}
    for v in sorted(vals):
        run += v % 7
        want[v] = run
    assert got == want


def test_threshold_from_top(spark):
    vals = [5, 9, 9, 1, 7, 9, 3]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    for k in range(1, len(vals) + 1):
        assert exact_threshold_from_top(df, "v", k, n_bins=2) == sorted(vals, reverse=True)[k - 1]


def test_asof_join_is_strictly_backward(spark):
    ev = spark.createDataFrame([("a", 5), ("a", 10), ("b", 1)], "k string, t int")
    st = spark.createDataFrame([("a", 5, 1.0), ("a", 7, 2.0)], "k string, t int, v double")
    got = {(r["k"], r["t"]): r["v"] for r in join_asof(ev, st, ["k"], "t").collect()}
    assert got == {("a", 5): None, ("a", 10): 2.0, ("b", 1): None}


def test_dedupe_keeps_first_in_order(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 3, "z")], "k string, o int, v string")
    assert {r["k"]: r["v"] for r in dedupe(df, ["k"], ["o"]).collect()} == {"a": "y", "b": "z"}


def test_blocked_basket_neighbors_match_brute_force(spark):
    # Made-up baskets: one user holds most items, one item is in most baskets, and
    # several users have identical baskets so similarities tie.
    rnd = random.Random(11)
    rows = {(f"u{u:02d}", f"i{rnd.randrange(30):02d}") for u in range(40) for _ in range(rnd.randrange(1, 6))}
    rows |= {("u00", f"i{i:02d}") for i in range(25)} | {(f"u{u:02d}", "i99") for u in range(0, 40, 2)}
    rows |= {("t1", "i01"), ("t1", "i02"), ("t2", "i01"), ("t2", "i02"), ("t3", "i01"), ("t3", "i02")}
    df = spark.createDataFrame(sorted(rows), "u string, i string")
    got = sorted((r["u"], r["v"], round(r["similarity"], 12)) for r in
                 basket_neighbors(df, "u", "i", n=3, pair_budget=50, max_block_users=6).collect())
    baskets = {}
    for u, i in rows:
        baskets.setdefault(u, set()).add(i)
    want = []
    for u, bu in baskets.items():
        sims = [(-len(bu & bv) / math.sqrt(len(bu) * len(bv)), v) for v, bv in baskets.items() if v != u and bu & bv]
        want += [(u, v, round(-s, 12)) for s, v in sorted(sims)[:3]]
    assert got == sorted(want)


def test_user_cf_matches_brute_force(spark):
    # Made-up baskets: "big" owns many items that no other basket has, so the pruned
    # expansion of each user's largest neighbour basket is exercised; scores tie often.
    rnd = random.Random(5)
    rows = {(f"u{u}", f"i{rnd.randrange(12):02d}") for u in range(15) for _ in range(rnd.randrange(1, 4))}
    rows |= {("big", f"i{i:02d}") for i in range(40)} | {("big2", f"i{i:02d}") for i in range(5, 30)}
    df = spark.createDataFrame(sorted(rows), "u string, i string")
    got = sorted((r["u"], r["rank"], r["i"], round(r["score"], 9)) for r in user_cf(df, "u", "i", neighbors=3, k=4).collect())
    baskets = {}
    for u, i in rows:
        baskets.setdefault(u, set()).add(i)
    want = []
    for u, bu in baskets.items():
        sims = sorted((-len(bu & bv) / math.sqrt(len(bu) * len(bv)), v) for v, bv in baskets.items() if v != u and bu & bv)
        nb = [(v, -s) for s, v in sims[:3]] + [(u, 1.0)]
        score = {}
        for v, sim in nb:
            for i in baskets[v]:
                score[i] = score.get(i, 0.0) + sim
        top = sorted(score.items(), key=lambda kv: (-round(kv[1], 10), kv[0]))[:4]
        want += [(u, r + 1, i, round(sc, 9)) for r, (i, sc) in enumerate(top)]
    assert got == sorted(want)


def test_shoppers_with_one_basket_are_searched_once(spark, monkeypatch):
    # Made-up baskets: 60 users share two baskets, so only two sets need neighbours.
    searched = []
    monkeypatch.setattr(recommend, "nearest_sets", lambda sets, n: searched.append(sets.count()) or nearest_sets(sets, n))
    df = spark.createDataFrame([(f"u{u:02d}", i) for u in range(60) for i in (("a", "b") if u % 2 else ("b", "c"))], "u string, i string")
    got = {(r["u"], r["rank"]): (r["i"], r["score"]) for r in user_cf(df, "u", "i", neighbors=20, k=2).collect()}
    assert searched == [2]
    assert got == {(f"u{u:02d}", k): ((("a", "b") if u % 2 else ("b", "c"))[k - 1], 21.0) for u in range(60) for k in (1, 2)}
