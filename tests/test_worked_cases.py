"""Small hand-made inputs with values worked out by hand."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from foldline.operators.history import add_time_bucket, lookback, running
from foldline.operators.recommend import fuse_rankings, map_at_k

TIMES = [0, 10, 10, 30, 70]
OUTCOMES = [1, 0, 1, 1, 0]


def _log(spark, width):
    rows = [(7, i + 1, t, y) for i, (t, y) in enumerate(zip(TIMES, OUTCOMES))]
    # A second user makes sure entities never mix.
    rows += [(8, 100 + i, t, 1 - y) for i, (t, y) in enumerate(zip(TIMES, OUTCOMES))]
    df = spark.createDataFrame(rows, "user long, rid long, ts long, y long")
    return add_time_bucket(df, "ts", width)


def _col(df, name, user=7):
    return [r[name] for r in df.filter(F.col("user") == user).orderBy("rid").collect()]


def _round(xs, d=4):
    return [None if x is None else round(x, d) for x in xs]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_earlier_row_and_earlier_time_means(spark, width):
    df = _log(spark, width)
    rows = running(df, ["user"], ["ts", "rid"], {"s": ("sum", F.col("y")), "n": ("sum", F.lit(1))}, "before_row")
    rows = rows.withColumn("m", F.try_divide(F.col("s").cast("double"), F.col("n").cast("double")))
    assert _round(_col(rows, "m")) == [None, 1.0, 0.5, 0.6667, 0.75]
    times = running(df, ["user"], ["ts", "rid"], {"s": ("sum", F.col("y")), "n": ("sum", F.lit(1))}, "earlier_time")
    times = times.withColumn("m", F.try_divide(F.col("s").cast("double"), F.col("n").cast("double")))
    assert _round(_col(times, "m")) == [None, 1.0, 1.0, 0.6667, 0.75]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_gaps_rolling_and_bundles(spark, width):
    df = _log(spark, width)
    lag = lookback(df, ["user"], ["ts", "rid"], ["ts", "y"], 2)
    gaps = [None if p is None else t - p for t, p in zip(_col(lag, "ts"), _col(lag, "lag1_ts"))]
    assert gaps == [None, 10, 0, 20, 40]
    roll = [None if b is None else (a + b) / 2 for a, b in zip(_col(lag, "lag1_y"), _col(lag, "lag2_y"))]
    assert roll == [None, None, 0.5, 0.5, 1.0]
    times = df.select("user", "_tb", "ts").distinct()
    tl = lookback(times, ["user"], ["ts"], ["ts"], 1)
    back = {r["ts"]: r["lag1_ts"] for r in tl.filter("user = 7").collect()}
    assert [None if back[t] is None else t - back[t] for t in TIMES] == [None, 10, 10, 20, 40]
    b = df.groupBy("user", "_tb", "ts").agg(F.sum("y").alias("s"), F.count(F.lit(1)).alias("c"))
    bl = lookback(b, ["user"], ["ts"], ["s", "c"], 2)
    rate = {r["ts"]: (None if r["lag2_c"] is None else round((r["lag1_s"] + r["lag2_s"]) / (r["lag1_c"] + r["lag2_c"]), 4))
            for r in bl.filter("user = 7").collect()}
    assert [rate[t] for t in TIMES] == [None, None, None, 0.6667, 0.6667]


@pytest.mark.parametrize("width", [1, 1000])
def test_streak_by_row_and_by_bundle(spark, width):
    df = _log(spark, width)
    pos = running(df, ["user"], ["ts", "rid"], {"pos": ("sum", F.lit(1))}, "through_row")
    by_row = running(pos, ["user"], ["ts", "rid"], {
        "n": ("sum", F.lit(1)), "lw": ("max", F.when(F.col("y") == 0, F.col("pos")))}, "before_row")
    assert [n - (lw or 0) for n, lw in zip(_col(by_row, "n"), _col(by_row, "lw"))] == [0, 1, 0, 1, 2]
    by_b = running(pos, ["user"], ["ts", "rid"], {
        "n": ("sum", F.lit(1)), "lw": ("max", F.when(F.col("y") == 0, F.col("pos")))}, "earlier_time")
    assert [n - (lw or 0) for n, lw in zip(_col(by_b, "n"), _col(by_b, "lw"))] == [0, 1, 1, 1, 2]


def test_map_at_k_counts_repeats_once(spark):
    pred = spark.createDataFrame([("u", 1, 1), ("u", 2, 1), ("u", 3, 2)], "c string, position int, item int")
    act = spark.createDataFrame([("u", 1), ("u", 2)], "c string, item int")
    assert map_at_k(pred, act, "c", "item", 3).first()["ap"] == pytest.approx((1 + 2 / 3) / 2)


def test_fusion_sums_reciprocal_ranks(spark):
    a = spark.createDataFrame([("u", "a", 1), ("u", "b", 2)], "c string, item string, rank int")
    b = spark.createDataFrame([("u", "b", 1), ("u", "c", 2)], "c string, item string, rank int")
    out = [(r["item"], r["score"]) for r in fuse_rankings([(a, 1.0), (b, 1.0)], "c", "item").orderBy("rank").collect()]
    assert out == [("b", 1.5), ("a", 1.0), ("c", 0.5)]
