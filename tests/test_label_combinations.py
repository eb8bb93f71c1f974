"""Joint models over label combinations sum back to each label. The probabilities are made up."""

import math

import pytest
from pyspark.sql import functions as F

from foldline.operators.multilabel import combination, marginals


def test_marginals_equal_a_hand_count(spark):
    rows = spark.createDataFrame([(1, 0, 1, [0.5, 0.3, 0.2]), (0, 0, 0, [0.1, 0.9])], "a int, b int, c int, p array<double>")
    got = rows.select(combination(["a", "b", "c"]).alias("bits"), marginals(F.col("p"), [0, 5, 4], 3).alias("m")).collect()
    assert [r["bits"] for r in got] == [5, 0]
    assert got[0]["m"] == pytest.approx([0.3, 0.0, 0.5])
    assert got[1]["m"] == pytest.approx([0.9, 0.0, 0.9])  # a model that never saw the last combination


def test_group_forecasts_beat_each_groups_share(spark):
    from oracle import data_dir
    from foldline.plans.group_forecast import shopper_group_forecast
    rows = shopper_group_forecast(spark, data_dir("sf0.01")).collect()
    assert len({(r["customer_id"], r["index_group_name"]) for r in rows}) == len(rows)
    assert len({(r["customer_id"], r["fold"]) for r in rows}) == len({r["customer_id"] for r in rows})

    def loss(p, y):
        p = min(max(p, 0.001), 0.999)
        return -math.log(p if y else 1 - p)

    share = {}
    for group, fold in {(r["index_group_name"], r["fold"]) for r in rows}:
        others = [r["bought"] for r in rows if r["index_group_name"] == group and r["fold"] != fold]
        share[group, fold] = sum(others) / len(others)
    base = sum(loss(share[r["index_group_name"], r["fold"]], r["bought"]) for r in rows)
    assert sum(loss(r["score"], r["bought"]) for r in rows) < base and sum(loss(r["joint_score"], r["bought"]) for r in rows) < base
