"""Setting searches, feature elimination and distribution forecasts on rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from foldline.operators.forecasts import fit_leaf_forecast, forecast_cdf
from foldline.operators.selection import draw_settings, eliminate_features, search_settings


@pytest.fixture(scope="module")
def cases(spark):
    rng, rows = random.Random(6), []
    for k in range(600):
        strong, weak = rng.random(), rng.random()
        rows.append((k, k % 3, int(3 * strong + weak + rng.random() > 2.5), strong, weak, 1.0))
    return spark.createDataFrame(rows, "id int, fold int, y int, strong double, weak double, same double").persist()


def tree(**setting):
    return DecisionTreeClassifier(labelCol="y", **({"maxDepth": 3, "minInstancesPerNode": 10} | setting))


def test_drawn_settings_repeat_and_differ():
    space = {"a": (1, 2, 3), "b": (0.1, 0.2)}
    first = {"a": 2, "b": 0.2}
    drawn = draw_settings(space, 4, 7, first)
    assert drawn == draw_settings(space, 4, 7, first) and drawn[0] == first and len(drawn) == 4
    assert all(s not in drawn[:k] for k, s in enumerate(drawn))
    assert len(draw_settings(space, 99, 7, first)) == 6


def test_search_prefers_the_setting_that_can_learn(cases):
    tried = search_settings(cases, "id", ["strong", "weak"], "y", "fold", tree, [{"maxDepth": 0}, {"maxDepth": 3}])
    assert [t.setting for t in tried] == [{"maxDepth": 0}, {"maxDepth": 3}]
    assert tried[1].loss < tried[0].loss


def test_least_important_features_go_first(cases):
    dropped, importance = eliminate_features(cases, "id", ["same", "strong", "weak"], "y", "fold", tree)
    assert [row.feature for row in dropped] == ["same", "weak", "strong"]
    assert importance["same"] == (0.0, 0.0) and sum(mean for mean, _ in importance.values()) == pytest.approx(1)
    assert dropped[0].auc == pytest.approx(dropped[1].auc) and dropped[1].auc > dropped[2].auc > 0.7


def test_forecasts_are_distributions_that_follow_the_features(spark):
    rng = random.Random(1)
    rows = [(k, k % 2, (k % 2) * 4 + rng.choice([-9, 0, 1, 2]), 19 if k % 2 else 9) for k in range(400)]
    df = spark.createDataFrame(rows, "id int, x int, y int, last int")
    model = fit_leaf_forecast(df, ["x"], "y", -3, 20, trees=5, depth=1, weight=0.0)
    for r in forecast_cdf(model, df, "id", ["x"], "last").join(df, "id").collect():
        cdf = np.array(r["cdf"])
        assert len(cdf) == 20 and (np.diff(cdf) >= 0).all() and cdf[0] >= 0 and (cdf[r["last"]:] == 1).all()
        # Values below the lowest place count there; with the other kind's values out of reach, the median tells the kinds apart.
        assert (cdf[3] > 0.35) == (r["x"] == 0)
    plain = fit_leaf_forecast(df, ["x"], "y", -3, 20, trees=3, depth=0, weight=0.0)
    share = plain.leaves.first()["share"]
    assert len(share) == 20 and sum(share) == pytest.approx(1)


def test_yardage_forecasts_beat_a_constant_one(spark, tables):
    from foldline.plans.field import yardage_distribution_model
    from foldline.session import work_path
    rows = yardage_distribution_model(spark, tables).collect()
    report = spark.read.parquet(f"{work_path(spark, 'yardage_distribution_model')}/report").first()
    assert report["crps"] < report["constant_crps"] and report["n"] == len(rows) == len({r["play_id"] for r in rows})
    assert len({(r["game_id"], r["fold"]) for r in rows}) == len({r["game_id"] for r in rows})
    reach = {r["play_id"]: 100 - r["yard_line"] for r in spark.read.parquet(f"{tables}/plays.parquet").collect()}
    for r in rows:
        cdf = np.array(r["cdf"])
        assert len(cdf) == 199 and (np.diff(cdf) >= 0).all() and 0 <= cdf[0] and cdf[-1] == 1 and (cdf[reach[r["play_id"]] + 99:] == 1).all()
