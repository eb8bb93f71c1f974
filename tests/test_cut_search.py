"""Cut points found in ranges of scores are as good as those found among all scores. The scores are made up."""

import random

import pytest

from foldline.plans.games import optimize_cuts, search_cuts


def test_ranges_lose_nothing(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(3000):
        label = rng.choice([0, 1, 2, 3, 3])
        rows.append((rng.choice([0.0, round(label / 4 + rng.gauss(0, 0.3), 2), label / 4 + rng.gauss(0, 0.3)]), label))
    start = [0.1, 0.4, 0.6]
    exact, best, first = optimize_cuts([(s, y, 1) for s, y in rows], start)
    df = spark.createDataFrame(rows, "score double, label int")
    cuts, kappa, before = search_cuts(df, "score", "label", start, bins=40)
    assert before == pytest.approx(first) and kappa >= best - 0.002 and kappa >= before
    assert set(cuts) <= {s for s, _ in rows}
    assert search_cuts(df.filter("score = 0"), "score", "label", start)[0] == [0.0, 0.0, 0.0]
