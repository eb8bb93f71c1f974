"""Linear item weights against a dense solver on baskets made up for the test."""

import random

import numpy as np
import pytest

from foldline.operators.item_weights import item_weights, recommend_by_weights


@pytest.mark.parametrize("block", [7, 1000])
def test_scores_equal_a_dense_solver(spark, block):
    rng = random.Random(2)
    baskets = sorted({(f"u{rng.randrange(60)}", f"i{min(rng.randrange(40), rng.randrange(40)):02d}") for _ in range(500)})
    users, items = (sorted({b[k] for b in baskets}) for k in (0, 1))
    x = np.zeros((len(users), len(items)))
    for u, i in baskets:
        x[users.index(u), items.index(i)] = 1
    # Column by column: a ridge regression on all other items.
    weights = np.zeros((len(items), len(items)))
    for j in range(len(items)):
        rest = [i for i in range(len(items)) if i != j]
        weights[rest, j] = np.linalg.solve(x[:, rest].T @ x[:, rest] + 3.0 * np.eye(len(rest)), x[:, rest].T @ x[:, j])
    scores = x @ weights
    df = spark.createDataFrame(baskets, "customer string, article string")
    model = item_weights(df, "customer", "article", penalty=3.0, block=block, shard_rows=90)
    got = recommend_by_weights(df, "customer", "article", model, k=5, shard_users=25).collect()
    assert len(got) == 5 * len(users) == len({(r["customer"], r["article"]) for r in got})
    for r in got:
        own = scores[users.index(r["customer"])]
        assert r["score"] == pytest.approx(own[items.index(r["article"])], abs=1e-10)
        assert r["score"] == pytest.approx(np.sort(own)[-r["rank"]], abs=1e-10)


def test_a_basket_reaches_python_as_one_row(spark):
    # A row for each item would repeat a shopper's name in the memory of a task.
    df = spark.createDataFrame([(f"u{u}", f"i{i}") for u in range(6) for i in range(u, u + 4)], "customer string, article string")
    found = recommend_by_weights(df, "customer", "article", item_weights(df, "customer", "article", penalty=1.0), k=2)
    assert "places" in found._jdf.queryExecution().analyzed().toString()
    assert found.count() == 12
