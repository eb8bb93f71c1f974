"""Steps whose work would outgrow the input show in the query plan."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldline.operators.forecasts import accumulate
from foldline.operators.geometry import controlled_area
from foldline.plans import  fashion, tutoring
from foldline.sources import tables as T


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_squares_and_copies_have_the_same_inner_area(spark):
    # A made-up grid of 5 x 5 places, one of them taken twice, in 300 frames.
    at = [(x, y) for x in range(5) for y in range(5)] + [(2, 2)]
    rows = pd.DataFrame([(f, i, float(x), float(y)) for f in range(300) for i, (x, y) in enumerate(at)], columns=["f", "m", "x", "y"])
    area = controlled_area(spark.createDataFrame(rows), "f", "m", "x", "y")
    assert "FlatMapGroups" not in _plan(area)  # many frames for each call of Python
    got = area.toPandas()
    inner = got.member.astype(int).isin([i for i, (x, y) in enumerate(at) if 0 < x < 4 and 0 < y < 4])
    assert len(got) == len(rows) and np.allclose(got.area[inner], 1) and got.area[~inner].isna().all()


def test_the_last_day_is_summed_without_a_sliding_frame(spark, tables):
    # A frame with two moving ends adds up all of a busy user's day again for every row.
    assert "RangeFrame, -86400000" not in _plan(tutoring.trailing_day_rate(spark, tables))


def test_answers_are_dealt_out_before_copies_are_dropped(spark, tables):
    plan = _plan(T.answers(spark, tables)).split("== Physical Plan ==")[1]
    assert plan.index("Exchange hashpartitioning(row_id") > plan.rindex("Aggregate(keys=[row_id")


def test_collaborative_lists_are_worked_out_once_for_fusion(spark, tables):
    assert any("collaborative-lists" in f for f in fashion.fuse_recommendation_lists(spark, tables).inputFiles())


def test_forecasts_are_summed_up_without_python(spark):
    # Made-up shares of four values; the third row can't reach the last two.
    rows = spark.createDataFrame([([0.5, 0.25, 0.25, 0.0], 4), ([0.5, 0.5, 0.5, 0.0], 4), ([0.25, 0.25, 0.25, 0.25], 2)], "share array<double>, last int")
    summed = rows.select(accumulate(F.col("share"), F.col("last")).alias("cdf"))
    assert "Python" not in _plan(summed)
    assert [r.cdf for r in summed.collect()] == [[0.5, 0.75, 1.0, 1.0], [0.5, 1.0, 1.0, 1.0], [0.25, 0.5, 1.0, 1.0]]
