"""Forecasts of a whole distribution rather than of one value.

A regression forest groups rows that behave alike. Each leaf keeps how often every
value occurred in it, and a row's forecast is the mean over the leaves it falls into, one for each
tree. Such a mean of distributions is a distribution itself, so no repair is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.operators.models import assemble, fill_missing


class LeafForecast(NamedTuple):
    """A fitted forest and the value shares of each of its leaves: ``tree, leaf, share``."""

    model: PipelineModel
    leaves: DataFrame


def _leaf_of(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return model.transform(df).select(*keep, F.posexplode(vector_to_array("leaf")).alias("tree", "leaf"))


def value_shares(counted: DataFrame, by: Sequence[str], value: str, lowest: int, size: int, prior: Sequence[float] | None = None,
                 weight: float = 0.0) -> DataFrame:
    """``by`` and ``share``: how often each of the ``size`` values from ``lowest`` on occurs, pulled towards ``prior``.

    ``counted`` has one row with its count ``n`` for each group and value. ``weight`` says how
    many rows the prior counts for.
    """
    slots = F.sequence(F.lit(0), F.lit(size - 1))
    held = F.map_from_entries(F.collect_list(F.struct((F.col(value) - lowest).cast("int").alias("at"), "n")))
    own = lambda k: F.coalesce(F.try_element_at("held", k), F.lit(0))
    base = F.array(*map(F.lit, map(float, prior or [0.0] * size)))
    share = F.transform(slots, lambda k: (own(k) + F.get(base, k) * weight) / (F.col("rows") + weight))
    return counted.groupBy(*by).agg(held.alias("held"), F.sum("n").alias("rows")).select(*by, share.alias("share"))


def fit_leaf_forecast(df: DataFrame, features: Sequence[str], label: str, lowest: int, size: int, trees: int = 60, depth: int = 4,
                      least_rows: int = 20, weight: float = 20.0, seed: int = 42) -> LeafForecast:
    """Fit the forest on whole-number labels; those outside the ``size`` values from ``lowest`` on count as the nearest one.

    Each leaf is pulled towards all rows' shares, which count for ``weight`` rows.
    """
    edge = F.greatest(F.least(F.col(label), F.lit(lowest + size - 1)), F.lit(lowest))
    data = fill_missing(df.withColumn(label, edge), features)
    forest = RandomForestRegressor(labelCol=label, leafCol="leaf", numTrees=trees, maxDepth=depth, minInstancesPerNode=least_rows,
                                   subsamplingRate=0.7, featureSubsetStrategy="onethird", seed=seed)
    model = Pipeline(stages=[assemble(features), forest]).fit(data)
    everything = value_shares(data.groupBy(label).agg(F.count("*").alias("n")), [], label, lowest, size).first()["share"]
    counted = _leaf_of(model, data, [label]).groupBy("tree", "leaf", label).agg(F.count("*").alias("n"))
    return LeafForecast(model, value_shares(counted, ["tree", "leaf"], label, lowest, size, everything, weight))


def accumulate(share: Column, last: Column) -> Column:
    """Running sums that never exceed 1, and are 1 from the place ``last`` on."""
    def add(done: Column, x: Column) -> Column:
        total = done["total"] + x
        return F.struct(total.alias("total"), F.array_append(done["sums"], total).alias("sums"))

    begin = F.struct(F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("sums"))
    sums = F.aggregate(share, begin, add, lambda done: done["sums"])
    return F.transform(sums, lambda x, i: F.when(i >= last, 1.0).otherwise(F.least(x, F.lit(1.0))))


def forecast_cdf(forecast: LeafForecast, df: DataFrame, key: str, features: Sequence[str], last: str) -> DataFrame:
    """``key, cdf``: for each value the forecast probability of at most that value.

    ``last`` names a column with the place of the highest value that the row can reach.
    """
    # A forest has at most trees * 2 ** depth leaves, whatever the number of rows.
    placed = _leaf_of(forecast.model, fill_missing(df, features), [key, last]).join(F.broadcast(forecast.leaves), ["tree", "leaf"])
    mean = placed.groupBy(key, last).agg(Summarizer.mean(array_to_vector("share")).alias("share"))
    return mean.select(key, accumulate(vector_to_array("share"), F.col(last)).alias("cdf"))
