"""The shape of a daily series: peaks, slopes and curvature.

A series is an array with one whole number for each day. Slopes come from the
least-squares parabola through five neighbouring days. They are kept as whole
numbers of seventieths, so equal slopes compare as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOPE_UNIT, CURVATURE_UNIT = 70, 7


def daily_series(df: DataFrame, key: str, day: str) -> DataFrame:
    """``key, start, series``: rows of each key a day, from the table's first to its last day."""
    ends = df.agg(F.min(day).alias("start"), F.datediff(F.max(day), F.min(day)).alias("last"))
    counts = df.groupBy(key, day).agg(F.count("*").alias("n")).crossJoin(F.broadcast(ends))
    held = F.map_from_entries(F.collect_list(F.struct(F.datediff(day, "start").alias("at"), "n")))
    return (counts.groupBy(key, "start", "last").agg(held.alias("held"))
            .select(key, "start", F.transform(F.sequence(F.lit(0), "last"), lambda k: F.coalesce(F.try_element_at("held", k), F.lit(0))).alias("series")))


def _five(series: Column, middle: Column, weights: tuple[int, ...]) -> Column:
    return sum(F.get(series, middle + k - 2) * w for k, w in enumerate(weights) if w)


def curvatures(series: Column) -> Column:
    """Second derivatives, times ``CURVATURE_UNIT``, at every day but the two at each end, which share their neighbour's."""
    return F.transform(F.sequence(F.lit(2), F.size(series) - 3), lambda i: _five(series, i, (2, -1, -2, -1, 2)))


def slopes(series: Column) -> Column:
    """First derivatives at every day, times ``SLOPE_UNIT``; an end's two days lie on the parabola of its five days."""
    def at(middle: Column, ahead: Column) -> Column:
        return 7 * _five(series, middle, (-2, -1, 0, 1, 2)) + 10 * ahead * _five(series, middle, (2, -1, -2, -1, 2))

    def each(i: Column) -> Column:
        middle = F.greatest(F.lit(2), F.least(F.size(series) - 3, i))
        return at(middle, i - middle)

    return F.transform(F.sequence(F.lit(0), F.size(series) - 1), each)


def busiest(series: Column) -> Column:
    """Positions of the days, most rows first, ties to the earlier."""
    order = F.array_sort(F.transform(series, lambda n, i: F.struct((-n).alias("less"), i.alias("at"))))
    return F.transform(order, lambda x: x["at"])


def share_around(series: Column, at: Column, days: int) -> Column:
    """Rows of the ``days`` days before a day and as many from it on, over the day's own; null without rows on it."""
    first = F.greatest(at - days, F.lit(0))
    near = F.slice(series, first + 1, F.least(at + days, F.size(series)) - first)
    return F.try_divide(F.aggregate(near, F.lit(0).cast("long"), lambda a, n: a + n).cast("double"), F.get(series, at))
