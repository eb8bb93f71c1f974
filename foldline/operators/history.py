"""Past-only history over event logs, safe when one entity holds a large share of rows.

A plain ``Window.partitionBy(entity)`` sends every row of an entity to one task,
so an entity holding a third of the log would be sorted by a single core. Here
each entity's rows are cut into time buckets (``bucket`` column, a fixed width
of the time column). Windows run per ``(entity, bucket)``; what earlier buckets
contribute comes from a small table of bucket totals whose prefix per entity is
joined back. All per-entity steps share the ``(entity, bucket)`` partitioning,
so later aggregations keyed by it need no further shuffle.

Frames:

* ``earlier_time``: rows of the entity with a strictly smaller time. Rows with
  equal time (a bundle) never see each other.
* ``through_row`` / ``before_row``: rows up to and including / strictly before
  the current row in ``(time, tiebreak)`` order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_tb"

_OPS = {"sum": F.sum, "max": F.max, "min": F.min}


def add_time_bucket(df: DataFrame, time_col: str, width: int, name: str = BUCKET) -> DataFrame:
    """Add the time bucket ``floor(time / width)`` used to split large entities."""
    return df.withColumn(name, F.floor(F.col(time_col) / F.lit(width)).cast("bigint"))


def _frame(order: Sequence[str], frame: str, keys: Sequence[str], bucket: str):
    w = Window.partitionBy(*keys, bucket)
    if frame == "earlier_time":
        return w.orderBy(order[0]).rangeBetween(Window.unboundedPreceding, -1)
    if frame == "through_row":
        return w.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    if frame == "before_row":
        return w.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    raise ValueError(f"unknown frame {frame!r}")


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            aggs: dict[str, tuple[str, Column]], frame: str = "earlier_time",
            bucket: str = BUCKET) -> DataFrame:
    """Add cumulative aggregates per entity over the chosen past frame.

    ``aggs`` maps an output name to ``(op, expression)`` with op ``sum``, ``max``
    or ``min``. Sums over an empty past are 0; max and min are NULL. ``df``
    must carry the ``bucket`` column (see :func:`add_time_bucket`).
    """
    keys = list(keys)
    w_in = _frame(order, frame, keys, bucket)
    inner = df
    for name, (op, expr) in aggs.items():
        inner = inner.withColumn(f"__in_{name}", _OPS[op](expr).over(w_in))
    totals = df.groupBy(*keys, bucket).agg(
        *[_OPS[op](expr).alias(f"__t_{name}") for name, (op, expr) in aggs.items()])
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, bucket,
        *[_OPS[op](F.col(f"__t_{name}")).over(w_b).alias(f"__o_{name}")
          for name, (op, _e) in aggs.items()])
    out = inner.join(offsets, [*keys, bucket], "left")
    for name, (op, _e) in aggs.items():
        a, b = F.col(f"__in_{name}"), F.col(f"__o_{name}")
        if op == "sum":
            v = F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        elif op == "max":
            v = F.greatest(a, b)
        else:
            v = F.least(a, b)
        out = out.withColumn(name, v).drop(f"__in_{name}", f"__o_{name}")
    return out


def lookback(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
             k: int, bucket: str = BUCKET, prefix: str = "lag") -> DataFrame:
    """Add ``{prefix}{j}_{value}`` for j = 1..k: the value j rows earlier per entity.

    Rows are ordered by ``order`` (which must be unique per entity). Each bucket
    gets a halo: the last k rows of the entity before the bucket, drawn from the
    tails of at most k earlier non-empty buckets, so lags cross bucket borders
    while every task still handles one bucket.
    """
    keys, order, values = list(keys), list(order), list(values)
    fields = list(dict.fromkeys([*order, *values]))
    w_desc = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).desc() for c in order])
    tails = (df.select(*keys, bucket, *fields)
             .withColumn("__r", F.row_number().over(w_desc))
             .filter(F.col("__r") <= k)
             .groupBy(*keys, bucket)
             .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("__tail")))
    w_prev = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(-k, -1)
    halo = (tails
            .withColumn("__h", F.flatten(F.collect_list("__tail").over(w_prev)))
            .withColumn("__h", F.slice(F.sort_array("__h"),
                                       F.greatest(F.size("__h") - F.lit(k) + 1, F.lit(1)), k))
            .select(*keys, bucket, F.explode("__h").alias("__row"))
            .select(*keys, bucket, *[F.col("__row")[c].alias(c) for c in fields])
            .withColumn("__halo", F.lit(True)))
    both = df.withColumn("__halo", F.lit(False)).unionByName(halo, allowMissingColumns=True)
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    for j in range(1, k + 1):
        for v in values:
            both = both.withColumn(f"{prefix}{j}_{v}", F.lag(v, j).over(w))
    return both.filter(~F.col("__halo")).drop("__halo")


def bundles(df: DataFrame, keys: Sequence[str], time_col: str,
            aggs: Sequence[Column] = (), bucket: str = BUCKET) -> DataFrame:
    """One row per entity and distinct time, with optional aggregates."""
    return df.groupBy(*keys, bucket, time_col).agg(F.count(F.lit(1)).alias("bundle_rows"), *aggs)
