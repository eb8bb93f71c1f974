"""Global running totals in a fixed order without a single-partition window.

``Window.orderBy(x)`` with no partition moves every row to one task. Here the
(reduced) table is cut into ranges of the order column at approximate
quantiles; each range is summed in its own task, and the small table of range
totals supplies each range's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.sources.sinks import stage_table


def range_bounds(df: DataFrame, col: str, n_ranges: int) -> list:
    """Approximate quantiles of ``col`` used as range boundaries (a short list)."""
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = df.approxQuantile(col, probs, 0.001) if n_ranges > 1 else []
    return sorted(set(b for b in bounds if b is not None))


def ordered_prefix(df: DataFrame, order: str, measures: Sequence[str], ascending: bool = True,
                   inclusive: bool = True, n_ranges: int = 64, suffix: str = "_cum") -> DataFrame:
    """Add ``{m}{suffix}``: the sum of ``m`` over rows before (and with ``inclusive``,
    at) this row in the order of ``order``, which must be unique (reduce first)."""
    key = F.col(order) if ascending else -F.col(order)
    d = df.withColumn("_ok", key.cast("double"))
    bounds = range_bounds(d, "_ok", n_ranges)
    arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    d = d.withColumn("_rg", F.size(F.filter(arr, lambda b: b < F.col("_ok"))))
    w_in = Window.partitionBy("_rg").orderBy("_ok").rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    for m in measures:
        d = d.withColumn(f"_in_{m}", F.coalesce(F.sum(m).over(w_in), F.lit(0)))
    tot = d.groupBy("_rg").agg(*[F.sum(m).alias(f"_t_{m}") for m in measures])
    w_off = Window.orderBy("_rg").rowsBetween(Window.unboundedPreceding, -1)
    off = tot.select("_rg", *[F.coalesce(F.sum(f"_t_{m}").over(w_off), F.lit(0)).alias(f"_o_{m}")
                              for m in measures])
    d = d.join(F.broadcast(off), "_rg")
    for m in measures:
        d = d.withColumn(f"{m}{suffix}", F.col(f"_in_{m}") + F.col(f"_o_{m}"))
    return d.drop("_ok", "_rg", *[f"_in_{m}" for m in measures], *[f"_o_{m}" for m in measures])


def range_prefix(df: DataFrame, order: str, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Add ``{m}_cum``: the sum of ``m`` over rows of the same ``by`` up to and including this one.

    ``order`` may have any orderable type and must be unique within ``by``. Spark
    sorts the rows into ranges of both, so one large group is spread over many
    tasks; the ranges are written once, and their totals give each range's offset.
    """
    cut = stage_table(df.repartitionByRange(*by, order).withColumn("_range", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy("_range", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*[f"_by_{c}" for c in by]).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(F.col("_range").alias("_at"), *[F.col(c).alias(f"_by_{c}") for c in by]).agg(*[F.sum(m).alias(f"_t_{m}") for m in measures])
    offsets = totals.select("_at", *[f"_by_{c}" for c in by], *[F.coalesce(F.sum(f"_t_{m}").over(before), F.lit(0)).alias(f"_o_{m}") for m in measures])
    same = F.col("_range") == F.col("_at")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    out = cut.withColumns({f"_i_{m}": F.coalesce(F.sum(m).over(inside), F.lit(0)) for m in measures}).join(offsets, same)
    return out.select(*df.columns, *[(F.col(f"_i_{m}") + F.col(f"_o_{m}")).alias(f"{m}_cum") for m in measures])


def exact_threshold_from_top(df: DataFrame, col: str, k: int, rounds: int = 8, n_bins: int = 4096):
    """The k-th largest value of an integer column, found by repeated histograms.

    Each round counts rows in equal-width bins of the remaining range (one
    aggregate returning at most ``n_bins`` rows) and narrows to the bin that
    holds the k-th value, so no step sorts or collects the table.
    """
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None or k <= 0:
        return None
    above = 0
    for _ in range(rounds):
        if lo == hi:
            return lo
        width = max(1, -(-(hi - lo + 1) // n_bins))
        h = (df.filter((F.col(col) >= lo) & (F.col(col) <= hi))
               .groupBy(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).alias("b"))
               .agg(F.count(F.lit(1)).alias("n")).collect())
        counts = sorted(((r["b"], r["n"]) for r in h), reverse=True)
        for b, n in counts:
            if above + n >= k:
                lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                break
            above += n
    return lo if lo == hi else None
