"""General table operators: projection, cleaning, joins, reshaping and sets.

Thin, named compositions of DataFrame calls that keep intent readable in the
jobs; all of them stay inside Catalyst.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# ---- projection and cleaning ----------------------------------------------

def project(df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = (),
            pattern: str | None = None, rename: dict | None = None, prefix: str = "") -> DataFrame:
    """Choose columns by name or regular expression, drop some, rename and prefix."""
    cols = list(include) if include is not None else list(df.columns)
    if pattern:
        cols = [c for c in cols if re.search(pattern, c)]
    cols = [c for c in cols if c not in set(exclude)]
    rename = rename or {}
    return df.select(*[F.col(c).alias(prefix + rename.get(c, c)) for c in cols])


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace characters other than letters, digits and _ in column names; reject collisions."""
    new = [re.sub(r"[^0-9A-Za-z_]", "_", c) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError("sanitised column names collide")
    return df.toDF(*new)


def impute(df: DataFrame, cols: Sequence[str], strategy: str = "mean", value=None) -> tuple[DataFrame, list]:
    """Fill NULLs with a constant, the column mean or min - 1; returns the columns that had NULLs."""
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols],
                   *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.min(c).alias(f"lo_{c}") for c in cols]).first()
    filled = [c for c in cols if stats[f"n_{c}"]]
    fill = {c: (value if strategy == "constant" else stats[f"m_{c}"] if strategy == "mean" else stats[f"lo_{c}"] - 1)
            for c in cols}
    return df.select(*[F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in cols else F.col(c) for c in df.columns]), filled


def canonicalize(col: str | Column, aliases: dict, default=None, strict: bool = False) -> Column:
    """Map spelling variants to one label; unmapped values are kept, defaulted or rejected."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.trim(c))
    mapping = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k.lower()), F.lit(v))])
    mapped = mapping[key]
    if strict:
        return F.when(c.isNull(), c).when(mapped.isNull(), F.raise_error(F.concat(F.lit("unknown value: "), c))).otherwise(mapped)
    return F.coalesce(mapped, F.lit(default) if default is not None else c)


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence, keep: str = "first") -> DataFrame:
    """Keep the first (or last) row per key in a stated order."""
    o = list(order) if keep == "first" else [(F.col(c) if isinstance(c, str) else c).desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*o)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def filter_by_support(df: DataFrame, key: str, min_count: int = 1, time: str | None = None, active_since=None) -> DataFrame:
    """Keep rows of entities with enough events, or with an event since a time."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *([F.max(time).alias("_t")] if time else []))
    cond = F.col("_n") >= min_count
    if time and active_since is not None:
        cond = cond | (F.col("_t") >= F.lit(active_since))
    return df.join(g.filter(cond).select(key), key, "left_semi")


def trim_after_last(df: DataFrame, keys: Sequence[str], order: str, marker: Column) -> DataFrame:
    """Drop events after each entity's last marker event."""
    last = df.filter(marker).groupBy(*keys).agg(F.max(order).alias("_last"))
    return df.join(last, list(keys)).filter(F.col(order) <= F.col("_last")).drop("_last")


def align_cohort(df: DataFrame, col: str, cohort: Column, target: Column) -> DataFrame:
    """Rescale the rows of one cohort to the mean and deviation of another."""
    s = df.agg(F.avg(F.when(cohort, F.col(col))).alias("_m1"), F.stddev(F.when(cohort, F.col(col))).alias("_s1"),
               F.avg(F.when(target, F.col(col))).alias("_m2"), F.stddev(F.when(target, F.col(col))).alias("_s2"))
    x = df.crossJoin(F.broadcast(s))
    scaled = (F.col(col) - F.col("_m1")) / F.col("_s1") * F.col("_s2") + F.col("_m2")
    return x.withColumn(col, F.when(cohort, scaled).otherwise(F.col(col))).drop("_m1", "_s1", "_m2", "_s2")


def override(df: DataFrame, cols: Sequence[str], condition: Column, value) -> DataFrame:
    """Overwrite columns on matching rows."""
    return df.select(*[F.when(condition, F.lit(value)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


# ---- joins -----------------------------------------------------------------

def enrich(df: DataFrame, dim: DataFrame, on) -> DataFrame:
    return df.join(dim, on, "left")


def lookup(df: DataFrame, mapping: DataFrame, on: str, value: str, default) -> DataFrame:
    """Dictionary lookup with a default; the mapping is a (small, fixed) table."""
    return df.join(mapping, on, "left").withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def assemble_tables(base: DataFrame, tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join one-row-per-key tables; clashing names get the suffix _i."""
    out, seen = base, set(base.columns)
    for i, t in enumerate(tables):
        ren = [F.col(c).alias(c if c == key or c not in seen else f"{c}_{i}") for c in t.columns]
        t = t.select(*ren)
        seen |= set(t.columns)
        out = out.join(t, key, "left")
    return out


def join_anchor(df: DataFrame, group: Sequence[str], is_anchor: Column, cols: Sequence[str], prefix: str = "anchor_") -> DataFrame:
    """Give every member the values of its group's anchor row."""
    w = Window.partitionBy(*group)
    return df.select("*", *[F.max(F.when(is_anchor, F.col(c))).over(w).alias(prefix + c) for c in cols])


def join_period(df: DataFrame, stats: DataFrame, keys: Sequence[str], period: str, offset: int = 1,
                prefix: str = "prev_") -> DataFrame:
    """Attach statistics of the period ``offset`` before each row's period."""
    s = stats.select(*keys, (F.col(period) + offset).alias(period),
                     *[F.col(c).alias(prefix + c) for c in stats.columns if c not in (*keys, period)])
    return df.join(s, [*keys, period], "left")


def join_asof(events: DataFrame, stats: DataFrame, keys: Sequence[str], time: str, strict: bool = True) -> DataFrame:
    """Strict backward as-of join: each event gets the latest stats row with an earlier time.

    Both sides are unioned and ordered per key; the last stats row is carried
    forward with ``last(..., ignorenulls)``.
    """
    cols = [c for c in stats.columns if c not in (*keys, time)]
    # On equal times a strict join sorts the event before the stats row, so the event cannot see it.
    ev_side, st_side = (0, 1) if strict else (1, 0)
    ev = events.withColumn("_side", F.lit(ev_side))
    st = stats.select(*keys, time, F.struct(*cols).alias("_st")).withColumn("_side", F.lit(st_side))
    both = ev.unionByName(st, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(time, "_side").rowsBetween(Window.unboundedPreceding, 0)
    out = both.withColumn("_st", F.last("_st", ignorenulls=True).over(w)).filter(F.col("_side") == ev_side)
    return out.select(*events.columns, *[F.col(f"_st.{c}").alias(c) for c in cols])


def history_and_target(df: DataFrame, key: str, period: str, item: str, lookback: int = 5) -> DataFrame:
    """Pair each (key, period) with the key's items from the preceding ``lookback`` periods."""
    targets = df.select(key, period).distinct()
    shifted = df.select(key, item, F.explode(F.sequence(F.col(period) + 1, F.col(period) + lookback)).alias(period))
    return targets.join(shifted, [key, period])


def complete(spine: DataFrame, df: DataFrame, on, fill: dict) -> DataFrame:
    """Give keys of the spine that are absent from ``df`` a default row."""
    return spine.join(df, on, "left").fillna(fill)


# ---- aggregation, reshaping and sets ---------------------------------------

def first_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Values on the first and last row per key in a stated order."""
    o = F.struct(*order)
    return df.groupBy(*keys).agg(*[F.min_by(c, o).alias(f"first_{c}") for c in cols],
                                 *[F.max_by(c, o).alias(f"last_{c}") for c in cols])


def aggregate_where(df: DataFrame, keys: Sequence[str], col: str, condition: Column, op: str = "max") -> DataFrame:
    ops = {"max": F.max, "min": F.min, "sum": F.sum, "mean": F.avg, "count": F.count}
    return df.groupBy(*keys).agg(ops[op](F.when(condition, F.col(col))).alias(f"{op}_{col}_where"))


def collect_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Aligned lists per entity, ordered (sort the struct, then split it)."""
    s = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*order, *cols))).alias("_s"))
    return s.select(*keys, *[F.transform("_s", lambda x, c=c: x[c]).alias(c) for c in cols])


def pivot_table(df: DataFrame, index: Sequence[str], column: str, value: str, levels: Sequence, agg: str = "sum",
                fill=0) -> DataFrame:
    ops = {"sum": F.sum, "mean": F.avg, "count": F.count, "max": F.max}
    return df.groupBy(*index).pivot(column, list(levels)).agg(ops[agg](value)).fillna(fill)


def nested_aggregate(df: DataFrame, inner: Sequence[str], outer: Sequence[str], col: str) -> DataFrame:
    """Total per inner group, then mean and sample std per outer group."""
    t = df.groupBy(*inner).agg(F.sum(col).alias("_t"))
    return t.groupBy(*outer).agg(F.avg("_t").alias(f"mean_{col}"), F.stddev("_t").alias(f"std_{col}"))


def with_group_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Attach group mean, std and count of a column to every row (aggregate, then join back)."""
    g = df.groupBy(*keys).agg(F.avg(col).alias(f"{col}_mean"), F.stddev(col).alias(f"{col}_std"),
                              F.count(col).alias(f"{col}_count"))
    return df.join(g, list(keys), "left")


def widen_members(df: DataFrame, group: Sequence[str], order: Sequence[str], cols: Sequence[str], n: int) -> DataFrame:
    """Columns that vary within a group become col0 .. col{n-1} in member order."""
    w = Window.partitionBy(*group).orderBy(*order)
    x = df.withColumn("_m", F.row_number().over(w) - 1).filter(F.col("_m") < n)
    return x.groupBy(*group).agg(*[F.max(F.when(F.col("_m") == i, F.col(c))).alias(f"{c}{i}")
                                   for c in cols for i in range(n)])


def presence_rate(df: DataFrame, entity: str, session: str, action: str, levels: Sequence) -> DataFrame:
    """Share of an entity's sessions that contain each action."""
    s = df.groupBy(entity, session).agg(*[F.max((F.col(action) == F.lit(v)).cast("int")).alias(f"_{i}")
                                          for i, v in enumerate(levels)])
    return s.groupBy(entity).agg(*[F.avg(f"_{i}").alias(f"{v}_rate") for i, v in enumerate(levels)])


def stack(frames: Sequence[DataFrame], tags: Sequence[str], tag: str = "origin", distinct: bool = False) -> DataFrame:
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                 [f.withColumn(tag, F.lit(t)) for f, t in zip(frames, tags)])
    return out.distinct() if distinct else out


def common_keys(frames: Sequence[DataFrame], key: str) -> DataFrame:
    return reduce(lambda a, b: a.intersect(b), [f.select(key).distinct() for f in frames])


def exclusive_keys(a: DataFrame, b: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    ka, kb = a.select(key).distinct(), b.select(key).distinct()
    return ka.subtract(kb), kb.subtract(ka)


def save_features(df: DataFrame, path: str, key: str) -> None:
    df.repartition(key).write.mode("overwrite").parquet(path)


def record_run(df: DataFrame, ledger: str, run_id: str, key: str, score: str) -> None:
    """Keep every run's scores side by side, one partition each; loading a run again replaces its rows only."""
    (df.select(key, F.col(score).cast("double").alias("score"), F.lit(run_id).alias("run_id"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(ledger))


def read_json_documents(spark, folder: str, schema: str) -> DataFrame:
    """One nested JSON document per file becomes one row, with its file name."""
    return (spark.read.schema(schema).option("multiLine", True).json(folder)
                 .withColumn("document", F.col("_metadata.file_name")))
