"""Compare a Spark job with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["questions", "lectures", "answers", "browse_events", "session_truth", "articles", "shoppers",
          "purchases", "loan_cases", "bureau_records", "game_events", "embeddings", "plays", "play_positions",
          "yardage_forecasts"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        if isinstance(v, float) and math.isnan(v):
            return None
        if isinstance(v, int) and abs(v) > 2 ** 52:
            return v
        r = round(float(v), digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime) or isinstance(v, pd.Timestamp):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(df: pd.DataFrame, digits: int):
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _same(a, b, digits: int) -> bool:
    """Whether two rounded values may come from one value that lies on the edge of rounding."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) < 1.5 * 10 ** -digits
    return a == b


def compare(spark_df, sql: str, folder: str, digits: int = 6) -> list[str]:
    """Differences between the Spark result and the SQL result (empty if equal)."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    want = duck(folder).sql(sql).df()
    problems = []
    if list(want.columns) != cols:
        problems.append(f"columns {cols} != {list(want.columns)}")
        want = want[[c for c in cols if c in want.columns]]
    g, w = rows_of(got[want.columns.tolist()], digits), rows_of(want, digits)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    bad = [(a, b) for a, b in zip(g, w) if not _same(a, b, digits)][:5]
    if bad:
        problems.append(f"values differ, first: {bad}")
    return problems
