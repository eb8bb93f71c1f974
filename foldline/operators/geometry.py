"""Spatial tables: distances, motion, routes and controlled areas per frame."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres; inputs in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def geofence_features(pings: DataFrame, places: DataFrame, session: str) -> DataFrame:
    """Per session and place: pings inside the radius, distance statistics and the closest ping."""
    j = pings.alias("p").crossJoin(F.broadcast(places.alias("q"))) if places.count() <= 10_000 else None
    if j is None:
        raise ValueError("place table too large to pair with every ping")
    d = haversine_m(F.col("p.latitude"), F.col("p.longitude"), F.col("q.latitude"), F.col("q.longitude"))
    x = j.withColumn("dist", d)
    return x.groupBy(F.col(f"p.{session}").alias(session), F.col("q.pid").alias("pid")).agg(
        F.count_if(F.col("dist") <= F.col("q.radius")).alias("n_inside"), F.min("dist").alias("min_dist"),
        F.avg("dist").alias("mean_dist"), F.max("dist").alias("max_dist"))


def normalize_direction(x: str, y: str, angle: str, flip: Column, width: float = 120.0, height: float = 53.3) -> list:
    """Mirror positions and turn angles by 180 degrees where ``flip`` holds."""
    return [F.when(flip, F.lit(width) - F.col(x)).otherwise(F.col(x)).alias(x),
            F.when(flip, F.lit(height) - F.col(y)).otherwise(F.col(y)).alias(y),
            F.when(flip, F.pmod(F.col(angle) + 180, F.lit(360))).otherwise(F.col(angle)).alias(angle)]


def project_motion(x: str, y: str, speed: str, heading: str, horizons=(0.5, 1.0)) -> list:
    """Velocity components from a compass heading, and positions after each horizon (seconds)."""
    rad = F.radians(F.lit(90.0) - F.col(heading))
    vx, vy = F.col(speed) * F.cos(rad), F.col(speed) * F.sin(rad)
    out = [vx.alias("vx"), vy.alias("vy")]
    for h in horizons:
        out += [(F.col(x) + vx * h).alias(f"x_{h}"), (F.col(y) + vy * h).alias(f"y_{h}")]
    return out


def path_length(df: DataFrame, route: str, order: str, x: str, y: str, closed: bool = False) -> DataFrame:
    """Total length of each route in a table of stops."""
    w = Window.partitionBy(route).orderBy(order)
    seg = df.withColumn("_d", F.hypot(F.lead(x).over(w) - F.col(x), F.lead(y).over(w) - F.col(y)))
    total = seg.groupBy(route).agg(F.sum("_d").alias("length"),
                                   F.min_by(F.struct(x, y), F.col(order)).alias("_a"),
                                   F.max_by(F.struct(x, y), F.col(order)).alias("_b"))
    if closed:
        total = total.withColumn("length", F.col("length") + F.hypot(F.col("_a")[x] - F.col("_b")[x],
                                                                     F.col("_a")[y] - F.col("_b")[y]))
    return total.drop("_a", "_b")


def _cell_areas(pts: np.ndarray, box: float) -> np.ndarray:
    """Voronoi cell areas for frames of equal size, ``pts`` being (frames, members, 2); NaN if a cell has no bound.

    The bisector between a member and each other one is cut by all other bisectors. What is
    left is an edge of the cell, and it spans a triangle with the member.
    """
    n, m, _ = pts.shape
    centre = pts.mean(axis=1)
    same = (pts[:, :, None] == pts[:, None]).all(axis=3)
    first = same.argmax(axis=2) == np.arange(m)  # members at one place share a cell and give one edge
    out = np.empty((n, m))
    with np.errstate(divide="ignore", invalid="ignore"):
        for i in range(m):
            to = pts - pts[:, i:i + 1]  # from this member to the others
            half = (to ** 2).sum(axis=2) / 2
            along = np.stack([-to[:, :, 1], to[:, :, 0]], axis=2)
            # A point of edge j is to_j / 2 + t * along_j; bisector k allows those with t * slope <= room.
            slope = along @ to.transpose(0, 2, 1)
            room = half[:, None, :] - (to @ to.transpose(0, 2, 1)) / 2
            t, far = room / slope, 4 * box / np.sqrt(2 * half)
            other = ~same[:, i][:, None, :] & ~same
            high = np.minimum(np.where(other & (slope > 0), t, np.inf).min(axis=2), far)
            low = np.maximum(np.where(other & (slope < 0), t, -np.inf).max(axis=2), -far)
            shut = (other & (slope == 0) & (room < 0)).any(axis=2)
            edge = first & ~same[:, i] & ~shut & (high > low)
            area = np.where(edge, (high - low) * half / 2, 0).sum(axis=1)
            ends = [pts[:, i:i + 1] + to / 2 + along * v[:, :, None] - centre[:, None] for v in (low, high)]
            inside = np.logical_and(*[(np.abs(v) < box * (1 - 1e-6)).all(axis=2) for v in ends])
            out[:, i] = np.where((inside | ~edge).all(axis=1) & edge.any(axis=1), area, np.nan)
    return out


def _areas(box: float, budget: int = 1_000_000):
    def run(xs: pd.Series, ys: pd.Series) -> pd.Series:
        # Frames with equally many members are worked on together, ``budget`` pairs of edges at a time.
        sizes, out = xs.map(len).to_numpy(), [None] * len(xs)
        for m in np.unique(sizes):
            at, step = np.flatnonzero(sizes == m), max(1, budget // int(m) ** 2)
            for rows in (at[k:k + step] for k in range(0, len(at), step)):
                pts = np.stack([np.stack(xs.iloc[rows].to_list()), np.stack(ys.iloc[rows].to_list())], axis=2)
                for r, a in zip(rows, _cell_areas(pts, box)):
                    out[r] = a
        return pd.Series(out)
    return run


def controlled_area(df: DataFrame, frame: str, member: str, x: str, y: str, box: float = 1e6) -> DataFrame:
    """Area of each member's Voronoi cell in every frame; NULL when the cell is unbounded.

    A frame holds a bounded number of members and is one row here; a task works on many
    frames at once. A cell that reaches further than ``box`` from the middle counts as unbounded.
    """
    pts = df.select(F.col(frame).cast("string").alias("frame"), F.col(member).cast("string").alias("member"),
                    F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    frames = pts.groupBy("frame").agg(F.collect_list(F.struct("member", "x", "y")).alias("p"))
    area = F.pandas_udf(_areas(box), "array<double>")(F.col("p.x"), F.col("p.y"))
    each = frames.select("frame", F.col("p.member").alias("member"), area.alias("area"))
    each = each.select("frame", F.explode(F.arrays_zip("member", "area")).alias("c"))
    return each.select("frame", "c.member", F.nanvl("c.area", F.lit(None).cast("double")).alias("area"))
