"""Cells of a grid: their neighbours and the regions that marked cells form.

A grid is a table of its non-empty cells. Regions are found tile by tile: each tile is
labelled in memory, together with the marked cells just outside it. A cell that two tiles
label links their regions, and only these links go through the graph step.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.operators.graph import least_connected
from foldline.sources.sinks import stage_table


def add_neighbors(cells: DataFrame, col: str, row: str, value: str, steps: dict[str, tuple[int, int]], columns: int, rows: int) -> DataFrame:
    """Add for each name in ``steps`` the value of the cell that many columns and rows away.

    It is 0 for an empty cell and -1 outside the grid. Each cell sends its value to those that look at it.
    """
    sent = [F.struct((F.col(col) - dc).alias("c"), (F.col(row) - dr).alias("r"), F.lit(name).alias("to"), F.col(value).cast("long").alias("v"))
            for name, (dc, dr) in steps.items()]
    seen = (cells.select(F.explode(F.array(*sent)).alias("s")).groupBy(F.col("s.c").alias(col), F.col("s.r").alias(row))
            .agg(*[F.max(F.when(F.col("s.to") == name, F.col("s.v"))).alias(name) for name in steps]))
    out = cells.join(seen, [col, row], "left")
    for name, (dc, dr) in steps.items():
        inside = (F.col(col) + dc).between(0, columns - 1) & (F.col(row) + dr).between(0, rows - 1)
        out = out.withColumn(name, F.when(inside, F.coalesce(name, F.lit(0))).otherwise(-1).cast("long"))
    return out


def label_regions(cells: DataFrame, col: str, row: str, columns: int, tile: int = 256) -> DataFrame:
    """``col, row, region``: marked cells that touch by a side or corner share a region, named by its least ``columns * row + col``."""
    halo = F.explode(F.array(*[F.lit(k) for k in (-1, 0, 1)]))
    near = (cells.select(col, row, halo.alias("dc")).select("*", halo.alias("dr"))
            .select(col, row, F.floor((F.col(col) + F.col("dc")) / tile).alias("tc"), F.floor((F.col(row) + F.col("dr")) / tile).alias("tr")).distinct())

    def label(group: pd.DataFrame) -> pd.DataFrame:
        cells = sorted(zip(group[row].tolist(), group[col].tolist()))
        left, out = dict.fromkeys(cells), []
        for start in cells:
            if start in left:
                del left[start]
                found, at = [start], 0
                while at < len(found):
                    r, c = found[at]
                    at += 1
                    for there in [(r + y, c + x) for y in (-1, 0, 1) for x in (-1, 0, 1)]:
                        if there in left:
                            del left[there]
                            found.append(there)
                name = min(columns * r + c for r, c in found)
                out += [(columns * r + c, name) for r, c in found]
        return pd.DataFrame(out, columns=["cell", "part"])

    parts = near.groupBy("tc", "tr").applyInPandas(label, "cell long, part long")
    seen = stage_table(parts.groupBy("cell").agg(F.collect_set("part").alias("parts")), "tile-regions")  # a cell is in four tiles at most
    links = seen.filter("size(parts) > 1").select(F.array_min("parts").alias("a"), F.explode("parts").alias("b")).filter("a <> b").distinct()
    whole = seen.select("cell", F.array_min("parts").alias("node")).join(least_connected(links), "node", "left")
    return whole.select((F.col("cell") % columns).cast("int").alias(col), F.floor(F.col("cell") / columns).cast("int").alias(row),
                        F.coalesce("least", "node").alias("region"))
