"""Regions, neighbours and random partners on rows made up for the tests."""

import random
from collections import Counter

import pytest

from foldline.operators.graph import least_connected
from foldline.operators.mixing import with_partner
from foldline.operators.raster import add_neighbors, label_regions


@pytest.fixture(scope="module")
def marked():
    rng = random.Random(3)
    spread = {(rng.randrange(30), rng.randrange(20)) for _ in range(210)}
    return spread | {(c, 19 - abs(c - 15)) for c in range(30)}  # and one long line through many tiles


def flood_fill(cells, columns):
    left, out = set(cells), {}
    while left:
        found = [left.pop()]
        for c, r in found:
            for near in [(c + x, r + y) for x in (-1, 0, 1) for y in (-1, 0, 1)]:
                if near in left:
                    left.remove(near)
                    found.append(near)
        out |= dict.fromkeys(found, min(columns * r + c for c, r in found))
    return out


@pytest.mark.parametrize("tile", [2, 7, 100])
def test_regions_equal_flood_fill_whatever_the_tiles(spark, marked, tile):
    cells = spark.createDataFrame(sorted(marked), "c int, r int")
    got = label_regions(cells, "c", "r", 30, tile).collect()
    assert {(r["c"], r["r"]): r["region"] for r in got} == flood_fill(marked, 30) and len(got) == len(marked)


def test_no_cells_make_no_regions(spark):
    assert label_regions(spark.createDataFrame([], "c int, r int"), "c", "r", 30).count() == 0


def test_neighbors(spark, marked):
    value = {cell: k + 1 for k, cell in enumerate(sorted(marked))}
    cells = spark.createDataFrame([(*cell, v) for cell, v in value.items()], "c int, r int, n long")
    for r in add_neighbors(cells, "c", "r", "n", {"left": (-1, 0), "above": (0, 1)}, 30, 20).collect():
        assert r["left"] == (value.get((r["c"] - 1, r["r"]), 0) if r["c"] else -1)
        assert r["above"] == (value.get((r["c"], r["r"] + 1), 0) if r["r"] < 19 else -1)


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101)], "a int, b int")
    assert {tuple(r) for r in least_connected(edges).collect()} == {(k, 0) for k in range(61)} | {(100, 100), (101, 100)}


def test_every_row_is_a_partner_once_whatever_the_partitions(spark):
    rows = spark.createDataFrame([(k, "ab"[k % 3 == 0], k * 2 if k % 5 else None) for k in range(500)], "id int, kind string, v int")
    mixed = [{(r["id"], r["kind"], tuple(r["partner"])) for r in with_partner(df, ["id"], ["id", "v"], 9, by=["kind"], bucket=100).collect()}
             for df in (rows, rows.repartition(7).orderBy("v"))]
    assert mixed[0] == mixed[1] and len(mixed[0]) == 500
    kinds = {i: kind for i, kind, _ in mixed[0]}
    assert {p for _, _, (p, _) in mixed[0]} == set(range(500))
    assert all(kinds[p] == kind and p != i and v == (p * 2 if p % 5 else None) for i, kind, (p, v) in mixed[0])
    near = sum(abs(p - i) < 50 for i, _, (p, _) in mixed[0])
    assert 60 < near < 130  # 95 of 500 expected


def test_heat_map_regions(spark, tables):
    from foldline.plans.field import field_heat_map
    rows = field_heat_map(spark, tables).collect()
    n = {(r["cell_col"], r["cell_row"]): r["n"] for r in rows}
    hot = {cell for cell, v in n.items() if v > sum(n.values()) / len(n)}
    want = flood_fill(hot, 480)
    sizes = Counter(want.values())
    for r in rows:
        region = want.get((r["cell_col"], r["cell_row"]))
        assert (r["region"], r["region_cells"]) == (region, sizes.get(region))
