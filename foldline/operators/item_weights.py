"""Linear weights between items, learned from all baskets at once.

The weights minimise ``|X - XB|^2 + penalty |B|^2`` with a zero diagonal, where ``X`` says which
basket has which item. They follow from the inverse of ``X'X + penalty I``. That matrix is kept as
square blocks, a table row for each row of a block, and inverted by block sweeps, one Spark job for each block on the
diagonal, so no task holds more than four blocks and the driver none. Items are dealt into
blocks by hash. The matrix is dense: work grows with the cube of the number of items and
only in proportion to the number of baskets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.operators.recommend import top_k
from foldline.sources.sinks import stage_table


BLOCKS = "i int, j int, a int, m binary"


def _split(i: int, j: int, matrix: np.ndarray) -> pa.Table:
    """A block as a table of its rows."""
    n = len(matrix)
    return pa.table({"i": np.full(n, i, "int32"), "j": np.full(n, j, "int32"), "a": np.arange(n, dtype="int32"),
                     "m": pa.array([row.tobytes() for row in matrix.astype("<f8")], "binary")})


def _joined(rows: pa.Table) -> np.ndarray:
    """The block that a table of rows makes."""
    rows = rows.take(np.argsort(rows["a"].to_numpy()))
    return np.frombuffer(b"".join(rows["m"].to_pylist()), "<f8").reshape(rows.num_rows, -1)


def _parts(rows: pa.Table, key: str) -> dict[int, np.ndarray]:
    """The block of each value of ``key``, turned if its rows are marked as flipped."""
    out = {}
    for value in rows[key].unique().to_pylist():
        own = rows.filter(pc.equal(rows[key], value))
        out[value] = _joined(own).T if own["flipped"][0].as_py() else _joined(own)
    return out


def number_items(baskets: DataFrame, item: str, block: int) -> tuple[DataFrame, list[int]]:
    """``item, block, pos``: each item's block and place in it; and how many items each block has."""
    items = baskets.select(item).distinct()
    blocks = max(1, -(-items.count() // block))
    dealt = items.withColumn("block", F.pmod(F.xxhash64(item), F.lit(blocks)).cast("int"))
    placed = stage_table(dealt.withColumn("pos", (F.row_number().over(Window.partitionBy("block").orderBy(item)) - 1).cast("int")), "items")
    held = {r["block"]: r["count"] for r in placed.groupBy("block").count().collect()}
    return placed, [held.get(k, 0) for k in range(blocks)]


def _places(baskets: DataFrame, items: DataFrame, user: str, item: str, sizes: list[int]) -> DataFrame:
    """``user, places``: each basket as one row with its items' places in the whole matrix."""
    starts = F.array(*[F.lit(int(n)) for n in np.cumsum([0, *sizes])])
    return baskets.join(items, item).groupBy(user).agg(F.collect_list(F.get(starts, F.col("block")) + F.col("pos")).alias("places"))


def _shared_counts(held: DataFrame, sizes: list[int], shard_rows: int, pairs_at_once: int = 2_000_000) -> DataFrame:
    """How many baskets of each shard hold both of two items, as blocks ``i, j, a, m`` with i <= j.

    A task holds its baskets and the counts of one block of items with all others.
    """
    shards = max(1, -(-(held.agg(F.sum(F.size("places"))).first()[0] or 0) // shard_rows))
    starts = np.cumsum([0, *sizes])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = pa.Table.from_batches(batches)["places"]
        size, held_items = pc.list_value_length(places).to_numpy(), pc.list_flatten(places).to_numpy()
        first, size = np.repeat(np.cumsum(size) - size, size), np.repeat(size, size)  # of the basket that each item is in
        order = np.argsort(held_items, kind="stable")
        edges = np.searchsorted(held_items[order], starts)
        for i in range(len(sizes)):
            own, shared = order[edges[i]:edges[i + 1]], np.zeros(sizes[i] * starts[-1])
            part = np.cumsum(size[own]) // pairs_at_once
            for few in np.split(own, np.flatnonzero(np.diff(part)) + 1):
                n = size[few]
                other = held_items[np.repeat(first[few] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                shared += np.bincount(np.repeat(held_items[few] - starts[i], n) * starts[-1] + other, minlength=len(shared))
            shared = shared.reshape(sizes[i], starts[-1])
            for j in range(i, len(sizes)):
                yield from _split(i, j, shared[:, starts[j]:starts[j + 1]]).to_batches()

    return held.select(F.pmod(F.xxhash64(held.columns[0]), F.lit(shards)).alias("shard"), "places").groupBy("shard").applyInArrow(count, BLOCKS)


def _all_pairs(blocks: int) -> tuple[Column, Column]:
    first = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    return first.alias("i"), F.explode(F.sequence(F.col("i"), F.lit(blocks - 1))).alias("j")


def _inverse(matrix: DataFrame, sizes: list[int]) -> DataFrame:
    """Minus the inverse of a positive definite matrix, as blocks ``i, j, a, m`` with i <= j."""
    blocks = len(sizes)

    def sweep(k: int) -> DataFrame:
        def update(rows: pa.Table) -> pa.Table:
            i, j = rows["i"][0].as_py(), rows["j"][0].as_py()
            got = _parts(rows, "role")
            own, pivot = got[-1], np.linalg.inv(got[-2])
            if i == j == k:
                own = -pivot
            elif i == k:
                own = pivot @ own
            elif j == k:
                own = own @ pivot
            else:
                own = own - got[i] @ pivot @ got[j].T
            return _split(i, j, own)

        whole = matrix.select("i", "j", F.lit(-1).alias("role"), F.lit(False).alias("flipped"), "a", "m")
        other, across = F.when(F.col("i") == k, F.col("j")).otherwise(F.col("i")), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        beside = (matrix.filter(f"(i = {k} or j = {k}) and i <> j").select(other.alias("role"), (F.col("i") == k).alias("flipped"), "a", "m", across.alias("x"))
                  .filter(f"x <> {k}").select(F.least("role", "x").alias("i"), F.greatest("role", "x").alias("j"), "role", "flipped", "a", "m"))
        i, j = _all_pairs(blocks)
        pivot = matrix.filter(f"i = {k} and j = {k}").select("a", "m", i).select("a", "m", "i", j)
        sent = whole.unionByName(beside).unionByName(pivot.select("i", "j", F.lit(-2).alias("role"), F.lit(False).alias("flipped"), "a", "m"))
        return sent.groupBy("i", "j").applyInArrow(update, BLOCKS)

    for k in range(blocks):
        if sizes[k]:
            matrix = stage_table(sweep(k), "sweep")
    return matrix


def item_weights(baskets: DataFrame, user: str, item: str, penalty: float, block: int = 500,
                 shard_rows: int = 2_000_000) -> tuple[DataFrame, DataFrame, list[int]]:
    """Learn the weights: the inverse's blocks, the numbered items and the block sizes.

    ``baskets`` has each user's distinct items. The weight from item a to item b is
    ``-P[a, b] / P[b, b]``, where ``P`` is the inverse.
    """
    items, sizes = number_items(baskets, item, block)
    counts = _shared_counts(_places(baskets, items, user, item, sizes), sizes, shard_rows)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = None
        for rows in batches:
            if m is None:
                i, j = rows["i"][0].as_py(), rows["j"][0].as_py()
                m = np.zeros((sizes[i], sizes[j]))
            rows = rows.filter(pc.is_valid(rows["m"]))
            np.add.at(m, rows["a"].to_numpy(), np.frombuffer(b"".join(rows["m"].to_pylist()), "<f8").reshape(rows.num_rows, sizes[j]))
        if i == j:
            m[np.diag_indices(sizes[i])] += penalty
        yield from _split(i, j, m).to_batches()

    i, j = _all_pairs(len(sizes))
    every = baskets.sparkSession.range(1).select(i).select("i", j)
    matrix = counts.unionByName(every, allowMissingColumns=True).groupBy("i", "j").applyInArrow(dense, BLOCKS)
    return _inverse(stage_table(matrix, "shared-items"), sizes), items, sizes


def recommend_by_weights(baskets: DataFrame, user: str, item: str, weights: tuple[DataFrame, DataFrame, list[int]], k: int = 12,
                         shard_users: int = 250_000) -> DataFrame:
    """``user, rank, item, score``: each user's ``k`` best items by the summed weights from the items of the basket.

    A task holds the weights towards one block of items and the baskets of up to ``shard_users``
    users, and keeps k items for each of them.
    """
    inverse, items, sizes = weights
    blocks, starts = len(sizes), np.cumsum([0, *sizes])
    shards = max(1, -(-baskets.select(user).distinct().count() // shard_users))
    strips = inverse.select(F.col("j").alias("to"), F.col("i").alias("row"), F.lit(False).alias("flipped"), "a", "m").unionByName(
        inverse.filter("i <> j").select(F.col("i").alias("to"), F.col("j").alias("row"), F.lit(True).alias("flipped"), "a", "m"))
    strips = strips.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    held = _places(baskets, items, user, item, sizes).select(
        F.pmod(F.xxhash64(user), F.lit(shards)).cast("int").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("to"), user, "places")

    def best(rows: pa.Table, strip: pa.Table) -> pa.Table:
        pos, score = [np.empty((0, 0), "int32")], [np.empty((0, 0))]
        if rows.num_rows and strip.num_rows:
            to = strip["to"][0].as_py()
            p = np.zeros((starts[-1], sizes[to]))
            for row, m in _parts(strip, "row").items():
                p[starts[row]:starts[row + 1]] = m
            own = np.arange(sizes[to])
            p /= -p[starts[to] + own, own]
            p[starts[to] + own, own] = 0
            at, first = pc.list_flatten(rows["places"]).to_numpy(), np.cumsum([0, *pc.list_value_length(rows["places"]).to_numpy()])
            pos, score, u = [], [], 0
            while u < rows.num_rows:  # as many users at a time as hold about 4,000 items together
                end = max(u + 1, int(np.searchsorted(first, first[u] + 4000, "right")) - 1)
                scores = np.add.reduceat(p[at[first[u]:first[end]]], first[u:end] - first[u])
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                pos.append(top.astype("int32"))
                score.append(np.take_along_axis(scores, top, 1))
                u = end
        else:
            rows = rows.slice(0, 0)
        pos, score = np.concatenate(pos), np.concatenate(score)
        ends = np.arange(len(pos) + 1, dtype="int32") * pos.shape[1]
        lists = [pa.ListArray.from_arrays(ends, x.ravel()) for x in (pos, score)]
        return pa.table([rows[user], pa.array(np.full(len(pos), to if len(pos) else 0, "int32")), *lists], names=[user, "block", "pos", "score"])

    found = held.groupBy("shard", "to").cogroup(strips.groupBy("shard", "to")).applyInArrow(
        best, f"{user} {baskets.schema[user].dataType.simpleString()}, block int, pos array<int>, score array<double>")
    found = found.select(user, "block", F.explode(F.arrays_zip("pos", "score")).alias("_f")).select(user, "block", "_f.pos", "_f.score")
    found = found.join(items, ["block", "pos"])
    return top_k(found, [user], [F.col("score").desc(), F.col(item)], k).select(user, "rank", item, "score")
