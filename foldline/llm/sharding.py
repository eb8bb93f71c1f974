"""Resharding that moves the fewest bytes, solved as a minimum-cost flow over shards."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.session import work_path


def cheapest_flow(supply: list[int], room: list[int], cost: np.ndarray) -> np.ndarray:
    """Bytes to send from each old shard to each new one at least total cost.

    Successive cheapest paths over the residual network; the total room must
    cover the total supply.
    """
    old, new = len(supply), len(room)
    flow, supply, room = np.zeros((old, new), np.int64), list(supply), list(room)
    while any(supply):
        far = np.full(old + new, np.inf)
        far[:old][np.array(supply) > 0] = 0
        back = np.full(old + new, -1)
        for _ in range(old + new):
            out = far[:old, None] + cost
            k = out.argmin(axis=0)
            better = out[k, range(new)] < far[old:] - 1e-9
            far[old:][better], back[old:][better] = out[k, range(new)][better], k[better]
            undo = np.where(flow > 0, far[None, old:] - cost, np.inf)
            k = undo.argmin(axis=1)
            other = undo[range(old), k] < far[:old] - 1e-9
            far[:old][other], back[:old][other] = undo[range(old), k][other], old + k[other]
            if not better.any() and not other.any():
                break
        at = old + int(np.where(np.array(room) > 0, far[old:], np.inf).argmin())
        path, amount, end = [], room[at - old], at - old
        while back[at] >= 0:
            path.append((int(back[at]), at))
            if back[at] >= old:
                amount = min(amount, flow[at, back[at] - old])
            at = int(back[at])
        amount = int(min(amount, supply[at]))
        for a, b in path:
            if a < old:
                flow[a, b - old] += amount
            else:
                flow[b, a - old] -= amount
        supply[at] -= amount
        room[end] -= amount
    return flow


def assign_blocks(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each block ``(old shard, block, bytes)``: follow the flow, then even out what whole blocks leave."""
    total = sum(b for *_, b in blocks)
    room = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    olds = 1 + max((o for o, *_ in blocks), default=0)
    supply = [0] * olds
    for o, _, b in blocks:
        supply[o] += b
    flow = cheapest_flow(supply, room, 1.0 - np.eye(olds, shards))
    load, held, to = np.zeros(shards, np.int64), defaultdict(list), {}
    for o, k, b in sorted(blocks, key=lambda x: (-x[2], x)):
        j = int(flow[o].argmax())
        flow[o, j] -= b
        load[j] += b
        held[j].append((b, o, k))
        to[o, k] = j
    while True:  # each move narrows the gap between two shards, so this ends
        most, least = int(load.argmax()), int(load.argmin())
        gap = int(load[most] - load[least])
        b, o, k = min(held[most], key=lambda x: abs(2 * x[0] - gap), default=(0, 0, 0))
        if not 0 < b < gap:
            return to
        held[most].remove((b, o, k))
        held[least].append((b, o, k))
        load[most] -= b
        load[least] += b
        to[o, k] = least


def reshard(docs: DataFrame, old_shard, old_shards: int, shards: int = 24, blocks: int = 1024, id_column: str = "doc_id",
            text_column: str = "text", file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite documents into ``shards`` shards of nearly equal bytes and read them back.

    ``old_shard`` is a column expression from 0 to ``old_shards - 1``. Each old shard
    is seen as ``blocks`` blocks by a hash of its rows, so that the driver plans with
    ``old_shards * blocks`` sizes at most. A document counts its UTF-8 bytes plus 8;
    a null text none. Returns the written table: ``doc_id, text, size, shard, slot``;
    slots number a shard's documents without gaps. A shard consists of files of
    about ``file_bytes``. Repeated rows are kept, and no rows give an empty table.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.coalesce(old_shard, F.lit(0)).cast("int").alias("old"))
    own = (own.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8)
           .withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.substring("text", 1, 64)), F.lit(blocks)).cast("int")))
    found = own.groupBy("old", "block").agg(F.sum("size"), F.count("*")).collect()
    to = assign_blocks([tuple(r)[:3] for r in found], shards)
    rows, slot, size = [], defaultdict(int), defaultdict(int)
    file: dict[int, tuple[int, int]] = {}
    for o, k, b, n in sorted(map(tuple, found)):
        j = to[o, k]
        if j not in file or size[j] + b > file_bytes:
            file[j], size[j] = (file.get(j, (-1, 0))[0] + 1, slot[j]), 0
        rows.append((o, k, j, *file[j]))
        size[j] += b
        slot[j] += n
    plan = spark.createDataFrame(rows, "old int, block int, shard int, file int, first long")
    order = Window.partitionBy("shard", "file").orderBy("doc_id", "text")
    out = (own.join(F.broadcast(plan), ["old", "block"])  # old_shards * blocks rows at most
           .withColumn("slot", F.col("first") + F.row_number().over(order) - 1)
           .select("doc_id", "text", "size", "slot", "shard"))
    path = work_path(spark, "shards", fresh=True)
    out.write.partitionBy("shard").parquet(path)
    return spark.read.schema(out.schema).parquet(path)
