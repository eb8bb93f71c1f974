"""Recommendation candidates, fusion and list metrics as joins and grouped steps."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions.columns import safe_div
from foldline.operators.prefix import range_prefix
from foldline.sources.sinks import stage_table


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence, k: int, name: str = "rank",
          spread: int = 0) -> DataFrame:
    """Best k rows per group by ``order`` (ties must be broken by the caller).

    With ``spread`` > 0 the rows of a group are first dealt into that many
    hash slices and cut to k per slice, so a group holding a large share of
    all rows is ranked by many tasks; the exact top k is then taken from at
    most k * spread survivors.
    """
    if spread > 0:
        cols = df.columns
        slice_ = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(spread))
        ws = Window.partitionBy(*keys, "_slice").orderBy(*order)
        df = (df.withColumn("_slice", slice_).withColumn("_sr", F.row_number().over(ws))
                .filter(F.col("_sr") <= k).select(*cols))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def global_top(df: DataFrame, order: Sequence, k: int, name: str = "rank") -> DataFrame:
    """Global top k (a k-row result; Spark plans it as a bounded take-ordered)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def expand(entities: DataFrame, short_list: DataFrame, max_rows: int = 1000) -> DataFrame:
    """Pair every entity with a short list (such as the popular items).

    The list is checked to hold at most ``max_rows`` rows before it is
    broadcast, so the output grows linearly with the entities.
    """
    n = short_list.count()
    if n > max_rows:
        raise ValueError(f"list of {n} rows is too long to pair with every entity")
    return entities.crossJoin(F.broadcast(short_list))


def map_at_k(pred: DataFrame, actual: DataFrame, key: str, item: str, k: int = 12,
             position: str = "position") -> DataFrame:
    """Average precision at k per key that has actual items.

    A repeated prediction scores once and still uses its slot; the divisor is
    min(|actual|, k); keys without predictions score 0.
    """
    act = actual.select(key, item).distinct()
    n_act = act.groupBy(key).agg(F.count(F.lit(1)).alias("n_actual"))
    first = (pred.filter(F.col(position) <= k).groupBy(key, item).agg(F.min(position).alias("_pos")))
    hits = first.join(act, [key, item])
    w = Window.partitionBy(key).orderBy("_pos")
    prec = hits.withColumn("_p", F.row_number().over(w) / F.col("_pos"))
    s = prec.groupBy(key).agg(F.sum("_p").alias("_s"))
    return (n_act.join(s, key, "left")
                 .select(key, F.col("n_actual").cast("int"),
                         (F.coalesce("_s", F.lit(0.0)) / F.least("n_actual", F.lit(k))).alias("ap")))


def fuse_rankings(lists: Sequence[tuple[DataFrame, float]], key: str, item: str, k: int = 12) -> DataFrame:
    """Fuse ranked lists by summed ``weight / rank``; ties keep first-seen order.

    Each list is (key, item, rank). First-seen order reads the first list by
    rank, then the next.
    """
    parts = None
    for i, (df, wgt) in enumerate(lists):
        p = df.select(key, item, (F.lit(float(wgt)) / F.col("rank")).alias("_s"),
                      F.struct(F.lit(i).alias("l"), F.col("rank").alias("r")).alias("_seen"))
        parts = p if parts is None else parts.unionByName(p)
    g = parts.groupBy(key, item).agg(F.sum("_s").alias("score"), F.min("_seen").alias("_seen"))
    w = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("_seen"))
    return g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).drop("_seen")


def number_baskets(baskets: DataFrame, user: str, item: str) -> tuple[DataFrame, DataFrame]:
    """Each user's basket as one array of item numbers, and the numbered items.

    Returns ``user_id, u, items`` and ``item_id, i``. Numbers follow the order of the ids, so they break ties alike.
    """
    baskets = baskets.select(F.col(user).alias("user_id"), F.col(item).alias("item_id")).dropna()
    named = range_prefix(baskets.select("item_id").distinct().withColumn("n", F.lit(1)), "item_id", ["n"])
    named = stage_table(named.select("item_id", F.col("n_cum").cast("int").alias("i")), "items")
    held = baskets.join(named, "item_id").groupBy("user_id").agg(F.sort_array(F.collect_set("i")).alias("items"))
    sets = range_prefix(held.withColumn("n", F.lit(1)), "user_id", ["n"]).select("user_id", F.col("n_cum").alias("u"), "items")
    return stage_table(sets, "baskets"), named


def _nearest_in_block(n: int):
    def run(rows: pa.Table) -> pa.Table:
        # One block of queries and one of candidates: count the shared items of one query at a time.
        sides = []
        for side in (0, 1):
            own = rows.filter(pc.equal(rows["side"], side)).sort_by("u")
            size = pc.list_value_length(own["items"]).to_numpy()
            sides.append((own["u"].to_numpy(), pc.list_flatten(own["items"]).to_numpy(), size))
        (query, wanted, q_size), (other, held, size) = sides
        order = np.argsort(held, kind="stable")
        holder, held = np.repeat(np.arange(len(other)), size)[order], held[order]
        first, last = np.searchsorted(held, wanted, "left").tolist(), np.searchsorted(held, wanted, "right").tolist()
        start, found = 0, [[], [], []]
        for u, length in zip(query.tolist(), q_size.tolist()):
            shared = np.zeros(len(other), "int32")
            for k in range(start, start + length):
                shared[holder[first[k]:last[k]]] += 1
            start += length
            shared[np.searchsorted(other, u):np.searchsorted(other, u, "right")] = 0
            near = np.flatnonzero(shared)
            similarity = shared[near] / np.sqrt(length * size[near].astype("float64"))
            if len(near) > n:  # candidates are in id order, so the first of equal ones stay
                least = np.partition(similarity, -n)[-n]
                above = np.flatnonzero(similarity > least)
                best = np.concatenate([above, np.flatnonzero(similarity == least)[:n - len(above)]])
                near, similarity = near[best], similarity[best]
            for column, values in zip(found, (np.full(len(near), u), other[near], similarity)):
                column.append(values)
        return pa.table([np.concatenate(c).astype(t) if c else np.empty(0, t) for c, t in zip(found, ("int64", "int64", "float64"))],
                        names=["u", "v", "similarity"])
    return run


def nearest_sets(sets: DataFrame, n: int, pair_budget: int = 200_000_000, max_block_users: int = 65_536,
                 max_block_items: int = 4_000_000) -> DataFrame:
    """``u, v, similarity``: the ``n`` sets ``v`` that share most items with ``u`` over sqrt(|u| |v|); ties by ``v``. Exact.

    ``sets`` has ``u`` and its distinct ``items`` as numbers. Both sides are hashed into blocks, and each pair of
    blocks is a task that keeps the best n for each query, so pairs of sets are never shuffled. A block of
    candidates has at most about ``max_block_users`` sets and ``max_block_items`` items, a block of queries an eighth
    of that, and a task meets about ``pair_budget`` shared items.
    """
    size = sets.agg(F.count(F.lit(1)).alias("sets"), F.sum(F.size("items")).alias("items")).first()
    shared = (sets.select(F.explode("items").alias("i")).groupBy("i").agg(F.count(F.lit(1)).cast("double").alias("b"))
              .agg(F.sum(F.col("b") * F.col("b"))).first()[0] or 0)
    n_cand = max(1, math.ceil(size["sets"] / max_block_users), math.ceil((size["items"] or 0) / max_block_items))
    n_query = max(1, math.ceil(8 * size["sets"] / max_block_users), math.ceil(8 * (size["items"] or 0) / max_block_items),
                  math.ceil(shared / pair_budget / n_cand))
    block = lambda count: F.pmod(F.xxhash64("u"), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = sets.select(block(n_query).alias("qb"), each(n_cand).alias("cb"), F.lit(0).alias("side"), "u", "items")
    others = sets.select(each(n_query).alias("qb"), block(n_cand).alias("cb"), F.lit(1).alias("side"), "u", "items")
    # The number of tasks is given because the work of a pair of blocks is large for its bytes.
    pairs = queries.unionByName(others).repartition(min(n_query * n_cand, 2000), "qb", "cb")
    best = pairs.groupBy("qb", "cb").applyInArrow(_nearest_in_block(n), "u long, v long, similarity double")
    return top_k(best, ["u"], [F.col("similarity").desc(), F.col("v")], n).select("u", "v", "similarity")


def basket_neighbors(baskets: DataFrame, user: str, item: str, n: int = 20, **blocks: int) -> DataFrame:
    """Most similar users by shared items over sqrt(|u| |v|); ties by user id. Exact; see :func:`nearest_sets`."""
    sets, _ = number_baskets(baskets, user, item)
    near = nearest_sets(sets.select("u", "items"), n, **blocks)
    query, other = (sets.select(F.col("u").alias(c), F.col("user_id").alias(f"{c}_id")) for c in ("u", "v"))
    return near.join(query, "u").join(other, "v").select(F.col("u_id").alias("u"), F.col("v_id").alias("v"), "similarity")


def user_cf(baskets: DataFrame, user: str, item: str, neighbors: int = 20, k: int = 12) -> DataFrame:
    """Score items by the summed similarity of the nearest users who have them.

    The user counts as its own neighbour with similarity 1; owned items stay. Exact. Users with the
    same basket have similarity 1 and get the same list, so neighbours are sought and items scored once
    for each different basket. Its other owners come first among the neighbours; the places that they
    leave go to the owners of the nearest other baskets.
    """
    sets, named = number_baskets(baskets, user, item)
    kinds = stage_table(sets.groupBy("items").agg(F.min("u").alias("u"), F.count(F.lit(1)).alias("owners")), "different-baskets")
    owned = stage_table(sets.join(kinds.select("items", F.col("u").alias("v")), "items").select("user_id", "v", F.col("u").alias("owner")), "owners")
    near = nearest_sets(kinds.select("u", "items"), neighbors)
    first = top_k(owned.select("v", "owner"), ["v"], ["owner"], neighbors, spread=16).groupBy("v").agg(F.collect_list("owner").alias("first"))
    left = kinds.select("u", (F.lit(neighbors + 1) - F.col("owners")).alias("left")).filter("left > 0")
    others = near.join(first, "v").join(left, "u").select("u", "v", "similarity", "left", F.explode("first").alias("owner"))
    others = top_k(others, ["u"], [F.col("similarity").desc(), F.col("owner")], neighbors).filter("rank <= left")
    own = kinds.select("u", F.col("u").alias("v"), F.least("owners", F.lit(neighbors + 1)).cast("double").alias("weight"))
    weights = others.groupBy("u", "v").agg(F.sum("similarity").alias("weight")).unionByName(own)
    # Baskets travel as arrays and are taken apart only where all neighbours of a basket have met.
    met = weights.join(kinds.select(F.col("u").alias("v"), "items"), "v").repartition("u")
    scored = met.select("u", "weight", F.explode("items").alias("i")).groupBy("u", "i").agg(F.sum("weight").alias("score"))
    # Sums of similarities can differ in the last bits with summation order;
    # ranking on a rounded score keeps ties stable.
    best = top_k(scored, ["u"], [F.round("score", 10).desc(), F.col("i")], k).join(named, "i")
    return owned.join(best.withColumnRenamed("u", "v"), "v").select(F.col("user_id").alias(user), "rank", F.col("item_id").alias(item), "score")


def coverage(candidates: DataFrame, truth: DataFrame, key: str, item: str, segment: DataFrame) -> DataFrame:
    """Share of truth pairs among the candidates, per segment and overall."""
    t = truth.select(key, item).distinct().join(segment, key, "left")
    hit = t.join(candidates.select(key, item).distinct().withColumn("_hit", F.lit(1)), [key, item], "left")
    def agg(df):
        return df.agg(F.count_distinct(key).alias("n_customers"), F.count(F.lit(1)).alias("n_truth"),
                      F.count(F.col("_hit")).alias("retrieved"),
                      F.count_distinct(F.when(F.col("_hit") == 1, F.col(item))).alias("items_hit"))
    by = hit.groupBy("segment").agg(F.count_distinct(key).alias("n_customers"), F.count(F.lit(1)).alias("n_truth"),
                                    F.count(F.col("_hit")).alias("retrieved"),
                                    F.count_distinct(F.when(F.col("_hit") == 1, F.col(item))).alias("items_hit"))
    total = agg(hit).select(F.lit("all").alias("segment"), "*")
    out = by.unionByName(total)
    return out.withColumn("recall", safe_div("retrieved", "n_truth")).select(
        "segment", "n_customers", "n_truth", "retrieved", "recall", "items_hit")
