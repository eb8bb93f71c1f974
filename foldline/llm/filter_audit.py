"""What each filter of a chain costs, under every order of the filters.

A document's failures are a mask. Each mask has one wide integer, whose 64-bit fields
say what happens to such a document at every step of every order. Adding up these
integers counts all steps of all orders at once, and no field can overflow into the next
one, as none can hold more than all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.text import words
from foldline.sources.sinks import stage_table


def step_outcomes(fails: Sequence[bool], marks: Sequence[bool]) -> int:
    """One document's outcomes, packed: for each order and step, kept, removed, redundant, and removed by mark."""
    fields = []
    for order in permutations(range(len(fails))):
        alive = True
        for k in order:
            removed = alive and fails[k]
            redundant = fails[k] and not alive
            alive = alive and not fails[k]
            fields += [alive, removed, redundant, *(removed and m for m in marks)]
    return int.from_bytes(np.array(fields, "<u8").tobytes(), "little")


def unpack_outcomes(total: int, filters: int, marks: int) -> np.ndarray:
    """The sums in a packed integer, by order, step and outcome."""
    orders = len(list(permutations(range(filters))))
    width = orders * filters * (3 + marks)
    return np.frombuffer(total.to_bytes(8 * width, "little"), "<u8").astype("int64").reshape(orders, filters, 3 + marks)


def audit_filters(docs: DataFrame, part: str, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """Counts for each value of ``part``, each order of ``filters`` and each step of it.

    ``filters`` and ``marks`` name boolean columns: a filter's is true where the document
    fails it, a mark's where losing the document matters. Returns ``part, filter_order,
    step, kept, removed, redundant, unique_fails``, ``<mark>_lost`` for each mark and
    ``shapley``: what the step's filter removes, added up over all orders. Null flags count as
    false and a null part as an empty string. An empty table gives no rows.
    """
    names = ["".join(o) for o in permutations(filters)]
    n, m = len(filters), len(marks)
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(f"f{k}") for k, c in enumerate([*filters, *marks])]
    masks = docs.select(F.coalesce(F.col(part), F.lit("")).alias("part"), *flags)
    masks = masks.groupBy(*masks.columns).agg(F.count("*").alias("n"))  # at most 2 ** (n + m) rows a part

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        total = 0
        for row in rows.itertuples(index=False):
            total += row.n * step_outcomes(row[1:1 + n], row[1 + n:1 + n + m])
        sums = unpack_outcomes(total, n, m)
        by_filter, alone, out = np.zeros(n, "int64"), np.zeros(n, "int64"), []
        orders = list(permutations(range(n)))
        for order, own in zip(orders, sums):
            by_filter[list(order)] += own[:, 1]
            alone[order[-1]] = own[-1, 1]  # what only the last filter removes, no other one would
        for name, order, own in zip(names, orders, sums):
            out += [(rows["part"].iloc[0], name, k + 1, *own[k, :3], alone[f], *own[k, 3:], by_filter[f]) for k, f in enumerate(order)]
        return pd.DataFrame(out)

    lost = "".join(f", {c}_lost long" for c in marks)
    return masks.groupBy("part").applyInPandas(
        count, f"part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long{lost}, shapley long")


def text_failures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """``doc_id, part`` and the filters that each document fails, as booleans ``A`` to ``E``.

    A: under 200 words. B: under half of its words are distinct. C: over 3% of its
    characters are ASCII capitals. D: it holds one of ``#$%&*|``. E: a smaller id has the
    same text. A null text is an empty one. A document without an id never fails E.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = docs.select(F.col(id_column).alias("doc_id"), F.col(part_column).alias("part"), text.alias("text"), words(text).alias("words"))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    flags = stage_table(split.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"), (100 * capitals > 3 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D")), "text-failures")
    known = flags.filter("doc_id is not null")
    # Joined by text and id, so that a text with very many copies is spread over all tasks.
    first = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return (known.join(first, ["digest", "doc_id"], "left").withColumn("E", F.col("first").isNull())
            .unionByName(flags.filter("doc_id is null").withColumn("E", F.lit(False)), allowMissingColumns=True)
            .select("doc_id", "part", *"ABCDE"))
