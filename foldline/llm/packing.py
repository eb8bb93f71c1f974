"""Packing token pieces into fixed-size sequences by linear grouping.

The plan needs only how many pieces have each length, so it is made from a table
of at most ``size`` rows however many documents there are. Spark counts lengths,
numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldline.llm.text import map_rows, word_ids
from foldline.sources.sinks import stage_table


def _best_pattern(sizes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The most valuable multiset of ``sizes`` that fits one sequence."""
    best, pick = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(int(sizes.min()), size + 1):
        fit = np.flatnonzero(sizes <= room)
        gain = best[room - sizes[fit]] + values[fit]
        k = int(gain.argmax())
        best[room], pick[room] = (gain[k], fit[k]) if gain[k] > best[room - 1] + 1e-12 else (best[room - 1], -1)
    out, room = np.zeros(len(sizes)), size
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            out[pick[room]] += 1
            room -= sizes[pick[room]]
    return out


def configurations(sizes: np.ndarray, demand: np.ndarray, size: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which configuration of a few sizes: column generation, rounded down."""
    basis = np.diag(size // sizes).astype(float)
    while True:
        inverse = np.linalg.inv(basis)
        use = inverse @ demand
        prices = inverse.sum(axis=0)
        new = _best_pattern(sizes, prices, size)
        if new @ prices <= 1 + 1e-7:
            return [(int(n + 1e-9), basis[:, k].astype(int)) for k, n in enumerate(use) if n >= 1]
        step = inverse @ new
        ratio = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = new


def plan_sequences(counts: dict[int, int], size: int, groups: int = 48, small: int = 4) -> list[tuple[int, list[tuple[int, int]]]]:
    """Contents of all sequences as runs ``(how many, [(length, copies), ...])``.

    Lengths over ``size / small`` are dealt, by rank, into ``groups`` groups of equal
    cardinality and rounded up to the largest of their group. The few sizes left
    are packed by their best configurations; then the actual lengths take the
    places, the last of each sequence by best fit, and everything else fills the remaining room by best fit.
    """
    runs: dict[int, list] = defaultdict(list)  # by room left
    left = dict(counts)
    if full := left.pop(size, 0):
        runs[0].append((full, [(size, 1)]))
    large = [(n, left[n]) for n in sorted(left, reverse=True) if n > size // small]
    total = sum(c for _, c in large)
    if total >= groups:
        bounds = [total * g // groups for g in range(groups + 1)]
        demand, lowest, at, g = {}, {}, 0, 0  # by rounded size
        for length, c in large:
            while c:
                take = min(c, bounds[g + 1] - at)
                if at == bounds[g]:
                    top = length
                demand[top], lowest[top] = demand.get(top, 0) + take, length
                at, c = at + take, c - take
                g += at == bounds[g + 1]
        sizes = np.array(list(demand))
        for times, pattern in configurations(sizes, np.array(list(demand.values()), float), size):
            places = [int(sizes[k]) for k, n in enumerate(pattern) for _ in range(n)]
            while times:
                content, room = Counter(), size
                for k, top in enumerate(places, 1):  # the last place also uses what rounding left over
                    own = range(top, lowest[top] - 1, -1) if k < len(places) else range(room, 0, -1)
                    length = next((n for n in own if left.get(n, 0) > content[n]), None)
                    if length is None:
                        break
                    content[length] += 1
                    room -= length
                else:
                    here = min([times, *(left[n] // c for n, c in content.items())])
                    for n, c in content.items():
                        left[n] -= here * c
                    runs[room].append((here, list(content.items())))
                    times -= here
                    continue
                break  # a group ran out: best fit places the rest
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            room = next((r for r in range(length, size + 1) if runs[r]), None)
            have, content = runs[room].pop() if room else (n, [])
            room = room or size
            copies = min(room // length, n)
            here = min(have, n // copies)
            if have > here and content:
                runs[room].append((have - here, content))
            runs[room - copies * length].append((here, [*content, (length, copies)]))
            n -= here * copies
    return [run for own in runs.values() for run in own]


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, id_column: str = "doc_id",
                 text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each text's token ids and the end id, cut after every ``size``.

    A null text is an empty one: the end id alone. ``keep_ids`` adds the ids
    themselves as ``ids``, little-endian unsigned 32-bit integers.
    """
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def rows(batch):
        encode = word_ids(tokenizer).encode
        for i, text in zip(batch["doc_id"], batch["text"]):
            ids = encode(text) + end_id.to_bytes(4, "little")
            for k, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at:at + 4 * size]
                yield (i, k, at // 4, len(part) // 4, zlib.crc32(part), *([part] if keep_ids else []))

    kind = own.schema["doc_id"].dataType.simpleString()
    return map_rows(own, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids, rows)


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id, offset`` to pieces of 1 to ``size`` tokens, in as few sequences as the method finds.

    Places within a sequence follow each other without gaps. Equal pieces take
    interchangeable places; no pieces give no rows.
    """
    pieces = stage_table(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    if any(not 0 < n <= size for n in counts):
        raise ValueError(f"piece lengths must be 1 to {size}")
    slots, taken, sequence = [], defaultdict(int), 0
    for times, content in plan_sequences(counts, size):
        offset = 0
        for length, copies in content:
            slots.append((length << 44 | taken[length], times, sequence, offset))
            taken[length] += times * copies
            offset += length * copies
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)

    lanes = ceil(sum(counts.values()) / 500_000)
    lane = pieces.withColumn("__lane", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(lanes)))
    before = (lane.groupBy("length", "__lane").count()
              .withColumn("__before", F.sum("count").over(Window.partitionBy("length").orderBy("__lane")) - F.col("count")).drop("count"))
    order = Window.partitionBy("length", "__lane").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (lane.withColumn("__rank", F.row_number().over(order)).join(before, ["length", "__lane"])
              .select(*pieces.columns, (F.col("__before") + F.col("__rank") - 1).alias("__rank")))
    at = pieces.columns.index("length")

    def place(batches):
        for batch in batches:
            length = batch.column(at).to_numpy(zero_copy_only=False)
            key = length << 44 | batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            found = table[np.searchsorted(table[:, 0], key, side="right") - 1] if len(key) else table[:0]
            nth = key - found[:, 0]
            out = batch.columns[:-1] + [pa.array(found[:, 2] + nth % found[:, 1]), pa.array(found[:, 3] + nth // found[:, 1] * length)]
            yield pa.RecordBatch.from_arrays(out, [*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
