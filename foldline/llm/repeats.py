"""Byte strings that occur more than once, by depth-limited radix passes over suffixes.

All suffixes of a corpus are too many to shuffle. The passes therefore start from
anchors: of the grams inside each window one is least, so equal windows have
equal anchors at the same place. The first pass groups anchors by their gram;
the next one groups short ranges of windows around those that repeat; the last one
groups single windows where a range is only partly repeated. Whatever stands alone
in a pass is not looked at again, and no pass brings a group's members together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.text import map_rows
from foldline.sources.sinks import stage_table

STEP = 32
#: Texts are scanned together up to this many bytes.
BUFFER = 1 << 20


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes (a power of two from 8) at each position, by doubling."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    have = 8
    while have < gram:
        left, right = hashes[:-have], hashes[have:]
        hashes = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0x94D049BB133111EB)
        have *= 2
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if width > have else values


def anchors(data: bytes, size: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchor positions of all windows of ``size`` bytes: gram hash, anchor, first and last window start."""
    buffer = np.frombuffer(data, np.uint8)
    hashes = _gram_hashes(buffer, gram)
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    at = (_sliding_min(order, size - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(at)) + 1
    first = np.r_[0, cuts]
    return hashes[at[first]].view(np.int64), at[first], first, np.r_[cuts, len(at)] - 1


def _hash(data: bytes, salt: int = 0) -> int:
    from xxhash import xxh3_64_intdigest

    value = xxh3_64_intdigest(data, salt)
    return value - (1 << 64) if value >> 63 else value


def repeated_bytes(docs: DataFrame, size: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte inside a string of ``size`` bytes that also starts anywhere else.

    One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the bytes that
    stay, as binary). Strings never cross documents, overlaps count, and the input
    alone decides, so that all copies of a passage go. A null text is an empty
    one. Repeated rows are documents of their own: each is a copy of the other.
    """
    gram = 1 << max(3, (size // 3).bit_length() - 1)
    if size < 2 * gram or size < 16:
        raise ValueError("size must be at least 16")
    own = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("data"))
    own = own.withColumn("key", F.unhex(F.md5("data")))
    long = own.filter(F.octet_length("data") >= size).select("key", "data")

    def first_pass(batches):
        def flush(keys, texts):
            ends = np.cumsum([len(x) for x in texts])
            hashes, _, first, last = anchors(b"".join(texts), size, gram)
            starts = np.r_[0, ends[:-1]]
            grams, owners = [], []
            for k, (s, e) in enumerate(zip(starts.tolist(), (ends - size).tolist())):
                a, b = np.searchsorted(last, s), np.searchsorted(first, e, side="right")
                grams.append(hashes[a:b])
                owners.append(np.full(b - a, k))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams)), pa.array(keys, pa.binary()).take(pa.array(np.concatenate(owners)))], ["gram", "key"])

        for batch in batches:
            keys, texts, held = [], [], 0
            for key, data in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                texts.append(data.as_py())
                held += len(texts[-1])
                if held >= BUFFER:
                    yield flush(keys, texts)
                    keys, texts, held = [], [], 0
            if texts:
                yield flush(keys, texts)

    grams = stage_table(long.mapInArrow(first_pass, "gram long, key binary").groupBy("gram", "key").count(), "anchors")
    again = grams.groupBy("gram").agg(F.sum("count").alias("n")).filter("n > 1").select("gram")
    suspects = grams.join(again, "gram").groupBy("key").agg(F.collect_list("gram").alias("grams"))
    texts = stage_table(long.join(suspects.select("key"), "key", "left_semi").groupBy("key").agg(F.first("data").alias("data"), F.count("*").alias("copies"))
                        .join(suspects, "key"), "suspect-texts")

    def second_pass(batch):
        for key, data, copies, repeated in zip(batch["key"], batch["data"], batch["copies"], batch["grams"]):
            hashes, at, first, last = anchors(data, size, gram)
            hit = np.isin(hashes, np.array(repeated, np.int64))
            for a, lo, hi in zip(at[hit].tolist(), first[hit].tolist(), last[hit].tolist()):
                for g in range((a - hi) // STEP, (a - lo) // STEP + 1):  # ranges of the anchor's distance from the window start
                    p, q = max(lo, a - g * STEP - STEP + 1), min(hi, a - g * STEP)
                    core = data[a - g * STEP:a - g * STEP - STEP + 1 + size]
                    yield key, p, q, min(copies, 2), _hash(core, g), _hash(data[p:q + size], 1 << 20 | (a - q) << 10 | q - p)

    ranges = stage_table(map_rows(texts.select("key", "data", "copies", "grams"), "key binary, first int, last int, copies int, core long, whole long", second_pass), "window-ranges")
    cores = ranges.groupBy("core").agg(F.sum("copies").alias("n")).filter("n > 1").select("core")
    wholes = ranges.groupBy("whole").agg(F.sum("copies").alias("n")).filter("n > 1").select("whole", F.lit(True).alias("all"))
    known = stage_table(ranges.join(cores, "core", "left_semi").join(wholes, "whole", "left").select("key", "first", "last", "core", "whole", F.coalesce("all", F.lit(False)).alias("all")), "known-ranges")
    partly = known.filter("not all")
    # Their windows may also lie in ranges that repeat as a whole, of which one of each kind is enough.
    others = (known.filter("all").join(partly.select("core").distinct(), "core", "left_semi")
              .groupBy("whole").agg(F.min(F.struct("key", "first", "last")).alias("one")).select("one.*"))
    partly = (partly.select("key", "first", "last").unionByName(others)
              .groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))

    def last_pass(batch):
        for key, data, some in zip(batch["key"], batch["data"], batch["ranges"]):
            for r in some:
                for p in range(r["first"], r["last"] + 1):
                    yield key, p, _hash(data[p:p + size])

    windows = stage_table(map_rows(texts.select("key", "data").join(partly, "key"), "key binary, first int, window long", last_pass), "single-windows")
    twice = windows.groupBy("window").count().filter("count > 1").select("window")
    repeated = known.filter("all").select("key", "first", "last").unionByName(
        windows.join(twice, "window", "left_semi").select("key", "first", F.col("first").alias("last")))
    spans = texts.select("key", "data").join(repeated.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges")), "key")

    def cut(batch):
        for key, data, some in zip(batch["key"], batch["data"], batch["ranges"]):
            kept, at, n = [], 0, 0
            for first, last in sorted((r["first"], r["last"] + size) for r in some):
                if first > at or not n:
                    kept.append(data[at:first])
                    n += 1
                at = max(at, last)
            kept = b"".join([*kept, data[at:]])
            yield key, len(data) - len(kept), n, kept

    done = map_rows(spans, "key binary, n_removed long, n_spans long, kept binary", cut)
    return own.join(done, "key", "left").select(
        "doc_id", F.octet_length("data").cast("long").alias("n_bytes"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept", "data").alias("kept"))
