"""SimHash near-duplicates through an inverted index over byte positions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.components import components
from foldline.llm.text import map_rows
from foldline.sources.sinks import stage_table

SEED = 42


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of a text: each bit is the majority over its shingles' XXH64."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(found)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(ends), 1 << 16):
        hashes = np.array([xxh64_intdigest(line[s:e], SEED) for s, e in zip(starts[k:k + (1 << 16)], ends[k:k + (1 << 16)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints reachable from one another within one posting list.

    Each visited fingerprint is compared with those not yet reached only, so a
    dense list costs little more than one pass and gives fewer links than members.
    """
    links, rest = [], prints
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                links += [(int(at), int(x)) for x in rest[near]]
                queue += list(rest[near])
                rest = rest[~near]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect every two distinct fingerprints at most ``max_bits`` bits apart.

    ``max_bits`` differing bits touch as many of the eight bytes at most, so a pair
    shares at least ``8 - max_bits`` bytes in place. A posting list of a single byte
    would hold 1/256 of the table; lists are therefore keyed by that many positional
    bytes at once, and a pair's tally reaches the guaranteed minimum exactly when
    the two meet in a list. What meets is verified by its bit distance.
    """
    if not 0 < max_bits < 8:
        raise ValueError("max_bits must be 1 to 7")
    places = np.array(list(combinations(range(8), 8 - max_bits)))

    def post(batches):
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            parts = own.view(np.uint8).reshape(-1, 8)
            lists = np.zeros((len(own), len(places), 8), np.uint8)
            lists[:, :, :places.shape[1]] = parts[:, places]
            keys = lists.view(np.int64)[:, :, 0]
            if max_bits < 4:  # the bytes fill the key: mix the position set in
                keys = keys * np.int64(0x9E3779B97F4A7C1) + np.arange(len(places))
            else:
                keys = keys | (np.arange(len(places), dtype=np.int64) << 48)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(own, len(places)))], ["list", "print"])

    def link(batches):
        kept_keys, kept = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def found(keys, own):
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(keys)]
            pairs = []
            several = ends - starts > 1
            for s, e in zip(starts[several].tolist(), ends[several].tolist()):
                pairs += _spanning_links(own[s:e].view(np.uint64), max_bits)
            a, b = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            keys = np.r_[kept_keys, batch.column(0).to_numpy(zero_copy_only=False)]
            own = np.r_[kept, batch.column(1).to_numpy(zero_copy_only=False)]
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])  # the last list may go on in the next batch
            kept_keys, kept = keys[last:], own[last:]
            if last:
                yield found(keys[:last], own[:last])
        if len(kept):
            yield found(kept_keys, kept)

    posted = prints.select("print").mapInArrow(post, "list long, print long")
    return (posted.repartition("list").sortWithinPartitions("list", "print")
            .mapInArrow(link, "a long, b long").distinct())


def _signed(text: str | None, shingle_words: int) -> int:
    value = simhash(text, shingle_words)
    return value - (1 << 64) if value >> 63 else value


def _groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """``print, root, first`` for rows with ``print`` and an orderable ``first``: the group of each fingerprint and its least row."""
    prints = stage_table(marked.groupBy("print").agg(F.min("first").alias("first")), "distinct-fingerprints")
    roots = components(fingerprint_links(prints, max_bits)).select(F.col("node").alias("print"), "root")
    rooted = stage_table(prints.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root")), "fingerprint-roots")
    return rooted.select("print", "root").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hex digits; fingerprints at most ``max_bits``
    bits apart are linked, and ``component_id`` is the smallest id reachable over
    links. Null, empty and blank texts have fingerprint zero and are linked like any
    other. A text shorter than a shingle is one shingle. Repeated rows stay; rows
    without an id keep a null id and take the smallest id of their component, null
    if it has none.
    """
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def rows(batch):
        for i, text in zip(batch["doc_id"], batch["text"]):
            yield i, _signed(text, shingle_words)

    id_type = own.schema["doc_id"].dataType.simpleString()
    marked = stage_table(map_rows(own, f"doc_id {id_type}, print long", rows), "fingerprints")
    groups = _groups(marked.withColumnRenamed("doc_id", "first"), max_bits)
    return marked.join(groups, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest id of each group stays, nulls last, and one row of equal ones."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("long")
    def printed(texts):
        return texts.map(lambda x: _signed(x, shingle_words))

    marked = stage_table(docs.withColumns({"__row": F.monotonically_increasing_id(), "__print": printed(F.col(text_column))}), "fingerprinted")
    first = F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"), F.col("__row").alias("row"))
    kept = _groups(marked.select(F.col("__print").alias("print"), first.alias("first")), max_bits).select(F.col("first.row").alias("__row")).distinct()
    return marked.join(kept, "__row", "left_semi").drop("__row", "__print")
