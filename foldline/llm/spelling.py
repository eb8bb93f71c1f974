"""Grouping words with their spelling variants.

Two words are near if one letter inserted, deleted or replaced turns one into the other.
Such an edit changes the counts of a word's letters by at most two in all, so near words are
close in a space with one axis for each letter. A k-d tree for each word length, grown from
a sample, splits that space into cells of a bounded number of words. Each word goes to its own cell
as a candidate, and as a question to every cell that one edit can reach. Each cell then has a tree
of its own, and the letters of what it finds are compared in order.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.text import LOWER, UPPER
from foldline.sources.sinks import stage_table

#: Code points are counted modulo this; it keeps the letters of Western European languages apart.
LETTERS = 160


class Cell(NamedTuple):
    """A box of letter counts: two halves, or what it holds."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple = ()
    held: object = None


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter, modulo ``LETTERS``, is in each row."""
    n = len(letters)
    at = np.arange(n)[:, None] * LETTERS + letters % LETTERS
    return np.bincount(at.ravel(), minlength=n * LETTERS).reshape(n, LETTERS).astype("int32")


def grow(counts: np.ndarray, own: np.ndarray, most: int, low: np.ndarray, high: np.ndarray, tight: bool) -> Cell:
    """Split the rows ``own`` by the axis on which they differ most, down to ``most`` or to equal counts.

    A tight cell is the smallest box around its rows. Others cover the whole of their half,
    for rows that are still to come.
    """
    rows = counts[own]
    spread = rows.std(0) if len(own) else np.zeros(1)
    if tight:
        low, high = rows.min(0), rows.max(0)
    if len(own) <= most or not spread.max():
        return Cell(low, high, held=own)
    axis = int(spread.argmax())
    cut = int(np.median(rows[:, axis]))
    cut -= cut == rows[:, axis].max()
    left = rows[:, axis] <= cut
    up, down = high.copy(), low.copy()
    up[axis], down[axis] = cut, cut + 1
    return Cell(low, high, (grow(counts, own[left], most, low, up, tight), grow(counts, own[~left], most, down, high, tight)))


def reached(cell: Cell, counts: np.ndarray, own: np.ndarray, longer: int) -> Iterator[tuple[np.ndarray, object]]:
    """Each undivided cell with the rows ``own`` that one edit can take into it.

    The edit adds a letter (``longer`` = 1) or replaces one (0).
    """
    rows = counts[own]
    more, less = np.maximum(cell.low - rows, 0).sum(1), np.maximum(rows - cell.high, 0).sum(1)
    own = own[(more <= 1) & (less <= 1 - longer)]
    if len(own) and cell.halves:
        for half in cell.halves:
            yield from reached(half, counts, own, longer)
    elif len(own):
        yield own, cell.held


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns row i of ``a`` into row j of ``b``, whose words are as long or one letter longer."""
    a, b = a[:, None, :], b[None, :, :]
    size = a.shape[2]
    if size == b.shape[2]:
        return (a != b).sum(2) == 1
    start = np.logical_and.accumulate(a == b[:, :, :size], axis=2).sum(2)
    end = np.logical_and.accumulate((a == b[:, :, 1:])[:, :, ::-1], axis=2).sum(2)
    return start + end >= size


def near_in_cell(asked: list[str], held: list[str], most: int = 32) -> Iterator[tuple[int, int]]:
    """Positions ``i, j`` for which ``asked[i]`` and ``held[j]`` are near; lengths are the same within each list."""
    a, b = letters_of(asked), letters_of(held)
    longer = b.shape[1] - a.shape[1]
    counts = letter_counts(b)
    tree = grow(counts, np.arange(len(b)), most, counts[0], counts[0], tight=True)
    step = max(1, 4_000_000 // (b.shape[1] * most))
    for at in range(0, len(a), 20_000):
        part = a[at:at + 20_000]
        for rows, inside in reached(tree, letter_counts(part), np.arange(len(part)), longer):
            for k in range(0, len(rows), step):
                for m in range(0, len(inside), most):  # a cell of equal counts can hold more words
                    i, j = np.nonzero(one_edit(part[rows[k:k + step]], b[inside[m:m + most]]))
                    yield from zip((at + rows[k + i]).tolist(), inside[m + j].tolist())


def count_words(docs: DataFrame, pattern: str, text_column: str = "text", most: int = 500_000) -> DataFrame:
    """``word, n``: matches of ``pattern`` in all texts, with only A to Z lower-cased; a null text has none."""
    lower = str.maketrans(UPPER, LOWER)

    def run(batches):
        find, seen = re.compile(pattern).findall, Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(find(text or ""))
                if len(seen) >= most:
                    yield pa.record_batch({"word": [w.translate(lower) for w in seen], "n": list(seen.values())})
                    seen.clear()
        yield pa.record_batch({"word": pa.array([w.translate(lower) for w in seen], "string"), "n": pa.array(seen.values(), "int64")})

    return docs.select(text_column).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(vocabulary: DataFrame, cell: int = 10_000, sample: int = 50_000) -> DataFrame:
    """``word, near, near_n`` for every two near words, in both directions.

    ``vocabulary`` has distinct words with their counts ``n``. The trees that deal out words
    come from about ``sample`` of them, and their cells hold about ``cell`` words each. Where more words
    share all letter counts, they are dealt to several cells by hash, and questions go to all of these.
    """
    total = vocabulary.count()
    every = max(1, -(-total // sample))
    by_length: dict[int, list[str]] = {}
    for row in vocabulary.filter(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").collect():
        by_length.setdefault(len(row[0]), []).append(row[0])
    everything = np.zeros(LETTERS, "int64"), np.full(LETTERS, 2**31)
    most = max(1, cell // every)

    def numbered(node: Cell, first: int) -> tuple[Cell, int]:
        if node.halves:
            left, first = numbered(node.halves[0], first)
            right, first = numbered(node.halves[1], first)
            return node._replace(halves=(left, right)), first
        pieces = max(1, -(-len(node.held) // most))
        return node._replace(held=range(first, first + pieces)), first + pieces

    trees = {}
    for size, words in by_length.items():
        counts = letter_counts(letters_of(words))
        trees[size] = numbered(grow(counts, np.arange(len(words)), most, *everything, tight=False), 0)[0]
    whole = Cell(*everything, held=range(1))

    def deal(batches):
        for batch in batches:
            words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy(zero_copy_only=False)
            lengths = np.fromiter(map(len, words), "int64", len(words))
            for size in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == size)
                own = [words[k] for k in at]
                counts = letter_counts(letters_of(own))
                for longer in (0, 1):
                    for rows, cells in reached(trees.get(size + longer, whole), counts, np.arange(len(own)), longer):
                        for c in cells:
                            yield _dealt(size + longer, c, True, own, n[at], rows)
                for rows, cells in _inside(trees.get(size, whole), counts, np.arange(len(own))):
                    piece = np.fromiter((zlib.crc32(own[k].encode()) % len(cells) for k in rows), "int64", len(rows))
                    for k, c in enumerate(cells):
                        yield _dealt(size, c, False, own, n[at], rows[piece == k])

    def search(group: pa.Table) -> pa.Table:
        held = group.filter(pa.compute.invert(group["asks"]))
        there, there_n = held["word"].to_pylist(), held["n"].to_pylist()
        out = [[], [], []]
        if there:
            asks = group.filter(group["asks"])
            size = len(there[0])
            by_size = {size: ([], []), size - 1: ([], [])}
            for word, n in zip(asks["word"].to_pylist(), asks["n"].to_pylist()):
                by_size[len(word)][0].append(word)
                by_size[len(word)][1].append(n)
            for words, n in by_size.values():
                for i, j in near_in_cell(words, there) if words and words[0] else ():
                    found = [(words[i], there[j], there_n[j])]
                    if len(words[i]) < size:  # words of one length ask for each other
                        found.append((there[j], words[i], n[i]))
                    for row in found:
                        for column, value in zip(out, row):
                            column.append(value)
        return pa.table(out, schema=pa.schema([("word", "string"), ("near", "string"), ("near_n", "int64")]))

    dealt = vocabulary.select("word", "n").mapInArrow(deal, "size int, cell int, asks boolean, word string, n long")
    return dealt.groupBy("size", "cell").applyInArrow(search, "word string, near string, near_n long")


def _inside(cell: Cell, counts: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, object]]:
    """Each undivided cell with the rows ``own`` that lie in it."""
    if not cell.halves:
        yield own, cell.held
        return
    left = (counts[own] <= cell.halves[0].high).all(1)
    yield from _inside(cell.halves[0], counts, own[left])
    yield from _inside(cell.halves[1], counts, own[~left])


def _dealt(size: int, cell: int, asks: bool, words: list[str], n: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    k = len(rows)
    return pa.record_batch({"size": pa.array([size] * k, "int32"), "cell": pa.array([cell] * k, "int32"), "asks": pa.array([asks] * k, "bool"),
                            "word": pa.array([words[r] for r in rows], "string"), "n": pa.array(n[rows], "int64")})


def spelling_variants(docs: DataFrame, text_column: str = "text", pattern: str = "[A-Za-zÀ-ÿ]+", least_letters: int = 6,
                      least_count: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of at least ``least_letters`` found ``least_count`` times.

    ``form`` is the most frequent near word (ties: the first in code-point order), if it is at
    least ``times`` as frequent; ``root`` is where the forms lead in the end, or the word itself.
    Null and empty texts have no words, repeated rows count again, and no words give no rows.
    """
    counted = count_words(docs, pattern, text_column)
    words = stage_table(counted.filter((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "vocabulary")
    pairs = near_words(words).withColumn("n", F.lit(None).cast("long"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    found = (words.withColumns({"near": F.lit(None).cast("string"), "near_n": F.lit(None).cast("long")}).unionByName(pairs)
             .groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best")))
    enough = -F.col("best.less") >= times * F.col("n")
    found = stage_table(found.select("word", "n", "n_near", F.when(enough, F.col("best.near")).alias("form"),
                                     F.when(enough, -F.col("best.less")).alias("form_n")), "forms")
    links = found.filter("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:  # each pass doubles how far a root lies; counts grow along the way, so it ends
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stage_table(links.select("word", "root").join(onward, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if links.filter("moved").isEmpty():
            break
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
