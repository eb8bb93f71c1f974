"""Repeated passages between documents, removed by pairwise alignment of lines."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.text import SPACE, map_rows, words
from foldline.sources.sinks import stage_table

#: Letters of scripts that put no space between words; two count as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"


def short_runs(lines: list[int] | None, sizes: list[int] | None, least: int) -> list[tuple[int, int, int]]:
    """``(hash, start, length)`` of the run from each short line on that first reaches ``least`` words.

    ``sizes`` has the words of each line, -1 for a line that is long enough by itself and ends a run.
    """
    out, end, total = [], 0, 0
    for k, n in enumerate(sizes or ()):
        if end < k:
            end, total = k, 0
        while total < least and end < len(sizes) and sizes[end] >= 0:
            total += sizes[end]
            end += 1
        if n > 0 and total >= least:
            out.append((hash(tuple(lines[k:end])), k, end - k))
        total -= max(n, 0)
    return out


def patience_match(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places where patience diff aligns equal lines of ``a`` and ``b``.

    Lines that are unique on both sides anchor the longest common order; equal
    lines next to an anchor join it, and the gaps between are aligned likewise.
    """
    done, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            done.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            done.append((a1, b1))
        here, there = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: k for k, x in enumerate(b[b0:b1], b0) if there[x] == 1 == here.get(x)}
        ends, tops, before = [], [], {}
        for k in range(a0, a1):
            if (j := place.get(a[k])) is not None:
                at = bisect_left(ends, j)
                before[k, j] = tops[at - 1] if at else None
                ends[at:at + 1], tops[at:at + 1] = [j], [(k, j)]
        chain, at = [], tops[-1] if tops else None
        while at:
            chain.append(at)
            at = before[at]
        if chain:
            done += chain
            cuts = [(a0 - 1, b0 - 1), *reversed(chain), (a1, b1)]
            todo += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(cuts, cuts[1:]) if r > p + 1 and s > q + 1]
    return done


def run_lengths(a: list[int], b: list[int]) -> list[int]:
    """For each place in ``a``, the length of the longest run of lines ending there that ``b`` has anywhere.

    A suffix automaton of ``b`` reads ``a``, so the time grows with the lines and not with their repeats.
    """
    after, link, size, last = [{}], [-1], [0], 0
    for x in b:
        p, last = last, len(size)
        after.append({})
        size.append(size[p] + 1)
        link.append(0)
        while p >= 0 and x not in after[p]:
            after[p][x] = last
            p = link[p]
        if p >= 0:
            q = after[p][x]
            if size[q] > size[p] + 1:
                long, q = q, len(size)
                after.append(after[long].copy())
                size.append(size[p] + 1)
                link.append(link[long])
                link[long] = q
                while p >= 0 and after[p].get(x) == long:
                    after[p][x] = q
                    p = link[p]
            link[last] = q
    out, at, n = [], 0, 0
    for x in a:
        while at and x not in after[at]:
            at = link[at]
            n = size[at]
        if x in after[at]:
            at, n = after[at][x], n + 1
        out.append(n)
    return out


def shared_lines(a: list[int], b: list[int], telling: set[int], runs: dict[int, int] | None = None) -> list[int]:
    """Places in ``a`` inside runs of lines that ``b`` has too and that hold a telling line.

    Alignment finds the runs that keep their order. Telling lines that it leaves, as they
    are repeated or moved, go with the longest runs around them that ``b`` has anywhere.
    ``runs`` has the start and length of runs in ``a`` that tell as a whole.
    """
    ends = {k: k + 1 for k, x in enumerate(a) if x in telling} | {k: k + n for k, n in (runs or {}).items()}
    out: set[int] = set()
    block: list[int] = []
    last = (-2, -2)
    for pair in [*sorted(patience_match(a, b)), (len(a) + 1, -9)]:
        if pair != (last[0] + 1, last[1] + 1):
            if any(ends.get(k, len(a) + 1) <= block[-1] + 1 for k in block):
                out.update(block)
            block = []
        block.append(pair[0])
        last = pair
    if left := sorted((k, end) for k, end in ends.items() if any(q not in out for q in range(k, end))):
        before, after = run_lengths(a, b), run_lengths(a[::-1], b[::-1])[::-1]
        done = 0
        for k, end in left:
            if k + after[k] >= end:
                out.update(range(max(done, end - before[end - 1]), k + after[k]))
                done = max(done, k + after[k])
    return sorted(out)


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, run_words: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` with the passages removed that an earlier document has, and ``n_lines, n_removed``.

    Documents are ordered by id, nulls last. Lines of ``min_words`` words or more that occur in
    several documents make candidates, and so do runs of shorter lines that reach ``run_words``
    together (in scripts without spaces, two letters count as a word): each later document is aligned with the first
    one that has the line, however frequent the line is, so pairs grow with lines and
    not with the square of a group. Every run of lines with such a line that both have is
    deleted from the later one, also where it is repeated or stands in another order.
    Copies of a whole text are emptied but for the first; rows equal in both id and
    text count as one document. A null text stays null. Columns named like the new
    ones are replaced.
    """
    names = ("n_lines", "n_removed")
    docs = docs.drop(*names)
    rank = F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"))
    own = docs.select(rank.alias("rank"), F.unhex(F.md5(F.coalesce(F.col(text_column), F.lit("")))).alias("key"), F.split(text_column, "\n").alias("lines"))
    long = rf"(?:[^\x20\x09-\x0D]+{SPACE}+){{{min_words - 1}}}[^\x20\x09-\x0D]"
    n_words = lambda x: F.size(words(x)) + F.floor(F.length(F.regexp_replace(x, f"[^{UNSPACED}]+", "")) / 2).cast("int")
    coded = own.dropna(subset=["lines"]).select(
        "rank", "key", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"),
        F.transform("lines", lambda x: F.when(x.rlike(long), -1).otherwise(n_words(x))).alias("sizes"),
        F.transform(F.filter("lines", lambda x: x.rlike(long)), lambda x: F.xxhash64(x)).alias("telling"))
    enough = F.aggregate("sizes", F.lit(0).cast("long"), lambda n, x: n + F.greatest(x, F.lit(0))) >= run_words
    find = F.udf(lambda lines, sizes: short_runs(lines, sizes, run_words), "array<struct<hash:bigint,start:int,n:int>>", useArrow=True)
    coded = (coded.withColumn("runs", find(F.when(enough, F.col("lines")), F.when(enough, F.col("sizes"))))
             .withColumn("telling", F.concat("telling", F.col("runs.hash"))))
    texts = stage_table(coded.groupBy("key").agg(F.min("rank").alias("rank"), F.count_distinct("rank").alias("copies"),
                                                 F.first("lines").alias("lines"), F.first("runs").alias("runs"), F.array_distinct(F.first("telling")).alias("telling")), "line-hashes")
    each = texts.select("key", "rank", F.explode("telling").alias("line"))
    first = each.groupBy("line").agg(F.min(F.struct("rank", "key")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    pairs = each.join(first.select("line", F.col("first.key").alias("other")), "line").filter("key != other").groupBy("key", "other").agg(F.collect_set("line").alias("telling"))
    both = (pairs.join(texts.select("key", "lines", "runs"), "key")
            .join(texts.select(F.col("key").alias("other"), F.col("lines").alias("other_lines")), "other"))

    def align(batch):
        for key, a, b, telling, runs in zip(*(batch[c] for c in ("key", "lines", "other_lines", "telling", "runs"))):
            telling = set(telling)
            if found := shared_lines(a, b, telling, {r["start"]: r["n"] for r in runs if r["hash"] in telling}):
                yield key, found

    cut = (map_rows(both.select("key", "lines", "other_lines", "telling", "runs"), "key binary, removed array<int>", align)
           .groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed")))
    known = texts.filter("copies > 1 or size(telling) > 0").select("key", F.col("rank").alias("first_rank"), (F.size("telling") > 0).alias("tells"))
    marked = (docs.withColumn("__key", F.unhex(F.md5(F.coalesce(F.col(text_column), F.lit(""))))).withColumn("__rank", rank)
              .join(known.join(cut, "key", "left").withColumnsRenamed({"key": "__key", "removed": "__removed", "first_rank": "__first", "tells": "__tells"}), "__key", "left"))
    split = F.split(text_column, "\n")
    again = F.coalesce(F.col("__tells") & ~F.col("__rank").eqNullSafe(F.col("__first")), F.lit(False))
    kept = F.when(again, F.when(F.col(text_column).isNotNull(), "")).when(F.col("__removed").isNull(), F.col(text_column)).otherwise(
        F.array_join(F.filter(split, lambda x, i: ~F.array_contains("__removed", i)), "\n"))
    n_lines = F.coalesce(F.size(split), F.lit(0))
    n_lines = F.when(F.col(text_column).isNull(), 0).otherwise(n_lines)
    return marked.select(*(kept.alias(c) if c == text_column else F.col(c) for c in docs.columns), n_lines.alias("n_lines"),
                         F.when(again, n_lines).otherwise(F.coalesce(F.array_size("__removed"), F.lit(0))).alias("n_removed"))
