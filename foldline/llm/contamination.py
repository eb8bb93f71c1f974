"""Benchmark passages inside training documents, found by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.llm.text import lower_ascii, match_spans, words
from foldline.sources.sinks import stage_table

#: Everything but digits, letters and non-ASCII characters separates words here.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def _grams(found: str, k: int) -> Column:
    """A hash of each run of ``k`` words."""
    starts = F.when(F.size(found) >= k, F.sequence(F.lit(1), F.size(found) - k + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, k)))


def _winnow(grams: Column, window: int) -> Column:
    """The distinct minima of all runs of ``window`` hashes; fewer hashes give none."""
    starts = F.when(F.size(grams) >= window, F.sequence(F.lit(1), F.size(grams) - window + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(grams, i, window))))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text_md5, n_words, n_hit, n_items, items, hits``.

    A word is hit if it lies in ``span`` consecutive words that a benchmark item has
    too; an item with fewer words must occur whole. ``items`` lists the ids of
    those items as sorted strings, ``hits`` the stretches of hit words (from 0, ends
    exclusive). Texts and items keep the least ``gram``-word hash of every
    ``span - gram + 1`` in a row, so each long enough common span shares a hash; hits
    are then extended word by word. Null and wordless texts have no hits, null item
    ids count as empty strings, and repeated rows stay.
    """
    window = span - gram + 1
    items = stage_table(benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
                                         words(lower_ascii(F.col(item_text_column)), SEPARATORS).alias("item_words"))
                        .filter(F.size("item_words") > 0).distinct(), "benchmark-words")
    short = sorted(r[0] for r in items.filter(F.size("item_words") < span).select(F.size("item_words")).distinct().collect())  # under `span` lengths
    long_marks = (items.filter(F.size("item_words") >= span).withColumn("grams", _grams("item_words", gram))
                  .withColumn("marks", _winnow(F.col("grams"), window))
                  .select("item", "item_words", F.posexplode("grams").alias("place", "mark"), "marks")
                  .filter(F.array_contains("marks", F.col("mark"))).drop("marks"))
    marks = stage_table(long_marks.unionByName(
        items.filter(F.size("item_words") < span).select("item", "item_words", F.lit(0).alias("place"), F.xxhash64("item_words").alias("mark"))), "benchmark-marks")

    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    split = own.select("doc_id", key.alias("key"), words(lower_ascii(F.col("text")), SEPARATORS).alias("words"))
    hashed = split.withColumn("grams", _grams("words", gram))
    seen = stage_table(hashed.select("doc_id", "key", F.size("words").cast("long").alias("n_words"),
                                     F.concat(_winnow(F.col("grams"), window), *(_grams("words", k) for k in short)).alias("marks")), "document-marks")
    suspects = stage_table(seen.select("key", F.explode("marks").alias("mark")).join(marks.select("mark").distinct(), "mark", "left_semi")
                           .select("key").distinct(), "suspects")
    texts = (own.select(key.alias("key"), "text").join(suspects, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
             .select("key", words(lower_ascii(F.col("text")), SEPARATORS).alias("words")))
    lines = stage_table(texts, "suspect-words")
    every = lines.select("key", F.posexplode(_grams("words", gram)).alias("at", "mark"))
    for k in short:
        every = every.unionByName(lines.select("key", F.posexplode(_grams("words", k)).alias("at", "mark")))
    diagonals = (every.join(marks, "mark").select("key", "item", "item_words", (F.col("at") - F.col("place")).alias("shift")).distinct())
    first, last = F.greatest(F.lit(1), 1 - F.col("shift")), F.least(F.size("item_words"), F.size("words") - F.col("shift"))
    same = F.array_join(F.transform(F.sequence("first", "last"), lambda p: F.when(
        F.element_at("item_words", p) == F.element_at("words", p + F.col("shift")), "1").otherwise("0")), "")
    runs = (diagonals.join(lines, "key").withColumns({"first": first, "last": last}).withColumn("same", same)
            .withColumn("run", F.explode(match_spans(F.col("same"), F.concat(F.lit("1{"), F.least(F.lit(span), F.size("item_words")).cast("string"), F.lit(",}")))))
            .select("key", "item", (F.col("run.start") + F.col("first") + F.col("shift") - 1).alias("start"),
                    (F.col("run.end") + F.col("first") + F.col("shift") - 1).alias("end")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), none,
        lambda done, x: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x))))
    found = runs.groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"), merged.alias("hits"))
    return seen.select("doc_id", "key", "n_words").join(found, "key", "left").select(
        "doc_id", F.col("key").alias("text_md5"), "n_words", F.coalesce(F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]), F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("hits", none).alias("hits"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose texts have no hit; ``options`` as in :func:`benchmark_hits`."""
    bad = benchmark_hits(docs, benchmark, text_column=text_column, **options).filter("n_hit > 0").select(F.col("text_md5").alias("__bad")).distinct()
    return docs.join(bad, F.unhex(F.md5(F.coalesce(F.col(text_column), F.lit("")))) == F.col("__bad"), "left_anti")
