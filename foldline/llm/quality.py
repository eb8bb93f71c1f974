"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject."""

from __future__ import annotations

from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.llm.text import SPACE, words
from foldline.sources.sinks import stage_table

WINDOW = 8
#: What speaks against a text, each in hundredths: symbols, repeated lines, repeated words, and words of over eight letters on average.
RULES = {
    "symbols": "100 * n_symbols / greatest(n_words, 1)",
    "repeated_lines": "100 * n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "100 * n_repeat_words / greatest(n_words, 1)",
    "long_words": "greatest(10 * word_chars / greatest(n_words, 1) - 80, 0)",
}
#: Larger sums count as this one, both where cutoffs are certified and where they are applied.
MOST = 1000


def faults() -> Column:
    """The sum of all rules. One number for each text needs one test for each stratum, so small strata get a cutoff too."""
    return F.least(sum((F.floor(F.expr(rule)) for rule in RULES.values()), F.lit(0)), F.lit(MOST))


def _repeated_words(found: Column, hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from one hash for each window start."""
    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
        F.aggregate(
            F.array_sort(F.transform(F.filter(F.transform(F.arrays_zip(
                pairs.alias("now"),
                F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.slice(pairs, 1, F.size(pairs) - 1)).alias("before"),
                F.concat(F.slice(pairs, 2, F.size(pairs)), F.array(F.lit(None).cast("struct<h:bigint,i:int>"))).alias("after")),
                lambda p: F.struct(p["now"]["i"].alias("i"), (F.coalesce(p["now"]["h"] == p["before"]["h"], F.lit(False))
                                                            | F.coalesce(p["now"]["h"] == p["after"]["h"], F.lit(False))).alias("again"))),
                lambda p: p["again"]), lambda p: p["i"])),
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n"), (i + WINDOW).alias("end")),
            lambda s: s["n"]))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """Counts of each text: words, their characters, symbols, lines, repeated lines and repeated words.

    A null text counts like an empty one. Repeated rows stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(stratum_column).cast("string").alias("stratum"), F.col(text_column).alias("text"))
    split = own.select("doc_id", "stratum", words(F.col("text")).alias("words"),
                       F.length(F.regexp_replace(text, f"{SPACE}+", "")).cast("long").alias("word_chars"),
                       (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                       F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    hashed = split.withColumn("hashes", F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    return hashed.select(
        "doc_id", "stratum", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("hashes")).cast("long").alias("n_repeat_words"))


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """The exact binomial probability of at most ``k`` hits among ``n``."""
    return min(1.0, sum(exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p)) for i in range(k + 1)))


def select_cutoffs(values: dict[int, int], most_rejected: float, doubt: float) -> int | None:
    """The lowest cutoff that rejects at most a share ``most_rejected`` of good documents, but for a chance of ``doubt``.

    ``values`` counts labelled good documents by value. Cutoffs are tested from the
    loosest on, and the first that fails ends the search, which keeps the chance
    for the whole series of tests.
    """
    n, above, found = sum(values.values()), 0, None
    for cutoff in sorted(values, reverse=True):
        if chance_of_at_most(above, n, most_rejected) > doubt:
            break
        found = cutoff
        above += values[cutoff]
    return found


def certified_cutoffs(measured: DataFrame, labels: DataFrame, most_rejected: float = 0.02, doubt: float = 0.05) -> list[tuple]:
    """``(stratum, cutoff)`` for every stratum with labelled good documents; null where none is certain.

    ``most_rejected`` bounds the share of good documents that a stratum's cutoff rejects.
    ``doubt``, the chance that any of them rejects more, is shared out among the strata.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()
    values = measured.filter("n_words > 0").join(good, "doc_id", "left_semi").groupBy("stratum", faults().alias("faults")).count()
    counts: dict[str | None, dict[int, int]] = {}
    for r in values.collect():  # at most 1,001 values for each stratum
        counts.setdefault(r["stratum"], {})[r["faults"]] = r["count"]
    return [(s, select_cutoffs(counts[s], most_rejected, doubt / len(counts))) for s in sorted(counts, key=str)]


def judge_quality(docs: DataFrame, labels: DataFrame, most_rejected: float = 0.02, doubt: float = 0.05, **columns) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    A document of under 20 words, or with over 30 % of its words in repeated windows,
    fails the base rules. Others are kept unless a certified cutoff of their stratum
    rejects them; strata without enough labels reject nothing. ``columns`` name the
    id, text and stratum columns as in :func:`measure`.
    """
    measured = stage_table(measure(docs, **columns), "quality-counts")
    cutoffs = docs.sparkSession.createDataFrame(certified_cutoffs(measured, labels, most_rejected, doubt), "cut_stratum string, cutoff long")
    rejected = F.coalesce(faults() > F.col("cutoff"), F.lit(False))
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return (measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("cut_stratum")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~rejected).alias("kept")))
