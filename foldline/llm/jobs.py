"""The text operators, applied to the ``documents``, ``benchmark`` and ``labels`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.llm import attention, contamination, filter_audit, language, lines, packing, private, quality, repeats, sharding, simhash, windows
from foldline.llm.text import tokenizer_file
from foldline.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, as text, modulo ``folds``; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return packing.pack(packing.token_pieces(docs, tokenizer_file()))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def reshard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents stored by source, moved into 24 shards of nearly equal bytes."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    by_source = F.pmod(F.xxhash64("source"), F.lit(20))
    return sharding.reshard(docs, by_source, 20).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document, learned from two folds in three."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    model = language.train_languages(docs.filter(_fold(3) != 1))
    return language.detect_languages(docs.select("doc_id", "text", (_fold(3) == 1).alias("held_out")), *model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_set")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether the rules keep it."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"]),
                                 read_table(spark, tables_dir, "labels", ["doc_id", "quality"]))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document occur in runs of ten in benchmark items."""
    hits = contamination.benchmark_hits(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                                        read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
    return hits.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once every string of 400 bytes that occurs twice is gone."""
    cut = repeats.repeated_bytes(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in each document."""
    found = private.find_private(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))

    def listed(spans: Column) -> Column:
        kind = F.array(*map(F.lit, private.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kind, s["kind"] + 1), s["start"], s["end"])), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *(counted(k).alias(f"n_{name}") for k, name in enumerate(private.KINDS)),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages that an earlier one has."""
    return lines.drop_repeated_lines(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under an attention model and under word frequencies, learned from six folds in seven."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    return attention.score_texts(docs.withColumn("held_out", _fold(7) == 2), tokenizer_file(), group_column="lang")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language, together and alone, in every order."""
    failures = filter_audit.text_failures(read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"]))
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality", "toxic"]).filter("doc_id is not null")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(failures.join(marks, "doc_id", "left"), "part", "ABCDE", ["good", "toxic"])


def fill_training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into windows of 2,048 byte-level tokens without padding, cut as seldom as that allows."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return windows.pack_windows(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
