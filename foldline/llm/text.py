"""Text pieces that several operators share."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters that separate words: ASCII white space.
SPACE = r"[\x20\x09-\x0D]"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column, separators: str = SPACE) -> Column:
    """The non-empty words of a text between runs of ``separators``; null gives no words."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{separators}+"), lambda w: w != "")


def map_rows(df: DataFrame, schema: str, rows: Callable[[dict], Iterator[tuple]]) -> DataFrame:
    """Apply ``rows`` to each Arrow batch (a dict of Python lists); it yields output tuples."""
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    names = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            found = list(rows(batch.to_pydict()))
            columns = list(zip(*found)) if found else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, names)], schema=names)

    return df.mapInArrow(run, schema)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordIds(dict):
    """Token ids of white-space separated chunks, each encoded once and then looked up.

    The vocabulary drops white space and never joins characters across it, so a
    text's ids are its chunks' ids in order. A value holds little-endian unsigned
    32-bit ids. Plain words go straight to the merge rules; chunks of any other
    kind take the tokenizer's full path.
    """

    simple = re.compile(r"([^\W\d_]+)([.,;:!?#*$%&|]*)")

    def __init__(self, path: str, keep: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.keep = Tokenizer.from_file(path), keep
        self.merge, self.letters = self.tokenizer.model.tokenize, _byte_letters()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.keep:
            self.clear()
        if (m := self.simple.fullmatch(chunk)) and m[1].isalpha() and "Σ" not in chunk and unicodedata.is_normalized("NFC", chunk):
            ids = [t.id for part in m.groups() if part for t in self.merge(self.spelled(part.lower()))]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        out = self[chunk] = b"".join(i.to_bytes(4, "little") for i in ids)
        return out

    def spelled(self, part: str) -> str:
        return part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").split()))


_LOADED: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """One :class:`WordIds` for each file in a Python process."""
    if path not in _LOADED:
        _LOADED[path] = WordIds(path)
    return _LOADED[path]


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def match_spans(text: Column, pattern: Column | str) -> Column:
    """All matches of a pattern as ``array<struct<start int, end int, match string>>``.

    Matches are leftmost and do not overlap; positions are code points from 0, ends
    exclusive. A pattern must not match the empty string.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("match"))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(s, p):
        start = s["at"] + F.length(p["gap"])
        end = start + F.length(p["match"])
        full = F.size(s["spans"]) >= 256  # appending copies an array, so spans go to the long one in blocks
        return F.struct(end.alias("at"), F.concat(F.when(full, none).otherwise(s["spans"]), F.array(F.struct(start.alias("start"), end.alias("end"), p["match"].alias("match")))).alias("spans"),
                        F.when(full, F.concat(s["blocks"], F.array(s["spans"]))).otherwise(s["blocks"]).alias("blocks"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"), F.array().cast("array<array<struct<start:int,end:int,match:string>>>").alias("blocks"))
    return F.aggregate(parts, begin, add, lambda s: F.flatten(F.concat(s["blocks"], F.array(s["spans"]))))
