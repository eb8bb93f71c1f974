"""Filling training windows with documents by best-fit decreasing.

Every task packs its own documents, a bounded block at a time, so nothing is shuffled
and no plan is shared. Documents are cut only where a window would otherwise stay partly
empty. A window whose length is a power of two needs no padding, so what is left at the
end of a task goes into such windows.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldline.llm.text import _byte_letters

#: White space as Unicode defines it.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Byte-level vocabularies never merge across these chunks of a text: a plain word before a
#: sign or blank, what else has no blank in it, or blanks.
CHUNK = (rf" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-&(-/:-@{BLANK}]|\Z)|"
         rf" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")


class OpenWindows:
    """Open windows by the room they have left, in a segment tree over all rooms."""

    def __init__(self, size: int):
        self.size, self.leaves = size, 1 << size.bit_length()
        self.held = [0] * (2 * self.leaves)  # windows below each node
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.held[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least room that still holds ``length``: its number and room."""
        node = length + self.leaves
        if not self.held[node]:
            while node > 1 and (node & 1 or not self.held[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.held[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """The positions in ``lengths`` that share each window, longest first."""
    windows: list[list[int]] = []
    free = OpenWindows(size)
    for k in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        window, room = free.take_tightest(lengths[k]) or (len(windows), size)
        if window == len(windows):
            windows.append([])
        windows[window].append(k)
        if room > lengths[k]:
            free.put(window, room - lengths[k])
    return windows


def fill_windows(pieces: list[tuple], size: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Full windows, and the pieces left over, which hold less than one window.

    A piece is ``(key, start, ids, total)`` with four bytes for each id. Best fit decides who
    shares a window. The emptiest windows are then taken apart, and their pieces are cut
    to fill what room the others have.
    """
    lengths = [len(p[2]) // 4 for p in pieces]
    windows = best_fit_decreasing(lengths, size)
    windows.sort(key=lambda w: -sum(lengths[k] for k in w))
    full = sum(lengths) // size
    spare = sorted((pieces[k] for w in windows[full:] for k in w), key=lambda p: -len(p[2]))
    done = []
    for window in windows[:full]:
        own = [pieces[k] for k in window]
        own += _cut(spare, size - sum(lengths[k] for k in window))
        done.append(own)
    return done, spare


def _cut(spare: list[tuple], room: int) -> list[tuple]:
    """Take exactly ``room`` ids off the end of the list ``spare``, cutting the last piece if need be."""
    out = []
    while room:
        key, start, ids, total = spare.pop()
        if len(ids) > 4 * room:
            spare.append((key, start + room, ids[4 * room:], total))
            ids = ids[:4 * room]
        out.append((key, start, ids, total))
        room -= len(ids) // 4
    return out


def powers_of_two(rest: list[tuple]) -> list[list[tuple]]:
    """Windows whose lengths are different powers of two, for pieces that fill no whole window."""
    tokens = sum(len(p[2]) // 4 for p in rest)
    return [_cut(rest, 1 << k) for k in reversed(range(tokens.bit_length())) if tokens >> k & 1]


def byte_level_encoder(path: str, keep: int = 400_000) -> Callable[[str], bytes]:
    """Little-endian unsigned 32-bit ids of a text under a byte-level vocabulary.

    Each distinct chunk is encoded once and looked up from then on. Texts that hold a
    special token take the tokenizer's own way.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    chunks, merge, letters = re.compile(CHUNK).findall, tokenizer.model.tokenize, _byte_letters()

    def ids(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    class Known(dict):
        def __missing__(self, chunk: str) -> bytes:
            if len(self) >= keep:
                self.clear()
            if chunk.removeprefix(" ").isalpha():  # one word: straight to the merge rules
                out = array("I", [t.id for t in merge("".join(map(letters.__getitem__, chunk.encode())))]).tobytes()
            else:
                out = ids(chunk)
            self[chunk] = out
            return out

    known = Known()

    def encode(text: str) -> bytes:
        if any(s in text for s in special):
            return ids(text)
        return b"".join(map(known.__getitem__, chunks(text)))

    return encode


def pack_windows(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, block: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, start, ids, doc_tokens, sequence_id, offset`` for each piece of each document.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``start`` counts the document's ids
    before them and ``doc_tokens`` all its ids, with the end id. Longer documents first
    fill windows of their own; what is left of them is packed with the others, ``block``
    windows' worth at a time. A null or empty text is the end id alone. Repeated rows are
    packed each for itself, null ids stay null, other columns are left out, and an empty
    table gives no rows. Sequence numbers start at a multiple of 2**33 for each task.
    """
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = f"doc_id {own.schema['doc_id'].dataType.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    fields = to_arrow_schema(StructType.fromDDL(schema))
    end = end_id.to_bytes(4, "little")

    def windows(batches) -> Iterator[list[tuple]]:
        encode, waiting, tokens = byte_level_encoder(tokenizer), [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                whole = total - total % size
                for at in range(0, whole, size):
                    yield [(key, at, ids[4 * at:4 * (at + size)], total)]
                if whole < total:
                    waiting.append((key, whole, ids[4 * whole:], total))
                    tokens += total - whole
                if tokens >= block * size:
                    done, waiting = fill_windows(waiting, size)
                    yield from done
                    tokens %= size
        done, waiting = fill_windows(waiting, size)
        yield from done
        yield from powers_of_two(waiting)

    def run(batches):
        number, rows = TaskContext.get().partitionId() << 33, []
        for window in windows(batches):
            offset = 0
            for key, start, ids, total in window:
                rows.append((key, start, ids, total, number, offset))
                offset += len(ids) // 4
            number += 1
            if len(rows) >= 2000:
                yield _batch(rows, fields)
                rows = []
        if rows:
            yield _batch(rows, fields)

    return own.mapInArrow(run, schema)


def _batch(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)
