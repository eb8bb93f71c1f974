"""Packed windows hold every token once, in order, without gaps or padding. The texts are made up."""

import random

from foldline.llm import windows
from foldline.llm.text import tokenizer_file

ODD = ["", None, " ", "x", "a  b   c\n\n d \n", "don't we'LL\x85 ok  x", "<|endoftext|> y  <|endoftext|>", "naïve Жаба 東京 ½²", "ab" * 3000, "\x1c\x00"]


def test_pieces_give_back_every_text(spark):
    from tokenizers import Tokenizer
    rng, encode = random.Random(3), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).encode
    texts = ODD + [" ".join(rng.choice(["the", "of,", "élan", "42", "re-do.\n"]) for _ in range(rng.choice([1, 9, 70, 400]))) for _ in range(150)]
    rows = [(k, t, k) for k, t in enumerate(texts)] + [(None, "no id", 0), (0, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset long")
    packed = windows.pack_windows(docs, tokenizer_file("byte_bpe_50k.json"), size=64, block=16).collect()
    by_doc, by_window = {}, {}
    for r in packed:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_window.setdefault(r["sequence_id"], []).append(r)
    for k, text in enumerate(texts):
        want = b"".join(i.to_bytes(4, "little") for i in [*encode(text or "", add_special_tokens=False).ids, 1])
        pieces = sorted(by_doc[k], key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in pieces) == want * (2 if k == 0 else 1)
        assert {r["doc_tokens"] for r in pieces} == {len(want) // 4}
        if k:
            assert [r["start"] for r in pieces] == [sum(len(p["ids"]) // 4 for p in pieces[:i]) for i in range(len(pieces))]
    assert len(by_doc[None]) == 1
    for own in by_window.values():
        end = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += len(r["ids"]) // 4
        assert end <= 64 and end & (end - 1) == 0
    assert windows.pack_windows(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(4)
    lengths = [rng.randint(1, 99) for _ in range(500)]
    room, plain = [], []
    for k in sorted(range(500), key=lengths.__getitem__, reverse=True):
        fits = [(r, w) for w, r in enumerate(room) if r >= lengths[k]]
        if not fits:
            fits = [(100, len(room))]
            room.append(100)
        room[min(fits)[1]] -= lengths[k]
        plain.append(min(fits)[0])
    got = windows.best_fit_decreasing(lengths, 100)
    assert sorted(k for w in got for k in w) == list(range(500))
    assert sorted(100 - sum(lengths[k] for k in w) for w in got) == sorted(room)
