"""Spelling variants against all pairs of words. The words are made up."""

import random
from collections import Counter

import pytest

from foldline.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    rng, out = random.Random(8), Counter()
    for _ in range(150):
        word = "".join(rng.choice("abcdé") for _ in range(rng.randint(6, 9)))
        out[word] += rng.choice([5, 40, 300, 2000])
        for _ in range(4):
            k = rng.randrange(len(word))
            out[word[:k] + rng.choice(["", "a", "ÿ", word[k] * 2]) + word[k + 1:]] += rng.choice([4, 5, 9, 50])
    for k in range(40):  # the same letters in every order
        out["".join(rng.sample("aaabbbcc", 8))] += 6
    return out


def plain(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, rows = {}, {}
    for w, n in words.items():
        own = [(-m, v) for v, m in words.items() if near(w, v)]
        best = min(own, default=None)
        form[w] = best[1] if best and -best[0] >= 5 * n else None
        rows[w] = [form[w], None, n, len(own), -best[0] if form[w] else None]
    for w, row in rows.items():
        root = w
        while form[root]:
            root = form[root]
        row[1] = root
    return {(w, *row) for w, row in rows.items()}


def test_variants_equal_all_pairs(spark, counts):
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "12 x"]
    rows = [(t.upper() if t and k % 2 and t.isascii() else t, k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, n long")
    got = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in got} == plain(counts) and len(got) == len(plain(counts))
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_small_cells_lose_no_pair(spark, counts):
    words = spark.createDataFrame(sorted(counts.items()), "word string, n long")
    want = {(a, b, m) for a in counts for b, m in counts.items() if near(a, b)}
    for cell, sample in ((10, 10_000), (40, 90), (10_000, 10_000)):
        got = spelling.near_words(words, cell=cell, sample=sample).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
