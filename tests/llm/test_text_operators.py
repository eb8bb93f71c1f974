"""Text operators against brute force, on small rows made up for the tests.

They hold nulls, empty texts, repeated rows, very short and long texts; the
personal data in them is invented.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from foldline.llm import attention, contamination, language, lines, packing, private, quality, repeats, sharding, simhash
from foldline.llm.text import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, score double, key string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    word = ["the", "of", "and", "Ver", "ßen", "élan", "thon", "re,", "an.", "ción", "x#", "42"]
    text = lambda n: " ".join(rng.choice(word) + rng.choice(["", rng.choice(word)]) for _ in range(n))
    base, passage = text(150), text(90)
    made = [text(rng.choice([3, 12, 60, 300])) + rng.choice([" ", "\n"]) + text(9) for _ in range(40)]
    made += [base, base, base + " more", passage + "\n" + text(30), text(40) + "\n" + passage, "ab" * 500, None, "", " \n ", "x", text(3000)]
    made += ["write to ann.b@mail.example.com or +1 (212) 555-0187, host 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111 and 4111 1111 1111 1112"]
    out = [(i, t, "en" if i % 2 else None, 0.5, "k") for i, t in enumerate(made)]
    return out + [out[40], (None, base, "en", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _same(df, want):
    assert Counter(map(tuple, df.collect())) == Counter(want)


def test_fingerprints_link_as_in_all_pairs(docs, rows):
    prints = [simhash.simhash(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    _same(simhash.near_duplicates(docs), [(r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group)])
    assert simhash.keep_one_of_each(docs).count() == len(least)


def test_pieces_and_their_places(docs, rows):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(tokenizer_file()).encode
    want = []
    for r in rows:
        ids = [*encode(r[1] or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 64):
            part = ids[k:k + 64]
            want.append((r[0], k // 64, k, len(part), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))))
    packed = packing.pack(packing.token_pieces(docs, tokenizer_file(), size=64), size=64)
    _same(packed.select("doc_id", "piece", "start", "length", "ids_crc32"), want)
    held: dict = {}
    for r in sorted(packed.collect(), key=lambda r: r["offset"]):
        assert held.get(r["sequence_id"], 0) == r["offset"]
        held[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(held.values()) <= 64


def test_plan_is_close_to_the_bound():
    rng = random.Random(1)
    counts = Counter(min(2048, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(50_000))
    plan = packing.plan_sequences(dict(counts), 2048)
    used: Counter = Counter()
    for times, content in plan:
        assert sum(n * c for n, c in content) <= 2048
        for n, c in content:
            used[n] += times * c
    assert used == counts
    assert sum(t for t, _ in plan) <= 1.01 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_repeated_bytes(docs, rows):
    size, texts = 60, [(r[1] or "").encode() for r in rows]
    seen = Counter(t[p:p + size] for t in texts for p in range(len(t) - size + 1))
    want = []
    for r, t in zip(rows, texts):
        gone = {q for p in range(len(t) - size + 1) if seen[t[p:p + size]] > 1 for q in range(p, p + size)}
        want.append((r[0], len(t), len(gone), sum(q - 1 not in gone for q in gone), bytes(b for q, b in enumerate(t) if q not in gone)))
    got = [(*r[:4], bytes(r[4])) for r in repeats.repeated_bytes(docs, size).collect()]
    assert Counter(got) == Counter(want)


def test_benchmark_hits(spark, docs, rows):
    items = [("1", rows[44][1]), ("2", "Ver thon"), ("3", None), ("4", " ... "), (None, rows[3][1])]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    grams: dict = {}
    for i, t in items:
        w = find(t)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            grams.setdefault(tuple(w[k:k + n]), set()).add(i or "")
    want = []
    for r in rows:
        w, hit, found = find(r[1]), set(), set()
        for n in {len(g) for g in grams}:
            for k in range(len(w) - n + 1):
                if g := grams.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    found |= g
        want.append((r[0], len(w), len(hit), len(found)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    _same(contamination.benchmark_hits(docs, benchmark).select("doc_id", "n_words", "n_hit", "n_items"), want)


def test_private_spans(docs, rows):
    found = {r["doc_id"]: [(private.KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"] if s["base"]] for r in private.find_private(docs).collect()}
    text = rows[51][1]
    at = lambda kind, part, t: (kind, t.index(part), t.index(part) + len(part))
    assert found[51] == [at("email", "ann.b@mail.example.com", text), at("phone", "+1 (212) 555-0187", text), at("ip", "10.0.0.255", text)]
    assert found[52] == [at("card", "4111 1111 1111 1111", rows[52][1])]  # the other one fails its checksum
    assert found[None] == []


def test_votes_decide_about_loosely_written_spans(spark):
    """All addresses and numbers are invented."""
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choice("23456789") for _ in range(n))
    exact = [f"mail ann{digits(3)}@mail.example.com or call +1 {digits(3)} 555 {digits(4)}, host 10.{digits(2)}.0.1" for _ in range(60)]
    broken = [f"version {k}.999.{k}.{k} and order +99 {digits(4)}" for k in range(30)]
    loose = {"phone (212) 555-0187": True, "see 212-555-0187": True, "tel 212.555.0187": True, "write to ann [at] mail [dot] com": True, "ann (at) mail.org": True,
             "order 123 456 7890": False, "between 100 150 2000": False, "item 011-111-2222": False, "version b (at) 3.7": False}
    texts = [*exact, *broken, *loose]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r["doc_id"]]: r["spans"] for r in private.find_private(docs).collect()}
    assert {t: len(found[t]) == 1 and not found[t][0]["base"] for t in loose} == loose
    assert all([private.KINDS[s["kind"]] for s in found[t] if s["base"]] == ["email", "phone", "ip"] for t in exact)


def test_shards_are_even_and_lose_nothing(docs, rows):
    from pyspark.sql import functions as F
    out = sharding.reshard(docs, F.pmod(F.col("doc_id"), F.lit(3)), 3, shards=4).collect()
    assert Counter((r["doc_id"], r["text"]) for r in out) == Counter(r[:2] for r in rows)
    slots: dict = {}
    for r in out:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_flow_moves_only_what_must_move():
    import numpy as np
    flow = sharding.cheapest_flow([90, 10, 20], [40, 40, 40], 1.0 - np.eye(3))
    assert flow.sum(axis=1).tolist() == [90, 10, 20] and flow.sum() - np.trace(flow) == 50


def test_languages(spark):
    rng = random.Random(2)
    words = {"en": ["the", "thing", "whether", "with"], "de": ["schon", "zwischen", "nicht", "auch"]}
    say = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(60))
    train = spark.createDataFrame([(say(x), x) for x in words for _ in range(20)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.train_languages(train)
    asked = [(say("en"), "en"), (say("de"), "de"), (None, "und"), ("12 .", "und"), ("", "und")]
    got = language.detect_languages(spark.createDataFrame(asked, "text string, want string"), *model).collect()
    assert all(r["lang_pred"] == r["want"] for r in got)
    assert sorted(language.identify(say("en") + " " + say("de"), *model)[2]) == ["de", "en"]
    assert language.identify(" ".join(say("en") for _ in range(99)) + " " + say("de"), *model)[2] == ["en", "de"]  # a hundredth of the text


def test_quality_counts_and_cutoffs(spark, docs, rows):
    def count(t):
        w, seen, again = re.findall(r"[^\x20\x09-\x0D]+", t or ""), set(), 0
        for x in (t or "").split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", x):
                again += x in seen
                seen.add(x)
        grams = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        twice = {q for k in range(len(w) - 7) if grams[tuple(w[k:k + 8])] > 1 for q in range(k, k + 8)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), again, len(twice)
    labels = spark.createDataFrame([(1, 1), (None, 1), (2, None)], "doc_id long, quality int")
    out = quality.judge_quality(docs, labels)
    _same(out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), [(r[0], *count(r[1])) for r in rows])
    assert out.filter("kept and base_failed").count() == 0
    assert quality.select_cutoffs({0: 100}, 0.01, 0.05) is None  # too few to be sure
    assert quality.select_cutoffs({0: 9_000, 50: 10}, 0.01, 0.05) == 0


def test_a_small_stratum_gets_a_cutoff_that_spares_good_documents(spark):
    clean = " ".join(f"w{k}" for k in range(60))
    signs = " ".join(f"#{k}" for k in range(40))
    rows = [(k, clean + " #" * (k % 3), "fr") for k in range(240)] + [(900, f"{clean} {signs}", "fr"), (901, f"{clean} {signs}", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = quality.judge_quality(docs, docs.filter("doc_id < 240").selectExpr("doc_id", "1 quality")).filter("kept")
    assert {r["doc_id"] for r in kept.collect()} == {*range(240), 901}  # nothing is certain about the other language


def test_good_documents_with_extreme_values_stay(spark):
    text = " ".join(f"{k:0120d}" for k in range(30))
    docs = spark.createDataFrame([(i, text, "th") for i in range(40)], "doc_id long, text string, lang string")
    assert quality.judge_quality(docs, docs.selectExpr("doc_id", "1 quality"), most_rejected=0.5).filter("kept").count() == 40


def test_lines_of_earlier_documents_go(spark):
    shared = "one two three four five\nsix seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"first own line of this text\n{shared}"), (2, f"{shared}\nother words that stay right here"), (3, "one line here"),
                                  (4, "one line here"), (5, None), (None, shared)], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {1: (f"first own line of this text\n{shared}", 3, 0), 2: ("other words that stay right here", 3, 2), 3: ("one line here", 1, 0),
                   4: ("one line here", 1, 0), 5: (None, 0, 0), None: ("", 2, 2)}


def test_passages_of_short_lines_go(spark):
    verse, signs = "\n".join(f"a short line{k}" for k in range(6)), "\n".join(chr(0x4E00 + k) * 8 for k in range(5))
    own = "these words are only in this text"
    docs = spark.createDataFrame([(1, verse), (2, f"{own}\n{verse}"), (3, verse), (4, signs), (5, f"{signs}\n{own} too"), (6, "a short line1\nand no more")],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {1: verse, 2: own, 3: "", 4: signs, 5: f"{own} too", 6: "a short line1\nand no more"}
    assert [r[1:] for r in lines.short_runs([1, 2, 3, 4, 5, 6], [2, 0, 3, -1, 4, 5], 5)] == [(0, 3), (4, 2), (5, 1)]


def test_repeated_and_moved_lines_go():
    assert lines.shared_lines([1, 7, 1, 8], [1, 5, 1, 6], {1}) == [0, 2]  # twice in both
    assert lines.shared_lines([1, 2, 7, 1, 2, 3], [9, 1, 2, 3], {1}) == [0, 1, 3, 4, 5]  # twice in the later one
    assert lines.shared_lines([3, 4, 7, 1, 2], [1, 2, 8, 3, 4], {1, 3}) == [0, 1, 3, 4]  # in another order
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 14))] for _ in "ab")
        telling = {0, 1} & set(b)
        runs = {tuple(b[j:k]) for j in range(len(b)) for k in range(j + 1, len(b) + 1)}
        shared = {q for j in range(len(a)) for k in range(j + 1, len(a) + 1) if telling & set(a[j:k]) and tuple(a[j:k]) in runs for q in range(j, k)}
        got = set(lines.shared_lines(a, b, telling))
        assert {k for k, x in enumerate(a) if x in telling} <= got <= shared
        assert lines.run_lengths(a, b) == [max((n for n in range(1, k + 2) if tuple(a[k + 1 - n:k + 1]) in runs), default=0) for k in range(len(a))]


def test_scores_are_probabilities(docs, rows):
    from pyspark.sql import functions as F
    got = attention.score_texts(docs.withColumn("held_out", F.col("doc_id") % 5 == 0), tokenizer_file()).collect()
    assert len(got) == len(rows)
    assert all(r["score"] < 0 and r["base_score"] < 0 and r["n_known"] <= r["n_tokens"] for r in got)


def test_attention_model_beats_word_frequencies(spark):
    """Held-out texts of two made-up languages: the words before tell which words can follow."""
    from pyspark.sql import functions as F
    rng = random.Random(3)
    made = [(i, " ".join(f"{'ab'[i % 2]}{rng.choice('cdefgh')}{rng.choice('klmnop')}" for _ in range(80)), "ab"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string").withColumn("held_out", F.col("doc_id") % 7 < 2)
    score, base = attention.score_texts(docs, tokenizer_file(), group_column="lang").filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.9 * base


def test_attention_learns_from_later_words(spark):
    """Texts made up so that only words after the first 32 follow a rule."""
    from pyspark.sql import functions as F
    rng = random.Random(6)
    made = [(i, " ".join([*(rng.choice("abcdefgh") for _ in range(32)), *["x", "y", "z"] * 32])) for i in range(300)]
    docs = spark.createDataFrame(made, "doc_id long, text string").withColumn("held_out", F.col("doc_id") % 5 == 0)
    score, n = attention.score_texts(docs, tokenizer_file()).filter("held_out").agg(F.sum("score"), F.sum("n_tokens")).first()
    assert score / n > -0.35


def test_training_windows_hold_each_token_once():
    lexicon = attention.Lexicon([b"a", b"b"], [9, 5], [0, 1], [0, 0], 1, 1)
    texts = [b"", b"a b", b"a " * 31, b"b a " * 16, b"a b c " * 70]
    rows = attention.training_windows(lexicon, texts)
    assert [x for x in rows[:, 1:].ravel().tolist() if x >= 0] == [x for t in texts for x in lexicon.read(t.split())]


def test_windows_score_each_token_once():
    import numpy as np
    lengths = np.array([1, 4, 5, 32, 33, 200])
    text, start, skip = attention.windows(lengths)
    seen: Counter = Counter()
    ends = np.cumsum(lengths)
    for t, s, k in zip(text, start, skip):
        seen.update(range(s + k, min(s + attention.WINDOW, ends[t])))
    assert seen == Counter(range(ends[-1]))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert packing.pack(packing.token_pieces(none, tokenizer_file())).count() == 0
    assert repeats.repeated_bytes(none).count() == 0
    assert contamination.benchmark_hits(none, none.select("doc_id", "text"), item_column="doc_id").count() == 0
    assert private.find_private(none).count() == 0
    assert language.detect_languages(none, *language.train_languages(none)).count() == 0
    assert quality.judge_quality(none, none.selectExpr("doc_id", "1 quality")).count() == 0
    assert lines.drop_repeated_lines(none).count() == 0
    from pyspark.sql import functions as F
    assert sharding.reshard(none, F.lit(0), 1).count() == 0
    assert attention.score_texts(none.withColumn("held_out", F.lit(False)), tokenizer_file()).count() == 0
