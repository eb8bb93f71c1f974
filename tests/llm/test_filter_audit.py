"""The packed counters against a plain replay of every order. The texts are made up."""

from collections import Counter
from itertools import permutations

from foldline.llm import filter_audit

LONG = " ".join(f"w{k}" for k in range(250))
TEXTS = [LONG, LONG, LONG + " #", "short", "short", None, "", "a " * 300, "A B C", " ".join(["Ab", "cd"] * 150), "x | y", LONG.upper(), LONG]


def test_counts_equal_a_replay(spark):
    rows = [(k, t, ["en", "de", None][k % 3], k % 2 == 0 if k % 5 else None) for k, t in enumerate(TEXTS)]
    rows += [rows[3], (None, "short", "", None), (None, None, None, None), (20, LONG, "en", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    fails = []
    for i, text, lang, good in rows:
        t = text or ""
        w = t.split()
        fails.append((lang or "", bool(good), {
            "A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t),
            "D": any(c in "#$%&*|" for c in t), "E": i is not None and any(j is not None and j < i and (u or "") == t for j, u, *_ in rows)}))
    want, total = Counter(), Counter()
    for part, good, own in fails:
        for order in permutations("ABCDE"):
            alive, name = True, "".join(order)
            for k, f in enumerate(order, 1):
                gone = alive and own[f]
                want[part, name, k, "redundant"] += own[f] and not alive
                alive = alive and not own[f]
                want[part, name, k, "kept"] += alive
                want[part, name, k, "removed"] += gone
                want[part, name, k, "good_lost"] += gone and good
                want[part, name, k, "unique_fails"] += own[f] and sum(own.values()) == 1
                total[part, f] += gone
    flagged = filter_audit.text_failures(docs).join(docs.select("doc_id", "good").distinct(), "doc_id", "left")
    got = filter_audit.audit_filters(flagged, "part", "ABCDE", ["good"]).collect()
    assert len(got) == 600 * len({p for p, *_ in fails})
    for r in got:
        at = (r["part"], r["filter_order"], r["step"])
        counted = ["kept", "removed", "redundant", "unique_fails", "good_lost"]
        assert [r[c] for c in counted] == [want[(*at, c)] for c in counted]
        assert r["shapley"] == total[r["part"], r["filter_order"][r["step"] - 1]]
    assert filter_audit.audit_filters(flagged.limit(0), "part", "ABCDE", ["good"]).count() == 0


def test_fields_hold_very_large_sums():
    many = 2**62
    total = many * filter_audit.step_outcomes([True, True], [True]) + many * filter_audit.step_outcomes([False, True], [False])
    sums = filter_audit.unpack_outcomes(total, 2, 1)
    assert sums[0].tolist() == [[many, many, 0, many], [0, many, many, 0]]
