"""Each stage of the corpus pipeline drops what it should and keeps the rest. The texts are made up."""

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
ENGLISH = "the of and to in that was he it with as his on be at by had not are but from or have an they which one you were all her she there would their we him been has when who will no more if out so".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur".split()


@pytest.fixture(scope="module")
def text():
    rng = random.Random(12)
    return lambda n, words=ENGLISH: " ".join(rng.choice(words) + rng.choice(["", "", rng.choice(words)]) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")


def ids(df):
    return {r["doc_id"] for r in df.collect()}


def test_language_stage_drops_texts_without_a_language(spark, text):
    rows = [(k, text(80, GERMAN if k % 2 else ENGLISH), "de" if k % 2 else "en") for k in range(40)]
    docs = table(spark, [*rows, (90, "12 34 -- 56", "en"), (91, None, None), (92, text(80, GERMAN), None)])
    out = STAGES["language identification"](spark, docs, "")
    assert ids(out) == {*range(40), 92} and out.columns == docs.columns


def test_line_stage_deletes_only_the_later_copy(spark, text):
    lines = [text(12) for _ in range(8)]
    own = [text(12) for _ in range(6)]
    docs = table(spark, [(1, "\n".join(lines), "en"), (2, "\n".join([own[0], *lines[:5], own[1]]), "en"), (3, "\n".join(own[2:]), "en"), (4, "\n".join(lines), "en")])
    out = {r["doc_id"]: r for r in STAGES["line removal"](spark, docs, "").collect()}
    assert out.keys() == {1, 2, 3}  # nothing is left of the whole copy
    assert out[1]["text"] == "\n".join(lines) and out[3]["text"] == "\n".join(own[2:])
    assert out[2]["text"].split("\n") == own[:2] and out[2]["n_chars"] == len(out[2]["text"])


def test_duplicate_stage_keeps_one_of_each(spark, text):
    long, other = text(800), text(800)
    docs = table(spark, [(5, long, "en"), (6, long + " more", "en"), (7, other, "en"), (8, long, "en")])
    left = ids(STAGES["near-duplicates"](spark, docs, ""))
    assert 7 in left and len(left) == 2


def test_benchmark_stage_drops_leaks(spark, text, tmp_path):
    item = text(30)
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = " ".join(item.split()[5:16])
    docs = table(spark, [(1, text(50), "en"), (2, f"{text(40)} {leak.upper()} {text(9)}", "en"), (3, " ".join(item.split()[:9]) + " " + text(9), "en")])
    assert ids(STAGES["decontamination"](spark, docs, str(tmp_path))) == {1, 3}


def test_packing_stage_places_every_document(spark, text):
    docs = table(spark, [(k, text(700 * (k % 4)), "en") for k in range(20)])
    rows = STAGES["packing"](spark, docs, "").collect()
    used = {}
    for r in rows:
        used[r["sequence_id"]] = used.get(r["sequence_id"], 0) + r["length"]
    assert {r["doc_id"] for r in rows} == set(range(20)) and max(used.values()) <= 2048
