"""A small causal self-attention language model, trained and applied where the texts are.

Attention runs over the subword ids that begin the words of a text and predicts
the next one. Word counts then say which common word it begins. All other words
are a token of their own, spelled out subword by subword. So each text has a
proper probability, down to its spelling, and only common words must travel to
the tasks. Counts come from all training texts. The attention weights are trained in
numpy by every task on its own share of them and then averaged.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.text import map_rows, word_ids
from foldline.sources.sinks import stage_table

WINDOW, OVERLAP = 32, 8
#: Groups of words that go together, such as languages, and how many words before a window tell its group.
GROUPS, BEFORE = 8, 64
#: Input vectors: one for each frequent first subword, one for the rest, one for each group, and three marks.
INPUTS = 512
START, END, RARE = INPUTS - 3, INPUTS - 2, INPUTS - 1
#: Output classes: one for each most frequent word, bands of frequency in each group, and two marks.
BANDS, CLASSES, WIDTH = 4, 96, 16
OWN = CLASSES - 2 - GROUPS * BANDS
SHAPES = {"embed": (INPUTS, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
          "near": (WINDOW,), "out": (WIDTH, CLASSES), "last": (WIDTH, CLASSES), "bias": (CLASSES,)}
_CAUSAL = np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW))


class Lexicon:
    """Common words by number, each with its input vector, class, log-probability within the class, and base count.

    The last two numbers stand for any rarer word and for the end of a text.
    """

    def __init__(self, words: list[bytes], counts: list[int], first: list[int], group: list[int], rare: int, texts: int):
        """``words`` come by falling count; ``first`` has their first subwords."""
        self.place = {w: k for k, w in enumerate(words)}
        n, first, group = np.array(counts, float), np.array(first, np.int64), np.array(group, np.int64)
        weight = np.bincount(first, n) if len(first) else np.zeros(1)
        order, shared = np.argsort(-weight, kind="stable"), START - GROUPS - 1
        inputs, classes = np.full(len(weight), shared), np.arange(len(n))
        inputs[order[:shared]] = np.arange(min(shared, len(order)))
        for g in range(GROUPS):
            own = OWN + np.flatnonzero(group[OWN:] == g)
            passed = np.cumsum(n[own])
            classes[own] = OWN + g * BANDS + ((passed - n[own]) * BANDS // passed[-1:]).astype(int)
        self.group = np.r_[group, -1, -1]
        self.inputs = np.r_[inputs[first], RARE, END].astype(np.int64)
        self.classes = np.r_[classes, CLASSES - 2, CLASSES - 1].astype(np.int64)
        total = np.bincount(self.classes, np.r_[n, rare, texts], CLASSES)
        self.within = np.log(np.r_[n / total[classes], 1, 1])
        self.counts = np.log10(np.r_[n, 0, texts] + 1)
        self.counts[-2] = 0
        self.start_bias = np.log((total + 1) / (total + 1).sum()).astype(np.float32)

    def read(self, words: list[bytes]) -> list[int]:
        """The numbers of a text's words and of its end."""
        rare = len(self.place)
        return [*map(self.place.get, words, repeat(rare)), rare + 1]


def group_marks(groups: np.ndarray, first: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The input that tells the most frequent group among the last words before each ``start``; texts begin at ``first``."""
    most, mark = np.full(len(start), -1), np.zeros(len(start), np.int64)
    for g in range(GROUPS):
        passed = np.r_[0, np.cumsum(groups == g)]
        n = passed[start] - passed[np.maximum(first, start - BEFORE)]
        mark[n > most] = g
        most = np.maximum(most, n)
    return START - 1 - mark


def spelling_steps(words: list[bytes], stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of many words end to end, each word closed by ``stop``; the id before each, ``stop + 1`` at a beginning; and where words begin."""
    ends = np.cumsum([len(w) // 4 + 1 for w in words], dtype=np.int64)
    ids = np.frombuffer(b"".join(w + stop.to_bytes(4, "little") for w in words), "<u4").astype(np.int64)
    first = np.r_[0, ends][:len(words)]
    before = np.r_[0, ids][:len(ids)]
    before[first] = stop + 1
    return ids, before, first


class Speller:
    """The log-probability of a word's subword ids, each given the one before, and of stopping after the last."""

    before, after = 512, 2048

    def __init__(self, counts: np.ndarray):
        """``counts``: how many distinct words have each id; the last place counts all words, for their stops."""
        order = np.argsort(-counts, kind="stable")
        self.row, self.column = np.full(len(counts) + 1, self.before - 1), np.full(len(counts), self.after - 1)
        self.row[order[:self.before - 2]] = np.arange(self.before - 2)
        self.row[-1] = self.before - 2  # a word's beginning
        self.column[order[:self.after - 1]] = np.arange(self.after - 1)
        weight = counts + 0.1
        self.within = np.where(self.column < self.after - 1, 0, np.log(weight / weight[self.column == self.after - 1].sum()))
        self.pairs = np.zeros((self.before, self.after))

    def steps(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ids, before, first = spelling_steps(words, len(self.column) - 1)
        return self.row[before], self.column[ids], ids, first

    def fit(self, pairs: np.ndarray) -> None:
        single = pairs.sum(axis=0) + 0.5
        mixed = pairs + (1 + (pairs > 0).sum(axis=1, keepdims=True)) * single / single.sum()  # the more kinds follow, the likelier another
        self.pairs = np.log(mixed / mixed.sum(axis=1, keepdims=True))

    def spell(self, words: list[bytes]) -> np.ndarray:
        rows, columns, ids, first = self.steps(words)
        return np.add.reduceat(self.pairs[rows, columns] + self.within[ids], first) if words else np.zeros(0)


def windows(lengths: np.ndarray, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts laid end to end: each one's text, start, and first place to score.

    Together the places to score cover every token once.
    """
    step = WINDOW - overlap
    each = np.maximum(1, -(-(lengths - overlap) // step))
    text = np.repeat(np.arange(len(lengths)), each)
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    return text, np.repeat(np.cumsum(lengths) - lengths, each) + nth * step, np.where(nth > 0, overlap, 0)


def new_weights(lexicon: Lexicon, seed: int = 7) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    weights = {k: (random.standard_normal(s) * (0.3 if k == "embed" else s[0] ** -0.5)).astype(np.float32) for k, s in SHAPES.items()}
    return weights | {"near": np.zeros(WINDOW, np.float32), "bias": lexicon.start_bias.copy(), "out": weights["out"] * 0, "last": weights["last"] * 0}


def _exp(scores: np.ndarray) -> np.ndarray:
    """Exponentials up to a factor for each row that keeps them finite."""
    return np.exp(scores - scores.max(axis=-1, keepdims=True))


def attend(q: np.ndarray, k: np.ndarray, v: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masked attention over a batch of windows: attention shares and what they gather."""
    share = _exp(np.matmul(q, np.ascontiguousarray(k.transpose(0, 2, 1))) + near)
    share /= share.sum(axis=2, keepdims=True)
    return share, np.matmul(share, v)


def _near(weights: dict) -> np.ndarray:
    return np.where(_CAUSAL >= 0, weights["near"][np.abs(_CAUSAL)], -np.inf).astype(np.float32)


def scoring_tables(weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """With one layer, queries, keys and values depend on the input alone: look them up."""
    e = weights["embed"]
    return {"query": e @ weights["query"] * WIDTH ** -0.5, "key": e @ weights["key"], "value": e @ weights["value"],
            "near": _near(weights), "out": weights["out"], "last": e @ weights["last"] + weights["bias"]}


def log_chances(tables: dict, lexicon: Lexicon, tokens: np.ndarray, lengths: np.ndarray, batch: int = 128) -> np.ndarray:
    """The natural log-probability of each text but for the spelling of rare words; ``tokens`` lays the texts end to end."""
    text, start, skip = windows(lengths)
    ends = np.cumsum(lengths)
    inputs, classes = np.r_[START, lexicon.inputs[tokens[:-1]]], lexicon.classes[tokens]
    inputs[ends[:-1]] = START
    marks = np.where(skip > 0, group_marks(lexicon.group[tokens], (ends - lengths)[text], start), START)
    out = np.add.reduceat(lexicon.within[tokens], ends - lengths)
    places = np.arange(WINDOW)
    for k in range(0, len(text), batch):
        at = start[k:k + batch, None] + places
        scored = (places >= skip[k:k + batch, None]) & (at < ends[text[k:k + batch], None])
        at = np.minimum(at, len(tokens) - 1)
        own = inputs[at]
        own[:, 0] = marks[k:k + batch]
        mixed = attend(*(tables[x].take(own, axis=0) for x in ("query", "key", "value")), tables["near"])[1]
        use = np.flatnonzero(scored)
        logits = mixed.reshape(-1, WIDTH)[use] @ tables["out"]
        logits += tables["last"].take(own.ravel()[use], axis=0)
        logits -= logits.max(axis=1, keepdims=True)
        picked = logits[np.arange(len(use)), classes[at.ravel()[use]]]
        value = picked - np.log(np.exp(logits, out=logits) @ np.ones(CLASSES, np.float32))
        first, last = text[k], text[k:k + batch][-1] + 1
        out[first:last] += np.bincount(text[k:k + batch][use // WINDOW] - first, value, last - first)
    return out


def gradients(weights: dict[str, np.ndarray], inputs: np.ndarray, classes: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over the scored places of a batch of windows."""
    flat, n = inputs.ravel(), inputs.size
    x = weights["embed"][flat]
    into = np.hstack([weights["query"] * WIDTH ** -0.5, weights["key"], weights["value"]])
    q, k, v = map(np.ascontiguousarray, (x @ into).reshape(*inputs.shape, 3, WIDTH).transpose(2, 0, 1, 3))
    share, mixed = attend(q, k, v, _near(weights))
    seen, head = np.hstack([mixed.reshape(n, WIDTH), x]), np.vstack([weights["out"], weights["last"]])
    wrong = head.T @ seen.T + weights["bias"][:, None]  # classes first: sums and maxima over them are faster this way
    wrong = np.exp(wrong - wrong.max(axis=0))
    wrong /= wrong.sum(axis=0)
    wrong[classes.ravel(), np.arange(n)] -= 1
    wrong *= (scored.ravel() / max(1, scored.sum())).astype(np.float32)
    back = (head @ wrong).T
    d_mixed = np.ascontiguousarray(back[:, :WIDTH]).reshape(mixed.shape)
    d_share = np.matmul(d_mixed, np.ascontiguousarray(v.transpose(0, 2, 1)))
    d_score = share * (d_share - (share * d_share).sum(axis=2, keepdims=True))
    d = np.concatenate([np.matmul(d_score, k), np.matmul(d_score.transpose(0, 2, 1), q), np.matmul(share.transpose(0, 2, 1), d_mixed)], axis=2).reshape(n, -1)
    d_x = back[:, WIDTH:] + d @ into.T
    query, key, value = np.hsplit(x.T @ d, 3)
    out, last = np.vsplit((wrong @ seen).T, 2)
    near = np.bincount(np.abs(_CAUSAL).ravel(), d_score.sum(axis=0).ravel() * (_CAUSAL >= 0).ravel(), WINDOW)
    embed = np.stack([np.bincount(flat, c, INPUTS) for c in np.ascontiguousarray(d_x.T)], axis=1)
    return {"query": query * WIDTH ** -0.5, "key": key, "value": value, "out": out, "last": last, "bias": wrong.sum(axis=1), "near": near, "embed": embed}


class Trainer:
    """Adam over batches of windows."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = {k: v.copy() for k, v in weights.items()}, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, inputs: np.ndarray, classes: np.ndarray, scored: np.ndarray) -> None:
        self.steps += 1
        for k, g in gradients(self.weights, inputs, classes, scored).items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.weights[k] -= (self.rate * self.mean[k] / (1 - 0.9 ** self.steps) / (np.sqrt(self.square[k] / (1 - 0.99 ** self.steps)) + 1e-6)).astype(np.float32)


def _flat(weights: dict) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in SHAPES])


def _shaped(values: np.ndarray) -> dict[str, np.ndarray]:
    cuts = np.cumsum([np.prod(s) for s in SHAPES.values()])[:-1]
    return {k: x.reshape(s).astype(np.float32) for (k, s), x in zip(SHAPES.items(), np.split(values, cuts))}


def training_windows(lexicon: Lexicon, texts: list[bytes]) -> np.ndarray:
    """Rows that hold every token of the texts once: the mark of what came before a window, then its tokens, -1 past the end."""
    lines = [np.array(lexicon.read(data.lower().split())) for data in texts]
    lengths, tokens = np.array(list(map(len, lines))), np.concatenate(lines)
    text, start, _ = windows(lengths, overlap=0)
    ends = np.cumsum(lengths)
    first, at = (ends - lengths)[text], start[:, None] + np.arange(WINDOW)
    marks = np.where(start > first, group_marks(lexicon.group[tokens], first, start), START)
    return np.c_[marks, np.where(at < ends[text][:, None], tokens[np.minimum(at, len(tokens) - 1)], -1)]


def train(texts: DataFrame, lexicon: Lexicon, rate: float = 0.01, batch: int = 32, least_steps: int = 1000) -> dict[str, np.ndarray]:
    """Local training over all windows of all texts, averaged by the steps of each task.

    Windows of 256 texts at a time are shuffled, so that a batch mixes texts. A task
    with few windows goes over them again, up to ``least_steps``.
    """
    first = new_weights(lexicon)
    sent = texts.sparkSession.sparkContext.broadcast((lexicon, first))

    def run(batches):
        lexicon, first = sent.value
        trainer, held, seen, random = Trainer(first, rate), np.zeros((0, WINDOW + 1), int), [], np.random.default_rng(7)

        def step(rows):
            known = np.maximum(rows, 0)
            inputs = np.c_[rows[:, 0], lexicon.inputs[known[:, 1:-1]]]  # a row starts with the mark of what came before
            trainer.step(inputs, lexicon.classes[known[:, 1:]], rows[:, 1:] >= 0)

        for part in batches:
            for k in range(0, len(part), 256):
                held = np.r_[held, random.permutation(training_windows(lexicon, part.column(0)[k:k + 256].to_pylist()))]
                full = len(held) // batch * batch
                for rows in held[:full].reshape(-1, batch, WINDOW + 1):
                    step(rows)
                    if len(seen) < least_steps:
                        seen.append(rows.copy())
                held = held[full:]
        if len(held):
            step(held)
            seen.append(held)
        if seen:
            for k in range(trainer.steps, least_steps):
                step(seen[k % len(seen)])
            yield pa.RecordBatch.from_arrays([pa.array([trainer.steps]), pa.array([_flat(trainer.weights).astype(float).tolist()], pa.list_(pa.float64()))], ["steps", "weights"])

    each = texts.select("data").mapInArrow(run, "steps long, weights array<double>")
    mean = (each.select("steps", F.posexplode("weights").alias("at", "w")).groupBy("at")
            .agg((F.sum(F.col("w") * F.col("steps")) / F.sum("steps")).alias("w")).toPandas().sort_values("at"))  # one row for each parameter
    return _shaped(mean["w"].to_numpy()) if len(mean) else first


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n, group``: all words of ``data``, how often they occur in rows that are not ``held_out``, and the group with most of them.

    The empty word stands for the end of each text.
    """
    each = [f"n{g}" for g in range(GROUPS)]

    def run(batches):
        def rows():
            known = list(other.union(*counts))
            return pa.RecordBatch.from_arrays([pa.array(known, pa.binary()), *(pa.array([c[w] for w in known], pa.int64()) for c in counts)], ["word", *each])

        counts, other = [Counter() for _ in each], set()
        for batch in batches:
            for data, held, group in zip(*(c.to_pylist() for c in batch.columns)):
                found = data.lower().split()
                if held:
                    other.update(found)
                else:
                    counts[group].update(found)
                    counts[group][b""] += 1
            if sum(map(len, counts)) + len(other) > 500_000:
                yield rows()
                counts, other = [Counter() for _ in each], set()
        yield rows()

    found = texts.select("data", "held_out", "group").mapInArrow(run, "word binary, " + ", ".join(f"{n} long" for n in each))
    found = found.groupBy("word").agg(*(F.sum(n).alias(n) for n in each))
    return found.select("word", sum(map(F.col, each)).alias("n"), (F.array_position(F.array(*each), F.greatest(*each)) - 1).cast("int").alias("group"))


def with_ids(words: DataFrame, tokenizer: str) -> DataFrame:
    """Add each word's subword ids, little-endian unsigned 32-bit."""
    def run(batches):
        ids = word_ids(tokenizer)
        for batch in batches:
            found = []
            for word in batch.column(0).to_pylist():
                found.append(ids.__missing__(word.decode("utf-8", "replace")) if word else b"")
                ids.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "ids"])

    return words.mapInArrow(run, "word binary, n long, group int, ids binary")


def fit_speller(words: DataFrame, ids: int) -> Speller:
    """Count ids and neighbouring ids over the distinct training words; ``ids`` is the vocabulary's size."""
    def totals(count, size: int) -> np.ndarray:
        def run(batches):
            out = np.zeros(size, np.int64)
            for batch in batches:
                np.add.at(out, count(batch.column(0).to_pylist()), 1)
            found = np.flatnonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(out[found])], ["at", "n"])

        found = words.filter("n > 0 and word != X''").select("ids").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        out = np.zeros(size)
        out[found["at"].to_numpy(np.int64)] = found["n"]
        return out

    speller = Speller(totals(lambda own: spelling_steps(own, ids)[0], ids + 1))

    def pairs(own):
        rows, columns, *_ = speller.steps(own)
        return rows * speller.after + columns

    speller.fit(totals(pairs, speller.before * speller.after).reshape(speller.before, speller.after))
    return speller


def score_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", held_out_column: str = "held_out",
                group_column: str | None = None, common: int = 100_000, ids: int = 49_408) -> DataFrame:
    """One row per document: how probable its text is, to the attention model and to word frequencies.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, scores
    as base-10 logarithms. Everything is learned from rows that are not held out. A
    null text is an empty one, which still has its end. Repeated rows stay. The
    ``common`` most frequent words travel to the tasks; all others are joined.
    ``group_column`` may name what tells apart the words of training texts, such as
    their language; its most frequent values get a group each, all others share one.
    It is never read from a held-out text, nor for the score of any text.
    """
    group = F.lit(GROUPS - 1)
    if group_column:
        kinds = docs.filter(~F.coalesce(F.col(held_out_column), F.lit(False))).groupBy(F.col(group_column).alias("kind")).count().dropna()
        for k, r in enumerate(kinds.orderBy(F.desc("count"), "kind").limit(GROUPS - 1).collect()):
            group = F.when(F.col(group_column) == r["kind"], k).otherwise(group)
    own = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.coalesce(F.col(held_out_column), F.lit(False)).alias("held_out"),
                      F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("data"), group.alias("group"))
    words = stage_table(with_ids(count_words(own), tokenizer), "word-counts")
    seen = words.filter("n > 0")
    total, distinct = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = (seen.filter("word = X''").first() or {"n": 0})["n"]
    top = seen.filter("n > 1 and word != X''").orderBy(F.desc("n"), "word").limit(common).toPandas()
    others = total - texts - int(top["n"].sum())
    new = min(1.0, max(seen.filter("n = 1").count(), 1) / max(others, 1))  # how many of the other words to expect for the first time
    lexicon = Lexicon(list(map(bytes, top["word"])), top["n"].tolist(), [int.from_bytes(x[:4], "little") for x in top["ids"]], top["group"].tolist(), others, texts)
    speller = fit_speller(words, ids)
    tables = scoring_tables(train(own.filter(~F.col("held_out")), lexicon))
    sent = docs.sparkSession.sparkContext.broadcast((lexicon, tables))

    def rows(batch):
        lexicon, tables = sent.value
        other = len(lexicon.place)
        for k in range(0, len(batch["row"]), 256):
            lines, rare = [], []
            for data in batch["data"][k:k + 256]:
                found = data.lower().split()
                line = lexicon.read(found)
                rare.append([w for w, at in zip(found, line) if at == other])
                lines.append(np.array(line))
            lengths, tokens = np.array(list(map(len, lines))), np.concatenate(lines)
            base = np.add.reduceat(lexicon.counts[tokens], np.cumsum(lengths) - lengths)
            chances = log_chances(tables, lexicon, tokens, lengths)
            yield from zip(batch["row"][k:], batch["doc_id"][k:], batch["held_out"][k:], lengths.tolist(), (len(x) for x in rare), base.tolist(), rare, chances.tolist())

    kind = own.schema["doc_id"].dataType.simpleString()
    scored = stage_table(map_rows(own, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_rare long, base double, rare array<binary>, chance double", rows), "scored-texts")

    def spelled(batch):
        n = np.array(batch["n"], float)
        with np.errstate(divide="ignore"):  # words without a count are only spelled
            known = np.log((1 - new) * n / max(others, 1))
        yield from zip(batch["word"], batch["n"], np.logaddexp(speller.spell(batch["ids"]) + np.log(new), known).tolist())

    rare = (scored.select("row", F.explode("rare").alias("word")).join(map_rows(words, "word binary, n long, spelled double", spelled), "word")
            .groupBy("row").agg(F.sum((F.col("n") > 0).cast("long")).alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("more"), F.sum("spelled").alias("spelled")))
    nothing = F.lit(0.0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - F.col("n_rare") + F.coalesce("known", F.lit(0)) - F.lit(int(texts == 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", nothing) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        ((F.col("chance") + F.coalesce("spelled", nothing)) / float(np.log(10))).alias("score"))
