"""Language identification that lets a document mix languages."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.text import map_rows

#: Symbols: other characters, a to z, and thirteen classes of non-ASCII bytes.
SYMBOLS = 40
_CODES = np.zeros(256, np.int32)
_CODES[97:123] = range(1, 27)
_CODES[128:] = 27 + np.arange(128) % 64 % 13


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct three-symbol grams of a text that hold a letter, and their counts."""
    codes = _CODES[np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), np.uint8)]
    grams = (codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:]
    counts = np.bincount(grams, minlength=SYMBOLS ** 3)
    counts[0] = 0
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


def train_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each gram in each (``SYMBOLS ** 3`` by languages), from all labelled rows.

    Rows without a text or language are left out. What comes to the driver is bounded
    by the grams of each language, not by the documents.
    """
    own = docs.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang")).dropna()

    def rows(batch):
        totals: dict[str, np.ndarray] = {}
        for text, lang in zip(batch["text"], batch["lang"]):
            found, n = ngram_counts(text)
            totals.setdefault(lang, np.zeros(SYMBOLS ** 3))[found] += n
        for lang, n in totals.items():
            for gram in np.flatnonzero(n).tolist():
                yield lang, gram, int(n[gram])

    found = map_rows(own, "lang string, gram int, n long", rows).groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((SYMBOLS ** 3, len(languages)))
    counts[found["gram"], [languages.index(x) for x in found["lang"]]] = found["n"]
    return languages, np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)) if languages else counts


def proportions(chance: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float]:
    """Language shares that expectation-maximisation finds for gram chances (grams by languages), and their log-likelihood."""
    share, before = np.full(chance.shape[1], 1 / chance.shape[1]), -np.inf
    for _ in range(rounds):
        mixed = chance @ share
        value = float(n @ np.log(mixed))
        if value - before < 1e-3 * max(1.0, n.sum() / 100):
            break
        before = value
        share = share * ((n / mixed) @ chance) / n.sum()
    return share, value


def identify(text: str | None, languages: list[str], logs: np.ndarray, penalty: float = 5.0) -> tuple[str, float, list[str]]:
    """The main language of a text, its share, and all languages in it.

    Each further language must raise the log-likelihood by ``penalty`` times half
    the logarithm of the number of grams. Without a letter or a learned language the
    answer is ``und`` with share 0.
    """
    if not text or not languages or not any(map(str.isalpha, text)):
        return "und", 0.0, []
    found, n = ngram_counts(text)
    if not len(found):
        return languages[0], 1 / len(languages), []
    own = logs[found]
    single = n @ own
    order = [int(single.argmax())]
    share, value = np.ones(1), float(single.max())
    top = own.max(axis=1, keepdims=True)
    chance, shift = np.exp(own - top), float(n @ top[:, 0])
    price = penalty * np.log(n.sum() + 1) / 2
    if len(languages) > 1:
        every, _ = proportions(chance, n)
        rest = [int(k) for k in np.argsort(-every, kind="stable") if k != order[0]]
        for k in rest:
            more, better = proportions(chance[:, [*order, k]], n)
            if better + shift - value > price:
                order, share, value = [*order, k], more, better + shift
    main = int(share.argmax())
    return languages[order[main]], float(min(1.0, share[main])), [languages[k] for k in order]


def detect_languages(docs: DataFrame, languages: list[str], logs: np.ndarray, text_column: str = "text", penalty: float = 5.0) -> DataFrame:
    """All columns of ``docs`` and ``lang_pred, score, lang_set``; equally named columns are replaced."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("lang_pred string, score double, lang_set array<string>")
    def found(texts):
        import pandas as pd
        return pd.DataFrame([identify(t, languages, logs, penalty) for t in texts], columns=["lang_pred", "score", "lang_set"])

    names = ("lang_pred", "score", "lang_set")
    kept = [c for c in docs.columns if c not in names]
    return docs.select(*kept, found(F.col(text_column)).alias("__found")).select(*kept, *(F.col(f"__found.{c}").alias(c) for c in names))
