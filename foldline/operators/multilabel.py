"""Several yes/no labels at once: one model each, or one model over their combinations.

A combination is a whole number with one bit for each label. The joint model's classes are the
combinations that occur; a label's probability is the sum over the classes with its bit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.operators.models import cross_fit


def combination(labels: Sequence[str]) -> Column:
    """The labels of a row, 0 or 1, as bits of one number; the first label is the lowest bit."""
    return sum((F.col(c).cast("long") * 2**k for k, c in enumerate(labels)), F.lit(0).cast("long"))


def marginals(probability: Column, classes: Sequence[int], labels: int) -> Column:
    """The probability of each label, from those of the combinations ``classes``."""
    each = lambda k: F.coalesce(F.get(probability, F.lit(k)), F.lit(0.0))  # a model need not know the last classes
    sums = [sum((each(k) for k, c in enumerate(classes) if c >> bit & 1), F.lit(0.0)) for bit in range(labels)]
    return F.array(*[F.least(s, F.lit(1.0)) for s in sums])


def cross_fit_labels(df: DataFrame, key: str, features: Sequence[str], labels: Sequence[str], fold: str, make: Callable[[str], object],
                     parallel: int = 5) -> tuple[DataFrame, dict]:
    """``key, scores``: an out-of-fold probability for each label, from a model of that label alone."""
    out, models = None, {}
    for k, label in enumerate(labels):
        oof, models[label] = cross_fit(df, key, features, label, fold, lambda: make(label), parallel=parallel)
        oof = oof.select(key, F.col("oof_score").alias(f"_{k}"))
        out = oof if out is None else out.join(oof, key)
    return out.select(key, F.array(*[f"_{k}" for k in range(len(labels))]).alias("scores")), models


def cross_fit_combinations(df: DataFrame, key: str, features: Sequence[str], labels: Sequence[str], fold: str, make: Callable[[str], object],
                           parallel: int = 5) -> tuple[DataFrame, dict, list[int]]:
    """``key, probability``: out-of-fold probabilities of the combinations, the fold models and the combinations.

    The number of combinations that occur is bounded by the labels, not by the rows.
    """
    combined = df.withColumn("_combination", combination(labels))
    classes = [r[0] for r in combined.groupBy("_combination").count().orderBy(F.col("count").desc(), "_combination").collect()]
    index = F.array_position(F.array(*[F.lit(c).cast("long") for c in classes]), F.col("_combination")) - 1
    oof, models = cross_fit(combined.withColumn("_class", index.cast("double")), key, features, "_class", fold, lambda: make("_class"),
                            score=lambda: vector_to_array("probability"), parallel=parallel)
    return oof.select(key, F.col("oof_score").alias("probability")), models, classes
