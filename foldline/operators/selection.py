"""Searches over model settings and feature sets, scored out of fold on fixed folds.

Each trial is one set of distributed fits. The driver holds a few numbers for each
trial, never rows.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from foldline.operators.metrics import log_losses, roc_auc
from foldline.operators.models import feature_importances, fit_folds, rows_for_fits


def draw_settings(space: dict[str, Sequence], trials: int, seed: int, first: dict) -> list[dict]:
    """``trials`` different settings: ``first``, then seeded draws of one value for each parameter."""
    possible = 1
    for values in space.values():
        possible *= len(set(values))
    rng, out = random.Random(seed), [first]
    while len(out) < min(trials, possible):
        drawn = {name: rng.choice(list(values)) for name, values in space.items()}
        if drawn not in out:
            out.append(drawn)
    return out


class Trial(NamedTuple):
    setting: dict
    loss: float


def search_settings(df: DataFrame, key: str, features: Sequence[str], label: str, fold: str, make_estimator: Callable[..., object],
                    settings: Sequence[dict], parallel: int = 5) -> list[Trial]:
    """The balanced log loss of the out-of-fold scores under each setting."""
    data, trials = rows_for_fits(df, features), []
    for setting in settings:
        oof, _ = fit_folds(data, key, features, lambda: make_estimator(**setting), fold, keep=[label], parallel=parallel)
        trials.append(Trial(setting, log_losses(oof, label, "oof_score").first()["balanced_log_loss"]))
    return trials


class Dropped(NamedTuple):
    feature: str
    auc: float  # of the models fitted on this feature and all that were dropped after it


def eliminate_features(df: DataFrame, key: str, features: Sequence[str], label: str, fold: str, make_estimator: Callable[[], object],
                       parallel: int = 5) -> tuple[list[Dropped], dict[str, tuple[float, float]]]:
    """Drop the least important feature and fit again, until none is left.

    Returns the features as they were dropped, and each feature's mean and spread of
    importance over the first fold models. Equal importances drop the last feature first.
    """
    data = rows_for_fits(df, features)
    left, dropped, before = list(features), [], {}

    def auc(oof: DataFrame) -> float:
        return roc_auc(oof, label, "oof_score").first()["auc"]

    with ThreadPoolExecutor(1) as scorer:  # the next models need only the importances, so they don't wait for the score
        while left:
            oof, models = fit_folds(data, key, left, make_estimator, fold, keep=[label], parallel=parallel)
            by_model = [feature_importances(m, left) for m in models.values()]
            mean = {c: fmean(m[c] for m in by_model) for c in left}
            before = before or {c: (mean[c], pstdev(m[c] for m in by_model)) for c in left}
            least = min(reversed(left), key=mean.__getitem__)
            dropped.append((least, scorer.submit(inheritable_thread_target(df.sparkSession)(auc), oof)))
            left.remove(least)
        return [Dropped(feature, score.result()) for feature, score in dropped], before
