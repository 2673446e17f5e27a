"""Folds, hold-outs and out-of-fold predictions keyed by row identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.stats import keyed_uniform


def fold_of(key: str | Column, k: int, seed: int = 7) -> Column:
    """Fold number 0..k-1 from a hash of the key, so reruns and row order agree."""
    kc = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), kc), F.lit(k)).cast("int")


def holdout_flag(key: str | Column, fraction: float, seed: int = 11) -> Column:
    kc = F.col(key) if isinstance(key, str) else key
    return keyed_uniform(seed, kc) < F.lit(fraction)


def out_of_fold(fit_predict, train: DataFrame, score: DataFrame, key: str, k: int, fold_col: str = "__fold"):
    """Out-of-fold predictions for ``train`` and fold-averaged predictions for ``score``.

    ``fit_predict(fit_df, apply_dfs) -> list[DataFrame]`` fits on ``fit_df`` and
    returns (key, pred) for each DataFrame of ``apply_dfs``.  Each training row's
    prediction comes from the model that never saw it.
    """
    oof_parts, score_parts = [], []
    for f in range(k):
        fit_df = train.where(F.col(fold_col) != f)
        held = train.where(F.col(fold_col) == f)
        held_pred, score_pred = fit_predict(fit_df, [held, score])
        oof_parts.append(held_pred.withColumn("fold", F.lit(f)))
        score_parts.append(score_pred)
    oof = oof_parts[0]
    for p in oof_parts[1:]:
        oof = oof.unionByName(p)
    sc = score_parts[0]
    for p in score_parts[1:]:
        sc = sc.unionByName(p)
    sc = sc.groupBy(key).agg(F.avg("pred").alias("pred"))
    return oof, sc
