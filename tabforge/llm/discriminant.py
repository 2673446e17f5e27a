"""Regularised quadratic discriminant over document statistics.

Each class has a mean and a covariance shrunk towards the pooled covariance and
a multiple of the identity.  The score is the logistic function of the
difference of the two Gaussian log-densities; Mahalanobis distances come from
the classes' Cholesky factors, inverted once and written into the column
expression, so that scoring stays inside the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Brings skewed shares closer to a normal distribution before the densities are fitted.
TRANSFORMS: dict[str, Callable[[Column], Column]] = {
    "log_words": lambda c: c,
    "word_length": F.log1p,
    "symbol_share": F.sqrt,
    "repeat_share": F.sqrt,
    "dup_line_share": F.sqrt,
    "capital_share": F.sqrt,
    "stress_share": F.sqrt,
    "digit_share": F.sqrt,
    "distinct_share": lambda c: c,
}


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Fitted state: per class the mean, the inverse Cholesky factor and the log-density's constant."""

    features: tuple[str, ...]
    means: tuple[np.ndarray, np.ndarray]
    whiten: tuple[np.ndarray, np.ndarray]
    offsets: tuple[float, float]

    def _log_density(self, k: int) -> Column:
        x = [TRANSFORMS[f](F.col(f).cast("double")) - float(m) for f, m in zip(self.features, self.means[k], strict=True)]
        total = F.lit(self.offsets[k])
        for row in self.whiten[k]:
            z = F.lit(0.0)
            for w, c in zip(row, x, strict=True):
                if w:
                    z = z + c * float(w)
            total = total - z * z / 2
        return total

    def score(self) -> Column:
        """Probability of label 1, between 0 and 1."""
        gap = F.greatest(F.lit(-700.0), F.least(F.lit(700.0), self._log_density(0) - self._log_density(1)))
        return 1 / (1 + F.exp(gap))


def fit_discriminant(
    stats: DataFrame, features: tuple[str, ...] = tuple(TRANSFORMS), label: str = "label", towards_pooled: float = 0.3, towards_identity: float = 0.02,
) -> QuadraticDiscriminant:
    """Fit on rows whose ``label`` is 0 or 1; one aggregate gathers all sums.

    Rows with another or no label are left out.  With fewer than two classes
    the missing class takes the other's density, so that every score is 0.5.
    """
    x = [TRANSFORMS[f](F.col(f).cast("double")) for f in features]
    d = len(features)
    rows = stats.where(F.col(label).isin(0, 1)).select(F.col(label).alias("y"), *[c.alias(f"x{i}") for i, c in enumerate(x)])
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = rows.groupBy("y").agg(F.count("*").alias("n"), *[F.sum(f"x{i}") for i in range(d)], *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).collect()
    counts, means, spreads = {}, {}, {}
    for r in sums:
        y, n = int(r[0]), r[1]
        mean = np.array(r[2 : 2 + d]) / n
        second = np.zeros((d, d))
        for (i, j), v in zip(pairs, r[2 + d :], strict=True):
            second[i, j] = second[j, i] = v / n
        counts[y], means[y], spreads[y] = n, mean, second - np.outer(mean, mean)
    if len(counts) < 2:
        known = next(iter(counts), None)
        for y in (0, 1):
            counts[y], means[y], spreads[y] = 1, means.get(known, np.zeros(d)), spreads.get(known, np.eye(d))
    total = counts[0] + counts[1]
    pooled = (counts[0] * spreads[0] + counts[1] * spreads[1]) / total
    scale = np.diag(np.maximum(np.diag(pooled), 1e-6))
    whiten, offsets = [], []
    for y in (0, 1):
        shrunk = (1 - towards_pooled) * spreads[y] + towards_pooled * pooled
        factor = np.linalg.cholesky((1 - towards_identity) * shrunk + towards_identity * scale)
        whiten.append(np.linalg.inv(factor))
        offsets.append(float(np.log(counts[y] / total) - np.log(np.diag(factor)).sum()))
    return QuadraticDiscriminant(tuple(features), (means[0], means[1]), (whiten[0], whiten[1]), (offsets[0], offsets[1]))
