"""A neural regressor for sparse rows, trained on absolute error.

A pass over the data is one Spark job: every partition takes gradient steps on
its own rows from the common weights, and the next common weights are the mean,
weighted by rows.  Each pass also measures the weights it started from, and the
best measured pass is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Layers:
    """Views of one array: a hidden layer of rectified units and a linear output."""

    def __init__(self, weights: np.ndarray, width: int, hidden: int):
        cut = (width + 1) * hidden
        self.all, self.first, self.second = weights, weights[:cut].reshape(width + 1, hidden), weights[cut:]

    def forward(self, places: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden units and outputs; every row ends in the constant input, so that no row is empty."""
        units = np.maximum(np.add.reduceat(self.first[places] * values[:, None], starts), 0)
        return units, units @ self.second[:-1] + self.second[-1]


def _rows(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, values and row bounds, with the constant input behind each row."""
    places, values = (batch.column(c) for c in ("places", "values"))
    sizes = np.array([len(p) for p in places], np.int64)
    ends = np.cumsum(sizes)
    return (np.insert(places.flatten().to_numpy(), ends, width), np.insert(values.flatten().to_numpy(), ends, 1.0), np.append(0, ends + np.arange(1, len(sizes) + 1)))


@dataclass
class NetworkModel:
    weights: np.ndarray
    width: int
    hidden: int
    centre: float
    spread: float
    passes: list[tuple[float, float]] = field(default_factory=list)  # mean absolute error of fitted and of watched rows
    best: int = 0

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``prediction``."""
        shared = df.sparkSession.sparkContext.broadcast(self.weights)
        width, hidden, centre, spread = self.width, self.hidden, self.centre, self.spread

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            net = _Layers(shared.value, width, hidden)
            for b in batches:
                places, values, bounds = _rows(b, width)
                out = net.forward(places, values, bounds[:-1])[1] if b.num_rows else np.zeros(0)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(out * spread + centre)], names=[*b.schema.names, "prediction"])

        return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField("prediction", T.DoubleType())]))


@dataclass
class SparseNetwork:
    """Fits ``label`` on sparse rows: ``places`` (array of ints below ``width``) and ``values`` (array of doubles).

    Rows where ``watched`` is true are only measured.  Rows without a label are
    ignored; without any row to fit the prediction is 0.
    """

    width: int
    hidden: int = 32
    passes: int = 40
    rate: float = 0.006
    batch: int = 32
    shrink: float = 1e-4
    seed: int = 7

    def fit(self, df: DataFrame) -> NetworkModel:
        rows = df.where("label is not null").select("places", "values", F.col("label").cast("double").alias("label"), "watched").persist()
        scale = rows.where("not watched").agg(F.percentile_approx("label", 0.5, 10_000).alias("m"), F.stddev_pop("label").alias("s")).first()
        rng, size = np.random.default_rng(self.seed), (self.width + 1) * self.hidden
        start = np.concatenate([rng.normal(0, 0.15, size), rng.normal(0, 0.3 / self.hidden**0.5, self.hidden), [0.0]])
        model = NetworkModel(np.zeros_like(start), self.width, self.hidden, scale["m"] or 0.0, scale["s"] or 1.0)
        if scale["m"] is not None:
            weights, least = start, np.inf
            for k in range(self.passes + 1):
                following, errors = self._pass(rows, weights, model, k)
                model.passes.append((errors[0] * model.spread, errors[1] * model.spread))
                if errors[1] < least or not k:
                    least, model.weights, model.best = errors[1], weights, k
                weights = following
        rows.unpersist()
        return model

    def _pass(self, rows: DataFrame, weights: np.ndarray, model: NetworkModel, k: int) -> tuple[np.ndarray, np.ndarray]:
        width, hidden, size, shrink, centre, spread = self.width, self.hidden, self.batch, self.shrink, model.centre, model.spread
        rate, seed = self.rate / (1 + k / 10), self.seed + k
        shared = rows.sparkSession.sparkContext.broadcast(weights)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, fixed = shared.value.copy(), _Layers(shared.value, width, hidden)
            net, grad = _Layers(own, width, hidden), _Layers(np.zeros_like(own), width, hidden)
            mean, square, steps, errors, fitted = np.zeros_like(own), np.zeros_like(own), 0, np.zeros((2, 2)), 0
            for b in batches:
                if not b.num_rows:
                    continue
                places, values, bounds = _rows(b, width)
                y = (b.column("label").to_numpy() - centre) / spread
                watched = b.column("watched").to_numpy(zero_copy_only=False)
                gap = np.abs(fixed.forward(places, values, bounds[:-1])[1] - y)
                errors += [[gap[~watched].sum(), gap[watched].sum()], [(~watched).sum(), watched.sum()]]
                order = np.random.default_rng(seed).permutation(np.flatnonzero(~watched))
                fitted += len(order)
                for i in range(0, len(order), size):
                    part = order[i : i + size]
                    lengths = bounds[part + 1] - bounds[part]
                    starts = np.cumsum(lengths) - lengths
                    at = np.arange(lengths.sum()) + np.repeat(bounds[part] - starts, lengths)
                    units, out = net.forward(places[at], values[at], starts)
                    back = np.sign(out - y[part]) / len(part)
                    grad.all[:] = shrink * own
                    grad.second[:-1] += units.T @ back
                    grad.second[-1] += back.sum()
                    inner = np.outer(back, net.second[:-1]) * (units > 0)
                    np.add.at(grad.first, places[at], np.repeat(inner, lengths, axis=0) * values[at][:, None])
                    steps += 1
                    mean += 0.1 * (grad.all - mean)
                    square += 0.001 * (grad.all**2 - square)
                    own -= rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
            total = np.concatenate([own * fitted, [fitted], errors.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

        total = rows.mapInArrow(train, "total binary").rdd.map(lambda r: np.frombuffer(r[0])).treeReduce(np.add)
        shared.unpersist()
        errors = total[-4:].reshape(2, 2)
        return total[:-5] / max(total[-5], 1), np.divide(errors[0], errors[1], out=np.full(2, np.inf), where=errors[1] > 0)
