"""Distributed ordering primitives against NumPy and pandas on rows built here,
forcing several range buckets so the cross-bucket offsets are exercised."""

from __future__ import annotations

import math
import random
import re
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabforge.functions.stats import erfinv, normal_quantile
from tabforge.operators.ordering import average_ranks, exact_percentiles, expand_positions, prefix_sums
from tabforge.operators.profile import spearman_matrix, window_trend


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    # Heavy repeated values, a single-value group and negative numbers.
    vals = [(k % 3, float(rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13, -4.5, rnd.random()]))) for k in range(3000)]
    vals += [(7, 42.0)]
    return vals


@pytest.mark.parametrize("buckets", [1, 4, 13])
def test_exact_percentiles_match_numpy(spark, rows, buckets):
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_percentiles(df, "v", probs, group_by=["g"], buckets=buckets).collect()
    for r in got:
        xs = np.array([v for g, v in rows if g == r["g"]])
        want = np.percentile(xs, [p * 100 for p in probs])
        assert r["n"] == len(xs)
        assert np.allclose([r[f"p{j}"] for j in range(len(probs))], want)


def test_percentiles_ignore_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "v double")
    r = exact_percentiles(df, "v", [0.5], buckets=3).first()
    assert r["n"] == 2 and r["p0"] == 2.0


@pytest.mark.parametrize("buckets", [1, 5])
def test_average_ranks_match_pandas(spark, rows, buckets):
    df = spark.createDataFrame(rows, "g int, v double")
    got = {(r["g"], r["v"]): r["rank"] for r in average_ranks(df, "v", ["g"], buckets).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    pdf["r"] = pdf.groupby("g")["v"].rank(method="average")
    for g, v, r in pdf.itertuples(index=False):
        assert got[(g, v)] == pytest.approx(r)


def test_prefix_sums_strings_in_binary_order(spark):
    words = ["b", "B", "a", "A", "ab", "z", "Z", "0"]
    df = spark.createDataFrame([(w, 1) for w in words], "w string, one int")
    got = {r["w"]: r["one_before"] for r in prefix_sums(df, ["w"], ["one"], (), buckets=3).collect()}
    want = {w: k for k, w in enumerate(sorted(words, key=lambda s: s.encode()))}
    assert got == want


def test_expand_positions_splits_large_counts(spark):
    df = spark.createDataFrame([(5, 10), (3, 0)], "c long, s long")
    got = sorted((r["s"], r["pos"]) for r in expand_positions(df, "c", "s", chunk=2).collect())
    assert got == [(0, 1), (0, 2), (0, 3), (10, 11), (10, 12), (10, 13), (10, 14), (10, 15)]


def test_normal_quantile_and_erfinv(spark):
    ps = [1e-12, 1e-5, 0.02, 0.3, 0.5, 0.7, 0.975, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = df.select("p", normal_quantile(F.col("p")).alias("z"), erfinv(F.col("p") * 2 - 1).alias("e")).collect()
    for r in got:
        z = statistics.NormalDist().inv_cdf(r["p"])
        assert r["z"] == pytest.approx(z, abs=1e-9)
        u = r["p"] * 2 - 1
        assert r["e"] == pytest.approx(statistics.NormalDist().inv_cdf((u + 1) / 2) / math.sqrt(2), abs=1e-9)
    edge = spark.createDataFrame([(0.0,), (1.0,), (None,)], "p double").select(normal_quantile(F.col("p")).alias("z"))
    assert [r["z"] for r in edge.collect()] == [None, None, None]


@pytest.mark.parametrize("buckets", [1, 6])
def test_window_trend_matches_brute_force(spark, buckets):
    rnd = random.Random(3)
    pts = [(float(rnd.choice([100, 150, 200, 260, 300, 300, 301, 500, 700])), rnd.random()) for _ in range(400)]
    df = spark.createDataFrame(pts, "a double, y double")
    got = {r["a"]: (r["n"], r["trend"]) for r in window_trend(df, "a", "y", 100.0, buckets).collect()}
    for a in {p[0] for p in pts}:
        ys = [y for x, y in pts if a - 100 <= x <= a + 100]
        assert got[a][0] == len(ys)
        assert got[a][1] == pytest.approx(sum(ys) / len(ys))


def test_rank_tables_are_not_broadcast(spark):
    rows = spark.range(500).selectExpr("cast(id % 90 as double) as x", "cast(id * id % 101 as double) as y")
    found = spearman_matrix(rows, ["x", "y"])
    assert len(found.collect()) == 4
    assert not re.search(r"BroadcastHashJoin \[a#", found._jdf.queryExecution().executedPlan().toString())
