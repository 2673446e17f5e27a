"""Jobs whose results SQL cannot state directly, checked against brute force,
exact round trips or the laws their results must obey."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tabforge.plans import  houses, parcels, passengers


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_qq_table_matches_brute_force(spark, tables):
    got = houses.saleprice_qq_table(spark, tables).orderBy("i").toPandas()
    v = np.sort(pd.read_parquet(f"{tables}/houses.parquet").saleprice.dropna().to_numpy())
    n = len(v)
    m = np.array([(i - 0.3175) / (n + 0.365) for i in range(1, n + 1)])
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    th = np.array([statistics.NormalDist().inv_cdf(p) for p in m])
    slope, icpt = np.polyfit(th, v, 1)
    assert np.allclose(got.theoretical, th) and np.allclose(got["sample"], v)
    assert np.allclose(got.fitted, icpt + slope * th)


def test_random_fills_are_whole_reproducible_and_keyed(spark, tables):
    a = parcels.parcel_random_impute(spark, tables)
    b = parcels.parcel_random_impute(spark, tables.replace("sf0.01", "sf0.01")).repartition(7)
    pa, pb = a.toPandas().set_index("parcelid"), b.toPandas().set_index("parcelid")
    assert pa.equals(pb.loc[pa.index])
    assert pa.fullbathcnt.notna().all() and pa.garagecarcnt.notna().all()
    assert (pa.fullbathcnt % 1 == 0).all() and (pa.garagecarcnt >= 0).all() and (pa.garagecarcnt % 1 == 0).all()


def test_holdout_share_and_stability(spark, tables):
    got = passengers.passenger_holdout_split(spark, tables).toPandas()
    n = len(got)
    share = (got.part == "holdout").mean()
    assert abs(share - 0.3) <= 3 * math.sqrt(0.21 / n)
    again = passengers.passenger_holdout_split(spark, tables).repartition(3).toPandas()
    assert dict(zip(got.passengerid, got.part)) == dict(zip(again.passengerid, again.part))


def _stem_in_python(token, rules):
    for suffix, repl, keep in rules:
        if token.endswith(suffix) and len(token) >= len(suffix) + keep:
            return token[: len(token) - len(suffix)] + repl
    return token


def test_recode_replace_and_map(spark, tables):
    from tabforge.operators.encode import recode
    raw = pd.read_parquet(f"{tables}/animals.parquet")
    col = "sexuponoutcome" if "sexuponoutcome" in raw.columns else [c for c in raw.columns if raw[c].dtype == object][1]
    levels = sorted(v for v in raw[col].dropna().unique())
    mapping = {levels[0]: "first", levels[-1]: None}
    df = spark.read.parquet(f"{tables}/animals.parquet")
    got = df.select(col, recode(F.col(col), mapping).alias("r"), recode(F.col(col), mapping, False).alias("m")).toPandas()
    for v, r, m in got.itertuples(index=False, name=None):
        if v is None:
            assert r is None and m is None
        elif v in mapping:
            assert r == mapping[v] and m == mapping[v]
        else:
            assert r == v and m is None
