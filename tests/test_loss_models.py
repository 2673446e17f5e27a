"""Claim loss models, category confusion, archives and imputation divergence: laws their results keep."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabforge.operators.networks import SparseNetwork
from tabforge.sources.tables import read_table


def test_network_gives_the_conditional_median(spark):
    rng = np.random.default_rng(1)
    rows = [([i % 4] if i % 4 < 3 else [], [1.0] if i % 4 < 3 else [], float(5 * (i % 4) + (40 if i % 11 == 0 else 0) + rng.normal(0, 0.1)), i % 5 == 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "places array<int>, values array<double>, label double, watched boolean")
    model = SparseNetwork(3, hidden=16, passes=25, rate=0.01).fit(df)
    got = model.transform(df).groupBy(F.coalesce(F.get("places", F.lit(0)), F.lit(3)).alias("g")).agg(F.avg("prediction").alias("p")).collect()
    assert all(abs(r["p"] - 5 * r["g"]) < 1 for r in got) and len(got) == 4
