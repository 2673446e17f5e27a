"""Null groups, constant columns, repeated keys and strongly skewed values."""

import numpy as np

from tabforge.operators.encode import first_seen_codes
from tabforge.operators.ordering import exact_percentiles
from tabforge.operators.profile import shape_stats


def test_a_null_group_has_percentiles(spark):
    rows = spark.createDataFrame([(None, float(i)) for i in range(5)] + [("a", 1.0), ("a", 3.0)], "g string, x double")
    found = exact_percentiles(rows, "x", [0.5], group_by=["g"]).collect()
    assert {r["g"] for r in found} == {None, "a"}


def test_a_constant_column_has_no_kurtosis(spark):
    row = shape_stats(spark.range(1003).selectExpr("7.0D as x"), ["x"]).first()
    assert (row["skew"], row["kurt"]) == (0.0, 0.0)


def test_a_missing_time_is_not_the_first(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", 5, 2), ("b", 3, 3), ("c", None, 4)], "v string, t int, i int")
    assert {r["v"]: r["code"] for r in first_seen_codes(rows, "v", "t", "i").collect()} == {"b": 0, "a": 1, "c": 2}
