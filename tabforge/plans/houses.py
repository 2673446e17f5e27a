"""Residential sales: profiles behind the exploratory plots, fills and skew handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.columns import numeric_columns
from tabforge.operators.impute import fill_statistics
from tabforge.operators.profile import (
    box_stats, density_table, describe_numeric, joint_histogram, pearson_matrix, sample_skewness, shape_stats,
)
from tabforge.operators.ranking import qq_table, top_k
from tabforge.sources.tables import read_table

KEY, TARGET = "house_id", "saleprice"
# Threshold of uncorrected train skew above which a feature is log1p-transformed.
SKEW_THRESHOLD = 0.75


def houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "houses")


def house_shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = houses(spark, tables_dir)
    return shape_stats(h, numeric_columns(h, exclude=(KEY,)))


def _numeric_sql(template: str, cols: list[str]) -> str:
    return "\nunion all\n".join(template.format(c=c) for c in cols)


HOUSE_NUMERIC = (
    "mssubclass lotfrontage lotarea overallqual overallcond yearbuilt yearremodadd masvnrarea totalbsmtsf firstflrsf "
    "secondflrsf grlivarea fullbath halfbath bedroomabvgr totrmsabvgrd fireplaces garagecars garagearea poolarea "
    "mosold yrsold saleprice"
).split()

HOUSE_SHAPE_STATS_SQL = _numeric_sql(
    "select '{c}' as column, count({c})::bigint as n, "
    "case when count({c}) < 3 then null when var_pop({c}) = 0 then 0 else skewness({c}) end as skew, "
    "case when count({c}) < 4 then null when var_pop({c}) = 0 then 0 else kurtosis({c}) end as kurt from houses",
    HOUSE_NUMERIC,
)


def house_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = houses(spark, tables_dir)
    return describe_numeric(h, numeric_columns(h, exclude=(KEY,)))


HOUSE_NUMERIC_SUMMARY_SQL = _numeric_sql(
    "select '{c}' as column, count({c})::bigint as n, avg({c}) as mean, "
    "case when count({c}) >= 2 then stddev_samp({c}) end as std, min({c})::double as min, "
    "quantile_cont({c}, 0.25) as p25, quantile_cont({c}, 0.5) as p50, quantile_cont({c}, 0.75) as p75, "
    "max({c})::double as max from houses",
    HOUSE_NUMERIC,
)


def house_pearson_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = houses(spark, tables_dir)
    return pearson_matrix(h, numeric_columns(h, exclude=(KEY,)))


def _pearson_sql(cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            cond = f"{a} is not null and {b} is not null"
            r = (f"case when count(*) filter (where {cond}) < 2 or var_pop({a}) filter (where {cond}) = 0 "
                 f"or var_pop({b}) filter (where {cond}) = 0 then null "
                 + ("else 1.0 end" if a == b else f"else corr({a}, {b}) filter (where {cond}) end"))
            parts.append(f"select '{a}' as a, '{b}' as b, count(*) filter (where {cond})::bigint as n, {r} as r from houses")
    return "\nunion all\n".join(parts)


HOUSE_PEARSON_MATRIX_SQL = _pearson_sql(HOUSE_NUMERIC)


def house_log_skewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric feature: uncorrected train skew and whether it gets log1p."""
    h = houses(spark, tables_dir)
    train = h.where(F.col(TARGET).isNotNull())
    sk = sample_skewness(train, numeric_columns(h, exclude=(KEY, TARGET)))
    return sk.select("column", "skew", F.coalesce(F.col("skew") > SKEW_THRESHOLD, F.lit(False)).alias("selected"))


HOUSE_LOG_SKEWED_SQL = "with t as (select * from houses where saleprice is not null), s as (" + _numeric_sql(
    "select '{c}' as column, case when var_pop({c}) = 0 then null else "
    "avg(power({c} - (select avg({c}) from t), 3)) / power(var_pop({c}), 1.5) end as skew from t",
    [c for c in HOUSE_NUMERIC if c != TARGET],
) + ") select \"column\", skew, coalesce(skew > 0.75, false) as selected from s"


def house_statistic_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = houses(spark, tables_dir)
    return fill_statistics(h, [c for c in h.columns if c not in (KEY, TARGET)])


def saleprice_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats(houses(spark, tables_dir), "overallqual", TARGET)


SALEPRICE_BOX_STATS_SQL = """
with d as (select overallqual, saleprice from houses where saleprice is not null),
q as (select overallqual, count(*)::bigint as n, quantile_cont(saleprice, 0.25) as q1, quantile_cont(saleprice, 0.5) as median,
             quantile_cont(saleprice, 0.75) as q3 from d group by 1)
select q.overallqual, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 as iqr,
  min(d.saleprice) filter (where d.saleprice >= q.q1 - 1.5 * (q.q3 - q.q1)) as lower,
  max(d.saleprice) filter (where d.saleprice <= q.q3 + 1.5 * (q.q3 - q.q1)) as upper,
  count(*) filter (where d.saleprice < q.q1 - 1.5 * (q.q3 - q.q1) or d.saleprice > q.q3 + 1.5 * (q.q3 - q.q1))::bigint as outliers
from q join d on d.overallqual = q.overallqual group by q.overallqual, q.n, q.q1, q.median, q.q3
"""


def saleprice_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return density_table(houses(spark, tables_dir), TARGET, 200)


SALEPRICE_DENSITY_SQL = """
with v as (select saleprice as v from houses where saleprice is not null),
s as (select count(*) as n, min(v) as lo, max(v) as hi, avg(v) as m, stddev_samp(v) as sd, stddev_pop(v) as sp from v),
g as (select range::int as i, s.lo + range * (s.hi - s.lo) / 199 as x from range(200), s)
select g.i, g.x,
  sum(exp(-0.5 * power((g.x - v.v) / (s.sd * power(s.n, -0.2)), 2)) / sqrt(2 * pi())) / (s.n * s.sd * power(s.n, -0.2)) as kde,
  exp(-0.5 * power((g.x - s.m) / s.sp, 2)) / (s.sp * sqrt(2 * pi())) as normal
from g cross join v cross join s group by g.i, g.x, s.n, s.sd, s.m, s.sp
"""


def house_area_price_joint_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = houses(spark, tables_dir).where(F.col(TARGET).isNotNull())
    j = joint_histogram(h, "grlivarea", TARGET, 20)
    return j.select(F.col("xb").alias("area_bin"), F.col("yb").alias("price_bin"), "n")


HOUSE_AREA_PRICE_JOINT_HISTOGRAM_SQL = """
with d as (select grlivarea::double as a, saleprice as p from houses where saleprice is not null and grlivarea is not null),
s as (select min(a) as alo, max(a) as ahi, min(p) as plo, max(p) as phi from d)
select case when s.ahi = s.alo then 0 else least(greatest(floor((d.a - s.alo) / ((s.ahi - s.alo) / 20)), 0), 19) end::int as area_bin,
       case when s.phi = s.plo then 0 else least(greatest(floor((d.p - s.plo) / ((s.phi - s.plo) / 20)), 0), 19) end::int as price_bin,
       count(*)::bigint as n
from d, s group by 1, 2
"""


def house_largest_living_area(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    h = houses(spark, tables_dir)
    t = top_k(h, [F.col("grlivarea").desc(), F.col(KEY).asc()], k, [KEY, "grlivarea", TARGET])
    return t.select(F.col("rank").cast("int"), KEY, "grlivarea", TARGET)


HOUSE_LARGEST_LIVING_AREA_SQL = """
select (row_number() over (order by grlivarea desc, house_id))::int as rank, house_id, grlivarea, saleprice
from houses order by grlivarea desc, house_id limit 10
"""


def saleprice_extreme_zscores(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    h = houses(spark, tables_dir).where(F.col(TARGET).isNotNull())
    st = h.agg(F.avg(TARGET), F.stddev_pop(TARGET)).first()
    z = h.select(KEY, ((F.col(TARGET) - F.lit(st[0])) / F.lit(st[1])).alias("z"))
    low = top_k(z, [F.col("z").asc(), F.col(KEY).asc()], k, [KEY, "z"]).withColumn("side", F.lit("low"))
    high = top_k(z, [F.col("z").desc(), F.col(KEY).asc()], k, [KEY, "z"]).withColumn("side", F.lit("high"))
    return low.unionByName(high).select("side", F.col("rank").cast("int"), KEY, "z")


SALEPRICE_EXTREME_ZSCORES_SQL = """
with z as (select house_id, (saleprice - (select avg(saleprice) from houses)) / (select stddev_pop(saleprice) from houses) as z
           from houses where saleprice is not null),
lo as (select 'low' as side, (row_number() over (order by z, house_id))::int as rank, house_id, z from z),
hi as (select 'high' as side, (row_number() over (order by z desc, house_id))::int as rank, house_id, z from z)
select * from lo where rank <= 10 union all select * from hi where rank <= 10
"""


def saleprice_qq_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qq_table(houses(spark, tables_dir), TARGET)


def price_baseline_metrics(h: DataFrame, group: str = "neighborhood") -> DataFrame:
    """Metrics of predicting log1p(price) by the train mean of its group."""
    train = h.where(F.col(TARGET).isNotNull()).select(group, F.col(TARGET).alias("price"), F.log1p(TARGET).alias("y"))
    means = train.groupBy(group).agg(F.avg("y").alias("pred"))
    j = train.join(means, group)
    err = F.col("pred") - F.col("y")
    m = j.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("sse"), F.var_pop("y").alias("vy"),
        F.avg(F.abs(F.expm1("pred") - F.col("price"))).alias("price_mae"),
    )
    r2 = F.when(F.col("vy") > 0, F.lit(1.0) - F.col("sse") / (F.col("vy") * F.col("n")))
    return m.select("n", "mae", "rmse", r2.alias("r2"), "price_mae")


def house_price_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_baseline_metrics(houses(spark, tables_dir))


HOUSE_PRICE_BASELINE_METRICS_SQL = """
with t as (select neighborhood, saleprice as price, ln(1 + saleprice) as y from houses where saleprice is not null),
m as (select neighborhood, avg(y) as pred from t group by 1),
j as (select t.*, m.pred from t join m using (neighborhood))
select count(*)::bigint as n, avg(abs(pred - y)) as mae, sqrt(avg((pred - y) * (pred - y))) as rmse,
  case when var_pop(y) > 0 then 1 - sum((y - pred) * (y - pred)) / sum((y - (select avg(y) from t)) * (y - (select avg(y) from t))) end as r2,
  avg(abs(exp(pred) - 1 - price)) as price_mae
from j
"""
