"""Property parcels and their recorded sales (valuation log errors).

Profiles, the training frame, derived features, fills and the six-month
prediction patch.  Group statistics (per county or city) are computed with a
grouped aggregate and joined back rather than with a window, so a county that
holds most parcels is combined map-side instead of landing in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.stats import null_if_nan
from tabforge.operators.columns import align_columns, double_columns, to_long
from tabforge.operators.impute import column_percentiles, missing_flag, random_count_fill
from tabforge.operators.ordering import exact_percentiles
from tabforge.operators.profile import (
    column_roles, histogram, key_multiplicity, missing_profile, schema_profile, spearman_matrix,
    target_correlations, window_trend,
)
from tabforge.sources.tables import read_table

# Exclusive log-error bounds used to trim the training frame.
TRIM_LOW, TRIM_HIGH = -0.4, 0.419
# The six sale months predicted for every parcel, and the constant baseline.
PREDICTION_MONTHS = ["201610", "201611", "201612", "201710", "201711", "201712"]
BASELINE_LOGERROR = 0.0114572


def parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parcels")


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "valuation_errors")


def training_frame(sales_df: DataFrame, parcels_df: DataFrame) -> DataFrame:
    """Trimmed sales joined to parcel attributes, with sale year, month and quarter."""
    s = sales_df.where((F.col("logerror") > TRIM_LOW) & (F.col("logerror") < TRIM_HIGH))
    joined = s.join(parcels_df, "parcelid", "left")
    attrs = [c for c in parcels_df.columns if c != "parcelid"]
    d = F.col("transactiondate")
    return joined.select(
        "parcelid", "logerror",
        F.year(d).alias("transactiondate_year"), F.month(d).alias("transactiondate_month"),
        F.quarter(d).alias("transactiondate"), *attrs,
    )


def parcel_training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_frame(sales(spark, tables_dir), parcels(spark, tables_dir))


def parcel_training_frame_sql(attrs: list[str]) -> str:
    cols = ", ".join(f"p.{c}" for c in attrs)
    return f"""
select v.parcelid, v.logerror, year(v.transactiondate)::int as transactiondate_year,
  month(v.transactiondate)::int as transactiondate_month, quarter(v.transactiondate)::int as transactiondate, {cols}
from valuation_errors v left join parcels p on p.parcelid = v.parcelid
where v.logerror > -0.4 and v.logerror < 0.419
"""


PARCEL_ATTRIBUTES = (
    "airconditioningtypeid architecturalstyletypeid basementsqft bathroomcnt bedroomcnt buildingclasstypeid "
    "buildingqualitytypeid calculatedbathnbr calculatedfinishedsquarefeet finishedsquarefeet12 finishedsquarefeet15 "
    "finishedsquarefeet50 fips fireplacecnt fullbathcnt garagecarcnt garagetotalsqft heatingorsystemtypeid latitude "
    "longitude lotsizesquarefeet numberofstories poolcnt propertylandusetypeid regionidcity regionidcounty "
    "regionidneighborhood regionidzip roomcnt unitcnt yearbuilt structuretaxvaluedollarcnt taxvaluedollarcnt "
    "assessmentyear landtaxvaluedollarcnt taxamount taxdelinquencyyear censustractandblock hashottuborspa "
    "fireplaceflag taxdelinquencyflag propertycountylandusecode propertyzoningdesc"
).split()

PARCEL_TRAINING_FRAME_SQL = parcel_training_frame_sql(PARCEL_ATTRIBUTES)


def parcel_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_profile(parcels(spark, tables_dir))


def parcel_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_profile(parcels(spark, tables_dir))


def _null_count_sql(c: str, double: bool) -> str:
    return f"count(*) filter (where {c} is null{' or isnan(' + c + ')' if double else ''})"


def parcel_missing_profile_sql(cols: list[tuple[str, bool]]) -> str:
    parts = [
        f"select '{c}' as column, {_null_count_sql(c, d)}::bigint as null_count, "
        f"{_null_count_sql(c, d)} / count(*) as null_ratio from parcels"
        for c, d in cols
    ]
    return "\nunion all\n".join(parts)


def parcel_schema_profile_sql(cols: list[tuple[str, str]]) -> str:
    parts = []
    for k, (c, t) in enumerate(cols):
        d = t == "double"
        parts.append(
            f"select {k + 1} as position, '{c}' as column, '{t}' as data_type, "
            f"(count(*) - {_null_count_sql(c, d)})::bigint as non_null from parcels"
        )
    return "\nunion all\n".join(parts)


_PARCEL_TYPES = [("parcelid", "bigint")] + [
    (c, "string" if c in ("hashottuborspa", "fireplaceflag", "taxdelinquencyflag",
                          "propertycountylandusecode", "propertyzoningdesc") else "double")
    for c in PARCEL_ATTRIBUTES
]
PARCEL_SCHEMA_PROFILE_SQL = parcel_schema_profile_sql(_PARCEL_TYPES)
PARCEL_MISSING_PROFILE_SQL = parcel_missing_profile_sql([(c, t == "double") for c, t in _PARCEL_TYPES])
PARCEL_DOUBLES = [c for c, t in _PARCEL_TYPES if t == "double"]


def parcel_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parcels(spark, tables_dir)
    return column_roles(p, [c for c in p.columns if c != "parcelid"])


def parcel_column_roles_sql(cols: list[tuple[str, str]]) -> str:
    parts = []
    for c, t in cols:
        if c == "parcelid":
            continue
        v = f"(case when isnan({c}) then null else {c} end)" if t == "double" else c
        levels = f"(count(distinct {v}) + max(case when {v} is null then 1 else 0 end))"
        role = (f"case when {levels} <= 1 then 'constant' when {'true' if t == 'string' else 'false'} "
                f"or {levels} < 20 then 'categorical' else 'continuous' end")
        parts.append(f"select '{c}' as column, {levels}::bigint as levels, {role} as role from parcels")
    return "\nunion all\n".join(parts)


PARCEL_COLUMN_ROLES_SQL = parcel_column_roles_sql(_PARCEL_TYPES)


def parcel_spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parcels(spark, tables_dir)
    return spearman_matrix(p, double_columns(p))


def parcel_target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parcels(spark, tables_dir)
    joined = sales(spark, tables_dir).select("parcelid", "logerror").join(p, "parcelid")
    return target_correlations(joined, double_columns(p), "logerror")


def parcel_target_correlations_sql(cols: list[str]) -> str:
    parts = []
    for c in cols:
        x = f"(case when isnan(p.{c}) then null else p.{c} end)"
        parts.append(
            f"select '{c}' as column, count({x})::bigint as n, "
            f"case when count({x}) < 2 or var_pop({x}) = 0 then null else corr({x}, v.logerror) end as r "
            f"from valuation_errors v join parcels p on p.parcelid = v.parcelid"
        )
    body = "\nunion all\n".join(parts)
    return f"""
with s as ({body}),
r as (select *, case when r is null then null else row_number() over (partition by r is null order by r desc, "column") end as rank from s)
select "column", n, r, rank::int as rank, coalesce(rank <= 10 or r > 0.02 or r < -0.01, false) as keep from r
"""


PARCEL_TARGET_CORRELATIONS_SQL = parcel_target_correlations_sql(PARCEL_DOUBLES)


def _group_means(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    v = null_if_nan(F.col(value))
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(F.avg(v).alias(name))


def tax_group_deviation(p: DataFrame) -> DataFrame:
    """Structure tax value against its county and city means."""
    value = "structuretaxvaluedollarcnt"
    county = _group_means(p, "regionidcounty", value, "county_mean")
    city = _group_means(p, "regionidcity", value, "city_mean")
    j = p.select("parcelid", "regionidcounty", "regionidcity", null_if_nan(F.col(value)).alias("v"))
    j = j.join(county, "regionidcounty", "left").join(city, "regionidcity", "left")
    return j.select(
        "parcelid", "county_mean", (F.col("v") - F.col("county_mean")).alias("county_diff"),
        "city_mean", (F.col("v") - F.col("city_mean")).alias("city_diff"),
        F.try_divide(F.abs(F.col("v") - F.col("city_mean")), F.col("city_mean")).alias("city_rel"),
    )


def parcel_tax_group_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tax_group_deviation(parcels(spark, tables_dir))


PARCEL_TAX_GROUP_DEVIATION_SQL = """
with c as (select regionidcounty, avg(structuretaxvaluedollarcnt) as m from parcels where regionidcounty is not null group by 1),
t as (select regionidcity, avg(structuretaxvaluedollarcnt) as m from parcels where regionidcity is not null group by 1)
select p.parcelid, c.m as county_mean, p.structuretaxvaluedollarcnt - c.m as county_diff,
  t.m as city_mean, p.structuretaxvaluedollarcnt - t.m as city_diff,
  case when t.m = 0 then null else abs(p.structuretaxvaluedollarcnt - t.m) / t.m end as city_rel
from parcels p left join c on c.regionidcounty = p.regionidcounty left join t on t.regionidcity = p.regionidcity
"""


def centroid_distance(p: DataFrame) -> DataFrame:
    """Distance from the mean position of the parcel's county and city (stored units)."""
    pos = p.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())

    def centres(group: str, tag: str) -> DataFrame:
        return pos.where(F.col(group).isNotNull()).groupBy(group).agg(
            F.avg("latitude").alias(f"{tag}_lat"), F.avg("longitude").alias(f"{tag}_lon")
        )

    j = p.select("parcelid", "regionidcounty", "regionidcity", "latitude", "longitude")
    j = j.join(centres("regionidcounty", "co"), "regionidcounty", "left").join(centres("regionidcity", "ci"), "regionidcity", "left")

    def dist(tag: str):
        return F.sqrt(F.pow(F.col("latitude") - F.col(f"{tag}_lat"), 2) + F.pow(F.col("longitude") - F.col(f"{tag}_lon"), 2))

    return j.select("parcelid", dist("co").alias("county_dist"), dist("ci").alias("city_dist"))


def parcel_centroid_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centroid_distance(parcels(spark, tables_dir))


PARCEL_CENTROID_DISTANCE_SQL = """
with pos as (select * from parcels where latitude is not null and longitude is not null),
c as (select regionidcounty, avg(latitude) as la, avg(longitude) as lo from pos where regionidcounty is not null group by 1),
t as (select regionidcity, avg(latitude) as la, avg(longitude) as lo from pos where regionidcity is not null group by 1)
select p.parcelid, sqrt(pow(p.latitude - c.la, 2) + pow(p.longitude - c.lo, 2)) as county_dist,
  sqrt(pow(p.latitude - t.la, 2) + pow(p.longitude - t.lo, 2)) as city_dist
from parcels p left join c on c.regionidcounty = p.regionidcounty left join t on t.regionidcity = p.regionidcity
"""


def robust_area_fill(p: DataFrame) -> DataFrame:
    """Fill finishedsquarefeet50 with (p1 + p99)/2 and finishedsquarefeet15 with the
    mean of values at or below its p99, keeping 0/1 flags of the filled rows."""
    p1, p99 = column_percentiles(p, "finishedsquarefeet50", [0.01, 0.99])
    mid = None if p1 is None else (p1 + p99) / 2
    (q99,) = column_percentiles(p, "finishedsquarefeet15", [0.99])
    f15 = null_if_nan(F.col("finishedsquarefeet15"))
    mean_low = p.agg(F.avg(F.when(f15 <= F.lit(q99), f15))).first()[0] if q99 is not None else None
    return p.select(
        "parcelid",
        F.coalesce(null_if_nan(F.col("finishedsquarefeet50")), F.lit(mid).cast("double")).alias("finishedsquarefeet50"),
        missing_flag("finishedsquarefeet50").alias("fsf50_isnull"),
        F.coalesce(f15, F.lit(mean_low).cast("double")).alias("finishedsquarefeet15"),
        missing_flag("finishedsquarefeet15").alias("fsf15_isnull"),
    )


def parcel_robust_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robust_area_fill(parcels(spark, tables_dir))


PARCEL_ROBUST_IMPUTE_SQL = """
with q as (select quantile_cont(finishedsquarefeet50, 0.01) as a, quantile_cont(finishedsquarefeet50, 0.99) as b,
                  quantile_cont(finishedsquarefeet15, 0.99) as c from parcels),
m as (select avg(finishedsquarefeet15) as m from parcels, q where finishedsquarefeet15 <= q.c)
select parcelid, coalesce(finishedsquarefeet50, (q.a + q.b) / 2) as finishedsquarefeet50,
  (finishedsquarefeet50 is null)::int as fsf50_isnull,
  coalesce(finishedsquarefeet15, m.m) as finishedsquarefeet15, (finishedsquarefeet15 is null)::int as fsf15_isnull
from parcels, q, m
"""

RANDOM_FILL_SEED = 2017


def parcel_random_impute(spark: SparkSession, tables_dir: str, seed: int = RANDOM_FILL_SEED) -> DataFrame:
    """Random fills of bath and garage counts, reproducible per parcel."""
    p = parcels(spark, tables_dir)
    return p.select(
        "parcelid",
        random_count_fill("fullbathcnt", "parcelid", seed, "uniform3").alias("fullbathcnt"),
        random_count_fill("garagecarcnt", "parcelid", seed + 1, "abs_normal").alias("garagecarcnt"),
        missing_flag("garagecarcnt").alias("garage_isnull"),
    )


def area_tail_flags(p: DataFrame) -> DataFrame:
    c = "calculatedfinishedsquarefeet"
    p1, p99 = column_percentiles(p, c, [0.01, 0.99])
    mean = p.agg(F.avg(null_if_nan(F.col(c)))).first()[0]
    area = F.coalesce(null_if_nan(F.col(c)), F.lit(mean).cast("double"))
    lo, hi = F.lit(p1).cast("double"), F.lit(p99).cast("double")
    def flag(cond):
        return F.coalesce(cond, F.lit(False)).cast("int")
    return p.select(
        "parcelid", area.alias("area"), flag(area < lo).alias("low"),
        flag((area > lo) & (area < hi)).alias("mid"), flag(area > hi).alias("high"),
    )


def parcel_area_tail_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_tail_flags(parcels(spark, tables_dir))


PARCEL_AREA_TAIL_FLAGS_SQL = """
with q as (select quantile_cont(calculatedfinishedsquarefeet, 0.01) as p1,
                  quantile_cont(calculatedfinishedsquarefeet, 0.99) as p99, avg(calculatedfinishedsquarefeet) as m from parcels),
a as (select parcelid, coalesce(calculatedfinishedsquarefeet, q.m) as area, q.p1, q.p99 from parcels, q)
select parcelid, area, coalesce(area < p1, false)::int as low, coalesce(area > p1 and area < p99, false)::int as mid,
  coalesce(area > p99, false)::int as high from a
"""


def ratio_features(p: DataFrame) -> DataFrame:
    """Differences, sums, ratios, logs, flags and unit-sphere coordinates per parcel."""
    c = {k: null_if_nan(F.col(k)) for k in p.columns if k != "parcelid" and k in PARCEL_DOUBLES}
    phi = F.radians(c["latitude"] / F.lit(1e6))
    lam = F.radians(c["longitude"] / F.lit(1e6))
    gap = c["finishedsquarefeet15"] - c["calculatedfinishedsquarefeet"]
    return p.select(
        "parcelid",
        (F.lit(2018.0) - c["yearbuilt"]).alias("value_life"),
        F.coalesce((c["bedroomcnt"] >= 2) & (c["bathroomcnt"] >= 2), F.lit(False)).cast("int").alias("is_premium"),
        (c["structuretaxvaluedollarcnt"] - c["landtaxvaluedollarcnt"]).alias("new_value"),
        (c["structuretaxvaluedollarcnt"] + c["taxvaluedollarcnt"] + c["landtaxvaluedollarcnt"]).alias("all_value"),
        F.try_divide(c["calculatedfinishedsquarefeet"], c["finishedsquarefeet12"]).alias("area_error"),
        F.try_divide(c["calculatedfinishedsquarefeet"], c["lotsizesquarefeet"]).alias("area_prop"),
        F.try_divide(c["structuretaxvaluedollarcnt"], c["landtaxvaluedollarcnt"]).alias("value_prop"),
        F.coalesce(F.try_divide(c["garagetotalsqft"], c["garagecarcnt"]), F.lit(0.0)).alias("garage_avg"),
        F.when(gap.isNotNull(), F.log(F.greatest(gap, F.lit(0.0)) + F.lit(1.0))).alias("non_live"),
        (F.cos(phi) * F.cos(lam)).alias("sx"),
        (F.cos(phi) * F.sin(lam)).alias("sy"),
        F.sin(phi).alias("sz"),
    )


def parcel_ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratio_features(parcels(spark, tables_dir))


PARCEL_RATIO_FEATURES_SQL = """
select parcelid, 2018 - yearbuilt as value_life,
  coalesce(bedroomcnt >= 2 and bathroomcnt >= 2, false)::int as is_premium,
  structuretaxvaluedollarcnt - landtaxvaluedollarcnt as new_value,
  structuretaxvaluedollarcnt + taxvaluedollarcnt + landtaxvaluedollarcnt as all_value,
  case when finishedsquarefeet12 = 0 then null else calculatedfinishedsquarefeet / finishedsquarefeet12 end as area_error,
  case when lotsizesquarefeet = 0 then null else calculatedfinishedsquarefeet / lotsizesquarefeet end as area_prop,
  case when landtaxvaluedollarcnt = 0 then null else structuretaxvaluedollarcnt / landtaxvaluedollarcnt end as value_prop,
  coalesce(case when garagecarcnt = 0 then null else garagetotalsqft / garagecarcnt end, 0) as garage_avg,
  ln(greatest(finishedsquarefeet15 - calculatedfinishedsquarefeet, 0) + 1) + (finishedsquarefeet15 - calculatedfinishedsquarefeet) * 0 as non_live,
  cos(radians(latitude / 1e6)) * cos(radians(longitude / 1e6)) as sx,
  cos(radians(latitude / 1e6)) * sin(radians(longitude / 1e6)) as sy,
  sin(radians(latitude / 1e6)) as sz
from parcels
"""


def robust_scale_fit(df: DataFrame, cols: list[str], buckets: int | None = None) -> DataFrame:
    """column, median, q1, q3, iqr per column over its non-null values."""
    long = to_long(df, [], cols)
    q = exact_percentiles(long, "value", [0.5, 0.25, 0.75], ["median", "q1", "q3"], ["column"], buckets)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(q, "column", "left")
    return out.select("column", "median", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def parcel_robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parcels(spark, tables_dir)
    return robust_scale_fit(p, double_columns(p))


PARCEL_ROBUST_SCALE_SQL = "\nunion all\n".join(
    f"select '{c}' as column, quantile_cont({c}, 0.5) as median, quantile_cont({c}, 0.25) as q1, "
    f"quantile_cont({c}, 0.75) as q3, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) as iqr from parcels"
    for c in PARCEL_DOUBLES
)


def single_sale_errors(sales_df: DataFrame) -> DataFrame:
    """parcelid, logerror for parcels with exactly one sale record."""
    g = sales_df.groupBy("parcelid").agg(F.count(F.lit(1)).alias("m"), F.first("logerror").alias("logerror"),
                                         F.first("transactiondate").alias("transactiondate"))
    return g.where(F.col("m") == 1).drop("m")


def known_override(predictions: DataFrame, sales_df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace every prediction column with the known error of single-sale parcels."""
    known = single_sale_errors(sales_df).select("parcelid", F.col("logerror").alias("__known"))
    j = predictions.join(known, "parcelid", "left")
    return j.select("parcelid", *[F.coalesce(F.col("__known"), F.col(c)).alias(c) for c in cols])


def parcel_known_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [f"p{m}" for m in PREDICTION_MONTHS]
    base = parcels(spark, tables_dir).select("parcelid", *[F.lit(BASELINE_LOGERROR).alias(c) for c in cols])
    return known_override(base, sales(spark, tables_dir), cols)


PARCEL_KNOWN_OVERRIDE_SQL = """
with k as (select parcelid, min(logerror) as e from valuation_errors group by parcelid having count(*) = 1)
select p.parcelid, """ + ", ".join(f"coalesce(k.e, 0.0114572) as p{m}" for m in PREDICTION_MONTHS) + """
from parcels p left join k on k.parcelid = p.parcelid
"""


def valuation_drop_repeated_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_sale_errors(sales(spark, tables_dir)).select("parcelid", "logerror", "transactiondate")


VALUATION_DROP_REPEATED_PARCELS_SQL = """
select parcelid, min(logerror) as logerror, min(transactiondate) as transactiondate
from valuation_errors group by parcelid having count(*) = 1
"""


def valuation_key_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_multiplicity(sales(spark, tables_dir), "parcelid")


VALUATION_KEY_MULTIPLICITY_SQL = """
select m, count(*)::bigint as parcels from (select parcelid, count(*)::bigint as m from valuation_errors group by 1) group by m
"""


def logerror_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram(sales(spark, tables_dir), "logerror", 50)


LOGERROR_HISTOGRAM_SQL = """
with s as (select min(logerror) as lo, max(logerror) as hi, (max(logerror) - min(logerror)) / 50 as w from valuation_errors),
b as (select least(floor((logerror - s.lo) / s.w), 49)::int as bin from valuation_errors, s),
g as (select range::int as bin from range(50))
select g.bin, s.lo + g.bin * s.w as lo, s.lo + (g.bin + 1) * s.w as hi, count(b.bin)::bigint as n
from g cross join s left join b on b.bin = g.bin group by g.bin, s.lo, s.w
"""

LOGERROR_PERCENTILE_POINTS = [0.5, 1.0, 50.0, 99.0, 99.5]


def logerror_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    probs = [q / 100 for q in LOGERROR_PERCENTILE_POINTS]
    pct = exact_percentiles(sales(spark, tables_dir), "logerror", probs)
    return pct.select(F.inline(F.array(*[
        F.struct(F.lit(q).alias("q"), F.col(f"p{j}").alias("value")) for j, q in enumerate(LOGERROR_PERCENTILE_POINTS)
    ])))


LOGERROR_PERCENTILES_SQL = "\nunion all\n".join(
    f"select {q}::double as q, quantile_cont(logerror, {q / 100}) as value from valuation_errors"
    for q in LOGERROR_PERCENTILE_POINTS
)


def logerror_winsorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = sales(spark, tables_dir)
    p1, p99 = column_percentiles(s, "logerror", [0.01, 0.99])
    clipped = F.least(F.greatest(F.col("logerror"), F.lit(p1)), F.lit(p99))
    return s.select("parcelid", "transactiondate", "logerror", clipped.alias("clipped"))


LOGERROR_WINSORIZE_SQL = """
with q as (select quantile_cont(logerror, 0.01) as a, quantile_cont(logerror, 0.99) as b from valuation_errors)
select parcelid, transactiondate, logerror, least(greatest(logerror, q.a), q.b) as clipped from valuation_errors, q
"""


def logerror_trend_by_area(spark: SparkSession, tables_dir: str, half_width: float = 100.0) -> DataFrame:
    s = sales(spark, tables_dir).select("parcelid", "logerror")
    p = parcels(spark, tables_dir).select("parcelid", F.col("calculatedfinishedsquarefeet").alias("area"))
    j = s.join(p, "parcelid").where(F.col("area").isNotNull() & ~F.isnan("area"))
    return window_trend(j, "area", "logerror", half_width)


LOGERROR_TREND_BY_AREA_SQL = """
with r as (select p.calculatedfinishedsquarefeet as area, v.logerror from valuation_errors v
           join parcels p on p.parcelid = v.parcelid where p.calculatedfinishedsquarefeet is not null),
a as (select distinct area from r)
select a.area, count(*)::bigint as n, avg(r.logerror) as trend
from a join r on r.area >= a.area - 100 and r.area <= a.area + 100 group by a.area
"""

APPROX_QUANTILE_POINTS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_logerror_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch; rank error about 1/accuracy)."""
    s = sales(spark, tables_dir)
    row = s.agg(F.percentile_approx("logerror", APPROX_QUANTILE_POINTS, accuracy).alias("v"))
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(q).alias("q"), F.col("v")[j].alias("value")) for j, q in enumerate(APPROX_QUANTILE_POINTS)
    ])))


def parcel_spearman_matrix_sql(cols: list[str]) -> str:
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            parts.append(
                f"select '{a}' as a, '{b}' as b, count(*)::bigint as n, "
                f"case when count(*) < 2 or var_pop(ra) = 0 or var_pop(rb) = 0 then null else corr(ra, rb) end as rho "
                f"from (select rank() over (order by {a}) + (count(*) over (partition by {a}) - 1) / 2.0 as ra, "
                f"rank() over (order by {b}) + (count(*) over (partition by {b}) - 1) / 2.0 as rb "
                f"from parcels where {a} is not null and {b} is not null)"
            )
    pairs = "\nunion all\n".join(parts)
    diag = "\nunion all\n".join(
        f"select '{c}' as a, '{c}' as b, count({c})::bigint as n, "
        f"case when count({c}) >= 2 and var_pop({c}) > 0 then 1.0 end as rho from parcels" for c in cols)
    return f"with p as ({pairs})\nselect a, b, n, rho from p union all select b, a, n, rho from p union all {diag}"


PARCEL_SPEARMAN_MATRIX_SQL = parcel_spearman_matrix_sql(PARCEL_DOUBLES)


def interaction_features(p: DataFrame) -> DataFrame:
    """Products, powers, ratios, flags and level frequencies of parcel attributes."""
    c = {k: null_if_nan(F.col(k)) for k in p.columns if k in PARCEL_DOUBLES}
    value, structure, area = c["taxvaluedollarcnt"], c["structuretaxvaluedollarcnt"], c["calculatedfinishedsquarefeet"]
    zoning = p.groupBy(F.col("propertyzoningdesc").alias("zoning")).agg(F.count("*").alias("zoning_n"))
    top = zoning.where("zoning is not null").orderBy(F.desc("zoning_n"), "zoning").select("zoning").first()
    fill = F.lit(top[0] if top else None)
    shares = p.groupBy(F.coalesce("propertyzoningdesc", fill).alias("zoning")).agg((F.count("*") / F.lit(float(max(p.count(), 1)))).alias("zoning_share"))
    features = p.select(
        "parcelid",
        (value * c["taxamount"]).alias("tax_score"),
        F.try_divide(value, c["taxamount"]).alias("value_ratio"),
        (structure * structure).alias("structure_2"),
        (structure * structure * structure).alias("structure_3"),
        F.try_divide(value, c["finishedsquarefeet15"]).alias("area_value"),
        F.try_divide(c["finishedsquarefeet12"], c["finishedsquarefeet15"]).alias("living_prop2"),
        (c["lotsizesquarefeet"] - area).alias("extra_space"),
        (c["finishedsquarefeet15"] - c["finishedsquarefeet12"]).alias("extra_space2"),
        F.when((c["roomcnt"] == 0) & area.isNotNull(), F.lit(0.0)).otherwise(F.try_divide(area, c["roomcnt"])).alias("room_size"),
        (c["assessmentyear"] - c["yearbuilt"]).alias("years_passed"),
        F.coalesce((c["fireplacecnt"] >= 1) & (c["poolcnt"] >= 1), F.lit(False)).cast("int").alias("is_premium2"),
        F.coalesce(c["yearbuilt"] >= 2000, F.lit(False)).cast("int").alias("after_2000"),
        c["regionidzip"].alias("regionidzip"), c["regionidcity"].alias("regionidcity"), F.coalesce("propertyzoningdesc", fill).alias("zoning"),
    )
    for column, name in (("regionidzip", "zip_count"), ("regionidcity", "city_count")):
        features = features.join(features.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(name)), column, "left")
    return features.join(shares, "zoning", "left").drop("regionidzip", "regionidcity", "zoning")


def parcel_interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interaction_features(parcels(spark, tables_dir))


PARCEL_INTERACTION_FEATURES_SQL = """
with m as (select propertyzoningdesc as z from parcels where propertyzoningdesc is not null group by 1 order by count(*) desc, z::blob limit 1),
p as (select *, coalesce(propertyzoningdesc, (select z from m)) as zoning from parcels)
select parcelid, taxvaluedollarcnt * taxamount as tax_score, taxvaluedollarcnt / nullif(taxamount, 0) as value_ratio,
  structuretaxvaluedollarcnt ** 2 as structure_2, structuretaxvaluedollarcnt ** 3 as structure_3,
  taxvaluedollarcnt / nullif(finishedsquarefeet15, 0) as area_value,
  finishedsquarefeet12 / nullif(finishedsquarefeet15, 0) as living_prop2,
  lotsizesquarefeet - calculatedfinishedsquarefeet as extra_space, finishedsquarefeet15 - finishedsquarefeet12 as extra_space2,
  case when roomcnt = 0 and calculatedfinishedsquarefeet is not null then 0 else calculatedfinishedsquarefeet / nullif(roomcnt, 0) end as room_size,
  assessmentyear - yearbuilt as years_passed, coalesce(fireplacecnt >= 1 and poolcnt >= 1, false)::int as is_premium2,
  coalesce(yearbuilt >= 2000, false)::int as after_2000,
  case when regionidzip is not null then count(*) over (partition by regionidzip) end as zip_count,
  case when regionidcity is not null then count(*) over (partition by regionidcity) end as city_count,
  case when zoning is not null then (count(*) over (partition by zoning)) / (select count(*) from parcels) end as zoning_share
from p
"""


def scoring_frame(parcels_df: DataFrame, training: DataFrame) -> DataFrame:
    """Every parcel at each predicted sale month, with exactly the columns of the training frame."""
    months = F.explode(F.array(*[F.to_date(F.lit(f"{m[:4]}-{m[4:]}-01")) for m in PREDICTION_MONTHS]))
    d = F.col("sold")
    dated = parcels_df.select("*", months.alias("sold")).withColumns({
        "transactiondate_year": F.year(d), "transactiondate_month": F.month(d), "transactiondate": F.quarter(d),
    })
    return align_columns(dated, training.schema)


def parcel_scoring_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring_frame(parcels(spark, tables_dir), parcel_training_frame(spark, tables_dir))


PARCEL_SCORING_FRAME_SQL = f"""
select parcelid, null::double as logerror, y::int as transactiondate_year, m::int as transactiondate_month, 4 as transactiondate,
  {", ".join(PARCEL_ATTRIBUTES)}
from parcels, (values (2016), (2017)) years(y), (values (10), (11), (12)) months(m)
"""
