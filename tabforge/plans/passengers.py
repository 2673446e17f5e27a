"""Ship passengers: title and family features, fills, bands, survival profiles and curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.stats import keyed_uniform
from tabforge.operators.encode import equal_width_bands, fixed_bands, quantile_bands
from tabforge.operators.metrics import classification_report
from tabforge.operators.ordering import exact_percentiles
from tabforge.operators.profile import group_mean_interval, group_rates
from tabforge.operators.ranking import pr_curve, roc_auc
from tabforge.sources.tables import read_table

KEY, LABEL = "passengerid", "survived"

# Title groups: rare honorifics are pooled; French forms map to English ones.
RARE_TITLES = ["Lady", "Countess", "Capt", "Col", "Don", "Dr", "Major", "Rev", "Sir", "Jonkheer", "Dona"]
TITLE_ALIASES = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}
# Integer code of each grouped title; anything else (or none) is 0.
TITLE_CODES = {"Mr": 1, "Miss": 2, "Mrs": 3, "Master": 4, "Rare": 5}
# Fixed right-closed fare edges used by the survival features.
FARE_EDGES = [7.91, 14.454, 31.0]
HOLDOUT_SEED = 42


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers")


def grouped_title(name: F.Column) -> F.Column:
    raw = F.nullif(F.regexp_extract(name, r"([A-Za-z]+)\.", 1), F.lit(""))
    out = F.when(raw.isin(RARE_TITLES), F.lit("Rare"))
    for src, dst in TITLE_ALIASES.items():
        out = out.when(raw == src, F.lit(dst))
    return out.otherwise(raw)


def title_features(df: DataFrame) -> DataFrame:
    title = grouped_title(F.col("name"))
    code = F.lit(0)
    for t, c in reversed(list(TITLE_CODES.items())):
        code = F.when(F.col("title") == t, F.lit(c)).otherwise(code)
    fam = F.col("sibsp") + F.col("parch") + F.lit(1)
    sex = F.when(F.col("sex") == "female", F.lit(1)).when(F.col("sex") == "male", F.lit(0))
    return df.select(KEY, title.alias("title"), "sibsp", "parch", "sex").select(
        KEY, "title", F.coalesce(code, F.lit(0)).cast("int").alias("title_code"), fam.cast("int").alias("family_size"),
        (fam == 1).cast("int").alias("is_alone"), sex.cast("int").alias("sex_code"),
    )


def passenger_title_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_features(passengers(spark, tables_dir))


PASSENGER_TITLE_FEATURES_SQL = """
with t as (select passengerid, nullif(regexp_extract(name, '([A-Za-z]+)\\.', 1), '') as raw, sibsp, parch, sex from passengers),
g as (select *, case when raw in ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona') then 'Rare'
                     when raw in ('Mlle', 'Ms') then 'Miss' when raw = 'Mme' then 'Mrs' else raw end as title from t)
select passengerid, title,
  (case title when 'Mr' then 1 when 'Miss' then 2 when 'Mrs' then 3 when 'Master' then 4 when 'Rare' then 5 else 0 end)::int as title_code,
  (sibsp + parch + 1)::int as family_size, (sibsp + parch + 1 = 1)::int as is_alone,
  (case sex when 'female' then 1 when 'male' then 0 end)::int as sex_code
from g
"""


def passenger_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = passengers(spark, tables_dir)
    return p.select(KEY, equal_width_bands(p, "age", 5).alias("age_band"))


PASSENGER_AGE_BANDS_SQL = """
with s as (select min(age) as lo, (max(age) - min(age)) / 5 as w from passengers)
select passengerid, case when age is null then null else
  ((age > s.lo + s.w)::int + (age > s.lo + 2 * s.w)::int + (age > s.lo + 3 * s.w)::int + (age > s.lo + 4 * s.w)::int) end::int as age_band
from passengers, s
"""


def passenger_fare_quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = passengers(spark, tables_dir)
    return p.select(KEY, quantile_bands(p, "fare", 4).alias("fare_band"))


PASSENGER_FARE_QUANTILE_BINS_SQL = """
with q as (select quantile_cont(fare, 0.25) as a, quantile_cont(fare, 0.5) as b, quantile_cont(fare, 0.75) as c from passengers)
select passengerid, case when fare is null then null else ((fare > q.a)::int + (fare > q.b)::int + (fare > q.c)::int) end::int as fare_band
from passengers, q
"""


def age_group_median_fill(df: DataFrame, split_col: str = "split") -> DataFrame:
    """Fill ages with the half-year-rounded train median of (sex, pclass), then truncate."""
    train = df.where((F.col(split_col) == "train") & F.col("age").isNotNull())
    med = exact_percentiles(train, "age", [0.5], ["m"], ["sex", "pclass"])
    guess = med.select("sex", "pclass", (F.floor(F.col("m") / 0.5 + 0.5) * 0.5).alias("guess"))
    j = df.join(guess, (df["sex"].eqNullSafe(guess["sex"])) & (df["pclass"].eqNullSafe(guess["pclass"])), "left")
    return j.select(df[KEY], F.coalesce(df["age"], F.col("guess")).cast("int").alias("age_filled"))


def passenger_age_group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_group_median_fill(passengers(spark, tables_dir))


PASSENGER_AGE_GROUP_MEDIAN_SQL = """
with m as (select sex, pclass, floor(median(age) / 0.5 + 0.5) * 0.5 as guess from passengers
           where split = 'train' and age is not null group by 1, 2)
select p.passengerid, trunc(coalesce(p.age, m.guess))::int as age_filled
from passengers p left join m on m.sex is not distinct from p.sex and m.pclass is not distinct from p.pclass
"""


def passenger_class_survival_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = passengers(spark, tables_dir).where(F.col(LABEL).isNotNull())
    return p.groupBy("pclass").agg(F.count_if(F.col(LABEL) == 0).alias("died"), F.count_if(F.col(LABEL) == 1).alias("lived"))


PASSENGER_CLASS_SURVIVAL_CROSSTAB_SQL = """
select pclass, count(*) filter (where survived = 0)::bigint as died, count(*) filter (where survived = 1)::bigint as lived
from passengers where survived is not null group by pclass
"""


def passenger_survival_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_rates(passengers(spark, tables_dir), ["pclass", "sex"], LABEL)


PASSENGER_SURVIVAL_RATES_SQL = """
select pclass, sex, count(*)::bigint as n, avg(survived) as rate from passengers where survived is not null group by 1, 2
"""


def passenger_fare_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_mean_interval(passengers(spark, tables_dir), ["pclass", "embarked"], "fare")


PASSENGER_FARE_INTERVALS_SQL = """
select pclass, embarked, count(*)::bigint as n, avg(fare) as mean,
  case when count(*) >= 2 then avg(fare) - 1.96 * stddev_samp(fare) / sqrt(count(*)) end as lo,
  case when count(*) >= 2 then avg(fare) + 1.96 * stddev_samp(fare) / sqrt(count(*)) end as hi
from passengers where fare is not null group by 1, 2
"""


def holdout_part(key: str, fraction: float = 0.3, seed: int = HOLDOUT_SEED) -> F.Column:
    """'holdout' for a keyed-hash share ``fraction`` of ids, else 'fit'."""
    return F.when(keyed_uniform(seed, F.col(key)) < fraction, F.lit("holdout")).otherwise(F.lit("fit"))


def passenger_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = passengers(spark, tables_dir).where(F.col(LABEL).isNotNull())
    return p.select(KEY, holdout_part(KEY).alias("part"))


def passenger_sex_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = passengers(spark, tables_dir).where(F.col(LABEL).isNotNull())
    scored = p.select(F.col(LABEL).alias("y"), F.coalesce(F.col("sex") == "female", F.lit(False)).cast("int").alias("pred"))
    return classification_report(scored, "y", "pred", [0, 1])


PASSENGER_SEX_RULE_REPORT_SQL = """
with d as (select survived as y, coalesce(sex = 'female', false)::int as pred from passengers where survived is not null),
c as (select k as class, count(*) filter (where pred = k and y = k) as tp, count(*) filter (where pred = k) as pp,
             count(*) filter (where y = k) as sup from d, (values (0), (1)) v(k) group by k),
m as (select class, case when pp > 0 then tp / pp end as precision, case when sup > 0 then tp / sup end as recall, sup from c)
select class::int as class, precision, recall,
  case when precision + recall > 0 then 2 * precision * recall / (precision + recall) end as f1, sup::bigint as support from m
union all
select -1, avg((y = pred)::int), avg((y = pred)::int), avg((y = pred)::int), count(*)::bigint from d
"""


def fare_survival_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roc_auc(passengers(spark, tables_dir), LABEL, "fare")


FARE_SURVIVAL_AUC_SQL = """
with d as (select survived as y, fare from passengers where survived is not null and fare is not null),
p as (select * from d where y = 1), n as (select * from d where y = 0)
select (select count(*) from p)::bigint as positives, (select count(*) from n)::bigint as negatives,
  case when (select count(*) from p) > 0 and (select count(*) from n) > 0 then
    (select sum(case when p.fare > n.fare then 1.0 when p.fare = n.fare then 0.5 else 0 end) from p cross join n)
    / ((select count(*) from p) * (select count(*) from n)) end as auc
"""


def fare_survival_pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr_curve(passengers(spark, tables_dir), LABEL, "fare")


FARE_SURVIVAL_PR_CURVE_SQL = """
with d as (select survived as y, fare from passengers where survived is not null and fare is not null),
t as (select distinct fare as threshold from d),
pp as (select sum(y) as p from d)
select t.threshold, count(*)::bigint as predicted, sum(d.y)::bigint as tp, sum(d.y) / count(*) as precision,
  case when pp.p > 0 then sum(d.y) / pp.p end as recall
from t join d on d.fare >= t.threshold cross join pp group by t.threshold, pp.p
"""
