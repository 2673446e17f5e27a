"""Field-goal attempts: rare-level collapsing, clock and angle features, target rates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.columns import to_long
from tabforge.operators.encode import collapse_rare, target_rates
from tabforge.session import cut_lineage
from tabforge.sources.tables import read_table

KEY, LABEL = "shot_id", "shot_made_flag"
RATE_COLUMNS = ["action_type", "combined_shot_type", "season", "opponent", "shot_zone_area", "shot_zone_basic",
                "shot_zone_range"]
TOP_ACTIONS = 15


def shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shots")


def shot_action_collapse_rare(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = shots(spark, tables_dir)
    return collapse_rare(s.select(KEY, "action_type"), "action_type", TOP_ACTIONS, "others", "action_group").select(
        KEY, "action_group")


SHOT_ACTION_COLLAPSE_RARE_SQL = """
with k as (select action_type from shots group by 1 order by count(*) desc, action_type::blob limit 15)
select s.shot_id, case when k.action_type is null then 'others' else s.action_type end as action_group
from shots s left join k on k.action_type = s.action_type
"""


def clock_geometry(df: DataFrame) -> DataFrame:
    remain = F.lit(60) * F.col("minutes_remaining") + F.col("seconds_remaining")
    start = F.lit(720) - remain
    p = F.col("period")
    game_time = F.when(p <= 4, start + F.lit(720) * (p - 1)).otherwise(start + F.lit(2160) + F.lit(300) * (p - 4))
    angle = F.when(F.col("loc_x") == 0, F.lit(math.pi / 2)).otherwise(
        F.atan(F.try_divide(F.col("loc_y").cast("double"), F.col("loc_x").cast("double"))))
    return df.select(
        KEY, remain.cast("int").alias("time_remain"), start.cast("int").alias("time_start"),
        game_time.cast("int").alias("game_time"), (remain < 10).cast("int").alias("last_seconds"),
        (p > 4).cast("int").alias("overtime"), angle.alias("angle"),
    )


def shot_clock_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clock_geometry(shots(spark, tables_dir))


SHOT_CLOCK_GEOMETRY_SQL = """
select shot_id, (60 * minutes_remaining + seconds_remaining)::int as time_remain,
  (720 - (60 * minutes_remaining + seconds_remaining))::int as time_start,
  (case when period <= 4 then 720 - (60 * minutes_remaining + seconds_remaining) + 720 * (period - 1)
        else 720 - (60 * minutes_remaining + seconds_remaining) + 2160 + 300 * (period - 4) end)::int as game_time,
  (60 * minutes_remaining + seconds_remaining < 10)::int as last_seconds, (period > 4)::int as overtime,
  case when loc_x = 0 then pi() / 2 else atan(loc_y::double / loc_x) end as angle
from shots
"""


def shot_target_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target_rates(shots(spark, tables_dir), RATE_COLUMNS, LABEL)


SHOT_TARGET_RATES_SQL = "\nunion all\n".join(
    f"select '{c}' as column, {c} as level, count(shot_made_flag)::bigint as labelled, "
    f"coalesce(sum(shot_made_flag), 0)::bigint as made, "
    f"case when count(shot_made_flag) > 0 then sum(shot_made_flag) / count(shot_made_flag) else 0 end as rate "
    f"from shots group by {c}"
    for c in RATE_COLUMNS
)

RATE_FOLDS = 5


def out_of_fold_rates(df: DataFrame, cols: list[str], label: str, folds: int = RATE_FOLDS) -> DataFrame:
    """Add ``fold`` and ``<column>_rate``: the made share of the row's level outside the row's own fold.

    Counts per level and fold are gathered once; a row subtracts its own fold's.
    Rows without a label have no fold and take the rate over all labelled rows.
    A level that is null or has no labelled row outside the fold has rate 0.
    """
    fold = F.pmod(F.col(KEY), F.lit(folds)).cast("int")
    long = to_long(df.where(F.col(label).isNotNull()).withColumn("fold", fold), ["fold", label], cols, "string", "column", "level")
    sums = cut_lineage(long.where("level is not null").groupBy("column", "level").agg(
        F.count("*").alias("n"), F.sum(label).alias("made"),
        F.array(*[F.count_if(F.col("fold") == i) for i in range(folds)]).alias("fold_n"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("fold") == i, F.col(label))), F.lit(0)) for i in range(folds)]).alias("fold_made"),
    ))
    df = df.withColumn("fold", F.when(F.col(label).isNotNull(), fold))
    for c in cols:
        df = df.join(sums.where(F.col("column") == c).drop("column").withColumnRenamed("level", c), c, "left")
        made = F.col("made") - F.coalesce(F.get("fold_made", "fold"), F.lit(0))
        rate = F.try_divide(made, F.col("n") - F.coalesce(F.get("fold_n", "fold"), F.lit(0)))
        df = df.withColumn(f"{c}_rate", F.coalesce(rate, F.lit(0.0))).drop("n", "made", "fold_n", "fold_made")
    return df


def shot_rate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = shots(spark, tables_dir).select(KEY, LABEL, *RATE_COLUMNS)
    return out_of_fold_rates(s, RATE_COLUMNS, LABEL).select(KEY, "fold", *[f"{c}_rate" for c in RATE_COLUMNS])


def _rate_sql(c: str) -> str:
    level, own = f"partition by {c}", f"partition by {c}, fold"
    made = f"coalesce(sum(shot_made_flag) over ({level}), 0) - case when fold is null then 0 else sum(shot_made_flag) over ({own}) end"
    n = f"count(shot_made_flag) over ({level}) - case when fold is null then 0 else count(shot_made_flag) over ({own}) end"
    return f"case when {c} is null or {n} = 0 then 0 else ({made}) / ({n}) end as {c}_rate"


SHOT_RATE_FEATURES_SQL = f"""
with s as (select *, (case when shot_made_flag is not null then shot_id % 5 end)::int as fold from shots)
select shot_id, fold, {", ".join(map(_rate_sql, RATE_COLUMNS))} from s
"""


def past_form(df: DataFrame, recent: int = 5) -> DataFrame:
    """Numbers and made shares of labelled shots on earlier dates: ever, in the season, and over the latest dates.

    Shots are first summed per date and season, so the ordered windows run over
    calendar dates, whose number does not grow with the shots.
    """
    days = cut_lineage(df.where("game_date is not null").groupBy("season", "game_date").agg(F.count(LABEL).alias("n"), F.coalesce(F.sum(LABEL), F.lit(0)).alias("made")))
    by_date = Window.orderBy("game_date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    dates = days.groupBy("game_date").agg(F.sum("n").alias("n"), F.sum("made").alias("made")).withColumns({
        "career_n": F.coalesce(F.sum("n").over(before), F.lit(0)), "career_made": F.sum("made").over(before),
        "place": F.coalesce(F.count_if(F.col("n") > 0).over(before), F.lit(0)),
    })
    latest = by_date.rowsBetween(1 - recent, 0)
    runs = dates.where("n > 0").select(
        (F.col("place") + 1).alias("place"), F.try_divide(F.sum("made").over(latest), F.sum("n").over(latest)).alias("recent_rate"),
    )
    dates = dates.join(runs, "place", "left").select("game_date", "career_n", F.try_divide("career_made", "career_n").alias("career_rate"), "recent_rate")
    in_season = Window.partitionBy("season").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    seasons = days.where("season is not null").select(
        "season", "game_date", F.sum("n").over(in_season).alias("season_n"), F.try_divide(F.sum("made").over(in_season), F.sum("n").over(in_season)).alias("season_rate"),
    )
    return df.select(KEY, "season", "game_date").join(dates, "game_date", "left").join(seasons, ["season", "game_date"], "left").select(
        KEY, F.coalesce("career_n", F.lit(0)).alias("career_n"), "career_rate", F.coalesce("season_n", F.lit(0)).alias("season_n"), "season_rate", "recent_rate",
    )


def shot_past_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return past_form(shots(spark, tables_dir))


SHOT_PAST_FORM_SQL = """
with l as (select game_date as d, season as s, count(*) as n, sum(shot_made_flag) as made from shots
           where shot_made_flag is not null and game_date is not null group by 1, 2),
k as (select distinct game_date, season from shots),
f as (select k.game_date, k.season, coalesce(sum(n), 0) as cn, sum(made) as cm,
        coalesce(sum(n) filter (where l.s = k.season), 0) as sn, sum(made) filter (where l.s = k.season) as sm
      from k left join l on l.d < k.game_date group by 1, 2),
r as (select game_date, sum(made) / sum(n) as rate from (
        select q.game_date, l.n, l.made, dense_rank() over (partition by q.game_date order by l.d desc) as r
        from (select distinct game_date from shots) q join l on l.d < q.game_date) where r <= 5 group by 1)
select shot_id, cn::bigint as career_n, cm / nullif(cn, 0) as career_rate, sn::bigint as season_n, sm / nullif(sn, 0) as season_rate, r.rate as recent_rate
from shots x join f on f.game_date is not distinct from x.game_date and f.season is not distinct from x.season
left join r on r.game_date = x.game_date
"""
