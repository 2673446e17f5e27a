"""Profiling: schema and null profiles, summaries, moments, correlations, histograms.

Each profile is one or two passes of partial (map-side) aggregation; per-column
results are produced as a single wide row and then turned into one row per
column, so the driver never sees data, only the plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.stats import normal_pdf
from tabforge.operators.columns import one_row_to_long, to_long
from tabforge.operators.ordering import average_ranks, exact_percentiles, prefix_sums


def _present(df: DataFrame, c: str) -> Column:
    """True where column ``c`` holds a value (floating NaN counts as missing)."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def schema_profile(df: DataFrame) -> DataFrame:
    """position, column, data_type, non_null for every column, in table order."""
    aggs = [F.count_if(_present(df, f.name)).alias(f"__nn{k}") for k, f in enumerate(df.schema.fields)]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(k + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{k}").alias("non_null"),
        )
        for k, f in enumerate(df.schema.fields)
    ]
    return row.select(F.inline(F.array(*structs)))


def missing_profile(df: DataFrame) -> DataFrame:
    """column, null_count, null_ratio (NaN counts as null)."""
    aggs = [F.count_if(~_present(df, c)).alias(f"__n{k}") for k, c in enumerate(df.columns)]
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"__n{k}").alias("null_count"),
            (F.col(f"__n{k}") / F.col("__rows")).alias("null_ratio"),
        )
        for k, c in enumerate(df.columns)
    ]
    return row.select(F.inline(F.array(*structs)))


def describe_numeric(df: DataFrame, cols: list[str], buckets: int | None = None) -> DataFrame:
    """column, n, mean, std (sample), min, p25, p50, p75, max over non-null values."""
    moments = df.agg(
        *[
            x
            for k, c in enumerate(cols)
            for x in (
                F.count_if(_present(df, c)).alias(f"__n{k}"),
                F.avg(F.col(c).cast("double")).alias(f"__m{k}"),
                F.stddev_samp(F.col(c).cast("double")).alias(f"__s{k}"),
                F.min(F.col(c).cast("double")).alias(f"__lo{k}"),
                F.max(F.col(c).cast("double")).alias(f"__hi{k}"),
            )
        ]
    )
    stats = one_row_to_long(moments, {c: [f"__n{k}", f"__m{k}", f"__s{k}", f"__lo{k}", f"__hi{k}"] for k, c in enumerate(cols)})
    stats = stats.select(
        "column", F.col("s0").alias("n"), F.col("s1").alias("mean"),
        F.when(F.col("s0") >= 2, F.col("s2")).alias("std"), F.col("s3").alias("min"), F.col("s4").alias("max"),
    )
    long = to_long(df, [], cols)
    pct = exact_percentiles(long, "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], ["column"], buckets)
    out = stats.join(pct.drop("n"), "column", "left")
    return out.select("column", "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """column, n, distinct, top (most frequent; ties by smallest value), freq."""
    long = to_long(df, [], cols, "string")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    per = counts.groupBy("column").agg(
        F.sum("c").alias("n"),
        F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v"))).alias("best"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(F.broadcast(per) if False else per, "column", "left")
    return out.select(
        "column",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        F.col("best.v").alias("top"),
        F.coalesce(-F.col("best.neg"), F.lit(0)).cast("long").alias("freq"),
    )


def shape_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """column, n, skew (adjusted Fisher-Pearson G1), kurt (corrected excess G2)."""
    aggs = []
    for k, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"__n{k}"),
            F.skewness(x).alias(f"__g1_{k}"),
            F.kurtosis(x).alias(f"__g2_{k}"),
            F.stddev_pop(x).alias(f"__sd{k}"),
        ]
    row = df.agg(*aggs)
    long = one_row_to_long(row, {c: [f"__n{k}", f"__g1_{k}", f"__g2_{k}", f"__sd{k}"] for k, c in enumerate(cols)})
    n = F.col("s0").cast("double")
    flat = F.col("s3") == 0
    g1 = F.when(flat, F.lit(0.0)).otherwise(F.col("s1"))
    skew = F.when(F.col("s0") < 3, F.lit(None)).otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(F.col("s0") < 4, F.lit(None)).when(flat, F.lit(0.0)).otherwise(
        ((n + 1) * F.col("s2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return long.select("column", F.col("s0").alias("n"), skew.cast("double").alias("skew"), kurt.cast("double").alias("kurt"))


def sample_skewness(df: DataFrame, cols: list[str]) -> DataFrame:
    """column, skew: uncorrected g1 = m3 / m2^1.5 (null when m2 = 0)."""
    row = df.agg(*[F.skewness(F.col(c).cast("double")).alias(f"__g{k}") for k, c in enumerate(cols)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"__sd{k}") for k, c in enumerate(cols)])
    long = one_row_to_long(row, {c: [f"__g{k}", f"__sd{k}"] for k, c in enumerate(cols)})
    return long.select("column", F.when(F.col("s1") > 0, F.col("s0")).cast("double").alias("skew"))


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are present, from numerically stable
    central moments; null when fewer than two rows or either side is constant."""
    both = a.isNotNull() & b.isNotNull() & ~F.isnan(a) & ~F.isnan(b)
    x, y = F.when(both, a), F.when(both, b)
    den = F.sqrt(F.var_pop(x) * F.var_pop(y))
    # A constant side is detected exactly: merged partial moments of equal
    # values can leave a variance of rounding noise instead of zero.
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.when((F.count(x) >= 2) & varies, F.try_divide(F.covar_pop(x, y), den))
    return F.when(r.isNotNull() & ~F.isnan(r), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def _pairs(cols: list[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]


def pearson_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """a, b, n, r over pairwise-complete rows for every ordered pair (a = b included).

    Rows are stacked once per unordered pair where both values are present and
    the moments are combined per pair with partial aggregation, which keeps the
    generated code small however many columns there are.
    """
    spark = df.sparkSession
    pairs = _pairs(cols)
    vals = F.array(*[F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in cols])
    d = df.select(vals.alias("v"))
    complete = F.filter(_pair_table(pairs), lambda s: F.col("v")[s["i"]].isNotNull() & F.col("v")[s["j"]].isNotNull())
    stacked = d.select(F.explode(F.transform(complete, lambda s: F.struct(
        s["pair"].alias("pair"), F.col("v")[s["i"]].alias("x"), F.col("v")[s["j"]].alias("y"),
    ))).alias("p")).select("p.*")
    per = stacked.groupBy("pair").agg(F.count(F.lit(1)).alias("n"), pearson(F.col("x"), F.col("y")).alias("r"))
    names = spark.createDataFrame([(k, cols[i], cols[j]) for k, (i, j) in enumerate(pairs)], "pair int, a string, b string")
    j = names.join(per, "pair", "left").select(
        "a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(F.col("a") == F.col("b"), F.when(F.col("r").isNotNull(), F.lit(1.0))).otherwise(F.col("r")).alias("r"),
    )
    return j.unionByName(j.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "r"))


def spearman_matrix(df: DataFrame, cols: list[str], buckets: int | None = None) -> DataFrame:
    """a, b, n, rho: Pearson correlation of average ranks over pairwise-complete rows.

    A value's rank depends on which rows are complete for the pair, so each
    value of column a is ranked once per partner b by counting, per distinct
    value, the rows where b is also present (one weight per partner, carried by
    a presence bit mask).  The distributed prefix sums rank all partners at
    once over p x n values; the ranks return to their rows, and every pair's
    moments are then combined map-side straight from each row's rank arrays,
    so the n x p^2 pair values are never shuffled.  Rows are told apart by a
    generated row id, so repeated rows and repeated keys are each counted.
    """
    p = len(cols)
    if p > 62:
        return _spearman_by_pairs(df, cols, buckets)
    spark = df.sparkSession
    key = "__row"
    d = df.select(F.monotonically_increasing_id().alias(key),
                  *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in cols])
    mask = F.lit(0).cast("long")
    for j, c in enumerate(cols):
        mask = mask.bitwiseOR(F.shiftleft(F.col(c).isNotNull().cast("long"), j))
    long = d.select(key, mask.alias("mask"), F.explode(F.array(*[
        F.struct(F.lit(j).alias("a"), F.col(c).alias("v")) for j, c in enumerate(cols)
    ])).alias("e")).select(key, "mask", "e.a", "e.v").where(F.col("v").isNotNull())
    def bit(j):
        return F.shiftright(F.col("mask"), j).bitwiseAND(F.lit(1))
    counts = long.groupBy("a", "v").agg(*[F.sum(bit(j)).alias(f"c{j}") for j in range(p)])
    ps = prefix_sums(counts, ["v"], [f"c{j}" for j in range(p)], ["a"], buckets)
    ranks = ps.select("a", "v", F.array(*[
        (F.col(f"c{j}_before") + (F.col(f"c{j}") + F.lit(1)) / F.lit(2.0)) for j in range(p)
    ]).alias("r"))
    # One rank per partner and distinct value: small when compressed, too large to broadcast.
    per_row = long.join(ranks.hint("merge"), ["a", "v"]).groupBy(key).agg(
        F.first("mask").alias("mask"), F.map_from_entries(F.collect_list(F.struct("a", "r"))).alias("R"))
    pairs = [(i, j) for i in range(p) for j in range(i + 1, p)]

    # The pair list is one constant array (with each pair's bit mask) and the
    # per-row work is a filter and a transform over it, so the generated code
    # does not grow with p^2.
    complete = F.filter(_pair_table(pairs), lambda s: F.col("mask").bitwiseAND(s["m"]) == s["m"])
    stacked = per_row.select(F.explode(F.transform(complete, lambda s: F.struct(
        s["pair"].alias("pair"),
        F.element_at(F.col("R"), s["i"])[s["j"]].alias("x"),
        F.element_at(F.col("R"), s["j"])[s["i"]].alias("y"),
    ))).alias("e")).select("e.*")
    per_pair = stacked.groupBy("pair").agg(F.count(F.lit(1)).alias("n"), pearson(F.col("x"), F.col("y")).alias("rho"))
    return _spearman_assemble(spark, d, cols, pairs, per_pair)


def _pair_table(pairs: list[tuple[int, int]]) -> Column:
    """Constant array of (pair, i, j, m) structs, m the pair's bit mask (columns
    beyond 62 get none); folded to one literal by the optimizer."""
    def m(i, j):
        return ((1 << i) | (1 << j)) if max(i, j) < 63 else 0
    return F.array(*[F.struct(F.lit(k).alias("pair"), F.lit(i).alias("i"), F.lit(j).alias("j"),
                              F.lit(m(i, j)).cast("long").alias("m"))
                     for k, (i, j) in enumerate(pairs)])


def _spearman_assemble(spark, d: DataFrame, cols: list[str], pairs, per_pair: DataFrame) -> DataFrame:
    names = spark.createDataFrame([(k, cols[i], cols[j]) for k, (i, j) in enumerate(pairs)], "pair int, a string, b string")
    joined = names.join(per_pair, "pair", "left").select(
        "a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.col("rho"))
    mirrored = joined.select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "rho")
    # Diagonal: a column against itself over its non-null rows; 1 unless constant.
    diag_aggs = []
    for k, c in enumerate(cols):
        diag_aggs += [F.count(F.col(c)).alias(f"__n{k}"), F.stddev_pop(F.col(c)).alias(f"__s{k}")]
    diag = d.agg(*diag_aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("a"), F.lit(c).alias("b"), F.col(f"__n{k}").alias("n"),
                 F.when((F.col(f"__n{k}") >= 2) & (F.col(f"__s{k}") > 0), F.lit(1.0)).alias("rho"))
        for k, c in enumerate(cols)
    ])))
    return joined.unionByName(mirrored).unionByName(diag)


def _spearman_by_pairs(df: DataFrame, cols: list[str], buckets: int | None = None) -> DataFrame:
    """Wide-table variant: rows stacked per pair, ranked per (pair, side), joined back."""
    spark = df.sparkSession
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    d = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in cols])
    vals = F.array(*[F.col(c) for c in cols])
    complete = F.filter(_pair_table(pairs), lambda s: vals[s["i"]].isNotNull() & vals[s["j"]].isNotNull())
    stacked = d.select(F.explode(F.transform(complete, lambda s: F.struct(
        s["pair"].alias("pair"), vals[s["i"]].alias("x"), vals[s["j"]].alias("y"),
    ))).alias("p")).select("p.pair", "p.x", "p.y")
    rx = average_ranks(stacked, "x", ["pair"], buckets).select("pair", "x", F.col("rank").alias("rx"))
    ry = average_ranks(stacked, "y", ["pair"], buckets).select("pair", "y", F.col("rank").alias("ry"))
    ranked = stacked.join(rx, ["pair", "x"]).join(ry, ["pair", "y"])
    per_pair = ranked.groupBy("pair").agg(F.count(F.lit(1)).alias("n"), pearson(F.col("rx"), F.col("ry")).alias("rho"))
    return _spearman_assemble(spark, d, cols, pairs, per_pair)


def target_correlations(df: DataFrame, cols: list[str], target: str, top: int = 10,
                        above: float = 0.02, below: float = -0.01) -> DataFrame:
    """column, n, r, rank, keep: features ranked by correlation with ``target``."""
    long = to_long(df.withColumn("__t", F.col(target).cast("double")), ["__t"], cols)
    x, t = F.col("value"), F.col("__t")
    per = long.groupBy("column").agg(
        F.count_if(x.isNotNull() & ~F.isnan(x) & t.isNotNull()).alias("n"), pearson(x, t).alias("r")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    per = names.join(per, "column", "left").select("column", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r")
    # One row per feature column: ordering this small table needs no distribution.
    w = Window.partitionBy(F.col("r").isNull()).orderBy(F.col("r").desc(), F.col("column").asc())
    ranked = per.withColumn("rank", F.when(F.col("r").isNotNull(), F.row_number().over(w)))
    keep = F.coalesce((F.col("rank") <= top) | (F.col("r") > above) | (F.col("r") < below), F.lit(False))
    return ranked.select("column", "n", "r", F.col("rank").cast("int"), keep.alias("keep"))


def column_roles(df: DataFrame, cols: list[str], max_levels: int = 20) -> DataFrame:
    """column, levels (distinct values, null counted once), role."""
    aggs = []
    for k, c in enumerate(cols):
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            col = F.when(~F.isnan(col), col)
        aggs += [F.count_distinct(col).alias(f"__d{k}"), F.max(col.isNull().cast("int")).alias(f"__z{k}")]
    row = df.agg(*aggs)
    long = one_row_to_long(row, {c: [f"__d{k}", f"__z{k}"] for k, c in enumerate(cols)})
    strings = [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]
    levels = (F.col("s0") + F.coalesce(F.col("s1"), F.lit(0))).cast("long")
    role = (
        F.when(levels <= 1, F.lit("constant"))
        .when(F.col("column").isin(strings) | (levels < max_levels), F.lit("categorical"))
        .otherwise(F.lit("continuous"))
    )
    return long.select("column", levels.alias("levels"), role.alias("role"))


def key_multiplicity(df: DataFrame, key: str) -> DataFrame:
    """m, <count>: how many keys occur exactly m times."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("m"))
    return per_key.groupBy("m").agg(F.count(F.lit(1)).alias("parcels"))


def group_rates(df: DataFrame, keys: list[str], target: str) -> DataFrame:
    """Per group of labelled rows: n and the mean target."""
    lab = df.where(F.col(target).isNotNull())
    return lab.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(target).cast("double")).alias("rate"))


def group_mean_interval(df: DataFrame, keys: list[str], value: str, z: float = 1.96) -> DataFrame:
    """Per group: n, mean and a normal confidence band mean -/+ z * s / sqrt(n)."""
    v = F.col(value).cast("double")
    g = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("s")
    )
    half = F.lit(z) * F.col("s") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return g.select(*keys, "n", "mean", F.when(ok, F.col("mean") - half).alias("lo"), F.when(ok, F.col("mean") + half).alias("hi"))


def _min_max(df: DataFrame, col: str) -> tuple[float | None, float | None, int]:
    row = df.agg(F.min(col).cast("double"), F.max(col).cast("double"), F.count(col)).first()
    return row[0], row[1], row[2]


def equal_width_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Left-closed equal-width bin of ``x`` in [lo, hi], the maximum in the last bin."""
    if hi == lo:
        return F.lit(0)
    w = (hi - lo) / bins
    raw = F.floor((x - F.lit(lo)) / F.lit(w)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """bin, lo, hi, n for every bin (empty bins included)."""
    spark = df.sparkSession
    lo, hi, n = _min_max(df, col)
    if n == 0:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    w = (hi - lo) / bins
    counts = df.where(F.col(col).isNotNull()).groupBy(equal_width_bin(F.col(col), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def joint_histogram(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Counts of non-empty cells of an equal-width ``bins`` x ``bins`` grid."""
    d = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = d.agg(F.min(x).cast("double"), F.max(x).cast("double"), F.min(y).cast("double"), F.max(y).cast("double")).first()
    if stats[0] is None:
        return df.sparkSession.createDataFrame([], f"{x}_bin int, {y}_bin int, n bigint")
    bx = equal_width_bin(F.col(x), stats[0], stats[1], bins)
    by = equal_width_bin(F.col(y), stats[2], stats[3], bins)
    return d.groupBy(bx.alias("xb"), by.alias("yb")).agg(F.count(F.lit(1)).alias("n"))


def box_stats(df: DataFrame, group: str, value: str, buckets: int | None = None) -> DataFrame:
    """Per group: n, q1, median, q3, iqr, whisker ends and outlier count."""
    d = df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias(value))
    q = exact_percentiles(d, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], [group], buckets)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    # One row per group: small next to the data, joined back by key.
    joined = d.join(q.select(group, lo_fence.alias("lf"), hi_fence.alias("hf")), group)
    v = F.col(value)
    ext = joined.groupBy(group).agg(
        F.min(F.when(v >= F.col("lf"), v)).alias("lower"),
        F.max(F.when(v <= F.col("hf"), v)).alias("upper"),
        F.count_if((v < F.col("lf")) | (v > F.col("hf"))).alias("outliers"),
    )
    out = q.join(ext, group)
    return out.select(group, "n", "q1", "median", "q3", "iqr", "lower", "upper", "outliers")


def density_table(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """i, x, kde, normal: Gaussian KDE (Scott bandwidth) and the fitted normal on a grid."""
    spark = df.sparkSession
    v = F.col(value).cast("double")
    d = df.where(v.isNotNull()).select(v.alias("v"))
    st = d.agg(F.count("v"), F.min("v"), F.max("v"), F.avg("v"), F.stddev_samp("v"), F.stddev_pop("v")).first()
    n, lo, hi, mean, s, sp = st
    if not n:
        return spark.createDataFrame([], "i int, x double, kde double, normal double")
    h = (s or 0.0) * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    grid_x = F.lit(lo) + F.col("i") * F.lit(step)
    # Repeated values are weighted once; each distinct value meets every grid point.
    weighted = d.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    expanded = weighted.select("v", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    if h > 0:
        contrib = F.col("w") * normal_pdf((grid_x - F.col("v")) / F.lit(h))
    else:
        contrib = F.lit(None).cast("double")
    sums = expanded.groupBy("i").agg(F.sum(contrib).alias("s"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("i"))
    out = grid.join(sums, "i", "left")
    normal = normal_pdf(grid_x, mean, sp) if sp and sp > 0 else F.lit(None).cast("double")
    return out.select("i", grid_x.alias("x"), (F.col("s") / F.lit(n * h if h > 0 else 1.0)).alias("kde"), normal.alias("normal"))


def window_trend(df: DataFrame, x: str, y: str, half_width: float, buckets: int | None = None) -> DataFrame:
    """Per distinct x = a: rows with x in [a - h, a + h] (n) and their mean y (trend).

    Computed from running totals: probe rows at a - h (ordered before equal data
    values) and a + h (ordered after) are merged into the sorted per-value sums,
    so no value is paired with its neighbours and a heavy value stays one row.
    """
    d = df.where(F.col(x).isNotNull()).select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    sums = d.groupBy("x").agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("sy"))
    data = sums.select("x", F.lit(0).alias("tag"), F.col("x").alias("a"), "c", "sy")
    lo_probe = sums.select((F.col("x") - F.lit(half_width)).alias("x"), F.lit(-1).alias("tag"), F.col("x").alias("a"),
                           F.lit(0).cast("long").alias("c"), F.lit(0.0).alias("sy"))
    hi_probe = sums.select((F.col("x") + F.lit(half_width)).alias("x"), F.lit(1).alias("tag"), F.col("x").alias("a"),
                           F.lit(0).cast("long").alias("c"), F.lit(0.0).alias("sy"))
    merged = data.unionByName(lo_probe).unionByName(hi_probe)
    ps = prefix_sums(merged, ["x", "tag", "a"], ["c", "sy"], (), buckets)
    probes = ps.where(F.col("tag") != 0).groupBy("a").agg(
        F.sum(F.when(F.col("tag") == 1, F.col("c_before")).otherwise(-F.col("c_before"))).alias("n"),
        F.sum(F.when(F.col("tag") == 1, F.col("sy_before")).otherwise(-F.col("sy_before"))).alias("s"),
    )
    return probes.select(F.col("a").alias(x), F.col("n").cast("long").alias("n"), (F.col("s") / F.col("n")).alias("trend"))
