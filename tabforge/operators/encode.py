"""Categorical encoders and binning.

Fitted state (level tables, counts, rates) is kept as a DataFrame keyed by
level and joined back, so it may grow with the data.  Only state bounded by the
number of classes (class lists, top-k levels) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.stats import logit
from tabforge.operators.columns import to_long
from tabforge.operators.ordering import exact_percentiles, prefix_sums


def sorted_codes(df: DataFrame, col: str, buckets: int | None = None) -> DataFrame:
    """Dictionary (value, code): distinct non-null values numbered from 0 in ascending
    (binary, case-sensitive) order."""
    distinct = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.lit(1).alias("__one"))
    ps = prefix_sums(distinct, [col], ["__one"], (), buckets)
    return ps.select(col, F.col("__one_before").cast("int").alias("code"))


def first_seen_codes(df: DataFrame, col: str, time_col: str, id_col: str, buckets: int | None = None) -> DataFrame:
    """Dictionary (value, code, first_seen, first_id) numbered in order of first appearance."""
    firsts = df.where(F.col(col).isNotNull()).groupBy(col).agg(
        # a row without a time comes after all others
        F.min(F.struct(F.col(time_col).isNull().alias("none"), F.col(time_col).alias("t"), F.col(id_col).alias("i"))).alias("f")
    ).select(col, F.col("f.t").alias("first_seen"), F.col("f.i").alias("first_id"), F.lit(1).alias("__one"))
    ps = prefix_sums(firsts, ["first_seen", "first_id", col], ["__one"], (), buckets)
    return ps.select(col, F.col("__one_before").cast("int").alias("code"), "first_seen", "first_id")


def top_levels(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent levels (ties by level ascending): at most k rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col(col).asc()).limit(k)


def collapse_rare(df: DataFrame, col: str, k: int, other: str = "others", out: str | None = None) -> DataFrame:
    """Keep the k commonest levels of ``col``; the rest become ``other``."""
    out = out or col
    keep = top_levels(df, col, k).select(F.col(col).alias("__lvl"), F.lit(True).alias("__keep"))
    joined = df.join(F.broadcast(keep), df[col].eqNullSafe(keep["__lvl"]), "left")
    value = F.when(F.col("__keep"), F.col(col)).otherwise(F.lit(other))
    return joined.withColumn(out, value).drop("__lvl", "__keep")


def level_counts(df: DataFrame, cols: list[str], include_null: bool = True) -> DataFrame:
    """column, level, n: occurrences of each level of each column."""
    long = to_long(df, [], cols, "string", "column", "level")
    if not include_null:
        long = long.where(F.col("level").isNotNull())
    return long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))


def target_rates(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """column, level, labelled, made, rate: positives over labelled rows per level;
    rate 0 for a level without labelled rows.  Unlabelled rows only add levels."""
    long = to_long(df.withColumn("__t", F.col(target).cast("long")), ["__t"], cols, "string", "column", "level")
    g = long.groupBy("column", "level").agg(
        F.count("__t").alias("labelled"), F.coalesce(F.sum("__t"), F.lit(0)).cast("long").alias("made")
    )
    rate = F.when(F.col("labelled") > 0, F.col("made") / F.col("labelled")).otherwise(F.lit(0.0))
    return g.select("column", "level", "labelled", "made", rate.alias("rate"))


def min_freq_levels(train: DataFrame, cols: list[str], min_count: int = 10, rare: str = "_rare") -> DataFrame:
    """Fitted level table (column, level, feature) from training rows: levels seen at
    least ``min_count`` times keep their own feature, rarer ones share ``rare``."""
    counts = level_counts(train, cols, include_null=False)
    feat = F.concat(F.col("column"), F.lit("="), F.when(F.col("n") >= min_count, F.col("level")).otherwise(F.lit(rare)))
    return counts.select("column", "level", feat.alias("feature"))


def apply_levels(df: DataFrame, key: str, cols: list[str], levels: DataFrame) -> DataFrame:
    """key, column, feature: each row's fitted feature per column (null when unseen)."""
    long = to_long(df, [key], cols, "string", "column", "level")
    return long.join(levels, ["column", "level"], "left").select(key, "column", "feature")


def class_logodds(
    train: DataFrame, key: str, label: str, min_count: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Per (key, class) log-odds with a prior fallback.

    Returns (table, priors): table has key, label, logodds for every key seen in
    ``train`` and every class; priors has label, prior logit.  p = n_kc / n_k is
    used when min_count < n_kc < n_k, otherwise the class prior logit.
    """
    pair = train.groupBy(key, label).agg(F.count(F.lit(1)).alias("n_kc"))
    per_key = pair.groupBy(key).agg(F.sum("n_kc").alias("n_k"))
    cls = pair.groupBy(label).agg(F.sum("n_kc").alias("n_c"))
    total = Window.partitionBy()
    priors = cls.select(label, logit(F.col("n_c") / F.sum("n_c").over(total)).alias("prior"))
    # The class list is bounded by the number of classes; every key gets every class.
    classes = [r[0] for r in priors.select(label).collect()]
    grid = per_key.select(key, "n_k", F.explode(F.array(*[F.lit(c) for c in classes])).alias(label))
    joined = grid.join(pair, [key, label], "left").join(F.broadcast(priors), label)
    n_kc = F.coalesce(F.col("n_kc"), F.lit(0))
    use = (n_kc > min_count) & (n_kc < F.col("n_k"))
    lo = F.when(use, logit(n_kc / F.col("n_k"))).otherwise(F.col("prior"))
    return joined.select(key, label, lo.alias("logodds")), priors


def pooled_key_logodds(rows: DataFrame, key: str, split: str, train_value: str = "train", test_value: str = "test") -> DataFrame:
    """key, logodds of a key's share of rows: train alone for keys never scored,
    train and score pooled for keys that also occur at scoring."""
    g = rows.groupBy(key).agg(
        F.count_if(F.col(split) == train_value).alias("a_tr"), F.count_if(F.col(split) == test_value).alias("a_te")
    )
    totals = rows.agg(
        F.count_if(F.col(split) == train_value).alias("n_tr"), F.count_if(F.col(split) == test_value).alias("n_te")
    ).first()
    n_tr, n_te = float(totals["n_tr"]), float(totals["n_te"])
    p = F.when(F.col("a_te") == 0, F.col("a_tr") / F.lit(n_tr)).otherwise(
        (F.col("a_tr") + F.col("a_te")) / F.lit(n_tr + n_te)
    )
    return g.select(key, logit(p).alias("logodds"))


def count_at_least(x: Column, edges: list[Column]) -> Column:
    """Number of ``edges`` strictly below ``x`` (null for null ``x``)."""
    total = F.lit(0)
    for e in edges:
        total = total + (x > e).cast("int")
    return F.when(x.isNotNull(), total)


def equal_width_bands(df: DataFrame, col: str, n: int) -> Column:
    """Right-closed equal-width band 0..n-1 over the observed range (min in band 0)."""
    row = df.agg(F.min(col).cast("double"), F.max(col).cast("double")).first()
    lo, hi = row[0], row[1]
    if lo is None:
        return F.lit(None).cast("int")
    w = (hi - lo) / n
    edges = [F.lit(lo + k * w) for k in range(1, n)]
    return count_at_least(F.col(col).cast("double"), edges).cast("int")


def quantile_bands(df: DataFrame, col: str, n: int, buckets: int | None = None) -> Column:
    """Right-closed quantile band 0..n-1: how many of the n-1 cut percentiles lie below."""
    probs = [k / n for k in range(1, n)]
    row = exact_percentiles(df.select(F.col(col).cast("double").alias(col)), col, probs, None, (), buckets).first()
    if row is None or row["n"] is None:
        return F.lit(None).cast("int")
    edges = [F.lit(row[f"p{j}"]) for j in range(len(probs))]
    return count_at_least(F.col(col).cast("double"), edges).cast("int")


def fixed_bands(x: Column, edges: list[float]) -> Column:
    """Right-closed bands for fixed edges: number of edges strictly below x."""
    return count_at_least(x, [F.lit(float(e)) for e in edges]).cast("int")


def recode(x: Column, mapping: dict, keep_unmapped: bool = True) -> Column:
    """Replace values by a fixed mapping held as a literal map.  With
    ``keep_unmapped`` values outside the mapping stay as they are (a replace);
    otherwise they become null (a map lookup).  Null stays null."""
    if not mapping:
        return x if keep_unmapped else F.when(F.lit(False), x)
    lookup = F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])
    if not keep_unmapped:
        return lookup[x]
    return F.when(F.map_contains_key(lookup, x), lookup[x]).otherwise(x)
