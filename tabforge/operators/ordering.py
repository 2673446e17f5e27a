"""Global order without a single-partition window.

Ranks, exact percentiles, consecutive row numbers and running totals all need
"how much comes before this value".  A window ordered over the whole table
would pull every row into one task, so instead:

1. split points for the first ordering column are taken once from a bounded
   sample (``split_points``) and frozen as literals;
2. each row gets the number of its range bucket from a binary-search ``CASE``
   expression (``bucket_of``), so buckets are ordered and disjoint;
3. running sums are computed inside each bucket with a partitioned window, and
   per-bucket totals (a table of ``groups x buckets`` rows) give each bucket's
   offset.

Everything is recomputable from the input (no random partition ids), so lost
tasks rerun to the same result.  Callers pre-aggregate to one row per distinct
value before ordering, so a value that covers a third of all rows is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC_LIKE = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)


def default_buckets(spark) -> int:
    """Number of range buckets: the session's shuffle parallelism."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def split_points(df: DataFrame, col: str, n_buckets: int, seed: int = 17) -> list:
    """``n_buckets - 1`` increasing split values of ``col`` (fewer when values are few).

    Numeric and time columns use one approximate-percentile aggregate; other
    orderable columns use a bounded random sample.  Only the split values reach
    the driver, never the data.
    """
    if n_buckets <= 1:
        return []
    dtype = df.schema[col].dataType
    probs = [k / n_buckets for k in range(1, n_buckets)]
    if isinstance(dtype, _NUMERIC_LIKE) and not isinstance(dtype, T.DecimalType):
        row = df.agg(F.percentile_approx(F.col(col), probs, 10000).alias("p")).first()
        values = list(row["p"] or [])
    else:
        total = df.count()
        if total == 0:
            return []
        target = 64 * n_buckets
        frac = min(1.0, target / total)
        sample = [
            r[0]
            for r in df.select(col).where(F.col(col).isNotNull())
            .sample(False, frac, seed).limit(4 * target).collect()
        ]
        sample.sort()
        if not sample:
            return []
        values = [sample[min(len(sample) - 1, (k * len(sample)) // n_buckets)] for k in range(1, n_buckets)]
    out: list = []
    for v in values:
        if v is not None and (not out or v > out[-1]):
            out.append(v)
    return out


def bucket_of(col: Column, points: list, dtype: T.DataType) -> Column:
    """Number of split points strictly below ``col`` (a binary search as nested CASE)."""
    lits = [F.lit(p).cast(dtype) for p in points]

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col <= lits[mid], build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(points))


def prefix_sums(
    df: DataFrame,
    order_by: list[str],
    weights: list[str],
    partition_by: list[str] | tuple = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add ``<w>_before`` (sum of ``w`` over strictly earlier rows) and ``<w>_total``.

    Order is ascending by ``order_by`` within each ``partition_by`` group.  Rows
    must be unique per (partition_by, order_by) -- pre-aggregate first.
    """
    spark = df.sparkSession
    n_buckets = buckets if buckets is not None else default_buckets(spark)
    first = order_by[0]
    points = split_points(df, first, n_buckets)
    dtype = df.schema[first].dataType
    groups = list(partition_by)
    base = df
    if not groups:
        base = base.withColumn("__all", F.lit(0))
        groups = ["__all"]
    base = base.withColumn("__bucket", bucket_of(F.col(first), points, dtype))
    keys = groups + ["__bucket"]

    within = (
        Window.partitionBy(*keys)
        .orderBy(*[F.col(c).asc() for c in order_by])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = base.select(
        "*", *[F.coalesce(F.sum(w).over(within), F.lit(0)).alias(f"__{w}_in") for w in weights]
    )

    across = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    totals = base.groupBy(*keys).agg(*[F.sum(w).alias(f"__{w}_bt") for w in weights])
    totals = totals.select(
        *keys,
        *[F.coalesce(F.sum(f"__{w}_bt").over(across), F.lit(0)).alias(f"__{w}_off") for w in weights],
        *[F.sum(f"__{w}_bt").over(whole).alias(f"{w}_total") for w in weights],
    )
    if not partition_by:
        # groups x buckets rows with a single group: bounded by the bucket count.
        totals = F.broadcast(totals)
    # null-safe: a group whose key is null is a group like any other
    totals = totals.withColumnsRenamed({c: f"__k_{c}" for c in keys})
    same = F.lit(True)
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"__k_{c}"))
    out = ranked.join(totals, same)
    out = out.select(
        *[c for c in df.columns],
        *[(F.col(f"__{w}_in") + F.col(f"__{w}_off")).alias(f"{w}_before") for w in weights],
        *[F.col(f"{w}_total") for w in weights],
    )
    return out


def value_counts_long(df: DataFrame, value: str, group_by: list[str] | tuple = ()) -> DataFrame:
    """Count rows per (group, non-null value); NaN counts as null."""
    v = F.col(value)
    keep = v.isNotNull()
    if isinstance(df.schema[value].dataType, (T.DoubleType, T.FloatType)):
        keep = keep & ~F.isnan(v)
    return df.where(keep).groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("__c"))


def average_ranks(
    df: DataFrame, value: str, group_by: list[str] | tuple = (), buckets: int | None = None
) -> DataFrame:
    """Per (group, distinct value): ``n`` rows with it, ``rank`` (ties share the mean
    of their 1-based positions) and the group size ``total``."""
    counts = value_counts_long(df, value, group_by)
    ps = prefix_sums(counts, [value], ["__c"], group_by, buckets)
    return ps.select(
        *group_by,
        value,
        F.col("__c").alias("n"),
        (F.col("__c_before") + (F.col("__c") + F.lit(1)) / F.lit(2.0)).alias("rank"),
        F.col("__c_before").alias("before"),
        F.col("__c_total").alias("total"),
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    names: list[str] | None = None,
    group_by: list[str] | tuple = (),
    buckets: int | None = None,
) -> DataFrame:
    """Linearly interpolated percentiles (position p * (n - 1) in sorted order) of the
    non-null values of ``value``, per group, computed without holding any group's
    values in one task's memory.  Adds ``n`` (non-null count)."""
    names = names or [f"p{j}" for j in range(len(probs))]
    counts = value_counts_long(df, value, group_by)
    ps = prefix_sums(counts, [value], ["__c"], group_by, buckets)
    n = F.col("__c_total")
    start = F.col("__c_before")
    end = start + F.col("__c")
    aggs = [F.max(n).alias("n")]
    for j, p in enumerate(probs):
        pos = F.lit(float(p)) * (n - F.lit(1))
        lo_k = F.floor(pos)
        hi_k = F.ceil(pos)
        aggs.append(F.max(F.when((start <= lo_k) & (lo_k < end), F.col(value))).alias(f"__lo{j}"))
        aggs.append(F.max(F.when((start <= hi_k) & (hi_k < end), F.col(value))).alias(f"__hi{j}"))
        aggs.append(F.max(pos - lo_k).alias(f"__fr{j}"))
    agg = ps.groupBy(*group_by).agg(*aggs)
    outs = []
    for j, name in enumerate(names):
        lo = F.col(f"__lo{j}").cast("double")
        hi = F.col(f"__hi{j}").cast("double")
        outs.append((lo + F.col(f"__fr{j}") * (hi - lo)).alias(name))
    return agg.select(*group_by, F.col("n"), *outs)


def expand_positions(
    df: DataFrame, count_col: str, start_col: str, out_col: str = "pos", chunk: int = 100_000
) -> DataFrame:
    """Turn each row with ``count`` c and ``start`` s into c rows with positions s+1 ... s+c.

    Large counts are first cut into chunks of at most ``chunk`` positions that
    are redistributed, so one heavy value never materialises a huge array or
    lands wholly in one task.
    """
    c = F.col(count_col)
    pieces = df.withColumn(
        "__piece", F.explode(F.sequence(F.lit(0), ((c - F.lit(1)) / F.lit(chunk)).cast("long")))
    )
    pieces = pieces.repartition("__piece", start_col)
    lo = F.col(start_col) + F.col("__piece") * F.lit(chunk) + F.lit(1)
    hi = F.least(F.col(start_col) + c, lo + F.lit(chunk - 1))
    return pieces.withColumn(out_col, F.explode(F.sequence(lo, hi))).drop("__piece")
