"""Running error of the published valuation baseline per county and month, as sales are recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.plans.parcels import BASELINE_LOGERROR
from tabforge.sources.tables import read_table, table_path
from tabforge.streaming.common import file_stream, read_log, run_available, run_folder, write_batch

_SALES_SCHEMA = T.StructType([T.StructField("parcelid", T.LongType()), T.StructField("logerror", T.DoubleType()), T.StructField("transactiondate", T.DateType())])
_SUMS_SCHEMA = T.StructType([
    T.StructField("regionidcounty", T.DoubleType()), T.StructField("month", T.DateType()), T.StructField("n", T.LongType()),
    T.StructField("known", T.LongType()), T.StructField("error", T.DoubleType()), T.StructField("size", T.DoubleType()),
])


def baseline_errors(spark: SparkSession, source: str, parcels: DataFrame, folder: str) -> DataFrame:
    """Add up sales that arrived in ``source`` since the last run; return count, bias and absolute error.

    Each batch leaves one row per county and month, and the result sums them, so
    neither late sales nor the division into files matters.  Sales without a
    parcel count under a null county.
    """
    # Shuffled to the sales: two compressed columns look small enough to broadcast, but hold every parcel.
    counties = parcels.groupBy("parcelid").agg(F.min("regionidcounty").alias("regionidcounty")).hint("merge")
    error = F.col("logerror") - BASELINE_LOGERROR

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = batch.join(counties, "parcelid", "left").groupBy("regionidcounty", F.trunc("transactiondate", "month").alias("month")).agg(
            F.count("*").alias("n"), F.count("logerror").alias("known"), F.sum(error).alias("error"), F.sum(F.abs(error)).alias("size"),
        )
        write_batch(sums, f"{folder}/sums", batch_id)

    run_available(file_stream(spark, source, _SALES_SCHEMA).writeStream.foreachBatch(add), f"{folder}/checkpoint")
    return read_log(spark, f"{folder}/sums", _SUMS_SCHEMA).groupBy("regionidcounty", "month").agg(
        F.sum("n").alias("n"), F.try_divide(F.sum("error"), F.sum("known")).alias("bias"), F.try_divide(F.sum("size"), F.sum("known")).alias("mae"),
    )


def valuation_error_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, "valuation_errors")
    return baseline_errors(spark, source, read_table(spark, tables_dir, "parcels"), run_folder(spark, "valuation_errors", source))


VALUATION_ERROR_STREAM_SQL = f"""
select p.regionidcounty, date_trunc('month', transactiondate)::date as month, count(*) as n,
  avg(logerror - {BASELINE_LOGERROR}) as bias, avg(abs(logerror - {BASELINE_LOGERROR})) as mae
from valuation_errors v left join (select parcelid, min(regionidcounty) as regionidcounty from parcels group by 1) p using (parcelid) group by 1, 2
"""
