"""Incremental incident jobs: running address counts, daily counts with late
reports set aside, and scoring of test reports as they arrive.

Each job de-duplicates reports by ``incident_id`` in stream state (kept in the
checkpoint, so restarts never count a report twice) and writes through
idempotent per-batch folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.sources.tables import INCIDENTS_SCHEMA, table_path
from tabforge.streaming.common import completed_folders, file_stream, latest_per_key, read_log, run_available, run_folder, write_batch

LATE_AFTER_DAYS = 30

_COUNT_SCHEMA = T.StructType([T.StructField("address", T.StringType()), T.StructField("category", T.StringType()),
                              T.StructField("n", T.LongType())])
_DAILY_SCHEMA = T.StructType([T.StructField("pddistrict", T.StringType()), T.StructField("day", T.DateType()),
                              T.StructField("n", T.LongType())])


def address_category_counts(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Maintain n per (address, category) of labelled training reports; return the table
    with each address's total ``address_n``."""
    stream = file_stream(spark, source, INCIDENTS_SCHEMA)
    labelled = stream.where((F.col("split") == "train") & F.col("category").isNotNull())
    counts = labelled.dropDuplicates(["incident_id"]).groupBy("address", "category").agg(F.count(F.lit(1)).alias("n"))
    table = f"{folder}/table"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert), f"{folder}/checkpoint")
    current = latest_per_key(read_log(spark, table, _COUNT_SCHEMA), ["address", "category"])
    totals = current.groupBy("address").agg(F.sum("n").alias("address_n"))
    return current.join(totals, "address").select("address", "category", F.col("n").cast("long"),
                                                   F.col("address_n").cast("long"))


def incident_address_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, "incidents")
    return address_category_counts(spark, source, run_folder(spark, "address_counts", source))


def is_late(max_days: int = LATE_AFTER_DAYS):
    """A report is late when it arrives more than ``max_days`` days after the event."""
    return F.col("ingested_at") > F.col("dates") + F.make_interval(days=F.lit(max_days))


def daily_counts(spark: SparkSession, source: str, folder: str, max_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Counts per (district, event day) of reports arriving in time; late reports go to
    ``folder/late``.  Each batch writes its partial counts; the table sums them."""
    stream = file_stream(spark, source, INCIDENTS_SCHEMA).dropDuplicates(["incident_id"])
    partial, late = f"{folder}/partial", f"{folder}/late"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Kept for both outputs, which would each de-duplicate the batch again.
        tagged = batch.withColumn("late", is_late(max_days)).persist()
        write_batch(tagged.where("late").drop("late"), late, batch_id)
        on_time = tagged.where(~F.col("late"))
        write_batch(on_time.groupBy("pddistrict", F.to_date("dates").alias("day")).agg(F.count(F.lit(1)).alias("n")),
                    partial, batch_id)
        tagged.unpersist()

    run_available(stream.writeStream.foreachBatch(handle), f"{folder}/checkpoint")
    log = read_log(spark, partial, _DAILY_SCHEMA)
    return log.groupBy("pddistrict", "day").agg(F.sum("n").cast("long").alias("n"))


def incident_daily_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, "incidents")
    return daily_counts(spark, source, run_folder(spark, "daily_counts", source))


INCIDENT_ADDRESS_COUNTS_STREAM_SQL = """
with d as (select distinct incident_id, address, category from incidents where split = 'train' and category is not null),
c as (select address, category, count(*)::bigint as n from d group by 1, 2)
select address, category, n, (sum(n) over (partition by address))::bigint as address_n from c
"""

INCIDENT_DAILY_COUNTS_STREAM_SQL = """
with d as (select distinct incident_id, pddistrict, dates, ingested_at from incidents)
select pddistrict, dates::date as day, count(*)::bigint as n from d
where not (ingested_at > dates + interval 30 day) group by 1, 2
"""


def score_arrivals(spark: SparkSession, source: str, model_dir: str, folder: str) -> DataFrame:
    """Score test reports as they arrive with the saved category model.

    Reports are de-duplicated in stream state; every batch writes its
    (incident_id, category, probability) rows to its own folder, and a replay
    after a stop skips a batch already committed, so the union has no repeats.
    """
    from tabforge.plans.incident_model import CategoryModel

    model = CategoryModel.load(spark, model_dir)
    stream = file_stream(spark, source, INCIDENTS_SCHEMA).where(F.col("split") == "test").dropDuplicates(["incident_id"])
    out = f"{folder}/scores"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(model.predict_long(batch), out, batch_id)

    run_available(stream.writeStream.foreachBatch(handle), f"{folder}/checkpoint")
    schema = T.StructType([T.StructField("incident_id", T.LongType()), T.StructField("category", T.StringType()),
                           T.StructField("probability", T.DoubleType())])
    return read_log(spark, out, schema).drop("batch_id")


def incident_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tabforge.plans.incident_model import CategoryModel, split_rows
    from tabforge.sources.tables import read_table

    source = table_path(tables_dir, "incidents")
    folder = run_folder(spark, "incident_scoring", source)
    # A resumed stream keeps scoring with the model its earlier batches used; a
    # model is complete once its metadata (written last) is committed.
    saved = completed_folders(spark, f"{folder}/models/*", "meta/_SUCCESS")
    if saved:
        model_dir = saved[0]
    else:
        model_dir = f"{folder}/models/{uuid.uuid4().hex[:12]}"
        train, all_rows = split_rows(read_table(spark, tables_dir, "incidents"))
        CategoryModel.fit(train, all_rows).save(model_dir)
    return score_arrivals(spark, source, model_dir, folder)
