"""Incremental incident jobs: results equal the batch definition, and a restart after
new files arrive (including repeated copies of earlier reports) counts nothing twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from oracle_util import assert_same_rows
from tabforge.sources.tables import read_table
from tabforge.streaming.common import read_log, write_batch
from tabforge.streaming.incidents import (
    INCIDENT_ADDRESS_COUNTS_STREAM_SQL, INCIDENT_DAILY_COUNTS_STREAM_SQL, address_category_counts, daily_counts,
)
from tabforge.streaming.valuations import VALUATION_ERROR_STREAM_SQL, baseline_errors, valuation_error_stream


def _split_source(src_tables: str) -> tuple[str, str]:
    """A folder that receives the incident rows in two files, the second repeating rows of the first."""
    table = pq.read_table(f"{src_tables}/incidents.parquet")
    half = table.num_rows // 2
    folder = tempfile.mkdtemp(prefix="incident-arrivals-")
    pq.write_table(table.slice(0, half), f"{folder}/part-0.parquet")
    second = table.slice(half - 50)
    return folder, second


def test_streams_resume_without_double_counting(spark, data_root):
    tables = f"{data_root}/sf0.01"
    folder, second = _split_source(tables)
    out = tempfile.mkdtemp(prefix="stream-state-")
    address_category_counts(spark, folder, f"{out}/counts")
    daily_counts(spark, folder, f"{out}/daily")
    pq.write_table(second, f"{folder}/part-1.parquet")
    counts = address_category_counts(spark, folder, f"{out}/counts")
    daily = daily_counts(spark, folder, f"{out}/daily")
    assert_same_rows(counts, tables, INCIDENT_ADDRESS_COUNTS_STREAM_SQL)
    assert_same_rows(daily, tables, INCIDENT_DAILY_COUNTS_STREAM_SQL)


def test_small_files_share_a_batch(spark, sf_small):
    table = pq.read_table(f"{sf_small}/incidents.parquet")
    folder, out = tempfile.mkdtemp(prefix="incident-arrivals-"), tempfile.mkdtemp(prefix="stream-state-")
    step = -(-table.num_rows // 6)
    for i in range(6):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i}.parquet")
    counts = address_category_counts(spark, folder, f"{out}/counts")
    assert_same_rows(counts, sf_small, INCIDENT_ADDRESS_COUNTS_STREAM_SQL)
    assert len(os.listdir(f"{out}/counts/table")) == 1
    assert_same_rows(daily_counts(spark, folder, f"{out}/daily"), sf_small, INCIDENT_DAILY_COUNTS_STREAM_SQL)
    assert len(os.listdir(f"{out}/daily/partial")) == 1


def test_valuation_errors_match_sql(spark, data_root):
    for tables in (f"{data_root}/sf0.01", f"{data_root}/sf0.001"):
        assert_same_rows(valuation_error_stream(spark, tables), tables, VALUATION_ERROR_STREAM_SQL)


def test_small_files_of_sales_share_a_batch(spark, sf_small):
    table = pq.read_table(f"{sf_small}/valuation_errors.parquet")
    folder, out = tempfile.mkdtemp(prefix="sale-arrivals-"), tempfile.mkdtemp(prefix="stream-state-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/part-0.parquet")
    pq.write_table(table.slice(half), f"{folder}/part-1.parquet")
    errors = baseline_errors(spark, folder, read_table(spark, sf_small, "parcels"), out)
    assert_same_rows(errors, sf_small, VALUATION_ERROR_STREAM_SQL)
    assert len(os.listdir(f"{out}/sums")) == 1


def test_unfinished_attempt_is_ignored_and_replay_counts_once(spark):
    log = tempfile.mkdtemp(prefix="batch-log-")
    rows = spark.range(3)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log}/batch_id=0/attempt=broken")
    write_batch(rows, log, 0)
    write_batch(rows, log, 0)
    assert read_log(spark, log, rows.schema).count() == 3
