"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those that go
on, with the same columns; the last returns the sequences' pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import jobs
from tabforge.llm.exact_copies import mark_copies
from tabforge.llm.near_copies import near_groups
from tabforge.llm.secret_scan import redact
from tabforge.llm.tables import apart, stored
from tabforge.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or rejected by the learned rules."""
    rows, own = apart(docs, "doc_id", "text")
    return jobs.accepted(rows, sf_dir).select(own)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    rows, own = apart(docs, "doc_id", "text")
    return mark_copies(rows).where("kept").select(own)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies, keep the document with the smallest id."""
    rows, own = apart(docs, "doc_id", "text")
    groups = near_groups(rows.select("doc_id", "text"))
    dropped = groups.groupBy("doc_id").agg(F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays")).where("not stays")
    return rows.join(dropped, "doc_id", "left_anti").select(own)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    rows, own = apart(docs, "doc_id", "text")
    clean = redact(rows).select(own)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return clean


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of related texts."""
    return jobs.pack(docs.select("doc_id", "text"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
