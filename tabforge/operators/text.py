"""Corpus operators in long form: (document, term, weight) rows shuffled by term or document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def term_frequencies(docs: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """key, term, tf: occurrences of each term in each document."""
    return docs.select(key, F.explode(tokens).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequencies(tf: DataFrame, key: str, min_df: int = 1) -> DataFrame:
    """term, df, total over documents; terms in fewer than ``min_df`` documents are dropped."""
    g = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    return g.where(F.col("df") >= min_df)


def tfidf(tf: DataFrame, fit_tf: DataFrame, n_fit_docs: int, key: str) -> DataFrame:
    """key, term, weight: count x (ln((1 + n)/(1 + df)) + 1), L2-normalised per document.

    The vocabulary and document frequencies come from ``fit_tf`` (training documents).
    """
    vocab = fit_tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = vocab.select("term", (F.log((F.lit(1.0 + n_fit_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))
    raw = tf.join(idf, "term").select(key, "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return raw.join(norms, key).select(key, "term", (F.col("w") / F.col("norm")).alias("weight")).where(F.col("weight") > 0)
