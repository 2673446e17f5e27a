"""Corpus jobs: each applies one operator to the whole ``documents`` table of a table folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.decision_list import first_rule, learn_rules, verdict
from tabforge.llm.discriminant import fit_discriminant
from tabforge.llm.exact_copies import mark_copies
from tabforge.llm.lexicon import TextEncoder, open_published, publish_lexicon
from tabforge.llm.merges import word_merger
from tabforge.llm.near_copies import near_groups
from tabforge.llm.packing import pack_documents
from tabforge.llm.ranked_search import search
from tabforge.llm.repeated_spans import remove_repeats
from tabforge.llm.secret_scan import find_secrets, span_list
from tabforge.llm.sharding import balance
from tabforge.llm.statistics import COUNTS, FEATURES, add_statistics
from tabforge.llm.tables import stored
from tabforge.llm.token_alignment import align, byte_level, word_pieces
from tabforge.llm.token_files import byte_level_encoder, library_encoder, read_documents, slices, write_token_files
from tabforge.llm.toxicity import fit_toxicity
from tabforge.sources.tables import read_table

SHARDS = 8
WORD_TOKENIZER, BYTE_TOKENIZER, PIECE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
WORD_VOCABULARY, BYTE_VOCABULARY = 49_408, 50_257
END_ID = 1
#: Documents with fewer words, or a larger share of words in repeated windows, fail whatever was learned.
LEAST_WORDS, MOST_REPEATED = 50, 50


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, a digest of the known kinds' places, and all places."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(span_list(known).cast("binary"), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"), number("entropy"),
    )


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    marked = mark_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of eight and its place there; shards are near equal in bytes."""
    placed = balance(read_table(spark, tables_dir, "documents").select("doc_id", "text"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _labelled(stats: DataFrame, tables_dir: str) -> DataFrame:
    """Statistics with the quality label of their document; a document labelled twice counts as its lower label."""
    labels = read_table(stats.sparkSession, tables_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("label"))
    return stats.select("doc_id", *FEATURES).join(labels.where("label is not null"), "doc_id")


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is of good quality; a third of the documents never takes part in fitting."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    stats = stored(add_statistics(documents).select("doc_id", *FEATURES), "document-statistics")
    model = fit_discriminant(_labelled(stats.where(~_held_out()), tables_dir))
    scored = stats.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, whether it stays, and the rule that rejects it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    stats = stored(add_statistics(documents).select("doc_id", *COUNTS, *FEATURES), "document-statistics")
    rules = learn_rules(_labelled(stats, tables_dir), FEATURES)
    return stats.select(
        "doc_id", *COUNTS, base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept"), first_rule(rules).cast("string").alias("rule"),
    )


def accepted(documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules, with their own columns."""
    stats = stored(add_statistics(documents), "documents-with-statistics")
    rules = learn_rules(_labelled(stats, tables_dir), FEATURES)
    return stats.where(~base_failed() & verdict(rules)).select(documents.columns)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return near_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names; every executor must be able to read it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document through the word automaton and exact merges, decode it again, and digest both."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = tokenizer_path(WORD_TOKENIZER)
    lexicon = publish_lexicon(documents, lambda: word_merger(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = word_merger(path)
        encode = TextEncoder(open_published(lexicon), merger)
        for b in slices(batches):
            bounds, ids = encode(b.column(1))
            own = [ids[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                b.column(0), pa.array([len(x) for x in own], pa.int64()), pa.array([hashlib.sha256(x.astype("<u4")).hexdigest() for x in own], pa.string()),
                pa.array([hashlib.sha256(merger.decode(x).encode()).hexdigest() for x in own], pa.string()),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as equal-length sequences in key order, and read every document back."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = tokenizer_path(WORD_TOKENIZER)
    lexicon = publish_lexicon(documents, lambda: library_encoder(path))
    return read_documents(write_token_files(documents, lambda: TextEncoder(open_published(lexicon), library_encoder(path)), END_ID, WORD_VOCABULARY))


def pack(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 ids."""
    path = tokenizer_path(BYTE_TOKENIZER)
    return pack_documents(documents, lambda: byte_level_encoder(path), END_ID, BYTE_VOCABULARY)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of related documents."""
    return pack(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that occur earlier are removed."""
    return remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's byte-level tokens and word pieces correspond, and how common its links are in the corpus."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    first, second = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
    return align(documents, lambda: byte_level(first), lambda: word_pieces(second)).documents


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is toxic; a quarter of the documents never takes part in fitting."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    model = fit_toxicity(documents.where(~held_out).join(labels.where("label is not null"), "doc_id"))
    return model.score(documents).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "findings")


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, weighted by how telling the shared terms are."""
    return search(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
