"""Exact de-duplication that shuffles only rows a Bloom filter suspects.

Pass one sets bits for every text hash and keeps the bits set by two rows or
more.  Pass two tests every row against those bits: a row with an unshared bit
is unique for certain and passes straight through; the others are grouped by
their SHA-256 digest.  A false positive costs a shuffle of one row, never a
wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.tables import stored, whole_text

BLOCK_BITS = 32_768  # bits of one bitmap made by bitmap_construct_agg
BITS_PER_ROW = 16


def _probes() -> list[Column]:
    """Two bit positions inside the block, from separate parts of the 64-bit hash."""
    return [F.shiftrightunsigned("__hash", s).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int") for s in (20, 40)]


def _repeated_bits(hashed: DataFrame) -> DataFrame:
    """One bitmap per block of the bits that two rows or more have set."""
    return (
        hashed.select("__block", F.explode(F.array(*_probes())).alias("__bit"))
        .groupBy("__block", "__bit").count().where("count > 1")
        .groupBy("__block").agg(F.bitmap_construct_agg(F.col("__bit").cast("long")).alias("__bitmap"))
    )


def _is_set(bit: Column) -> Column:
    byte = F.substring(F.col("__bitmap"), F.shiftright(bit, 3) + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(F.lit(7))) == 1


def _one_of_ties(rows: DataFrame) -> DataFrame:
    """Leave one of several rows that share text and key, in two steps so that no task holds a whole group."""
    rows = rows.withColumn("__slice", F.when(F.col("kept"), F.monotonically_increasing_id() % 512).otherwise(-1 - F.monotonically_increasing_id() % 512))
    first = F.row_number().over(Window.partitionBy("text_sha256", "__slice").orderBy(F.lit(0)))
    rows = rows.withColumn("__first", F.col("kept") & (first == 1))
    last = F.row_number().over(Window.partitionBy("text_sha256", F.when(F.col("__first"), F.lit(None)).otherwise(F.col("__slice"))).orderBy(F.lit(0)))
    return rows.withColumn("kept", F.col("__first") & (last == 1)).drop("__slice", "__first")


def mark_copies(df: DataFrame, key: str = "doc_id", text: str = "text", max_filter_mb: int = 128) -> DataFrame:
    """Add ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` to every row.

    Of rows with equal texts the one with the largest ``key`` is kept.  The
    filter takes 16 bits a row up to ``max_filter_mb``, the bound of what is
    broadcast; beyond it more rows are suspected and shuffle, with the same
    result.  Null texts count as empty and equal each other.  A null key loses
    against any other.  Of rows that share both text and key, any one is kept.
    An empty table gives an empty result.  Columns of ``df`` with the names of
    the added ones are replaced.
    """
    blocks = max(1, min(df.count() * BITS_PER_ROW, max_filter_mb * 8 * 2**20) // BLOCK_BITS)
    blocks = 1 << (blocks - 1).bit_length()
    hashed = df.withColumns({
        "text_sha256": F.sha2(whole_text(text).cast("binary"), 256),
        "__hash": F.xxhash64(whole_text(text)),
    }).withColumn("__block", F.col("__hash").bitwiseAND(F.lit(blocks - 1)))
    probed = hashed.join(F.broadcast(_repeated_bits(hashed)), "__block", "left").withColumn(
        "__suspect", F.coalesce(_is_set(_probes()[0]) & _is_set(_probes()[1]), F.lit(False))
    ).drop("__bitmap", "__block", "__hash")
    alone = probed.where(~F.col("__suspect")).drop("__suspect").withColumns({
        "keep_id": F.col(key), "group_size": F.lit(1).cast("long"), "kept": F.lit(True),
    })
    suspects = probed.where("__suspect").drop("__suspect")
    groups = stored(
        suspects.groupBy("text_sha256", F.col(key).alias("__key")).agg(F.count("*").alias("__n"))
        .groupBy("text_sha256").agg(F.max(F.struct("__key", "__n")).alias("__top"), F.sum("__n").alias("__size")),
        "copy-groups",
    )
    joined = suspects.drop("keep_id", "group_size", "kept").join(groups, "text_sha256").withColumns({
        "keep_id": F.col("__top.__key"), "group_size": F.col("__size"), "kept": F.col(key).eqNullSafe(F.col("__top.__key")),
    })
    tied = F.col("__top.__n") > 1
    if not groups.where(tied).isEmpty():
        settled = _one_of_ties(joined.where(tied))
        joined = joined.where(~tied).unionByName(settled)
    return alone.unionByName(joined.drop("__top", "__size"))
