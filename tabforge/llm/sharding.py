"""Shards balanced jointly in bytes, tokens and rows.

Groups of equal texts stay together.  Large groups are items of their own; the
many small ones are first gathered by hash into a fixed number of cells, so
that the driver places a bounded number of items whatever the corpus size.
Every item goes to the shard with room whose residual capacity has the largest
dot product with the item's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.tables import stored, whole_text

CELLS = 8_192


def place_items(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item; ``sizes`` has one row per item and one column per measure.

    Sizes and capacities are shares of each measure's total.  Items are placed
    from large to small.  An item that fits nowhere goes where it overflows least.
    """
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    room = np.full((shards, sizes.shape[1]), 1.0 / shards)
    out = np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        fits = (room >= share[i] - 1e-12).all(axis=1)
        score = np.where(fits, room @ share[i], -np.inf) if fits.any() else (room - share[i]).min(axis=1)
        out[i] = int(np.argmax(score))
        room[out[i]] -= share[i]
    return out


def balance(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text", tokens: Column | None = None, rows_per_run: int = 50_000) -> DataFrame:
    """Return ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.

    ``size`` is the text's UTF-8 length plus one; ``tokens`` defaults to its
    number of words.  ``slot`` numbers a shard's rows from 0 without gaps.
    Null texts count as empty.  A group of equal texts is split only where it is
    larger than a shard.  Repeated rows each get a slot.  An empty table gives
    an empty result.
    """
    spark, value = df.sparkSession, whole_text(text)
    slim = stored(df.select(
        F.col(key), (F.octet_length(value) + 1).cast("long").alias("size"), F.crc32(value.cast("binary")).alias("text_crc32"),
        F.coalesce(tokens if tokens is not None else F.regexp_count(value, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64(value).alias("group"), F.monotonically_increasing_id().alias("row"),
    ), "text-sizes")
    total = slim.agg(F.sum("size"), F.count("*")).first()
    if not total[1]:
        return slim.select(key, "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # a group above 1/CELLS of all bytes or rows is an item of its own: there are at most 2 * CELLS of them
    heavy = (F.col("bytes") * CELLS > total[0]) | (F.col("rows") * CELLS > total[1])
    pieces = F.ceil(F.greatest(F.col("bytes") * shards / total[0], F.col("rows") * shards / total[1]))
    pieces = F.when(pieces > 1, pieces * 16).otherwise(1).cast("int")
    large = slim.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).where(heavy).select("group", pieces.alias("pieces"))
    item = F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(CELLS))).otherwise(F.xxhash64("group", F.pmod("row", "pieces")))
    items = slim.join(F.broadcast(large), "group", "left").withColumns({"item": item, "alone": F.col("pieces").isNotNull()}).drop("pieces")
    sums = items.groupBy("alone", "item").agg(F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("alone", "item").collect()
    chosen = place_items(np.array([list(r)[2:] for r in sums], dtype=float), shards)
    places = spark.createDataFrame([(r[0], r[1], int(s)) for r, s in zip(sums, chosen, strict=True)], "alone boolean, item bigint, shard int")
    runs = max(1, -(-total[1] // rows_per_run))
    placed = items.join(F.broadcast(places), ["alone", "item"]).withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    slot = F.row_number().over(Window.partitionBy("shard", "run").orderBy("row")) - 1 + F.col("before")
    return placed.join(F.broadcast(starts), ["shard", "run"]).select(key, "size", "text_crc32", "shard", slot.cast("long").alias("slot"))
