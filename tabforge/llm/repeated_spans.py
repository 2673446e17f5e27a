"""Removal of byte strings that occur earlier in the corpus, by bucket-pointer refinement.

Every position starts in the bucket of its 8 bytes.  A bucket is refined by the
bucket identifiers of later positions: two positions that agree here and 8
bytes on agree on 16 bytes; the new identifiers are used again for 32, 64 and
100 bytes.  Identifiers are hashes of the bytes they stand for, so tasks agree
on them without a shared table.

Sorting all positions would move many times the corpus.  Neighbouring positions
are therefore sorted as one: a window of 100 bytes belongs to its smallest
32-byte bucket, and successive windows that share that place form a run.  Runs are
sorted by bucket and content first; a run that repeats an earlier one is done.
Only buckets that hold different runs are refined to single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import stored, whole_text

LENGTH = 100
SLICE = 1 << 20  # windows handled at once
PLACE = np.uint64((1 << 21) - 1)  # low bits that hold a place in a slice
LARGE = 20_000  # runs of one bucket that a task compares; windows of larger buckets are dealt out one by one

A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def refine(near: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of buckets in which both the near and the later identifier agree."""
    x = near * A
    x += later
    x ^= x >> np.uint64(32)
    x *= B
    x ^= x >> np.uint64(32)
    return x


def buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of all 32-byte and 100-byte strings in ``data``."""
    n = len(data) - 7
    ids = np.lib.stride_tricks.as_strided(data, (n, 8), (1, 1)).copy().view("<u8").ravel()
    short = ids
    for step in (8, 16, 32):
        ids = refine(ids[:-step], ids[step:])
        if step == 16:
            short = ids
    return short, refine(ids[: -(LENGTH - 64)], ids[LENGTH - 64 :])


def smallest(ids: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in every window of ``width``."""
    k = 1
    while 2 * k <= width:
        ids, k = np.minimum(ids[:-k], ids[k:]), 2 * k
    return np.minimum(ids[: len(ids) - (width - k)], ids[width - k :]) if width > k else ids


def runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of all texts, slice by slice: text number, start, length, bucket, identifier of the run's windows."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    for at in range(0, len(data) - LENGTH + 1, SLICE):
        short, full = buckets(data[at : at + SLICE + LENGTH - 1])
        place = np.arange(len(short), dtype=np.uint64)
        owner = smallest(short & ~PLACE | place, LENGTH - 31)  # the leftmost of equal buckets
        inside = np.ones(len(full) + LENGTH, np.int8)
        for e in ends[np.searchsorted(ends, at) : np.searchsorted(ends, at + len(full) + LENGTH) + 1]:
            inside[max(0, e - at - LENGTH + 1) : max(0, e - at)] = 0
        places = np.flatnonzero(inside[: len(full)])
        if not len(places):
            continue
        own = owner[places]
        first = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (places[1:] != places[:-1] + 1)))
        own = short[(own & PLACE).astype(np.int64)]
        content = np.add.reduceat(refine(full[places], own), first)
        text = np.searchsorted(ends, places[first] + at, side="right")
        yield text, places[first] + at - (ends - sizes)[text], np.diff(np.append(first, len(places))), own[first], content


def _batch(*columns: np.ndarray, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names)


RUN = "bucket bigint, content bigint, doc bigint, start bigint, length bigint"
NAMES = ["bucket", "content", "doc", "start", "length"]


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of every document.  Repeats within the batch are settled here: they leave with a negative length."""
    for b in batches:
        docs = b.column(0).to_numpy()
        order = np.argsort(docs, kind="stable")
        texts = [t.as_py() for t in b.column(1).take(pa.array(order))]
        found = list(runs(texts))
        if not found:
            continue
        text, start, length, bucket, content = (np.concatenate(c) for c in zip(*found, strict=True))
        known = np.ones(len(text), bool)
        known[np.unique(refine(bucket, content), return_index=True)[1]] = False
        place = np.where(known, refine(start.astype(np.uint64), text.astype(np.uint64)), bucket)  # settled runs need no company
        yield _batch(place, content, docs[order][text], start, np.where(known, -length, length), names=NAMES)


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by bucket, content, document and start: repeated runs, and runs whose bucket holds others.

    Repeated runs leave with a null bucket.
    """
    last: np.ndarray | None = None  # the last run seen, and the first of its bucket while that is alone
    alone: np.ndarray | None = None
    for b in batches:
        rows = np.stack([c.to_numpy() for c in b.columns])
        settled = rows[4] < 0
        done = rows[:, settled]
        rows = rows[:, ~settled]
        out = [(np.abs(done), np.ones(done.shape[1], bool))]
        if rows.shape[1]:
            before = np.concatenate([last if last is not None else rows[:, :1], rows[:, :-1]], axis=1)
            new_bucket = rows[0] != before[0]
            new_content = new_bucket | (rows[1] != before[1])
            if last is None:
                new_bucket[0] = new_content[0] = True
            out.append((rows[:, ~new_content], np.ones((~new_content).sum(), bool)))
            further = new_content & ~new_bucket
            group = np.cumsum(new_bucket)  # 0: the bucket goes on from the last batch
            mixed = np.bincount(group, further) > 0
            if mixed[0] and alone is not None:
                out.append((alone, np.zeros(1, bool)))
                alone = None
            open_ = further | (new_bucket & mixed[group])
            out.append((rows[:, open_], np.zeros(open_.sum(), bool)))
            if new_bucket.any():
                k = np.flatnonzero(new_bucket)[-1]
                alone = None if mixed[-1] else rows[:, k : k + 1]
            last = rows[:, -1:]
        found, repeated = (np.concatenate(x, axis=-1) for x in zip(*out, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(found[0], mask=repeated), *map(pa.array, found[2:])], names=["bucket", "doc", "start", "length"])


def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 100-byte identifiers of all windows in open runs; windows of large buckets each in a row of its own."""
    for b in batches:
        columns: list[list] = [[], [], [], []]
        for doc, text, spans in zip(b.column(0).to_pylist(), b.column(1), b.column(2).to_pylist(), strict=True):
            data = np.frombuffer(text.as_py(), np.uint8)
            for s in spans:
                ids = np.concatenate([
                    buckets(data[i : min(i + SLICE, s["start"] + s["length"]) + LENGTH - 1])[1] for i in range(s["start"], s["start"] + s["length"], SLICE)
                ])
                if s["large"]:
                    ids, first = np.unique(ids, return_index=True)
                    more = ids.view(np.int64).tolist(), [doc] * len(ids), (first + s["start"]).tolist(), ids.view(np.int64)[:, None].tolist()
                else:
                    more = [s["bucket"]], [doc], [s["start"]], [ids.view(np.int64)]
                for c, m in zip(columns, more, strict=True):
                    c += m
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())), strict=True)], names=["bucket", "doc", "start", "ids"])


def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows sorted by bucket, document and start: stretches of windows that occur earlier in their bucket."""
    last, seen = None, np.zeros(0, np.int64)
    for b in batches:
        if not b.num_rows:
            continue
        bucket, doc, start = (b.column(i).to_numpy() for i in range(3))
        sizes = np.diff(b.column(3).offsets.to_numpy())
        ids, row = b.column(3).flatten().to_numpy(), np.repeat(np.arange(len(bucket)), sizes)
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        old = seen if last == bucket[0] else np.zeros(0, np.int64)
        keys = np.concatenate([refine(np.full(len(old), bucket[0]).view(np.uint64), old.view(np.uint64)), refine(bucket[row].view(np.uint64), ids.view(np.uint64))])
        repeated = np.ones(len(keys), bool)
        repeated[np.unique(keys, return_index=True)[1]] = False
        repeated = np.flatnonzero(repeated[len(old) :])
        ending = ids[bucket[row] == bucket[-1]]
        seen = np.unique(np.concatenate([old, ending]) if bucket[-1] == bucket[0] else ending)
        last = bucket[-1]
        if len(repeated):
            d, p = doc[row[repeated]], place[repeated]
            first = np.flatnonzero(np.append(True, (d[1:] != d[:-1]) | (p[1:] != p[:-1] + 1)))
            yield _batch(d[first], p[first], np.diff(np.append(first, len(p))), names=["doc", "start", "length"])


def _numbered(df: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, ``key`` and the text's bytes; ``doc`` is unique and in key order."""
    rows = df.select(F.col(key).alias("key"), whole_text(text).cast("binary").alias("data"))
    whole = df.schema[key].dataType.typeName() in ("long", "integer", "short", "byte")
    keys = df.select(F.col(key).alias("key"))
    if whole and keys.where("key is null").isEmpty() and keys.groupBy("key").count().where("count > 1").isEmpty():
        return rows.withColumn("doc", F.col("key").cast("long"))
    rows = rows.withColumn("order", F.xxhash64("data"))
    return stored(rows.repartitionByRange("key", "order").sortWithinPartitions("key", "order").withColumn("doc", F.monotonically_increasing_id()), "numbered-documents").drop("order")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc``, ``start``, ``length`` of stretches of 100-byte windows that start earlier too, from ``doc`` and ``data``."""
    long = documents.where(F.octet_length("data") >= LENGTH).select("doc", "data")
    ordered = long.mapInArrow(find_runs, RUN).repartition("bucket").sortWithinPartitions("bucket", "content", "doc", "start")
    found = stored(ordered.mapInArrow(compare_runs, "bucket bigint, doc bigint, start bigint, length bigint"), "runs")
    open_ = found.where("bucket is not null")
    large = open_.groupBy("bucket").count().where(F.col("count") > LARGE).select("bucket", F.lit(True).alias("large"))
    large = stored(large, "large-buckets")
    spans = open_.join(large, "bucket", "left").groupBy("doc").agg(F.collect_list(F.struct("bucket", "start", "length", F.coalesce("large", F.lit(False)).alias("large"))).alias("spans"))
    windows = long.join(spans, "doc").select("doc", "data", "spans").mapInArrow(open_windows, "bucket bigint, doc bigint, start bigint, ids array<bigint>")
    windows = windows.repartition("bucket").sortWithinPartitions("bucket", "doc", "start")
    return found.where("bucket is null").select("doc", "start", "length").unionByName(windows.mapInArrow(compare_windows, "doc bigint, start bigint, length bigint"))


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier is a smaller key, or the same document and a smaller offset; strings
    are judged on the input.  Returns ``key``, ``n_bytes``, ``n_removed``,
    ``n_spans``, ``kept_sha256`` and, with ``with_text``, the ``kept`` bytes (cuts
    can fall inside a character).  Null texts are empty.  Of rows with the same
    key, the one whose text has the smaller hash counts as earlier, a null key as
    earliest.  An empty table gives an empty result.
    """
    documents = _numbered(df, key, text)
    spans = repeated_spans(documents).groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for value, found in zip(b.column(1), b.column(2).to_pylist(), strict=True):
                data = value.as_py()
                parts, at, removed, pieces = [], 0, 0, 0
                for start, end in sorted((s["start"], s["start"] + s["length"] + LENGTH - 1) for s in found or ()):
                    if start > at or not pieces:
                        pieces += 1
                        parts.append(data[at:start])
                        removed += end - start
                    elif end > at:
                        removed += end - at
                    at = max(at, end)
                kept = b"".join([*parts, data[at:]])
                rows.append((len(data), removed, pieces, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
            yield pa.RecordBatch.from_arrays([b.column(0), *[pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)]], names=["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = df.schema[key].dataType.simpleString()
    out = documents.join(spans, "doc", "left").select("key", "data", "spans").mapInArrow(cut, f"key {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    return (out if with_text else out.drop("kept")).withColumnRenamed("key", key)
