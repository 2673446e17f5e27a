"""Training sequences of related documents, packed by lexical retrieval.

Documents are first brought together by content: each has a route of a few of
its tokens, chosen so that documents with many rare tokens in common mostly
choose the same ones, wherever they lie in the input.  Neighbouring routes form
a shard with a BM25 inverted index of its token ids.  The document at the start
of a window is the seed: its most telling tokens fetch the best unused
neighbours, which fill the window.  The last one may be cut; its rest opens the
next window.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import stored
from tabforge.llm.token_files import Encode, slices

K1, B = 1.2, 0.75
#: Tokens in a route: the first brings related documents together, the others order those that share it.
ROUTE = 4


class InvertedIndex:
    """BM25 weights of one shard's documents by token id."""

    def __init__(self, bounds: np.ndarray, ids: np.ndarray, vocabulary: int, query_terms: int):
        n = len(bounds) - 1
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(n), sizes)
        pairs, often = np.unique(ids * n + owner, return_counts=True)
        terms, self.documents = pairs // max(n, 1), pairs % max(n, 1)
        self.first = np.searchsorted(terms, np.arange(vocabulary + 1))
        found = np.diff(self.first)
        rarity = np.log1p((n - found + 0.5) / (found + 0.5))
        norm = K1 * (1 - B + B * sizes / max(sizes.mean() if n else 1, 1))
        self.weights = rarity[terms] * often * (K1 + 1) / (often + norm[self.documents])
        # each document's tokens of largest weight, as ranges of the postings
        order = np.lexsort((-self.weights, self.documents))
        start = np.searchsorted(self.documents[order], np.arange(n + 1))
        self.queries = [terms[order[a : min(b, a + query_terms)]] for a, b in zip(start[:-1], start[1:], strict=True)]

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share a query token with the seed, best first; ties by position."""
        spans = [(self.first[t], self.first[t + 1]) for t in self.queries[seed]]
        if not spans:
            return np.zeros(0, np.int64)
        documents = np.concatenate([self.documents[a:b] for a, b in spans])
        weights = np.concatenate([self.weights[a:b] for a, b in spans])
        scores = np.bincount(documents, weights, len(used))
        found = np.flatnonzero((scores > 0) & ~used)
        return found[np.argsort(-scores[found], kind="stable")]


def order_documents(bounds: np.ndarray, ids: np.ndarray, vocabulary: int, window: int, query_terms: int = 16) -> np.ndarray:
    """The order in which documents follow each other, so that windows cut from it hold related ones."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    index = InvertedIndex(bounds, ids, vocabulary, query_terms)
    used, out, filled, following = np.zeros(n, bool), [], 0, 0
    while len(out) < n:
        while used[following]:
            following += 1
        if filled % window == 0 or not out:
            out.append(following)
            used[following] = True
            filled += int(sizes[following])
            continue
        end = -(-filled // window) * window
        for d in index.neighbours(out[-1], used):  # the last document reaches into this window and is its seed
            out.append(int(d))
            used[d] = True
            filled += int(sizes[d])
            if filled >= end:
                break
        else:
            if len(out) < n:
                while used[following]:
                    following += 1
                out.append(following)
                used[following] = True
                filled += int(sizes[following])
    return np.array(out, np.int64)


def sequence_bounds(total: int, window: int) -> np.ndarray:
    """Where sequences start: full windows, then powers of two for the rest, so that nothing needs padding."""
    starts = list(range(0, total - total % window, window))
    at, rest = total - total % window, total % window
    while rest:
        starts.append(at)
        part = 1 << (rest.bit_length() - 1)
        at, rest = at + part, rest - part
    return np.array([*starts, total], np.int64)


def token_places(occurrences: np.ndarray) -> np.ndarray:
    """Each token's place in the order in which routes choose tokens: random, but rare tokens tend to come first.

    Tokens that occur once link no documents and come last.
    """
    rarity = np.log1p((1 + occurrences.sum()) / np.maximum(occurrences, 1))
    chance = -np.log1p(-np.random.default_rng(0).random(len(occurrences))) / rarity**3
    places = np.empty(len(occurrences), np.int32)
    places[np.argsort(np.where(occurrences > 1, chance, np.inf), kind="stable")] = np.arange(len(occurrences))
    return places


def routes(bounds: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The first ``ROUTE`` places among each document's tokens; no document may be empty."""
    left, out = places[ids], np.empty((len(bounds) - 1, ROUTE), np.int32)
    for i in range(ROUTE):
        out[:, i] = np.minimum.reduceat(left, bounds[:-1])
        left[left == np.repeat(out[:, i], np.diff(bounds))] = len(places)
    return out


def _binary(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """One binary value per stretch of ``values``."""
    ends = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _numbers(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Where each binary value's numbers start (one entry more than values), and all numbers."""
    column = column.cast(pa.binary())
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (ends - ends[0]) // kind.itemsize, np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(kind)


def _joined(batches: Iterator[pa.RecordBatch], column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Join and cut batches so that each holds as many rows as fit in ``most`` bytes of ``column``."""
    held, size = [], 0
    for b in slices(batches, column, most):
        more = pc.sum(pc.binary_length(b.column(column))).as_py()
        if held and size + more > most:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
        held.append(b)
        size += more
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def pack_documents(
    df: DataFrame, make_encode: Callable[[], Encode], end_id: int, vocabulary: int, window: int = 2048, key: str = "doc_id", text: str = "text",
    shard: int = 1 << 23,
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``
    and ``offset``.  Every id, and the ``end_id`` after each document, lies in one
    piece.  Sequences hold ``window`` ids; the rest of a shard fills sequences of
    a power of two.  ``shard`` bounds the ids that are indexed together, and with
    them the memory of a task.  Null texts count as empty and hold only the end
    id; repeated rows are packed like others; an empty table gives an empty result.
    """
    kind = df.schema[key].dataType.simpleString()
    number = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encode()
        for b in slices(batches):
            bounds, ids = encode(b.column(1))
            ids = np.insert(ids, bounds[1:], end_id).astype(number)
            yield pa.RecordBatch.from_arrays([b.column(0), _binary(bounds + np.arange(len(bounds)), ids)], names=["key", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for b in batches:
            if b.num_rows:
                total += np.bincount(_numbers(b.column(0), number)[1], minlength=vocabulary)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    encoded = stored(df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode_texts, f"key {kind}, ids binary"), "token-ids", "zstd")
    counted = encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    occurrences = np.zeros(vocabulary, np.int64)
    occurrences[counted["id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    places = token_places(occurrences)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                found = routes(*_numbers(b.column(1), number), places).astype(">u4")
                yield pa.RecordBatch.from_arrays([*b.columns, _binary(np.arange(b.num_rows + 1) * ROUTE, found)], names=["key", "ids", "route"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        for b in _joined(batches, 1, shard * number.itemsize):
            bounds, small = _numbers(b.column(1), number)
            order = order_documents(bounds, small.astype(np.int64), vocabulary, window)
            sizes = np.diff(bounds)
            ends = np.cumsum(sizes[order])
            cuts = sequence_bounds(int(ends[-1]), window)
            at = np.union1d(ends - sizes[order], cuts[:-1])  # pieces start where a document or a sequence does
            length = np.diff(np.append(at, cuts[-1]))
            document = np.searchsorted(ends, at, side="right")
            own = np.searchsorted(cuts, at, side="right") - 1
            start = at - (ends - sizes[order])[document]
            place = bounds[order[document]] + start
            small = small.astype("<u4")
            crc = [zlib.crc32(small[p : p + n]) for p, n in zip(place.tolist(), length.tolist(), strict=True)]
            columns = [b.column(0).take(pa.array(order[document])), *map(pa.array, (start, length, np.array(crc, np.int64), sizes[order[document]], sequence + own, at - cuts[own]))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts) - 1

    # Equal routes are told apart by key, so that many copies of one text spread over several tasks.
    parts = 1 + int(occurrences.sum()) // (shard // 2)
    near = encoded.mapInArrow(route, f"key {kind}, ids binary, route binary").repartitionByRange(parts, "route", "key").sortWithinPartitions("route", "key")
    schema = f"key {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return near.select("key", "ids").mapInArrow(pack, schema).withColumnRenamed("key", key)
