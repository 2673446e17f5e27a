"""Ranked lexical search in an index stratified by document length.

A document's score for a query adds up, over the query's terms, the term's
weight times an impact that depends only on the term's occurrences and on the
document's length normaliser.  Documents with the same normaliser form a stratum.
Within a stratum a term's postings are grouped by the number of occurrences, so
that one impact serves a whole group.  The largest impacts of a stratum bound its
scores: strata are visited from the highest bound down, and the search ends once
no bound reaches the worst result kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.tables import stored

#: Small letters for capitals, a space for everything in ASCII that is neither letter nor digit.
FOLD = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
SHARD = 200_000  # documents indexed together
ITEMS = 5_000  # queries searched together


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode().translate(FOLD).split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Shard:
    """The index of some documents, sorted by stratum."""

    def __init__(self, norms: np.ndarray, bounds: np.ndarray, terms: np.ndarray, tf: np.ndarray):
        """``norms`` ascend; document ``i`` holds ``terms[bounds[i]:bounds[i + 1]]``."""
        _, stratum = np.unique(norms, return_inverse=True)
        self.strata = int(stratum[-1]) + 1
        document = np.repeat(np.arange(len(norms)), np.diff(bounds))
        order = np.lexsort((-tf, stratum[document], terms))
        self.document, terms, tf = document[order], terms[order], tf[order]
        level = stratum[self.document]
        new = np.ones(len(order), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (level[1:] != level[:-1]) | (tf[1:] != tf[:-1])
        self.start = np.flatnonzero(new)  # a run: postings of one term, stratum and number of occurrences
        self.size = np.diff(np.append(self.start, len(order)))
        self.term, self.stratum = terms[self.start], level[self.start]
        self.impact = 1_000_000_000 * tf[self.start] // (1000 * tf[self.start] + 20 * norms[self.document[self.start]])

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the best ``k``: all that reach the ``k``-th best score, if above ``floor``."""
        first, last = np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, side="right")
        runs = _expand(first, last - first)
        value, level = np.repeat(weights, last - first) * self.impact[runs], self.stratum[runs]
        head = np.ones(len(runs), bool)  # the first run of a term in a stratum has its largest impact
        head[1:] = (level[1:] != level[:-1]) | (self.term[runs[1:]] != self.term[runs[:-1]])
        bound = np.bincount(level[head], value[head], self.strata)
        order = np.argsort(-bound, kind="stable")
        place = np.empty(self.strata, np.int64)
        place[order] = np.arange(self.strata)
        found, scores, at, step, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 8, max(floor, 1)
        while at < self.strata and bound[order[at]] >= least:
            use = (place[level] >= at) & (place[level] < at + step)
            documents = self.document[_expand(self.start[runs[use]], self.size[runs[use]])]
            own, where = np.unique(documents, return_inverse=True)
            sums = np.bincount(where, np.repeat(value[use], self.size[runs[use]]), len(own)).astype(np.int64)  # below 2^53, so exact
            found, scores = np.append(found, own), np.append(scores, sums)
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            keep = scores >= least
            found, scores, at, step = found[keep], scores[keep], at + step, 2 * step
        return found, scores


def _count_terms(df: DataFrame, key: str, text: str, codes: dict[bytes, int]) -> DataFrame:
    """Per document the number of terms and the occurrences of those in ``codes``."""
    shared = df.sparkSession.sparkContext.broadcast(codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for b in batches:
            sizes, ends, terms, tf = [], [0], [], []
            for t in b.column(1):
                words = terms_of(t.as_py())
                own = Counter(filter(known.__contains__, words))
                sizes.append(len(words))
                terms += map(known.__getitem__, own)
                tf += own.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, t)) for x, t in ((terms, pa.int32()), (tf, pa.int64()))]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes, pa.int64()), *lists], names=["key", "n", "terms", "tf"])

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(run, f"key {kind}, n bigint, terms array<int>, tf array<bigint>"), "term-counts", "zstd")


def _search_block(df: DataFrame, items: list[tuple[object, set[bytes]]], item_kind: str, k: int, key: str, text: str) -> DataFrame:
    vocabulary = sorted(set().union(*[t for _, t in items]))
    counts = _count_terms(df, key, text, {t: i for i, t in enumerate(vocabulary)})
    documents, length = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per query term
    weight = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    code = {t: i for i, t in enumerate(vocabulary)}
    wanted = df.sparkSession.sparkContext.broadcast([np.array(sorted(code[t] for t in terms), np.int64) for _, terms in items])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[tuple[pa.Array, np.ndarray]] = [(pa.array([], pa.int64()), np.zeros(0, np.int64))] * len(wanted.value)

        def visit(parts: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(parts).combine_chunks()
            rows = rows.take(pc.sort_indices(rows, sort_keys=[("norm", "ascending")]))
            keys, lists = rows["key"].combine_chunks(), [rows[c].combine_chunks() for c in ("terms", "tf")]
            bounds = np.append(0, np.cumsum(pc.list_value_length(lists[0]).to_numpy(zero_copy_only=False)))
            shard = Shard(rows["norm"].to_numpy(), bounds, *[x.flatten().to_numpy().astype(np.int64) for x in lists])
            for i, terms in enumerate(wanted.value):
                old_keys, old = best[i]
                found, scores = shard.search(terms, weight[terms], k, int(old[-1]) if len(old) >= k else 0)
                both = pa.table({"key": pa.chunked_array([old_keys.cast(keys.type), keys.take(pa.array(found))]), "score": np.append(old, scores)})
                both = both.take(pc.sort_indices(both, sort_keys=[("score", "descending"), ("key", "ascending")], null_placement="at_start").slice(0, k))
                best[i] = both["key"].combine_chunks(), both["score"].to_numpy()

        parts, size = [], 0
        for b in batches:
            parts.append(b)
            size += b.num_rows
            if size >= SHARD:
                visit(parts)
                parts, size = [], 0
        if size:
            visit(parts)
        for i, (keys, scores) in enumerate(best):
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(scores), pa.int32()), keys, pa.array(scores)], names=["item", "key", "score"])

    # Only documents that hold a query term can score; equal lengths lie together, however many there are.
    held = counts.where(F.size("terms") > 0)
    norm = F.expr(f"50 + (50 * n * {documents}L) div {max(length, 1)}L").alias("norm")
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), documents // SHARD)
    strata = held.select("key", norm, "terms", "tf").repartitionByRange(parts, "norm", "key")
    kind = df.schema[key].dataType.simpleString()
    near = strata.mapInArrow(run, f"item int, key {kind}, score bigint")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))).where(F.col("rank") <= k)
    names = df.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"item int, name {item_kind}")
    return ranked.join(F.broadcast(names), "item").select("name", "rank", F.col("key").alias(key), "score")


def search(df: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: ``item``, ``rank`` (from 1), ``key``, ``score``.

    Only scores above zero count, and equal scores are ordered by ``key``, null
    first.  Null and empty texts have no terms, so that such documents are never
    found and such queries find nothing.  Rows of ``queries`` with the same
    ``item`` are one query with the terms of all of them; repeated documents are
    each a document.  Queries are read in blocks of ``ITEMS``, every block against
    all documents.
    """
    spark = df.sparkSession
    kind = queries.schema[item].dataType.simpleString()
    texts = queries.groupBy(item).agg(F.collect_set(query).alias("texts")).orderBy(item)
    found, block = [], []

    def close() -> None:
        if any(terms for _, terms in block):
            found.append(_search_block(df, block, kind, k, key, text))

    for row in texts.toLocalIterator():
        block.append((row[0], {t for x in row[1] for t in terms_of(x)}))
        if len(block) == ITEMS:
            close()
            block = []
    close()
    out = found[0] if found else spark.createDataFrame([], f"name {kind}, rank int, `{key}` {df.schema[key].dataType.simpleString()}, score bigint")
    for more in found[1:]:
        out = out.unionByName(more)
    return out.withColumnRenamed("name", item)
