"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes.  Places where both end a token cut a text
into groups; within a group, tokens whose bytes overlap are linked.  Most groups
are one token on either side with the same bytes.  These follow an array from
first ids to second ids and are counted in vectors as long as the vocabulary.
Only the links of all other groups are counted as pairs, once per block of
documents, and only these counts are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import stored
from tabforge.llm.token_files import Encode, byte_level_encoder, byte_level_vocabulary, slices

BLOCK_BYTES = 2 << 20  # text that shares one list of pairs; a task needs some 150 times as much memory
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of every id (null where an id stands for no text) and the encoder."""

    tokens: pa.Array
    encode: Encode


@lru_cache(maxsize=1)
def byte_level(path: str) -> Vocabulary:
    """A byte-level vocabulary file; strings of special tokens are ordinary text."""
    ranks, encoding = byte_level_vocabulary(path)
    tokens: list[bytes | None] = [None] * encoding.n_vocab
    for token, i in ranks.items():
        tokens[i] = token
    return Vocabulary(pa.array(tokens, pa.binary()), byte_level_encoder(path, frozenset()))


@lru_cache(maxsize=1)
def word_pieces(path: str) -> Vocabulary:
    """A ``sentencepiece`` model that puts a space before the text; its encoder expects texts that begin with that space.

    No piece joins a space to characters before it, so that each run of
    spaces with the word behind it is encoded by itself, once per batch.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size, space = model.get_piece_size(), "▁"

    def value(i: int) -> bytes | None:
        piece = model.id_to_piece(i)
        if model.is_control(i) or model.is_unknown(i):
            return None
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(space, " ").encode()

    tokens = pa.array([value(i) for i in range(size)], pa.binary())
    apart = not any(re.search(f"[^{space}]{space}", model.id_to_piece(i)) for i in range(size))
    chunks = re.compile(" +[^ ]*" if apart else "(?s).+")
    lone = [model.piece_to_id(space)]

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [chunks.findall(t) for t in texts.to_pylist()]
        coded = pa.array([c for p in parts for c in p], pa.string()).dictionary_encode()
        words = coded.dictionary.to_pylist()
        ids = [own if w != " " else lone for w, own in zip(words, model.encode([w[1:] for w in words], num_threads=1), strict=True)]
        lists = pa.array(ids, pa.list_(pa.int32())).take(coded.indices)
        ends = np.cumsum([0, *map(len, parts)])
        return lists.offsets.to_numpy()[ends].astype(np.int64), lists.values.to_numpy().astype(np.int64)

    return Vocabulary(tokens, encode)


def identity_map(first: pa.Array, second: pa.Array) -> np.ndarray:
    """For every id of ``first`` the id of ``second`` with the same bytes, or -1; of several the last, since byte tokens come first."""
    by_bytes = {t: i for i, t in enumerate(second.to_pylist()) if t is not None}
    return np.array([-1 if t is None else by_bytes.get(t, -1) for t in first.to_pylist()], np.int64)


def _digits(size: int) -> pa.Array:
    """Every id as decimal text, followed by each of the four signs that may stand behind it."""
    return pa.array([f"{i}{end}" for end in (",", "|", ";", "") for i in range(size)], pa.string())


def _joined(table: pa.Array, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of ``table`` at ``places`` and where each one begins."""
    kind = pa.large_string() if pa.types.is_string(table.type) else pa.large_binary()
    found = table.cast(kind).take(pa.array(places))
    _, offsets, data = found.buffers()
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), np.frombuffer(offsets, np.int64)[: len(places) + 1]


class Aligner:
    """Aligns blocks of texts and keeps the counts of one-to-one groups."""

    def __init__(self, first: Vocabulary, second: Vocabulary):
        self.first, self.second = first, second
        self.same = identity_map(first.tokens, second.tokens)
        self.sizes = [pc.fill_null(pc.binary_length(v.tokens), 0).to_numpy().astype(np.int64) for v in (first, second)]
        self.width = max(len(first.tokens), len(second.tokens))
        self.digits = _digits(self.width)
        self.ones = np.zeros(len(first.tokens), np.int64)

    def _sound(self, texts: pa.Array, sides: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Whether both sides' tokens give back the bytes of each text."""
        ok = np.ones(len(texts), bool)
        data, starts = _joined(texts, np.arange(len(texts)))
        for vocabulary, (bounds, ids) in zip((self.first, self.second), sides, strict=True):
            own, offsets = _joined(vocabulary.tokens, ids)
            for i in range(len(texts)):
                ok[i] &= np.array_equal(own[offsets[bounds[i]] : offsets[bounds[i + 1]]], data[starts[i] : starts[i + 1]])
        return ok

    def __call__(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and digests per text, where each text's links begin, the links, and the pairs that links refer to.

        A link below the size of the first vocabulary is a one-to-one group of
        that id; others are places in the list of pairs.
        """
        n = len(texts)
        full = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        spaced = pc.binary_join_element_wise(pa.scalar(""), texts.take(pa.array(full)), " ") if len(full) else texts.slice(0, 0)
        sides = [v.encode(spaced) for v in (self.first, self.second)]
        ok = self._sound(spaced, sides)
        counts = []
        for k, (bounds, ids) in enumerate(sides):
            sizes = np.diff(bounds)
            sides[k] = sizes[ok], ids[np.repeat(ok, sizes)]
            counts.append(sizes[ok])
        full = full[ok]
        (_, a_ids), (_, b_ids) = sides
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a_ids, b_ids), strict=True)]
        marks = np.zeros(int(ends[0][-1]) + 1 if len(a_ids) else 1, np.uint8)
        marks[ends[0]] |= 1
        marks[ends[1]] |= 2
        kinds = marks[np.flatnonzero(marks)]  # one link ends at every place where either side ends a token
        common = kinds == 3
        a_at, b_at, group = (np.cumsum(x) - x for x in ((kinds & 1).astype(np.int64), (kinds >> 1).astype(np.int64), common.astype(np.int64)))
        a, b = a_ids[a_at], b_ids[b_at]
        alone = common & np.append(True, common[:-1])[: len(common)] & (self.same[a] == b)
        self.ones += np.bincount(a[alone], minlength=len(self.ones))
        pairs = pa.array((a * self.width + b)[~alone]).dictionary_encode()
        links = a.copy()
        links[~alone] = pairs.indices.to_numpy() + len(self.ones)

        def spread(values: np.ndarray) -> np.ndarray:
            out = np.zeros(n, np.int64)
            out[full] = values
            return out

        last_a = np.cumsum(counts[0]) - 1
        link_ends = np.flatnonzero(kinds & 1)[last_a] + 1 if len(last_a) else last_a
        groups_before = np.append(0, np.cumsum(common))[np.append(0, link_ends)]
        own_links = np.diff(np.append(0, link_ends))
        found = {"n_a": spread(counts[0]), "n_b": spread(counts[1]), "n_groups": spread(np.diff(groups_before)), "n_links": spread(own_links)}
        digests = [""] * n
        for i, d in zip(full, self._digests(a_ids, b_ids, kinds, group, np.diff(groups_before)), strict=True):
            digests[i] = d
        return found, digests, np.append(0, np.cumsum(found["n_links"])), links, np.stack([
            pairs.dictionary.to_numpy() // self.width, pairs.dictionary.to_numpy() % self.width, np.bincount(pairs.indices.to_numpy(), minlength=len(pairs.dictionary)),
        ])

    def _digests(self, a_ids: np.ndarray, b_ids: np.ndarray, kinds: np.ndarray, group: np.ndarray, own_groups: np.ndarray) -> Iterator[str]:
        """SHA-256 of ``a1,a2|b1;...`` per text."""
        a_group, b_group = group[(kinds & 1) > 0], group[(kinds & 2) > 0]
        total = int(own_groups.sum())
        sizes = np.stack([np.bincount(a_group, minlength=total), np.bincount(b_group, minlength=total)], axis=1).ravel()
        starts = np.cumsum(sizes) - sizes  # where each group's first and second ids begin
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        signs = np.zeros(len(order), np.int64)
        for side, (ids, own) in enumerate(((a_ids, a_group), (b_ids, b_group))):
            first = np.searchsorted(own, np.arange(total))
            order[starts[2 * own + side] + np.arange(len(ids)) - first[own]] = ids
        signs[starts[0::2] + sizes[0::2] - 1] = 1
        signs[starts[1::2] + sizes[1::2] - 1] = 2
        last = np.cumsum(own_groups)
        signs[(starts + sizes - 1)[2 * last - 1]] = 3
        data, offsets = _joined(self.digits, order + signs * self.width)
        ends = offsets[(starts + sizes)[2 * last - 1]]
        for lo, hi in zip(np.append(0, ends[:-1]), ends, strict=False):
            yield sha256(data[lo:hi]).hexdigest()


@dataclass(frozen=True)
class Alignment:
    """``documents``: one row per document; ``pairs``: ``a``, ``b``, ``n`` (links), ``best`` (no other ``a`` has more links to ``b``)."""

    documents: DataFrame
    pairs: DataFrame


def align(df: DataFrame, first: Callable[[], Vocabulary], second: Callable[[], Vocabulary], key: str = "doc_id", text: str = "text") -> Alignment:
    """Align the tokens of two tokenizers over all texts.

    Per row: ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent of its second id, ties included),
    ``count_sum`` (corpus-wide count of every link's pair, added up) and
    ``groups_sha256``.  Null and empty texts, and texts that a tokenizer does not
    give back byte by byte, have no tokens: zeros and an empty string.  Repeated
    rows and rows without a key count like any other; an empty table gives empty
    tables.
    """
    kind = df.schema[key].dataType.simpleString()
    columns = f"block bigint, key {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, groups_sha256 string, links array<int>, a array<int>, b array<int>, n array<bigint>"
    names = ["block", "key", *COUNTS, "groups_sha256", "links", "a", "b", "n"]

    def pair_row(block: int | None, key_type: pa.DataType, pairs: np.ndarray) -> pa.RecordBatch:
        lists = [pa.array([p], pa.list_(t)) for p, t in zip(pairs, (pa.int32(), pa.int32(), pa.int64()), strict=True)]
        empty = [pa.nulls(1, pa.int64())] * len(COUNTS)
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), pa.nulls(1, key_type), *empty, pa.nulls(1, pa.string()), pa.nulls(1, pa.list_(pa.int32())), *lists], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, key_type = None, TaskContext.get().partitionId() << 32, pa.null()
        for b in slices(batches, most=BLOCK_BYTES):
            aligner, key_type = aligner or Aligner(first(), second()), b.column(0).type
            counts, digests, bounds, links, pairs = aligner(b.column(1))
            own = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(links, pa.int32()))
            none = [pa.nulls(b.num_rows, pa.list_(t)) for t in (pa.int32(), pa.int32(), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(b.num_rows, block)), b.column(0), *[pa.array(counts[c]) for c in COUNTS], pa.array(digests, pa.string()), own, *none], names=names)
            yield pair_row(block, key_type, pairs)
            block += 1
        if aligner is not None:
            used = np.flatnonzero(aligner.ones)
            yield pair_row(None, key_type, np.stack([used, aligner.same[used], aligner.ones[used]]))

    rows = stored(df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, columns), "token-links", "zstd")
    listed = rows.where("a is not null").select("block", F.posexplode(F.arrays_zip("a", "b", "n")).alias("place", "pair")).select("block", "place", "pair.*")
    totals = listed.groupBy("a", "b").agg(F.sum("n").alias("n"))
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    pairs = stored(totals.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")), "token-pairs")

    # At most one row for each id of the first vocabulary.
    ones = listed.where("block is null").select("a", "b").distinct().join(pairs, ["a", "b"]).select("a", "n", "best").toPandas()
    values = np.zeros((2, int(ones["a"].max()) + 1 if len(ones) else 1), np.int64)
    values[:, ones["a"]] = ones["n"], ones["best"]

    def add_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        size = len(first().tokens)
        table = np.zeros((2, size + known.num_rows), np.int64)
        table[:, : values.shape[1]] = values
        table[:, size + known["place"].to_numpy()] = known["n"].to_numpy(), known["best"].to_numpy()
        links = documents["links"].combine_chunks()
        places, ends = links.flatten().to_numpy(), np.append(0, np.cumsum(documents["n_links"].to_numpy()))
        sums = [np.diff(np.append(0, np.cumsum(t[places]))[ends]) for t in table]
        return pa.table({key: documents["key"], **{c: documents[c] for c in COUNTS}, "n_best": sums[1], "count_sum": sums[0], "groups_sha256": documents["groups_sha256"]})

    known = listed.where("block is not null").join(pairs.withColumnRenamed("n", "total"), ["a", "b"]).select("block", "place", F.col("total").alias("n"), F.col("best").cast("int").alias("best"))
    documents = rows.where("a is null").select(F.col("block").alias("own"), "key", *COUNTS, "groups_sha256", "links")
    summed = documents.groupBy("own").cogroup(known.groupBy("block")).applyInArrow(
        add_up, f"`{key}` {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, n_best bigint, count_sum bigint, groups_sha256 string")
    return Alignment(summed, pairs)
