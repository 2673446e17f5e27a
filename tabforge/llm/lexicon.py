"""A minimal acyclic transducer from frequent words to their token ids.

The words are compiled into an automaton that shares prefixes and suffixes.
Every edge carries the number of words it skips, so the sum along a path is the
word's number, which points into one flat table of token ids.  The automaton is
one file: executors fetch it once and memory-map it, so all Python workers of a
machine share its pages.  Words it does not hold go to the exact encoder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.tables import stored
from tabforge.llm.token_files import shared_folder
from tabforge.session import scratch_path

LONGEST = 32  # bytes of a word in the lexicon
#: Two white-space characters in a row, or a character used as separator: such texts are encoded in one piece.
WHOLE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}|\x00"

#: Encodes words; returns how many ids each has, and all ids in a row.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Cut texts before single spaces and line ends; returns each text's first word and all words.

    A word keeps the white space before it.  The cuts never change the ids: a
    pre-tokenizer starts a new piece there anyway.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    cut = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
    whole = pc.match_substring_regex(texts, WHOLE)
    if pc.any(whole).as_py():
        clean = pc.split_pattern(pc.if_else(whole, "", cut), "\0").to_pylist()
        clean = [[t] if w else c for t, w, c in zip(texts.to_pylist(), whole.to_pylist(), clean, strict=True)]
        lists = pa.array(clean, pa.large_list(pa.large_string()))
    else:
        lists = pc.split_pattern(cut, "\0")
    return lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py(), lists.flatten()


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _matrix(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes, and their lengths; words longer than the lexicon's get length LONGEST + 1."""
    lengths = np.minimum(np.fromiter(map(len, words), np.int64, len(words)), LONGEST + 1)
    return np.array(words, dtype=f"S{LONGEST + 1}").view(np.uint8).reshape(len(words), LONGEST + 1), lengths


def compile_automaton(words: list[bytes]) -> dict[str, np.ndarray]:
    """Minimal automaton of sorted distinct words: edges sorted by (state, byte), and which states end a word.

    States are merged by a hash of what can follow them, computed from the
    longest prefixes up; equal continuations anywhere in the trie meet in one state.
    """
    chars, lengths = _matrix(words)
    n = len(words)
    same = np.zeros(n, np.int64)
    if n > 1:
        equal = chars[1:] == chars[:-1]
        same[1:] = np.minimum(np.where(equal.all(axis=1), LONGEST + 1, equal.argmin(axis=1)), np.minimum(lengths[1:], lengths[:-1]))
    below = None
    levels = []
    for d in range(int(lengths.max(initial=0)), -1, -1):
        rows = np.flatnonzero(lengths >= d)
        fresh = same[rows] < d if d else np.arange(len(rows)) == 0
        fresh[:1] = True
        first = rows[fresh]  # the first word below each node of this depth
        final = lengths[first] == d
        follow, count = _mix(final.astype(np.uint64) + np.uint64(7)), final.astype(np.int64)
        edges = None
        if below is not None:
            child_first, child_hash, child_count = below
            parent = np.searchsorted(first, child_first, side="right") - 1
            label = chars[child_first, d]
            part = _mix(child_hash + label.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            np.add.at(follow, parent, part)
            before = np.cumsum(child_count) - child_count
            start = np.searchsorted(parent, np.arange(len(first)))
            skip = before - before[np.minimum(start, len(before) - 1)][parent] + final[parent]
            count = count + np.bincount(parent, child_count, len(first)).astype(np.int64)
            edges = parent, label, child_hash, skip
        levels.append((follow, final, edges))
        below = first, follow, count
    hashes = np.concatenate([x[0] for x in levels])
    states, index = np.unique(hashes, return_index=True)
    ends = np.concatenate([x[1] for x in levels])[index]
    keys, targets, skips = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    chosen = np.zeros(len(hashes), bool)
    chosen[index] = True
    at = 0
    for follow, _, edges in levels:
        if edges is not None:
            parent, label, child_hash, skip = edges
            use = chosen[at : at + len(follow)][parent]
            keys.append(np.searchsorted(states, follow[parent[use]]) << 8 | label[use])
            targets.append(np.searchsorted(states, child_hash[use]))
            skips.append(skip[use])
        at += len(follow)
    order = np.argsort(np.concatenate(keys))
    root = np.searchsorted(states, levels[-1][0][:1]) if n else np.zeros(1, np.int64)
    return {"root": root, "keys": np.concatenate(keys)[order], "targets": np.concatenate(targets)[order], "skips": np.concatenate(skips)[order], "ends": ends.astype(np.int64)}


PARTS = ("root", "keys", "targets", "skips", "ends", "starts", "ids")


class Lexicon:
    """Looks up the numbers and token ids of many words at once."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts

    @classmethod
    def build(cls, words: list[bytes], lengths: np.ndarray, ids: np.ndarray) -> Lexicon:
        """From distinct words, how many ids each has, and all ids in a row; words over LONGEST bytes are left out."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(np.array(words, dtype=f"S{LONGEST + 1}"), kind="stable")
        order = order[(sizes[order] <= LONGEST) & (sizes[order] > 0)]
        starts = np.cumsum(lengths) - lengths
        parts = compile_automaton([words[i] for i in order])
        parts |= {"starts": np.append(0, np.cumsum(lengths[order])), "ids": gather(starts[order], lengths[order], ids)}
        return cls({p: parts[p].astype(np.int32) for p in PARTS})

    def to_bytes(self) -> bytes:
        """Part lengths, then all parts, as 32-bit integers."""
        return b"".join([np.array([len(self.parts[p]) for p in PARTS], np.int32).tobytes(), *[self.parts[p].tobytes() for p in PARTS]])

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Memory-map a lexicon file."""
        data = np.memmap(path, np.int32, "r")
        sizes = data[: len(PARTS)].astype(np.int64)
        ends = np.cumsum(sizes) + len(PARTS)
        return cls({p: data[e - n : e] for p, e, n in zip(PARTS, ends, sizes, strict=True)})

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1 for words the lexicon does not hold."""
        keys, targets, skips, ends = (np.asarray(self.parts[p]) for p in ("keys", "targets", "skips", "ends"))
        out = np.full(len(words), -1, np.int64)
        if not len(keys) or not words:
            return out
        chars, lengths = _matrix(words)
        chars = np.ascontiguousarray(chars.T)
        rows = np.flatnonzero((lengths <= LONGEST) & (lengths > 0))
        state, total = np.full(len(rows), self.parts["root"][0], np.int32), np.zeros(len(rows), np.int64)
        for d in range(LONGEST + 1):
            over = lengths[rows] == d
            if over.any():
                done = over & (ends[state] == 1)
                out[rows[done]] = total[done]
                rows, state, total = rows[~over], state[~over], total[~over]
            if not len(rows):
                break
            key = state << 8 | chars[d, rows]
            edge = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = keys[edge] == key
            if not known.all():
                rows, total, edge = rows[known], total[known], edge[known]
            state, total = targets[edge], total + skips[edge]
        return out


def gather(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start : start + length]`` of all given ranges."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class TextEncoder:
    """Encodes batches of texts: every distinct word once, by the lexicon if it is there, else exactly."""

    def __init__(self, lexicon: Lexicon, exact: Encoder):
        self.lexicon, self.exact = lexicon, exact

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids start (one more entry than texts), and all ids."""
        first, words = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        numbers = self.lexicon.numbers(distinct.cast(pa.large_binary()).to_pylist())
        unseen = np.flatnonzero(numbers < 0)
        known, starts = self.lexicon.parts["ids"], self.lexicon.parts["starts"]
        more_lengths, more = self.exact(distinct.take(pa.array(unseen)).to_pylist())
        lengths, at = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        held = numbers >= 0
        at[held], lengths[held] = starts[numbers[held]], starts[numbers[held] + 1] - starts[numbers[held]]
        # ids of all distinct words in a row, those of the lexicon first
        table = np.concatenate([gather(at[held], lengths[held], known), more])
        lengths[unseen] = more_lengths
        order = np.concatenate([np.flatnonzero(held), unseen])
        at[order] = np.cumsum(lengths[order]) - lengths[order]
        codes = coded.indices.to_numpy()
        del words, coded, distinct
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        return ends[first], gather(at[codes], lengths[codes], table)


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` over all texts, for words that some batch of texts holds twice.

    Each batch is counted before anything is shuffled.  Words a batch holds once
    are not sent: they are most of all distinct words, and the frequent ones
    among them are counted in other batches.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pc.value_counts(split_words(b.column(0))[1])
            found = found.filter(pc.greater(found.field("counts"), 1))
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])

    short = F.octet_length("word") <= LONGEST
    return df.select(text).mapInArrow(count, "word string, n bigint").where(short & (F.length("word") > 0)).groupBy("word").agg(F.sum("n").alias("n"))


def publish_lexicon(df: DataFrame, make_exact: Callable[[], Encoder], text: str = "text", max_words: int = 1 << 20) -> str:
    """Compile the most frequent words of all texts and send the file to the executors; returns its name.

    ``max_words`` bounds the lexicon.  The
    executors' copies come from the shared folder, also on machines that join later.
    """
    spark = df.sparkSession
    counts = stored(word_counts(df, text), "word-counts")
    levels = counts.groupBy("n").count().orderBy(F.desc("n")).toPandas()
    enough = levels[levels["count"].cumsum() <= max_words]["n"]
    least = int(enough.min()) if len(enough) else None

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = make_exact()
        for b in batches:
            lengths, ids = exact(b.column(0).to_pylist())
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(ends, ids.astype(np.int32))], names=["word", "ids"])

    frequent = counts.where(F.col("n") >= least if least else F.lit(False)).select("word")
    table = frequent.repartition(spark.sparkContext.defaultParallelism).mapInArrow(encode, "word string, ids array<int>").toArrow().combine_chunks()
    lengths = pc.list_value_length(table["ids"]).to_numpy().astype(np.int64)
    flat = pc.list_flatten(table["ids"]).to_numpy()
    return _publish(spark, Lexicon.build(table["word"].cast(pa.binary()).to_pylist(), lengths, flat).to_bytes())


def _publish(spark: SparkSession, data: bytes) -> str:
    name = f"lexicon-{uuid.uuid4().hex[:12]}"
    folder = scratch_path(spark, "lexicon")
    files, path = shared_folder(folder)
    with files.open_output_stream(f"{path}/{name}") as out:
        out.write(data)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


@lru_cache(maxsize=2)
def open_published(name: str) -> Lexicon:
    """The lexicon sent under ``name``, memory-mapped once per Python worker."""
    return Lexicon.open(SparkFiles.get(name))
