"""Token ids in Arrow files of equal-length sequences.

A file holds record batches of two fixed-size lists: token ids and a mask that
is false on padding.  Every sequence has the same length, so sequence ``i`` is
found by arithmetic and read from a memory map without copying.  Documents lie
one after another in key order; an index table says where each one starts.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.merges import byte_letters
from tabforge.llm.tables import stored
from tabforge.session import scratch_path

ROWS = 1024  # sequences in a record batch
LINE = 64  # plain words encoded as one line
PLAIN_SIGNS = (".", ",", ";", ":", "!", "?")

#: Encodes a batch of texts: where each text's ids start (one entry more than texts), and all ids.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, most: int = 20 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, or one text; bounds the memory of a task."""
    for b in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(b.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < b.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
            yield b.slice(at, end - at)
            at = end


def shared_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder below the shared checkpoint folder; makes the folder."""
    files, path = fs.FileSystem.from_uri(uri if urlparse(uri).scheme else f"file://{os.path.abspath(uri)}")
    files.create_dir(path, recursive=True)
    return files, path


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_padding()
    found.no_truncation()
    return found


def _pieces(word: str) -> int:
    """How many pieces a plain word has: its letters, and a sign behind them; 0 for all other words."""
    core = word.strip(" \n")
    return 1 if core.isalpha() else 2 if core[-1:] in PLAIN_SIGNS and core[:-1].isalpha() else 0


def library_encoder(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes words with the ``tokenizers`` library, without special tokens around them.

    Where the vocabulary marks the ends of pieces, plain words are joined to
    lines, which the library encodes twice as fast as single words.  A line with
    more pieces than its words should have is encoded word by word.
    """
    tokenizer = _tokenizer(path)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix:
        closes[[i for t, i in tokenizer.get_vocab().items() if t.endswith(suffix)]] = True

    def single(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return lengths, np.fromiter(chain.from_iterable(ids), np.int64, int(lengths.sum()))

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = np.fromiter(map(_pieces, words), np.int64, len(words)) if suffix else np.zeros(len(words), np.int64)
        plain = np.flatnonzero(pieces)
        groups = [plain[i : i + LINE] for i in range(0, len(plain), LINE)]
        order, sizes, parts = [np.flatnonzero(pieces == 0)], [], []
        for rows, line in zip(groups, tokenizer.encode_batch_fast([" ".join([words[i] for i in g]) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(line.ids, np.int64)
            ends = np.flatnonzero(closes[ids]) + 1
            if len(ends) != pieces[rows].sum():
                order[0] = np.append(order[0], rows)
                continue
            order.append(rows)
            sizes.append(np.diff(ends[np.cumsum(pieces[rows]) - 1], prepend=0))
            parts.append(ids)
        lengths, ids = single([words[i] for i in order[0]])
        if not parts:
            order = order[0]
        else:
            order, lengths, ids = np.concatenate(order), np.concatenate([lengths, *sizes]), np.concatenate([ids, *parts])
        own, at = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        own[order], at[order] = lengths, np.cumsum(lengths) - lengths
        return own, ids[np.repeat(at - np.cumsum(own) + own, own) + np.arange(len(ids))]

    return encode


#: How the byte-level vocabulary's tokenizer splits a text before merging.
BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_level_vocabulary(path: str):
    """The bytes of every token of a byte-level vocabulary file, and a ``tiktoken`` encoding of the same vocabulary."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    value = {c: b for b, c in enumerate(byte_letters())}
    ranks = {bytes(value[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return ranks, tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens=special)


def byte_level_encoder(path: str, special: str | frozenset[str] = "all") -> Encode:
    """Encodes whole texts with a byte-level vocabulary file of the ``tokenizers`` library.

    The ids are those of that library; ``tiktoken`` merges the same vocabulary
    several times faster where most words are rare.  Special tokens other than
    those in ``special`` are ordinary text.
    """
    merges = byte_level_vocabulary(path)[1]

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [merges.encode_to_numpy(t.as_py() or "", allowed_special=special, disallowed_special=()) for t in texts]
        return np.cumsum([0, *map(len, ids)]), np.concatenate(ids).astype(np.int64) if ids else np.zeros(0, np.int64)

    return encode


class SequenceWriter:
    """Cuts a stream of ids into sequences of equal length and writes them as record batches."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: np.dtype):
        self.length, self.dtype, self.rest = length, dtype, np.zeros(0, dtype)
        kinds = {"tokens": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)}
        self.schema = pa.schema(kinds)
        self.writer = pa.ipc.new_file(sink, self.schema)

    def _put(self, ids: np.ndarray, used: int) -> None:
        parts = [pa.array(ids), pa.array(np.arange(len(ids)) < used)]
        self.writer.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(p, self.length) for p in parts], schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids.astype(self.dtype)])
        step = self.length * ROWS
        for at in range(0, len(ids) - step + 1, step):
            self._put(ids[at : at + step], step)
        self.rest = ids[len(ids) // step * step :].copy()

    def close(self) -> None:
        if len(self.rest):
            full = -(-len(self.rest) // self.length) * self.length
            self._put(np.pad(self.rest, (0, full - len(self.rest))), len(self.rest))
        self.writer.close()


class SequenceReader:
    """Random access to a file's sequences; on a local disk the file is memory-mapped."""

    def __init__(self, uri: str):
        folder, name = uri.rsplit("/", 1)
        files, path = shared_folder(folder)
        local = isinstance(files, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(f"{path}/{name}") if local else files.open_input_file(f"{path}/{name}"))
        self.length = self.reader.schema.field("tokens").type.list_size
        self.last: tuple[int, tuple[np.ndarray, pa.Array]] | None = None

    def batch(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """All ids (a view of the file) and masks of a record batch."""
        if self.last is None or self.last[0] != i:
            found = self.reader.get_batch(i)
            self.last = i, (found.column(0).flatten().to_numpy(zero_copy_only=True), found.column(1).flatten())
        return self.last[1]

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        ids, mask = self.batch(i // ROWS)
        at = i % ROWS * self.length
        return ids[at : at + self.length], mask.slice(at, self.length).to_numpy(zero_copy_only=False)

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from place ``start`` of the file's stream."""
        step, parts = self.length * ROWS, []
        while n > 0:
            at = start % step
            part = self.batch(start // step)[0][at : at + n]
            parts.append(part)
            start, n = start + len(part), n - len(part)
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def write_token_files(
    df: DataFrame, make_encode: Callable[[], Encode], end_id: int, vocabulary: int, length: int = 2048, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Encode all texts in key order into a new shared folder; returns the index.

    The index has ``key``, ``part``, ``file``, ``start`` (ids before the document
    in its file) and ``n_tokens`` (with ``end_id``).  Ids take 16 bits where
    ``vocabulary`` allows.  Null texts count as empty, null keys come first, and
    rows with the same key follow each other in the order of their text's hash.
    A task that runs again writes another file; the index names only files of
    tasks that ended well.  An empty table gives an empty index.
    """
    folder = scratch_path(df.sparkSession, "token-files")
    dtype = np.dtype(np.uint16 if vocabulary <= 1 << 16 else np.uint32)
    kind = df.schema[key].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode, start = TaskContext.get().partitionId(), make_encode(), 0
        writer, name = None, f"part-{part:05d}-{uuid.uuid4().hex[:12]}.arrow"
        for b in slices(batches):
            if writer is None:
                files, path = shared_folder(folder)
                sink = files.open_output_stream(f"{path}/{name}")
                writer = SequenceWriter(sink, length, dtype)
            bounds, ids = encode(b.column(1))
            writer.add(np.insert(ids, bounds[1:], end_id))
            sizes = np.diff(bounds) + 1
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            same = [pa.array([part] * len(sizes), pa.int32()), pa.array([f"{folder}/{name}"] * len(sizes))]
            yield pa.RecordBatch.from_arrays([b.column(0), *same, pa.array(starts), pa.array(sizes)], names=["key", "part", "file", "start", "n_tokens"])
        if writer is not None:
            writer.close()
            sink.close()

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("order", F.xxhash64("text"))
    ordered = rows.repartitionByRange(parts, "key", "order").sortWithinPartitions("key", "order").select("key", "text")
    return stored(ordered.mapInArrow(write, f"key {kind}, part int, file string, start bigint, n_tokens bigint"), "token-index").withColumnRenamed("key", key)


def read_documents(index: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read every document back from the files: ``key``, ``start`` in the whole stream, ``n_tokens``, ``ids_crc32``."""
    spark, kind = index.sparkSession, index.schema[key].dataType.simpleString()
    sizes = index.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()  # one row per file
    before = np.concatenate([[0], np.cumsum([r[1] for r in sizes])]).tolist()
    bases = spark.createDataFrame([(r[0], int(b)) for r, b in zip(sizes, before, strict=False)], "part int, base bigint")

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        source = SequenceReader(rows["file"].iloc[0])
        crc = [zlib.crc32(source.ids(int(s), int(n)).astype("<u4")) for s, n in zip(rows["start"], rows["n_tokens"], strict=True)]
        return pd.DataFrame({key: rows[key], "start": rows["start"] + rows["base"], "n_tokens": rows["n_tokens"], "ids_crc32": crc})

    return index.join(F.broadcast(bases), "part").groupBy("part").applyInPandas(read, f"`{key}` {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
