"""SimHash near-duplicates found by a self-join of binary tries.

Fingerprints are the leaves of a binary trie.  The join walks pairs of trie
nodes together from the top, adds up the bits on which the two paths differ and
drops a pair once they exceed the budget.  Spark deals out the pairs of
subtrees below the first few bits; inside a task the walk handles all node pairs
of one level as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.tables import stored

BITS = 64
SEED = 42
SUBTREE = 30_000  # fingerprints per subtree aimed at
BLOCK = 1 << 20  # node pairs handled at once


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the shingles' XXH64 values: a bit is set if more than half the hashes have it."""
    parts = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only ASCII letters and white space count
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*[parts[i:] for i in range(words)], strict=False)) if len(parts) >= words else [b" ".join(parts)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[i : i + 4096], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits as a signed long) of every row."""
    kind = df.schema[key].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in b.column(1)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints)], names=["key", "fingerprint"])

    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind.simpleString()}, fingerprint bigint")


def trie_links(left: np.ndarray, right: np.ndarray, from_bit: int, differing: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two sorted arrays of fingerprints that differ in at most ``budget`` bits.

    Both arrays hold one subtree each, whose paths down to ``from_bit`` already
    differ in ``differing`` bits.  A node is a range of a sorted array.  With the
    same array on both sides every pair is found once.
    """
    same = left is right
    found: list[tuple[np.ndarray, np.ndarray]] = []
    start = np.array([[0, len(left), 0, len(right), differing]], dtype=np.int64)
    stack = [(from_bit, start)]
    while stack:
        bit, nodes = stack.pop()
        if len(nodes) > BLOCK:
            half = len(nodes) // 2
            stack += [(bit, nodes[half:]), (bit, nodes[:half])]
            continue
        single = ((nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2]) <= 1) | (bit < 0)
        if single.any():
            a, b = nodes[single, 0], nodes[single, 2]
            near = np.bitwise_count(left[a] ^ right[b]) <= budget
            near &= (a < b) | (not same)
            found.append((a[near], b[near]))
            nodes = nodes[~single]
        if not len(nodes):
            continue
        splits = []
        for side, lo, hi in ((left, 0, 1), (right, 2, 3)):
            first, last = nodes[:, lo], nodes[:, hi]
            # where the bit turns to 1 inside the range: the smallest fingerprint with this path and the bit set
            bound = ((side[first] >> np.uint64(bit)) | np.uint64(1)) << np.uint64(bit)
            splits.append(np.clip(np.searchsorted(side, bound), first, last))
        children = []
        for x in (0, 1):
            for y in (0, 1):
                child = np.stack([
                    splits[0] if x else nodes[:, 0], nodes[:, 1] if x else splits[0],
                    splits[1] if y else nodes[:, 2], nodes[:, 3] if y else splits[1], nodes[:, 4] + (x != y),
                ], axis=1)
                keep = (child[:, 0] < child[:, 1]) & (child[:, 2] < child[:, 3]) & (child[:, 4] <= budget)
                if same:
                    keep &= child[:, 0] <= child[:, 2]
                children.append(child[keep])
        stack.append((bit - 1, np.concatenate(children)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the links (a, b)."""
    root = np.arange(n)
    while True:
        old = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        if (root == old).all():
            return root


def link_fingerprints(prints: DataFrame, budget: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``budget`` bits.

    A task reports each fingerprint's link to the smallest one it reaches there,
    not all pairs, so the number of links follows the number of fingerprints.
    """
    depth = max(0, (prints.count() // SUBTREE).bit_length())
    flips = [0] + [sum(1 << i for i in c) for k in range(1, budget + 1) for c in combinations(range(depth), k)]
    top = F.shiftrightunsigned("fingerprint", BITS - depth) if depth else F.lit(0).cast("long")
    dealt = (
        prints.select("fingerprint", top.alias("top"))
        .select("fingerprint", "top", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip"))
        .select("fingerprint", F.least("top", F.col("top").bitwiseXOR(F.col("flip"))).alias("low"), "flip")
    )

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(frame["fingerprint"].to_numpy().view(np.uint64))
        flip = int(frame["flip"].iloc[0])
        if flip:
            low = int(frame["low"].iloc[0])
            cut = int(np.searchsorted(values >> np.uint64(BITS - depth), low, side="right"))
            left, right, shift = values[:cut], values[cut:], cut
        else:
            left = right = values
            shift = 0
        if len(left) and len(right):
            a, b = trie_links(left, right, BITS - 1 - depth, flip.bit_count(), budget)
            root = _forest(len(values), a, b + shift)
            linked = np.flatnonzero(root != np.arange(len(values)))
        else:
            linked = root = np.zeros(0, np.int64)
        return pd.DataFrame({"a": values[root[linked]].view(np.int64), "b": values[linked].view(np.int64)})

    return dealt.groupBy("low", "flip").applyInPandas(join, "a bigint, b bigint")


def near_groups(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, budget: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row.

    Rows whose fingerprints differ in at most ``budget`` bits are linked, and
    ``component_id`` is the smallest key reachable over links.  A text with
    fewer words than a shingle is one shingle; without any word (null, empty)
    its fingerprint is zero, linked like any other.  Repeated rows share a
    component.  A component whose keys are all null has a null id.
    """
    rows = stored(add_fingerprints(df, key, text, words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(prints.select("fingerprint"), budget))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "components")
    return rows.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
    )
