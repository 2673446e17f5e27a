"""Exact byte-pair merges for many words at once, from a tokenizer's JSON file."""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex

MANY = np.iinfo(np.int32).max
WIDE = 48  # bytes; longer pieces are merged one by one with a heap


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def lower_case(text: str) -> str:
    """Lower case letter by letter: a final sigma is not special."""
    return text.replace("Σ", "σ").lower()


class WordMerger:
    """Encodes words like the tokenizer whose file it reads: composed, lower-cased, split, then merged by rank.

    Made for vocabularies with word-end tokens that drop white space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.size = max([*vocab.values(), *[t["id"] for t in spec["added_tokens"]]]) + 1
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        made = np.array([vocab[a + b] for a, b in pairs])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        self.tokens = [""] * self.size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge; MANY where there is none."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.ranks[at], MANY)

    def _merge_block(self, ids: np.ndarray) -> None:
        """Merge all rows in place; unused places at the end hold -1."""
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        rows, work = np.arange(len(ids)), ids.copy()
        place = np.arange(ids.shape[1])
        while len(rows):
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            best = ranks[each, at]
            open_ = best < MANY
            if not open_.all():
                ids[rows[~open_]] = work[~open_]
                rows, work, ranks, at, best = rows[open_], work[open_], ranks[open_], at[open_], best[open_]
                each = np.arange(len(rows))
                if not len(rows):
                    return
            work[each, at] = self.made[best]
            shift = np.minimum(place + (place > at[:, None]), len(place) - 1)
            work = np.take_along_axis(work, shift, axis=1)
            work[:, -1] = -1
            ranks = np.take_along_axis(ranks, shift[:, :-1].clip(max=len(place) - 2), axis=1)
            ranks[:, -1] = MANY
            right = at + 1 < len(place) - 1  # in the last column no pair is left
            ranks[each[right], at[right]] = self._rank(work[each[right], at[right]], work[each[right], at[right] + 1])
            left = at > 0
            ranks[each[left], at[left] - 1] = self._rank(work[each[left], at[left] - 1], work[each[left], at[left]])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece with a heap of pairs."""
        ids = ids.tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        first = self._rank(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r < MANY]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.made[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    r = int(self._rank(np.array([ids[x]]), np.array([ids[y]]))[0])
                    if r < MANY:
                        heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([i for i in ids if i >= 0])

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of pieces, which are words as UTF-8 bytes."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(lengths, kind="stable")
        for i in order[lengths[order] > WIDE]:
            codes = np.frombuffer(pieces[i], np.uint8)
            out[i] = self._merge_long(np.append(self.inner[codes[:-1]], self.last[codes[-1]]))
        order = order[(lengths[order] <= WIDE) & (lengths[order] > 0)]
        for k in range(0, len(order), 8192):
            rows = order[k : k + 8192]
            n, width = lengths[rows], max(2, int(lengths[rows[-1]]))
            codes = np.array([pieces[i] for i in rows], dtype=f"S{width}").view(np.uint8).reshape(len(rows), width)
            place = np.arange(width)
            ids = np.where(place < n[:, None] - 1, self.inner[codes], np.where(place == n[:, None] - 1, self.last[codes], -1))
            self._merge_block(ids)
            used = (ids >= 0).sum(axis=1)
            for i, row, m in zip(rows.tolist(), ids, used.tolist(), strict=True):
                out[i] = row[:m]
        return out

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all ids in a row."""
        index: dict[bytes, int] = {}
        parts: list[list[int]] = []  # per word: the number of a piece, or -1 - id of a special token
        for word in words:
            own: list[int] = []
            for text in self.marks.split(word) if "<|" in word else (word,):
                if text in self.special:
                    own.append(-1 - self.special[text])
                else:
                    text = lower_case(text if text.isascii() else unicodedata.normalize("NFC", text))
                    own += [index.setdefault(p.encode(), len(index)) for p in self.pieces.findall(text)]
            parts.append(own)
        merged = self.merge(list(index))
        flat = [merged[p] if p >= 0 else np.array([-1 - p]) for own in parts for p in own]
        sizes = np.array([len(x) for x in flat], np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        bounds = np.concatenate([[0], np.cumsum([len(own) for own in parts])]).astype(np.int64)
        return np.diff(ends[bounds]), np.concatenate(flat) if flat else np.zeros(0, np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, special ones included: the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def word_merger(path: str) -> WordMerger:
    """The merger for a file, read once per Python worker."""
    return WordMerger(path)
