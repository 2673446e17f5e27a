"""Token ids against the tokenizers library, round trips through files, and packing."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabforge.llm.lexicon import LONGEST, Lexicon, TextEncoder, compile_automaton, split_words
from tabforge.llm.merges import word_merger
from tabforge.llm.packing import order_documents, pack_documents, sequence_bounds
from tabforge.llm.token_files import SequenceReader, byte_level_encoder, library_encoder, read_documents, write_token_files

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def lexicon_of(entries):
    return Lexicon.build(list(entries), np.array([len(i) for i in entries.values()], int), np.concatenate([[], *entries.values()]))


NO_WORDS = lexicon_of({})

# Made up for the tests: odd white space, scripts, special tokens inside text, very long words.
TEXTS = [
    "", " ", "The cat's  hat,\n\nand\tthe   dog's.", "a b  c d 　 e", "<|endoftext|> x<|startoftext|>y <|END", "ΟΔΟΣ Σ straße İstanbul ﬁ ǅ",
    "é café 가 ́x", "日本語 テキスト 12345 ½ ²", "👩‍👩‍👧 ok!!! ???", "x" * 5000 + " " + "ab1" * 3000, "a\x00b \x00 c", "tail \n", "\n lead", "don't WE'LL they'Re 'tis",
    "line\rfeed\x0b\x0cform \x1c\x1d z\x85y", "enschachge ererver " * 40,
]


def random_texts(n, seed=3):
    pick = random.Random(seed)
    letters = ["a", "b", "th", "er", "'s", " ", " ", "  ", "\n", "é", "Ç", "7", "!", "\t", " ", "ing", "Q", "-", "ñ", "字"]
    return ["".join(pick.choices(letters, k=pick.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_texts_encode_like_the_library(path):
    texts = TEXTS + random_texts(400)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    words = split_words(pa.array(texts[::2]))[1].to_pylist()
    encoders = [library_encoder(path)] + ([word_merger(path)] if path == WORDS else [])
    for exact in encoders:
        entries = {}
        for w in set(words):
            if len(w.encode()) <= LONGEST and w:
                entries[w.encode()] = exact([w])[1]
        for lexicon in (NO_WORDS, lexicon_of(entries)):
            bounds, ids = TextEncoder(lexicon, exact)(pa.array(texts))
            for i, t in enumerate(texts):
                assert ids[bounds[i] : bounds[i + 1]].tolist() == want[i], repr(t[:80])


def test_byte_level_texts_encode_like_the_library():
    texts = TEXTS + random_texts(2000, 9)
    bounds, ids = byte_level_encoder(BYTES)(pa.array(texts))
    for i, e in enumerate(Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == e.ids, repr(texts[i][:80])


def test_decoding_matches_the_library():
    tokenizer, merger = Tokenizer.from_file(WORDS), word_merger(WORDS)
    for t in TEXTS:
        ids = tokenizer.encode(t, add_special_tokens=False).ids
        assert merger.decode(np.array(ids, dtype=int)) == tokenizer.decode(ids, skip_special_tokens=False)


def test_automaton_numbers_words_in_order_and_is_minimal(tmp_path):
    words = sorted({w.encode() for t in random_texts(500, 5) for w in t.split()} | {b"walking", b"talking", b"walks", b"talks"})
    lexicon = lexicon_of({w: np.array([i, i + 1]) for i, w in enumerate(words) if len(w) <= LONGEST})
    (tmp_path / "lexicon").write_bytes(lexicon.to_bytes())
    opened = Lexicon.open(str(tmp_path / "lexicon"))
    held = [w for w in words if len(w) <= LONGEST]
    assert opened.numbers(held).tolist() == list(range(len(held)))
    assert opened.numbers([w + b"~" for w in held] + [b"", b"wal", b"x" * 99]).max() == -1
    shared = compile_automaton([b"talking", b"talks", b"walking", b"walks"])
    assert len(shared["ends"]) == 8  # start, t/w, a, l, k, i, n, end: both stems and endings are shared


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "made up") for i, t in texts], "doc_id long, text string, part string")


def test_token_files_hold_every_document_in_key_order(spark):
    texts = [(i * 7 % 101, t) for i, t in enumerate(TEXTS + random_texts(60))] + [(200, None), (201, "twice"), (201, "twice")]
    index = write_token_files(documents(spark, texts), lambda: TextEncoder(NO_WORDS, library_encoder(WORDS)), 1, 49_408, length=16)
    rows = sorted(read_documents(index).collect(), key=lambda r: r["start"])
    tokenizer, at = Tokenizer.from_file(WORDS), 0
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts}
    assert [r["doc_id"] for r in rows] == sorted(i for i, _ in texts)
    for r in rows:
        ids = want[r["doc_id"]]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    first = index.orderBy("part").first()["file"]
    tokens, mask = SequenceReader(first).sequence(0)
    assert len(tokens) == len(mask) == 16 and mask.all() and tokens.dtype == np.uint16
    assert read_documents(write_token_files(documents(spark, []), lambda: TextEncoder(NO_WORDS, library_encoder(WORDS)), 1, 49_408)).count() == 0


def test_pieces_cover_every_id_once_without_padding(spark):
    texts = [(i, t) for i, t in enumerate(TEXTS + random_texts(200))] + [(900, None), (901, "twice"), (901, "twice")]
    window = 64
    rows = pack_documents(documents(spark, texts), lambda: byte_level_encoder(BYTES), 1, 50_257, window).toPandas()
    tokenizer = Tokenizer.from_file(BYTES)
    for i, t in texts:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        own = rows[rows.doc_id == i].sort_values(["start", "sequence_id", "offset"])
        copies = sum(j == i for j, _ in texts)
        assert own.length.sum() == copies * len(ids) and (own.doc_tokens == len(ids)).all()
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for _, s in rows.groupby("sequence_id"):
        s = s.sort_values("offset")
        total = s.length.sum()
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]]
        assert total == window or total & (total - 1) == 0 and total < window
    assert pack_documents(documents(spark, []), lambda: byte_level_encoder(BYTES), 1, 50_257).count() == 0


def test_windows_gather_related_documents():
    topics = [np.arange(20) + 100 * k for k in range(5)]
    chosen = np.random.default_rng(1).integers(0, 5, 200)
    ids = np.concatenate([np.random.default_rng(i).choice(topics[k], 16) for i, k in enumerate(chosen)])
    order = order_documents(np.arange(0, 3201, 16), ids, 600, window=72)
    assert sorted(order) == list(range(200))
    assert (chosen[order][1:] == chosen[order][:-1]).mean() > 0.8  # by chance: 0.2
    assert np.diff(sequence_bounds(150, 64)).tolist() == [64, 64, 16, 4, 2]


@pytest.mark.parametrize("shard", [1 << 23, 4000])
def test_related_documents_meet_across_partitions(spark, shard):
    rng = np.random.default_rng(2)
    topics = [["".join(rng.choice(list("abcdefghiklmnoprstuvw"), 7)) for _ in range(12)] for _ in range(40)]
    texts = [(i, " ".join(rng.permutation(topics[i % 40])[:10])) for i in range(400)]  # made up for the test
    spread = documents(spark, texts).repartitionByRange(40, "doc_id")  # ten documents each, all of different topics
    rows = pack_documents(spread, lambda: byte_level_encoder(BYTES), 1, 50_257, 256, shard=shard).toPandas().sort_values(["sequence_id", "offset"])
    assert set(rows.doc_id) == set(range(400))
    pairs = rows[rows.sequence_id == rows.sequence_id.shift()].index
    topic = rows.doc_id % 40
    assert (topic == topic.shift())[pairs].mean() > 0.6  # by chance: 0.03


def test_digest_of_ids_is_little_endian():
    assert hashlib.sha256(np.array([1, 256]).astype("<u4")).digest() == hashlib.sha256(b"\1\0\0\0\0\1\0\0").digest()
