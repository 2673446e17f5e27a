"""Token alignment, toxicity scores and ranked search against plain versions on small made-up documents."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tabforge.llm.merges import byte_letters
from tabforge.llm.ranked_search import search
from tabforge.llm.token_alignment import align, byte_level, word_pieces
from tabforge.llm.toxicity import Lexicon, Scanner, context, fit_toxicity

# Made up for the tests.
ODD = [
    None, "", " ", "  ", "\n", " a  b\t\n▁ <s> x ", "<|endoftext|> aa  b   ", "x\0y", "aaaaaaa 😀é́​", "a▁b", "Unbelievably, the internationalisation of 12,345 things!", "x" * 30_000,
    "ÉTÉ été Straße STRASSE", "the the the", "THE the-the_the", "the quick brown fox " * 400,
]
WORDS = "the quick brown fox jumps over lazy dogs while seven wizards brew potent ale near misty hills and silver lakes".split()


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    made = [" ".join(rng.choice(WORDS, rng.integers(1, 60))) for _ in range(150)]
    return [*enumerate(ODD + made + made[:20]), (5, "a key that stands twice")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int").repartition(4).cache()


def plain_alignment(texts, first, second):
    tokenizer, model = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    tokenizer.encode_special_tokens = True
    value = {c: b for b, c in enumerate(byte_letters())}
    out, counts = [], Counter()
    for text in texts:
        out.append(None)
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        sides = [bytes(value[c] for c in tokenizer.id_to_token(i)) for i in a], [
            bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
        if not text or any(b"".join(s) != f" {text}".encode() for s in sides):
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in sides]
        x = y = from_x = from_y = 0
        links, groups = [], []
        while x < len(a):
            links.append((a[x], b[y]))
            end_x, end_y = ends[0][x], ends[1][y]
            x, y = x + (end_x <= end_y), y + (end_y <= end_x)
            if end_x == end_y:
                groups.append(",".join(map(str, a[from_x:x])) + "|" + ",".join(map(str, b[from_y:y])))
                from_x, from_y = x, y
        counts.update(links)
        out[-1] = len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else (*r[:3], len(r[3]), sum(counts[x] == best[x[1]] for x in r[3]), sum(counts[x] for x in r[3]), r[4]) for r in out]


def test_alignment(docs, rows):
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = align(docs, lambda: byte_level(first), lambda: word_pieces(second))
    want = Counter((i, *r) for (i, _), r in zip(rows, plain_alignment([t for _, t in rows], first, second), strict=True))
    assert Counter(tuple(r) for r in found.documents.collect()) == want
    assert found.pairs.where("best").select("b").distinct().count() == found.pairs.select("b").distinct().count()
    assert align(docs.where("false"), lambda: byte_level(first), lambda: word_pieces(second)).documents.count() == 0


def plain_search(rows, queries, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return Counter(pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    docs = [(i, terms(t)) for i, t in rows]
    number, length, holding = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs), Counter(t for _, c in docs for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in docs:
            norm = 50 + 50 * sum(c.values()) * number // length
            s = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in terms(text) if t in c)
            scored += [(-s, i)] if s else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [3, 50])
def test_search(spark, docs, rows, k):
    queries = [(1, "Silver FOX, brew-potent ale"), (2, None), (3, ""), (4, "été the"), (5, "nowhere found"), (6, "misty hills misty")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(tuple(r) for r in search(docs, asked, k).collect()) == plain_search(rows, queries, k)
    assert search(docs.where("false"), asked).count() == search(docs, asked.where("false")).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("budget", [1, 2])
def test_automaton_finds_all_terms_within_the_budget(budget):
    rng = np.random.default_rng(budget)
    words = {"".join(rng.choice(list("abc"), rng.integers(5, 9))) for _ in range(400)}
    terms = {w: 1.0 + i / 1000 for i, w in enumerate(sorted(words)[::10])}
    lexicon = Lexicon(terms, budget=budget)
    for word in words:
        near = [t for t in terms if distance(t, word) <= budget]
        assert lexicon.near(word) == max(near, key=lambda t: terms[t], default=""), word


def test_context_tells_quotation_from_abuse():
    plain, quoted, addressed = ("what a blockhead he is".split(), ["he", "wrote", '"', "the", "blockhead", '"', "there"], "you blockhead go away".split())
    weights = [context(words, words.index("blockhead")) for words in (quoted, plain, addressed)]
    assert weights == sorted(weights) and len(set(weights)) == 3


def test_toxicity(spark):
    # Invented texts; "blockhead" and "nitwit" stand for abuse.
    rng = np.random.default_rng(5)

    def text(toxic):
        words = list(rng.choice(WORDS, rng.integers(20, 80)))
        for _ in range(3 * toxic):
            words.insert(rng.integers(len(words)), rng.choice(["blockhead", "nitwit", "nitwits"]))
        return " ".join(words)

    labelled = [(text(i % 4 == 0), int(i % 4 == 0), "x") for i in range(400)] + [(None, 0, "x"), ("", 1, "x"), ("no label", None, "x")]
    model = fit_toxicity(spark.createDataFrame(labelled, "text string, label int, score string"))
    assert {"blockhead", "nitwit"} <= set(model.lexicon.weights) and not set(model.lexicon.weights) & set(WORDS)
    tried = [(1, text(True)), (2, text(False)), (3, None), (4, ""), (5, "the lazy fox, you blokhead, brew ale, you nitwiit " * 2), (6, "x " * 50_000), (None, text(True)), (1, text(True))]
    scores = [(r["doc_id"], r["score"]) for r in model.score(spark.createDataFrame(tried, "doc_id long, text string")).collect()]
    assert len(scores) == len(tried) and all((s >= 0.3) == (i in (1, None)) or i == 5 for i, s in scores)
    assert Scanner(model.lexicon).findings(tried[4][1])[1].keys() == {"blokhead", "nitwiit"}
    one_kind = fit_toxicity(spark.createDataFrame(labelled[:1], "text string, label int, score string"))
    assert one_kind.score(spark.createDataFrame(tried, "doc_id long, text string")).count() == len(tried)
