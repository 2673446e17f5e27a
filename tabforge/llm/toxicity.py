"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Labelled texts name the terms: word beginnings that stand in far more different
surroundings in toxic texts than in others.  The terms form a trie.  A word is
read by the trie and by Levenshtein automata for all its terms at once, so that
inflected and misspelled forms are found in one pass over the letters.  Every
finding is weighed by the words around it: inside quotation marks or beside a
reporting word it counts less, beside an address to the reader more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import stored, whole_text

TOKEN = re.compile(r"[^\W_]+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
#: Words that report what someone else said, and words that address the reader.
REPORTING = frozenset("said says say called calls wrote writes quoted quote word term reported alleged".split())
ADDRESS = frozenset("you your youre yourself u ur".split())
WINDOW = 8  # words on either side
QUOTED, REPORTED, ADDRESSED = 0.25, 0.5, 1.5
SHORTEST, LONGEST = 4, 14  # letters of a term
FEATURES = 4


@dataclass
class Lexicon:
    """Terms with their weights, and ordinary words that only look like misspelled terms."""

    weights: dict[str, float]
    ordinary: frozenset[str] = frozenset()
    budget: int = 1  # wrong letters allowed in a word as long as five or more
    trie: list[tuple[dict[str, int], str]] = field(default_factory=lambda: [({}, "")])

    def __post_init__(self) -> None:
        for term in self.weights:
            at = 0
            for letter in term:
                at = self.trie[at][0].setdefault(letter, len(self.trie))
                if at == len(self.trie):
                    self.trie.append(({}, ""))
            self.trie[at] = self.trie[at][0], term
        self._forget()

    def _forget(self) -> None:
        start = self._closed({0: 0})
        self.states: dict[tuple, int] = {start: 0}
        self.nodes, self.steps = [dict(start)], [{}]

    def _closed(self, nodes: dict[int, int]) -> tuple:
        """Add the nodes reached by letters missing in the word; each node keeps its fewest errors."""
        todo = list(nodes.items())
        while todo:
            node, errors = todo.pop()
            if errors < self.budget:
                for child in self.trie[node][0].values():
                    if nodes.get(child, self.budget + 1) > errors + 1:
                        nodes[child] = errors + 1
                        todo.append((child, errors + 1))
        return tuple(sorted(nodes.items()))

    def _step(self, state: int, letter: str) -> int:
        """The automaton's next state, built when a word first needs it; -1 if no term is near."""
        reached: dict[int, int] = {}
        for node, errors in self.nodes[state].items():
            for other, child in self.trie[node][0].items():
                cost = errors + (other != letter)
                if cost <= self.budget and reached.get(child, cost + 1) > cost:
                    reached[child] = cost
            if errors < self.budget and reached.get(node, errors + 2) > errors + 1:
                reached[node] = errors + 1
        key = self._closed(reached)
        if not key:
            target = -1
        else:
            target = self.states.setdefault(key, len(self.nodes))
            if target == len(self.nodes):
                self.nodes.append(dict(key))
                self.steps.append({})
        self.steps[state][letter] = target
        return target

    def near(self, word: str) -> str:
        """The heaviest term within the budget of the whole word, or an empty string."""
        if len(word) < 5 or len(word) > LONGEST + self.budget:
            return ""
        state = 0
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return ""
        terms = [self.trie[n][1] for n in self.nodes[state]]
        if len(self.nodes) > 200_000:
            self._forget()
        return max((t for t in terms if len(t) >= 5), key=lambda t: (self.weights[t], t), default="")

    def begins(self, word: str) -> str:
        """The longest term that the word begins with, or an empty string."""
        at, found = 0, ""
        for letter in word:
            at = self.trie[at][0].get(letter, 0)
            if not at:
                break
            found = self.trie[at][1] or found
        return found

    def find(self, word: str) -> tuple[float, bool]:
        """The word's weight (0: not toxic) and whether it is misspelled."""
        term = self.begins(word)
        if term:
            return self.weights[term], False
        term = "" if word in self.ordinary else self.near(word)
        return (self.weights[term], True) if term else (0.0, False)


def context(words: list[str], at: int) -> float:
    """How much a finding counts where it stands: quoted and reported ones less, addressed ones more."""
    before, after = words[max(0, at - WINDOW) : at], words[at + 1 : at + 1 + WINDOW]
    score = 1.0
    if sum(w in QUOTES for w in before) % 2 and any(w in QUOTES for w in after):
        score *= QUOTED
    if not REPORTING.isdisjoint(before[-3:]):
        score *= REPORTED
    elif not ADDRESS.isdisjoint(before[-3:] + after[:2]):
        score *= ADDRESSED
    return score


class Scanner:
    """Turns texts into features; remembers the words it has seen."""

    def __init__(self, lexicon: Lexicon, memory: int = 1 << 20):
        self.lexicon, self.memory = lexicon, memory
        self.plain: set[str] = set()
        self.toxic: dict[str, tuple[float, bool]] = {}

    def findings(self, text: str) -> tuple[int, dict[str, tuple[float, bool]]]:
        """The number of words, and per toxic word its greatest weight in context and whether it is misspelled."""
        words = TOKEN.findall(text.lower())
        for word in set(words) - self.plain:
            if word not in self.toxic:
                weight, misspelled = self.lexicon.find(word)
                if weight:
                    self.toxic[word] = weight, misspelled
                else:
                    self.plain.add(word)
        if len(self.plain) > self.memory:
            self.plain.clear()
        found: dict[str, tuple[float, bool]] = {}
        for i, word in enumerate(words) if not self.toxic.keys().isdisjoint(words) else ():
            if word in self.toxic:
                weight, misspelled = self.toxic[word]
                found[word] = max(found.get(word, (0.0, misspelled)), (weight * context(words, i), misspelled))
        return len(words), found

    def __call__(self, text: str | None) -> list[float]:
        n, found = self.findings(text or "")
        exact = sorted((w for w, m in found.values() if not m), reverse=True)
        total = sum(exact)
        return [total and float(np.log1p(total)), exact[0] if exact else 0.0, total / float(np.sqrt(n + 20)), float(np.log1p(sum(w for w, m in found.values() if m)))]


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "label", most_terms: int = 5_000, least_places: int = 6, least_z: float = 4.0) -> Lexicon:
    """Word beginnings typical of texts with ``label`` 1.

    A word counts once for each different pair of neighbours, so that copies of
    a text and repeated lines do not add up, and must stand in texts of several
    kinds.  Of beginnings with nearly the same places the longest is kept.
    """
    words = F.regexp_extract_all(F.lower(whole_text(text)), F.lit("[\\p{L}\\p{N}]+"), F.lit(0))
    spots = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).alias("y"), words.alias("w"), F.pmod(F.xxhash64(text), F.lit(62)).cast("int").alias("kind"))
    spots = spots.select("y", "kind", F.explode(F.transform("w", lambda w, i: F.struct(w.alias("word"), F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("beside")))).alias("s"))
    places = spots.where(F.length("s.word") >= SHORTEST).groupBy("s.word", "s.beside", "y").agg(F.min("kind").alias("kind"))
    toxic = F.col("y") == 1
    counted = places.groupBy("word").agg(
        F.count(F.when(toxic, 1)).alias("t"), F.count(F.when(~toxic, 1)).alias("c"), F.bit_or(F.when(toxic, F.expr("shiftleft(1L, kind)"))).alias("kinds"))
    counted = stored(counted, "word-places")
    sums = counted.agg(F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("c"), F.lit(0))).first()
    if not sums[0] or not sums[1]:
        return Lexicon({})
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    starts = counted.select(F.explode(F.transform(lengths, lambda n: F.left("word", n))).alias("term"), "t", "c", "kinds").groupBy("term").agg(
        F.sum("t").alias("t"), F.sum("c").alias("c"), F.bit_count(F.bit_or("kinds")).alias("kinds"))
    weight = F.log((F.col("t") + 0.5) / (sums[0] + 1)) - F.log((F.col("c") + 0.5) / (sums[1] + 1))
    spread = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    likely = starts.where((F.col("t") >= least_places) & (F.col("kinds") >= 3)).withColumn("weight", weight).where((F.col("weight") >= 1) & (F.col("weight") >= least_z * spread))
    rows = likely.orderBy(F.desc(F.col("weight") / spread), "term").limit(most_terms).collect()
    places_of = {r["term"]: r["t"] for r in rows}
    covered = {t[:-1] for t, n in places_of.items() if n >= 0.9 * places_of.get(t[:-1], n + n)}
    weights = {r["term"]: float(r["weight"]) for r in rows if r["term"] not in covered}
    lexicon = Lexicon(weights)

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = Lexicon(weights)
            yield pa.RecordBatch.from_arrays([pa.array([w for w in b.column(0).to_pylist() if not own.begins(w) and own.near(w)], pa.string())], names=["word"])

    ordinary = counted.where("c > 0 and 2 * c >= t").orderBy(F.desc("c"), "word").select("word")
    known = ordinary.where(F.length("word").between(5, LONGEST + 1)).mapInArrow(alike, "word string").limit(100_000).collect()
    lexicon.ordinary = frozenset(r[0] for r in known)
    return lexicon


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, ...]
    intercept: float

    def score(self, df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``key``, ``score`` (0 to 1) and ``findings`` (toxic words) of every row; null and empty texts have none."""
        features = _features(df.select(F.col(key).alias("key"), F.col(text).alias("text")), self.lexicon)
        total = F.lit(self.intercept)
        for i, w in enumerate(self.weights):
            total = total + F.col("x")[i] * w
        return features.select(F.col("key").alias(key), (1 / (1 + F.exp(-total))).alias("score"), "findings")


def _features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the column ``text`` by the array ``x`` and the toxic words found."""
    kind = df.schema["key"].dataType.simpleString()
    shared = df.sparkSession.sparkContext.broadcast((lexicon.weights, lexicon.ordinary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(Lexicon(*shared.value))
        for b in batches:
            found = [scan(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(pa.float64())), pa.array([sum(x > 0 for x in f) for f in found], pa.int32())], names=["key", "x", "findings"])

    return df.select("key", "text").mapInArrow(run, f"key {kind}, x array<double>, findings int")


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "label", most_rows: int = 20_000) -> ToxicityModel:
    """Learn the lexicon and how its findings add up from rows whose ``label`` is 0 or 1.

    At most about ``most_rows`` rows, chosen by the hash of their text, take
    part.  Without rows of both labels every score is the share of label 1.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    n = rows.count()
    if n > most_rows:
        rows = rows.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < 1_000_000 * most_rows // n)
    rows = stored(rows, "toxicity-sample")
    lexicon = learn_lexicon(rows)
    examples = stored(_features(rows.select(F.col("label").alias("key"), "text"), lexicon), "toxicity-features")
    share = examples.agg(F.avg("key")).first()[0]
    if not lexicon.weights or share in (None, 0.0, 1.0):
        p = min(max(share or 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(lexicon, (0.0,) * FEATURES, float(np.log(p / (1 - p))))
    model = LogisticRegression(regParam=1e-3, labelCol="key").fit(examples.select(F.col("key").cast("double").alias("key"), array_to_vector("x").alias("features")))
    return ToxicityModel(lexicon, tuple(float(w) for w in model.coefficients), float(model.intercept))
