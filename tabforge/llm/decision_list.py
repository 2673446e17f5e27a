"""Quality rules learned by sequential covering.

Rules that reject low-quality documents are grown one at a time: a rule starts
empty and takes the threshold that best separates the rejected class among the
labelled documents no earlier rule covers, then is pruned on documents held
back from growing.  The result is an ordered list of readable conjunctions and
one conditional expression.  All counting is done by Spark aggregates; the
driver sees one row per feature and threshold bin.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import stored

BINS = 48


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float
    bin: int

    def holds(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def holds_binned(self) -> Column:
        return F.col(f"b_{self.feature}") > self.bin if self.above else F.col(f"b_{self.feature}") <= self.bin

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule, binned: bool = False) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & (c.holds_binned() if binned else c.holds())
    return out


def _bin(value: Column, edges: list[float]) -> Column:
    """How many of the edges lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e < value)) if edges else F.lit(0)


def _histograms(rows: DataFrame, features: tuple[str, ...]) -> dict[str, dict[int, tuple[int, int]]]:
    """Per feature and bin: how many good and bad documents."""
    bins = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f"b_{f}").alias("b")) for f in features]))
    out: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in features}
    for r in rows.select("label", bins.alias("x")).groupBy("x.f", "x.b").agg(F.sum("label").alias("good"), F.count("*").alias("n")).collect():
        out[r["f"]][r["b"]] = (int(r["good"]), int(r["n"] - r["good"]))
    return out


def _best(counts: dict[str, dict[int, tuple[int, int]]], edges: dict[str, list[float]]) -> tuple[float, Condition] | None:
    """The condition with the largest (precision gain x bad documents kept)."""
    best = None
    for f, bins in counts.items():
        good, bad = sum(x[0] for x in bins.values()), sum(x[1] for x in bins.values())
        low_good = low_bad = 0
        for b, edge in enumerate(edges[f]):
            g, n = bins.get(b, (0, 0))
            low_good, low_bad = low_good + g, low_bad + n
            for above, p, q in ((False, low_good, low_bad), (True, good - low_good, bad - low_bad)):
                if q and p + q < good + bad:
                    gain = q * ((q + 0.5) / (p + q + 1) - (bad + 0.5) / (good + bad + 1))
                    if best is None or gain > best[0] + 1e-12:
                        best = gain, Condition(f, above, edge, b)
    return best


def learn_rules(
    stats: DataFrame, features: tuple[str, ...], label: str = "label", key: str = "doc_id",
    max_rows: int = 200_000, max_conditions: int = 4, precision: float = 0.97, min_covered: int = 5,
) -> list[Rule]:
    """Learn rules that reject documents of label 0 from labelled statistics.

    ``max_rows`` bounds the labelled rows used (those with the smallest key
    hash); rules are added until one covers fewer than ``min_covered`` bad
    documents or is less precise than ``precision`` on the pruning part.  Rows
    with a null label are left out.  Without rows of both classes there are no
    rules, and every document is kept.
    """
    rows = stats.where(F.col(label).isin(0, 1)).select(F.xxhash64(key).alias("h"), F.col(label).cast("long").alias("label"), *[F.col(f).cast("double").alias(f) for f in features])
    rows = stored(rows.orderBy("h", *features).limit(max_rows), "labelled-statistics")
    cuts = rows.agg(*[F.percentile_approx(f, [i / BINS for i in range(1, BINS)], 10_000).alias(f) for f in features]).first()
    edges = {f: sorted(set(cuts[f] or [])) for f in features}
    binned = {f"b_{f}": _bin(F.col(f), edges[f]) for f in features}
    left = stored(rows.withColumns(binned).select("label", (F.pmod("h", F.lit(3)) == 0).alias("held"), *binned), "binned-statistics").cache()
    rules: list[Rule] = []
    while True:
        rule: Rule = ()
        while len(rule) < max_conditions:
            found = _best(_histograms(left.where(~F.col("held") & _all(rule, True)), features), edges)
            if found is None or found[0] <= 1e-9:
                break
            rule += (found[1],)
        if not rule:
            break
        sums = [F.sum(F.when(_all(rule[:n], True), x).otherwise(0)) for n in range(1, len(rule) + 1) for x in (F.col("label"), 1 - F.col("label"))]
        tested = [int(x or 0) for x in left.where("held").agg(*sums).first()]
        scored = [((bad + 0.0) / (good + bad) if good + bad else 0.0, bad, -n) for n, (good, bad) in enumerate(zip(tested[::2], tested[1::2], strict=True), 1)]
        fit = [s for s in scored if s[0] >= precision and s[1] >= min_covered]
        if not fit:
            break
        rule = rule[: -max(fit, key=lambda s: (s[1], s[2]))[2]]
        rules.append(rule)
        left = left.where(~_all(rule, True))
    left.unpersist()
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True where no rule rejects the document: one ordered conditional expression."""
    out = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        out = out.when(_all(rule), F.lit(False))
    return out.otherwise(F.lit(True))


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that rejects the document; null if none does."""
    out = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        out = out.when(_all(rule), F.lit(" and ".join(map(str, rule))))
    return out
