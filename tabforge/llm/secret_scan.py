"""Secret detection with column expressions only.

Three patterns find credentials with a known form.  Beside them, every long
unbroken string is scanned with a sliding window: per character class, the
Shannon entropy of the window follows from letter counts that change by one
entering and one leaving character.  What the patterns or the allow-list match
is blanked before that scan, so that it hides nothing but itself.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import whole_text

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"

BLOCK = 4096  # characters rewritten at once

#: Fragments that look random but are not secret: counting sequences, identifiers in UUID form, sample keys of public manuals.
ALLOWED = (
    r"(?i)abcdefghijklm(?:nopqrstuvwxyz)?|0123456789",
    r"(?i)(?<![0-9a-z+/=_-])[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}(?![0-9a-z+/=_-])",
    r"(?:wJalrXUtnFEMI/K7MDENG/bPxRfiCY|je7MtGbClwBF/2Zp9Utk/h3yCo8nvb)?EXAMPLE",
)

#: Between a small and a capital letter.  Random letters have such a place every four characters, joined words one a word.
CASE_CHANGE = "(?<=[a-z])(?=[A-Z])"
LETTERS_A_CHANGE = 6


@dataclass(frozen=True)
class CharacterClass:
    """Strings over ``letters`` are suspicious where ``window`` characters reach ``bits`` of entropy."""

    letters: str
    window: int
    bits: float

    @property
    def pattern(self) -> str:
        inside = "".join("\\" + c if c in "-+/=_" else c for c in self.letters)
        return f"(?<![{inside}])[{inside}]{{{self.window},}}"


CLASSES = (
    CharacterClass("0123456789abcdef", 24, 3.0),
    CharacterClass("0123456789ABCDEF", 24, 3.0),
    CharacterClass(string.ascii_letters + string.digits + "+/=_-", 24, 4.1),
)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(found: Column, between: Column) -> Column:
    """Array of (start, end, found) in code points, from the matches and the texts between them."""
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def place(between: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(F.get(between, i))
            end = start + F.length(F.get(found, i))
            match = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("found"))
            return F.struct(end.alias("at"), F.array_append(acc["out"], match).alias("out"))

        start = F.struct(F.lit(0).alias("at"), none.alias("out"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda acc: acc["out"])

    return F.when(F.size(found) > 0, _once(between, place)).otherwise(none)


def _merged(spans: Column) -> Column:
    """Spans, sorted by start, with overlapping ones joined to one."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def closed(acc: Column) -> Column:
        return F.when(acc["start"].isNull(), acc["out"]).otherwise(F.array_append(acc["out"], F.struct(acc["start"].alias("start"), acc["end"].alias("end"))))

    def step(acc: Column, s: Column) -> Column:
        joins = F.coalesce(s["start"] < acc["end"], F.lit(False))
        return F.struct(
            F.when(joins, acc["start"]).otherwise(s["start"]).alias("start"), F.when(joins, F.greatest(acc["end"], s["end"])).otherwise(s["end"]).alias("end"),
            F.when(joins, acc["out"]).otherwise(closed(acc)).alias("out"),
        )

    nothing = F.lit(None).cast("int")
    return F.aggregate(spans, F.struct(nothing.alias("start"), nothing.alias("end"), none.alias("out")), step, closed)


def _replaced(value: Column, spans: Column, piece: Callable[[Column, Column], Column]) -> Column:
    """``value`` with ``piece(first, length)`` in place of every span; ``spans`` are sorted by start and may overlap.

    The text is rewritten in blocks, so that the work follows its length and not
    its length times the number of spans.  A span gives a piece in each block it
    reaches; ``first`` is true in the block where it starts.
    """

    def rewrite(spans: Column) -> Column:
        def block(text: Column, k: Column) -> Column:
            low = k * BLOCK

            def step(acc: Column, s: Column) -> Column:
                start, end = F.greatest(s["start"] - low, F.lit(0)), F.least(s["end"] - low, F.lit(BLOCK))
                out = F.concat(acc["out"], F.substring(text, acc["at"] + 1, start - acc["at"]), piece(s["start"] >= low, end - start))
                return F.struct(end.alias("at"), out.alias("out"))

            own = F.filter(spans, lambda s: (s["end"] > low) & (s["start"] < low + BLOCK))
            start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
            return F.aggregate(own, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.lit(BLOCK))))

        return F.array_join(F.transform(F.regexp_extract_all(value, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), block), "")

    return F.when(F.size(spans) > 0, _once(_merged(spans), rewrite)).otherwise(value)


def _dense_parts(found: Column, kind: CharacterClass) -> Column:
    """Array of (first, last): where windows with enough entropy lie; those that overlap or touch are one part."""
    w = kind.window
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(w + 2)])
    least = w * (math.log2(w) - kind.bits)  # entropy >= bits exactly when sum(n log n) <= least
    none = F.array().cast("array<struct<first:int,last:int>>")

    def closed(acc: Column) -> Column:
        return F.array_append(acc["parts"], F.struct(acc["first"].alias("first"), acc["last"].alias("last")))

    def scan(codes: Column) -> Column:
        start = F.struct(
            F.array_repeat(F.lit(0), len(kind.letters)).alias("counts"), F.lit(0.0).alias("sum"),
            F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"), none.alias("parts"),
        )

        def step(acc: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.get(codes, i - w)
            up = F.get(acc["counts"], enters)
            down = F.get(acc["counts"], leaves) + F.when(enters == leaves, 1).otherwise(0)
            total = acc["sum"] + F.get(weight, up + 1) - F.get(weight, up) + F.coalesce(F.get(weight, down - 1) - F.get(weight, down), F.lit(0.0))
            counts = F.transform(acc["counts"], lambda n, c: n + F.when(c == enters, 1).otherwise(0) - F.when(c == leaves, 1).otherwise(0))
            dense = (i >= w - 1) & (total <= least + 1e-9)
            apart = dense & (i - w + 1 > acc["last"])
            return F.struct(
                counts.alias("counts"), total.alias("sum"),
                F.when(dense & (acc["first"].isNull() | apart), i - w + 1).otherwise(acc["first"]).alias("first"),
                F.when(dense, i + 1).otherwise(acc["last"]).alias("last"),
                F.when(apart, closed(acc)).otherwise(acc["parts"]).alias("parts"),
            )

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda acc: F.when(acc["first"].isNotNull(), closed(acc)).otherwise(none))

    codes = F.transform(F.split(found, ""), lambda c: F.instr(F.lit(kind.letters), c) - 1)
    return F.get(F.transform(F.array(codes), scan), F.lit(0))


def _case_changes(value: Column) -> Column:
    return F.size(F.split(value, CASE_CHANGE)) - 1


def _spans(places: Column, kind: str) -> Column:
    return F.transform(places, lambda m: F.struct(m["start"].alias("start"), F.lit(RANK[kind]).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


#: Order of kinds that start at the same place.
RANK = {"assign": 0, "access": 1, "hex": 2, "entropy": 3, "allowed": 4}


def find_secrets(df: DataFrame, text: str = "text", classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``secrets``: an array of (start, rank, end, kind), sorted by start, for every row.

    Offsets are code points, ends exclusive.  Kinds: ``assign`` (a named
    credential with a value of 8 characters or more), ``access`` (access key
    ids), ``hex`` (32 hexadecimal digits or more) and ``entropy`` (dense windows
    that touch no other secret and no ``allowed`` fragment, in strings that hold
    a digit or where small and capital letters alternate as often as in random
    ones).  Null and empty texts have none.  Columns of ``df`` named ``secrets``
    or ``__*`` are replaced.
    """
    known = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
    fragments = {f"allowed{i}": p for i, p in enumerate(allowed)}
    strings = {f"class{i}": c.pattern for i, c in enumerate(classes)}

    def place(df: DataFrame, value: Column, patterns: dict[str, str]) -> DataFrame:
        df = df.withColumns({f"__{k}": F.regexp_extract_all(value, F.lit(p), F.lit(0)) for k, p in patterns.items()})
        return df.withColumns({f"__{k}": F.when(F.size(f"__{k}") > 0, _placed(F.col(f"__{k}"), F.split(value, p, -1))) for k, p in patterns.items()})

    value = whole_text(text)
    df = place(df, value, known | fragments)
    df = df.withColumn("__assign", F.filter("__assign", lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= 8))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    df = df.withColumn("__known", F.concat(*[F.coalesce(_spans(F.col(f"__{k}"), k), empty) for k in known]))
    harmless = [F.coalesce(_spans(F.col(f"__{k}"), "allowed"), empty) for k in fragments]
    df = df.withColumn("__covered", F.sort_array(F.concat("__known", *harmless)))
    df = place(df.withColumn("__open", _replaced(value, F.col("__covered"), lambda first, length: F.repeat(F.lit(" "), length))), F.col("__open"), strings)

    def dense(i: int, c: CharacterClass) -> Column:
        least = c.window // LETTERS_A_CHANGE
        likely = F.filter(f"__class{i}", lambda m: m["found"].rlike("[0-9]") | (_case_changes(m["found"]) > least))

        def spans(m: Column) -> Column:
            def random(p: Column) -> Column:
                part = F.substring(m["found"], p["first"] + 1, p["last"] - p["first"])
                return m["found"].rlike("[0-9]") | (_case_changes(part) * LETTERS_A_CHANGE > F.length(part))

            return F.transform(F.filter(_dense_parts(m["found"], c), random), lambda p: F.struct(
                (m["start"] + p["first"]).alias("start"), F.lit(RANK["entropy"]).alias("rank"), (m["start"] + p["last"]).alias("end"), F.lit("entropy").alias("kind"),
            ))

        return F.coalesce(F.flatten(F.transform(likely, spans)), empty)

    df = df.withColumn("__dense", F.concat(*[dense(i, c) for i, c in enumerate(classes)]))
    made = [f"__{k}" for k in (*known, *fragments, *strings, "known", "covered", "open", "dense")]
    return df.withColumn("secrets", F.sort_array(F.concat("__known", F.array_distinct("__dense")))).drop(*made)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(df: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the text by ``mark``; overlapping secrets become one mark.  Clean rows stay as they are."""
    df = find_secrets(df, text)

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        piece = F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(fresh, piece).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secrets", start, step, lambda acc: F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, F.length(F.col(text)))))
    return df.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text))).drop("secrets")
