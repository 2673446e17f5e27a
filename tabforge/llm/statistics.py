"""Per-document statistics as column expressions, shared by the quality operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import whole_text

SPACES = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count(text: Column, other: str) -> Column:
    """Characters left once runs of ``other`` are taken out."""
    return F.length(F.regexp_replace(text, other, ""))


def _covered(windows: Column) -> Column:
    """Words inside windows of three that occur twice or more, from the hash of each window."""

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda t, i: (t["h"] == F.get(ordered, i - 1)["h"]) | (t["h"] == F.get(ordered, i + 1)["h"]))
        return F.sort_array(F.transform(same, lambda t: t["i"]))

    def step(acc: Column, i: Column) -> Column:
        return F.struct((acc["n"] + i + 3 - F.greatest(acc["end"], i)).alias("n"), (i + 3).alias("end"))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = F.get(F.transform(F.array(ordered), repeated), F.lit(0))
    counted = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda acc: acc["n"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(counted)


def add_statistics(df: DataFrame, text: str = "text", more: bool = True) -> DataFrame:
    """Add the counts of ``COUNTS`` and, with ``more``, the shares of ``FEATURES`` to every row.

    Words are runs of characters other than ASCII white space.  A text that is
    null, empty or all white space has no words and zero everywhere.  Columns of
    ``df`` with the same names are replaced.
    """
    value = whole_text(text)
    df = df.withColumns({
        "__words": F.array_remove(F.split(value, SPACES), ""),
        "__lines": F.filter(F.split(value, "\n"), lambda x: x.rlike("[^ \\t-\\r]")),
        "word_chars": _count(value, SPACES).cast("long"),
        "n_symbols": _count(value, f"[^{SYMBOLS}]+").cast("long"),
    })
    triple = F.transform("__words", lambda w, i: F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2)))
    df = df.withColumns({
        "n_words": F.size("__words").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.when(F.size("__words") > 2, F.slice(triple, 1, F.size("__words") - 2)).otherwise(F.array().cast("array<bigint>")),
    })
    df = df.withColumn("n_repeat_words", _covered(F.col("__windows")).cast("long"))
    if more:
        words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
        df = df.withColumns({
            "log_words": F.log1p("n_words"),
            "word_length": F.col("word_chars") / words,
            "symbol_share": F.col("n_symbols") / chars,
            "repeat_share": F.col("n_repeat_words") / words,
            "dup_line_share": F.col("n_dup_lines") / F.greatest(F.size("__lines"), F.lit(1)),
            "capital_share": _count(value, "[^\\p{Lu}]+") / chars,
            "stress_share": _count(value, "[^!?]+") / words,
            "digit_share": _count(value, "[^0-9]+") / chars,
            "distinct_share": F.size(F.array_distinct("__words")) / words,
        })
    return df.drop("__words", "__lines", "__windows")


#: Shares that do not depend on a document's length alone.
FEATURES = ("log_words", "word_length", "symbol_share", "repeat_share", "dup_line_share", "capital_share", "stress_share", "digit_share", "distinct_share")
