"""Intermediate tables in the shared folder, and the null and naming rules all text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.session import scratch_path


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` into a new folder below the shared checkpoint folder and read it back.

    Cuts the lineage, fixes values that would otherwise be computed again, and
    makes a later join exchange both sides, so that adaptive execution can
    split a hot key.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def apart(df: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with private names for all columns but ``used``, and the expressions that give the names back.

    An operator that adds columns of its own then leaves those of ``df`` alone.
    """
    private = {c: c if c in used else f"own{i}" for i, c in enumerate(df.columns)}
    return df.select(*[F.col(f"`{c}`").alias(p) for c, p in private.items()]), [F.col(f"`{p}`").alias(c) for c, p in private.items()]
