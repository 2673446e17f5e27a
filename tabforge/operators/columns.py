"""Column selection and reshaping helpers driven by the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def columns_of(df: DataFrame, kinds=None, prefix: str | None = None, exclude=()) -> list[str]:
    """Column names in table order, filtered by type class, prefix and exclusions."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if prefix is not None and not f.name.startswith(prefix):
            continue
        if kinds is not None and not isinstance(f.dataType, kinds):
            continue
        out.append(f.name)
    return out


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return columns_of(df, NUMERIC, exclude=exclude)


def double_columns(df: DataFrame, exclude=()) -> list[str]:
    return columns_of(df, (T.DoubleType, T.FloatType), exclude=exclude)


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return columns_of(df, (T.StringType,), exclude=exclude)


def prefixed_columns(df: DataFrame, prefix: str) -> list[str]:
    """Columns named ``prefix<number>``, in numeric order (cat2 before cat10)."""
    names = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    return sorted(names, key=lambda c: int(c[len(prefix):]))


def to_long(
    df: DataFrame, ids: list[str], cols: list[str], value_type: str = "double",
    name_col: str = "column", value_col: str = "value",
) -> DataFrame:
    """Stack ``cols`` into (ids..., column, value) rows, values cast to ``value_type``."""
    wide = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in cols])
    return wide.unpivot(ids, cols, name_col, value_col)


def one_row_to_long(row_df: DataFrame, fields: dict[str, list[str]], label: str = "column") -> DataFrame:
    """Turn a single-row aggregate of per-column statistics into one row per column.

    ``fields`` maps each output column name (a column of the source table) to the
    list of aggregate column names holding its statistics, in a fixed order.
    """
    structs = []
    for name, aggs in fields.items():
        structs.append(F.struct(F.lit(name).alias(label), *[F.col(a).alias(f"s{k}") for k, a in enumerate(aggs)]))
    return row_df.select(F.inline(F.array(*structs)))


def align_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the columns of ``schema``: same names, order and types.

    A column that ``df`` lacks is null; one that ``schema`` lacks is left out.
    """
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
