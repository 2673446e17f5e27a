"""Raw table access.

Every job takes the folder that holds the raw tables (one Parquet data set per
table, ``<folder>/<name>.parquet``) and reads through :func:`read_table`, so
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


class SchemaMismatch(ValueError):
    """Raised when a file's columns or types differ from the declared schema."""


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and reject it unless its columns and types equal ``schema``.

    The check compares the file footer schema (names, order-insensitive, and
    types) before any data is scanned; the returned DataFrame is read with the
    declared schema so downstream code never sees inferred types.
    """
    found = spark.read.parquet(path).schema
    want = {f.name: f.dataType for f in schema.fields}
    got = {f.name: f.dataType for f in found.fields}
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        changed = sorted(k for k in set(want) & set(got) if want[k] != got[k])
        raise SchemaMismatch(
            f"{path}: missing={missing} unexpected={extra} changed_types={changed}"
        )
    return spark.read.schema(schema).parquet(path)


INCIDENTS_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("dates", T.TimestampNTZType()),
        T.StructField("category", T.StringType()),
        T.StructField("descript", T.StringType()),
        T.StructField("dayofweek", T.StringType()),
        T.StructField("pddistrict", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("split", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
