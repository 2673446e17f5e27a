"""Building blocks for incremental jobs: sources, keyed upsert logs and run helpers.

A keyed table is kept as an upsert log: every micro-batch writes the rows it
changed below its own ``batch_id=<n>`` folder, and a replay after a failure
counts once.  Readers take, per key, the row of the highest batch.  Replays therefore never duplicate rows, and the state behind the
counts lives in the stream's checkpoint.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.session import checkpoint_root


def run_folder(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and output folder of one job over one source path.

    Reruns over the same source reuse it (and resume); another source gets its own.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/streams/{job}-{tag}"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_stream(spark: SparkSession, path: str, schema: T.StructType, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Read Parquet under ``path`` (a folder of files, or one file) as a stream, oldest files first.

    Batches are cut by size, not by number of files: each batch has a fixed cost
    (state commits, output folders), which many small files would multiply."""
    reader = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
    )
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def completed_folders(spark: SparkSession, pattern: str, marker: str) -> list[str]:
    """Folders matching ``pattern`` that hold ``marker`` (a file written last), sorted."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{pattern}/{marker}")
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    suffix = f"/{marker}"
    return sorted(str(st.getPath().toString())[: -len(suffix)] for st in (found or []))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows, once.

    Every attempt writes a folder of its own, which counts only once Spark has put
    its ``_SUCCESS`` marker there.  A batch with a finished attempt is skipped, and
    ``read_log`` ignores what a broken attempt left behind.
    """
    batch = f"{folder}/batch_id={batch_id}"
    if not completed_folders(df.sparkSession, f"{batch}/attempt=*", "_SUCCESS"):
        df.write.parquet(f"{batch}/attempt=a{uuid.uuid4().hex}")


def read_log(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The finished batches of a log folder (empty with ``schema`` when nothing was written)."""
    finished = completed_folders(spark, f"{folder}/batch_id=*/attempt=*", "_SUCCESS")
    if not finished:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    return spark.read.schema(schema).option("basePath", folder).parquet(*finished).drop("attempt")


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row from the highest batch for every key of an upsert log."""
    best = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    best = best.withColumnsRenamed({c: f"__{c}" for c in best.columns})
    same = F.lit(True)  # null-safe: a null key keeps its latest row too
    for c in [*keys, "batch_id"]:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    return log.join(best, same).select([c for c in log.columns if c != "batch_id"])


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
