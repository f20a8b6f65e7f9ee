"""File-stream sources and idempotent per-batch outputs.

Each micro-batch writes into a new attempt folder under `<root>/batch=<id>/`. An attempt
counts once its writer has left a success marker; a batch with a counted attempt is
skipped when it is replayed, and an unfinished attempt is simply never read. Nothing is
overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Stream of the rows of table `name` of `folder`, stored as `<name>.parquet`, either
    one file or a folder of files (new files are picked up as they arrive)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def new_attempt(root: str, batch_id: int) -> str:
    """A fresh folder for one attempt at writing batch `batch_id`."""
    return f"{batch_dir(root, batch_id)}/attempt={uuid.uuid4().hex}"


def committed_attempt(spark: SparkSession, root: str, batch_id: int,
                      marker: str = "") -> str | None:
    """The first complete attempt of a batch (its `<attempt><marker>/_SUCCESS` exists)."""
    base = batch_dir(root, batch_id)
    for name in list_dirs(spark, base):
        if name.startswith("attempt=") and exists(spark, f"{base}/{name}{marker}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def committed_batches(spark: SparkSession, root: str, marker: str = "") -> list[tuple[int, str]]:
    """(batch id, attempt folder) of every complete batch under `root`, ascending."""
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("batch="):
            bid = int(name.split("=", 1)[1])
            done = committed_attempt(spark, root, bid, marker)
            if done is not None:
                out.append((bid, done))
    return out


def newest_batch(spark: SparkSession, root: str, marker: str = "",
                 before: int | None = None) -> tuple[int, str] | None:
    """(batch id, attempt folder) of the newest complete batch under `root`, or of the newest
    one before `before`. Looks backwards, so its cost does not grow with the batches."""
    for name in reversed(list_dirs(spark, root)):
        if name.startswith("batch="):
            bid = int(name.split("=", 1)[1])
            if before is None or bid < before:
                done = committed_attempt(spark, root, bid, marker)
                if done is not None:
                    return bid, done
    return None


def mark_complete(spark: SparkSession, attempt: str) -> None:
    """Let an attempt of several tables count, now that all of them are written."""
    fs, marker = _fs(spark, f"{attempt}/_SUCCESS")
    fs.create(marker).close()


def next_attempt(spark: SparkSession, root: str, marker: str = "") -> str:
    """A fresh folder for the version that follows the newest complete one under `root`."""
    newest = newest_batch(spark, root, marker)
    return new_attempt(root, 0 if newest is None else newest[0] + 1)


def read_batches(spark: SparkSession, root: str, schema: T.StructType, marker: str = "",
                 before: int | None = None) -> DataFrame:
    """Union of the complete batch outputs under `root` (those before `before`)."""
    paths = [f"{path}{marker}" for bid, path in committed_batches(spark, root, marker)
             if before is None or bid < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def last_id(spark: SparkSession, root: str, schema: T.StructType, column: str,
            marker: str = "", before: int | None = None):
    """Largest `column` value written by the batches before `before`, or None.

    Ids grow with the batch id, so only the newest batch that wrote any row is read, not
    every batch before it.
    """
    while (newest := newest_batch(spark, root, marker, before)) is not None:
        before, path = newest
        top = spark.read.schema(schema).parquet(f"{path}{marker}").agg(F.max(column)).first()[0]
        if top is not None:
            return top
    return None


def batch_time() -> dt.datetime:
    """Landing time of a micro-batch, to the second."""
    return dt.datetime.now().replace(microsecond=0)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a rerun resumes from `checkpoint`."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
