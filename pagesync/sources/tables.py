"""Read the stored tables of a sync deployment from one folder (one Parquet table each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet` (a file or a folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Write `df` as a new table at `path`. By default the path must not exist yet, so a
    job never replaces data it did not make: each run writes into a fresh folder."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Materialize `df` as a new table at `path` and return it read back.

    Reading back cuts the lineage, gives the planner true file sizes for join decisions,
    and means a lost executor recomputes from stored files, not from the whole plan.
    """
    write_table(df, path, partition_by=partition_by)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)
