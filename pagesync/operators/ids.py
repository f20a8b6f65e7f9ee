"""Consecutive surrogate ids in a given order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.session import shared_dir


def assign_ids(df: DataFrame, id_col: str, start: int, order: list[str | Column],
               num_partitions: int | None = None) -> DataFrame:
    """Add `id_col` = start, start+1, ... following `order`, which must be a total order.

    Rows are range-partitioned and sorted on `order`, checkpointed so that a recomputation
    cannot move a row, then numbered as offset-of-partition + place-in-partition. Only one
    count per partition reaches the driver, so the step scales with the cluster, not with
    one task. The id column is added first.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted(
        (r["_pid"], r["_n"], r["_first"])
        for r in ordered.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
        .collect()
    )
    offsets, running = [], 0
    for pid, cnt, first in counts:
        offsets.append((pid, running, first))
        running += cnt
    schema = T.StructType([
        T.StructField("_pid", T.IntegerType()),
        T.StructField("_offset", T.LongType()),
        T.StructField("_first", T.LongType()),
    ])
    off = spark.createDataFrame(offsets, schema)
    numbered = ordered.join(F.broadcast(off), "_pid").withColumn(
        id_col, F.lit(start) + F.col("_offset") + (F.col("_row") - F.col("_first"))
    )
    return numbered.select(id_col, *df.columns)
