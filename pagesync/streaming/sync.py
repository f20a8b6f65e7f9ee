"""Incremental sync: apply newly landed pages to the target, micro-batch by micro-batch.

The target is the only state. Batch n reads the version batch n-1 left (or the starting
target), runs the same sync as the batch job over its pages, and writes version n. A
replayed batch whose version is complete is skipped, so NULL-key rows are never
inserted twice; a failed batch leaves earlier versions and the raw log as they were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesync.plans.sync import DEFAULT_NOW, SYNC_ACTOR, sync
from pagesync.spec import RAW_LOG_SCHEMA, EntitySpec, target_schema
from pagesync.streaming.batches import (
    committed_attempt, new_attempt, newest_batch, run_available, table_stream,
)


def current_version(spark: SparkSession, versions: str, initial: DataFrame, spec: EntitySpec,
                    before: int | None = None) -> DataFrame:
    """The newest complete target version (before batch `before`), else the start."""
    newest = newest_batch(spark, versions, "/target", before)
    if newest is None:
        return initial
    return spark.read.schema(target_schema(spec)).parquet(f"{newest[1]}/target")


def sync_incremental(raw_stream: DataFrame, initial: DataFrame, spec: EntitySpec,
                     out_dir: str, checkpoint: str, now: dt.datetime | str = DEFAULT_NOW,
                     actor: str = SYNC_ACTOR,
                     after_batch: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Apply the entity's pages of `raw_stream` to `initial` batch by batch; returns the
    final target. `after_batch(target, batch_id)` runs once per applied batch."""
    spark = initial.sparkSession
    versions = f"{out_dir}/versions"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if committed_attempt(spark, versions, batch_id, "/target") is None:
            current = current_version(spark, versions, initial, spec, before=batch_id)
            sync(batch, current, spec, new_attempt(versions, batch_id), now, actor)
        if after_batch is not None:
            after_batch(current_version(spark, versions, initial, spec, before=batch_id + 1),
                        batch_id)

    pages = raw_stream.where(F.col("entity") == F.lit(spec.entity))
    run_available(pages.writeStream.foreachBatch(apply), checkpoint)
    return current_version(spark, versions, initial, spec)


def sync_folder_incremental(spark: SparkSession, folder: str, initial: DataFrame,
                            spec: EntitySpec, out_dir: str, after_batch=None) -> DataFrame:
    stream = table_stream(spark, folder, "raw_pages", RAW_LOG_SCHEMA)
    return sync_incremental(stream, initial, spec, out_dir, f"{out_dir}/checkpoint",
                            after_batch=after_batch)
