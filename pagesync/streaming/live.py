"""Live tables kept current by streaming queries: newest tokens, page status counts,
the document change feed, and monthly invoice totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.plans.reports import change_feed, feed_rows, last_landings, month_totals
from pagesync.sources.tables import write_and_read
from pagesync.streaming.batches import (
    committed_attempt, new_attempt, newest_batch, read_batches, run_available,
)


def _latest_version(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest version under `root`; an empty table before anything arrived."""
    newest = newest_batch(spark, root)
    return spark.createDataFrame([], schema) if newest is None else spark.read.parquet(newest[1])


def keep_current(aggregated: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregation in complete mode, writing the whole current table as a
    new version per batch; returns the newest version. State lives in the checkpoint."""
    spark = aggregated.sparkSession
    root = f"{out_dir}/current"

    def write(batch: DataFrame, batch_id: int) -> None:
        if committed_attempt(spark, root, batch_id) is None:
            batch.write.parquet(new_attempt(root, batch_id))

    run_available(aggregated.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return _latest_version(spark, root, aggregated.schema)


def latest_token_stream(log_stream: DataFrame) -> DataFrame:
    """Per account, the newest token-log row seen so far, whatever order rows arrive in."""
    newest = (log_stream.where(F.col("account").isNotNull()).groupBy("account")
              .agg(F.max_by(F.struct("token_id", "token", "crtd_dt"),
                            F.struct("crtd_dt", "token_id")).alias("n")))
    return newest.select("account", "n.token_id", "n.token", "n.crtd_dt",
                         F.col("n.token").isNotNull().alias("usable"))


def page_status_stream(raw_stream: DataFrame) -> DataFrame:
    """Running pages and newest landing time per (account, entity, status)."""
    return raw_stream.groupBy("account", "entity", "status").agg(
        F.count(F.lit(1)).alias("pages"), F.max("created_at").alias("last_created_at"))


FEED_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()), T.StructField("id_source", T.DecimalType(38, 0)),
    T.StructField("your_name", T.StringType()), T.StructField("import_id", T.LongType()),
    T.StructField("pos", T.IntegerType()), T.StructField("change", T.StringType()),
    T.StructField("changed_columns", T.ArrayType(T.StringType())),
])


def change_feed_stream(raw_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Emit each accepted landing of a key whose typed values differ from the key's
    previous landing.

    Each batch writes the rows it adds to the feed, and a new version of the table of last
    landings, with which the next batch is compared. The feed is written last, so a batch
    counts only once both are complete."""
    spark = raw_stream.sparkSession
    root = f"{out_dir}/feed"

    def write(batch: DataFrame, batch_id: int) -> None:
        if committed_attempt(spark, root, batch_id, "/feed") is not None:
            return
        attempt = new_attempt(root, batch_id)
        rows = write_and_read(feed_rows(batch), f"{attempt}/rows")
        earlier = newest_batch(spark, root, "/feed", batch_id)
        known = batch.sparkSession.read.parquet(f"{earlier[1]}/last") if earlier else rows.limit(0)
        last_landings(rows, known).write.parquet(f"{attempt}/last")
        change_feed(rows, known).write.parquet(f"{attempt}/feed")

    run_available(raw_stream.writeStream.foreachBatch(write), checkpoint)
    return read_batches(spark, root, FEED_SCHEMA, "/feed")


def monthly_totals_writer(out_dir: str):
    """After each applied batch, replace the totals table with those of the new target."""
    root = f"{out_dir}/totals"

    def after(target: DataFrame, batch_id: int) -> None:
        spark = target.sparkSession
        if committed_attempt(spark, root, batch_id) is None:
            (month_totals(target, "your_name", "invoices")
             .write.parquet(new_attempt(root, batch_id)))

    return root, after


def latest_totals(spark: SparkSession, root: str, target: DataFrame) -> DataFrame:
    """The newest totals table, or no rows in the layout that `target` gives."""
    return _latest_version(spark, root, month_totals(target, "your_name", "invoices").schema)
