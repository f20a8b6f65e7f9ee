"""Streaming landing of page responses and token replies, exactly once per response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.functions.audit import load_time
from pagesync.functions.text import decode_body
from pagesync.operators.ids import assign_ids
from pagesync.operators.merge import next_id
from pagesync.operators.tokens import token_rows
from pagesync.streaming.batches import (
    batch_time, committed_attempt, last_id, new_attempt, read_batches, run_available,
)

LANDED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("import_id", T.LongType()), T.StructField("entity", T.StringType()),
    T.StructField("account", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("response_json", T.StringType()),
])

TOKEN_ROW_SCHEMA = T.StructType([
    T.StructField("token_id", T.LongType()), T.StructField("account", T.StringType()),
    T.StructField("token", T.StringType()), T.StructField("used_flg", T.StringType()),
    T.StructField("crtd_dt", T.TimestampNTZType()), T.StructField("crtd_by", T.StringType()),
    T.StructField("response_id", T.LongType()),
])


def stream_land(fetch_stream: DataFrame, raw_log: DataFrame, out_dir: str,
                checkpoint: str) -> DataFrame:
    """Land each recorded response once: copies of a (request_id, attempt) are dropped
    by streaming de-duplication (its keys are kept in the checkpoint's state), and each
    batch appends its rows with import ids after every id landed before."""
    spark = raw_log.sparkSession
    landed = f"{out_dir}/raw_log"
    base = next_id(raw_log, "import_id")

    def land(batch: DataFrame, batch_id: int) -> None:
        if committed_attempt(spark, landed, batch_id, "/rows") is not None:
            return
        dest = new_attempt(landed, batch_id)
        top = last_id(spark, landed, LANDED_SCHEMA, "import_id", "/rows", batch_id)
        start = base if top is None else max(base, top + 1)
        numbered = assign_ids(batch, "import_id", start, ["fetched_at", "request_id", "attempt"])
        rows = numbered.select(
            "request_id", "attempt", "import_id", "entity", "account", "page", "status",
            load_time(batch_time()).alias("created_at"),
            decode_body(F.col("body")).alias("response_json"), "body")
        (rows.where(F.col("response_json").isNull())
         .select("request_id", "attempt", "import_id",
                 F.when(F.col("body").isNull(), "null_body").otherwise("invalid_utf8").alias("reason"))
         .write.parquet(f"{dest}/quarantine"))
        rows.drop("body").write.parquet(f"{dest}/rows")

    once = fetch_stream.dropDuplicates(["request_id", "attempt"])
    run_available(once.writeStream.foreachBatch(land), checkpoint)
    return read_batches(spark, landed, LANDED_SCHEMA, "/rows")


def stream_tokens(response_stream: DataFrame, log: DataFrame, actor: str, out_dir: str,
                  checkpoint: str) -> DataFrame:
    """Extract and append each token reply as it arrives; over-long tokens go to
    quarantine. Ids continue after every id stored before the batch."""
    spark = log.sparkSession
    appended = f"{out_dir}/token_log"
    base = next_id(log, "token_id")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        if committed_attempt(spark, appended, batch_id, "/rows") is not None:
            return
        dest = new_attempt(appended, batch_id)
        top = last_id(spark, appended, TOKEN_ROW_SCHEMA, "token_id", "/rows", batch_id)
        start = base if top is None else max(base, top + 1)
        rows, too_long = token_rows(batch, start, batch_time(), actor, keep=("response_id",))
        too_long.write.parquet(f"{dest}/quarantine")
        rows.write.parquet(f"{dest}/rows")

    run_available(response_stream.writeStream.foreachBatch(ingest), checkpoint)
    return read_batches(spark, appended, TOKEN_ROW_SCHEMA, "/rows")
