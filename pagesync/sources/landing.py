"""Land recorded HTTP responses into the raw log, before any parsing.

The raw log keeps every body as received (decoded as UTF-8), so a sync can be replayed
or rebuilt from it. It is partitioned by entity and run_id, so a replay reads only the
runs it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.functions.audit import load_time
from pagesync.functions.text import decode_body
from pagesync.operators.ids import assign_ids
from pagesync.operators.merge import next_id
from pagesync.spec import RAW_LOG_SCHEMA

RAW_COLUMNS = ["import_id", "entity", "run_id", "account", "page", "status",
               "created_at", "response_json"]


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Per request: attempts, whether some attempt was delivered twice, and the final
    attempt's status, byte size and UTF-8 validity."""
    final = F.struct("status", F.octet_length("body").cast("bigint").alias("b"),
                     F.when(F.col("body").isNotNull(), F.is_valid_utf8(F.col("body").cast("string"))).alias("u"))
    g = fetches.groupBy("request_id").agg(
        F.min("account").alias("account"), F.min("entity").alias("entity"),
        F.min("page").alias("page"),
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.count(F.lit(1)).alias("_rows"),
        F.max_by(final, F.col("attempt")).alias("_final"),
    )
    return g.select("request_id", "account", "entity", "page", "attempts",
                    (F.col("_rows") > F.col("attempts")).alias("duplicated"),
                    F.col("_final.status").alias("final_status"),
                    F.col("_final.b").alias("final_bytes"),
                    F.col("_final.u").alias("final_utf8"))


def land_responses(fetches: DataFrame, raw_log: DataFrame, now: dt.datetime | str, path: str,
                   ) -> tuple[DataFrame, DataFrame]:
    """Append recorded page responses to the raw log at `path`; returns (the new rows as
    stored, encoding rejects).

    Copies of one (request_id, attempt) land once. import_id continues `raw_log`, the log as
    it is so far, in order of (fetched_at, request_id, attempt); each (entity, account) gets
    one new run_id, continuing the log in order of (entity, account). A NULL or non-UTF-8 body
    lands as NULL text, byte for byte nothing replaced, and is reported.

    Only the keys of the responses are numbered; the ids then join the bodies where these were
    de-duplicated, so that bodies move once to meet their ids and once to be written by run.
    """
    first_run = next_id(raw_log, "run_id")
    runs = assign_ids(fetches.select("entity", "account").distinct(), "run_id", first_run,
                      ["entity", "account"])
    # One column, so that copies with a NULL in their key meet as well.
    keyed = fetches.withColumn("key", F.struct("request_id", "attempt"))
    numbered = assign_ids(
        keyed.groupBy("key").agg(F.min("fetched_at").alias("fetched_at"),
                                 F.every(F.col("body").isNull()).alias("no_body")),
        "import_id", next_id(raw_log, "import_id"), ["fetched_at", "key"])
    rows = (keyed.select("key", "entity", "account", "page", "status", "body").dropDuplicates(["key"])
            .join(numbered.select("key", "import_id"), "key").join(runs, ["entity", "account"])
            .select("import_id", "entity", "run_id", "account", "page", "status",
                    load_time(now).alias("created_at"), decode_body(F.col("body")).alias("response_json")))
    append_raw(rows, path)
    landed = read_raw(fetches.sparkSession, path).where(F.col("run_id") >= first_run)
    rejects = landed.where(F.col("response_json").isNull()).join(numbered, "import_id").select(
        "import_id", "key.request_id", "key.attempt", "entity", "account", "page",
        F.when(F.col("no_body"), F.lit("null_body")).otherwise(F.lit("invalid_utf8")).alias("reason"))
    return landed, rejects


def append_raw(rows: DataFrame, path: str) -> None:
    """Append landed rows to the raw log at `path`, by run. A run too large for one task
    is written by several."""
    (rows.hint("rebalance", "entity", "run_id").write.mode("append")
     .partitionBy("entity", "run_id").parquet(path))


def read_raw(spark, path: str, *extra: T.StructField) -> DataFrame:
    """Read a raw log with its declared types (partition folders would otherwise give
    `run_id` the narrowest type that fits its values), and with `extra` columns."""
    schema = T.StructType([*RAW_LOG_SCHEMA, *extra])
    return spark.read.schema(schema).parquet(path).select(*RAW_COLUMNS, *[f.name for f in extra])


def scan_raw(spark, path: str, entity: str | None = None, import_ids=None) -> DataFrame:
    """Read landed pages back, by entity (a partition filter) and optionally by landing id:
    `import_ids` is a list or a one-column DataFrame of ids. Used for replays."""
    raw = read_raw(spark, path)
    if entity is not None:
        raw = raw.where(F.col("entity") == F.lit(entity))
    if import_ids is None:
        return raw
    if isinstance(import_ids, DataFrame):
        return raw.join(import_ids.select(F.col(import_ids.columns[0]).alias("import_id")),
                        "import_id", "left_semi")
    return raw.where(F.col("import_id").isin(list(import_ids)))


def partition_raw_log(raw: DataFrame, path: str) -> DataFrame:
    """Write the raw log anew at `path` (which must not exist yet), partitioned by entity
    and run_id, changing no row."""
    (raw.hint("rebalance", "entity", "run_id").write
     .partitionBy("entity", "run_id").parquet(path))
    return read_raw(raw.sparkSession, path)
