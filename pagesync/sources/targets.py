"""Typed targets: empty tables of the right schema and clustered rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesync.sources.tables import write_and_read
from pagesync.spec import (
    EXPENSES, INVOICES, RAW_LOG_SCHEMA, TOKEN_LOG_SCHEMA, EntitySpec, staging_schema, target_schema,
)
from pagesync.streaming.batches import mark_complete, newest_batch, next_attempt

TABLE_SCHEMAS = {
    "token_log": TOKEN_LOG_SCHEMA,
    "raw_log": RAW_LOG_SCHEMA,
    "invoice_staging": staging_schema(INVOICES),
    "expense_staging": staging_schema(EXPENSES),
    "invoice_target": target_schema(INVOICES),
    "expense_target": target_schema(EXPENSES),
}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty table of one of the six fixed layouts (see `TABLE_SCHEMAS`)."""
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def replace_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Load tables in place of everything that the tables under `root` held; returns them read back.

    Readers (`read_replaced`) get the new load once all its tables are written, so they never see
    half of it, and a load that fails leaves the one before readable."""
    spark = next(iter(tables.values())).sparkSession
    load = next_attempt(spark, root)
    written = {name: write_and_read(df, f"{load}/{name}") for name, df in tables.items()}
    mark_complete(spark, load)
    return written


def read_replaced(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` of the newest complete load under `root`."""
    newest = newest_batch(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no complete load under {root}")
    return spark.read.parquet(f"{newest[1]}/{name}")


def empty_target(spark: SparkSession, spec: EntitySpec) -> DataFrame:
    """An empty target of `spec`, so that a first load is an ordinary merge."""
    return spark.createDataFrame([], target_schema(spec))


def write_clustered(target: DataFrame, path: str, range_by: list[str], sort_by: list[str],
                    num_partitions: int | None = None) -> DataFrame:
    """Write a target anew at `path` (which must not exist yet), range-clustered by
    `range_by` and sorted within files by `sort_by`, changing no row; return it read back.

    Files then cover narrow `range_by` ranges and Parquet min/max statistics skip the rest
    on a range filter. The sort keys also enter the range split, so one very common value
    is spread over several files instead of one. Not partitioned by `range_by`: the
    column can change on update, and a moved row would leave its old copy behind.
    """
    spark = target.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (target.repartitionByRange(n, *range_by, *sort_by).sortWithinPartitions(*sort_by)
     .write.parquet(path))
    return spark.read.parquet(path).select(*target.columns)
