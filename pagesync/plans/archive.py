"""Split the raw log into pages that a rebuild still needs and superseded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.functions.casts import to_number
from pagesync.plans.reports import lacks_name
from pagesync.plans.sync import stage_all
from pagesync.sources.landing import read_raw
from pagesync.sources.tables import write_and_read, write_table
from pagesync.spec import SPECS


def needed_pages(raw: DataFrame, folder: str) -> DataFrame:
    """import_id of pages to keep: rejected ones, and those with the last accepted version of some
    document. Documents with a NULL key part stand for themselves, so each keeps its page.

    The bodies are parsed once; what is needed of them is stored in `folder`."""
    keyed = write_and_read(
        stage_all(raw, rejects=True).select(
            "entity", "import_id", "pos", "reason", (F.size("reasons") == 0).alias("accepted"),
            to_number(F.col("id")).alias("id_source"),
            F.when(F.col("entity").isin([s.entity for s in SPECS.values() if "your_name" in s.key]),
                   F.col("your_name")).alias("your_name")), f"{folder}/documents")
    whole = F.col("id_source").isNotNull() & ~lacks_name()
    accepted = keyed.where("accepted")
    last = (accepted.where(whole).groupBy("entity", "id_source", "your_name")
            .agg(F.max(F.struct("import_id", "pos")).alias("_last")).select("_last.import_id"))
    others = accepted.where(~whole).select("import_id").unionByName(keyed.where("reason is not null").select("import_id"))
    return last.unionByName(others).distinct()


def split_raw_log(raw: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(pages still needed, superseded pages), both as written under `folder`/pages, unchanged.

    One job writes both parts, so every page is in exactly one of them. They are not cut into a folder
    for each run: the number of files follows the bytes, and Spark lists all files in its driver."""
    known = [s.entity for s in SPECS.values()]
    needed = write_and_read(needed_pages(raw, folder).withColumn("_needed", F.lit(True)), f"{folder}/needed")
    marked = raw.join(needed, "import_id", "left").withColumn(
        "superseded", F.col("_needed").isNull() & F.coalesce(F.col("entity").isin(known), F.lit(False))).drop("_needed")
    write_table(marked.hint("rebalance", "superseded", "entity", "run_id"), f"{folder}/pages",
                partition_by=["superseded", "entity"])
    return read_part(raw.sparkSession, folder, False), read_part(raw.sparkSession, folder, True)


def read_part(spark, folder: str, superseded: bool) -> DataFrame:
    """One part of a raw log that `split_raw_log` wrote."""
    everything = read_raw(spark, f"{folder}/pages", T.StructField("superseded", T.BooleanType()))
    return everything.where(F.col("superseded") == superseded).drop("superseded")
