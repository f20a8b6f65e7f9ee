"""Repair and hand-over: one target row per invoice, and the data of closed accounts moved out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesync.plans.reports import typed_of_all
from pagesync.sources.tables import read_table, write_and_read
from pagesync.spec import INVOICES

# Tables whose rows name their account.
ACCOUNT_TABLES = ["api_accounts", "token_responses", "token_log", "page_fetches", "raw_pages"]


def mark_repeated_invoices(target: DataFrame) -> DataFrame:
    """The invoice target with `kept_id`, the invoice_id of the row to keep for each row's invoice.

    Rows with the same id_source are one invoice, whatever their issuer is called; without an id,
    rows are one invoice if all their business values agree. A row with an issuer name is kept before
    one without, which no later sync can match, and then the one updated last."""
    values = [c for c in INVOICES.typed_columns if c != "id_source"]
    # A struct, so that rows with NULLs in the same places meet in the join as well.
    keyed = target.withColumn("_invoice", F.struct("id_source", F.when(F.col("id_source").isNull(), F.struct(*values))))
    best = F.max(F.struct(F.col("your_name").isNotNull().alias("named"), "upd_dt", "invoice_id"))
    kept = keyed.groupBy("_invoice").agg(best.alias("_best")).select("_invoice", F.col("_best.invoice_id").alias("kept_id"))
    return keyed.join(kept, "_invoice").drop("_invoice")


def move_out_closed_accounts(spark, folder: str, out: str) -> DataFrame:
    """Split every table of a deployment folder by whether its account is closed: `out`/moved gets the
    rows of closed accounts, `out`/kept all others, both laid out like `folder`. Returns the number
    of rows per table (`moved`, `kept`).

    An account is closed if all its rows in `api_accounts` have the flag N. A target row moves if
    only pages of closed accounts hold its document. Rows without an account or id stay."""
    accounts = read_table(spark, folder, "api_accounts")
    closed = write_and_read(
        accounts.where("account is not null").groupBy("account").agg(F.every(F.expr("active_flg <=> 'N'")).alias("closed"))
        .where("closed"), f"{out}/closed_accounts")
    documents = typed_of_all(read_table(spark, folder, "raw_pages")).where("id_source is not null")
    owned = write_and_read(
        documents.join(closed, "account", "left").groupBy("entity", "id_source")
        .agg(F.every(F.coalesce("closed", F.lit(False))).alias("closed")).where("closed"), f"{out}/closed_documents")

    by_table = {name: ("account", closed) for name in ACCOUNT_TABLES}
    by_table |= {name: ("id_source", owned.where(F.col("entity") == entity).drop("entity"))
                 for name, entity in (("invoice_target", "invoices"), ("expense_target", "expenses"))}
    counts = []
    for name, (key, leaving) in by_table.items():
        rows = read_table(spark, folder, name)
        parts = {"moved": rows.join(leaving, key, "left_semi"), "kept": rows.join(leaving, key, "left_anti")}
        stored = [write_and_read(part.select(*rows.columns), f"{out}/{where}/{name}.parquet").select(
            F.lit(name).alias("table_name"), F.lit(where).alias("part")) for where, part in parts.items()]
        counts += stored
    tables = spark.createDataFrame([(name,) for name in by_table], "table_name string")
    found = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.count_if(F.col("part") == "moved").alias("moved"), F.count_if(F.col("part") == "kept").alias("kept"))
    return tables.join(found, "table_name", "left").fillna(0, ["moved", "kept"])
