"""One list of business partners from all invoices and expenses.

Documents name a company by its registration number, its VAT number and the id that the account gave
it. Any of these marks may be missing or change, so two documents name the same partner if a chain of
documents with common marks leads from one to the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesync.plans.debts import newest_documents
from pagesync.sources.tables import write_and_read
from pagesync.spec import INVOICES

FIELDS = ["import_id", "pos", "client_registration_no", "supplier_registration_no", "client_vat_no", "supplier_vat_no",
          "client_name", "supplier_name", "subject_id"]


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """node, root: the smallest node that each node of `edges` (`node`, `other`) is connected with.

    Every round links the neighbours of each node with the smallest of them, first the greater ones
    and then the smaller ones, until all hang on the root. That takes about as many rounds as the
    logarithm of the longest chain, and no node's neighbours are gathered in one row."""
    links = write_and_read(edges.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("root")).distinct(), f"{folder}/links-0")
    size = None
    for number in range(1, 100):
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("_least"))
        greater = both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("_least").alias("root")).distinct()
        greater = write_and_read(greater, f"{folder}/greater-{number}")
        least = greater.groupBy("node").agg(F.min("root").alias("_least"))
        smaller = greater.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("_least").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("_least").alias("root")))).alias("_link"))
        links = write_and_read(smaller.select("_link.*").where("node != root").distinct(), f"{folder}/links-{number}")
        # Links neither appear nor change once every node hangs on its root.
        before, size = size, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if size == before:
            return links
    raise RuntimeError("links did not settle")


def business_partners(raw: DataFrame, folder: str) -> DataFrame:
    """One row per partner: where it first occurs, its registration and VAT numbers and names, how many
    accounts deal with it, and its current invoices and expenses. Documents without any mark are
    partners of their own; equal names alone link nothing."""
    sold = F.col("entity") == INVOICES.entity

    def of_partner(name):
        return F.when(sold, F.col(f"client_{name}")).otherwise(F.col(f"supplier_{name}")).alias(name)
    named = newest_documents(raw, FIELDS).select(
        "entity", "account", "import_id", "pos", "subject_id", *map(of_partner, ["registration_no", "vat_no", "name"]))
    marks = F.array_compact(F.array(
        F.concat(F.lit("registration "), "registration_no"), F.concat(F.lit("vat "), "vat_no"),
        F.when(F.col("subject_id").isNotNull(), F.to_json(F.array("account", "subject_id")))))
    rows = write_and_read(named.withColumn("marks", marks), f"{folder}/documents")
    edges = rows.select("marks").distinct().select(F.get("marks", F.lit(0)).alias("node"), F.explode("marks").alias("other"))
    roots = connected(edges, folder)
    # A mark without a root is one itself, and a document without marks its own.
    first = rows.withColumn("node", F.get("marks", F.lit(0))).join(roots, "node", "left")
    partner = F.struct(F.coalesce("root", "node").alias("mark"), F.when(F.col("node").isNull(), F.struct("import_id", "pos")))

    def values(name):
        return F.array_sort(F.collect_set(name))
    return first.groupBy(partner.alias("_partner")).agg(
        F.min(F.struct("import_id", "pos")).alias("_first"), values("registration_no").alias("registration_nos"),
        values("vat_no").alias("vat_nos"), values("name").alias("names"), F.count_distinct("account").alias("accounts"),
        F.count_if(sold).alias("invoices"), F.count_if(~sold).alias("expenses")).select(
        F.col("_first.import_id").alias("first_import_id"), F.col("_first.pos").alias("first_pos"),
        "registration_nos", "vat_nos", "names", "accounts", "invoices", "expenses")
