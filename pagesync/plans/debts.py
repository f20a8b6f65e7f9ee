"""What clients bought and owe and what is owed to suppliers, from the newest state of every document."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesync.functions.casts import to_amount, to_day, to_number
from pagesync.operators.explode import where_computed
from pagesync.functions.json import json_scalar, plain_number, variant_text
from pagesync.plans.sync import entity_pages, stage_all
from pagesync.spec import AMOUNT_TYPE, INVOICES

# Expenses in these states are still to be paid.
UNPAID = ["open", "overdue"]


def newest_documents(raw: DataFrame, fields: list[str], values: dict[str, Column] | None = None) -> DataFrame:
    """Listed staged fields of the accepted document landed last, per entity, account and id. `fields`
    may also name columns of `values`, which are computed from the parsed document `doc`.

    A renamed issuer's invoice counts once here, unlike in the target, whose key has the name."""
    staged = (where_computed(stage_all(raw, fields, values=values), F.size("reasons") == 0)
              .withColumn("id_source", to_number(F.col("id"))).where(F.col("id_source").isNotNull()))
    last = staged.groupBy("entity", "account", "id_source").agg(
        F.max_by(F.struct(*fields), F.struct("import_id", "pos")).alias("_last"))
    return last.select("entity", "account", "_last.*")


def receivables_aging(raw: DataFrame, day: dt.date) -> DataFrame:
    """Unpaid invoices per account, client and how long they are overdue on `day`. Negative
    amounts (credit notes) reduce the sum; a due date that is no date counts as none."""
    invoices = newest_documents(entity_pages(raw, INVOICES),
                                ["client_registration_no", "remaining_native_amount", "due_on"])
    late = F.date_diff(F.lit(day), to_day(F.col("due_on")))
    bucket = (F.when(late.isNull(), "undated").when(late <= 0, "not_due").when(late <= 30, "1-30")
              .when(late <= 60, "31-60").when(late <= 90, "61-90").otherwise("over_90"))
    open_ = invoices.select("account", F.col("client_registration_no").alias("client_ic"), bucket.alias("bucket"),
                            to_amount(F.col("remaining_native_amount")).alias("amount")).where("amount != 0")
    return open_.groupBy("account", "client_ic", "bucket").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast(AMOUNT_TYPE).alias("remaining"))


def mutual_debts(raw: DataFrame) -> DataFrame:
    """Companies, by registration number, that owe an account money and are owed money by it,
    with what both sides can set off. Debts of different accounts are kept apart."""
    docs = newest_documents(raw, ["client_registration_no", "supplier_registration_no", "status",
                                  "remaining_native_amount", "native_total"])
    sold = F.col("entity") == INVOICES.entity
    sums = docs.groupBy(
        "account", F.when(sold, F.col("client_registration_no")).otherwise(F.col("supplier_registration_no"))
        .alias("registration_no")).agg(
        F.sum(F.when(sold, to_amount(F.col("remaining_native_amount")))).cast(AMOUNT_TYPE).alias("receivable"),
        F.sum(F.when(~sold & F.col("status").isin(UNPAID), to_amount(F.col("native_total"))))
        .cast(AMOUNT_TYPE).alias("payable"))
    return (sums.where("registration_no is not null and receivable > 0 and payable > 0")
            .withColumn("set_off", F.least("receivable", "payable")))


def invoice_lines(raw: DataFrame) -> DataFrame:
    """The line items of every current invoice: one row per element of its `lines`, with its place.

    An invoice is current in the version its account landed last, whatever issuer name it has. Equal
    lines are all kept; an element that is no object has only NULLs."""
    lines = F.try_variant_get("doc", "$.lines", "array<variant>")
    newest = newest_documents(entity_pages(raw, INVOICES), ["import_id", "pos", "id_source", "your_name", "lines"],
                              values={"lines": lines})
    items = newest.select("import_id", "pos", F.posexplode("lines").alias("line", "_item"),
                          "account", "id_source", "your_name")

    def number(name):
        value = F.variant_get("_item", f"$.{name}", "variant")
        return to_amount(plain_number(variant_text(value), value)).alias(name)

    return items.select("import_id", "pos", "line", "account", "id_source", "your_name",
                        json_scalar(F.col("_item"), "$.name").alias("name"), number("quantity"),
                        json_scalar(F.col("_item"), "$.unit_name").alias("unit_name"),
                        number("unit_price"), number("vat_rate"))


def payment_forecast(raw: DataFrame) -> DataFrame:
    """When each unpaid invoice can be expected to be paid: its due date and the delay usual for its
    client, the median over the client's settled invoices, or over the account's if it has none.

    Delays are whole days, negative if paid early; of an even number the lower middle one counts."""
    invoices = newest_documents(entity_pages(raw, INVOICES), [
        "id_source", "client_registration_no", "remaining_native_amount", "due_on", "paid_on"]).select(
        "account", "id_source", F.col("client_registration_no").alias("client_ic"),
        to_amount(F.col("remaining_native_amount")).alias("remaining"), to_day(F.col("due_on")).alias("due_on"),
        F.date_diff(to_day(F.col("paid_on")), to_day(F.col("due_on"))).alias("delay"))
    settled = invoices.where("remaining = 0 and delay is not null")
    median = F.expr("percentile_disc(0.5) within group (order by delay)").cast("int")
    of_client = settled.where("client_ic is not null").groupBy("account", "client_ic").agg(median.alias("_of_client"))
    of_account = settled.groupBy("account").agg(median.alias("_of_account"))
    unpaid = (invoices.where("remaining != 0").join(of_client, ["account", "client_ic"], "left")
              .join(of_account, "account", "left").withColumn("usual_delay", F.coalesce("_of_client", "_of_account")))
    return unpaid.select("account", "id_source", "client_ic", "remaining", "due_on", "usual_delay",
                         F.date_add("due_on", F.col("usual_delay")).alias("expected_on"))


def vat_by_month(raw: DataFrame) -> DataFrame:
    """VAT charged on invoices, VAT paid on expenses and their balance, per account and month of
    taxable fulfilment. Proforma and cancelled invoices charge none. Documents without both amounts
    add nothing and are counted as `incomplete`."""
    docs = newest_documents(raw, ["document_type", "status", "native_total", "native_subtotal", "taxable_fulfillment_due"])
    sold = F.col("entity") == INVOICES.entity
    void = sold & (F.col("document_type").eqNullSafe("proforma") | F.col("status").eqNullSafe("cancelled"))
    vat = to_amount(F.col("native_total")) - to_amount(F.col("native_subtotal"))
    charged = docs.where(~void).select(
        "account", F.trunc(to_day(F.col("taxable_fulfillment_due")), "month").alias("month"), sold.alias("sold"),
        vat.cast(AMOUNT_TYPE).alias("vat"))

    def total(side):
        return F.coalesce(F.sum(F.when(side, F.col("vat"))), F.lit(0)).cast(AMOUNT_TYPE)
    return charged.groupBy("account", "month").agg(
        total(F.col("sold")).alias("output_vat"), total(~F.col("sold")).alias("input_vat"),
        F.count_if(F.col("vat").isNull()).alias("incomplete")).select(
        "account", "month", "output_vat", "input_vat",
        (F.col("output_vat") - F.col("input_vat")).cast(AMOUNT_TYPE).alias("balance"), "incomplete")
