"""What the targets do not keep: every state an invoice had, and numbers missing from a series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesync.operators.sequence import with_place, with_previous
from pagesync.plans.reports import changed_landings, feed_rows
from pagesync.plans.sync import entity_pages
from pagesync.spec import INVOICES


def invoice_history(raw: DataFrame) -> DataFrame:
    """One row per state of an invoice, in landing order: its typed values, `version` counted from 1,
    and the time from which and until which it was current (until NULL for the last).

    A state begins with the landing of its page, and ends where the next one begins, even if late
    pages make that an earlier time. Invoices with a NULL key part have no history."""
    pages = entity_pages(raw, INVOICES)
    values = [c for c in INVOICES.typed_columns if c not in INVOICES.key]
    states = (changed_landings(feed_rows(pages)).select(*INVOICES.key, "import_id", "pos", *values)
              .join(pages.select("import_id", F.col("created_at").alias("valid_from")), "import_id"))
    placed = with_place(states, INVOICES.key, ["import_id", "pos"], ["valid_from"])
    return placed.select("id_source", "your_name", F.col("_place").alias("version"), *values, "valid_from",
                         F.col("_next_valid_from").alias("valid_to"))


def number_gaps(target: DataFrame) -> DataFrame:
    """Stretches of numbers that are missing between two invoices of an issuer's series.

    The digits at the end of `num` are the number, the text before them names the series. Numbers of
    more than 18 digits are left out. A series may span many tasks: each number is compared with
    the one before it."""
    digits = F.regexp_extract("num", r"[0-9]+\z", 0)
    numbers = target.select("your_name", "num", digits.alias("digits")).where(F.length("digits").between(1, 18)).select(
        "your_name", F.expr("left(num, length(num) - length(digits))").alias("series"),
        F.col("digits").cast("long").alias("number")).distinct()
    pairs = with_previous(numbers, ["your_name", "series"], ["number"], ["number"])
    return pairs.where("_has_prev and number > _prev_number + 1").select(
        "your_name", "series", (F.col("_prev_number") + 1).alias("first_missing"),
        (F.col("number") - 1).alias("last_missing"), (F.col("number") - F.col("_prev_number") - 1).alias("missing"))
