"""Split landed API pages into documents, and say why a page gives none.

A page is valid when its HTTP status is 2xx and its body parses as strict JSON (no key
repeated within an object) whose root is an array. Each body is parsed once, to VARIANT,
which keeps exact decimals and lets one bad element stay one bad element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_COLUMNS = ["import_id", "entity", "account", "run_id", "page", "status"]


# Follows a body inside one array, to show that the body was a single JSON value.
_END_OF_BODY = "end of body"


def json_root(body: Column) -> tuple[Column, Callable[[Column], Column]]:
    """How to read the root value of a JSON text strictly: the expression that parses it, to be
    made a column of its own so that a body is parsed once, and a function that takes the root
    (VARIANT, NULL if malformed) from that column.

    The parser ignores what follows a value, so the body is read as the first of two elements
    of an array; with any text after it, the marker is not the second and last."""
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_OF_BODY}"]')))

    def root(value: Column) -> Column:
        whole = F.try_variant_get(value, "$[1]", "string") == _END_OF_BODY
        return F.when(whole & F.try_variant_get(value, "$[2]", "variant").isNull(),
                      F.variant_get(value, "$[0]", "variant"))

    return parsed, root


def check_pages(raw: DataFrame, keep: tuple = (), non_array: str = "reject") -> DataFrame:
    """Raw-log rows with `reason` (NULL for a valid page) and `docs` (array<variant>).

    `non_array="wrap"` reads a valid JSON root that is not an array (an error object, say)
    as a one-element array instead of rejecting the page, as a plain `$[*]` path does.
    """
    keep = [c for c in keep if c not in PAGE_COLUMNS and c != "response_json"]
    value, root = json_root(F.col("response_json"))
    parsed = (raw.select(*PAGE_COLUMNS, *keep, "response_json", value.alias("_parsed"))
              .withColumn("_v", root(F.col("_parsed"))))
    docs = F.try_variant_get("_v", "$", "array<variant>")
    if non_array == "wrap":
        docs = F.coalesce(docs, F.array(F.col("_v")))
    body = F.col("response_json")
    status = F.col("status")
    reason = (
        F.when(status.isNull() | (status < 200) | (status > 299), F.lit("http_status"))
        .when(body.isNull() | body.rlike(r"^\s*$"), F.lit("empty_body"))
        .when(F.col("_v").isNull(), F.lit("malformed_json"))
        .when(docs.isNull(), F.lit("not_array"))
    )
    return parsed.select(*PAGE_COLUMNS, *keep, reason.alias("reason"),
                         F.when(reason.isNull(), docs).alias("docs"))


def page_rejects(raw: DataFrame) -> DataFrame:
    """One row per landed page that yields no documents, with the first reason that applies."""
    return (where_computed(check_pages(raw).drop("docs"), F.col("reason").isNotNull())
            .select("import_id", "entity", "account", "run_id", "page", "status", "reason"))


def documents(raw: DataFrame, non_array: str = "reject") -> DataFrame:
    """One row per array element of each valid page: page columns, `pos` and `doc` (variant)."""
    return (check_pages(raw, non_array=non_array)
            .select(*PAGE_COLUMNS, F.posexplode_outer("docs").alias("pos", "doc")).where("pos is not null"))


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of `df` that meet `condition`, which reads columns that are costly to compute.

    Spark moves an ordinary filter below the steps that compute its columns and repeats them
    there, so that every body would be parsed again for each field the condition reads. It does
    not move a filter on what a generator makes."""
    row = F.when(condition, F.array(F.struct(*df.columns)))
    return df.select(F.posexplode_outer(row).alias("_kept", "_row")).where("_kept is not null").select("_row.*")


def pages_and_documents(raw: DataFrame) -> DataFrame:
    """Documents and pages without any in one pass over the raw log.

    Document rows have `pos` set and `reason` NULL. A rejected page is one row with its `reason`
    and NULL `pos`; a valid empty page is one row with neither."""
    return check_pages(raw).select(*PAGE_COLUMNS, "reason", F.posexplode_outer("docs").alias("pos", "doc"))


def explode_documents(raw: DataFrame) -> DataFrame:
    """Documents as JSON text: import_id, entity, account, run_id, pos, document."""
    return documents(raw).select("import_id", "entity", "account", "run_id", "pos",
                                 F.to_json("doc").alias("document"))
