"""Flatten variant documents into the all-text staging layout of an entity spec."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesync.functions.json import guard_text, json_single_match, plain_number
from pagesync.spec import STAGED_MAX_BYTES, EntitySpec

# Fields read as a single value out of a JSON array.
SINGLE_MATCH_FIELDS = {"tags"}
# Fields whose text is cast to a number later.
NUMBER_FIELDS = {"id", "variable_symbol", "subtotal"}
# Amounts that only reports read. Staging leaves their spelling as it is, which keeps the code that
# Spark generates for a row of all fields within its size limit.
REPORTED_AMOUNTS = {"native_subtotal", "native_total", "remaining_native_amount"}


STRUCT_COLUMN = "_st"


def _wanted(spec: EntitySpec, fields: list[str] | None) -> list[str]:
    return [f for f in spec.fields if fields is None or f in fields]


def with_text_struct(df: DataFrame, spec: EntitySpec, fields: list[str] | None = None,
                     doc: str = "doc") -> DataFrame:
    """Add the document cast once to a struct of strings, in its own column.

    Being its own column keeps the cast from being repeated inside every field that
    reads it; a non-object element casts to NULL, so all its fields stage as NULL.
    """
    wanted = _wanted(spec, fields)
    keys = sorted({spec.path(f) for f in wanted if f not in SINGLE_MATCH_FIELDS})
    struct_type = "struct<" + ",".join(f"`{k}`:string" for k in keys) + ">"
    arrays = [F.try_variant_get(F.col(doc), f"$.{f}", "array<variant>").alias(f"_arr_{f}")
              for f in wanted if f in SINGLE_MATCH_FIELDS]
    return df.select("*", F.col(doc).try_cast(struct_type).alias(STRUCT_COLUMN), *arrays)


def number_id(c: Column) -> Column:
    """An id read as a number: integer text becomes its decimal text, anything else NULL."""
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("decimal(38,0)").cast("string"))


def staged_fields(doc: Column, spec: EntitySpec, fields: list[str] | None = None,
                  numbers: set[str] = frozenset(NUMBER_FIELDS)) -> list[Column]:
    """One staged text column per field of `spec` (or the listed subset), in spec order,
    over a DataFrame prepared by `with_text_struct`. JSON numbers in `numbers` stage as plain
    decimals even if written with an exponent.

    Only values that look like a container are looked up again in the document, to tell
    a JSON object from a string that starts with '{'.
    """
    wanted = _wanted(spec, fields)
    st = F.col(STRUCT_COLUMN)
    cols = []
    for f in wanted:
        if f in SINGLE_MATCH_FIELDS:
            c = json_single_match(doc, f, arr=F.col(f"_arr_{f}"))
        else:
            key = spec.path(f)
            value = F.variant_get(doc, f"$.{key}", "variant")
            c = guard_text(st.getField(key), value, STAGED_MAX_BYTES)
            if f in numbers:
                c = plain_number(c, value)
        if f == "id" and spec.id_is_number:
            c = number_id(c)
        cols.append(c.alias(f))
    return cols


def flatten_documents(docs: DataFrame, spec: EntitySpec, fields: list[str] | None = None,
                      keep: list[str] | tuple = ("import_id", "pos")) -> DataFrame:
    """Staging rows: the `keep` columns, then one text column per staged field."""
    return with_text_struct(docs, spec, fields).select(
        *keep, *staged_fields(F.col("doc"), spec, fields))
