"""Reading scalar text out of a parsed JSON document (a VARIANT column).

A staged value is text: a JSON string as it is, a number as its decimal text, a boolean as
'true' or 'false'. A missing key, JSON null, an empty string, an object, an array, or text
wider than the staging width reads as NULL rather than failing the document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagesync.spec import STAGED_MAX_BYTES


def _is_container(v: Column) -> Column:
    return F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)")


def guard_text(text: Column, v: Column, max_bytes: int = STAGED_MAX_BYTES) -> Column:
    """Apply the staging rules to `text`, the string cast of the variant value `v`.

    Only values that start like a container pay for a type lookup, so the common case
    stays a plain string comparison.
    """
    return (
        F.when(text.isNull() | (text == F.lit("")), F.lit(None))
        .when(F.octet_length(text) > max_bytes, F.lit(None))
        .when((text.startswith("{") | text.startswith("[")) & _is_container(v), F.lit(None))
        .otherwise(text)
    )


def plain_number(text: Column, v: Column) -> Column:
    """`text`, but a JSON number that was written with an exponent as plain decimal text. Such
    numbers are read as doubles; only text with a decimal point pays for the type lookup."""
    exact = F.call_function("format_number", F.try_variant_get(v, "$", "decimal(38,10)"), F.lit("0.##########"))
    double = text.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z") & (F.schema_of_variant(v) == "DOUBLE")
    return F.when(double, F.coalesce(exact, text)).otherwise(text)


def variant_text(v: Column, max_bytes: int = STAGED_MAX_BYTES) -> Column:
    """Staged text of one variant value."""
    return guard_text(F.try_variant_get(v, "$", "string"), v, max_bytes)


def json_scalar(doc: Column, path: str, max_bytes: int = STAGED_MAX_BYTES) -> Column:
    """Staged text at a JSON path of a variant document, e.g. `json_scalar(doc, "$.number")`."""
    return variant_text(F.variant_get(doc, path, "variant"), max_bytes)


def json_single_match(doc: Column, key: str, multi: str = "null",
                      max_bytes: int = STAGED_MAX_BYTES, arr: Column | None = None) -> Column:
    """Staged text of a wildcard read `$.key[*]` into one scalar column.

    An array of exactly one element gives that element; a bare scalar gives itself; an
    empty array, NULL, or two or more elements give NULL. With `multi="join"` several
    scalar elements are kept, comma-separated, instead of being lost. `arr` may pass the
    value already read as `array<variant>`, so that it is read once.
    """
    if arr is None:
        arr = F.try_variant_get(doc, f"$.{key}", "array<variant>")
    bare = json_scalar(doc, f"$.{key}", max_bytes)
    one = variant_text(F.get(arr, 0), max_bytes)
    if multi == "join":
        several = F.array_join(F.transform(arr, lambda e: variant_text(e, max_bytes)), ",")
        several = F.when(F.octet_length(several) <= max_bytes, several)
    else:
        several = F.lit(None).cast("string")
    return (
        F.when(arr.isNull(), bare)
        .when(F.size(arr) == 1, one)
        .when(F.size(arr) >= 2, several)
        .otherwise(F.lit(None))
    )


def tag_count_class(doc: Column, key: str = "tags") -> Column:
    """'none', 'one' or 'many': how many tags a document carries, before flattening."""
    arr = F.try_variant_get(doc, f"$.{key}", "array<variant>")
    v = F.variant_get(doc, f"$.{key}", "variant")
    is_obj = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    bare_scalar = v.isNotNull() & ~F.is_variant_null(v) & ~_is_container(v)
    return (
        F.when(~is_obj, F.lit("none"))
        .when(arr.isNotNull() & (F.size(arr) >= 2), F.lit("many"))
        .when(arr.isNotNull() & (F.size(arr) == 1), F.lit("one"))
        .when(arr.isNull() & bare_scalar, F.lit("one"))
        .otherwise(F.lit("none"))
    )
