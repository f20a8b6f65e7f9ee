"""Which fields the API delivers, of what type, and what staging loses of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesync.functions.json import plain_number, variant_text
from pagesync.operators.explode import documents
from pagesync.operators.flatten import SINGLE_MATCH_FIELDS, number_id
from pagesync.spec import SPECS

# Counted columns by the JSON type of a value; any other type is a kind of number.
TYPES = {"texts": "STRING", "booleans": "BOOLEAN", "objects": "OBJECT", "arrays": "ARRAY", "nulls": "VOID"}


def field_profile(raw: DataFrame) -> DataFrame:
    """Per entity and top-level field: whether staging reads it, how many documents have it, their
    number by JSON type, and `lost`, those whose value is neither null nor empty and yet reaches no
    staging column. Fields that staging reads are listed even if no document has them."""
    listed = [(s.entity, s.path(f), f in SINGLE_MATCH_FIELDS, f == "id" and s.id_is_number)
              for s in SPECS.values() for f in s.fields]
    fields = raw.sparkSession.createDataFrame(listed, "entity string, field string, single boolean, numeric boolean")
    values = documents(raw.where(F.col("entity").isin(list(SPECS)))).select(
        "entity", F.explode(F.try_variant_get("doc", "$", "map<string,variant>")).alias("field", "value"))
    value = F.col("value")
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    items = F.try_variant_get(value, "$", "array<variant>")
    text = variant_text(value)
    found = values.select(
        "entity", "field", F.when(value.isNull() | F.is_variant_null(value), "VOID").otherwise(kind).alias("kind"),
        (F.size(items) == 0).alias("no_items"), (F.try_variant_get(value, "$", "string") == "").alias("no_text"),
        text.alias("text"), number_id(plain_number(text, value)).alias("number"),
        F.when(items.isNull(), text).when(F.size(items) == 1, variant_text(F.get(items, 0))).alias("only"))
    staged = F.when(F.col("numeric"), F.col("number")).when(F.col("single"), F.col("only")).otherwise(F.col("text"))
    empty = (F.col("kind") == "VOID") | ((F.col("kind") == "ARRAY") & F.col("no_items")) | (
        (F.col("kind") == "STRING") & F.col("no_text"))
    known = F.col("single").isNotNull()
    joined = found.join(F.broadcast(fields), ["entity", "field"], "left").withColumn(
        "lost", ~empty & (~known | staged.isNull()))
    counts = joined.groupBy("entity", "field").agg(
        F.count(F.lit(1)).alias("documents"), *[F.count_if(F.col("kind") == t).alias(name) for name, t in TYPES.items()],
        F.count_if(~F.col("kind").isin(list(TYPES.values()))).alias("numbers"), F.count_if("lost").alias("lost"))
    names = ["documents", "texts", "numbers", "booleans", "objects", "arrays", "nulls", "lost"]
    return counts.join(fields, ["entity", "field"], "full").select(
        "entity", "field", known.alias("staged"), *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])
