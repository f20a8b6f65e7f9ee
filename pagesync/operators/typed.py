"""Cast accepted staged documents to the typed merge source of an entity spec."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesync.functions.casts import to_amount, to_day, to_number
from pagesync.spec import SPECS, EntitySpec

_CASTS = {"id_source": to_number, "variable_symbol": to_number,
          "subtotal": to_amount, "issued_on": to_day}


def typed_columns(spec: EntitySpec):
    source = {typed: staged for staged, typed in spec.renames.items()}
    out = []
    for c in spec.typed_columns:
        staged = F.col(source.get(c, c))
        out.append(_CASTS.get(c, lambda x: x)(staged).alias(c))
    return out


def type_all_documents(staged: DataFrame, keep: list[str] | tuple) -> DataFrame:
    """Documents of all entities in one layout: the typed columns of every entity, NULL where
    a document's own entity has none."""
    out = {}
    for spec in SPECS.values():
        for name, column in zip(spec.typed_columns, typed_columns(spec)):
            owners = [s.entity for s in SPECS.values() if name in s.typed_columns]
            out[name] = F.when(F.col("entity").isin(owners), column).alias(name)
    return staged.select(*keep, *out.values())


def type_documents(staged: DataFrame, spec: EntitySpec,
                   keep: list[str] | tuple = ("import_id", "pos")) -> DataFrame:
    """import_id, pos and the typed columns: ids and payment references as decimal(38,0)
    (leading zeros drop), subtotal as decimal(38,10), issued_on as a date; text unchanged."""
    return staged.select(*keep, *typed_columns(spec))
