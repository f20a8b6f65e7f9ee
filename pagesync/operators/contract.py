"""Check staged documents against the target's types and widths.

A document failing a check is quarantined with every reason instead of stopping the run;
NULL values never fail. Reasons are short codes, sorted, each at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesync.functions.casts import is_calendar_date, is_decimal_text, is_integer_text
from pagesync.spec import EntitySpec

# Columns a contract check reads, beyond the width-checked ones.
CHECKED_COLUMNS = ["id", "variable_symbol", "subtotal", "issued_on"]


def contract_reasons(spec: EntitySpec) -> Column:
    """Sorted array of failure codes of one staged document (empty when it passes)."""
    def fail(cond: Column, code: str) -> Column:
        return F.when(cond, F.lit(code))

    checks = []
    if spec.check_id:
        checks.append(fail(F.col("id").isNotNull() & ~is_integer_text(F.col("id")), "id"))
    vs, st, day = F.col("variable_symbol"), F.col("subtotal"), F.col("issued_on")
    checks.append(fail(vs.isNotNull() & ~is_integer_text(vs), "variable_symbol"))
    checks.append(fail(st.isNotNull() & ~is_decimal_text(st), "subtotal"))
    checks.append(fail(day.isNotNull() & ~is_calendar_date(day), "issued_on"))
    for column, width in spec.widths.items():
        checks.append(fail(F.octet_length(F.col(column)) > width, spec.width_codes[column]))
    return F.array_sort(F.array_compact(F.array(*checks)))


def checked_fields(spec: EntitySpec) -> list[str]:
    """Staged fields needed to check and type documents of `spec`."""
    needed = set(CHECKED_COLUMNS) | set(spec.widths) | set(spec.typed_text)
    return [f for f in spec.fields if f in needed]


def with_reasons(staged: DataFrame, spec: EntitySpec) -> DataFrame:
    return staged.withColumn("reasons", contract_reasons(spec))


def contract_rejects(staged: DataFrame, spec: EntitySpec) -> DataFrame:
    """Staged documents failing a check: import_id, pos, id (staged text), reasons."""
    return (with_reasons(staged, spec).where(F.size("reasons") > 0)
            .select("import_id", "pos", "id", "reasons"))


def accepted(staged: DataFrame, spec: EntitySpec) -> DataFrame:
    """Staged documents passing every check."""
    return with_reasons(staged, spec).where(F.size("reasons") == 0).drop("reasons")


def enforce_contract(staged: DataFrame, spec: EntitySpec, on_error: str = "quarantine"
                     ) -> tuple[DataFrame, DataFrame]:
    """(accepted documents, rejects with reasons).

    With `on_error="fail"` the accepted side raises as soon as a failing document is
    read, naming its page, position and reasons, so a strict run stops instead of
    quarantining.
    """
    checked = with_reasons(staged, spec)
    rejects = (checked.where(F.size("reasons") > 0)
               .select("import_id", "pos", "id", "reasons"))
    ok = F.size("reasons") == 0
    if on_error == "fail":
        message = F.concat(F.lit("document "), F.col("import_id").cast("string"), F.lit("/"),
                           F.col("pos").cast("string"), F.lit(" fails: "),
                           F.array_join("reasons", ","))
        ok = F.when(ok, F.lit(True)).otherwise(F.raise_error(message))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return checked.where(ok).drop("reasons"), rejects
