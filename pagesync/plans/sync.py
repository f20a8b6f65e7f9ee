"""The sync job: raw log pages -> staging -> quarantine -> winners -> new target version.

Each body is parsed once. Staging, quarantine, winners and the new target are written
as tables, so every later step reads stored files: a lost executor recomputes a short
lineage, and the planner sizes joins from real file sizes (a small batch is broadcast,
a large one shuffled).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesync.operators.contract import checked_fields, contract_reasons
from pagesync.operators.explode import PAGE_COLUMNS, documents, pages_and_documents, where_computed
from pagesync.operators.flatten import (
    NUMBER_FIELDS, REPORTED_AMOUNTS, number_id, staged_fields, with_text_struct,
)
from pagesync.operators.merge import last_write_wins, upsert
from pagesync.operators.typed import type_documents
from pagesync.sources.tables import write_and_read, write_table
from pagesync.spec import EXPENSES, SPECS, EntitySpec

# Fixed run parameters of the stored jobs, so that their results repeat.
DEFAULT_NOW = dt.datetime(2026, 7, 1, 0, 0, 0)
SYNC_ACTOR = "svc_ledger_sync"
TOKEN_ACTOR = "svc_token_refresh"


def entity_pages(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    return raw.where(F.col("entity") == F.lit(spec.entity))


def stage(raw: DataFrame, spec: EntitySpec, fields: list[str] | None = None) -> DataFrame:
    """Documents of `spec`'s pages flattened, with contract `reasons`, plus one row per page
    without documents (`pos` NULL, and `reason` if it was rejected). Reads the raw log once. The page's HTTP
    status is kept as `http_status`, since documents have a `status` field."""
    if fields is not None:
        fields = sorted(set(fields) | set(checked_fields(spec)))
    rows = with_text_struct(pages_and_documents(entity_pages(raw, spec)), spec, fields)
    page_cols = [F.col(c).alias(PAGE_ALIASES.get(c, c)) for c in PAGE_COLUMNS]
    staged = rows.select(*page_cols, "reason", "pos",
                         *staged_fields(F.col("doc"), spec, fields))
    return staged.withColumn(
        "reasons", F.when(F.col("pos").isNotNull(), contract_reasons(spec)))


# All fields of all entities, whose JSON paths agree.
_ALL_FIELDS = replace(EXPENSES, fields=list(dict.fromkeys(f for s in SPECS.values() for f in s.fields)))


def stage_all(raw: DataFrame, fields: list[str] | None = None, rejects: bool = False,
              values: dict[str, Column] | None = None) -> DataFrame:
    """Documents of every entity, flattened in one pass over the raw log, each with the contract
    `reasons` of its own entity. Without `fields`, those that the checks and casts read.

    `rejects` adds `reason` and a row with NULL `pos` per page without documents; `values` names
    further columns, computed from the parsed document `doc`."""
    checked = [f for s in SPECS.values() for f in checked_fields(s)]
    wanted = list(dict.fromkeys([*(fields or []), *checked]))
    known = raw.where(F.col("entity").isin(list(SPECS)))
    docs = with_text_struct(pages_and_documents(known) if rejects else documents(known), _ALL_FIELDS, wanted)
    staged = docs.select("import_id", "entity", "account", "run_id", "page", *(["reason"] if rejects else []), "pos",
                         *staged_fields(F.col("doc"), _ALL_FIELDS, wanted, NUMBER_FIELDS | REPORTED_AMOUNTS),
                         *[column.alias(name) for name, column in (values or {}).items()])
    numbered = [s.entity for s in SPECS.values() if s.id_is_number]
    staged = staged.withColumn(
        "id", F.when(F.col("entity").isin(numbered), number_id(F.col("id"))).otherwise(F.col("id")))
    return staged.withColumn("reasons", F.coalesce(
        *[F.when((F.col("entity") == s.entity) & F.col("pos").isNotNull(), contract_reasons(s))
          for s in SPECS.values()]))


# Page columns renamed in staging, where a document field has the same name.
PAGE_ALIASES = {"status": "http_status"}


def staged_documents(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("pos").isNotNull())


def rejected_pages(staged: DataFrame) -> DataFrame:
    return (staged.where(F.col("reason").isNotNull())
            .select("import_id", "entity", "account", "run_id", "page",
                    F.col("http_status").alias("status"), "reason"))


def rejected_documents(staged: DataFrame) -> DataFrame:
    return (where_computed(staged, F.size("reasons") > 0)
            .select("import_id", "pos", "id", "reasons"))


def accepted_typed(staged: DataFrame, spec: EntitySpec, keep=("import_id", "pos")) -> DataFrame:
    ok = where_computed(staged, F.size("reasons") == 0)
    return type_documents(ok, spec, keep)


@dataclass
class SyncResult:
    target: DataFrame
    staged: DataFrame
    page_rejects: DataFrame
    document_rejects: DataFrame
    winners: DataFrame


def sync(raw: DataFrame, target: DataFrame, spec: EntitySpec, out_dir: str,
         now: dt.datetime | str = DEFAULT_NOW, actor: str = SYNC_ACTOR, fields: tuple = ()) -> SyncResult:
    """Flatten, check and cast every page of `raw` for `spec`, then upsert the last
    version of each key into `target`. `fields` names further fields to stage. Writes under `out_dir`:

    staging/               documents checked once, and pages without any
    quarantine/pages/      pages giving no documents, with the reason
    quarantine/documents/  documents failing a cast or width, with every reason
    winners/               the merge source: last version per key
    target/                the new target version (the old one is left as it was)
    """
    staged = write_and_read(stage(raw, spec, [*checked_fields(spec), *fields]), f"{out_dir}/staging")
    pages = rejected_pages(staged)
    docs = rejected_documents(staged)
    write_table(pages, f"{out_dir}/quarantine/pages")
    write_table(docs, f"{out_dir}/quarantine/documents")
    winners = write_and_read(last_write_wins(accepted_typed(staged, spec), spec.key),
                             f"{out_dir}/winners")
    new_target = write_and_read(upsert(target, winners, spec, now, actor), f"{out_dir}/target")
    return SyncResult(new_target, staged, pages, docs, winners)
