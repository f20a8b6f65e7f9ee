"""Set-based upsert of a typed batch into a target, with stable ids and audit columns.

The row-at-a-time merge it replaces applied documents one by one, so the last version
of a key won and a key matching several target rows updated all of them. Here the batch
is first collapsed to one winner per key (`last_write_wins`), then joined with the target
once: matched rows are overwritten, unmatched winners become new rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesync.functions.audit import load_time, resolve_actor
from pagesync.operators.ids import assign_ids
from pagesync.spec import EntitySpec, column_type

ORDER = ["import_id", "pos"]


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def last_write_wins(typed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per non-NULL key: its greatest (import_id, pos), plus first_import_id and
    first_pos, its smallest. Rows with a NULL key part are kept on their own.

    One aggregation does both: a row with a NULL key part is grouped by its own
    (import_id, pos), so it forms a group of one. The aggregate combines map-side, so a
    key repeated across many pages costs one row per map task in the shuffle, however
    hot it is.
    """
    values = [c for c in typed.columns if c not in keys]
    order = F.struct(*ORDER)
    single = F.when(any_null(keys), order).alias("_single")
    collapsed = typed.groupBy(*keys, single).agg(
        F.max_by(F.struct(*values), order).alias("_last"),
        F.min(order).alias("_first"),
    )
    return collapsed.select(
        *[F.col(f"_last.{c}").alias(c) if c in values else F.col(c) for c in typed.columns],
        F.col("_first.import_id").alias("first_import_id"),
        F.col("_first.pos").alias("first_pos"),
    )


def matched_target_keys(target: DataFrame, winners: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of the batch that some target row holds.

    The target is only scanned (key columns) and semi-joined with the batch keys, so the
    large side is not shuffled when the batch is small enough to broadcast.
    """
    return target.select(*keys).join(winners.select(*keys), keys, "left_semi").distinct()


def update_matched(target: DataFrame, winners: DataFrame, spec: EntitySpec,
                   now: Column, actor: str, upd_by: str = "creator") -> DataFrame:
    """Every target row; those whose key equals a winner's take its values (NULLs too),
    a new upd_dt, and upd_by copied from crtd_by (a NULL crtd_by becomes the actor).
    With `upd_by="actor"` upd_by records who updated the row instead."""
    keys, vals = spec.key, spec.updated
    src = winners.where(~any_null(keys)).select(
        *keys, *[F.col(v).alias(f"_new_{v}") for v in vals], F.lit(True).alias("_matched"))
    # Rows with a NULL key part match nothing, and would all meet in one task of the join.
    j = target.where(~any_null(keys)).join(src, keys, "left")
    m = F.col("_matched").isNotNull()
    creator = F.coalesce(F.col("crtd_by"), F.lit(actor))
    out = {}
    for c in spec.target_columns:
        if c in vals:
            out[c] = F.when(m, F.col(f"_new_{c}")).otherwise(F.col(c))
        elif c == "upd_dt":
            out[c] = F.when(m, now).otherwise(F.col(c))
        elif c == "crtd_by" or (c == "upd_by" and upd_by == "creator"):
            out[c] = F.when(m, creator).otherwise(F.col(c))
        elif c == "upd_by":
            out[c] = F.when(m, F.lit(actor)).otherwise(F.col(c))
        else:
            out[c] = F.col(c)
    return j.select(*[v.alias(k) for k, v in out.items()]).unionByName(
        target.where(any_null(keys)).select(*out))


def insert_unmatched(target: DataFrame, winners: DataFrame, spec: EntitySpec) -> DataFrame:
    """Winners matching no target row, and every winner with a NULL key part."""
    keys = spec.key
    keyed = winners.where(~any_null(keys))
    hit = matched_target_keys(target, keyed, keys)
    return keyed.join(hit, keys, "left_anti").unionByName(winners.where(any_null(keys)))


def stamp_insert(rows: DataFrame, spec: EntitySpec, now: Column, actor: str) -> DataFrame:
    """Target-shaped new rows: columns the sync never writes are NULL, both dates are now,
    crtd_by and upd_by the creator that the rows name, else the actor."""
    creator = resolve_actor(F.col("crtd_by") if "crtd_by" in rows.columns else None, actor)
    out = []
    for c in spec.target_columns:
        if c in ("upd_dt", "crtd_dt"):
            out.append(now.alias(c))
        elif c in ("upd_by", "crtd_by"):
            out.append(creator.alias(c))
        elif c in rows.columns:
            out.append(F.col(c))
        else:
            out.append(F.lit(None).cast(column_type(c)).alias(c))
    return rows.select(*out)


def next_id(target: DataFrame, id_col: str) -> int:
    """Largest existing surrogate id plus one (1 for an empty target)."""
    top = target.agg(F.max(id_col)).first()[0]
    return (top or 0) + 1


def upsert(target: DataFrame, winners: DataFrame, spec: EntitySpec,
           now: dt.datetime | str, actor: str, upd_by: str = "creator") -> DataFrame:
    """The new target: updated existing rows plus new rows numbered consecutively from
    the largest existing id plus one, in order of (first_import_id, first_pos).

    Nothing is deleted. `winners` must be the output of `last_write_wins` (one row per
    non-NULL key) and should be materialized, since it is read three times.
    """
    ts = load_time(now)
    updated = update_matched(target, winners, spec, ts, actor, upd_by)
    new = insert_unmatched(target, winners, spec)
    numbered = assign_ids(new, spec.id_column, next_id(target, spec.id_column),
                          ["first_import_id", "first_pos"])
    return updated.unionByName(stamp_insert(numbered, spec, ts, actor))


def restore_missing(target: DataFrame, backup: DataFrame, spec: EntitySpec, now: dt.datetime | str, actor: str) -> DataFrame:
    """`target` and, as new rows, those of `backup` whose key it does not hold, rows with a NULL key
    part included. They keep their values and their creator and are numbered after the target's
    rows, in the order of their old ids."""
    whole = ~any_null(spec.key)
    lost = backup.where(whole).join(target.where(whole).select(*spec.key).distinct(), spec.key, "left_anti").unionByName(
        backup.where(any_null(spec.key)))
    numbered = assign_ids(lost.withColumnRenamed(spec.id_column, "_old_id"), spec.id_column,
                          next_id(target, spec.id_column), ["_old_id"])
    return target.unionByName(stamp_insert(numbered, spec, load_time(now), actor))
