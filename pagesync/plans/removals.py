"""Notice expenses that the source no longer lists, and flag them in the target.

A sync reads a listing only in part: its newest pages. A document that such a run does not show
may just lie further back, so it counts as removed only if the run reached the place where it would
stand. Listings come newest first, so that place follows from when the document was created.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesync.functions.audit import load_time
from pagesync.functions.casts import to_number
from pagesync.plans.sync import SYNC_ACTOR

PAGE_SIZE = 40


def newest_listings(staged: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per account its newest run, whether it shows the listing without a gap (`whole`), whether
    it reached the listing's end (`ended`), and when its oldest document was created (`since`).

    `staged` is the stored staging of one entity's whole raw log, with `created_at`."""
    created = F.col("created_at").try_cast("timestamp")
    pages = staged.groupBy("import_id", "account", "run_id", "page").agg(
        F.count("pos").alias("documents"), F.count("reason").alias("rejected"), F.min(created).alias("since"))
    newest = staged.groupBy("account").agg(F.max("run_id").alias("run_id"))
    per_run = pages.join(newest, ["account", "run_id"], "left_semi").groupBy("account", "run_id").agg(
        F.sum("rejected").alias("rejected"), F.min("page").alias("first"), F.max("page").alias("last"),
        F.count_distinct("page").alias("different"), F.min("documents").alias("fewest"),
        F.min("since").alias("since"))
    whole = (F.col("rejected") == 0) & (F.col("first") == 1) & (F.col("last") == F.col("different"))
    return per_run.select("account", F.col("run_id").alias("newest"), whole.alias("whole"),
                          (F.col("fewest") < page_size).alias("ended"), "since")


def removed_ids(listings: DataFrame, staged: DataFrame) -> DataFrame:
    """Ids (`id_source`) of documents landed earlier that no account's newest run shows, although
    their account's newest run reached their place. `listings` is `newest_listings`, stored."""
    landed = staged.where("pos is not null").select(
        "account", "run_id", to_number(F.col("id")).alias("id_source"),
        F.col("created_at").try_cast("timestamp").alias("created")).where("id_source is not null")
    reached = F.expr("whole and run_id < newest and (ended or created > since)")
    seen = landed.join(listings, "account").groupBy("id_source").agg(
        F.max(F.coalesce(reached, F.lit(False))).alias("reached"), F.max(F.expr("run_id = newest")).alias("shown"))
    return seen.where("reached and not shown").select("id_source")


def flag_removed(target: DataFrame, removed: DataFrame, now: dt.datetime | str, actor: str = SYNC_ACTOR) -> DataFrame:
    """The target with rows of removed ids soft-deleted; rows flagged before stay as they are."""
    ids = removed.select("id_source", F.lit(True).alias("_removed"))
    # Rows without an id match nothing, and would all meet in one task of the join.
    joined = target.where("id_source is not null").join(ids, "id_source", "left")
    gone = F.expr("_removed is not null and del_flg is distinct from 'Y'")
    creator = F.coalesce("crtd_by", F.lit(actor))
    new = {"del_flg": F.lit("Y"), "deletion_type": F.lit("source_removed"), "deleted_dt": load_time(now),
           "upd_dt": load_time(now), "crtd_by": creator, "upd_by": creator}
    marked = joined.select(*[F.when(gone, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
                             for c in target.columns])
    return marked.unionByName(target.where("id_source is null"))
