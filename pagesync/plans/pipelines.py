"""End-to-end pipelines over DataFrames: fetch, land and sync one entity; refresh tokens.

These compose the operators the way a scheduled run uses them. The jobs in
`pagesync.jobs` call them with tables read from a folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesync.operators import tokens as tok
from pagesync.plans.reports import sync_report
from pagesync.plans.sync import DEFAULT_NOW, SYNC_ACTOR, TOKEN_ACTOR, SyncResult, sync
from pagesync.sources import fetch, landing
from pagesync.sources.tables import write_and_read, write_table
from pagesync.spec import SPECS, EntitySpec


def fetch_and_sync(requests: DataFrame, token_log: DataFrame, target: DataFrame,
                   raw_log: DataFrame, spec: EntitySpec, transport, out_dir: str,
                   now: dt.datetime | str = DEFAULT_NOW, actor: str = SYNC_ACTOR,
                   strict: bool = False, log_path: str | None = None) -> SyncResult:
    """Take each account's newest token, request the entity's pages, land every response
    in the raw log (appended at `log_path`, by default `out_dir/raw_log`, before any
    parsing), then sync the newly landed pages into `target`.

    `requests` has account, entity, page, url and ordinal (see `page_requests`); the
    ordinal becomes the request id. With `strict=True` a request whose account has no
    usable token fails the run; otherwise it is not sent.
    """
    reqs = requests.where(F.col("entity") == F.lit(spec.entity))
    authorized = tok.authorize_requests(reqs, token_log)
    if strict:
        authorized = tok.require_authorized(authorized)
    ids = reqs.select("account", "entity", "page", F.col("ordinal").alias("request_id"))
    answers = fetch.fetch_pages(authorized, transport).join(ids, ["account", "entity", "page"])
    # stored at once: landing reads the answers twice, and a recomputation after a lost
    # executor must not call the API again
    answers = answers.checkpoint(eager=True)
    rows, rejects = landing.land_responses(answers, raw_log, now, log_path or f"{out_dir}/raw_log")
    write_table(rejects, f"{out_dir}/quarantine/encoding")
    return sync(rows, target, spec, out_dir, now, actor)


@dataclass
class Tables:
    """What a scheduled run starts from, and where it writes."""
    token_log: DataFrame
    raw_log: DataFrame
    targets: dict[str, DataFrame]  # by entity
    token_dir: str
    log_path: str
    target_dirs: dict[str, str]
    run_dir: str
    # Pages landed by a run that broke off before it had synced them, by entity.
    pending: dict[str, DataFrame] = field(default_factory=dict)


def scheduled_run(responses: DataFrame, fetches: DataFrame, tables: Tables, now: dt.datetime | str = DEFAULT_NOW,
                  actor: str = SYNC_ACTOR, token_actor: str = TOKEN_ACTOR, strict: bool = False) -> DataFrame:
    """One whole run: store the new tokens, land the fetched responses of all accounts whose newest
    token can authorize them, and sync every entity from the new pages.

    Returns a row per account and entity in `fetches`: whether the account is blocked, and what its
    pages gave. A blocked account does not stop the others; with `strict` it fails the run before
    anything is landed. The report is written last, so a run without one is incomplete."""
    log = refresh_tokens(responses, tables.token_log, tables.token_dir, now, token_actor)
    usable = write_and_read(tok.latest_token(log).where("usable").select("account"), f"{tables.run_dir}/usable")
    asked = write_and_read(fetches.select("account", "entity").distinct().join(
        usable.withColumn("_usable", F.lit(True)), "account", "left").select(
        "account", "entity", F.col("_usable").isNull().alias("blocked")), f"{tables.run_dir}/asked")
    if strict and (first := asked.where("blocked").orderBy("account").first()) is not None:
        raise RuntimeError(f"no usable token for account {first.account}")
    rows, rejects = landing.land_responses(fetches.join(usable, "account", "left_semi"), tables.raw_log, now,
                                           tables.log_path)
    write_table(rejects, f"{tables.run_dir}/encoding")
    counts = []
    for spec in SPECS.values():
        pages = rows if spec.entity not in tables.pending else rows.unionByName(tables.pending[spec.entity])
        result = sync(pages, tables.targets[spec.entity], spec, tables.target_dirs[spec.entity], now, actor)
        counts.append(sync_report(pages, result.staged, tables.targets[spec.entity], spec)
                      .withColumn("entity", F.lit(spec.entity)))
    names = ["pages", "rejected_pages", "documents", "rejected_documents", "inserted", "updated_rows"]
    report = asked.join(reduce(DataFrame.unionByName, counts), ["account", "entity"], "left").select(
        "account", "entity", "blocked", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names])
    return write_and_read(report, f"{tables.run_dir}/report")


def refresh_tokens(responses: DataFrame, token_log: DataFrame, out_dir: str,
                   now: dt.datetime | str, actor: str) -> DataFrame:
    """Extract the token of every reply and write the appended token log as a new version
    under `out_dir/token_log`; over-long tokens go to `out_dir/quarantine`."""
    log, rejects = tok.ingest_tokens(responses, token_log, now, actor)
    write_table(rejects, f"{out_dir}/quarantine")
    return write_and_read(log, f"{out_dir}/token_log")
