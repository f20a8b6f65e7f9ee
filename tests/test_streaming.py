"""Streaming jobs: stop-and-restart gives the batch result, and replays add nothing."""

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from pagesync import jobs
from pagesync.operators.tokens import latest_token
from pagesync.plans import reports
from pagesync.plans.sync import sync
from pagesync.session import run_dir
from pagesync.spec import INVOICES, TOKEN_LOG_SCHEMA
from pagesync.streaming import live
from pagesync.streaming.batches import table_stream
from pagesync.streaming.sync import sync_folder_incremental


@pytest.fixture()
def split_folder(spark, data_dir):
    """A deployment folder whose raw log and token log arrive as two files each: the
    older runs first, the newer runs later (never splitting a run)."""
    src = data_dir / "sf0.001"
    dst = Path(tempfile.mkdtemp(prefix="pagesync-stream-"))
    raw = spark.read.parquet(str(src / "raw_pages.parquet"))
    cut = raw.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    raw.where(F.col("run_id") <= cut).coalesce(1).write.parquet(str(dst / "raw_pages.parquet" / "a"))
    log = spark.read.parquet(str(src / "token_log.parquet"))
    mid = log.agg(F.percentile_approx("token_id", 0.5)).first()[0]
    log.where(F.col("token_id") <= mid).coalesce(1).write.parquet(str(dst / "token_log.parquet" / "a"))
    for t in ["invoice_target", "expense_target"]:
        shutil.copy(src / f"{t}.parquet", dst / f"{t}.parquet")
    later = {"raw": raw.where(F.col("run_id") > cut), "log": log.where(F.col("token_id") > mid)}
    return dst, later


def _flat(path):
    """Move the parquet files of `path/<part>` up to `path`, one folder of files."""
    for sub in list(path.iterdir()):
        if sub.is_dir():
            for f in sub.glob("*.parquet"):
                f.rename(path / f"{sub.name}-{f.name}")


def test_incremental_sync_restart_equals_batch_sync(spark, data_dir, split_folder):
    folder, later = split_folder
    _flat(folder / "raw_pages.parquet")
    out = run_dir(spark, "test-incremental")
    initial = spark.read.parquet(str(folder / "invoice_target.parquet"))
    first = sync_folder_incremental(spark, str(folder), initial, INVOICES, out).count()
    # the rest of the log lands while the job is stopped; the restart resumes from the checkpoint
    later["raw"].coalesce(1).write.parquet(str(folder / "raw_pages.parquet" / "b"))
    _flat(folder / "raw_pages.parquet")
    result = sync_folder_incremental(spark, str(folder), initial, INVOICES, out)
    assert result.count() >= first
    batch = jobs.sync_invoices(spark, str(data_dir / "sf0.001"))
    assert as_bag(result.collect()) == as_bag(batch.collect())
    # a rerun with nothing new changes nothing, NULL-key rows included
    again = sync_folder_incremental(spark, str(folder), initial, INVOICES, out)
    assert as_bag(again.collect()) == as_bag(batch.collect())


def test_stream_latest_token_matches_batch(spark, data_dir, split_folder):
    folder, later = split_folder
    _flat(folder / "token_log.parquet")
    out = run_dir(spark, "test-latest-token")

    def stream():
        return table_stream(spark, str(folder), "token_log", TOKEN_LOG_SCHEMA)

    live.keep_current(live.latest_token_stream(stream()), out, f"{out}/checkpoint")
    later["log"].coalesce(1).write.parquet(str(folder / "token_log.parquet" / "b"))
    _flat(folder / "token_log.parquet")
    got = live.keep_current(live.latest_token_stream(stream()), out, f"{out}/checkpoint")
    want = latest_token(spark.read.parquet(str(data_dir / "sf0.001" / "token_log.parquet")))
    assert as_bag(got.collect()) == as_bag(want.select(*got.columns).collect())


def test_stream_status_counts_and_feed_match_batch(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    counts = jobs.stream_page_status_counts(spark, folder)
    want = jobs.page_status_counts(spark, folder).drop("share")
    assert as_bag(counts.select(*want.columns).collect()) == as_bag(want.collect())
    feed = jobs.stream_document_change_feed(spark, folder)
    want = jobs.document_change_feed(spark, folder)
    assert as_bag(feed.select(*want.columns).collect()) == as_bag(want.collect())


def test_stream_landing_lands_each_response_once(spark, data_dir):
    folder = str(data_dir / "odd")
    got = jobs.stream_land_responses(spark, folder)
    fetches = spark.read.parquet(f"{folder}/page_fetches.parquet")
    assert got.count() == fetches.select("request_id", "attempt").distinct().count()
    assert got.select("import_id").distinct().count() == got.count()
    top = spark.read.parquet(f"{folder}/raw_pages.parquet").agg(F.max("import_id")).first()[0]
    assert got.agg(F.min("import_id")).first()[0] > top
    batch = jobs.land_responses(spark, folder)
    assert as_bag(got.select("response_json").collect()) == as_bag(batch.select("response_json").collect())


def test_stream_tokens_match_batch_ingest(spark, data_dir):
    folder = str(data_dir / "odd")
    got = jobs.stream_ingest_tokens(spark, folder)
    batch = jobs.ingest_tokens(spark, folder)
    old = spark.read.parquet(f"{folder}/token_log.parquet").count()
    assert got.count() == batch.count() - old
    assert as_bag(got.select("account", "token").collect()) == as_bag(
        batch.orderBy("token_id").offset(old).select("account", "token").collect())


def test_stream_monthly_totals_match_batch(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = jobs.stream_invoice_monthly_totals(spark, folder)
    want = reports.month_totals(jobs.sync_invoices(spark, folder), "your_name", "invoices")
    assert as_bag(got.collect()) == as_bag(want.select(*got.columns).collect())


def test_sync_replay_of_same_pages_keeps_non_null_rows(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    raw = spark.read.parquet(f"{folder}/raw_pages.parquet")
    once = jobs.rebuild_invoice_target(spark, folder)
    twice = sync(raw, once, INVOICES, run_dir(spark, "test-replay")).target
    keyed = F.col("id_source").isNotNull() & F.col("your_name").isNotNull()
    assert as_bag(twice.where(keyed).collect()) == as_bag(once.where(keyed).collect())
    assert twice.where(~keyed).count() == 2 * once.where(~keyed).count()


def test_stream_landing_restart_lands_copies_once(spark, data_dir):
    from pagesync.spec import PAGE_FETCH_SCHEMA, TOKEN_RESPONSE_SCHEMA
    from pagesync.streaming.landing import stream_land, stream_tokens
    src = str(data_dir / "odd")
    folder = Path(tempfile.mkdtemp(prefix="pagesync-land-"))
    fetches = spark.read.parquet(f"{src}/page_fetches.parquet")
    cut = fetches.agg(F.percentile_approx("request_id", 0.5)).first()[0]
    early = fetches.where(F.col("request_id") <= cut)
    # the same delivery arrives again in the later file
    late = fetches.where(F.col("request_id") > cut).unionByName(early.limit(1))
    early.coalesce(1).write.parquet(str(folder / "page_fetches.parquet" / "a"))
    _flat(folder / "page_fetches.parquet")
    raw = spark.read.parquet(f"{src}/raw_pages.parquet")
    out = run_dir(spark, "test-stream-land")

    def land():
        stream = table_stream(spark, str(folder), "page_fetches", PAGE_FETCH_SCHEMA)
        return stream_land(stream, raw, out, f"{out}/checkpoint")

    first = land().collect()
    late.coalesce(1).write.parquet(str(folder / "page_fetches.parquet" / "b"))
    _flat(folder / "page_fetches.parquet")
    final = land().collect()
    keys = [(r.request_id, r.attempt) for r in final]
    assert len(keys) == len(set(keys)) == fetches.select("request_id", "attempt").distinct().count()
    assert len({r.import_id for r in final}) == len(final)
    first_ids = {r.import_id for r in first}
    later_ids = {r.import_id for r in final} - first_ids
    assert later_ids and min(later_ids) > max(first_ids)
    assert land().count() == len(final)

    responses = spark.read.parquet(f"{src}/token_responses.parquet")
    mid = responses.agg(F.percentile_approx("response_id", 0.5)).first()[0]
    responses.where(F.col("response_id") <= mid).coalesce(1).write.parquet(
        str(folder / "token_responses.parquet" / "a"))
    _flat(folder / "token_responses.parquet")
    log = spark.read.parquet(f"{src}/token_log.parquet")
    tout = run_dir(spark, "test-stream-tokens")

    def ingest():
        stream = table_stream(spark, str(folder), "token_responses", TOKEN_RESPONSE_SCHEMA)
        return stream_tokens(stream, log, "svc", tout, f"{tout}/checkpoint")

    ingest()
    responses.where(F.col("response_id") > mid).coalesce(1).write.parquet(
        str(folder / "token_responses.parquet" / "b"))
    _flat(folder / "token_responses.parquet")
    rows = ingest().collect()
    batch = jobs.ingest_tokens(spark, src).count() - log.count()
    assert len(rows) == batch == len({r.response_id for r in rows})
    top = log.agg(F.max("token_id")).first()[0]
    assert min(r.token_id for r in rows) > top and len({r.token_id for r in rows}) == len(rows)


def test_stateful_streams_restart_to_the_batch_result(spark, data_dir, split_folder):
    from pagesync.spec import RAW_LOG_SCHEMA
    folder, later = split_folder
    _flat(folder / "raw_pages.parquet")
    feed_out = run_dir(spark, "test-feed-restart")
    counts_out = run_dir(spark, "test-counts-restart")

    def run():
        stream = table_stream(spark, str(folder), "raw_pages", RAW_LOG_SCHEMA)
        feed = live.change_feed_stream(stream, feed_out, f"{feed_out}/checkpoint")
        stream = table_stream(spark, str(folder), "raw_pages", RAW_LOG_SCHEMA)
        counts = live.keep_current(live.page_status_stream(stream), counts_out,
                                   f"{counts_out}/checkpoint")
        return feed, counts

    run()
    later["raw"].coalesce(1).write.parquet(str(folder / "raw_pages.parquet" / "b"))
    _flat(folder / "raw_pages.parquet")
    feed, counts = run()
    full = str(data_dir / "sf0.001")
    want = jobs.document_change_feed(spark, full)
    assert as_bag(feed.select(*want.columns).collect()) == as_bag(want.collect())
    want = jobs.page_status_counts(spark, full).drop("share")
    assert as_bag(counts.select(*want.columns).collect()) == as_bag(want.collect())
    again, _ = run()
    assert again.count() == feed.count()
