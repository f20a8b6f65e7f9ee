"""Runs that share a state folder build on each other."""

import shutil

import pytest
from pyspark.sql import functions as F

from pagesync import jobs


@pytest.fixture()
def state(tmp_path):
    return str(tmp_path / "state")


def test_landings_and_syncs_continue_the_earlier_ones(spark, data_dir, state):
    folder = str(data_dir / "sf0.001")
    once = jobs.land_responses(spark, folder, state).collect()
    target = jobs.land_and_sync_fetched_invoices(spark, folder, state)
    again = jobs._raw(spark, folder, state)
    stored = jobs._raw(spark, folder).count()
    assert again.count() == stored + 2 * len(once)
    assert again.select("import_id").distinct().count() == again.count()
    assert again.agg(F.max("import_id")).first()[0] == max(r.import_id for r in once) + len(once)

    before = {r.invoice_id for r in target.collect()}
    later = jobs.land_and_sync_fetched_invoices(spark, folder, state).collect()
    assert before <= {r.invoice_id for r in later}
    keys = [(r.id_source, r.your_name) for r in later if r.id_source is not None and r.your_name is not None]
    alone = jobs.land_and_sync_fetched_invoices(spark, folder).collect()
    assert len(keys) == sum(r.id_source is not None and r.your_name is not None for r in alone)


def test_token_log_grows_from_run_to_run(spark, data_dir, state):
    folder = str(data_dir / "sf0.001")
    stored = spark.read.parquet(f"{folder}/token_log.parquet").count()
    first = jobs.ingest_tokens(spark, folder, state).count()
    second = jobs.ingest_tokens(spark, folder, state)
    assert second.count() == stored + 2 * (first - stored)
    assert second.select("token_id").distinct().count() == second.count()


def test_a_streaming_job_reads_only_new_files(spark, data_dir, tmp_path, state):
    folder = tmp_path / "tables"
    pages = spark.read.parquet(str(data_dir / "sf0.001" / "raw_pages.parquet"))
    cut = pages.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    early, late = pages.where(F.col("run_id") <= cut), pages.where(F.col("run_id") > cut)

    def arrive(rows, name):
        rows.coalesce(1).write.parquet(str(tmp_path / name))
        (folder / "raw_pages.parquet").mkdir(parents=True, exist_ok=True)
        for file in (tmp_path / name).glob("*.parquet"):
            shutil.copy(file, folder / "raw_pages.parquet" / f"{name}.parquet")

    (folder / "raw_pages.parquet").mkdir(parents=True)
    assert jobs.stream_page_status_counts(spark, str(folder), state).count() == 0
    arrive(early, "early")
    counted = jobs.stream_page_status_counts(spark, str(folder), state)
    assert counted.agg(F.sum("pages")).first()[0] == early.count()
    arrive(late, "late")
    counted = jobs.stream_page_status_counts(spark, str(folder), state)
    assert counted.agg(F.sum("pages")).first()[0] == pages.count()
