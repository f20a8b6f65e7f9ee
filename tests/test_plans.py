"""Physical plans: built-in expressions only, no single-partition steps, pushed filters."""

import pytest

from pagesync import jobs
from pagesync.operators.merge import insert_unmatched, last_write_wins, update_matched
from pagesync.functions.audit import load_time
from pagesync.plans.reports import document_change_feed
from pagesync.plans.sync import accepted_typed, stage
from pagesync.spec import EXPENSES, INVOICES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.001" / "raw_pages.parquet"))


@pytest.mark.parametrize("spec", [INVOICES, EXPENSES])
def test_staging_and_collapse_stay_in_the_jvm(raw, spec):
    typed = accepted_typed(stage(raw, spec), spec)
    p = plan(last_write_wins(typed, spec.key))
    assert not any(n in p for n in PYTHON_NODES), p
    assert "SinglePartition" not in p


def test_entity_filter_reaches_the_scan(raw):
    p = plan(stage(raw, INVOICES))
    assert "PushedFilters: [IsNotNull(entity), EqualTo(entity,invoices)]" in p, p


def test_upsert_reads_only_key_columns_to_find_new_keys(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    target = spark.read.parquet(f"{folder}/invoice_target.parquet")
    winners = jobs.last_version_invoices(spark, folder)
    p = plan(insert_unmatched(target, winners, INVOICES))
    assert "ReadSchema: struct<your_name:string,id_source:decimal(38,0)>" in p, p
    p = plan(update_matched(target, winners, INVOICES, load_time("2026-07-01"), "a"))
    assert not any(n in p for n in PYTHON_NODES)


def test_change_feed_has_no_single_partition_window(raw):
    p = plan(document_change_feed(raw))
    assert "SinglePartition" not in p
    assert not any(n in p for n in PYTHON_NODES)


def test_reports_stay_in_the_jvm(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for job in (jobs.raw_log_summary, jobs.document_versions, jobs.multi_tag_loss,
                jobs.width_violation_summary, jobs.truncated_listings, jobs.sample_pages_for_audit,
                jobs.late_landed_runs):
        p = plan(job(spark, folder))
        assert not any(n in p for n in PYTHON_NODES), job.__name__
        assert "SinglePartition" not in p, job.__name__


def test_reports_on_both_entities_scan_the_pages_once(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for job in (jobs.document_versions, jobs.pagination_overlap, jobs.width_violation_summary,
                jobs.null_key_documents, jobs.approx_distinct_documents, jobs.orphan_target_rows):
        assert plan(job(spark, folder)).count("response_json:string") == 1, job.__name__


def test_filters_do_not_repeat_the_parsing(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for job in (jobs.explode_documents, jobs.type_invoices, jobs.last_version_expenses, jobs.receivables_aging,
                jobs.null_key_documents, jobs.invoice_status_by_account, jobs.width_violation_summary):
        p = plan(job(spark, folder))
        assert p.count("parseJson") == 1 and p.count("try_cast(doc") <= 1, job.__name__
