"""Tables loaded whole by each run, fetching that resumes, and tokens that run out."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

import model
from helpers import as_bag
from pagesync import jobs
from pagesync.operators.pandas_steps import http_fetch_step
from pagesync.operators.tokens import refresh_due
from pagesync.sources.targets import read_replaced, replace_tables
from pagesync.spec import EXPENSES, INVOICES
from test_reports_model import by_value

MAIN = ["id", "num", "document_type", "variable_symbol", "status", "issued_on", "subtotal", "tags", "updated_at"]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_staging_holds_the_newest_runs(spark, data_dir, sample, tmp_path):
    folder, state = str(data_dir / sample), str(tmp_path / "state")
    raw = [r.asDict() for r in spark.read.parquet(f"{folder}/raw_pages.parquet").collect()]
    newest = {}
    for r in raw:
        key = r["entity"], r["account"]
        newest[key] = max(r["run_id"], newest.get(key, r["run_id"]))
    pages = {r["import_id"]: r for r in raw if r["run_id"] == newest[r["entity"], r["account"]]}
    want = [(s.entity, a, pages[i]["run_id"], i, p, *(d[c] for c in MAIN))
            for s in (INVOICES, EXPENSES) for i, p, a, d in model.documents(raw, s) if i in pages]
    got = jobs.replace_staging(spark, folder, state).collect()
    assert as_bag(map(by_value, got)) == as_bag(map(by_value, want))
    for spec in (INVOICES, EXPENSES):
        table = read_replaced(spark, f"{state}/staging", spec.entity)
        assert table.columns[-len(spec.fields):] == spec.fields
        assert table.count() == sum(r[0] == spec.entity for r in want)


def test_flattened_invoices_equal_the_row_model(spark, data_dir):
    folder = str(data_dir / "odd")
    raw = [r.asDict() for r in spark.read.parquet(f"{folder}/raw_pages.parquet").collect()]
    want = [(i, p, *(d[f] for f in INVOICES.fields)) for i, p, _, d in model.documents(raw, INVOICES)]
    got = jobs.flatten_invoice_pages(spark, folder).collect()
    assert as_bag(map(by_value, got)) == as_bag(map(by_value, want))


def test_a_load_replaces_everything_or_nothing(spark, tmp_path):
    root = str(tmp_path / "tables")
    with pytest.raises(FileNotFoundError):
        read_replaced(spark, root, "a")
    replace_tables({"a": spark.range(5), "b": spark.range(3)}, root)
    replace_tables({"a": spark.range(2), "b": spark.range(0)}, root)
    assert [read_replaced(spark, root, t).count() for t in "ab"] == [2, 0]
    broken = spark.range(9).select(F.raise_error(F.lit("lost")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        replace_tables({"a": spark.range(9), "b": broken}, root)
    assert [read_replaced(spark, root, t).count() for t in "ab"] == [2, 0]


# ------------------------------------------------------------------ fetching


def sender(log, lost_at=None):
    """Answers made up for the test. Each call adds its page to `log`; the call for page `lost_at`
    ends the task, once."""
    def send(url, authorization):
        page = url.rsplit("=", 1)[1]
        with open(log, "a") as f:
            f.write(page + "\n")
        if page == lost_at and Path(log).read_text().split().count(page) == 1:
            raise RuntimeError("executor lost")
        return (None, None, None) if page == "9" else (429 if page == "3" else 200, "json", b"[" + page.encode() + b"]")
    return send


def requests(spark, pages):
    return spark.createDataFrame([("a", "invoices", i, f"u?page={i}", "Bearer made-up", None) for i in pages],
                                 "account string, entity string, page int, url string, authorization string, error string")


def test_a_repeated_task_hands_on_recorded_answers(tmp_path):
    rows = pd.DataFrame({"account": "a", "entity": "invoices", "page": range(1, 5),
                         "url": [f"u?page={i}" for i in range(1, 5)], "authorization": "Bearer made-up"})
    log = tmp_path / "sent"
    step = http_fetch_step("agent", 1.0, 0.0, 1, f"file://{tmp_path}/record", sender(str(log), lost_at="3"))
    with pytest.raises(RuntimeError):
        list(step(iter([rows])))
    again = pd.concat(step(iter([rows])))
    assert again["page"].tolist() == [1, 2, 3, 4] and again["status"].tolist() == [200, 200, 429, 200]
    assert log.read_text().split() == ["1", "2", "3", "3", "4"]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_open_requests_complete_the_recorded_run(spark, data_dir, sample):
    folder = str(data_dir / sample)
    tried, answered = Counter(), set()
    for r in spark.read.parquet(f"{folder}/page_fetches.parquet").collect():
        key = r.account, r.entity, r.page
        tried[key] = max(tried[key], r.attempt)
        answered |= {key} if r.status is not None else set()
    want = [(r.account, r.entity, r.page, r.url, tried[r.account, r.entity, r.page] + 1, r.error)
            for r in jobs.authorize_requests(spark, folder).collect() if (r.account, r.entity, r.page) not in answered]
    assert as_bag(jobs.resume_interrupted_fetch(spark, folder).collect()) == as_bag(want)


# ------------------------------------------------------------------ tokens


def test_accounts_whose_token_runs_out(spark):
    # Made-up replies; the token has to follow its colon directly.
    def body(life):
        return '{"access_token":"made-up"' + ("" if life is None else f',"expires_in":{life}') + "}"
    day = dt.datetime(2026, 6, 30, 12)
    replies = [("valid", 1, day, body(86_400)), ("ends now", 2, day, body(43_200)), ("unknown", 3, day, body(None)),
               ("text", 4, day, body('"86400"')), ("fraction", 5, day, body("86400.5")), ("whole", 6, day, body("86400.0")),
               ("broken", 7, day, body(86_400) + "}"), ("failed later", 8, day, body(86_400)),
               ("failed later", 9, day + dt.timedelta(hours=1), '{"error":1}'), ("failed only", 10, day, None),
               ("nested", 11, day, '{"access_token":"made-up","a":{"expires_in":86400}}'), (None, 12, day, body(1)),
               ("tie", 14, day, body(1)), ("tie", 13, day, body(86_400))]
    names = sorted({r[0] for r in replies if r[0]}) + ["silent"]
    accounts = spark.createDataFrame([(n,) for n in names], "account string")
    table = spark.createDataFrame([(a, i, t, 200, b) for a, i, t, b in replies],
                                  "account string, response_id long, received_at timestamp_ntz, status int, body string")
    got = {r.account: (r.response_id, r.expires_in, r.expires_at) for r in refresh_due(accounts, table, "2026-07-01").collect()}
    assert got == {"ends now": (2, 43_200, dt.datetime(2026, 7, 1)), "unknown": (3, None, None), "text": (4, None, None),
                   "fraction": (5, None, None), "broken": (7, None, None), "failed only": (None,) * 3,
                   "nested": (11, None, None), "tie": (14, 1, day + dt.timedelta(seconds=1)), "silent": (None,) * 3}
