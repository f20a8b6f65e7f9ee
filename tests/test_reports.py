"""Reports and estimates against brute-force computations over the stored tables."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import model
from helpers import as_bag
from pagesync import jobs
from pagesync.spec import EXPENSES, INVOICES

SAMPLES = ["sf0.01", "odd"]


def raw_rows(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/raw_pages.parquet").collect()]


@pytest.mark.parametrize("sample", SAMPLES)
def test_late_landed_runs(spark, data_dir, sample):
    folder = str(data_dir / sample)
    runs = defaultdict(lambda: [None, None, None])
    for r in raw_rows(spark, folder):
        cur = runs[r["run_id"]]
        cur[0], cur[1] = r["entity"], r["account"]
        cur[2] = r["import_id"] if cur[2] is None else min(cur[2], r["import_id"])
    want = []
    for rid, (e, a, first) in runs.items():
        later = [r2 for r2, (e2, a2, f2) in runs.items()
                 if e2 == e and a2 == a and r2 > rid and f2 < first]
        if later:
            want.append((rid, e, a, first, min(later)))
    got = jobs.late_landed_runs(spark, folder).collect()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("sample", SAMPLES)
def test_truncated_listings(spark, data_dir, sample):
    folder = str(data_dir / sample)
    by_run = defaultdict(list)
    for r in raw_rows(spark, folder):
        by_run[r["run_id"]].append(r)
    want = []
    for rid, pages in by_run.items():
        last = max(p["page"] for p in pages)
        sizes = []
        seen = 0
        for p in pages:
            if not model.page_reason(p["status"], p["response_json"]):
                n = len(model.parse(p["response_json"])[1])
                seen += n
                if p["page"] == last:
                    sizes.append(n)
        if 40 in sizes:
            want.append((rid, pages[0]["entity"], pages[0]["account"], last, seen))
    assert as_bag(jobs.truncated_listings(spark, folder).collect()) == as_bag(want)


@pytest.mark.parametrize("sample", SAMPLES)
def test_sample_pages_for_audit(spark, data_dir, sample):
    folder = str(data_dir / sample)
    valid = Counter()
    valid_ids = set()
    for r in raw_rows(spark, folder):
        if not model.page_reason(r["status"], r["response_json"]):
            valid[r["account"]] += 1
            valid_ids.add(r["import_id"])
    got = jobs.sample_pages_for_audit(spark, folder).collect()
    per = Counter(r.account for r in got)
    for acct, v in valid.items():
        assert per[acct] == max(1, math.floor(v / 100 + 0.5)), acct
    assert len({r.import_id for r in got}) == len(got)
    assert {r.import_id for r in got} <= valid_ids
    again = jobs.sample_pages_for_audit(spark, folder).collect()
    assert sorted(r.import_id for r in again) == sorted(r.import_id for r in got)


@pytest.mark.parametrize("sample", SAMPLES)
def test_approx_distinct_within_five_percent(spark, data_dir, sample):
    folder = str(data_dir / sample)
    raw = raw_rows(spark, folder)
    exact = defaultdict(set)
    for spec in (INVOICES, EXPENSES):
        for _, _, account, staged in model.documents(raw, spec):
            if staged["id"] is not None:
                exact[account, spec.entity].add(staged["id"])
    est = {(r.account, r.entity): r.distinct_ids
           for r in jobs.approx_distinct_documents(spark, folder).collect()}
    assert len(est) == len(exact)
    for key, ids in exact.items():
        assert abs(est[key] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("sample", SAMPLES)
def test_quantiles_and_top_clients(spark, data_dir, sample):
    folder = str(data_dir / sample)
    target = jobs.sync_invoices(spark, folder).collect()
    groups = defaultdict(list)
    for r in target:
        if r.subtotal is not None:
            groups[r.your_name].append(r.subtotal)
    got = {r.your_name: r for r in jobs.approx_subtotal_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for name, vals in groups.items():
        vals.sort()
        n = len(vals)
        tol = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = got[name][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol
    counts = Counter(r.client_ic for r in target if r.client_ic is not None)
    top = jobs.approx_top_clients(spark, folder).collect()
    assert len(top) == min(20, len(counts))
    for r in top:
        assert r.invoices == counts[r.client_ic]
    c20 = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    must = {c for c, n in counts.items() if n > c20}
    assert must <= {r.client_ic for r in top}


@pytest.mark.parametrize("sample", SAMPLES)
def test_rewrites_change_no_row(spark, data_dir, sample):
    folder = str(data_dir / sample)
    for job, table in ((jobs.recluster_invoice_target, "invoice_target"),
                       (jobs.recluster_expense_target, "expense_target")):
        src = spark.read.parquet(f"{folder}/{table}.parquet")
        out = job(spark, folder)
        assert as_bag(out.collect()) == as_bag(src.collect())
        lo, hi = "2024-01-01", "2024-06-30"
        cond = F.col("issued_on").between(lo, hi)
        assert as_bag(out.where(cond).collect()) == as_bag(src.where(cond).collect())
    raw = spark.read.parquet(f"{folder}/raw_pages.parquet")
    part = jobs.partition_raw_log(spark, folder)
    assert part.schema == raw.select(*part.columns).schema
    assert as_bag(part.collect()) == as_bag(raw.select(*part.columns).collect())
    one = raw.select("entity", "run_id").first()
    pick = (F.col("entity") == one.entity) & (F.col("run_id") == one.run_id)
    assert as_bag(part.where(pick).collect()) == as_bag(raw.where(pick).select(*part.columns).collect())


@pytest.mark.parametrize("sample", SAMPLES)
def test_fetch_outcomes(spark, data_dir, sample):
    folder = str(data_dir / sample)
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/page_fetches.parquet").collect()]
    by_req = defaultdict(list)
    for r in rows:
        by_req[r["request_id"]].append(r)
    want = []
    for rid, rs in by_req.items():
        attempts = {r["attempt"] for r in rs}
        final = max(rs, key=lambda r: r["attempt"])
        body = final["body"]
        try:
            ok = None if body is None else (bytes(body).decode("utf-8") is not None)
        except UnicodeDecodeError:
            ok = False
        want.append((rid, rs[0]["account"], rs[0]["entity"], rs[0]["page"], len(attempts),
                     len(rs) > len(attempts), final["status"],
                     None if body is None else len(body), ok))
    assert as_bag(jobs.fetch_outcomes(spark, folder).collect()) == as_bag(want)
