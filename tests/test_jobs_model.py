"""Remaining jobs against brute-force versions built on the row model."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import model
from helpers import as_bag
from pagesync import jobs
from pagesync.spec import EXPENSES, INVOICES

SAMPLES = ["sf0.001", "odd"]


def table(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def month(d):
    return None if d is None else dt.date(d.year, d.month, 1)


def dsum(values):
    vals = [v for v in values if v is not None]
    return sum(vals, Decimal(0)) if vals else None


@pytest.mark.parametrize("sample", SAMPLES)
def test_typed_and_last_versions(spark, data_dir, sample):
    folder = str(data_dir / sample)
    raw = table(spark, folder, "raw_pages")
    for s, typed_job, last_job in ((INVOICES, jobs.type_invoices, jobs.last_version_invoices),
                                   (EXPENSES, jobs.type_expenses, jobs.last_version_expenses)):
        docs = [(i, p, model.typed(st, s)) for i, p, _, st in model.documents(raw, s)
                if not model.reasons(st, s)]
        want = [(i, p, *[t[c] for c in s.typed_columns]) for i, p, t in docs]
        assert as_bag(typed_job(spark, folder).collect()) == as_bag(want)
        first, last, singles = {}, {}, []
        for i, p, t in sorted(docs, key=lambda d: (d[0], d[1])):
            key = tuple(t[k] for k in s.key)
            if any(k is None for k in key):
                singles.append((i, p, *[t[c] for c in s.typed_columns], i, p))
                continue
            first.setdefault(key, (i, p))
            last[key] = (i, p, t)
        want = [(i, p, *[t[c] for c in s.typed_columns], *first[k]) for k, (i, p, t) in last.items()]
        assert as_bag(last_job(spark, folder).collect()) == as_bag(want + singles)


@pytest.mark.parametrize("sample", SAMPLES)
def test_rebuild_and_replay(spark, data_dir, sample):
    folder = str(data_dir / sample)
    raw = table(spark, folder, "raw_pages")
    for s, job in ((INVOICES, jobs.rebuild_invoice_target), (EXPENSES, jobs.rebuild_expense_target)):
        want = model.sync(raw, [], s)
        assert as_bag(job(spark, folder).select(*s.target_columns).collect()) == as_bag(want)
    newest = {}
    for r in raw:
        if r["entity"] == "invoices":
            newest[r["account"]] = max(newest.get(r["account"], r["run_id"]), r["run_id"])
    picked = [r for r in raw if r["entity"] == "invoices" and r["run_id"] == newest[r["account"]]]
    want = model.sync(picked, table(spark, folder, "invoice_target"), INVOICES)
    got = jobs.replay_latest_invoice_runs(spark, folder).select(*INVOICES.target_columns)
    assert as_bag(got.collect()) == as_bag(want)


def landed_model(spark, folder):
    """The new raw-log rows for the recorded fetches, built one row at a time."""
    fetches = table(spark, folder, "page_fetches")
    raw = table(spark, folder, "raw_pages")
    once = {}
    for f in fetches:
        once.setdefault((f["request_id"], f["attempt"]), f)
    top_import = max([r["import_id"] for r in raw] or [0])
    top_run = max([r["run_id"] for r in raw] or [0])
    runs = {k: top_run + 1 + n for n, k in enumerate(sorted({(f["entity"], f["account"]) for f in once.values()}))}
    rows = []
    ordered = sorted(once.values(), key=lambda f: (f["fetched_at"], f["request_id"], f["attempt"]))
    for n, f in enumerate(ordered):
        body = f["body"]
        try:
            text = None if body is None else bytes(body).decode("utf-8")
        except UnicodeDecodeError:
            text = None
        rows.append({"import_id": top_import + 1 + n, "entity": f["entity"],
                     "run_id": runs[(f["entity"], f["account"])], "account": f["account"],
                     "page": f["page"], "status": f["status"], "created_at": model.NOW,
                     "response_json": text})
    return rows


@pytest.mark.parametrize("sample", SAMPLES)
def test_landing_and_syncing_fetched_pages(spark, data_dir, sample):
    folder = str(data_dir / sample)
    landed = landed_model(spark, folder)
    cols = ["import_id", "entity", "run_id", "account", "page", "status", "created_at", "response_json"]
    got = jobs.land_responses(spark, folder).select(*cols).collect()
    assert as_bag(got) == as_bag([tuple(r[c] for c in cols) for r in landed])
    for s, job, t in ((INVOICES, jobs.land_and_sync_fetched_invoices, "invoice_target"),
                      (EXPENSES, jobs.land_and_sync_fetched_expenses, "expense_target")):
        want = model.sync(landed, table(spark, folder, t), s)
        assert as_bag(job(spark, folder).select(*s.target_columns).collect()) == as_bag(want)


@pytest.mark.parametrize("sample", SAMPLES)
def test_reports_after_the_sync(spark, data_dir, sample):
    folder = str(data_dir / sample)
    raw = table(spark, folder, "raw_pages")
    inv = [dict(zip(INVOICES.target_columns, r))
           for r in model.sync(raw, table(spark, folder, "invoice_target"), INVOICES)]
    exp = [dict(zip(EXPENSES.target_columns, r))
           for r in model.sync(raw, table(spark, folder, "expense_target"), EXPENSES)]
    g = defaultdict(list)
    for r in inv:
        g[(r["your_name"], month(r["issued_on"]))].append(r["subtotal"])
    want = [(n, m, len(v), dsum(v)) for (n, m), v in g.items()]
    assert as_bag(jobs.invoice_subtotal_by_issuer_month(spark, folder).collect()) == as_bag(want)
    g = defaultdict(list)
    for r in exp:
        g[(r["supplier_ic"], month(r["issued_on"]))].append(r)
    want = [(ic, m, len(v), dsum(x["subtotal"] for x in v),
             dsum(x["subtotal"] for x in v if x["del_flg"] == "Y")) for (ic, m), v in g.items()]
    assert as_bag(jobs.expense_subtotal_by_supplier_month(spark, folder).collect()) == as_bag(want)
    for rows, job, ic, name in ((inv, jobs.client_registry, "client_ic", "client_name"),
                                (exp, jobs.supplier_registry, "supplier_ic", "supplier_name")):
        g = defaultdict(list)
        for r in rows:
            if r[ic] is not None:
                g[r[ic]].append(r)
        want = []
        for k, v in g.items():
            days = [x["issued_on"] for x in v if x["issued_on"] is not None]
            want.append((k, tuple(sorted({x[name] for x in v if x[name] is not None})), len(v),
                         min(days) if days else None, max(days) if days else None,
                         dsum(x["subtotal"] for x in v)))
        assert as_bag(job(spark, folder).collect()) == as_bag(want)


@pytest.mark.parametrize("sample", SAMPLES)
def test_soft_deletes_widths_and_account_health(spark, data_dir, sample):
    folder = str(data_dir / sample)
    raw = table(spark, folder, "raw_pages")
    order = sorted(((i, p, model.typed(st, EXPENSES)) for i, p, _, st in model.documents(raw, EXPENSES)
                    if not model.reasons(st, EXPENSES)), key=lambda d: (d[0], d[1]))
    last = {}
    for _, _, t in order:
        if t["id_source"] is not None:
            last[t["id_source"]] = t
    want = [(r["expense_id"], r["id_source"], r["deletion_type"], r["deleted_dt"], r["subtotal"],
             last[r["id_source"]]["subtotal"])
            for r in table(spark, folder, "expense_target")
            if r["del_flg"] == "Y" and r["id_source"] in last]
    assert as_bag(jobs.soft_deleted_expenses_touched(spark, folder).collect()) == as_bag(want)

    codes = defaultdict(lambda: [0, set()])
    for s in (INVOICES, EXPENSES):
        for _, _, acct, st in model.documents(raw, s):
            for code in model.reasons(st, s):
                codes[(s.entity, code)][0] += 1
                codes[(s.entity, code)][1].add(acct)
    want = [(e, c, n, len(a)) for (e, c), (n, a) in codes.items()]
    assert as_bag(jobs.width_violation_summary(spark, folder).collect()) == as_bag(want)

    rejected = Counter(r["account"] for r in raw if model.page_reason(r["status"], r["response_json"]))
    last_run = defaultdict(dict)
    for r in raw:
        cur = last_run[r["account"]].get(r["entity"])
        last_run[r["account"]][r["entity"]] = r["created_at"] if cur is None else max(cur, r["created_at"])
    newest = {}
    for t in table(spark, folder, "token_log"):
        if t["account"] is None:
            continue
        k = (t["crtd_dt"], t["token_id"])
        if t["account"] not in newest or k > newest[t["account"]][0]:
            newest[t["account"]] = (k, t["token"])
    want = [(a["account"], a["active_flg"], last_run[a["account"]].get("invoices"),
             last_run[a["account"]].get("expenses"), rejected.get(a["account"], 0),
             a["account"] in newest and newest[a["account"]][1] is not None)
            for a in table(spark, folder, "api_accounts")]
    assert as_bag(jobs.account_sync_health(spark, folder).collect()) == as_bag(want)


@pytest.mark.parametrize("sample", SAMPLES)
def test_fetching_laws(spark, data_dir, sample):
    folder = str(data_dir / sample)
    accounts = table(spark, folder, "api_accounts")
    got = jobs.fetch_pages(spark, folder).collect()
    auth = jobs.authorize_requests(spark, folder).collect()
    sent = {(r.account, r.entity, r.page) for r in auth if r.error is None}
    assert {(r.account, r.entity, r.page) for r in got} == sent and len(got) == len(sent)
    assert "authorization" not in jobs.fetch_pages(spark, folder).columns
    paged = jobs.fetch_all_pages(spark, folder).collect()
    by_listing = defaultdict(list)
    for r in paged:
        by_listing[(r.account, r.entity)].append(r)
    for rs in by_listing.values():
        pages = sorted(r.page for r in rs)
        assert pages == list(range(1, len(pages) + 1))
        for r in sorted(rs, key=lambda r: r.page)[:-1]:
            ok, arr = model.parse(bytes(r.body).decode()) if r.body is not None else (False, None)
            assert r.status is not None and 200 <= r.status <= 299 and ok and len(arr) >= 40
    assert len(accounts) >= len({a for a, _ in by_listing})
    recorded = {(f["account"], f["entity"], f["page"], f["attempt"]): f["status"]
                for f in table(spark, folder, "page_fetches")}

    def retryable(status):
        return status is not None and (status == 429 or 500 <= status <= 599)

    def answer(account, entity, page, attempt):
        return recorded.get((account, entity, page, attempt))

    # the expected retries: attempt a+1 follows a retryable answer to attempt a, up to 3,
    # for requests whose account has a usable token
    want = []
    for (a, e, p, att), status in recorded.items():
        if att != 1 or (a, e, p) not in sent:
            continue
        k, st = 1, status
        while retryable(st) and k < 3:
            k += 1
            st = answer(a, e, p, k)
            want.append((a, e, p, k, st))
    got = [(r.account, r.entity, r.page, r.status) for r in jobs.retry_throttled_pages(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(((a, e, p, st) for a, e, p, _, st in want), key=repr)
