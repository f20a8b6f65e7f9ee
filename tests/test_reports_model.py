"""Raw-log and target reports against brute-force versions built on the row model."""

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import model
from helpers import as_bag
from pagesync import jobs
from pagesync.spec import EXPENSES, INVOICES

SAMPLES = ["sf0.01", "odd"]
SPECS = (INVOICES, EXPENSES)


@pytest.fixture(scope="module")
def world(spark, data_dir):
    """Per sample: raw rows, pages by import_id, staged documents and typed accepted rows."""
    out = {}
    for sample in SAMPLES:
        folder = str(data_dir / sample)
        raw = [r.asDict() for r in spark.read.parquet(f"{folder}/raw_pages.parquet").collect()]
        pages = {r["import_id"]: r for r in raw}
        docs = {s.entity: model.documents(raw, s) for s in SPECS}
        typed = {}
        for s in SPECS:
            typed[s.entity] = [(i, p, a, model.typed(st, s)) for i, p, a, st in docs[s.entity]
                               if not model.reasons(st, s)]
        targets = {s.entity: [r.asDict() for r in spark.read.parquet(
            f"{folder}/{'invoice' if s is INVOICES else 'expense'}_target.parquet").collect()]
            for s in SPECS}
        out[sample] = dict(folder=folder, raw=raw, pages=pages, docs=docs, typed=typed,
                           targets=targets)
    return out


NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def by_value(row):
    """Numeric texts compare by value: '14570.70' equals '14570.7'."""
    return tuple(Decimal(v).normalize() if isinstance(v, str) and NUMBER.match(v) else v
                 for v in row)


def winners(rows, spec):
    """Last version per non-NULL key, in (import_id, pos) order."""
    last = {}
    for i, p, a, t in sorted(rows, key=lambda r: (r[0], r[1])):
        key = tuple(t[k] for k in spec.key)
        if all(k is not None for k in key):
            last[key] = (i, p, a, t)
    return last


@pytest.mark.parametrize("sample", SAMPLES)
def test_document_change_feed(spark, world, sample):
    w = world[sample]
    want = []
    for s in SPECS:
        prev = {}
        for i, p, _, t in sorted(w["typed"][s.entity], key=lambda r: (r[0], r[1])):
            key = tuple(t[k] for k in s.key)
            if any(k is None for k in key):
                continue
            name = t.get("your_name")
            if key not in prev:
                want.append((s.entity, t["id_source"], name, i, p, "new", ()))
            else:
                diff = tuple(sorted(c for c in s.updated if t[c] != prev[key][c]))
                if diff:
                    want.append((s.entity, t["id_source"], name, i, p, "changed", diff))
            prev[key] = t
    got = jobs.document_change_feed(spark, w["folder"]).collect()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("sample", SAMPLES)
def test_target_drift_and_orphans(spark, world, sample):
    w = world[sample]
    orphans = []
    for s, job in ((INVOICES, jobs.target_drift_invoices), (EXPENSES, jobs.target_drift_expenses)):
        win = winners(w["typed"][s.entity], s)
        seen = {tuple(t[k] for k in s.key) for _, _, _, t in w["typed"][s.entity]}
        want = []
        for row in w["targets"][s.entity]:
            key = tuple(row[k] for k in s.key)
            if any(k is None for k in key) or key not in seen:
                orphans.append((s.entity, row[s.id_column], row["id_source"],
                                row.get("your_name"), row["issued_on"]))
            if any(k is None for k in key) or key not in win:
                continue
            t = win[key][3]
            diff = tuple(sorted(c for c in s.updated if row[c] != t[c]))
            if diff:
                want.append((row[s.id_column], *key, diff))
        assert as_bag(job(spark, w["folder"]).collect()) == as_bag(want)
    assert as_bag(jobs.orphan_target_rows(spark, w["folder"]).collect()) == as_bag(orphans)


@pytest.mark.parametrize("sample", SAMPLES)
def test_raw_log_summary(spark, world, sample):
    w = world[sample]
    groups = defaultdict(list)
    for r in w["raw"]:
        groups[(r["entity"], r["account"], r["run_id"])].append(r)
    want = []
    for (e, a, run), rs in groups.items():
        valid = [r for r in rs if not model.page_reason(r["status"], r["response_json"])]
        docs = sum(len(model.parse(r["response_json"])[1]) for r in valid)
        nbytes = sum(len(r["response_json"].encode()) for r in rs if r["response_json"] is not None)
        want.append((e, a, run, len(rs), len(valid), docs, nbytes,
                     min(r["created_at"] for r in rs), max(r["created_at"] for r in rs),
                     max(r["page"] for r in rs)))
    assert as_bag(jobs.raw_log_summary(spark, w["folder"]).collect()) == as_bag(want)


@pytest.mark.parametrize("sample", SAMPLES)
def test_document_versions_and_overlap(spark, world, sample):
    w = world[sample]
    agg = defaultdict(list)
    pages_of = defaultdict(set)
    for s in SPECS:
        for i, p, a, st in w["docs"][s.entity]:
            if st["id"] is None:
                continue
            pg = w["pages"][i]
            agg[(s.entity, st["id"])].append((i, a, pg["run_id"], st["updated_at"]))
            pages_of[(pg["run_id"], s.entity, st["id"])].add(pg["page"])
    want = [(e, i, len(v), len({x[3] for x in v if x[3] is not None}), len({x[2] for x in v}),
             min(x[0] for x in v), max(x[0] for x in v), len({x[1] for x in v}))
            for (e, i), v in agg.items()]
    assert as_bag(jobs.document_versions(spark, w["folder"]).collect()) == as_bag(want)
    want = [(run, e, i, tuple(sorted(ps))) for (run, e, i), ps in pages_of.items() if len(ps) >= 2]
    assert as_bag(jobs.pagination_overlap(spark, w["folder"]).collect()) == as_bag(want)


def tag_class(doc):
    if not isinstance(doc, dict):
        return "none"
    v = doc.get("tags")
    if isinstance(v, list):
        return "none" if len(v) == 0 else ("one" if len(v) == 1 else "many")
    if v is None or isinstance(v, dict):
        return "none"
    return "one"


@pytest.mark.parametrize("sample", SAMPLES)
def test_multi_tag_loss_and_null_keys(spark, world, sample):
    w = world[sample]
    c = defaultdict(Counter)
    for r in w["raw"]:
        if model.page_reason(r["status"], r["response_json"]):
            continue
        for d in model.parse(r["response_json"])[1]:
            k = (r["account"], r["entity"])
            c[k]["documents"] += 1
            c[k][tag_class(d)] += 1
    want = [(a, e, n["documents"], n["none"], n["one"], n["many"]) for (a, e), n in c.items()]
    assert as_bag(jobs.multi_tag_loss(spark, w["folder"]).collect()) == as_bag(want)
    nk = defaultdict(Counter)
    for s in SPECS:
        for _, _, a, t in w["typed"][s.entity]:
            k = (a, s.entity)
            ni, nn = t["id_source"] is None, t.get("your_name", "") is None
            nk[k]["ni"] += ni
            nk[k]["nn"] += nn
            nk[k]["na"] += ni or nn
    want = [(a, e, n["ni"], n["nn"], n["na"]) for (a, e), n in nk.items() if n["na"] > 0]
    assert as_bag(jobs.null_key_documents(spark, w["folder"]).collect()) == as_bag(want)


@pytest.mark.parametrize("sample", SAMPLES)
def test_sync_reports(spark, world, sample):
    w = world[sample]
    for s, job in ((INVOICES, jobs.sync_invoice_report), (EXPENSES, jobs.sync_expense_report)):
        stats = defaultdict(Counter)
        for r in w["raw"]:
            if r["entity"] != s.entity:
                continue
            st = stats[r["account"]]
            st["pages"] += 1
            if model.page_reason(r["status"], r["response_json"]):
                st["rejected_pages"] += 1
            else:
                st["documents"] += len(model.parse(r["response_json"])[1])
        for i, p, a, staged in w["docs"][s.entity]:
            stats[a]["rejected_documents"] += bool(model.reasons(staged, s))
        tkeys = Counter(tuple(r[k] for k in s.key) for r in w["targets"][s.entity]
                        if all(r[k] is not None for k in s.key))
        win = list(winners(w["typed"][s.entity], s).items())
        singles = [(None, row) for row in w["typed"][s.entity]
                   if any(row[3][k] is None for k in s.key)]
        for key, (i, p, a, t) in win + [(k, r) for k, r in singles]:
            st = stats[a]
            st["winners"] += 1
            n = tkeys.get(key, 0) if key is not None else 0
            st["inserted"] += n == 0
            st["updated_rows"] += n
        cols = ["pages", "rejected_pages", "documents", "rejected_documents", "winners",
                "inserted", "updated_rows"]
        want = [(a, *[st[c] for c in cols]) for a, st in stats.items()]
        assert as_bag(job(spark, w["folder"]).collect()) == as_bag(want)


@pytest.mark.parametrize("sample", SAMPLES)
def test_current_full_and_status(spark, world, sample):
    w = world[sample]
    for s, full, status in ((INVOICES, jobs.current_invoice_documents_full, jobs.invoice_status_by_account),
                            (EXPENSES, jobs.current_expense_documents_full, jobs.expense_status_by_account)):
        staged = {(i, p): (a, st) for i, p, a, st in w["docs"][s.entity]}
        picks = [(v[0], v[1]) for v in winners(w["typed"][s.entity], s).values()]
        picks += [(i, p) for i, p, a, t in w["typed"][s.entity] if any(t[k] is None for k in s.key)]
        want = [(i, p, staged[(i, p)][0], *[staged[(i, p)][1][f] for f in s.fields]) for i, p in picks]
        got = full(spark, w["folder"]).collect()
        assert len(got) == len(want)
        assert as_bag(map(by_value, got)) == as_bag(map(by_value, want))
        agg = defaultdict(lambda: [0, None])
        for i, p, a, *vals in want:
            st = dict(zip(s.fields, vals))
            g = agg[(a, st["status"])]
            g[0] += 1
            if st["subtotal"] is not None:
                v = Decimal(st["subtotal"]).quantize(Decimal("1e-10"))
                g[1] = v if g[1] is None else g[1] + v
        want_s = [(a, stt, n, tot) for (a, stt), (n, tot) in agg.items()]
        assert as_bag(status(spark, w["folder"]).collect()) == as_bag(want_s)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_fetch_run_plan(spark, data_dir, sample):
    folder = str(data_dir / sample)
    raw = [r.asDict() for r in spark.read.parquet(f"{folder}/raw_pages.parquet").collect()]
    want = []
    for account in [r.account for r in spark.read.parquet(f"{folder}/api_accounts.parquet").collect()]:
        for s in SPECS:
            landed = [r for r in raw if account is not None and (r["account"], r["entity"]) == (account, s.entity)]
            last = max((r["run_id"] for r in landed), default=None)
            sizes = [(r["page"], len(model.parse(r["response_json"])[1])) for r in landed
                     if r["run_id"] == last and not model.page_reason(r["status"], r["response_json"])]
            short, full = [p for p, n in sizes if n < 40], [p for p, n in sizes if n >= 40]
            pages = min(short) if short else max([3, *(p + 1 for p in full)])
            want.append((account, s.entity, last, pages, bool(short), pages - 3))
    assert as_bag(jobs.fetch_run_plan(spark, folder).collect()) == as_bag(want)
