"""The scheduled run as a whole: against the row model, twice in a row, and after breaking off."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import model
from helpers import as_bag
from pagesync import jobs
from pagesync.plans import pipelines
from pagesync.spec import EXPENSES, INVOICES

SPECS = (INVOICES, EXPENSES)
TABLE = {"invoices": "invoice_target", "expenses": "expense_target"}


def rows(spark, folder, table):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]


def usable_accounts(spark, folder):
    """Accounts whose newest token, the new replies included, is one."""
    log = [(r["crtd_dt"], r["token_id"], r["account"], r["token"]) for r in rows(spark, folder, "token_log")]
    replies = sorted(rows(spark, folder, "token_responses"), key=lambda r: (r["received_at"], r["response_id"]))
    top = max(r[1] for r in log)
    for r in replies:
        found = re.search('"access_token":"([^"]+)"', (r["body"] or "")[:4000])
        token = found and found[1]
        if token is None or len(token.encode()) <= 800:
            top += 1
            log.append((model.NOW, top, r["account"], token))
    newest = {}
    for entry in sorted(log, key=lambda r: r[:2]):
        newest[entry[2]] = entry[3]
    return {a for a, token in newest.items() if token is not None}


def landed(spark, folder, usable):
    """New raw-log rows, as dicts, of the accounts that can authorize."""
    once = {(r["request_id"], r["attempt"]): r for r in rows(spark, folder, "page_fetches") if r["account"] in usable}
    top, out = max(r["import_id"] for r in rows(spark, folder, "raw_pages")), []
    for i, r in enumerate(sorted(once.values(), key=lambda r: (r["fetched_at"], r["request_id"], r["attempt"])), top + 1):
        try:
            body = None if r["body"] is None else bytes(r["body"]).decode()
        except UnicodeDecodeError:
            body = None
        out.append({**r, "import_id": i, "response_json": body})
    return out


def expected_report(spark, folder, usable, raw):
    out = []
    for account, entity in {(r["account"], r["entity"]) for r in rows(spark, folder, "page_fetches")}:
        spec = next(s for s in SPECS if s.entity == entity)
        if account not in usable:
            out.append((account, entity, True, *[0] * 6))
            continue
        pages = [r for r in raw if r["account"] == account and r["entity"] == entity]
        docs = [d for d in model.documents(raw, spec) if d[2] == account]
        bad = [d for d in docs if model.reasons(d[3], spec)]
        winners, own = {}, []
        for i, p, a, d in sorted(model.documents(raw, spec), key=lambda d: d[:2]):
            if not model.reasons(d, spec):
                key = tuple(model.typed(d, spec)[k] for k in spec.key)
                if None in key:
                    own.append(a)
                else:
                    winners[key] = a
        held = Counter(tuple(r[k] for k in spec.key) for r in rows(spark, folder, TABLE[entity]))
        mine = [k for k, a in winners.items() if a == account]
        out.append((account, entity, False, len(pages),
                    sum(model.page_reason(r["status"], r["response_json"]) is not None for r in pages), len(docs), len(bad),
                    own.count(account) + sum(k not in held for k in mine), sum(held[k] for k in mine)))
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_run_and_report_match_the_row_model(spark, data_dir, tmp_path, sample):
    folder, state = str(data_dir / sample), str(tmp_path / "state")
    usable = usable_accounts(spark, folder)
    raw = landed(spark, folder, usable)
    got = jobs.scheduled_sync_run(spark, folder, state)
    assert as_bag(got.collect()) == as_bag(expected_report(spark, folder, usable, raw))
    for spec in SPECS:
        want = model.sync(raw, rows(spark, folder, TABLE[spec.entity]), spec)
        target = jobs._target(spark, folder, spec, state).select(*spec.target_columns)
        assert as_bag(target.collect()) == as_bag(want)


def block(spark, data_dir, tmp_path):
    """A copy of the sample's tables in which one of two fetched accounts has no usable newest token."""
    folder = tmp_path / "tables"
    for name in ("raw_pages", "invoice_target", "expense_target", "token_log"):
        (folder / f"{name}.parquet").parent.mkdir(exist_ok=True)
        (folder / f"{name}.parquet").symlink_to(data_dir / "sf0.001" / f"{name}.parquet")
    read = lambda name: spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet"))
    fetches = read("page_fetches").where("account is not null")
    copies = fetches.withColumns({"account": F.lit("blocked-account"), "request_id": F.col("request_id") + 100_000})
    fetches.unionByName(copies).write.parquet(str(folder / "page_fetches.parquet"))
    account = fetches.first().account
    good = '{"access_token":"made-up-for-the-test"}'
    replies = [(10**6 + i, a, body) for i, (a, body) in enumerate(
        [*((a.account, good) for a in fetches.select("account").distinct().collect()),
         ("blocked-account", good), ("blocked-account", '{"error":"expired"}')])]
    spark.createDataFrame(replies, "response_id long, account string, body string").select(
        "response_id", "account", F.lit("2026-06-30").cast("timestamp_ntz").alias("received_at"),
        F.lit(200).alias("status"), "body").write.parquet(str(folder / "token_responses.parquet"))
    return str(folder), account


def test_next_run_goes_on_from_this_one(spark, data_dir, tmp_path, monkeypatch):
    folder, account = block(spark, data_dir, tmp_path)
    state = str(tmp_path / "state")
    with pytest.raises(RuntimeError, match="blocked-account"):
        jobs.scheduled_sync_run(spark, folder, str(tmp_path / "strict"), strict=True)
    first = jobs.scheduled_sync_run(spark, folder, state).collect()
    assert {r.blocked for r in first if r.account == account} == {False}
    assert [r.pages for r in first if r.account == "blocked-account"] == [0] * sum(r.account == "blocked-account" for r in first)
    assert sum(r.inserted + r.updated_rows for r in first) > 0

    # The second run breaks off between landing and the second sync; the third makes up for it.
    whole = pipelines.sync
    def break_off(pages, target, spec, *rest):
        if spec is EXPENSES:
            raise OSError("lost")
        return whole(pages, target, spec, *rest)
    monkeypatch.setattr(pipelines, "sync", break_off)
    with pytest.raises(OSError):
        jobs.scheduled_sync_run(spark, folder, state)
    monkeypatch.undo()
    third = jobs.scheduled_sync_run(spark, folder, state).collect()
    pages = {(r.account, r.entity): r.pages for r in first}
    for r in third:
        assert r.pages == pages[r.account, r.entity] * (2 if r.entity == "expenses" else 1)

    log = jobs._raw(spark, folder, state)
    assert log.count() == log.select("import_id").distinct().count()
    tokens = jobs._token_log(spark, folder, state)
    assert tokens.count() == tokens.select("token_id").distinct().count()
    for spec in SPECS:
        target = jobs._target(spark, folder, spec, state)
        assert target.count() == target.select(spec.id_column).distinct().count()
        whole_keys = target.where(" and ".join(f"{k} is not null" for k in spec.key))
        before = {r[0] for r in spark.read.parquet(f"{folder}/{TABLE[spec.entity]}.parquet").select(spec.id_column).collect()}
        new = whole_keys.where(~F.col(spec.id_column).isin(list(before)))
        assert new.count() == new.select(*spec.key).distinct().count()
