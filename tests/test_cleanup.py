"""Repair of the invoice target, closed accounts, payment forecast and VAT, against brute-force versions."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import model
from helpers import as_bag
from pagesync import jobs
from pagesync.plans import cleanup
from pagesync.plans.cleanup import ACCOUNT_TABLES
from pagesync.plans.debts import payment_forecast
from pagesync.spec import EXPENSES, INVOICES, RAW_LOG_SCHEMA
from test_debts import amount, newest

SAMPLES = ["sf0.01", "odd"]
SPECS = {"invoice_target": INVOICES, "expense_target": EXPENSES}


def rows(spark, folder, table):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]


def day(text):
    return dt.date(*map(int, model.DAY.match(text).groups())) if text and model.is_day(text) else None


def kept_rows(target):
    groups = defaultdict(list)
    for r in target:
        values = [r[c] for c in INVOICES.typed_columns]
        groups[r["id_source"] if r["id_source"] is not None else tuple(values)].append(r)
    return [max(g, key=lambda r: (r["your_name"] is not None, r["upd_dt"], r["invoice_id"])) for g in groups.values()]


@pytest.mark.parametrize("sample", SAMPLES)
def test_one_row_per_invoice_is_kept(spark, data_dir, tmp_path, sample):
    stored = spark.read.parquet(str(data_dir / sample / "invoice_target.parquet"))
    # Made-up leftovers: renamed issuers, rows without a name or id inserted by several runs, ties.
    third = stored.where("invoice_id % 3 = 0")
    later = F.col("upd_dt") + F.expr("interval 1 day")
    changes = [{"your_name": F.lit("renamed"), "upd_dt": later}, {"your_name": F.lit(None).cast("string"), "upd_dt": later},
               {"your_name": F.lit("same day")}, {"id_source": F.lit(None).cast("decimal(38,0)")},
               {"id_source": F.lit(None).cast("decimal(38,0)"), "upd_dt": later}]
    piled = stored
    for i, change in enumerate(changes, 1):
        piled = piled.unionByName(third.withColumns({"invoice_id": F.col("invoice_id") + i * 1_000_000, **change}))
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    piled.write.parquet(f"{folder}/invoice_target.parquet")
    target = rows(spark, folder, "invoice_target")
    want = kept_rows(target)
    assert len(want) < len(target) - 1.5 * third.count()
    got = jobs.clean_invoice_target(spark, folder, state)
    assert as_bag(got.select(*target[0]).collect()) == as_bag(r.values() for r in want)
    assert jobs.clean_invoice_target(spark, folder, state).count() == len(want)
    marked = cleanup.mark_repeated_invoices(spark.read.parquet(f"{folder}/invoice_target.parquet"))
    assert {r.kept_id for r in marked.collect()} == {r["invoice_id"] for r in want} and marked.count() == len(target)


def closed_accounts(accounts):
    flags = defaultdict(set)
    for r in accounts:
        flags[r["account"]].add(r["active_flg"])
    return {a for a, f in flags.items() if f == {"N"}}


@pytest.mark.parametrize("sample", SAMPLES)
def test_closed_accounts_move_out_of_every_table(spark, data_dir, tmp_path, sample):
    folder = str(tmp_path / "tables")
    for name in [*ACCOUNT_TABLES, *SPECS]:
        df = spark.read.parquet(str(data_dir / sample / f"{name}.parquet"))
        if name == "api_accounts":  # close one account of several
            one = df.agg(F.min("account")).first()[0]
            df = df.withColumn("active_flg", F.when(F.col("account") == one, "N").otherwise(F.col("active_flg")))
        df.write.parquet(f"{folder}/{name}.parquet")
    tables = {name: rows(spark, folder, name) for name in [*ACCOUNT_TABLES, *SPECS]}
    closed = closed_accounts(tables["api_accounts"])
    assert closed
    want = {name: sum(r["account"] in closed for r in tables[name]) for name in ACCOUNT_TABLES}
    for name, spec in SPECS.items():
        owners = defaultdict(set)
        for _, _, a, d in model.documents(tables["raw_pages"], spec):
            if not model.reasons(d, spec):
                owners[model.typed(d, spec)["id_source"]].add(a in closed)
        want[name] = sum(r["id_source"] is not None and owners.get(r["id_source"]) == {True} for r in tables[name])
    out = str(tmp_path / "out")
    got = cleanup.move_out_closed_accounts(spark, folder, out).collect()
    assert {r.table_name: (r.moved, r.kept) for r in got} == {n: (m, len(tables[n]) - m) for n, m in want.items()}
    for name, before in tables.items():
        parts = [r for part in ("moved", "kept") for r in rows(spark, f"{out}/{part}", name)]
        assert as_bag(r.values() for r in parts) == as_bag(r.values() for r in before)
    again = cleanup.move_out_closed_accounts(spark, f"{out}/kept", str(tmp_path / "again"))
    assert {r.moved for r in again.collect()} == {0}


def lower_median(values):
    return sorted(values)[(len(values) - 1) // 2] if values else None


def forecast(raw):
    unpaid, of_client, of_account = [], defaultdict(list), defaultdict(list)
    for account, d in newest(raw, INVOICES):
        left, due, paid, client = (amount(d["remaining_native_amount"]), day(d["due_on"]), day(d["paid_on"]),
                                   d["client_registration_no"])
        if left == 0 and due and paid:
            of_account[account].append((paid - due).days)
            of_client[account, client].append((paid - due).days)
        if left:
            unpaid.append((account, model.typed(d, INVOICES)["id_source"], client, left, due))
    out = []
    for account, number, client, left, due in unpaid:
        delay = lower_median(of_client.get((account, client), []) if client is not None else [])
        delay = lower_median(of_account[account]) if delay is None else delay
        expected = due + dt.timedelta(delay) if due and delay is not None else None
        out.append((account, number, client, left, due, delay, expected))
    return out


@pytest.mark.parametrize("sample", SAMPLES)
def test_forecast_and_vat(spark, data_dir, sample):
    folder = str(data_dir / sample)
    raw = rows(spark, folder, "raw_pages")
    assert as_bag(jobs.payment_forecast(spark, folder).collect()) == as_bag(forecast(raw))
    sums = defaultdict(lambda: [0, 0, 0])
    for side, spec in enumerate((INVOICES, EXPENSES)):
        for account, d in newest(raw, spec):
            if spec is INVOICES and (d["document_type"] == "proforma" or d["status"] == "cancelled"):
                continue
            due, total, net = day(d["taxable_fulfillment_due"]), amount(d["native_total"]), amount(d["native_subtotal"])
            found = sums[account, due and due.replace(day=1)]
            if total is None or net is None:
                found[2] += 1
            else:
                found[side] += total - net
    assert as_bag(jobs.vat_by_month(spark, folder).collect()) == as_bag(
        (*k, out, paid, out - paid, missing) for k, (out, paid, missing) in sums.items())


def test_forecast_falls_back_to_the_account(spark):
    # Made-up invoices: client, amount left, due and paid dates.
    cases = [("7", 0, "2026-01-10", "2026-01-15"), ("7", 0, "2026-01-10", "2026-01-08"), ("8", 0, "2026-01-10", "2026-02-09"),
             ("7", 5, "2026-03-01", None), ("9", 5, "2026-03-01", None), (None, 5, "2026-02-30", None), ("8", -1, "2026-03-01", None)]

    def text(value):
        return "null" if value is None else f'"{value}"'
    page = ",".join(f'{{"id":{i},"client_registration_no":{text(c)},"remaining_native_amount":"{left}",'
                    f'"due_on":{text(due)},"paid_on":{text(paid)}}}' for i, (c, left, due, paid) in enumerate(cases))
    raw = spark.createDataFrame([(1, "invoices", 1, "acc", 1, 200, None, f"[{page}]")], RAW_LOG_SCHEMA)
    got = {int(r.id_source): (r.usual_delay, r.expected_on) for r in payment_forecast(raw).collect()}
    assert got == {3: (-2, dt.date(2026, 2, 27)), 4: (5, dt.date(2026, 3, 6)), 5: (5, None), 6: (30, dt.date(2026, 3, 31))}
