"""Debt reports against brute-force versions built on the row model."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

import model
from helpers import as_bag
from pagesync import jobs
from pagesync.plans.debts import mutual_debts, receivables_aging
from pagesync.spec import EXPENSES, INVOICES, RAW_LOG_SCHEMA


def amount(text):
    return Decimal(text).quantize(Decimal("1e-10"), ROUND_HALF_UP) if text and model.DEC.match(text) else None


def newest(raw, spec):
    """Staged fields of the last accepted document per account and id."""
    last = {}
    for i, p, account, staged in sorted(model.documents(raw, spec), key=lambda r: (r[0], r[1])):
        if not model.reasons(staged, spec):
            number = model.typed(staged, spec)["id_source"]
            if number is not None:
                last[account, number] = staged
    return [(account, staged) for (account, _), staged in last.items()]


def bucket(text):
    try:
        late = (dt.date(2026, 7, 1) - dt.date(*map(int, model.DAY.match(text or "").groups()))).days
    except (AttributeError, ValueError):
        return "undated"
    return next((name for most, name in [(0, "not_due"), (30, "1-30"), (60, "31-60"), (90, "61-90")] if late <= most),
                "over_90")


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_debt_reports(spark, data_dir, sample):
    folder = str(data_dir / sample)
    raw = [r.asDict() for r in spark.read.parquet(f"{folder}/raw_pages.parquet").collect()]
    aging, owed, owing = defaultdict(list), defaultdict(Decimal), defaultdict(Decimal)
    for account, d in newest(raw, INVOICES):
        value = amount(d["remaining_native_amount"])
        if value:
            aging[account, d["client_registration_no"], bucket(d["due_on"])].append(value)
            owed[account, d["client_registration_no"]] += value
    for account, d in newest(raw, EXPENSES):
        if d["status"] in ("open", "overdue"):
            owing[account, d["supplier_registration_no"]] += amount(d["native_total"]) or 0
    assert as_bag(jobs.receivables_aging(spark, folder).collect()) == as_bag(
        (*k, len(v), sum(v)) for k, v in aging.items())
    assert as_bag(jobs.mutual_debts(spark, folder).collect()) == as_bag(
        (*k, v, owing[k], min(v, owing[k])) for k, v in owed.items() if k[1] is not None and v > 0 and owing[k] > 0)


def test_amounts_written_with_an_exponent_count(spark):
    amounts = ["1e10", "12345678.5e0", "100", "2.5e-4"]
    page = ",".join(f'{{"id":{i},"your_name":"a","client_registration_no":"7","remaining_native_amount":{a}}}'
                    for i, a in enumerate(amounts))
    bill = '{"id":1,"status":"open","supplier_registration_no":"7","native_total":2e10}'
    raw = spark.createDataFrame(
        [(1, "invoices", 1, "acc", 1, 200, None, f"[{page}]"), (2, "expenses", 2, "acc", 1, 200, None, f"[{bill}]")],
        RAW_LOG_SCHEMA)
    total = sum(map(Decimal, amounts))
    (aged,) = receivables_aging(raw, dt.date(2026, 7, 1)).collect()
    assert (aged.invoices, aged.remaining) == (4, total)
    (both,) = mutual_debts(raw).collect()
    assert (both.receivable, both.payable, both.set_off) == (total, Decimal("2e10"), total)
