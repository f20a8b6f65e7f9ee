"""Properties of the set-based sync on random batches (ids, names and amounts made up)."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from helpers import as_bag
from pagesync.plans.sync import sync
from pagesync.session import run_dir
from pagesync.sources.targets import empty_target
from pagesync.spec import INVOICES, RAW_LOG_SCHEMA

T0 = dt.datetime(2025, 1, 1)

documents = st.fixed_dictionaries({
    "id": st.one_of(st.integers(1, 6), st.just("x"), st.none()),
    "your_name": st.sampled_from(["Alfa", "Alfa ", "alfa", "Beta", "", None]),
    "number": st.sampled_from(["N-1", "N-2", None]),
    "subtotal": st.one_of(st.sampled_from(["1.5", "-2", "1,5", "0.00000000005"]),
                          st.integers(-5, 5)),
    "issued_on": st.sampled_from(["2024-01-31", "2024-02-30", None]),
    "tags": st.sampled_from([[], ["a"], ["a", "b"], "c"]),
})
pages = st.lists(st.lists(documents, max_size=5), min_size=1, max_size=4)


def raw_rows(page_list, first_id=1):
    return [(first_id + i, "invoices", 1, "acct", i + 1, 200, T0, json.dumps(p))
            for i, p in enumerate(page_list)]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=pages, second=pages)
def test_sync_equals_row_by_row_and_batches_compose(spark, first, second):
    rows = raw_rows(first) + raw_rows(second, first_id=len(first) + 1)
    as_dicts = [dict(zip(RAW_LOG_SCHEMA.names, r)) for r in rows]
    want = model.sync(as_dicts, [], INVOICES)
    raw = spark.createDataFrame(rows, RAW_LOG_SCHEMA)
    whole = sync(raw, empty_target(spark, INVOICES), INVOICES, run_dir(spark, "prop")).target
    assert as_bag(whole.select(*INVOICES.target_columns).collect()) == as_bag(want)
    # the same pages applied as two batches give the same target
    head = spark.createDataFrame(rows[:len(first)], RAW_LOG_SCHEMA)
    tail = spark.createDataFrame(rows[len(first):], RAW_LOG_SCHEMA)
    step = sync(head, empty_target(spark, INVOICES), INVOICES, run_dir(spark, "prop")).target
    step = sync(tail, step, INVOICES, run_dir(spark, "prop")).target
    assert as_bag(step.collect()) == as_bag(whole.collect())
