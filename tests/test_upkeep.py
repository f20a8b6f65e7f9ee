"""Jobs that keep the tables of a deployment in order, against brute-force versions on the row model."""

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

import model
from helpers import as_bag
from pagesync import jobs
from pagesync.operators.sequence import with_place
from pagesync.plans import archive, history, removals
from pagesync.plans.sync import sync
from pagesync.spec import EXPENSES, INVOICES, RAW_LOG_SCHEMA, target_schema

SAMPLES = ["sf0.001", "odd"]
SPECS = (INVOICES, EXPENSES)


@pytest.fixture(scope="module", params=SAMPLES)
def world(request, spark, data_dir):
    """One sample's folder, raw rows, and typed accepted documents per entity in landing order."""
    folder = str(data_dir / request.param)
    raw = [r.asDict() for r in spark.read.parquet(f"{folder}/raw_pages.parquet").collect()]
    typed = {s.entity: sorted(((i, p, a, model.typed(d, s)) for i, p, a, d in model.documents(raw, s)
                               if not model.reasons(d, s)), key=lambda r: r[:2]) for s in SPECS}
    return folder, raw, typed


def target_rows(spark, folder, spec):
    name = "invoice_target" if spec is INVOICES else "expense_target"
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def key_of(row, spec):
    key = tuple(row[k] for k in spec.key)
    return None if None in key else key


# ------------------------------------------------------------------ removed expenses


def removed(raw):
    """Ids that no account's newest run lists, though their account's newest run reached them."""
    pages = [r for r in raw if r["entity"] == "expenses"]
    docs = defaultdict(list)
    for i, _, _, d in model.documents(raw, EXPENSES):
        created = dt.datetime.fromisoformat(d["created_at"]) if d["created_at"] else None
        number = Decimal(int(d["id"])) if d["id"] and model.INT.match(d["id"]) else None
        docs[i].append((number, created))
    newest = {}
    for r in pages:
        newest[r["account"]] = max(r["run_id"], newest.get(r["account"], r["run_id"]))
    shown = {n for r in pages if r["run_id"] == newest[r["account"]] for n, _ in docs[r["import_id"]]}
    gone = set()
    for account, run in newest.items():
        last = [r for r in pages if r["account"] == account and r["run_id"] == run]
        numbers = {r["page"] for r in last}
        if any(model.page_reason(r["status"], r["response_json"]) for r in last) or numbers != set(range(1, max(numbers) + 1)):
            continue
        ended = any(len(docs[r["import_id"]]) < 40 for r in last)
        since = min((c for r in last for _, c in docs[r["import_id"]] if c), default=None)
        for r in pages:
            if r["account"] == account and r["run_id"] < run:
                gone |= {n for n, c in docs[r["import_id"]] if n is not None and (ended or (c and since and c > since))}
    return gone - shown


def test_removed_expenses_are_flagged(spark, world):
    folder, raw, _ = world
    gone, want = removed(raw), []
    for row in model.sync(raw, target_rows(spark, folder, EXPENSES), EXPENSES):
        row = dict(zip(EXPENSES.target_columns, row))
        if row["id_source"] in gone and row["del_flg"] != "Y":
            row.update(del_flg="Y", deletion_type="source_removed", deleted_dt=model.NOW, upd_dt=model.NOW,
                       upd_by=row["crtd_by"])
        want.append(tuple(row.values()))
    got = jobs.soft_delete_removed_expenses(spark, folder).select(*EXPENSES.target_columns).collect()
    assert as_bag(got) == as_bag(want)


def listing(spark, runs):
    """A raw log of one account: per run its pages, each a list of (id, day of creation)."""
    rows, i = [], 0
    for run, pages in enumerate(runs, 1):
        for page, docs in pages.items():
            i += 1
            body = ",".join(f'{{"id":{n},"created_at":"2024-01-{day:02}T10:00:00+01:00"}}' for n, day in docs)
            rows.append((i, "expenses", run, "a", page, 200, dt.datetime(2024, 2, run), f"[{body}]"))
    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)


@pytest.mark.parametrize("newest,gone", [
    ({1: [(9, 20), (7, 15)]}, {8}),                       # 8 stood between them; 6 and 5 may lie further back
    ({1: [(9, 20), (7, 15)], 2: [(6, 10)]}, {8, 5}),      # a short page ends the listing
    ({2: [(9, 20), (7, 15)]}, set()),                     # the first page is missing
    ({1: [(9, 20), (7, 15)], 3: [(6, 10)]}, set()),       # a page between is missing
    ({1: []}, {9, 8, 7, 6, 5}),                           # an empty listing
])
def test_a_listing_read_in_part_removes_only_what_it_reached(spark, tmp_path, newest, gone):
    raw = listing(spark, [{1: [(9, 20), (8, 18), (7, 15)], 2: [(6, 10), (5, 5)]}, newest])
    empty = spark.createDataFrame([], target_schema(EXPENSES))
    result = sync(raw, empty, EXPENSES, str(tmp_path / "out"), fields=("created_at",))
    found = removals.removed_ids(removals.newest_listings(result.staged, page_size=2), result.staged)
    assert {int(r.id_source) for r in found.collect()} == gone
    flagged = removals.flag_removed(result.target, found, "2026-07-01").where("del_flg = 'Y'")
    assert {int(r.id_source) for r in flagged.collect()} == gone


# ------------------------------------------------------------------ history and gaps


def test_history_holds_every_state(spark, world):
    folder, raw, typed = world
    landed = {r["import_id"]: r["created_at"] for r in raw}
    states = defaultdict(list)
    for i, _, _, t in typed["invoices"]:
        key = key_of(t, INVOICES)
        if key and (not states[key] or states[key][-1][0] != t):
            states[key].append((t, landed[i]))
    want = [(t["id_source"], t["your_name"], n, *(t[c] for c in INVOICES.typed_columns if c not in INVOICES.key), start,
             found[n][1] if n < len(found) else None)
            for found in states.values() for n, (t, start) in enumerate(found, 1)]
    got = jobs.invoice_history(spark, folder).collect()
    assert as_bag(got) == as_bag(want)


def test_places_count_on_across_partitions(spark):
    rows = [("hot", i) for i in range(500)] + [(None, i) for i in range(90)] + [("b", 1), ("z", 3), ("z", 7)]
    df = spark.createDataFrame(rows, "k string, o int").repartition(7)
    got = {(r.k, r.o): (r["_place"], r["_next_o"]) for r in with_place(df, ["k"], ["o"], ["o"], num_partitions=9).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        of_key = sorted(o for x, o in rows if x == k)
        want |= {(k, o): (n, of_key[n] if n < len(of_key) else None) for n, o in enumerate(of_key, 1)}
    assert got == want


def gaps(rows):
    series = defaultdict(set)
    for name, num in rows:
        found = re.search(r"[0-9]+\Z", num or "")
        if found and len(found[0]) <= 18:
            series[name, num[:found.start()]].add(int(found[0]))
    return [(*k, a + 1, b - 1, b - a - 1) for k, v in series.items() for a, b in zip(sorted(v), sorted(v)[1:]) if b > a + 1]


def test_number_gaps(spark, world):
    folder, raw, _ = world
    rows = [dict(zip(INVOICES.target_columns, r)) for r in model.sync(raw, target_rows(spark, folder, INVOICES), INVOICES)]
    assert as_bag(jobs.invoice_number_gaps(spark, folder).collect()) == as_bag(gaps((r["your_name"], r["num"]) for r in rows))


def test_number_gaps_of_a_long_series(spark):
    # Made-up numbers: one series spans all partitions; others are empty, repeated or too long.
    rows = [("a", f"2025-{i:05}") for i in range(3000) if i % 97 and not 1000 < i < 1800]
    rows += [(None, "7"), (None, "0004"), (None, "4"), ("a", "x"), ("a", "9" * 19), ("a", None), ("a", "1\n5"), ("a", "1\n9")]
    got = history.number_gaps(spark.createDataFrame(rows, "your_name string, num string").repartition(5))
    assert as_bag(got.collect()) == as_bag(gaps(rows))


# ------------------------------------------------------------------ archive, lines, restore


def rebuilt(spark, raw, path):
    """Targets rebuilt from a raw log, without their surrogate ids."""
    out = []
    for spec in SPECS:
        target = sync(raw, spark.createDataFrame([], target_schema(spec)), spec, f"{path}/{spec.entity}").target
        out.append(as_bag(target.drop(spec.id_column).collect()))
    return out


def test_superseded_pages_are_not_needed(spark, world, tmp_path):
    folder, raw, typed = world
    needed = {r["import_id"] for r in raw if model.page_reason(r["status"], r["response_json"])}
    for spec in SPECS:
        last = {}
        for i, p, _, t in typed[spec.entity]:
            last[key_of(t, spec) or (i, p, None)] = i
        needed |= set(last.values())
    want = [(r["import_id"], r["entity"], r["account"], r["run_id"], r["page"], len(r["response_json"].encode()))
            for r in raw if r["import_id"] not in needed]
    assert as_bag(jobs.archive_superseded_pages(spark, folder).collect()) == as_bag(want)

    log = spark.read.parquet(f"{folder}/raw_pages.parquet")
    kept, superseded = archive.split_raw_log(log, str(tmp_path / "split"))
    assert as_bag(kept.unionByName(superseded).select(log.columns).collect()) == as_bag(log.collect())
    assert rebuilt(spark, kept, tmp_path / "kept") == rebuilt(spark, log, tmp_path / "whole")
    assert archive.split_raw_log(kept, str(tmp_path / "again"))[1].isEmpty()


def test_many_runs_are_archived_in_few_files(spark, tmp_path):
    # Made-up pages: of each run, an empty one that is superseded and a malformed one that is kept.
    rows = [(2 * run + page, entity, run, "a", page, 200, None, ("[]", "[{")[page])
            for run in range(60) for page in range(2) for entity in [("invoices", "expenses")[run % 2]]]
    log = spark.createDataFrame(rows, "import_id long, entity string, run_id long, account string, page int, "
                                      "status int, created_at timestamp, response_json string")
    kept, superseded = archive.split_raw_log(log, str(tmp_path / "split"))
    assert as_bag(superseded.collect()) == as_bag([r for r in rows if r[4] == 0])
    assert as_bag(kept.collect()) == as_bag([r for r in rows if r[4] == 1])
    assert len(list((tmp_path / "split" / "pages").rglob("*.parquet"))) < 60


def test_later_runs_read_the_remaining_pages(spark, data_dir, tmp_path):
    folder, state = str(data_dir / "sf0.001"), str(tmp_path / "state")
    jobs.land_responses(spark, folder, state)
    before = jobs._raw(spark, folder, state)
    moved = jobs.archive_superseded_pages(spark, folder, state).count()
    assert moved and jobs._raw(spark, folder, state).count() == before.count() - moved
    assert jobs.archive_superseded_pages(spark, folder, state).isEmpty()
    top = before.agg(F.max("import_id")).first()[0]
    assert jobs.land_responses(spark, folder, state).agg(F.min("import_id")).first()[0] == top + 1


def test_lines_of_current_invoices(spark, world):
    folder, raw, typed = world
    bodies = {r["import_id"]: r["response_json"] for r in raw}
    last = {(a, t["id_source"]): (i, p, t["your_name"]) for i, p, a, t in typed["invoices"] if t["id_source"] is not None}

    def number(value):
        text = model.scalar_text(value)
        return Decimal(text).quantize(Decimal("1e-10"), ROUND_HALF_UP) if text and model.DEC.match(text) else None

    want = []
    for (account, number_), (i, p, name) in last.items():
        lines = model.parse(bodies[i])[1][p].get("lines")
        for n, item in enumerate(lines if isinstance(lines, list) else []):
            item = item if isinstance(item, dict) else {}
            want.append((i, p, n, account, number_, name, model.scalar_text(item.get("name")), number(item.get("quantity")),
                         model.scalar_text(item.get("unit_name")), number(item.get("unit_price")), number(item.get("vat_rate"))))
    assert as_bag(jobs.invoice_lines(spark, folder).collect()) == as_bag(want)


def test_odd_lines(spark):
    # Made-up line items: no object, nested values, exponents, a comma, and no list at all.
    first = '{"id":1,"your_name":"a","lines":[{"name":"old","quantity":1}]}'
    items = '[{"name":"x","quantity":1e10,"unit_price":"1,5","vat_rate":{"a":1}}, 7, null, {"name":"x","unit_price":"-0.5"}]'
    page = f'[{{"id":1,"your_name":"b","lines":{items}}}, {{"id":2,"lines":"none"}}, {{"id":3,"lines":[]}}, {{"id":4}}]'
    raw = spark.createDataFrame([(i, "invoices", i, "acc", 1, 200, None, body) for i, body in enumerate([f"[{first}]", page])],
                                RAW_LOG_SCHEMA)
    got = sorted((r.line, r["name"], r.quantity, r.unit_price, r.vat_rate) for r in jobs.debts.invoice_lines(raw).collect())
    assert got == [(0, "x", Decimal("1e10"), None, None), (1, None, None, None, None), (2, None, None, None, None),
                   (3, "x", None, Decimal("-0.5"), None)]


def test_restored_target_has_rows_of_log_and_backup(spark, world):
    folder, raw, typed = world
    backup = target_rows(spark, folder, INVOICES)
    want = model.sync(raw, [], INVOICES)
    covered = {key_of(t, INVOICES) for *_, t in typed["invoices"]} - {None}
    lost = [r for r in sorted(backup, key=lambda r: r["invoice_id"]) if key_of(r, INVOICES) not in covered]
    top = max((r[0] for r in want), default=0)
    assert INVOICES.target_columns[0] == "invoice_id"
    for n, row in enumerate(lost, top + 1):
        row = {**row, "invoice_id": n, "upd_dt": model.NOW, "crtd_dt": model.NOW, "upd_by": row["crtd_by"]}
        want.append(tuple(row[c] for c in INVOICES.target_columns))
    assert as_bag(jobs.restore_invoice_target(spark, folder).select(*INVOICES.target_columns).collect()) == as_bag(want)
