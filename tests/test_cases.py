"""Edge cases on small payloads built here; names, ids and tokens are made up for the test."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pagesync.operators import tokens as tok
from pagesync.operators.ids import assign_ids
from pagesync.plans.sync import rejected_documents, rejected_pages, stage, staged_documents, sync
from pagesync.session import run_dir
from pagesync.sources.targets import empty_target
from pagesync.spec import EXPENSES, INVOICES, RAW_LOG_SCHEMA, TOKEN_LOG_SCHEMA, target_schema

BASE_INVOICE = {"id": 101, "your_name": "Alfa", "number": "2024-0001", "document_type": "invoice",
                "variable_symbol": "0020240001", "issued_on": "2024-03-01",
                "client_name": "Žlutý kůň", "client_registration_no": "00012345",
                "subtotal": "1000.50", "tags": ["web"]}
BASE_EXPENSE = {"id": 7, "number": "N-7", "variable_symbol": "77", "issued_on": "2024-03-02",
                "supplier_name": "Beta", "supplier_registration_no": "00054321",
                "subtotal": "-20.00", "tags": []}
T0 = dt.datetime(2025, 1, 1)


def raw(spark, pages):
    """pages: list of (entity, body) or (entity, body, status); ids follow list order."""
    rows = []
    for i, p in enumerate(pages, start=1):
        entity, body = p[0], p[1]
        status = p[2] if len(p) > 2 else 200
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((i, entity, 1, "acct", i, status, T0, text))
    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)


def inv(**change):
    d = dict(BASE_INVOICE)
    for k, v in change.items():
        if v is ...:
            d.pop(k, None)
        else:
            d[k] = v
    return d


def staged(spark, docs, spec=INVOICES):
    s = stage(raw(spark, [(spec.entity, docs)]), spec)
    return {r.pos: r for r in staged_documents(s).collect()}


def run_sync(spark, pages, target=None, spec=INVOICES, actor="svc"):
    target = target if target is not None else empty_target(spark, spec)
    return sync(raw(spark, pages), target, spec, run_dir(spark, "test-cases"),
                actor=actor)


def test_missing_null_and_container_values_stage_as_null(spark):
    docs = [inv(client_name=...), inv(client_name=None), inv(client_name={"a": 1}),
            inv(client_name=["a"]), inv(client_name="{not json")]
    s = staged(spark, docs)
    assert [s[i].client_name for i in range(5)] == [None, None, None, None, "{not json"]


def test_width_of_staged_text_counts_utf8_bytes(spark):
    s = staged(spark, [inv(note="ž" * 250), inv(note="ž" * 251), inv(paypal=True, unknown=1)])
    assert s[0].note == "ž" * 250 and s[1].note is None
    assert s[2].paypal == "true"


def test_tags_keep_a_single_value(spark):
    s = staged(spark, [inv(tags=[]), inv(tags=["a"]), inv(tags=["a", "b"]), inv(tags="a"),
                       inv(tags=None), inv(tags=[None])])
    assert [s[i].tags for i in range(6)] == [None, "a", None, "a", None, None]


def test_empty_text_is_null_and_passes(spark):
    s = stage(raw(spark, [("invoices", [inv(variable_symbol="")])]), INVOICES)
    assert rejected_documents(s).count() == 0
    assert staged_documents(s).first().variable_symbol is None


def test_non_numeric_ids(spark):
    result = run_sync(spark, [("invoices", [inv(id="x")])])
    assert result.document_rejects.count() == 0
    assert result.target.first().id_source is None
    s = stage(raw(spark, [("expenses", [dict(BASE_EXPENSE, id="x101")])]), EXPENSES)
    assert [r.reasons for r in rejected_documents(s).collect()] == [["id"]]


def test_casts_of_the_base_invoice(spark):
    row = run_sync(spark, [("invoices", [inv()])]).target.first()
    assert row.variable_symbol == Decimal(20240001) and row.client_ic == "00012345"
    assert row.subtotal == Decimal("1000.5") and row.issued_on == dt.date(2024, 3, 1)
    assert row.num == "2024-0001" and row.tags == "web"


def test_exact_decimal_from_a_json_number(spark):
    body = json.dumps([inv()]).replace('"1000.50"', "12345678901234567.89")
    row = run_sync(spark, [("invoices", body)]).target.first()
    assert row.subtotal == Decimal("12345678901234567.89")


@pytest.mark.parametrize("change,code", [
    ({"variable_symbol": "VS-1"}, "variable_symbol"), ({"variable_symbol": "1.5"}, "variable_symbol"),
    ({"subtotal": "1,5"}, "subtotal"), ({"issued_on": "2024-02-30"}, "issued_on"),
    ({"issued_on": "1.3.2024"}, "issued_on"), ({"tags": ["t" * 91]}, "tags_width"),
    ({"client_registration_no": "1" * 21}, "client_ic_width"),
    ({"document_type": "d" * 81}, "document_type_width"),
])
def test_contract_failures(spark, change, code):
    s = stage(raw(spark, [("invoices", [inv(**change)])]), INVOICES)
    assert [r.reasons for r in rejected_documents(s).collect()] == [[code]]


def test_every_reason_is_listed_sorted(spark):
    s = stage(raw(spark, [("invoices", [inv(subtotal="1,5", variable_symbol="VS-1")])]), INVOICES)
    assert rejected_documents(s).first().reasons == ["subtotal", "variable_symbol"]


def test_bad_version_is_quarantined_and_good_one_merged(spark):
    result = run_sync(spark, [("invoices", [inv(subtotal="1,5")]), ("invoices", [inv(subtotal="5")])])
    assert result.document_rejects.count() == 1
    assert [r.subtotal for r in result.target.collect()] == [Decimal(5)]


@pytest.mark.parametrize("body,status,reason", [
    ('{"error":"unauthorized"}', 401, "http_status"), ("[]", 503, "http_status"),
    (None, 200, "empty_body"), ("  \n", 200, "empty_body"), ("<html>oops</html>", 200, "malformed_json"),
    ('[{"id":1}, {"id"', 200, "malformed_json"), ('[{"id":1,"id":2}]', 200, "malformed_json"),
    ('{"error":"x"}', 200, "not_array"), ("null", 200, "not_array"),
])
def test_page_rejects(spark, body, status, reason):
    s = stage(raw(spark, [("invoices", body, status)]), INVOICES)
    assert [(r.import_id, r.status, r.reason) for r in rejected_pages(s).collect()] == [(1, status, reason)]
    assert staged_documents(s).count() == 0


def test_empty_page_and_non_object_elements(spark):
    s = stage(raw(spark, [("invoices", "[]"), ("invoices", "[null, 3, [1]]")]), INVOICES)
    assert rejected_pages(s).count() == 0
    docs = staged_documents(s).collect()
    assert len(docs) == 3 and all(d.id is None and d.your_name is None for d in docs)


def test_last_page_wins(spark):
    result = run_sync(spark, [("invoices", [inv(subtotal="1")]), ("invoices", [inv(subtotal="2")])])
    assert [r.subtotal for r in result.target.collect()] == [Decimal(2)]


def test_null_keys_insert_again_and_renames_make_new_rows(spark):
    page = ("invoices", [inv(id=1, your_name=None), inv(id=2, your_name="")])
    first = run_sync(spark, [page]).target
    assert first.count() == 2
    second = run_sync(spark, [page], target=first).target
    assert second.count() == 4
    renamed = run_sync(spark, [("invoices", [inv()]), ("invoices", [inv(your_name="Gama")])]).target
    assert sorted(r.your_name for r in renamed.collect()) == ["Alfa", "Gama"]


def target_rows(spark, spec, rows):
    cols = spec.target_columns
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, target_schema(spec))


def test_update_overwrites_with_nulls_and_keeps_ids(spark):
    old = dt.datetime(2024, 1, 1)
    common = dict(your_name="Alfa", id_source=Decimal(101), client_name="old",
                  upd_dt=old, crtd_dt=old, crtd_by="u1", upd_by="u1")
    target = target_rows(spark, INVOICES, [
        dict(common, invoice_id=5), dict(common, invoice_id=6),
        dict(common, invoice_id=9, id_source=Decimal(999))])
    out = {r.invoice_id: r for r in run_sync(spark, [("invoices", [inv(client_name=...)])],
                                             target=target, actor="u2").target.collect()}
    assert set(out) == {5, 6, 9}
    for i in (5, 6):
        assert out[i].client_name is None and out[i].crtd_dt == old
        assert out[i].upd_dt == dt.datetime(2026, 7, 1) and out[i].upd_by == "u1" == out[i].crtd_by
    assert out[9].client_name == "old" and out[9].upd_dt == old


def test_soft_deleted_expense_is_updated_and_stays_flagged(spark):
    old = dt.datetime(2024, 1, 1)
    target = target_rows(spark, EXPENSES, [dict(
        expense_id=3, id_source=Decimal(7), del_flg="Y", deletion_type="manual",
        deleted_dt=old, client_checked_flg="N", upd_dt=old, crtd_dt=old, crtd_by="u1",
        upd_by="u1", subtotal=Decimal(1))])
    out = run_sync(spark, [("expenses", [BASE_EXPENSE])], target=target, spec=EXPENSES).target.collect()
    assert len(out) == 1
    r = out[0]
    assert (r.expense_id, r.del_flg, r.deletion_type, r.deleted_dt, r.client_checked_flg) == (
        3, "Y", "manual", old, "N")
    assert r.subtotal == Decimal("-20") and r.tags is None


def test_new_ids_follow_first_arrival_after_the_largest(spark):
    target = target_rows(spark, INVOICES, [dict(invoice_id=41, your_name="Z", id_source=Decimal(1),
                                                upd_dt=T0, crtd_dt=T0, crtd_by="u", upd_by="u")])
    pages = [("invoices", [inv(id=30), inv(id=20)]), ("invoices", [inv(id=10), inv(id=30)])]
    out = run_sync(spark, pages, target=target).target.collect()
    ids = {int(r.id_source): r.invoice_id for r in out}
    assert ids == {1: 41, 30: 42, 20: 43, 10: 44}


def test_assign_ids_is_consecutive_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    out = assign_ids(df, "n", 100, ["k"], num_partitions=17).collect()
    assert sorted((r.k, r.n) for r in out) == [(k, 100 + k) for k in range(5000)]


def test_newest_token_has_no_fallback(spark):
    # made-up tokens for the test
    log = spark.createDataFrame([
        (1, "a", "good", None, dt.datetime(2025, 1, 1, 0, 0, 0), "u"),
        (2, "a", None, None, dt.datetime(2025, 1, 2, 0, 0, 0), "u"),
        (3, "b", "t3", None, dt.datetime(2025, 1, 2, 0, 0, 0), "u"),
        (4, "b", "t4", None, dt.datetime(2025, 1, 2, 0, 0, 0), "u"),
        (5, None, "legacy", None, dt.datetime(2025, 1, 3, 0, 0, 0), "u"),
    ], TOKEN_LOG_SCHEMA)
    latest = {r.account: r for r in tok.latest_token(log).collect()}
    assert latest["a"].token is None and not latest["a"].usable
    assert latest["b"].token_id == 4
    assert tok.newest_token(log).first().token_id == 5
    req = spark.createDataFrame([("a", "invoices", 1, "u1"), ("b", "invoices", 1, "u2"),
                                 ("c", "invoices", 1, "u3")], "account string, entity string, page int, url string")
    auth = {r.account: (r.authorization, r.error) for r in tok.authorize_requests(req, log).collect()}
    assert auth == {"a": (None, "token_missing"), "b": ("Bearer t4", None), "c": (None, "token_missing")}
    assert tok.newest_token(log.limit(0)).count() == 0


@pytest.mark.parametrize("body,token,outcome", [
    ('{"access_token":"abc"}', "abc", "ok"),
    ('{"access_token": "abc"}', None, "no_token"),
    ('{"access_token":null}', None, "no_token"),
    ('{"token_type":"Bearer","access_token":"xyz","expires_in":1}', "xyz", "ok"),
    ("x" * 4000 + '{"access_token":"late"}', None, "no_token"),
    ('{"access_token":"' + "k" * 801 + '"}', "k" * 801, "too_long"),
    ('{"access_token":"ab\\"cd"}', "ab\\", "ok"),
    ("", None, "no_body"), (None, None, "no_body"),
])
def test_token_extraction(spark, body, token, outcome):
    # made-up token replies for the test
    df = spark.createDataFrame([(1, "a", T0, 200, body)],
                               "response_id bigint, account string, received_at timestamp_ntz, status int, body string")
    r = tok.extract_tokens(df).first()
    assert (r.token, r.outcome) == (token, outcome)


def test_previous_row_of_a_hot_key_spanning_partitions(spark):
    from pagesync.operators.sequence import with_previous
    # one key holds most rows; a few small keys around it
    rows = [("hot", i, i % 3) for i in range(3000)] + [(f"k{j}", i, i) for j in range(5) for i in range(4)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    out = with_previous(df, ["k"], ["o"], ["v"], num_partitions=11).collect()
    got = {(r.k, r.o): (r._has_prev, r._prev_v) for r in out}
    prev = {}
    for k, o, v in sorted(rows):
        want = (k in prev, prev.get(k))
        assert got[(k, o)] == want, (k, o)
        prev[k] = v


def test_wrapped_non_array_root_reads_as_one_document(spark):
    from pagesync.operators.explode import documents
    df = raw(spark, [("invoices", '{"error":"unauthorized"}')])
    assert documents(df).count() == 0
    docs = documents(df, non_array="wrap").collect()
    assert [(d.import_id, d.pos) for d in docs] == [(1, 0)]


def test_strict_contract_fails_the_run(spark):
    from pyspark.errors import PySparkException
    from pagesync.operators.contract import enforce_contract
    s = staged_documents(stage(raw(spark, [("invoices", [inv(), inv(id=102, subtotal="1,5")])]),
                               INVOICES))
    ok, rejects = enforce_contract(s, INVOICES)
    assert ok.count() == 1 and rejects.count() == 1
    ok, _ = enforce_contract(s, INVOICES, on_error="fail")
    with pytest.raises(PySparkException):
        ok.collect()


def test_updater_can_be_recorded(spark):
    from pagesync.operators.merge import last_write_wins, upsert
    from pagesync.plans.sync import accepted_typed
    first = run_sync(spark, [("invoices", [inv()])], actor="u1").target
    s = stage(raw(spark, [("invoices", [inv(subtotal="7")])]), INVOICES)
    winners = last_write_wins(accepted_typed(s, INVOICES), INVOICES.key)
    row = upsert(first, winners, INVOICES, "2026-07-02", "u2", upd_by="actor").first()
    assert (row.crtd_by, row.upd_by, row.subtotal) == ("u1", "u2", Decimal(7))


def test_scan_raw_by_entity_and_ids(spark):
    from pagesync.sources.landing import append_raw, scan_raw
    path = run_dir(spark, "test-scan") + "/raw_log"
    append_raw(raw(spark, [("invoices", "[]"), ("expenses", "[]"), ("invoices", "[1]")]), path)
    assert sorted(r.import_id for r in scan_raw(spark, path, "invoices").collect()) == [1, 3]
    assert [r.import_id for r in scan_raw(spark, path, "invoices", [3]).collect()] == [3]
    ids = spark.createDataFrame([(2,)], "x bigint")
    assert [r.import_id for r in scan_raw(spark, path, None, ids).collect()] == [2]


def test_empty_tables_have_the_fixed_layouts(spark):
    from pagesync.sources.targets import TABLE_SCHEMAS, empty_table
    for name, schema in TABLE_SCHEMAS.items():
        t = empty_table(spark, name)
        assert t.count() == 0 and t.schema == schema
    assert len(TABLE_SCHEMAS["invoice_staging"]) == 2 + 82
    assert len(TABLE_SCHEMAS["expense_staging"]) == 2 + 47


def test_http_step_reports_a_dropped_connection():
    import pandas as pd
    from pagesync.operators.pandas_steps import http_fetch_step
    # an address under a reserved name that never resolves; no server is contacted
    pdf = pd.DataFrame([{"account": "a", "entity": "invoices", "page": 1,
                         "url": "http://pages.invalid/a/invoices.json?page=1",
                         "authorization": "Bearer made-up"}])
    out = next(http_fetch_step("pagesync-test", 2.0, 0.0, 1)(iter([pdf])))
    assert out["status"].isna().all() and out["body"].isna().all()
    assert list(out["attempt"]) == [1]


def test_next_smaller_matches_brute_force(spark):
    import random
    from pagesync.operators.sequence import next_smaller
    rnd = random.Random(5)
    rows = []
    for g, size in (("hot", 300), ("a", 1), ("b", 7), ("c", 40)):
        vals = rnd.sample(range(10_000), size)
        rows += [(g, i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = {(r.g, r.o): r._next for r in next_smaller(df, ["g"], "o", "v").collect()}
    for g, o, v in rows:
        later = [o2 for g2, o2, v2 in rows if g2 == g and o2 > o and v2 < v]
        assert got[(g, o)] == (min(later) if later else None), (g, o)
