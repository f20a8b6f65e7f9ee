"""The partner list and the field profile against brute-force versions."""

import random
from collections import Counter, defaultdict

import pytest

import model
from helpers import as_bag
from pagesync import jobs
from pagesync.plans.partners import connected
from pagesync.plans.profile import field_profile
from pagesync.spec import EXPENSES, INVOICES, RAW_LOG_SCHEMA

SPECS = (INVOICES, EXPENSES)


def components(groups):
    """Representative of each member when the members of every group belong together."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for group in groups:
        for x in group:
            parent[root(x)] = root(group[0])
    return {x: root(x) for x in parent}


def test_connected_nodes_share_the_smallest(spark, tmp_path):
    pick = random.Random(4)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]
    star = [("hub", f"s{i:03}") for i in range(300)]
    loose = [(f"r{pick.randint(0, 150)}", f"r{pick.randint(0, 150)}") for _ in range(90)]
    edges = [*chain, *star, *loose, ("self", "self")]
    found = {r.node: r.root for r in connected(spark.createDataFrame(edges, "node string, other string"), str(tmp_path)).collect()}
    whole = defaultdict(set)
    for x, root in components(edges).items():
        whole[root].add(x)
    assert found == {x: min(members) for members in whole.values() for x in members if x != min(members)}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_partner_list(spark, data_dir, sample):
    folder = str(data_dir / sample)
    raw = [r.asDict() for r in spark.read.parquet(f"{folder}/raw_pages.parquet").collect()]
    last = {}
    for spec, side in ((INVOICES, "client"), (EXPENSES, "supplier")):
        for i, p, a, d in sorted(model.documents(raw, spec), key=lambda r: r[:2]):
            number = None if model.reasons(d, spec) else model.typed(d, spec)["id_source"]
            if number is not None:
                last[spec.entity, a, number] = (i, p, a, d[f"{side}_registration_no"], d[f"{side}_vat_no"], d["subject_id"],
                                                d[f"{side}_name"])
    groups = {k: [("row", k), *((kind, v) for kind, v in (("r", r), ("v", v), ("s", s and (a, s))) if v)]
              for k, (i, p, a, r, v, s, n) in last.items()}
    root, members = components(groups.values()), defaultdict(list)
    for k in last:
        members[root["row", k]].append((k[0], *last[k]))

    def distinct(rows, column):
        return tuple(sorted({r[column] for r in rows} - {None}, key=str.encode))
    want = [(*min(r[1:3] for r in rows), distinct(rows, 4), distinct(rows, 5), distinct(rows, 7), len({r[3] for r in rows}),
             sum(r[0] == "invoices" for r in rows), sum(r[0] == "expenses" for r in rows)) for rows in members.values()]
    assert as_bag(jobs.business_partners(spark, folder).collect()) == as_bag(want)


KINDS = {str: "texts", bool: "booleans", dict: "objects", list: "arrays", type(None): "nulls"}
COUNTS = ["documents", "texts", "numbers", "booleans", "objects", "arrays", "nulls", "lost"]


def profile(raw):
    out = {(s.entity, s.path(f)): Counter() for s in SPECS for f in s.fields}
    staged = set(out)
    for spec in SPECS:
        columns = {spec.path(f): f for f in spec.fields}
        for r in raw:
            if r["entity"] != spec.entity or model.page_reason(r["status"], r["response_json"]):
                continue
            for doc in model.parse(r["response_json"])[1]:
                texts = model.stage_doc(doc, spec)
                for key, value in doc.items() if isinstance(doc, dict) else []:
                    found = out.setdefault((spec.entity, key), Counter())
                    found.update(["documents", KINDS.get(type(value), "numbers")])
                    found["lost"] += value not in (None, "", []) and (key not in columns or texts[columns[key]] is None)
    return [(*k, k in staged, *(c[n] for n in COUNTS)) for k, c in out.items()]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_field_profile(spark, data_dir, sample):
    folder = str(data_dir / sample)
    raw = [r.asDict() for r in spark.read.parquet(f"{folder}/raw_pages.parquet").collect()]
    assert as_bag(jobs.document_field_profile(spark, folder).collect()) == as_bag(profile(raw))


def test_field_profile_of_odd_values(spark):
    # Made-up documents with every JSON type in staged and unknown fields.
    body = ('[{"id":"x","tags":["a","b"],"note":{},"new":0,"status":false,"subtotal":1.5e3,"num":1}, 7, null, '
            '{"id":"12","tags":["a"],"note":"","new":[],"status":null,"number":""}, {"id":3.5,"tags":[],"new":null}]')
    rows = [(1, "invoices", 1, "a", 1, 200, None, body), (2, "expenses", 2, "a", 1, 200, None, body)]
    raw = [dict(zip(RAW_LOG_SCHEMA.names, r)) for r in rows]
    got = field_profile(spark.createDataFrame(rows, RAW_LOG_SCHEMA)).collect()
    assert as_bag(got) == as_bag(profile(raw))
