"""A plain-Python, row-at-a-time model of the sync, written from the rules alone.

It parses each page with the standard json module, stages every field by hand, checks
and casts one document at a time, and merges documents one by one in landing order, the
way a row-by-row loader would. The Spark jobs must agree with it.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

from pagesync.spec import EXPENSES, INVOICES

NOW = dt.datetime(2026, 7, 1)
ACTOR = "svc_ledger_sync"
INT = re.compile(r"^[+-]?[0-9]+\Z")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\Z")
DAY = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\Z")


class Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Dup()
    return dict(pairs)


def _reject_constant(_):
    raise ValueError("not strict JSON")


def parse(body):
    try:
        return True, json.loads(body, object_pairs_hook=_no_dups, parse_float=Decimal,
                                parse_constant=_reject_constant)
    except (ValueError, Dup):
        return False, None


def page_reason(status, body):
    if status is None or not 200 <= status <= 299:
        return "http_status"
    if body is None or body.strip(" \t\n\r\f\v") == "":
        return "empty_body"
    ok, v = parse(body)
    if not ok:
        return "malformed_json"
    if not isinstance(v, list):
        return "not_array"
    return None


def scalar_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        t = "true" if v else "false"
    elif isinstance(v, str):
        t = v
    else:
        t = str(v)
    if t == "" or len(t.encode("utf-8")) > 500:
        return None
    return t


def stage_doc(doc, spec):
    out = {}
    for f in spec.fields:
        if not isinstance(doc, dict):
            out[f] = None
            continue
        v = doc.get(spec.path(f))
        if f == "tags":
            if isinstance(v, list):
                out[f] = scalar_text(v[0]) if len(v) == 1 else None
            else:
                out[f] = scalar_text(v)
        else:
            out[f] = scalar_text(v)
        if f == "id" and spec.id_is_number:
            t = out[f]
            out[f] = str(int(t)) if t is not None and INT.match(t) else None
    return out


def _num_equal_text(t):
    """Decimal value of a staged numeric text (numbers may be spelled differently)."""
    return Decimal(t)


def is_day(t):
    m = DAY.match(t)
    if not m:
        return False
    try:
        dt.date(int(m[1]), int(m[2]), int(m[3]))
        return True
    except ValueError:
        return False


def reasons(s, spec):
    r = set()
    if spec.check_id and s["id"] is not None and not INT.match(s["id"]):
        r.add("id")
    if s["variable_symbol"] is not None and not INT.match(s["variable_symbol"]):
        r.add("variable_symbol")
    if s["subtotal"] is not None and not DEC.match(s["subtotal"]):
        r.add("subtotal")
    if s["issued_on"] is not None and not is_day(s["issued_on"]):
        r.add("issued_on")
    for col, width in spec.widths.items():
        if s[col] is not None and len(s[col].encode("utf-8")) > width:
            r.add(spec.width_codes[col])
    return sorted(r)


def typed(s, spec):
    src = {t: st for st, t in spec.renames.items()}
    out = {}
    for c in spec.typed_columns:
        v = s[src.get(c, c)]
        if v is not None and c in ("id_source", "variable_symbol"):
            v = Decimal(int(v))
        elif v is not None and c == "subtotal":
            v = Decimal(v).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
        elif v is not None and c == "issued_on":
            m = DAY.match(v)
            v = dt.date(int(m[1]), int(m[2]), int(m[3]))
        out[c] = v
    return out


def documents(raw_rows, spec):
    """(import_id, pos, account, staged) of every document of the entity's valid pages."""
    out = []
    for r in raw_rows:
        if r["entity"] != spec.entity or page_reason(r["status"], r["response_json"]):
            continue
        _, arr = parse(r["response_json"])
        for pos, doc in enumerate(arr):
            out.append((r["import_id"], pos, r["account"], stage_doc(doc, spec)))
    return out


def sync(raw_rows, target_rows, spec):
    """The new target after merging every accepted document one by one in landing order."""
    docs = sorted(documents(raw_rows, spec), key=lambda d: (d[0], d[1]))
    winners, order = {}, []
    for import_id, pos, _, s in docs:
        if reasons(s, spec):
            continue
        t = typed(s, spec)
        key = tuple(t[k] for k in spec.key)
        if any(k is None for k in key):
            order.append(((import_id, pos), None, t))
            continue
        if key not in winners:
            order.append(((import_id, pos), key, None))
        winners[key] = t
    target = [dict(r) for r in target_rows]
    by_key = {}
    for row in target:
        key = tuple(row[k] for k in spec.key)
        if all(k is not None for k in key):
            by_key.setdefault(key, []).append(row)
    next_id = max([r[spec.id_column] for r in target] or [0]) + 1
    for _, key, t in sorted(order, key=lambda o: o[0]):
        if key is not None and key in by_key:
            w = winners[key]
            for row in by_key[key]:
                for c in spec.updated:
                    row[c] = w[c]
                row["upd_dt"] = NOW
                row["crtd_by"] = row["crtd_by"] if row["crtd_by"] is not None else ACTOR
                row["upd_by"] = row["crtd_by"]
            continue
        w = t if key is None else winners[key]
        row = {c: None for c in spec.target_columns}
        row.update({k: w[k] for k in spec.typed_columns})
        row.update({spec.id_column: next_id, "upd_dt": NOW, "crtd_dt": NOW,
                    "upd_by": ACTOR, "crtd_by": ACTOR})
        next_id += 1
        target.append(row)
    return [tuple(r[c] for c in spec.target_columns) for r in target]


SPECS = {"invoices": INVOICES, "expenses": EXPENSES}
