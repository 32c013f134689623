"""Queries without equivalent SQL, checked against plain-Python versions on the odd tables.

The odd tables hold NULLs, NaNs, padded identifiers, repeated rows and
repeated keys; each check recomputes the query's result row by row.
"""

from __future__ import annotations

import bisect
import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from ledgerlens import jobs
from ledgerlens.rules import AMOUNTS

BLANKS = " \t\n\r\f\v"


@pytest.fixture(scope="module")
def folder(data_dir):
    path = f"{data_dir}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same_rows(got, want):
    a = sorted((tuple(norm(x) for x in r) for r in got), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in want), key=repr)
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, bad[:3]


def test_ultimate_parents(spark, folder):
    banks = table(folder, "banks")
    ids = {b["bank_id"] for b in banks}
    parent = {b["bank_id"]: b["parent_bank_id"] for b in banks}
    want = []
    for b in ids:
        chain, cycle = [b], False
        while parent[chain[-1]] is not None and parent[chain[-1]] in ids:
            if parent[chain[-1]] in chain:
                cycle = True
                break
            chain.append(parent[chain[-1]])
        want.append((b, None, None, True) if cycle else (b, chain[-1], len(chain) - 1, False))
    same_rows(jobs.ultimate_parents(spark, folder).collect(), want)


def _first_copies(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["submission_id"], r)
    return seen


def test_validation(spark, folder):
    want = []
    for sid, r in _first_copies(table(folder, "balance_sheets")).items():
        vals = [r[a] for a in AMOUNTS]
        issues = [
            ("future_period", r["metric_date"] is not None and r["metric_date"] > r["submitted_at"].date()),
            ("nan_amount", any(v is not None and math.isnan(v) for v in vals)),
            ("negative_amount", any(v is not None and v < 0 for v in vals)),
            ("null_amount", any(v is None for v in vals)),
            ("null_bank_id", r["bank_id"] is None),
            ("null_metric_date", r["metric_date"] is None),
            ("padded_bank_id", r["bank_id"] is not None and r["bank_id"] != r["bank_id"].strip(BLANKS)),
            ("zero_denominator", any(r[d] == 0 for d in ("risk_weighted_assets", "cash_outflows_30d", "total_loans"))),
        ]
        codes = [c for c, hit in issues if hit]
        if codes:
            want.append((sid, r["bank_id"], r["metric_date"], r["submitted_at"], codes))
    same_rows(jobs.balance_sheet_validation(spark, folder).collect(), want)


def test_restatements(spark, folder):
    def equal(a, b):
        if a is None or b is None:
            return a is None and b is None
        return (math.isnan(a) and math.isnan(b)) or a == b

    by_key = {}
    for r in _first_copies(table(folder, "balance_sheets")).values():
        if r["bank_id"] is not None and r["metric_date"] is not None:
            by_key.setdefault((r["bank_id"].strip(BLANKS), r["metric_date"]), []).append(r)
    want = []
    for key, versions in by_key.items():
        if len(versions) >= 2:
            v = sorted(versions, key=lambda r: (r["submitted_at"], r["submission_id"]))
            changed = [a for a in AMOUNTS if not equal(v[0][a], v[-1][a])]
            want.append((*key, len(v), v[0]["submitted_at"], v[-1]["submitted_at"], changed))
    same_rows(jobs.restatement_history(spark, folder).collect(), want)


def test_missing_reports(spark, folder):
    reported = {
        (r["bank_id"].strip(BLANKS), r["metric_date"].replace(day=1))
        for r in table(folder, "balance_sheets") if r["bank_id"] is not None and r["metric_date"] is not None
    }
    want = []
    for b in table(folder, "banks"):
        start = max(dt.date(2015, 1, 1), b["opened_on"].replace(day=1))
        end = min(dt.date(2024, 12, 1), b["closed_on"].replace(day=1) if b["closed_on"] else dt.date(2024, 12, 1))
        m = start
        while m <= end:
            if (b["bank_id"], m) not in reported:
                want.append((b["bank_id"], m))
            m = dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)
    same_rows(jobs.missing_reports(spark, folder).collect(), want)


def test_quarter_coverage(spark, folder):
    banks = table(folder, "banks")
    certs = {b["cert"] for b in banks if b["cert"] is not None}
    got = {r.quarter: r for r in jobs.fdic_quarter_coverage(spark, folder).collect()}
    latest = {r.data_id: r for r in jobs.fdic_latest_records(spark, folder).collect()}
    for q, row in got.items():
        seen = {r.data_cert for r in latest.values()
                if r.data_repdte == q.strftime("%Y%m%d") and r.data_cert is not None}
        registered = [b for b in banks if b["cert"] is not None and b["opened_on"] <= q
                      and (b["closed_on"] is None or b["closed_on"] >= q)]
        assert row.institutions == len(seen)
        assert row.registered == len(registered)
        assert row.covered == sum(1 for b in registered if b["cert"] in seen)
        assert row.unknown == len(seen - certs)


HEADER = ("bank_id,metric_date,tier1_capital,risk_weighted_assets,liquid_assets,"
          "cash_outflows_30d,non_performing_loans,total_loans")


def _fields(text):
    parts, cur, quoted = [], "", False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    out = []
    for p in parts:
        p = p.strip(BLANKS)
        if len(p) >= 2 and p[0] == '"' and p[-1] == '"':
            p = p[1:-1].replace('""', '"')
        out.append(p.strip(BLANKS))
    return out


def test_upload_audit_and_quarantine(spark, folder):
    amount = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
    files, quarantine = {}, []
    for r in sorted(table(folder, "sheet_lines"), key=lambda r: (r["file_name"], r["line_no"])):
        f = files.setdefault(r["file_name"], {"lines": 0, "bom": False, "crlf": True, "header": False,
                                               "skipped": 0, "landed": 0, "rejected": 0, "clean": 0, "texts": []})
        line = r["line"]
        f["lines"] += 1
        f["crlf"] = f["crlf"] and line.endswith("\r")
        text = line[1:] if line.startswith("\ufeff") else line
        text = text[:-1] if text.endswith("\r") else text
        if r["line_no"] == 1:
            f["bom"] = line.startswith("\ufeff")
            f["header"] = text == HEADER
            continue
        if text.strip(BLANKS) == "" or text.startswith("#"):
            f["skipped"] += 1
            continue
        f["texts"].append(line)
        fields = _fields(text)
        if len(fields) != 8:
            f["rejected"] += 1
            quarantine.append((r["file_name"], r["line_no"], line, ["field_count"]))
            continue
        f["landed"] += 1
        try:
            bad_date = not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fields[1]) or not dt.date.fromisoformat(fields[1])
        except ValueError:
            bad_date = True
        reasons = [
            ("bad_amount", any(a != "" and not amount.fullmatch(a) for a in fields[2:])),
            ("bad_date", bad_date),
            ("empty_amount", any(a == "" for a in fields[2:])),
            ("empty_bank_id", fields[0] == ""),
        ]
        codes = [c for c, hit in reasons if hit]
        if codes:
            quarantine.append((r["file_name"], r["line_no"], line, codes))
        else:
            f["clean"] += 1
    want = [(name, f["lines"], f["bom"], f["crlf"], f["header"], f["skipped"], f["landed"], f["rejected"],
             f["clean"], len(f["texts"]) - len(set(f["texts"]))) for name, f in files.items()]
    same_rows(jobs.sheet_file_audit(spark, folder).collect(), want)
    same_rows(jobs.sheet_line_quarantine(spark, folder).collect(), quarantine)


def test_store_diff_and_upsert(spark, folder):
    stored = table(folder, "metrics_store")
    repaired = []
    for r in stored:
        r = dict(r)
        if r["benchmark_car"] == 14.0:
            for c in ("car", "lcr", "npl", "benchmark_car", "benchmark_lcr", "benchmark_npl"):
                r[c] = None if r[c] is None else r[c] / 100
        repaired.append(r)

    def rank(v):
        return (0, 0.0) if v is None else ((2, 0.0) if math.isnan(v) else (1, v))

    best = {}
    for r in repaired:
        key = (r["bank_id"], r["metric_date"])
        order = (r["created_at"], rank(r["car"]), rank(r["lcr"]), rank(r["npl"]))
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    new = {(r.bank_id, r.metric_date): r for r in jobs.benchmark_comparison(spark, folder).collect()}

    def differs(a, b):
        if a is None or b is None:
            return (a is None) != (b is None)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) != math.isnan(b)
        scale = max(abs(a), abs(b))
        return scale != 0 and abs(a - b) / scale > 1e-9

    want = []
    for key in set(best) | set(new):
        old = best.get(key, (None, None))[1]
        cur = new.get(key)
        o = (old["car"], old["lcr"], old["npl"]) if old else (None, None, None)
        n = (cur.car, cur.lcr, cur.npl_ratio) if cur else (None, None, None)
        status = ("new" if old is None else "missing" if cur is None
                  else "changed" if any(differs(a, b) for a, b in zip(o, n)) else "same")
        want.append((*key, status, o[0], n[0], o[1], n[1], o[2], n[2]))
    same_rows(jobs.metrics_store_diff(spark, folder).collect(), want)

    upserted = jobs.metrics_store_upsert(spark, folder).collect()
    kept = [r for r in stored if (r["bank_id"], r["metric_date"]) not in new]
    assert len(upserted) == len(kept) + len(new)
    fresh = {(r.bank_id, r.metric_date): r for r in upserted if r.created_at == jobs.LOADED_AT}
    assert set(fresh) == set(new)
