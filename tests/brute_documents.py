"""Plain-Python statements of the document rules, used as brute-force checks of the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq

BOM = "﻿"
NAN_TEXTS = {"NaN", "nan", "Infinity", "-Infinity", "inf", "-inf"}


def load(folder):
    return pq.read_table(os.path.join(folder, "landing_docs.parquet")).to_pylist()


def parse(body):
    text = body[1:] if body.startswith(BOM) else body
    try:
        doc = json.loads(text)
    except ValueError:
        return None, "unparseable"
    if not isinstance(doc, dict):
        return None, "unparseable"
    if doc.get("id") is None or (isinstance(doc["id"], float) and math.isnan(doc["id"])):
        return doc, "missing id"
    return doc, None


def whole(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() and not math.isinf(v) else None
    if isinstance(v, str):
        s = v.strip()
        return int(s[:-2] if s.endswith(".0") else s) if re.fullmatch(r"-?[0-9]+(\.0)?", s) else None
    return None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, str):
        return v
    return json.dumps(v)


def boolean(v):
    t = text(v)
    return True if t in ("true", "True", "1") else False if t in ("false", "False", "0") else None


def double(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str):
        s = v.strip()
        if s in NAN_TEXTS or not re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", s):
            return None
        f = float(s)
    else:
        return None
    return None if math.isnan(f) or math.isinf(f) else f


def instant(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.strip())
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def day(v):
    if not isinstance(v, str):
        return None
    try:
        return dt.date.fromisoformat(v.split("T")[0])
    except ValueError:
        return None


def doc_key(doc):
    i = doc["id"]
    w = whole(i)
    return str(w) if w is not None else text(i)


def kept(rows, source="policy"):
    """Latest document per id: policy by (LastUpdatedOn, received_at), review by received_at."""
    best = {}
    for r in rows:
        if r["source"] != source:
            continue
        doc, reason = parse(r["body"])
        if reason:
            continue
        audit = doc.get("Audit") if isinstance(doc.get("Audit"), dict) else {}
        lu = instant(audit.get("LastUpdatedOn")) if source == "policy" else None
        order = ((lu is not None, lu or dt.datetime.min), r["received_at"].replace(tzinfo=None), r["file_name"], r["line_no"])
        key = doc_key(doc)
        if key not in best or order > best[key][0]:
            best[key] = (order, doc)
    return {k: v[1] for k, v in best.items()}


def arr(v):
    return v if isinstance(v, list) else []


def obj(v):
    return v if isinstance(v, dict) else None


def root(docs):
    out = []
    for k, d in docs.items():
        a = obj(d.get("Audit")) or {}
        out.append((k, text(d.get("PolicyNumber")), text(d.get("PolicyStatus")), day(d.get("EffectiveDate")),
                    day(d.get("ExpirationDate")), day(d.get("BindDate")), instant(a.get("CreatedOn")),
                    instant(a.get("LastUpdatedOn"))))
    return out


def transaction(docs):
    out = []
    for k, d in docs.items():
        t = obj(d.get("Transaction"))
        if t is None:
            continue
        out.append((k, whole(t.get("Number")), text(t.get("Type")), text(t.get("Status")), instant(t.get("Date")),
                    day(t.get("EffectiveDate")), text(t.get("Reason"))))
    return out


def fees(docs):
    out = []
    for k, d in docs.items():
        for i, e in enumerate(arr(d.get("FeesAndTaxes")), 1):
            e = obj(e) or {}
            out.append((k, i, text(e.get("Code")), text(e.get("Description")), text(e.get("Type")),
                        double(e.get("Amount")), double(e.get("AnnualAmount"))))
    return out


def status_history(docs):
    return [(k, i, text((obj(e) or {}).get("NewStatus")), instant((obj(e) or {}).get("ChangedDate")))
            for k, d in docs.items() for i, e in enumerate(arr(d.get("PolicyStatusHistory")), 1)]


def installments(docs):
    out = []
    for k, d in docs.items():
        for i, p in enumerate(arr(d.get("Payplan")), 1):
            p = obj(p) or {}
            for j, e in enumerate(arr(p.get("Installments")), 1):
                e = obj(e) or {}
                out.append((k, i, j, text(p.get("PPDescription")), boolean(p.get("IsSelected")), day(e.get("Date")),
                            double(e.get("DownPay"))))
    return out


def insured_communications(docs):
    out = []
    for k, d in docs.items():
        ia = obj(d.get("InsuredAccount"))
        if ia is None:
            continue
        comms = arr(ia.get("Communications"))
        if not comms:
            out.append((k, 1, 1, None, None, None))
        for i, e in enumerate(comms, 1):
            e = obj(e) or {}
            out.append((k, 1, i, text(e.get("Type")), text(e.get("SubType")), text(e.get("Value"))))
    return out


def agency_communications(docs):
    out = []
    for k, d in docs.items():
        ag = obj(d.get("Agency"))
        if ag is None:
            continue
        for i, e in enumerate(arr(ag.get("Communications")), 1):
            if isinstance(e, dict):
                out.append((k, i, text(e.get("Type")), text(e.get("Value")), None))
            else:
                out.append((k, i, None, None, None if e is None else text(e)))
    return out


def properties(d):
    risks = obj(d.get("Risks")) or {}
    return arr(risks.get("Properties"))


def property_coverages(docs):
    best = {}
    for k, d in docs.items():
        for p in properties(d):
            p = obj(p) or {}
            if not isinstance(p.get("UnitId"), str):
                continue
            covs = arr(p.get("Coverages"))
            if not covs:
                best[(k, p["UnitId"], None)] = (None, None)
            for c in covs:
                c = obj(c) or {}
                best[(k, p["UnitId"], text(c.get("Name")))] = (whole(c.get("Limit")), whole(c.get("Deductible")))
    return [(*key, *val) for key, val in best.items()]


def extra_emails(docs):
    return [(k, i, text(e)) for k, d in docs.items() for i, e in enumerate(arr(d.get("ExtraEmails")), 1)]


def agent_commission(docs):
    out = []
    for k, d in docs.items():
        items = arr(d.get("AgentCommission"))
        if not items:
            out.append((k, 1, None, None, None))
        for i, e in enumerate(items, 1):
            e = obj(e) or {}
            out.append((k, i, text(e.get("CommissionType")), text(e.get("TransactionType")), double(e.get("Value"))))
    return out


def risk_attributes(docs):
    best = {}
    for k, d in docs.items():
        for p in properties(d):
            p = obj(p) or {}
            a = obj(p.get("PropertyRiskAttributes"))
            if not isinstance(p.get("UnitId"), str) or a is None:
                continue
            best[(k, p["UnitId"])] = (whole(a.get("YearBuilt")), text(a.get("Construction")), boolean(a.get("HasPool")),
                                      len(arr(a.get("DogDetails"))), len(arr(a.get("GolfCartDetails"))))
    return [(*key, *val) for key, val in best.items()]


def quarantine(rows):
    out = {}
    for r in rows:
        _, reason = parse(r["body"])
        if reason:
            key = (r["file_name"], r["line_no"])
            at = r["received_at"].replace(tzinfo=None)
            if key not in out or at < out[key][1]:
                out[key] = (r["source"], at, reason)
    return [(*k, *v) for k, v in out.items()]


REVIEW_ARRAYS = ["total_green_fields_detailed", "total_yellow_fields_detailed",
                 "total_modified_green_fields_detailed", "total_modified_yellow_fields_detailed"]


def review_fields(reviews):
    out = []
    for k, d in reviews.items():
        for name in REVIEW_ARRAYS:
            for i, e in enumerate(arr(d.get(name)), 1):
                e = obj(e) or {}
                out.append((int(k), name, i, text(e.get("field")), text(e.get("value")), whole(e.get("page")),
                            double(e.get("confidence"))))
    return out


def manual_fields(reviews):
    return [(int(k), i, text(e)) for k, d in reviews.items() for i, e in enumerate(arr(d.get("manual_added_fields")), 1)]


def coalesced_reviews(rows):
    deliveries = {}
    for r in rows:
        if r["source"] != "review":
            continue
        doc, reason = parse(r["body"])
        if reason:
            continue
        deliveries[(r["file_name"], r["line_no"])] = (r["received_at"].replace(tzinfo=None), r["file_name"], r["line_no"], doc)
    state = {}
    for order in sorted(deliveries.values(), key=lambda x: x[:3]):
        doc = order[3]
        cur = state.setdefault(int(doc_key(doc)), {})
        for name, conv in (("document_name", text), ("policy_number", text), ("reviewer", text), ("score", double),
                           ("reviewed_at", instant)):
            v = doc.get(name)
            if v is None or (isinstance(v, float) and math.isnan(v)) or v in ("NaN", "nan"):
                continue
            value = conv(v)
            if value is not None:
                cur[name] = value
    return [(k, v.get("document_name"), v.get("policy_number"), v.get("reviewer"), v.get("score"), v.get("reviewed_at"))
            for k, v in state.items()]


def member_profile(docs):
    names = {k for d in docs.values() for k in d}
    out = []
    for m in names:
        absent = sum(1 for d in docs.values() if m not in d)
        nulls = sum(1 for d in docs.values() if m in d and (d[m] is None or (isinstance(d[m], float) and math.isnan(d[m]))))
        empty = sum(1 for d in docs.values() if m in d and d[m] == [])
        n = len(docs)
        out.append((m, n, absent, nulls, empty, n - absent - nulls - empty))
    return out


def freshness(rows):
    out = []
    for src in {r["source"] for r in rows}:
        rs = [r for r in rows if r["source"] == src]
        lines = {(r["file_name"], r["line_no"]) for r in rs}
        ids, bad, late = set(), set(), set()
        for r in rs:
            doc, reason = parse(r["body"])
            if reason:
                bad.add((r["file_name"], r["line_no"]))
                continue
            ids.add(doc_key(doc))
            if src == "policy":
                lu = instant((obj(doc.get("Audit")) or {}).get("LastUpdatedOn"))
                if lu is not None and r["received_at"].replace(tzinfo=None) > lu + dt.timedelta(hours=24):
                    late.add((r["file_name"], r["line_no"]))
        times = [r["received_at"].replace(tzinfo=None) for r in rs]
        out.append((src, len(rs), len(lines), len({r["file_name"] for r in rs}), len(ids), len(bad), min(times), max(times), len(late)))
    return out


def repeated_ids(rows):
    groups = {}
    for r in rows:
        doc, reason = parse(r["body"])
        if reason:
            continue
        if r["source"] == "policy":
            raw = (obj(doc.get("Audit")) or {}).get("LastUpdatedOn")
        else:
            raw = doc.get("reviewed_at")
        v = instant(raw)
        version = str(v) if v is not None else (None if raw is None else text(raw))
        g = groups.setdefault((r["source"], int(doc_key(doc))), {"lines": set(), "versions": set(), "times": []})
        g["lines"].add((r["file_name"], r["line_no"]))
        if version is not None or r["source"] == "policy":
            g["versions"].add(version)
        g["times"].append(r["received_at"].replace(tzinfo=None))
    return [(s, i, len(g["lines"]), len(g["versions"]), min(g["times"]), max(g["times"]))
            for (s, i), g in groups.items() if len(g["lines"]) > 1]


def unkeyed_properties(docs):
    return [(k, j, text(d.get("PolicyNumber"))) for k, d in docs.items()
            for j, p in enumerate(properties(d), 1) if not isinstance((obj(p) or {}).get("UnitId"), str)]


BOOLEAN_TEXTS = {"true", "True", "false", "False", "1", "0"}


def boolean_violations(docs):
    out = []

    def check(k, path, v):
        if v is None or isinstance(v, bool) or (isinstance(v, str) and v in BOOLEAN_TEXTS):
            return
        out.append((k, path, text(v)))

    for k, d in docs.items():
        for i, p in enumerate(arr(d.get("Payplan")), 1):
            if isinstance(p, dict) and "IsSelected" in p:
                check(k, f"Payplan[{i}].IsSelected", p["IsSelected"])
        for j, p in enumerate(properties(d), 1):
            a = obj((obj(p) or {}).get("PropertyRiskAttributes"))
            if a is None:
                continue
            if "HasPool" in a:
                check(k, f"Risks.Properties[{j}].PropertyRiskAttributes.HasPool", a["HasPool"])
            for n, dog in enumerate(arr(a.get("DogDetails")), 1):
                if isinstance(dog, dict) and "BiteHistory" in dog:
                    check(k, f"Risks.Properties[{j}].PropertyRiskAttributes.DogDetails[{n}].BiteHistory", dog["BiteHistory"])
    return out
