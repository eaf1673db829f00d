"""Landing-document parsing and shredding, on rows built here and on the shared tables."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from coverlake.plans import documents
from coverlake.sources.landing import landing_rows, policy_documents

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def landing(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp, source string, body string")


def doc(i, updated, **extra):
    body = {"id": i, "PolicyNumber": f"TXHO20000000{i}", "PolicyStatus": "Policy In Force",
            "EffectiveDate": "2025-01-05T00:00:00", "Audit": {"CreatedOn": "2025-01-01T00:00:00Z", "LastUpdatedOn": updated}}
    body.update(extra)
    return json.dumps(body)


def test_validation_and_reasons(spark):
    # Made-up landing lines: a BOM, truncated text, trailing text, an array, a null id, bare NaN.
    rows = [("f1", 1, T0, "policy", "﻿" + doc(1, "2025-01-02T00:00:00Z")),
            ("f1", 2, T0, "policy", doc(2, "2025-01-02T00:00:00Z")[:-5]),
            ("f1", 3, T0, "policy", doc(3, "2025-01-02T00:00:00Z") + " trailing"),
            ("f1", 4, T0, "policy", "[" + doc(4, "2025-01-02T00:00:00Z") + "]"),
            ("f1", 5, T0, "policy", '{"id": null, "PolicyNumber": "X"}'),
            ("f1", 6, T0, "policy", doc(6, "2025-01-02T00:00:00Z").replace('"Policy In Force"', "NaN"))]
    out = {r.line_no: r.reason for r in landing_rows(landing(spark, rows)).collect()}
    assert out == {1: None, 2: "unparseable", 3: "unparseable", 4: "unparseable", 5: "missing id", 6: None}
    q = documents.quarantine(landing(spark, rows + [("f1", 2, T0 + dt.timedelta(days=1), "policy", rows[1][4])]))
    got = {(r.line_no, r.reason, r.received_at) for r in q.collect()}
    assert got == {(2, "unparseable", T0), (3, "unparseable", T0), (4, "unparseable", T0), (5, "missing id", T0)}


def test_latest_version_per_id(spark):
    rows = [("f1", 1, T0, "policy", doc(1, "2025-01-02T00:00:00Z", PolicyStatus="old")),
            ("f2", 1, T0 + dt.timedelta(hours=1), "policy", doc(1, "2025-01-03T00:00:00Z", PolicyStatus="new")),
            ("f3", 1, T0 + dt.timedelta(hours=2), "policy", doc(1, "2025-01-01T00:00:00Z", PolicyStatus="late")),
            ("f3", 1, T0 + dt.timedelta(hours=2), "policy", doc(1, "2025-01-01T00:00:00Z", PolicyStatus="late"))]
    root = documents.policy_root(policy_documents(landing(spark, rows))).collect()
    assert len(root) == 1 and root[0].policy_status == "new" and root[0].policy_ref == "1"
    assert root[0].effective_date == dt.date(2025, 1, 5)


def test_drifted_values(spark):
    body = doc(7, "2025-01-02T00:00:00Z",
               Transaction={"Number": "3.0", "Type": "Endorsement", "Date": "2025-01-02T10:00:00", "EffectiveDate": "2025-01-04T00:00:00"},
               FeesAndTaxes=[{"Code": "A", "Amount": "NaN"}, {"Code": "B", "Amount": "12.5"}, {"Code": "C"}],
               Agency={"Communications": [{"Type": "Phone", "Value": "1"}, "see website", 5, None]},
               Risks={"Properties": [{"UnitId": "P1", "Coverages": [{"Name": "D", "Limit": "100.0"}, {"Name": "D", "Limit": 7}],
                                      "PropertyRiskAttributes": {"YearBuilt": "1990", "HasPool": "yes", "DogDetails": [{}, {}]}},
                                     {"UnitId": 12, "Coverages": []}, {"UnitId": "P2"}]},
               AgentCommission=[])
    docs = policy_documents(landing(spark, [("f", 1, T0, "policy", body)]))
    t = documents.transaction_table(docs).first()
    assert (t.number, t.type, t.txn_effective_date) == (3, "Endorsement", dt.date(2025, 1, 4))
    assert t.txn_date == dt.datetime(2025, 1, 2, 10, 0)
    fees = sorted((r.fees_and_taxes_id, r.code, r.amount) for r in documents.fees_and_taxes_table(docs).collect())
    assert fees == [(1, "A", None), (2, "B", 12.5), (3, "C", None)]
    comms = sorted(tuple(r) for r in documents.mixed_array_table(docs, "Agency", "Communications", "communications_id",
                                                                  "communication").drop("policy_ref").collect())
    assert comms == [(1, "Phone", "1", None), (2, None, None, "see website"), (3, None, None, "5"), (4, None, None, None)]
    cov = sorted((r.property_id, r.name, r.coverage_limit) for r in documents.property_coverages_table(docs).collect())
    assert cov == [("P1", "D", 7), ("P2", None, None)]
    attrs = documents.property_risk_attributes_table(docs).collect()
    assert [(a.property_id, a.year_built, a.has_pool, a.dog_count, a.golf_cart_count) for a in attrs] == [("P1", 1990, None, 2, 0)]
    ac = documents.agent_commission_table(docs).collect()
    assert [(r.agent_commission_id, r.commission_type) for r in ac] == [(1, None)]


def test_fee_rows_equal_array_lengths(spark, small):
    """Row count per document equals the FeesAndTaxes length, checked with Python's json module."""
    out = documents.shred_fees_and_taxes(spark, small)
    counts = {r.policy_ref: r.n for r in out.groupBy("policy_ref").agg(F.count("*").alias("n")).collect()}
    table = pq.read_table(os.path.join(small, "landing_docs.parquet")).to_pylist()
    best = {}
    for row in table:
        if row["source"] != "policy":
            continue
        text = row["body"][1:] if row["body"].startswith("﻿") else row["body"]
        try:
            d = json.loads(text)
        except ValueError:
            continue
        if not isinstance(d, dict) or d.get("id") is None:
            continue
        key = (d.get("Audit", {}).get("LastUpdatedOn") or "", row["received_at"])
        if str(d["id"]) not in best or key > best[str(d["id"])][0]:
            best[str(d["id"])] = (key, d)
    expected = {k: len(v[1].get("FeesAndTaxes") or []) for k, v in best.items()}
    assert {k: v for k, v in expected.items() if v} == counts
