"""Further checks: reference SQL for instant-valued reports, pyarrow and plain-Python rules."""

import datetime as dt
import os
import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import brute_documents as brute
from coverlake.plans import  reports


def key(row):
    return tuple((x is None, str(x)) for x in row)


LATEST_VERSION_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY txn_date DESC, txn_number DESC, policy_ref DESC) AS rn
           FROM policy_versions WHERE txn_status = 'Committed' AND txn_date < TIMESTAMPTZ '2025-10-01 00:00:00+00')
SELECT policy_number, policy_ref, txn_number, txn_type, txn_date, CAST(annual_premium AS DECIMAL(18,2)) AS annual_premium,
       expiration_date, txn_type <> 'Cancellation' AND expiration_date >= DATE '2025-10-01' AS in_force
FROM v WHERE rn = 1
"""

MILESTONES = [("quote_indication", "Quote Indication"), ("submission", "Submission"), ("quote_offered", "Quote Offered"),
              ("bind_request", "Bind Request Awaiting UW Review"), ("application_approved", "Application Approved"),
              ("submission_declined", "Submission Declined"), ("quote_expired", "Quote Expired"),
              ("policy_in_force", "Policy In Force"), ("endorsement_initiated", "Endorsement Initiated"),
              ("endorsement_in_force", "Policy In Force-Endorsed"), ("cancellation_initiated", "Cancellation Initiated"),
              ("reinstated", "Policy In Force-ReInstated")]

MILESTONES_SQL = """
WITH b AS (SELECT 'versions' AS container, * FROM policy_versions
           UNION ALL SELECT 'current' AS container, * FROM policy_versions WHERE is_current),
h AS (SELECT container, policy_number, upper(trim(product)) AS product,
             CASE WHEN coalesce(trim(insured.first_name), '') = '' AND coalesce(trim(insured.last_name), '') = ''
                  THEN insured.display_name
                  ELSE concat_ws(' ', nullif(trim(insured.first_name), ''), nullif(trim(insured.middle_name), ''),
                                 nullif(trim(insured.last_name), '')) END AS insured_name,
             unnest(status_history) AS e
      FROM b)
SELECT container, policy_number, product, insured_name, """ + ", ".join(
    f"min(e.changed_date) FILTER (WHERE e.new_status = '{s}') AS {c}" for c, s in MILESTONES) + """
FROM h GROUP BY container, policy_number, product, insured_name
"""


def proper(s):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:], s.lower())


def test_quantiles_within_rank_tolerance(spark, small):
    values = {}
    for r in pq.read_table(os.path.join(small, "coverage_premiums.parquet"), columns=["coverage", "annual_premium"]).to_pylist():
        values.setdefault(r["coverage"], []).append(r["annual_premium"])
    for r in reports.approx_premium_quantiles(spark, small).collect():
        vals = sorted(values[r.coverage])
        n = len(vals)
        assert r.rows == n and r.min_premium == vals[0] and r.max_premium == vals[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in vals if x < v)
            upto = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n


def latest_roots(rows):
    best = {}
    for r in rows:
        if r["source"] != "policy":
            continue
        doc, reason = brute.parse(r["body"])
        if reason:
            continue
        lu = brute.instant((brute.obj(doc.get("Audit")) or {}).get("LastUpdatedOn"))
        order = (r["received_at"].replace(tzinfo=None), (lu is not None, lu or dt.datetime.min), r["file_name"], r["line_no"])
        k = brute.doc_key(doc)
        if k not in best or order > best[k][0]:
            best[k] = (order, doc, r["received_at"].date())
    return best
