"""Claims reserves and aged debt, on hand-made rows and by what must hold of any."""

import os
from datetime import date
from decimal import Decimal
from math import isclose

from coverlake.plans import audits, claims, receivables


def test_chain_ladder(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = claims.claim_development(spark, folder).collect()
    cells = {(r.lob, r.origin_quarter, r.development_quarter): r for r in rows}
    found = claims.claim_reserves(spark, folder).collect()
    assert {(r.lob, r.origin_quarter) for r in found} == {k[:2] for k in cells} and len(found) == len({k[:2] for k in cells})
    for r in found:
        last = max(k for lob, origin, k in cells if (lob, origin) == (r.lob, r.origin_quarter))
        growth = 1.0
        for k in range(last, max(k for lob, _, k in cells if lob == r.lob)):
            both = [(c.incurred, cells[lob, origin, k + 1].incurred) for (lob, origin, at), c in cells.items() if lob == r.lob and at == k and (lob, origin, k + 1) in cells]
            now, later = (sum(x) for x in zip(*both))
            growth *= float(later) / float(now) if now else 1.0
        cell = cells[r.lob, r.origin_quarter, last]
        assert (r.latest_quarter, r.claims, r.incurred, r.paid) == (last, cell.claims, cell.incurred, cell.paid)
        assert isclose(r.to_ultimate, growth, rel_tol=1e-9)
        assert isclose(r.ultimate, float(r.incurred) * growth, rel_tol=1e-9, abs_tol=1e-6)


def test_credits_settle_the_oldest_charges(spark):
    items = [("a", date(2026, 1, 1), 100), ("a", date(2026, 5, 1), 50), ("a", date(2026, 6, 30), 20), ("a", date(2025, 1, 1), -120), ("b", date(2026, 6, 1), -5)]
    items = spark.createDataFrame([(a, d, Decimal(x)) for a, d, x in items], "account_number string, day date, amount decimal(18,2)")
    accounts = spark.createDataFrame([("a",), ("b",), ("c",)], "account_number string")
    found = sorted(tuple(r) for r in receivables.age_receivables(accounts, items, "2026-06-30").collect())
    assert found == [("a", 20, 30, 0, 0, 50, 0, date(2026, 5, 1)),
                     ("b", 0, 0, 0, 0, 0, 5, None), ("c", 0, 0, 0, 0, 0, 0, None)]


def test_aged_debt_adds_up_to_the_ledger(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ledger = {r.account_number: r.ledger_balance - r.other_fees for r in audits.account_ledger_balance(spark, folder).collect()}
    aged = receivables.receivables_aging(spark, folder).collect()
    assert {r.account_number: r.outstanding - r.unapplied for r in aged} == ledger
    assert all(r.days_0_30 + r.days_31_60 + r.days_61_90 + r.over_90 == r.outstanding for r in aged)
