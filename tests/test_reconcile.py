"""Reconciliation: matching, classification and variance buckets."""

import datetime as dt
from decimal import Decimal

from coverlake.plans import reconcile

D = dt.date(2025, 1, 1)


def ledger(spark, rows):
    return spark.createDataFrame(
        [(i, p, "A1", D, 1, D, None, Decimal(str(a)), Decimal("0"), Decimal("0"), s) for i, (p, a, s) in enumerate(rows)],
        "row_id long, policy_number string, billing_account_number string, effective_date date, number int, "
        "transaction_date date, transaction_type string, written_premium decimal(18,2), annual_premium decimal(18,2), "
        "feesntaxes decimal(18,2), source string")


def test_classification_example(spark):
    rows = [("P1", 25, "Billing"), ("P1", -25, "Billing"), ("P1", 0, "Billing"), ("P1", 40, "Billing"),
            ("P1", 10, "Policy"), ("P1", 10, "Billing")]
    left = reconcile.classify(reconcile.leftovers(ledger(spark, rows)))
    got = sorted((float(r.written_premium), r.category) for r in left.collect())
    assert got == [(-25.0, "Reversal"), (0.0, "Zero Reversal"), (25.0, "Reversal"), (40.0, "True Mismatch")]


def test_leftovers_are_a_multiset_difference(spark):
    rows = [("P1", 5, "Policy"), ("P1", 5, "Policy"), ("P1", 5, "Billing"), ("P2", 7, "Billing"), ("P2", 7, "Policy")]
    left = reconcile.leftovers(ledger(spark, rows)).collect()
    assert [(r.source, r.policy_number, r.occurrence) for r in left] == [("Policy", "P1", 2)]


def test_duplicates_and_buckets(spark):
    rows = [("P3", 9, "Billing"), ("P3", 9, "Billing"), ("P4", 0.99, "Policy"), ("P5", 150, "Policy")]
    left = reconcile.classify(reconcile.leftovers(ledger(spark, rows)))
    cats = sorted((r.policy_number, r.occurrence, r.category) for r in left.collect())
    assert cats[:2] == [("P3", 1, "True Mismatch"), ("P3", 2, "Duplicate")]
    var = {r.policy_number: (r.variance_bucket, r.is_material) for r in reconcile.variance_table(ledger(spark, rows)).collect()}
    assert var == {"P3": ("Medium", True), "P4": ("Low", False), "P5": ("High", True)}


def test_summary_counts_every_policy(spark, small):
    var = reconcile.policy_billing_variance(spark, small)
    summ = reconcile.summary(var)
    assert sum(r.policies for r in summ.collect()) == var.count()
