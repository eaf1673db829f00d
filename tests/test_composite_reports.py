"""Composite reports agree with the jobs they are built from."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from coverlake.plans import asof, fees, reconcile, register
from coverlake.sources.tables import Tables


def test_earned_unearned_matches_parts(spark, small):
    report = {r.policy_number: r for r in asof.earned_unearned_as_of(spark, small).collect()}
    prorated = {r.policy_number: r for r in asof.prorated_premium_as_of(spark, small).collect()}
    groups = {r.policy_number: r for r in asof.coverage_group_premium(spark, small).collect()}
    assert set(report) == set(groups)
    for n, r in report.items():
        p = prorated[n]
        assert (r.written_total, r.earned_total, r.unearned_total) == (p.written, p.earned, p.unearned)
        for g in ("al", "pd", "gl", "im", "pip"):
            assert getattr(r, f"written_{g}") == getattr(groups[n], g)
            if r.term_days:
                assert getattr(r, f"earned_{g}") + getattr(r, f"unearned_{g}") == getattr(r, f"written_{g}")


def test_published_reconciliation_matches_steps(spark, small):
    t = Tables(spark, small)
    out = reconcile.reconcile(t).collect()
    variance = {r.policy_number: r for r in reconcile.policy_billing_variance(spark, small).collect()}
    classes = {(r.source, r.policy_number, r.written_premium, r.occurrence): r.category
               for r in reconcile.classify_leftovers(spark, small).collect()}
    material = {k: v for k, v in classes.items() if variance[k[1]].is_material}
    got = {(r.Source, r.PolicyNumber, r.WrittenPremium, r.occurrence): r.ReconciliationCategory for r in out}
    assert got == material
    for r in out:
        v = variance[r.PolicyNumber]
        assert (r.Variance, r.VarianceBucket, r.PolicyTotalPremium, r.BillingTotalPremium) == \
            (v.variance, v.variance_bucket, v.policy_total, v.billing_total)


def test_register_matches_amounts_and_fees(spark, small, scratch):
    reg = register.transaction_register(spark, small, as_of="2025-06-20 06:00:00", target=scratch)
    june = reg.where(F.col("startdate") == dt.date(2025, 6, 1))
    amounts = register.register_amounts(spark, small, "2025-06")
    policy_rows = june.where(F.col("ReportPageName") == register.POLICY_PAGE)
    assert policy_rows.count() == amounts.count()
    got = policy_rows.agg(F.sum("inforce_prem"), F.sum("written_prem")).first()
    exp = amounts.agg(F.sum("inforce_prem"), F.sum("written_prem")).first()
    assert tuple(got) == tuple(exp)
    billed = june.where(F.col("ReportPageName") == register.FEE_PAGE).agg(F.sum("written_fees")).first()[0] or Decimal("0")
    income = fees.fee_income_by_month(spark, small).where((F.col("month") == dt.date(2025, 6, 1))
                                                          & (F.col("fee_source") != "Policy"))
    assert billed == (income.agg(F.sum("amount")).first()[0] or Decimal("0"))
    months = sorted(r[0] for r in reg.select("startdate").distinct().collect())
    assert months[-1] == dt.date(2025, 6, 1) and len(months) <= 12
