"""Reports that share measures agree with each other for closed months."""

import datetime as dt

from pyspark.sql import functions as F

from coverlake.plans import experience, premium

GROUP = ["company", "policy_type", "policy_state", "coverage"]


def by_group(df, cols):
    return {tuple(r[g] for g in GROUP): tuple(r[c] for c in cols) for r in df.collect()}


def test_monthly_measures_agree(spark, small):
    month = dt.date(2025, 12, 1)
    written = premium.written_premium_by_month(spark, small).where(F.col("month") == month)
    commission = premium.commission_by_month(spark, small).where(F.col("month") == month)
    report = experience.experience_report(spark, small, as_of="2025-12-31", months=1)
    month_rows = report.where((F.col("date_range") == 1) & (F.col("reporting_period") == month))
    exp = by_group(month_rows, ["grosswritten", "netwritten", "commission"])
    w = by_group(written, ["grosswritten", "netwritten"])
    c = by_group(commission, ["commission"])
    for g, (gross, net) in w.items():
        assert exp[g][:2] == (gross, net)
        assert exp[g][2] == c[g][0]
    p4 = experience.premium_and_paid_loss(spark, small, as_of="2026-01-15")
    p4 = p4.where(F.col("reporting_period") == "December 2025")
    four = by_group(p4, ["grosswritten", "netwritten", "commission"])
    for g, (gross, net) in w.items():
        assert four[g] == (gross, net, c[g][0])


def test_year_to_date_is_sum_of_months(spark, small):
    report = experience.experience_report(spark, small, as_of="2025-12-31", months=1)
    ytd = report.where(F.col("date_range") == 2).groupBy().agg(F.sum("netwritten")).first()[0]
    months = premium.written_premium_by_month(spark, small).where(F.year("month") == 2025).groupBy().agg(F.sum("netwritten")).first()[0]
    assert ytd == months


def test_month_range_measures_agree_with_monthly_jobs(spark, small):
    from coverlake.plans import claims, fees
    month = dt.date(2025, 12, 1)
    report = experience.experience_report(spark, small, as_of="2025-12-31", months=1)
    rows = report.where((F.col("date_range") == 1) & (F.col("reporting_period") == month))
    exp = by_group(rows, ["EarnedPrem", "UnearnedPrem", "inforce_prem", "inforce_policies", "Incurred", "paid"])
    jobs = {
        0: by_group(premium.earned_premium_by_month(spark, small, "2025-12", "2025-12"), ["earned_prem"]),
        1: by_group(premium.unearned_premium_at_month_end(spark, small, "2025-12", "2025-12"), ["unearned_prem"]),
        2: by_group(premium.inforce_at_month_end(spark, small, "2025-12", "2025-12"), ["inforce_prem", "inforce_policies"]),
    }
    for i, values in jobs.items():
        for g, v in values.items():
            assert exp[g][i:i + len(v)] == v
    claim = claims.claim_measures_by_month(spark, small).where(F.col("month") == month).withColumnRenamed("lob", "policy_type")
    for g, (inc, paid) in by_group(claim, ["incurred", "paid"]).items():
        assert exp[g][4:6] == (inc, paid)
    total_fees = rows.groupBy().agg(F.sum("fees")).first()[0]
    monthly = fees.fee_income_by_month(spark, small).where(F.col("month") == month).groupBy().agg(F.sum("amount")).first()[0]
    assert total_fees == monthly


def test_ranges_and_ratios(spark, small):
    from decimal import ROUND_HALF_UP, Decimal
    report = experience.experience_report(spark, small, as_of="2025-12-31", months=1).cache()
    monthly_written = premium.written_premium_by_month(spark, small)
    monthly_earned = premium.earned_premium_by_month(spark, small, "2024-12", "2025-12")
    written = {(r["month"], *[r[g] for g in GROUP]): r["netwritten"] for r in monthly_written.collect()}
    earned = {(r["month"], *[r[g] for g in GROUP]): r["earned_prem"] for r in monthly_earned.collect()}
    thirteen = report.where(F.col("date_range") == 3).collect()
    assert {r["source_month"] for r in thirteen} == {dt.date(2024 + (11 + k) // 12, (11 + k) % 12 + 1, 1) for k in range(13)}
    for r in thirteen:
        k = (r["source_month"], *[r[g] for g in GROUP])
        assert r["netwritten"] == written.get(k, Decimal("0.00"))
        assert r["EarnedPrem"] == earned.get(k, Decimal("0.00"))
        assert r["UnearnedPrem"] == 0 and r["inforce_prem"] == 0 and r["inforce_policies"] == 0 and r["fees"] == 0
    ytd = {tuple(r[g] for g in GROUP): r["netwritten"] for r in report.where(F.col("date_range") == 2).collect()}
    sums = {}
    for (month, *g), v in written.items():
        if month.year == 2025:
            sums[tuple(g)] = sums.get(tuple(g), Decimal("0")) + v
    for g, v in sums.items():
        assert ytd[g] == v
    for r in report.collect():
        lr = Decimal(0) if r["grosswritten"] == 0 else (r["paid"] / r["grosswritten"]).quantize(Decimal("0.1"), ROUND_HALF_UP)
        ac = Decimal(0) if r["netwritten"] == 0 else (r["commission"] * 100 / r["netwritten"]).quantize(Decimal("0.1"), ROUND_HALF_UP)
        assert r["loss_ratio"] == lr and r["avg_commission"] == ac
