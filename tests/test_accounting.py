"""Premium, claims and as-of accounting against brute-force pandas versions and hand cases."""

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from coverlake.plans import asof, claims, premium


def frame(small, name):
    return pq.read_table(os.path.join(small, f"{name}.parquet")).to_pandas()


def key_umb(c):
    return {"UMBI": "UMB", "UMPD": "UMP"}.get(c, c)


def test_written_premium_matches_pandas(spark, small):
    out = premium.written_premium_by_month(spark, small).toPandas()
    v = frame(small, "policy_versions")
    c = frame(small, "coverage_premiums").drop_duplicates()
    v = v[v.txn_status == "Committed"]
    j = v.merge(c, on="policy_ref", suffixes=("_v", ""))
    booked = pd.to_datetime(j.txn_date).dt.tz_convert("UTC").dt.date
    month = [max(a, b).replace(day=1) for a, b in zip(booked, j.txn_effective_date)]
    j = j.assign(month=month, policy_type=j["product"].str.strip().str.upper(), policy_state=j.state,
                 cov=j.coverage.map(key_umb), prem=j.effective_premium.fillna(Decimal("0")))
    j["gross"] = [p if t != "Cancellation" else Decimal("0") for p, t in zip(j.prem, j.txn_type)]
    exp = j.groupby(["month", "company", "policy_type", "policy_state", "cov"]).agg(net=("prem", "sum"), gross=("gross", "sum"))
    got = out.set_index(["month", "company", "policy_type", "policy_state", "coverage"])
    assert len(got) == len(exp)
    for k, row in exp.iterrows():
        assert got.loc[k, "netwritten"] == row.net and got.loc[k, "grosswritten"] == row.gross


def test_effective_days_ladder(spark):
    rows = [  # (type, E, X, D, S, N, expected days)
        ("Cancellation", "2025-01-01", "2025-12-31", "2025-01-05", "2025-01-01", "2025-02-01", 0),
        ("NEW", "2025-01-01", "2025-01-10", "2025-01-15", "2025-01-01", "2025-02-01", 9),
        ("NEW", "2024-11-01", "2024-11-10", "2024-11-15", "2025-01-01", "2025-02-01", 0),
        ("NEW", "2025-01-01", "2025-01-20", "2025-01-15", "2025-01-01", "2025-02-01", 19),
        ("NEW", "2024-10-01", "2025-12-01", "2024-11-01", "2025-01-01", "2025-02-01", 123),
        ("NEW", "2025-01-10", "2025-12-01", "2025-01-05", "2025-01-01", "2025-02-01", 22),
    ]
    df = spark.createDataFrame(rows, "t string, E string, X string, D string, S string, N string, want int")
    d = [F.col(c).cast("date") for c in ["E", "X", "D", "S", "N"]]
    got = df.select(premium.effective_days(F.col("t"), *d).alias("days"), "want").collect()
    assert all(r.days == r.want for r in got)


def test_prorated_law_and_values(spark, small):
    out = asof.prorated_premium_as_of(spark, small).collect()
    assert out
    for r in out:
        if r.term_days:
            assert r.earned + r.unearned == r.written
            exp = (r.written * r.earned_days / r.term_days).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
            assert r.earned == exp
        else:
            assert r.earned is None and r.unearned is None


def test_claim_measures_sum_to_posting_totals(spark, small):
    out = claims.claim_measures_by_month(spark, small).agg(F.sum("paid_expense")).first()[0] or Decimal("0")
    p = frame(small, "claim_postings")
    cv = frame(small, "code_values")
    cat = dict(cv[cv.code_type == "POSTING_TYPE"][["code", "category"]].values)
    companies = set(cv[(cv.code_type == "COMPANY") & cv.is_valid].code)
    p = p[(p.sup_valid == "1") & (p.rev_trans_flg == "0") & (p.approval_status.isna() | (p.approval_status == "A"))
          & p.company.isin(companies)]
    p = p.assign(cat=p.opr_type.map(cat))
    exp = p[p.cat == "E"].amount.sum() - p[p.cat == "2"].amount.sum()
    assert out == exp


def test_money_and_rates(spark, small):
    rows = asof.agency_commission_as_of(spark, small).collect()
    for r in rows:
        if r.commission is None or r.commission == 0:
            assert r.commission_text == ""
        else:
            assert r.commission_text.replace("$", "").replace(",", "").replace("-", "") == f"{abs(r.commission):.2f}"
            assert r.commission_text.startswith("-$") == (r.commission < 0)


def test_month_periods(spark):
    from coverlake.operators.periods import month_periods
    got = [tuple(r) for r in month_periods(spark, "2025-11", "2026-01").orderBy("period_start").collect()]
    assert got == [(dt.date(2025, 11, 1), dt.date(2025, 12, 1)), (dt.date(2025, 12, 1), dt.date(2026, 1, 1)),
                   (dt.date(2026, 1, 1), dt.date(2026, 2, 1))]


def test_overlap_rule_is_additive(spark):
    import datetime as dt

    from coverlake.operators.periods import month_periods, range_period
    versions = spark.createDataFrame(
        [(1, "TXPA1", "01", "TX", "PPA", "NEW", 1, dt.datetime(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 1, 1),
          dt.date(2026, 1, 1), "Policy In Force", [], "Committed"),
         (2, "TXPA1", "01", "TX", "PPA", "Endorsement", 2, dt.datetime(2024, 12, 2), dt.date(2025, 7, 1), dt.date(2025, 1, 1),
          dt.date(2026, 1, 1), "Policy In Force", [], "Committed")],
        "policy_ref long, policy_number string, company string, state string, product string, txn_type string, "
        "txn_number int, txn_date timestamp, txn_effective_date date, effective_date date, expiration_date date, "
        "policy_status string, agent_commission array<struct<commission_type:string,transaction_type:string,value:decimal(9,4)>>, "
        "txn_status string")
    coverages = spark.createDataFrame([(1, "V1", "BI", Decimal("365.00"), Decimal("365.00")),
                                       (2, "V1", "BI", Decimal("730.00"), Decimal("365.00"))],
                                      "policy_ref long, unit_id string, coverage string, annual_premium decimal(18,2), "
                                      "effective_premium decimal(18,2)")
    months = premium.earned_premium(versions, coverages, month_periods(spark, "2025-01", "2025-12"), rule="overlap")
    year = premium.earned_premium(versions, coverages, range_period(spark, "2025-01-01", "2026-01-01"), rule="overlap")
    by_month = {r.period_start.month: r.earned_prem for r in months.collect()}
    # 1.00 a day to July, then 2.00 a day: the months add up to the year.
    assert by_month[1] == Decimal("31.00") and by_month[7] == Decimal("62.00")
    assert sum(by_month.values()) == year.first().earned_prem == Decimal("181.00") + Decimal("368.00")


def test_digit_statistical_codes(spark):
    import datetime as dt
    postings = spark.createDataFrame(
        [(1, "P1", "LPD", Decimal("10.00"), dt.date(2025, 1, 5), "BI", "7", "01", "PPA", "TX", "1", "0", None),
         (2, "P1", "LPD", Decimal("5.00"), dt.date(2025, 1, 6), "PD", "LIA", "01", "PA", "TX", "1", "0", "A")],
        "posting_id long, policy_number string, opr_type string, amount decimal(18,2), acc_date date, cov_code string, "
        "cov_stat_code string, company string, lob string, policy_state string, sup_valid string, rev_trans_flg string, "
        "approval_status string")
    codes = spark.createDataFrame([("POSTING_TYPE", "LPD", "Loss payment", "P", True), ("COMPANY", "01", "Co", None, True)],
                                  "code_type string, code string, description string, category string, is_valid boolean")
    plain = {r.coverage: r.paid for r in claims.claim_measures(postings, codes).collect()}
    digits = {r.coverage: r.paid for r in claims.claim_measures(postings, codes, digit_codes_use_coverage=True).collect()}
    assert plain == {"7": Decimal("10.00"), "PD": Decimal("5.00")}
    assert digits == {"BI": Decimal("10.00"), "PD": Decimal("5.00")}


def test_clamped_pro_rata(spark, small):
    clamped = {r.policy_number: r for r in asof.prorated_premium_as_of(spark, small, as_of="2024-06-01", clamp=True).collect()}
    plain = {r.policy_number: r for r in asof.prorated_premium_as_of(spark, small, as_of="2024-06-01").collect()}
    assert set(clamped) == set(plain)
    for n, r in clamped.items():
        assert 0 <= r.earned_days <= max(r.term_days, 0)
        if 0 <= plain[n].earned_days <= plain[n].term_days:
            assert r.earned == plain[n].earned
