"""Premium and loss experience reports.

For each report month, range 1 is the month, range 2 the year to date and
range 3 the thirteen months ending with it (one period per month, keeping
its source month).  The running month is reported with what is booked so far.
Premium, commission and claims are summed once per calendar month, and the ranges add up
those sums.  Earned premium doesn't add up over months, so it is computed once
for each distinct period.  Measures come from
``premium``, ``claims`` and ``fees`` and are stacked by reporting group
with zeros for the measures a source lacks, then summed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.coerce import utc_date
from coverlake.functions.text import base_number, policy_type
from coverlake.operators.periods import assign_periods
from coverlake.operators.relational import latest_per_key
from coverlake.plans import claims as claims_
from coverlake.plans import fees as fees_
from coverlake.plans import premium
from coverlake.session import materialize, run_dir, store_columns
from coverlake.sources.tables import Tables, read_path, replace_partitions, replace_periods

MONEY = "decimal(18,2)"
GROUP = premium.GROUP
EXPERIENCE_MEASURES = ["grosswritten", "cancelled", "netwritten", "fees", "commission", "EarnedPrem",
                       "UnearnedPrem", "Incurred", "paid", "inforce_prem", "inforce_policies"]
# Measures summed by the control totals.
CONTROL_MEASURES = ["grosswritten", "cancelled", "netwritten", "fees", "EarnedPrem", "UnearnedPrem", "Incurred",
                    "commission", "inforce_prem"]
# Names of the report ranges.
RANGE_LABELS = {1: "Current Month", 2: "Year-To-Date", 3: "Most Recent 13 Months"}


def _month(value: str) -> dt.date:
    d = dt.date.fromisoformat(value[:10])
    return d.replace(day=1)


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def report_months(as_of: str, months: int) -> list[dt.date]:
    """First days of the running month and those before it, ``months`` in all."""
    return [_add_months(_month(as_of), -k) for k in range(months)]


def experience_periods(spark: SparkSession, as_of: str, months: int = 2) -> DataFrame:
    """Periods of each report month: the month, the year to date and thirteen months."""
    rows = []
    for m in report_months(as_of, months):
        rows.append((m, 1, m, _add_months(m, 1), m))
        rows.append((m, 2, dt.date(m.year, 1, 1), _add_months(m, 1), m))
        for j in range(13):
            s = _add_months(m, -j)
            rows.append((m, 3, s, _add_months(s, 1), s))
    return spark.createDataFrame(rows, "reporting_period date, date_range int, period_start date, period_end date, source_month date")


def fee_rows(t: Tables, periods: DataFrame) -> DataFrame:
    """Fee income per period and reporting group; the fee code stands in the coverage column."""
    pol = (t.policy_versions.where(F.col("txn_status") == "Committed")
           .select("company", "state", "product", utc_date(F.col("txn_date")).alias("fee_date"), F.explode("fees_and_taxes").alias("f")))
    code = F.col("f.code")
    pol = pol.where(code != "INSFEE").select(
        "company", policy_type("product").alias("policy_type"), F.col("state").alias("policy_state"),
        F.when(code == "NSDTRAVELCLUB", F.lit("ADD")).otherwise(code).alias("coverage"), "fee_date",
        F.coalesce(F.col("f.amount"), F.lit(0)).alias("amount"))
    # Billing-ledger fees take the group of the latest version of the account's policy.
    owner = (t.billing_terms.select("account_number", "policy_num", "effective_date", "term_id"))
    owner = latest_per_key(owner, ["account_number"], [F.col("effective_date"), F.col("term_id")]).select("account_number", "policy_num")
    latest = latest_per_key(t.policy_versions.select(base_number("policy_number").alias("policy_num"), "company", "state", "product",
                                                     "txn_date", "policy_ref"),
                            ["policy_num"], [F.col("txn_date"), F.col("policy_ref")])
    paid_rows = fees_.billing_fees(t.billing_fees, t.billing_terms, t.code_values, keep_account=True)
    paid_rows = paid_rows.join(owner, "account_number", "left").join(latest, "policy_num", "left")
    paid_rows = paid_rows.select("company", policy_type("product").alias("policy_type"), F.col("state").alias("policy_state"),
                                 F.col("fee_code").alias("coverage"), "fee_date", "amount")
    rows = assign_periods(pol.unionByName(paid_rows), periods, F.col("fee_date"))
    return rows.groupBy(*periods.columns, *GROUP).agg(F.sum("amount").cast(MONEY).alias("fees"))


def written_policies(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """(period, policy_number) of policies with written premium rows booked in the period."""
    booked = premium.booking_date(F.col("booked_date"), F.col("txn_effective_date"))
    return assign_periods(rows.select("policy_number", "booked_date", "txn_effective_date"), periods, booked) \
        .select(*periods.columns, "policy_number")


def monthly_sums(t: Tables, rows: DataFrame, periods: DataFrame, with_claims: bool = True) -> DataFrame:
    """Written premium, commission and claims per calendar month and group, for the months that ``periods`` touch."""
    first, end = periods.agg(F.min("period_start"), F.max("period_end")).first()
    inside = lambda date: (date >= F.lit(first)) & (date < F.lit(end))
    booked = rows.where(inside(premium.booking_date(F.col("booked_date"), F.col("txn_effective_date"))))
    parts = [premium.written_premium(None, None, rows=booked), premium.commission_sums(None, None, rows=booked)]
    if with_claims:
        parts.append(claims_.claim_measures(t.claim_postings.where(inside(F.col("acc_date"))), t.code_values)
                     .withColumnRenamed("lob", "policy_type"))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    measures = [c for c in stacked.columns if c not in ("period_start", "period_end", *GROUP)]
    return stacked.groupBy(F.col("period_start").alias("month"), *GROUP).agg(*[F.sum(m).alias(m) for m in measures])


def stacked_measures(t: Tables, periods: DataFrame, claims_with_premium_only: bool = False) -> DataFrame:
    """All experience measures per period and group, zero where a source has no rows.

    Fees, unearned premium and in-force figures are point-in-month measures
    and are reported for the month range only; the year-to-date and
    thirteen-month ranges carry zeros for them.

    With ``claims_with_premium_only`` claims count only for policies with
    written premium in the same period.
    """
    v, c = t.policy_versions, t.coverage_premiums
    point, distinct = periods.where(F.col("date_range") == 1), periods.select("period_start", "period_end").distinct()
    rows = store_columns(t.spark, premium.version_coverages(v, c), "version_coverages")
    months = assign_periods(monthly_sums(t, rows, periods, with_claims=not claims_with_premium_only), periods, F.col("month"))
    sums = months.groupBy(*periods.columns, *GROUP).agg(*[F.sum(m).alias(m) for m in months.columns if m not in ("month", *periods.columns, *GROUP)])
    parts = [
        sums.withColumn("commission", premium.commission_amount(F.col("percent_sum"))).drop("percent_sum"),
        premium.earned_premium(v, c, distinct, rows).withColumnRenamed("earned_prem", "EarnedPrem").join(F.broadcast(periods), ["period_start", "period_end"]),
        premium.unearned_premium(v, c, point, rows).withColumnRenamed("unearned_prem", "UnearnedPrem"),
        premium.inforce(v, c, point),
        fee_rows(t, point),
    ]
    if claims_with_premium_only:  # whether a claim counts depends on the whole period
        parts.append(claims_.claim_measures(t.claim_postings, t.code_values, periods, policies=written_policies(rows, periods))
                     .withColumnRenamed("lob", "policy_type"))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).withColumnRenamed("incurred", "Incurred")
    sums = [F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in EXPERIENCE_MEASURES]
    return stacked.groupBy(*periods.columns, *GROUP).agg(*sums)


def coverage_descriptions(codes: DataFrame) -> DataFrame:
    """Description of each coverage key (COVERAGE codes), else of each fee short code (FEE codes)."""
    cov = codes.where(F.col("code_type") == "COVERAGE").groupBy(F.col("category").alias("coverage")).agg(F.max("description").alias("d1"))
    fee = codes.where(F.col("code_type") == "FEE").groupBy(F.col("category").alias("coverage")).agg(F.max("description").alias("d2"))
    return F.broadcast(cov.join(fee, "coverage", "full"))


def experience(t: Tables, periods: DataFrame, claims_with_premium_only: bool = False,
               run_at: str = "2026-01-15 06:00:00") -> DataFrame:
    """Experience rows: money rounded to cents; loss ratio = paid / gross written and average
    commission = 100 x commission / net written, both to one decimal and 0 on a zero denominator."""
    agg = stacked_measures(t, periods, claims_with_premium_only)
    agg = agg.join(coverage_descriptions(t.code_values), "coverage", "left")
    desc = F.coalesce(F.col("d1"), F.col("d2"), F.col("coverage"))
    ratio = F.when(F.col("grosswritten") == 0, F.lit(0)).otherwise(F.round(F.col("paid") / F.col("grosswritten"), 1))
    avg = F.when(F.col("netwritten") == 0, F.lit(0)).otherwise(F.round(F.col("commission") * 100 / F.col("netwritten"), 1))
    money = [F.round(F.col(m), 2).cast(MONEY).alias(m) for m in EXPERIENCE_MEASURES if m != "inforce_policies"]
    ts = F.lit(run_at).cast("timestamp")
    return agg.select("reporting_period", "date_range", "source_month",
                      F.date_format(ts, "MM/dd/yyyy").alias("rundate"), F.date_format(ts, "HH:mm:ss").alias("runtime"),
                      "company", "policy_type", "policy_state",
                      "coverage", desc.alias("coverage_desc"), *money[:9],
                      ratio.cast("decimal(9,1)").alias("loss_ratio"), avg.cast("decimal(9,1)").alias("avg_commission"),
                      money[9], F.col("inforce_policies").cast("bigint").alias("inforce_policies"))


def experience_report(spark: SparkSession, folder: str, as_of: str = "2026-01-15", months: int = 2,
                      claims_with_premium_only: bool = False) -> DataFrame:
    """Experience per group for the running month and those before: month, year to date and thirteen months."""
    t = Tables(spark, folder)
    return experience(t, experience_periods(spark, as_of, months), claims_with_premium_only)


def refresh(report: DataFrame, target: str, months: list[dt.date] | None = None) -> None:
    """Replace exactly the report ``months`` (default: those present in ``report``); other months stay."""
    if months is None:
        replace_partitions(report, target, ["reporting_period"])
    else:
        replace_periods(report, target, "reporting_period", months)


def experience_report_refresh(spark: SparkSession, folder: str, as_of: str = "2026-01-15", months: int = 2,
                              target: str | None = None) -> DataFrame:
    """Recompute the last report months and replace exactly those months in the stored table."""
    target = target or run_dir(spark, "experience_report")
    refresh(materialize(spark, experience_report(spark, folder, as_of, months)), target, report_months(as_of, months))
    return read_path(spark, target)


def control_totals(report: DataFrame) -> DataFrame:
    """Row count and measure totals per report month and range."""
    return report.groupBy("reporting_period", "date_range").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(m).cast("decimal(20,2)").alias(m) for m in CONTROL_MEASURES])


def range_label(date_range: Column) -> Column:
    """Name of a report range."""
    label = F.lit(None).cast("string")
    for code, text in RANGE_LABELS.items():
        label = F.when(date_range == code, F.lit(text)).otherwise(label)
    return label


def compare_totals(stored: DataFrame, detail: DataFrame) -> DataFrame:
    """Control totals of a stored report, and whether those of the detail it came from are the same."""
    measures = ["rows", *CONTROL_MEASURES]
    expected = control_totals(detail).select("reporting_period", "date_range", *[F.col(c).alias(f"d_{c}") for c in measures])
    out = control_totals(stored).join(expected, ["reporting_period", "date_range"], "full")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"d_{c}")) for c in measures])
    return out.select("reporting_period", "date_range", range_label(F.col("date_range")).alias("period_label"), *measures, same.alias("matches_detail"))


def experience_control_totals(spark: SparkSession, folder: str, as_of: str = "2026-01-15", months: int = 2) -> DataFrame:
    """Control totals of the stored report after a refresh, checked against the detail."""
    detail = materialize(spark, experience_report(spark, folder, as_of, months))
    target = run_dir(spark, "experience_report")
    refresh(detail, target)
    return compare_totals(read_path(spark, target), detail)


def p4_periods(spark: SparkSession, as_of: str) -> DataFrame:
    """Thirteen months: the current month up to the day before ``as_of`` and the twelve before it."""
    cur = _month(as_of)
    rows = [(_add_months(cur, -j), _add_months(cur, -j + 1) if j else dt.date.fromisoformat(as_of[:10])) for j in range(13)]
    return spark.createDataFrame(rows, "period_start date, period_end date")


def premium_and_paid_loss(spark: SparkSession, folder: str, as_of: str = "2026-01-15",
                          run_at: str = "2026-01-15 06:00:00", claims_with_premium_only: bool = False) -> DataFrame:
    """Thirteen months of written premium, commission, paid loss and paid expense per group.

    With ``claims_with_premium_only`` claims count only for policies with
    written premium in the same month.
    """
    t = Tables(spark, folder)
    periods = p4_periods(spark, as_of)
    v, c = t.policy_versions, t.coverage_premiums
    rows = store_columns(spark, premium.version_coverages(v, c), "version_coverages")
    parts = [
        premium.written_premium(v, c, periods, rows).drop("cancelled"),
        premium.commission(v, c, periods, rows),
        claims_.claim_measures(t.claim_postings, t.code_values, periods,
                               policies=written_policies(rows, periods) if claims_with_premium_only else None)
        .withColumnRenamed("lob", "policy_type").drop("incurred", "paid"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    measures = ["grosswritten", "netwritten", "commission", "paid_loss", "paid_expense"]
    agg = stacked.groupBy("period_start", *GROUP).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(m) for m in measures])
    agg = agg.join(coverage_descriptions(t.code_values), "coverage", "left")
    ts = F.lit(run_at).cast("timestamp")
    return agg.select(F.date_format("period_start", "MMMM yyyy").alias("reporting_period"),
                      F.date_format(ts, "MM/dd/yyyy").alias("rundate"), F.date_format(ts, "HH:mm:ss").alias("runtime"),
                      *GROUP, F.coalesce("d1", "d2", "coverage").alias("coverage_desc"), *measures)


# Reference SQL (DuckDB dialect) stating what the thirteen-month report returns for as-of
# 2026-01-15 (run at 2026-01-15 06:00 UTC), used to test it.
PREMIUM_AND_PAID_LOSS_SQL = """
WITH periods AS (
  SELECT CAST(m AS DATE) AS s,
         CASE WHEN CAST(m AS DATE) = DATE '2026-01-01' THEN DATE '2026-01-15' ELSE CAST(m + INTERVAL 1 MONTH AS DATE) END AS n
  FROM (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS m)),
v AS (SELECT * FROM policy_versions WHERE txn_status = 'Committed'),
rates AS (SELECT DISTINCT policy_ref, e.commission_type AS t, e.value AS val
          FROM (SELECT policy_ref, unnest(agent_commission) AS e FROM v)
          WHERE e.transaction_type = 'NEW' AND e.value > 0),
j AS (
  SELECT greatest(CAST(timezone('UTC', v.txn_date) AS DATE), v.txn_effective_date) AS booked, v.policy_ref, v.company,
         upper(trim(v.product)) AS policy_type, v.state AS policy_state, c.coverage AS code, v.txn_type,
         CASE WHEN c.coverage IN ('BI', 'PD', 'UMBI', 'UMPD', 'MP', 'FFH') THEN 'LBO'
              WHEN c.coverage IN ('CMP', 'COL', 'TOW', 'RNT') THEN 'LBP' END AS cls,
         coalesce(c.effective_premium, 0) AS prem, row_number() OVER () AS rid
  FROM v JOIN (SELECT DISTINCT * FROM coverage_premiums) c ON c.policy_ref = v.policy_ref),
jc AS (SELECT j.rid, sum(coalesce(r.val, 0)) AS rate
       FROM j LEFT JOIN rates r ON r.policy_ref = j.policy_ref AND (r.t = j.cls OR r.t = j.code) GROUP BY j.rid),
written AS (
  SELECT p.s, j.company, j.policy_type, j.policy_state,
         CASE WHEN j.code = 'UMBI' THEN 'UMB' WHEN j.code = 'UMPD' THEN 'UMP' ELSE j.code END AS coverage,
         CAST(sum(CASE WHEN j.txn_type <> 'Cancellation' THEN j.prem ELSE 0 END) AS DECIMAL(18,2)) AS grosswritten,
         CAST(sum(j.prem) AS DECIMAL(18,2)) AS netwritten,
         CAST(round(sum(j.prem * jc.rate) * 0.01, 2) AS DECIMAL(18,2)) AS commission,
         CAST(0 AS DECIMAL(18,2)) AS paid_loss, CAST(0 AS DECIMAL(18,2)) AS paid_expense
  FROM j JOIN jc ON jc.rid = j.rid JOIN periods p ON j.booked >= p.s AND j.booked < p.n
  GROUP BY 1, 2, 3, 4, 5),
cp AS (
  SELECT p.s, x.company, CASE WHEN x.lob = 'PA' THEN 'PPA' ELSE x.lob END AS policy_type, x.policy_state,
         CASE WHEN x.cov = 'UMBI' THEN 'UMB' WHEN x.cov = 'UMPD' THEN 'UMP' ELSE x.cov END AS coverage, x.amount, x.category
  FROM (SELECT c.*, CASE WHEN c.cov_stat_code = 'LIA' THEN c.cov_code ELSE c.cov_stat_code END AS cov, t.category
        FROM claim_postings c
        JOIN (SELECT code, max(category) AS category FROM code_values WHERE code_type = 'POSTING_TYPE' GROUP BY code) t
          ON t.code = c.opr_type
        WHERE c.sup_valid = '1' AND c.rev_trans_flg = '0' AND (c.approval_status IS NULL OR c.approval_status = 'A')
          AND c.company IN (SELECT code FROM code_values WHERE code_type = 'COMPANY' AND is_valid)) x
  JOIN periods p ON x.acc_date >= p.s AND x.acc_date < p.n),
claims AS (
  SELECT s, company, policy_type, policy_state, coverage,
         CAST(0 AS DECIMAL(18,2)) AS grosswritten, CAST(0 AS DECIMAL(18,2)) AS netwritten, CAST(0 AS DECIMAL(18,2)) AS commission,
         CAST(sum(CASE WHEN category = 'P' THEN amount WHEN category = '1' THEN -amount ELSE 0 END)
              - sum(CASE WHEN category IN ('S', 'X', 'Y') THEN amount WHEN category IN ('3', '4', '5') THEN -amount ELSE 0 END)
              AS DECIMAL(18,2)) AS paid_loss,
         CAST(sum(CASE WHEN category = 'E' THEN amount WHEN category = '2' THEN -amount ELSE 0 END) AS DECIMAL(18,2)) AS paid_expense
  FROM cp GROUP BY 1, 2, 3, 4, 5),
stacked AS (SELECT * FROM written UNION ALL SELECT * FROM claims),
d1 AS (SELECT category AS coverage, max(description) AS d FROM code_values WHERE code_type = 'COVERAGE' GROUP BY category),
d2 AS (SELECT category AS coverage, max(description) AS d FROM code_values WHERE code_type = 'FEE' GROUP BY category)
SELECT strftime(st.s, '%B %Y') AS reporting_period, '01/15/2026' AS rundate, '06:00:00' AS runtime,
       st.company, st.policy_type, st.policy_state, st.coverage, coalesce(d1.d, d2.d, st.coverage) AS coverage_desc,
       CAST(sum(grosswritten) AS DECIMAL(18,2)) AS grosswritten, CAST(sum(netwritten) AS DECIMAL(18,2)) AS netwritten,
       CAST(sum(commission) AS DECIMAL(18,2)) AS commission, CAST(sum(paid_loss) AS DECIMAL(18,2)) AS paid_loss,
       CAST(sum(paid_expense) AS DECIMAL(18,2)) AS paid_expense
FROM stacked st
LEFT JOIN d1 ON d1.coverage = st.coverage
LEFT JOIN d2 ON d2.coverage = st.coverage
GROUP BY st.s, st.company, st.policy_type, st.policy_state, st.coverage, d1.d, d2.d
"""
