"""Which agencies earn money and which lose it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.plans.asof import DEFAULT_AS_OF, PRORATED_PREMIUM_AS_OF_SQL, latest_effective_version, prorate
from coverlake.plans.claims import claim_measures
from coverlake.sources.tables import Tables

MONEY = "decimal(18,2)"


def results_by_agency(versions: DataFrame, postings: DataFrame, codes: DataFrame, lines: DataFrame, as_of: str) -> DataFrame:
    """Premium, claims and commission of each agency's policies up to ``as_of``.

    Claims and commission without a policy in force then are summed under a null agency_code.
    """
    day = F.lit(as_of).cast("date")
    v = latest_effective_version(versions, as_of, "effective_date", "expiration_date", "annual_premium", "agency_code")
    earned = prorate(F.col("annual_premium"), F.col("effective_date"), F.col("expiration_date"), day)[2]
    policies = v.select("policy_number", "agency_code", F.lit(1).alias("policies"), F.col("annual_premium").cast(MONEY).alias("written"), earned.alias("earned"))
    # One row per policy on each side, so nothing counts twice and the joins don't grow.
    claims = (claim_measures(postings.where(F.col("acc_date") <= day), codes, group=["policy_number"])
              .groupBy("policy_number").agg(F.sum("incurred").alias("incurred"), F.sum("paid").alias("paid")))
    commission = lines.where(F.col("date_paid") <= day).groupBy("policy_number").agg(F.sum("amount").alias("commission"))
    rows = policies.join(claims, "policy_number", "full").join(commission, "policy_number", "full")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    sums = rows.groupBy("agency_code").agg(total("policies").cast("long").alias("policies"), *[total(c).cast(MONEY).alias(c) for c in ("written", "earned", "incurred", "paid", "commission")])
    ratio = F.when(F.col("written") == 0, F.lit(0.0)).otherwise(F.col("paid").cast("double") / F.col("written").cast("double"))
    return sums.select("*", (F.col("earned") - F.col("incurred") - F.col("commission")).cast(MONEY).alias("result"), ratio.alias("loss_ratio"))


def agency_results(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Result and loss ratio per agency."""
    t = Tables(spark, folder)
    return results_by_agency(t.policy_versions, t.claim_postings, t.code_values, t.commission_lines, as_of)


# Reference SQL (DuckDB dialect) for the agencies' results, used to test them.
AGENCY_RESULTS_SQL = f"""
WITH p AS (SELECT q.policy_number, written, earned, (SELECT max(v.agency_code) FROM policy_versions v WHERE v.policy_ref = q.policy_ref
           AND v.policy_number = q.policy_number AND v.txn_status = 'Committed') AS agency_code FROM ({PRORATED_PREMIUM_AS_OF_SQL}) q),
t AS (SELECT code, max(category) AS category FROM code_values WHERE code_type = 'POSTING_TYPE' GROUP BY code),
m AS (
  SELECT policy_number, 0 AS policies, 0 AS written, 0 AS earned,
         CASE WHEN category IN ('R', 'V', '%', '3', '4', '5') THEN amount WHEN category IN ('C', 'N', '^', 'S', 'X', 'Y') THEN -amount ELSE 0 END AS incurred,
         CASE WHEN category IN ('P', 'E', '3', '4', '5') THEN amount WHEN category IN ('1', '2', 'S', 'X', 'Y') THEN -amount ELSE 0 END AS paid, 0 AS commission
  FROM claim_postings JOIN t ON code = opr_type
  WHERE sup_valid = '1' AND rev_trans_flg = '0' AND (approval_status IS NULL OR approval_status = 'A') AND acc_date <= DATE '2025-09-30'
    AND company IN (SELECT code FROM code_values WHERE code_type = 'COMPANY' AND is_valid)
  UNION ALL SELECT policy_number, 0, 0, 0, 0, 0, amount FROM commission_lines WHERE date_paid <= DATE '2025-09-30'
  UNION ALL SELECT policy_number, 1, written, earned, 0, 0, 0 FROM p),
s AS (SELECT agency_code, sum(policies) AS policies, coalesce(sum(m.written), 0) AS written, coalesce(sum(m.earned), 0) AS earned, coalesce(sum(incurred), 0) AS incurred,
             coalesce(sum(paid), 0) AS paid, coalesce(sum(commission), 0) AS commission
      FROM m LEFT JOIN p USING (policy_number) GROUP BY 1)
SELECT agency_code, CAST(policies AS BIGINT) AS policies, CAST(written AS DECIMAL(18,2)) AS written, CAST(earned AS DECIMAL(18,2)) AS earned,
       CAST(incurred AS DECIMAL(18,2)) AS incurred, CAST(paid AS DECIMAL(18,2)) AS paid, CAST(commission AS DECIMAL(18,2)) AS commission,
       CAST(earned - incurred - commission AS DECIMAL(18,2)) AS result, CASE WHEN written = 0 THEN 0 ELSE CAST(paid AS DOUBLE) / CAST(written AS DOUBLE) END AS loss_ratio
FROM s
"""
