"""Fee income from three sources under one fee code set.

Policy fees come from the fee list of committed versions (by booked month);
billing (account) and statement fees come from the billing ledger (by paid
month) for accounts with an active billing term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.coerce import utc_date
from coverlake.operators.periods import periodize
from coverlake.operators.relational import code_lookup
from coverlake.sources.tables import Tables

MONEY = "decimal(18,2)"

# Billing-ledger fee codes by source.
ACCOUNT_FEE_CODES = [5, 2, 4]      # late, returned payment, reinstatement
STATEMENT_FEE_CODES = [1, 3]       # installment, electronic transfer
ACTIVE_CONDITION = 1


def policy_fees(versions: DataFrame) -> DataFrame:
    """Fee elements of committed versions: (fee_date, fee_source, fee_code, amount)."""
    v = versions.where(F.col("txn_status") == "Committed")
    f = v.select(utc_date(F.col("txn_date")).alias("fee_date"), F.explode("fees_and_taxes").alias("f"))
    code = F.col("f.code")
    return (f.where(code != "INSFEE")
            .select("fee_date", F.lit("Policy").alias("fee_source"),
                    F.when(code == "NSDTRAVELCLUB", F.lit("ADD")).otherwise(code).alias("fee_code"),
                    F.coalesce(F.col("f.amount"), F.lit(0)).alias("amount")))


def billing_fees(fees: DataFrame, terms: DataFrame, codes: DataFrame, keep_account: bool = False) -> DataFrame:
    """Paid account and statement fees of accounts with an active term."""
    active = terms.where(F.col("policy_condition") == ACTIVE_CONDITION).select("account_number").distinct()
    account = ((F.col("source") == "ACCOUNT") & F.col("fee_code").isin(ACCOUNT_FEE_CODES)
               & (F.col("is_valid") == 1) & (F.col("is_waived") == 0))
    statement = ((F.col("source") == "STATEMENT") & F.col("fee_code").isin(STATEMENT_FEE_CODES)
                 & (F.col("is_valid") == 1) & (F.col("is_waived") == 0) & (F.col("is_reversed") == 0))
    f = fees.where((account | statement) & F.col("paid_date").isNotNull())
    f = f.join(active, "account_number", "left_semi")
    short = code_lookup(codes, "FEE", "category", "short_code")
    f = f.join(short, f["fee_code"].cast("string") == short["code"], "left")
    extra = ["account_number", F.col("fee_code").alias("raw_code")] if keep_account else []
    return f.select(*extra, F.col("paid_date").alias("fee_date"),
                    F.when(F.col("source") == "ACCOUNT", F.lit("Billing")).otherwise(F.lit("Statement")).alias("fee_source"),
                    F.col("short_code").alias("fee_code"), "amount")


def fee_income(versions: DataFrame, fees: DataFrame, terms: DataFrame, codes: DataFrame,
               periods: DataFrame | None = None) -> DataFrame:
    """Fee income per period (default: month), source and fee code."""
    rows = policy_fees(versions).unionByName(billing_fees(fees, terms, codes))
    rows, pcols = periodize(rows, periods, F.col("fee_date"))
    out = rows.groupBy(*pcols, "fee_source", "fee_code").agg(F.sum("amount").alias("a"))
    return out.select(*pcols, "fee_source", "fee_code", F.col("a").cast(MONEY).alias("amount"))


def fee_income_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Fee income per month from policy, billing and statement fees."""
    t = Tables(spark, folder)
    out = fee_income(t.policy_versions, t.billing_fees, t.billing_terms, t.code_values)
    return out.withColumnRenamed("period_start", "month").drop("period_end")


# Reference SQL (DuckDB dialect) stating what monthly fee income returns, used to test it.
FEE_INCOME_BY_MONTH_SQL = """
WITH pol AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', txn_date) AS DATE)) AS DATE) AS month, 'Policy' AS fee_source,
         CASE WHEN f.code = 'NSDTRAVELCLUB' THEN 'ADD' ELSE f.code END AS fee_code, coalesce(f.amount, 0) AS amount
  FROM (SELECT txn_date, unnest(fees_and_taxes) AS f FROM policy_versions WHERE txn_status = 'Committed')
  WHERE f.code <> 'INSFEE'),
fee AS (SELECT code, max(category) AS category FROM code_values WHERE code_type = 'FEE' GROUP BY code),
bill AS (
  SELECT CAST(date_trunc('month', b.paid_date) AS DATE) AS month,
         CASE WHEN b.source = 'ACCOUNT' THEN 'Billing' ELSE 'Statement' END AS fee_source, fee.category AS fee_code, b.amount
  FROM billing_fees b LEFT JOIN fee ON fee.code = CAST(b.fee_code AS VARCHAR)
  WHERE b.paid_date IS NOT NULL
    AND b.account_number IN (SELECT account_number FROM billing_terms WHERE policy_condition = 1)
    AND ((b.source = 'ACCOUNT' AND b.fee_code IN (5, 2, 4) AND b.is_valid = 1 AND b.is_waived = 0)
      OR (b.source = 'STATEMENT' AND b.fee_code IN (1, 3) AND b.is_valid = 1 AND b.is_waived = 0 AND b.is_reversed = 0)))
SELECT month, fee_source, fee_code, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM (SELECT * FROM pol UNION ALL SELECT * FROM bill)
GROUP BY 1, 2, 3
"""
