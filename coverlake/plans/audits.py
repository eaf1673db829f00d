"""Audits that recompute what statements, accounts and exposure lists should add up to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.coerce import utc_date
from coverlake.functions.text import is_renewal_number
from coverlake.operators.relational import latest_as_of
from coverlake.plans.reports import exposure_rows
from coverlake.sources.tables import Tables

MONEY = "decimal(18,2)"
CHARGES = [*(f"fee{i}" for i in range(1, 11)), *(f"tax{i}" for i in range(1, 7))]


def audit_commissions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Each commission line against the rate of its policy's version in force, with a finding.

    The version is the committed one with the latest effective date on or before the line's.
    """
    v = versions.where("txn_status = 'Committed'").select(
        "policy_number", F.col("txn_effective_date").alias("since"), "txn_number", "policy_ref", "renewal_rate", "new_business_rate")
    rows = latest_as_of(lines, v, "policy_number", "effective_date", ["since", "txn_number", "policy_ref"], "version")
    rows = rows.withColumn("agreed_rate", F.when(
        is_renewal_number("policy_number"), F.col("version.renewal_rate")).otherwise(F.col("version.new_business_rate")).cast("decimal(9,4)"))
    expected = F.round(F.col("paid_premium") * F.col("agreed_rate") * F.lit("0.01").cast("decimal(2,2)"), 2).cast(MONEY)
    rows = rows.withColumn("expected", expected).withColumn("difference", (F.col("amount") - F.col("expected")).cast(MONEY))
    finding = (F.when(F.col("version").isNull(), "No policy").when(F.col("agreed_rate").isNull(), "No rate")
               .when(F.abs("difference") <= F.lit("0.01").cast(MONEY), "Agrees")
               .when(F.col("percent") != F.col("agreed_rate"), "Wrong rate").otherwise("Wrong amount"))
    return rows.select("commission_id", "policy_number", "agent_code", "paid_premium", "percent", "amount", "agreed_rate", "expected",
                       "difference", finding.alias("finding"))


def commission_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Commission statement lines checked against the agreed rates."""
    t = Tables(spark, folder)
    return audit_commissions(t.commission_lines, t.policy_versions)


def ledger_balances(accounts: DataFrame, txns: DataFrame, fees: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Each account's balance rebuilt from charges and payments up to ``as_of``, beside the stored one."""
    def total(rows: DataFrame, **sums: Column) -> DataFrame:
        return rows.groupBy("account_number").agg(*[F.sum(c).cast(MONEY).alias(name) for name, c in sums.items()])

    day = F.lit(as_of).cast("date")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast(MONEY))
    charges = zero(CHARGES[0])
    for name in CHARGES[1:]:
        charges = charges + zero(name)
    # A transaction may be sent several times.
    sent = txns.where(utc_date("time_stamp") <= day).select("itf_id", "account_number", "premium", charges.alias("charges")).dropDuplicates(["itf_id"])
    charged = total(sent, premium_charged=F.col("premium"), fees_and_taxes_charged=F.col("charges"))
    other = total(fees.where("is_valid = 1 and is_waived = 0 and coalesce(is_reversed, 0) = 0"), other_fees=F.col("amount"))
    paid = total(payments.where((F.col("updated") == 1) & (F.col("accounting_date") <= day)), paid=F.col("amount_paid"))
    names = ["premium_charged", "fees_and_taxes_charged", "other_fees", "paid"]
    rows = accounts.select("account_number", F.col("balance").cast(MONEY).alias("stored_balance"))
    for part in (charged, other, paid):
        rows = rows.join(part, "account_number", "left")
    rows = rows.select("account_number", *[zero(n).alias(n) for n in names], "stored_balance").withColumn(
        "ledger_balance", (F.col(names[0]) + F.col(names[1]) + F.col(names[2]) - F.col(names[3])).cast(MONEY))
    return rows.select("account_number", *names, "ledger_balance", "stored_balance",
                       (F.col("ledger_balance") - F.col("stored_balance")).cast(MONEY).alias("difference"))


def account_ledger_balance(spark: SparkSession, folder: str, as_of: str = "2026-06-30") -> DataFrame:
    """Rebuilt and stored balance of every billing account."""
    t = Tables(spark, folder)
    return ledger_balances(t.billing_accounts, t.billing_txns, t.billing_fees, t.payments, as_of)


def accumulate(exposure: DataFrame) -> DataFrame:
    """Exposure per postal code, with the street that has most vehicles and the largest policy."""
    street = F.trim("garage_street")
    name = F.upper(F.trim(F.substr(street, F.instr(street, " ") + 1)))
    rows = exposure.select(F.coalesce(F.trim("garage_postal"), F.lit("")).alias("postal_code"), "policy_number", "unit_id", "annual_premium",
                           F.when((F.instr(street, " ") > 0) & (name != ""), name).alias("street"))
    # Each step groups by a finer key than the next, so no postal code is gathered in one task.
    policies = rows.groupBy("postal_code", "policy_number").agg(F.sum("annual_premium").alias("premium"))
    policies = policies.groupBy("postal_code").agg(F.count("*").alias("policies"), F.sum("premium").cast(MONEY).alias("premium"),
                                                   F.max("premium").cast(MONEY).alias("largest_policy_premium"))
    vehicles = rows.select("postal_code", "policy_number", "unit_id").distinct().groupBy("postal_code").agg(F.count("*").alias("vehicles"))
    streets = rows.where("street is not null").select("postal_code", "street", "policy_number", "unit_id").distinct().groupBy("postal_code", "street").count()
    streets = streets.groupBy("postal_code").agg(F.count("*").alias("streets"), F.min(F.struct((-F.col("count")).alias("less"), "street")).alias("densest"))
    out = policies.join(vehicles, "postal_code").join(streets, "postal_code", "left")
    return out.select(F.nullif("postal_code", F.lit("")).alias("postal_code"), "vehicles", "policies", "premium", F.coalesce("streets", F.lit(0)).cast("long").alias("streets"),
                      F.col("densest.street").alias("densest_street"), F.coalesce(-F.col("densest.less"), F.lit(0)).cast("long").alias("densest_street_vehicles"),
                      "largest_policy_premium")


def cat_accumulation(spark: SparkSession, folder: str, as_of: str = "2025-09-30") -> DataFrame:
    """Catastrophe exposure accumulated per postal code."""
    t = Tables(spark, folder)
    return accumulate(exposure_rows(t.policy_versions, t.coverage_premiums, as_of))


# Reference SQL (DuckDB dialect) for the audits, used to test them.
COMMISSION_AUDIT_SQL = """
WITH m AS (
  SELECT l.*, v.policy_ref, CASE WHEN regexp_matches(l.policy_number, '-[0-9]+$') THEN v.renewal_rate ELSE v.new_business_rate END AS rate
  FROM commission_lines l LEFT JOIN policy_versions v
    ON v.policy_number = l.policy_number AND v.txn_status = 'Committed' AND v.txn_effective_date <= l.effective_date
  QUALIFY row_number() OVER (PARTITION BY commission_id ORDER BY v.txn_effective_date DESC NULLS LAST, v.txn_number DESC, v.policy_ref DESC) = 1),
e AS (SELECT *, CAST(round(CAST(paid_premium AS DECIMAL(18,2)) * CAST(rate AS DECIMAL(9,4)) * 0.01, 2) AS DECIMAL(18,2)) AS expected FROM m)
SELECT commission_id, policy_number, agent_code, paid_premium, percent, amount, CAST(rate AS DECIMAL(9,4)) AS agreed_rate, expected,
       CAST(amount - expected AS DECIMAL(18,2)) AS difference,
       CASE WHEN policy_ref IS NULL THEN 'No policy' WHEN rate IS NULL THEN 'No rate' WHEN abs(amount - expected) <= 0.01 THEN 'Agrees'
            WHEN percent <> rate THEN 'Wrong rate' ELSE 'Wrong amount' END AS finding
FROM e
"""

ACCOUNT_LEDGER_BALANCE_SQL = f"""
WITH t AS (SELECT DISTINCT ON (itf_id) account_number, premium, {" + ".join(f"coalesce({c}, 0)" for c in CHARGES)} AS charges
           FROM billing_txns WHERE CAST(timezone('UTC', time_stamp) AS DATE) <= DATE '2026-06-30'),
c AS (SELECT account_number, sum(premium) AS premium, sum(charges) AS charges FROM t GROUP BY 1),
f AS (SELECT account_number, sum(amount) AS other FROM billing_fees
      WHERE is_valid = 1 AND is_waived = 0 AND coalesce(is_reversed, 0) = 0 GROUP BY 1),
p AS (SELECT account_number, sum(amount_paid) AS paid FROM payments WHERE updated = 1 AND accounting_date <= DATE '2026-06-30' GROUP BY 1),
s AS (SELECT a.account_number, coalesce(c.premium, 0) AS x, coalesce(c.charges, 0) AS y, coalesce(f.other, 0) AS z, coalesce(p.paid, 0) AS w, a.balance
      FROM billing_accounts a LEFT JOIN c USING (account_number) LEFT JOIN f USING (account_number) LEFT JOIN p USING (account_number))
SELECT account_number, CAST(x AS DECIMAL(18,2)) AS premium_charged, CAST(y AS DECIMAL(18,2)) AS fees_and_taxes_charged, CAST(z AS DECIMAL(18,2)) AS other_fees,
       CAST(w AS DECIMAL(18,2)) AS paid, CAST(x + y + z - w AS DECIMAL(18,2)) AS ledger_balance, CAST(balance AS DECIMAL(18,2)) AS stored_balance,
       CAST(x + y + z - w - balance AS DECIMAL(18,2)) AS difference
FROM s
"""
