"""Issued-policy transaction register.

Eligible policy transactions are labelled (New Business, Cancellation -
<premium type>, Non-Renewal, ...), marked Current or Future against the
period end and signed (cancellations negate in-force premium and fees,
voided rows carry zeros).  The twelve-month register assigns transactions
to booked months and billing fees to paid months with one period join and
overwrites the register table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.coerce import utc_date
from coverlake.functions.text import policy_prefix
from coverlake.operators.periods import assign_periods, month_periods
from coverlake.operators.relational import latest_per_key
from coverlake.plans.fees import billing_fees
from coverlake.session import run_dir
from coverlake.sources.tables import Tables, overwrite, read_path

MONEY = "decimal(18,2)"
REPORT_PAGE = "Transaction Register"

# Voided transactions that still appear on the register: (type, version status).
VOIDED_ELIGIBLE = [("Cancellation", "Pending Cancellation"), ("Renewal", "Renewal-Offered"), ("Reinstate", "Rescind")]
NON_RENEWAL_ADDED = "Non-Renewal - Added"


def eligible(versions: DataFrame) -> Column:
    st, ty, ps = F.col("txn_status"), F.col("txn_type"), F.col("policy_status")
    voided = F.lit(False)
    for t, s in VOIDED_ELIGIBLE:
        voided = voided | ((ty == t) & (ps == s))
    return F.coalesce((st == "Committed") | ((st == "Voided") & voided) | (ps == NON_RENEWAL_ADDED), F.lit(False))


def register_rows(versions: DataFrame, periods: DataFrame) -> DataFrame:
    """Eligible transactions booked in each period, labelled and signed."""
    v = versions.where(eligible(versions))
    v = assign_periods(v, periods, utc_date(F.col("txn_date")))
    committed = F.coalesce(F.col("txn_status") == "Committed", F.lit(False))
    ty, ps = F.col("txn_type"), F.col("policy_status")
    label = F.when(committed, F.when(ty.isin("Policy", "NEW"), F.lit("New Business"))
                   .when(ty == "Cancellation", F.concat(F.lit("Cancellation - "), F.col("premium_type")))
                   .otherwise(ty)) \
        .otherwise(F.when(ps == NON_RENEWAL_ADDED, F.lit("Non-Renewal")).otherwise(ps))
    sign = F.when(ty == "Cancellation", F.lit(-1)).otherwise(F.lit(1))
    inforce = F.when(committed, F.col("annual_premium") * sign).otherwise(F.lit(0)).cast(MONEY)
    written = F.when(committed, F.coalesce(F.col("effective_premium"), F.lit(0))).otherwise(F.lit(0)).cast(MONEY)
    fee_sign = F.when(committed & (ty != "Endorsement"), sign).otherwise(F.lit(0))
    return v.select(*periods.columns, "policy_ref", F.col("policy_number").alias("policynumber"),
                    policy_prefix("policy_number").alias("policytype"),
                    F.col("txn_effective_date").alias("transaction_eff_date"), label.alias("transaction_type"),
                    F.when(F.col("txn_effective_date") < F.col("period_end"), F.lit("Current")).otherwise(F.lit("Future")).alias("effective_type"),
                    inforce.alias("inforce_prem"), written.alias("written_prem"), fee_sign.alias("fee_sign"))


def register_amounts(spark: SparkSession, folder: str, month: str = "2025-06") -> DataFrame:
    """Eligible transactions booked in one month, labelled and signed."""
    rows = register_rows(Tables(spark, folder).policy_versions, month_periods(spark, month, month))
    return rows.select("policy_ref", "policynumber", "policytype", "transaction_eff_date", "transaction_type",
                       "effective_type", "inforce_prem", "written_prem")


POLICY_PAGE = "Issued Policies Transaction Register"
FEE_PAGE = "Billing Fees Transaction Register"
# Billing-ledger fee codes and their register labels.
FEE_LABELS = {5: "Late Fee", 2: "NSF Fee", 4: "Reinstatement Fee", 1: "Installment Fee", 3: "EFT Fee"}


def version_fees(versions: DataFrame) -> DataFrame:
    """Per version: written fees (sum of fee amounts) and in-force fees (sum of annual amounts)."""
    f = versions.select("policy_ref", F.explode("fees_and_taxes").alias("f"))
    return f.groupBy("policy_ref").agg(F.sum("f.amount").alias("written_fees"), F.sum("f.annual_amount").alias("inforce_fees"))


def register(t: Tables, periods: DataFrame, run_at: str, only_with_fees: bool = False) -> DataFrame:
    """The sixteen-column register: transactions by booked month, billing fees by paid month.

    Transaction rows carry the version's fee totals (negated on cancellations,
    zero on endorsements and voided rows).  ``only_with_fees`` keeps only
    versions that have fees, as an inner join to the fee totals would.
    """
    rows = register_rows(t.policy_versions, periods)
    rows = rows.join(version_fees(t.policy_versions), "policy_ref", "inner" if only_with_fees else "left")
    sign = F.col("fee_sign")
    txn = rows.select(
        *periods.columns, F.lit(POLICY_PAGE).alias("ReportPageName"), "policytype",
        F.substr(F.col("policynumber"), F.lit(5)).alias("policynumber"), "transaction_eff_date", "transaction_type",
        "effective_type", "inforce_prem", "written_prem",
        (F.coalesce("inforce_fees", F.lit(0)) * sign).cast(MONEY).alias("inforce_fees"),
        (F.coalesce("written_fees", F.lit(0)) * F.abs(sign)).cast(MONEY).alias("written_fees"))
    paid = billing_fees(t.billing_fees, t.billing_terms, t.code_values, keep_account=True)
    owners = latest_per_key(t.billing_terms.select("account_number", "policy_num", "effective_date", "term_id"),
                            ["account_number"], [F.col("effective_date"), F.col("term_id")]).select("account_number", "policy_num")
    fee_rows = assign_periods(paid.join(owners, "account_number", "left"), periods, F.col("fee_date"))
    label = F.create_map(*[x for code, text in FEE_LABELS.items() for x in (F.lit(code), F.lit(text))])[F.col("raw_code")]
    fee_rows = fee_rows.select(
        *periods.columns, F.lit(FEE_PAGE).alias("ReportPageName"), F.substring("policy_num", 1, 4).alias("policytype"),
        F.substr(F.col("policy_num"), F.lit(5)).alias("policynumber"), F.col("fee_date").alias("transaction_eff_date"),
        label.alias("transaction_type"),
        F.when(F.col("fee_date") < F.col("period_end"), F.lit("Current")).otherwise(F.lit("Future")).alias("effective_type"),
        F.lit(0).cast(MONEY).alias("inforce_prem"), F.lit(0).cast(MONEY).alias("written_prem"),
        F.col("amount").cast(MONEY).alias("inforce_fees"), F.col("amount").cast(MONEY).alias("written_fees"))
    ts = F.lit(run_at).cast("timestamp")
    return txn.unionByName(fee_rows).select(
        "ReportPageName", F.date_format(ts, "MM/dd/yyyy").alias("rundate"), F.date_format(ts, "HH:mm:ss").alias("runtime"),
        F.col("period_start").alias("startdate"), F.col("period_end").alias("enddate"), "policytype", "policynumber",
        F.date_format("transaction_eff_date", "MM/dd/yyyy").alias("transaction_eff_date"), "transaction_type",
        "effective_type", "inforce_prem", "written_prem", "inforce_fees", "written_fees",
        F.lit(0).cast(MONEY).alias("taxes"), F.lit(0).cast(MONEY).alias("misc"))


def twelve_months(spark: SparkSession, as_of: str) -> DataFrame:
    """The calendar month of ``as_of`` and the eleven months before it."""
    last = F.trunc(F.lit(as_of).cast("date"), "month")
    months = F.sequence(F.add_months(last, -11), last, F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(months).alias("period_start")) \
        .select("period_start", F.add_months("period_start", 1).alias("period_end"))


def transaction_register(spark: SparkSession, folder: str, as_of: str = "2026-01-01 06:00:00",
                         target: str | None = None) -> DataFrame:
    """Twelve months of issued-policy transactions and fees, overwriting the register table."""
    t = Tables(spark, folder)
    out = register(t, twelve_months(spark, as_of), as_of)
    target = target or run_dir(spark, "transaction_register")
    overwrite(out, target)
    return read_path(spark, target)



# Reference SQL (DuckDB dialect) stating what the register amounts for June 2025 return, used to test them.
REGISTER_AMOUNTS_SQL = """
SELECT policy_ref, policy_number AS policynumber, substr(policy_number, 1, 4) AS policytype,
       txn_effective_date AS transaction_eff_date,
       CASE WHEN txn_status = 'Committed' THEN
              CASE WHEN txn_type IN ('Policy', 'NEW') THEN 'New Business'
                   WHEN txn_type = 'Cancellation' THEN 'Cancellation - ' || premium_type
                   ELSE txn_type END
            ELSE CASE WHEN policy_status = 'Non-Renewal - Added' THEN 'Non-Renewal' ELSE policy_status END
       END AS transaction_type,
       CASE WHEN txn_effective_date < DATE '2025-07-01' THEN 'Current' ELSE 'Future' END AS effective_type,
       CAST(CASE WHEN txn_status = 'Committed' THEN CASE WHEN txn_type = 'Cancellation' THEN -annual_premium ELSE annual_premium END
                 ELSE 0 END AS DECIMAL(18,2)) AS inforce_prem,
       CAST(CASE WHEN txn_status = 'Committed' THEN coalesce(effective_premium, 0) ELSE 0 END AS DECIMAL(18,2)) AS written_prem
FROM policy_versions
WHERE CAST(timezone('UTC', txn_date) AS DATE) >= DATE '2025-06-01' AND CAST(timezone('UTC', txn_date) AS DATE) < DATE '2025-07-01'
  AND (txn_status = 'Committed'
       OR (txn_status = 'Voided' AND ((txn_type = 'Cancellation' AND policy_status = 'Pending Cancellation')
                                      OR (txn_type = 'Renewal' AND policy_status = 'Renewal-Offered')
                                      OR (txn_type = 'Reinstate' AND policy_status = 'Rescind')))
       OR policy_status = 'Non-Renewal - Added')
"""
