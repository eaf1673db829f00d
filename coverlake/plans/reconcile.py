"""Reconciliation of the policy ledger with the billing ledger.

Both ledgers are brought to one shape (policy number, dates, written
premium, fees), settled rows only (older than a 30-minute buffer).  Rows
are then matched one to one on policy number and amount by numbering equal
rows on each side (a multiset difference); the leftovers are classified as
reversals, zero reversals, duplicates or true mismatches.  Both sides are
unioned with a source tag and partitioned by policy number once, so every
per-policy flag is a window over that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.coerce import utc_date
from coverlake.functions.text import strip_term_suffix
from coverlake.operators.relational import code_lookup
from coverlake.session import materialize
from coverlake.sources.tables import Tables

MONEY = "decimal(18,2)"
DEFAULT_AS_OF = "2026-07-01 00:00:00"
SETTLE_MINUTES = 30

# Version statuses left out of the policy ledger.
EXCLUDED_STATUSES = ["Pending Cancellation", "Pending Cancellation-Signed Application", "Rescind",
                     "Renewal-Offered", "Non-Renewal - Added", "Non-Renewal - Removed"]

LEDGER_COLUMNS = ["policy_number", "billing_account_number", "effective_date", "number", "transaction_date",
                  "transaction_type", "written_premium", "annual_premium", "feesntaxes", "source"]


def cutoff(as_of: str) -> Column:
    """Rows newer than ``as_of`` minus the settling buffer are ignored."""
    return F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {SETTLE_MINUTES} MINUTES")


def policy_ledger_rows(versions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Settled committed policy transactions in the ledger shape."""
    v = versions.where((F.col("txn_status") == "Committed") & (F.col("txn_type") != "Non Renewals")
                       & ~F.col("policy_status").isin(EXCLUDED_STATUSES)
                       & (F.col("last_updated_on") <= cutoff(as_of)))
    oos = Window.partitionBy("policy_number", "oos_group").orderBy(F.col("txn_number").desc(), F.col("policy_ref").desc())
    return v.select(
        "policy_ref", "policy_number", "billing_account_number", "effective_date",
        F.col("txn_number").alias("number"), utc_date(F.col("txn_date")).alias("transaction_date"),
        F.col("txn_type").alias("transaction_type"),
        F.round(F.col("effective_premium"), 2).cast(MONEY).alias("written_premium"),
        F.col("annual_premium").cast(MONEY).alias("annual_premium"), "oos_group",
        F.row_number().over(oos).alias("oos_rank"),
        (F.coalesce(F.col("fees"), F.lit(0)) + F.coalesce(F.col("taxes"), F.lit(0))).cast(MONEY).alias("feesntaxes"),
        F.lit("Policy").alias("source"))


def policy_ledger(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Settled committed policy-side transactions in the common ledger shape."""
    return policy_ledger_rows(Tables(spark, folder).policy_versions, as_of)


def billing_ledger_rows(txns: DataFrame, terms: DataFrame, versions: DataFrame, codes: DataFrame,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Settled billing interface transactions in the ledger shape, full policy number resolved.

    The full number is the term's explicit number, else the policy-side
    number of the same base number and term start, else the billing number.
    Both candidate tables are reduced to one row per (base number, term
    start) before joining, so no transaction is multiplied.
    """
    t = txns.where(F.col("time_stamp") <= cutoff(as_of))
    explicit = (terms.where(F.trim(F.col("number_io")) != "")
                .groupBy("policy_num", "effective_date").agg(F.max("number_io").alias("explicit_number")))
    policy_side = (versions.select(strip_term_suffix("policy_number").alias("policy_num"), "effective_date", "policy_number")
                   .groupBy("policy_num", "effective_date").agg(F.max("policy_number").alias("policy_side_number")))
    status = code_lookup(codes, "STATUS_TYPE", "description", "transaction_type")
    t = (t.join(explicit, ["policy_num", "effective_date"], "left")
          .join(policy_side, ["policy_num", "effective_date"], "left")
          .join(status, t["status_reason"].cast("string") == status["code"], "left"))
    money = [F.coalesce(F.col(f"fee{i}"), F.lit(0)) for i in range(1, 11)] + \
            [F.coalesce(F.col(f"tax{i}"), F.lit(0)) for i in range(1, 7)]
    return t.select(
        "itf_id",
        F.coalesce("explicit_number", "policy_side_number", "policy_num").alias("policy_number"),
        F.col("account_number").alias("billing_account_number"), "effective_date",
        F.col("endorsement").alias("number"), F.col("endorsement_date").alias("transaction_date"),
        "transaction_type",
        F.round(F.col("premium"), 2).cast(MONEY).alias("written_premium"),
        F.col("total_premium_on_term").cast(MONEY).alias("annual_premium"),
        sum(money[1:], money[0]).cast(MONEY).alias("feesntaxes"),
        F.lit("Billing").alias("source"))


def billing_ledger(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Settled billing interface transactions in the common ledger shape."""
    t = Tables(spark, folder)
    return billing_ledger_rows(t.billing_txns, t.billing_terms, t.policy_versions, t.code_values, as_of)


def both_ledgers(t: Tables, as_of: str) -> DataFrame:
    """Both ledgers stacked with a ``row_id`` (policy_ref or itf_id); null policy numbers left out."""
    p = policy_ledger_rows(t.policy_versions, as_of).select(F.col("policy_ref").alias("row_id"), *LEDGER_COLUMNS)
    b = billing_ledger_rows(t.billing_txns, t.billing_terms, t.policy_versions, t.code_values, as_of) \
        .select(F.col("itf_id").alias("row_id"), *LEDGER_COLUMNS)
    return p.unionByName(b).where(F.col("policy_number").isNotNull())


def variance_table(ledgers: DataFrame) -> DataFrame:
    """Per policy: row counts and totals of each side, variance, bucket and materiality."""
    is_p, is_b = F.col("source") == "Policy", F.col("source") == "Billing"
    wp = F.col("written_premium")
    agg = ledgers.groupBy("policy_number").agg(
        F.count_if(is_p).alias("policy_rows"),
        F.coalesce(F.sum(F.when(is_p, wp)), F.lit(0)).cast(MONEY).alias("policy_total"),
        F.count_if(is_b).alias("billing_rows"),
        F.coalesce(F.sum(F.when(is_b, wp)), F.lit(0)).cast(MONEY).alias("billing_total"))
    variance = (F.col("policy_total") - F.col("billing_total")).cast(MONEY)
    out = agg.withColumn("variance", variance).withColumn("abs_variance", F.abs(variance).cast(MONEY))
    a = F.col("abs_variance")
    bucket = (F.when(a == 0, F.lit("No Variance")).when(a < 10, F.lit("Low"))
              .when(a < 100, F.lit("Medium")).otherwise(F.lit("High")))
    return out.select("policy_number", F.col("policy_rows").cast("bigint").alias("policy_rows"), "policy_total",
                      F.col("billing_rows").cast("bigint").alias("billing_rows"), "billing_total", "variance",
                      "abs_variance", bucket.alias("variance_bucket"), (a >= 1).alias("is_material"))


def policy_billing_variance(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per policy: counts and totals on each ledger, variance, bucket and materiality."""
    return variance_table(both_ledgers(Tables(spark, folder), as_of))


def leftovers(ledgers: DataFrame) -> DataFrame:
    """Rows of either side without a one-to-one partner on (policy, amount, occurrence).

    Rows sharing (policy, amount) are numbered per side; a row is left over
    when the other side has fewer rows of that (policy, amount) than its
    number.  Groups with equal counts on both sides have no leftovers, so
    only rows of unbalanced groups are numbered: the side counts come from a
    partial aggregation, and a hot but balanced group is never sorted.
    """
    is_p = F.col("source") == "Policy"
    counts = ledgers.groupBy("policy_number", "written_premium").agg(
        F.count_if(is_p).alias("_policy_rows"), F.count_if(~is_p).alias("_billing_rows"))
    unbalanced = counts.where(F.col("_policy_rows") != F.col("_billing_rows"))
    rows = ledgers.join(unbalanced, ["policy_number", "written_premium"], "inner")
    occ = (Window.partitionBy("policy_number", "written_premium", "source")
           .orderBy(F.col("transaction_date").asc_nulls_last(), F.col("number").asc_nulls_last(), F.col("row_id")))
    numbered = rows.withColumn("occurrence", F.row_number().over(occ))
    other = F.when(is_p, F.col("_billing_rows")).otherwise(F.col("_policy_rows"))
    return numbered.where(F.col("occurrence") > other).drop("_policy_rows", "_billing_rows")


def unmatched_rows(t: Tables, as_of: str) -> DataFrame:
    return leftovers(both_ledgers(t, as_of))


def unmatched_ledger_rows(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Leftovers of each ledger after one-to-one matching on policy and amount."""
    out = unmatched_rows(Tables(spark, folder), as_of)
    return out.select("source", "policy_number", "written_premium", F.col("occurrence").cast("int").alias("occurrence"),
                      "billing_account_number", "effective_date", "transaction_date", "number")


def classify(left: DataFrame) -> DataFrame:
    """Reversal, Zero Reversal, Duplicate or True Mismatch for each leftover row.

    All three flags are windows keyed by policy number, so one shuffle by
    policy number serves them all.
    """
    left = left.repartition("policy_number")
    wp = F.col("written_premium")
    by_amount = Window.partitionBy("policy_number", F.abs(wp))
    reversal = (wp != 0) & F.max((wp > 0).cast("int")).over(by_amount).cast("boolean") \
        & F.max((wp < 0).cast("int")).over(by_amount).cast("boolean")
    out = left.withColumn("is_reversal", reversal)
    by_policy = Window.partitionBy("policy_number")
    out = out.withColumn("is_zero_reversal",
                         (wp == 0) & F.max(F.col("is_reversal").cast("int")).over(by_policy).cast("boolean"))
    same = Window.partitionBy("source", "policy_number", "written_premium", "effective_date", "transaction_date")
    out = out.withColumn("is_duplicate", F.col("occurrence") > F.min("occurrence").over(same))
    category = (F.when(F.col("is_reversal"), F.lit("Reversal")).when(F.col("is_zero_reversal"), F.lit("Zero Reversal"))
                .when(F.col("is_duplicate"), F.lit("Duplicate")).otherwise(F.lit("True Mismatch")))
    return out.withColumn("category", category)


def classify_leftovers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each unmatched ledger row flagged and categorised."""
    out = classify(unmatched_rows(Tables(spark, folder), as_of))
    return out.select("source", "policy_number", "written_premium", F.col("occurrence").cast("int").alias("occurrence"),
                      "is_reversal", "is_zero_reversal", "is_duplicate", "category")


def summary(variance: DataFrame) -> DataFrame:
    return variance.groupBy("variance_bucket").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_if("is_material").cast("bigint").alias("material_policies"),
        F.count_if(F.col("billing_rows") == 0).cast("bigint").alias("without_billing"),
        F.sum("abs_variance").cast(MONEY).alias("total_abs_variance"))


def reconciliation_summary(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Policies per variance bucket, material ones and those without billing."""
    return summary(variance_table(both_ledgers(Tables(spark, folder), as_of)))


def net_reversals(left: DataFrame) -> DataFrame:
    """Accounts whose leftovers net to nothing on both sides, with offsetting signs on one side."""
    wp = F.col("written_premium")
    is_p, is_b = F.col("source") == "Policy", F.col("source") == "Billing"
    agg = left.where(F.col("billing_account_number").isNotNull()).groupBy("billing_account_number").agg(
        F.coalesce(F.sum(F.when(is_p, wp)), F.lit(0)).cast(MONEY).alias("policy_net"),
        F.coalesce(F.sum(F.when(is_b, wp)), F.lit(0)).cast(MONEY).alias("billing_net"),
        F.count(F.lit(1)).alias("leftovers"),
        (F.bool_or(is_p & (wp > 0)) & F.bool_or(is_p & (wp < 0))).alias("p_both"),
        (F.bool_or(is_b & (wp > 0)) & F.bool_or(is_b & (wp < 0))).alias("b_both"))
    return (agg.where((F.abs("policy_net") < 0.01) & (F.abs("billing_net") < 0.01) & (F.col("p_both") | F.col("b_both")))
            .select("billing_account_number", "policy_net", "billing_net", F.col("leftovers").cast("bigint")))


def net_reversal_accounts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Billing accounts whose leftover differences net to nothing on both ledgers."""
    return net_reversals(unmatched_rows(Tables(spark, folder), as_of))


def apply_exceptions(rows: DataFrame, accepted: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Remove rows whose keys (default: policy number) are on the accepted-differences list.
    """
    keys = keys or ["policy_number"]
    return rows.join(accepted.select(*keys).distinct(), keys, "left_anti")


def reconcile(t: Tables, as_of: str = DEFAULT_AS_OF, accepted: DataFrame | None = None,
              tolerance: float = 1.0) -> DataFrame:
    """Policy-only and billing-only difference rows of material policies, with variance,
    bucket, side row counts, flags and category.  ``accepted`` lists policy numbers whose
    differences are accepted and left out."""
    # Both ledgers feed the variance and the matching; they are computed once.
    ledgers = materialize(t.spark, both_ledgers(t, as_of))
    variance = variance_table(ledgers)
    left = classify(leftovers(ledgers))
    if accepted is not None:
        left = apply_exceptions(left, accepted)
    side_rows = Window.partitionBy("source", "policy_number")
    totals = left.groupBy("source").agg(F.count(F.lit(1)).alias("side_total_rows"))
    out = (left.join(variance.where(F.col("abs_variance") >= tolerance), "policy_number", "inner")
           .join(F.broadcast(totals), "source", "inner")
           .withColumn("side_policy_rows", F.count(F.lit(1)).over(side_rows)))
    return out.select(
        F.col("policy_number").alias("PolicyNumber"), F.col("effective_date").alias("EffectiveDate"),
        F.col("transaction_date").alias("TransactionDate"), F.col("written_premium").alias("WrittenPremium"),
        F.col("annual_premium").alias("AnnualPremium"), "feesntaxes", F.col("occurrence").cast("int").alias("occurrence"),
        F.col("source").alias("Source"), F.col("policy_total").alias("PolicyTotalPremium"),
        F.col("billing_total").alias("BillingTotalPremium"), F.col("variance").alias("Variance"),
        F.col("abs_variance").alias("AbsVariance"), F.col("variance_bucket").alias("VarianceBucket"),
        F.col("side_policy_rows").cast("bigint").alias("SidePolicyRows"),
        F.col("side_total_rows").cast("bigint").alias("SideTotalRows"),
        F.col("is_reversal").alias("IsReversal"), F.col("is_duplicate").alias("IsDuplicate"),
        F.col("is_zero_reversal").alias("IsZeroReversal"), F.col("category").alias("ReconciliationCategory"))


def publish(result: DataFrame, folder: str) -> None:
    """Write the policy-only and billing-only tables."""
    for side, name in (("Policy", "policy_only"), ("Billing", "billing_only")):
        result.where(F.col("Source") == side).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")


def reconcile_policy_billing(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Policy-only and billing-only difference rows (told apart by Source) of a reconciliation run."""
    return reconcile(Tables(spark, folder), as_of)



# Reference SQL (DuckDB dialect) stating what the reconciliation steps return for the default
# as-of instant (2026-07-01 00:00 UTC, so rows at or before 2026-06-30 23:30 UTC count), used to test them.

POLICY_LEDGER_SQL = """
SELECT policy_ref, policy_number, billing_account_number, effective_date, txn_number AS number,
       CAST(timezone('UTC', txn_date) AS DATE) AS transaction_date, txn_type AS transaction_type,
       CAST(round(effective_premium, 2) AS DECIMAL(18,2)) AS written_premium,
       CAST(annual_premium AS DECIMAL(18,2)) AS annual_premium, oos_group,
       CAST(row_number() OVER (PARTITION BY policy_number, oos_group ORDER BY txn_number DESC, policy_ref DESC) AS INTEGER) AS oos_rank,
       CAST(coalesce(fees, 0) + coalesce(taxes, 0) AS DECIMAL(18,2)) AS feesntaxes, 'Policy' AS source
FROM policy_versions
WHERE txn_status = 'Committed' AND txn_type <> 'Non Renewals'
  AND policy_status NOT IN ('Pending Cancellation', 'Pending Cancellation-Signed Application', 'Rescind',
                            'Renewal-Offered', 'Non-Renewal - Added', 'Non-Renewal - Removed')
  AND last_updated_on <= TIMESTAMPTZ '2026-06-30 23:30:00+00'
"""

BILLING_LEDGER_SQL = """
WITH t AS (SELECT * FROM billing_txns WHERE time_stamp <= TIMESTAMPTZ '2026-06-30 23:30:00+00'),
ex AS (SELECT policy_num, effective_date, max(number_io) AS n FROM billing_terms WHERE trim(number_io) <> '' GROUP BY 1, 2),
ps AS (SELECT regexp_replace(policy_number, '-[0-9]+$', '') AS policy_num, effective_date, max(policy_number) AS n
       FROM policy_versions GROUP BY 1, 2),
st AS (SELECT code, max(description) AS d FROM code_values WHERE code_type = 'STATUS_TYPE' GROUP BY code)
SELECT t.itf_id, coalesce(ex.n, ps.n, t.policy_num) AS policy_number, t.account_number AS billing_account_number,
       t.effective_date, t.endorsement AS number, t.endorsement_date AS transaction_date, st.d AS transaction_type,
       CAST(round(t.premium, 2) AS DECIMAL(18,2)) AS written_premium,
       CAST(t.total_premium_on_term AS DECIMAL(18,2)) AS annual_premium,
       CAST(coalesce(fee1, 0) + coalesce(fee2, 0) + coalesce(fee3, 0) + coalesce(fee4, 0) + coalesce(fee5, 0)
            + coalesce(fee6, 0) + coalesce(fee7, 0) + coalesce(fee8, 0) + coalesce(fee9, 0) + coalesce(fee10, 0)
            + coalesce(tax1, 0) + coalesce(tax2, 0) + coalesce(tax3, 0) + coalesce(tax4, 0) + coalesce(tax5, 0)
            + coalesce(tax6, 0) AS DECIMAL(18,2)) AS feesntaxes,
       'Billing' AS source
FROM t
LEFT JOIN ex ON ex.policy_num = t.policy_num AND ex.effective_date = t.effective_date
LEFT JOIN ps ON ps.policy_num = t.policy_num AND ps.effective_date = t.effective_date
LEFT JOIN st ON st.code = CAST(t.status_reason AS VARCHAR)
"""

_LEDGERS_CTE = f"""
pl AS ({POLICY_LEDGER_SQL}),
bl AS ({BILLING_LEDGER_SQL}),
ledgers AS (
  SELECT policy_ref AS row_id, policy_number, billing_account_number, effective_date, number, transaction_date,
         written_premium, source FROM pl WHERE policy_number IS NOT NULL
  UNION ALL
  SELECT itf_id AS row_id, policy_number, billing_account_number, effective_date, number, transaction_date,
         written_premium, source FROM bl WHERE policy_number IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY policy_number, written_premium, source
                               ORDER BY transaction_date NULLS LAST, number NULLS LAST, row_id) AS occurrence
  FROM ledgers),
leftover AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY policy_number, written_premium, occurrence) AS sides FROM numbered)
  WHERE sides = 1)
"""

_VARIANCE_CTE = """
agg AS (
  SELECT policy_number,
         count(*) FILTER (WHERE source = 'Policy') AS policy_rows,
         CAST(coalesce(sum(written_premium) FILTER (WHERE source = 'Policy'), 0) AS DECIMAL(18,2)) AS policy_total,
         count(*) FILTER (WHERE source = 'Billing') AS billing_rows,
         CAST(coalesce(sum(written_premium) FILTER (WHERE source = 'Billing'), 0) AS DECIMAL(18,2)) AS billing_total
  FROM ledgers GROUP BY policy_number),
variance AS (
  SELECT policy_number, policy_rows, policy_total, billing_rows, billing_total,
         CAST(policy_total - billing_total AS DECIMAL(18,2)) AS variance,
         CAST(abs(policy_total - billing_total) AS DECIMAL(18,2)) AS abs_variance,
         CASE WHEN abs(policy_total - billing_total) = 0 THEN 'No Variance'
              WHEN abs(policy_total - billing_total) < 10 THEN 'Low'
              WHEN abs(policy_total - billing_total) < 100 THEN 'Medium' ELSE 'High' END AS variance_bucket,
         abs(policy_total - billing_total) >= 1 AS is_material
  FROM agg)
"""

POLICY_BILLING_VARIANCE_SQL = f"WITH {_LEDGERS_CTE}, {_VARIANCE_CTE} SELECT * FROM variance"

UNMATCHED_LEDGER_ROWS_SQL = f"""
WITH {_LEDGERS_CTE}
SELECT source, policy_number, written_premium, CAST(occurrence AS INTEGER) AS occurrence, billing_account_number,
       effective_date, transaction_date, number
FROM leftover
"""

_CLASSIFIED_CTE = """
r AS (
  SELECT *, written_premium <> 0
              AND bool_or(written_premium > 0) OVER (PARTITION BY policy_number, abs(written_premium))
              AND bool_or(written_premium < 0) OVER (PARTITION BY policy_number, abs(written_premium)) AS is_reversal
  FROM leftover),
classified AS (
  SELECT *, written_premium = 0 AND bool_or(is_reversal) OVER (PARTITION BY policy_number) AS is_zero_reversal,
         occurrence > min(occurrence) OVER (PARTITION BY source, policy_number, written_premium, effective_date,
                                            transaction_date) AS is_duplicate
  FROM r)
"""

CLASSIFY_LEFTOVERS_SQL = f"""
WITH {_LEDGERS_CTE}, {_CLASSIFIED_CTE}
SELECT source, policy_number, written_premium, CAST(occurrence AS INTEGER) AS occurrence, is_reversal, is_zero_reversal,
       is_duplicate,
       CASE WHEN is_reversal THEN 'Reversal' WHEN is_zero_reversal THEN 'Zero Reversal'
            WHEN is_duplicate THEN 'Duplicate' ELSE 'True Mismatch' END AS category
FROM classified
"""

RECONCILIATION_SUMMARY_SQL = f"""
WITH {_LEDGERS_CTE}, {_VARIANCE_CTE}
SELECT variance_bucket, count(*) AS policies, count(*) FILTER (WHERE is_material) AS material_policies,
       count(*) FILTER (WHERE billing_rows = 0) AS without_billing, CAST(sum(abs_variance) AS DECIMAL(18,2)) AS total_abs_variance
FROM variance GROUP BY variance_bucket
"""

NET_REVERSAL_ACCOUNTS_SQL = f"""
WITH {_LEDGERS_CTE},
a AS (
  SELECT billing_account_number,
         CAST(coalesce(sum(written_premium) FILTER (WHERE source = 'Policy'), 0) AS DECIMAL(18,2)) AS policy_net,
         CAST(coalesce(sum(written_premium) FILTER (WHERE source = 'Billing'), 0) AS DECIMAL(18,2)) AS billing_net,
         count(*) AS leftovers,
         (coalesce(bool_or(source = 'Policy' AND written_premium > 0), false)
          AND coalesce(bool_or(source = 'Policy' AND written_premium < 0), false))
         OR (coalesce(bool_or(source = 'Billing' AND written_premium > 0), false)
             AND coalesce(bool_or(source = 'Billing' AND written_premium < 0), false)) AS both_signs
  FROM leftover WHERE billing_account_number IS NOT NULL GROUP BY billing_account_number)
SELECT billing_account_number, policy_net, billing_net, leftovers FROM a
WHERE abs(policy_net) < 0.01 AND abs(billing_net) < 0.01 AND both_signs
"""
