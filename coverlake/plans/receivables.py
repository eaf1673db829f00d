"""What billing accounts still owe, by age of the debt."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.coerce import utc_date
from coverlake.plans.audits import CHARGES
from coverlake.sources.tables import Tables

MONEY = "decimal(18,2)"
# Name of each age group and the days it ends with; older debt goes to the last one.
AGES = {"days_0_30": 30, "days_31_60": 60, "days_61_90": 90, "over_90": None}


def account_items(txns: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Charges (above 0) and credits (below 0) of every account up to ``as_of``: account_number, day and amount."""
    day, money = F.lit(as_of).cast("date"), lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY)
    # A transaction may be sent several times.
    sent = (txns.select("itf_id", "account_number", utc_date("time_stamp").alias("day"), reduce(add, map(money, ["premium", *CHARGES])).cast(MONEY).alias("amount"))
            .where(F.col("day") <= day).dropDuplicates(["itf_id"]).drop("itf_id"))
    paid = payments.where((F.col("updated") == 1) & (F.col("accounting_date") <= day))
    return sent.unionByName(paid.select("account_number", F.col("accounting_date").alias("day"), (-money("amount_paid")).cast(MONEY).alias("amount")))


def age_receivables(accounts: DataFrame, items: DataFrame, as_of: str) -> DataFrame:
    """Unsettled charges per account and age, after all credits have settled the oldest charges first.

    Credits count whatever their own date.  What is left of them is ``unapplied``.
    """
    amount = F.col("amount")
    # Sums per day come first, so an account with very many items has no more rows than days.
    days = items.groupBy("account_number", "day").agg(F.sum(F.greatest(amount, F.lit(0))).alias("charge"), F.sum(F.greatest(-amount, F.lit(0))).alias("credit"))
    account = Window.partitionBy("account_number")
    owed = F.sum("charge").over(account.orderBy("day")) - F.sum("credit").over(account)
    days = days.select("*", F.greatest(F.least("charge", owed), F.lit(0)).alias("open"), F.datediff(F.lit(as_of).cast("date"), "day").alias("age"))
    sums, since = [], -1
    for name, until in AGES.items():
        within = F.col("age") > since if until is None else F.col("age").between(since + 1, until)
        sums.append(F.sum(F.when(within, F.col("open"))).alias(name))
        since = until
    unapplied = F.greatest(F.sum("credit") - F.sum("charge"), F.lit(0))
    aged = days.groupBy("account_number").agg(*sums, F.sum("open").alias("outstanding"), unapplied.alias("unapplied"), F.min(F.when(F.col("open") > 0, F.col("day"))).alias("oldest_date"))
    return accounts.select("account_number").join(aged, "account_number", "left").select(
        "account_number", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in (*AGES, "outstanding", "unapplied")], "oldest_date")


def receivables_aging(spark: SparkSession, folder: str, as_of: str = "2026-06-30") -> DataFrame:
    """Open debt of every billing account by age."""
    t = Tables(spark, folder)
    return age_receivables(t.billing_accounts, account_items(t.billing_txns, t.payments, as_of), as_of)


# Reference SQL (DuckDB dialect) for the aged debt, used to test it.
RECEIVABLES_AGING_SQL = f"""
WITH i AS (
  SELECT account_number, day, amount FROM (
    SELECT DISTINCT ON (itf_id) account_number, CAST(timezone('UTC', time_stamp) AS DATE) AS day, {" + ".join(f"coalesce({c}, 0)" for c in ["premium", *CHARGES])} AS amount
    FROM billing_txns WHERE CAST(timezone('UTC', time_stamp) AS DATE) <= DATE '2026-06-30')
  UNION ALL
  SELECT account_number, accounting_date, -coalesce(amount_paid, 0) FROM payments WHERE updated = 1 AND accounting_date <= DATE '2026-06-30'),
c AS (SELECT account_number, -sum(least(amount, 0)) AS credit, sum(greatest(amount, 0)) AS charge FROM i GROUP BY 1),
r AS (
  SELECT i.account_number, day, DATE '2026-06-30' - day AS age,
         greatest(0, least(amount, sum(amount) OVER (PARTITION BY i.account_number ORDER BY day ROWS UNBOUNDED PRECEDING) - credit)) AS open
  FROM i JOIN c USING (account_number) WHERE amount > 0),
s AS (
  SELECT account_number, sum(CASE WHEN age <= 30 THEN open END) AS a, sum(CASE WHEN age BETWEEN 31 AND 60 THEN open END) AS b,
         sum(CASE WHEN age BETWEEN 61 AND 90 THEN open END) AS c, sum(CASE WHEN age > 90 THEN open END) AS d, min(CASE WHEN open > 0 THEN day END) AS oldest_date
  FROM r GROUP BY 1)
SELECT account_number, CAST(coalesce(a, 0) AS DECIMAL(18,2)) AS days_0_30, CAST(coalesce(b, 0) AS DECIMAL(18,2)) AS days_31_60,
       CAST(coalesce(s.c, 0) AS DECIMAL(18,2)) AS days_61_90, CAST(coalesce(d, 0) AS DECIMAL(18,2)) AS over_90,
       CAST(coalesce(greatest(charge - credit, 0), 0) AS DECIMAL(18,2)) AS outstanding, CAST(coalesce(greatest(credit - charge, 0), 0) AS DECIMAL(18,2)) AS unapplied, oldest_date
FROM billing_accounts LEFT JOIN c USING (account_number) LEFT JOIN s USING (account_number)
"""
