"""Claims measures from the claims ledger.

Each posting type belongs to a category symbol (from the POSTING_TYPE code
table); a measure is a signed sum of category totals.  Only postings that are
valid, not reversed, approved (or without approval status) and booked to a
valid company count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.coerce import utc_date
from coverlake.functions.text import coverage_key
from coverlake.operators.periods import month_of, periodize
from coverlake.operators.relational import code_lookup
from coverlake.sources.tables import Tables

MONEY = "decimal(18,2)"

# Category symbols summed by the measures (see ``claim_measures``).
CATEGORIES = ["R", "C", "V", "N", "%", "^", "P", "1", "E", "2", "S", "3", "X", "4", "Y", "5"]

CLAIM_GROUP = ["company", "lob", "policy_state", "coverage"]


def counted_postings(postings: DataFrame, codes: DataFrame, digit_codes_use_coverage: bool = False) -> DataFrame:
    """Postings that count, with their category and reporting group columns.

    A posting reports under its statistical code, or under its coverage code
    when the statistical code is LIA.  ``digit_codes_use_coverage`` also
    reports single-digit statistical codes under the coverage code.
    """
    valid_companies = F.broadcast(codes.where((F.col("code_type") == "COMPANY") & F.col("is_valid"))
                                  .select(F.col("code").alias("company")).distinct())
    categories = code_lookup(codes, "POSTING_TYPE", "category").withColumnRenamed("code", "opr_type")
    p = postings.where((F.col("sup_valid") == "1") & (F.col("rev_trans_flg") == "0")
                       & (F.col("approval_status").isNull() | (F.col("approval_status") == "A")))
    p = p.join(valid_companies, "company", "left_semi").join(categories, "opr_type", "inner")
    use_coverage = F.col("cov_stat_code") == "LIA"
    if digit_codes_use_coverage:
        use_coverage = use_coverage | F.col("cov_stat_code").rlike("^[0-9]$")
    cov = F.when(use_coverage, F.col("cov_code")).otherwise(F.col("cov_stat_code"))
    return p.select("company", F.when(F.col("lob") == "PA", F.lit("PPA")).otherwise(F.col("lob")).alias("lob"),
                    "policy_state", coverage_key(cov).alias("coverage"), "acc_date", "amount", "category", "policy_number",
                    *[c for c in postings.columns if c == "claim_number"])


def claim_measures(postings: DataFrame, codes: DataFrame, periods: DataFrame | None = None,
                   group: list[str] | None = None, policies: DataFrame | None = None,
                   digit_codes_use_coverage: bool = False) -> DataFrame:
    """Incurred, paid, paid loss and paid expense per period (default: accounting month) and group.

    With ``policies`` (period columns plus policy_number) only postings of
    those policies in those periods count.
    """
    group = group or CLAIM_GROUP
    rows, pcols = periodize(counted_postings(postings, codes, digit_codes_use_coverage), periods, F.col("acc_date"))
    if policies is not None:
        rows = rows.join(policies.select(*pcols, "policy_number").distinct(), [*pcols, "policy_number"], "left_semi")
    sums = [F.sum(F.when(F.col("category") == s, F.col("amount")).otherwise(0)).alias(f"s{i}")
            for i, s in enumerate(CATEGORIES)]
    agg = rows.groupBy(*pcols, *group).agg(*sums)
    s = {sym: F.col(f"s{i}") for i, sym in enumerate(CATEGORIES)}
    recoveries = (s["S"] - s["3"]) + (s["X"] - s["4"]) + (s["Y"] - s["5"])
    incurred = (s["R"] - s["C"]) + (s["V"] - s["N"]) + (s["%"] - s["^"]) - recoveries
    paid = (s["P"] - s["1"]) + (s["E"] - s["2"]) - recoveries
    paid_loss = (s["P"] - s["1"]) - recoveries
    paid_expense = s["E"] - s["2"]
    return agg.select(*pcols, *group, incurred.cast(MONEY).alias("incurred"), paid.cast(MONEY).alias("paid"),
                      paid_loss.cast(MONEY).alias("paid_loss"), paid_expense.cast(MONEY).alias("paid_expense"))


def claim_measures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Incurred, paid, paid loss and paid expense per accounting month and group."""
    t = Tables(spark, folder)
    out = claim_measures(t.claim_postings, t.code_values)
    return out.withColumnRenamed("period_start", "month").drop("period_end")


def policies_with_premium(versions: DataFrame, coverages: DataFrame) -> DataFrame:
    """``policy_number`` and the months in which it wrote premium of any amount."""
    booked = F.greatest(utc_date("txn_date"), F.col("txn_effective_date"))
    return (versions.where("txn_status = 'Committed'").join(coverages.select("policy_ref"), "policy_ref", "left_semi")
            .select("policy_number", month_of(booked).alias("period_start")).distinct()
            .withColumn("period_end", F.add_months("period_start", 1)))


def claims_with_written_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly claims measures of the policies that also wrote premium in the month."""
    t = Tables(spark, folder)
    out = claim_measures(t.claim_postings, t.code_values, policies=policies_with_premium(t.policy_versions, t.coverage_premiums))
    return out.withColumnRenamed("period_start", "month").drop("period_end")


def develop_claims(postings: DataFrame, codes: DataFrame) -> DataFrame:
    """Cumulative incurred and paid per line of business, quarter of origin and quarters since.

    A claim originates in the quarter of its first counted posting.  Every origin has a row for each
    quarter up to the latest one of the whole table, also where nothing was posted.
    """
    key = ["lob", "claim_number"]
    measures = claim_measures(postings, codes, group=key).select(*key, F.trunc("period_start", "quarter").alias("quarter"), "incurred", "paid")
    posted = measures.groupBy(*key, "quarter").agg(F.sum("incurred").alias("incurred"), F.sum("paid").alias("paid"))
    origins = posted.groupBy(*key).agg(F.min("quarter").alias("origin_quarter"))
    claims = origins.groupBy("lob", "origin_quarter").agg(F.count("*").alias("claims"))
    sums = posted.join(origins, key).groupBy("lob", "origin_quarter", "quarter").agg(F.sum("incurred").alias("incurred"), F.sum("paid").alias("paid"))
    last = counted_postings(postings, codes).agg(F.max(F.trunc("acc_date", "quarter")).alias("last"))
    # One row per origin and quarter: their number depends on the years covered, not on the claims.
    grid = claims.join(F.broadcast(last)).select("*", F.explode(F.sequence("origin_quarter", "last", F.expr("INTERVAL 3 MONTH"))).alias("quarter"))
    so_far = Window.partitionBy("lob", "origin_quarter").orderBy("quarter")
    total = lambda name: F.sum(F.coalesce(name, F.lit(0))).over(so_far).cast(MONEY).alias(name)
    since = F.months_between("quarter", "origin_quarter") / 3
    return grid.join(sums, ["lob", "origin_quarter", "quarter"], "left").select(
        "lob", "origin_quarter", since.cast("int").alias("development_quarter"), "claims", total("incurred"), total("paid"))


def claim_development(spark: SparkSession, folder: str) -> DataFrame:
    """Loss development triangle for reserving."""
    t = Tables(spark, folder)
    return develop_claims(t.claim_postings, t.code_values)


def project_ultimate(triangle: DataFrame) -> DataFrame:
    """Expected final cost of each origin quarter by the chain-ladder method on incurred claims.

    A line of business grows from one development quarter to the next as all its origins that have reached
    the next one did together.  ``to_ultimate`` is the growth still ahead of an origin.
    """
    origin = Window.partitionBy("lob", "origin_quarter").orderBy("development_quarter")
    rows = triangle.withColumn("next", F.lead("incurred").over(origin))
    now, later = F.sum("incurred").cast("double"), F.sum("next").cast("double")
    factors = rows.where("next is not null").groupBy("lob", "development_quarter").agg(F.when(now == 0, F.lit(1.0)).otherwise(later / now).alias("factor"))
    # One row per line of business and development quarter, from the last one back.
    ahead = F.product("factor").over(Window.partitionBy("lob").orderBy(F.desc("development_quarter")))
    latest = rows.where("next is null").join(factors.select("lob", "development_quarter", ahead.alias("ahead")), ["lob", "development_quarter"], "left")
    to_ultimate = F.coalesce("ahead", F.lit(1.0))
    ultimate, incurred = F.col("incurred").cast("double") * to_ultimate, F.col("incurred").cast("double")
    return latest.select("lob", "origin_quarter", F.col("development_quarter").alias("latest_quarter"), "claims", "incurred", "paid",
                         to_ultimate.alias("to_ultimate"), ultimate.alias("ultimate"), (ultimate - incurred).alias("to_come"),
                         (ultimate - F.col("paid").cast("double")).alias("unpaid"))


def claim_reserves(spark: SparkSession, folder: str) -> DataFrame:
    """Expected final claims cost, and what is still to come, per line of business and quarter of origin."""
    t = Tables(spark, folder)
    return project_ultimate(develop_claims(t.claim_postings, t.code_values))


# Reference SQL (DuckDB dialect) stating what the monthly claims measures return, used to test them.
CLAIM_MEASURES_BY_MONTH_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('month', cp.acc_date) AS DATE) AS month, cp.company,
         CASE WHEN cp.lob = 'PA' THEN 'PPA' ELSE cp.lob END AS lob, cp.policy_state,
         CASE WHEN cp.cov_stat_code = 'LIA' THEN cp.cov_code ELSE cp.cov_stat_code END AS cov,
         cp.amount, t.category
  FROM claim_postings cp
  JOIN (SELECT code, max(category) AS category FROM code_values WHERE code_type = 'POSTING_TYPE' GROUP BY code) t
    ON t.code = cp.opr_type
  WHERE cp.sup_valid = '1' AND cp.rev_trans_flg = '0' AND (cp.approval_status IS NULL OR cp.approval_status = 'A')
    AND cp.company IN (SELECT code FROM code_values WHERE code_type = 'COMPANY' AND is_valid)),
s AS (
  SELECT month, company, lob, policy_state,
         CASE WHEN cov = 'UMBI' THEN 'UMB' WHEN cov = 'UMPD' THEN 'UMP' ELSE cov END AS coverage,
         sum(CASE WHEN category = 'R' THEN amount ELSE 0 END) AS r, sum(CASE WHEN category = 'C' THEN amount ELSE 0 END) AS c,
         sum(CASE WHEN category = 'V' THEN amount ELSE 0 END) AS v, sum(CASE WHEN category = 'N' THEN amount ELSE 0 END) AS n,
         sum(CASE WHEN category = '%' THEN amount ELSE 0 END) AS pct, sum(CASE WHEN category = '^' THEN amount ELSE 0 END) AS hat,
         sum(CASE WHEN category = 'P' THEN amount ELSE 0 END) AS p, sum(CASE WHEN category = '1' THEN amount ELSE 0 END) AS p1,
         sum(CASE WHEN category = 'E' THEN amount ELSE 0 END) AS e, sum(CASE WHEN category = '2' THEN amount ELSE 0 END) AS e2,
         sum(CASE WHEN category = 'S' THEN amount ELSE 0 END) AS s, sum(CASE WHEN category = '3' THEN amount ELSE 0 END) AS s3,
         sum(CASE WHEN category = 'X' THEN amount ELSE 0 END) AS x, sum(CASE WHEN category = '4' THEN amount ELSE 0 END) AS x4,
         sum(CASE WHEN category = 'Y' THEN amount ELSE 0 END) AS y, sum(CASE WHEN category = '5' THEN amount ELSE 0 END) AS y5
  FROM p GROUP BY 1, 2, 3, 4, 5)
SELECT month, company, lob, policy_state, coverage,
       CAST((r - c) + (v - n) + (pct - hat) - ((s - s3) + (x - x4) + (y - y5)) AS DECIMAL(18,2)) AS incurred,
       CAST((p - p1) + (e - e2) - ((s - s3) + (x - x4) + (y - y5)) AS DECIMAL(18,2)) AS paid,
       CAST((p - p1) - ((s - s3) + (x - x4) + (y - y5)) AS DECIMAL(18,2)) AS paid_loss,
       CAST(e - e2 AS DECIMAL(18,2)) AS paid_expense
FROM s
"""

CLAIMS_WITH_WRITTEN_PREMIUM_SQL = CLAIM_MEASURES_BY_MONTH_SQL.replace("  WHERE cp.sup_valid", """
  JOIN (SELECT DISTINCT v.policy_number, date_trunc('month', greatest(CAST(timezone('UTC', v.txn_date) AS DATE), v.txn_effective_date)) AS month
        FROM policy_versions v WHERE v.txn_status = 'Committed' AND v.policy_ref IN (SELECT policy_ref FROM coverage_premiums)) w
    ON w.policy_number = cp.policy_number AND w.month = date_trunc('month', cp.acc_date)
  WHERE cp.sup_valid""")

CLAIM_DEVELOPMENT_SQL = """
WITH t AS (SELECT code, max(category) AS category FROM code_values WHERE code_type = 'POSTING_TYPE' GROUP BY code),
p AS (
  SELECT CASE WHEN lob = 'PA' THEN 'PPA' ELSE lob END AS lob, claim_number, CAST(date_trunc('quarter', acc_date) AS DATE) AS quarter,
         CASE WHEN category IN ('R', 'V', '%', '3', '4', '5') THEN amount WHEN category IN ('C', 'N', '^', 'S', 'X', 'Y') THEN -amount ELSE 0 END AS incurred,
         CASE WHEN category IN ('P', 'E', '3', '4', '5') THEN amount WHEN category IN ('1', '2', 'S', 'X', 'Y') THEN -amount ELSE 0 END AS paid
  FROM claim_postings JOIN t ON code = opr_type
  WHERE sup_valid = '1' AND rev_trans_flg = '0' AND (approval_status IS NULL OR approval_status = 'A')
    AND company IN (SELECT code FROM code_values WHERE code_type = 'COMPANY' AND is_valid)),
o AS (SELECT *, min(quarter) OVER (PARTITION BY lob, claim_number) AS origin FROM p),
g AS (SELECT lob, origin, count(DISTINCT claim_number) AS claims FROM o GROUP BY 1, 2),
q AS (SELECT g.*, CAST(unnest(generate_series(CAST(origin AS TIMESTAMP), (SELECT CAST(max(quarter) AS TIMESTAMP) FROM p), INTERVAL 3 MONTH)) AS DATE) AS quarter FROM g)
SELECT q.lob, q.origin AS origin_quarter, CAST(date_diff('quarter', q.origin, q.quarter) AS INTEGER) AS development_quarter, any_value(claims) AS claims,
       CAST(sum(incurred) AS DECIMAL(18,2)) AS incurred, CAST(sum(paid) AS DECIMAL(18,2)) AS paid
FROM q JOIN o ON o.lob = q.lob AND o.origin = q.origin AND o.quarter <= q.quarter
GROUP BY q.lob, q.origin, q.quarter
"""
