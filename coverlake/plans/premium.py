"""Premium accounting per reporting period and reporting group.

Reporting groups are company, policy type (product trimmed and upper-cased),
state and coverage key (UMBI read as UMB, UMPD as UMP).  Each measure is a
function of the versions and coverage tables plus a periods table, so
months, year-to-date and trailing ranges share one plan; the ``*_by_month``
jobs are those measures over calendar months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.coerce import utc_date
from coverlake.functions.text import coverage_key, policy_type
from coverlake.operators.periods import month_periods, periodize
from coverlake.sources.tables import Tables

COMMITTED = "Committed"
CANCELLATION = "Cancellation"
POLICY_CANCELLED = "Policy Cancelled"
MONEY = "decimal(18,2)"
RATE = "decimal(18,6)"

# Commission rate class of each personal-auto coverage.
LIABILITY_CLASS_COVERAGES = ["BI", "PD", "UMBI", "UMPD", "MP", "FFH"]   # class LBO
PHYSICAL_CLASS_COVERAGES = ["CMP", "COL", "TOW", "RNT"]                  # class LBP

GROUP = ["company", "policy_type", "policy_state", "coverage"]

DEFAULT_FIRST_MONTH = "2025-01"
DEFAULT_LAST_MONTH = "2025-12"


# ---------------------------------------------------------------- inputs

def committed_versions(versions: DataFrame) -> DataFrame:
    return versions.where(F.col("txn_status") == COMMITTED)


def distinct_coverages(coverages: DataFrame) -> DataFrame:
    """Coverage rows with exact repeats removed."""
    return coverages.dropDuplicates()


def version_coverages(versions: DataFrame, coverages: DataFrame, unit_required: bool = False) -> DataFrame:
    """Committed versions joined to their distinct coverage rows.

    Columns keep the version fields as-is and the coverage fields prefixed
    ``cov_`` where the names clash.
    """
    v = committed_versions(versions).select(
        "policy_ref", "policy_number", "company", "state", "product", "txn_type", "txn_number",
        "txn_date", "txn_effective_date", "effective_date", "expiration_date", "policy_status",
        "agent_commission",
        utc_date(F.col("txn_date")).alias("booked_date"))
    c = distinct_coverages(coverages).select(
        "policy_ref", "unit_id", "coverage", F.col("annual_premium").alias("cov_annual_premium"),
        F.col("effective_premium").alias("cov_effective_premium"))
    rows = v.join(c, "policy_ref", "inner")
    return rows.where(F.col("unit_id").isNotNull()) if unit_required else rows


def vehicle_rows(rows: DataFrame) -> DataFrame:
    """Joined rows that name a vehicle (the segment-based measures need one)."""
    return rows.where(F.col("unit_id").isNotNull())


def group_columns(df: DataFrame) -> list[Column]:
    return [F.col("company"), policy_type("product").alias("policy_type"),
            F.col("state").alias("policy_state"), coverage_key("coverage").alias("coverage")]


def booking_date(df_booked: Column, effective: Column) -> Column:
    """A transaction is booked in the period of the later of its booked and effective dates."""
    return F.greatest(df_booked, effective)


# ---------------------------------------------------------------- written premium and commission

def written_premium(versions: DataFrame, coverages: DataFrame, periods: DataFrame | None = None,
                    rows: DataFrame | None = None) -> DataFrame:
    """Gross, cancelled and net written premium per period (default: booking month) and group.

    ``rows`` may pass ``version_coverages(versions, coverages)`` computed once for several measures.
    """
    rows = version_coverages(versions, coverages) if rows is None else rows
    rows, pcols = periodize(rows, periods, booking_date(F.col("booked_date"), F.col("txn_effective_date")))
    prem = F.coalesce(F.col("cov_effective_premium"), F.lit(0))
    out = (rows.groupBy(*pcols, *group_columns(rows))
           .agg(F.sum(F.when(F.col("txn_type") != CANCELLATION, prem).otherwise(0)).alias("gross"),
                F.sum(prem).alias("net")))
    return out.select(*pcols, *GROUP,
                      F.col("gross").cast(MONEY).alias("grosswritten"),
                      (F.col("gross") - F.col("net")).cast(MONEY).alias("cancelled"),
                      F.col("net").cast(MONEY).alias("netwritten"))


def commission_rate(coverage: Column, agent_commission: Column) -> Column:
    """Sum of a version's distinct NEW rates (value > 0) whose type is the coverage's class or code."""
    rates = F.array_distinct(F.transform(
        F.filter(agent_commission, lambda e: (e["transaction_type"] == "NEW") & (e["value"] > 0)),
        lambda e: F.struct(e["commission_type"].alias("t"), e["value"].alias("v"))))
    cls = (F.when(coverage.isin(LIABILITY_CLASS_COVERAGES), F.lit("LBO"))
           .when(coverage.isin(PHYSICAL_CLASS_COVERAGES), F.lit("LBP")))
    matching = F.filter(rates, lambda r: F.coalesce(r["t"] == cls, F.lit(False)) | (r["t"] == coverage))
    zero = F.lit(0).cast("decimal(18,4)")
    total = F.aggregate(matching, zero, lambda acc, r: (acc + r["v"]).cast("decimal(18,4)"))
    return F.coalesce(total, zero)


def commission_sums(versions: DataFrame, coverages: DataFrame, periods: DataFrame | None = None,
                    rows: DataFrame | None = None) -> DataFrame:
    """Exact sums of premium times commission percent per period (default: booking month) and group."""
    rows = version_coverages(versions, coverages) if rows is None else rows
    rows, pcols = periodize(rows, periods, booking_date(F.col("booked_date"), F.col("txn_effective_date")))
    rate = commission_rate(F.col("coverage"), F.col("agent_commission"))
    rows = rows.withColumn("_amount", F.coalesce(F.col("cov_effective_premium"), F.lit(0)) * rate)
    return rows.groupBy(*pcols, *group_columns(rows)).agg(F.sum("_amount").alias("percent_sum"))


def commission_amount(percent_sum: Column) -> Column:
    """Rates are percents.  The exact sum is divided, and rounded once."""
    hundredth = percent_sum.cast("decimal(32,6)") * F.lit("0.01").cast("decimal(2,2)")
    return F.round(hundredth, 2).cast(MONEY)


def commission(versions: DataFrame, coverages: DataFrame, periods: DataFrame | None = None,
               rows: DataFrame | None = None) -> DataFrame:
    """Agent commission on written premium per period (default: booking month) and group."""
    sums = commission_sums(versions, coverages, periods, rows)
    return sums.select(*[c for c in sums.columns if c != "percent_sum"], commission_amount(F.col("percent_sum")).alias("commission"))


# ---------------------------------------------------------------- segments, earned, unearned

def daily_rate(annual: Column, start: Column, end: Column) -> Column:
    """Annual premium per day of the term, six decimals half up; null for a zero-day term."""
    days = F.datediff(end, start)
    return F.when(days != 0, F.round(annual.cast(RATE) / days, 6)).cast(RATE)


def _segments(rows: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Validity interval of each vehicle coverage row: until the next row's start, else expiry."""
    w = (Window.partitionBy(*extra_keys, "policy_number", "unit_id", "coverage")
         .orderBy("txn_number", "policy_ref", "cov_annual_premium", "cov_effective_premium"))
    return rows.select(
        "*", F.col("txn_effective_date").alias("seg_start"),
        F.coalesce(F.lead("txn_effective_date").over(w), F.col("expiration_date")).alias("seg_end"),
        daily_rate(F.col("cov_annual_premium"), F.col("effective_date"), F.col("expiration_date")).alias("daily_rate"))


def coverage_segments_table(versions: DataFrame, coverages: DataFrame) -> DataFrame:
    seg = _segments(version_coverages(versions, coverages, unit_required=True), [])
    return seg.select("policy_ref", "unit_id", "coverage", "policy_number", "txn_type", "policy_status",
                      "booked_date", "seg_start", "seg_end",
                      F.col("cov_annual_premium").alias("annual_premium"), "daily_rate")


def effective_days(txn_type: Column, E: Column, X: Column, D: Column, S: Column, N: Column) -> Column:
    """Days of a segment earned in period [S, N) given booked date D (first rule that holds)."""
    return (F.when(txn_type == CANCELLATION, F.lit(0))
            .when((E < D) & (X <= D) & (S <= D) & (D <= N), F.datediff(X, E))
            .when((E < D) & (X <= D) & (D < S), F.lit(0))
            .when((E < D) & (X > D) & (S <= X) & (X <= N), F.datediff(X, E))
            .when((E < D) & (E < S) & (D < S) & (X >= N), F.datediff(N, E))
            .when(E >= D, F.datediff(F.least(X, N), F.greatest(E, S)))
            .otherwise(F.datediff(N, E)))


def _period_list(periods: DataFrame) -> list:
    """The requested periods as rows (a handful, set by the caller; never data-sized)."""
    return sorted(periods.collect(), key=lambda r: tuple(str(x) for x in r))


def _indexed_periods(periods: DataFrame, plist: list) -> DataFrame:
    """The periods with their position in ``plist`` as ``pidx``, for a broadcast join."""
    spark = periods.sparkSession
    from pyspark.sql import types as T
    schema = T.StructType([*periods.schema.fields, T.StructField("pidx", T.IntegerType())])
    return F.broadcast(spark.createDataFrame([(*p, i) for i, p in enumerate(plist)], schema))


def overlap_days(txn_type: Column, E: Column, X: Column, S: Column, N: Column) -> Column:
    """Days of segment [E, X) inside period [S, N); additive over adjacent periods."""
    return F.when(txn_type == CANCELLATION, F.lit(0)).otherwise(
        F.greatest(F.datediff(F.least(X, N), F.greatest(E, S)), F.lit(0)))


def earned_premium(versions: DataFrame, coverages: DataFrame, periods: DataFrame,
                   rows: DataFrame | None = None, rule: str = "ladder") -> DataFrame:
    """Earned premium per period and group by the effective-days ladder.

    A segment depends on the period end N: only versions booked before N take
    part, so a row's segment ends at the start of the next row booked before
    N.  One window over each vehicle coverage's rows computes that end for
    every requested N at once.  Each row then fans out to its periods inside
    the same task, directly into a partial aggregation, so per-period copies
    of the fact are never shuffled or stored.

    ``rule="ladder"`` applies the effective-days ladder, under which a
    back-dated segment is earned again in later periods; ``rule="overlap"``
    earns only the days of the segment inside the period, so earned premium
    adds up across adjacent periods.
    """
    if rule not in ("ladder", "overlap"):
        raise ValueError(f"unknown earning rule {rule!r}")
    rows = vehicle_rows(version_coverages(versions, coverages) if rows is None else rows)
    plist = _period_list(periods)
    ends = sorted({p["period_end"] for p in plist})
    following = (Window.partitionBy("policy_number", "unit_id", "coverage")
                 .orderBy("txn_number", "policy_ref", "cov_annual_premium", "cov_effective_premium")
                 .rowsBetween(1, Window.unboundedFollowing))
    D, E = F.col("booked_date"), F.col("txn_effective_date")
    seg_end = [F.coalesce(F.first(F.when(D < F.lit(n), E), ignorenulls=True).over(following),
                          F.col("expiration_date")).alias(f"x{j}") for j, n in enumerate(ends)]
    rate = daily_rate(F.col("cov_annual_premium"), F.col("effective_date"), F.col("expiration_date")).alias("daily_rate")
    seg = rows.select(*group_columns(rows), "txn_type", "policy_status", D, E, rate, *seg_end)
    fan = F.array(*[F.struct(F.lit(i).alias("pidx"), F.lit(p["period_start"]).alias("S"),
                             F.lit(p["period_end"]).alias("N"), F.col(f"x{ends.index(p['period_end'])}").alias("X"))
                    for i, p in enumerate(plist)])
    per = seg.select(*GROUP, "txn_type", "policy_status", "booked_date", "txn_effective_date", "daily_rate", F.inline(fan))
    per = per.where(F.col("booked_date") < F.col("N"))
    if rule == "ladder":
        days = effective_days(F.col("txn_type"), E, F.col("X"), D, F.col("S"), F.col("N"))
    else:
        days = overlap_days(F.col("txn_type"), E, F.col("X"), F.col("S"), F.col("N"))
    value = F.when(F.col("daily_rate").isNull() | (F.col("policy_status") == POLICY_CANCELLED) | (days < 0),
                   F.lit(0)).otherwise(F.round(days * F.col("daily_rate"), 2))
    agg = per.groupBy("pidx", *GROUP).agg(F.sum(value).alias("e"))
    out = agg.join(_indexed_periods(periods, plist), "pidx", "inner")
    return out.select(*periods.columns, *GROUP, F.col("e").cast(MONEY).alias("earned_prem"))


def unearned_premium(versions: DataFrame, coverages: DataFrame, periods: DataFrame,
                     rows: DataFrame | None = None) -> DataFrame:
    """Unearned premium at each period end from the latest transaction per policy and coverage.

    The vehicles of each transaction are summed first, for all period ends at once, which Spark combines
    before the shuffle: a fleet policy with very many vehicles becomes one row per transaction and coverage.
    Only those rows are compared to find the latest transaction before each period end.
    """
    rows = vehicle_rows(version_coverages(versions, coverages) if rows is None else rows)
    rows = rows.where(F.col("policy_number").isNotNull() & F.col("coverage").isNotNull())
    plist = _period_list(periods)
    ends = sorted({p["period_end"] for p in plist})
    rate = daily_rate(F.col("cov_annual_premium"), F.col("effective_date"), F.col("expiration_date")).alias("daily_rate")
    base = rows.select("policy_number", F.col("coverage").alias("code"), *group_columns(rows), "txn_number", "booked_date",
                       "txn_type", "policy_status", "expiration_date", rate)

    def value(end: str) -> Column:
        days = F.datediff(F.col("expiration_date"), F.lit(end))
        nothing = (F.col("daily_rate").isNull() | (F.col("txn_type") == CANCELLATION)
                   | (F.col("policy_status") == POLICY_CANCELLED) | (days < 0))
        return F.when(nothing, F.lit(0)).otherwise(F.round(days * F.col("daily_rate"), 2))

    per_txn = base.groupBy("policy_number", "code", *GROUP, "txn_number", "booked_date").agg(
        *[F.sum(value(n)).alias(f"u{j}") for j, n in enumerate(ends)])
    same = Window.partitionBy("policy_number", "code")
    per_txn = per_txn.select("*", *[F.max(F.when(F.col("booked_date") < F.lit(n), F.col("txn_number"))).over(same).alias(f"t{j}")
                                    for j, n in enumerate(ends)])
    fan = F.array(*[F.struct(F.lit(i).alias("pidx"), F.lit(p["period_end"]).alias("N"), F.col(f"t{j}").alias("top"), F.col(f"u{j}").alias("u"))
                    for i, p in enumerate(plist) for j in [ends.index(p["period_end"])]])
    per = per_txn.select(*GROUP, "txn_number", "booked_date", F.inline(fan))
    per = per.where((F.col("booked_date") < F.col("N")) & (F.col("txn_number") == F.col("top")))
    agg = per.groupBy("pidx", *GROUP).agg(F.sum("u").alias("u"))
    out = agg.join(_indexed_periods(periods, plist), "pidx", "inner")
    return out.select(*periods.columns, *GROUP, F.col("u").cast(MONEY).alias("unearned_prem"))


def latest_committed_before(versions: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period and policy, the latest committed version booked before the period end.

    One grouped aggregation per policy picks the latest version for every
    requested period end at once (``max_by`` with map-side combining), then
    each policy fans out to its periods.
    """
    plist = _period_list(periods)
    ends = sorted({p["period_end"] for p in plist})
    v = committed_versions(versions).withColumn("booked_date", utc_date(F.col("txn_date")))
    payload = F.struct("policy_ref", "company", "state", "product", "txn_type", "expiration_date", "txn_number", "booked_date")
    order = F.struct("booked_date", "txn_number", "policy_ref")
    latest = v.groupBy("policy_number").agg(
        *[F.max_by(payload, F.when(F.col("booked_date") < F.lit(n), order)).alias(f"l{j}") for j, n in enumerate(ends)])
    fan = F.array(*[F.struct(F.lit(i).alias("pidx"), F.col(f"l{ends.index(p['period_end'])}").alias("v"))
                    for i, p in enumerate(plist)])
    per = latest.select("policy_number", F.inline(fan)).where(F.col("v").isNotNull())
    per = per.join(_indexed_periods(periods, plist), "pidx", "inner")
    return per.select(*periods.columns, "policy_number", "v.*")


def inforce(versions: DataFrame, coverages: DataFrame, periods: DataFrame) -> DataFrame:
    """In-force annual premium and policy count at each period end."""
    latest = latest_committed_before(versions, periods)
    live = latest.where((F.col("txn_type") != CANCELLATION) & (F.col("expiration_date") >= F.col("period_end")))
    live = live.select(*periods.columns, "policy_ref", "policy_number", "company", "state", "product")
    c = distinct_coverages(coverages).select("policy_ref", "coverage", F.col("annual_premium").alias("cov_annual_premium"))
    rows = live.join(c, "policy_ref", "inner")
    out = (rows.groupBy(*periods.columns, *group_columns(rows))
           .agg(F.sum("cov_annual_premium").alias("p"), F.count_distinct("policy_number").alias("n")))
    return out.select(*periods.columns, *GROUP, F.col("p").cast(MONEY).alias("inforce_prem"),
                      F.col("n").cast("bigint").alias("inforce_policies"))


# ---------------------------------------------------------------- jobs

def _monthly(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("period_start", "month").drop("period_end")


def written_premium_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Gross, cancelled and net written premium per booking month and group."""
    t = Tables(spark, folder)
    return _monthly(written_premium(t.policy_versions, t.coverage_premiums))


def commission_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Agent commission on written premium per booking month and group."""
    t = Tables(spark, folder)
    return _monthly(commission(t.policy_versions, t.coverage_premiums))


def coverage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Validity interval and daily rate of every vehicle coverage on every committed version."""
    t = Tables(spark, folder)
    return coverage_segments_table(t.policy_versions, t.coverage_premiums)


def earned_premium_by_month(spark: SparkSession, folder: str, first_month: str = DEFAULT_FIRST_MONTH,
                            last_month: str = DEFAULT_LAST_MONTH, rule: str = "ladder") -> DataFrame:
    """Earned premium per month and group (``rule``: "ladder" or the additive "overlap")."""
    t = Tables(spark, folder)
    return _monthly(earned_premium(t.policy_versions, t.coverage_premiums,
                                   month_periods(spark, first_month, last_month), rule=rule))


def unearned_premium_at_month_end(spark: SparkSession, folder: str, first_month: str = DEFAULT_FIRST_MONTH,
                                  last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Unearned premium at each month end and group."""
    t = Tables(spark, folder)
    return _monthly(unearned_premium(t.policy_versions, t.coverage_premiums,
                                     month_periods(spark, first_month, last_month)))


def inforce_at_month_end(spark: SparkSession, folder: str, first_month: str = DEFAULT_FIRST_MONTH,
                         last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """In-force premium and policy count at each month end and group."""
    t = Tables(spark, folder)
    return _monthly(inforce(t.policy_versions, t.coverage_premiums,
                            month_periods(spark, first_month, last_month)))


# Reference SQL (DuckDB dialect) stating what monthly written premium returns, used to test it.
WRITTEN_PREMIUM_BY_MONTH_SQL = """
WITH j AS (
  SELECT CAST(date_trunc('month', greatest(CAST(timezone('UTC', v.txn_date) AS DATE), v.txn_effective_date)) AS DATE) AS month,
         v.company, upper(trim(v.product)) AS policy_type, v.state AS policy_state,
         CASE WHEN c.coverage = 'UMBI' THEN 'UMB' WHEN c.coverage = 'UMPD' THEN 'UMP' ELSE c.coverage END AS coverage,
         coalesce(c.effective_premium, 0) AS prem, v.txn_type
  FROM policy_versions v
  JOIN (SELECT DISTINCT * FROM coverage_premiums) c ON c.policy_ref = v.policy_ref
  WHERE v.txn_status = 'Committed')
SELECT month, company, policy_type, policy_state, coverage,
       CAST(sum(CASE WHEN txn_type <> 'Cancellation' THEN prem ELSE 0 END) AS DECIMAL(18,2)) AS grosswritten,
       CAST(sum(CASE WHEN txn_type <> 'Cancellation' THEN prem ELSE 0 END) - sum(prem) AS DECIMAL(18,2)) AS cancelled,
       CAST(sum(prem) AS DECIMAL(18,2)) AS netwritten
FROM j GROUP BY 1, 2, 3, 4, 5
"""

COMMISSION_BY_MONTH_SQL = """
WITH v AS (SELECT * FROM policy_versions WHERE txn_status = 'Committed'),
rates AS (SELECT DISTINCT policy_ref, e.commission_type AS t, e.value AS val
          FROM (SELECT policy_ref, unnest(agent_commission) AS e FROM v)
          WHERE e.transaction_type = 'NEW' AND e.value > 0),
j AS (
  SELECT CAST(date_trunc('month', greatest(CAST(timezone('UTC', v.txn_date) AS DATE), v.txn_effective_date)) AS DATE) AS month,
         v.policy_ref, v.company, upper(trim(v.product)) AS policy_type, v.state AS policy_state, c.coverage AS code,
         CASE WHEN c.coverage IN ('BI', 'PD', 'UMBI', 'UMPD', 'MP', 'FFH') THEN 'LBO'
              WHEN c.coverage IN ('CMP', 'COL', 'TOW', 'RNT') THEN 'LBP' END AS cls,
         coalesce(c.effective_premium, 0) AS prem
  FROM v JOIN (SELECT DISTINCT * FROM coverage_premiums) c ON c.policy_ref = v.policy_ref)
SELECT j.month, j.company, j.policy_type, j.policy_state,
       CASE WHEN j.code = 'UMBI' THEN 'UMB' WHEN j.code = 'UMPD' THEN 'UMP' ELSE j.code END AS coverage,
       CAST(round(sum(j.prem * coalesce(r.val, 0)) * 0.01, 2) AS DECIMAL(18,2)) AS commission
FROM j LEFT JOIN rates r ON r.policy_ref = j.policy_ref AND (r.t = j.cls OR r.t = j.code)
GROUP BY 1, 2, 3, 4, 5
"""

INFORCE_AT_MONTH_END_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS s, CAST(m + INTERVAL 1 MONTH AS DATE) AS n
  FROM (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m)),
v AS (SELECT *, CAST(timezone('UTC', txn_date) AS DATE) AS d FROM policy_versions WHERE txn_status = 'Committed'),
l AS (SELECT months.s, months.n, v.*,
             row_number() OVER (PARTITION BY months.s, v.policy_number ORDER BY v.d DESC, v.txn_number DESC, v.policy_ref DESC) AS rn
      FROM months JOIN v ON v.d < months.n),
live AS (SELECT * FROM l WHERE rn = 1 AND txn_type <> 'Cancellation' AND expiration_date >= n)
SELECT live.s AS month, live.company, upper(trim(live.product)) AS policy_type, live.state AS policy_state,
       CASE WHEN c.coverage = 'UMBI' THEN 'UMB' WHEN c.coverage = 'UMPD' THEN 'UMP' ELSE c.coverage END AS coverage,
       CAST(sum(c.annual_premium) AS DECIMAL(18,2)) AS inforce_prem, count(DISTINCT live.policy_number) AS inforce_policies
FROM live JOIN (SELECT DISTINCT * FROM coverage_premiums) c ON c.policy_ref = live.policy_ref
GROUP BY 1, 2, 3, 4, 5
"""


def half_up_quotient_sql(num: str, den: str) -> str:
    """SQL for num / den of integers rounded half away from zero, exactly (no floating point)."""
    q = f"((2 * abs({num}) + abs({den})) // (2 * abs({den})))"
    return f"(CASE WHEN ({num} >= 0) = ({den} > 0) THEN {q} ELSE -{q} END)"


_RATE_SQL = ("CASE WHEN expiration_date <> effective_date THEN CAST(CAST(" +
             half_up_quotient_sql("CAST(ap * 100 AS HUGEINT) * 10000", "CAST(expiration_date - effective_date AS HUGEINT)") +
             " AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) END")

_ROWS_CTE = f"""
v AS (SELECT *, CAST(timezone('UTC', txn_date) AS DATE) AS d FROM policy_versions WHERE txn_status = 'Committed'),
j AS (SELECT v.policy_ref, v.policy_number, v.company, v.product, v.state, v.txn_type, v.txn_number, v.d,
             v.txn_effective_date, v.effective_date, v.expiration_date, v.policy_status,
             c.unit_id, c.coverage, c.annual_premium AS ap, c.effective_premium AS ep
      FROM v JOIN (SELECT DISTINCT * FROM coverage_premiums) c ON c.policy_ref = v.policy_ref
      WHERE c.unit_id IS NOT NULL),
jr AS (SELECT *, {_RATE_SQL} AS rate FROM j)
"""

_MONTHS_2025_CTE = """
months AS (
  SELECT CAST(m AS DATE) AS s, CAST(m + INTERVAL 1 MONTH AS DATE) AS n
  FROM (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m))
"""

_GROUP_SQL = """company, upper(trim(product)) AS policy_type, state AS policy_state,
       CASE WHEN coverage = 'UMBI' THEN 'UMB' WHEN coverage = 'UMPD' THEN 'UMP' ELSE coverage END AS coverage"""

COVERAGE_SEGMENTS_SQL = f"""
WITH {_ROWS_CTE}
SELECT policy_ref, unit_id, coverage, policy_number, txn_type, policy_status, d AS booked_date,
       txn_effective_date AS seg_start,
       coalesce(lead(txn_effective_date) OVER (PARTITION BY policy_number, unit_id, coverage
                                               ORDER BY txn_number, policy_ref, ap, ep), expiration_date) AS seg_end,
       CAST(ap AS DECIMAL(18,2)) AS annual_premium, rate AS daily_rate
FROM jr
"""

EARNED_PREMIUM_BY_MONTH_SQL = f"""
WITH {_ROWS_CTE}, {_MONTHS_2025_CTE},
r AS (SELECT months.s, months.n, jr.*, jr.txn_effective_date AS e,
             coalesce(lead(jr.txn_effective_date) OVER (PARTITION BY months.n, jr.policy_number, jr.unit_id, jr.coverage
                                                        ORDER BY jr.txn_number, jr.policy_ref, jr.ap, jr.ep),
                      jr.expiration_date) AS x
      FROM months JOIN jr ON jr.d < months.n),
dd AS (SELECT *, CASE WHEN txn_type = 'Cancellation' THEN 0
                      WHEN e < d AND x <= d AND s <= d AND d <= n THEN x - e
                      WHEN e < d AND x <= d AND d < s THEN 0
                      WHEN e < d AND x > d AND s <= x AND x <= n THEN x - e
                      WHEN e < d AND e < s AND d < s AND x >= n THEN n - e
                      WHEN e >= d THEN least(x, n) - greatest(e, s)
                      ELSE n - e END AS days FROM r)
SELECT s AS month, {_GROUP_SQL},
       CAST(sum(CASE WHEN days < 0 OR rate IS NULL OR policy_status = 'Policy Cancelled' THEN 0
                     ELSE round(days * rate, 2) END) AS DECIMAL(18,2)) AS earned_prem
FROM dd GROUP BY 1, 2, 3, 4, 5
"""

UNEARNED_PREMIUM_AT_MONTH_END_SQL = f"""
WITH {_ROWS_CTE}, {_MONTHS_2025_CTE},
r AS (SELECT months.s, months.n, jr.*,
             max(jr.txn_number) OVER (PARTITION BY months.n, jr.policy_number, jr.coverage) AS top
      FROM months JOIN jr ON jr.d < months.n)
SELECT s AS month, {_GROUP_SQL},
       CAST(sum(CASE WHEN expiration_date - n < 0 OR rate IS NULL OR txn_type = 'Cancellation'
                          OR policy_status = 'Policy Cancelled' THEN 0
                     ELSE round((expiration_date - n) * rate, 2) END) AS DECIMAL(18,2)) AS unearned_prem
FROM r WHERE txn_number = top GROUP BY 1, 2, 3, 4, 5
"""
