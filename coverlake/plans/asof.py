"""As-of premium for commercial and personal auto policies.

Each policy is represented by its latest committed version effective before
the as-of date.  Written premium is that version's annual premium; earned
and unearned premium are its pro-rata shares by elapsed days of the term.
Commercial auto premium is split into coverage groups, active vehicles are
prorated over the exposed part of the term, and agency commission uses the
renewal or new-business rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlake.functions.text import base_number, is_renewal_number, money_text, policy_type
from coverlake.operators.relational import code_lookup, latest_per_key, ordered_string_agg
from coverlake.session import materialize
from coverlake.sources.tables import Tables

MONEY = "decimal(18,2)"
DEFAULT_AS_OF = "2025-09-30"

# Commercial auto coverage groups and their coverages (names match exactly).
COVERAGE_GROUPS = {
    "al": ["AutoLiability", "HiredAuto", "NonOwnedAuto", "MedicalPayments", "UM-UIM"],
    "pd": ["Collision", "Comp", "HiredPD"],
    "gl": ["GeneralLiability", "WarehouseGL"],
    "im": ["Cargo"],
    "pip": ["PIP"],
}
ACTIVE_VEHICLE_STATUSES = ["Active", "Valid"]


def latest_effective_version(versions: DataFrame, as_of: str, *columns: str) -> DataFrame:
    """Per policy, the committed version with the highest txn_number effective before ``as_of``.

    Besides policy_number, txn_number and policy_ref the named ``columns`` are read, or all that aren't nested.
    """
    names = columns or [f.name for f in versions.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.StructType))]
    v = (versions.where((F.col("txn_status") == "Committed") & (F.col("txn_effective_date") < F.lit(as_of).cast("date")))
         .select(*dict.fromkeys(["policy_number", "txn_number", "policy_ref", *names])))
    return latest_per_key(v, ["policy_number"], [F.col("txn_number"), F.col("policy_ref")], unique=True)


def commercial_versions(versions: DataFrame, as_of: str, *columns: str) -> DataFrame:
    """``latest_effective_version`` of commercial auto policies."""
    return latest_effective_version(versions, as_of, *columns, *(["product"] if columns else [])).where(policy_type("product") == "CA")


def prorate(written: Column, start: Column, end: Column, as_of: Column,
            clamp: bool = False) -> tuple[Column, Column, Column, Column]:
    """(term_days, earned_days, earned, unearned) of ``written`` by elapsed days.

    Earned days run from the term start to the earlier of as-of and expiry;
    they are not floored at zero unless ``clamp``, which also caps them at
    the term.
    """
    term_days = F.datediff(end, start)
    earned_days = F.datediff(F.least(as_of, end), start)
    if clamp:
        earned_days = F.least(F.greatest(earned_days, F.lit(0)), F.greatest(term_days, F.lit(0)))
    earned = F.when(term_days != 0, F.round(written * earned_days / term_days, 2)).cast(MONEY)
    unearned = F.when(term_days != 0, (written - earned)).cast(MONEY)
    return term_days, earned_days, earned, unearned


def prorated_premium(versions: DataFrame, as_of: str, clamp: bool = False) -> DataFrame:
    v = latest_effective_version(versions, as_of, "effective_date", "expiration_date", "annual_premium")
    term_days, earned_days, earned, unearned = prorate(F.col("annual_premium"), F.col("effective_date"),
                                                       F.col("expiration_date"), F.lit(as_of).cast("date"), clamp)
    return v.select("policy_number", "policy_ref", "effective_date", "expiration_date",
                    F.col("annual_premium").cast(MONEY).alias("written"),
                    term_days.cast("int").alias("term_days"), earned_days.cast("int").alias("earned_days"),
                    earned.alias("earned"), unearned.alias("unearned"))


def prorated_premium_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, clamp: bool = False) -> DataFrame:
    """Written, earned and unearned premium per policy as of a date."""
    return prorated_premium(Tables(spark, folder).policy_versions, as_of, clamp)


def group_premium(versions: DataFrame, coverages: DataFrame, as_of: str, latest: DataFrame | None = None) -> DataFrame:
    """Annual premium of each commercial version split into coverage groups.

    ``latest`` may pass ``commercial_versions(versions, as_of)`` computed once.
    """
    v = (commercial_versions(versions, as_of, "policy_ref") if latest is None else latest).select("policy_number", "policy_ref")
    c = coverages.dropDuplicates().select("policy_ref", "coverage", "annual_premium")
    sums = [F.sum(F.when(F.col("coverage").isin(names), F.col("annual_premium")).otherwise(0)).alias(g)
            for g, names in COVERAGE_GROUPS.items()]
    per_ref = c.groupBy("policy_ref").agg(*sums)
    out = v.join(per_ref, "policy_ref", "left")
    groups = [F.coalesce(F.col(g), F.lit(0)).cast(MONEY).alias(g) for g in COVERAGE_GROUPS]
    out = out.select("policy_number", "policy_ref", *groups)
    total = sum((F.col(g) for g in COVERAGE_GROUPS), F.lit(0))
    return out.withColumn("total", total.cast(MONEY))


def coverage_group_premium(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Commercial auto annual premium split into AL, PD, GL, IM and PIP as of a date."""
    t = Tables(spark, folder)
    return group_premium(t.policy_versions, t.coverage_premiums, as_of)


def active_units(versions: DataFrame, coverages: DataFrame, as_of: str, latest: DataFrame | None = None) -> DataFrame:
    """Active vehicles of each commercial version and their exposure-weighted share of the term."""
    asof = F.lit(as_of).cast("date")
    v = (commercial_versions(versions, as_of, "txn_type", "txn_effective_date", "effective_date", "expiration_date", "effective_premium")
         if latest is None else latest)
    units = (coverages.where(F.col("vehicle_status").isin(ACTIVE_VEHICLE_STATUSES) & F.col("unit_id").isNotNull())
             .groupBy("policy_ref").agg(F.count_distinct("unit_id").alias("units")))
    cancels = (versions.where((F.col("txn_status") == "Committed") & (F.col("txn_type") == "Cancellation")
                              & (F.col("txn_effective_date") < asof))
               .groupBy("policy_number").agg(F.max("txn_effective_date").alias("cancel_date")))
    out = v.join(units, "policy_ref", "left").join(cancels, "policy_number", "left")
    start = F.when((F.col("txn_type") == "Endorsement") & (F.col("effective_premium") != 0),
                   F.col("txn_effective_date")).otherwise(F.col("effective_date"))
    end = F.coalesce(F.col("cancel_date"), F.least(asof, F.col("expiration_date")))
    n = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    term = F.datediff("expiration_date", "effective_date")
    out = out.select("policy_number", n.alias("units"), start.alias("start_date"), end.alias("end_date"), term.alias("term"),
                     "effective_date", "expiration_date")
    share = F.when(F.col("term") != 0,
                   F.round(F.col("units").cast("decimal(20,0)") * F.datediff("end_date", "start_date") / F.col("term"), 4))
    return out.select("policy_number", "units", "start_date", "end_date", share.cast("decimal(18,4)").alias("prorated_units"))


def prorated_active_units(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Active vehicle count and prorated units of each commercial auto policy as of a date."""
    t = Tables(spark, folder)
    return active_units(t.policy_versions, t.coverage_premiums, as_of)


def agency_commission(versions: DataFrame, as_of: str, latest: DataFrame | None = None) -> DataFrame:
    v = (latest_effective_version(versions, as_of, "annual_premium", "renewal_rate", "new_business_rate")
         if latest is None else latest)
    renewal = is_renewal_number("policy_number")
    rate = F.when(renewal, F.col("renewal_rate")).otherwise(F.col("new_business_rate")).cast("decimal(9,4)")
    amount = F.round(F.col("annual_premium") * rate / 100, 2).cast(MONEY)
    out = v.select("policy_number", renewal.alias("is_renewal"), F.col("annual_premium").cast(MONEY).alias("annual_premium"),
                   rate.alias("rate"), amount.alias("commission"))
    text = F.when(F.col("commission").isNull() | (F.col("commission") == 0), F.lit("")).otherwise(money_text("commission"))
    return out.withColumn("commission_text", text)


def agency_commission_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Agency commission per policy as of a date, renewal or new-business rate."""
    return agency_commission(Tables(spark, folder).policy_versions, as_of)


def billing_plan(terms: DataFrame, codes: DataFrame) -> DataFrame:
    """Settlement Deduction, else Direct Bill, else blank, from the pay plans of a policy's terms."""
    plans = code_lookup(codes, "PAY_PLAN")
    t = terms.join(plans, terms["pay_plan"].cast("string") == plans["code"], "left")
    d = F.col("description")
    settlement = F.bool_or(F.coalesce(d == "Settlement Deduction", F.lit(False)))
    direct = F.bool_or(F.coalesce(d.isin("Monthly", "Weekly") | d.contains("Direct Bill"), F.lit(False)))
    out = t.groupBy("policy_num").agg(settlement.alias("s"), direct.alias("d"), F.count(F.lit(1)).alias("terms"))
    label = F.when(F.col("s"), F.lit("Settlement Deduction")).when(F.col("d"), F.lit("Direct Bill")).otherwise(F.lit(""))
    return out.select("policy_num", label.alias("billing_plan"), "terms")


def billing_plan_label(spark: SparkSession, folder: str) -> DataFrame:
    """Billing plan label of each billed policy."""
    t = Tables(spark, folder)
    return billing_plan(t.billing_terms, t.code_values)


def provider_lists(providers: DataFrame) -> DataFrame:
    """Logistics providers of each version as one list, ordered by name; ``Other`` gives way to its free text."""
    other = F.trim("other_name")
    label = F.when((F.lower(F.trim("name")) == "other") & (other != ""), other).otherwise(F.col("name"))
    return ordered_string_agg(providers.where("name IS NOT NULL"), ["policy_ref"], label, "name", name="providers",
                              extra=[F.count(F.lit(1)).alias("provider_count")])


def logistics_providers(versions: DataFrame, providers: DataFrame, as_of: str) -> DataFrame:
    """Each commercial auto policy's providers as of a date; policies without any are kept."""
    v = commercial_versions(versions, as_of, "product").select("policy_number", "policy_ref")
    return (v.join(provider_lists(providers), "policy_ref", "left")
            .select("policy_number", "policy_ref", "providers", F.coalesce("provider_count", F.lit(0)).alias("provider_count")))


def logistics_providers_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The logistics providers that each commercial auto policy hauls for as of a date."""
    t = Tables(spark, folder)
    return logistics_providers(t.policy_versions, t.policy_providers, as_of)


def earned_unearned(versions: DataFrame, coverages: DataFrame, terms: DataFrame, codes: DataFrame,
                    providers: DataFrame, as_of: str) -> DataFrame:
    """One row per commercial auto policy: written, earned and unearned premium in total and by
    coverage group, billing plan, logistics providers, insured location, prorated units and agency commission."""
    asof = F.lit(as_of).cast("date")
    located = versions.withColumns({"city": F.col("insured.city"), "insured_state": F.col("insured.state")})
    v = materialize(versions.sparkSession, commercial_versions(located, as_of))
    groups = group_premium(versions, coverages, as_of, v).drop("policy_number")
    units = active_units(versions, coverages, as_of, v).select("policy_number", "prorated_units", "end_date")
    commission = agency_commission(versions, as_of, v).select("policy_number", "rate", "commission", "commission_text")
    plan = billing_plan(terms, codes).select(F.col("policy_num").alias("base_number"), "billing_plan")
    cancels = (versions.where((F.col("txn_status") == "Committed") & (F.col("txn_type") == "Cancellation")
                              & (F.col("txn_effective_date") < asof))
               .groupBy("policy_number").agg(F.max("txn_effective_date").alias("cancellation_date")))
    out = (v.select("policy_number", "policy_ref", "effective_date", "expiration_date", "annual_premium",
                    "city", F.col("insured_state").alias("state"),
                    base_number("policy_number").alias("base_number"))
           .join(groups, "policy_ref", "left").join(units, "policy_number", "left")
           .join(commission, "policy_number", "left").join(plan, "base_number", "left")
           .join(cancels, "policy_number", "left").join(provider_lists(providers).drop("provider_count"), "policy_ref", "left"))
    term_days, earned_days, _, _ = prorate(F.lit(0), F.col("effective_date"), F.col("expiration_date"), asof)
    cols = [F.col("policy_number"), F.coalesce(F.col("billing_plan"), F.lit("")).alias("billing_plan"), "providers",
            "effective_date", "expiration_date", "cancellation_date",
            F.concat_ws(" - ", F.year("effective_date").cast("string"), F.year("expiration_date").cast("string")).alias("term_group"),
            "city", "state", "prorated_units", F.col("rate").alias("commission_rate"),
            # The rate as a fraction cut to two decimals, as text; blank when there is no rate.
            F.coalesce((F.col("rate") / 100).cast("decimal(18,2)").cast("string"), F.lit("")).alias("commission_rate_text"),
            "commission", "commission_text",
            earned_days.cast("int").alias("earned_days"), term_days.cast("int").alias("term_days")]
    amounts = {"total": F.col("annual_premium"), **{g: F.coalesce(F.col(g), F.lit(0)) for g in COVERAGE_GROUPS}}
    for name, written in amounts.items():
        _, _, earned, unearned = prorate(written, F.col("effective_date"), F.col("expiration_date"), asof)
        cols += [written.cast(MONEY).alias(f"written_{name}"), earned.alias(f"earned_{name}"),
                 unearned.alias(f"unearned_{name}")]
    return out.select(*cols)


def earned_unearned_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per commercial auto policy as of a date: written, earned and unearned by coverage group, with
    plan, providers, location, units and commission."""
    t = Tables(spark, folder)
    return earned_unearned(t.policy_versions, t.coverage_premiums, t.billing_terms, t.code_values, t.policy_providers, as_of)


# Reference SQL (DuckDB dialect) stating what the billing plan label returns, used to test it.
BILLING_PLAN_LABEL_SQL = """
SELECT t.policy_num,
       CASE WHEN bool_or(coalesce(c.description = 'Settlement Deduction', false)) THEN 'Settlement Deduction'
            WHEN bool_or(coalesce(c.description IN ('Monthly', 'Weekly') OR contains(c.description, 'Direct Bill'), false))
            THEN 'Direct Bill'
            ELSE '' END AS billing_plan,
       count(*) AS terms
FROM billing_terms t
LEFT JOIN (SELECT code, max(description) AS description FROM code_values WHERE code_type = 'PAY_PLAN' GROUP BY code) c
       ON c.code = CAST(t.pay_plan AS VARCHAR)
GROUP BY t.policy_num
"""

COVERAGE_GROUP_PREMIUM_SQL = """
WITH k AS (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY txn_number DESC, policy_ref DESC) AS rn
           FROM policy_versions WHERE txn_status = 'Committed' AND txn_effective_date < DATE '2025-09-30'),
v AS (SELECT policy_number, policy_ref FROM k WHERE rn = 1 AND upper(trim(product)) = 'CA'),
c AS (SELECT policy_ref,
        sum(CASE WHEN coverage IN ('AutoLiability', 'HiredAuto', 'NonOwnedAuto', 'MedicalPayments', 'UM-UIM') THEN annual_premium ELSE 0 END) AS al,
        sum(CASE WHEN coverage IN ('Collision', 'Comp', 'HiredPD') THEN annual_premium ELSE 0 END) AS pd,
        sum(CASE WHEN coverage IN ('GeneralLiability', 'WarehouseGL') THEN annual_premium ELSE 0 END) AS gl,
        sum(CASE WHEN coverage IN ('Cargo') THEN annual_premium ELSE 0 END) AS im,
        sum(CASE WHEN coverage IN ('PIP') THEN annual_premium ELSE 0 END) AS pip
      FROM (SELECT DISTINCT * FROM coverage_premiums) GROUP BY policy_ref)
SELECT v.policy_number, v.policy_ref,
       CAST(coalesce(c.al, 0) AS DECIMAL(18,2)) AS al, CAST(coalesce(c.pd, 0) AS DECIMAL(18,2)) AS pd,
       CAST(coalesce(c.gl, 0) AS DECIMAL(18,2)) AS gl, CAST(coalesce(c.im, 0) AS DECIMAL(18,2)) AS im,
       CAST(coalesce(c.pip, 0) AS DECIMAL(18,2)) AS pip,
       CAST(coalesce(c.al, 0) + coalesce(c.pd, 0) + coalesce(c.gl, 0) + coalesce(c.im, 0) + coalesce(c.pip, 0) AS DECIMAL(18,2)) AS total
FROM v LEFT JOIN c ON c.policy_ref = v.policy_ref
"""


def _prorated_sql() -> str:
    from coverlake.plans.premium import half_up_quotient_sql
    q = half_up_quotient_sql("cents * earned_days", "CAST(term_days AS HUGEINT)")
    return f"""
WITH k AS (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY txn_number DESC, policy_ref DESC) AS rn
           FROM policy_versions WHERE txn_status = 'Committed' AND txn_effective_date < DATE '2025-09-30'),
x AS (SELECT *, CAST(expiration_date - effective_date AS INTEGER) AS term_days,
             CAST(least(DATE '2025-09-30', expiration_date) - effective_date AS INTEGER) AS earned_days,
             CAST(annual_premium * 100 AS HUGEINT) AS cents
      FROM k WHERE rn = 1)
SELECT policy_number, policy_ref, effective_date, expiration_date, CAST(annual_premium AS DECIMAL(18,2)) AS written,
       term_days, earned_days,
       CASE WHEN term_days <> 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS earned,
       CASE WHEN term_days <> 0 THEN CAST(annual_premium - CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS unearned
FROM x
"""


# Reference SQL (DuckDB dialect) stating what pro-rata premium as of 2025-09-30 returns, used to test it.
PRORATED_PREMIUM_AS_OF_SQL = _prorated_sql()


_LATEST_EFFECTIVE_CTE = """
k AS (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY txn_number DESC, policy_ref DESC) AS rn
      FROM policy_versions WHERE txn_status = 'Committed' AND txn_effective_date < DATE '2025-09-30')
"""

AGENCY_COMMISSION_AS_OF_SQL = f"""
WITH {_LATEST_EFFECTIVE_CTE},
x AS (SELECT policy_number, regexp_matches(policy_number, '-[0-9]+$') AS is_renewal,
             CAST(annual_premium AS DECIMAL(18,2)) AS annual_premium,
             CAST(CASE WHEN regexp_matches(policy_number, '-[0-9]+$') THEN renewal_rate ELSE new_business_rate END AS DECIMAL(9,4)) AS rate
      FROM k WHERE rn = 1),
y AS (SELECT *, CAST(round(annual_premium * rate * 0.01, 2) AS DECIMAL(18,2)) AS commission FROM x)
SELECT policy_number, is_renewal, annual_premium, rate, commission,
       CASE WHEN commission IS NULL OR commission = 0 THEN ''
            WHEN commission < 0 THEN '-$' || format('{{:,.2f}}', abs(commission))
            ELSE '$' || format('{{:,.2f}}', commission) END AS commission_text
FROM y
"""


def _units_sql() -> str:
    from coverlake.plans.premium import half_up_quotient_sql
    q = half_up_quotient_sql("CAST(units AS HUGEINT) * (end_date - start_date) * 10000", "term")
    return f"""
WITH {_LATEST_EFFECTIVE_CTE},
v AS (SELECT * FROM k WHERE rn = 1 AND upper(trim(product)) = 'CA'),
u AS (SELECT policy_ref, count(DISTINCT unit_id) AS units FROM coverage_premiums
      WHERE vehicle_status IN ('Active', 'Valid') AND unit_id IS NOT NULL GROUP BY policy_ref),
cx AS (SELECT policy_number, max(txn_effective_date) AS cancel_date FROM policy_versions
       WHERE txn_status = 'Committed' AND txn_type = 'Cancellation' AND txn_effective_date < DATE '2025-09-30'
       GROUP BY policy_number),
x AS (SELECT v.policy_number, coalesce(u.units, 0) AS units,
             CASE WHEN v.txn_type = 'Endorsement' AND v.effective_premium <> 0 THEN v.txn_effective_date
                  ELSE v.effective_date END AS start_date,
             coalesce(cx.cancel_date, least(DATE '2025-09-30', v.expiration_date)) AS end_date,
             CAST(v.expiration_date - v.effective_date AS HUGEINT) AS term
      FROM v LEFT JOIN u ON u.policy_ref = v.policy_ref LEFT JOIN cx ON cx.policy_number = v.policy_number)
SELECT policy_number, units, start_date, end_date,
       CASE WHEN term <> 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS prorated_units
FROM x
"""


# Reference SQL (DuckDB dialect) stating what prorated active units as of 2025-09-30 return, used to test them.
PRORATED_ACTIVE_UNITS_SQL = _units_sql()


# Reference SQL (DuckDB dialect) stating the providers of each policy as of 2025-09-30, used to test it.
LOGISTICS_PROVIDERS_AS_OF_SQL = """
WITH latest AS (
  SELECT policy_number, policy_ref, product FROM policy_versions
  WHERE txn_status = 'Committed' AND txn_effective_date < DATE '2025-09-30'
  QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY txn_number DESC, policy_ref DESC) = 1),
labels AS (
  SELECT policy_ref, name, CASE WHEN lower(trim(name)) = 'other' AND trim(other_name) <> '' THEN trim(other_name) ELSE name END AS label
  FROM policy_providers WHERE name IS NOT NULL)
SELECT v.policy_number, v.policy_ref, string_agg(label, ', ' ORDER BY name, label) AS providers, count(label) AS provider_count
FROM latest v LEFT JOIN labels USING (policy_ref) WHERE upper(trim(v.product)) = 'CA' GROUP BY ALL
"""
