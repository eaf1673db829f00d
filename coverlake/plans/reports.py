"""Operational reports over the policy versions and billing tables.

Active-policy decisions, catastrophe exposure, the daily transaction feed,
e-signature and cancellation contact lists, lifecycle milestones,
commission and billing-account reports.  The clock (``as_of``) is always a
parameter; nothing reads the current date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.text import (base_number, concat_null_as_empty, insured_full_name, policy_prefix,
                                      policy_state, policy_type, proper_case, renewal_term, split_street)
from coverlake.operators.relational import code_lookup, latest_per_key
from coverlake.sources.tables import Tables

MONEY = "decimal(18,2)"

# Current-document statuses that do not make a policy active.
INACTIVE_STATUSES = [
    "Policy Cancelled", "Renewed", "Expired", "Renewal-Offered", "Policy In Force-Renewal",
    "Application", "Rescind Request Pending Approval", "Reinstate Initiated",
    "Reinstatement Request Pending Approval", "Reinstatement Request Rejected", "Reinstatement Request On Hold",
    "Reinstatement Signature Pending", "Reinstatement Signature Completed",
    "Reinstatement Initiated - Payment Pending", "Reinstatement Initiated - Payment Received",
    "Renewal Expired", "Renewal Offered - Payment Pending", "Renewal Offered - Pending Approval",
    "Renewal-Offered Expired", "Renewal-Offered Initiated",
]
# Version statuses dropped from catastrophe exposure before ranking.
EXPOSURE_DROPPED_STATUSES = ["Policy Cancelled", "Renewed", "Expired", "Renewal-Offered", "Policy In Force-Renewal"]
EXPOSURE_COVERAGES = ["CMP", "COL", "Comp", "Collision"]
ACTIVE_VEHICLE_STATUSES = ["Active", "Valid"]
# Lifecycle milestones: output column and the status that marks it.
MILESTONES = [
    ("quote_indication", "Quote Indication"), ("submission", "Submission"), ("quote_offered", "Quote Offered"),
    ("bind_request", "Bind Request Awaiting UW Review"), ("application_approved", "Application Approved"),
    ("submission_declined", "Submission Declined"), ("quote_expired", "Quote Expired"),
    ("policy_in_force", "Policy In Force"), ("endorsement_initiated", "Endorsement Initiated"),
    ("endorsement_in_force", "Policy In Force-Endorsed"), ("cancellation_initiated", "Cancellation Initiated"),
    ("reinstated", "Policy In Force-ReInstated"),
]
# Statuses on the pending-cancellation call list.
CALL_LIST_STATUSES = ["Active Policy", "Pending Cancellation", "Pending Cancellation-Signed Application",
                      "Cancellation Signature Pending", "Policy Cancelled"]
CANCELLED_EXPORT_STATUSES = ["Policy Cancelled", "Policy Cancelled - Signature Pending"]


# ---------------------------------------------------------------- active policies and as-of versions

def active_policy_numbers(versions: DataFrame) -> DataFrame:
    """Policies with a current row outside the inactive list and no cancelled current row."""
    cur = versions.where(F.col("is_current"))
    status = F.col("policy_status")
    outside = status.isNull() | ~status.isin(INACTIVE_STATUSES)
    agg = cur.groupBy("policy_number").agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.bool_or(outside).alias("any_active"),
        F.bool_or(F.coalesce(status == "Policy Cancelled", F.lit(False))).alias("any_cancelled"),
        F.bool_or(F.coalesce(F.col("is_non_owner"), F.lit(False))).alias("non_owner"))
    return (agg.where(F.col("any_active") & ~F.col("any_cancelled"))
            .select("policy_number", F.col("current_rows").cast("bigint"), "non_owner"))


def active_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Active policies decided from their current-state documents."""
    return active_policy_numbers(Tables(spark, folder).policy_versions)


def latest_version_before(versions: DataFrame, cutoff: str) -> DataFrame:
    v = versions.where((F.col("txn_status") == "Committed") & (F.col("txn_date") < F.lit(cutoff).cast("timestamp")))
    latest = latest_per_key(v.select("policy_number", "policy_ref", "txn_number", "txn_type", "txn_date", "annual_premium", "expiration_date"),
                            ["policy_number"], [F.col("txn_date"), F.col("txn_number"), F.col("policy_ref")])
    in_force = (F.col("txn_type") != "Cancellation") & (F.col("expiration_date") >= F.to_date(F.lit(cutoff).cast("timestamp")))
    return latest.select("policy_number", "policy_ref", "txn_number", "txn_type", "txn_date",
                         F.col("annual_premium").cast(MONEY), "expiration_date", in_force.alias("in_force"))


def latest_version_as_of(spark: SparkSession, folder: str, cutoff: str = "2025-10-01 00:00:00") -> DataFrame:
    """Latest committed version of every policy booked before a cut-off, and whether it is in force."""
    return latest_version_before(Tables(spark, folder).policy_versions, cutoff)


def agency_listing(versions: DataFrame, as_of: str) -> DataFrame:
    active = active_policy_numbers(versions).select("policy_number")
    cur = (versions.where(F.col("is_current") & (F.col("effective_date") <= F.lit(as_of).cast("date")))
           .join(active, "policy_number", "left_semi"))
    cur = cur.select("policy_number", "policy_ref", "policy_status", "effective_date", "expiration_date", "annual_premium",
                     "agency_code", "agency_name", "agent_code", "agent_name", "insured")
    kept = latest_per_key(cur, ["policy_number"], [F.col("effective_date"), F.col("policy_ref")])
    first_digit = F.regexp_instr(F.col("policy_number"), F.lit("[0-9]"))
    prefix = F.when(first_digit > 0, F.substring("policy_number", 1, first_digit - 1)).otherwise(F.col("policy_number"))
    serial = F.when(first_digit > 0, F.substr(F.col("policy_number"), first_digit)).otherwise(F.lit(""))
    _, number, name = split_street(F.col("insured.street"))
    return kept.select("policy_number", prefix.alias("prefix"), serial.alias("serial"), "policy_status",
                       "effective_date", "expiration_date", F.col("annual_premium").cast(MONEY),
                       "agency_code", "agency_name", "agent_code", "agent_name",
                       F.col("insured.first_name").alias("first_name"), F.col("insured.last_name").alias("last_name"),
                       number.alias("street_number"), name.alias("street_name"),
                       F.col("insured.city").alias("city"), F.col("insured.state").alias("state"),
                       F.col("insured.postal_code").alias("postal_code"))


def active_policies_by_agency(spark: SparkSession, folder: str, as_of: str = "2026-06-30") -> DataFrame:
    """Active policies with agency, agent, premium and parsed insured address."""
    return agency_listing(Tables(spark, folder).policy_versions, as_of)


# ---------------------------------------------------------------- catastrophe exposure

def _deductible(c: Column) -> Column:
    return F.when(c == "NoCov", F.lit(0)).otherwise(c.try_cast("int")).cast("int")


def exposure_rows(versions: DataFrame, coverages: DataFrame, as_of: str, status_filter: bool = True,
                  active_only: bool = True, keep_zero: bool = False) -> DataFrame:
    """Vehicle coverage rows of each policy's latest exposure version as of a date."""
    v = versions.where(((F.col("txn_status") == "Committed")
                        | ((F.col("txn_status") == "Voided") & F.col("txn_type").isin("Cancellation", "Reinstate")))
                       & (F.length("policy_number") >= 13)
                       & (F.col("txn_effective_date") <= F.lit(as_of).cast("date")))
    if status_filter:
        v = v.where(~F.col("policy_status").isin(EXPOSURE_DROPPED_STATUSES))
    v = latest_per_key(v.select("policy_number", "policy_ref", "txn_effective_date", "is_non_owner", "agency_code"),
                       ["policy_number"], [F.col("txn_effective_date"), F.col("policy_ref")], unique=True)
    v = v.where(~F.coalesce(F.col("is_non_owner"), F.lit(False)))
    if active_only:
        v = v.join(active_policy_numbers(versions).select("policy_number"), "policy_number", "left_semi")
    c = coverages.dropDuplicates().where(
        F.col("unit_id").isNotNull() & F.col("coverage").isin(EXPOSURE_COVERAGES)
        & F.col("vehicle_status").isin(ACTIVE_VEHICLE_STATUSES) & ~F.col("is_deleted").isin("1", "True")
        & (F.coalesce(F.col("otc_deductible"), F.lit("")) != "NoCov"))
    if not keep_zero:
        c = c.where(F.col("annual_premium") != 0)
    rows = v.select("policy_number", "policy_ref", "agency_code").join(c, "policy_ref", "inner")
    return rows.select("policy_number", "unit_id", "coverage", "policy_ref", "agency_code",
                       F.col("annual_premium").cast(MONEY), "model_year",
                       _deductible(F.col("coll_deductible")).alias("coll_deductible"),
                       _deductible(F.col("otc_deductible")).alias("otc_deductible"),
                       "symbol_otc", "symbol_coll", "garage_street", "garage_city", "garage_county", "garage_postal")


def cat_exposure(spark: SparkSession, folder: str, as_of: str = "2025-09-30") -> DataFrame:
    """Comprehensive and collision exposure per vehicle coverage of active policies."""
    t = Tables(spark, folder)
    return exposure_rows(t.policy_versions, t.coverage_premiums, as_of)


def per_vehicle(rows: DataFrame) -> DataFrame:
    """Exposure rolled up per vehicle: summed premium, largest deductibles, COMP+COLL label."""
    agg = rows.groupBy("policy_number", "unit_id").agg(
        F.count_distinct("coverage").alias("n"), F.max("coverage").alias("only"),
        F.sum("annual_premium").cast(MONEY).alias("premium"),
        F.max("coll_deductible").alias("coll_deductible"), F.max("otc_deductible").alias("otc_deductible"),
        F.max("model_year").alias("model_year"), F.max("garage_street").alias("garage_street"),
        F.max("garage_city").alias("garage_city"), F.max("garage_county").alias("garage_county"),
        F.max("garage_postal").alias("garage_postal"))
    label = F.when(F.col("n") > 1, F.lit("COMP+COLL")).otherwise(F.col("only"))
    return agg.select("policy_number", "unit_id", label.alias("coverage_label"), "premium", "coll_deductible",
                      "otc_deductible", "model_year", "garage_street", "garage_city", "garage_county", "garage_postal")


def cat_exposure_by_vehicle(spark: SparkSession, folder: str, as_of: str = "2025-09-30") -> DataFrame:
    """Catastrophe exposure rolled up per vehicle."""
    t = Tables(spark, folder)
    return per_vehicle(exposure_rows(t.policy_versions, t.coverage_premiums, as_of, status_filter=False))


def lapses(versions: DataFrame, cutoff: str, as_of: str) -> DataFrame:
    """Policies cancelled or expired after ``cutoff`` and by ``as_of``."""
    lo, hi = F.lit(cutoff).cast("date"), F.lit(as_of).cast("date")
    v = versions.where((F.col("txn_status") == "Committed") & (F.col("txn_effective_date") <= hi))
    v = latest_per_key(v.select("policy_number", "policy_ref", "txn_type", "txn_effective_date", "expiration_date"),
                       ["policy_number"], [F.col("txn_effective_date"), F.col("policy_ref")])
    cancelled = (F.col("txn_type") == "Cancellation") & (F.col("txn_effective_date") > lo) & (F.col("txn_effective_date") <= hi)
    expired = (F.col("expiration_date") > lo) & (F.col("expiration_date") <= hi)
    return v.select("policy_number",
                    F.when(cancelled, F.lit("Cancelled")).when(expired, F.lit("Expired")).alias("lapse_type"),
                    F.when(cancelled, F.col("txn_effective_date")).when(expired, F.col("expiration_date")).alias("lapse_date")
                    ).where(F.col("lapse_type").isNotNull())


def cat_exposure_lapsed(spark: SparkSession, folder: str, cutoff: str = "2025-06-30",
                        as_of: str = "2025-12-31", cohort: DataFrame | None = None) -> DataFrame:
    """Vehicle exposure at a cut-off of policies that lapsed after it, zero premiums kept.

    ``cohort`` (a table of policy numbers) optionally limits the report to a
    named set of policies; it is joined, never inlined as a literal list.
    """
    t = Tables(spark, folder)
    rows = exposure_rows(t.policy_versions, t.coverage_premiums, cutoff, status_filter=False,
                         active_only=False, keep_zero=True)
    if cohort is not None:
        rows = rows.join(cohort.select("policy_number").distinct(), "policy_number", "left_semi")
    veh = per_vehicle(rows)
    out = veh.join(lapses(t.policy_versions, cutoff, as_of), "policy_number", "inner")
    return out.select("policy_number", "unit_id", "lapse_type", "lapse_date", "coverage_label", "premium",
                      "coll_deductible", "otc_deductible")


# ---------------------------------------------------------------- daily feed and contact lists

def _feed_extras(as_of: Column) -> list[Column]:
    status = F.col("policy_status")
    needed = (F.when(status == "Pending Cancellation", F.lit(0).cast(MONEY))
              .when(status == "Policy Cancelled", F.col("effective_premium").cast(MONEY)))
    eligible = (F.when(status.isin("Pending Cancellation", "Policy Cancelled")
                       & (F.datediff(as_of, F.col("effective_date")) <= 15), F.lit("Eligible for Reinstatement")))
    label = F.concat(F.col("agency_name"), F.lit(" ("), F.col("agency_code"), F.lit(")"))
    return [needed.cast(MONEY).alias("premium_needed"), eligible.alias("reinstatement"), label.alias("agency_label")]


def transaction_label(as_of: Column) -> Column:
    """Daily-feed label of a policy version."""
    st, ty, ps = F.col("txn_status"), F.col("txn_type"), F.col("policy_status")
    committed = F.coalesce(st == "Committed", F.lit(False))
    voided = F.coalesce(st == "Voided", F.lit(False))
    return (F.when(committed & ty.isin("Policy", "NEW"), F.lit("New Business"))
            .when(committed & (ty == "Reinstate"), F.lit("Reinstatement"))
            .when(voided & (ty == "Reinstate") & (ps == "Rescind"), F.lit("Reinstatement"))
            .when(voided & (ty == "Cancellation"), F.lit("Pending Cancellation"))
            .when(voided & (ty == "Renewal") & (F.col("effective_date") >= F.date_sub(as_of, 30)), F.lit("Renewal Offered"))
            .when(~committed & ~voided & (ps == "Pending Cancellation-Signed Application"), F.lit("Cancellation Notice"))
            .otherwise(ty))


def client_names(clients: DataFrame) -> DataFrame:
    """policy_ref and ``client`` of each version with a client, without regard to case and blanks around the name."""
    name = F.upper(F.trim("client"))
    return clients.where(name != "").select("policy_ref", name.alias("client"))


def of_client(rows: DataFrame, clients: DataFrame, client: str) -> DataFrame:
    """The rows (by policy_ref) that belong to one client."""
    return rows.join(client_names(clients).where(F.col("client") == client.strip().upper()), "policy_ref", "left_semi").select(*rows.columns)


def daily_feed(versions: DataFrame, as_of: str, latest_term_only: bool = False) -> DataFrame:
    """Expired current documents and labelled versions.

    ``latest_term_only`` keeps only expired documents on the latest renewal
    term of their base policy number among the current documents.
    """
    asof = F.lit(as_of).cast("date")
    base = ["policy_ref", "policy_number"]
    current = versions.where(F.col("is_current") & (F.length("policy_number") >= 13))
    if latest_term_only:
        term = F.coalesce(renewal_term("policy_number"), F.lit(0))
        latest = current.groupBy(base_number("policy_number").alias("_base")).agg(F.max(term).alias("_top"))
        current = (current.withColumn("_base", base_number("policy_number")).join(latest, "_base")
                   .where(term == F.col("_top")).drop("_base", "_top"))
    expired = (current.where(F.col("policy_status") == "Expired")
               .select(F.lit("expiration").alias("part"), *base, F.lit("Expired").alias("label"),
                       "effective_date", "txn_effective_date", *_feed_extras(asof)))
    txns = versions.select(F.lit("transaction").alias("part"), *base, transaction_label(asof).alias("label"),
                           "effective_date", "txn_effective_date", *_feed_extras(asof))
    return expired.unionByName(txns)


def daily_transactions(spark: SparkSession, folder: str, as_of: str = "2026-06-30",
                       latest_term_only: bool = False, client: str | None = None) -> DataFrame:
    """Daily transaction feed: labelled versions plus expired current documents, of one ``client`` or all."""
    t = Tables(spark, folder)
    rows = daily_feed(t.policy_versions, as_of, latest_term_only)
    return rows if client is None else of_client(rows, t.policy_clients, client)


def selected_plan(payplans: Column) -> Column:
    """First pay plan in list order with is_selected true."""
    return F.get(F.filter(payplans, lambda p: F.coalesce(p["is_selected"], F.lit(False))), 0)


def last_installment(installments: Column) -> Column:
    """Installment with the latest due date; the later element wins on equal dates."""
    indexed = F.transform(installments, lambda e, i: F.struct(e["due_date"].alias("d"), i.alias("i"), e["down_pay"].alias("p")))
    return F.array_max(F.filter(indexed, lambda x: x["d"].isNotNull()))


def payplan_choice(versions: DataFrame) -> DataFrame:
    plan = selected_plan(F.col("payplans"))
    v = versions.select("policy_ref", plan.alias("plan"))
    last = last_installment(F.col("plan.installments"))
    return v.select("policy_ref", F.col("plan.description").alias("plan"),
                    F.col("plan.down_payment").cast(MONEY).alias("down_payment"),
                    F.when(F.col("plan").isNotNull(), F.coalesce(F.array_size("plan.installments"), F.lit(0))).cast("int").alias("installments"),
                    last["d"].alias("last_due_date"), last["p"].cast(MONEY).alias("last_down_pay"))


def selected_payplans(spark: SparkSession, folder: str) -> DataFrame:
    """Selected pay plan, down payment and last installment of each version."""
    return payplan_choice(Tables(spark, folder).policy_versions)


def primary_list(comms: Column, kind: str) -> Column:
    """Distinct trimmed primary values of one contact type, sorted and comma-joined; null when none."""
    values = F.transform(F.filter(comms, lambda e: (e["type"] == kind) & F.coalesce(e["is_primary"], F.lit(False))),
                         lambda e: F.trim(e["value"]))
    values = F.array_sort(F.array_distinct(F.filter(values, lambda x: x.isNotNull() & (x != ""))))
    return F.when(F.array_size(values) > 0, F.array_join(values, ", "))


def contacts(versions: DataFrame) -> DataFrame:
    return versions.select("policy_ref", primary_list(F.col("communications"), "Phone").alias("phones"),
                           primary_list(F.col("communications"), "Email").alias("emails"))


def primary_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct primary phones and e-mails of each version, comma-joined."""
    return contacts(Tables(spark, folder).policy_versions)


# Version statuses of documents awaiting a signature (an optional filter of the e-signature list).
SIGNATURE_PENDING_STATUSES = [
    "Active Policy", "Active Policy - Bind Signature Pending", "Pending Cancellation-Signed Application",
    "Policy Cancelled", "Renewal Offered - Signature Pending", "Endorsement Signature Pending",
    "Pending Cancellation - Endorsement Signature Pending", "Renewal Offered Expired - Signature Pending",
    "Reinstatement Signature Pending",
]
# Current-document statuses that set the cancelled-or-active flag.
FLAG_STATUSES = ["Policy Cancelled", "Active Policy"]


def signature_list(versions: DataFrame, codes: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Policy versions for the e-signature follow-up: selected pay plan, insured, agency and
    master-agency labels, primary contacts, and a flag for policies whose current document is
    cancelled or active.  ``statuses`` optionally keeps only the listed version statuses."""
    v = versions.where(F.trim(F.col("policy_number")) != "")
    if statuses is not None:
        v = v.where(F.col("policy_status").isin(statuses))
    agencies = (codes.where(F.col("code_type") == "AGENCY")
                .groupBy(F.col("code").alias("agency_code"))
                .agg(F.max("description").alias("legal_name"), F.max("category").alias("broker_code"),
                     F.max("extra").alias("agency_city")))
    flagged = (versions.where(F.col("is_current") & F.col("policy_status").isin(FLAG_STATUSES))
               .select("policy_number").distinct().withColumn("flag", F.lit(1)))
    out = (v.join(F.broadcast(agencies), "agency_code", "left").join(flagged, "policy_number", "left")
           .withColumn("plan", selected_plan(F.col("payplans"))))
    own = concat_null_as_empty("agency_name", F.lit(" ("), "agency_code", F.lit(")"))
    master = F.when(F.col("legal_name").isNull() | F.col("broker_code").isNull(), own) \
        .otherwise(F.concat("legal_name", F.lit(" ("), "broker_code", F.lit(")")))
    location = F.when(F.col("agency_city").isNull() | F.col("broker_code").isNull(), own) \
        .otherwise(F.concat("agency_city", F.lit(" ("), "broker_code", F.lit(")")))
    return out.select(
        "policy_ref", "policy_number", F.col("effective_date").alias("policy_effective_date"),
        F.col("txn_effective_date").alias("transaction_effective_date"), F.col("plan.description").alias("pay_plan"),
        "policy_status",
        concat_null_as_empty("insured.first_name", F.lit(" "), "insured.last_name").alias("named_insured"),
        own.alias("agency_label"),
        concat_null_as_empty("agency_location", F.lit(" ("), "agent_code", F.lit(")")).alias("agency_location_label"),
        "agency_code",
        concat_null_as_empty("agency_code", F.lit("-"), "agency_name", F.lit("-"), "agency_location").alias("agency_key"),
        F.date_format("effective_date", "MM/dd/yyyy").alias("date_id"),
        master.alias("master_agency_name_code"), location.alias("master_agency_location_code"),
        primary_list(F.col("communications"), "Phone").alias("phones"),
        primary_list(F.col("communications"), "Email").alias("emails"),
        F.coalesce(F.col("flag"), F.lit(0)).alias("policy_cancelled_flag"))


def pending_signature(spark: SparkSession, folder: str, client: str | None = None) -> DataFrame:
    """Policy versions for the e-signature follow-up with plan, agency labels, contacts and status flag, of one ``client`` or all."""
    t = Tables(spark, folder)
    rows = signature_list(t.policy_versions, t.code_values)
    return rows if client is None else of_client(rows, t.policy_clients, client)


def call_list(versions: DataFrame, as_of: str) -> DataFrame:
    v = versions.where(F.col("is_current") & F.col("policy_status").isin(CALL_LIST_STATUSES)
                       & (F.col("txn_effective_date") >= F.date_sub(F.lit(as_of).cast("date"), 30)))
    phones = v.select("*", F.explode(F.filter("communications", lambda e: e["type"] == "Phone")).alias("c"))
    name = proper_case(F.concat_ws(" ", F.col("insured.first_name"), F.col("insured.last_name")))
    return phones.select("policy_number", "policy_status", "effective_date", "expiration_date", "txn_effective_date",
                         "reason", name.alias("insured_name"), F.col("c.value").alias("phone"), "agent_code").distinct()


def pending_cancellation_calls(spark: SparkSession, folder: str, as_of: str = "2026-06-30") -> DataFrame:
    """Call list of current policies active or moving to cancellation, one row per phone."""
    return call_list(Tables(spark, folder).policy_versions, as_of)


def cancelled_export(versions: DataFrame) -> DataFrame:
    v = versions.where(F.col("is_current") & F.col("policy_status").isin(CANCELLED_EXPORT_STATUSES))
    phones = v.select("*", F.explode(F.filter("communications", lambda e: e["type"] == "Phone")).alias("c"))
    box = F.col("insured.po_box")
    mailing = F.when(box.isNotNull() & (box != ""), F.concat(F.col("insured.street"), F.lit(" PO Box "), box)) \
        .otherwise(F.col("insured.street"))
    return phones.select(
        "policy_number", policy_prefix("policy_number").alias("prefix"),
        F.substr(F.col("policy_number"), F.lit(5)).alias("number_rest"), "agency_code", "agency_name",
        F.col("insured.first_name").alias("first_name"), F.col("insured.last_name").alias("last_name"),
        mailing.alias("mailing_line"), F.col("insured.city").alias("city"), F.col("insured.state").alias("state"),
        F.col("insured.postal_code").alias("postal_code"), F.col("c.value").alias("phone"), "txn_type", "reason",
        "txn_effective_date", F.col("effective_premium").cast(MONEY), F.col("annual_premium").cast(MONEY),
        "original_inception_date", "bind_date", "effective_date", "expiration_date",
        F.lit("40").alias("company"), F.lit("Mobile").alias("phone_type"), F.lit("C").alias("status_code"))


def cancelled_policy_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Export of cancelled current policies with mailing address and phone."""
    return cancelled_export(Tables(spark, folder).policy_versions)


# ---------------------------------------------------------------- milestones

def milestones(versions: DataFrame) -> DataFrame:
    """First time each lifecycle status was reached per container, policy, product and insured."""
    both = (versions.select(F.lit("versions").alias("container"), "*")
            .unionByName(versions.where(F.col("is_current")).select(F.lit("current").alias("container"), "*")))
    rows = both.select("container", "policy_number", policy_type("product").alias("product"),
                       insured_full_name(F.col("insured")).alias("insured_name"),
                       F.explode("status_history").alias("h"))
    status = F.col("h.new_status")
    aggs = [F.min(F.when(status == s, F.col("h.changed_date"))).alias(name) for name, s in MILESTONES]
    return rows.groupBy("container", "policy_number", "product", "insured_name").agg(*aggs)


def status_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """First time each of twelve lifecycle statuses was reached, for both containers."""
    return milestones(Tables(spark, folder).policy_versions)


# ---------------------------------------------------------------- billing reports

def commission_report(lines: DataFrame, terms: DataFrame, txns: DataFrame, payments: DataFrame,
                      codes: DataFrame) -> DataFrame:
    agents = code_lookup(codes, "AGENT", "description", "agent_desc").withColumnRenamed("code", "agent_code")
    plans = code_lookup(codes, "PAY_PLAN", "description", "pay_plan")
    latest_terms = latest_per_key(terms.select("policy_num", "account_number", "effective_date", "term_id", F.col("pay_plan").alias("plan_code")),
                                  ["policy_num", "account_number"], [F.col("effective_date"), F.col("term_id")])
    latest_terms = latest_terms.join(plans, latest_terms["plan_code"].cast("string") == plans["code"], "left") \
        .select(F.col("policy_num").alias("base_number"), "account_number", "pay_plan")
    renewals = (txns.where((F.col("status") == 3) & (F.col("status_reason") == 5))
                .select(F.col("policy_num").alias("base_number")).distinct().withColumn("renewal", F.lit(True)))
    batch = (codes.where((F.col("code_type") == "BATCH_TYPE") & (F.col("category") == "PAYMENT"))
             .select(F.col("code").alias("batch_type")).distinct())
    paid = (payments.where(F.col("updated") == 1).join(F.broadcast(batch), "batch_type", "left_semi")
            .groupBy("account_number", F.col("accounting_date").alias("date_paid"))
            .agg(F.sum("amount_paid").cast(MONEY).alias("same_day_payments")))
    out = (lines.withColumn("base_number", base_number("policy_number"))
           .join(agents, "agent_code", "left")
           .join(latest_terms, ["base_number", "account_number"], "left")
           .join(renewals, "base_number", "left")
           .join(paid, ["account_number", "date_paid"], "left"))
    return out.select("commission_id", "policy_number", "account_number", policy_state("policy_number").alias("state"),
                      "agent_code", F.trim("agent_desc").alias("agent_name"), "insured_name", "effective_date",
                      F.col("paid_premium").cast(MONEY), F.col("percent").cast("decimal(9,4)"), F.col("amount").cast(MONEY),
                      "date_paid", "pay_plan",
                      F.when(F.coalesce(F.col("renewal"), F.lit(False)), F.lit("Renewal")).otherwise(F.lit("New")).alias("business_type"),
                      "same_day_payments")


def commission_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Commission lines with state, agent, pay plan, new/renewal business and same-day payments."""
    t = Tables(spark, folder)
    return commission_report(t.commission_lines, t.billing_terms, t.billing_txns, t.payments, t.code_values)


def zero_balances(terms: DataFrame, accounts: DataFrame, suspense: DataFrame, codes: DataFrame) -> DataFrame:
    latest = latest_per_key(terms, ["account_number"], [F.col("effective_date"), F.col("term_id")])
    last_suspense = latest_per_key(suspense.select("account_number", "sequence", "posted_at", "balance"),
                                   ["account_number"], [F.col("sequence"), F.col("posted_at"), F.col("balance")])
    plans = code_lookup(codes, "PAY_PLAN", "description", "pay_plan_desc")
    conds = code_lookup(codes, "POLICY_CONDITION", "description", "condition_desc")
    bal = accounts.select("account_number", F.col("balance").alias("account_balance"))
    out = (latest.join(bal, "account_number", "left")
           .join(last_suspense.withColumnRenamed("balance", "suspense_balance"), "account_number", "inner")
           .join(plans, latest["pay_plan"].cast("string") == plans["code"], "left").drop("code")
           .join(conds, latest["policy_condition"].cast("string") == conds["code"], "left").drop("code"))
    balance = F.coalesce(F.col("account_balance"), F.lit(0)).cast(MONEY)
    out = out.where((F.col("pay_plan") != 1) & (balance <= 0) & (F.col("suspense_balance") > 0))
    return out.select("account_number", "policy_num", "effective_date", "pay_plan_desc", "condition_desc",
                      balance.alias("account_balance"), (-F.col("suspense_balance")).cast(MONEY).alias("suspense_amount"))


def zero_balance_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts owing nothing on their latest instalment term yet holding suspense money."""
    t = Tables(spark, folder)
    return zero_balances(t.billing_terms, t.billing_accounts, t.suspense_items, t.code_values)


def latest_terms(terms: DataFrame, accounts: DataFrame) -> DataFrame:
    counts = terms.groupBy("account_number", "policy_num").agg(F.count(F.lit(1)).alias("terms"))
    latest = latest_per_key(terms.select("account_number", "policy_num", "term_id", "effective_date", "expiration_date",
                                         "pay_plan", "policy_condition"),
                            ["account_number", "policy_num"], [F.col("effective_date"), F.col("term_id")])
    out = latest.join(counts, ["account_number", "policy_num"], "inner") \
        .join(accounts.select("account_number", "branch"), "account_number", "left")
    return out.select("account_number", "policy_num", "term_id", "effective_date", "expiration_date", "pay_plan",
                      "policy_condition", F.col("terms").cast("bigint"), "branch")


def account_latest_term(spark: SparkSession, folder: str) -> DataFrame:
    """Each account and policy link with its newest term and the account's branch."""
    t = Tables(spark, folder)
    return latest_terms(t.billing_terms, t.billing_accounts)


# ---------------------------------------------------------------- parsing and sketches

def policy_numbers(versions: DataFrame) -> DataFrame:
    n = versions.select("policy_number").distinct()
    b = base_number("policy_number")
    return n.select("policy_number", policy_state("policy_number").alias("state"),
                    policy_prefix("policy_number").alias("prefix"), F.substr(b, F.lit(5)).alias("serial"),
                    b.alias("base_number"), renewal_term("policy_number").alias("term"))


def parse_policy_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """State, prefix, serial, base number and renewal term of every policy number."""
    return policy_numbers(Tables(spark, folder).policy_versions)


def insured_streets(versions: DataFrame) -> DataFrame:
    street, number, name = split_street(F.col("insured.street"))
    return versions.select("policy_ref", street.alias("street"), number.alias("street_number"), name.alias("street_name"))


def split_insured_streets(spark: SparkSession, folder: str) -> DataFrame:
    """House number and street name of each insured street."""
    return insured_streets(Tables(spark, folder).policy_versions)


def approx_policy_counts(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct policies per state and policy type (HyperLogLog++), exact version counts."""
    v = Tables(spark, folder).policy_versions
    return (v.groupBy("state", policy_type("product").alias("policy_type"))
            .agg(F.approx_count_distinct("policy_number", relative_error).cast("double").alias("approx_policies"),
                 F.count(F.lit(1)).alias("versions")))


def approx_premium_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of annual premium per coverage (quantile sketch)."""
    c = Tables(spark, folder).coverage_premiums
    q = F.percentile_approx("annual_premium", [0.5, 0.9], accuracy)
    return (c.groupBy("coverage")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"), F.min("annual_premium").alias("min_premium"),
                 F.max("annual_premium").alias("max_premium"))
            .select("coverage", "rows", F.col("q")[0].cast(MONEY).alias("p50"), F.col("q")[1].cast(MONEY).alias("p90"),
                    F.col("min_premium").cast(MONEY), F.col("max_premium").cast(MONEY)))



# Reference SQL (DuckDB dialect) stating what some reports return, used to test them.

PARSE_POLICY_NUMBERS_SQL = """
SELECT policy_number,
       substr(policy_number, 1, 2) AS state,
       substr(policy_number, 1, 4) AS prefix,
       substr(split_part(policy_number, '-', 1), 5) AS serial,
       split_part(policy_number, '-', 1) AS base_number,
       CASE WHEN strpos(policy_number, '-') = 0 THEN 0
            WHEN regexp_full_match(substr(policy_number, strpos(policy_number, '-') + 1), '[0-9]+')
            THEN TRY_CAST(substr(policy_number, strpos(policy_number, '-') + 1) AS INTEGER) END AS term
FROM (SELECT DISTINCT policy_number FROM policy_versions)
"""

ACCOUNT_LATEST_TERM_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_number, policy_num ORDER BY effective_date DESC, term_id DESC) AS rn,
         count(*) OVER (PARTITION BY account_number, policy_num) AS terms
  FROM billing_terms)
SELECT r.account_number, r.policy_num, r.term_id, r.effective_date, r.expiration_date, r.pay_plan, r.policy_condition,
       r.terms, a.branch
FROM ranked r LEFT JOIN billing_accounts a ON a.account_number = r.account_number
WHERE r.rn = 1
"""

ACTIVE_POLICIES_SQL = """
SELECT policy_number, count(*) AS current_rows, coalesce(bool_or(is_non_owner), false) AS non_owner
FROM policy_versions
WHERE is_current
GROUP BY policy_number
HAVING bool_or(policy_status IS NULL OR policy_status NOT IN (
        'Policy Cancelled', 'Renewed', 'Expired', 'Renewal-Offered', 'Policy In Force-Renewal', 'Application',
        'Rescind Request Pending Approval', 'Reinstate Initiated', 'Reinstatement Request Pending Approval',
        'Reinstatement Request Rejected', 'Reinstatement Request On Hold', 'Reinstatement Signature Pending',
        'Reinstatement Signature Completed', 'Reinstatement Initiated - Payment Pending',
        'Reinstatement Initiated - Payment Received', 'Renewal Expired', 'Renewal Offered - Payment Pending',
        'Renewal Offered - Pending Approval', 'Renewal-Offered Expired', 'Renewal-Offered Initiated'))
   AND NOT coalesce(bool_or(policy_status = 'Policy Cancelled'), false)
"""

SPLIT_INSURED_STREETS_SQL = """
WITH s AS (SELECT policy_ref, trim(insured.street) AS street FROM policy_versions)
SELECT policy_ref, street,
       CASE WHEN street IS NULL OR street = '' THEN NULL
            WHEN regexp_full_match(street, '[0-9]+') THEN street
            WHEN regexp_matches(street, '^[0-9]')
            THEN CASE WHEN strpos(street, ' ') > 0 THEN substr(street, 1, strpos(street, ' ') - 1) ELSE street END
       END AS street_number,
       CASE WHEN street IS NULL OR street = '' THEN NULL
            WHEN regexp_full_match(street, '[0-9]+') THEN NULL
            WHEN regexp_matches(street, '^[0-9]')
            THEN CASE WHEN strpos(street, ' ') > 0 THEN nullif(trim(substr(street, strpos(street, ' ') + 1)), '') END
            ELSE street
       END AS street_name
FROM s
"""

_EXPOSURE_SQL = """
WITH act AS ({active}),
e AS (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY txn_effective_date DESC, policy_ref DESC) AS rn
      FROM policy_versions
      WHERE (txn_status = 'Committed' OR (txn_status = 'Voided' AND txn_type IN ('Cancellation', 'Reinstate')))
        {status_filter}
        AND length(policy_number) >= 13 AND txn_effective_date <= DATE '{as_of}'),
k AS (SELECT * FROM e WHERE rn = 1 AND NOT coalesce(is_non_owner, false) {active_filter}),
x AS (
  SELECT k.policy_number, c.unit_id, c.coverage, k.policy_ref, k.agency_code, c.annual_premium, c.model_year,
         CAST(CASE WHEN c.coll_deductible = 'NoCov' THEN 0 ELSE TRY_CAST(c.coll_deductible AS INTEGER) END AS INTEGER) AS coll_deductible,
         CAST(CASE WHEN c.otc_deductible = 'NoCov' THEN 0 ELSE TRY_CAST(c.otc_deductible AS INTEGER) END AS INTEGER) AS otc_deductible,
         c.symbol_otc, c.symbol_coll, c.garage_street, c.garage_city, c.garage_county, c.garage_postal
  FROM k JOIN (SELECT DISTINCT * FROM coverage_premiums) c ON c.policy_ref = k.policy_ref
  WHERE c.unit_id IS NOT NULL AND c.coverage IN ('CMP', 'COL', 'Comp', 'Collision') {premium_filter}
    AND c.vehicle_status IN ('Active', 'Valid') AND c.is_deleted NOT IN ('1', 'True')
    AND coalesce(c.otc_deductible, '') <> 'NoCov'),
vehicles AS (
  SELECT policy_number, unit_id,
         CASE WHEN count(DISTINCT coverage) > 1 THEN 'COMP+COLL' ELSE max(coverage) END AS coverage_label,
         CAST(sum(annual_premium) AS DECIMAL(18,2)) AS premium, max(coll_deductible) AS coll_deductible,
         max(otc_deductible) AS otc_deductible, max(model_year) AS model_year, max(garage_street) AS garage_street,
         max(garage_city) AS garage_city, max(garage_county) AS garage_county, max(garage_postal) AS garage_postal
  FROM x GROUP BY policy_number, unit_id)
"""

_DROPPED = "AND policy_status NOT IN ('Policy Cancelled', 'Renewed', 'Expired', 'Renewal-Offered', 'Policy In Force-Renewal')"
_ACTIVE_ONLY = "AND policy_number IN (SELECT policy_number FROM act)"

CAT_EXPOSURE_SQL = _EXPOSURE_SQL.format(active=ACTIVE_POLICIES_SQL, status_filter=_DROPPED, as_of="2025-09-30",
                                        active_filter=_ACTIVE_ONLY, premium_filter="AND c.annual_premium <> 0") + \
    "SELECT policy_number, unit_id, coverage, policy_ref, agency_code, CAST(annual_premium AS DECIMAL(18,2)) AS annual_premium, " \
    "model_year, coll_deductible, otc_deductible, symbol_otc, symbol_coll, garage_street, garage_city, garage_county, " \
    "garage_postal FROM x"

CAT_EXPOSURE_BY_VEHICLE_SQL = _EXPOSURE_SQL.format(active=ACTIVE_POLICIES_SQL, status_filter="", as_of="2025-09-30",
                                                   active_filter=_ACTIVE_ONLY, premium_filter="AND c.annual_premium <> 0") + \
    "SELECT * FROM vehicles"

CAT_EXPOSURE_LAPSED_SQL = _EXPOSURE_SQL.format(active=ACTIVE_POLICIES_SQL, status_filter="", as_of="2025-06-30",
                                               active_filter="", premium_filter="") + """,
l AS (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY txn_effective_date DESC, policy_ref DESC) AS rn
      FROM policy_versions WHERE txn_status = 'Committed' AND txn_effective_date <= DATE '2025-12-31'),
lp AS (
  SELECT policy_number,
         CASE WHEN txn_type = 'Cancellation' AND txn_effective_date > DATE '2025-06-30' AND txn_effective_date <= DATE '2025-12-31'
              THEN 'Cancelled'
              WHEN expiration_date > DATE '2025-06-30' AND expiration_date <= DATE '2025-12-31' THEN 'Expired' END AS lapse_type,
         CASE WHEN txn_type = 'Cancellation' AND txn_effective_date > DATE '2025-06-30' AND txn_effective_date <= DATE '2025-12-31'
              THEN txn_effective_date
              WHEN expiration_date > DATE '2025-06-30' AND expiration_date <= DATE '2025-12-31' THEN expiration_date END AS lapse_date
  FROM l WHERE rn = 1)
SELECT v.policy_number, v.unit_id, lp.lapse_type, lp.lapse_date, v.coverage_label, v.premium, v.coll_deductible, v.otc_deductible
FROM vehicles v JOIN lp ON lp.policy_number = v.policy_number
WHERE lp.lapse_type IS NOT NULL
"""

ZERO_BALANCE_ACCOUNTS_SQL = """
WITH t AS (SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY effective_date DESC, term_id DESC) AS rn FROM billing_terms),
s AS (SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY sequence DESC, posted_at DESC, balance DESC) AS rn
      FROM suspense_items),
pp AS (SELECT code, max(description) AS d FROM code_values WHERE code_type = 'PAY_PLAN' GROUP BY code),
pc AS (SELECT code, max(description) AS d FROM code_values WHERE code_type = 'POLICY_CONDITION' GROUP BY code)
SELECT t.account_number, t.policy_num, t.effective_date, pp.d AS pay_plan_desc, pc.d AS condition_desc,
       CAST(coalesce(a.balance, 0) AS DECIMAL(18,2)) AS account_balance, CAST(-s.balance AS DECIMAL(18,2)) AS suspense_amount
FROM t
LEFT JOIN billing_accounts a ON a.account_number = t.account_number
JOIN s ON s.account_number = t.account_number AND s.rn = 1
LEFT JOIN pp ON pp.code = CAST(t.pay_plan AS VARCHAR)
LEFT JOIN pc ON pc.code = CAST(t.policy_condition AS VARCHAR)
WHERE t.rn = 1 AND t.pay_plan <> 1 AND coalesce(a.balance, 0) <= 0 AND s.balance > 0
"""

COMMISSION_TRANSACTIONS_SQL = """
WITH ag AS (SELECT code, max(description) AS d FROM code_values WHERE code_type = 'AGENT' GROUP BY code),
pp AS (SELECT code, max(description) AS d FROM code_values WHERE code_type = 'PAY_PLAN' GROUP BY code),
lt AS (SELECT policy_num, account_number, pay_plan,
              row_number() OVER (PARTITION BY policy_num, account_number ORDER BY effective_date DESC, term_id DESC) AS rn
       FROM billing_terms),
rn AS (SELECT DISTINCT policy_num FROM billing_txns WHERE status = 3 AND status_reason = 5),
pay AS (SELECT account_number, accounting_date, sum(amount_paid) AS amt FROM payments
        WHERE updated = 1 AND batch_type IN (SELECT code FROM code_values WHERE code_type = 'BATCH_TYPE' AND category = 'PAYMENT')
        GROUP BY 1, 2)
SELECT l.commission_id, l.policy_number, l.account_number, substr(l.policy_number, 1, 2) AS state, l.agent_code,
       trim(ag.d) AS agent_name, l.insured_name, l.effective_date, l.paid_premium, l.percent, l.amount, l.date_paid,
       pp.d AS pay_plan, CASE WHEN rn.policy_num IS NOT NULL THEN 'Renewal' ELSE 'New' END AS business_type,
       CAST(pay.amt AS DECIMAL(18,2)) AS same_day_payments
FROM commission_lines l
LEFT JOIN ag ON ag.code = l.agent_code
LEFT JOIN lt ON lt.policy_num = split_part(l.policy_number, '-', 1) AND lt.account_number = l.account_number AND lt.rn = 1
LEFT JOIN pp ON pp.code = CAST(lt.pay_plan AS VARCHAR)
LEFT JOIN rn ON rn.policy_num = split_part(l.policy_number, '-', 1)
LEFT JOIN pay ON pay.account_number = l.account_number AND pay.accounting_date = l.date_paid
"""

_FEED_EXTRAS = """
       CASE WHEN policy_status = 'Pending Cancellation' THEN CAST(0 AS DECIMAL(18,2))
            WHEN policy_status = 'Policy Cancelled' THEN CAST(effective_premium AS DECIMAL(18,2)) END AS premium_needed,
       CASE WHEN policy_status IN ('Pending Cancellation', 'Policy Cancelled') AND (DATE '2026-06-30' - effective_date) <= 15
            THEN 'Eligible for Reinstatement' END AS reinstatement,
       agency_name || ' (' || agency_code || ')' AS agency_label
"""

DAILY_TRANSACTIONS_SQL = f"""
SELECT 'expiration' AS part, policy_ref, policy_number, 'Expired' AS label, effective_date, txn_effective_date, {_FEED_EXTRAS}
FROM policy_versions WHERE is_current AND policy_status = 'Expired' AND length(policy_number) >= 13
UNION ALL
SELECT 'transaction' AS part, policy_ref, policy_number,
       CASE WHEN txn_status = 'Committed' AND txn_type IN ('Policy', 'NEW') THEN 'New Business'
            WHEN txn_status = 'Committed' AND txn_type = 'Reinstate' THEN 'Reinstatement'
            WHEN txn_status = 'Voided' AND txn_type = 'Reinstate' AND policy_status = 'Rescind' THEN 'Reinstatement'
            WHEN txn_status = 'Voided' AND txn_type = 'Cancellation' THEN 'Pending Cancellation'
            WHEN txn_status = 'Voided' AND txn_type = 'Renewal' AND effective_date >= DATE '2026-06-30' - INTERVAL 30 DAY
            THEN 'Renewal Offered'
            WHEN coalesce(txn_status, '') NOT IN ('Committed', 'Voided')
                 AND policy_status = 'Pending Cancellation-Signed Application' THEN 'Cancellation Notice'
            ELSE txn_type END AS label,
       effective_date, txn_effective_date, {_FEED_EXTRAS}
FROM policy_versions
"""

PRIMARY_CONTACTS_SQL = """
WITH l AS (
  SELECT policy_ref,
         list_sort(list_distinct(list_filter(list_transform(
             list_filter(communications, lambda e: e.type = 'Phone' AND coalesce(e.is_primary, false)), lambda e: trim(e.value)),
             lambda x: x IS NOT NULL AND x <> ''))) AS phones,
         list_sort(list_distinct(list_filter(list_transform(
             list_filter(communications, lambda e: e.type = 'Email' AND coalesce(e.is_primary, false)), lambda e: trim(e.value)),
             lambda x: x IS NOT NULL AND x <> ''))) AS emails
  FROM policy_versions)
SELECT policy_ref,
       CASE WHEN len(phones) > 0 THEN array_to_string(phones, ', ') END AS phones,
       CASE WHEN len(emails) > 0 THEN array_to_string(emails, ', ') END AS emails
FROM l
"""

SELECTED_PAYPLANS_SQL = """
WITH s AS (SELECT policy_ref, list_filter(payplans, lambda p: coalesce(p.is_selected, false))[1] AS plan FROM policy_versions),
t AS (SELECT policy_ref, plan,
             list_max(list_filter(list_transform(plan.installments, lambda e, i: {'d': e.due_date, 'i': i, 'p': e.down_pay}),
                                  lambda x: x.d IS NOT NULL)) AS last
      FROM s)
SELECT policy_ref, plan.description AS plan, CAST(plan.down_payment AS DECIMAL(18,2)) AS down_payment,
       CASE WHEN plan IS NOT NULL THEN CAST(coalesce(len(plan.installments), 0) AS INTEGER) END AS installments,
       last.d AS last_due_date, CAST(last.p AS DECIMAL(18,2)) AS last_down_pay
FROM t
"""

ACTIVE_POLICIES_BY_AGENCY_SQL = f"""
WITH act AS ({ACTIVE_POLICIES_SQL}),
cur AS (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY effective_date DESC, policy_ref DESC) AS rn
        FROM policy_versions
        WHERE is_current AND effective_date <= DATE '2026-06-30' AND policy_number IN (SELECT policy_number FROM act)),
k AS (SELECT *, trim(insured.street) AS st, regexp_extract(policy_number, '^([^0-9]*)', 1) AS pre FROM cur WHERE rn = 1)
SELECT policy_number, pre AS prefix, substr(policy_number, length(pre) + 1) AS serial, policy_status, effective_date,
       expiration_date, CAST(annual_premium AS DECIMAL(18,2)) AS annual_premium, agency_code, agency_name, agent_code,
       agent_name, insured.first_name AS first_name, insured.last_name AS last_name,
       CASE WHEN st IS NULL OR st = '' THEN NULL
            WHEN regexp_full_match(st, '[0-9]+') THEN st
            WHEN regexp_matches(st, '^[0-9]')
            THEN CASE WHEN strpos(st, ' ') > 0 THEN substr(st, 1, strpos(st, ' ') - 1) ELSE st END
       END AS street_number,
       CASE WHEN st IS NULL OR st = '' THEN NULL
            WHEN regexp_full_match(st, '[0-9]+') THEN NULL
            WHEN regexp_matches(st, '^[0-9]')
            THEN CASE WHEN strpos(st, ' ') > 0 THEN nullif(trim(substr(st, strpos(st, ' ') + 1)), '') END
            ELSE st
       END AS street_name,
       insured.city AS city, insured.state AS state, insured.postal_code AS postal_code
FROM k
"""

CANCELLED_POLICY_CONTACTS_SQL = """
SELECT policy_number, substr(policy_number, 1, 4) AS prefix, substr(policy_number, 5) AS number_rest, agency_code, agency_name,
       insured.first_name AS first_name, insured.last_name AS last_name,
       CASE WHEN insured.po_box IS NOT NULL AND insured.po_box <> '' THEN insured.street || ' PO Box ' || insured.po_box
            ELSE insured.street END AS mailing_line,
       insured.city AS city, insured.state AS state, insured.postal_code AS postal_code, c.value AS phone, txn_type, reason,
       txn_effective_date, CAST(effective_premium AS DECIMAL(18,2)) AS effective_premium,
       CAST(annual_premium AS DECIMAL(18,2)) AS annual_premium, original_inception_date, bind_date, effective_date,
       expiration_date, '40' AS company, 'Mobile' AS phone_type, 'C' AS status_code
FROM (SELECT *, unnest(list_filter(communications, lambda e: e.type = 'Phone')) AS c
      FROM policy_versions
      WHERE is_current AND policy_status IN ('Policy Cancelled', 'Policy Cancelled - Signature Pending'))
"""
