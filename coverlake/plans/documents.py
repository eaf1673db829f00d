"""Shredding landed policy and review documents into keyed child tables.

Every table is keyed by the document id (``policy_ref`` as text for policy
documents, ``id`` for review documents) plus 1-based ordinals or natural
keys of the array it comes from.  Documents are the latest version per id
(see ``sources.landing``).  Arrays are exploded with ``posexplode`` on
VARIANT arrays, so elements of drifting type still land, typed by the
coercions in ``functions.coerce``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.coerce import (clean_double, iso_date, present_text, to_boolean,
                                        utc_instant, whole_number)
from coverlake.operators.relational import latest_per_key
from coverlake.sources.landing import (is_object, landing_rows, member, member_variant,
                                       policy_documents, review_deliveries, review_documents, varray, vkind,
                                       vtext)
from coverlake.sources.tables import read_table


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_docs")


# ---------------------------------------------------------------- root tables

def policy_root(docs: DataFrame, *more: Column | str) -> DataFrame:
    """Root row of each kept policy document, followed by ``more`` columns of ``docs``."""
    return docs.select(
        "policy_ref",
        member("PolicyNumber").alias("policy_number"),
        member("PolicyStatus").alias("policy_status"),
        iso_date(member("EffectiveDate")).alias("effective_date"),
        iso_date(member("ExpirationDate")).alias("expiration_date"),
        iso_date(member("BindDate")).alias("bind_date"),
        utc_instant(F.get_json_object(member("Audit"), "$.CreatedOn")).alias("created_on"),
        utc_instant(F.get_json_object(member("Audit"), "$.LastUpdatedOn")).alias("last_updated_on"),
        *more,
    )


def shred_policy_root(spark: SparkSession, folder: str) -> DataFrame:
    """One clean root row per policy document id, latest version of each."""
    return policy_root(policy_documents(_landing(spark, folder), "PolicyNumber", "PolicyStatus", "EffectiveDate", "ExpirationDate", "BindDate", "Audit"))


def transaction_table(docs: DataFrame) -> DataFrame:
    t = F.col("t")
    return (docs.select("policy_ref", member_variant("Transaction").alias("t"))
            .where(is_object(t))
            .select("policy_ref",
                    whole_number(vtext(t, "$.Number")).alias("number"),
                    vtext(t, "$.Type").alias("type"),
                    vtext(t, "$.Status").alias("status"),
                    utc_instant(vtext(t, "$.Date")).alias("txn_date"),
                    iso_date(vtext(t, "$.EffectiveDate")).alias("txn_effective_date"),
                    vtext(t, "$.Reason").alias("reason")))


def shred_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """The Transaction object of each kept policy document, typed."""
    return transaction_table(policy_documents(_landing(spark, folder), "Transaction"))


# ---------------------------------------------------------------- arrays

def explode_member(docs: DataFrame, name: str, id_name: str, keys: tuple[str, ...] = ("policy_ref",),
                   placeholder: bool = False) -> DataFrame:
    """Elements of a top-level array member numbered from 1 as ``id_name``.

    With ``placeholder`` an empty, null or absent array gives one key-only
    row numbered 1; otherwise it gives no rows.
    """
    arr = varray(member_variant(name))
    gen = F.posexplode_outer(arr) if placeholder else F.posexplode(arr)
    out = docs.select(*keys, gen.alias("pos", "e"))
    return out.select(*keys, F.coalesce(F.col("pos") + 1, F.lit(1)).cast("int").alias(id_name), "e")


def fees_and_taxes_table(docs: DataFrame) -> DataFrame:
    e = F.col("e")
    return explode_member(docs, "FeesAndTaxes", "fees_and_taxes_id").select(
        "policy_ref", "fees_and_taxes_id",
        vtext(e, "$.Code").alias("code"), vtext(e, "$.Description").alias("description"),
        vtext(e, "$.Type").alias("type"),
        clean_double(vtext(e, "$.Amount")).alias("amount"),
        clean_double(vtext(e, "$.AnnualAmount")).alias("annual_amount"))


def shred_fees_and_taxes(spark: SparkSession, folder: str) -> DataFrame:
    """FeesAndTaxes elements as numbered child rows."""
    return fees_and_taxes_table(policy_documents(_landing(spark, folder), "FeesAndTaxes"))


def status_history_table(docs: DataFrame) -> DataFrame:
    e = F.col("e")
    return explode_member(docs, "PolicyStatusHistory", "status_history_id").select(
        "policy_ref", "status_history_id",
        vtext(e, "$.NewStatus").alias("new_status"),
        utc_instant(vtext(e, "$.ChangedDate")).alias("changed_date"))


def shred_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """PolicyStatusHistory elements as numbered status-change rows."""
    return status_history_table(policy_documents(_landing(spark, folder), "PolicyStatusHistory"))


def payplan_installments_table(docs: DataFrame) -> DataFrame:
    plans = explode_member(docs, "Payplan", "payplan_id")
    p = F.col("e")
    inst = plans.select("policy_ref", "payplan_id",
                        vtext(p, "$.PPDescription").alias("pp_description"),
                        to_boolean(vtext(p, "$.IsSelected")).alias("is_selected"),
                        F.posexplode(varray(p, "$.Installments")).alias("pos", "i"))
    i = F.col("i")
    return inst.select("policy_ref", "payplan_id", (F.col("pos") + 1).cast("int").alias("installment_id"),
                       "pp_description", "is_selected",
                       iso_date(vtext(i, "$.Date")).alias("due_date"),
                       clean_double(vtext(i, "$.DownPay")).alias("down_pay"))


def shred_payplan_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Installments nested in each pay plan, with both ordinals."""
    return payplan_installments_table(policy_documents(_landing(spark, folder), "Payplan"))


def insured_communications_table(docs: DataFrame) -> DataFrame:
    ia = F.col("ia")
    rows = (docs.select("policy_ref", member_variant("InsuredAccount").alias("ia"))
            .where(is_object(ia))
            .select("policy_ref", F.posexplode_outer(varray(ia, "$.Communications")).alias("pos", "e")))
    e = F.col("e")
    return rows.select("policy_ref", F.lit(1).alias("insured_account_id"),
                       F.coalesce(F.col("pos") + 1, F.lit(1)).cast("int").alias("communications_id"),
                       vtext(e, "$.Type").alias("type"), vtext(e, "$.SubType").alias("sub_type"),
                       vtext(e, "$.Value").alias("value"))


def shred_insured_communications(spark: SparkSession, folder: str) -> DataFrame:
    """Insured contact entries, with a key-only placeholder when there are none."""
    return insured_communications_table(policy_documents(_landing(spark, folder), "InsuredAccount"))


def mixed_array_table(docs: DataFrame, owner: str, array: str, id_name: str, scalar_name: str) -> DataFrame:
    """An array mixing objects and scalars: objects fill Type/Value, scalars ``scalar_name``."""
    o = F.col("o")
    rows = (docs.select("policy_ref", member_variant(owner).alias("o"))
            .where(is_object(o))
            .select("policy_ref", F.posexplode(varray(o, f"$.{array}")).alias("pos", "e")))
    e = F.col("e")
    kind = F.schema_of_variant(e)
    is_obj = kind.startswith("OBJECT")
    scalar = (F.when(kind == "STRING", vtext(e))
              .when(~is_obj & (kind != "VOID"), F.to_json(e)))
    return rows.select("policy_ref", (F.col("pos") + 1).cast("int").alias(id_name),
                       F.when(is_obj, vtext(e, "$.Type")).alias("type"),
                       F.when(is_obj, vtext(e, "$.Value")).alias("value"),
                       scalar.alias(scalar_name))


def shred_agency_communications(spark: SparkSession, folder: str) -> DataFrame:
    """Agency.Communications, whose elements mix objects and plain strings."""
    return mixed_array_table(policy_documents(_landing(spark, folder), "Agency"), "Agency", "Communications",
                             "communications_id", "communication")


def properties(docs: DataFrame, keyed_only: bool = True) -> DataFrame:
    """Elements of Risks.Properties with their 1-based position and UnitId.

    With ``keyed_only`` elements whose UnitId is not a non-null string are dropped.
    """
    props = docs.select("policy_ref", "members",
                        F.posexplode(varray(member_variant("Risks"), "$.Properties")).alias("pos", "p"))
    props = props.select("*", (vkind(F.col("p"), "$.UnitId") == "STRING").alias("has_unit"),
                         vtext(F.col("p"), "$.UnitId").alias("property_id"))
    if keyed_only:
        props = props.where(F.col("has_unit"))
    return props


def property_coverages_table(docs: DataFrame) -> DataFrame:
    props = properties(docs)
    cov = props.select("policy_ref", "property_id", F.col("pos").alias("ppos"),
                       F.posexplode_outer(varray(F.col("p"), "$.Coverages")).alias("cpos", "c"))
    c = F.col("c")
    rows = cov.select("policy_ref", "property_id", vtext(c, "$.Name").alias("name"),
                      whole_number(vtext(c, "$.Limit")).alias("coverage_limit"),
                      whole_number(vtext(c, "$.Deductible")).alias("deductible"),
                      "ppos", "cpos")
    # A later coverage (or a later property with the same unit id) wins.
    return (latest_per_key(rows, ["policy_ref", "property_id", "name"], [F.col("ppos"), F.col("cpos")])
            .drop("ppos", "cpos"))


def shred_property_coverages(spark: SparkSession, folder: str) -> DataFrame:
    """Coverages per property keyed by property and coverage name."""
    return property_coverages_table(policy_documents(_landing(spark, folder), "Risks"))


def extra_emails_table(docs: DataFrame) -> DataFrame:
    return explode_member(docs, "ExtraEmails", "extra_emails_id").select(
        "policy_ref", "extra_emails_id", vtext(F.col("e")).alias("extra_email"))


def shred_extra_emails(spark: SparkSession, folder: str) -> DataFrame:
    """The scalar ExtraEmails array as numbered rows."""
    return extra_emails_table(policy_documents(_landing(spark, folder), "ExtraEmails"))


def agent_commission_table(docs: DataFrame) -> DataFrame:
    e = F.col("e")
    return explode_member(docs, "AgentCommission", "agent_commission_id", placeholder=True).select(
        "policy_ref", "agent_commission_id",
        vtext(e, "$.CommissionType").alias("commission_type"),
        vtext(e, "$.TransactionType").alias("transaction_type"),
        clean_double(vtext(e, "$.Value")).alias("value"))


def shred_agent_commission(spark: SparkSession, folder: str) -> DataFrame:
    """AgentCommission entries, with a placeholder row when a document has none."""
    return agent_commission_table(policy_documents(_landing(spark, folder), "AgentCommission"))


def property_risk_attributes_table(docs: DataFrame) -> DataFrame:
    props = properties(docs).select("policy_ref", "property_id", "pos",
                                    F.try_variant_get(F.col("p"), "$.PropertyRiskAttributes", "variant").alias("a"))
    a = F.col("a")
    rows = props.where(is_object(a)).select(
        "policy_ref", "property_id", "pos",
        whole_number(vtext(a, "$.YearBuilt")).alias("year_built"),
        vtext(a, "$.Construction").alias("construction"),
        to_boolean(vtext(a, "$.HasPool")).alias("has_pool"),
        F.coalesce(F.array_size(varray(a, "$.DogDetails")), F.lit(0)).cast("int").alias("dog_count"),
        F.coalesce(F.array_size(varray(a, "$.GolfCartDetails")), F.lit(0)).cast("int").alias("golf_cart_count"))
    return latest_per_key(rows, ["policy_ref", "property_id"], [F.col("pos")]).drop("pos")


def shred_property_risk_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Per-property risk attributes with drifted integers and booleans aligned."""
    return property_risk_attributes_table(policy_documents(_landing(spark, folder), "Risks"))


# ---------------------------------------------------------------- rejects

def quarantine(landing: DataFrame) -> DataFrame:
    """File lines that cannot be loaded, with the reason, one row per file line."""
    bad = landing_rows(landing).where(F.col("reason").isNotNull())
    return (bad.groupBy("file_name", "line_no")
            .agg(F.min_by(F.struct("source", "reason"), F.col("received_at")).alias("r"),
                 F.min("received_at").alias("received_at"))
            .select("file_name", "line_no", "r.source", "received_at", "r.reason"))


def quarantine_bad_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Landed file lines that cannot be loaded, with the reason."""
    return quarantine(_landing(spark, folder))


# ---------------------------------------------------------------- review documents

REVIEW_FIELD_ARRAYS = ["total_green_fields_detailed", "total_yellow_fields_detailed",
                       "total_modified_green_fields_detailed", "total_modified_yellow_fields_detailed"]


def review_field_details_table(reviews: DataFrame) -> DataFrame:
    arrays = F.array(*[F.struct(F.lit(n).alias("array_name"), varray(member_variant(n)).alias("arr"))
                       for n in REVIEW_FIELD_ARRAYS])
    per_array = reviews.select("id", F.inline(arrays))
    rows = per_array.select("id", "array_name", F.posexplode("arr").alias("pos", "e"))
    e = F.col("e")
    return rows.select("id", "array_name", (F.col("pos") + 1).cast("int").alias("field_id"),
                       vtext(e, "$.field").alias("field"), vtext(e, "$.value").alias("value"),
                       whole_number(vtext(e, "$.page")).alias("page"),
                       clean_double(vtext(e, "$.confidence")).alias("confidence"))


def shred_review_field_details(spark: SparkSession, folder: str) -> DataFrame:
    """The four detailed review-field arrays stacked into one numbered table."""
    return review_field_details_table(review_documents(_landing(spark, folder), *REVIEW_FIELD_ARRAYS))


def manual_added_fields_table(reviews: DataFrame) -> DataFrame:
    return (explode_member(reviews, "manual_added_fields", "manual_added_fields_id", keys=("id",))
            .select("id", "manual_added_fields_id", vtext(F.col("e")).alias("manual_added_field")))


def shred_manual_added_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The scalar manual_added_fields array as numbered rows."""
    return manual_added_fields_table(review_documents(_landing(spark, folder), "manual_added_fields"))


REVIEW_PARENT_COLUMNS = {
    "document_name": "string", "policy_number": "string", "reviewer": "string",
    "score": "double", "reviewed_at": "timestamp",
}


def review_parent_values(deliveries: DataFrame) -> DataFrame:
    """Typed parent columns of each review delivery; missing values are null."""
    cols = []
    for name, kind in REVIEW_PARENT_COLUMNS.items():
        raw = present_text(member(name))
        if kind == "double":
            cols.append(clean_double(raw).alias(name))
        elif kind == "timestamp":
            cols.append(utc_instant(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return deliveries.select("id", "received_at", "file_name", "line_no", *cols)


def coalesce_latest(values: DataFrame, keys: list[str], columns: list[str], order: list[str]) -> DataFrame:
    """Per key, each column's value from the latest row where it is present.

    Equal to applying the rows in ``order`` one by one, each replacing a
    stored value only where its own value is present.  One partial
    aggregation, so hot keys are combined before the shuffle.
    """
    o = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in columns]
    return values.groupBy(*keys).agg(*aggs)


def coalesce_review_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One parent row per review id; a newer value wins unless it is missing."""
    values = review_parent_values(review_deliveries(_landing(spark, folder)))
    return coalesce_latest(values, ["id"], list(REVIEW_PARENT_COLUMNS),
                           ["received_at", "file_name", "line_no"])
