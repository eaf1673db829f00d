"""Drifting text, late and emptied deliveries, and tables stored as folders of part files."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from coverlake.functions import coerce
from coverlake.plans import asof, experience, premium
from coverlake.sources.landing import landing_rows
from coverlake.sources.tables import read_table

LANDED = "file_name string, line_no int, received_at timestamp, source string, body string"


def landed(spark, *bodies, source="policy", at="2026-01-05 10:00:00", file_name="f"):
    rows = [(file_name, i, dt.datetime.fromisoformat(at), source, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDED)


def test_text_that_only_begins_like_a_value(spark):
    row = spark.range(1).select(
        coerce.clean_double(F.lit("5D")).alias("a"), coerce.clean_double(F.lit("-1.5e2")).alias("b"), coerce.iso_date(F.lit("2025")).alias("c"),
        coerce.iso_date(F.lit("2025-02-03T10:00:00Z")).alias("d"), coerce.utc_instant(F.lit("12:30")).alias("e"), coerce.is_numeric(F.lit("7F")).alias("f")).first()
    assert tuple(row) == (None, -150.0, None, dt.date(2025, 2, 3), None, False)


def test_trailing_text_after_a_document(spark):
    bodies = ['{"id":1}', '{"id":2}] garbage', '{"id":3}]', '{"id":4} {"id":5}', '{"id":6}, {"id":7}', '{"id":8} ']
    assert [r.doc_id for r in landing_rows(landed(spark, *bodies)).orderBy("line_no").collect()] == ["1", None, None, None, None, "8"]


def test_emptied_month_is_replaced(spark, scratch):
    months = [dt.date(2025, 11, 1), dt.date(2025, 12, 1)]
    report = spark.createDataFrame([(m, i) for i, m in enumerate(months)], "reporting_period date, rows int")
    experience.refresh(report, scratch, months)
    experience.refresh(report.where("rows = 0"), scratch, months)
    assert [r.reporting_period for r in spark.read.parquet(scratch).collect()] == months[:1]


def test_commission_is_rounded_once(spark):
    """200,000 equal premiums whose single commissions have more decimals than a sum of rounded ones keeps."""
    rows = spark.range(200_000).select(
        F.lit("c").alias("company"), F.lit("PPA").alias("product"), F.lit("TX").alias("state"), F.lit("BI").alias("coverage"),
        F.lit("Policy").alias("txn_type"), F.lit(dt.date(2025, 1, 2)).alias("booked_date"), F.lit(dt.date(2025, 1, 1)).alias("txn_effective_date"),
        F.lit("0.01").cast("decimal(18,2)").alias("cov_effective_premium"),
        F.array(F.struct(F.lit("BI").alias("commission_type"), F.lit("NEW").alias("transaction_type"), F.lit("12.3455").cast("decimal(9,4)").alias("value"))).alias("agent_commission"))
    assert str(premium.commission(None, None, rows=rows).first().commission) == "246.91"


def test_as_of_premium_reads_no_nested_column(spark, small):
    plan = asof.prorated_premium_as_of(spark, small)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):]
    assert "array<" not in schema and "struct<insured" not in schema and "payplans" not in schema
