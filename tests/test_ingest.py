"""Stateful loads: reruns change nothing, restarts resume, refreshes replace exactly their periods."""

import os

from pyspark.sql import functions as F


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))

from coverlake.operators.merge import read_current
from coverlake.plans import experience, premium
from coverlake.session import materialize
from coverlake.sources.tables import read_table


def test_refresh_replaces_only_its_periods(spark, small, scratch):
    target = os.path.join(scratch, "report")
    experience.experience_report_refresh(spark, small, as_of="2025-12-15", months=2, target=target)
    experience.experience_report_refresh(spark, small, as_of="2026-01-15", months=2, target=target)
    experience.experience_report_refresh(spark, small, as_of="2026-01-15", months=2, target=target)
    stored = spark.read.parquet(target)
    months = sorted(r[0] for r in stored.select("reporting_period").distinct().collect())
    assert [str(m) for m in months] == ["2025-11-01", "2025-12-01", "2026-01-01"]
    detail = experience.experience_report(spark, small, as_of="2026-01-15", months=2)
    again = stored.where(F.col("reporting_period") >= "2025-12-01").select(*detail.columns)
    assert rows(again) == rows(detail)


def test_control_totals_notice_a_difference(spark, small):
    totals = experience.experience_control_totals(spark, small)
    assert totals.count() == 6 and all(r.matches_detail for r in totals.collect())
    report = materialize(spark, experience.experience_report(spark, small, months=1))
    changed = report.withColumn("fees", F.when(F.col("date_range") == 1, F.col("fees") + 1).otherwise(F.col("fees")).cast("decimal(18,2)"))
    assert {r.date_range: r.matches_detail for r in experience.compare_totals(changed, report).collect()} == {1: False, 2: True, 3: True}


def test_experience_adds_up_the_monthly_figures(spark, small):
    """Range 2 of December is the sum of the year's monthly figures, range 3 holds each month's own."""
    report = materialize(spark, experience.experience_report(spark, small, as_of="2025-12-15", months=1))
    group = ["company", "policy_type", "policy_state", "coverage"]
    totals = lambda df, key: {r[0]: r[1:] for r in df.groupBy(key).agg(*[F.sum(c) for c in ("grosswritten", "netwritten")]).collect() if any(r[1:])}
    year = premium.written_premium_by_month(spark, small).where("year(month) = 2025")
    own = year.groupBy("month").agg(F.sum("grosswritten"), F.sum("netwritten")).collect()
    assert totals(report.where("date_range = 3 AND year(source_month) = 2025"), "source_month") == {r[0]: r[1:] for r in own if any(r[1:])}
    key = F.concat_ws("/", *group)
    assert totals(report.where("date_range = 2").withColumn("k", key), "k") == totals(year.withColumn("k", key), "k")
    earned = premium.earned_premium_by_month(spark, small, "2025-12", "2025-12").agg(F.sum("earned_prem")).first()[0]
    assert report.where("date_range = 1").agg(F.sum("EarnedPrem")).first()[0] == earned
