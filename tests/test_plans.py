"""Plan properties: no Python UDFs or cartesian products, scans that do not grow with the
number of periods, and results that do not depend on the shuffle partitioning."""

import re

import pytest

from coverlake.plans import asof, experience, premium, reconcile, reports
from coverlake.sources.landing import policy_documents
from coverlake.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [premium.earned_premium_by_month, premium.written_premium_by_month,
                                 reconcile.classify_leftovers, reports.cat_exposure_by_vehicle, reports.status_milestones])
def test_no_python_or_cartesian(spark, small, job):
    text = plan_text(job(spark, small))
    assert not any(n in text for n in PYTHON_NODES)
    assert "CartesianProduct" not in text


def test_scans_do_not_grow_with_periods(spark, small):
    def scans(df):
        return len(re.findall(r"coverage_premiums\.parquet", plan_text(df)))
    for job in (premium.earned_premium_by_month, premium.unearned_premium_at_month_end, premium.inforce_at_month_end):
        one = scans(job(spark, small, "2025-12", "2025-12"))
        twelve = scans(job(spark, small, "2025-01", "2025-12"))
        assert one == twelve <= 2


def test_as_of_premium_reads_only_its_columns(spark, small):
    scan = re.search(r"FileScan parquet \[(.*?)\]", plan_text(asof.prorated_premium_as_of(spark, small)))[1]
    assert {c.split("#")[0] for c in scan.split(",")} == {
        "policy_number", "policy_ref", "txn_number", "txn_status", "txn_effective_date", "effective_date", "expiration_date", "annual_premium"}


def test_latest_documents_carry_only_named_members(spark, small):
    docs = policy_documents(read_table(spark, small, "landing_docs"), "ExtraEmails")
    kept = {name for r in docs.select("members").collect() for name in r.members}
    assert kept == {"ExtraEmails"}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("job", [premium.earned_premium_by_month, reconcile.classify_leftovers,
                                 experience.premium_and_paid_loss])
def test_results_do_not_depend_on_partitioning(spark, small, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        narrow = rows(job(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        wide = rows(job(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert narrow == wide
