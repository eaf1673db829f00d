"""Report expressions and reports on hand-made and shared rows."""

from pyspark.sql import functions as F

from coverlake.functions.text import money_text, proper_case, split_street
from coverlake.plans import reports


def test_proper_case_breaks_on_punctuation(spark):
    df = spark.createDataFrame([("mary-ann o'neil",), ("JOHN  smith",), (None,)], "s string")
    assert [r[0] for r in df.select(proper_case("s")).collect()] == ["Mary-Ann O'Neil", "John  Smith", None]


def test_split_street(spark):
    df = spark.createDataFrame([("12 Oak St",), ("Oak St",), ("12",), ("  ",), (None,), ("12B  Elm ",)], "s string")
    got = [tuple(r) for r in df.select(*split_street(F.col("s"))).collect()]
    assert got == [("12 Oak St", "12", "Oak St"), ("Oak St", None, "Oak St"), ("12", "12", None), ("", None, None),
                   (None, None, None), ("12B  Elm", "12B", "Elm")]


def test_money_text(spark):
    df = spark.createDataFrame([(1234.5,), (-12.0,), (0.004,)], "a double")
    assert [r[0] for r in df.select(money_text(F.col("a").cast("decimal(18,2)"))).collect()] == ["$1,234.50", "-$12.00", "$0.00"]


def test_policy_number_law(spark, small):
    for r in reports.parse_policy_numbers(spark, small).collect():
        if r.term:
            assert f"{r.base_number}-{r.term}" == r.policy_number
        assert r.state == r.policy_number[:2] and r.prefix == r.policy_number[:4]


def test_active_policies_exclude_cancelled(spark):
    rows = [("P1", "Policy In Force", True, False), ("P1", "Renewed", True, True),
            ("P2", "Policy In Force", True, False), ("P2", "Policy Cancelled", True, False),
            ("P3", "Expired", True, False), ("P4", None, True, False), ("P5", "Policy In Force", False, False)]
    df = spark.createDataFrame(rows, "policy_number string, policy_status string, is_current boolean, is_non_owner boolean")
    got = sorted(tuple(r) for r in reports.active_policy_numbers(df).collect())
    assert got == [("P1", 2, True), ("P4", 1, False)]


def test_approx_counts_within_tolerance(spark, small):
    approx = {(r.state, r.policy_type): r.approx_policies for r in reports.approx_policy_counts(spark, small).collect()}
    v = spark.read.parquet(f"{small}/policy_versions.parquet")
    exact = v.groupBy("state", F.upper(F.trim("product")).alias("t")).agg(F.count_distinct("policy_number").alias("n")).collect()
    for r in exact:
        assert abs(approx[(r.state, r.t)] - r.n) <= 0.05 * r.n


def test_latest_term_only_expirations(spark):
    import datetime as dt
    d = dt.date(2026, 1, 1)
    rows = [(1, "TXPA100000001", "Expired"), (2, "TXPA100000001-1", "Expired"), (3, "TXPA100000002", "Expired"),
            (4, "TXPA100000003", "Expired"), (5, "TXPA100000003-2", "Policy In Force")]
    df = spark.createDataFrame(
        [(ref, num, st, True, "NEW", "Committed", d, d, None, "A", "AG1") for ref, num, st in rows],
        "policy_ref long, policy_number string, policy_status string, is_current boolean, txn_type string, "
        "txn_status string, effective_date date, txn_effective_date date, effective_premium decimal(18,2), "
        "agency_name string, agency_code string")
    every = {r.policy_ref for r in reports.daily_feed(df, "2026-06-30").where("part = 'expiration'").collect()}
    latest = {r.policy_ref for r in reports.daily_feed(df, "2026-06-30", latest_term_only=True).where("part = 'expiration'").collect()}
    assert every == {1, 2, 3, 4} and latest == {2, 3}
