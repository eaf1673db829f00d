"""Reports split by client, and rows matched with the version or period of their date."""

import datetime as dt
import os
import random

from coverlake.operators.periods import assign_periods
from coverlake.operators.relational import latest_as_of
from coverlake.plans import clients, reports
from coverlake.sources.tables import read_table
from pyspark.sql import functions as F


def _day(n):
    return None if n is None else dt.date(2023, 11, 1) + dt.timedelta(n)


def test_each_client_gets_its_own_transactions(spark, data_dir, scratch):
    path = os.path.join(data_dir, "odd")
    names = {r.policy_ref: (r.client or "").strip().upper() or None for r in read_table(spark, path, "policy_clients").collect()}
    rows = [tuple(r) for r in reports.daily_transactions(spark, path).collect()]
    for _ in range(2):  # a second run replaces the feeds
        summary = clients.client_transaction_feeds(spark, path, target=scratch).collect()
        assert sum(r.transactions for r in summary) == len(rows)
    latest = f"{scratch}/feeds/v=2"
    for client in {n for n in names.values() if n}:
        mine = sorted((r for r in rows if names.get(r[1]) == client), key=str)
        feed = spark.read.parquet(f"{latest}/client={client}").collect()
        assert sorted(map(tuple, feed), key=str) == mine != []
        assert sorted(map(tuple, reports.daily_transactions(spark, path, client=f" {client.lower()}").collect()), key=str) == mine
    assert spark.read.parquet(f"{scratch}/unassigned/v=2").count() == sum(names.get(r[1]) is None for r in rows)


def test_signature_list(spark, data_dir):
    """Made-up versions of two policies, one of which has been cancelled."""
    schema = read_table(spark, os.path.join(data_dir, "sf0.001"), "policy_versions").schema
    base = {f.name: None for f in schema} | {"agency_code": "A1", "agency_name": "North", "agency_location": "Town", "agent_code": "7", "effective_date": dt.date(2025, 1, 2), "communications": [
        {"type": "Phone", "value": " 2 ", "is_primary": True}, {"type": "Phone", "value": "1", "is_primary": True}, {"type": "Email", "value": "x", "is_primary": False}],
        "payplans": [{"description": "Full", "is_selected": None}, {"description": "Monthly", "is_selected": True}]}
    versions = [base | {"policy_ref": 1, "policy_number": "P1", "policy_status": "Quote", "is_current": False, "insured": {"first_name": "Ann", "last_name": None}},
                base | {"policy_ref": 2, "policy_number": "P1", "policy_status": "Policy Cancelled", "is_current": True},
                base | {"policy_ref": 3, "policy_number": "P2", "policy_status": "Active Policy", "is_current": False, "agency_code": "B2"},
                base | {"policy_ref": 4, "policy_number": " ", "policy_status": "Active Policy", "is_current": True}]
    codes = spark.createDataFrame([("AGENCY", "A1", "North Inc", "BR", "City")], "code_type string, code string, description string, category string, extra string")
    rows = {r.policy_ref: r for r in reports.signature_list(spark.createDataFrame(versions, schema), codes).collect()}
    assert {i: r.policy_cancelled_flag for i, r in rows.items()} == {1: 1, 2: 1, 3: 0}
    first = rows[1]
    assert (first.pay_plan, first.phones, first.emails, first.named_insured.strip(), first.date_id) == ("Monthly", "1, 2", None, "Ann", "01/02/2025")
    assert (first.master_agency_name_code, first.master_agency_location_code, rows[3].master_agency_name_code) == ("North Inc (BR)", "City (BR)", "North (B2)")
    kept = reports.signature_list(spark.createDataFrame(versions, schema), codes, reports.SIGNATURE_PENDING_STATUSES).collect()
    assert {r.policy_ref for r in kept} == {2, 3}


def test_latest_version_at_each_date(spark):
    rng = random.Random(6)
    key, day = lambda: rng.choice(["a", "a", "a", "b", "c", None]), lambda: _day(rng.choice([None, *range(0, 900, 7)]))
    history = [(key(), day(), rng.randrange(3), i) for i in range(150)]
    facts = [(i, key(), day()) for i in range(300)] + [(1, "a", _day(70)), (1, "a", _day(70))]
    got = latest_as_of(spark.createDataFrame(facts, "i int, k string, at date"), spark.createDataFrame(history, "k string, since date, n int, ref int"),
                       "k", "at", ["since", "n", "ref"], "version")
    expected = []
    for i, k, at in facts:
        found = [h[1:] for h in history if h[0] == k is not None and h[1] and at and h[1] <= at]
        expected.append((i, k, at, max(found, default=None)))
    assert sorted(((r.i, r.k, r.at, r.version and tuple(r.version)) for r in got.collect()), key=str) == sorted(expected, key=str)
    assert "NestedLoop" not in got._jdf.queryExecution().executedPlan().toString()


def test_overlapping_periods_by_month(spark):
    rng = random.Random(9)
    periods = [(i, _day(a), _day(a + rng.choice([-3, 0, 1, 20, 31, 400]))) for i, a in enumerate(rng.sample(range(600), 40))]
    days = [(_day(rng.choice([None, *range(900)])),) for _ in range(400)]
    got = assign_periods(spark.createDataFrame(days, "day date"), spark.createDataFrame(periods, "i int, period_start date, period_end date"), F.col("day"))
    assert sorted((r.day, r.i) for r in got.collect()) == sorted((d, i) for (d,) in days for i, a, b in periods if d and a <= d < b)
    assert "NestedLoop" not in got._jdf.queryExecution().executedPlan().toString()
