"""Relational operators: top-1 per key, multiset difference, upserts and merges."""

from pyspark.sql import functions as F

from coverlake.operators import merge
from coverlake.operators.relational import latest_per_key, multiset_difference, number_occurrences


def test_latest_per_key_nulls_lose_and_ties_are_stable(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", None, "y"), ("a", 1, "z"), ("b", None, "q")], "k string, o int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("o")]).collect()}
    assert got == {"a": "z", "b": "q"}


def test_multiset_difference_equals_except_all(spark):
    left = spark.createDataFrame([("p", 1), ("p", 1), ("p", 2), ("q", 3)], "k string, a int")
    right = spark.createDataFrame([("p", 1), ("q", 3), ("q", 3)], "k string, a int")
    order = [F.monotonically_increasing_id()]
    lo = number_occurrences(left, ["k", "a"], order)
    ro = number_occurrences(right, ["k", "a"], order)
    got = sorted(tuple(r) for r in multiset_difference(lo, ro, ["k", "a"]).select("k", "a").collect())
    expected = sorted(tuple(r) for r in left.exceptAll(right).collect())
    assert got == expected


def test_upsert_is_idempotent_and_widens(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    assert merge.upsert(spark, path, first, ["id"]) == 1
    second = spark.createDataFrame([("2", "B", True), ("3", "c", False)], "id string, v string, w boolean")
    merge.upsert(spark, path, second, ["id"])
    merge.upsert(spark, path, second, ["id"])
    cur = merge.read_current(spark, path)
    types = {f.name: f.dataType.simpleString() for f in cur.schema.fields}
    assert types["id"] == "bigint"
    assert sorted(tuple(r) for r in cur.collect()) == [(1, "a", None), (2, "B", True), (3, "c", False)]


def test_coalescing_merge_keeps_stored_values(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (2, "b", None)], "id int, s string, x double")
    new = spark.createDataFrame([(1, None, 2.0), (3, "c", 3.0)], "id int, s string, x double")
    got = sorted(tuple(r) for r in merge.coalescing_merge(old, new, ["id"]).collect())
    assert got == [(1, "a", 2.0), (2, "b", None), (3, "c", 3.0)]
    again = merge.coalescing_merge(merge.coalescing_merge(old, new, ["id"]), new, ["id"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_align_types(spark):
    df = spark.createDataFrame([("3.0", "True", "2025-01-02"), ("x", "yes", "bad")], "a string, b string, c string")
    target = spark.createDataFrame([], "a bigint, b boolean, c date").schema
    rows = merge.align_types(df, target).collect()
    assert [tuple(r) for r in rows][0][:2] == (3, True) and rows[1].a is None and rows[1].b is None and rows[1].c is None


def test_upsert_rejects_repeated_keys_unless_ordered(spark, scratch):
    import pytest
    dup = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (None, "n", 3), (None, "m", 4)], "id int, v string, ts int")
    with pytest.raises(ValueError):
        merge.upsert(spark, f"{scratch}/t", dup, ["id"])
    merge.upsert(spark, f"{scratch}/t", dup, ["id"], order=[F.col("ts")])
    got = sorted((r.id is None, r.v) for r in merge.read_current(spark, f"{scratch}/t").collect())
    assert got == [(False, "b"), (True, "m"), (True, "n")]
