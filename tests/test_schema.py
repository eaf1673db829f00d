"""Schema operators on rows built here."""

from coverlake.operators import schema


def test_flatten_and_sanitize(spark):
    df = spark.createDataFrame([(1, (2, (3,)))], "id int, a struct<b:int, c:struct<d:int>>")
    flat = schema.flatten(df)
    assert flat.columns == ["id", "a.b", "a.c.d"] and tuple(flat.first()) == (1, 2, 3)
    assert schema.sanitize_names(flat).columns == ["id", "a_b", "a_c_d"]


def test_nullify_and_drop(spark):
    df = spark.createDataFrame([(float("nan"), "NaN", [], None), (1.0, "x", [1], None)], "d double, s string, l array<int>, n string")
    rows = schema.nullify(df).collect()
    assert tuple(rows[0]) == (None, None, None, None) and tuple(rows[1]) == (1.0, "x", [1], None)
    assert schema.drop_null_columns(df).columns == ["d", "s", "l"]


def test_conform_and_pad(spark):
    df = spark.createDataFrame([("1", "a")], "x string, y string")
    out = schema.conform_columns(df, {"x": "int", "z": "string"}, fill=" ")
    assert tuple(out.first()) == (1, " ")
    other = spark.createDataFrame([], "x string, w double")
    assert schema.pad_columns(df, other).columns == ["x", "y", "w"]


def test_cast_to_schema_and_helpers(spark, scratch):
    import datetime as dt
    import json
    import os

    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from coverlake.functions.coerce import is_numeric
    from coverlake.functions.text import capitalize
    from coverlake.operators.relational import ordered_string_agg
    from coverlake.sources.landing import landing_rows, read_documents

    df = spark.createDataFrame([("1.005", "x")], "a string, b string")
    target = T.StructType([T.StructField("a", T.DecimalType(18, 2)), T.StructField("c", T.IntegerType())])
    out = schema.cast_to_schema(df.withColumn("a", F.col("a").cast("decimal(18,3)")), target)
    assert out.columns == ["a", "c"] and str(out.first().a) == "1.01" and out.first().c is None
    assert schema.cast_to_schema(df.limit(0), target).schema == target
    vals = spark.createDataFrame([("$1,200.50",), ("12a",), ("",), (None,)], "s string")
    assert [r[0] for r in vals.select(is_numeric("s")).collect()] == [True, False, False, False]
    assert spark.range(1).select(capitalize(F.lit("hELLO world"))).first()[0] == "Hello world"
    names = spark.createDataFrame([(1, "b", "Beta"), (1, "a", "Alpha"), (2, "c", "Gamma")], "k int, o string, v string")
    assert sorted(tuple(r) for r in ordered_string_agg(names, ["k"], "v", "o").collect()) == [(1, "Alpha, Beta"), (2, "Gamma")]
    # A made-up landing file: one JSON array with a byte-order mark and a bare NaN.
    path = os.path.join(scratch, "docs")
    os.makedirs(path)
    with open(os.path.join(path, "batch.json"), "w", encoding="utf-8") as fh:
        fh.write("﻿[" + json.dumps({"id": 1, "A": 1}) + ', {"id": 2, "A": NaN}]')
    rows = landing_rows(read_documents(spark, path)).collect()
    assert [(r.line_no, r.doc_id, r.reason) for r in rows] == [(1, "1", None), (2, "2", None)]
    assert isinstance(rows[0].received_at, dt.datetime)


def test_missing_field(spark):
    from pyspark.sql import functions as F

    from coverlake.operators.quality import missing_field
    df = spark.createDataFrame([("a", '[{"UnitId": "P1"}, {"x": 1}, {"UnitId": null}]'), ("b", "[]")], "k string, j string")
    got = sorted(tuple(r) for r in missing_field(df, F.try_parse_json("j"), "UnitId", "k").collect())
    assert got == [("a", 2), ("a", 3)]


def test_unflatten_round_trip(spark):
    df = spark.createDataFrame([(1, (2, (3,)))], "id int, a struct<b:int, c:struct<d:int>>")
    flat = schema.flatten(df)
    assert schema.unflatten(flat, df.schema).collect() == df.collect()
    partial = spark.createDataFrame([(1, 2)], "id int, a_b int")
    assert tuple(schema.unflatten(partial, df.schema).first()) == (1, (2, (None,)))


def test_exceptions_and_cohort(spark, small):
    from coverlake.plans import reconcile, reports
    rows = spark.createDataFrame([("P1", 1), ("P2", 2)], "policy_number string, x int")
    accepted = spark.createDataFrame([("P1",)], "policy_number string")
    assert [r.policy_number for r in reconcile.apply_exceptions(rows, accepted).collect()] == ["P2"]
    full = reports.cat_exposure_lapsed(spark, small)
    some = [r.policy_number for r in full.select("policy_number").distinct().limit(2).collect()]
    cohort = spark.createDataFrame([(p,) for p in some], "policy_number string")
    part = reports.cat_exposure_lapsed(spark, small, cohort=cohort)
    assert part.count() == full.where(full.policy_number.isin(some)).count()


def test_cluster_settings():
    from coverlake.session import cluster_settings
    s = cluster_settings(1000, 4)
    assert s["spark.sql.shuffle.partitions"] == "12000" and s["spark.sql.files.maxPartitionBytes"] == "256m"
    assert cluster_settings(2, 2, 512)["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "64m"
