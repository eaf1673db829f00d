"""Property tests: Spark expressions agree with plain-Python rules on generated text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coverlake.functions.coerce import clean_double, to_boolean, whole_number
from coverlake.functions.text import base_number, proper_case, renewal_term, split_street

TEXT = st.text(alphabet=st.sampled_from(list("ab Z9-'0 .é\t1x")), max_size=12)
NUMBERS = st.one_of(st.integers(-10**6, 10**6).map(str), st.floats(allow_nan=True, allow_infinity=True).map(repr),
                    st.sampled_from(["3.0", "-2.0", " 7 ", "1e3", "NaN", "nan", "True", "1_000", "", "0x10", "12.5"]))
POLICY = st.builds(lambda s, p, n, t: f"{s}{p}{n}{t}", st.sampled_from(["TX", "GA"]), st.sampled_from(["PA", "CA", "HO"]),
                   st.from_regex(r"[0-9]{9}", fullmatch=True), st.sampled_from(["", "-1", "-12", "-x", "-", "-3-4"]))


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def py_proper(s):
    if s is None:
        return None
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:], s.lower())


def py_street(s):
    if s is None:
        return (None, None, None)
    t = s.strip(" ")
    if t == "":
        return ("", None, None)
    if re.fullmatch(r"[0-9]+", t):
        return (t, t, None)
    if t[0].isdigit() and t[0] in "0123456789":
        if " " in t:
            head, rest = t.split(" ", 1)
            rest = rest.strip(" ")
            return (t, head, rest or None)
        return (t, t, None)
    return (t, None, t)


def py_whole(s):
    t = s.strip(" ")
    return int(t[:-2] if t.endswith(".0") else t) if re.fullmatch(r"-?[0-9]+(\.0)?", t) else None


def py_double(s):
    t = s.strip(" ")
    if t in ("NaN", "nan", "Infinity", "-Infinity", "inf", "-inf") or not re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", t):
        return None
    f = float(t)
    return None if math.isinf(f) or math.isnan(f) else f


def py_term(n):
    if "-" not in n:
        return 0
    rest = n.split("-", 1)[1]
    return int(rest) if re.fullmatch(r"[0-9]+", rest) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=20, max_size=60))
def test_text_rules(spark, values):
    values = values + [None]
    assert spark_values(spark, values, proper_case("v")) == [py_proper(v) for v in values]
    got = spark_values(spark, values, F.struct(*split_street(F.col("v"))))
    assert [tuple(g) for g in got] == [py_street(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBERS, min_size=20, max_size=60))
def test_number_rules(spark, values):
    assert spark_values(spark, values, whole_number("v")) == [py_whole(v) for v in values]
    assert spark_values(spark, values, clean_double("v")) == [py_double(v) for v in values]
    expected_bool = [True if v in ("true", "True", "1") else False if v in ("false", "False", "0") else None for v in values]
    assert spark_values(spark, values, to_boolean("v")) == expected_bool


@settings(max_examples=5, deadline=None)
@given(st.lists(POLICY, min_size=10, max_size=40))
def test_policy_number_rules(spark, values):
    assert spark_values(spark, values, base_number("v")) == [v.split("-", 1)[0] for v in values]
    assert spark_values(spark, values, renewal_term("v")) == [py_term(v) for v in values]


BATCH = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 99)), min_size=1, max_size=6,
                 unique_by=lambda r: r[0] if r[0] is not None else object())


@settings(max_examples=4, deadline=None)
@given(st.lists(BATCH, min_size=1, max_size=4))
def test_upsert_replays_batches(spark, batches):
    import os
    import tempfile

    from coverlake.operators.merge import read_current, upsert
    path = os.path.join(tempfile.mkdtemp(prefix="coverlake-upsert-"), "t")
    expected_keyed, expected_null = {}, []
    for n, batch in enumerate(batches):
        # Later batches carry an extra column, so the stored table widens.
        if n % 2:
            df = spark.createDataFrame([(k, v, n) for k, v in batch], "k int, v int, w int")
        else:
            df = spark.createDataFrame(batch, "k int, v int")
        upsert(spark, path, df, ["k"])
        for k, v in batch:
            if k is None:
                expected_null.append((None, v))
            else:
                expected_keyed[k] = (k, v)
    got = sorted(((r.k, r.v) for r in read_current(spark, path).collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    expected = sorted(list(expected_keyed.values()) + expected_null, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert got == expected
