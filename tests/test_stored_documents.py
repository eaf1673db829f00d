"""Documents in stored tables: purging them from all tables, and putting them together again."""

import json
import math
import os

import pytest

import brute_documents as brute
from coverlake.operators import merge
from coverlake.sources.tables import read_table


DATE = "2026-02-15"


def _rows(store_tables):
    return {name: sorted(map(str, t.frame.collect())) for name, t in store_tables.items()}


def _missing(v):
    return v is None or v in ([], {}) or isinstance(v, float) and math.isnan(v)


def _pruned(v):
    if isinstance(v, dict):
        return {k: p for k, x in v.items() if not _missing(p := _pruned(x))}
    if isinstance(v, list):
        return [None if _missing(p := _pruned(x)) else p for x in v]
    return v


def _same(old, new):
    if isinstance(old, dict) and isinstance(new, dict):
        return old.keys() == new.keys() and all(_same(old[k], new[k]) for k in old)
    if isinstance(old, list) and isinstance(new, list):
        return len(old) == len(new) and all(map(_same, old, new))
    if isinstance(old, str) and isinstance(new, (bool, int, float)):  # text where other documents have numbers or booleans
        return old.lower() == str(new).lower() or not isinstance(new, bool) and float(old) == new
    return old == new and isinstance(old, bool) == isinstance(new, bool)


def _scalars(v):
    return sum(map(_scalars, v.values() if isinstance(v, dict) else v)) if isinstance(v, (dict, list)) else int(not _missing(v))


def test_untouched_buckets_keep_their_files(spark, scratch):
    path = os.path.join(scratch, "t")
    merge.upsert(spark, path, spark.range(2000).selectExpr("id", "'a' v"), ["id"])
    files = set(merge.read_current(spark, path).inputFiles())
    merge.upsert(spark, path, spark.createDataFrame([(7, "b")], "id long, v string"), ["id"])
    now = merge.read_current(spark, path)
    assert len(files - set(now.inputFiles())) == 1 and len(set(now.inputFiles()) - files) == 1 and len(files) >= merge.BUCKETS
    assert now.count() == 2000 and now.where("v = 'b'").count() == 1
