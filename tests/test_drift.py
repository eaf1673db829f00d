"""Type drift of landed documents against a plain walk through them."""

import math
import os
import re
from collections import defaultdict

import pytest

import brute_documents as brute
from coverlake.plans import drift
from coverlake.sources.tables import read_table


def _values(value, path=""):
    if path:
        yield path, value
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from _values(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from _values(inner, f"{path}[]")


def _type(v):
    if v is None or v in ("NaN", "nan") or isinstance(v, float) and math.isnan(v):
        return None
    return "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float)) else {str: "text", list: "array", dict: "object"}[type(v)]


def _holds(stored, v):
    number = isinstance(v, (int, float)) and not isinstance(v, bool) or isinstance(v, str) and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v.strip())
    return {"number": bool(number), "boolean": v in (True, False, "true", "True", "false", "False", "1", "0")}.get(stored, True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_of_landed_documents(spark, data_dir, folder):
    landing = read_table(spark, os.path.join(data_dir, folder), "landing_docs")
    lines = {}
    for r in landing.collect():
        doc, reason = brute.parse(r.body)
        if not reason:
            key = (r.source, r.file_name, r.line_no)
            lines[key] = (min(r.received_at, lines[key][0]) if key in lines else r.received_at, doc)
    found = defaultdict(list)
    for (source, *line), (at, doc) in lines.items():
        for path, value in _values(doc):
            if _type(value):
                found[source, path, _type(value)].append((at, line, value))
    expected = []
    for (source, path, kind), values in found.items():
        first = {k: min(v[0] for v in found[source, path, k]) for k in ("boolean", "number", "text") if (source, path, k) in found and k != "object"} if kind not in ("object", "array") else {}
        stored = min(first, key=lambda k: (first[k], k)) if first else kind
        expected.append((source, path, kind, len(values), len({str(line) for _, line, _ in values}), min(v[0] for v in values), max(v[0] for v in values),
                         stored, sum(not _holds(stored, v) for *_, v in values)))
    got = drift.schema_drift(landing).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert folder == "sf0.001" or any(r.lost for r in got)
