"""The interaction of filters against running them one by one in every order."""

import os
import re
from collections import defaultdict
from itertools import permutations

import duckdb

from coverlake.llm import filter_audit


def _expected(docs, labels):
    good, toxic = ({doc for doc, *marks in labels if marks[i] == 1} for i in (0, 1))
    first = {}
    for doc, text, _ in docs:
        if doc is not None:
            first[text or ""] = min(first.get(text or "", doc), doc)
    parts = defaultdict(list)
    for doc, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": doc is not None and first[text] < doc}
        parts[source or ""].append(({x for x, failed in fails.items() if failed}, doc in good, doc in toxic))
    rows = []
    for part, held in parts.items():
        removed_by, own = defaultdict(int), []
        for order in permutations("ABCDE"):
            left = list(held)
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                failing = [x for x in held if letter in x[0]]
                removed_by[letter] += len(gone)
                own.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone), sum(len(x[0]) == 1 for x in failing),
                            sum(x[1] for x in gone), sum(x[2] for x in gone)))
        rows += [(*row, removed_by[row[1][row[2] - 1]]) for row in own]
    return sorted(rows)


def test_every_order_of_the_filters(spark):
    long = " ".join(f"w{i}" for i in range(250))
    docs = [(1, long, "a"), (2, long, "b"), (3, long + " #", "a"), (4, "few words", "a"), (5, "word " * 300, None), (6, "WORD " * 300 + "|", ""), (7, None, "a"), (8, "", "b"),
            (9, long.upper(), "b"), (9, long.upper(), "b"), (None, long, "a"), (None, long, None), (10, "ü" * 200_000 + long, "a"), (11, "few words", "b"), (12, "few words", "b")]
    labels = [(1, 1, 0), (2, 1, 0), (4, 1, 0), (5, 0, 1), (6, None, 1), (9, 1, 1), (None, 1, 1)]
    frames = spark.createDataFrame(docs, "doc_id long, text string, source string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_audit.audit_filters(spark, *frames).collect())) == _expected(docs, labels)
    clashing = frames[0].selectExpr("*", "'x' part", "'x' mask", "'x' digest", "'x' good")
    assert filter_audit.audit_filters(spark, clashing, frames[1]).count() == 3 * 600
    assert filter_audit.audit_filters(spark, frames[0].limit(0), frames[1]).count() == 0


def test_audit_agrees_with_sql(spark, small):
    with duckdb.connect() as db:
        for name in ("documents", "labels"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(small, name)}.parquet'")
        expected = sorted(db.execute(filter_audit.FILTER_INTERACTIONS_SQL).fetchall())
    assert sorted(map(tuple, filter_audit.filter_interactions(spark, small).collect())) == expected
