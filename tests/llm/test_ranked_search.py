"""Ranked search against a plain statement of its score."""

import math
import os
import re
from collections import Counter

import duckdb
import numpy as np

from coverlake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(docs, items, most):
    terms = lambda text: TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    counts = [(doc, Counter(terms(text))) for doc, text, _ in docs]
    counts = [(doc, c) for doc, c in counts if c]
    n_docs, length = len(counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in asked.items():
        found = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words if c[t])
            if score:
                found.append((-score, doc is None, doc or 0))
        rows += [(item, rank, None if no_id else doc, -score) for rank, (score, no_id, doc) in enumerate(sorted(found)[:most], 1)]
    return sorted(rows)


def test_search_finds_the_best_documents(spark):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(300)] + ["Ünder", "ünder", "x-y", "A1", "a1"]
    share = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=share / share.sum()))
    docs = [(i, text(rng.integers(1, 60)), "x") for i in range(700)]
    docs += [(1000 + i, docs[5][1], None) for i in range(30)]  # copies tie
    docs += [(5, docs[5][1], "x"), (None, docs[9][1], "x"), (2000, None, "x"), (2001, "", "x"), (2002, " .,;", "x"), (2003, text(40_000), "x")]
    items = [(i, text(12)) for i in range(25)] + [(30, docs[5][1]), (31, None), (32, "nowhere"), (33, "w1"), (33, "w2"), (None, "w3")]
    tables = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    expected = _expected(docs, items, 10)
    assert sorted(map(tuple, ranked_search.search_documents(spark, *tables).collect())) == expected
    assert sorted(map(tuple, ranked_search.search_documents(spark, *tables, block=11).collect())) == expected


def test_balls_hold_their_documents():
    """No document scores more than the bound of any ball around it."""
    rng = np.random.default_rng(2)
    dense = rng.integers(0, 10**9, (500, 40)) * (rng.random((500, 40)) < 0.2)
    dense[100:200] = dense[100]
    dense[:, 0] += 1
    row, term = np.nonzero(dense)
    tree = ranked_search.grow(ranked_search.Rows(np.arange(500), np.searchsorted(row, np.arange(500)), term, dense[row, term]), 40)
    query = np.array([1, 5, 7])

    def check(ball):
        docs = ball.rows.docs if ball.rows else np.concatenate([check(half) for half in ball.halves])
        assert dense[docs][:, query].sum(1).max() <= ball.most(query)
        return docs

    assert sorted(check(tree)) == list(range(500))


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search_documents(spark, docs, items).count() == 0
    assert ranked_search.search_documents(spark, items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).count() == 0


def test_search_agrees_with_sql(spark, small):
    with duckdb.connect() as db:
        for name in ("documents", "benchmark"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(small, name)}.parquet'")
        expected = sorted(db.execute(ranked_search.RANKED_PASSAGES_SQL).fetchall())
    assert sorted(map(tuple, ranked_search.ranked_passages(spark, small).collect())) == expected
