"""Removal of common lines against a plain statement of its rule, and its reversal."""

import os
from collections import Counter

import duckdb
import numpy as np

from coverlake.llm import line_dedup

SCHEMA = "doc_id long, text string, n_lines string"


def _expected(rows, least):
    texts = [(text or "").split("\n") for _, text, _ in rows]
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    held = Counter(k for lines in texts for k in {key(line) for line in lines} if k)
    out = []
    for (doc, *_), lines in zip(rows, texts, strict=True):
        kept = [line for line in lines if held[key(line)] < least]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def _found(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def _rows():
    rng = np.random.default_rng(3)
    lines = ["Menu", " menu\t", "MENÜ", "menü", "", "  ", "\r", "a b", "a  b", " menu", *map(str, range(40))]
    rows = [(i, "\n".join(rng.choice(lines, rng.integers(0, 9))), "x") for i in range(150)]
    return rows + [(7, "Menu\nmenu", None), (None, "menu", "x"), (None, None, None), (900, "", "x"), (901, "\n".join(["menu", "new"] * 5000) + "y" * 100_000, "x")]


def test_common_lines_leave_every_document(spark, scratch):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    index = line_dedup.LineIndex(spark, scratch, 4)
    index.insert(docs)
    expected = _expected(rows, 4)
    assert _found(index.drop_common_lines(docs)) == expected
    assert _found(index.drop_common_lines(docs, most_bytes=0)) == expected  # without filters in the tasks


def test_deleted_documents_give_their_lines_back(spark, scratch):
    rows = _rows()
    parts = [spark.createDataFrame(rows[i::3], SCHEMA) for i in range(3)]
    index = line_dedup.LineIndex(spark, scratch, 4)
    for part in parts:
        index.insert(part)
    index.delete(parts[1])
    left = rows[0::3] + rows[2::3]
    assert _found(index.drop_common_lines(parts[0].union(parts[2]))) == _expected(left, 4)
    index.delete(parts[0])
    index.delete(parts[2])
    assert index.filters().slots.sum() == 0


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    index = line_dedup.LineIndex(spark, scratch)
    assert index.drop_common_lines(docs).count() == 0
    index.insert(docs)
    assert index.drop_common_lines(docs).count() == 0


def test_filter_holds_what_was_put_and_forgets_what_was_taken():
    rng = np.random.default_rng(5)
    hashes = rng.integers(0, 1 << 63, (3000, 2), dtype=np.uint64)
    slots = np.zeros((1024, line_dedup.SLOTS), np.uint32)
    assert line_dedup.put(slots, hashes)

    def held(some):
        first, second, prints = line_dedup.places(some, len(slots))
        return ((slots[first] == prints[:, None]) | (slots[second] == prints[:, None])).any(1)

    assert held(hashes).all()
    line_dedup.take(slots, hashes[:2000])
    assert held(hashes[2000:]).all() and not held(hashes[:2000]).any()
    assert not line_dedup.put(np.zeros((4, line_dedup.SLOTS), np.uint32), hashes[:17])  # more than there is room for


def test_lines_agree_with_sql(spark, small):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(small, 'documents.parquet')}'")
        expected = sorted(db.execute(line_dedup.COMMON_LINES_SQL).fetchall())
    assert sorted(map(tuple, line_dedup.common_lines(spark, small).collect())) == expected
