"""Ranked search for passages: the best documents of the whole corpus for each query text.

A document's score for a query is an inner product: the query has a 1 for each of its terms, the
document a weight for each term, and all weights are whole numbers.  Every task arranges the
documents it reads in ball trees.  No document of a ball scores more than the ball's centre plus the
query's length times the radius, so the search takes the most promising ball first and stops at the
first one whose bound lies below the results so far.  Bounds are rounded up, scores are exact.
"""

from __future__ import annotations

import heapq
import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.llm.texts import read_documents
from coverlake.session import run_dir

MOST_RESULTS = 10
# Queries searched for in one pass over the documents.
BLOCK = 1000
LEAF = 64
# How much a rounding error in a squared distance or a bound may come to, as a share.
SLACK = 1e-9
# Letters and digits of ASCII and all other characters are parts of terms, A-Z in lower case.
_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | bytes | None) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text or b"").translate(_TERMS).split()


@dataclass
class Rows:
    """Sparse vectors: the terms and weights of all documents one after another."""

    docs: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def pick(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.starts, append=len(self.terms))[rows]
        starts = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return Rows(self.docs[rows], starts, self.terms[places], self.weights[places])


@dataclass
class Ball:
    centre: np.ndarray
    radius: float
    rows: Rows | None  # of a leaf
    halves: tuple[Ball, ...] = ()

    def most(self, query: np.ndarray) -> float:
        """No document in the ball scores more."""
        return (self.centre[query].sum() + math.sqrt(len(query)) * self.radius) * (1 + SLACK) + 1


def grow(rows: Rows, n_terms: int) -> Ball:
    """A ball tree, halved between two far documents until a ball has few documents."""
    weights = rows.weights.astype(float)
    lengths = rows.sums(weights * weights)

    def distances(point: np.ndarray) -> np.ndarray:
        return np.maximum(lengths - 2 * rows.sums(weights * point[rows.terms]) + point @ point, 0)

    def vector(row: int) -> np.ndarray:
        one = rows.pick(np.array([row]))
        return np.bincount(one.terms, one.weights, n_terms)

    centre = np.bincount(rows.terms, weights, n_terms) / len(rows.docs)
    off = distances(centre)
    radius = math.sqrt(off.max() + SLACK * lengths.max())
    if len(rows.docs) <= LEAF:
        return Ball(centre, radius, rows)
    one = vector(int(off.argmax()))
    two = vector(int(distances(one).argmax()))
    order = np.argsort(rows.sums(weights * (one - two)[rows.terms]), kind="stable")
    half = len(order) // 2
    return Ball(centre, radius, None, tuple(grow(rows.pick(part), n_terms) for part in (order[:half], order[half:])))


def search_ball(ball: Ball, query: np.ndarray, wanted: np.ndarray, best: list[tuple[int, float]], most: int) -> list[tuple[int, float]]:
    """The ``most`` best of ``best`` and the documents in ``ball``, as (-score, doc_id) in order.

    ``wanted`` is true at the query's terms.
    """
    waiting, turn = [(-ball.most(query), 0, ball)], 0
    while waiting:
        bound, _, ball = heapq.heappop(waiting)
        if len(best) == most and bound > best[-1][0]:
            break
        for half in ball.halves:
            heapq.heappush(waiting, (-half.most(query), turn := turn + 1, half))
        if ball.rows:
            scores = ball.rows.sums(np.where(wanted[ball.rows.terms], ball.rows.weights, 0))
            found = np.flatnonzero(scores >= (-best[-1][0] if len(best) == most else 1))
            if len(found):
                best = sorted(best + list(zip((-scores[found]).tolist(), ball.rows.docs[found].tolist(), strict=True)))[:most]
    return best


def _count_terms(ids: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, uses = [], [], []
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                words = terms(text)
                known = {ids[word]: n for word, n in Counter(words).items() if word in ids}
                sizes.append(len(words))
                found.append(list(known))
                uses.append(list(known.values()))
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "n": pa.array(sizes, pa.int64()),
                                   "terms": pa.array(found, pa.list_(pa.int32())), "uses": pa.array(uses, pa.list_(pa.int64()))})
    return count


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term, docs = np.unique(batch.column("terms").flatten().to_numpy(), return_counts=True)
        yield pa.record_batch({"term": pa.array(term, pa.int32()), "docs": pa.array(docs, pa.int64())})


def _search_block(spark: SparkSession, docs: DataFrame, items: dict[int, set[bytes]], most: int) -> DataFrame:
    ids = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    path = run_dir(spark, "query_terms")
    docs.select("doc_id", "text").mapInArrow(_count_terms(ids), "doc_id long, n long, terms array<int>, uses array<long>").where("n > 0").write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, length = counted.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = np.zeros(len(ids), np.int64)
    for term, n in counted.select("terms").mapInArrow(_count_documents, "term int, docs long").groupBy("term").agg(F.sum("docs")).collect():
        held[term] = n
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    queries = {item: np.array(sorted(ids[term] for term in own), np.int64) for item, own in items.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, float]]] = {item: [] for item in queries}
        for batch in batches:
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            term, uses = batch.column("terms").flatten().to_numpy(), batch.column("uses").flatten().to_numpy()
            norm = np.array([10 + 90 * n * n_docs // length for n in batch.column("n").to_pylist()], np.int64)
            weights = rarity[term] * (1_000_000_000 * uses // (1000 * uses + 8 * np.repeat(norm, sizes)))
            some = np.flatnonzero(sizes)
            if not len(some):
                continue
            tree = grow(Rows(batch.column("row").to_numpy()[some], (np.cumsum(sizes) - sizes)[some], term, weights), len(ids))
            wanted = np.zeros(len(ids), bool)
            for item, query in queries.items():
                wanted[query] = True
                best[item] = search_ball(tree, query, wanted, best[item], most)
                wanted[query] = False
        rows = [(item, doc, -score) for item, found in best.items() for score, doc in found]
        yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 3,
                              names=["item_id", "row", "score"])

    # Documents without an id come last among equal scores.
    row = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("row")
    return counted.select(row, "n", "terms", "uses").mapInArrow(search, "item_id long, row long, score long")


def search_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, most: int = MOST_RESULTS, block: int = BLOCK) -> DataFrame:
    """The ``most`` best documents for each item: item_id, ``rank`` from 1, doc_id and ``score``.

    Only scores above 0 are returned, equal ones by ascending doc_id.  Rows of ``items`` that share an
    item_id are one item with the terms of all; items without terms, or without an id, have no
    results.  Each row of ``docs`` is ranked for itself, also if its doc_id repeats; other columns of
    both tables are ignored.
    """
    found = spark.createDataFrame([], "item_id long, row long, score long")
    texts = items.where("item_id is not null").groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    for part in batched(texts.toLocalIterator(), block):
        own = {row.item_id: words for row in part if (words := set(terms(row.text)))}
        if own:
            found = found.unionByName(_search_block(spark, docs, own, most))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "row"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= most)
            .select("item_id", "rank", F.nullif("row", F.lit((1 << 63) - 1)).alias("doc_id"), "score"))


def ranked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of ``folder`` for each benchmark item."""
    return search_documents(spark, read_documents(spark, folder), spark.read.parquet(os.path.join(folder, "benchmark.parquet")))


RANKED_PASSAGES_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
uses AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM uses GROUP BY doc_id),
totals AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS length FROM sizes),
weights AS (SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM uses, totals GROUP BY term, n_docs),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // length))))::BIGINT AS score
  FROM asked JOIN uses USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
