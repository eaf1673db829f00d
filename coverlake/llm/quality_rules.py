"""Quality rules: repetition and length limits, and a likelihood ratio between trusted and raw text.

Every document is counted (words, symbols, repeated lines and phrases) and scored by the mean
log-likelihood ratio of its hashed character trigrams under two multinomials: one of documents
that are trusted, one of the whole corpus.  Text unlike trusted text scores below zero.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.texts import byte_slices, read_documents, word_slices

BUCKETS = 1 << 14
# Trusted documents that the target multinomial is fitted on: those with the smallest hashed ids.
TRUSTED_DOCUMENTS = 10_000
# Mean log-likelihood ratio per trigram from which a document is kept.  Languages that trusted text has
# less of than the corpus lose up to half a point, junk loses more than one.
LEAST_RATIO = -0.8
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
_COLUMNS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
            "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "ratio": pa.float64(), "kept": pa.bool_()}
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # later bytes of a code point


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Hash bucket of the three bytes that start at each place; the last two places have none."""
    a = data.astype(np.uint32)
    code = a[:-2] * np.uint32(0x9E3779B1) + a[1:-1] * np.uint32(0x85EBCA77) + a[2:] * np.uint32(0xC2B2AE3D)
    return (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - 14)


def _whole(limits: np.ndarray, size: int) -> np.ndarray:
    """1 for each place whose trigram lies in one row."""
    weights = np.ones(size, np.uint8)
    for back in (1, 2):
        at = limits[1:] - back
        weights[at[(at >= 0) & (at < size)]] = 0
    return weights


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        trusted = np.array(batch.column("trusted").to_pylist(), bool)
        for row, limits, data in byte_slices(batch.column("text")):
            if len(data) < 3:
                continue
            buckets = trigram_buckets(data)
            whole = _whole(limits, len(buckets))
            of_trusted = np.repeat(trusted[row:row + len(limits) - 1], np.diff(limits))[:len(buckets)]
            counts[0] += np.bincount(buckets, whole, BUCKETS).astype(np.int64)
            if of_trusted.any():
                counts[1] += np.bincount(buckets[of_trusted], whole[of_trusted], BUCKETS).astype(np.int64)
    seen = np.flatnonzero(counts[0])
    yield pa.record_batch({"bucket": pa.array(seen, pa.int32()), "raw": counts[0][seen], "target": counts[1][seen]})


def fit_ratios(docs: DataFrame, trusted: DataFrame, most: int = TRUSTED_DOCUMENTS) -> np.ndarray:
    """Log-likelihood ratio of each trigram bucket, trusted text against the whole corpus.

    ``trusted`` holds the doc_id of trusted documents; at most ``most`` of them, by hashed id, are
    used.  The corpus side counts every document.  Without trusted text every ratio is 0.
    """
    ids = (trusted.select("doc_id").where("doc_id is not null").distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("trusted", F.lit(True)))
    flagged = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left")
               .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    rows = (flagged.mapInArrow(_count_trigrams, "bucket int, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect())  # one row per bucket at most
    counts = np.zeros((2, BUCKETS))
    for bucket, raw, target in rows:
        counts[:, bucket] = raw, target
    if not counts[1].sum():
        return np.zeros(BUCKETS, np.float32)
    share = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BUCKETS)
    return np.log(share[1] / share[0]).astype(np.float32)


def _repeated_lines(data: bytes) -> int:
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def _judge(texts: pa.Array, ratios: np.ndarray, least_ratio: float) -> dict[str, np.ndarray]:
    parts = []
    for part in word_slices(texts):
        data, n_words = part.data, np.diff(part.word_limits)
        first, hashes = part.windows(part.word_hashes(), 5)
        hashes = hashes ^ (part.word_rows()[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        ordered = np.sort(hashes)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        covered = np.zeros(len(part.starts) + 1, np.int32)
        if len(twice):
            again = first[twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes]
            np.add.at(covered, again, 1)
            np.add.at(covered, again + 5, -1)
        repeated = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
        sums = np.zeros(len(data) + 1)
        if len(data) >= 3:
            buckets = trigram_buckets(data)
            np.cumsum(ratios[buckets] * _whole(part.limits, len(buckets)), dtype=float, out=sums[1:-2])
            sums[-2:] = sums[-3]
        chars = np.concatenate([[0], np.cumsum(~_CONTINUES[data])])
        chars = np.concatenate([[0], np.cumsum(chars[part.ends] - chars[part.starts])])
        raw = data.tobytes()
        parts.append((
            n_words, np.diff(chars[part.word_limits]), part.per_row(_SYMBOL[data]),
            np.array([_repeated_lines(raw[a:b]) for a, b in zip(part.limits[:-1], part.limits[1:], strict=True)], np.int64),
            np.diff(repeated[part.word_limits]), np.diff(sums[part.limits]) / np.maximum(np.diff(part.limits) - 2, 1)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio")
    found = dict(zip(names, (np.concatenate(x) for x in zip(*parts, strict=True)), strict=True)) if parts else dict.fromkeys(names, np.zeros(0))
    failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])
    return found | {"base_failed": failed, "kept": ~failed & (found["ratio"] >= least_ratio)}


def quality_scores(docs: DataFrame, ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """One row per document with its counts, score and verdict.

    Words are runs of anything but ASCII white space.  Returned are ``n_words``; ``word_chars``, the
    code points in words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in five-word windows that occur twice
    or more in the text; ``base_failed``, true below ten words or with over a fifth of the words
    repeated; ``ratio``, the mean log-likelihood ratio (0 for texts under three bytes); and
    ``kept``.  A null or empty text has no words and fails.  Other columns are ignored, and repeated
    rows give repeated results.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _judge(batch.column("text"), ratios, least_ratio)
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64())} | {
                name: pa.array(found[name], kind) for name, kind in _COLUMNS.items()})

    kinds = {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, " + ", ".join(f"{name} {kinds[kind]}" for name, kind in _COLUMNS.items()))


def keep_good(docs: DataFrame, ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``quality_scores`` keeps."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judge(batch.column("text"), ratios, least_ratio)["kept"], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids that every label row marks as good quality."""
    return labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder`` against its trusted documents."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    return quality_scores(docs, fit_ratios(docs, trusted_documents(labels)))
