"""Removal of long byte strings that occur more than once, found with suffix arrays.

Spans of text that share an anchor but differ are gathered into shards.  Each shard gets a suffix array,
refined from groups of equal eight-byte beginnings by doubling, up to the length of a window.

An anchor that fills several shards is spread over tasks.  Its shards also return their text in pieces of a few
windows, keyed by what these windows have in common, and the pieces are compared in the same way.  Only
if a piece's key fills several shards again do single windows, by their hashes, have to meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.spans import SPAN_SCHEMA, compare_spans, covered, find_spans, span_rows
from coverlake.llm.texts import BYTE_VALUES, byte_slices, mix, prefix_sums, range_hashes, read_documents
from coverlake.session import materialize

WINDOW_BYTES = 400
PHRASE_BYTES = 32
# Text of one suffix array.
SHARD_BYTES = 2 << 20
# Pieces that a window's length is divided into where an anchor fills several shards.
PIECES = 8


def equal_beginnings(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array sorted by the first ``length`` bytes (eight or more), and the rank of each suffix.

    Suffixes with the same first ``length`` bytes have the same rank.  Only groups that still hold several
    suffixes are sorted again when the compared length doubles.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    head = np.zeros(size, np.uint64)
    for i in range(8):
        head = head << np.uint64(8) | padded[i:i + size]
    order = np.argsort(head, kind="stable")
    heads = head[order]
    new = np.concatenate([[True], heads[1:] != heads[:-1]])
    rank = np.empty(size + 1, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    rank[size] = -1
    known = 8
    while known < length:
        step = min(known, length - known)
        first = np.append(new, True)
        open_ = np.flatnonzero(~(first[:-1] & first[1:]))  # places in groups of several
        if not len(open_):
            break
        suffix = order[open_]
        keys = rank[suffix] << 32 | rank[np.minimum(suffix + step, size)] + 1
        by_key = np.argsort(keys, kind="stable")
        suffix, keys = suffix[by_key], keys[by_key]
        order[open_] = suffix
        new[open_] = np.concatenate([[True], keys[1:] != keys[:-1]])
        starts = open_[new[open_]]
        rank[suffix] = starts[np.cumsum(new[open_]) - 1]
        known += step
    return order, rank[:size]


def _pieces(data: np.ndarray, at: np.ndarray, row: np.ndarray, anchor: np.ndarray, places: np.ndarray, window: int, phrase: int, block: int) -> tuple[np.ndarray, ...]:
    """Runs of up to ``block`` windows whose common text is their key: first window, number of windows, and key.

    The windows begin ``at`` these places of ``data``, in these rows; ``anchor`` is each row's anchor, and ``places`` are the row
    of every byte.  A window is aligned by the first place of its anchor in it, so equal windows get equal keys.
    Of equal runs only one is returned.
    """
    prefix = prefix_sums(BYTE_VALUES[data])
    begin = np.arange(len(data) - phrase + 1)
    phrases = range_hashes(prefix, begin, begin + phrase).view(np.int64)
    anchored = np.flatnonzero(phrases == anchor[places[:len(begin)]])
    aligned = anchored[np.searchsorted(anchored, at)]
    step = (aligned - at) // block
    core = aligned - step * block
    new = np.concatenate([[True], (core[1:] != core[:-1]) | (step[1:] != step[:-1]) | (row[1:] != row[:-1])])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start, core = at[first], core[first]
    key = range_hashes(prefix, core, core + window - block + 1) ^ mix(step[first].astype(np.uint64))
    content = range_hashes(prefix, start, start + count - 1 + window) ^ mix(key)
    one = np.unique(content, return_index=True)[1]
    return first[one], count[one], key[one].view(np.int64)


def _resolve(rows: list[tuple], cut: set[int], window: int, phrase: int, block: int) -> pa.RecordBatch:
    """Repeated windows of the rows of one shard, as runs; of ``cut`` keys also all different pieces, to meet those of other shards."""
    data = np.frombuffer(b"".join(r[5] for r in rows), np.uint8)
    sizes = np.array([len(r[5]) for r in rows])
    begins = np.cumsum(sizes) - sizes
    key, anchor, doc_id, start, counts = (np.array([r[i] for r in rows]) for i in range(5))
    row = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    _, rank = equal_beginnings(data, window)
    at = begins[row] + offset
    group = rank[at]
    often = np.bincount(group, minlength=len(data))[group] > 1
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (often[1:] != often[:-1])])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(row)))
    first, size = first[often[first]], size[often[first]]
    none = np.zeros(len(first), np.int64)
    parts = [(none, none, doc_id[row[first]], start[row[first]] + offset[first], size, np.ones(len(first), bool))]
    texts = [None] * len(first)
    there = np.flatnonzero(np.isin(key, list(cut))[row])
    if len(there):
        piece, size, keys = _pieces(data, at[there], row[there], anchor, np.repeat(np.arange(len(rows)), sizes), window, phrase, block)
        piece = there[piece]
        parts.append((keys, anchor[row[piece]], doc_id[row[piece]], start[row[piece]] + offset[piece], size, np.zeros(len(piece), bool)))
        # A single window is known by its key alone.
        texts += [None if block == 1 else data[i:i + n - 1 + window].tobytes() for i, n in zip(at[piece].tolist(), size.tolist(), strict=True)]
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
    return pa.record_batch([*(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), pa.array(texts, pa.binary())],
                           ["key", "anchor", "doc_id", "start", "count", "repeated", "text"])


def _in_parts(spans: DataFrame, window: int, part_bytes: int) -> DataFrame:
    """Add ``part``: 0, or the part that a span belongs to if the text of its key would fill more than one."""
    size = F.sum(F.col("count") + F.lit(window - 1).cast("long"))
    crowded = spans.groupBy("key").agg(F.ceil(size / part_bytes).alias("parts")).where("parts > 1")
    part = F.coalesce(F.pmod(F.xxhash64("doc_id", "start"), F.col("parts")) + 1, F.lit(0)).cast("int")
    return spans.join(crowded, "key", "left").withColumn("part", part).drop("parts")


def _compare_texts(rows: DataFrame, window: int, phrase: int, block: int, shard_bytes: int) -> DataFrame:
    """Compare the windows in the ``text`` of rows with one ``key``, shard by shard.

    A key whose text fills several shards also gives its different pieces of ``block`` windows, with new keys, to be compared again.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, cut, last = [], 0, set(), None
        for batch in batches:
            for part, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                place = (row[0], part, row[2], row[3])
                if place == last:  # a copy of the same document's row
                    continue
                same = last is not None and place[:2] == last[:2]
                if held and size + len(row[5]) > (shard_bytes if same else shard_bytes // 2):
                    yield _resolve(held, cut | ({row[0]} if same else set()), window, phrase, block)
                    held, size, cut = [], 0, {row[0]} if same else set()
                if part:
                    cut.add(row[0])
                held.append(row)
                size += len(row[5])
                last = place
        if held:
            yield _resolve(held, cut, window, phrase, block)

    columns = ["part", "key", "anchor", "doc_id", "start", "count", "text"]
    return (rows.repartition("key", "part").sortWithinPartitions("key", "part", "doc_id", "start").select(columns)
            .mapInArrow(shards, "key long, anchor long, doc_id long, start int, count int, repeated boolean, text binary"))


def repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, phrase: int = PHRASE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Spans (``doc_id``, ``start``, ``count``) of the ``window``-byte strings that also start anywhere else."""
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, limits, data in byte_slices(batch.column("text")):
                if len(data) >= window:
                    prefix = prefix_sums(BYTE_VALUES[data])
                    at = np.arange(len(prefix) - phrase)
                    phrases = np.append(range_hashes(prefix, at, at + phrase), np.full(phrase - 1, np.iinfo(np.uint64).max))
                    yield span_rows(find_spans(phrases, prefix, limits, window, phrase), ids[row:])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = text.encode()
                for s in wanted:
                    for at in range(0, s["count"], shard_bytes // 2):
                        count = min(shard_bytes // 2, s["count"] - at)
                        rows.append((s["part"], s["key"], s["key"], doc_id, s["start"] + at, count, data[s["start"] + at:s["start"] + at + count - 1 + window]))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            for i in range(0, len(rows), 4096):
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows[i:i + 4096], strict=True), kinds, strict=True)],
                                      ["part", "key", "anchor", "doc_id", "start", "count", "text"])

    spark, docs = docs.sparkSession, docs.select("doc_id", "text").where("doc_id is not null")
    found = materialize(spark, compare_spans(docs.mapInArrow(spans, SPAN_SCHEMA), keep_first=False))
    unsure = _in_parts(found.where("compare").select(F.col("anchor").alias("key"), "doc_id", "start", "count"), window, shard_bytes // 2)
    unsure = unsure.groupBy("doc_id").agg(F.collect_list(F.struct("key", "part", "start", "count")).alias("spans"))
    rows = docs.join(unsure, "doc_id").mapInArrow(texts, "part int, key long, anchor long, doc_id long, start int, count int, text binary")
    by_anchor = materialize(spark, _compare_texts(rows, window, phrase, max(2, window // PIECES), shard_bytes))
    pieces = _in_parts(by_anchor.where("not repeated").drop("repeated"), window, shard_bytes // 2)
    by_piece = materialize(spark, _compare_texts(pieces, window, phrase, 1, shard_bytes))
    single = by_piece.where("not repeated").select(F.col("key").alias("anchor"), F.col("key").alias("content"), "doc_id", "start", "count", F.lit(0).cast("byte").alias("state"))
    columns = ["doc_id", "start", "count"]
    return reduce(DataFrame.union, [x.where("repeated").select(columns) for x in (found, by_anchor, by_piece, compare_spans(single, keep_first=False))])


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document.

    Every byte in a string of ``window`` bytes that also starts anywhere else, in the same document or
    another, is removed; ``n_spans`` counts the removed runs.  Null, empty and shorter texts lose nothing,
    nor do rows without doc_id.  Rows with the same doc_id are taken as copies of one document.
    """
    spans = repeated_strings(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                gone = covered(len(data), found, window) if found else np.zeros(len(data), bool)
                rows.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), data[~gone].tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | {
                n: pa.array(c, k) for n, c, k in zip(("n_bytes", "n_removed", "n_spans", "kept"), columns, (*[pa.int64()] * 3, pa.binary()), strict=True)})

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Cut repeated strings out of every document of ``folder``; digests stand for the kept bytes."""
    return remove_repeated_strings(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
