"""Removes lines that many documents share, and takes the removal back when documents go.

A line index holds, for every distinct line of the corpus, the exact number of documents with it.
The lines of enough documents also stand in cuckoo filters, one per shard of the line hashes, which
can forget a line again.  Inserting or deleting documents changes the counts, and only lines that
cross the limit enter or leave a filter.  Texts are then cleaned in one pass that asks the filters;
rare lines that a filter takes for common ones are looked up exactly beforehand.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from coverlake.llm.texts import mix, read_documents
from coverlake.operators.merge import versions
from coverlake.session import run_dir

LEAST_DOCUMENTS = 10
SHARDS = 4096
SLOTS = 4  # fingerprints in a bucket
FULLEST = 0.8  # share of slots in use at which a filter is built anew, larger
# Filters up to this size go to every task; larger ones are replaced by a join with the counts.
MOST_FILTER_BYTES = 64 << 20
_KEY = "shard int, high long, low long"


def line_hashes(text: bytes | None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A text's lines, a row of two 64-bit hashes for each, and which lines have a key.

    A key is the line without white space at its ends, A-Z in lower case.
    """
    lines = (text or b"").split(b"\n")
    keys = [line.strip().lower() for line in lines]
    hashes = np.frombuffer(b"".join(map(xxh3_128_digest, keys)), np.uint64).reshape(-1, 2)
    return lines, hashes, np.fromiter(map(bool, keys), bool, len(keys))


def _shards(hashes: np.ndarray) -> np.ndarray:
    return (hashes[:, 0] % np.uint64(SHARDS)).astype(np.int32)


def _count_lines(sign: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                _, hashes, keyed = line_hashes(text)
                found.update({row.tobytes() for row in hashes[keyed]})
            hashes = np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2)
            yield pa.record_batch({"shard": _shards(hashes), "high": hashes[:, 0].view(np.int64), "low": hashes[:, 1].view(np.int64),
                                   "change": np.fromiter(found.values(), np.int64, len(found)) * sign})
    return count


def places(hashes: np.ndarray, buckets: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both buckets and the fingerprint of each hash, in filters of so many buckets (powers of two)."""
    prints = np.maximum(hashes[:, 1] & np.uint64(0xFFFFFFFF), 1).astype(np.uint32)
    most = np.asarray(buckets, np.int64) - 1
    first = (hashes[:, 1] >> np.uint64(32)).astype(np.int64) & most
    return first, other_bucket(first, prints, most), prints


def other_bucket(bucket: np.ndarray, prints: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    return bucket ^ (mix(prints.astype(np.uint64)).astype(np.int64) & most)


def put(slots: np.ndarray, hashes: np.ndarray, rounds: int = 200) -> bool:
    """Add hashes to a filter; False if it is too full, and then unusable.

    In every round each bucket takes one waiting fingerprint; a full one sends another on to its second bucket.
    """
    bucket, _, prints = places(hashes, len(slots))
    for turn in range(rounds):
        if not len(bucket):
            return True
        _, now = np.unique(bucket, return_index=True)
        at, free = bucket[now], slots[bucket[now]] == 0
        column = np.where(free.any(1), free.argmax(1), (turn + at) % SLOTS)
        out = slots[at, column]
        slots[at, column] = prints[now]
        waits = np.ones(len(bucket), bool)
        waits[now] = False
        bucket, prints = np.concatenate([bucket[waits], at[out > 0]]), np.concatenate([prints[waits], out[out > 0]])
        bucket = other_bucket(bucket, prints, len(slots) - 1)
    return not len(bucket)


def take(slots: np.ndarray, hashes: np.ndarray) -> None:
    """Remove hashes that were put into the filter."""
    for first, second, wanted in zip(*places(hashes, len(slots)), strict=True):
        for bucket in (first, second):
            found = np.flatnonzero(slots[bucket] == wanted)
            if len(found):
                slots[bucket, found[0]] = 0
                break


def _new_filter(hashes: np.ndarray) -> np.ndarray:
    buckets = 1 << max(0, int(np.ceil(np.log2(max(1, len(hashes)) / (SLOTS * FULLEST)))))
    while not put(slots := np.zeros((buckets, SLOTS), np.uint32), hashes):
        buckets *= 2
    return slots


def _update_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filters of the partition's shards, from their old filters and the lines that were or are common."""
    parts = list(batches)
    if not parts:
        return
    rows = pa.Table.from_batches(parts)
    old, lines = rows.filter(pc.is_valid(rows["slots"])), rows.filter(pc.is_null(rows["slots"])).sort_by("shard")
    stored = dict(zip(old["shard"].to_pylist(), old["slots"].to_pylist(), strict=True))
    shards, starts = np.unique(lines["shard"].to_numpy(), return_index=True)
    hashes = np.stack([lines["high"].to_numpy(), lines["low"].to_numpy()], 1).view(np.uint64)
    was, now = (lines[name].to_numpy(zero_copy_only=False) for name in ("was_common", "is_common"))
    for shard, start, end in zip(shards, starts, [*starts[1:], len(lines)], strict=True):
        keys, before, after = hashes[start:end], was[start:end], now[start:end]
        slots = np.frombuffer(stored.pop(int(shard), b""), np.uint32).reshape(-1, SLOTS).copy()
        if not after.any():
            continue
        if after.sum() > FULLEST * slots.size:
            slots = _new_filter(keys[after])
        else:
            take(slots, keys[before & ~after])
            if not put(slots, keys[after & ~before]):
                slots = _new_filter(keys[after])
        yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "slots": pa.array([slots.tobytes()], pa.binary())})


class Filters:
    """The filters of all shards side by side, and hashes that they wrongly hold."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.buckets, self.starts = np.ones(SHARDS, np.int64), np.zeros(SHARDS, np.int64)
        parts, at = [np.zeros((1, SLOTS), np.uint32)], 1  # a shard without lines has the empty bucket 0
        for shard, slots in rows:
            parts.append(np.frombuffer(slots, np.uint32).reshape(-1, SLOTS))
            self.buckets[shard], self.starts[shard] = len(parts[-1]), at
            at += len(parts[-1])
        self.slots, self.wrong = np.concatenate(parts), frozenset()

    def held(self, hashes: np.ndarray) -> np.ndarray:
        shards = _shards(hashes)
        first, second, prints = places(hashes, self.buckets[shards])
        start = self.starts[shards]
        found = (self.slots[start + first] == prints[:, None]).any(1) | (self.slots[start + second] == prints[:, None]).any(1)
        if self.wrong:
            found[[i for i in np.flatnonzero(found) if hashes[i].tobytes() in self.wrong]] = False
        return found


class LineIndex:
    """Document counts of all lines under ``path``, a folder that all executors share.

    Every change writes a new version beside the last; a change that breaks off leaves the last one valid.
    Each row of the given documents counts as a document of its own, with or without a doc_id.
    """

    def __init__(self, spark: SparkSession, path: str, least_documents: int = LEAST_DOCUMENTS):
        self.spark, self.path, self.least = spark, path, least_documents

    def _read(self, part: str) -> DataFrame | None:
        done = versions(self.spark, f"{self.path}/filters")
        return self.spark.read.parquet(f"{self.path}/{part}/v={done[-1]}") if done else None

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of new documents."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take back the lines of documents that were inserted before, with the same texts."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, sign: int) -> None:
        version = (versions(self.spark, f"{self.path}/filters") or [0])[-1] + 1
        rows = docs.select("text").mapInArrow(_count_lines(sign), f"{_KEY}, change long").withColumn("before", F.lit(0).cast("long"))
        counts, filters = self._read("counts"), self._read("filters")
        if counts is not None:
            rows = rows.unionByName(counts.where("documents > 0").select("shard", "high", "low", F.lit(0).cast("long").alias("change"), F.col("documents").alias("before")))
        # Tasks have counted their own documents, so a line that all of them share sends few rows.
        (rows.repartition("shard").groupBy("shard", "high", "low").agg(F.sum("before").alias("before"), (F.sum("before") + F.sum("change")).alias("documents"))
         .write.mode("overwrite").parquet(f"{self.path}/counts/v={version}"))
        common = (self.spark.read.parquet(f"{self.path}/counts/v={version}")
                  .where((F.col("before") >= self.least) | (F.col("documents") >= self.least))
                  .select("shard", "high", "low", (F.col("before") >= self.least).alias("was_common"), (F.col("documents") >= self.least).alias("is_common"),
                          F.lit(None).cast("binary").alias("slots")))
        if filters is not None:
            common = common.unionByName(filters, allowMissingColumns=True)
        common.repartition("shard").mapInArrow(_update_filters, "shard int, slots binary").write.mode("overwrite").parquet(f"{self.path}/filters/v={version}")

    def filters(self, most_bytes: int = MOST_FILTER_BYTES) -> Filters | None:
        """The current filters for use in every task, or None if they are larger than ``most_bytes``."""
        stored = self._read("filters")
        if stored is None:
            return Filters([])
        if (stored.agg(F.sum(F.length("slots"))).first()[0] or 0) > most_bytes:
            return None
        filters = Filters([tuple(row) for row in stored.collect()])

        def wrongly_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = np.stack([batch.column("high").to_numpy(), batch.column("low").to_numpy()], 1).view(np.uint64)
                yield batch.filter(pa.array(filters.held(hashes)))

        # One rare line in some 500 million shares a fingerprint with a common one.
        rare = self._read("counts").where((F.col("documents") > 0) & (F.col("documents") < self.least)).select("high", "low")
        filters.wrong = frozenset(np.array(tuple(row), np.int64).tobytes() for row in rare.mapInArrow(wrongly_held, "high long, low long").collect())
        return filters

    def drop_common_lines(self, docs: DataFrame, most_bytes: int = MOST_FILTER_BYTES) -> DataFrame:
        """doc_id, the ``text`` without lines that ``least_documents`` or more documents have, ``n_lines`` before and ``n_dropped``.

        ``docs`` are documents of the index.  Lines are compared without white space at their ends and without
        regard to the case of A-Z; lines of white space alone stay.  A null text is an empty one, with one
        empty line.  Repeated rows give repeated results; other columns are ignored.
        """
        filters = self.filters(most_bytes)
        if filters is not None:
            return docs.select("doc_id", "text").mapInArrow(_drop_lines(lambda hashes, _: filters.held(hashes)), _CLEANED)
        # The common lines of each distinct text, by a join with the counts, travel to the text.
        common = self._read("counts").where(F.col("documents") >= self.least).select("high", "low")
        keyed = docs.select("doc_id", "text", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
        found = (keyed.select("digest", "text").mapInArrow(_lines_of_texts, "digest binary, high long, low long").join(common, ["high", "low"], "left_semi")
                 .groupBy("digest").agg(F.collect_set(F.struct("high", "low")).alias("common")))
        return keyed.join(found, "digest", "left").select("doc_id", "text", "common").mapInArrow(_drop_lines(_listed), _CLEANED)


_CLEANED = "doc_id long, text string, n_lines long, n_dropped long"


def _lines_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digest, text in zip(batch.column("digest").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist(), strict=True):
            _, hashes, keyed = line_hashes(text)
            rows = np.unique(hashes[keyed], axis=0).view(np.int64)
            yield pa.record_batch({"digest": pa.array([digest] * len(rows), pa.binary()), "high": rows[:, 0], "low": rows[:, 1]})


def _listed(hashes: np.ndarray, common: list[dict] | None) -> np.ndarray:
    wanted = {np.array([x["high"], x["low"]], np.int64).tobytes() for x in common or ()}
    return np.fromiter((row.tobytes() in wanted for row in hashes), bool, len(hashes))


def _drop_lines(common: Callable[[np.ndarray, list | None], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            listed = batch.column("common").to_pylist() if "common" in batch.schema.names else [None] * len(texts)
            kept, n_lines, n_dropped = [], [], []
            for text, own in zip(texts, listed, strict=True):
                lines, hashes, keyed = line_hashes(text)
                gone = keyed & common(hashes, own)
                kept.append(b"\n".join(line for line, out in zip(lines, gone, strict=True) if not out))
                n_lines.append(len(lines))
                n_dropped.append(int(gone.sum()))
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string()),
                                   "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})
    return drop


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Index the lines of all documents in ``folder`` and drop those that ten or more documents share."""
    docs = read_documents(spark, folder)
    index = LineIndex(spark, run_dir(spark, "line_index"))
    index.insert(docs)
    return index.drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


COMMON_LINES_SQL = r"""
WITH lines AS (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS i FROM documents),
keyed AS (SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
common AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""
