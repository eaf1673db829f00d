"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits.  Two fingerprints that differ in at most three bits agree in one of four
16-bit blocks, so each joins the groups of its four blocks, and a binary trie of each group is joined
with itself.  Documents with the same fingerprint are one entry throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.components import connected_components
from coverlake.llm.texts import read_documents
from coverlake.session import materialize

SHINGLE_WORDS = 3
MOST_BITS = 3
BLOCKS = 4
_SEED = 42
# Node pairs that are split at a time.
_FRONTIER = 1 << 18


def fingerprint_bits(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - size + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(size, len(words)) - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document.

    Texts are lower-cased in A-Z and split at ASCII white space; a text with fewer words than a
    shingle is one shingle, and a null, empty or blank text has fingerprint 0.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint_bits(x, size) for x in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "bits": pa.array(bits.view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, bits long")


def trie_links(keys: np.ndarray, most: int = MOST_BITS, depth: int = 0) -> np.ndarray:
    """Links between sorted, distinct 64-bit keys such that keys within ``most`` bits are connected.

    Only keys that agree in their first ``depth`` bits are compared.  The trie's nodes are ranges of the
    sorted keys.  Pairs of nodes at the same depth are split bit by bit, and dropped when their keys
    differ in more than ``most`` bits so far.  Keys that are connected already get no further link.
    """
    parent = np.arange(len(keys))

    def roots(nodes: np.ndarray) -> np.ndarray:
        while True:
            up = parent[nodes]
            if (up == nodes).all():
                return nodes
            parent[nodes] = parent[up]
            nodes = parent[up]

    links: list[tuple[int, int]] = []
    # Columns: first and last+1 key of one node, the same of the other, depth, bits that differ so far.
    heads = keys >> np.uint64(64 - depth) if depth else np.zeros(len(keys), np.uint64)
    limits = np.concatenate([[0], np.flatnonzero(heads[1:] != heads[:-1]) + 1, [len(keys)]])
    first = np.stack((limits[:-1], limits[1:], limits[:-1], limits[1:], np.full(len(limits) - 1, depth), np.zeros(len(limits) - 1, int)), 1)
    todo = [first[first[:, 1] - first[:, 0] > 1]]
    while todo:
        pairs = todo.pop()
        if len(pairs) > _FRONTIER:
            todo.append(pairs[_FRONTIER:])
            pairs = pairs[:_FRONTIER]
        a, a_end, b, b_end, depth, differ = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = (x != y) & (np.bitwise_count(keys[x] ^ keys[y]) <= most)
            for i, j in zip(x[near].tolist(), y[near].tolist(), strict=True):
                p, q = int(roots(np.array([i]))[0]), int(roots(np.array([j]))[0])
                if p != q:
                    parent[max(p, q)] = min(p, q)
                    links.append((i, j))
            pairs = pairs[~single]
            a, a_end, b, b_end, depth, differ = pairs.T
        if not len(pairs):
            continue
        bit = np.uint64(1) << (63 - depth).astype(np.uint64)
        a_mid, b_mid = _first_set(keys, a, a_end, bit), _first_set(keys, b, b_end, bit)
        same = a == b
        split = [np.stack(x, 1) for x in (
            (a, a_mid, b, b_mid, depth + 1, differ), (a_mid, a_end, b_mid, b_end, depth + 1, differ),
            (a, a_mid, b_mid, b_end, depth + 1, differ + 1))]
        split.append(np.stack((a_mid, a_end, b, b_mid, depth + 1, differ + 1), 1)[~same])
        pairs = np.concatenate(split)
        pairs = pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (pairs[:, 5] <= most)]
        pairs = pairs[~((pairs[:, 0] == pairs[:, 2]) & (pairs[:, 1] - pairs[:, 0] == 1))]
        todo.append(pairs)
    return np.array(links, np.int64).reshape(-1, 2)


def _first_set(keys: np.ndarray, start: np.ndarray, end: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Where in each sorted range, whose keys agree in all higher bits, the keys with ``bit`` set begin."""
    target = (keys[start] & ~(bit | (bit - np.uint64(1)))) | bit
    return np.clip(np.searchsorted(keys, target), start, end)


def fingerprint_links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``bits`` within ``most`` (below four) differing bits."""
    if not 0 <= most < BLOCKS:
        raise ValueError(f"fingerprints are compared up to {BLOCKS - 1} bits, not {most}")
    width = 64 // BLOCKS
    turned = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftleft("bits", width * i).bitwiseOR(
        F.shiftrightunsigned("bits", 64 - width * i) if i else F.lit(0)).alias("key")) for i in range(BLOCKS)])
    # Signed order puts keys with the top bit set first; within one head, where they are compared, the order is the same.
    keys = (prints.select("bits").distinct().select(F.explode(turned).alias("at")).select("at.*")
            .withColumn("head", F.shiftrightunsigned("key", 64 - width)).repartition("block", "head").sortWithinPartitions("block", "head", "key"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in _runs(batches, width):
            links = found[trie_links(found, most, width)]
            back = (links >> np.uint64(width * block)) | (links << np.uint64(64 - width * block)) if block else links
            yield pa.record_batch({"a": back[:, 0].view(np.int64), "b": back[:, 1].view(np.int64)})

    return keys.select("block", "key").mapInArrow(join, "a long, b long").distinct()


def _runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted keys of one block at a time, in parts that never divide keys with the same first ``width`` bits."""
    block, kept = 0, np.zeros(0, np.uint64)
    for batch in batches:
        blocks, keys = batch.column("block").to_numpy(), batch.column("key").to_numpy().view(np.uint64)
        for now in np.unique(blocks):
            if now != block and len(kept):
                yield block, kept
                kept = kept[:0]
            block, kept = int(now), np.concatenate([kept, keys[blocks == now]])
            last = int(np.searchsorted(kept, kept[-1] >> np.uint64(64 - width) << np.uint64(64 - width)))
            if last:
                yield block, kept[:last]
                kept = kept[last:]
    if len(kept):
        yield block, kept


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id that can be reached over links of at most ``most``
    differing bits.  Rows without doc_id get the component of their text; repeated rows stay.
    """
    prints = materialize(docs.sparkSession, fingerprints(docs, size))
    components = connected_components(fingerprint_links(prints, most))
    # A component is named by one of its fingerprints; its documents want their smallest id.
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first")).join(components, F.col("bits") == F.col("node"), "left") \
        .select("bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(classes.join(smallest, "component").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document of ``folder``."""
    return near_duplicates(read_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
