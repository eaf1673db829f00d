"""Repeated passages, repeated strings and near copies against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from coverlake.llm import phrases, simhash, spans, suffixes
from coverlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string"


def words(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


def made_up_documents(seed, letters):
    """Random texts that share passages, with runs of one word, nulls and empty texts."""
    rnd = random.Random(seed)
    vocabulary = [f"{rnd.choice(letters)}{i}" for i in range(40)]
    base = [[rnd.choice(vocabulary) for _ in range(rnd.randint(5, 150))] for _ in range(10)]
    docs = {1: None, 2: "", 3: " \n\t ", 5: "Ä" * 3000}
    for i in range(10, 190):
        parts = []
        for _ in range(rnd.randint(0, 5)):
            source, start = rnd.choice(base), rnd.randint(0, 100)
            parts += source[start:start + rnd.randint(1, 90)] + [rnd.choice(vocabulary)] * rnd.choice([0, 0, 1, 30])
        docs[i * 7] = rnd.choice([" ", "\n", "  "]).join(parts)
    return docs


def frame(spark, docs):
    return spark.createDataFrame([(i, t, "other") for i, t in docs.items()], SCHEMA).repartition(5)


def without_earlier_windows(docs, size):
    seen, out = set(), {}
    for i in sorted(docs):
        own = words(docs[i])
        gone = [False] * len(own)
        for s in range(len(own) - size + 1):
            window = tuple(own[s:s + size])
            if window in seen:
                gone[s:s + size] = [True] * size
            seen.add(window)
        out[i] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    docs = made_up_documents(seed, "abcé")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in phrases.remove_repeated_passages(frame(spark, docs)).collect()}
    assert found == without_earlier_windows(docs, 20)
    assert sum(n for _, n, _ in found.values()) > 1000


def test_common_line_in_different_surroundings(spark, monkeypatch):
    """A passage that most documents hold, of whose spans only a few of those read together are compared with the rest."""
    monkeypatch.setattr(spans, "MOST_KINDS", 2)
    rnd, line = random.Random(8), [f"common{i}" for i in range(24)]
    docs = {i: " ".join([*rnd.choices("abcdefgh", k=rnd.randint(0, 30)), *line[:rnd.choice([19, 20, 24])], *rnd.choices("abcdefgh", k=rnd.randint(0, 30))])
            for i in rnd.sample(range(10_000), 300)}
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in phrases.remove_repeated_passages(frame(spark, docs)).collect()}
    assert found == without_earlier_windows(docs, 20)
    texts = {i: t.encode() for i, t in docs.items()}
    counts = Counter(t[s:s + 90] for t in texts.values() for s in range(len(t) - 89))
    starts = {(r.doc_id, r.start + i) for r in suffixes.repeated_strings(frame(spark, docs), 90).collect() for i in range(r["count"])}
    assert starts == {(i, s) for i, t in texts.items() for s in range(len(t) - 89) if counts[t[s:s + 90]] > 1}


def test_copies_of_a_row_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(4, text), (4, text), (9, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in phrases.remove_repeated_passages(docs).collect()) == [(0, 0), (4, 0), (4, 0), (9, 60)]
    strings = suffixes.remove_repeated_strings(docs, 100).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in strings) == [(0, 0), (4, len(text)), (4, len(text)), (9, len(text))]


@pytest.mark.parametrize("shard_bytes", [2 << 20, 4000])
def test_repeated_strings(spark, shard_bytes):
    docs, size = made_up_documents(3, "xyü"), 150
    texts = {i: (t or "").encode() for i, t in docs.items()}
    counts = Counter(t[s:s + size] for t in texts.values() for s in range(len(t) - size + 1))
    found = suffixes.repeated_strings(frame(spark, docs), size, shard_bytes=shard_bytes).collect()
    starts = {(r.doc_id, r.start + i) for r in found for i in range(r["count"])}
    assert starts == {(i, s) for i, t in texts.items() for s in range(len(t) - size + 1) if counts[t[s:s + size]] > 1}


def test_kept_bytes(spark):
    shared = "".join(random.Random(6).choices("abcdefgh ", k=500))
    rows = suffixes.remove_repeated_strings(frame(spark, {1: "é" + shared + "end", 2: shared, 3: "alone", 4: None})).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == {
        1: (505, 500, 1, "éend".encode()), 2: (500, 500, 1, b""), 3: (5, 0, 0, b"alone"), 4: (0, 0, 0, b"")}


def test_suffix_ranks():
    data = np.random.default_rng(2).integers(97, 99, 3000).astype(np.uint8)
    data[500:900] = data[1500:1900]
    text = data.tobytes()
    for length in (8, 20, 300):
        order, rank = suffixes.equal_beginnings(data, length)
        heads = [text[i:i + length] for i in order.tolist()]
        assert heads == sorted(heads)
        first = {}
        assert all(first.setdefault(text[i:i + length], r) == r for i, r in enumerate(rank.tolist()) if i + length <= len(text))


def brute_fingerprint(text):
    own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    counts = [0] * 64
    for shingle in shingles:
        digest = xxhash.xxh64_intdigest(shingle.encode(), 42)
        for bit in range(64):
            counts[bit] += digest >> bit & 1
    return sum(1 << bit for bit in range(64) if 2 * counts[bit] > len(shingles))


def test_near_copies(spark):
    docs = made_up_documents(4, "abÜ")
    docs |= {5000 + i: (docs[70 + 7 * i] or "") + " END" for i in range(40)}
    found = {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in simhash.near_duplicates(frame(spark, docs)).collect()}
    assert {i: bits for i, (bits, _) in found.items()} == {i: brute_fingerprint(t) for i, t in docs.items()}
    group = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for i in docs:
            least = min(group[j] for j in docs if (found[i][0] ^ found[j][0]).bit_count() <= 3)
            changed |= least < group[i]
            group[i] = min(least, group[i])
    assert {i: c for i, (_, c) in found.items()} == group


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(50, 50), (60, 51), (51, 60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(200, 230))} | {51: 51, 60: 51}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (phrases.remove_repeated_passages(empty), suffixes.remove_repeated_strings(empty), simhash.near_duplicates(empty)):
        assert result.agg(F.count("*")).first()[0] == 0
