"""Encoding against the tokenizer library, and packing as an exact round trip."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from coverlake.llm import bpe, packing

PIECES = ["a", "the", " ", "  ", "\n", " \n", "é", "字", "12", "'s", "'ll", "!", "...", "<|endoftext|>", "\0", " ", "　", "ing", "\r", "😀", "\x85"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.mark.parametrize("leaf_chars", [5, 16, bpe.LEAF_CHARS])
def test_ids_and_texts(library, leaf_chars):
    """Random strings, among them long runs without any split point."""
    rnd, encoder = random.Random(leaf_chars), bpe.Encoder(bpe.vocabulary_path(), leaf_chars)
    for i in range(800):
        text = "".join(rnd.choices("abtheing字é" if i % 3 == 0 else PIECES, k=rnd.randint(0, 300 if i % 3 == 0 else 50)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == ids
        assert encoder.text(np.array(ids)) == library.decode(ids, skip_special_tokens=False) == text


def documents(spark):
    rnd = random.Random(8)
    texts = {i: " ".join(rnd.choices(["token", "é", "xyz", "1"], k=rnd.choice([1, 30, 400, 3000]))) for i in range(60)}
    return texts | {100: None, 101: ""}


def test_tables(spark, library):
    texts = documents(spark)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, ids int")
    decoded = {r.doc_id: (r.ids, r.text) for r in bpe.decode_documents(bpe.encode_documents(docs)).collect()}
    assert decoded == {i: (library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts.items()}


def test_packing(spark, library):
    texts = documents(spark)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(docs).collect()
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own]).tolist()
        assert [p.offset for p in own] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and ends[-1].bit_count() == 1
