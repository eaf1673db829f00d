"""Byte-pair encoding and decoding of whole texts.

A text is cut before blanks, where its encoding never depends on what stands on the other side, and
the pieces are looked up or encoded once.  Long runs that can't be cut this way are encoded as a tree:
its leaves in parallel, then every two neighbours are joined by encoding a window around the seam
again.  The window grows until its outer tokens are those that both sides have there already.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from coverlake.llm.texts import read_documents

VOCABULARY = "byte_bpe_50k.json"
# Longest unsplit run, in characters, that is encoded at once.
LEAF_CHARS = 4096
# Pieces whose tokens a task remembers.
REMEMBERED_PIECES = 350_000

# The runs that a byte-level tokenizer splits a text into.
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces with letters below this one go to a faster library.  It knows another Unicode version, which
# doesn't differ there.
LATIN_END = "\u0250"

# Blanks inside longer white space belong to it, unless a word follows.
_INSIDE = re.compile(r"\s \s")
_CUTS = re.compile(r"(?<=\S)(?= )|(?= \S)")


def vocabulary_path(path: str | None = None) -> str:
    """The tokenizer file: ``path``, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes and decodes texts exactly as the tokenizer file's library does, without adding special tokens."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_chars = leaf_chars
        self.known: dict[str, bytes] = {}
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("(" + "|".join(map(re.escape, special.values())) + ")") if special else None
        letters = {letter: byte for byte, letter in enumerate(_byte_letters())}
        self.bytes_of = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes_of[i] = special[i].encode() if i in special else bytes(letters[x] for x in token)
        # The ids of a byte-level vocabulary are in the order of its merges, so they serve as ranks.
        self.latin = Encoding("latin", pat_str=RUNS, special_tokens={}, mergeable_ranks={token: i for i, token in enumerate(self.bytes_of) if i not in special})

    def ids(self, text: str | None) -> bytes:
        """Token ids as little-endian 32-bit numbers; a null text has none."""
        text = text or ""
        if not text:
            return b""
        pieces = _CUTS.split(text) if "\0" in text or _INSIDE.search(text) else text.replace(" ", "\0 ").split("\0")
        new = {x: array("I", self._piece(x)).tobytes() for x in set(pieces).difference(self.known)}
        if len(self.known) < REMEMBERED_PIECES:
            self.known.update((x, ids) for x, ids in new.items() if len(x) <= 100)
        return b"".join([new[x] if x in new else self.known[x] for x in pieces] if new else map(self.known.__getitem__, pieces))

    def _piece(self, piece: str) -> list[int]:
        if len(piece) > self.leaf_chars:
            return self._long(piece)
        if max(piece, default="") < LATIN_END and not (self.special and self.special.search(piece)):
            return self.latin.encode_ordinary(piece)
        return self._encode(piece)

    def text(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _long(self, piece: str) -> list[int]:
        """Encode a piece by the runs that the tokenizer splits it into; long runs go through the tree."""
        ids: list[int] = []
        for part in self.special.split(piece) if self.special else [piece]:
            if self.special and self.special.fullmatch(part):
                ids += self._encode(part)
                continue
            runs = [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)] if part else []
            for run in runs:
                ids += self.tree(run) if len(run) > self.leaf_chars else self._encode(run)
        return ids

    def tree(self, run: str) -> list[int]:
        """Tokens of one run without a split point, from its leaves up."""
        leaves = [run[i:i + self.leaf_chars] for i in range(0, len(run), self.leaf_chars)]
        with ThreadPoolExecutor(max_workers=4) as threads:
            sides = list(threads.map(self._encode, leaves))
            while len(sides) > 1:
                joined = list(threads.map(self.join, sides[:-1:2], sides[1::2]))
                sides = joined + sides[2 * len(joined):]
        return sides[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of the text that both sides make together.

        Byte-pair tokens are right if every two neighbours are.  So once the window begins with the
        token that the left side has there, and ends with the right side's, all of them are right.
        """
        size = 2
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            window = b"".join(self.bytes_of[i] for i in left[a:] + right[:b])
            whole = window[:1] < b"\x80" or window[:1] >= b"\xc0"
            after = self.bytes_of[right[b]][:1] if b < len(right) else b""
            if whole and not b"\x80" <= after < b"\xc0":
                middle = self._encode(window.decode())
                if (a == 0 or middle[0] == left[a]) and (b == len(right) or middle[-1] == right[b - 1]):
                    return left[:a] + middle + right[b:]
            size *= 2


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


@lru_cache(1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every document.

    A null or empty text has an empty array; special tokens written out in a text are encoded as such.
    Other columns are ignored, and repeated rows give repeated results.
    """
    path = vocabulary_path(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [encoder(path).ids(x) for x in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "ids": ids})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for; null ids are an empty text."""
    path = vocabulary_path(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [encoder(path).text(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in batch.column("ids")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document of ``folder``, with digests of its ids and of the text decoded from them."""
    decoded = decode_documents(encode_documents(read_documents(spark, folder)))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
