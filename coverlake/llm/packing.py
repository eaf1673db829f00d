"""Packing tokenised documents into training sequences of a fixed length.

Whole windows are cut off long documents.  What remains is placed online by the sum-of-squares rule:
into the fill level after which the squared numbers of windows at each level add up to the least.
Windows that are still open at the end are filled from each other, so nothing needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.bpe import encoder, vocabulary_path
from coverlake.llm.texts import read_documents

WINDOW = 1024
# Token that ends every document.
END = 0
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:size], self.doc_tokens),
                Piece(self.doc_id, self.start + size, self.ids[size:], self.doc_tokens))


@dataclass
class Packer:
    """Open windows by fill level, and the number of windows at each level."""

    window: int = WINDOW
    levels: np.ndarray = field(init=False)
    open: dict[int, list[list[Piece]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.levels = np.zeros(self.window + 1, np.int64)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document, or what is left of it after whole windows; yields the windows this fills."""
        while len(piece.ids) >= self.window:
            whole, piece = piece.cut(self.window)
            yield [whole]
        size = len(piece.ids)
        if not size:
            return
        # Moving a window from level l to l + size changes the sum of squares by 2 (n[l + size] - n[l] + 1).
        before, after = self.levels[:self.window - size + 1], self.levels[size:]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1  # a new window
        change[-1] = 1 - 2 * before[-1]  # a full window leaves the levels
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        pieces = self._take(level) if level else []
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
        else:
            self.levels[level + size] += 1
            self.open.setdefault(level + size, []).append(pieces)

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def close(self) -> Iterator[list[Piece]]:
        """Fill the fullest windows with pieces of the emptiest; the last few have powers of two as length."""
        left = [pieces for level in sorted(self.open) for pieces in self.open[level]]
        first, last, spare = 0, len(left) - 1, []
        while first <= last:
            pieces = left[last]
            last -= 1
            room = self.window - sum(len(p.ids) for p in pieces)
            while room and (spare or first <= last):
                if not spare:
                    spare = left[first]
                    first += 1
                piece = spare.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    spare.append(rest)
                pieces.append(piece)
                room -= len(piece.ids)
            if room:
                spare = pieces
            else:
                yield pieces
        size = sum(len(p.ids) for p in spare)
        while size:
            room = 1 << (min(size, self.window).bit_length() - 1)
            size -= room
            pieces = []
            while room:
                piece = spare.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    spare.append(rest)
                pieces.append(piece)
                room -= len(piece.ids)
            yield pieces


def pack_documents(docs: DataFrame, path: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: where it starts, its tokens, and its place in a sequence.

    ``ids`` holds the tokens as little-endian 32-bit numbers.  Every document ends with token 0, which
    is all that a null or empty text has.  Sequences have ``window`` tokens, or fewer and then a power
    of two.  Each task packs the documents it reads, so sequences never span tasks and a task that
    runs again returns the same ones.
    """
    path = vocabulary_path(path)
    end = np.array([END], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequence = Packer(window), TaskContext.get().partitionId() << 33

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in windows:
                offset = 0
                for p in pieces:
                    out.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, offset))
                    offset += len(p.ids)
                sequence += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*out, strict=True)) or [()] * len(kinds)
            return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], [x.split()[0] for x in _SCHEMA.split(", ")])

        for batch in batches:
            full: list[list[Piece]] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.frombuffer(encoder(path).ids(text.as_py()) + end, "<u4")
                full += packer.add(Piece(doc_id, 0, ids, len(ids)))
                if len(full) >= 4096:
                    yield rows(full)
                    full = []
            yield rows(full)
        yield rows(list(packer.close()))

    return docs.select("doc_id", "text").mapInArrow(pack, _SCHEMA)


def packed_pieces(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The pieces of ``pack_documents`` with a checksum of their tokens instead of the tokens."""
    return pack_documents(docs, path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of ``folder``."""
    return packed_pieces(read_documents(spark, folder))
