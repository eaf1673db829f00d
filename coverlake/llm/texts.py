"""Word positions and hashes of many texts at once, as numpy arrays inside a task."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Bytes that separate words: blank, tab, line feed, vertical tab, form feed and carriage return.
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# Text handled at a time.  A longer single text is handled alone.
SLICE_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20_11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers and their inverses modulo 2**64."""
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    made = []
    for base in (_MULTIPLIER, inverse):
        factors = np.full(size + 1, base, np.uint64)
        factors[0] = 1
        made.append(np.multiply.accumulate(factors))
    return made[0], made[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(21, int(size).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end) of a sequence whose ``prefix_sums`` are given; equal ranges hash alike."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0][:len(values)], out=sums[1:])
    return sums


@dataclass
class Slice:
    """Some consecutive rows of a batch: their UTF-8 bytes, row limits, and words."""

    first_row: int
    limits: np.ndarray  # of each row's bytes, one more than there are rows
    data: np.ndarray
    starts: np.ndarray  # of words
    ends: np.ndarray
    word_limits: np.ndarray  # of each row's words

    @property
    def rows(self) -> int:
        return len(self.limits) - 1

    def word_rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.word_limits))

    def word_hashes(self) -> np.ndarray:
        return range_hashes(prefix_sums(BYTE_VALUES[self.data]), self.starts, self.ends)

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.limits[1:]] - sums[self.limits[:-1]]

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words that lies in one row."""
        last = np.repeat(self.word_limits[1:], np.diff(self.word_limits)) - size
        first = np.flatnonzero(np.arange(len(hashes)) <= last)
        return first, range_hashes(prefix_sums(hashes), first, first + size)


def byte_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, row limits and bytes of consecutive rows with about ``most`` bytes together; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(limits, limits[row] + most, "right")) - 1)
        yield row, limits[row:end + 1] - limits[row], data[limits[row]:limits[end]]
        row = end


def word_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    for row, limits, data in byte_slices(texts, most):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = IN_WORD[data]
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = limits[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]  # words of neighbouring rows may touch
        first[edges] = inside[1:-1][edges]
        last[edges - 1] = inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        yield Slice(row, limits, data, starts, ends, np.searchsorted(starts, limits))
