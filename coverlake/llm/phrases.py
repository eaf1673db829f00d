"""Removal of passages that occur earlier in the corpus, word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.spans import SPAN_SCHEMA, compare_spans, covered, find_spans, span_rows, spans_by_document
from coverlake.llm.texts import prefix_sums, range_hashes, read_documents, word_slices
from coverlake.session import materialize

WINDOW_WORDS = 20
PHRASE_WORDS = 8


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """Spans (``doc_id``, ``start``, ``count``) of the windows whose words also stand earlier.

    Earlier is a smaller doc_id, or an earlier start in the same document.
    """
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in word_slices(batch.column("text")):
                if len(part.starts) < window:
                    continue
                prefix = prefix_sums(part.word_hashes())
                at = np.arange(len(prefix) - phrase)
                phrases = np.append(range_hashes(prefix, at, at + phrase), np.full(phrase - 1, np.iinfo(np.uint64).max))
                yield span_rows(find_spans(phrases, prefix, part.word_limits, window, phrase), ids[part.first_row:])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("doc_id").to_numpy(), batch.column("spans").to_pylist()
            for part in word_slices(batch.column("text")):
                first, hashes = part.windows(part.word_hashes(), window)
                marked = np.zeros(len(part.starts) + 1, np.int64)
                for i, doc in enumerate(wanted[part.first_row:part.first_row + part.rows]):
                    start = part.word_limits[i] + np.array([s["start"] for s in doc])
                    np.add.at(marked, start, 1)
                    np.add.at(marked, start + np.array([s["count"] for s in doc]), -1)
                take = np.cumsum(marked)[first] > 0
                first, hashes = first[take], hashes[take]
                row = np.searchsorted(part.word_limits, first, "right") - 1
                yield span_rows((hashes, hashes, row, first - part.word_limits[row], np.ones(len(first), np.int64), np.zeros(len(first), bool)), ids[part.first_row:])

    docs = docs.select("doc_id", "text").where("doc_id is not null")
    found = materialize(docs.sparkSession, compare_spans(docs.mapInArrow(spans, SPAN_SCHEMA), keep_first=True))
    unsure = docs.join(spans_by_document(found, "compare"), "doc_id").mapInArrow(windows, SPAN_SCHEMA)
    return found.where("repeated").union(compare_spans(unsure, keep_first=True).where("repeated")).select("doc_id", "start", "count")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``n_words``, ``n_removed`` and the ``kept`` text of every document, after its ``columns``.

    Words are runs of anything but ASCII white space.  Every word in a window of ``window`` words that also
    occurs earlier is removed; the others are joined by single blanks.  Null, empty and shorter texts
    lose nothing, nor do rows without doc_id.  Rows with the same doc_id are taken as copies of one document.
    """
    spans = repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words = (text or "").encode().split()
                gone = covered(len(words), found, window)
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if found else words).decode())
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
            yield pa.record_batch({c: batch.column(c) for c in columns} | {"n_words": pa.array(n_words, pa.int64()),
                                   "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    schema = docs.select(*columns).schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return docs.select(*dict.fromkeys(["doc_id", "text", *columns])).join(spans, "doc_id", "left").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut repeated passages out of every document of ``folder``; digests stand for the kept texts."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
