"""Finding repeated windows of a long sequence of documents without comparing every window.

Each window of a document is known by its anchor, the smallest hash of the short phrases inside it.
Equal windows have equal anchors.  Consecutive windows with one anchor form a span, so spans, which are
few, can be compared instead of windows; only where spans with one anchor differ must their windows be.

A common passage may stand in a third of all documents.  So that its spans never meet in one task, those
that are read together are compared first, and only a few of each anchor go on to be compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.texts import mix, range_hashes

SPAN_SCHEMA = "anchor long, content long, doc_id long, start int, count int, state byte"
# What is known of a span before all spans with its anchor meet, as bits of ``state``: its anchor occurs twice
# in it, an equal span exists, an equal span comes earlier, many spans with its anchor differ.
INNER, TWIN, LATER, CROWDED = 1, 2, 4, 8
# Different spans of one anchor, of those read together, that go on to meet the rest; two at least.
MOST_KINDS = 32
FOUND_SCHEMA = "anchor long, doc_id long, start int, count int, repeated boolean, compare boolean"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def find_spans(phrases: np.ndarray, prefix: np.ndarray, limits: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, row, start in the row, number of windows, and ``inner`` of all spans.

    ``phrases`` has the hash of the phrase that begins at each place, ``prefix`` the ``prefix_sums`` of the
    sequence, and ``limits`` the places where rows begin.  ``inner`` is true if the anchor occurs twice in
    the span, since windows of the span may then equal each other.
    """
    width = window - phrase + 1  # places of a phrase in a window
    last = np.repeat(limits[1:] - window, np.diff(limits))
    places = np.flatnonzero(np.arange(len(last)) <= last)
    if not len(places):
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64, bool))
    smallest = sliding_minimum(phrases, width)
    anchors = smallest[places]
    first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (places[1:] != places[:-1] + 1)]))
    start, anchor, count = places[first], anchors[first], np.diff(np.append(first, len(places)))
    content = range_hashes(prefix, start, start + count - 1 + window) ^ mix(count.astype(np.uint64))
    # Places that are the smallest of some window around them; few are, so each span is searched for them.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(~sliding_minimum(~padded, width) == phrases)
    begin, end = np.searchsorted(chosen, start), np.searchsorted(chosen, start + count + width - 1)
    span = np.repeat(np.arange(len(start)), end - begin)
    at = chosen[np.arange(len(span)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[span]]
    inner = np.bincount(span[phrases[at] == anchor[span]], minlength=len(start)) > 1
    row = np.searchsorted(limits, start, "right") - 1
    return anchor, content, row, start - limits[row], count, inner


def compare_spans(spans: DataFrame, keep_first: bool) -> DataFrame:
    """What is known of each span after all spans with its anchor are compared.

    Returned are the spans (``anchor``, ``doc_id``, ``start``, ``count``) that are ``repeated`` as a whole, and those to
    ``compare`` by window.  With ``keep_first`` the first of equal spans, by document and start, isn't
    repeated.  Equal spans are sorted next to each other and read as a stream, so a task keeps one row.
    Spans that ``span_rows`` has settled are spread over all tasks.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (np.int64, np.int64, np.int64, np.int64, np.int64, np.int8, bool, bool)
        held = [np.zeros(0, kind) for kind in kinds]  # the last first-of-its-kind: its columns, repeated, anchor seen before

        def found(columns: list[np.ndarray], repeated: np.ndarray, differ: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
            doc, start, count, state = columns[2:6]
            inner, repeated = state & INNER > 0, repeated | (state & TWIN > 0)
            gone = ~first if keep_first else repeated | ~first
            look = first & (differ | (inner & ~gone))
            out = gone | look
            return pa.record_batch({"anchor": pa.array(columns[0][out]), "doc_id": pa.array(doc[out]), "start": pa.array(start[out], pa.int32()), "count": pa.array(count[out], pa.int32()),
                                    "repeated": pa.array(gone[out]), "compare": pa.array(look[out])})

        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            settled = columns[5] >= LATER
            if settled.any():
                yield found([c[settled] for c in columns], np.zeros(settled.sum(), bool), np.ones(settled.sum(), bool), columns[5][settled] & LATER == 0)
            if settled.all():
                continue
            columns = [np.concatenate([h, c[~settled]]) for h, c in zip(held[:6], columns, strict=True)]
            size, had = len(columns[0]), len(held[0])
            anchor, content = columns[:2]
            new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
            first = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
            heads = np.flatnonzero(first)
            head = heads[np.cumsum(first) - 1]
            first = (columns[2] == columns[2][head]) & (columns[3] == columns[3][head])  # with copies of the same row
            repeated, differ = np.zeros(size, bool), np.zeros(size, bool)
            repeated[head[~first]] = True
            same = ~new_anchor[heads[1:]]  # neighbouring kinds of span with one anchor
            differ[heads[1:]] |= same
            differ[heads[:-1]] |= same
            if had:
                repeated[0] |= held[6][0]
                differ[0] |= held[7][0]
            keep = heads[-1]
            held = [c[keep:keep + 1] for c in (*columns, repeated, differ)]
            others = np.arange(size) != keep
            yield found([c[others] for c in columns], repeated[others], differ[others], first[others])
        if len(held[0]):
            yield found(held, held[6], held[7], np.ones(1, bool))

    order = ["anchor", "content", "doc_id", "start"]
    meet = F.when(F.col("state") < LATER, F.col("anchor")).otherwise(F.xxhash64("doc_id", "start"))
    rows = spans.repartition(meet).sortWithinPartitions(*order)
    return rows.select(*order, "count", "state").mapInArrow(compare, FOUND_SCHEMA)


def span_rows(spans: tuple[np.ndarray, ...], ids: np.ndarray) -> pa.RecordBatch:
    """What ``find_spans`` returns, as rows for ``compare_spans``; ``ids`` are the rows' doc_ids.

    Spans that equal an earlier one of these are settled: they are repeated.  So are those of an anchor with
    more than ``MOST_KINDS`` different spans here, but for that many: their windows must be compared.
    """
    anchor, content, row, start, count, inner = spans
    doc_id = ids[row]
    order = np.lexsort((start, doc_id, content, anchor))
    anchor, content, doc_id, start, count, inner = (x[order] for x in (anchor, content, doc_id, start, count, inner))
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)]
    new = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])[:len(anchor)]
    kind = np.cumsum(new)
    head = np.flatnonzero(new)[kind - 1]
    later = (doc_id != doc_id[head]) | (start != start[head])  # copies of a row are one
    twin = np.zeros(len(anchor), bool)
    twin[head[later]] = True
    crowded = kind - kind[np.flatnonzero(new_anchor)[np.cumsum(new_anchor) - 1]] >= MOST_KINDS
    state = inner * INNER + twin * TWIN + later * LATER + crowded * CROWDED
    keep = new | later
    return pa.record_batch({
        "anchor": pa.array(anchor[keep].view(np.int64)), "content": pa.array(content[keep].view(np.int64)), "doc_id": pa.array(doc_id[keep]),
        "start": pa.array(start[keep], pa.int32()), "count": pa.array(count[keep], pa.int32()), "state": pa.array(state[keep], pa.int8())})


def spans_by_document(found: DataFrame, condition: str) -> DataFrame:
    """``doc_id`` and its ``spans``, an array of anchor, start and count; it is no longer than the document."""
    return found.where(condition).groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("spans"))


def covered(size: int, spans: list[dict] | None, window: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the windows that the spans hold."""
    edges = np.zeros(size + 1, np.int64)
    if spans:
        start = np.array([s["start"] for s in spans])
        np.add.at(edges, start, 1)
        np.add.at(edges, start + np.array([s["count"] for s in spans]) - 1 + window, -1)
    return np.cumsum(edges[:-1]) > 0
