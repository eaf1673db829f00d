"""Near-duplicate embeddings by counting collisions in many one-dimensional projections.

Every vector is projected on many random directions and enters the lists of those where it reaches
furthest.  In each list, sorted by projection, a window around every vector yields candidates.  Pairs that
meet in enough windows are verified by their cosine.  How many are enough is calibrated on random pairs
that have just the least cosine.  Equal vectors are one entry throughout.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.components import connected_components
from coverlake.session import materialize

LEAST_COSINE = 0.95
# Share of pairs at the least cosine that must pass the count of collisions.
RECALL = 0.995
# Vectors of a list that one task compares with as many others; longer lists are split.
BLOCK = 4096
_CALIBRATION_PAIRS = 20_000


@dataclass(frozen=True)
class Projections:
    """Directions, lists that each vector enters, half width of a window, and collisions that a pair needs."""

    directions: np.ndarray
    lists: int
    reach: float
    collisions: int

    def furthest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each unit vector the lists it enters, in ascending order, and its projections there."""
        at = vectors @ self.directions.T
        lists = np.sort(np.argpartition(-at, self.lists - 1, axis=1)[:, :self.lists], axis=1)
        return lists, np.take_along_axis(at, lists, 1)


def shared_windows(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray]:
    """How many windows each pair of rows meets in, and the first list where it does (or a large number)."""
    meets = (a[0][:, :, None] == b[0][:, None, :]) & (np.abs(a[1][:, :, None] - b[1][:, None, :]) <= reach)
    return meets.sum((1, 2)), np.where(meets.any(2), a[0], np.iinfo(np.int32).max).min(1)


def calibrate(size: int, dimension: int, cosine: float = LEAST_COSINE, recall: float = RECALL) -> Projections:
    """Projections for ``size`` vectors, whose number grows with the square root of ``size``.

    Random pairs with just the least cosine are projected.  Vectors enter as few lists, and pairs need as
    many collisions, as leave ``recall`` of them.
    """
    rng = np.random.default_rng(9)
    directions = rng.standard_normal((max(64, 4 * math.isqrt(size)), dimension))
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a = unit(rng.standard_normal((_CALIBRATION_PAIRS, dimension)))
    across = rng.standard_normal(a.shape)
    b = cosine * a + math.sqrt(1 - cosine ** 2) * unit(across - (across * a).sum(1, keepdims=True) * a)
    reach = 2.5 * math.sqrt(2 - 2 * cosine)
    for lists in (6, 8, 12, 16, 24, 32, 48, 64):
        tried = Projections(directions, lists, reach, 1)
        met = np.concatenate([shared_windows(*([x[i:i + 500] for x in tried.furthest(v)] for v in (a, b)), reach)[0] for i in range(0, 4000, 500)])
        enough = int(np.quantile(met, 1 - recall, method="lower"))
        if enough:
            break
    return Projections(directions, lists, reach, max(enough, 1))


def comparable(vector: str = "embedding") -> Column:
    """True for vectors that have a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimension)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # keeps squares of very large and small numbers finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hang(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` entries the smallest one that links connect it with."""
    root = np.arange(size)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def vector_links(vectors: DataFrame, dimension: int, cosine: float = LEAST_COSINE) -> DataFrame:
    """Links between different vectors (``id``, ``copies``, ``embedding``), as numbers and as a sparse graph.

    A row has ``a``, ``b`` and ``linked``.  Over all rows with b equal to a, ``linked`` adds up to the copies of
    other vectors within ``cosine`` of a.  The other rows are links that connect what is linked.
    """
    fitted = calibrate(vectors.count(), dimension, cosine)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists, at = fitted.furthest(_unit(batch.column("embedding"), dimension))
            rows = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), fitted.lists)))
            whole = lambda x, kind: pa.FixedSizeListArray.from_arrays(pa.array(np.repeat(x, fitted.lists, 0).ravel(), kind), fitted.lists).cast(pa.list_(kind))
            yield pa.record_batch([pa.array(lists.ravel(), pa.int32()), *rows.columns, whole(lists, pa.int32()), whole(at, pa.float64())],
                                  ["list", *batch.schema.names, "lists", "at"])

    def compare(table: pa.Table) -> pa.Table:
        lists, at = (np.stack(table.column(c).to_numpy()) for c in ("lists", "at"))
        here, ids, copies = table.column("list")[0].as_py(), table.column("id").to_numpy(), table.column("copies").to_numpy()
        vectors, blocks = _unit(table.column("embedding"), dimension), table.column("block").to_numpy()
        across = table.column("first")[0].as_py() != table.column("second")[0].as_py()
        value = at[lists == here]
        order = np.argsort(value, kind="stable")
        linked, pairs = np.zeros(len(ids), np.int64), []
        begin = np.arange(len(ids)) + 1
        end = np.searchsorted(value[order], value[order] + fitted.reach, "right")
        sums = np.cumsum(np.maximum(end - begin, 0))
        low = 0
        while low < len(ids):  # about 65,536 pairs at a time
            high = max(low + 1, int(np.searchsorted(sums, (sums[low - 1] if low else 0) + 65_536, "right")))
            sizes = np.maximum(end[low:high] - begin[low:high], 0)
            x = np.repeat(np.arange(low, high), sizes)
            y = np.arange(len(x)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[x]
            x, y, low = order[x], order[y], high
            if across:
                x, y = x[blocks[x] != blocks[y]], y[blocks[x] != blocks[y]]
            met, first = shared_windows((lists[x], at[x]), (lists[y], at[y]), fitted.reach)
            passed = (met >= fitted.collisions) & (first == here)  # a pair is counted in its first list only
            x, y = x[passed], y[passed]
            near = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= cosine
            x, y = x[near], y[near]
            np.add.at(linked, x, copies[y])
            np.add.at(linked, y, copies[x])
            root = _hang(len(ids), x, y)
            pairs.append(np.stack((np.flatnonzero(root != np.arange(len(ids))), root[root != np.arange(len(ids))])))
        a, b = np.unique(np.concatenate(pairs, 1), axis=1)
        some = np.flatnonzero(linked)
        return pa.table({"a": np.concatenate([ids[some], ids[a]]), "b": np.concatenate([ids[some], ids[b]]),
                         "linked": np.concatenate([linked[some], np.zeros(len(a), np.int64)])})

    kind = vectors.schema["embedding"].dataType.simpleString()
    entries = vectors.select("id", "copies", "embedding").mapInArrow(
        project, f"list int, id long, copies long, embedding {kind}, lists array<int>, at array<double>")
    # One row per list, at most as many as there are projections.
    blocks = entries.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least("block", i).alias("first"), F.greatest("block", i).alias("second")))
    return (entries.join(F.broadcast(blocks), "list").withColumn("block", block).withColumn("part", F.explode(parts)).select("*", "part.*")
            .drop("part", "blocks").groupBy("list", "first", "second").applyInArrow(compare, "a long, b long, linked long"))


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``embeddings`` (vec_id, embedding).

    Vectors with a cosine of ``cosine`` or more are linked; ``component_id`` is the smallest vec_id that links
    reach, and a vector with its own is kept.  Null, zero and non-finite vectors link with nothing, nor do vectors
    of different lengths with each other.  Repeated rows are vectors of their own.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", "embedding").withColumn("vector", F.when(comparable(), F.col("embedding")))
    rows = rows.select("vec_id", "vector")
    classes = materialize(spark, rows.where("vector is not null and vec_id is not null").groupBy(F.col("vector").alias("embedding"))
                          .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    # Most tables have one length; each is a search of its own.
    lengths = [row.size for row in classes.groupBy(F.size("embedding").alias("size")).count().where("count > 1").orderBy("size").collect()]
    links = materialize(spark, reduce(DataFrame.union, [vector_links(classes.where(F.size("embedding") == n), n, cosine) for n in lengths],
                                      spark.createDataFrame([], "a long, b long, linked long")))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("linked").alias("others"))
    components = connected_components(links.select("a", "b"))
    found = (classes.join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left")
             .select(F.col("embedding").alias("vector"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.join(found, "vector", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                                                     component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector of ``folder``."""
    return near_duplicate_vectors(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))
