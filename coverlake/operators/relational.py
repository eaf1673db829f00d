"""Relational building blocks shared by the jobs.

All of them are plain DataFrame plans.  Top-1-per-key selection uses a
grouped ``max_by`` rather than a window so that Spark combines rows on the
map side before the shuffle: a key holding a third of all rows is reduced
to one row per map task instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    return True


def _tie(df: DataFrame, payload: list[str]) -> Column:
    fields = {f.name: f.dataType for f in df.schema.fields}
    return F.struct(*[F.col(c) for c in payload if _orderable(fields[c])]).alias("tie")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], unique: bool = False) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple (nulls lose).

    Ties on the whole order tuple are broken by the greatest remaining row,
    so the choice is deterministic; ``unique`` says that the order has no ties.
    Implemented as a partial aggregation.  Every column of ``df`` is read.
    """
    payload = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[_c(o).alias(f"o{i}") for i, o in enumerate(order)], *([] if unique else [_tie(df, payload)]))
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order_struct).alias("_row"))
    return picked.select(*keys, "_row.*")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` tuple (nulls first)."""
    payload = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[_c(o).alias(f"o{i}") for i, o in enumerate(order)], _tie(df, payload))
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), order_struct).alias("_row"))
    return picked.select(*keys, "_row.*")


def top_ties_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their key (ties kept, like RANK() = 1)."""
    best = df.groupBy(*keys).agg(F.max(value).alias("_best"))
    return df.join(best, [*keys], "inner").where(F.col(value) == F.col("_best")).drop("_best")


def number_occurrences(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "occurrence") -> DataFrame:
    """Number the rows sharing ``keys`` from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def multiset_difference(left: DataFrame, right: DataFrame, keys: Sequence[str], occurrence: str = "occurrence") -> DataFrame:
    """Rows of ``left`` whose (keys, occurrence) has no partner in ``right``.

    With occurrences numbered per key on both sides, this is ``EXCEPT ALL``
    on the key columns that keeps the other columns of the left rows.
    """
    partner = right.select(*keys, occurrence).distinct()
    return left.join(partner, [*keys, occurrence], "left_anti")


def exists_flag(df: DataFrame, other: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Mark rows that have a match in ``other`` without multiplying them."""
    marks = other.select(*on).distinct().withColumn(name, F.lit(True))
    return df.join(marks, [*on], "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def aggregate_match(df: DataFrame, other: DataFrame, on: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Attach aggregates of matching ``other`` rows; null when nothing matches."""
    return df.join(other.groupBy(*on).agg(*aggs), [*on], "left")


def latest_as_of(facts: DataFrame, history: DataFrame, key: str, at: str, order: Sequence[str], name: str) -> DataFrame:
    """Each fact with the version of its ``key`` that was the latest at the date ``at``, as struct ``name`` (null if none).

    ``order`` are the columns of ``history`` that rank its versions, the date of each first; the struct holds all
    its columns but the key.  Facts and versions pass by together in order of date, so no fact meets
    every version.  The history of a key is cut into years, each of which starts with what was the latest before it.
    """
    state = F.struct(*order, *[c for c in history.columns if c not in (key, *order)])
    known = facts.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    both = history.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull()).select(key, F.col(order[0]).alias("_at"), state.alias("_state")).unionByName(
        known.select(key, F.col(at).alias("_at"), F.struct(*facts.columns).alias("_fact")), allowMissingColumns=True)
    both = both.withColumn("_year", F.year("_at"))
    years = both.groupBy(key, "_year").agg(F.max("_state").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    before = years.select(key, "_year", F.max("_last").over(earlier).alias("_before"))
    so_far = Window.partitionBy(key, "_year").orderBy("_at", F.col("_fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = both.join(before, [key, "_year"]).withColumn("_latest", F.greatest("_before", F.max("_state").over(so_far)))
    found = latest.where(F.col("_fact").isNotNull()).select("_fact.*", F.col("_latest").alias(name))
    return found.unionByName(facts.where(F.col(key).isNull() | F.col(at).isNull()), allowMissingColumns=True)


def code_lookup(codes: DataFrame, code_type: str, value: str = "description", name: str | None = None) -> DataFrame:
    """One row per code of a code type, ready to broadcast.

    The code table has a fixed size independent of the data scale, so the
    broadcast is bounded.
    """
    out = (codes.where(F.col("code_type") == code_type)
           .groupBy("code").agg(F.max(value).alias(name or value)))
    return F.broadcast(out)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where null equals null."""
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    out = left.join(right, cond, how)
    for k in keys:
        out = out.drop(right[k])
    return out


def ordered_string_agg(df: DataFrame, keys: Sequence[str], value: ColumnLike, order: ColumnLike,
                       sep: str = ", ", name: str = "joined", extra: Sequence[Column] = ()) -> DataFrame:
    """Join the values of each key in ``order`` (like STRING_AGG ... WITHIN GROUP), beside ``extra`` aggregates.

    The joined text holds every value of the group, so it suits small
    per-entity lists (providers of a policy), not groups of unbounded size.
    """
    pairs = F.array_sort(F.collect_list(F.struct(_c(order).alias("o"), _c(value).alias("v"))))
    return df.groupBy(*keys).agg(F.array_join(F.transform(pairs, lambda p: p["v"]), sep).alias(name), *extra)
