"""Schema operators for shredded tables: flattening, cleaning and conforming columns.

All of them build one ``select`` from the schema (no per-column loops of
``withColumn``), except ``drop_null_columns``, which first runs one
aggregation counting non-null values of every column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlake.functions.coerce import NAN_TEXTS


def _flat_columns(dt: T.StructType, prefix: list[str], sep: str) -> list[Column]:
    cols = []
    for f in dt.fields:
        path = [*prefix, f.name]
        if isinstance(f.dataType, T.StructType):
            cols += _flat_columns(f.dataType, path, sep)
        else:
            ref = F.col(".".join(f"`{p}`" for p in path))
            cols.append(ref.alias(sep.join(path)))
    return cols


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turn nested structs into columns named by their path (``a.b``)."""
    return df.select(*_flat_columns(df.schema, [], sep))


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace dots in column names with underscores."""
    return df.toDF(*[c.replace(".", "_") for c in df.columns])


def nullify(df: DataFrame) -> DataFrame:
    """NaN, infinities, NaN spellings and empty lists become null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(~c.isin(NAN_TEXTS), c)
        elif isinstance(f.dataType, T.ArrayType):
            c = F.when(F.array_size(c) > 0, c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def stringify_null_columns(df: DataFrame) -> DataFrame:
    """Give columns of unknown (null) type a string type."""
    return df.select(*[(F.col(f"`{f.name}`").cast("string") if isinstance(f.dataType, T.NullType)
                        else F.col(f"`{f.name}`")).alias(f.name) for f in df.schema.fields])


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Remove columns that are null in every row (one aggregation decides)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(df.columns)]).first()
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(df.columns) if counts[str(i)] > 0])


def conform_columns(df: DataFrame, columns: Mapping[str, str], fill: str | None = None) -> DataFrame:
    """Keep exactly ``columns`` (name -> type), adding missing ones as typed nulls.

    With ``fill`` every missing column is filled with that text instead.
    """
    have = set(df.columns)
    out = []
    for name, kind in columns.items():
        if name in have:
            out.append(F.col(f"`{name}`").cast(kind).alias(name))
        else:
            out.append((F.lit(fill) if fill is not None else F.lit(None)).cast(kind).alias(name))
    return df.select(*out)


def pad_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """Add the other frame's missing columns as nulls of its types."""
    have = set(df.columns)
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields if f.name not in have]
    return df.select("*", *extra)


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Default missing or null columns to the given values."""
    have = set(df.columns)
    cols = {name: (F.coalesce(F.col(f"`{name}`"), F.lit(v)) if name in have else F.lit(v)) for name, v in defaults.items()}
    return df.withColumns(cols)


def select_present(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in the given order."""
    have = set(df.columns)
    return df.select(*[F.col(f"`{n}`") for n in names if n in have])


def cast_to_schema(df: DataFrame, schema: T.StructType, round_money: bool = True) -> DataFrame:
    """Order, cast and round columns to an output contract; missing columns become typed nulls.

    Decimal targets are rounded half up to their scale.  Works on empty
    input, so an empty result still carries the contract schema.
    """
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        if round_money and isinstance(f.dataType, T.DecimalType):
            c = F.round(c, f.dataType.scale)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def unflatten(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rebuild nested structs from flattened columns.

    A field ``b`` of struct ``a`` is taken from column ``a.b``, else ``a_b``,
    else ``b``, else null (cast to the field's type).
    """
    have = set(df.columns)

    def build(dt: T.DataType, path: list[str]) -> Column:
        if isinstance(dt, T.StructType):
            return F.struct(*[build(f.dataType, [*path, f.name]).alias(f.name) for f in dt.fields])
        for name in (".".join(path), "_".join(path), path[-1]):
            if name in have:
                return F.col(f"`{name}`").cast(dt)
        return F.lit(None).cast(dt)

    return df.select(*[build(f.dataType, [f.name]).alias(f.name) for f in schema.fields])
