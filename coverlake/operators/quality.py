"""Data-quality profiles: null counts, duplicate keys, value search and domain checks.

Each profile is one aggregation pass over the table (all columns at once)
followed by an unpivot, so its cost does not grow with the number of
columns beyond the width of one aggregate row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_profile(df: DataFrame) -> DataFrame:
    """Per top-level column: table rows, nulls, and empty lists (0 for non-list columns)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.ArrayType):
            aggs.append(F.count_if(F.array_size(c) == 0).alias(f"e{i}"))
            empty = F.col(f"e{i}")
        else:
            empty = F.lit(0).cast("bigint")
        entries.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("nulls"),
                                empty.cast("bigint").alias("empty_lists")))
    one = df.agg(*aggs)
    return one.select(F.col("rows").cast("bigint").alias("rows"), F.inline(F.array(*entries))) \
        .select("column_name", "rows", "nulls", "empty_lists")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once: row count and number of distinct full rows (nulls equal)."""
    full = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(full).alias("distinct_rows"))
            .where(F.col("copies") > 1)
            .select(*keys, F.col("copies").cast("bigint"), F.col("distinct_rows").cast("bigint")))


def string_cells(df: DataFrame, key: str, struct_fields: Sequence[str] = ()) -> DataFrame:
    """Unpivot every top-level string column (and string fields of the named structs) to
    (key, column_name, value)."""
    cells = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cells.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("value")))
        elif f.name in struct_fields and isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                if isinstance(sub.dataType, T.StringType):
                    cells.append(F.struct(F.lit(f"{f.name}.{sub.name}").alias("column_name"),
                                          F.col(f"`{f.name}`.`{sub.name}`").alias("value")))
    return df.select(key, F.inline(F.array(*cells)))


def find_value(df: DataFrame, key: str, text: str, struct_fields: Sequence[str] = ()) -> DataFrame:
    """Which rows and which text columns contain ``text`` (exact, case-sensitive substring)."""
    cells = string_cells(df, key, struct_fields)
    return cells.where(F.col("value").contains(text))


def domain_violations(cells: DataFrame, value: Column, allowed: Sequence[str]) -> DataFrame:
    """Cells whose value lies outside an allowed set (nulls are not checked)."""
    return cells.where(value.isNotNull() & ~value.isin(list(allowed)))


def missing_field(df: DataFrame, array: Column, field: str, key: str) -> DataFrame:
    """Rows of ``df`` whose VARIANT ``array`` has elements lacking ``field`` (absent or null).

    Returns (key, position) with 1-based element positions.
    """
    elems = df.select(key, F.posexplode(F.try_variant_get(array, "$", "array<variant>")).alias("pos", "e"))
    value = F.try_variant_get(F.col("e"), f"$.{field}", "variant")
    lacking = value.isNull() | (F.schema_of_variant(value) == "VOID")
    return elems.where(lacking).select(key, (F.col("pos") + 1).cast("int").alias("position"))
