"""Keyed changes to Parquet tables.

Parquet cannot be changed in place while it is read.  A table's rows are
therefore dealt to buckets by their key, and a change writes the buckets of
the keys it touches to a new folder.  A record, committed last, names the
folder of every bucket; readers follow the newest record.  The tables of one
store share their records, so any number of them switches at once, and a change
that breaks off leaves every table as it was.  New columns widen a
table; on a type conflict the stored type wins (values are coerced).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlake.functions.coerce import to_boolean, whole_number
from coverlake.session import materialize

RECORDS = "_commits"
# Buckets of a new table.  A bucket is the least that a change rewrites; large tables need more.
BUCKETS = 16
# Tables of one change that are written side by side.
WRITERS = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def _numbered(spark: SparkSession, path: str, complete: bool) -> list[int]:
    fs, p = _fs(spark, path)
    found = [s.getPath() for s in fs.listStatus(p)] if fs.exists(p) else []
    done = lambda folder: fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
    return sorted(int(f.getName()[2:]) for f in found if f.getName().startswith("v=") and (not complete or done(f)))


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written folders ``v=<n>`` in ``path`` (those with a _SUCCESS marker)."""
    return _numbered(spark, path, complete=True)


def _record(spark: SparkSession, store: str) -> tuple[int, dict]:
    """The newest commit of a store: its number, and schema, keys and bucket folders of each table."""
    done = versions(spark, f"{store}/{RECORDS}")
    if not done:
        return 0, {}
    return done[-1], json.loads(spark.read.text(f"{store}/{RECORDS}/v={done[-1]}", wholetext=True).first()[0])


def _home(spark: SparkSession, path: str) -> tuple[str, str]:
    """Store and name of a table: one that changes alone is a store of its own, named '.'."""
    store, _, name = path.rstrip("/").rpartition("/")
    if not versions(spark, f"{path}/{RECORDS}") and name in _record(spark, store)[1]:
        return store, name
    return path.rstrip("/"), "."


def _read(spark: SparkSession, store: str, name: str, table: dict, buckets: Sequence[int] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(table["schema"])
    folders = [f"{store}/{name}/v={version}/_bucket={bucket}" for bucket, version in table["folders"].items()
               if buckets is None or int(bucket) in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The committed rows of a table, or None when it has none yet."""
    store, name = _home(spark, path)
    table = _record(spark, store)[1].get(name)
    return table and _read(spark, store, name, table)


def align_value(c: Column, target: T.DataType) -> Column:
    """Coerce a column to a stored type: integers drop a trailing '.0', booleans accept
    true/True/1 and false/False/0, dates read yyyy-MM-dd, anything else casts."""
    if isinstance(target, (T.LongType, T.IntegerType, T.ShortType)):
        return whole_number(c).cast(target)
    if isinstance(target, (T.DoubleType, T.FloatType, T.DecimalType)):
        return c.cast("string").try_cast("double").cast(target)
    if isinstance(target, T.BooleanType):
        return to_boolean(c)
    if isinstance(target, T.DateType):
        return F.try_to_date(c.cast("string"), "yyyy-MM-dd")
    if isinstance(target, T.TimestampType):
        return c.cast("string").try_cast("timestamp")
    return c.cast(target)


def align_types(df: DataFrame, target: T.StructType) -> DataFrame:
    """Give columns shared with ``target`` the stored type where the type differs."""
    stored = {f.name: f.dataType for f in target.fields}
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in stored and stored[f.name] != f.dataType:
            c = align_value(c, stored[f.name])
        elif isinstance(f.dataType, T.NullType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


@dataclass
class Change:
    """What happens to one table: rows with one of ``gone`` (its key columns) go, ``rows`` come.

    ``about`` is kept in the record for readers of the table; what it says of columns is added to what was there.
    """

    table: str
    gone: DataFrame
    rows: DataFrame | None = None
    about: dict | None = None


def _merged(old: dict, new: dict) -> dict:
    return old | {k: old[k] | v if isinstance(v, dict) and k in old else v for k, v in new.items()}


def _bucket(keys: Sequence[str], count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")


def _write_change(spark: SparkSession, store: str, version: int, change: Change, table: dict | None, buckets: int) -> dict | None:
    """Write the touched buckets; returns the table's new entry in the record, or None if nothing changes."""
    keys, rows = change.gone.columns, change.rows
    if table is None:
        if rows is None:
            return None
        rows, count, folders = align_types(rows, rows.schema), buckets, {}
    else:
        schema, count, folders = T.StructType.fromJson(table["schema"]), table["buckets"], dict(table["folders"])
        gone = align_types(change.gone, schema)
        # Joined by sorting: a broadcast would take the keys of every change through the driver.
        matched = gone.distinct().hint("merge")
        # Buckets are told by the stored type of the keys.
        touched = gone if rows is not None else _read(spark, store, change.table, table).join(matched, keys, "left_semi")
        touched = {row[0] for row in touched.select(_bucket(keys, count)).distinct().collect()}
        if not touched:
            return None
        kept = _read(spark, store, change.table, table, touched).join(matched, keys, "left_anti").select(*schema.names)
        rows = kept if rows is None else kept.unionByName(align_types(rows, schema), allowMissingColumns=True)
        folders = {bucket: old for bucket, old in folders.items() if int(bucket) not in touched}
    path = f"{store}/{change.table}/v={version}"
    rows.withColumn("_bucket", _bucket(keys, count)).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
    fs, p = _fs(spark, path)
    written = [s.getPath().getName().partition("=")[2] for s in fs.listStatus(p) if s.isDirectory()]
    return {"schema": json.loads(rows.schema.json()), "keys": keys, "buckets": count, "folders": folders | dict.fromkeys(written, version),
            "about": _merged((table or {}).get("about") or {}, change.about or {})}


def commit(spark: SparkSession, store: str, changes: Sequence[Change], buckets: int = BUCKETS) -> int:
    """Apply changes to tables of ``store``, all of them or none; returns the commit's number (0 = nothing changed).

    The keys of all new rows must be among ``gone``, but for null keys, which match nothing.
    """
    last, record = _record(spark, store)
    # A number that a broken attempt used for its folders isn't used again.
    used = [n for change in changes for n in _numbered(spark, f"{store}/{change.table}", complete=False)]
    version = max([last, *used]) + 1
    with ThreadPoolExecutor(WRITERS) as pool:
        written = list(pool.map(lambda c: _write_change(spark, store, version, c, record.get(c.table), buckets), changes))
    new = {change.table: entry for change, entry in zip(changes, written, strict=True) if entry}
    if not new:
        return 0
    text = json.dumps(record | new)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{store}/{RECORDS}/v={version}")
    return version


def unused_folders(spark: SparkSession, store: str) -> list[str]:
    """Folders that no reader of the newest record needs, such as those that still hold purged rows.

    Nothing here deletes them: whoever runs the storage does, once no older reader is left.
    """
    last, record = _record(spark, store)
    out = []
    for name, table in record.items():
        used = set(table["folders"].values())
        out += [f"{store}/{name}/v={n}" for n in _numbered(spark, f"{store}/{name}", complete=False) if n not in used and n <= last]
        for n in used:
            fs, p = _fs(spark, f"{store}/{name}/v={n}")
            out += [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()
                    and table["folders"].get(s.getPath().getName().partition("=")[2]) != n]
    return sorted(out)


def upsert(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str],
           order: Sequence[Column] | None = None, check_unique: bool = True) -> int:
    """Upsert ``source`` into the table at ``path``; returns the new version (0 = unchanged).

    Source keys must be unique: with ``order`` the latest row per key is
    kept; otherwise duplicate non-null keys raise ``ValueError``.  Callers
    whose keys are unique by construction pass ``check_unique=False`` to skip
    the check's aggregation.  Only the buckets of the source's keys are rewritten.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    if order is not None:
        from coverlake.operators.relational import latest_per_key
        # Rows with a null key never match anything, so all of them stay.
        keyed = latest_per_key(source.where(present), list(keys), list(order)).select(*source.columns)
        source = keyed.unionByName(source.where(~present))
    elif check_unique:
        dupes = source.where(present).groupBy(*keys).count().where(F.col("count") > 1)
        if not dupes.isEmpty():
            raise ValueError(f"source rows repeat keys {list(keys)}; pass an order to keep the latest")
    source = materialize(spark, source)
    if source.isEmpty():
        return 0
    store, name = _home(spark, path)
    return commit(spark, store, [Change(name, source.select(*keys), source)])


@dataclass
class StoredTable:
    frame: DataFrame
    about: dict


def read_tables(spark: SparkSession, store: str) -> dict[str, StoredTable]:
    """All tables of a store as of one commit, with what is noted about them."""
    return {name: StoredTable(_read(spark, store, name, table), table["about"]) for name, table in sorted(_record(spark, store)[1].items())}


def coalescing_merge(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer merge on keys where a new value wins unless it is null."""
    cols = [c for c in dict.fromkeys(old.columns + new.columns) if c not in keys]
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, [*keys], "full")
    out = []
    for c in cols:
        if c in old.columns and c in new.columns:
            out.append(F.coalesce(F.col(f"n.`{c}`"), F.col(f"o.`{c}`")).alias(c))
        elif c in new.columns:
            out.append(F.col(f"n.`{c}`").alias(c))
        else:
            out.append(F.col(f"o.`{c}`").alias(c))
    return joined.select(*keys, *out)
