"""How the types of document members change while documents land.

Every value of every document is counted under its path and JSON type.  The first type that a path
had is the one its stored column got, so the table also tells how many later values such a column loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.coerce import FALSE_TEXTS, NUMBER, TRUE_TEXTS
from coverlake.plans.ingest import document_variant, read_kind
from coverlake.sources.landing import landing_rows
from coverlake.sources.tables import read_table

MISSING_TEXTS = ["NaN", "nan"]
_NODES = "array<struct<path: string, value: variant, open: boolean>>"


def _depth(tree: tuple) -> int:
    kind, below = tree
    if kind == "object":
        return 1 + max((_depth(t) for _, t in below), default=0)
    return 1 + _depth(below) if kind == "array" else 0


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(kind == "OBJECT", "object").when(kind == "ARRAY", "array").when(kind == "STRING", "text")
            .when(kind == "BOOLEAN", "boolean").when(kind != "VOID", "number"))


def document_values(docs: DataFrame, levels: int) -> DataFrame:
    """All values inside the documents in column ``node``: ``path`` and ``value``, in place of ``node``.

    Each level opens the objects and arrays that the one before it found, within the same task.
    """
    others = [c for c in docs.columns if c != "node"]
    step = lambda path, name: F.when(path == "", name).otherwise(F.concat(path, F.lit("."), name))
    rows = docs.select(*others, F.lit("").alias("path"), F.col("node").alias("value"), F.lit(True).alias("open"))
    for _ in range(levels):
        path, kind = F.col("path"), F.when(F.col("open"), _json_type(F.col("value")))
        itself = F.array(F.struct(path.alias("path"), F.col("value").alias("value"), F.lit(False).alias("open")))
        members = F.transform(F.map_entries(F.try_variant_get("value", "$", "map<string,variant>")),
                              lambda e: F.struct(step(path, e["key"]).alias("path"), e["value"].alias("value"), F.lit(True).alias("open")))
        elements = F.transform(F.try_variant_get("value", "$", "array<variant>"),
                               lambda e: F.struct(F.concat(path, F.lit("[]")).alias("path"), e.alias("value"), F.lit(True).alias("open")))
        inside = F.when(kind == "object", members).when(kind == "array", elements)
        rows = rows.select(*others, F.inline(F.concat(itself, F.coalesce(inside, F.array().cast(_NODES)))))
    return rows.where("path <> ''").drop("open")


def schema_drift(landing: DataFrame) -> DataFrame:
    """Per source, path and JSON type: values, documents, when they came, the path's stored type, and values it can't hold.

    Missing values (null and NaN) don't count.  A text column holds everything, a number column also text that spells a
    number, and a boolean column also 1, 0 and the spellings of true and false.
    """
    good = landing_rows(landing).where("reason IS NULL")
    line = ["source", "file_name", "line_no"]
    # A file line may be loaded several times.
    docs = (good.select(*line, "received_at", document_variant(F.col("typed")).cast("string").alias("text"))
            .groupBy(*line).agg(F.min("received_at").alias("received_at"), F.min("text").alias("text"))
            .select(*line, "received_at", F.parse_json("text").alias("node")))
    merged = good.agg(F.schema_of_variant_agg(document_variant(F.col("typed")))).first()[0]
    values = document_values(docs, _depth(read_kind(merged)) if merged else 0)
    text, kind = F.col("value").try_cast("string"), _json_type(F.col("value"))
    values = values.select(*line, "received_at", "path", kind.alias("type"), F.when(kind.isin("text", "number", "boolean"), text).alias("text"))
    values = values.where(F.col("type").isNotNull() & ~((F.col("type") == "text") & F.col("text").isin(MISSING_TEXTS)))
    is_number = (F.col("type") == "number") | ((F.col("type") == "text") & F.trim("text").rlike(NUMBER))
    is_boolean = (F.col("type") == "boolean") | F.col("text").isin(TRUE_TEXTS + FALSE_TEXTS) | ((F.col("type") == "number") & F.col("text").try_cast("double").isin(0.0, 1.0))
    per_document = values.groupBy(*line, "received_at", "path", "type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_number).alias("numbers"), F.count_if(is_boolean).alias("booleans"))
    found = per_document.groupBy("source", "path", "type").agg(
        F.sum("n").alias("value_count"), F.count(F.lit(1)).alias("documents"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"), F.sum("numbers").alias("numbers"), F.sum("booleans").alias("booleans"))
    scalar = F.col("type").isin("text", "number", "boolean")
    first = F.min(F.when(scalar, F.struct("first_received", "type"))).over(Window.partitionBy("source", "path"))["type"]
    stored = F.when(scalar, first).otherwise(F.col("type"))
    held = F.when(stored == "number", F.col("numbers")).when(stored == "boolean", F.col("booleans")).otherwise(F.col("value_count"))
    return found.select("source", "path", "type", "value_count", "documents", "first_received", "last_received",
                        stored.alias("stored_type"), (F.col("value_count") - held).alias("lost"))


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Where landed documents change the type of a member, since when, and what the stored type would lose."""
    return schema_drift(read_table(spark, folder, "landing_docs"))
