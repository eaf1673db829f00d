"""Prepares a corpus for training: filters documents, removes copies and repeated passages, and packs tokens.

``run`` applies the stages in order.  Each stage's result is written as Parquet to the folder that the
cluster shares, and read again by the next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm import packing, phrases, quality_rules, simhash, toxicity
from coverlake.session import run_dir


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    trusted = quality_rules.trusted_documents(_labels(spark, sf_dir))
    return quality_rules.keep_good(docs, quality_rules.fit_ratios(docs, trusted))


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.keep_clean(docs, toxicity.fit_lexicon(docs, toxicity.learnable(_labels(spark, sf_dir))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies, that with the smallest doc_id.

    Rows are told apart by all their columns, so repeated doc_ids and rows without one are documents like
    others: of copies one stays, and different texts stay that share a doc_id.
    """
    row = F.xxhash64(*docs.columns)
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id").distinct()
    ids = docs.select(row.alias("row"), "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias("_row")).select("_row")
    return docs.withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document, or earlier in the same one."""
    others = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}  # whatever they are called
    renamed = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(name) for c, name in others.items()])
    cut = phrases.remove_repeated_passages(renamed, columns=tuple(renamed.columns))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    back = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")} | {c: F.col(name) for c, name in others.items()}
    return cut.select(*[back[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_clean),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of ``sf_dir`` through all stages."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
