"""Deleting documents from every stored table that holds rows of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.coerce import iso_date
from coverlake.operators.merge import Change, commit, read_tables
from coverlake.plans.ingest import ingest_policy_documents
from coverlake.session import materialize, run_dir


def expired_documents(spark: SparkSession, store: str, expired_before: str) -> DataFrame:
    """Keys of the stored policy documents that expired before a date; those without a date stay."""
    root = read_tables(spark, store)["Policy"]
    dates = [column for column, member in root.about["members"].items() if member == "ExpirationDate"]
    expired = iso_date(F.col(f"`{dates[0]}`").cast("string")) < F.lit(expired_before).cast("date") if dates else F.lit(False)
    return root.frame.where(expired).select(root.about["keys"][0])


def purge(spark: SparkSession, store: str, documents: DataFrame) -> DataFrame:
    """Delete the rows of ``documents`` (their keys, one column) from all tables of ``store`` at once.

    Returns, for each table that had rows, how many documents and rows went and how many rows are left.
    If the purge fails, every table is as it was.  The deleted rows' files stay in storage
    until the folders that ``merge.unused_folders`` lists are removed.
    """
    tables = read_tables(spark, store)
    key = documents.columns[0]
    documents = materialize(spark, documents.distinct())
    rows = reduce(DataFrame.unionAll, [t.frame.select(F.lit(name).alias("table_name"), key) for name, t in tables.items()])
    found = rows.join(documents.withColumn("gone", F.lit(True)), key, "left")
    # Rows are counted per document first, so that the distinct count needs no shuffle of all rows.
    per_document = found.groupBy("table_name", key, "gone").agg(F.count(F.lit(1)).alias("n"))
    report = materialize(spark, per_document.groupBy("table_name").agg(
        F.count("gone").alias("documents_deleted"), F.coalesce(F.sum(F.when(F.col("gone"), F.col("n"))), F.lit(0)).alias("rows_deleted"),
        F.coalesce(F.sum(F.when(F.col("gone").isNull(), F.col("n"))), F.lit(0)).alias("rows_left")))
    commit(spark, store, [Change(name, documents) for name in tables])
    return report


def purge_documents(spark: SparkSession, folder: str, expired_before: str = "2025-07-01", target: str | None = None) -> DataFrame:
    """Load the landed policy documents into tables, then delete all rows of those that expired before a date."""
    target = target or run_dir(spark, "purged_tables")
    ingest_policy_documents(spark, folder, target)
    return purge(spark, target, expired_documents(spark, target, expired_before))
