"""Splitting reports by the client on whose behalf a policy was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.operators.merge import versions as written_versions
from coverlake.plans.reports import client_names, daily_transactions
from coverlake.session import run_dir
from coverlake.sources.tables import read_table


def write_client_feeds(rows: DataFrame, clients: DataFrame, target: str) -> DataFrame:
    """Write one feed per client, ``<target>/feeds/v=<n>/client=<name>``, and return all rows with their client.

    Rows without a client stand in ``<target>/unassigned/v=<n>``.  Every run writes a version of its
    own, which takes the place of the one before for readers once its feeds are complete.
    """
    spark = rows.sparkSession
    owned = rows.join(client_names(clients), "policy_ref", "left").select("client", *rows.columns)
    version = max([0, *written_versions(spark, f"{target}/feeds"), *written_versions(spark, f"{target}/unassigned")]) + 1
    path, aside = (f"{target}/{part}/v={version}" for part in ("feeds", "unassigned"))
    owned.where("client IS NULL").drop("client").write.mode("overwrite").parquet(aside)
    owned.where("client IS NOT NULL").write.mode("overwrite").partitionBy("client").parquet(path)
    feeds = spark.read.schema(owned.schema).parquet(path)
    return feeds.unionByName(spark.read.parquet(aside), allowMissingColumns=True).select(*owned.columns)


def client_transaction_feeds(spark: SparkSession, folder: str, as_of: str = "2026-06-30", target: str | None = None) -> DataFrame:
    """Split the daily transaction feed by client; returns what each feed holds, and what has no client."""
    rows = write_client_feeds(daily_transactions(spark, folder, as_of), read_table(spark, folder, "policy_clients"), target or run_dir(spark, "client_feeds"))
    return rows.groupBy("client", "part", "label").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("policy_number").alias("policies"),
        F.coalesce(F.sum("premium_needed"), F.lit(0)).cast("decimal(18,2)").alias("premium_needed"))
