"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: instants are reported in UTC, adaptive query
# execution re-plans joins and coalesces shuffle partitions at run time, and
# skewed join partitions are split.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def cluster_settings(executors: int, cores_per_executor: int, memory_per_core_mb: int = 4096) -> dict[str, str]:
    """Settings sized for a cluster, for jobs over very large tables.

    Shuffles start with about three partitions per core and adaptive
    execution coalesces them towards 256 MB, so no post-shuffle partition
    outgrows an executor core's memory; file scans split at 256 MB; a
    partition five times the median and above 1 GB counts as skewed and is
    split in joins.  Broadcasts stay behind a measured 64 MB ceiling.
    """
    cores = executors * cores_per_executor
    target_mb = min(256, max(64, memory_per_core_mb // 16))
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * cores)),
        "spark.sql.files.maxPartitionBytes": f"{target_mb}m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def build_session(master: str | None = None, app_name: str = "coverlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_job_settings(spark)
    return spark


def use_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (the folder the cluster shares between
    executors).  Jobs never fall back to a machine-local folder: if the
    setting is absent the caller must provide one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that keep state")
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df):
    """Write a DataFrame used by several branches of a plan to the shared folder once.

    A reliable checkpoint: the rows are computed a single time, later
    branches read the written files, and a lost executor costs a re-read,
    not a recomputation of the shuffle that produced them.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)


def store_columns(spark: SparkSession, df, name: str):
    """Like ``materialize``, but written by column: right for wide rows of which each branch reads a few columns."""
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
