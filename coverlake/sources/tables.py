"""Reading and writing tables.

Tables are addressed by a folder and a name; each table is a Parquet dataset
``<folder>/<name>.parquet``.  Writers never collect data: they overwrite,
append or replace partitions in place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.session import use_job_settings


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table by folder and name (projection and filters push down).

    Jobs compute calendar dates of instants in UTC and rely on adaptive
    execution, so reading a job's input applies those session settings.
    """
    use_job_settings(spark)
    return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")


def read_path(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan a dataset by its full path."""
    return spark.read.format(fmt).options(**options).load(path)


def read_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """Scan a table of an external database through the JDBC source."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, p).policy_versions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def register_views(self, names: Iterable[str]) -> None:
        """Expose tables as temporary views for SQL users."""
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)


def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Literal rows such as an exception list or a cohort."""
    return spark.createDataFrame(rows, schema)


def register_views(**frames: DataFrame) -> None:
    """Publish DataFrames under view names (replacing existing views)."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table's data and schema."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows; the first write creates the table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_periods(df: DataFrame, path: str, column: str, periods: Iterable) -> None:
    """Replace the partitions of ``periods`` (values of ``column``), also those that ``df`` has no rows for."""
    replace_partitions(df, path, [column])
    present = {row[0] for row in df.select(column).distinct().collect()}
    for period in set(periods) - present:
        df.limit(0).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={period}")


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    A rerun of the same periods rewrites the same partitions, so a restart
    never leaves two copies.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def stamp_run(df: DataFrame, at: str, zones: Iterable[str] = ("UTC", "America/New_York", "Asia/Kolkata")) -> DataFrame:
    """Add the run instant rendered in several time zones, plus run date and time columns."""
    ts = F.lit(at).cast("timestamp")
    cols = {f"run_at_{z.split('/')[-1].lower()}": F.from_utc_timestamp(ts, z) for z in zones}
    cols["rundate"] = F.date_format(ts, "MM/dd/yyyy")
    cols["runtime"] = F.date_format(ts, "HH:mm:ss")
    return df.withColumns(cols)
