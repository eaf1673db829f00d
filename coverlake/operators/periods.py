"""Reporting periods as small DataFrames.

A period is a half-open range of dates ``[period_start, period_end)``.  Facts
are assigned to periods by joining with the (broadcast) months of the period table, so one
plan serves any number of months, year-to-date and trailing ranges instead
of re-running a query per period.  The period table holds one row per
requested period, a count set by the caller and independent of data size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _month_start(value: str | dt.date) -> dt.date:
    if isinstance(value, str):
        parts = value.split("-")
        return dt.date(int(parts[0]), int(parts[1]), 1)
    return value.replace(day=1)


def month_periods(spark: SparkSession, first_month: str | dt.date, last_month: str | dt.date,
                  label: str | None = None) -> DataFrame:
    """One period per calendar month from ``first_month`` to ``last_month`` inclusive."""
    first, last = _month_start(first_month), _month_start(last_month)
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    df = spark.range(1).select(months.alias("period_start"))
    df = df.select("period_start", F.add_months("period_start", 1).alias("period_end"))
    if label is not None:
        df = df.withColumn("date_range", F.lit(label))
    return df


def range_period(spark: SparkSession, start: str | dt.date, end: str | dt.date, label: str | None = None) -> DataFrame:
    """A single period ``[start, end)``."""
    df = spark.range(1).select(F.lit(start).cast("date").alias("period_start"),
                               F.lit(end).cast("date").alias("period_end"))
    if label is not None:
        df = df.withColumn("date_range", F.lit(label))
    return df


def assign_periods(df: DataFrame, periods: DataFrame, date: Column) -> DataFrame:
    """Rows whose ``date`` lies in a period, once per matching period.

    Periods are cut into the months they touch, so a row meets only the periods of its own month.
    """
    months = F.sequence(F.trunc("period_start", "month"), F.trunc(F.date_sub("period_end", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    cut = F.broadcast(periods.where("period_start < period_end").withColumn("_month", F.explode(months)))
    inside = (F.trunc(date, "month") == cut["_month"]) & (date >= cut["period_start"]) & (date < cut["period_end"])
    return df.join(cut, inside, "inner").drop("_month")


def month_of(c: Column) -> Column:
    """First day of the calendar month."""
    return F.trunc(c, "month")


def periodize(df: DataFrame, periods: DataFrame | None, date: Column) -> tuple[DataFrame, list[str]]:
    """Assign rows to ``periods``, or to their calendar month when no periods are given.

    Returns the rows and the period columns to group by.
    """
    if periods is None:
        out = df.withColumn("period_start", month_of(date))
        return out.withColumn("period_end", F.add_months("period_start", 1)), ["period_start", "period_end"]
    return assign_periods(df, periods, date), list(periods.columns)
