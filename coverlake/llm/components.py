"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.session import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """For each node of directed ``links`` the smallest node among itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (``a``, ``b``).

    Links are re-hung in turns: larger neighbours of a node move to its smallest neighbour, then each
    node's smaller neighbours do.  The links keep their components and end as one star for each, after
    a number of turns that grows with the logarithm of the number of nodes.  Every turn is written to
    the shared folder, so the plan stays short and a lost executor costs only the current turn.
    """
    spark = links.sparkSession
    links = materialize(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    last = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = large.join(_smallest_neighbour(large), "a")
        small = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        links = materialize(spark, small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == last or not now[0]:
            break
        last = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
