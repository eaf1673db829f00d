"""Policy-term lineage: follow previous-term links back to the earliest term.

The traversal advances every unfinished chain one link per round with a
join against the link table, so the number of rounds equals the longest
chain, not the number of policies.  Each row carries the numbers it has
visited (bounded by its chain length) to detect cycles.  Rounds are
checkpointed to the shared checkpoint folder to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.session import shared_dir
from coverlake.sources.tables import Tables

CHECKPOINT_EVERY = 4


def previous_links(versions: DataFrame) -> DataFrame:
    """One link per policy number: its smallest distinct previous number (self links ignored)."""
    return (versions.where(F.col("previous_policy_number").isNotNull()
                           & (F.col("previous_policy_number") != F.col("policy_number")))
            .groupBy("policy_number").agg(F.min("previous_policy_number").alias("previous")))


def lineage(spark: SparkSession, versions: DataFrame) -> DataFrame:
    links = previous_links(versions).withColumnRenamed("policy_number", "at")
    state = (versions.select("policy_number").distinct()
             .select("policy_number", F.col("policy_number").alias("at"), F.lit(0).alias("depth"),
                     F.array("policy_number").alias("seen"), F.lit(False).alias("in_cycle"), F.lit(False).alias("done")))
    shared_dir(spark)
    finished = None
    rounds = 0
    cached = []
    while True:
        step = state.join(links, "at", "left")
        nxt = F.col("previous")
        stop = nxt.isNull() | F.array_contains("seen", nxt)
        step = step.select(
            "policy_number",
            F.when(stop, F.col("at")).otherwise(nxt).alias("at"),
            F.when(stop, F.col("depth")).otherwise(F.col("depth") + 1).alias("depth"),
            F.when(stop, F.col("seen")).otherwise(F.array_append("seen", nxt)).alias("seen"),
            (nxt.isNotNull() & F.array_contains("seen", nxt)).alias("in_cycle"),
            stop.alias("done"))
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            step = step.checkpoint()
        else:
            step = step.cache()
            cached.append(step)
        done = step.where("done").select("policy_number", "at", "depth", "in_cycle")
        finished = done if finished is None else finished.unionByName(done)
        state = step.where(~F.col("done"))
        if state.isEmpty():
            break
    out = finished.select("policy_number", F.col("at").alias("root_policy_number"),
                          F.col("depth").cast("int").alias("depth"), "in_cycle")
    # The result is written once to the shared folder so the cached rounds can be released.
    out = out.checkpoint()
    for df in cached:
        df.unpersist()
    return out


def policy_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each policy term traced back through previous-term links to the earliest term."""
    return lineage(spark, Tables(spark, folder).policy_versions)


# Reference SQL (DuckDB dialect, recursive) stating what the lineage returns, used to test it.
POLICY_LINEAGE_SQL = """
WITH RECURSIVE links AS (
  SELECT policy_number AS a, min(previous_policy_number) AS prev FROM policy_versions
  WHERE previous_policy_number IS NOT NULL AND previous_policy_number <> policy_number GROUP BY policy_number),
walk(origin, node, depth, seen, in_cycle, done) AS (
  SELECT policy_number, policy_number, 0, [policy_number], false, false
  FROM (SELECT DISTINCT policy_number FROM policy_versions)
  UNION ALL
  SELECT w.origin,
         CASE WHEN l.prev IS NULL OR list_contains(w.seen, l.prev) THEN w.node ELSE l.prev END,
         CASE WHEN l.prev IS NULL OR list_contains(w.seen, l.prev) THEN w.depth ELSE w.depth + 1 END,
         CASE WHEN l.prev IS NULL OR list_contains(w.seen, l.prev) THEN w.seen ELSE list_append(w.seen, l.prev) END,
         l.prev IS NOT NULL AND list_contains(w.seen, l.prev),
         l.prev IS NULL OR list_contains(w.seen, l.prev)
  FROM walk w LEFT JOIN links l ON l.a = w.node
  WHERE NOT w.done)
SELECT origin AS policy_number, node AS root_policy_number, CAST(depth AS INTEGER) AS depth, in_cycle FROM walk WHERE done
"""
