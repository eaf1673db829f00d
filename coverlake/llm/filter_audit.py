"""How text filters interact: what each filter removes in every order in which they could run.

Each document is judged once by five filters, A to E, and counted in the cell of its bit mask of
failures.  A recursive query then extends orders of filters letter by letter, joining the cells of
each part of the corpus, so that all 120 orders cost no further look at the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.texts import read_documents
from coverlake.session import materialize

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def document_failures(docs: DataFrame) -> DataFrame:
    """doc_id, ``part``, ``failures`` and the text's ``digest`` of every row; bit 0 of ``failures`` is filter A, bit 3 filter D.

    ``part`` is the source, empty for none.  A null text is an empty one, which fails A alone.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"))
    n_words = F.size("words")
    fails = [n_words < LEAST_WORDS,
             100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PERCENT * n_words,
             100 * F.regexp_count("text", F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.char_length("text"),
             F.col("text").rlike(SYMBOLS)]
    return split.select("doc_id", "part", sum(f.cast("int") * (1 << i) for i, f in enumerate(fails)).alias("failures"),
                        F.unhex(F.sha2("text", 256)).alias("digest"))


def failure_cells(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part with its ``cells``: failure mask, documents, good and toxic ones; at most 32 cells each.

    Filter E fails a document whose text a smaller doc_id has too, in whatever part.  Rows that share
    a doc_id don't fail for each other, and a row without one is no copy and has no label.
    """
    judged = materialize(spark, document_failures(docs))
    originals = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = (F.col("doc_id").isNotNull() & F.col("original").isNull()).cast("int") * 16
    return (judged.join(originals, ["digest", "doc_id"], "left").join(marked, "doc_id", "left")
            .groupBy("part", (F.col("failures") + copy).alias("mask"))
            .agg(F.count(F.lit(1)).alias("docs"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
            .groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells")))


def _total(count: str, condition: str) -> str:
    return f"aggregate(c.cells, 0L, (total, x) -> total + if({condition}, x.{count}, 0L))"


# Each level adds one filter to every order so far and notes what that filter does there.  LIMIT ALL lifts
# Spark's limit on the rows of a recursion, which many parts would reach.
ORDERS = f"""
WITH RECURSIVE orders(part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS array<struct<kept: bigint, removed: bigint, redundant: bigint, unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)
  FROM {{cells}}
  UNION ALL
  SELECT o.part, o.filter_order || o.letter, o.applied | o.bit, o.steps || array(struct(
    {_total('docs', 'x.mask & (o.applied | o.bit) = 0')} AS kept,
    {_total('docs', 'x.mask & (o.applied | o.bit) = o.bit')} AS removed,
    {_total('docs', 'x.mask & o.bit > 0 AND x.mask & o.applied > 0')} AS redundant,
    {_total('docs', 'x.mask = o.bit')} AS unique_fails,
    {_total('good', 'x.mask & (o.applied | o.bit) = o.bit')} AS good_lost,
    {_total('toxic', 'x.mask & (o.applied | o.bit) = o.bit')} AS toxic_lost))
  FROM (SELECT *, shiftleft(1, ascii(letter) - ascii('A')) AS bit
        FROM (SELECT *, explode(filter(array({', '.join(f"'{x}'" for x in FILTERS)}), x -> NOT contains(filter_order, x))) AS letter FROM orders)) o
  JOIN {{cells}} c ON c.part = o.part)
SELECT part, filter_order, pos + 1 AS step, metrics.*,
       sum(metrics.removed) OVER (PARTITION BY part, substr(filter_order, pos + 1, 1)) AS shapley
FROM (SELECT part, filter_order, posexplode(steps) AS (pos, metrics) FROM (SELECT * FROM orders LIMIT ALL) WHERE length(filter_order) = {len(FILTERS)})
"""


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each part of ``docs``.

    Per part, ``filter_order`` and ``step``: documents ``kept`` after the step and ``removed`` by it;
    ``redundant``, those that fail the filter but went earlier; ``unique_fails``, those that fail no other
    filter; ``good_lost`` and ``toxic_lost``, removed ones with such a label; and ``shapley``, what
    the filter removes in all orders together.  Empty ``docs`` give no rows.
    """
    return spark.sql(ORDERS, cells=materialize(spark, failure_cells(spark, docs, labels)))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of the filters on all documents of ``folder``."""
    return audit_filters(spark, read_documents(spark, folder), spark.read.parquet(os.path.join(folder, "labels.parquet")))


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words
  FROM documents),
fails AS (
  SELECT t.part, l.quality = 1 AS good, l.toxic = 1 AS toxic,
         [len(words) < 200, 100 * len(list_distinct(words)) < 50 * len(words),
          100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text), regexp_matches(text, '[#$%&*|]'),
          doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
  FROM texts t LEFT JOIN labels l USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x, unnest([1, 2, 3, 4, 5]) AS i),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, [a.i, b.i, c.i, d.i, e.i] AS ids
  FROM letters a, letters b, letters c, letters d, letters e WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5),
steps AS (SELECT filter_order, ids, unnest([1, 2, 3, 4, 5]) AS step FROM orders),
cells AS (SELECT part, fails, count(*) AS docs, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM fails GROUP BY ALL),
judged AS (
  SELECT part, filter_order, step, ids[step] AS id, docs, good, toxic, fails[ids[step]] AS now,
         list_bool_or(list_transform(ids[:step - 1], lambda i: fails[i])) IS TRUE AS before,
         len(list_filter(fails, lambda f: f)) = 1 AS alone
  FROM cells, steps),
summed AS (
  SELECT part, filter_order, step, id,
         coalesce(sum(docs) FILTER (NOT now AND NOT before), 0) AS kept, coalesce(sum(docs) FILTER (now AND NOT before), 0) AS removed,
         coalesce(sum(docs) FILTER (now AND before), 0) AS redundant, coalesce(sum(docs) FILTER (now AND alone), 0) AS unique_fails,
         coalesce(sum(good) FILTER (now AND NOT before), 0) AS good_lost, coalesce(sum(toxic) FILTER (now AND NOT before), 0) AS toxic_lost
  FROM judged GROUP BY ALL)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, id))::BIGINT AS shapley
FROM summed
"""
