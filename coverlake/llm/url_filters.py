"""Allow and block rules for web addresses, matched by hashed expressions.

Every address is expanded into its host suffixes combined with its path prefixes.  The expressions
meet the rules on the first bits of their digests; the full digests and the rule's path then decide
whether a rule fits, and the longest fitting rule gives the verdict.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Hexadecimal digits of a digest that the join compares.
SHORT_DIGITS = 8
# Verdict on addresses that no rule fits.
OTHERWISE = "allow"
RULES = """
    SELECT * FROM VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/")))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (page_id, url).

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains if the
    address's path starts with the rule's.  The rule with the longest host and path wins, of equally
    long ones that with the longer host, and ``block`` before ``allow``.  A null url or one without
    ``://`` has an empty host and path; no rule fits an empty host.  Repeated rows stay.
    """
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rules = rules.where("host <> '' and path like '/%' and verdict is not null").select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    # A path prefix ends with a slash; of a rule's path the part up to its last slash is compared as one.
    rules = rules.withColumn("depth", _slashes(F.col("rule_path"))).withColumn(
        "digest", F.sha2(F.concat("rule_host", F.regexp_extract("rule_path", "^(?s).*/", 0)).cast("binary"), 256))
    labels, depth = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max("depth")).first()

    addresses = pages.select("host", "path").where("host <> '' and path like '/%'").distinct()
    suffixes = F.transform(F.sequence(F.lit(1), F.lit(labels or 1)), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    prefixes = F.transform(F.sequence(F.lit(1), F.least(_slashes(F.col("path")), F.lit(depth or 1))),
                           lambda n: F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/")))
    expressions = (addresses.select("host", "path", F.explode(F.array_distinct(suffixes)).alias("suffix"), prefixes.alias("prefixes"))
                   .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
                   .withColumn("digest", F.sha2(F.concat("suffix", "prefix").cast("binary"), 256)))
    short = lambda side: F.substring(side["digest"], 1, SHORT_DIGITS)
    fits = (short(expressions) == short(rules)) & (expressions["digest"] == rules["digest"]) & expressions["path"].startswith(rules["rule_path"])
    rule = F.concat("rule_host", "rule_path")
    best = (expressions.join(rules, fits).groupBy("host", "path")
            .agg(F.max(F.struct(F.length(rule).alias("length"), F.length("rule_host").alias("of_host"), "verdict", rule.alias("rule"))).alias("best")))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page of ``folder`` by the standard rules."""
    return judge_urls(spark.read.parquet(os.path.join(folder, "pages.parquet")), spark.sql(RULES))
