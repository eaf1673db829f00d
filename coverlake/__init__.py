"""coverlake: property-and-casualty insurance analytics on Spark.

The library turns landed policy documents, policy versions, claims postings and
billing ledgers into keyed tables and reports.  Every job is a composition of
Spark DataFrame operators: parsing, shredding, upserts, premium accounting,
ledger reconciliation and operational reports all run on the executors, with
the driver only building plans.

Layout:

- ``sources``: reading and writing tables, landing-document parsing.
- ``functions``: column expressions (coercions, policy-number parsing, labels).
- ``operators``: reusable DataFrame operators (latest-per-key, multiset
  difference, upsert, data-quality profiles, reporting periods).
- ``plans``: the jobs themselves, each a function of a SparkSession and a
  table folder returning a DataFrame.
- ``streaming``: Structured Streaming versions of the ingest and billing jobs.
"""

__version__ = "0.1.0"
