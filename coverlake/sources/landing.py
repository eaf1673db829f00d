"""Landed JSON documents: validation, parsing and per-id selection.

Each landing row holds one document as JSON text.  A body loads when, after
dropping one leading byte-order mark, it is exactly one JSON object (no
trailing text) with a non-null ``id``.  Bodies are parsed once into a map of
top-level members: scalar members come back as text, object and array
members as JSON text that ``try_parse_json`` turns into a VARIANT with full
type information.  This keeps drifting documents (numbers as text, mixed
arrays, bare NaN) loadable without a fixed schema, all on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.coerce import BOM, is_nan_marker, strip_bom, utc_instant, whole_number
from coverlake.operators.relational import latest_per_key

POLICY = "policy"
REVIEW = "review"

UNPARSEABLE = "unparseable"
MISSING_ID = "missing id"


def landing_rows(landing: DataFrame) -> DataFrame:
    """All landing rows with ``members`` (map of top-level members), ``doc_id`` and ``reason``.

    ``reason`` is null for rows that load, else 'unparseable' or 'missing id'.  ``typed`` holds the
    members as VARIANT, which tells the text ``"02139"`` from a number; it is only parsed where it is used.
    """
    clean = strip_bom("body")
    members = F.from_json(clean, "map<string,string>")
    # An object inside that repeats a name is no VARIANT; only then all members are taken from their text.
    as_text = F.transform_values(members, lambda _, v: F.coalesce(F.when(v.rlike(r"^[\[{]"), F.try_parse_json(v)), v.cast("variant")))
    typed = F.coalesce(F.from_json(clean, "map<string,variant>"), as_text)
    # Text after the object, a closing bracket included, would keep the end marker from being the second element.
    wrapped = F.from_json(F.concat(F.lit("["), clean, F.lit(',"end"]')), "array<string>")
    single_object = members.isNotNull() & (F.coalesce(F.array_size(wrapped), F.lit(-1)) == 2)
    rows = landing.select("file_name", "line_no", "received_at", "source",
                          F.when(single_object, members).alias("members"),
                          F.when(single_object, typed).alias("typed"))
    raw_id = F.col("members")["id"]
    id_present = raw_id.isNotNull() & ~is_nan_marker(raw_id)
    return rows.select(
        "*",
        F.when(id_present, F.coalesce(whole_number(raw_id).cast("string"), raw_id)).alias("doc_id"),
        F.when(F.col("members").isNull(), F.lit(UNPARSEABLE))
         .when(~id_present, F.lit(MISSING_ID)).alias("reason"))


def member(name: str) -> Column:
    """A top-level member as text (objects and arrays as JSON text).

    The parser hands a bare NaN or infinity over as quoted text; it is read
    back as written (``NaN``), as it is inside objects and arrays.
    """
    m = F.col("members")[name]
    return F.regexp_replace(m, r'^"(NaN|Infinity|-Infinity)"$', "$1")


def member_variant(name: str) -> Column:
    """A top-level member as VARIANT; null when absent or null."""
    return F.try_parse_json(member(name))


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def vtext(v: Column, path: str = "$") -> Column:
    """Text of a VARIANT path: strings unquoted, numbers and booleans as written."""
    return F.try_variant_get(v, path, "string")


def varray(v: Column, path: str = "$") -> Column:
    """A VARIANT path as an array of VARIANT elements; null when not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def vkind(v: Column, path: str = "$") -> Column:
    """JSON kind of a VARIANT path: STRING, OBJECT<...>, ARRAY<...>, BIGINT, BOOLEAN, VOID..."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def audit_instant(field: str) -> Column:
    """An instant inside the Audit object, e.g. 'LastUpdatedOn'."""
    return utc_instant(F.get_json_object(member("Audit"), f"$.{field}"))


def _only(content: str, names: tuple[str, ...]) -> Column:
    """The map ``content`` with the named members alone, or with all if none is named."""
    return F.map_filter(content, lambda k, _: k.isin(*names)).alias(content) if names else F.col(content)


def policy_documents(landing: DataFrame, *names: str, content: str = "members") -> DataFrame:
    """One row per policy document id: the latest by Audit.LastUpdatedOn, then received_at.

    Columns: policy_ref, ``content`` (members or typed), received_at, file_name, line_no, last_updated_on.
    If members are named, no others are kept, so that whole documents need not be shuffled.
    Repeated file lines collapse because they are identical.
    """
    rows = (landing_rows(landing)
            .where((F.col("source") == POLICY) & F.col("reason").isNull())
            .select(F.col("doc_id").alias("policy_ref"), _only(content, names), "received_at",
                    "file_name", "line_no", audit_instant("LastUpdatedOn").alias("last_updated_on")))
    return latest_per_key(rows, ["policy_ref"],
                          [F.col("last_updated_on"), F.col("received_at"), F.col("file_name"), F.col("line_no")])


def review_documents(landing: DataFrame, *names: str, content: str = "members") -> DataFrame:
    """One row per review document id (bigint) with its ``content`` (members or typed), the latest received.

    If members are named, no others are kept.
    """
    rows = (landing_rows(landing)
            .where((F.col("source") == REVIEW) & F.col("reason").isNull())
            .select(whole_number(F.col("doc_id")).alias("id"), _only(content, names), "received_at", "file_name", "line_no"))
    return latest_per_key(rows, ["id"], [F.col("received_at"), F.col("file_name"), F.col("line_no")])


def review_deliveries(landing: DataFrame) -> DataFrame:
    """Every loadable review delivery (repeated file lines once)."""
    return (landing_rows(landing)
            .where((F.col("source") == REVIEW) & F.col("reason").isNull())
            .select(whole_number(F.col("doc_id")).alias("id"), "members", "received_at", "file_name", "line_no")
            .dropDuplicates(["file_name", "line_no"]))


def split_elements(pieces: DataFrame, source: str) -> DataFrame:
    """Landing rows from the comma-separated pieces of JSON-array files (file_name, received_at, block, value).

    An element ends at a comma outside all strings and inner brackets.  Running sums over a file's pieces
    find those, so no file is held as one text, and what an element contains doesn't matter to
    its neighbours as long as its quotes and brackets are balanced.  ``line_no`` is the element's
    position from 1.  A file that is no array gives its values as they are.
    """
    file = Window.partitionBy("file_name").orderBy("i")
    so_far, before = file.rowsBetween(Window.unboundedPreceding, 0), file.rowsBetween(Window.unboundedPreceding, -1)
    bare = F.regexp_replace("value", r"(?s)\\.", "")
    rows = pieces.withColumn("i", F.struct("block", F.monotonically_increasing_id().alias("n"))).select(
        "*", bare.alias("bare"), F.regexp_count(bare, F.lit('"')).alias("quotes"))
    rows = rows.withColumns({"quoted": F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2,
                             "is_array": F.first("value").over(so_far).rlike(rf"^{BOM}?\s*\[")})
    outside = F.regexp_replace(F.concat(F.repeat(F.lit('"'), F.col("quoted").cast("int")), "bare"), r'"[^"]*("|$)', "")
    rows = rows.withColumn("change", F.regexp_count(outside, F.lit(r"[\[{]")) - F.regexp_count(outside, F.lit(r"[\]}]")))
    rows = rows.withColumn("depth", F.sum("change").over(so_far))
    ends = (F.col("depth") == F.col("is_array").cast("int")) & ((F.col("quoted") + F.col("quotes")) % 2 == 0)
    rows = rows.withColumn("ends", ends.cast("int"))
    rows = rows.withColumn("line_no", (1 + F.coalesce(F.sum("ends").over(before), F.lit(0))).cast("int"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "value"))), lambda x: x["value"]), ",")
    elements = rows.groupBy("file_name", "line_no").agg(
        F.max("received_at").alias("received_at"), joined.alias("body"), F.first("is_array").alias("is_array"), (F.min("depth") <= 0).alias("closes"))
    body = F.when(F.col("is_array") & (F.col("line_no") == 1), F.regexp_replace("body", rf"^{BOM}?\s*\[", "")).otherwise(F.col("body"))
    elements = elements.withColumn("body", body)
    elements = elements.withColumn("body", F.when(F.col("is_array") & F.col("closes"), F.regexp_replace("body", r"\]\s*$", "")).otherwise(F.col("body")))
    empty = F.col("is_array") & F.col("closes") & (F.col("line_no") == 1) & (F.trim("body") == "")
    return elements.where(~empty).select("file_name", "line_no", "received_at", F.lit(source).alias("source"), "body")


def _pieces(reader, path: str) -> DataFrame:
    return reader.option("lineSep", ",").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("block"), "value")


def stream_pieces(spark: SparkSession, path: str, max_files: int = 100) -> DataFrame:
    """Pieces of JSON-array files from a folder that receives them, as a stream; ``split_elements`` takes each batch.

    A batch holds whole files.  ``received_at`` is the file's modification time, so a replayed batch yields the same rows.
    """
    return _pieces(spark.readStream.option("maxFilesPerTrigger", max_files), path)


def read_documents(spark: SparkSession, path: str, source: str = POLICY) -> DataFrame:
    """Landing rows from files that each hold one JSON array of documents (optional BOM).

    The files land in the same shape as the landing table, one row per element; ``received_at``
    is the file's modification time.
    """
    return split_elements(_pieces(spark.read.option("recursiveFileLookup", True), path), source)


def load_status(landing: DataFrame) -> DataFrame:
    """What became of each landed element: file_name, element_no, ``status`` and the document_id of loaded ones."""
    return landing_rows(landing).select(
        "file_name", F.col("line_no").alias("element_no"),
        F.when(F.col("reason").isNull(), "loaded").when(F.col("reason") == MISSING_ID, MISSING_ID).otherwise("not an object").alias("status"),
        F.when(F.col("reason").isNull(), F.col("doc_id")).alias("document_id"))
