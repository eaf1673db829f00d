"""Chat transcripts with tool calls, linked, checked and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.session import materialize

_KEYS = ["conv_id", "call_id"]


def order_calls(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step``: a call's step is above those of all the calls it needs.

    ``calls`` has one row per call, with ``needs``, an array of call ids of the same conversation.  Needs
    that no call has are ignored.  Calls that need each other in a circle, and those after them, have
    no step and are left out.  There is one round for each step.
    """
    spark = calls.sparkSession
    known = calls.select(*_KEYS)
    needs = (calls.select(*_KEYS, F.explode("needs").alias("need")).where("need is not null").distinct()
             .join(known.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_semi"))
    waiting = materialize(spark, needs)
    step = 0
    done = known.join(waiting, _KEYS, "left_anti").withColumn("step", F.lit(step))
    last = materialize(spark, done)
    done = last
    while not waiting.isEmpty():
        step += 1
        met = last.select("conv_id", F.col("call_id").alias("need"))
        before = waiting.select(*_KEYS).distinct()
        waiting = materialize(spark, waiting.join(met, ["conv_id", "need"], "left_anti"))
        last = materialize(spark, before.join(waiting, _KEYS, "left_anti").withColumn("step", F.lit(step)))
        if last.isEmpty():
            break
        done = done.union(last)
    return done


def argument_problems(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``problems`` of every call whose arguments break its tool's schema.

    ``parameters`` has one row per tool and parameter: ``name``, ``parameter``, ``type`` (string, number,
    integer, boolean, array or object) and ``required``.  Problems are sorted texts: ``not an object``,
    ``unknown tool``, ``unknown x``, ``missing x`` and ``x is not of type y``.
    """
    parsed = calls.select(*_KEYS, "name", F.try_parse_json("arguments").alias("parsed"))
    parsed = parsed.withColumn("is_object", F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False)))
    expected = parameters.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct(
        "parameter", F.struct("type", F.coalesce("required", F.lit(False)).alias("required"))))).alias("expected"))
    # Each value's own text tells its kind: texts are in quotation marks.
    values = F.from_json(F.when(F.col("is_object"), F.to_json("parsed")), "map<string,variant>")
    checked = parsed.join(expected, "name", "left").withColumn("values", values)
    kind = lambda value: F.schema_of_variant(value)
    fits = lambda kind, wanted: (
        F.when(wanted == "string", kind == "STRING").when(wanted == "boolean", kind == "BOOLEAN")
        .when(wanted == "integer", (kind == "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$"))
        .when(wanted == "number", kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"))
        .when(wanted == "array", kind.startswith("ARRAY")).when(wanted == "object", kind.startswith("OBJECT")).otherwise(False))
    given = F.transform(F.map_entries("values"), lambda x: F.when(F.col("expected")[x["key"]].isNull(), F.concat(F.lit("unknown "), x["key"])).when(
        ~fits(kind(x["value"]), F.col("expected")[x["key"]]["type"]), F.concat(x["key"], F.lit(" is not of type "), F.col("expected")[x["key"]]["type"])))
    missing = F.transform(F.map_entries("expected"), lambda x: F.when(
        x["value"]["required"] & ~F.map_contains_key("values", x["key"]), F.concat(F.lit("missing "), x["key"])))
    problems = (F.when(F.col("expected").isNull(), F.array(F.lit("unknown tool"))).when(~F.col("is_object"), F.array(F.lit("not an object")))
                .otherwise(F.array_sort(F.array_compact(F.concat(given, missing)))))
    return checked.select(*_KEYS, problems.alias("problems")).where(F.size("problems") > 0)


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per tool call with its step, problems, and the linked call as canonical JSON.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and ``needs`` (call
    ids); ``results`` has ``conv_id``, ``call_id`` and ``text``; for ``parameters`` see ``argument_problems``.
    Of calls with the same ids the first by turn counts, of several results the smallest text.  Calls
    without an id are left out.  A call without a result has a null ``result``; one in a circle of needs has
    no ``step`` and the problem ``circular``.  Canonical JSON has
    sorted keys, no blanks and no null members; arguments that aren't JSON are left out of it.
    """
    ordered = F.struct("turn", "name", "arguments", "needs")
    calls = materialize(calls.sparkSession, (
        calls.where("conv_id is not null and call_id is not null").groupBy(*_KEYS).agg(F.min(ordered).alias("call")).select(*_KEYS, "call.*")))
    results = results.groupBy(*_KEYS).agg(F.min("text").alias("result"))
    linked = (calls.join(results, _KEYS, "left").join(order_calls(calls), _KEYS, "left")
              .join(argument_problems(calls, parameters), _KEYS, "left"))
    problems = F.concat(F.coalesce("problems", F.array().cast("array<string>")), F.when(F.col("step").isNull(), F.array(F.lit("circular"))).otherwise(F.array()))
    arguments = F.try_parse_json("arguments")
    body = F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    return linked.select(*_KEYS, "turn", "step", problems.alias("problems"), F.to_json(F.parse_json(body)).alias("json"))
