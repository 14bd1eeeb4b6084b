"""Tool calls of chats: linked to their results, ordered, validated and written as canonical JSON.

An assistant message calls tools with ``{"tool_calls": [{"id", "name", "arguments": {...}, "after":
[ids]}]}``; ``after`` names the calls of the same chat whose results a call uses. A message of role
``tool`` answers one with ``{"tool_call_id", "content"}``. Calls and results meet in a hash join
on chat and id, and no chat is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfeed.llm.common import stored

CALLS = ("tool_calls array<struct<id:string,name:string,arguments:variant,after:array<string>>>")
RESULT = "tool_call_id string, content string"
KEY = ["conv_id", "call_id"]


def calls_of(messages: DataFrame) -> DataFrame:
    parsed = messages.where("role = 'assistant'").select(
        "conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("n", "c"))
    return parsed.select("conv_id", "turn", "n", F.col("c.id").alias("call_id"), "c.name",
                         "c.arguments", "c.after").where("call_id is not null")


def results_of(messages: DataFrame) -> DataFrame:
    """The first result of each call."""
    parsed = messages.where("role = 'tool'").select(
        "conv_id", "turn", F.from_json("text", RESULT).alias("r"))
    return parsed.where("r.tool_call_id is not null").groupBy(
        "conv_id", F.col("r.tool_call_id").alias("call_id")).agg(
        F.min(F.struct("turn", "r.content"))["content"].alias("result"))


def levels(calls: DataFrame) -> DataFrame:
    """``level`` of each call: one more than the highest level among the calls it comes after.

    A round settles the calls whose forerunners are settled, so there are as many rounds as the longest
    chain has calls. Calls on or behind a cycle have no level. Ids that no call has are ignored.
    """
    known = stored(calls.select(*KEY).distinct(), "call-ids")
    links = stored(calls.select(*KEY, F.explode("after").alias("before")).distinct().join(
        known.select("conv_id", F.col("call_id").alias("before")), ["conv_id", "before"]), "call-links")
    settled = stored(known.join(links, KEY, "left_anti").withColumn("level", F.lit(0)), "call-levels")
    size = settled.count()
    while size:
        reached = links.join(settled.withColumnRenamed("call_id", "before"), ["conv_id", "before"],
                             "left").groupBy(*KEY).agg(
            (F.max("level") + 1).alias("level"),
            F.count_if(F.col("level").isNull()).alias("open")).where("open = 0").drop("open")
        settled = stored(settled.join(reached, KEY, "left_anti").unionByName(reached), "call-levels")
        size, before = settled.count(), size
        if size == before:
            break
    return settled


def problems(arguments: Column, parameters: Column, required: Column) -> Column:
    """What is wrong with a call's arguments, as sorted texts; ``parameters`` maps names to types."""
    given = F.map_entries(arguments.try_cast("map<string,variant>"))
    names = F.transform(given, lambda a: a["key"])
    unknown = F.transform(F.filter(given, lambda a: ~F.map_contains_key(parameters, a["key"])),
                          lambda a: F.concat(F.lit("unknown "), a["key"]))
    mistyped = F.transform(
        F.filter(given, lambda a: F.schema_of_variant(a["value"]) != F.element_at(parameters, a["key"])),
        lambda a: F.concat(F.lit("wrong type "), a["key"]))
    missing = F.transform(F.array_except(required, names), lambda n: F.concat(F.lit("missing "), n))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are no object")))
            .otherwise(F.array_sort(F.concat(unknown, mistyped, missing))))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call: conv_id, level, turn, n, call_id, problems, json.

    ``messages`` has conv_id, turn, role and text; ``tools`` has one row for each tool with name,
    parameters (map of names to SQL types such as ``BIGINT``) and required (array of names).
    Within a chat, (level, turn, n) is a topological order. ``json`` has sorted keys and no
    spaces. Calls without a result have ``no result`` among their problems, those on a cycle
    ``cycle``; texts that are no such JSON, and null ids, give no row. Repeated calls are kept.
    """
    calls = stored(calls_of(messages), "calls")
    linked = calls.join(results_of(messages), KEY, "left").join(levels(calls), KEY, "left").join(
        tools.select("name", "parameters", "required"), "name", "left")
    wrong = F.concat(
        problems(F.col("arguments"), F.col("parameters"), F.col("required")),
        F.when(F.col("result").isNull(), F.array(F.lit("no result"))).otherwise(F.array()),
        F.when(F.col("level").isNull(), F.array(F.lit("cycle"))).otherwise(F.array()))
    # A variant keeps the keys of objects sorted.
    text = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", "result"))
    return linked.select("conv_id", "level", "turn", "n", "call_id", wrong.alias("problems"),
                         text.alias("json"))
