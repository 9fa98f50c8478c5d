"""Linking the tool calls of chat transcripts with their results.

Messages hold calls and results as JSON.  A call is joined to its result by conversation
and call id, its arguments are checked against the tool's schema, and calls are put in an
order in which each follows the calls whose results it uses.  Messages already come in that
order, so only the calls inside a message need sorting.  Every linked call is written as
canonical JSON, ready for a training transcript.
"""

from __future__ import annotations

import json
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import stored

TYPES = {"string": (str,), "integer": (int,), "number": (int, float), "boolean": (bool,), "array": (list,),
         "object": (dict,), "null": (type(None),)}
CALL = "struct<id: string, name: string, arguments: string, after: array<string>>"


def canonical(value: Any) -> str:
    """JSON with sorted keys, no spaces and plain Unicode: equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def problems(value: Any, schema: dict, at: str = "$") -> list[str]:
    """Where a value breaks a JSON schema (type, enum, required, properties, items, bounds, additionalProperties)."""
    kinds = schema.get("type", list(TYPES))
    allowed = tuple(t for k in ([kinds] if isinstance(kinds, str) else kinds) for t in TYPES[k])
    if not isinstance(value, allowed) or isinstance(value, bool) and bool not in allowed:
        return [f"{at}: not {kinds}"]
    found = [] if value in schema.get("enum", [value]) else [f"{at}: not in enum"]
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        found += [f"{at}: below minimum"] if value < schema.get("minimum", value) else []
        found += [f"{at}: above maximum"] if value > schema.get("maximum", value) else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in value.items():
            if k in known:
                found += problems(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{k}: unexpected")
    if isinstance(value, list) and "items" in schema:
        found += [p for i, v in enumerate(value) for p in problems(v, schema["items"], f"{at}[{i}]")]
    return found


def levels(calls: list[dict]) -> list[int | None]:
    """Topological level of each call of one message: 0 if it needs none of the others, else one more
    than the highest that it needs.  None for calls in a cycle or after one."""
    first = {c["id"]: i for i, c in reversed(list(enumerate(calls)))}
    needs = [{first[n] for n in (c["after"] if c["after"] is not None else ()) if n in first} for c in calls]
    used_by: list[list[int]] = [[] for _ in calls]
    for i, needed in enumerate(needs):
        for j in needed:
            used_by[j].append(i)
    open_needs, found = [len(n) for n in needs], [None] * len(calls)
    ready, level = [i for i, n in enumerate(open_needs) if not n], 0
    while ready:
        following = []
        for i in ready:
            found[i] = level
            for j in used_by[i]:
                open_needs[j] -= 1
                if not open_needs[j]:
                    following.append(j)
        ready, level = following, level + 1
    return found


def link_calls(messages: DataFrame, schemas: dict[str, dict], conv: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> DataFrame:
    """One row per tool call: its place, result, argument problems and canonical JSON.

    Calls are in assistant messages, as ``{"tool_calls": [{"id", "name", "arguments",
    "after"}]}``; a result is a message of role ``tool`` with ``{"tool_call_id",
    "content"}``.  Returns conv_id, turn, position (in the message), call_id, name, level
    (topological, in the message), status, problems and serialised.  In the order of turn and level,
    every call follows those that it needs.

    Status is ``linked``, ``unanswered`` (no result after the call), ``invalid``
    (arguments break the schema or aren't JSON), ``unknown_tool``, ``repeated_id`` (the
    conversation used the id before) or ``cyclic`` (in or after a cycle of its message, or in need of
    a call of a later message); the first that applies in the order
    repeated_id, unknown_tool, invalid, cyclic, unanswered.  Of several results the
    earliest after the call counts.  Messages that aren't JSON, results without a call and
    rows with NULL in conversation, role or text give nothing.
    """
    rows = messages.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                           F.col(text).alias("text")).where("conv is not null and text like '{%'")
    sort = F.pandas_udf(lambda messages: messages.map(levels), "array<int>")
    asked = rows.where("role = 'assistant'").select("conv", "turn", F.expr(
        f"filter(from_json(text, 'tool_calls array<{CALL}>').tool_calls, c -> c is not null)").alias("calls")).where("size(calls) > 0")
    calls = (asked.select("conv", "turn", F.posexplode(F.arrays_zip("calls", sort("calls").alias("level"))).alias("position", "c"))
             .select("conv", "turn", "position", "c.calls.*", F.col("c.level").alias("level")).where("id is not null"))
    order = "partition by conv, id order by turn nulls first, position, name, arguments"
    calls = stored(calls.withColumn("use", F.expr(f"row_number() over ({order})")), "calls")
    results = stored(rows.where("role = 'tool'").select(
        "conv", F.col("turn").alias("answered"), F.from_json("text", "tool_call_id string, content string").alias("r"))
        .select("conv", "answered", F.col("r.tool_call_id").alias("id"), F.col("r.content").alias("content")), "results")

    first = calls.where("use = 1")
    answers = (first.select("conv", "id", "turn").join(results, ["conv", "id"]).where("answered > turn")
               .groupBy("conv", "id").agg(F.min(F.struct("answered", "content"))["content"].alias("content"),
                                          F.lit(True).alias("answered")))

    @F.pandas_udf("problems array<string>, serialised string")
    def check(c: pd.DataFrame) -> pd.DataFrame:
        out = []
        for name, arguments, id_, content in zip(c["name"], c["arguments"], c["id"], c["content"]):
            try:
                value = json.loads(arguments) if arguments else {}
                found = problems(value, schemas[name]) if name in schemas else []
                text = canonical({"id": id_, "name": name, "arguments": value, "result": content})
            except ValueError:
                found, text = ["$: not JSON"], None
            out.append((found, text))
        return pd.DataFrame(out, columns=["problems", "serialised"])

    needed = first.select("conv", F.col("id").alias("needs"), F.col("turn").alias("needed_turn"))
    early = (first.select("conv", "id", "turn", F.explode("after").alias("needs")).join(needed, ["conv", "needs"])
             .where("needed_turn > turn").select("conv", "id", F.lit(True).alias("early")).distinct())
    known = F.coalesce(F.col("name").isin(list(schemas)), F.lit(False))
    linked = (calls.join(answers, ["conv", "id"], "left").join(early, ["conv", "id"], "left")
              .withColumn("level", F.when(F.col("early").isNull(), F.col("level")))
              .withColumn("checked", check(F.struct("name", "arguments", "id", "content"))))
    status = (F.when(F.col("use") > 1, "repeated_id").when(~known, "unknown_tool")
              .when(F.size("checked.problems") > 0, "invalid").when(F.col("level").isNull(), "cyclic")
              .when(F.col("answered").isNull(), "unanswered").otherwise("linked"))
    return linked.select(F.col("conv").alias(conv), F.col("turn").alias(turn), "position", F.col("id").alias("call_id"), "name",
                         "level", status.alias("status"), "checked.problems", "checked.serialised")
