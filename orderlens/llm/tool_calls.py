"""Link tool calls with their results and write chats as canonical JSON lines.

Logs of agents hold a message that calls tools, and somewhere in the same
conversation a result per call, which names the call's identifier. Results may
arrive late, in any order, twice or never. Calls and results are joined by
(conversation, identifier), every result is placed right after the message that
called, arguments are validated against the tool's schema, and each message
becomes one line of JSON with sorted keys and without blanks, so equal messages
are equal strings.

The output has a row per message and an order to sort by, not a row per
conversation: a conversation of any length is spread over the cluster.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

LINE = StructType([StructField("json", StringType()), StructField("problems", ArrayType(StringType()))])
TYPES = {"string": str, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
CHECKED = frozenset("type enum const anyOf required properties additionalProperties items minimum maximum minLength maxLength".split())
# Keywords that describe and don't demand.
REMARKS = frozenset("title description default examples format $schema $id $comment".split())
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def has_type(value, kind: str) -> bool:
    """Whether a value is of a JSON schema type; 1.0 is an integer, and true isn't a number."""
    if isinstance(value, bool):
        return kind == "boolean"
    if kind == "integer":
        return isinstance(value, int) or isinstance(value, float) and value.is_integer()
    return kind in TYPES and isinstance(value, TYPES[kind])


def schema_problems(value, schema: dict, at: str = "arguments") -> list[str]:
    """What a value breaks of a JSON schema, and which keywords can't be judged here."""
    problems = [f"{at}: schema keyword {k} is not supported" for k in sorted(schema.keys() - CHECKED - REMARKS)]
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(has_type(value, kind) for kind in kinds):
        return problems + [f"{at} is not of type {' or '.join(kinds)}"]
    # Compared as JSON, where true and 1 differ.
    allowed = schema.get("enum", []) + ([schema["const"]] if "const" in schema else [])
    if allowed and canonical_json(value) not in map(canonical_json, allowed):
        problems.append(f"{at} is not one of the allowed values")
    if "anyOf" in schema and all(schema_problems(value, option, at) for option in schema["anyOf"]):
        problems.append(f"{at} fits none of the alternatives")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        problems += [f"{at}.{name} is missing" for name in schema.get("required", ()) if name not in value]
        for name in sorted(value):
            if name in known:
                problems += schema_problems(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                problems.append(f"{at}.{name} is unknown")
    elif isinstance(value, list) and "items" in schema:
        problems += [p for i, v in enumerate(value) for p in schema_problems(v, schema["items"], f"{at}[{i}]")]
    elif isinstance(value, str) and not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
        problems.append(f"{at} is too short or too long")
    elif has_type(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        problems.append(f"{at} is out of range")
    return problems


def canonical_json(value) -> str:
    """JSON with sorted keys and without blanks; half of a surrogate pair, which no text can hold, stays an escape."""
    text = json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=False)
    return LONE_SURROGATE.sub(lambda m: f"\\u{ord(m.group()):04x}", text)


def parse_json(text: str):
    """The value of a JSON text. NaN and infinities aren't JSON, though Python reads them."""
    def refuse(name: str):
        raise ValueError(f"{name} is not JSON")

    return json.loads(text, parse_constant=refuse)


def format_message(role: str | None, text: str | None, calls: str | None, answers: str | None,
                   schemas: dict[str, dict]) -> tuple[str, list[str]]:
    """One message as canonical JSON, and what is wrong with its calls.

    ``calls`` is a JSON array of {id, name, arguments}. Arguments that are valid
    JSON are made canonical too; others stay as they are and are a problem.
    """
    message, problems = {"role": role, "content": text}, []
    if answers is not None:
        message["tool_call_id"] = answers
    for call in json.loads(calls) if calls else ():
        name, arguments = call.get("name"), call.get("arguments")
        try:
            value = parse_json(arguments or "{}")
            arguments = canonical_json(value)
            problems += (schema_problems(value, schemas[name]) if name in schemas else [f"tool {name} is unknown"])
        except ValueError:
            problems.append("arguments are not JSON")
        except RecursionError:
            problems.append("arguments are nested too deeply")
        message.setdefault("tool_calls", []).append(
            {"id": call.get("id"), "type": "function", "function": {"name": name, "arguments": arguments}})
    return canonical_json(message), problems


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """(conv_id, turn, place, role, linked, json, problems), to be sorted by the first three.

    ``messages`` has conv_id, turn, role, text, tool_calls (array of id, name,
    arguments) and tool_call_id, set on results only; other columns are ignored.
    ``turn`` is that of the calling message for its results, and ``place`` is 0
    for a message, then counts the message's calls. ``linked`` tells of a result
    whether its call exists, and of a calling message whether all its calls have
    results; it is null for others. An identifier used twice in a conversation
    belongs to its first call. Null identifiers link nothing. Repeated rows stay.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    is_result = F.col("tool_call_id").isNotNull()
    calls = (rows.where(~is_result).select("conv_id", "turn", F.posexplode("tool_calls").alias("i", "call"))
             .groupBy("conv_id", F.col("call.id").alias("tool_call_id"))
             .agg(F.min(F.struct("turn", (F.col("i") + 1).alias("place"))).alias("called")))
    results = rows.where(is_result).join(calls.hint("shuffle_hash"), ["conv_id", "tool_call_id"], "left")
    placed = results.select("conv_id", F.coalesce("called.turn", "turn").alias("turn"),
                            F.coalesce("called.place", F.lit(0)).alias("place"), "role", "text",
                            F.lit(None).cast("string").alias("calls"), "tool_call_id",
                            F.col("called").isNotNull().alias("linked"))

    answered = (calls.join(rows.where(is_result).select("conv_id", "tool_call_id").distinct(), ["conv_id", "tool_call_id"])
                .groupBy("conv_id", "called.turn").agg(F.count("*").alias("n_answered")))
    n_calls = F.size(F.array_distinct(F.transform("tool_calls", lambda c: c["id"])))
    others = (rows.where(~is_result).join(answered, ["conv_id", "turn"], "left")
              .select("conv_id", "turn", F.lit(0).alias("place"), "role", "text", F.to_json("tool_calls").alias("calls"),
                      "tool_call_id", F.when(n_calls > 0, F.coalesce("n_answered", F.lit(0)) >= n_calls).alias("linked")))

    @F.pandas_udf(LINE)
    def line(role: pd.Series, text: pd.Series, calls: pd.Series, answers: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_message(*m, schemas) for m in zip(role, text, calls, answers)], columns=LINE.fieldNames())

    return (others.unionByName(placed).withColumn("line", line("role", "text", "calls", "tool_call_id"))
            .select("conv_id", "turn", "place", "role", "linked", "line.json", "line.problems"))
