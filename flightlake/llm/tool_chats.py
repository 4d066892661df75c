"""Format conversations with tool calls as training messages.

Calls and results meet by identifier, calls follow the calls whose results
they need, arguments are checked against each tool's schema, and every message
is written as canonical JSON: sorted keys, no spaces, text unescaped.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.storage import stored

_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def _storable(text: str) -> str:
    """``text`` with halves of surrogate pairs, which UTF-8 cannot hold, as JSON escapes."""
    return text.encode("utf-8", "backslashreplace").decode()


def canonical_json(value: Any) -> str:
    """The one JSON text of a value; numbers that JSON cannot write raise a ValueError."""
    return _storable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_of(value: Any, kind: str) -> bool:
    return isinstance(value, _KINDS[kind]) and (kind == "boolean" or not isinstance(value, bool))


def argument_error(arguments: Any, schema: Mapping[str, Any] | None) -> str | None:
    """What is wrong with a call's arguments, or None.

    ``schema`` is a JSON schema of an object with ``properties`` (``type``, one
    or a list, and ``enum``), ``required`` and ``additionalProperties``.
    """
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    fields = schema.get("properties", {})
    for name in schema.get("required", ()):
        if name not in arguments:
            return f"missing {name}"
    for name, value in arguments.items():
        if name not in fields:
            if schema.get("additionalProperties", True) is False:
                return f"unexpected {name}"
            continue
        kinds = fields[name].get("type") or []
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if kinds and not any(_is_of(value, kind) for kind in kinds):
            return f"{name} is not {' or '.join(kinds)}"
        if "enum" in fields[name] and value not in fields[name]["enum"]:
            return f"{name} is not allowed"
    return None


def _call_message(name: str, text: str | None, call_id: str, result: str, schema: Mapping[str, Any] | None) -> tuple[str | None, str | None]:
    """What is wrong with a call, or its message."""
    try:
        arguments = json.loads(text, parse_constant=_no_number)
    except (TypeError, ValueError):
        return "arguments are not JSON", None
    except RecursionError:
        return "arguments are nested too deeply", None
    error = argument_error(arguments, schema)
    if error:
        return _storable(error), None
    try:
        return None, canonical_json({"call": {"arguments": arguments, "id": call_id, "name": name}, "result": result, "role": "tool"})
    except ValueError:
        return "arguments hold a number that is too large", None
    except RecursionError:
        return "arguments are nested too deeply", None


def _call_messages(schemas: Mapping[str, Mapping[str, Any]]):
    def write(name: pd.Series, arguments: pd.Series, call_id: pd.Series, result: pd.Series) -> pd.DataFrame:
        calls = zip(name, arguments, call_id, result, strict=True)
        return pd.DataFrame([_call_message(*call, schemas.get(call[0])) for call in calls], columns=["error", "message"])

    return F.pandas_udf(write, "error string, message string")


def _text_messages(role: pd.Series, content: pd.Series) -> pd.Series:
    return pd.Series([canonical_json({"content": c or "", "role": r or "user"}) for r, c in zip(role, content, strict=True)], dtype=object)


def _call_depths(calls: DataFrame) -> DataFrame:
    """How many calls must come before each call; calls in or after a cycle, or after a missing call, have none."""
    waits = stored(calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct(), "call-needs")
    ready = stored(calls.where(F.size(F.coalesce("needs", F.array())) == 0).select("conv_id", "call_id", F.lit(0).alias("depth")).distinct(), "call-depths")
    while True:
        met = waits.join(ready.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left")
        free = met.groupBy("conv_id", "call_id").agg(F.max("depth").alias("depth"), F.count_if(F.col("depth").isNull()).alias("open")).where("open = 0")
        new = stored(free.select("conv_id", "call_id", F.col("depth") + 1).join(ready, ["conv_id", "call_id"], "left_anti"), "call-depths")
        if new.isEmpty():
            return ready
        ready = ready.union(new)


def format_tool_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """Write conversations with their tool calls as ordered JSON messages.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``calls``
    has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text)
    and ``needs`` (ids of calls whose results it uses); ``results`` has
    ``conv_id``, ``call_id`` and ``content``. Returns ``conv_id``, ``turn``,
    ``depth``, ``call_id``, ``error`` and ``message``. Sorted by the first four
    columns, messages are in reading order: a turn's text, then its calls,
    each after the calls it needs. Every message is a row, so no conversation
    is too long for one task.

    A call without result, with wrong arguments or in a cycle has an ``error``
    and no ``message``. So has a result without call, whose turn and depth are
    NULL. If results repeat an identifier, the smallest content
    counts. Arguments that are no JSON (``NaN`` is none), nested too deeply or
    with numbers too large to write back are wrong; half a surrogate pair is
    written as its escape. Repeated messages stay; NULL text is an empty string and a NULL
    role is ``user``.
    """
    text = F.pandas_udf(_text_messages, "string")
    said = messages.select("conv_id", "turn", F.lit(-1).alias("depth"), F.lit(None).cast("string").alias("call_id"), F.lit(None).cast("string").alias("error"), text("role", "text").alias("message"))

    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "needs")
    answers = results.groupBy("conv_id", "call_id").agg(F.min("content").alias("content"))
    linked = calls.join(answers, ["conv_id", "call_id"], "left").join(_call_depths(calls), ["conv_id", "call_id"], "left")
    linked = linked.withColumn("written", _call_messages(schemas)("name", "arguments", "call_id", "content"))
    problem = F.when(F.col("depth").isNull(), "needs a call that never ends").when(F.col("content").isNull(), "no result").otherwise(F.col("written.error"))
    made = linked.select("conv_id", "turn", "depth", "call_id", problem.alias("error"), F.when(problem.isNull(), F.col("written.message")).alias("message"))
    lost = answers.join(calls.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti")
    none = F.lit(None)
    lost = lost.select("conv_id", none.cast("bigint").alias("turn"), none.cast("int").alias("depth"), "call_id", F.lit("no call").alias("error"), none.cast("string").alias("message"))
    return said.union(made).union(lost)
