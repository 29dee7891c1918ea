"""Normalize logged tool-use conversations into ordered messages in canonical JSON.

An assistant turn may contain tool calls, and a tool turn may contain their results::

    <tool_call>{"id": "b", "name": "summarise", "arguments": {"text": {"$result": "a"}}}</tool_call>
    <tool_response>{"id": "b", "content": "..."}</tool_response>

Logs list parallel calls in arbitrary order and results in arrival order. In the output, each call
comes after the calls it depends on and is followed by its own result. No content is dropped: each
text segment becomes a separate message, and unknown fields are preserved under ``extra``.
"""

import re
from collections.abc import Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillcast.llm.json_values import (
    canonical,
    check_schema,
    parse_object,
    find_references,
    iter_violations,
)
from tillcast.llm.tasks import distribute_package
from tillcast.operators.ordering import with_row_number
from tillcast.sources.folders import materialize

ToolSchemas = Mapping[str, Mapping]

# Aliases for call and result fields in common log formats, in order of precedence.
FIELD_ALIASES = {
    "id": ("tool_call_id", "tool_use_id", "call_id", "id"),
    "name": ("name", "tool"),
    "arguments": ("arguments", "parameters", "input", "args"),
    "content": ("content", "output", "result"),
}

_TAG_PATTERNS = {
    "assistant": re.compile(r"<tool_call>(.*?)(?:</tool_call>|\Z)", re.DOTALL),
    "tool": re.compile(r"<tool_response>(.*?)(?:</tool_response>|\Z)", re.DOTALL),
}
_MESSAGES_TYPE = pa.list_(
    pa.struct(
        [
            *[(name, pa.string()) for name in ("kind", "message", "call_id", "tool")],
            *[(name, pa.list_(pa.string())) for name in ("problems", "needs")],
        ]
    )
)


class _Message(NamedTuple):
    kind: str
    message: str
    call_id: str | None = None
    tool: str | None = None
    problems: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()


def _escape_identifier(value: object) -> str | None:
    """JSON-escape an ID or name so that it is safe to store in any table."""
    return canonical(str(value))[1:-1] if type(value) in (str, int) else None


def _build_text_message(role: str | None, content: str, *problems: str) -> _Message:
    return _Message(
        "text", canonical({"role": role, "content": content}), problems=problems
    )


def _pop_field(fields: dict, field_name: str, default: object = None) -> object:
    """Remove and return a field using its first matching alias."""
    key = next(
        (alias for alias in FIELD_ALIASES[field_name] if alias in fields), field_name
    )
    return fields.pop(key, default)


def _with_extra(fields: dict, extra_fields: dict) -> dict:
    return {**fields, "extra": extra_fields} if extra_fields else fields


def _parse_tool_call(body: str, tools: ToolSchemas) -> _Message:
    fields = parse_object(body) or {}
    if isinstance(nested := fields.get("function"), dict) and nested.keys().isdisjoint(
        fields
    ):
        fields |= fields.pop("function")
    raw_id = _pop_field(fields, "id")
    name = _pop_field(fields, "name")
    call_id = _escape_identifier(raw_id)
    tool = _escape_identifier(name)
    if call_id is None or tool is None:
        return _build_text_message("assistant", body, "malformed_call")
    arguments = _pop_field(fields, "arguments", {})
    if isinstance(arguments, str) and (decoded := parse_object(arguments)) is not None:
        arguments = decoded
    problems = (
        iter_violations(arguments, tools[tool]) if tool in tools else ["unknown_tool"]
    )
    call = _with_extra(
        {"id": str(raw_id), "name": str(name), "arguments": arguments}, fields
    )
    message = canonical({"role": "assistant", "tool_calls": [call]})
    dependencies = sorted(map(_escape_identifier, find_references(arguments)))
    return _Message(
        "call", message, call_id, tool, tuple(problems), tuple(dependencies)
    )


def _parse_tool_result(body: str) -> _Message:
    fields = parse_object(body) or {}
    raw_id = _pop_field(fields, "id")
    if (call_id := _escape_identifier(raw_id)) is None:
        return _build_text_message("tool", body, "malformed_result")
    problems = (
        ("missing_content",)
        if fields.keys().isdisjoint(FIELD_ALIASES["content"])
        else ()
    )
    result = {
        "role": "tool",
        "tool_call_id": str(raw_id),
        "content": _pop_field(fields, "content"),
    }
    return _Message(
        "result", canonical(_with_extra(result, fields)), call_id, problems=problems
    )


def _sort_topologically(calls: list[_Message]) -> list[_Message]:
    """Sort one turn's calls by dependency level, placing calls blocked by a cycle last.

    Dependencies on calls in the same turn are removed from ``needs``.
    """
    first_index = {
        call.call_id: index for index, call in reversed(list(enumerate(calls)))
    }
    sorter = TopologicalSorter()
    for index, call in enumerate(calls):
        sorter.add(
            index, *(first_index[dep] for dep in call.needs if dep in first_index)
        )
    # After a CycleError, the sorter still returns every node that is not blocked by a cycle.
    with suppress(CycleError):
        sorter.prepare()
    order = []
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    blocked = [calls[index] for index in sorted(set(range(len(calls))) - set(order))]
    ordered = [calls[index] for index in order]
    ordered += [
        call._replace(problems=(*call.problems, "circular_reference"))
        for call in blocked
    ]
    return [
        call._replace(needs=tuple(dep for dep in call.needs if dep not in first_index))
        for call in ordered
    ]


def _parse_turn(role: str | None, text: str, tools: ToolSchemas) -> list[_Message]:
    parts = _TAG_PATTERNS[role].split(text) if role in _TAG_PATTERNS else [text]
    if len(parts) == 1:
        return [_build_text_message(role, text)]
    text_parts = [part.strip() for part in parts[::2]]
    tag_bodies = parts[1::2]
    if role == "tool":
        tool_messages = [_parse_tool_result(body) for body in tag_bodies]
    else:
        tool_messages = _sort_topologically(
            [_parse_tool_call(body, tools) for body in tag_bodies]
        )
    text_messages = [
        _build_text_message(role, part) if part else None for part in text_parts
    ]
    return [
        msg for pair in zip_longest(text_messages, tool_messages) for msg in pair if msg
    ]


def _explode_messages(turns: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Return one row per message, with its turn's ``step`` and its ``rank`` within the turn."""
    distribute_package(turns.sparkSession)

    def parse_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = zip(roles.to_pylist(), texts.fill_null("").to_pylist())
        return pa.array(
            [_parse_turn(role, text, tools) for role, text in rows], _MESSAGES_TYPE
        )

    conversation_key = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias(
        "chat"
    )
    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    keyed_turns = turns.select(conversation_key, "conv_id", "turn", "role", "text")
    parsed = F.arrow_udf(parse_turns, from_arrow_type(_MESSAGES_TYPE))("role", "text")
    turn_cols = ["chat", "conv_id", "turn", "step"]
    return (
        with_row_number(keyed_turns, "step", ["chat"], sort_keys)
        .select(*turn_cols, F.posexplode(parsed).alias("rank", "parsed"))
        .select(*turn_cols, "rank", "parsed.*")
    )


def _append_problem_if(problem: str, condition: Column) -> Column:
    return F.when(condition, F.array_append("problems", problem)).otherwise(
        F.col("problems")
    )


def link_tool_calls(turns: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Link, order, validate and serialize turns (``conv_id``, ``turn``, ``role``, ``text``).

    ``tools`` maps each tool to the JSON Schema of its arguments. A conversation is never collected
    into a single row or task, so it can be arbitrarily long.

    Returns:
        One row per message: ``conv_id``, ``position`` (zero-based), the source ``turn``,
        ``kind`` (text, call or result), ``call_id``, ``tool``, ``message`` as canonical JSON, and
        ``problems``. Possible problems are schema violations as ``path:keyword``, ``unknown_tool``,
        ``malformed_call``, ``malformed_result``, ``missing_content``, ``unanswered``,
        ``orphan_result``, ``circular_reference`` and ``unresolved_reference``. Messages with
        problems are never dropped.

    If an ID is reused, its n-th call is matched to its n-th result. Null text is treated as empty,
    and a null role stays null. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are preserved. Rows without a ``conv_id`` form one conversation. All other
    columns are dropped, regardless of name. Empty input produces empty output.
    """
    for schema in tools.values():
        check_schema(schema)
    messages = materialize(_explode_messages(turns, dict(tools)))
    tool_messages = messages.where(F.col("kind") != "text")
    tool_messages = materialize(
        with_row_number(
            tool_messages, "use", ["chat", "call_id", "kind"], ["step", "rank"]
        )
    )
    join_keys = ["chat", "call_id", "use"]
    calls, results = (
        tool_messages.where(F.col("kind") == kind) for kind in ("call", "result")
    )

    first_calls = calls.where("use = 1").select(
        "chat", F.col("call_id").alias("need"), F.col("step").alias("given_in")
    )
    unresolved_flags = (
        calls.select(*join_keys, "step", F.explode("needs").alias("need"))
        .join(first_calls.hint("shuffle_hash"), ["chat", "need"], "left")
        .groupBy(*join_keys)
        .agg(
            F.max(F.coalesce(F.col("given_in") > F.col("step"), F.lit(True))).alias(
                "unresolved"
            )
        )
    )
    answered_flags = results.select(*join_keys, F.lit(True).alias("answered"))
    validated_calls = (
        calls.join(answered_flags.hint("shuffle_hash"), join_keys, "left")
        .join(unresolved_flags.hint("shuffle_hash"), join_keys, "left")
        .withColumn(
            "problems", _append_problem_if("unresolved_reference", F.col("unresolved"))
        )
        .withColumn(
            "problems", _append_problem_if("unanswered", F.col("answered").isNull())
        )
    )
    callers = calls.select(*join_keys, F.struct("step", "rank", "tool").alias("caller"))
    caller_cols = {
        name: F.coalesce(f"caller.{name}", name) for name in ("step", "rank", "tool")
    }
    aligned_results = (
        results.join(callers.hint("shuffle_hash"), join_keys, "left")
        .withColumn(
            "problems", _append_problem_if("orphan_result", F.col("caller").isNull())
        )
        .withColumns(caller_cols)
    )

    output_cols = ["turn", "kind", "call_id", "tool", "message", "problems"]
    columns = ["chat", "conv_id", "step", "rank", *output_cols]
    texts = messages.where(F.col("kind") == "text").select(*columns)
    linked = materialize(
        validated_calls.select(*columns).union(aligned_results.select(*columns))
    )
    ordered = with_row_number(
        texts.union(linked), "number", ["chat"], ["step", "rank", "kind"]
    )
    return ordered.select(
        "conv_id", (F.col("number") - 1).alias("position"), *output_cols
    )
