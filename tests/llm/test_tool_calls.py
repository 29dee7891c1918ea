"""Tests for tool call linking and validation. All chat turns in this file are synthetic."""

import json
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import force_large_table_paths, frame
from tillcast.llm.json_values import (
    canonical,
    check_schema,
    parse_object,
    iter_violations,
)
from tillcast.llm.queries import formatted_conversations
from tillcast.llm.tables import SCHEMAS
from tillcast.llm.tool_calls import link_tool_calls

LOOK_TOOL_SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": "string", "minLength": 1},
        "n": {"type": ["integer", "null"], "maximum": 9},
        "in": {"type": "array", "items": {"enum": ["web", 1]}},
    },
}


def make_tool_call(call_id, q="x", name="look"):
    fields = {"name": name, "id": call_id, "arguments": {"q": q}}
    return f"<tool_call>{json.dumps(fields)}</tool_call>"


def result(call_id, content="ok"):
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def make_result_ref(call_id):
    return {"$result": call_id}


def collect_linked_calls(spark, rows):
    turns_df = frame(spark, SCHEMAS["conversations"], rows).repartition(3)
    conflicting_df = turns_df.withColumns(
        {name: F.lit(0) for name in ("chat", "step", "kind", "message")}
    )
    return (
        link_tool_calls(conflicting_df, {"look": LOOK_TOOL_SCHEMA})
        .orderBy("conv_id", "position")
        .collect()
    )


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ('{"q": "a", "n": 9.0, "in": ["web", 1]}', []),
        ('{"q": {"$result": "c"}, "n": null}', []),
        ('{"n": true}', ["$.q:required", "$.n:type"]),
        (
            '{"q": "", "n": 10, "z": 1}',
            ["$.n:maximum", "$.q:minLength", "$.z:unexpected"],
        ),
        ('{"q": "a", "in": [1, true]}', ["$.in[1]:enum"]),
    ],
)
def test_schema_violations_report_path_and_rule(arguments, expected):
    assert list(iter_violations(parse_object(arguments), LOOK_TOOL_SCHEMA)) == expected


def test_equivalent_json_has_same_canonical_form():
    variants = [
        '{"b": [1.0, 2.50], "a": "\\u00e9\\ud800"}',
        '{"a":"é\\ud800","b":[1e0,25e-1]}',
    ]
    assert {canonical(parse_object(text)) for text in variants} == {
        '{"a":"é\\ud800","b":[1,2.5]}'
    }
    assert [parse_object(text) for text in ('{"a": NaN}', "[1]", '{"a":' * 99_999)] == [
        None
    ] * 3
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"q": {"oneOf": []}}})


def test_calls_are_in_dependency_order_and_followed_by_results(spark, any_limits):
    rows = [
        (1, 0, "user", make_tool_call("typed by the user")),
        (
            1,
            1,
            "assistant",
            "On it. "
            + make_tool_call("c", make_result_ref("b"))
            + make_tool_call("b", make_result_ref("a"))
            + make_tool_call("a"),
        ),
        (1, 2, "tool", result("c") + result("a", "first")),
        (1, 3, "assistant", make_tool_call("a", make_result_ref("c"))),
        (1, 4, "tool", result("a", "second") + result("b")),
        (2, 0, "tool", result("a", "elsewhere")),
        (2, 1, "assistant", make_tool_call("a")),
    ]
    messages = collect_linked_calls(spark, rows)
    assert [(m.conv_id, m.position, m.kind, m.call_id, m.turn) for m in messages] == [
        (1, 0, "text", None, 0),
        (1, 1, "text", None, 1),
        (1, 2, "call", "a", 1),
        (1, 3, "result", "a", 2),
        (1, 4, "call", "b", 1),
        (1, 5, "result", "b", 4),
        (1, 6, "call", "c", 1),
        (1, 7, "result", "c", 2),
        (1, 8, "call", "a", 3),
        (1, 9, "result", "a", 4),
        (2, 0, "call", "a", 1),
        (2, 1, "result", "a", 0),
    ]
    assert not any(message.problems for message in messages)
    assert [message.message for message in messages[1:4]] == [
        '{"content":"On it.","role":"assistant"}',
        '{"role":"assistant","tool_calls":[{"arguments":{"q":"x"},"id":"a","name":"look"}]}',
        '{"content":"first","role":"tool","tool_call_id":"a"}',
    ]


def test_invalid_messages_are_flagged_not_dropped(spark):
    invalid_calls = [
        make_tool_call("a", make_result_ref("b")),
        make_tool_call("b", make_result_ref("a")),
        make_tool_call("c", 5),
        make_tool_call("d", name="other"),
    ]
    invalid_calls += [
        make_tool_call("e", make_result_ref("later")),
        make_tool_call("f", make_result_ref("never")),
        '<tool_call>{"id": ',
    ]
    rows = [
        (1, 0, "assistant", "".join(invalid_calls)),
        (
            1,
            1,
            "tool",
            "".join(map(result, "abcdefz")) + "<tool_response>?</tool_response>",
        ),
        (1, 2, "assistant", make_tool_call("later")),
    ]
    messages = collect_linked_calls(spark, rows)
    assert len(messages) == 16
    assert [(m.call_id, *m.problems) for m in messages if m.problems] == [
        ("c", "$.q:type"),
        ("d", "unknown_tool"),
        ("e", "unresolved_reference"),
        ("f", "unresolved_reference"),
        (None, "malformed_call"),
        ("a", "circular_reference"),
        ("b", "circular_reference"),
        ("z", "orphan_result"),
        (None, "malformed_result"),
        ("later", "unanswered"),
    ]


def test_preserves_extra_fields_and_surrounding_text(spark):
    calls = [
        '{"id": "a", "name": "look", "parameters": {"q": "x"}, "trace": 7}',
        '{"id": "b", "function": {"name": "look", "arguments": "{\\"q\\": \\"y\\"}"}, "args": 1}',
        '{"id": "c", "name": "look", "name": "twice"}',
    ]
    results = [
        '{"id": "a", "output": "42", "is_error": true}',
        '{"tool_call_id": "b", "n": 0}',
    ]
    assistant_template = "Before<tool_call>{}</tool_call>between<tool_call>{}</tool_call>after<tool_call>{}"
    tool_template = "<tool_response>{}</tool_response><tool_response>{}</tool_response>"
    rows = [
        (1, 0, "assistant", assistant_template.format(*calls)),
        (1, 1, "tool", tool_template.format(*results)),
    ]

    def make_expected_call(call_id, q, **extra):
        return {"id": call_id, "name": "look", "arguments": {"q": q}, "extra": extra}

    def unpack_message(message):
        fields = json.loads(message.message)
        body = fields.get("tool_calls", fields.get("content"))
        return body, fields.get("extra"), message.problems

    assert list(map(unpack_message, collect_linked_calls(spark, rows))) == [
        ("Before", None, []),
        ([make_expected_call("a", "x", trace=7)], None, []),
        ("42", {"is_error": True}, []),
        ("between", None, []),
        ([make_expected_call("b", "y", args=1)], None, []),
        (None, {"n": 0}, ["missing_content"]),
        ("after", None, []),
        (calls[2], None, ["malformed_call"]),
    ]


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('[]{}",\\é', max_size=4),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("ab[", max_size=2), inner),
    max_leaves=8,
)


@settings(deadline=None, max_examples=20)
@given(JSON_VALUES)
def test_deeply_nested_json_round_trips(value):
    def nest(text):
        return '{"a":[' * 15_000 + text + "]}" * 15_000

    parsed = parse_object(nest(json.dumps(value, indent=1)))
    assert canonical(parsed) == nest(canonical(value))


@pytest.mark.parametrize(
    "inner, after", [("1,", ""), ("[}", ""), ('"', ""), ("", "]"), ("", "{}")]
)
def test_rejects_malformed_deeply_nested_json(inner, after):
    assert parse_object('{"a":[' * 15_000 + inner + "]}" * 15_000 + after) is None


def reference_links(turns):
    """Return the expected ``(turn, kind, call_id, problems)`` for each message.

    Each turn is a role and a list of ``(call_id, dependency id or None)`` pairs.
    """
    results, first_call_step = defaultdict(list), {}
    for step, (role, entries) in enumerate(turns):
        for position, (call_id, _) in enumerate(entries):
            if role == "tool":
                results[call_id].append((step, position))
            else:
                first_call_step.setdefault(call_id, step)
    by_step = defaultdict(list)
    for step, (role, entries) in enumerate(turns):
        pending = dict(entries if role == "assistant" else ())
        while pending:
            ready = [
                call_id
                for call_id, dependency in pending.items()
                if dependency not in pending
            ]
            for call_id in ready or list(pending):
                dependency = pending.pop(call_id)
                problems = {
                    "circular_reference": not ready,
                    "unresolved_reference": dependency
                    and first_call_step.get(dependency, step + 1) > step,
                    "unanswered": not results[call_id],
                }
                by_step[step].append(
                    (step, "call", call_id, list(filter(problems.get, problems)))
                )
                if results[call_id]:
                    by_step[step].append(
                        (results[call_id].pop(0)[0], "result", call_id, [])
                    )
    for step, _, call_id in sorted(
        (*location, key) for key, unmatched in results.items() for location in unmatched
    ):
        by_step[step].append((step, "result", call_id, ["orphan_result"]))
    return [message for step in sorted(by_step) for message in by_step[step]]


def test_linking_matches_reference_on_random_conversations(spark, tmp_path):
    rng, rows, expected = random.Random(4), [], []
    for conv_id, n_turns in enumerate([300, *range(1, 20)]):
        call_ids, turns = [f"c{n}" for n in range(n_turns // 2 + 3)], []
        for step in range(n_turns):
            role, sampled_ids = rng.choice(["assistant", "tool"]), rng.sample(
                call_ids, rng.randint(1, 3)
            )
            entries = [
                (key, rng.choice([None, *sampled_ids, rng.choice(call_ids)]))
                for key in sampled_ids
            ]
            calls = [
                make_tool_call(key, make_result_ref(dependency) if dependency else "x")
                for key, dependency in entries
            ]
            text = "".join(map(result, sampled_ids) if role == "tool" else calls)
            turns.append((role, entries))
            rows.append((conv_id, step, role, text))
        expected += [
            (conv_id, n, *message) for n, message in enumerate(reference_links(turns))
        ]
    turns_df = frame(spark, SCHEMAS["conversations"], rng.sample(rows, len(rows)))
    turns_df.write.parquet(str(tmp_path / "conversations.parquet"))
    (tmp_path / "tools.json").write_text(json.dumps({"look": LOOK_TOOL_SCHEMA}))
    with force_large_table_paths(spark, 100):
        result_df = formatted_conversations(
            spark, str(tmp_path), str(tmp_path / "tools.json")
        )
        assert sorted(result_df.drop("tool", "message").collect()) == expected


def test_handles_nulls_duplicate_turns_and_long_text(spark):
    long_text = "long " * 500_000
    rows = [(None, 0, "user", ""), (1, None, None, None), (1, 5, "user", long_text)]
    messages = collect_linked_calls(
        spark, [*rows, (1, 5, "user", "again"), (1, 5, "user", "again")]
    )
    assert [
        (m.conv_id, m.position, *json.loads(m.message).values()) for m in messages
    ] == [
        (None, 0, "", "user"),
        (1, 0, "again", "user"),
        (1, 1, "again", "user"),
        (1, 2, long_text, "user"),
        (1, 3, "", None),
    ]
    assert collect_linked_calls(spark, []) == []
