"""Test tool call linking, ordering, validation and canonical JSON on synthetic conversations."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from factorloom.llm import call_order
from factorloom.llm.corpus import SCHEMAS
from factorloom.llm.json_schema import first_violation
from factorloom.llm.tool_calls import format_chats, link_tool_calls
from tests.llm.texts import with_conflicting_columns
from tests.support import frame, rows_of

FIND_SCHEMA = {
    "type": "object",
    "properties": {
        "word": {"type": "string", "minLength": 1, "pattern": "^[a-zé]*$"},
        "limit": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "modes": {"type": "array", "maxItems": 2, "items": {"enum": ["near", 1, True]}},
        "weights": {"type": "object", "additionalProperties": {"type": "number"}},
        "exact": {"type": "boolean", "description": "ignored"},
    },
    "required": ["word"],
    "additionalProperties": False,
}
TOOLS = {"find": FIND_SCHEMA, "wait": {}}
VIOLATIONS = {
    '{"word": "a", "limit": 2.0, "modes": ["near", true], "weights": {"x": 1e3}}': None,
    '{"word": "a", "limit": null, "exact": false}': None,
    "[]": "$: type",
    "{}": "$: required word",
    '{"word": "a", "other": 1}': "$: additionalProperties",
    '{"word": null}': "$.word: type",
    '{"word": ""}': "$.word: minLength",
    '{"word": "A"}': "$.word: pattern",
    '{"word": "a", "limit": "2"}': "$.limit: type",
    '{"word": "a", "limit": true}': "$.limit: type",
    '{"word": "a", "limit": 2.5}': "$.limit: type",
    '{"word": "a", "limit": -1}': "$.limit: minimum",
    '{"word": "a", "limit": 10}': "$.limit: maximum",
    '{"word": "a", "modes": [1, 1, 1]}': "$.modes: maxItems",
    '{"word": "a", "modes": [1, "1"]}': "$.modes[]: enum",
    '{"word": "a", "weights": {"x": []}}': "$.weights.*: type",
    '{"word": "a", "exact": 0}': "$.exact: type",
}


def make_tool_call(call_id, *dependencies, name="wait", **arguments):
    fields = {"name": name, "id": call_id, "arguments": arguments}
    return "tool_call", json.dumps(
        fields | ({"needs": dependencies} if dependencies else {})
    )


def result(call_id, content="done"):
    return "tool", json.dumps({"id": call_id, "content": content})


def collect_formatted_chats(spark, rows, **options):
    turns_df = with_conflicting_columns(frame(spark, rows, SCHEMAS["conversations"]))
    return rows_of(format_chats(link_tool_calls(turns_df, TOOLS), **options))


def make_conversation_rows(messages, conv_id=1):
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def test_validates_arguments_against_each_schema_keyword(spark):
    arguments_df = frame(spark, [(text,) for text in VIOLATIONS], "text string")
    violations_df = arguments_df.select(
        "text", first_violation(F.parse_json("text"), FIND_SCHEMA)
    )
    assert dict(violations_df.collect()) == VIOLATIONS
    with pytest.raises(ValueError, match="oneOf"):
        first_violation(F.col("value"), {"items": {"oneOf": []}})


def test_equivalent_calls_serialize_to_same_canonical_json(spark):
    json_variants = [
        '{"id": "a", "name": "find", "arguments": {"word": "\\u00e9", "limit": 2.0}}',
        '{ "arguments" : "{\\"limit\\":2,\\"word\\":\\"é\\"}", "name":"find", "id":"a" }',
    ]
    rows = [
        row
        for conv_id, text in enumerate(json_variants)
        for row in make_conversation_rows(
            [
                result("a", {"z": [1], "n": None}),
                ("user", 'say "é"\n'),
                ("tool_call", text),
            ],
            conv_id,
        )
    ]
    expected = [
        {"role": "user", "content": 'say "é"\n'},
        {
            "role": "tool_call",
            "id": "a",
            "name": "find",
            "arguments": {"word": "é", "limit": 2},
        },
        {"role": "tool", "id": "a", "content": {"z": [1], "n": None}},
    ]
    chat = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert collect_formatted_chats(spark, rows) == [
        (conv_id, 0, 0, 3, 1, 0, chat) for conv_id in (0, 1)
    ]


def test_orders_each_call_after_its_dependencies_and_before_its_result(spark, layout):
    rng = random.Random(0)
    call_ids = [f"c{i}" for i in range(12)]
    deps = {
        call_id: rng.sample(call_ids[:i], min(i, 2))
        for i, call_id in enumerate(call_ids)
    }
    messages = [
        message
        for call_id in deps
        for message in (make_tool_call(call_id, *deps[call_id]), result(call_id))
    ]
    rows = [
        row
        for conv_id in range(5)
        for row in make_conversation_rows(rng.sample(messages, 24), conv_id)
    ]
    for *_, n_problems, chat in collect_formatted_chats(spark, rows):
        ids = [message["id"] for message in json.loads(chat)]
        assert [message["role"] for message in json.loads(chat)] == [
            "tool_call",
            "tool",
        ] * 12
        assert ids[::2] == ids[1::2] and not n_problems
        assert all(
            ids.index(dep) < ids.index(call_id)
            for call_id in deps
            for dep in deps[call_id]
        )


def test_flags_errors_without_dropping_messages(spark):
    cases = [
        (
            [make_tool_call("a"), result("a"), make_tool_call("a"), result("a", 2)],
            ["duplicate_id", "duplicate_result"],
        ),
        ([make_tool_call("a", name="fly"), result("a")], ["unknown_tool"]),
        (
            [make_tool_call("a", name="find"), result("a")],
            ["invalid_arguments $: required word"],
        ),
        ([make_tool_call("a"), result("b")], ["no_result", "no_call"]),
        ([make_tool_call("a", "z"), result("a")], ["unknown_need"]),
        ([make_tool_call("a", "a"), result("a")], ["cycle"]),
        (
            [
                make_tool_call("a", "c"),
                make_tool_call("b", "a"),
                make_tool_call("c", "b"),
                *map(result, "abc"),
            ],
            ["cycle"],
        ),
        ([("tool_call", '{"id": '), ("tool", None), ("tool", "[]")], ["malformed"] * 3),
    ]
    rows = [
        row
        for i, (messages, _) in enumerate(cases)
        for row in make_conversation_rows(messages, i)
    ]
    for (messages, problems), (*_, chat) in zip(
        cases, collect_formatted_chats(spark, rows), strict=True
    ):
        assert len(json.loads(chat)) == len(messages)
        assert [
            message["problem"] for message in json.loads(chat) if "problem" in message
        ] == problems


def test_splits_long_conversation_without_separating_call_and_result(spark):
    messages = [
        *(("user", str(i)) for i in range(99)),
        make_tool_call("a"),
        ("user", "late"),
        result("a"),
    ]
    first, second = collect_formatted_chats(
        spark, make_conversation_rows(messages), turns_per_part=100
    )
    assert (first[:6], second[:6]) == ((1, 0, 0, 101, 1, 0), (1, 1, 0, 1, 0, 0))


def test_splits_oversized_turn_into_chunks(spark, layout):
    texts = [f"{i:03}" for i in range(250)]
    rows = [(1, None, "user", text) for text in texts * 2] + [(2, 0, "user", "alone")]
    chunks = collect_formatted_chats(spark, rows, most_messages=100)
    assert [row[2:4] for row in chunks] == [(0, 100), (1, 100), (2, 50), (0, 1)]
    assert [
        message["content"] for *_, chat in chunks for message in json.loads(chat)
    ] == [*texts, "alone"]


def test_reversed_dependency_chain_converges_in_few_passes(spark, monkeypatch):
    passes, original_settle = [], call_order._settle
    monkeypatch.setattr(
        call_order, "_settle", lambda moves: passes.append(1) or original_settle(moves)
    )
    chain = [
        make_tool_call("0"),
        *(make_tool_call(str(i), str(i - 1)) for i in range(1, 200)),
    ]
    [(*_, chat)] = collect_formatted_chats(spark, make_conversation_rows(chain[::-1]))
    assert [int(message["id"]) for message in json.loads(chat)] == list(
        range(200)
    ) and len(passes) <= 10


def test_handles_nulls_duplicates_and_long_content(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "user", ""),
        (1, 0, None, long_text),
        (1, 5, "b", None),
        (1, 5, "a", None),
    ]
    parts = collect_formatted_chats(spark, [*rows, *rows, (None, 0, "user", "lost")])
    assert {part: json.loads(chat) for _, part, *_, chat in parts} == {
        0: [{"content": long_text}, {"role": "a"}, {"role": "b"}],
        None: [{"content": "", "role": "user"}],
    }
    assert collect_formatted_chats(spark, []) == []
