"""Tests for tool call linking, ordering, validation and canonical JSON. All chat turns are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql.functions import col, lit, parse_json

from ledgerlake.llm.json_schema import find_violations
from ledgerlake.llm.tool_calls import TOOL_CALL_SCHEMA, format_conversations
from tests.llm.support import collect_records, uses_python_udf
from tests.support import collect_by_key

CONVERSATION_LOG_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls array<{TOOL_CALL_SCHEMA}>, tool_call_id string"
TOOLS = {"find": {"type": "object", "properties": {"city": {"type": "string"}}}}


def call(call_id, *depends_on, name="find", arguments="{}") -> tuple:
    return call_id, name, arguments, list(depends_on)


def tool_call_turn(turn, *calls, text=None) -> tuple:
    return turn, "assistant", text, list(calls), None


def tool_result_turn(turn, call_id, text="done") -> tuple:
    return turn, "tool", text, None, call_id


def message_turn(turn, text, role="user") -> tuple:
    return turn, role, text, None, None


def _format_conversations(spark, conversations: dict, **options) -> list[dict]:
    log_df = spark.createDataFrame(
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns
        ],
        CONVERSATION_LOG_SCHEMA,
    )
    conflicting_columns_df = log_df.withColumns(
        dict.fromkeys(["calls", "json", "wave", "tie", "conversation"], lit("other"))
    )
    transcripts_df = format_conversations(conflicting_columns_df, TOOLS, **options)
    assert not uses_python_udf(transcripts_df)
    return sorted(collect_records(transcripts_df), key=lambda row: row["part"])


def test_transcript_is_canonical_json_with_each_result_after_its_call(spark):
    arguments = ' {"z": [1.50, {"b": null, "a": "\\u00e9\\n"}],\n "city": "Oslo"} '
    calls = call("b", "a"), call("a", arguments=arguments)
    turns = [
        tool_result_turn(0, "b", "2"),
        message_turn(1, 'Say "hi" 🙂'),
        tool_call_turn(2, *calls, text="Wait"),
    ]
    turns += [message_turn(3, None), tool_result_turn(4, "a", "1")]
    (actual,) = _format_conversations(spark, {1: turns + turns})
    first_call = {"id": "a", "name": "find", "arguments": json.loads(arguments)}
    second_call = {"id": "b", "name": "find", "arguments": {}, "depends_on": ["a"]}
    expected_messages = [
        {"role": "user", "content": 'Say "hi" 🙂'},
        {"role": "assistant", "content": "Wait", "tool_calls": [first_call]},
        {"role": "tool", "content": "1", "tool_call_id": "a", "name": "find"},
        {"role": "assistant", "content": "", "tool_calls": [second_call]},
        {"role": "tool", "content": "2", "tool_call_id": "b", "name": "find"},
        {"role": "user", "content": ""},
    ]
    expected_json = json.dumps(
        {"messages": expected_messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert actual == dict(
        conv_id=1,
        part=0,
        n_messages=6,
        n_calls=2,
        issues=[],
        is_valid=True,
        json=expected_json,
    )


def test_orders_calls_after_results_of_their_dependencies(spark):
    rng, conversations = Random(0), {}
    for num_calls in range(30):
        calls = [
            call(str(i), *map(str, rng.sample(range(i), min(i, rng.randrange(3)))))
            for i in range(num_calls)
        ]
        results = [tool_result_turn(rng.randrange(9), str(i)) for i in range(num_calls)]
        conversations[num_calls] = [
            tool_call_turn(3, *rng.sample(calls[:20], len(calls[:20]))),
            tool_call_turn(5, *calls[20:][::-1]),
            *results,
        ]
    for row in _format_conversations(spark, conversations):
        issued_ids, completed_ids = set(), set()
        for message in json.loads(row["json"])["messages"]:
            for tool_call in message.get("tool_calls", []):
                assert completed_ids >= set(tool_call.get("depends_on", []))
                issued_ids.add(tool_call["id"])
            if message["role"] == "tool":
                assert message["tool_call_id"] in issued_ids
                completed_ids.add(message["tool_call_id"])
        assert (
            row["is_valid"] and len(completed_ids) == row["n_calls"] == row["conv_id"]
        )


def test_reports_validation_issues_without_dropping_messages(spark):
    result_a = tool_result_turn(8, "a")
    result_b = tool_result_turn(9, "b")
    cases = [
        (
            "malformed_arguments",
            [tool_call_turn(1, call("a", arguments='{"city": "Oslo"} more')), result_a],
        ),
        (
            "malformed_arguments",
            [tool_call_turn(1, call("a", arguments=None)), result_a],
        ),
        (
            "invalid_arguments find $.city: type",
            [tool_call_turn(1, call("a", arguments='{"city": 5}')), result_a],
        ),
        ("unknown_tool", [tool_call_turn(1, call("a", name=None)), result_a]),
        ("missing_call_id", [tool_call_turn(1, call(None), None)]),
        (
            "duplicate_call_id",
            [tool_call_turn(1, call("a")), tool_call_turn(2, call("a")), result_a],
        ),
        ("missing_result", [tool_call_turn(1, call("a"))]),
        (
            "duplicate_result",
            [tool_call_turn(1, call("a")), result_a, tool_result_turn(8, "a", "again")],
        ),
        ("unknown_dependency", [tool_call_turn(1, call("a", "x")), result_a]),
        (
            "forward_dependency",
            [
                tool_call_turn(1, call("a", "b")),
                tool_call_turn(2, call("b")),
                result_a,
                result_b,
            ],
        ),
        (
            "dependency_cycle",
            [tool_call_turn(1, call("a", "b"), call("b", "a")), result_a, result_b],
        ),
        ("dependency_cycle", [tool_call_turn(1, call("a", "a")), result_a]),
        (
            "unknown_role",
            [message_turn(None, None, None), message_turn(1, "x", "narrator")],
        ),
        ("orphan_result", [result_a, tool_result_turn(1, None)]),
    ]
    actual = _format_conversations(
        spark, {i or None: turns for i, (_, turns) in enumerate(cases)}
    )
    assert {
        row["conv_id"]: (row["issues"], len(json.loads(row["json"])["messages"]))
        for row in actual
    } == {i or None: ([issue], len(turns)) for i, (issue, turns) in enumerate(cases)}


def test_splits_long_conversation_into_parts(spark, tiny_slices):
    turns = [
        message_turn(None, "last"),
        message_turn(0, "x" * 500_000),
        *(message_turn(i, str(i)) for i in range(1, 99)),
        tool_call_turn(99, call("a")),
    ]
    parts = _format_conversations(spark, {1: turns}, max_messages=50)
    texts = [
        message["content"]
        for part in parts
        for message in json.loads(part["json"])["messages"]
    ]
    assert texts == ["x" * 500_000, *map(str, range(1, 99)), "", "last"]
    assert [(part["n_messages"], part["issues"]) for part in parts] == [
        (50, []),
        (50, ["missing_result"]),
        (1, []),
    ]


def test_concatenated_parts_match_unsplit_transcript_despite_duplicate_rows(
    spark, tiny_slices
):
    def make_exchange(turn: int) -> list[tuple]:
        calls = call(f"b{turn}", f"a{turn}"), call(f"a{turn}")
        results = tool_result_turn(turn, f"a{turn}"), tool_result_turn(
            None, f"b{turn // 2}", str(turn)
        )
        return [
            message_turn(turn, "one"),
            message_turn(turn, "other"),
            tool_call_turn(turn, *calls),
            *results,
        ]

    conversations = {
        conv_id: [turn for i in range(conv_id) for turn in make_exchange(i)]
        for conv_id in range(1, 6)
    } | {None: make_exchange(0) * 40}
    unsplit_rows = _format_conversations(spark, conversations)
    split_rows = _format_conversations(spark, conversations, max_messages=6)
    assert {part["n_messages"] for part in split_rows} == {6}
    for row in unsplit_rows:
        parts = [part for part in split_rows if part["conv_id"] == row["conv_id"]]
        assert [part["part"] for part in parts] == list(range(row["conv_id"] or 1))
        messages = [
            message
            for part in parts
            for message in json.loads(part["json"])["messages"]
        ]
        assert messages == json.loads(row["json"])["messages"]
        assert (
            sorted({issue for part in parts for issue in part["issues"]})
            == row["issues"]
        )
        assert sum(part["n_calls"] for part in parts) == row["n_calls"]


def test_empty_input_produces_no_transcripts(spark):
    assert _format_conversations(spark, {}) == []


def test_validates_schema_keywords_at_any_depth(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 5},
            "mode": {"enum": ["a", 2, None]},
            "code": {"type": ["string", "null"], "pattern": "^x", "maxLength": 2},
            "either": {"anyOf": [{"type": "boolean"}, {"const": {"b": 1, "a": 2}}]},
            "rows": {
                "type": "array",
                "minItems": 1,
                "items": {"additionalProperties": {"type": "number"}},
            },
        },
    }
    expected = {
        '{"n": 4.0, "mode": null, "code": null, "either": {"a": 2, "b": 1}, "rows": [{"a": -1e3}, 7]}': [],
        '{"n": 1, "mode": 2.0, "code": "x🙂", "either": false}': [],
        "[]": ["$: type"],
        '{"a.b": 1}': ["$.n: required", "$.a.b: additionalProperties"],
        '{"n": "3", "mode": "2"}': ["$.n: type", "$.mode: enum"],
        '{"n": null, "rows": []}': ["$.n: type", "$.rows: minItems"],
        '{"n": 0.5, "either": 1}': ["$.n: type", "$.n: minimum", "$.either: anyOf"],
        '{"n": 5, "code": "axb"}': [
            "$.n: exclusiveMaximum",
            "$.code: pattern",
            "$.code: maxLength",
        ],
        '{"n": 2, "rows": [{}, {"a": true}]}': ["$.rows[1].a: type"],
    }
    json_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        collect_by_key(
            json_df.select("text", find_violations(parse_json("text"), schema))
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("text"), {"oneOf": []})
