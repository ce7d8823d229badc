"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.chats import LINK_PROBLEMS, reference_transcripts, group_transcripts
from touchline.llm import call_order, json_values, tool_calls
from touchline.llm.tool_calls import TOOL_CALLS_TYPE, link_tool_calls
from touchline.operators import ranking
from touchline.workspace import checkpoint

TOOLS = {
    "add": {
        "type": "object",
        "required": ["a"],
        "properties": {"a": {"type": "integer"}},
    },
    "noop": {},
}


def collect_linked_calls(spark, rows, **options):
    schema = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
    messages_df = spark.createDataFrame(rows, schema).selectExpr(
        "*", "1 AS place", "2 AS kind", "3 AS row"
    )
    return sorted(
        link_tool_calls(messages_df, TOOLS, **options).collect(),
        key=lambda row: (row.conv_id or 0, row.step),
    )


def test_links_orders_and_validates_tool_calls(spark):
    calls = [
        ("sum", "add", '{ "z": "é\\u00e9",  "a": 2.0 }', ["load", None, "load"]),
        ("load", "add", '{"a": "two"}', None),
        None,
        ("odd", "fly", "{", ["ghost"]),
        (None, None, None, None),
    ]
    rows = [
        (1, 3, "tool", "4", None, "sum"),
        (1, 2, "assistant", None, calls, None),
        (1, 4, "tool", "", None, "load"),
        (1, 4, "tool", "", None, "load"),
        (1, 5, "tool", "?", None, "stray"),
        (1, 6, "assistant", "Again.", [("sum", "noop", "", [])], None),
        (1, None, "user", "x" * 500_000, [], None),
        (None, 1, None, None, None, None),
        (None, 2, "tool", "elsewhere", None, "sum"),
    ]
    result = collect_linked_calls(spark, rows, block_turns=2)
    assert [
        (row.conv_id, row.step, row.kind, row.call_id, row.problems) for row in result
    ] == [
        (None, 1, "message", None, []),
        (None, 2, "result", "sum", ["orphan_result"]),
        (1, 1, "message", None, []),
        (1, 2, "call", "load", ["$.a: type"]),
        (1, 3, "result", "load", []),
        (1, 4, "call", "sum", []),
        (1, 5, "result", "sum", []),
        (
            1,
            6,
            "call",
            "odd",
            [
                "missing_result",
                "unknown_dependency",
                "unknown_tool",
                "malformed_arguments",
            ],
        ),
        (1, 7, "call", None, ["missing_result", "unknown_tool"]),
        (1, 8, "result", "load", ["duplicate_id"]),
        (1, 9, "result", "stray", ["orphan_result"]),
        (1, 10, "message", None, []),
        (1, 11, "call", "sum", ["duplicate_id"]),
    ]
    assert result[5].json == (
        '{"arguments":{"a":2,"z":"éé"},"depends_on":["load"],"id":"sum","name":"add","role":"assistant","type":"call"}'
    )
    assert json.loads(result[2].json) == {
        "type": "message",
        "role": "user",
        "content": "x" * 500_000,
    }


def test_sorts_random_dependencies_topologically_across_blocks_and_detects_cycles(
    spark,
):
    rng, dependencies = random.Random(17), {}
    for conv_id in range(1, 25):
        for call_id in range(7):
            dependencies[conv_id, str(call_id)] = [
                str(dep) for dep in range(7) if rng.random() < 0.12
            ]
    rows = [
        (
            conv_id,
            int(call_id) // 2,
            "assistant",
            "",
            [(call_id, "noop", "{}", deps)],
            None,
        )
        for (conv_id, call_id), deps in dependencies.items()
    ]
    runnable = set()
    for _ in range(7):
        runnable |= {
            key
            for key, deps in dependencies.items()
            if all((key[0], dep) in runnable for dep in deps)
        }

    result = {
        (row.conv_id, row.call_id): row
        for row in collect_linked_calls(spark, rows, block_turns=2)
    }
    assert 0 < len(runnable) < len(dependencies) == len(result)
    assert {
        key for key, row in result.items() if "cyclic_dependency" not in row.problems
    } == runnable
    assert all(
        result[key].step > result[key[0], dep].step
        for key in runnable
        for dep in dependencies[key]
    )
    assert [row.step for row in result.values()] == [1, 2, 3, 4, 5, 6, 7] * 24


def test_random_conversations_match_reference(spark):
    rng = random.Random(29)
    ids = [f"id{i}" for i in range(12)]

    def make_message(conv_id, turn):
        calls = [
            (rng.choice(ids), "noop", "", rng.sample(ids, rng.randrange(3)))
            for _ in range(rng.randrange(4))
        ]
        if rng.random() < 0.4:
            return conv_id, turn, "tool", "done", None, rng.choice(ids)
        return conv_id, turn, "assistant", rng.choice([None, "", "Well."]), calls, None

    rows = [
        make_message(conv_id, turn)
        for conv_id in (None, *range(1, 40))
        for turn in rng.sample(range(16), 12)
    ]
    result = collect_linked_calls(spark, rows, block_turns=8)
    assert group_transcripts(result) == reference_transcripts(rows)
    assert {problem for row in result for problem in row.problems} == set(LINK_PROBLEMS)


def test_large_conversation_with_null_turns_is_numbered_across_partitions(
    spark, monkeypatch, configure
):
    rows = [
        (1, None, "assistant", "", [(f"{i}", "noop", "", [])], None) for i in range(200)
    ]
    rows += [(1, None, "tool", "done", None, f"{i}") for i in range(200)]
    rows += [(1, None, "user", "Again.", None, None)] * 600
    rows += [(2, turn, "user", "Hi.", None, None) for turn in range(9)]
    single_task_result = collect_linked_calls(spark, rows)
    partition_sizes = []

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        partition_sizes.extend(
            size
            for _, size in checkpointed_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return checkpointed_df

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(tool_calls, "BLOCK_ENTRIES", 10)
    monkeypatch.setattr(ranking, "checkpoint", checkpoint_spy)
    assert collect_linked_calls(spark, rows) == single_task_result
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 250


def test_long_chain_of_swapped_calls_is_ordered_in_one_iteration(spark, monkeypatch):
    def make_calls(turn):
        return [
            (f"{2 * turn + n}", "noop", "", [f"{2 * turn + n - 1}"]) for n in (1, 0)
        ]

    iterations = []
    monkeypatch.setattr(call_order, "discard", iterations.append)
    result = collect_linked_calls(
        spark,
        [(1, turn, "assistant", "", make_calls(turn), None) for turn in range(1000)],
        block_turns=8,
    )
    assert [(row.step, row.call_id) for row in result] == [
        (i + 1, f"{i}") for i in range(2000)
    ]
    assert len(iterations) == 1


def test_cycle_flags_dependent_calls_in_later_turns_without_reordering_them(spark):
    turns = [
        {"a": ["b"], "b": ["a"]},
        {"d": ["c"], "c": ["a"], "y": ["x"], "x": []},
        {"e": ["d", "y"], "z": ["y"]},
    ]
    rows = [
        (
            1,
            turn,
            "assistant",
            "",
            [(call_id, "noop", "", deps) for call_id, deps in calls.items()],
            None,
        )
        for turn, calls in enumerate(turns)
    ]
    result = collect_linked_calls(spark, rows)
    assert [
        row.call_id for row in result if "cyclic_dependency" in row.problems
    ] == list("abdce")
    assert [row.call_id for row in result] == list("abdcxyez")


def test_cycle_flag_propagates_down_long_chain_in_fewer_iterations_than_blocks(
    spark, monkeypatch
):
    def make_calls(turn):
        acyclic_deps = [f"free{turn - 1}"] if turn else []
        return [
            (f"held{turn}", "noop", "", [f"held{max(turn - 1, 0)}"]),
            (f"free{turn}", "noop", "", acyclic_deps),
        ]

    iterations = []
    monkeypatch.setattr(
        call_order, "discard", lambda *tables: iterations.append(tables)
    )
    result = collect_linked_calls(
        spark,
        [(1, turn, "assistant", "", make_calls(turn), None) for turn in range(64)],
        block_turns=2,
    )
    assert [row.call_id for row in result if "cyclic_dependency" in row.problems] == [
        f"held{n}" for n in range(64)
    ]
    assert len(result) == 128 and len(iterations) <= 8


def test_invalid_utf8_is_written_as_replacement_characters(spark):
    # Synthetic string containing an invalid UTF-8 byte.
    invalid_utf8 = "CAST(X'61FF' AS STRING)"
    calls_expr = f"CAST(array(struct({invalid_utf8}, 'noop', '', array({invalid_utf8} || 'b'))) AS {TOOL_CALLS_TYPE}) AS tool_calls"
    text_exprs = (
        f"{invalid_utf8} AS role",
        f"{invalid_utf8} AS text",
        "CAST(NULL AS STRING) AS tool_call_id",
    )
    messages_df = spark.range(1).selectExpr(
        "id AS conv_id", "id AS turn", *text_exprs, calls_expr
    )
    message, call = (
        json.loads(row.json)
        for row in sorted(link_tool_calls(messages_df, TOOLS).collect())
    )
    assert message == {"type": "message", "role": "a\ufffd", "content": "a\ufffd"}
    assert (call["id"], call["depends_on"]) == ("a\ufffd", ["a\ufffdb"])


def test_empty_input_returns_no_rows(spark):
    assert collect_linked_calls(spark, []) == []


@pytest.mark.parametrize(
    "text",
    [
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        '"\\ud800"',
        "[1,]",
        pytest.param("[" * 10**5, id="deep"),
    ],
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


@pytest.mark.parametrize(
    "value, schema, expected",
    [
        (True, {"type": "integer"}, ["$: type"]),
        (None, {"type": ["string", "null"]}, []),
        (True, {"enum": [1, "a"]}, ["$: enum"]),
        (
            [0, 9.5],
            {"items": {"minimum": 1, "maximum": 9}},
            ["$[0]: minimum", "$[1]: maximum"],
        ),
        ([1, 2], {"maxItems": 1}, ["$: maxItems"]),
        ("ab", {"minLength": 3, "pattern": "^b"}, ["$: minLength", "$: pattern"]),
        (
            {"b": 1},
            {"required": ["a"], "additionalProperties": False},
            ["$.a: required", "$.b: not allowed"],
        ),
        (3, {"anyOf": [{"type": "string"}, {"maximum": 2}]}, ["$: anyOf"]),
        (3, {"oneOf": [{"type": "integer"}, {"minimum": 2}]}, ["$: oneOf"]),
        (1, {"oneOf": [{"type": "integer"}, {"minimum": 2}]}, []),
        (
            3,
            {"allOf": [{"maximum": 2}, {"not": {"const": 3}}]},
            ["$: maximum", "$: not"],
        ),
        (False, {"const": 0, "minimum": 1, "multipleOf": 7}, ["$: const"]),
        (0, {"exclusiveMinimum": 0, "exclusiveMaximum": 1}, ["$: exclusiveMinimum"]),
        ([0.3, 0.35], {"items": {"multipleOf": 0.1}}, ["$[1]: multipleOf"]),
        ([1, True, [1]], {"uniqueItems": True}, []),
        (
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            {"uniqueItems": True},
            ["$: uniqueItems"],
        ),
        (
            [1, 2],
            {"prefixItems": [{"type": "string"}], "items": False},
            ["$[0]: type", "$[1]: not allowed"],
        ),
        ({}, {"minProperties": 1}, ["$: minProperties"]),
        (
            [1, "a"],
            {"$defs": {"id": {"type": "integer"}}, "items": {"$ref": "#/$defs/id"}},
            ["$[1]: type"],
        ),
        ([[], [[1]]], {"type": "array", "items": {"$ref": "#"}}, ["$[1][0][0]: type"]),
        (1, {"$ref": "#"}, ["$: nested too deeply"]),
    ],
)
def test_schema_keywords(value, schema, expected):
    json_values.require_supported(schema)
    assert json_values.find_violations(value, schema) == expected


@pytest.mark.parametrize(
    "part, named",
    [
        ({"oneOf": [{"patternProperties": {}}]}, "patternProperties"),
        ({"$ref": "#/$defs/absent"}, "absent"),
        ({"$ref": "https://example.com/schema"}, "example.com"),
        ({"items": [{}]}, "not a JSON Schema"),
    ],
)
def test_rejects_unsupported_schema(part, named):
    with pytest.raises(ValueError, match=named):
        json_values.require_supported({"properties": {"a": part}})
