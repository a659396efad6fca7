"""Tests for linking, ordering and validating tool calls. All chat turns and calls are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql.functions import col, parse_json

from martwright.frames import string_columns
from martwright.llm.corpus import TABLES
from martwright.llm.json_schema import violations
from martwright.llm.tool_calls import (
    MAX_ENTRIES_PER_TASK,
    format_messages,
    format_transcripts,
    pack_transcripts,
)
from tests.comparison import collect_sorted_rows
from tests.llm.samples import generate_text, table, with_colliding_columns

CALL_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    **string_columns("call_id", "tool", "arguments"),
}
RESULT_COLUMNS = {"conv_id": "bigint", **string_columns("call_id", "content")}
TOOL_SCHEMAS = {"find": {"type": "object", "required": ["q"]}, "noop": {}}

SCHEMA = {
    "type": "object",
    "required": ["name"],
    "additionalProperties": False,
    "properties": {
        "name": {"type": "string", "minLength": 2, "pattern": "^[a-z]"},
        "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 3},
        "unit": {"enum": ["c", 1]},
        "tags": {
            "type": "array",
            "maxItems": 2,
            "items": {"additionalProperties": {"type": "boolean"}},
        },
    },
}


def run_tool_call_operator(
    spark, messages=(), calls=(), results=(), operator=format_messages, **kwargs
):
    table_specs = zip(
        (
            TABLES["conversations"],
            CALL_COLUMNS | {"depends_on": "array<string>"},
            RESULT_COLUMNS,
        ),
        (messages, calls, results),
    )
    return operator(
        *(with_colliding_columns(table(spark, *spec)) for spec in table_specs),
        TOOL_SCHEMAS,
        **kwargs,
    )


def test_schema_violations(spark):
    expected = {
        '{"name": "ab", "n": 3.0, "unit": 1, "tags": [{"x": true}, 5]}': [],
        '{"name": "ab", "n": null}': [],
        "[1]": ["$: type"],
        '{"other": 1}': ["$: required name", "$: additionalProperties"],
        '{"name": 12, "n": "2", "unit": "1"}': [
            "$.name: type",
            "$.n: type",
            "$.unit: enum",
        ],
        '{"name": "A", "n": 0.5}': [
            "$.name: pattern",
            "$.name: minLength",
            "$.n: type",
            "$.n: minimum",
        ],
        '{"name": "ab", "tags": [{"x": 1}, {"y": 2}, {}]}': [
            "$.tags: maxItems",
            "$.tags[].*: type",
        ],
    }
    json_df = table(spark, {"json": "string"}, zip(expected))
    assert (
        dict(json_df.select("json", violations(parse_json("json"), SCHEMA)).collect())
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        violations(col("json"), {"items": {"oneOf": []}})


def test_transcript_is_canonical_json(spark):
    messages = [
        (1, 1, "assistant", "Done."),
        (1, 0, "user", 'Find "é"\n'),
        (1, 0, "user", 'Find "é"\n'),
    ]
    calls = [(1, 1, "c", "find", '{ "q": "\\u00e9", "a": {"z": 1.50, "b": [null]} }')]
    (row,) = pack_transcripts(
        run_tool_call_operator(spark, messages, calls, [(1, "c", "found")])
    ).collect()
    assert row.problems == [] and row.transcript == (
        '{"messages":[{"content":"Find \\"é\\"\\n","role":"user"},'
        '{"role":"assistant","tool_calls":[{"arguments":{"a":{"b":[null],"z":1.5},"q":"é"},"id":"c","name":"find"}]},'
        '{"content":"found","role":"tool","tool_call_id":"c"},{"content":"Done.","role":"assistant"}]}'
    )


def test_sorts_calls_topologically_and_splits_long_conversations(spark, like_a_cluster):
    rng = Random(0)
    call_ids = [f"c{number}" for number in rng.sample(range(1000), 120)]
    dependencies = {
        call_id: rng.sample(call_ids[: i // 30 * 30], 2) if i >= 30 else []
        for i, call_id in enumerate(call_ids)
    }
    calls = [
        (1, 0, call_id, "noop", None, depends_on)
        for call_id, depends_on in dependencies.items()
    ]
    results = [(1, call_id, call_id) for call_id in call_ids]
    parts = (
        pack_transcripts(
            run_tool_call_operator(spark, [], calls, results), max_messages=100
        )
        .orderBy("part")
        .collect()
    )
    assert [(row.n_messages, row.problems) for row in parts] == [
        (100, []),
        (100, []),
        (40, []),
    ]

    messages = [
        message for row in parts for message in json.loads(row.transcript)["messages"]
    ]
    call_order = [message["tool_calls"][0]["id"] for message in messages[::2]]
    assert call_order == [message["content"] for message in messages[1::2]]
    assert all(
        call_order.index(dependency) < call_order.index(call_id)
        for call_id in call_ids
        for dependency in dependencies[call_id]
    )


def test_transcript_is_unchanged_when_conversation_exceeds_task_limit(
    spark, like_a_cluster
):
    turns = [(i // 2, "user", generate_text(i, 3)) for i in range(30)]
    messages = [(1, *turn) for turn in turns] + [(None, *turn) for turn in turns * 5]
    parts = run_tool_call_operator(
        spark, messages, operator=format_transcripts, max_messages=20, max_gathered=30
    ).collect()
    expected = [text for _, _, text in sorted(turns)]
    texts_by_part = {
        row[:2]: [
            message["content"] for message in json.loads(row.transcript)["messages"]
        ]
        for row in parts
    }
    assert len(parts) == 4
    assert texts_by_part == {
        (conv_id, part): expected[20 * part :][:20]
        for conv_id in (1, None)
        for part in (0, 1)
    }


@pytest.mark.parametrize("max_gathered", [MAX_ENTRIES_PER_TASK, 1])
def test_retains_edge_case_rows_and_flags_invalid_ones(spark, max_gathered):
    long_text = generate_text(1, 100_000)
    messages = [(1, None, "user", long_text), (1, 0, None, None), (None, 0, "user", "")]
    calls = [
        (1, 1, "a", "noop", "{}", ["b"]),
        (1, 1, "b", "noop", "{}", ["a"]),
        (1, 1, "c", "find", "{}", ["later", None]),
        (1, 1, "d", None, "{oops", ["absent"]),
        (1, 2, "later", "noop", "1"),
        (1, 2, "later", "noop", "2"),
        (1, 3, None, "noop"),
    ]
    results = [
        (1, "a", None),
        (1, "c", "x"),
        (1, "c", "y"),
        (1, "later", "z"),
        (1, "later", "z"),
        (2, "a", "stray"),
    ]
    formatted_df = run_tool_call_operator(
        spark, messages, calls, results, max_gathered=max_gathered
    )
    assert collect_sorted_rows(
        formatted_df.select("conv_id", "position", "call_id", "problems")
    ) == [
        (None, 1, None, []),
        (1, 1, None, ["unknown_role"]),
        (1, 2, "c", ["unmet_dependency", "$: required q"]),
        (1, 3, "c", ["conflicting_results"]),
        (1, 4, "c", ["conflicting_results"]),
        (
            1,
            5,
            "d",
            [
                "missing_result",
                "unmet_dependency",
                "unknown_tool",
                "malformed_arguments",
            ],
        ),
        (1, 6, "a", ["dependency_cycle"]),
        (1, 7, "a", []),
        (1, 8, "b", ["missing_result", "dependency_cycle"]),
        (1, 9, "later", ["repeated_call_id"]),
        (1, 10, "later", ["repeated_call_id"]),
        (1, 11, "later", []),
        (1, 12, None, ["missing_call_id", "missing_result"]),
        (1, 13, None, ["missing_turn"]),
        (2, 1, "a", ["orphan_result"]),
    ]
    assert (
        json.loads(formatted_df.filter("position = 13").first().message)["content"]
        == long_text
    )


def test_empty_input(spark):
    assert pack_transcripts(run_tool_call_operator(spark)).collect() == []
