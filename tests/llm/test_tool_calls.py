"""Tests for linking tool calls to their results. All conversations and tools are synthetic."""

import json
import re
from graphlib import CycleError, TopologicalSorter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import UsageError
from tallyhouse.llm.argument_schemas import inline_refs, find_violations
from tallyhouse.llm.corpus import SCHEMAS
from tallyhouse.llm.tool_calls import (
    TOOL_CALLS_SCHEMA,
    MESSAGE_SORT_COLUMNS,
    format_messages,
    build_transcripts,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import simulate_large_tables, to_multiset, get_executed_plan, make_df

LOG_SCHEMA = (
    f"{SCHEMAS['conversations']}, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
)
TOOLS = {
    "any": {},
    "add": {
        "type": "object",
        "required": ["a"],
        "properties": {"a": {"type": "integer"}},
    },
}


def make_tool_call_turn(conv_id, turn, *calls, text=None):
    call_structs = [dict(zip(("id", "name", "arguments"), call)) for call in calls]
    return conv_id, turn, "assistant", text, call_structs, None


def result(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def make_result_refs(*call_ids):
    return json.dumps([{"$result": call_id} for call_id in call_ids])


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_out_of_order_log_produces_canonical_transcript(spark):
    log_rows = [
        result(1, 0, "b", ' { "z": 1.50, "a": "\\u00e9" }'),
        (1, 9, "assistant", 'It is "3".', None, None),
        make_tool_call_turn(
            1,
            2,
            ("b", "any", make_result_refs("a")),
            ("a", "add", '{"b": {"y": null, "x": [true]}, "a": 1}'),
            text="Wait.",
        ),
        (1, 1, "user", "Sum?\n", None, None),
        result(1, 12, "a", "3"),
    ]
    first_call = {
        "id": "a",
        "name": "add",
        "arguments": {"a": 1, "b": {"x": [True], "y": None}},
    }
    expected = [
        {"role": "user", "content": "Sum?\n"},
        {"role": "assistant", "content": "Wait."},
        {"role": "assistant", "tool_calls": [first_call]},
        {"role": "tool", "tool_call_id": "a", "name": "add", "content": "3"},
        {
            "role": "assistant",
            "tool_calls": [{"id": "b", "name": "any", "arguments": [{"$result": "a"}]}],
        },
        {
            "role": "tool",
            "tool_call_id": "b",
            "name": "any",
            "content": '{"a":"é","z":1.5}',
        },
        {"role": "assistant", "content": 'It is "3".'},
    ]
    messages_df = format_messages(
        with_conflicting_columns(make_df(spark, LOG_SCHEMA, log_rows)), TOOLS
    )
    assert build_transcripts(messages_df).collect() == [
        (1, 0, to_canonical_json({"messages": expected}), 0)
    ]
    parts = [
        json.loads(row.transcript)
        for row in sorted(build_transcripts(messages_df, messages_per_part=4).collect())
    ]
    assert parts == [{"messages": expected[:4]}, {"messages": expected[4:]}]
    assert not re.search("Python|Arrow", get_executed_plan(messages_df))


def test_reports_each_validation_error_without_dropping_rows(spark):
    log_rows = [
        make_tool_call_turn(
            1,
            1,
            ("ok", "any", "{}"),
            ("early", "any", make_result_refs("late")),
            ("lost", "any", make_result_refs("other")),
        ),
        make_tool_call_turn(
            1, 2, ("late", "any", make_result_refs("ok")), ("bad", "add", '{"a": "1"}')
        ),
        make_tool_call_turn(1, 2, ("torn", "add", "{"), (None, None, "1")),
        make_tool_call_turn(
            1, 3, ("ok", "any", "{}"), ("self", "any", make_result_refs("self"))
        ),
        make_tool_call_turn(2, 0, ("other", "any", "{}")),
        *(
            result(1, 7, call_id)
            for call_id in (
                "ok",
                "early",
                "lost",
                "late",
                "bad",
                "bad",
                "self",
                "other",
                None,
            )
        ),
    ]
    messages_df = format_messages(make_df(spark, LOG_SCHEMA, log_rows), TOOLS)
    problems_df = messages_df.selectExpr(
        "turn", "call_id", "array_join(problems, ' ') AS listed"
    )
    assert problems_df.count() == 19
    assert to_multiset(problems_df.where("listed != ''")) == to_multiset(
        [
            (0, "other", "unanswered"),
            (1, "ok", "duplicate_id"),
            (1, "early", "unmet_dependency"),
            (1, "lost", "unmet_dependency"),
            (2, "bad", "$.a: type"),
            *[(2, "bad", "duplicate_result")] * 2,
            (2, "torn", "unanswered malformed_arguments"),
            (2, None, "missing_id unanswered unknown_tool"),
            (3, "ok", "duplicate_id"),
            (3, "self", "cycle"),
            (7, "other", "orphan_result"),
            (7, None, "orphan_result"),
        ]
    )


def test_calls_with_duplicate_ids_keep_their_own_errors_with_shuffle_joins(own_session):
    log_rows = [
        make_tool_call_turn(1, 5, ("base", "any", "{}")),
        result(1, 5, "base"),
        *(
            make_tool_call_turn(1, turn, ("same", "any", make_result_refs("base")))
            for turn in range(600)
            if turn != 5
        ),
    ]
    messages_df = format_messages(
        make_df(simulate_large_tables(own_session), LOG_SCHEMA, log_rows), TOOLS
    )
    problems_df = messages_df.where("call_id = 'same'").selectExpr(
        "turn < 5", "array_join(problems, ' ')"
    )
    common_problems = "duplicate_id unanswered"
    assert to_multiset(problems_df) == {
        (True, f"{common_problems} unmet_dependency"): 5,
        (False, common_problems): 594,
    }


def test_calls_are_ordered_by_topological_level(spark):
    rng, log_rows, expected = Random(9), [], []
    for turn in range(60):
        graph = {
            name: rng.sample("abcdefg", rng.choice([0, 0, 1, 2])) for name in "abcdefg"
        }
        log_rows.append(
            make_tool_call_turn(
                1,
                turn,
                *(
                    (
                        f"{turn}{n}",
                        "any",
                        make_result_refs(*(f"{turn}{m}" for m in graph[n])),
                    )
                    for n in graph
                ),
            )
        )
        sorter, order = TopologicalSorter(graph), []
        try:
            sorter.prepare()
        except CycleError:
            pass
        while ready := sorter.get_ready():
            order += sorted(ready)
            sorter.done(*ready)
        expected += [
            (f"{turn}{name}", name not in order)
            for name in dict.fromkeys([*order, *graph])
        ]
    messages_df = format_messages(make_df(spark, LOG_SCHEMA, log_rows), TOOLS).orderBy(
        *MESSAGE_SORT_COLUMNS
    )
    assert (
        messages_df.selectExpr("call_id", "array_contains(problems, 'cycle')").collect()
        == expected
    )


def test_schema_keywords_are_validated_at_any_depth(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 9},
            "code": {
                "type": "string",
                "pattern": "^[a-z]+$",
                "maxLength": 3,
                "description": "ignored",
            },
            "mode": {"anyOf": [{"enum": ["on", 2]}, {"type": "boolean"}]},
            "rows": {
                "minItems": 1,
                "items": {
                    "required": ["id"],
                    "additionalProperties": {"const": {"b": 1, "a": 2}},
                },
            },
        },
    }
    cases = {
        '{"n": 2.0, "code": "abc", "mode": 2.0, "rows": [{"id": {"a": 2, "b": 1}}, 7]}': [],
        '{"n": null, "mode": false, "rows": "no list"}': [],
        "[]": ["$: type"],
        '{"extra": 1, "rows": []}': [
            "$.n: required",
            "$.extra: additionalProperties",
            "$.rows: minItems",
        ],
        '{"n": 0.5, "mode": "2"}': ["$.mode: anyOf", "$.n: type", "$.n: minimum"],
        '{"n": 9, "code": "ABCD"}': [
            "$.code: pattern",
            "$.code: maxLength",
            "$.n: exclusiveMaximum",
        ],
        '{"n": "1", "rows": [{}, {"id": null}]}': [
            "$.n: type",
            "$.rows[0].id: required",
            "$.rows[1].id: const",
        ],
    }
    violations_df = make_df(spark, "text string", zip(cases)).select(
        find_violations(F.parse_json("text"), schema, F.lit("$"))
    )
    assert [row[0] for row in violations_df.collect()] == list(cases.values())
    with pytest.raises(UsageError, match="patternProperties"):
        find_violations(F.col("value"), {"patternProperties": {}}, F.lit("$"))


def test_tool_schema_supports_composition_and_local_refs(spark):
    point_ref = {"$ref": "#/$defs/point"}
    schema = {
        "$defs": {
            "point": {"required": ["x"], "maxProperties": 2},
            "route": {"items": point_ref, "uniqueItems": True},
        },
        "properties": {
            "route": {"$ref": "#/$defs/route", "minItems": 1},
            "size": {
                "oneOf": [{"type": "integer"}, {"minimum": 5}],
                "not": {"const": 0},
            },
            "start": {"allOf": [point_ref, {"required": ["y"]}]},
        },
    }
    cases = {
        '{"route": [{"x": 1}, {"x": 2}], "size": 5.5, "start": {"x": 0, "y": 0}}': [],
        '{"route": [{"x": 1, "y": 2}, {"y": 2, "x": 1.0}], "size": 0}': [
            "$.route: uniqueItems",
            "$.size: not",
        ],
        '{"route": [{"x": 1, "y": 2, "z": 3}], "size": 7}': [
            "$.route[0]: maxProperties",
            "$.size: oneOf",
        ],
        '{"route": [], "start": {}}': [
            "$.route: minItems",
            "$.start.x: required",
            "$.start.y: required",
        ],
    }
    log_df = make_df(
        spark,
        LOG_SCHEMA,
        [
            make_tool_call_turn(conv_id, 0, ("a", "walk", arguments))
            for conv_id, arguments in enumerate(cases)
        ],
    )
    actual = (
        format_messages(log_df, {"walk": schema})
        .select("conv_id", "problems")
        .collect()
    )
    assert [problems for _, problems in sorted(actual)] == [
        ["unanswered", *violations] for violations in cases.values()
    ]


@pytest.mark.parametrize(
    "target", ["#/$defs/tree", "#/$defs/absent", "other.json#/$defs/tree"]
)
def test_rejects_recursive_missing_and_external_refs(target):
    with pytest.raises(UsageError, match="reference"):
        inline_refs(
            {"$defs": {"tree": {"items": {"$ref": "#/$defs/tree"}}}, "$ref": target}
        )


def test_edge_case_turns_without_tool_columns_are_preserved(spark):
    turns = [(1, 0, "user", text) for text in EDGE_CASE_TEXTS] + [
        (None, None, None, "lost")
    ] * 2
    messages_df = format_messages(
        make_df(spark, SCHEMAS["conversations"], turns), {}
    ).select("conv_id", "turn", "message")
    expected = [
        (conv_id, turn, to_canonical_json({"content": text or "", "role": role}))
        for conv_id, turn, role, text in turns
    ]
    assert to_multiset(
        (conv_id, turn, to_canonical_json(json.loads(message)))
        for conv_id, turn, message in messages_df.collect()
    ) == to_multiset(expected)


def test_links_calls_with_null_conversation_id_and_handles_empty_log(spark):
    log_df = make_df(
        spark,
        LOG_SCHEMA,
        [
            make_tool_call_turn(None, None, ("a", "any", "{}")),
            result(None, 5, "a", None),
        ],
    )
    messages_df = format_messages(log_df, TOOLS).selectExpr(
        "turn", "step", "size(problems)"
    )
    assert to_multiset(messages_df) == to_multiset([(None, 1, 0), (None, 2, 0)])
    assert (
        build_transcripts(
            format_messages(make_df(spark, LOG_SCHEMA, []), TOOLS)
        ).collect()
        == []
    )
