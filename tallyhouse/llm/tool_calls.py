"""Format tool-use conversations: match calls to results, order and validate them, and serialise to canonical JSON.

The input has one row per turn: conv_id, turn, role, text, and optionally ``tool_calls`` (see ``TOOL_CALLS_SCHEMA``;
arguments are JSON strings) and, for turns with the role "tool", the ``tool_call_id`` they respond to. An argument
``{"$result": "<id>"}`` references the result of another call.

Only native Spark expressions are used. Joins are keyed on call ids, so a conversation never has to fit in one task.
Matching uses ids alone: result text is shuffled once, call text at most once, and turn text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.argument_schemas import Schema, inline_refs, find_violations
from tallyhouse.llm.columns import let, null_to_empty
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.runtime.scratch import materialise, staged

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
RESULT_REFERENCE_PATTERN = r'\{"\$result":"([^"]*)"\}'
MESSAGE_SORT_COLUMNS = ("turn", "step", "message")

# Results and dependent calls join on CALL_JOIN_KEY. CALLER_KEY distinguishes calls that share an id.
CALL_JOIN_KEY = "struct(conv_id, id) AS link"
CALLER_KEY = "struct(conv_id, turn, step, id) AS caller"


def format_messages(turns: DataFrame, tool_schemas: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message: conv_id, turn, step, call_id, message (canonical JSON) and problems (empty if none).

    Sorting by turn and step gives the turn's text, then calls with no dependencies in that turn, then their results
    (wherever they were logged), then the calls that depend on those, and so on. Canonical JSON has sorted keys, no
    extra whitespace and normalised numbers. ``tool_schemas`` maps each tool name to its argument schema.

    Invalid rows are flagged, never dropped. Calls can be flagged with ``missing_id``, ``duplicate_id``,
    ``unanswered``, ``cycle``, ``unmet_dependency``, ``unknown_tool``, ``malformed_arguments`` or a schema violation.
    Results can be flagged with ``orphan_result`` (left in their original turn) or ``duplicate_result``, and are
    matched to the first call with their id. Null text becomes an empty string, long text is not truncated, and null
    ids, turns and roles are treated as ordinary values. Duplicate turns are preserved, and ties are broken by
    message. Extra columns are ignored, and empty input produces empty output.
    """
    optional_columns = {"tool_calls": TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
    turns = turns.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in optional_columns.items()
            if name not in turns.columns
        }
    )
    turns = turns.select(
        "conv_id",
        "turn",
        "role",
        null_to_empty("text").alias("content"),
        *optional_columns,
    )
    calls = _order_calls(turns)
    results = turns.where("role = 'tool'").selectExpr(
        "struct(conv_id, tool_call_id AS id) AS link", "turn", "content"
    )
    with staged(calls.drop("arguments", "value"), "tool-calls") as call_metadata:
        call_index = materialise(
            _build_call_index(call_metadata, results), "tool-links"
        ).hint("shuffle_hash")
        reference_errors = materialise(
            _find_reference_errors(call_metadata, call_index), "tool-faults"
        )

    text_turns = turns.where(
        "NOT role <=> 'tool' AND (content != '' OR nvl(size(tool_calls), 0) < 1)"
    )
    text_messages = _select_message_columns(
        text_turns,
        F.col("turn"),
        F.lit(0),
        F.lit(None),
        _to_json("content", "role"),
        _build_problem_array({}),
    )
    return union_all(
        [
            text_messages,
            _format_call_messages(calls, reference_errors, tool_schemas),
            _format_result_messages(results, call_index),
        ]
    )


def build_transcripts(messages: DataFrame, messages_per_part: int = 4096) -> DataFrame:
    """Group formatted messages into training examples: conv_id, part, transcript (``{"messages": [...]}``), n_problems.

    Conversations are split into parts of at most ``messages_per_part`` messages to bound the row size.
    """
    conversations = OrderedGroups.of(
        materialise(messages, "messages"), ["conv_id"], MESSAGE_SORT_COLUMNS
    )
    numbered = conversations.with_running_sum("number", "1").rows
    parts = numbered.groupBy(
        "conv_id", F.expr(f"(number - 1) div {messages_per_part} AS part")
    )
    messages_json = F.array_join(
        F.sort_array(F.collect_list(F.struct(*MESSAGE_SORT_COLUMNS)))["message"], ","
    )
    return parts.agg(
        F.concat(F.lit('{"messages":['), messages_json, F.lit("]}")).alias(
            "transcript"
        ),
        F.sum(F.size("problems")).alias("n_problems"),
    )


def _order_calls(turns: DataFrame) -> DataFrame:
    """Return one row per call with its parsed arguments, cross-turn dependencies (``needs``) and step numbers."""

    def parse_call(call: Column) -> Column:
        def build_call_struct(parsed_arguments: Column) -> Column:
            dependencies = F.array_distinct(
                F.regexp_extract_all(
                    null_to_empty(F.to_json(parsed_arguments)),
                    F.lit(RESULT_REFERENCE_PATTERN),
                )
            )
            input_fields = (
                call[name].alias(name) for name in ("id", "name", "arguments")
            )
            return F.struct(
                *input_fields,
                parsed_arguments.alias("value"),
                dependencies.alias("needs"),
            )

        return let(F.try_parse_json(call["arguments"]), build_call_struct)

    def order_by_dependencies(calls: Column) -> Column:
        return let(
            _compute_topological_levels(calls),
            lambda levels: _assign_steps(calls, levels),
        )

    ordered_calls = let(F.transform("tool_calls", parse_call), order_by_dependencies)
    return turns.select("conv_id", "turn", F.inline(ordered_calls))


def _compute_topological_levels(calls: Column) -> Column:
    """Compute each call's level within a turn using Kahn's algorithm; null if it is in or depends on a cycle."""

    def advance_level(levels: Column, current_level: Column) -> Column:
        def assign_ready_calls(pending: Column) -> Column:
            ready_levels = F.transform(
                calls["needs"],
                lambda dependencies: F.when(
                    ~F.arrays_overlap(dependencies, pending), current_level
                ),
            )
            return F.zip_with(
                levels, ready_levels, lambda existing, new: F.coalesce(existing, new)
            )

        pending_ids = F.array_compact(
            F.zip_with(
                levels, calls, lambda level, call: F.when(level.isNull(), call["id"])
            )
        )
        made_progress = (current_level == 0) | F.array_contains(
            levels, current_level - 1
        )
        return F.when(made_progress, let(pending_ids, assign_ready_calls)).otherwise(
            levels
        )

    iterations = F.transform(calls, lambda _, index: index)
    return F.aggregate(
        iterations,
        F.array_repeat(F.lit(None).cast("int"), F.size(calls)),
        advance_level,
    )


def _assign_steps(calls: Column, levels: Column) -> Column:
    """Assign two ranges of steps per level: one for its calls in input order, and one for their results."""
    call_count = F.size(calls).cast("bigint")

    def add_step_fields(call: Column, index: Column) -> Column:
        step = 1 + 2 * call_count * F.coalesce(levels[index], call_count) + index
        call_with_steps = call.withField("step", step).withField(
            "result_step", step + call_count
        )
        cross_turn_dependencies = F.array_except(call["needs"], calls["id"])
        return call_with_steps.withField("in_cycle", levels[index].isNull()).withField(
            "needs", cross_turn_dependencies
        )

    return F.transform(calls, add_step_fields)


def _build_call_index(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first ``call``, ``n_calls`` and ``n_results`` (null if none) per conversation and call id."""
    calls_by_id = calls.where("id IS NOT NULL").groupBy(F.expr(CALL_JOIN_KEY))
    first_calls = calls_by_id.agg(
        F.expr("min(struct(turn, result_step, name)) AS call"),
        F.expr("count(*) AS n_calls"),
    )
    result_counts = (
        results.where("link.id IS NOT NULL")
        .groupBy("link")
        .agg(F.expr("count(*) AS n_results"))
    )
    return first_calls.join(result_counts.hint("shuffle_hash"), "link", "left")


def _find_reference_errors(calls: DataFrame, call_index: DataFrame) -> DataFrame:
    """Find calls with a duplicate id, no result, or a dependency on a call that was not made in an earlier turn."""
    invalid_ids = call_index.where("n_calls > 1 OR n_results IS NULL")
    id_errors = join_lookup(
        calls.selectExpr(CALLER_KEY, CALL_JOIN_KEY), invalid_ids, "link"
    ).selectExpr(
        "caller", "n_calls > 1 AS is_duplicate", "n_results IS NULL AS is_unanswered"
    )
    dependencies = calls.selectExpr(
        CALLER_KEY,
        "explode(transform(needs, need -> struct(conv_id, need AS id))) AS link",
    )
    unmet_dependencies = join_lookup(dependencies, call_index, "link", "left").where(
        "NOT nvl(call.turn < caller.turn, false)"
    )
    errors = union_all(
        [id_errors, unmet_dependencies.selectExpr("caller", "true AS is_unmet")],
        fill_missing=True,
    )
    return errors.groupBy("caller").agg(
        *(F.bool_or(flag).alias(flag) for flag in errors.columns[1:])
    )


def _format_call_messages(
    calls: DataFrame, reference_errors: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    parsed_arguments = F.col("value")
    tool_name = F.col("name")
    violations = F.when(
        parsed_arguments.isNull(), F.array(F.lit("malformed_arguments"))
    )
    for tool, schema in tool_schemas.items():
        violations = violations.when(
            tool_name == tool,
            find_violations(parsed_arguments, inline_refs(schema), F.lit("$")),
        )
    arguments = F.coalesce(parsed_arguments, F.col("arguments").cast("variant")).alias(
        "arguments"
    )
    message = _to_json(
        F.lit("assistant").alias("role"),
        F.array(F.struct(arguments, "id", "name")).alias("tool_calls"),
    )
    validated = calls.withColumns(
        {
            "message": message,
            "invalid": violations.otherwise(F.array(F.lit("unknown_tool"))),
        }
    )

    joined = join_lookup(
        validated.selectExpr("*", CALLER_KEY), reference_errors, "caller", "left"
    )
    conditions = {
        "missing_id": "id IS NULL",
        "duplicate_id": "is_duplicate",
        "unanswered": "id IS NULL OR is_unanswered",
        "cycle": "in_cycle",
        "unmet_dependency": "is_unmet",
    }
    problems = F.concat(_build_problem_array(conditions), "invalid")
    return _select_message_columns(
        joined, F.col("turn"), F.col("step"), F.col("id"), F.col("message"), problems
    )


def _format_result_messages(results: DataFrame, call_index: DataFrame) -> DataFrame:
    canonical_json = F.when(
        F.col("content").rlike(r"^\s*[\[{]"), F.to_json(F.try_parse_json("content"))
    )
    message = _to_json(
        F.coalesce(canonical_json, "content").alias("content"),
        "call.name",
        "role",
        "tool_call_id",
    )
    problems = _build_problem_array(
        {"orphan_result": "call IS NULL", "duplicate_result": "n_results > 1"}
    )
    turn = F.expr("IF(call IS NULL, turn, call.turn)")
    step = F.expr("nvl(call.result_step, 0)")
    joined = join_lookup(results, call_index, "link", "left")
    joined = joined.selectExpr(
        "*", "link.conv_id", "'tool' AS role", "link.id AS tool_call_id"
    )
    return _select_message_columns(
        joined, turn, step, F.col("tool_call_id"), message, problems
    )


def _select_message_columns(
    df: DataFrame,
    turn: Column,
    step: Column,
    call_id: Column,
    message: Column,
    problems: Column,
) -> DataFrame:
    projected = df.select(
        "conv_id", turn, step.cast("bigint"), call_id.cast("string"), message, problems
    )
    return projected.toDF("conv_id", "turn", "step", "call_id", "message", "problems")


def _to_json(*sorted_fields: Column | str) -> Column:
    return F.to_json(F.struct(*sorted_fields), {"ignoreNullFields": "false"})


def _build_problem_array(conditions: Mapping[str, str]) -> Column:
    problems = F.array(
        *(F.when(F.expr(condition), name) for name, condition in conditions.items())
    )
    return F.array_compact(problems.cast("array<string>"))
