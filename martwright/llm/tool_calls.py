"""Format chat transcripts as canonical JSON, with every tool call followed by its result.

Agent logs consist of three tables:

- ``messages``: ``conv_id``, ``turn``, ``role``, ``text``
- ``calls``: ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` as JSON text, and the ids it ``depends_on``
- ``results``: ``conv_id``, ``call_id``, ``content``

Within a turn, calls come before the message, in topological order. Canonical JSON has sorted keys at every depth, no
whitespace, and no field for a null column, so equal conversations are byte-identical. Invalid rows are kept, with
their validation errors listed in ``problems``.

Calls are linked and ordered using only their ids. A single shuffle by conversation then covers deduplication,
numbering and packing. The few conversations that are too long for one task use a range-partitioned sort instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    isnull,
    lag,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from martwright.frames import union_all
from martwright.llm.corpus import MAX_BROADCAST_ROWS
from martwright.llm.json_schema import violations
from martwright.operators.lookups import lookup, with_match, without_match
from martwright.operators.numbering import add_row_number_per_key
from martwright.operators.rules import is_satisfied
from martwright.scratch import materialize, materialize_with_metrics

ROLES = ("system", "user", "assistant")

# Maximum number of rows of one conversation to process in a single task. Affects performance only, not the result.
MAX_ENTRIES_PER_TASK = 10_000

_CALL_KEY = ["conv_id", "call_id"]
_FORMATTED_COLUMNS = ["conv_id", "position", "turn", "call_id", "message", "problems"]

ToolSchemas = Mapping[str, Mapping]


def format_messages(
    messages: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tools: ToolSchemas,
    max_gathered: int = MAX_ENTRIES_PER_TASK,
) -> DataFrame:
    """Return one row per message, call and result: ``conv_id``, 1-based ``position``, ``turn``, ``message``, ``problems``.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. Rows with the same JSON and sort key are
    deduplicated, and extra columns are ignored. Ids are compared null-safely. Rows with a null turn and orphan results
    sort last. Calls at the same dependency depth are ordered by id, and those in or downstream of a cycle follow the
    other calls of their turn. Remaining ties are broken by the JSON. Null text and null arguments are treated as
    empty. Long texts are not truncated, and empty inputs produce no rows.
    """
    return union_all(_format_by_length(messages, calls, results, tools, max_gathered))


def format_transcripts(
    messages: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tools: ToolSchemas,
    max_messages: int = 256,
    max_gathered: int = MAX_ENTRIES_PER_TASK,
) -> DataFrame:
    """Return the result of ``format_messages`` followed by ``pack_transcripts``, without a shuffle in between."""
    formatted_dfs = _format_by_length(messages, calls, results, tools, max_gathered)
    return union_all(pack_transcripts(df, max_messages) for df in formatted_dfs)


def pack_transcripts(formatted: DataFrame, max_messages: int = 256) -> DataFrame:
    """Aggregate each conversation's messages into ``transcript`` JSON objects, in parts of at most ``max_messages``."""
    parts = formatted.groupBy(
        "conv_id", expr(f"(position - 1) DIV {max_messages}").alias("part")
    )
    messages_json = array_join(
        sort_array(collect_list(struct("position", "message")))["message"], ","
    )
    return parts.agg(
        count("*").alias("n_messages"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit('{"messages":['), messages_json, lit("]}")).alias("transcript"),
    )


def _format_by_length(
    messages: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tools: ToolSchemas,
    max_gathered: int,
) -> list[DataFrame]:
    """Return one formatted DataFrame for the conversations that fit in a task, and a second for longer ones, if any."""
    calls = calls.select(*_CALL_KEY, "turn", "tool", "arguments", "depends_on")
    results = results.select(*_CALL_KEY, coalesce("content", lit("")).alias("content"))
    links = materialize(_link_calls_to_results(calls, results))
    entries = union_all(
        [
            _format_messages(messages),
            _format_tool_calls(calls, links, tools),
            _format_tool_results(results, links),
        ]
    )

    conv_sizes = (
        union_all(df.select("conv_id") for df in (messages, calls, results))
        .groupBy("conv_id")
        .count()
    )
    long_conv_ids, metrics = materialize_with_metrics(
        conv_sizes.filter(col("count") > max_gathered).drop("count"), ids=count("*")
    )
    if not metrics["ids"]:
        return [_number_short_conversations(entries)]
    if metrics["ids"] <= MAX_BROADCAST_ROWS:
        long_conv_ids = broadcast(long_conv_ids)
    return [
        _number_short_conversations(without_match(entries, long_conv_ids, ["conv_id"])),
        _number_long_conversations(with_match(entries, long_conv_ids, ["conv_id"])),
    ]


def _number_short_conversations(entries: DataFrame) -> DataFrame:
    """Deduplicate and number the entries of each conversation. Duplicates sort adjacently, so one sort does both."""
    window = Window.partitionBy("conv_id").orderBy(*_entry_order())
    entry = struct(*entries.columns)
    deduplicated = entries.withColumn(
        "is_repeat", lag(entry).over(window).eqNullSafe(entry)
    ).filter("NOT is_repeat")
    return deduplicated.withColumn(
        "position", row_number().over(window).cast("bigint")
    ).select(*_FORMATTED_COLUMNS)


def _number_long_conversations(entries: DataFrame) -> DataFrame:
    deduplicated = materialize(entries.distinct())
    return add_row_number_per_key(
        deduplicated, ["conv_id"], _entry_order(), "position", "size"
    ).select(*_FORMATTED_COLUMNS)


def _entry_order() -> list[Column | str]:
    sort_keys = (
        asc_nulls_last("turn"),
        "is_message",
        asc_nulls_last("depth"),
        "call_id",
        "is_result",
    )
    return [*sort_keys, "message", "problems"]


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call id with its turn, dependency depth, and flags for conflicts and unmet dependencies.

    Both sides of the hash join are unique on the join key, so a frequently repeated id cannot cause skew.
    """
    calls_differ = _has_conflicting_values(
        "turn", "tool", "arguments", "depends_on"
    ).alias("calls_differ")
    call_summary = materialize(
        calls.groupBy(*_CALL_KEY).agg(F.min("turn").alias("call_turn"), calls_differ)
    )
    result_summary = (
        results.groupBy(*_CALL_KEY)
        .agg(_has_conflicting_values("content").alias("results_differ"))
        .hint("shuffle_hash")
    )

    dependencies = calls.select(
        *_CALL_KEY, "turn", explode(array_compact("depends_on")).alias("needed")
    )
    edges = materialize(
        lookup(
            dependencies,
            call_summary,
            {"conv_id": "conv_id", "needed": "call_id"},
            "is_made",
        )
    )
    unmet = (
        edges.filter("NOT is_made OR call_turn > turn").select(*_CALL_KEY).distinct()
    )
    depths = _compute_dependency_depths(
        edges.filter("is_made AND call_turn <=> turn").select(*_CALL_KEY, "needed")
    )

    linked = lookup(
        lookup(
            lookup(call_summary, result_summary, _CALL_KEY),
            unmet,
            _CALL_KEY,
            "is_unmet",
        ),
        depths,
        _CALL_KEY,
        "has_waited",
    )
    return linked.withColumn(
        "depth", when(col("has_waited"), col("depth")).otherwise(0)
    )


def _has_conflicting_values(*columns: str) -> Column:
    """Return whether the rows of a group differ in ``columns``, comparing 64-bit hashes to avoid shuffling text."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return F.min(row_hash) != F.max(row_hash)


def _compute_dependency_depths(edges: DataFrame) -> DataFrame:
    """Return the longest dependency chain length for each call with dependencies, or null if the chain reaches a cycle.

    Runs Kahn's algorithm on all turns at once: each iteration removes the calls whose dependencies are all resolved.
    The number of iterations is set by the longest chain within a turn.
    """
    levels, previous_count = [], None
    while True:
        edges, metrics = materialize_with_metrics(edges, edges=count("*"))
        levels.append(edges.select(*_CALL_KEY, lit(len(levels) + 1).alias("depth")))
        if metrics["edges"] in (0, previous_count):
            break
        previous_count = metrics["edges"]
        edges = with_match(
            edges,
            edges.select(*_CALL_KEY).distinct(),
            {"conv_id": "conv_id", "needed": "call_id"},
        )
    return (
        union_all(levels)
        .groupBy(*_CALL_KEY)
        .agg(nullif(F.max("depth"), lit(len(levels))).alias("depth"))
    )


def _format_messages(messages: DataFrame) -> DataFrame:
    normalized = messages.select(
        "conv_id", "turn", "role", coalesce("text", lit("")).alias("text")
    )
    problems = _failed_check_names(
        missing_turn=col("turn").isNull(),
        unknown_role=~is_satisfied(col("role").isin(*ROLES)),
    )
    return _build_entries(
        normalized,
        _to_canonical_json(content=col("text"), role=col("role")),
        problems,
        is_message=True,
    )


def _format_tool_calls(
    calls: DataFrame, links: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    parsed = lookup(calls, links, _CALL_KEY).withColumn(
        "value", try_parse_json(coalesce("arguments", lit("{}")))
    )
    parsed_args, tool = col("value"), col("tool")
    schema_violations = [
        when(tool == name, violations(parsed_args, schema))
        for name, schema in tools.items()
    ]
    problems = _failed_check_names(
        missing_turn=col("turn").isNull(),
        missing_call_id=col("call_id").isNull(),
        repeated_call_id=col("calls_differ"),
        missing_result=col("results_differ").isNull(),
        unmet_dependency=col("is_unmet"),
        dependency_cycle=col("depth").isNull(),
        unknown_tool=tool.isNull() | ~tool.isin(list(tools)),
        malformed_arguments=parsed_args.isNull(),
    )
    call = _sorted_struct(
        id=col("call_id"),
        name=tool,
        arguments=parsed_args,
        raw_arguments=when(parsed_args.isNull(), col("arguments")),
    )
    message = _to_canonical_json(role=lit("assistant"), tool_calls=array(call))
    return _build_entries(
        parsed,
        message,
        concat(problems, coalesce(*schema_violations, _failed_check_names())),
        "depth",
        "call_id",
    )


def _format_tool_results(results: DataFrame, links: DataFrame) -> DataFrame:
    linked = lookup(results, links, _CALL_KEY).withColumnRenamed("call_turn", "turn")
    problems = _failed_check_names(
        orphan_result=col("calls_differ").isNull(),
        conflicting_results=col("results_differ"),
    )
    message = _to_canonical_json(
        role=lit("tool"), tool_call_id=col("call_id"), content=col("content")
    )
    return _build_entries(linked, message, problems, "depth", "call_id", is_result=True)


def _build_entries(
    df: DataFrame,
    message: Column,
    problems: Column,
    *order_cols: str,
    is_message: bool = False,
    is_result: bool = False,
) -> DataFrame:
    type_flags = lit(is_message).alias("is_message"), lit(is_result).alias("is_result")
    return df.select(
        "conv_id",
        "turn",
        *order_cols,
        *type_flags,
        message.alias("message"),
        problems.alias("problems"),
    )


def _failed_check_names(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items())).cast(
            "array<string>"
        )
    )


def _sorted_struct(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def _to_canonical_json(**fields: Column) -> Column:
    """Serialize ``fields`` as canonical JSON. Variants store object keys sorted, so nested arguments are canonical too."""
    return to_json(_sorted_struct(**fields), {"ignoreNullFields": "true"})
