"""Format tool-use chats: link calls to results, order them by dependency, validate them and render them as JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may contain ``tool_calls``, an array of (id, name,
arguments, depends_on), or be the result of the call referenced by its ``tool_call_id``. Ids are scoped to a
conversation. The output has one row per entry rather than per conversation, so conversation length is unbounded.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import json_values
from touchline.llm.call_order import (
    CALL_KEY,
    turn_block_id,
    compute_delayed_slots,
    default_slot,
)
from touchline.llm.columns import null_safe_key
from touchline.llm.working_tables import compact_scratch
from touchline.operators.ranking import with_rank
from touchline.session import get_shuffle_partitions
from touchline.workspace import stage

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TURNS_PER_BLOCK = 1024
# A block of turns with at most this many entries is too small to be worth splitting.
BLOCK_ENTRIES = 2**16

_RENDERED_TYPE = pa.struct({"json": pa.string(), "problems": pa.list_(pa.string())})


class _TranscriptEntry(NamedTuple):
    """The fields of a message, call or result that are rendered as JSON."""

    kind: str
    role: str | None
    text: str | None
    call_id: str | None
    name: str | None
    arguments: str | None
    depends_on: Iterable[str | None] | None


def link_tool_calls(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Return one (conv_id, step, turn, kind, call_id, problems, json) row per message, call and result.

    ``step`` counts from 1 in transcript order, except that a call is placed after its dependencies and a result
    directly after its call. Null turns sort first, ties are broken by a content hash, and rows with a null ``conv_id``
    form one conversation. A message that contains only calls has no entry of its own. Null, empty and very long texts
    are written unchanged, other columns are ignored, and empty input produces empty output.

    Invalid entries are kept and flagged in ``problems``: ``duplicate_id`` for all but the first call or result with an
    id (including duplicate rows), ``missing_result``, ``orphan_result``, ``unknown_dependency``, ``cyclic_dependency``
    for calls blocked by a cycle (these are not reordered), ``unknown_tool``, ``malformed_arguments``, and every
    violation of the tool's JSON Schema in ``tools``.
    """
    for schema in tools.values():
        json_values.require_supported(schema)
    with compact_scratch(messages.sparkSession) as materialise:
        entries = materialise(_explode_entries(messages))
        links = materialise(_links(entries, block_turns))

    has_id = F.isnotnull("call_id")
    linked = (
        entries.filter(has_id)
        .join(links, CALL_KEY)
        .unionByName(entries.filter(~has_id), allowMissingColumns=True)
    )
    is_call = F.col("kind") == "call"
    is_result = F.col("kind") == "result"
    position = F.col("place")
    is_first = position.eqNullSafe(F.col("call_place")) | position.eqNullSafe(
        F.col("result_place")
    )
    checks = {
        "duplicate_id": has_id & ~is_first,
        "missing_result": is_call & F.isnull("result_place"),
        "orphan_result": is_result & F.isnull("call_place"),
        "unknown_dependency": is_call & is_first & F.col("needs_unknown"),
        "cyclic_dependency": is_call & is_first & F.col("is_stuck"),
    }
    call_sort_key = F.concat(
        F.coalesce("slot", default_slot("call_place")),
        "call_place",
        F.array(is_result.cast("long")),
    )
    ordered = linked.withColumns(
        {
            "order": F.coalesce(F.when(is_first, call_sort_key), default_slot("place")),
            "problems": F.array_compact(
                F.array(
                    *[F.when(condition, name) for name, condition in checks.items()]
                )
            ),
        }
    )
    numbered = _with_step(
        ordered, block_turns, _find_skewed_conversations(entries, block_turns)
    )
    rendered = numbered.withColumn("rendered", _render_column(tools))
    all_problems = F.concat("problems", "rendered.problems").alias("problems")
    return rendered.select(
        "conv_id", "step", "turn", "kind", "call_id", all_problems, "rendered.json"
    )


def _explode_entries(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per text and per call, each with a unique position in ``place``."""
    rows = messages.select(
        "conv_id", "turn", "role", "text", "tool_call_id", "tool_calls"
    )
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**62)))
    rows = rows.withColumn(
        "row", F.array(turn, F.xxhash64(*rows.columns), F.monotonically_increasing_id())
    )

    def make_entry(kind: Column, **fields: Column) -> Column:
        types = dict.fromkeys(("call_id", "text", "name", "arguments"), "string") | {
            "depends_on": "array<string>"
        }
        return F.struct(
            kind.alias("kind"),
            *[fields.get(n, F.lit(None)).cast(t).alias(n) for n, t in types.items()]
        )

    def call_to_entry(call: Column) -> Column:
        return make_entry(
            F.lit("call"),
            call_id=call["id"],
            **{n: call[n] for n in ("name", "arguments", "depends_on")}
        )

    is_result = F.isnotnull("tool_call_id")
    text_entry = make_entry(
        F.when(is_result, "result").otherwise("message"),
        call_id=F.col("tool_call_id"),
        text=F.col("text"),
    )
    calls = F.transform(F.array_compact("tool_calls"), call_to_entry)
    has_only_calls = (
        (F.size(calls) > 0) & ~is_result & (F.coalesce("text", F.lit("")) == "")
    )
    entries = F.when(has_only_calls, calls).otherwise(
        F.coalesce(F.array_prepend(calls, text_entry), F.array(text_entry))
    )
    exploded = rows.select(
        "conv_id", "turn", "role", "row", F.posexplode(entries).alias("index", "entry")
    )
    position = F.array_append("row", F.col("index").cast("long")).alias("place")
    return exploded.select(
        null_safe_key("conv_id").alias("conv"),
        "conv_id",
        "turn",
        "role",
        position,
        "entry.*",
    )


def _links(entries: DataFrame, block_turns: int) -> DataFrame:
    """For each call id, return the positions of its first call and first result, and the call's dependency status."""
    entries_with_id = entries.filter(F.isnotnull("call_id"))
    calls_by_id = entries_with_id.filter("kind = 'call'").groupBy(*CALL_KEY)
    calls = stage(
        calls_by_id.agg(
            F.min("place").alias("place"),
            F.min_by("depends_on", "place").alias("depends_on"),
        )
    )
    results = (
        entries_with_id.filter("kind = 'result'")
        .groupBy(*CALL_KEY)
        .agg(F.min("place").alias("result_place"))
    )

    dependencies = calls.select(
        *CALL_KEY,
        "place",
        F.explode(F.array_distinct(F.array_compact("depends_on"))).alias("needs")
    )
    edges = stage(
        dependencies.join(
            calls.drop("depends_on").toDF("conv", "needs", "needs_place"),
            ["conv", "needs"],
            "left",
        )
    )
    unresolved = (
        edges.filter(F.isnull("needs_place"))
        .select(*CALL_KEY, F.lit(True).alias("needs_unknown"))
        .distinct()
    )
    slots = compute_delayed_slots(
        edges.filter(F.isnotnull("needs_place")), block_turns
    ).withColumn("is_stuck", F.isnull("slot"))
    call_metadata = calls.select(*CALL_KEY, F.col("place").alias("call_place"))
    call_metadata = call_metadata.join(unresolved, CALL_KEY, "left").join(
        slots, CALL_KEY, "left"
    )
    # Both sides have one row per id, so the hash join cannot have a hot key.
    return call_metadata.join(results.hint("shuffle_hash"), CALL_KEY, "full")


def _find_skewed_conversations(entries: DataFrame, block_turns: int) -> list[str]:
    """Return conversations with a turn block larger than the average partition. There are fewer than partitions."""
    threshold = max(
        BLOCK_ENTRIES, entries.count() / get_shuffle_partitions(entries.sparkSession)
    )
    skewed_blocks = (
        entries.groupBy("conv", turn_block_id("place", block_turns))
        .count()
        .filter(F.col("count") > threshold)
    )
    return sorted({block.conv for block in skewed_blocks.collect()})


def _with_step(
    entries: DataFrame, block_turns: int, skewed_convs: list[str]
) -> DataFrame:
    """Number each conversation's entries by ``order``. Range-partition ``skewed_convs``, as turns do not split them."""
    if not skewed_convs:
        return _number_steps_by_block(entries, block_turns)
    is_skewed = F.col("conv").isin(skewed_convs)
    ranked = with_rank(entries.filter(is_skewed), ["conv"], ["order"], "step")
    return ranked.union(
        _number_steps_by_block(entries.filter(~is_skewed), block_turns).select(
            *ranked.columns
        )
    )


def _number_steps_by_block(entries: DataFrame, block_turns: int) -> DataFrame:
    """Compute ``step`` as the row number within each block of turns plus the entry count of earlier blocks."""
    with_block = entries.withColumn("block", turn_block_id("order", block_turns))
    offset = F.sum("count").over(Window.partitionBy("conv").orderBy("block")) - F.col(
        "count"
    )
    block_offsets = (
        with_block.groupBy("conv", "block")
        .count()
        .select("conv", "block", offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("conv", "block").orderBy("order")
    )
    return with_block.join(block_offsets, ["conv", "block"]).withColumn(
        "step", F.col("before") + row_number
    )


def _render_column(tools: Mapping[str, Mapping]) -> Column:
    @F.arrow_udf("json string, problems array<string>")
    def render(entries: pa.Array) -> pa.Array:
        fields = [field.to_numpy(zero_copy_only=False) for field in entries.flatten()]
        return pa.array(
            [_render_entry(entry, tools) for entry in map(_TranscriptEntry, *fields)],
            _RENDERED_TYPE,
        )

    string_cols = [
        F.make_valid_utf8(name).alias(name) for name in _TranscriptEntry._fields[:-1]
    ]
    return render(
        F.struct(
            *string_cols,
            F.transform("depends_on", lambda dependency: F.make_valid_utf8(dependency))
        )
    )


def _render_entry(
    entry: _TranscriptEntry, tools: Mapping[str, Mapping]
) -> tuple[str, list[str]]:
    record = {"type": entry.kind, "role": entry.role}
    problems = []
    if entry.kind != "message":
        record["id"] = entry.call_id
    if entry.kind != "call":
        record["content"] = entry.text
    else:
        dependencies = (
            set() if entry.depends_on is None else set(entry.depends_on) - {None}
        )
        record |= {"name": entry.name, "depends_on": sorted(dependencies)}
        if entry.name not in tools:
            problems.append("unknown_tool")
        try:
            record["arguments"] = json_values.parse(entry.arguments or "{}")
        except ValueError:
            record["raw_arguments"] = entry.arguments
            problems.append("malformed_arguments")
        else:
            problems += json_values.find_violations(
                record["arguments"], tools.get(entry.name, True)
            )
    return json_values.canonical(record), problems
