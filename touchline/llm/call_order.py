"""Topologically sort tool calls while preserving transcript order as far as possible.

A call's *slot* is its sort key: the latest position (``place``) among the call and its transitive dependencies,
followed by its dependency depth from the call at that position. Sorting by slot puts every call after its dependencies
and leaves all other calls in place.

A forward dependency (on a later call) groups the turns it spans into an *episode*. Calls never move out of their
episode, so episodes can be sorted independently, regardless of conversation or dependency chain length. Every cycle is
contained in one episode, but it can block calls in any later one, so blocked calls are found using the full graph.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.operators.joins import lookup
from touchline.operators.ranking import with_running_max
from touchline.workspace import discard, stage

CALL_KEY = ["conv", "call_id"]

_CALLS_SCHEMA = pa.schema({"conv": pa.string(), "call_id": pa.string()})
_SLOTS_SCHEMA = pa.schema(
    {"conv": pa.string(), "call_id": pa.string(), "slot": pa.list_(pa.int64())}
)


def default_slot(position_col: str) -> Column:
    """Return the slot of an item with no dependencies. A position is an array whose first element is the turn."""
    return F.array_append(position_col, F.lit(0).cast("long"))


def turn_block_id(position_col: str, block_turns: int) -> Column:
    """Return the id of the block of turns that contains a position or slot."""
    return F.floor(F.col(position_col)[0] / block_turns)


def compute_delayed_slots(edges_df: DataFrame, block_turns: int) -> DataFrame:
    """Compute the ``slot`` of each call that may have to move, from (conv, call_id, place, needs, needs_place) edges.

    The slot is null for calls that are in a cycle or transitively depend on one. Episodes are sorted with Kahn's
    algorithm in blocks of ``block_turns`` turns. Resolved slots propagate between blocks on each iteration, so no task
    has to hold an entire long episode.
    """
    slots_df, blocked_df = _toposort_episodes(edges_df, block_turns)
    if not blocked_df.isEmpty():
        blocked_df = _find_blocked_calls(edges_df, blocked_df, block_turns)
        slots_df = slots_df.join(blocked_df, CALL_KEY, "left_anti")
    return slots_df.unionByName(blocked_df, allowMissingColumns=True)


def _toposort_episodes(
    edges_df: DataFrame, block_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the slots resolved within each episode, and the calls blocked by a cycle in their own episode."""
    episode_edges_df = stage(_filter_intra_episode_edges(edges_df))
    unresolved_df = episode_edges_df.select(
        "conv", F.col("call_id").alias("needs"), F.lit(True).alias("unsettled")
    ).distinct()
    known_slot = F.when(F.isnull("unsettled"), default_slot("needs_place"))
    pending_df = lookup(
        episode_edges_df, unresolved_df, ["conv", "needs"], "left"
    ).select(
        *CALL_KEY,
        turn_block_id("place", block_turns).alias("block"),
        "place",
        "needs",
        known_slot.alias("needs_slot"),
    )
    pending_df, resolved_dfs = stage(pending_df), []
    while True:
        partitioned_df = pending_df.repartition("conv", "block").sortWithinPartitions(
            "conv", "block"
        )
        resolved_df = stage(
            partitioned_df.mapInArrow(
                _resolve_slot_batches, from_arrow_schema(_SLOTS_SCHEMA)
            )
        )
        resolved_dfs.append(resolved_df)
        remaining_df = pending_df.drop("news").join(resolved_df, CALL_KEY, "left_anti")
        joined_df = remaining_df.join(
            resolved_df.toDF("conv", "needs", "news"), ["conv", "needs"], "left"
        )
        previous_df = pending_df
        pending_df = stage(
            joined_df.withColumn("needs_slot", F.coalesce("needs_slot", "news"))
        )
        discard(previous_df)
        if pending_df.where(F.isnotnull("news")).count() == 0:
            return reduce(DataFrame.unionByName, resolved_dfs), stage(
                pending_df.select(*CALL_KEY).distinct()
            )


def _filter_intra_episode_edges(edges_df: DataFrame) -> DataFrame:
    """Keep edges contained in a single episode, for conversations that have a forward dependency."""
    out_of_order_df = edges_df.where("needs_place >= place").select("conv").distinct()
    turn_cols = {"turn": F.col("place")[0], "reach": F.col("needs_place")[0]}
    edges_df = lookup(edges_df, out_of_order_df, ["conv"], "left_semi").withColumns(
        turn_cols
    )
    # Emit two rows per turn so that the running max on the first covers only the preceding turns.
    turns_df = edges_df.groupBy("conv", "turn").agg(F.max("reach").alias("reach"))
    turns_df = turns_df.select(
        "conv",
        "turn",
        F.posexplode(F.array(F.lit(None), "reach")).alias("mark", "reach"),
    )
    prior_max_df = with_running_max(
        turns_df, ["conv"], ["turn", "mark"], "reach"
    ).where("mark = 0")
    episode_start = F.when(
        F.isnull("reach") | (F.col("reach") < F.col("turn")), F.col("turn")
    )
    episodes_df = with_running_max(
        prior_max_df.select("conv", "turn", episode_start.alias("start")),
        ["conv"],
        ["turn"],
        "start",
    )
    return edges_df.join(episodes_df, ["conv", "turn"]).where("reach >= start")


def _find_blocked_calls(
    edges_df: DataFrame, blocked_df: DataFrame, block_turns: int
) -> DataFrame:
    """Return all transitive dependents of ``blocked_df``, including its own calls, since each depends on another.

    Each iteration follows all edges within blocks and one hop across blocks, until no new calls are found. Pointer
    doubling along each call's latest dependency makes the number of iterations logarithmic in the length of a chain.
    """
    block_id = turn_block_id("place", block_turns)

    def get_edges(conversations_df: DataFrame) -> DataFrame:
        return lookup(edges_df, conversations_df, ["conv"], "left_semi").withColumn(
            "block", block_id
        )

    cyclic_convs_df = blocked_df.select("conv").distinct()
    frontiers = [_find_dependents(get_edges(cyclic_convs_df), blocked_df)]
    cross_block_convs_df = (
        edges_df.where(block_id != turn_block_id("needs_place", block_turns))
        .select("conv")
        .distinct()
    )
    pending_df = stage(
        get_edges(cross_block_convs_df.join(cyclic_convs_df, "conv")).join(
            frontiers[0], CALL_KEY, "left_anti"
        )
    )
    pointers_df = pending_df.groupBy(*CALL_KEY, "block").agg(
        F.max_by("needs", "needs_place").alias("needs")
    )
    while pending_df.join(
        frontiers[-1].toDF("conv", "needs"), ["conv", "needs"], "left_semi"
    ).count():
        frontiers.append(
            _find_dependents(
                pending_df.select(*pointers_df.columns).union(pointers_df),
                frontiers[-1],
            )
        )
        previous_dfs = pending_df, pointers_df
        pending_df = stage(pending_df.join(frontiers[-1], CALL_KEY, "left_anti"))
        pointers_df = stage(
            _double_pointers(pointers_df.join(frontiers[-1], CALL_KEY, "left_anti"))
        )
        discard(*previous_dfs)
    return reduce(DataFrame.unionByName, frontiers)


def _find_dependents(edges_df: DataFrame, blocked_df: DataFrame) -> DataFrame:
    """Return the calls that depend on a blocked call, either directly or through calls in their own block."""
    flags_df = blocked_df.toDF("conv", "needs").withColumn("needs_stuck", F.lit(True))
    flagged_edges_df = edges_df.select(*CALL_KEY, "block", "needs").join(
        flags_df, ["conv", "needs"], "left"
    )
    partitioned_df = flagged_edges_df.repartition("conv", "block").sortWithinPartitions(
        "conv", "block"
    )
    return stage(
        partitioned_df.mapInArrow(
            _propagate_blocked_batches, from_arrow_schema(_CALLS_SCHEMA)
        )
    )


def _double_pointers(pointers_df: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, replacing each pointer with its target's pointer if there is one."""
    next_hop_df = pointers_df.select(*CALL_KEY, "needs").toDF("conv", "needs", "onward")
    joined_df = pointers_df.join(next_hop_df, ["conv", "needs"], "left")
    return joined_df.select(
        *CALL_KEY, "block", F.coalesce("onward", "needs").alias("needs")
    )


def _propagate_blocked_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocked = (
        {"conv": conv, "call_id": call}
        for (conv, _), block in _blocks(batches)
        for call in _propagate_blocked(block)
    )
    for rows in batched(blocked, 10_000):
        yield pa.RecordBatch.from_pylist(list(rows), _CALLS_SCHEMA)


def _propagate_blocked(edges: Iterable[dict]) -> set[str]:
    """Return the calls that transitively depend on a blocked call through the given edges."""
    blocked = set()
    queue = []
    dependents = defaultdict(list)
    for edge in edges:
        (queue if edge["needs_stuck"] else dependents[edge["needs"]]).append(
            edge["call_id"]
        )
    for call in queue:
        blocked.add(call)
        queue.extend(dependents.pop(call, ()))
    return blocked


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[dict]]]:
    edges = (edge for batch in batches for edge in batch.to_pylist())
    return groupby(edges, key=lambda edge: (edge["conv"], edge["block"]))


def _resolve_slot_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    resolved = (
        {"conv": conv, "call_id": call, "slot": slot}
        for (conv, _), block in _blocks(batches)
        for call, slot in _resolve_slots(block)
    )
    for rows in batched(resolved, 10_000):
        yield pa.RecordBatch.from_pylist(list(rows), _SLOTS_SCHEMA)


def _resolve_slots(edges: Iterable[dict]) -> Iterator[tuple[str, list[int]]]:
    """Yield the slot of each call whose dependencies are all resolved or can be resolved from the given edges."""
    slots = {}
    in_degree = Counter()
    dependents = defaultdict(list)

    def schedule_after(call: str, slot: list[int]) -> None:
        slots[call] = max(slots[call], [*slot[:-1], slot[-1] + 1])

    for edge in edges:
        slots.setdefault(edge["call_id"], [*edge["place"], 0])
        if edge["needs_slot"]:
            schedule_after(edge["call_id"], edge["needs_slot"])
        else:
            in_degree[edge["call_id"]] += 1
            dependents[edge["needs"]].append(edge["call_id"])
    ready = [call for call in slots if not in_degree[call]]
    for call in ready:
        yield call, slots[call]
        for dependent in dependents[call]:
            schedule_after(dependent, slots[call])
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                ready.append(dependent)
