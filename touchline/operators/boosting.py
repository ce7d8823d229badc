"""Gradient-boosted regression trees with squared error, trained on histograms aggregated by Spark.

Produces the same trees as MLlib's ``GBTRegressor`` on the same bins. MLlib visits one object per row at every level
of every tree. Here the rows are cached as columnar blocks, one byte per feature, and a histogram is built only for the
smaller of two siblings: the other is derived by subtraction from the parent. Only the current level's histograms are
collected. Examples with identical bins and target, common for players who never play, are deduplicated per block.

A tree's histograms are a good predictor of the next tree's root split. The root pass therefore also aggregates each
side of a few speculative splits, which usually saves the pass for the second level. Splits are always chosen from
exact histograms over all rows.

Residuals are summed in fixed point, as integer multiples of a small unit. These sums are exact, so the trees do not
depend on row order or partitioning.
"""

import gc
import itertools
import math
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from touchline.operators.leaves import BinEdges, bin_numbers
from touchline.workspace import checkpoint

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows are distributed across tasks in small packs, which are then combined into blocks for processing.
_ROWS_PER_PACK = 2**11
_PACKS_PER_BLOCK = 2**6
# Up to this many tasks, collecting histograms is faster than a shuffle. Above it, they are reduced on the executors.
_TASKS_PER_SUM = 16
_TREES_PER_CHECKPOINT = 25
_SPECULATIVE_SPLITS = 3
_GC_FREEZE_THRESHOLD = 20_000

# Bin matrix (one row per feature), residuals, and occurrence counts of the duplicated examples, which come first.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Feature index and the highest bin that goes to the left child.
Split = tuple[int, int]
Splits = Mapping[int, Split]
# Maps a node id to its row counts and residual sums by feature and bin.
Histograms = dict[int, np.ndarray]


class TreeNode(NamedTuple):
    """A node's row count (``rows``), predicted ``value``, and optional ``split`` with its variance ``gain``."""

    rows: int
    value: float
    split: Split | None = None
    gain: float = 0.0


class Tree(NamedTuple):
    """A tree contributing ``weight`` times a leaf value. The root is node 1; node n has children 2n and 2n + 1."""

    weight: float
    nodes: dict[int, TreeNode]


def boost(
    examples: DataFrame,
    features: Sequence[str],
    target: str,
    *,
    bins: int,
    trees: int,
    max_depth: int,
    learning_rate: float,
    min_leaf_rows: int,
    tasks: int,
    cores: int,
    borders: BinEdges = (),
) -> list[Tree]:
    """Fit boosted trees to non-empty, null-free ``examples`` whose ``features`` are bin indices below ``bins``.

    If ``borders`` is given, the features are raw values instead and are binned on the fly.
    The first tree fits the target with weight 1. Later trees fit the negative gradient, which is twice the residual.
    The examples are stored in about ``tasks`` partitions, and each pass runs as one wave on at most ``cores`` cores.
    """
    kind = np.min_scalar_type(bins - 1)
    cores = min(tasks, cores)
    input_df = examples.select(
        *[F.col(name).cast("double") for name in (*features, target)]
    )
    pack_batches = partial(_pack_blocks, kind=kind, borders=borders)
    packs = input_df.mapInArrow(
        pack_batches, "bins binary, targets binary, size long, largest double"
    )
    packs = checkpoint(packs.repartition(tasks - tasks % cores))
    row_count, residual_bound = packs.agg(F.sum("size"), F.max("largest")).first()
    # Each block's sum must be exactly representable as a double, and the overall sum must fit in a long.
    precision_bits = min(
        53 - (_ROWS_PER_PACK * _PACKS_PER_BLOCK - 1).bit_length(),
        62 - row_count.bit_length(),
    )

    cached_rdds = [packs.coalesce(cores).rdd.mapPartitions(partial(_blocks, kind=kind))]
    ensemble = []
    speculative_splits = []
    try:
        for iteration in range(trees):
            blocks = cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if iteration and iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            weight, gradient_scale = (learning_rate, 2.0) if iteration else (1.0, 1.0)
            unit = math.ldexp(1, math.frexp(residual_bound)[1] - precision_bits)
            nodes, histograms = _grow(
                blocks,
                bins,
                unit,
                gradient_scale,
                max_depth,
                min_leaf_rows,
                speculative_splits,
            )
            ensemble.append(Tree(weight, nodes))
            speculative_splits = _likely_next_splits(
                ensemble[-1], histograms, unit, min_leaf_rows
            )

            steps = {
                node_id: weight * node.value
                for node_id, node in nodes.items()
                if not node.split
            }
            residual_bound += max(map(abs, steps.values()))
            if iteration:
                cached_rdds.pop(0).unpersist()
            cached_rdds.append(
                blocks.map(
                    partial(_update_residuals, splits=_get_splits(nodes), steps=steps)
                )
            )
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return ensemble


def _grow(
    blocks: RDD,
    bins: int,
    unit: float,
    gradient_scale: float,
    max_depth: int,
    min_leaf_rows: int,
    speculative_splits: Sequence[Split],
) -> tuple[dict[int, TreeNode], Histograms]:
    """Fit one tree to the scaled residuals. Runs one job per level, or one fewer if the root split was predicted."""
    root_hist, left_hists = _aggregate_by_split_side(
        blocks, speculative_splits, bins, unit
    )
    nodes, histograms, level = {}, {}, {1: root_hist}

    def make_leaf(row_count: int, residual_sum: int) -> TreeNode:
        return TreeNode(
            int(row_count), float(gradient_scale * unit * residual_sum / row_count)
        )

    while True:
        level, wanted = (
            level
            | {
                node_id ^ 1: histograms[node_id // 2] - hist
                for node_id, hist in level.items()
                if node_id > 1
            },
            [],
        )
        histograms |= level
        for node_id, hist in level.items():
            left, right, gains = _evaluate_splits(
                hist, gradient_scale * unit, min_leaf_rows
            )
            nodes[node_id], split = make_leaf(*left[:, 0, -1]), divmod(
                int(gains.argmax()), bins
            )
            if gains[split] > 0 and node_id.bit_length() <= max_depth:
                nodes[node_id] = nodes[node_id]._replace(
                    split=split, gain=float(gains[split])
                )
                nodes[2 * node_id], nodes[2 * node_id + 1] = make_leaf(
                    *left[:, *split]
                ), make_leaf(*right[:, *split])
                if node_id.bit_length() < max_depth:
                    wanted.append(
                        min(
                            2 * node_id,
                            2 * node_id + 1,
                            key=lambda child: nodes[child].rows,
                        )
                    )
        if not wanted:
            break
        is_precomputed = 1 in level and nodes[1].split in left_hists
        level = (
            {2: left_hists[nodes[1].split]}
            if is_precomputed
            else _summed(blocks, _get_splits(nodes), wanted, bins, unit)
        )
    return nodes, histograms


def _evaluate_splits(
    hist: np.ndarray, scale: float, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left sums, right sums and gain of every split of a node. Gains use residuals times ``scale``."""
    left = hist.cumsum(axis=2)
    right = left[:, :, -1:] - left
    row_count = left[0, 0, -1]
    mean_diff = scale * (
        left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    )
    gains = mean_diff**2 * (left[0] / row_count * (right[0] / row_count))
    gains[np.minimum(left[0], right[0]) < min_leaf_rows] = 0
    return left, right, gains


def _likely_next_splits(
    tree: Tree, histograms: Histograms, unit: float, min_leaf_rows: int
) -> list[Split]:
    """Estimate the next tree's best root splits, treating the deepest nodes with known histograms as leaves."""
    fitted = sum(
        tree.weight * tree.nodes[node_id].value * histograms[node_id][0]
        for node_id in sorted(histograms)
        if 2 * node_id not in histograms
    )
    *_, gains = _evaluate_splits(
        np.stack([histograms[1][0], unit * histograms[1][1] - fitted]),
        1.0,
        min_leaf_rows,
    )
    return [
        divmod(int(index), gains.shape[1])
        for index in np.argsort(-gains, axis=None)[:_SPECULATIVE_SPLITS]
    ]


def _aggregate_by_split_side(
    blocks: RDD, speculative_splits: Sequence[Split], bins: int, unit: float
) -> tuple[np.ndarray, dict[Split, np.ndarray]]:
    """Return the root histogram and each split's left histogram, from the leaves of a tree with one split per level."""
    first_leaf_id = 2 ** len(speculative_splits)
    splits = {
        node_id: speculative_splits[node_id.bit_length() - 1]
        for node_id in range(1, first_leaf_id)
    }
    leaf_hists = _summed(
        blocks, splits, range(first_leaf_id, 2 * first_leaf_id), bins, unit
    )
    left_hists = {
        split: sum(
            hist for node_id, hist in leaf_hists.items() if not node_id >> height & 1
        )
        for height, split in enumerate(reversed(speculative_splits))
    }
    return sum(leaf_hists.values()), left_hists


def _summed(
    blocks: RDD, splits: Splits, wanted: Sequence[int], bins: int, unit: float
) -> Histograms:
    """Aggregate row counts and residual sums by feature and bin for each node in ``wanted``."""
    partial_hists = blocks.mapPartitions(
        partial(_build_histograms, splits=splits, wanted=wanted, bins=bins, unit=unit)
    )
    if (tasks := blocks.getNumPartitions()) > _TASKS_PER_SUM:
        partial_hists = partial_hists.reduceByKey(
            add, min(len(wanted), tasks // _TASKS_PER_SUM)
        )
    histograms = defaultdict(int)
    for node_id, compressed in partial_hists.mapValues(
        lambda hist: zlib.compress(hist, 1)
    ).collect():
        histograms[node_id] += np.frombuffer(
            zlib.decompress(compressed), np.int64
        ).reshape(2, -1, bins)
    return dict(histograms)


def _get_splits(nodes: Mapping[int, TreeNode]) -> Splits:
    return {
        node_id: node.split for node_id, node in sorted(nodes.items()) if node.split
    }


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], kind: np.dtype, borders: BinEdges
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_PACK):
            *features, targets = (
                column.to_numpy()
                for column in batch.slice(start, _ROWS_PER_PACK).columns
            )
            features = (
                list(map(bin_numbers, features, borders)) if borders else features
            )
            pack = {
                "bins": np.array(features, kind).tobytes(),
                "targets": targets.tobytes(),
            }
            yield pa.RecordBatch.from_pylist(
                [pack | {"size": len(targets), "largest": np.abs(targets).max()}]
            )


def _blocks(packs: Iterable[Row], kind: np.dtype) -> Iterator[Block]:
    for block_packs in itertools.batched(packs, _PACKS_PER_BLOCK):
        columns = np.hstack(
            [
                np.frombuffer(pack.bins, kind).reshape(-1, pack.size)
                for pack in block_packs
            ]
        )
        targets = np.concatenate([np.frombuffer(pack.targets) for pack in block_packs])
        row_bytes = np.hstack(
            [columns.T.copy().view(np.uint8), targets[:, None].view(np.uint8)]
        )
        _, indices, counts = np.unique(
            row_bytes.view(f"S{row_bytes.shape[1]}"),
            return_index=True,
            return_counts=True,
        )
        # Avoid sorted order: adjacent rows would update the same histogram cells and stall on each other's writes.
        order = np.lexsort((indices, counts == 1))
        indices, counts = indices[order], counts[order]
        yield columns.take(indices, axis=1), targets[indices], counts[
            counts > 1
        ].astype(np.int32)


def _assign_to_nodes(
    columns: np.ndarray, splits: Splits, node_ids: Sequence[int], node_id: int = 1
) -> np.ndarray:
    """Route examples from ``node_id`` to a leaf and return its 1-based position in ``node_ids``, or 0 if absent.

    Returns a scalar if ``node_id`` is itself a leaf.
    """
    if node_id not in splits:
        return np.min_scalar_type(len(node_ids)).type(
            node_ids.index(node_id) + 1 if node_id in node_ids else 0
        )
    feature, threshold = splits[node_id]
    left, right = (
        _assign_to_nodes(columns, splits, node_ids, child)
        for child in (2 * node_id, 2 * node_id + 1)
    )
    labels = (columns[feature] > threshold).view(np.uint8) * (left ^ right)
    labels ^= left
    return labels


def _build_histograms(
    blocks: Iterable[Block],
    splits: Splits,
    wanted: Sequence[int],
    bins: int,
    unit: float,
) -> Iterator:
    """Build joint histograms of feature pairs for all ``wanted`` nodes at once, and yield the per-feature marginals.

    Row counts and residuals are the real and imaginary parts of a complex number, so one addition updates both.
    """
    _freeze_gc()
    joint_hists, cells_per_node = None, bins * bins
    accumulator = np.empty(len(wanted) * cells_per_node, complex)
    kind = np.min_scalar_type(len(accumulator)).type
    for columns, residuals, counts in blocks:
        if joint_hists is None:
            num_features = len(columns)
            joint_hists = np.zeros(
                (math.ceil(num_features / 2), 2 * len(accumulator)), np.int64
            )
        labels = _assign_to_nodes(columns, splits, wanted)
        if not labels.all():
            indices = np.flatnonzero(labels > 0)
            columns = columns.take(indices, axis=1, mode="wrap")
            residuals = residuals.take(indices)
            counts = counts.take(indices[: indices.searchsorted(len(counts))])
            labels = labels.take(indices)
        offsets = (labels - 1) * kind(cells_per_node)
        increments = np.ones(len(residuals), complex)
        increments.imag = np.rint(residuals / unit)
        increments[: len(counts)] *= counts
        for pair, joint_hist in zip(itertools.batched(columns, 2), joint_hists):
            accumulator.fill(0)
            np.add.at(
                accumulator,
                sum(pair[1:], pair[0] * kind(bins) + offsets).astype(np.intp),
                increments,
            )
            joint_hist += accumulator.view(float).astype(np.int64)
    if joint_hists is not None:
        for node_id, joint_hist in zip(
            wanted,
            joint_hists.reshape(-1, len(wanted), bins, bins, 2)
            .transpose(1, 4, 0, 2, 3)
            .copy(),
        ):
            marginals = np.stack(
                [joint_hist.sum(axis=3), joint_hist.sum(axis=2)], axis=2
            )
            yield node_id, marginals.reshape(2, -1, bins)[:, :num_features].copy()


def _freeze_gc() -> None:
    """Exclude imported libraries from the garbage collection after each task, which can take longer than a pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _update_residuals(
    block: Block, splits: Splits, steps: Mapping[int, float]
) -> Block:
    columns, residuals, counts = block
    return (
        columns,
        residuals
        - np.array([0, *steps.values()]).take(
            _assign_to_nodes(columns, splits, list(steps))
        ),
        counts,
    )
