"""Vectorized scoring of tree ensembles using leaf bitmasks.

Tree traversal suffers from branch misprediction. Instead, each bin of each feature has a bitmask of its reachable
leaves, and ANDing a row's bitmasks gives its leaf in every tree at once (Lucchese et al. 2015, QuickScorer).
"""

import itertools
import re
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_PATTERN = re.compile(
    r"Tree \d+ \(weight (\S+)\)|If \(feature (\d+) <= (\S+)\)|Predict: (\S+)"
)
_LEAVES_PER_WORD = 64
_ROWS_PER_CHUNK = 256

# For each feature, the lower edges of bins 1 and above, in ascending order.
BinEdges = Sequence[Sequence[float]]


class EnsembleLeaves(NamedTuple):
    """Leaf bounds and values. A leaf adds ``value`` to a row's score if ``low < bin <= high`` for every feature."""

    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    place_in_tree: np.ndarray


def extract_leaves(model: GBTRegressionModel) -> EnsembleLeaves:
    """Parse the leaves from the model's debug string, which lists each tree's nodes depth first in full precision."""
    nodes = iter(_NODE_PATTERN.findall(model.toDebugString))
    feature_indices = np.arange(model.numFeatures)

    def parse_subtree(
        low: np.ndarray, high: np.ndarray, weight: float, leaf_counter: Iterator[int]
    ) -> Iterator[tuple]:
        _, feature, threshold, value = next(nodes)
        if value:
            yield low, high, weight * float(value), next(leaf_counter)
        else:
            yield from parse_subtree(
                low,
                np.where(feature_indices == int(feature), float(threshold), high),
                weight,
                leaf_counter,
            )
            yield from parse_subtree(
                np.where(feature_indices == int(feature), float(threshold), low),
                high,
                weight,
                leaf_counter,
            )

    unbounded = np.full(len(feature_indices), np.inf)
    leaves = [
        leaf
        for weight, *_ in nodes
        for leaf in parse_subtree(
            -unbounded, unbounded, float(weight), itertools.count()
        )
    ]
    return EnsembleLeaves(*map(np.array, zip(*leaves)))


def bin_numbers(values: np.ndarray, borders: Sequence[float]) -> np.ndarray:
    """Return each value's bin index, matching MLlib's ``Bucketizer``, which places -0.0 below an edge at zero."""
    # With a few dozen edges, comparing against all of them is several times faster than a binary search.
    is_below_edge = (values < np.asarray(borders)[:, None]).view(np.uint8)
    bins = len(borders) - is_below_edge.sum(
        axis=0, dtype=np.min_scalar_type(len(borders))
    )
    return bins - ((values == 0) & np.signbit(values)) if 0 in borders else bins


def ensemble_score(
    leaves: EnsembleLeaves, features: Sequence[str], borders: BinEdges
) -> Column:
    """Return the sum of the leaf values that each row reaches. Features must not have missing values."""
    # Each tree starts a new word, so at most one bit per word stays set. A word's last value slot is for no match.
    bit_index = leaves.place_in_tree % _LEAVES_PER_WORD
    word_starts = np.flatnonzero(bit_index == 0)
    word_index = np.cumsum(bit_index == 0) - 1
    values = np.zeros((len(word_starts), _LEAVES_PER_WORD + 1))
    bitmasks = []
    values[word_index, bit_index] = leaves.value
    for low, high, edges in zip(leaves.low.T, leaves.high.T, borders):
        bins = np.arange(len(edges) + 1)[:, None]
        bits = ((low < bins) & (bins <= high)).astype(np.uint64) << bit_index.astype(
            np.uint64
        )
        bitmasks.append(np.bitwise_or.reduceat(bits, word_starts, axis=1))

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        binned = [
            bin_numbers(column.to_numpy(), edges)
            for column, edges in zip(columns, borders)
        ]
        scores = np.empty(len(columns[0]))
        offsets = np.arange(0, values.size, values.shape[1])
        for start in range(0, len(scores), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            leaf_mask = bitmasks[0].take(binned[0][chunk], axis=0)
            for feature_masks, column in zip(bitmasks[1:], binned[1:]):
                leaf_mask &= feature_masks.take(column[chunk], axis=0)
            scores[chunk] = values.take(np.bitwise_count(leaf_mask - 1) + offsets).sum(
                axis=1
            )
        return pa.array(scores)

    return score(*[F.col(name).cast("double") for name in features])
