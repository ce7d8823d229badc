"""Attribute a prediction to its features using exact Shapley values against a single baseline row.

The value of a coalition is the prediction using the row's values for those features and baseline values for the rest.
Such a hybrid row reaches a leaf only if it takes the row's value wherever the baseline's would exclude that leaf, and
vice versa. Each leaf is therefore a game with a closed-form solution (Lundberg et al. 2020), which avoids enumerating
the 131,072 coalitions of 17 features.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import lookup
from touchline.operators.leaves import EnsembleLeaves, extract_leaves
from touchline.operators.model import get_feature_names, predict_with_bins

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_CHUNK = 256


def explain(
    model: PipelineModel, df: DataFrame, baseline_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Unpivot each row's features into one row per ``feature``, with its ``contribution`` to ``xp - base_xp``.

    ``baseline_df`` has one row of features per value of the ``by`` columns, and ``base_xp`` is its prediction. Missing
    values are scored as in any other prediction, but appear as null in ``feature_value`` and ``typical_value``.
    """
    feature_names = get_feature_names(model)
    feature_values = F.array(*[F.col(name).cast("double") for name in feature_names])
    baselines = predict_with_bins(model, baseline_df).select(
        *by,
        feature_values.alias("typical_values"),
        F.col("bins").alias("typical_bins"),
        F.col("xp").alias("base_xp")
    )
    per_feature = F.arrays_zip(
        F.lit(feature_names).alias("feature"),
        feature_values.alias("feature_value"),
        F.col("typical_values").alias("typical_value"),
        _feature_contributions(
            extract_leaves(model.stages[-1]), F.col("bins"), F.col("typical_bins")
        ).alias("contribution"),
    )
    joined = lookup(predict_with_bins(model, df), baselines, by)
    return joined.select(
        *df.drop(*feature_names).columns, F.inline_outer(per_feature), "base_xp", "xp"
    )


def _feature_contributions(
    leaves: EnsembleLeaves, sample_bins: Column, baseline_bins: Column
) -> Column:
    n_features = leaves.low.shape[1]

    @F.arrow_udf("array<double>")
    def compute_contributions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            samples, baselines = (
                bins.flatten().to_numpy().reshape(-1, n_features) for bins in batch
            )
            for start in range(0, len(samples), _ROWS_PER_CHUNK):
                chunk = slice(start, start + _ROWS_PER_CHUNK)
                values = _compute_shapley_values(
                    leaves, samples[chunk], baselines[chunk]
                )
                yield pa.ListArray.from_arrays(
                    np.arange(len(values) + 1, dtype=np.int32) * n_features,
                    values.ravel(),
                )

    return compute_contributions(sample_bins, baseline_bins)


def _compute_shapley_values(
    leaves: EnsembleLeaves, samples: np.ndarray, baselines: np.ndarray
) -> np.ndarray:
    n_features = samples.shape[1]
    excluded, required = _build_unreachable_leaf_masks(
        leaves, samples
    ), _build_unreachable_leaf_masks(leaves, baselines)
    unreachable = np.bitwise_or.reduce(excluded & required)
    reachable_indices = np.flatnonzero(
        np.unpackbits(~unreachable, axis=1, count=len(leaves.value)).view(bool)
    )
    row, leaf = np.divmod(reachable_indices, len(leaves.value))
    byte_index = row * unreachable.shape[1] + (leaf >> 3)
    bit_mask = (128 >> (leaf & 7)).astype(np.uint8)
    excluded, required = (
        mask.reshape(n_features, -1).take(byte_index, axis=1) & bit_mask > 0
        for mask in (excluded, required)
    )
    n_excluded = excluded.sum(axis=0, dtype=np.uint8)
    n_required = required.sum(axis=0, dtype=np.uint8)

    # Shapley weights: the fraction of permutations in which a given feature is the last of n but precedes all m others.
    counts = range(n_features + 1)
    weights = np.array(
        [[1 / (n * math.comb(n + m, m)) if n else 0 for m in counts] for n in counts]
    )
    gain = leaves.value[leaf] * weights[n_required, n_excluded]
    loss = leaves.value[leaf] * weights[n_excluded, n_required]
    contributions = [
        np.bincount(
            row[indices],
            np.where(is_required[indices], gain[indices], -loss[indices]),
            len(samples),
        )
        for is_required, indices in zip(
            required, map(np.flatnonzero, excluded | required)
        )
    ]
    return np.stack(contributions, axis=1, dtype=float)


def _build_unreachable_leaf_masks(
    leaves: EnsembleLeaves, bins: np.ndarray
) -> np.ndarray:
    """For each feature and row, build a packed bitmask of the leaves that the feature's bin makes unreachable."""
    masks = []
    for column, low, high in zip(bins.T, leaves.low.T.copy(), leaves.high.T.copy()):
        unique_bins, inverse = np.unique(column, return_inverse=True)
        masks.append(
            np.packbits(
                (unique_bins[:, None] <= low) | (unique_bins[:, None] > high), axis=1
            )[inverse]
        )
    return np.stack(masks)
