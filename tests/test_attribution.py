"""Test Shapley values against the model's predictions for every feature subset."""

import math
import statistics
import tracemalloc

import numpy as np
import pytest

from touchline.operators import attribution
from touchline.operators.leaves import EnsembleLeaves
from touchline.operators.model import feature_importances, predict_points


def test_unreachable_leaves_use_less_than_four_bytes_per_row():
    # A single tree with one leaf per bin pair of two features; the leaf value is the first bin minus the second.
    bins = np.indices((61, 61), float).reshape(2, -1).T
    samples = bins[::15]
    baseline = np.full_like(bins[::15], 30)
    tracemalloc.start()
    shapley_values = attribution._compute_shapley_values(
        EnsembleLeaves(bins - 1, bins, bins @ [1, -1], np.arange(len(bins))),
        samples,
        baseline,
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(shapley_values, (samples - baseline) * [1, -1])
    assert peak_bytes < 4 * len(samples) * len(bins)
