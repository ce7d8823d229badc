"""Tests for exact quantiles and binning, checked against sorted Python lists."""

import math
import random
import re
import statistics
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_rows
from touchline.operators import quantiles
from touchline.operators.quantiles import (
    compute_distributions,
    compute_exact_quantiles,
    compute_lower_medians,
)

RNG = random.Random(11)
SAMPLE_COLUMNS = {
    "spread": [RNG.gauss(0, 5) for _ in range(3001)],
    "mostly_zero": [RNG.choice([0.0, -0.0, 0.0, RNG.random()]) for _ in range(3001)],
    "flag": [int(RNG.random() < 0.8) for _ in range(3001)],
    "constant": [7] * 3001,
    "gaps": [
        RNG.choice([None, math.nan, float(RNG.randrange(40))]) for _ in range(3001)
    ],
}


def known(values) -> list[float]:
    return sorted(
        float(value) for value in values if value is not None and not math.isnan(value)
    )


@pytest.fixture
def numbers(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.createDataFrame(pa.table(SAMPLE_COLUMNS)).repartition(5)


def test_exact_quantiles_match_sorted_values(numbers):
    expected = {
        (name, values[math.ceil(k * len(values) / 7) - 1], len(values))
        for name, values in zip(SAMPLE_COLUMNS, map(known, SAMPLE_COLUMNS.values()))
        for k in range(1, 8)
    }
    assert_same_rows(
        collect_rows(
            compute_exact_quantiles(numbers, list(SAMPLE_COLUMNS), 7).select(
                "name", "value", "total"
            )
        ),
        expected,
    )


def test_bins_meet_minimum_size_and_frequent_value_gets_own_bin(numbers):
    distributions = compute_distributions(numbers, list(SAMPLE_COLUMNS), bins=16)
    for name, values in zip(SAMPLE_COLUMNS, map(known, SAMPLE_COLUMNS.values())):
        bin_counts = Counter(
            bisect_right(distributions[name].borders, value) for value in values
        )
        assert distributions[name].median == statistics.median_low(values)
        assert (
            len(bin_counts) == len(distributions[name].borders) + 1 <= 16
            and min(bin_counts.values()) >= len(values) / 32
        )
    assert (
        len(distributions["spread"].borders) >= 14
        and len(distributions["flag"].borders) == 1
        and distributions["constant"].borders == []
    )
    assert distributions["mostly_zero"].borders[0] == math.nextafter(0, 1)


def test_computes_lower_median_or_null_when_all_values_are_null(spark):
    rows = [
        ("a", 4, None),
        ("a", 1, None),
        ("a", 1, None),
        ("a", 9, None),
        ("b", None, 2.5),
        ("c", None, None),
    ]
    df = spark.createDataFrame(rows, "season string, x int, y double")
    expected = [("a", 1.0, None), ("b", None, 2.5), ("c", None, None)]
    assert_same_rows(
        collect_rows(compute_lower_medians(df, ["x", "y"], ["season"])), expected
    )


def test_value_counts_group_by_column_index_instead_of_name(numbers, monkeypatch):
    original_stage = quantiles.stage
    grouping_keys = []

    def spy_stage(counts_df):
        grouping_keys.extend(
            re.findall(
                r"HashAggregate\(keys=\[(\w+)",
                counts_df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return original_stage(counts_df)

    monkeypatch.setattr(quantiles, "stage", spy_stage)
    assert {
        row.name
        for row in compute_exact_quantiles(numbers, list(SAMPLE_COLUMNS), 2).collect()
    } == set(SAMPLE_COLUMNS)
    assert grouping_keys == ["number", "number"]
