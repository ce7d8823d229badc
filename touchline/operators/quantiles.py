"""Exact quantiles, which unlike sketches and samples do not depend on how the rows are partitioned."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from touchline.operators.joins import lookup
from touchline.operators.ranking import with_running_sums
from touchline.workspace import scratch, stage

# Bin edges are chosen from this many candidate quantiles per bin, so that a high-frequency value can get its own bin.
QUANTILES_PER_BIN = 16


class Distribution(NamedTuple):
    """A column's lower ``median`` and its ``borders``: the ascending lower edges of every bin but the first."""

    median: float
    borders: list[float]


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    num_quantiles: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return, per column and ``k``, the lowest ``value`` with a cumulative frequency of at least ``k / num_quantiles``.

    Each row has the column ``name``, its ``total`` value count, and the counts of values less than (``below``) and at
    most (``upto``) this one. A value matching several quantiles appears once. Nulls and NaN are ignored. The
    ``group_cols`` must not be null.

    Duplicate values are pre-aggregated before the shuffle, keyed by column index because that is far cheaper to compare
    than the name. Cumulative counts of the distinct values are computed over range partitions.
    """
    value_array = F.array(*[F.col(name).cast("double") for name in columns])
    group_keys = [*group_cols, "name"]
    values = df.select(
        *group_cols, F.posexplode(value_array).alias("number", "value")
    ).dropna(subset="value")
    counts_by_index = values.groupBy(*group_cols, "number", "value").agg(
        F.count("*").alias("ties")
    )
    counts = stage(
        counts_by_index.select(
            *group_cols,
            F.lit(list(columns))[F.col("number")].alias("name"),
            "value",
            "ties",
        )
    )
    cumulative = with_running_sums(
        counts.withColumn("upto", F.col("ties")), group_keys, ["value"], ["upto"]
    )
    with_totals = lookup(
        cumulative,
        counts.groupBy(*group_keys).agg(F.sum("ties").alias("total")),
        group_keys,
    )
    rank_ranges = with_totals.select(
        *group_keys,
        "value",
        (F.col("upto") - F.col("ties")).alias("below"),
        "upto",
        "total",
    )
    return rank_ranges.filter(
        f"upto * {num_quantiles} div total > below * {num_quantiles} div total"
    )


def compute_lower_medians(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group with each column's lower median as a double, or null if the column has no values."""
    medians = compute_exact_quantiles(df, columns, 2, group_cols).filter(
        "2 * below < total"
    )
    pivot_exprs = [
        F.max(F.when(F.col("name") == name, F.col("value"))).alias(name)
        for name in columns
    ]
    return (
        df.select(*group_cols)
        .distinct()
        .join(medians.groupBy(*group_cols).agg(*pivot_exprs), list(group_cols), "left")
    )


def compute_distributions(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, Distribution]:
    """Return the median and bin edges of each non-empty column.

    A column gets at most ``bins`` bins, each holding at least ``1 / (2 * bins)`` of its values. The amount of data
    collected to the driver depends on the number of bins and columns, not on the row count.
    """
    quantiles_by_column = defaultdict(list)
    with scratch():
        for quantile in sorted(
            compute_exact_quantiles(df, columns, bins * QUANTILES_PER_BIN).collect()
        ):
            quantiles_by_column[quantile.name].append(quantile)
    return {
        name: Distribution(
            next(q.value for q in quantiles if 2 * q.upto >= q.total),
            _compute_bin_edges(quantiles, bins),
        )
        for name, quantiles in quantiles_by_column.items()
    }


def _compute_bin_edges(quantiles: Sequence[Row], bins: int) -> list[float]:
    """Place an edge just before or after a quantile as soon as the current bin holds ``1 / bins`` of the values."""
    edges, binned_count = [], 0
    for _, value, count_below, cumulative_count, total in quantiles:
        for edge, count_before_edge in (
            (value, count_below),
            (math.nextafter(value, math.inf), cumulative_count),
        ):
            if (count_before_edge - binned_count) * bins >= total and (
                total - count_before_edge
            ) * 2 * bins >= total:
                edges.append(edge)
                binned_count = count_before_edge
    return edges
