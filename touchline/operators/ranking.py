"""Skew-resistant ranking and running aggregates that avoid shuffling a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.operators.joins import lookup
from touchline.workspace import checkpoint

SortOrder = Sequence[Column | str]


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    For ``n`` up to 1,000 Spark limits every input partition to ``n`` rows per group before the
    shuffle, so a skewed group costs no more than a small one. For larger ``n``, use ``with_rank``.
    """
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(F.col(name) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the entire first row. Like ``top_n``, this prunes rows before the shuffle."""
    return top_n(df, keys, order, 1, "_place").drop("_place")


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group. The group columns must not be null.

    Rows are range-partitioned and sorted. A row's rank is its position among the group's rows in its
    partition plus the group's row count in preceding partitions. Intended for a few large groups such
    as gameweeks: the broadcast has at most one row per group plus one per partition.
    """
    partitioned = checkpoint(
        _range_partition(df, group_cols, order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    partition_sizes = partitioned.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("_size"), F.min("_row").alias("_first")
    )
    preceding_count = F.coalesce(
        F.sum("_size").over(_preceding_partitions_window(group_cols)), F.lit(0)
    )
    offsets = partition_sizes.select(
        *group_cols, "_slice", (preceding_count - F.col("_first") + 1).alias("_shift")
    )
    with_offsets = partitioned.join(F.broadcast(offsets), [*group_cols, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(name)
    )


def with_shared_rank(
    df: DataFrame, group_cols: Sequence[str], score: str, name: str = "rank"
) -> DataFrame:
    """Rank by an integer score in descending order, with ties sharing a rank. Only distinct scores are sorted."""
    score_counts = df.groupBy(*group_cols, score).agg(F.count("*").alias("_size"))
    higher_scores_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc(score))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = score_counts.select(
        *group_cols,
        score,
        (F.coalesce(F.sum("_size").over(higher_scores_window), F.lit(0)) + 1).alias(
            name
        )
    )
    return lookup(df, ranks, [*group_cols, score]).select(*df.columns, name)


def with_running_max(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, value: str
) -> DataFrame:
    """Replace ``value`` with its running maximum within each group. The group columns must not be null."""
    return _with_running_aggregate(df, group_cols, order, [value], F.max, F.greatest)


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace each of ``value_cols`` with its running sum per group. Group and value columns must not be null."""
    return _with_running_aggregate(
        df,
        group_cols,
        order,
        value_cols,
        F.sum,
        lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


def _with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    value_cols: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate per range partition and combine it with the aggregate of preceding partitions.

    Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    """
    partitioned = checkpoint(_range_partition(df, group_cols, order))
    preceding_window = _preceding_partitions_window(group_cols)
    partition_aggs = partitioned.groupBy(*group_cols, "_slice").agg(
        *[agg_fn(name).alias(name) for name in value_cols]
    )
    preceding_aggs = F.struct(
        *[agg_fn(name).over(preceding_window).alias(name) for name in value_cols]
    )
    prefix = F.when(F.count("*").over(preceding_window) > 0, preceding_aggs)
    prefixes = partition_aggs.select(
        *group_cols, "_slice", prefix.alias("_carried")
    ).filter(F.isnotnull("_carried"))
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(prefixes), [*group_cols, "_slice"], "left")
        .withColumns(
            {
                name: combine_fn(
                    agg_fn(name).over(running_window), F.col("_carried")[name]
                )
                for name in value_cols
            }
        )
        .select(*df.columns)
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition and add the partition id. Boundaries are sampled, so checkpoint the result before reusing it."""
    return df.repartitionByRange(*group_cols, *order).withColumn(
        "_slice", F.spark_partition_id()
    )


def _preceding_partitions_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
