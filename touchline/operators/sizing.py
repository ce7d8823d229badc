"""Estimate DataFrame sizes from query plan statistics, without executing the query."""

from pyspark.sql import DataFrame

from touchline.session import get_shuffle_partitions

_BYTES_PER_TASK = 4 * 2**20


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _get_plan_bytes(_get_optimized_plan(table)) <= threshold


def is_file_scan(table: DataFrame) -> bool:
    """Return whether the plan only projects and filters files or a range, so its size is known and rescans are cheap."""
    plan = _get_optimized_plan(table)
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() in ("LogicalRelation", "Range")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's inputs in bytes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_get_plan_bytes(leaves.apply(index)) for index in range(leaves.size()))


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count for compute-heavy work on small rows: at least one per core, scaling with input size."""
    spark = df.sparkSession
    tasks_by_size = min(
        estimate_input_bytes(df) // _BYTES_PER_TASK, get_shuffle_partitions(spark)
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits but expensive rows across all cores. Large scans are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_input_bytes(df) * 2 <= num_cores * _BYTES_PER_TASK
        else df
    )


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _get_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
