"""Optimize the storage layout of the input tables for the weekly jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.sizing import estimate_task_count
from touchline.operators.versions import GAMEWEEK_KEY
from touchline.plans.training import build_training_table
from touchline.sources.outputs import OutputPaths
from touchline.sources.snapshots import commit
from touchline.sources.table_store import LAYOUTS, get_latest_stats, write_input_table
from touchline.sources.tables import STATS_KEYS, InputTables
from touchline.workspace import stage


def store_bucketed(
    tables: InputTables, outputs: OutputPaths, buckets: int | None = None
) -> InputTables:
    """Commit the five player and match tables, with the deduplicated statistics bucketed by player within each gameweek.

    The statistics need no further shuffle: deduplication, latest-row selection and the training table build all run
    per bucket, and weekly downloads preserve the layout. Defaults to at least one bucket per core.
    """
    stats = tables.read("playerstats", STATS_KEYS)
    layout = replace(
        LAYOUTS["playerstats"],
        bucket_by="id",
        buckets=buckets or estimate_task_count(stats),
    )
    with commit(tables.spark, outputs.tables) as transaction:
        transaction.replace("playerstats", get_latest_stats(stats), layout)
        for table_name in LAYOUTS:
            if table_name != "playerstats" and not tables.is_stored_in(
                transaction, table_name
            ):
                write_input_table(transaction, table_name, tables.read(table_name))
    return InputTables(tables.spark, outputs.tables)


def bucket_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the tables to ``<output_dir>/tables`` with bucketed statistics; count stored and superseded rows per gameweek."""
    tables = InputTables(spark, data_dir)
    input_counts = stage(
        tables.stats.groupBy(*GAMEWEEK_KEY).agg(F.count("*").alias("delivered"))
    )
    bucketed_stats = store_bucketed(
        tables, OutputPaths(spark, output_dir), buckets
    ).stats
    counts = (
        bucketed_stats.groupBy(*GAMEWEEK_KEY)
        .agg(F.count("*").alias("stored"))
        .join(input_counts, GAMEWEEK_KEY)
    )
    return counts.select(
        *GAMEWEEK_KEY,
        "stored",
        (F.col("delivered") - F.col("stored")).alias("superseded")
    )


def training_table_from_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build the training table without shuffling the statistics, bucketing them first if needed."""
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    if not tables.has_bucketed_stats:
        tables = store_bucketed(tables, outputs, buckets)
    return build_training_table(spark, tables.data_dir, outputs.root)
