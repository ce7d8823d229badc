"""Streaming readers for the input feeds and a helper for processing all available micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline import filesystem, schemas
from touchline.sources.tables import InputTables, normalize_stats
from touchline.workspace import scratch


def stats_feed(tables: InputTables, files_per_batch: int | None = None) -> DataFrame:
    """Return the normalized player statistics feed as a streaming DataFrame."""
    return normalize_stats(
        _read_stream(tables, "playerstats", schemas.PLAYERSTATS, files_per_batch)
    )


def read_response_stream(
    tables: InputTables, files_per_batch: int | None = None
) -> DataFrame:
    """Return the raw squad service responses as a streaming DataFrame."""
    return _read_stream(
        tables, "squad_responses", schemas.SQUAD_RESPONSES, files_per_batch
    )


def _read_stream(
    tables: InputTables, name: str, schema: schemas.Schema, files_per_batch: int | None
) -> DataFrame:
    reader = tables.spark.readStream.schema(schemas.to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name in tables.snapshot:
        return tables.snapshot.stream(name, reader)
    # The streaming file source requires a directory or a glob, so wrap a single file name in a glob.
    is_file = filesystem.is_file(tables.spark, tables.path(name))
    return reader.parquet(tables.path(f"{{{name}}}" if is_file else name))


def process_available_batches(
    stream_df: DataFrame,
    progress_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each unprocessed micro-batch and its ID, blocking until all are done.

    Each batch is first materialized to Parquet, so ``process_batch`` can read it repeatedly, with adaptive
    query execution, without re-evaluating the source. Any tables it stages are deleted after each call.
    """
    spark = stream_df.sparkSession
    batch_path = f"{progress_dir}/batch"

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(batch_path, "overwrite")
        with scratch():
            process_batch(
                spark.read.schema(batch_df.schema).parquet(batch_path), batch_id
            )

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{progress_dir}/checkpoint"
    )
    writer.foreachBatch(on_batch).trigger(availableNow=True).start().awaitTermination()
