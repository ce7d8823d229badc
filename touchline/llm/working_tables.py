"""Scratch space for operators whose intermediate tables are about as large as their input."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.session import configured
from touchline.workspace import scratch

# Every step materialises a table, so its shuffle files can be deleted immediately.
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def compact_scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``scratch``, but compress tables with zstd and delete shuffle files after each step."""
    with configured(spark, _LOW_DISK_CONF), scratch() as materialise:
        yield materialise


def limit_batch_size(
    spark: SparkSession, batch_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily use small Parquet read batches and cap the Arrow batches sent to Python at about ``batch_bytes``."""
    conf = {
        "spark.sql.parquet.columnarReaderBatchSize": "512",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes),
    }
    return configured(spark, conf)
