"""Shared workspace directory for checkpoints, staging tables and outputs with no explicit path.

The directory is set by the cluster's ``spark.checkpoint.dir``, so its contents survive executor loss.
Loops and micro-batches clean up their own staging tables. Tables that back a returned DataFrame
cannot be cleaned up this way, so configure a retention policy for the directory.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from touchline import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch_tables", default=None
)


def get_workspace_root(spark: SparkSession) -> str:
    """Return the workspace root, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="touchline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the workspace."""
    return f"{get_workspace_root(spark)}/touchline/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving its partitions and their row order."""
    get_workspace_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet staging table, enabling pruning and accurate size statistics."""
    return _stage(df, _scratch_tables.get())


def discard(*dfs: DataFrame) -> None:
    """Delete the given tables created by ``stage``, which must no longer be in use. Other DataFrames are ignored."""
    for df in dfs:
        if path := _staged_folders.pop(df, None):
            filesystem.delete_directory(df.sparkSession, path)


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes all tables staged within it on exit.

    Yields a variant of ``stage`` whose tables belong to the enclosing scope and so outlive this one.
    """
    outer_tables = _scratch_tables.get()
    inner_tables = []
    token = _scratch_tables.set(inner_tables)
    try:
        yield lambda df: _stage(df, outer_tables)
    finally:
        _scratch_tables.reset(token)
        discard(*inner_tables)


def _stage(df: DataFrame, scope_tables: list[DataFrame] | None) -> DataFrame:
    path = new_workspace_path(df.sparkSession, "staged")
    df.write.parquet(path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged_folders[staged_df] = path
    if scope_tables is not None:
        scope_tables.append(staged_df)
    return staged_df
