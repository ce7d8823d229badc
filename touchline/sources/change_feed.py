"""Compute row-level changes between two commits of a table, reading only the changed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.errors import MissingOutputError
from touchline.sources.snapshots import Snapshot

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def get_changed_partitions(before: Snapshot, after: Snapshot, name: str) -> set[str]:
    """Return the partitions of an output that were added, rewritten or dropped, without reading any data."""
    old_paths, new_paths = (
        snapshot.folders(name) if name in snapshot else {}
        for snapshot in (before, after)
    )
    return {partition for partition, _ in old_paths.items() ^ new_paths.items()}


def get_row_changes(
    before: Snapshot, after: Snapshot, name: str, keys: Sequence[str]
) -> DataFrame:
    """Return each changed row's keys, its ``change`` type, and its ``old`` and ``new`` values as structs.

    For updates, ``changed_columns`` lists the modified columns sorted by name. Rows rewritten with identical values are
    omitted. Keys must be unique within each commit and are compared with null-safe equality. A column missing from one
    commit is treated as null in that commit, and a column whose type changed is compared as a string.
    """
    partitions = get_changed_partitions(before, after, name)
    snapshot_dfs = [
        snapshot.read(name, partitions) if name in snapshot else None
        for snapshot in (before, after)
    ]
    existing_dfs = [df for df in snapshot_dfs if df is not None]
    if not existing_dfs:
        raise MissingOutputError(f"neither commit at {after.root} has {name}")
    types = _resolve_common_types(existing_dfs)
    old_df, new_df = (
        existing_dfs[0].limit(0) if df is None else df for df in snapshot_dfs
    )
    old_row, new_row = F.col("old"), F.col("new")
    join_conditions = [old_row[key].eqNullSafe(new_row[key]) for key in keys]
    change_type = (
        F.when(old_row.isNull(), INSERTED)
        .when(new_row.isNull(), DELETED)
        .otherwise(UPDATED)
    )
    changed_columns = [
        F.when(
            (change_type == UPDATED) & ~old_row[column].eqNullSafe(new_row[column]),
            column,
        )
        for column in sorted(types)
    ]
    return (
        _pack_as_struct(old_df, types, "old")
        .join(_pack_as_struct(new_df, types, "new"), join_conditions, "full")
        .filter(~old_row.eqNullSafe(new_row))
        .select(
            *[F.coalesce(new_row[key], old_row[key]).alias(key) for key in keys],
            change_type.alias("change"),
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
            old_row,
            new_row,
        )
    )


def _resolve_common_types(dfs: Sequence[DataFrame]) -> dict[str, str]:
    types = {}
    for column, data_type in (pair for df in dfs for pair in df.dtypes):
        types[column] = (
            data_type if types.get(column, data_type) == data_type else "string"
        )
    return types


def _pack_as_struct(df: DataFrame, types: dict[str, str], alias: str) -> DataFrame:
    columns = {column: F.col(f"`{column}`") for column in df.columns}
    fields = [
        columns.get(column, F.lit(None)).cast(data_type).alias(column)
        for column, data_type in types.items()
    ]
    return df.select(F.struct(*fields).alias(alias))
