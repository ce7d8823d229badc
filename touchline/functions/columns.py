"""General helpers for building columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal mapping, returning null if it is absent."""
    return F.coalesce(
        *[F.when(key == name, value) for name, value in mapping.items()], F.lit(None)
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that they are evaluated once per row.

    Predicate pushdown moves a later filter below a projection by inlining the projected expression at
    every reference. Filters on a generator's output are not pushed down, so one is used as a barrier.
    """
    struct_col = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns],
        F.inline(F.array(struct_col))
    )
