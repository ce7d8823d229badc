"""Numeric expressions for non-finite values, price conversion and array sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark would otherwise sort NaN above every number."""
    return F.when(F.abs(value) < float("inf"), value)


def to_tenths(millions: Column) -> Column:
    """Convert a price in millions to integer tenths of a million, so that sums compare exactly."""
    return F.round(millions * 10).cast("bigint")


def to_millions(tenths: Column) -> Column:
    """Convert tenths of a million to millions."""
    return tenths / 10.0


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum an array from left to right."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
