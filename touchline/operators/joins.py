"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.sizing import fits_broadcast, is_file_scan
from touchline.session import get_shuffle_partitions
from touchline.workspace import stage

_SALT_COLUMNS = (
    "manager_id",
    "response_id",
    "player_id",
    "web_name",
    "stat_id",
    "team_code",
    "file_id",
    "line_no",
)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has few rows per key.

    The table is broadcast only if its size is within the session's broadcast threshold. Spark greatly
    overestimates the size of derived tables, so these are first materialized to get an accurate size.
    A table that is still too large uses a shuffle join. If ``rows`` is a file scan, its keys are
    scanned to find the hot keys to salt. Derived rows would have to be computed twice for that, so they
    rely on adaptive query execution (AQE) to split skewed shuffle partitions instead.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if not fits_broadcast(table) and not is_file_scan(table):
        table = stage(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    if is_file_scan(rows):
        return salted_join(rows, table, keys, how)
    return rows.join(table, list(keys), how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` in proportion to its row count.

    A key is hot if it has more rows than the average partition. There are therefore fewer hot keys than
    partitions, which bounds the size of their broadcast. Only hot keys are replicated in ``table``.
    """
    keys = list(keys)
    key_counts = stage(rows.groupBy(*keys).agg(F.count("*").alias("_rows")))
    total_rows = key_counts.agg(F.sum("_rows")).first()[0] or 0
    rows_per_partition = max(
        1.0, total_rows / get_shuffle_partitions(rows.sparkSession)
    )
    # Struct comparison is null-safe, so a hot null key is salted too instead of overloading one task.
    hot_keys = key_counts.filter(F.col("_rows") > rows_per_partition).select(
        F.struct(*keys).alias("_key"),
        F.ceil(F.col("_rows") / rows_per_partition).alias("_salts"),
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("_key"), "left"
        )
        return joined.drop("_key").fillna({"_salts": 1})

    # The salt is deterministic, so a retried task sends each row to the same partition. Only identifying
    # columns are hashed, which lets Spark prune the others.
    hash_columns = [
        name for name in rows.columns if name in _SALT_COLUMNS and name not in keys
    ] or rows.columns
    salted = (
        with_salt_count(rows)
        .withColumn("_salt", F.pmod(F.xxhash64(*hash_columns), "_salts"))
        .drop("_salts")
    )
    replicated = with_salt_count(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted.join(replicated.drop("_salts"), [*keys, "_salt"], how).drop("_salt")
