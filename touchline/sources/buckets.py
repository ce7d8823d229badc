"""Read and write bucketed Parquet files, so that aggregations and joins on the bucket key avoid a shuffle.

Spark supports bucketing only through its catalog. The tables registered here are external and do not own their files.
"""

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas


def write_bucketed(
    df: DataFrame, path: str, partition_by: Sequence[str], bucket_key: str, buckets: int
) -> None:
    """Write ``df`` to a new directory with one file per partition and bucket."""
    table_name = f"touchline_{uuid.uuid4().hex}"
    writer = (
        df.repartition(buckets, bucket_key)
        .write.partitionBy(*partition_by)
        .bucketBy(buckets, bucket_key)
        .sortBy(bucket_key)
    )
    writer.saveAsTable(table_name, "parquet", path=path)
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    spark: SparkSession,
    table_path: str,
    partition_paths: Mapping[str, str],
    schema: schemas.Schema,
    bucket_key: str,
    buckets: int,
) -> DataFrame:
    """Read partitions that may have been written separately as a single bucketed table.

    ``partition_paths`` maps each Hive-style partition name to its location.
    """
    table_name = (
        "touchline_"
        + hashlib.sha256(repr(sorted(partition_paths.items())).encode()).hexdigest()[
            :32
        ]
    )
    values_by_path = {
        path: dict(segment.split("=") for segment in name.split("/"))
        for name, path in partition_paths.items()
    }
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schemas.to_ddl(schema)}) USING parquet "
        f"PARTITIONED BY ({', '.join(next(iter(values_by_path.values())))}) "
        f"CLUSTERED BY ({bucket_key}) INTO {buckets} BUCKETS LOCATION {_sql_string_literal(table_path)}"
    )

    def build_partition_clause(path: str) -> str:
        partition_spec = ", ".join(
            f"{column} = {_sql_string_literal(unquote(value))}"
            for column, value in values_by_path[path].items()
        )
        return f"PARTITION ({partition_spec}) LOCATION {_sql_string_literal(path)}"

    spark.sql(
        f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(build_partition_clause, values_by_path))}"
    )
    return spark.table(table_name)


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
