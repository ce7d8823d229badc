"""Directory and marker file utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def to_full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that other libraries resolve the path to the same location as Spark."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified path, which Spark can read from any working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return sorted(entry.getPath().getName() for entry in entries)


def delete_directory(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended only for paths created by the current run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a marker file, overwriting any existing one."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file via rename so that readers never see a partial write. Return False if the path exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_marker(spark, temp_path, text)
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path) and fs.rename(
        _resolve_path(spark, temp_path)[1], hadoop_path
    ):
        return True
    delete_directory(spark, temp_path)
    return False


def get_partition_path(spark: SparkSession, **partition_values: object) -> str:
    """Return the relative directory of a partition, with special characters escaped as Spark does."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return "/".join(
        catalog_utils.getPartitionPathString(name, str(value))
        for name, value in partition_values.items()
    )
