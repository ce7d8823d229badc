"""A partitioned Parquet table with crash-safe, in-place updates.

Suited to updates that cover whole partitions, such as a gameweek. Use ``keyed_table`` for sparse updates by key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import filesystem, schemas
from touchline.operators.ranking import first_per_key

_STATUS_APPLYING = "applying"
_STATUS_COMMITTED = "settled"


class StoredTable:
    """A single-writer table stored as plain Parquet under ``<path>/rows``.

    Spark overwrites a partition by deleting it and then moving the new files in, so a crash between
    the two steps would lose rows. Each update is therefore first staged in full at ``<path>/pending``,
    and the next read or write completes any interrupted update.

    Disable ``rebalance`` to skip the shuffle when the input is already range-partitioned by the partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Schema,
        partition_by: Sequence[str],
        rebalance: bool = True,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self._rebalance = rebalance
        self._rows = f"{path}/rows"
        self._pending = f"{path}/pending"
        self._state = f"{path}/state"

    def exists(self) -> bool:
        """Return whether the first write has completed."""
        return filesystem.exists(self.spark, self._state)

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first write. The DataFrame is valid until the next write."""
        if not self.exists():
            return schemas.empty_dataframe(self.spark, self.schema)
        self._finish_update()
        return self._scan(self._rows)

    def read_partitions(self, partition_keys: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in ``partition_keys``.

        Only partition columns present in ``partition_keys`` are compared. Other partitions are pruned.
        """
        if not self.exists():
            return self.read()
        columns = [name for name in self.partition_by if name in partition_keys.columns]
        key_json = F.to_json(F.struct(*columns))
        key_values = [
            row[0]
            for row in partition_keys.select(*columns)
            .distinct()
            .select(key_json)
            .collect()
        ]
        return self.read().filter(key_json.isin(key_values))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        df = df.select(
            *[F.col(name).cast(data_type) for name, data_type in self.schema.items()]
        )
        if not self.exists():
            self._apply(df)
            return
        self._finish_update()
        df.write.mode("overwrite").parquet(self._pending)
        filesystem.write_marker(self.spark, self._state, _STATUS_APPLYING)
        self._finish_update()

    def merged_with(
        self, updates: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
    ) -> DataFrame:
        """Return the result of upserting ``updates`` into the affected partitions, without writing it.

        Rows are replaced in full. The update takes precedence unless ``order_by`` ranks the stored row first.
        A key must always map to the same partition.
        """
        existing = self.read_partitions(updates).withColumn("_stored", F.lit(True))
        combined = updates.select(
            *self.schema, F.lit(False).alias("_stored")
        ).unionByName(existing)
        return first_per_key(combined, keys, [*order_by, "_stored"]).drop("_stored")

    def upsert(
        self, updates: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
    ) -> None:
        """Insert or replace rows by key. The operation is idempotent."""
        self.replace_partitions(self.merged_with(updates, keys, order_by))

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(schemas.to_ddl(self.schema))
            .parquet(path)
            .select(*self.schema)
        )

    def _finish_update(self) -> None:
        if filesystem.read_marker(self.spark, self._state) == _STATUS_APPLYING:
            self._apply(self._scan(self._pending))

    def _apply(self, df: DataFrame) -> None:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        output_df = df.hint("rebalance", *self.partition_by) if self._rebalance else df
        (
            output_df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by)
            .parquet(self._rows)
        )
        filesystem.write_marker(self.spark, self._state, _STATUS_COMMITTED)
