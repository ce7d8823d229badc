"""A merge-on-read Parquet table with one row per key, supporting upserts without a full rewrite."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import filesystem, schemas
from touchline.operators.joins import lookup
from touchline.operators.ranking import first_per_key, with_running_max
from touchline.operators.sizing import estimate_input_bytes

MAX_DELTAS = 8
ROWS_PER_FILE = 250_000


class _Delta(NamedTuple):
    """A directory containing the rows from upsert IDs ``first`` through ``last``."""

    first: int
    last: int
    folder: str

    @property
    def ranges(self) -> str:
        """Path to the index of min and max keys per file. Scans of the delta directory ignore it."""
        return f"{self.folder}/_index/ranges"


class KeyedTable:
    """A single-writer table where each upsert adds a delta under ``path`` and reads return the latest row per key.

    Upserts replace entire rows. Versions are ranked by ``newest_first``, with ties going to the later upsert. At
    ``MAX_DELTAS``, the newest deltas are compacted. An older delta is included only once the newer ones total at least
    half its size, so a large table is rewritten only after many small upserts.

    Each delta is sorted by key. Multi-file deltas also index each file's key range, so selective reads can skip files.

    A delta is committed when its marker is written, so an interrupted write loses no data. The directories of
    compacted deltas are reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Schema,
        keys: Sequence[str],
        newest_first: Sequence[Column] = (),
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.schema = schema
        self._rows_per_file = rows_per_file
        self._keys = list(keys)
        self._newest_first = list(newest_first)
        self._folders = [f"{path}/delta-{slot}" for slot in range(MAX_DELTAS + 1)]

    def exists(self) -> bool:
        """Return whether at least one upsert has been committed."""
        return bool(self._deltas())

    def read(self) -> DataFrame:
        """Return the current rows (empty before the first upsert). The result is valid until the next upsert ends."""
        deltas = self._deltas()
        df = self._scan(deltas)
        return self._newest(df) if len(deltas) > 1 else df.drop("_upsert")

    def read_matching(self, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match a row in ``wanted`` on the given key columns.

        File pruning uses the longest prefix of the table's key columns contained in ``keys``.
        """
        deltas = self._deltas()
        wanted = wanted.select(*keys).distinct()
        key_prefix = list(takewhile(lambda name: name in keys, self._keys))
        indexed_deltas = [
            delta
            for delta in deltas
            if key_prefix and filesystem.exists(self.spark, delta.ranges)
        ]
        files_by_upsert = (
            self._files_holding(indexed_deltas, wanted.select(*key_prefix))
            if indexed_deltas
            else {}
        )
        return self._newest(
            lookup(self._scan(deltas, files_by_upsert), wanted, keys, "left_semi")
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows idempotently. ``updates_df`` must have one row per key."""
        deltas = self._deltas()
        upsert_id = deltas[-1].last + 1 if deltas else 0
        df = updates_df.select(
            *[F.col(name).cast(data_type) for name, data_type in self.schema.items()]
        )
        deltas_to_compact = self._due_for_merging(deltas)
        if deltas_to_compact:
            df = self._newest(
                df.withColumn("_upsert", F.lit(upsert_id)).union(
                    self._scan(deltas_to_compact)
                )
            )
        folder = min(set(self._folders) - {delta.folder for delta in deltas})
        delta = _Delta(
            deltas_to_compact[0].first if deltas_to_compact else upsert_id,
            upsert_id,
            folder,
        )
        df.orderBy(*self._keys).write.option(
            "maxRecordsPerFile", self._rows_per_file
        ).parquet(folder, "overwrite")
        self._index(delta)
        filesystem.write_marker(
            self.spark, f"{folder}/_upserts", f"{delta.first} {delta.last}\n"
        )

    def _deltas(self) -> list[_Delta]:
        """Return the committed deltas not superseded by compaction, oldest first."""
        markers = {
            folder: filesystem.read_marker(self.spark, f"{folder}/_upserts") or ""
            for folder in self._folders
        }
        committed = [
            _Delta(*map(int, text.split()), folder)
            for folder, text in markers.items()
            if text.endswith("\n")
        ]
        return sorted(
            old
            for old in committed
            if not any(
                new.first <= old.first and new.last > old.last for new in committed
            )
        )

    def _due_for_merging(self, deltas: list[_Delta]) -> list[_Delta]:
        if len(deltas) < MAX_DELTAS:
            return []
        sizes = [estimate_input_bytes(self._scan([delta])) for delta in deltas]
        start = len(deltas) - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return deltas[start:]

    def _index(self, delta: _Delta) -> None:
        df = self._read(delta.folder)
        key = F.struct(*self._keys)
        if len(df.inputFiles()) > 1:
            file_stats = (
                F.lit(delta.last).alias("upsert"),
                F.min(key).alias("lowest"),
                F.max(key).alias("highest"),
            )
            df.groupBy(F.col("_metadata.file_name").alias("file")).agg(
                *file_stats
            ).write.parquet(delta.ranges)

    def _files_holding(
        self, deltas: list[_Delta], wanted: DataFrame
    ) -> dict[int, list[str]]:
        """Map each upsert ID to the files whose key range contains a key in ``wanted``.

        Lookup keys and range upper bounds are sorted together to avoid comparing every key with every file. A file
        matches if the largest lookup key at or below its upper bound is also at or above its lower bound.
        """

        def extract_key_prefix(bound_column: str) -> Column:
            return F.struct(
                *[F.col(bound_column)[name].alias(name) for name in wanted.columns]
            )

        ranges_df = self.spark.read.parquet(*[delta.ranges for delta in deltas])
        bounds_df = ranges_df.select(
            "upsert",
            "file",
            extract_key_prefix("lowest").alias("lowest"),
            extract_key_prefix("highest").alias("key"),
        )
        lookup_keys_df = wanted.select(
            *[F.struct(*wanted.columns).alias(name) for name in ("key", "asked")]
        )
        running_max_df = with_running_max(
            lookup_keys_df.unionByName(bounds_df, allowMissingColumns=True),
            [],
            ["key", "file"],
            "asked",
        )
        matching_files_df = (
            running_max_df.filter("asked >= lowest")
            .groupBy("upsert")
            .agg(F.collect_list("file"))
        )
        return {delta.last: [] for delta in deltas} | dict(matching_files_df.collect())

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(self.schema)).parquet(*paths)

    def _scan(
        self,
        deltas: list[_Delta],
        files_by_upsert: Mapping[int, list[str]] | None = None,
    ) -> DataFrame:
        def get_paths(delta: _Delta) -> list[str]:
            file_names = (files_by_upsert or {}).get(delta.last)
            return (
                [delta.folder]
                if file_names is None
                else [f"{delta.folder}/{name}" for name in file_names]
            )

        scans = [
            self._read(*get_paths(delta)).withColumn("_upsert", F.lit(delta.last))
            for delta in deltas
            if get_paths(delta)
        ]
        return reduce(
            DataFrame.union,
            scans
            or [schemas.empty_dataframe(self.spark, {**self.schema, "_upsert": "int"})],
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df, self._keys, [*self._newest_first, F.desc("_upsert")]
        ).drop("_upsert")
