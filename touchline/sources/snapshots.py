"""Publish multiple outputs under one root atomically, with snapshot isolation for readers.

Data files are immutable. Each write goes to a new folder, ``<root>/<name>/snapshot_id=<id>``, and becomes visible only
once a numbered commit file in ``<root>/_commits`` references it. The highest-numbered file defines the current state:
it lists the folder of every partition of every output and is created atomically. A job killed at any step therefore
leaves the last complete snapshot intact, and a DataFrame that is being read stays valid while newer commits are made.
"""

import json
import uuid
from collections.abc import Callable, Container, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from touchline import filesystem, schemas
from touchline.errors import ConcurrentCommitError, MissingOutputError
from touchline.sources.buckets import read_bucketed, write_bucketed
from touchline.sources.formats import READ_OPTIONS, WRITE_OPTIONS

VERSION_COLUMN = "snapshot_id"

_UNPARTITIONED = ""
_open_transactions: ContextVar[tuple["Draft", ...]] = ContextVar(
    "open_drafts", default=()
)


@dataclass(frozen=True)
class TableLayout:
    """A table's file format, partitioning and bucketing. Only partitioned Parquet tables can be bucketed."""

    format: str = "parquet"
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int = 0


@dataclass(frozen=True)
class OutputManifest:
    """The layout and schema of a table or file output, and the version of each partition (e.g. ``season=a/gw=1``)."""

    layout: TableLayout
    schema: schemas.Schema
    versions: dict[str, str]


class Snapshot:
    """The outputs under a root as of one commit. Number 0 is the empty state before the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        outputs: dict[str, OutputManifest],
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.outputs = outputs

    @classmethod
    def load(cls, spark: SparkSession, root: str, number: int | None = None) -> Self:
        """Load the snapshot for commit ``number`` (the latest by default)."""
        root = filesystem.qualify_path(spark, str(root))
        if number is None:
            file_names = filesystem.children(spark, f"{root}/_commits")
            number = max(
                (
                    int(name.removesuffix(".json"))
                    for name in file_names
                    if name.endswith(".json")
                ),
                default=0,
            )
        commit_json = (
            filesystem.read_marker(spark, _commit_file_path(root, number))
            if number
            else "{}"
        )
        if commit_json is None:
            raise MissingOutputError(f"there is no commit {number} at {root}")
        entries = json.loads(commit_json).items()
        outputs = {
            name: OutputManifest(
                TableLayout(**entry["layout"]), entry["schema"], entry["versions"]
            )
            for name, entry in entries
        }
        return cls(spark, root, number, outputs)

    def __contains__(self, name: str) -> bool:
        return name in self.outputs

    def folders(self, name: str) -> dict[str, str]:
        """Map each partition of an output to its folder."""
        versions = self.outputs[name].versions.items()
        return {
            partition: f"{self.root}/{name}/{version}/{partition}".rstrip("/")
            for partition, version in versions
        }

    def folder(self, name: str) -> str:
        """Return the folder of an unpartitioned output."""
        return self.folders(name)[_UNPARTITIONED]

    def read(self, name: str, partitions: Container[str] | None = None) -> DataFrame:
        """Read a table or selected ``partitions`` with the stored schema, in one scan that supports pruning."""
        manifest = self.outputs[name]
        base_path = f"{self.root}/{name}"
        folders = {
            partition: path
            for partition, path in self.folders(name).items()
            if partitions is None or partition in partitions
        }
        layout = manifest.layout
        if not folders:
            return schemas.empty_dataframe(self.spark, manifest.schema)
        if layout.bucket_by:
            df = read_bucketed(
                self.spark,
                base_path,
                folders,
                manifest.schema,
                layout.bucket_by,
                layout.buckets,
            )
        else:
            reader = self.spark.read.options(
                basePath=base_path, **READ_OPTIONS[layout.format]
            )
            df = reader.load(
                list(folders.values()), layout.format, schemas.to_ddl(manifest.schema)
            )
        return df.select(*[f"`{column}`" for column in manifest.schema])

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Read a Parquet table as a file stream. When resumed on a later commit, it emits the rewritten partitions."""
        base_path = f"{self.root}/{name}"
        relative_paths = ",".join(
            folder.removeprefix(f"{base_path}/")
            for folder in self.folders(name).values()
        )
        return (
            reader.option("basePath", base_path)
            .parquet(f"{base_path}/{{{relative_paths or 'nothing'}}}")
            .drop(VERSION_COLUMN)
        )


class Draft(Snapshot):
    """An open transaction that builds the next commit. Reads include its own uncommitted writes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        outputs: dict[str, OutputManifest],
    ):
        super().__init__(spark, root, number, outputs)
        self._base = dict(outputs)
        self._written: list[str] = []

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Replace an entire table."""
        self.outputs[name] = OutputManifest(
            layout, dict(df.dtypes), self._write(name, df, layout)
        )

    def can_patch(self, name: str, df: DataFrame) -> bool:
        """Return whether the table exists and its stored partitions are schema-compatible with ``df``."""
        if name not in self:
            return False
        manifest = self.outputs[name]
        if manifest.layout.format == "parquet":
            return manifest.schema.items() <= set(df.dtypes)
        return list(manifest.schema.items()) == df.dtypes

    def replace_partitions(self, name: str, df: DataFrame, layout: TableLayout) -> None:
        """Replace only the partitions present in ``df``. An existing table keeps its current layout."""
        if name in self and not self.can_patch(name, df):
            raise ValueError(
                f"the columns of {name} have changed, so it must be replaced whole"
            )
        manifest = self.outputs.get(name, OutputManifest(layout, {}, {}))
        versions = manifest.versions | self._write(name, df, manifest.layout)
        self.outputs[name] = OutputManifest(manifest.layout, dict(df.dtypes), versions)

    def replace_files(
        self,
        name: str,
        write_fn: Callable[[str], None],
        partition: str = _UNPARTITIONED,
    ) -> None:
        """Replace a non-table output, such as a model, or one of its partitions, such as a gameweek's reports.

        ``write_fn`` is called with a path that does not exist yet.
        """
        version, folder = self._new_version(name)
        write_fn(f"{folder}/{partition}".rstrip("/"))
        existing_versions = self.outputs[name].versions if name in self else {}
        self.outputs[name] = OutputManifest(
            TableLayout("files"), {}, existing_versions | {partition: version}
        )

    def restore(self, snapshot: Snapshot, *names: str) -> None:
        """Restore the named outputs (all by default) to an earlier snapshot. No data is copied or deleted.

        Outputs absent from that snapshot are unpublished. Outputs whose files have been deleted cannot be restored.
        """
        for name in names or {*self.outputs, *snapshot.outputs}:
            if name in snapshot:
                if not all(
                    filesystem.exists(self.spark, folder)
                    for folder in snapshot.folders(name).values()
                ):
                    raise MissingOutputError(
                        f"the files of {name} in commit {snapshot.number} are gone"
                    )
                self.outputs[name] = snapshot.outputs[name]
            elif self.outputs.pop(name, None) is None:
                raise MissingOutputError(f"there is no {name} at {self.root}")

    def _new_version(self, name: str) -> tuple[str, str]:
        version = f"{VERSION_COLUMN}={self.number + 1:06}-{uuid.uuid4().hex[:12]}"
        self._written.append(f"{self.root}/{name}/{version}")
        return version, self._written[-1]

    def _write(self, name: str, df: DataFrame, layout: TableLayout) -> dict[str, str]:
        version, folder = self._new_version(name)
        if layout.bucket_by:
            write_bucketed(
                df, folder, layout.partition_by, layout.bucket_by, layout.buckets
            )
        else:
            df.write.partitionBy(*layout.partition_by).save(
                folder, layout.format, **WRITE_OPTIONS[layout.format]
            )
        partition_paths = [folder]
        for _ in layout.partition_by:
            partition_paths = [
                f"{path}/{child}"
                for path in partition_paths
                for child in filesystem.children(self.spark, path)
                if "=" in child
            ]
        return {path[len(folder) + 1 :]: version for path in partition_paths}

    def _publish(self) -> None:
        """Commit optimistically. Rebase onto any concurrent commit, or abort if it changed the same outputs."""
        changed_names = _changed_keys(self._base, self.outputs)
        number = self.number
        outputs = self.outputs
        while changed_names and not filesystem.create_file_atomically(
            self.spark,
            _commit_file_path(self.root, number + 1),
            _serialize_outputs(outputs),
        ):
            concurrent_commit = Snapshot.load(self.spark, self.root, number + 1)
            if changed_names & _changed_keys(self._base, concurrent_commit.outputs):
                self._abandon()
                raise ConcurrentCommitError(
                    f"another job committed to {self.root} first; run this one again"
                )
            other_outputs = {
                name: manifest
                for name, manifest in concurrent_commit.outputs.items()
                if name not in changed_names
            }
            number = concurrent_commit.number
            outputs = other_outputs | {
                name: self.outputs[name] for name in changed_names if name in self
            }

    def _abandon(self) -> None:
        for folder in self._written:
            filesystem.delete_directory(self.spark, folder)


def get_current_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """Return the job's open transaction on ``root`` if it has one, otherwise the latest snapshot."""
    return _find_open_transaction(spark, root) or Snapshot.load(spark, root)


@contextmanager
def commit(spark: SparkSession, root: str) -> Iterator[Draft]:
    """Open a transaction that commits on exit and aborts on error. Nested blocks join the outer transaction.

    Jobs may run concurrently. If two change the same output, the later commit is rejected.
    """
    if txn := _find_open_transaction(spark, root):
        yield txn
        return
    txn = Draft.load(spark, root)
    token = _open_transactions.set((*_open_transactions.get(), txn))
    try:
        yield txn
    except Exception:
        txn._abandon()
        raise
    finally:
        _open_transactions.reset(token)
    txn._publish()


def roll_back(spark: SparkSession, root: str, number: int, *names: str) -> None:
    """Roll back the named outputs (all by default) to an earlier commit.

    The rollback is itself a commit, so it can be undone. A stream that already read the rolled-back rows keeps them.
    """
    with commit(spark, root) as txn:
        txn.restore(Snapshot.load(spark, root, number), *names)


def list_expired_folders(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """List the folders that none of the last ``keep`` commits references and no running job can still commit.

    The library never deletes them; cleanup is left to the caller, who knows the retention readers and history need.
    """
    latest = Snapshot.load(spark, root)
    retained = [
        latest,
        *[
            Snapshot.load(spark, root, n)
            for n in range(max(1, latest.number - keep + 1), latest.number)
        ],
    ]
    referenced_versions = {
        version
        for snapshot in retained
        for manifest in snapshot.outputs.values()
        for version in manifest.versions.values()
    }

    def is_superseded(name: str, version: str) -> bool:
        """Return whether the output has changed since the base commit of the job that wrote this version."""
        base_number = (
            int(version.removeprefix(f"{VERSION_COLUMN}=").partition("-")[0]) - 1
        )
        return (
            base_number < latest.number
            and Snapshot.load(spark, root, base_number).outputs.get(name)
            != latest.outputs[name]
        )

    return [
        f"{latest.root}/{name}/{version}"
        for name in latest.outputs
        for version in filesystem.children(spark, f"{latest.root}/{name}")
        if version.startswith(f"{VERSION_COLUMN}=")
        and version not in referenced_versions
        and is_superseded(name, version)
    ]


def _find_open_transaction(spark: SparkSession, root: str) -> Draft | None:
    return next(
        (
            txn
            for txn in _open_transactions.get()
            if txn.root == filesystem.qualify_path(spark, str(root))
        ),
        None,
    )


def _changed_keys(
    before: dict[str, OutputManifest], after: dict[str, OutputManifest]
) -> set[str]:
    return {name for name in {*before, *after} if before.get(name) != after.get(name)}


def _serialize_outputs(outputs: dict[str, OutputManifest]) -> str:
    return json.dumps(
        {name: asdict(manifest) for name, manifest in outputs.items()}, indent=1
    )


def _commit_file_path(root: str, number: int) -> str:
    return f"{root}/_commits/{number:06}.json"
