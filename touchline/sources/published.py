"""Read and write the published outputs consumed by users and downstream jobs.

The training table, model, predictions, plans and reports are each stored at ``<root>/<name>`` and published through
``snapshots`` of their root. Outputs written within the same ``commit`` are updated atomically.
"""

import posixpath
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import filesystem, schemas
from touchline.errors import MissingOutputError
from touchline.functions.columns import map_lookup
from touchline.sources.snapshots import (
    TableLayout,
    Snapshot,
    commit,
    get_current_snapshot,
)

CSV_LAYOUT = TableLayout("csv")
CSV_BY_GAMEWEEK_LAYOUT = TableLayout("csv", ["season", "gw"])


def write_training(training: DataFrame, path: str) -> None:
    """Overwrite the training table, with declared columns first (null if missing from the feed), then any extras."""
    extra_columns, (root, name) = training.drop(
        *schemas.TRAINING
    ).columns, _split_output_path(path)
    casts = {
        column: F.col(column).cast(data_type)
        for column, data_type in schemas.TRAINING.items()
    }
    with commit(training.sparkSession, root) as txn:
        txn.replace(
            name,
            schemas.conform_to_schema(
                training, schemas.TRAINING, *extra_columns
            ).withColumns(casts),
            CSV_LAYOUT,
        )


def read_training(spark: SparkSession, path: str) -> DataFrame:
    """Read the training table using the schema it was written with."""
    snapshot, name = _resolve_published_output(spark, path, "training table")
    return snapshot.read(name)


def write_predictions(
    predictions: DataFrame, path: str, order_by: str = "rank"
) -> None:
    """Write predictions as CSV partitioned by season and gameweek, overwriting only the partitions in the input.

    A large gameweek spans several files. Ranking leaves its rows range-partitioned in ascending order,
    so the files are in rank order when sorted by name, without another shuffle.
    """
    root, name = _split_output_path(path)
    with commit(predictions.sparkSession, root) as txn:
        txn.replace_partitions(
            name,
            predictions.sortWithinPartitions("season", "gw", order_by),
            CSV_BY_GAMEWEEK_LAYOUT,
        )


def read_predictions(
    spark: SparkSession, path: str, gameweeks: Mapping[str, int] | None = None
) -> DataFrame:
    """Read published predictions, optionally for one gameweek per season. Requested gameweeks must exist."""
    snapshot, name = _resolve_published_output(spark, path, "predictions")
    for season, gw in (gameweeks or {}).items():
        if filesystem.get_partition_path(
            spark, season=season, gw=gw
        ) not in snapshot.folders(name):
            raise _missing_output_error(
                f"predictions for gameweek {gw} of {season}", path
            )
    df = snapshot.read(name)
    return (
        df
        if gameweeks is None
        else df.filter(F.col("gw") == map_lookup(F.col("season"), gameweeks))
    )


def write_plans(plans: DataFrame, path: str) -> None:
    """Overwrite the stored transfer plans for all managers."""
    root, name = _split_output_path(path)
    with commit(plans.sparkSession, root) as txn:
        txn.replace(name, plans)


def read_plans(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored transfer plans. The DataFrame stays valid after newer plans are published."""
    snapshot, name = _resolve_published_output(spark, path, "transfer plans")
    return snapshot.read(name)


def write_reports(
    reports: DataFrame, path: str, gameweeks: Mapping[str, int | None]
) -> None:
    """Write UTF-8 text reports to the given gameweek partition of each season, leaving other partitions unchanged.

    A partition is overwritten even when there are no reports for it, so stale advice is never served.
    """
    spark, (root, name) = reports.sparkSession, _split_output_path(path)
    with commit(spark, root) as txn:
        for season, gw in gameweeks.items():
            season_reports = reports.filter(F.col("season") == season).select(
                F.concat("report", F.lit("\n"))
            )
            txn.replace_files(
                name,
                season_reports.write.text,
                _report_partition_path(spark, season, gw),
            )


def get_report_folder(
    spark: SparkSession, path: str, season: str, gw: int | None
) -> str:
    """Return the folder containing the current text reports for a gameweek."""
    (snapshot, name), partition = _resolve_published_output(
        spark, path, "reports"
    ), _report_partition_path(spark, season, gw)
    if folder := snapshot.folders(name).get(partition):
        return folder
    raise _missing_output_error(f"reports for gameweek {gw} of {season}", path)


def save_model(model: PipelineModel, path: str) -> None:
    """Save the model with its feature names and settings, replacing any previous model."""
    root, name = _split_output_path(path)
    with commit(SparkSession.active(), root) as txn:
        txn.replace_files(name, model.save)


def find_model_folder(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the model published or saved directly at ``path``, or None if there is no model."""
    root, name = _split_output_path(path)
    if name in (snapshot := get_current_snapshot(spark, root)):
        return snapshot.folder(name)
    return str(path) if filesystem.exists(spark, f"{path}/metadata") else None


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a stored model."""
    if folder := find_model_folder(spark, path):
        return PipelineModel.load(folder)
    raise _missing_output_error("saved model", path)


def _report_partition_path(spark: SparkSession, season: str, gw: int | None) -> str:
    return filesystem.get_partition_path(
        spark, season=season, gw="unknown" if gw is None else gw
    )


def _split_output_path(path: str) -> tuple[str, str]:
    root, name = posixpath.split(str(path).rstrip("/"))
    return root or ".", name


def _resolve_published_output(
    spark: SparkSession, path: str, description: str
) -> tuple[Snapshot, str]:
    root, name = _split_output_path(path)
    if name not in (snapshot := get_current_snapshot(spark, root)):
        raise _missing_output_error(description, path)
    return snapshot, name


def _missing_output_error(description: str, path: str) -> MissingOutputError:
    return MissingOutputError(
        f"no {description} at {path}; run the stage that stores it first"
    )
