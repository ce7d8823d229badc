"""Run the weekly pipeline: ``python -m touchline DATA_DIR OUTPUT_DIR --retrain --predict --suggest``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from touchline import schemas
from touchline.errors import MissingOutputError
from touchline.plans.weekly import store_inputs, weekly_run
from touchline.session import build_session
from touchline.sources.outputs import OutputPaths
from touchline.sources.season_files import list_downloaded_files
from touchline.sources.squad_documents import read_managers


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the chosen stages. They always run in the order retrain, predict, suggest."""
    parser = argparse.ArgumentParser(prog="touchline", description=main.__doc__)
    parser.add_argument(
        "data_dir",
        help="folder of the input tables, or with --downloads of <feed>/<season> folders",
    )
    parser.add_argument(
        "output_dir",
        help="folder for the training table, model, predictions, plans and reports",
    )
    parser.add_argument(
        "--retrain",
        action="store_true",
        help="rebuild the training table and fit the model",
    )
    parser.add_argument(
        "--predict",
        action="store_true",
        help="publish predictions for the next gameweek",
    )
    parser.add_argument(
        "--suggest",
        action="store_true",
        help="plan transfers and write a report per manager",
    )
    parser.add_argument(
        "--downloads",
        action="store_true",
        help="first build the input tables from CSV downloads",
    )
    parser.add_argument(
        "--squads", help="with --downloads: JSON lines of squad documents"
    )
    parser.add_argument(
        "--wishes",
        help="with --downloads: JSON lines of keep, sell and consider wishes",
    )
    args = parser.parse_args(arguments)
    if not (args.retrain or args.predict or args.suggest):
        parser.error("choose at least one of --retrain, --predict and --suggest")
    if (args.squads or args.wishes) and not args.downloads:
        parser.error("--squads and --wishes go with --downloads")
    if args.downloads and args.suggest and not args.squads:
        parser.error("--suggest from downloads needs --squads")

    spark = build_session()
    data_dir = _ingest_downloads(spark, args) if args.downloads else args.data_dir
    try:
        weekly_run(
            spark, data_dir, args.output_dir, args.retrain, args.predict, args.suggest
        )
    except MissingOutputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _ingest_downloads(spark: SparkSession, args: argparse.Namespace) -> str:
    outputs = OutputPaths(spark, args.output_dir)
    prefs_reader = spark.read.schema(schemas.to_ddl(schemas.MANAGER_PREFS))
    managers_df = read_managers(spark, args.squads, outputs) if args.squads else None
    prefs_df = prefs_reader.json(args.wishes, mode="FAILFAST") if args.wishes else None
    return store_inputs(
        list_downloaded_files(spark, args.data_dir), managers_df, prefs_df, outputs
    ).data_dir


if __name__ == "__main__":
    main()
