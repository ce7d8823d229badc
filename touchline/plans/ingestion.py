"""Ingest raw downloads into typed tables. Unparseable records are quarantined with a reason, never dropped.

Each table is committed atomically with its quarantined records, so both always reflect the same downloads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.columns import map_lookup
from touchline.functions.csv_text import split_fields
from touchline.functions.numbers import to_millions
from touchline.operators.context import (
    OPPONENT_COLUMNS,
    Schedule,
    get_first_fixtures,
    build_training_rows,
)
from touchline.operators.joins import lookup
from touchline.operators.ranking import first_per_key
from touchline.operators.versions import GAMEWEEK_KEY, PLAYER_WEEK_KEY
from touchline.sources import season_files
from touchline.sources.csv_lines import InlineFiles
from touchline.sources.outputs import OutputPaths
from touchline.sources.published import read_training, write_training
from touchline.sources.season_files import (
    LoadResult,
    load_files,
    load_fixtures,
    path_segment,
    write_quarantine,
)
from touchline.sources.snapshots import TableLayout, commit
from touchline.sources.squad_documents import OK, parse_responses
from touchline.sources.tables import InputTables, normalize_teams
from touchline.workspace import stage


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each source file before loading: its type, whether it is superseded, missing columns and ragged rows."""
    kind_by_file_name = {
        name: spec.name for spec in season_files.FILE_SPECS for name in spec.file_names
    }
    expected_cols = {
        spec.name: F.lit(list(spec.expected)) for spec in season_files.FILE_SPECS
    }
    parsed_files = InlineFiles(
        season_files.with_current_flag(InputTables(spark, data_dir).files)
    ).heads.withColumns(
        {
            "kind": F.coalesce(
                map_lookup(path_segment(-1), kind_by_file_name), F.lit("other")
            ),
            "widths": F.transform(
                F.array_remove("lines", ""), lambda line: F.size(split_fields(line))
            ),
        }
    )
    audit = parsed_files.select(
        "file_id",
        "path",
        "kind",
        "is_current",
        season_files.missing_columns(
            F.coalesce(map_lookup(F.col("kind"), expected_cols), F.array())
        ).alias("missing"),
        F.greatest(F.size("widths") - 1, F.lit(0)).cast("bigint").alias("records"),
        F.size(F.array_remove("widths", F.size("header")))
        .cast("bigint")
        .alias("ragged"),
    )
    has_valid_schema = (F.col("kind") != "other") & (F.size("missing") == 0)
    return audit.withColumn(
        "loadable", has_valid_schema & (F.col("records") > F.col("ragged"))
    )


def ingest_player_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the player stats files from both directory layouts into one typed table partitioned by season."""
    outputs = OutputPaths(spark, output_dir)
    load_result = load_files(InputTables(spark, data_dir).files, season_files.STATS)
    stats = load_result.records.select(
        "file_id", "line_no", "season", *schemas.STATS_FILE
    )
    with commit(spark, outputs.root) as txn:
        write_quarantine(outputs, "playerstats", load_result)
        txn.replace("loaded_playerstats", stats, TableLayout(partition_by=["season"]))
    return stats


def ingest_fixtures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gameweeks: Sequence[int] | None = None,
) -> DataFrame:
    """Load the fixture files for all or selected gameweeks, preserving match order.

    When `gameweeks` is given, the partitions of all other gameweeks are left unchanged.
    """
    outputs = OutputPaths(spark, output_dir)
    load_result = load_fixtures(InputTables(spark, data_dir).files, gameweeks)
    fixtures = load_result.records.select(
        "file_id", "fixture_seq", *GAMEWEEK_KEY, *schemas.FIXTURES_FILE
    )
    repartitioned = fixtures.repartitionByRange(
        spark.sparkContext.defaultParallelism, *GAMEWEEK_KEY, "file_id"
    )
    with commit(spark, outputs.root) as txn:
        write_quarantine(outputs, "fixtures", load_result)
        write_fn = txn.replace if gameweeks is None else txn.replace_partitions
        write_fn(
            "loaded_fixtures", repartitioned, TableLayout(partition_by=GAMEWEEK_KEY)
        )
    return fixtures


def store_responses(responses: DataFrame, outputs: OutputPaths) -> DataFrame:
    """Parse and deduplicate responses, write the valid ones and quarantine the rest. Return all with their outcome."""
    is_valid = F.col("outcome") == OK
    parsed = parse_responses(responses).withColumn(
        "body", F.when(~is_valid, F.col("body"))
    )
    deduplicated = stage(first_per_key(parsed, ["response_id"], ["landed_at"]))
    with commit(responses.sparkSession, outputs.root) as txn:
        txn.replace(
            "squad_documents",
            deduplicated.filter(is_valid).drop("http_status", "body", "outcome"),
        )
        outputs.quarantine(
            "responses",
            deduplicated.filter(~is_valid).select(*schemas.SQUAD_RESPONSES, "outcome"),
        )
    return deduplicated


def ingest_squad_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw squad responses into picks, free transfers and bank, with a failure reason for each invalid one."""
    responses = store_responses(
        InputTables(spark, data_dir).responses, OutputPaths(spark, output_dir)
    )
    is_valid = F.col("outcome") == OK
    return responses.select(
        "response_id",
        "manager_id",
        *GAMEWEEK_KEY,
        "outcome",
        F.when(is_valid, F.col("picks.element")).alias("elements"),
        F.when(is_valid, F.col("free_transfers")).alias("free_transfers"),
        F.when(is_valid, to_millions(F.col("bank_tenths"))).alias("bank"),
    )


def store_training_from_files(
    files: DataFrame, stats: LoadResult, outputs: OutputPaths
) -> None:
    """Join the loaded stats to the players, teams and fixtures in `files`, and write the training table."""
    players, teams = (
        load_files(files, spec) for spec in (season_files.PLAYERS, season_files.TEAMS)
    )
    fixtures = load_fixtures(files)
    training = build_training_rows(
        stats.last_per_key().withColumnRenamed("id", "player_id"),
        players.last_per_key(),
        normalize_teams(teams.last_per_key()),
        Schedule.of(
            fixtures.records.withColumn("fixture_seq", F.struct("file_id", "line_no"))
        ),
    )
    with commit(files.sparkSession, outputs.root):
        write_quarantine(outputs, "season_files", stats, players, teams, fixtures)
        write_training(training, outputs.training)


def import_season_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a training table with all stats columns from the raw season directories, and return its main columns."""
    files = InputTables(spark, data_dir).files
    outputs = OutputPaths(spark, output_dir)
    store_training_from_files(
        files, load_files(files, season_files.STATS, keep_unknown=True), outputs
    )
    return read_training(spark, outputs.training).select(
        *PLAYER_WEEK_KEY,
        "event_points",
        "total_points",
        "now_cost",
        "form",
        "web_name",
        "position",
        "team_id",
        "team_elo",
        "opponent_elo",
        "is_home",
    )


def next_fixtures_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each team's next opponent from the latest weekly download, parsing only that gameweek's fixture file.

    Feeds with no next gameweek, or no usable fixtures for it, are reported in a summary.
    """
    files = InputTables(spark, data_dir).files
    outputs = OutputPaths(spark, output_dir)
    feed_key = ["feed", "season"]
    calendars = load_files(
        files.filter(path_segment(4).isNull()), season_files.GAMEWEEKS
    )
    next_gameweeks = first_per_key(
        calendars.records.filter("is_next"), feed_key, ["line_no"]
    ).select(
        *feed_key,
        F.col("id").alias("next_gw"),
        F.concat(
            "feed",
            F.lit("/"),
            "season",
            F.lit("/By Gameweek/GW"),
            "id",
            F.lit("/fixtures.csv"),
        ).alias("path"),
    )
    fixtures = load_files(
        lookup(files, next_gameweeks, ["path"], "left_semi"), season_files.FIXTURES
    ).records

    is_in_season_layout = path_segment(3).endswith(".csv") | (
        path_segment(3) == "By Gameweek"
    )
    feeds = (
        files.filter(is_in_season_layout)
        .select(path_segment(1), path_segment(2))
        .toDF(*feed_key)
        .distinct()
    )
    unmatched_feeds = feeds.join(next_gameweeks, feed_key, "left").join(
        fixtures.select(*feed_key).distinct(), feed_key, "left_anti"
    )
    reason = F.when(F.isnull("next_gw"), "no next gameweek").otherwise(
        "no usable fixture file"
    )
    outputs.summarise(
        "feeds_without_fixtures",
        unmatched_feeds.select(*feed_key, "next_gw", reason.alias("problem")),
    )

    sequenced = fixtures.withColumns(
        {"gw": season_files.gameweek_from_path(), "fixture_seq": F.col("line_no")}
    )
    opponents = get_first_fixtures(sequenced, "feed")
    return opponents.select(
        *feed_key, "team_id", F.col("gw").alias("next_gw"), *OPPONENT_COLUMNS
    )
