"""Leaderboard jobs based on the game's own forecast. They do not require a trained model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.calendar import get_next_gameweeks, with_next_gameweek
from touchline.operators.context import with_player_and_team
from touchline.operators.predictions import (
    bonus_earners,
    game_forecasts,
    leaders,
    leaders_by_position,
    rank_predictions,
)
from touchline.operators.versions import latest_per_player, newest_versions
from touchline.rules import LAST_GAMEWEEK
from touchline.sources.outputs import OutputPaths
from touchline.sources.published import read_predictions, write_predictions
from touchline.sources.tables import InputTables


def _get_next_gameweek_forecasts(tables: InputTables) -> DataFrame:
    stats = tables.stats_with("web_name", "now_cost", "ep_next")
    latest_stats = latest_per_player(
        with_next_gameweek(stats, get_next_gameweeks(tables.gameweeks))
    )
    enriched = with_player_and_team(latest_stats, tables.players, tables.teams)
    return game_forecasts(enriched.withColumn("gw", F.col("next_gw")))


def top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 players with the highest adjusted expected points for the next gameweek."""
    return leaders(_get_next_gameweek_forecasts(InputTables(spark, data_dir))).drop(
        "gw"
    )


def top_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players per outfield position and the top five goalkeepers for the next gameweek."""
    return leaders_by_position(
        _get_next_gameweek_forecasts(InputTables(spark, data_dir))
    ).drop("gw")


def bonus_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players who receive the defensive bonus for the next gameweek, with their overall rank."""
    return bonus_earners(
        rank_predictions(_get_next_gameweek_forecasts(InputTables(spark, data_dir)))
    ).drop("gw")


def publish_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gameweeks: Sequence[int] | None = None,
) -> DataFrame:
    """Backfill the ranked predictions archive for all or selected gameweeks, and return the archive."""
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    target_gameweeks = range(2, LAST_GAMEWEEK + 1) if gameweeks is None else gameweeks
    weekly_stats = newest_versions(
        tables.stats.filter(F.col("gw").isin([gw - 1 for gw in target_gameweeks]))
    )
    enriched = with_player_and_team(
        weekly_stats, tables.players, tables.teams, listed_name=True
    )
    write_predictions(
        rank_predictions(game_forecasts(enriched.withColumn("gw", F.col("gw") + 1))),
        outputs.predictions,
    )
    return read_predictions(spark, outputs.predictions)
