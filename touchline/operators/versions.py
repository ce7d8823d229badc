"""Deduplicate the statistics feed, which contains duplicates and corrections, to the latest record versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ranking import first_per_key

PLAYER_KEY = ["season", "player_id"]
PLAYER_WEEK_KEY = ["season", "player_id", "gw"]
GAMEWEEK_KEY = ["season", "gw"]

# Spark falls back to full row comparison when the first sort key ties, so statistics windows never put the season first.
_PLAYER_KEY_ID_FIRST = ["player_id", "season"]


def repartition_by_player(stats: DataFrame) -> DataFrame:
    """Repartition by player and season, so that downstream windows and joins reuse a single shuffle."""
    return stats.repartition(*_PLAYER_KEY_ID_FIRST)


def newest_versions(stats: DataFrame) -> DataFrame:
    """Return the latest published version for each player and gameweek."""
    return first_per_key(stats, [*_PLAYER_KEY_ID_FIRST, "gw"], [F.desc("stat_id")])


def latest_first_order() -> list[Column]:
    """Return a latest-first sort order in which a late correction to an old gameweek never outranks a newer gameweek."""
    return [F.desc("gw"), F.desc("stat_id")]


def latest_per_player(stats: DataFrame) -> DataFrame:
    """Return the latest record for each player. Nulls are not filled from older records."""
    return first_per_key(stats, _PLAYER_KEY_ID_FIRST, latest_first_order())


def get_gameweek_stats(stats: DataFrame, gw: int) -> DataFrame:
    """Return the latest record for each player with statistics in the gameweek."""
    return newest_versions(stats.filter(F.col("gw") == gw))


def shift_by_gameweeks(column: Column | str, offset: int) -> Column:
    """Return the player's value ``offset`` gameweeks later (earlier if negative), or null across a gameweek gap.

    The input must have one row per player and gameweek, which also bounds each window to one season's length.
    """
    player_window = Window.partitionBy(*_PLAYER_KEY_ID_FIRST).orderBy("gw")
    is_contiguous = (
        F.lead("gw", offset).over(player_window).cast("bigint") - F.col("gw") == offset
    )
    return F.when(is_contiguous, F.lead(column, offset).over(player_window))


def forecast_pairs(stats: DataFrame) -> DataFrame:
    """Pair the game's own ``forecast`` for each gameweek with the ``actual`` points scored."""
    pairs = newest_versions(stats).select(
        *PLAYER_WEEK_KEY,
        F.col("ep_next").alias("forecast"),
        shift_by_gameweeks("event_points", 1).alias("actual")
    )
    return pairs.dropna().withColumn("gw", F.col("gw") + 1)
