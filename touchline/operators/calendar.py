"""Season and gameweek filters and expressions.

There is only one season per year, so the labels are collected to the driver. Filters on these literals
are pushed down to the scans, which lets Spark skip the files of other seasons.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.errors import NoNextGameweekError
from touchline.functions.columns import map_lookup
from touchline.rules import HORIZON_GAMEWEEKS, LAST_GAMEWEEK


def list_seasons(df: DataFrame) -> list[str]:
    """Return the distinct seasons, oldest first."""
    return sorted(row.season for row in df.select("season").distinct().collect())


def filter_seasons(df: DataFrame, seasons: Iterable[str]) -> DataFrame:
    """Filter to the given seasons."""
    return df.filter(F.col("season").isin(list(seasons)))


def filter_matching_seasons(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Filter to the seasons present in ``other_df``."""
    return filter_seasons(df, list_seasons(other_df))


def preceding_season(season: Column, seasons: Iterable[str]) -> Column:
    """Return the latest of ``seasons`` before ``season``, or null if there is none."""
    candidates = [
        F.when(season > label, label) for label in sorted(seasons, reverse=True)
    ]
    return F.coalesce(*candidates, F.lit(None).cast("string"))


def get_next_gameweeks(gameweeks: DataFrame, required: bool = False) -> dict[str, int]:
    """Return the gameweek to predict for each active season: the earliest one flagged ``is_next``."""
    next_gw_df = gameweeks.filter("is_next").groupBy("season").agg(F.min("id"))
    next_gameweeks = dict(next_gw_df.collect())
    if required and not next_gameweeks:
        raise NoNextGameweekError("no season has a gameweek flagged is_next")
    return next_gameweeks


def with_next_gameweek(df: DataFrame, next_gameweeks: Mapping[str, int]) -> DataFrame:
    """Filter to active seasons and add each season's ``next_gw``."""
    return filter_seasons(df, next_gameweeks).withColumn(
        "next_gw", map_lookup(F.col("season"), next_gameweeks).cast("int")
    )


def filter_upcoming_gameweeks(
    df: DataFrame, next_gameweeks: Mapping[str, int], length: int = 1
) -> DataFrame:
    """Filter to the next ``length`` gameweeks of each active season."""
    conditions = [
        (F.col("season") == season) & F.col("gw").between(gw, gw + length - 1)
        for season, gw in next_gameweeks.items()
    ]
    return df.filter(reduce(or_, conditions, F.lit(False)))


def filter_gameweeks(
    df: DataFrame, gameweeks: Mapping[str, Iterable[int]]
) -> DataFrame:
    """Filter to the given gameweeks of each season."""
    conditions = [
        (F.col("season") == season) & F.col("gw").isin(sorted(gws))
        for season, gws in gameweeks.items()
    ]
    return df.filter(reduce(or_, conditions, F.lit(False)))


def all_gameweeks() -> Column:
    """Return an array of all gameweeks in a season."""
    return F.sequence(F.lit(1), F.lit(LAST_GAMEWEEK))


def horizon_gameweeks(next_gw: Column, length: int = HORIZON_GAMEWEEKS) -> Column:
    """Return an array of ``length`` gameweeks starting at ``next_gw``, truncated at the end of the season."""
    return F.filter(
        F.sequence(next_gw, next_gw + (length - 1)), lambda gw: gw <= LAST_GAMEWEEK
    )
