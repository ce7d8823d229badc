"""Club schedules, fixture difficulty and the effect of opponent strength on points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scoring import elo_diff
from touchline.operators.calendar import (
    all_gameweeks,
    horizon_gameweeks,
    filter_upcoming_gameweeks,
    get_next_gameweeks,
    with_next_gameweek,
)
from touchline.operators.context import (
    CLUB_KEY,
    CLUB_WEEK_KEY,
    OPPONENT_COLUMNS,
    get_club_matches,
    get_loaded_gameweeks,
    with_opponent,
    with_player_and_team,
)
from touchline.operators.joins import lookup
from touchline.operators.ranking import with_rank
from touchline.operators.versions import GAMEWEEK_KEY, newest_versions
from touchline.rules import HORIZON_GAMEWEEKS
from touchline.sources.tables import InputTables

ELO_BAND_WIDTH = 100


def club_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's schedule, flagging blank and double gameweeks and showing the opponent the model uses."""
    tables = InputTables(spark, data_dir)
    match_counts = (
        get_club_matches(tables.fixtures)
        .groupBy(*CLUB_WEEK_KEY)
        .agg(F.count("*").cast("int").alias("matches"))
    )
    loaded_gameweeks = get_loaded_gameweeks(tables.fixtures).withColumn(
        "is_loaded", F.lit(True)
    )
    club_weeks = with_opponent(
        tables.teams.withColumn("gw", F.explode(all_gameweeks())), tables.fixtures
    )
    schedule = lookup(
        club_weeks.join(match_counts, CLUB_WEEK_KEY, "left"),
        loaded_gameweeks,
        GAMEWEEK_KEY,
        "left",
    ).fillna({"matches": 0})
    gameweek_type = (
        F.when(F.isnull("is_loaded"), "missing")
        .when(F.col("matches") == 0, "blank")
        .when(F.col("matches") == 1, "single")
        .otherwise("double")
    )
    return schedule.select(
        *CLUB_KEY,
        "gw",
        "team_id",
        "matches",
        gameweek_type.alias("kind"),
        *OPPONENT_COLUMNS
    )


def fixture_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clubs by mean opponent Elo over the next five gameweeks, easiest first."""
    tables = InputTables(spark, data_dir)
    next_gameweeks = get_next_gameweeks(tables.gameweeks)
    clubs = with_next_gameweek(tables.teams, next_gameweeks).withColumn(
        "gw", F.explode_outer(horizon_gameweeks(F.col("next_gw")))
    )
    club_weeks = with_opponent(
        clubs,
        filter_upcoming_gameweeks(tables.fixtures, next_gameweeks, HORIZON_GAMEWEEKS),
    )
    outlook = club_weeks.groupBy(*CLUB_KEY, "next_gw").agg(
        (F.count("gw") - F.count("is_home")).cast("int").alias("blanks"),
        F.count_if("is_home").cast("int").alias("home_games"),
        F.round(F.avg("opponent_elo"), 6).alias("mean_opponent_elo"),
    )
    return with_rank(
        outlook, ["season"], [F.asc_nulls_last("mean_opponent_elo"), "team_code"]
    )


def opponent_strength_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points by position, home or away, and banded Elo difference to the opponent."""
    tables = InputTables(spark, data_dir)
    enriched_stats = with_player_and_team(
        newest_versions(tables.stats), tables.players, tables.teams
    )
    elo_band = (
        F.floor(elo_diff(F.col("team_elo"), F.col("opponent_elo")) / ELO_BAND_WIDTH)
        * ELO_BAND_WIDTH
    )
    return (
        with_opponent(enriched_stats, tables.fixtures)
        .select("position", "is_home", elo_band.alias("elo_band"), "event_points")
        .dropna()
        .groupBy("position", "is_home", "elo_band")
        .agg(
            F.count("*").alias("player_weeks"),
            F.avg("event_points").alias("mean_points"),
            F.max("event_points").alias("max_points"),
        )
    )
