"""Join statistics to players, clubs and opponents. Ids are reassigned each season, so all join keys include it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.calendar import filter_upcoming_gameweeks, filter_gameweeks
from touchline.operators.joins import lookup
from touchline.operators.ranking import first_per_key
from touchline.operators.sizing import fits_broadcast
from touchline.operators.versions import GAMEWEEK_KEY, PLAYER_KEY, PLAYER_WEEK_KEY
from touchline.rules import LAST_GAMEWEEK
from touchline.workspace import stage

CLUB_KEY = ["season", "team_code"]
CLUB_WEEK_KEY = ["season", "gw", "team_id"]
OPPONENT_COLUMNS = ["opponent_team_id", "opponent_elo", "is_home"]

_MATCH_COLUMNS = ["opponent_elo", "is_home"]


def with_player(
    stats: DataFrame, players: DataFrame, listed_name: bool = False
) -> DataFrame:
    """Add position and club code to deduplicated statistics, and drop unknown players.

    The feed includes player names only for the active season. Set ``listed_name`` to take the name
    from the players table instead, which historical data requires.
    """
    return _join_players(stats, players.select(*schemas.PLAYERS), listed_name)


def with_player_and_team(
    stats: DataFrame, players: DataFrame, teams: DataFrame, listed_name: bool = False
) -> DataFrame:
    """Like ``with_player``, but also add the club's id, name and rating, and drop rows without a known club.

    If ``teams`` is too large to broadcast, it is joined to ``players`` first to avoid an extra shuffle
    of the much larger statistics table.
    """
    if fits_broadcast(teams):
        return lookup(with_player(stats, players, listed_name), teams, CLUB_KEY)
    return _join_players(
        stats, lookup(players.select(*schemas.PLAYERS), teams, CLUB_KEY), listed_name
    )


def _join_players(stats: DataFrame, players: DataFrame, listed_name: bool) -> DataFrame:
    if listed_name:
        return stats.drop("web_name").join(players, PLAYER_KEY)
    return stats.join(players.drop("web_name"), PLAYER_KEY)


def explode_fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Explode each fixture into one row per known team, so a home-or-away match is an equi-join on ``team_id``."""
    sides = [
        F.struct(
            F.col(f"{side}_team").alias("team_id"),
            F.col(f"{opponent_side}_team").alias("opponent_team_id"),
            F.col(f"{opponent_side}_team_elo").alias("opponent_elo"),
            F.lit(side == "home").alias("is_home"),
        )
        for side, opponent_side in (("home", "away"), ("away", "home"))
    ]
    return fixtures.select("*", F.inline(F.array(*sides))).filter(
        F.isnotnull("team_id")
    )


def get_first_fixtures(fixtures: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each club's opponent in its first listed fixture of a gameweek, the only fixture the model uses."""
    keys = [*extra_keys, *CLUB_WEEK_KEY]
    return first_per_key(
        explode_fixture_sides(fixtures), keys, ["fixture_seq", F.desc("is_home")]
    ).select(*keys, *OPPONENT_COLUMNS)


def get_club_matches(fixtures: DataFrame) -> DataFrame:
    """Return one row per club and match, deduplicating repeated fixtures."""
    keys = [*CLUB_WEEK_KEY, "home_team", "away_team"]
    matches = first_per_key(
        explode_fixture_sides(fixtures), keys, ["fixture_seq", F.desc("is_home")]
    )
    return matches.select(*CLUB_WEEK_KEY, "fixture_seq", *OPPONENT_COLUMNS)


def with_opponent(df: DataFrame, fixtures: DataFrame, gw: str = "gw") -> DataFrame:
    """Add the club's opponent for the gameweek in column ``gw``. Clubs without a match get nulls."""
    return Schedule.of(fixtures).with_opponent(df, gw)


def with_next_opponent(
    df: DataFrame, fixtures: DataFrame, next_gameweeks: Mapping[str, int]
) -> DataFrame:
    """Add the club's opponent for ``next_gw``, regardless of the row's gameweek. Other fixtures are not read."""
    return with_opponent(
        df, filter_upcoming_gameweeks(fixtures, next_gameweeks), gw="next_gw"
    )


def get_loaded_gameweeks(fixtures: DataFrame) -> DataFrame:
    """Return the gameweeks that have at least one fixture."""
    return (
        fixtures.filter(F.col("gw").between(1, LAST_GAMEWEEK))
        .select(*GAMEWEEK_KEY)
        .distinct()
    )


@dataclass(frozen=True)
class Schedule:
    """Fixture lookup tables for statistics: the results of ``get_loaded_gameweeks`` and ``get_first_fixtures``."""

    loaded: DataFrame
    opponents: DataFrame

    @classmethod
    def of(cls, fixtures: DataFrame) -> "Schedule":
        """Build a lazily evaluated schedule from ``fixtures``."""
        return cls(get_loaded_gameweeks(fixtures), get_first_fixtures(fixtures))

    def staged(self) -> "Schedule":
        """Return a materialized copy for reuse across streaming micro-batches."""
        return Schedule(stage(self.loaded), stage(self.opponents))

    def with_opponent(self, df: DataFrame, gw: str = "gw") -> DataFrame:
        """Add the club's opponent for the gameweek in column ``gw``."""
        return lookup(
            df,
            self.opponents.withColumnRenamed("gw", gw),
            ["season", gw, "team_id"],
            "left",
        )


def build_training_rows(
    weekly_stats: DataFrame, players: DataFrame, teams: DataFrame, schedule: Schedule
) -> DataFrame:
    """Add club and opponent to statistics that have one row per player and gameweek.

    A gameweek with no fixtures is treated as a failed load, and its rows are dropped. A club with no
    fixture in a loaded gameweek has a blank gameweek, and its rows are kept with a null opponent.
    """
    enriched = with_player_and_team(weekly_stats, players, teams, listed_name=True)
    return schedule.with_opponent(
        lookup(enriched, schedule.loaded, GAMEWEEK_KEY, "left_semi")
    ).drop("opponent_team_id")


def build_training_rows_without_shuffle(
    weekly_stats: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    schedule: Schedule,
    bucketed: bool,
) -> DataFrame:
    """Like ``build_training_rows``, but without shuffling the statistics, even when nothing can be broadcast.

    Club and opponents are first denormalized onto each player, which leaves a single join. Its key matches the existing
    partitioning of the statistics: player if they are ``bucketed``, otherwise player and season, as after
    ``repartition_by_player``. At most 38 loaded gameweeks per season are collected to the driver.
    """
    loaded_gameweeks = _collect_loaded_gameweeks(schedule)
    context = _with_club_calendar(
        players.select(*schemas.PLAYERS),
        teams,
        filter_gameweeks(schedule.opponents, loaded_gameweeks),
    )
    stats = filter_gameweeks(weekly_stats, loaded_gameweeks).drop("web_name")
    if not bucketed:
        joined = _with_match_columns(stats.join(context, PLAYER_KEY))
        return joined.select(*PLAYER_WEEK_KEY, *joined.drop(*PLAYER_WEEK_KEY).columns)
    # An equi-join on more than the bucket key would trigger a shuffle, so match the season with a range predicate.
    join_condition = (F.col("player_id") == F.col("_player")) & F.col("season").between(
        F.col("_season"), F.col("_season")
    )
    joined = stats.join(
        context.withColumnsRenamed({"player_id": "_player", "season": "_season"}),
        join_condition,
    )
    return _with_match_columns(joined.drop("_player", "_season"))


def build_sorted_training_rows(
    stats: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    schedule: Schedule,
    sort_keys: Sequence[str],
) -> DataFrame:
    """Build training rows from the latest version of each statistics row, range-partitioned by ``sort_keys``.

    The keys are season, player and gameweek. Club and opponent are joined to the keys alone, then unioned with the
    statistics and sorted after each key's versions. The wide rows are therefore shuffled only once, and writing to a
    table with the same sort order needs no further shuffle.
    Only ``stat_id`` and the training table's columns are kept from the statistics.
    """
    loaded_gameweeks = _collect_loaded_gameweeks(schedule)
    stats = filter_gameweeks(stats, loaded_gameweeks)
    player_gameweeks = stats.groupBy(*PLAYER_KEY).agg(
        F.sort_array(F.collect_set("gw")).alias("gw")
    )
    known_players = player_gameweeks.join(players.select(*schemas.PLAYERS), PLAYER_KEY)
    enriched = _with_club_calendar(
        known_players, teams, filter_gameweeks(schedule.opponents, loaded_gameweeks)
    )
    weekly_context = _with_match_columns(enriched.withColumn("gw", F.explode("gw")))

    stat_columns = [
        name for name in stats.columns if name in ("stat_id", *schemas.MEASURES, "news")
    ]
    versions = stats.select(*sort_keys, F.struct(*stat_columns).alias("_version"))
    contexts = weekly_context.select(
        *sort_keys, F.struct(*weekly_context.drop(*sort_keys).columns).alias("_context")
    )
    combined = versions.unionByName(
        contexts, allowMissingColumns=True
    ).repartitionByRange(*sort_keys)
    window = Window.partitionBy(*sort_keys).orderBy(
        F.isnull("_version"), F.desc("_version.stat_id")
    )
    latest_version = F.first("_version").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = combined.withColumn("_version", latest_version).filter(
        F.isnotnull("_version") & F.isnotnull("_context")
    )
    return matched.select(*sort_keys, "_version.*", "_context.*")


def _collect_loaded_gameweeks(schedule: Schedule) -> dict[str, list[int]]:
    return dict(schedule.loaded.groupBy("season").agg(F.collect_list("gw")).collect())


def _with_club_calendar(
    players: DataFrame, teams: DataFrame, opponents: DataFrame
) -> DataFrame:
    """Add each player's club and a ``_matches`` map keyed by gameweek, and drop players without a known club."""
    team_key = ["season", "team_id"]
    matches_by_gw = F.map_from_entries(
        F.collect_list(F.struct("gw", F.struct(*_MATCH_COLUMNS)))
    ).alias("_matches")
    return lookup(
        players,
        teams.join(opponents.groupBy(*team_key).agg(matches_by_gw), team_key, "left"),
        CLUB_KEY,
    )


def _with_match_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.try_element_at("_matches", "gw")[name] for name in _MATCH_COLUMNS}
    ).drop("_matches")
