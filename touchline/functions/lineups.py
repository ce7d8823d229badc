"""Formation rules as expressions over a squad array column.

A squad is an array of structs with at least ``player_id``, ``position`` and ``xp``. With all 15
players in one row, validation and scoring need no shuffle.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import map_lookup
from touchline.functions.numbers import array_sum
from touchline.rules import (
    MAX_PLAYERS_PER_CLUB,
    POSITIONS,
    POSITION_LABELS,
    ROLES,
    NUM_STARTERS,
)


def position_index(position: Column) -> Column:
    """Map a position label to its index, from 0 (goalkeeper) to 3 (forward); null for unknown labels."""
    return map_lookup(
        position, {label: index for index, label in enumerate(POSITION_LABELS)}
    )


def count_occurrences(values: Column, value: Column | str) -> Column:
    """Count the occurrences of a value in an array."""
    return F.size(values) - F.size(F.array_remove(values, value))


def meets_quotas(positions: Column) -> Column:
    """Return whether the positions include exactly 2 goalkeepers, 5 defenders, 5 midfielders and 3 forwards."""
    return reduce(
        and_,
        [
            count_occurrences(positions, position.label) == position.quota
            for position in POSITIONS
        ],
    )


def is_legal_formation(positions: Column) -> Column:
    """Return whether the positions form a valid starting eleven."""
    counts = {
        position: count_occurrences(positions, position.label) for position in POSITIONS
    }
    range_checks = [
        count.between(position.min_starters, NUM_STARTERS)
        for position, count in counts.items()
    ]
    has_one_goalkeeper = counts[POSITIONS[0]] == POSITIONS[0].max_starters
    all_positions_known = sum(counts.values()) == NUM_STARTERS
    return reduce(
        and_,
        [
            F.size(positions) == NUM_STARTERS,
            all_positions_known,
            has_one_goalkeeper,
            *range_checks,
        ],
    )


def clubs_over_limit(clubs: Column, max_per_club: int = MAX_PLAYERS_PER_CLUB) -> Column:
    """Return the clubs that occur more than ``max_per_club`` times, in ascending order."""
    return F.sort_array(
        F.filter(
            F.array_distinct(clubs),
            lambda club: count_occurrences(clubs, club) > max_per_club,
        )
    )


def is_legal_squad(squad: Column) -> Column:
    """Return whether a squad meets the position quotas and the club limit."""
    return meets_quotas(squad["position"]) & (
        F.size(clubs_over_limit(squad["team_code"])) == 0
    )


def lineup_score(starter_xp: Column, captain_xp: Column | None = None) -> Column:
    """Sum the starters' xp, counting the captain twice. The captain defaults to the starter with the highest xp."""
    captain_xp = F.array_max(starter_xp) if captain_xp is None else captain_xp
    return array_sum(F.sort_array(starter_xp, asc=False)) + captain_xp


def current_team_score(squad: Column) -> Column:
    """Score the top 11 players by xp, ignoring formation rules. This may overestimate the achievable score."""
    return lineup_score(F.slice(F.sort_array(squad["xp"], asc=False), 1, NUM_STARTERS))


def build_squad_sheet(squad: Column, starters: Column) -> Column:
    """Return the squad in team sheet order, with a ``role`` per ``player`` and the captain's ``shown_xp`` doubled."""
    starter_ids = starters["player_id"]

    def build_entry(player: Column) -> Column:
        is_captain = player["player_id"] == starter_ids[0]
        role = (
            F.when(is_captain, "CAPTAIN")
            .when(player["player_id"] == starter_ids[1], "VICE")
            .when(F.array_contains(starter_ids, player["player_id"]), "STARTER")
            .otherwise("Sub")
        )
        return F.struct(
            F.array_position(F.lit(list(ROLES)), role).alias("order"),
            player["player_id"].alias("player_id"),
            role.alias("role"),
            F.when(is_captain, player["xp"] * 2)
            .otherwise(player["xp"])
            .alias("shown_xp"),
            player.alias("player"),
        )

    return F.sort_array(F.transform(squad, build_entry))
