"""Expressions over a squad document's ``picks`` array, which may be null, incomplete or contain duplicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.rules import SQUAD_SIZE, NUM_STARTERS


def is_starting(slot: Column) -> Column:
    """Return whether a slot is in the starting eleven; null if the slot is null."""
    return slot.between(1, NUM_STARTERS)


def owned_ids(picks: Column) -> Column:
    """Return the distinct player IDs in document order; never null."""
    return F.coalesce(F.array_distinct(F.array_compact(picks["element"])), F.array())


def starter_ids(picks: Column) -> Column:
    """Return the distinct player IDs in starting slots; never null."""
    return owned_ids(F.filter(picks, lambda pick: is_starting(pick["slot"])))


def flagged_ids(picks: Column, flag: str) -> Column:
    """Return the player IDs of picks whose ``flag`` is true, keeping duplicates and null IDs; never null."""
    return F.coalesce(F.filter(picks, lambda pick: pick[flag])["element"], F.array())


def is_full_squad(picks: Column) -> Column:
    """Return whether there are exactly 15 picks with 15 distinct players; never null."""
    return (F.size(owned_ids(picks)) == SQUAD_SIZE) & (F.size(picks) == SQUAD_SIZE)


def contains_player(ids: Column, player_id: Column) -> Column:
    """Return whether ``ids`` contains the player, treating a null result as false."""
    return F.coalesce(F.array_contains(ids, player_id), F.lit(False))


def diff_squads(old_ids: Column, new_ids: Column) -> dict[str, Column]:
    """Return the player IDs ``sold`` and ``bought`` between two squads, in ascending order."""
    return {
        "sold": F.sort_array(F.array_except(old_ids, new_ids)),
        "bought": F.sort_array(F.array_except(new_ids, old_ids)),
    }
