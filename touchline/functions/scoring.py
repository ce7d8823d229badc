"""Scoring expressions for forecasts: blended form, the defensive bonus and transfer penalties."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import map_lookup
from touchline.rules import (
    BLEND_SCHEDULE,
    BONUS_POINTS,
    BONUS_THRESHOLDS,
    TRANSFER_PENALTY_POINTS,
    MAX_SAVED_TRANSFERS,
    BlendBand,
)


def elo_diff(team_elo: Column, opponent_elo: Column) -> Column:
    """Return the team's Elo rating minus its opponent's."""
    return team_elo - opponent_elo


def blend_weight(
    played_gw: Column, schedule: Sequence[BlendBand] = BLEND_SCHEDULE
) -> Column:
    """Return the weight given to last season after ``played_gw`` gameweeks of the current season."""
    band_weights = [
        F.when(played_gw.between(band.first_gw, band.last_gw), band.weight)
        for band in schedule
    ]
    return F.coalesce(*band_weights, F.lit(0.0))


def blended_form(ppg_last_season: Column, form: Column, weight: Column) -> Column:
    """Return the weighted average of last season's points per game and current form; null if form is null."""
    return weight * ppg_last_season + (1 - weight) * form


def defensive_bonus(
    position: Column,
    contribution: Column,
    thresholds: Mapping[str, float] = BONUS_THRESHOLDS,
) -> Column:
    """Return the bonus for reaching the position's defensive contribution threshold; never null."""
    meets_threshold = (contribution >= map_lookup(position, thresholds)) & ~F.isnan(
        contribution
    )
    return F.when(meets_threshold, BONUS_POINTS).otherwise(0.0)


def linear_hit(num_transfers: Column, free_transfers: Column) -> Column:
    """Return the points penalty for ``num_transfers``, with a credit for each unused free transfer."""
    return TRANSFER_PENALTY_POINTS * (num_transfers - free_transfers)


def clamped_hit(num_transfers: Column, free_transfers: Column) -> Column:
    """Return the transfer penalty clamped at zero, as the game applies it; null if ``free_transfers`` is null."""
    return F.when(num_transfers <= free_transfers, 0).otherwise(
        linear_hit(num_transfers, free_transfers)
    )


def next_free_transfers(num_transfers: Column, free_transfers: Column) -> Column:
    """Return next gameweek's free transfers: the unused ones plus one, capped at ``MAX_SAVED_TRANSFERS``."""
    return F.least(
        F.greatest(free_transfers - num_transfers, F.lit(0)) + 1,
        F.lit(MAX_SAVED_TRANSFERS),
    )
