"""Game rules and forecast constants."""

from typing import NamedTuple


class Position(NamedTuple):
    """Squad quota and starting lineup limits for a position."""

    label: str
    quota: int
    min_starters: int
    max_starters: int


class BlendBand(NamedTuple):
    """Weight of the previous season in a player's form over an inclusive gameweek range."""

    first_gw: float
    last_gw: float
    weight: float


POSITIONS = (
    Position("Goalkeeper", quota=2, min_starters=1, max_starters=1),
    Position("Defender", quota=5, min_starters=3, max_starters=5),
    Position("Midfielder", quota=5, min_starters=2, max_starters=5),
    Position("Forward", quota=3, min_starters=1, max_starters=3),
)
POSITION_LABELS = tuple(position.label for position in POSITIONS)

SQUAD_SIZE = sum(position.quota for position in POSITIONS)
NUM_STARTERS = 11
MAX_PLAYERS_PER_CLUB = 3
TRANSFER_PENALTY_POINTS = 4
MAX_SAVED_TRANSFERS = 5
LAST_GAMEWEEK = 38
HORIZON_GAMEWEEKS = 5

# Roles in squad sheet display order.
ROLES = ("VICE", "Sub", "STARTER", "CAPTAIN")

# Gameweeks outside these bands, including gameweek 4, use only current-season form.
BLEND_SCHEDULE = (BlendBand(float("-inf"), 3, 0.85), BlendBand(5, 10, 0.6))
DEFAULT_POINTS_PER_GAME = 2.0

# Defensive contributions per 90 minutes required for the bonus, keyed by full and abbreviated position name.
BONUS_THRESHOLDS = {"Defender": 10, "DEF": 10, "Midfielder": 12, "MID": 12}
BONUS_POINTS = 2.0
