"""Brute-force reference that finds the optimal plans for a small player pool by enumerating every squad."""

import itertools
from collections import Counter

import numpy as np

QUOTAS = {"Goalkeeper": 2, "Defender": 5, "Midfielder": 5, "Forward": 3}
FORMATIONS = [
    (1, defenders, midfielders, 10 - defenders - midfielders)
    for defenders in (3, 4, 5)
    for midfielders in (2, 3, 4, 5)
    if 1 <= 10 - defenders - midfielders <= 3
]


def _iter_valid_selections(pool: list[dict], counts):
    combos_by_position = [
        itertools.combinations(
            [player for player in pool if player["position"] == position], count
        )
        for position, count in zip(QUOTAS, counts)
    ]
    for position_groups in itertools.product(*combos_by_position):
        players = sum(position_groups, ())
        if max(Counter(player["club"] for player in players).values()) <= 3:
            yield players


def score(squad) -> float:
    """Return the expected points of a squad's best formation, counting the top starter twice as captain."""
    ranked = sorted(squad, key=lambda player: -player["xp"])
    xp_by_position = [
        [player["xp"] for player in ranked if player["position"] == position]
        for position in QUOTAS
    ]
    lineups = [
        [xp for xps, count in zip(xp_by_position, formation) for xp in xps[:count]]
        for formation in FORMATIONS
    ]
    return max(sum(lineup) + max(lineup) for lineup in lineups)


def best_eleven_score(pool: list[dict]) -> float | None:
    """Return the highest score of any valid starting lineup, ignoring the bench and budget."""
    lineups = (
        [player["xp"] for player in lineup]
        for counts in FORMATIONS
        for lineup in _iter_valid_selections(pool, counts)
    )
    return max((sum(lineup) + max(lineup) for lineup in lineups), default=None)


class BruteForceSquadSearch:
    """Enumerates every squad in a player pool that satisfies the position quotas and the per-club limit."""

    def __init__(self, pool: list[dict]):
        squads = list(_iter_valid_selections(pool, QUOTAS.values()))
        self.index = {
            frozenset(player["id"] for player in squad): i
            for i, squad in enumerate(squads)
        }
        self.cost = np.array(
            [sum(player["price"] for player in squad) for squad in squads]
        )
        self.score = np.array([score(squad) for squad in squads])
        self.members = {
            player["id"]: np.array([player["id"] in ids for ids in self.index], int)
            for player in pool
        }

    def holding(self, ids) -> np.ndarray:
        """Count how many of the given players are in each squad."""
        return sum(
            (self.members[pid] for pid in set(ids) if pid in self.members),
            np.zeros(len(self.cost), int),
        )

    def objectives(
        self, owned, budget, penalty_fn, max_buys=15, keep=(), sell=(), consider=()
    ) -> np.ndarray:
        """Return each squad's score minus ``penalty_fn(buys)``, or negative infinity if the squad is infeasible."""
        owned = set(owned)
        buys = 15 - self.holding(owned)
        feasible = (self.cost <= budget) & (buys <= max_buys)
        feasible &= (self.holding(owned & set(keep)) == len(owned & set(keep))) & (
            self.holding(owned & set(sell)) == 0
        )
        if consider:
            feasible &= self.holding(set(consider) - owned) > 0
        return np.where(feasible, self.score - penalty_fn(buys), -np.inf)
