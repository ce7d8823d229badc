"""Tests on a small league with hand-computed expected results.

Players 1-2 are goalkeepers, 3-7 defenders, 8-12 midfielders and 13-16 forwards. Player ``n`` costs
``4 + n / 10`` and belongs to club ``(n - 1) % 5``. Only club 0 and club 1 have a match, in gameweeks 1 and 2.
"""

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.leagues import SEASON, SEASONS, make_manager, write_tables
from touchline.operators.model import PLAYER_FEATURES
from touchline.plans import drift, leaderboards, squads, training

POSITIONS = ["Goalkeeper"] * 2 + ["Defender"] * 5 + ["Midfielder"] * 5 + ["Forward"] * 4
XP = [6.0, 5.5, 4.0, 3.0, 2.0, 1.0, 1.0, 8.0, 7.0, 5.0, 2.0, 0.5, 9.0, 4.5, 0.0, 9.0]
LINEUP = [8, 13, 1, 3, 4, 5, 6, 9, 10, 11, 14, 2, 7, 12, 15]


@pytest.fixture(scope="module")
def league_dir(tmp_path_factory) -> str:
    stats = [
        dict.fromkeys(PLAYER_FEATURES, 1)
        | {
            "season": SEASON,
            "id": n,
            "gw": 1,
            "stat_id": n,
            "web_name": f"P{n}",
            "now_cost": 4 + n / 10,
            "ep_next": xp,
        }
        | {
            "event_points": n,
            "defensive_contribution_per_90": 10.0 if n in (5, 11) else 0.0,
        }
        for n, xp in enumerate(XP, start=1)
    ]
    columns = ("stat_id", "id", "total_points")
    last_season_totals = [(20, 1, 100), (21, 1, 101), (22, 2, 50), (23, 3, 70)]
    stats += [
        {"season": SEASONS[1], "gw": 38, **dict(zip(columns, row))}
        for row in last_season_totals
    ]
    players = [
        {"season": SEASON, "player_id": n, "position": label, "team_code": (n - 1) % 5}
        for n, label in enumerate(POSITIONS, start=1)
    ]
    names = {1: "Lee", 2: "Lee", 3: "lee", 4: "Lee"}
    players += [
        {"season": SEASONS[1], "player_id": n, "web_name": name, "team_code": 0}
        for n, name in names.items()
    ]
    match = {"season": SEASON, "home_team": 0, "away_team": 1, "home_team_elo": 1500.0}
    return write_tables(
        tmp_path_factory.mktemp("worked_league"),
        playerstats=[*stats, stats[0]],
        players=players,
        teams=[
            {"season": season, "code": n, "id": n, "elo": 1500.0}
            for season in SEASONS[1:]
            for n in range(5)
        ],
        fixtures=[
            match | {"fixture_seq": gw, "gw": gw, "away_team_elo": 1500.0 + 100 * gw}
            for gw in (1, 2)
        ],
        gameweeks=[{"season": SEASON, "id": 2, "is_next": True}],
        managers=[
            make_manager(1, LINEUP, bank=15),
            make_manager(2, [1, 2, *range(3, 15), 16], limit=None, bank=-3),
            make_manager(3, [1, 1, 99], bank=None),
        ],
        manager_prefs=[{"manager_id": 1, "web_name": "Lee"}] * 2,
    )


def test_budgets(spark, league_dir):
    expected = [
        (1, 15, 0, 72.0, 1.5, 73.5, 1),
        (2, 15, 0, 72.1, -0.3, 71.8, None),
        (3, 1, 1, 4.1, None, None, 1),
    ]
    assert_same_rows(collect_rows(squads.squad_budget(spark, league_dir)), expected)


def test_squad_rules(spark, league_dir):
    expected = [
        (1, True, 0, True, [], True),
        (2, True, 0, True, [0], False),
        (3, False, 1, False, [], False),
    ]
    assert_same_rows(collect_rows(squads.check_squads(spark, league_dir)), expected)


def test_lineup_rules(spark, league_dir):
    expected = [
        (1, 11, 1, 4, 4, 2, True, True, True, True),
        (2, 11, 2, 5, 4, 0, False, True, True, False),
        (3, 2, 1, 0, 0, 0, False, True, False, False),
    ]
    assert_same_rows(collect_rows(squads.check_lineups(spark, league_dir)), expected)


def test_best_lineup_has_one_goalkeeper_and_breaks_ties_by_lower_id(spark, league_dir):
    sheet = (
        squads.best_lineup_sheet(spark, league_dir)
        .filter("manager_id = 1")
        .orderBy("line_no")
        .collect()
    )
    assert [row.player_id for row in sheet] == [
        8,
        2,
        7,
        12,
        15,
        1,
        3,
        4,
        5,
        6,
        9,
        10,
        11,
        14,
        13,
    ]
    assert [row.role for row in sheet] == [
        "VICE",
        *["Sub"] * 4,
        *["STARTER"] * 9,
        "CAPTAIN",
    ]
    assert (sheet[0].shown_xp, sheet[-1].shown_xp) == (8.0, 18.0)


def test_scores_for_selected_optimal_and_unconstrained_lineups(spark, league_dir):
    expected = [(1, 59.5, 60.5, 65.0, 1.0), (2, None, 68.5, 72.0, None)]
    assert_same_rows(collect_rows(squads.lineup_scores(spark, league_dir)), expected)


def test_ten_contributions_earn_bonus_for_defender_but_not_midfielder(
    spark, league_dir
):
    ranked = (
        leaderboards.top_by_position(spark, league_dir)
        .orderBy("position", "rank")
        .collect()
    )
    assert [row.player_id for row in ranked] == [
        3,
        5,
        4,
        6,
        7,
        13,
        16,
        14,
        15,
        1,
        2,
        8,
        9,
        10,
        11,
        12,
    ]


def test_gameweek_without_fixtures_fails_and_drops_its_player_rows(spark, league_dir):
    statuses = collect_rows(training.gameweek_load_status(spark, league_dir))
    expected = [
        (SEASONS[1], 38, "failed", 0, 3, 3),
        (SEASON, 1, "loaded", 1, 16, 0),
        (SEASON, 2, "loaded", 1, 0, 0),
    ]
    assert len(statuses) == 2 * 38
    assert_same_rows(
        [row for row in statuses if row[2:] != ("failed", 0, 0, 0)], expected
    )


def test_profile_counts_blank_gameweeks_as_missing_values(spark, league_dir):
    profile = {
        row[1]: row[2:]
        for row in collect_rows(training.training_table_profile(spark, league_dir))
    }
    assert len(profile) == 18 and profile["event_points"] == (16, 0, 1.0, 16.0, 8.5)
    assert profile["is_home"] == (16, 9, 0.0, 1.0, pytest.approx(4 / 7))


def test_feature_drift_detects_stronger_opponent_and_blended_form(spark, league_dir):
    drift_by_feature = {
        row[1]: row[2:] for row in collect_rows(drift.feature_drift(spark, league_dir))
    }
    assert drift_by_feature["opponent_elo"] == pytest.approx(
        (7, 16, 9, 4, 10_900 / 7, 11_300 / 7, 4 / 7)
    )
    assert drift_by_feature["form"] == pytest.approx(
        (7, 16, 0, 16, 1.0, 0.85 * 2 + 0.15, 1.0)
    )
    assert drift_by_feature["bps"] == (7, 16, 0, 0, 1.0, 1.0, 0.0)
