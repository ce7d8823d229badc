"""Tests on synthetic squad documents for two managers over two gameweeks, with hand-computed expected values.

Player n costs 4.0 + n / 10, rising by 0.1 in gameweek 2, and is forecast n points. They score 1 point in gameweek 1
and n in gameweek 2. Manager 1 then swaps the forwards 13 and 14 for 16 and 17, with one free transfer.
"""

import json
from datetime import timedelta

import pytest
from tests.exhaustive import QUOTAS
from tests.leagues import SEASON, START, make_manager, make_picks, write_tables
from touchline.plans import history, ingestion, merges, squads
from touchline.sources.snapshots import get_current_snapshot
from touchline.streaming.squads import stream_ownership

FIRST_SQUAD = [13, 8, 1, 3, 4, 5, 6, 9, 10, 11, 14, 2, 7, 12, 15]
SECOND_SQUAD = [17, 8, 1, 3, 4, 5, 6, 9, 10, 11, 16, 2, 7, 12, 15]


def make_response(
    response_id, manager_id, gw, player_ids, http_status=200, body=None, **overrides
):
    document = {
        "picks": make_picks(player_ids),
        "transfers": {"limit": 1, "bank": 5},
    } | overrides
    fetched_at = START + timedelta(days=7 * gw + 1)
    row = {
        "response_id": response_id,
        "manager_id": manager_id,
        "season": SEASON,
        "gw": gw,
        "http_status": http_status,
    }
    return row | {
        "body": body or json.dumps(document),
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    positions = [label for label, quota in QUOTAS.items() for _ in range(quota)] + [
        "Forward"
    ] * 2
    player_ids = range(1, 18)
    return write_tables(
        tmp_path_factory.mktemp("history"),
        playerstats=[
            {
                "stat_id": 100 * gw + n,
                "season": SEASON,
                "id": n,
                "gw": gw,
                "web_name": f"Name {n % 15}",
                "ep_next": n,
            }
            | {"event_points": n if gw == 2 else 1, "now_cost": (39 + gw + n) / 10}
            | {"updated_at": START + timedelta(days=7 * gw)}
            for n in player_ids
            for gw in (1, 2)
        ],
        players=[
            {
                "season": SEASON,
                "player_id": n,
                "position": positions[n - 1],
                "team_code": n,
            }
            for n in player_ids
        ],
        teams=[{"season": SEASON, "code": n, "id": n} for n in player_ids],
        managers=[
            make_manager(1, FIRST_SQUAD, bank=5),
            make_manager(2, FIRST_SQUAD, bank=0),
        ],
        manager_prefs=[
            {"manager_id": 1, "kind": "keep", "web_name": "Name 1"},
            {"manager_id": 1, "kind": "sell", "player_id": 1, "web_name": "Nobody"},
            {"manager_id": 1, "kind": "consider", "player_id": 16},
            {"manager_id": 2, "kind": "consider", "player_id": 3},
            {"manager_id": 2, "kind": "sell", "web_name": "name 1"},
        ],
        squad_responses=[
            make_response(1, 1, 1, FIRST_SQUAD, end_of_body="yes"),
            make_response(2, 2, 1, FIRST_SQUAD, end_of_body={"nested": True}),
            make_response(3, 1, 2, SECOND_SQUAD),
            make_response(4, 2, 2, FIRST_SQUAD, transfers=None),
            make_response(5, 1, 2, FIRST_SQUAD, http_status=503),
            make_response(6, 2, 2, SECOND_SQUAD[1:]),
            *[make_response(7, 2, 2, [], body='{},{"end_of_body":"yes"}]')] * 2,
        ],
    )


@pytest.mark.parametrize(
    "job, folder, needs_bank",
    [
        (ingestion.ingest_squad_responses, "responses", True),
        (merges.merge_squad_updates, "responses", True),
        (stream_ownership, "live_responses", False),
    ],
)
def test_invalid_responses_are_quarantined_once_with_raw_body(
    spark, data_dir, tmp_path, job, folder, needs_bank
):
    job(spark, data_dir, tmp_path)
    output_name = f"quarantine/{folder}"
    path = (
        f"{tmp_path}/{output_name}"
        if job is stream_ownership
        else get_current_snapshot(spark, tmp_path).folder(output_name)
    )
    quarantined = sorted(spark.read.parquet(path).collect())
    expected = [(4, "bad_transfers")] * needs_bank + [
        (5, "http_error"),
        (6, "bad_picks"),
        (7, "bad_json"),
    ]
    assert [(row.response_id, row.outcome) for row in quarantined] == expected
    assert all(row.body.startswith("{") for row in quarantined)
