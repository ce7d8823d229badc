"""Builders for small test leagues. All names, numbers and corrupted documents are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline import schemas
from touchline.rules import POSITIONS

SEASONS = ("2030-2031", "2031-2032", "2032-2033")
SEASON = SEASONS[-1]
START = datetime(2032, 8, 1)

TABLE_SCHEMAS = {
    "playerstats": schemas.PLAYERSTATS,
    "players": schemas.PLAYERS,
    "teams": schemas.TEAMS,
    "fixtures": schemas.FIXTURES,
    "gameweeks": schemas.GAMEWEEKS,
    "managers": schemas.MANAGERS,
    "manager_prefs": schemas.MANAGER_PREFS,
    "squad_responses": schemas.SQUAD_RESPONSES,
    "source_files": schemas.SOURCE_FILES,
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.PICKS_TYPE: pa.list_(
        pa.struct(
            {
                "element": pa.int64(),
                "slot": pa.int32(),
                "is_captain": pa.bool_(),
                "is_vice_captain": pa.bool_(),
            }
        )
    ),
    schemas.TRANSFERS_TYPE: pa.struct({"limit": pa.int32(), "bank": pa.int32()}),
}
_EDGE_CASE_TEXTS = (
    "",
    " padded ",
    '"quote", comma',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    "Žoão",
    "#1",
    "NaN",
)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of an input table to a single Parquet file. Missing columns are written as null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write input tables to ``data_dir`` and return its path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_picks(player_ids) -> list[dict]:
    """Build picks in the given order, with the first player as captain and the second as vice-captain."""
    return [
        {
            "element": element,
            "slot": slot,
            "is_captain": slot == 1,
            "is_vice_captain": slot == 2,
        }
        for slot, element in enumerate(player_ids, start=1)
    ]


def make_manager(
    manager_id: int,
    player_ids,
    limit: int | None = 1,
    bank: int | None = 0,
    season: str = SEASON,
) -> dict:
    """Build a ``managers`` row containing a squad document."""
    document = {
        "picks": make_picks(player_ids),
        "transfers": {"limit": limit, "bank": bank},
    }
    return {"manager_id": manager_id, "season": season, "fetched_at": START} | document


def make_pool_tables(pool: list[dict]) -> dict[str, list[dict]]:
    """Build the input tables for a player pool. Each player needs season, id, position, club, price (tenths) and xp."""
    return {
        "playerstats": [
            {
                **player,
                "stat_id": stat_id,
                "gw": 1,
                "web_name": f"Player {player['id']}",
                "now_cost": player["price"] / 10,
                "ep_next": player["xp"],
                "event_points": round(player["xp"]),
            }
            for stat_id, player in enumerate(pool)
        ],
        "players": [
            {**player, "player_id": player["id"], "team_code": player["club"]}
            for player in pool
        ],
        "teams": [
            {"season": season, "code": club, "id": club % 3}
            for season, club in {(player["season"], player["club"]) for player in pool}
        ],
        "gameweeks": [{"season": SEASON, "id": 2, "is_next": True}],
    }


def generate_dirty_league(seed: int) -> dict[str, list[dict]]:
    """Generate three seasons, two still in progress, with frequent data quality issues of every kind."""
    rng = random.Random(seed)

    def maybe_corrupt(value, *bad_values, rate=0.06):
        return rng.choice(bad_values) if rng.random() < rate else value

    def random_elo():
        return maybe_corrupt(rng.randrange(2800, 4000) / 2, None, math.nan, math.inf)

    position_labels = [
        position.label for position in POSITIONS for _ in range(position.quota)
    ]
    teams = [
        {
            "season": season,
            "code": 20 + n,
            "id": min((n + offset) % 12, 10),
            "name": f"Club {n}",
            "elo": random_elo(),
        }
        for offset, season in enumerate(SEASONS)
        for n in range(12)
    ]
    players = [
        {
            "season": season,
            "player_id": player,
            "web_name": maybe_corrupt(
                f"Name {player % 40}", None, *_EDGE_CASE_TEXTS, rate=0.2
            ),
            "position": (
                position_labels[player % 15]
                if player < 45
                else rng.choice(["DEF", "MID", None, "Forward"])
            ),
            "team_code": 20 + player % 12 if player < 48 else rng.choice([None, 99]),
        }
        for season in SEASONS
        for player in range(51)
    ]
    fixtures = [
        {
            "season": season,
            "gw": gw,
            "home_team": maybe_corrupt(rng.randrange(12), None),
            "away_team": maybe_corrupt(rng.randrange(12), None),
            "home_team_elo": random_elo(),
            "away_team_elo": random_elo(),
        }
        for season in SEASONS
        for gw in (0, 1, 2, *range(4, 13), 36, 37, 38, 39)
        for _ in range(12)
    ]
    rng.shuffle(fixtures)
    next_gameweeks = {(SEASONS[1], 36), (SEASONS[2], 6), (SEASONS[2], 7)}
    gameweeks = [
        {
            "season": season,
            "id": gw,
            "is_next": (season, gw) in next_gameweeks or maybe_corrupt(False, None),
        }
        for season in SEASONS
        for gw in range(1, 39)
    ]

    def random_measure(dtype):
        if dtype == "double":
            return maybe_corrupt(
                rng.randrange(-3, 130) / 10,
                None,
                math.nan,
                math.inf,
                -math.inf,
                rate=0.01,
            )
        return (
            maybe_corrupt(rng.randrange(-2, 12), None, rate=0.02)
            if dtype == "int"
            else rng.choice("adi")
        )

    def random_timestamp(gw):
        return START + timedelta(days=7 * gw + rng.randrange(12))

    stats = []
    for season in SEASONS:
        for player in (*range(50), 60):
            for gw in (
                (1, 2, 3, 4, 5)
                if season == SEASON
                else (0, 1, 3, 4, 5, 10, 11, 12, 37, 38, 39)
            ):
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
                    updated_at = random_timestamp(gw)
                    delay = timedelta(
                        seconds=rng.choice([-0.5, 60, 3600.9, 3601, 900_000])
                    )
                    row = {
                        name: random_measure(dtype)
                        for name, dtype in schemas.MEASURES.items()
                    }
                    row |= {"season": season, "id": player, "gw": gw}
                    row |= {"updated_at": updated_at, "landed_at": updated_at + delay}
                    row["web_name"] = maybe_corrupt(
                        f"Name {player % 40}", None, *_EDGE_CASE_TEXTS
                    )
                    row["news"] = maybe_corrupt(None, *_EDGE_CASE_TEXTS, rate=0.3)
                    row["now_cost"] = maybe_corrupt(
                        (40 + player + rng.randrange(3)) / 10, None, math.nan, rate=0.01
                    )
                    row["ep_next"] = maybe_corrupt(
                        rng.randrange(-1, 14) / 2, None, math.nan, -0.0, rate=0.02
                    )
                    row["chance_of_playing_next_round"] = rng.choice(
                        [None, None, 0, 50, 100]
                    )
                    stats.append(row)
    rng.shuffle(stats)
    stats = [{**row, "stat_id": stat_id} for stat_id, row in enumerate(stats)]

    def random_squad_document():
        ids = [
            base_id + 15 * rng.choice([0, 0, 0, 1, 2])
            for base_id in (12, 7, 0, 2, 3, 4, 5, 8, 9, 10, 13, 1, 6, 11, 14)
        ]
        corrupt_idx = rng.randrange(15)
        ids[corrupt_idx] = maybe_corrupt(
            ids[corrupt_idx], rng.randrange(45), None, 46, 47, 48, 60, ids[0], rate=0.3
        )
        picks = [
            {**pick, "slot": maybe_corrupt(pick["slot"], None, 12, 3, rate=0.02)}
            | {
                flag: maybe_corrupt(pick[flag], None, True, rate=0.03)
                for flag in ("is_captain", "is_vice_captain")
            }
            for pick in make_picks(ids)
        ]
        transfers = {
            "limit": maybe_corrupt(rng.randrange(4), None),
            "bank": maybe_corrupt(rng.randrange(-5, 40), None),
        }
        return {
            "picks": maybe_corrupt(
                picks,
                None,
                [],
                picks[1:],
                picks + picks[:2],
                [None, *picks[1:]],
                rate=0.1,
            ),
            "transfers": maybe_corrupt(transfers, None),
        }

    managers = [
        {
            "manager_id": manager_id,
            "season": maybe_corrupt(SEASON, *SEASONS, "2040-2041", rate=0.4),
            "fetched_at": random_timestamp(4),
        }
        | random_squad_document()
        for manager_id in range(120)
    ]

    def random_response_body():
        payload = random_squad_document()
        text = json.dumps(payload, indent=maybe_corrupt(None, 2))
        mistyped_limit = json.dumps(
            {
                **payload,
                "transfers": {"limit": rng.choice(["1", 1.5, True, {}]), "bank": 3},
            }
        )
        malformed = (
            None,
            "",
            "null",
            "[]",
            text[:-9],
            text + "x",
            text + text,
            f"[{text}]",
            text.replace('"', "'"),
        )
        return maybe_corrupt(
            text,
            mistyped_limit,
            mistyped_limit,
            text.replace("picks", "Picks"),
            *malformed,
            rate=0.2,
        )

    responses = [
        {
            "manager_id": manager_id,
            "season": maybe_corrupt(SEASON, SEASONS[1], rate=0.2),
            "gw": gw,
            "body": random_response_body(),
        }
        | {
            "http_status": maybe_corrupt(200, None, 503),
            "fetched_at": random_timestamp(gw),
            "landed_at": random_timestamp(gw + 1),
        }
        for manager_id in range(90, 130)
        for gw in range(1, 7)
        for _ in range(rng.choice([0, 1, 2, 3]))
    ]
    rng.shuffle(responses)
    responses = [
        {**row, "response_id": response_id} for response_id, row in enumerate(responses)
    ]
    prefs = [
        {
            "manager_id": rng.randrange(60, 125),
            "kind": maybe_corrupt(
                rng.choice(["keep", "sell", "consider"]), None, "Keep"
            ),
            "player_id": rng.choice([None, rng.randrange(52), rng.randrange(15)]),
            "web_name": maybe_corrupt(
                f"Name {rng.randrange(41)}", None, "name 1", rate=0.2
            ),
        }
        for _ in range(200)
    ]
    return {
        "playerstats": stats + rng.sample(stats, 60),
        "players": players,
        "teams": teams,
        "fixtures": [{**row, "fixture_seq": seq} for seq, row in enumerate(fixtures)],
        "gameweeks": gameweeks,
        "managers": managers,
        "manager_prefs": prefs + prefs[:9],
        "squad_responses": responses + rng.sample(responses, 30),
    }
