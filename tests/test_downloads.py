"""End-to-end tests from downloads to updated tables and recommendations. All data, even malformed, is synthetic."""

import csv
import io
import json
import math
import shutil

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.downloads import downloads
from tests.leagues import SEASON, write_tables
from touchline.plans.downloads import apply_weekly_downloads
from touchline.sources.snapshots import get_current_snapshot

FIXTURE_HEADER = "home_team,away_team,home_team_elo,away_team_elo\n"


def to_csv(rows: list[dict], columns) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(
        row | {"web_name": "Name"} for row in rows if row["season"] == SEASON
    )
    return buffer.getvalue()


def test_weekly_downloads_update_tables_idempotently(spark, tmp_path):
    def make_rows(columns: str, *records):
        return [
            {"season": SEASON, **dict(zip(columns.split(), record))}
            for record in records
        ]

    files = {
        "playerstats.csv": "id,gw,event_points\n1,1,9\n1,1,4\n1,2,6\n3,2,\n",
        "players.csv": "player_id,web_name,position,team_code\n3,New,Forward,10\n",
        "teams.csv": "code,id,name,elo\n10,1,A,1550\n20,,B,1\n",
        "By Gameweek/GW1/fixtures.csv": "Not found",
        "By Gameweek/GW2/fixtures.csv": f"{FIXTURE_HEADER}2,1,1620,1520\n,,1,1\n",
        "gameweek_summaries.csv": "id,is_next\n2,False\n3,True\n",
    }
    data_dir = write_tables(
        tmp_path / "data",
        source_files=downloads(
            {f"north/{SEASON}/{name}": text for name, text in files.items()}
        ),
        playerstats=make_rows(
            "stat_id id gw event_points", (2**61, 1, 1, 2), (2, 2, 1, 1), (3, 2, 1, 5)
        ),
        players=make_rows("player_id team_code", (1, 10), (2, 20), (3, 20)),
        teams=make_rows(
            "code id elo", (10, 1, 1500.0), (20, 2, 1600.0), (30, 3, math.inf)
        ),
        fixtures=make_rows(
            "fixture_seq gw home_team away_team home_team_elo away_team_elo",
            (1, 1, 1, 2, 1510.0, 1610.0),
            (2, 2, 3, 1, 1.0, 2.0),
            (3, 2, 3, 4, 1700.0, 1800.0),
        ),
        gameweeks=make_rows("id is_next", (1, None), (2, True)),
    )
    result_df = apply_weekly_downloads(spark, data_dir, tmp_path / "out")
    assert result_df.count() == 3 * 38
    assert_same_rows(
        collect_rows(result_df.filter("gw <= 2 OR is_next").drop("season")),
        [
            (10, 1, 1550.0, 1, 1610.0, True, False, 1, 4),
            (10, 2, 1550.0, 1, 1620.0, False, False, 2, 6),
            (20, 1, 1600.0, 1, 1510.0, False, False, 1, 5),
            (20, 2, 1600.0, 1, 1520.0, True, False, 0, 0),
            (30, 1, None, 0, None, None, False, 0, 0),
            (30, 2, None, 1, 1800.0, True, False, 0, 0),
            *[
                (team_code, 3, elo, 0, None, None, True, 0, 0)
                for team_code, elo in ((10, 1550.0), (20, 1600.0), (30, None))
            ],
        ],
    )

    def read_current_tables():
        snapshot = get_current_snapshot(spark, tables_dir)
        return {
            name: sorted(map(repr, collect_rows(snapshot.read(name))))
            for name in snapshot.outputs
        }

    tables_dir = tmp_path / "out" / "tables"
    shutil.copy(f"{data_dir}/source_files.parquet", tables_dir)
    after_first_run = read_current_tables()
    apply_weekly_downloads(spark, tables_dir, tmp_path / "out")
    assert len(after_first_run) == 5 and read_current_tables() == after_first_run
