"""Reference parser for downloaded files, built on Python's csv module, and synthetic malformed test files."""

import csv
import re
from decimal import Decimal, InvalidOperation
from pathlib import Path

import pyarrow.parquet as pq

from tests.leagues import SEASON

_FIXTURE_HEADER = "home_team,away_team,home_team_elo,away_team_elo\n"
MALFORMED_FILES = [
    (f"north/{SEASON}/playerstats.csv", "id,gw\n99,1\n"),
    (
        f"north/{SEASON}/playerstats.csv",
        '\N{BYTE ORDER MARK}\r\ngw,extra,id,web_name,form,bps\r\n1,x,1,"Lee, ""Ace""",2.5,3.0\r\n\r\n'
        "1,x,1, Lee ,NaN,\r\n1,x,2,Kim,tbc,1\r\n1,x,,Kim,1,1\r\n1,x,3\r\n1,x,3,Ng,1,1,1\r\n"
        "2,x,2,NaN,1,1.5\r\n2.0,,2,NaN,1,1\r\n9,,3,,,\n3,,1,,,",
    ),
    (
        "north/2029-2030/playerstats/playerstats.csv",
        "now_cost,id,gw,event_points\n4.5,1,38,-1\n",
    ),
    (f"south/{SEASON}/playerstats.csv", "id,form\n5,1.0\n"),
    (f"west/{SEASON}/playerstats.csv", None),
    (
        f"north/{SEASON}/players.csv",
        "team_code,player_id,position,web_name\n21,1,Goalkeeper,Name 1\n9,2,Defender,Old\n22.0,2,Defender,\n"
        "21,3,Forward,Ng\n#ERR,4,Forward,X\n21,,Forward,X\n,777,,\n",
    ),
    ("north/2029-2030/players/players.csv", "player_id,team_code\n1,21\n"),
    (
        f"north/{SEASON}/teams.csv",
        "code,id,name,elo\n21,1,A,1500\n22,2,B,NaN\n23,x,C,1\n",
    ),
    ("north/2029-2030/teams/teams.csv", "id,code,elo\n4,21,1400\n"),
    (
        f"north/{SEASON}/By Gameweek/GW1/fixtures.csv",
        f"{_FIXTURE_HEADER}1,tbc,1,1\n\n2.0,1,1600,\n1,2,3,4\n1,2\n",
    ),
    (
        f"north/{SEASON}/By Gameweek/GW2/fixtures.csv",
        f"{_FIXTURE_HEADER},1,1700,1500\n7,7,1,2\n1,3,5,6\n",
    ),
    (f"north/{SEASON}/By Gameweek/GW3/fixtures.csv", f"{_FIXTURE_HEADER}1,2,3,4\n"),
    (f"north/{SEASON}/By Gameweek/GW3/fixtures.csv", "Not found"),
    (f"north/{SEASON}/By Gameweek/GW39/fixtures.csv", f"{_FIXTURE_HEADER}1,2,3,4\n"),
    (
        "north/2029-2030/matches/GW38/matches.csv",
        "away_team,home_team,away_team_elo,home_team_elo\n4,5,1,2\n",
    ),
    ("north/2029-2030/matches/GW37/matches.csv", _FIXTURE_HEADER),
    (
        f"north/{SEASON}/gameweek_summaries.csv",
        "id,is_next\n1,False\nx,True\n2,TRUE\n1,True\n",
    ),
    (f"south/{SEASON}/gameweek_summaries.csv", "id,is_next\n5,True\n"),
    ("north/notes.txt", "a,b\nc\n"),
    ("teams.csv", ""),
]
MALFORMED_DOWNLOADS = [
    {"file_id": file_id, "path": path, "content": content}
    for file_id, (path, content) in enumerate(MALFORMED_FILES)
]


def downloads(files: dict[str, str]) -> list[dict]:
    """Build ``source_files`` rows from a mapping of path to content."""
    return [
        {"file_id": 2**40 + n, "path": path, "content": text}
        for n, (path, text) in enumerate(files.items())
    ]


def write_text_files(root: Path, files: dict[str, str]) -> str:
    """Write a mapping of relative path to content under ``root`` and return the root path."""
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_latest_files(data_dir: str) -> list[dict]:
    """Return the latest version of each path, ordered by ``file_id``."""
    files = sorted(
        read_table_rows(data_dir, "source_files"), key=lambda file: file["file_id"]
    )
    latest_by_path = {file["path"]: file for file in files}
    return [file for file in files if latest_by_path[file["path"]] is file]


def parse_csv_lines(content: str | None) -> list[tuple[int, list[str]]]:
    """Return (line number, fields) for each non-empty line."""
    lines = (
        (content or "").replace("\N{BYTE ORDER MARK}", "").replace("\r", "").split("\n")
    )
    return [
        (line_no, next(csv.reader([line])))
        for line_no, line in enumerate(lines, start=1)
        if line
    ]


def _parse_value(text: str, kind: str):
    if text in ("", "NaN"):
        return None
    if kind in ("int", "bigint"):
        if Decimal(text) % 1:
            raise ValueError(text)
        return int(Decimal(text))
    return float(text) if kind == "double" else text


def records(data_dir: str, path_pattern: str, schema, keys=(), needed=()) -> list[dict]:
    """Return the valid records from files matching ``path_pattern``, in file and line order."""
    valid_records = []
    for file in get_latest_files(data_dir):
        lines = parse_csv_lines(file["content"])
        if (
            not re.search(path_pattern, file["path"])
            or not lines
            or set(needed) - set(lines[0][1])
        ):
            continue
        for line_no, fields in lines[1:]:
            try:
                raw_values = dict(zip(lines[0][1], fields, strict=True))
                record = {
                    name: _parse_value(raw_values.get(name, ""), kind)
                    for name, kind in schema.items()
                }
            except (ValueError, InvalidOperation):
                continue
            if all(record[key] is not None for key in keys):
                feed, season = file["path"].split("/")[:2]
                valid_records.append(
                    record | file | {"line_no": line_no, "feed": feed, "season": season}
                )
    return valid_records
