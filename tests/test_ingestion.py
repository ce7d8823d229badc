"""Tests for loading and merging downloaded files, checked against a pure Python reference implementation."""

import json
import math
import re
from collections import Counter
from operator import itemgetter

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.downloads import (
    MALFORMED_DOWNLOADS,
    MALFORMED_FILES,
    get_latest_files,
    parse_csv_lines,
    records,
    read_table_rows,
)
from tests.leagues import SEASON, generate_dirty_league, make_picks, write_tables
from touchline import schemas
from touchline.plans import downloads, ingestion, merges, training
from touchline.sources import season_files
from touchline.sources.snapshots import Draft, get_current_snapshot
from touchline.sources.squad_documents import read_managers


@pytest.fixture(scope="module")
def broken_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("broken"),
        **generate_dirty_league(seed=3),
        source_files=MALFORMED_DOWNLOADS
    )


@pytest.fixture(params=["medium_dir", "broken_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_stats_records(data_dir):
    return records(
        data_dir, r"/playerstats\.csv$", schemas.STATS_FILE, keys=("id", "gw")
    )


def read_fixture_records(data_dir):
    fixtures = records(
        data_dir,
        r"/GW\d+/(matches|fixtures)\.csv$",
        schemas.FIXTURES_FILE,
        needed=schemas.FIXTURES_FILE,
    )
    fixtures_with_gw = [
        record | {"gw": int(re.search(r"/GW(\d+)/", record["path"])[1])}
        for record in fixtures
    ]
    return [record for record in fixtures_with_gw if 1 <= record["gw"] <= 38]


def index_by_key(rows, *keys):
    return {itemgetter("season", *keys)(row): row for row in rows}


def find_opponent(matches, team_id):
    for match in matches if team_id is not None else ():
        if match["home_team"] == team_id:
            return match["away_team"], match["away_team_elo"], True
        if match["away_team"] == team_id:
            return match["home_team"], match["home_team_elo"], False
    return None, None, None


def test_ingest_player_stats_matches_reference(spark, data_dir):
    expected = map(
        itemgetter("file_id", "line_no", "season", *schemas.STATS_FILE),
        read_stats_records(data_dir),
    )
    assert_same_rows(
        collect_rows(ingestion.ingest_player_stats(spark, data_dir)), expected
    )


def test_ingest_fixtures_matches_reference(spark, data_dir):
    counts_by_file, expected = Counter(), []
    for match in read_fixture_records(data_dir):
        counts_by_file[match["file_id"]] += 1
        values = itemgetter("season", "gw", *schemas.FIXTURES_FILE)(match)
        expected.append((match["file_id"], counts_by_file[match["file_id"]], *values))
    assert_same_rows(collect_rows(ingestion.ingest_fixtures(spark, data_dir)), expected)


def test_source_file_audit_matches_reference(spark, data_dir):
    specs_by_name = {
        name: spec for spec in season_files.FILE_SPECS for name in spec.file_names
    }
    latest_files = get_latest_files(data_dir)
    expected = []
    for file in read_table_rows(data_dir, "source_files"):
        spec = specs_by_name.get(file["path"].split("/")[-1])
        header, *lines = [fields for _, fields in parse_csv_lines(file["content"])] or [
            []
        ]
        missing_columns = sorted(set(spec.expected) - set(header)) if spec else []
        ragged_count = sum(len(fields) != len(header) for fields in lines)
        is_loadable = bool(spec) and not missing_columns and len(lines) > ragged_count
        file_info = (
            file["file_id"],
            file["path"],
            spec.name if spec else "other",
            file in latest_files,
        )
        expected.append(
            (*file_info, missing_columns, len(lines), ragged_count, is_loadable)
        )
    assert_same_rows(
        collect_rows(ingestion.source_file_audit(spark, data_dir)), expected
    )


def test_import_season_files_matches_reference(spark, data_dir):
    players = index_by_key(
        records(data_dir, r"/players\.csv$", schemas.PLAYERS_FILE, ["player_id"]),
        "player_id",
    )
    teams = index_by_key(
        records(data_dir, r"/teams\.csv$", schemas.TEAMS_FILE, ["code"]), "code"
    )
    fixtures = read_fixture_records(data_dir)
    expected = []
    for (season, player_id, gw), row in index_by_key(
        read_stats_records(data_dir), "id", "gw"
    ).items():
        player = players.get((season, player_id), {})
        team = teams.get((season, player.get("team_code")))
        matches = [
            match
            for match in fixtures
            if (match["season"], match["gw"]) == (season, gw)
        ]
        if team and matches:
            stats = itemgetter("event_points", "total_points", "now_cost", "form")(row)
            attributes = player["web_name"], player["position"], team["id"], team["elo"]
            expected.append(
                (
                    season,
                    player_id,
                    gw,
                    *stats,
                    *attributes,
                    *find_opponent(matches, team["id"])[1:],
                )
            )
    assert expected
    assert_same_rows(
        collect_rows(ingestion.import_season_files(spark, data_dir)), expected
    )


def test_next_fixtures_returns_opponents_and_reports_feeds_without_fixtures(
    spark, broken_dir, tmp_path
):
    opponents = [
        (1, 2, None, 1700.0, False),
        (7, 2, 7, 2.0, True),
        (3, 2, 1, 5.0, False),
    ]
    fixtures_df = ingestion.next_fixtures_from_files(spark, broken_dir, tmp_path)
    assert_same_rows(
        collect_rows(fixtures_df), [("north", SEASON, *row) for row in opponents]
    )
    summary_df = spark.read.csv(
        get_current_snapshot(spark, tmp_path).folder(
            "summaries/feeds_without_fixtures"
        ),
        header=True,
    )
    assert_same_rows(
        collect_rows(summary_df.select("feed", "problem")),
        [("south", "no usable fixture file"), ("west", "no next gameweek")],
    )


def test_rejected_records_are_quarantined_with_reason(spark, broken_dir, tmp_path):
    ingestion.ingest_player_stats(spark, broken_dir, tmp_path)
    rejected_df = (
        get_current_snapshot(spark, tmp_path)
        .read("quarantine/playerstats")
        .select("file_id", "line_no", "reason")
    )
    assert_same_rows(
        collect_rows(rejected_df),
        [
            (1, 6, "unreadable form"),
            (1, 7, "missing id"),
            (1, 8, "wrong field count"),
            (1, 9, "wrong field count"),
            (1, 10, "unreadable bps"),
            (3, 2, "missing gw"),
        ],
    )


def test_failed_table_write_does_not_publish_quarantine(
    spark, broken_dir, tmp_path, monkeypatch
):
    original_write = Draft._write

    def fail_on_table(draft, name, *args):
        if name == "loaded_playerstats":
            assert "quarantine/playerstats" in draft
            raise OSError("the disk is full")
        return original_write(draft, name, *args)

    monkeypatch.setattr(Draft, "_write", fail_on_table)
    with pytest.raises(OSError, match="disk is full"):
        ingestion.ingest_player_stats(spark, broken_dir, tmp_path)
    assert get_current_snapshot(spark, tmp_path).outputs == {}


def test_reloading_selected_gameweeks_preserves_other_gameweeks(
    spark, broken_dir, tmp_path
):
    all_rows = collect_rows(ingestion.ingest_fixtures(spark, broken_dir, tmp_path))
    skipped_df = get_current_snapshot(spark, tmp_path).read(
        "summaries/skipped_fixtures"
    )
    assert sorted(row.reason.split(":")[0] for row in skipped_df.collect()) == [
        "missing columns",
        "no records",
    ]
    reloaded_df = ingestion.ingest_fixtures(spark, broken_dir, tmp_path, gameweeks=[2])
    assert {row.gw for row in reloaded_df.collect()} == {2}
    stored_df = (
        get_current_snapshot(spark, tmp_path)
        .read("loaded_fixtures")
        .select(*reloaded_df.columns)
    )
    assert_same_rows(collect_rows(stored_df), all_rows)


def test_merge_stats_files_matches_reference(spark, data_dir, tmp_path):
    existing = index_by_key(
        sorted(read_table_rows(data_dir, "playerstats"), key=itemgetter("stat_id")),
        "id",
        "gw",
    )
    updates = index_by_key(read_stats_records(data_dir), "id", "gw")
    expected = []
    for key, row in (existing | updates).items():
        action = (
            "kept"
            if key not in updates
            else "replaced" if key in existing else "inserted"
        )
        values = itemgetter(
            "web_name", "event_points", "total_points", "now_cost", "form", "ep_next"
        )(row)
        expected.append(
            (
                *key,
                action,
                *[
                    None if isinstance(v, float) and math.isnan(v) else v
                    for v in values
                ],
            )
        )
    assert_same_rows(
        collect_rows(merges.merge_stats_files(spark, data_dir, tmp_path)), expected
    )


def test_merge_player_files_matches_reference(spark, data_dir):
    existing = index_by_key(read_table_rows(data_dir, "players"), "player_id")
    updates = records(
        data_dir,
        r"/players\.csv$",
        schemas.PLAYERS_FILE,
        ["player_id"],
        schemas.PLAYERS_FILE,
    )
    get_details = itemgetter("web_name", "position", "team_code")
    expected = []
    for key, row in (existing | index_by_key(updates, "player_id")).items():
        old_row = existing.get(key)
        action = (
            "inserted"
            if old_row is None
            else "kept" if get_details(old_row) == get_details(row) else "updated"
        )
        expected.append(
            (*key, *get_details(row), old_row and old_row["team_code"], action)
        )
    assert_same_rows(collect_rows(merges.merge_player_files(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "merge",
    [merges.merge_stats_files, merges.merge_player_files, merges.merge_squad_updates],
)
def test_merge_is_idempotent(spark, broken_dir, tmp_path, merge):
    audit_columns = ("action", "old_team_code", "response_id")
    first_run_rows = collect_rows(
        merge(spark, broken_dir, tmp_path).drop(*audit_columns)
    )
    assert_same_rows(
        collect_rows(merge(spark, broken_dir, tmp_path).drop(*audit_columns)),
        first_run_rows,
    )


def test_download_directory_loads_same_records_as_source_files_table(
    spark, broken_dir, tmp_path
):
    for path, content in MALFORMED_FILES:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes((content or "").encode())
    files_df = season_files.list_downloaded_files(spark, str(tmp_path))
    columns = ["feed", "season", "gw", "line_no"]
    for result, expected in (
        (
            season_files.load_files(files_df, season_files.STATS),
            read_stats_records(broken_dir),
        ),
        (season_files.load_fixtures(files_df), read_fixture_records(broken_dir)),
    ):
        assert_same_rows(
            collect_rows(result.records.select(*columns)),
            map(itemgetter(*columns), expected),
        )
    filtered_df = season_files.list_downloaded_files(
        spark, str(tmp_path), "2029-2030", [season_files.TEAMS]
    )
    assert collect_rows(filtered_df.select("path")) == [
        ("north/2029-2030/teams/teams.csv",)
    ]


def test_converted_downloads_are_usable_as_input_tables(spark, broken_dir, tmp_path):
    counts = {
        row[:2]: row[2]
        for row in downloads.convert_downloads(spark, broken_dir, tmp_path).collect()
    }
    assert counts["playerstats", SEASON] == 5 and counts["gameweeks", SEASON] == 3
    imported_df = ingestion.import_season_files(spark, broken_dir)
    training_df = training.build_training_table(spark, tmp_path / "tables")
    assert_same_rows(
        collect_rows(training_df.select(*imported_df.columns)),
        collect_rows(imported_df),
    )


def test_landed_documents_are_parsed_with_declared_schema(spark, tmp_path):
    document = {
        "manager_id": 4,
        "season": SEASON,
        "picks": make_picks([8, 9]),
        "transfers": {"limit": 2, "bank": 15},
    }
    (tmp_path / "landed.json").write_text(json.dumps(document) + "\nnot a document\n")
    managers_df = read_managers(spark, str(tmp_path)).select(
        "manager_id", "picks.element", "free_transfers", "bank_tenths"
    )
    assert collect_rows(managers_df) == [(4, [8, 9], 2, 15)]
