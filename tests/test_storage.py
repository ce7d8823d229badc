"""Tests for overwrite semantics and crash recovery of stored tables and published files."""

import csv
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.leagues import SEASON
from tests.reports import text_in
from touchline import filesystem
from touchline.errors import MissingOutputError
from touchline.plans import leaderboards, training, training_sql
from touchline.sources.keyed_table import MAX_DELTAS, KeyedTable
from touchline.sources.outputs import OutputPaths
from touchline.sources.published import (
    read_predictions,
    get_report_folder,
    write_reports,
)
from touchline.sources.stored_table import StoredTable
from touchline.streaming import players, players_sql
from touchline.workspace import discard, scratch, stage

SCHEMA = {"id": "int", "part": "int", "value": "string"}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_df(spark, *rows):
    return spark.createDataFrame(rows, "id int, part int, value string")


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_upsert_rewrites_only_touched_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["part"])
    table.upsert(make_df(spark, (1, 1, "a"), (2, 1, "b"), (3, 2, "c")), ["id"])
    untouched_files = list_data_files(tmp_path / "rows" / "part=2")
    table.upsert(make_df(spark, (2, 1, None), (4, 3, "d")), ["id"])
    assert_same_rows(
        collect_rows(table.read()),
        [(1, 1, "a"), (2, 1, None), (3, 2, "c"), (4, 3, "d")],
    )
    assert list_data_files(tmp_path / "rows" / "part=2") == untouched_files


def test_upsert_does_not_read_other_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["part"])
    table.upsert(make_df(spark, (1, 1, "a"), (2, 2, "b")), ["id"])
    (tmp_path / "rows" / "part=2" / "part-unreadable.parquet").write_text(
        "corrupted on purpose for this test"
    )
    table.upsert(make_df(spark, (3, 1, "c")), ["id"])
    assert table.read().filter("part = 1").count() == 2


def test_crash_during_overwrite_loses_no_rows(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["part"])
    table.upsert(make_df(spark, (1, 1, "a"), (2, 1, "b")), ["id"])

    def delete_partition_and_crash(_):
        shutil.rmtree(tmp_path / "rows" / "part=1")
        raise SimulatedCrash

    monkeypatch.setattr(table, "_apply", delete_partition_and_crash)
    with pytest.raises(SimulatedCrash):
        table.upsert(make_df(spark, (2, 1, "new")), ["id"])
    reopened_table = StoredTable(spark, str(tmp_path), SCHEMA, ["part"])
    assert_same_rows(collect_rows(reopened_table.read()), [(1, 1, "a"), (2, 1, "new")])


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    def make_records(ids_df, version):
        return ids_df.selectExpr(
            "id", f"{version} AS part", "sha1(string(id)) AS value"
        )

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], [F.desc("part")])
    table.upsert(make_records(spark.range(20_000), 0))
    base_files = list_data_files(tmp_path)
    for version in (*range(1, 2 * MAX_DELTAS), 2):
        table.upsert(
            make_records(
                spark.range(version % 3, version % 3 + 1, numPartitions=1), version
            )
        )
    assert (
        base_files < list_data_files(tmp_path)
        and len(list(tmp_path.iterdir())) <= MAX_DELTAS + 1
    )
    assert table.read().count() == 20_000
    versions_df = table.read_matching(spark.range(4), ["id"]).select("id", "part")
    assert_same_rows(collect_rows(versions_df), [(0, 15), (1, 13), (2, 14), (3, 0)])


def test_lookup_prunes_files_by_key_range(spark, tmp_path):
    def make_records(ids_df, value):
        return ids_df.selectExpr(
            "int(id % 500) AS id", "int(id div 500) AS part", f"'{value}' AS value"
        )

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["part", "id"], rows_per_file=100)
    table.upsert(make_records(spark.range(2000).repartition(3), "old"))
    table.upsert(make_records(spark.range(0, 2000, 2), "new"))
    assert len(table.read().inputFiles()) == 30

    def run_lookup(key_columns, *keys):
        matched_df = table.read_matching(
            make_df(spark, *[(*key, None) for key in keys]), key_columns
        )
        return sum("delta-" in file for file in matched_df.inputFiles()), sorted(
            collect_rows(matched_df)
        )

    assert run_lookup(["id", "part"], (250, 1)) == (2, [(250, 1, "new")])
    assert run_lookup(["id", "part"], (199, 0), (0, 3), (7, 9), (None, 1)) == (
        4,
        [(0, 3, "new"), (199, 0, "old")],
    )
    assert run_lookup(["id", "part"], (0, -1)) == (0, [])
    partial_key_results = [run_lookup([name], (0, 2)) for name in ("part", "id")]
    assert [
        (num_files, len(matches)) for num_files, matches in partial_key_results
    ] == [(8, 500), (30, 4)]


def test_watchlist_state_matches_sql(spark, messy_dir):
    assert_matches_sql(
        players.watchlist_state(spark, messy_dir),
        players_sql.WATCHLIST_STATE,
        messy_dir,
    )


def test_upsert_is_ignored_if_commit_marker_is_incomplete(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(make_df(spark, (1, 1, "a"), (2, 1, "b")))

    def write_partial_marker_and_crash(_, path, text):
        Path(path).write_text(text[:2])
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "write_marker", write_partial_marker_and_crash)
        table.upsert(make_df(spark, (1, 1, "lost")))
    table.upsert(make_df(spark, (2, 1, None)))
    assert_same_rows(collect_rows(table.read()), [(1, 1, "a"), (2, 1, None)])


def test_scratch_cleanup_removes_only_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    with scratch() as keep:
        staged_df = stage(input_df)
        result_df = keep(staged_df)
    discard(input_df)
    assert not any(filesystem.exists(spark, file) for file in staged_df.inputFiles())
    assert result_df.count() == input_df.count() == 3


def test_resumed_refresh_matches_full_rebuild(spark, messy_dir, tmp_path, monkeypatch):
    original_replace = StoredTable.replace_partitions

    def crash_after_weekly_write(table, df):
        is_backfill = not table.exists()
        original_replace(table, df)
        if not is_backfill:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "replace_partitions", crash_after_weekly_write)
        training.refresh_training_table(spark, messy_dir, tmp_path)
    resumed_df = training.refresh_training_table(spark, messy_dir, tmp_path)
    assert_matches_sql(resumed_df, training_sql.REFRESH_TRAINING_TABLE, messy_dir)
    stored_df = training.get_stored_training_table(
        spark, OutputPaths(spark, tmp_path)
    ).read()
    assert_matches_sql(stored_df, training_sql.BUILD_TRAINING_TABLE, messy_dir)
    rerun_df = training.refresh_training_table(spark, messy_dir, tmp_path)
    assert {row.action for row in rerun_df.collect()} == {"untouched"}


def test_republishing_gameweek_rewrites_only_its_partition(
    spark, configure, messy_dir, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    archive = tmp_path / "predictions"
    published = collect_rows(
        leaderboards.publish_predictions(spark, messy_dir, tmp_path)
    )
    files_before = list_data_files(archive)
    assert_same_rows(
        collect_rows(
            leaderboards.publish_predictions(spark, messy_dir, tmp_path, gameweeks=[5])
        ),
        published,
    )
    assert {file.parent.name for file in files_before ^ list_data_files(archive)} == {
        "gw=5"
    }

    ranks = []
    for file in sorted(
        list_data_files(max(archive.iterdir()) / f"season={SEASON}" / "gw=5")
    ):
        with file.open(newline="", encoding="utf-8") as csv_file:
            ranks += [int(record["rank"]) for record in csv.DictReader(csv_file)]
    assert ranks == list(
        range(1, read_predictions(spark, str(archive), {SEASON: 5}).count() + 1)
    )
    with pytest.raises(MissingOutputError):
        read_predictions(spark, str(archive), {SEASON: 30})


def test_write_reports_overwrites_only_target_gameweek_even_when_empty(spark, tmp_path):
    for gw, texts in (
        (1, ["old"]),
        (2, ["Žoão"]),
        (3, ["withdrawn"]),
        (1, ["new"]),
        (3, []),
    ):
        reports_df = spark.createDataFrame(
            [(SEASON, text) for text in texts], "season string, report string"
        )
        write_reports(reports_df, f"{tmp_path}/reports", {SEASON: gw})
    texts = [
        text_in(get_report_folder(spark, f"{tmp_path}/reports", SEASON, gw)).split()
        for gw in (1, 2, 3)
    ]
    assert texts == [["new"], ["Žoão"], []]
    with pytest.raises(MissingOutputError, match="gameweek 4"):
        get_report_folder(spark, f"{tmp_path}/reports", SEASON, 4)
