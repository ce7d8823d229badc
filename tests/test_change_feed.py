"""Tests for the row-level change feed between commits and the statistics history built on it."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_rows
from touchline.errors import MissingOutputError
from touchline.plans.corrections import CURRENT_STATISTICS, refresh_statistics
from touchline.sources.change_feed import get_changed_partitions, get_row_changes
from touchline.sources.outputs import OutputPaths
from touchline.sources.snapshots import TableLayout, Snapshot, commit


def commit_patch(
    spark, root, values: str, columns: str = "part, id, value"
) -> Snapshot:
    with commit(spark, root) as transaction:
        df = spark.sql(f"SELECT * FROM VALUES {values} AS given({columns})").coalesce(1)
        transaction.replace_partitions("table", df, TableLayout(partition_by=["part"]))
    return Snapshot.load(spark, root)


def test_detects_changes_without_reading_unchanged_partitions(spark, tmp_path):
    unchanged_rows = "('b', NULL, double('NaN')), ('b', 1, 1d)"
    before = commit_patch(
        spark, tmp_path, f"('a', 1, 1d), {unchanged_rows}, ('b', 2, 2d), ('b', 3, 3d)"
    )
    after = commit_patch(
        spark, tmp_path, f"{unchanged_rows}, ('b', 2, NULL), ('c', 1, 5d)"
    )
    changes_df = get_row_changes(before, after, "table", ["part", "id"])
    assert {Path(file).parent.name for file in changes_df.inputFiles()} == {
        "part=b",
        "part=c",
    }
    assert_same_rows(
        collect_rows(
            changes_df.selectExpr(
                "part",
                "id",
                "change",
                "changed_columns",
                "old.value AS was",
                "new.value",
            )
        ),
        [
            ("b", 2, "updated", ["value"], 2.0, None),
            ("b", 3, "deleted", [], 3.0, None),
            ("c", 1, "inserted", [], None, 5.0),
        ],
    )
    assert get_row_changes(after, after, "table", ["part", "id"]).isEmpty()


def test_new_table_yields_inserts_and_new_column_yields_updates_where_not_null(
    spark, tmp_path
):
    empty = Snapshot.load(spark, tmp_path)
    initial = commit_patch(spark, tmp_path, "('a', 1, 1), ('a', 2, 2)")
    evolved = commit_patch(
        spark, tmp_path, "('a', 1, 1, NULL), ('a', 2, 2, 'x')", "part, id, value, note"
    )

    def collect_changes(before, after):
        return sorted(
            collect_rows(
                get_row_changes(before, after, "table", ["id"]).select(
                    "id", "change", "changed_columns"
                )
            )
        )

    assert collect_changes(empty, initial) == [(1, "inserted", []), (2, "inserted", [])]
    assert collect_changes(initial, evolved) == [(2, "updated", ["note"])]
    with pytest.raises(MissingOutputError):
        get_row_changes(empty, initial, "other", ["id"])


def test_refresh_rewrites_only_gameweeks_with_newer_versions_and_is_idempotent(
    spark, tmp_path
):
    def refresh(*versions):
        rows = [
            {
                "season": "2025-2026",
                "player_id": player_id,
                "gw": gw,
                "stat_id": stat_id,
                "landed_at": datetime(2025, 9, day),
            }
            for player_id, gw, stat_id, day in versions
        ]
        return refresh_statistics(
            spark.createDataFrame(pa.Table.from_pylist(rows)),
            OutputPaths(spark, tmp_path),
        )

    existing = [(1, 1, 10, 1), (1, 2, 20, 2), (2, 2, 21, 2)]
    stale = (1, 1, 5, 3)
    same_timestamp = (1, 2, 22, 2)
    new_gameweek = (1, 3, 30, 3)
    before = refresh(*existing)
    after = refresh(*existing, stale, same_timestamp, new_gameweek, new_gameweek)
    assert get_changed_partitions(before, after, CURRENT_STATISTICS) == {
        f"season=2025-2026/gw={gw}" for gw in (2, 3)
    }
    assert sorted(collect_rows(after.read(CURRENT_STATISTICS).select("stat_id"))) == [
        (10,),
        (21,),
        (22,),
        (30,),
    ]
    assert (
        refresh(*existing, stale, same_timestamp, new_gameweek).number == after.number
    )
