"""Tests that streaming jobs match the batch result regardless of arrival order, batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql
from tests.leagues import generate_dirty_league, write_rows, write_tables
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.stored_table import StoredTable
from touchline.streaming import players, players_sql, squads, squads_sql
from touchline.workspace import get_workspace_root

# (job, input feed, reference SQL, number of table writes before the simulated crash)
CASES = [
    (
        players.stream_latest_player_state,
        "playerstats",
        players_sql.STREAM_LATEST_PLAYER_STATE,
        1,
    ),
    (players.stream_training_rows, "playerstats", players_sql.STREAM_TRAINING_ROWS, 1),
    (players.stream_price_changes, "playerstats", players_sql.STREAM_PRICE_CHANGES, 1),
    (players.stream_feed_health, "playerstats", players_sql.STREAM_FEED_HEALTH, 1),
    (squads.stream_ownership, "squad_responses", squads_sql.STREAM_OWNERSHIP, 1),
    (squads.stream_ownership, "squad_responses", squads_sql.STREAM_OWNERSHIP, 2),
    (
        squads.stream_lineup_advice,
        "squad_responses",
        squads_sql.STREAM_LINEUP_ADVICE,
        1,
    ),
]


@pytest.mark.parametrize(
    ("job", "feed", "sql", "writes"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_stream_matches_sql_after_out_of_order_data_and_crash(
    spark, tmp_path, monkeypatch, job, feed, sql, writes
):
    tables = generate_dirty_league(seed=4)
    feed_rows = tables.pop(feed)
    random.Random(writes).shuffle(feed_rows)
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "out"

    def write_feed_file(index: int) -> None:
        write_rows(
            tmp_path / "data" / f"{feed}.parquet" / f"{index}.parquet",
            feed,
            feed_rows[index::3],
        )

    write_feed_file(0)
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)

    write_feed_file(1)
    write_feed_file(2)
    written_tables = []

    def inject_crash(write_fn):
        def write_then_crash(table, df):
            write_fn(table, df)
            written_tables.append(table)
            if len(written_tables) == writes:
                raise RuntimeError("killed")

        return write_then_crash

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(
            StoredTable,
            "replace_partitions",
            inject_crash(StoredTable.replace_partitions),
        )
        patch.setattr(KeyedTable, "upsert", inject_crash(KeyedTable.upsert))
        job(spark, data_dir, output_dir, files_per_batch=1)
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1), sql, data_dir
    )


@pytest.mark.parametrize(
    ("job", "feed", "serial", "most_rows"),
    [
        (players.stream_latest_player_state, "playerstats", "stat_id", 1),
        (players.stream_price_changes, "playerstats", "stat_id", 2),
        (squads.stream_ownership, "squad_responses", "response_id", 1 + 2 * 15),
    ],
)
def test_new_row_is_written_incrementally_and_staging_is_cleaned(
    spark, small_dir, tmp_path, job, feed, serial, most_rows
):
    def list_table_files() -> set[Path]:
        return set((tmp_path / "out" / "tables").rglob("part-*"))

    history = pq.read_table(f"{small_dir}/{feed}.parquet").to_pylist()
    write_rows(tmp_path / f"{feed}.parquet" / "0.parquet", feed, history)
    job(spark, tmp_path, tmp_path / "out")
    files_before = list_table_files()
    staged_before = set(
        Path(get_workspace_root(spark).removeprefix("file:")).glob("touchline/staged-*")
    )

    valid_row = next(row for row in history if row.get("http_status", 200) == 200)
    new_row = valid_row | {serial: max(row[serial] for row in history) + 1, "gw": 38}
    write_rows(tmp_path / f"{feed}.parquet" / "1.parquet", feed, [new_row])
    job(spark, tmp_path, tmp_path / "out")
    assert files_before < list_table_files()
    assert (
        1
        <= sum(
            pq.read_metadata(file).num_rows
            for file in list_table_files() - files_before
        )
        <= most_rows
    )
    assert (
        set(
            Path(get_workspace_root(spark).removeprefix("file:")).glob(
                "touchline/staged-*"
            )
        )
        == staged_before
    )


def test_feed_health_streams_single_file_and_ignores_session_time_zone(
    spark, configure, small_dir
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_matches_sql(
        players.stream_feed_health(spark, small_dir),
        players_sql.STREAM_FEED_HEALTH,
        small_dir,
    )
