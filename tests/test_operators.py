"""Tests for the shared operators, covering correctness and partition balance under key skew."""

import itertools
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.leagues import SEASON, write_tables
from touchline import workspace
from touchline.errors import MissingColumnsError
from touchline.operators.joins import lookup, salted_join
from touchline.operators.pairs import find_frequent_pairs
from touchline.operators.ranking import with_rank, with_running_max
from touchline.operators.versions import newest_versions
from touchline.plans import leaderboards, schedule, training
from touchline.sources.snapshots import get_current_snapshot
from touchline.sources.tables import InputTables
from touchline.workspace import get_workspace_root

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_blank_gameweeks_keep_rows_and_double_gameweeks_use_first_fixture(
    spark, tmp_path
):
    ids = range(1, 5)
    matches = [(2, 3, 1, 1600.0, 1905.0), (1, 1, 2, 1900.0, 1700.0)]
    columns = (
        "fixture_seq",
        "home_team",
        "away_team",
        "home_team_elo",
        "away_team_elo",
    )
    data_dir = write_tables(
        tmp_path / "data",
        playerstats=[
            {"season": SEASON, "id": n, "gw": gw, "stat_id": 10 * gw + n}
            for n in ids
            for gw in (1, 2)
        ],
        players=[{"season": SEASON, "player_id": n, "team_code": 5 - n} for n in ids],
        teams=[{"season": SEASON, "code": 5 - n, "id": n} for n in ids],
        fixtures=[
            {"season": SEASON, "gw": 1, **dict(zip(columns, match))}
            for match in matches
        ],
    )
    training_df = training.build_training_table(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        training_df.select("team_id", "gw", "opponent_elo", "is_home").collect(),
        [
            (1, 1, 1700.0, True),
            (2, 1, 1900.0, False),
            (3, 1, 1905.0, True),
            (4, 1, None, None),
        ],
    )
    assert collect_rows(
        get_current_snapshot(spark, tmp_path / "out").read(
            "summaries/skipped_gameweeks"
        )
    ) == [(SEASON, 2)]


def test_error_lists_missing_columns(spark, small_dir, tmp_path):
    stats_df = spark.read.parquet(f"{small_dir}/playerstats.parquet")
    stats_df.drop("form", "bps").write.parquet(f"{tmp_path}/playerstats.parquet")
    with pytest.raises(
        MissingColumnsError, match="playerstats lacks required columns: bps, form"
    ):
        training.build_training_table(spark, tmp_path)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(6_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, configure, skewed, how):
    configure(NO_BROADCAST)
    lookup_df = spark.range(800).select(
        (F.col("id") % 400).alias("key"), F.col("id").alias("value")
    )
    assert_same_rows(
        collect_rows(salted_join(skewed, lookup_df, ["key"], how)),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_lookup_distributes_hot_keys_when_table_is_too_large_to_broadcast(
    spark, configure, skewed
):
    configure(NO_BROADCAST | NO_COALESCE | {"spark.sql.shuffle.partitions": "32"})
    joined_df = lookup(
        skewed, spark.range(400).selectExpr("id AS key", "id AS value"), ["key"], "left"
    )
    partition_sizes_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max("value"))
    )
    assert max(row[1] for row in partition_sizes_df.collect()) < 6_000 / 6


def test_rank_and_running_max_are_correct_across_partitions(spark, configure):
    configure(NO_COALESCE)
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaabc"), number, rng.choice([None, rng.randrange(number + 1)]))
        for number in range(600)
    ]
    df = spark.createDataFrame(rows, "group string, number int, value int")
    expected = []
    for _, group_rows in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        running_max = None
        for rank, (group, number, value) in enumerate(group_rows, start=1):
            running_max = max(
                (x for x in (running_max, value) if x is not None), default=None
            )
            expected.append((group, number, running_max, rank))
    running_max_df = with_running_max(df, ["group"], ["number"], "value")
    assert_same_rows(
        collect_rows(with_rank(running_max_df, ["group"], ["number"])), expected
    )


def test_finds_frequent_pair_outside_most_owned_players(spark):
    singleton_baskets = [[player] for player in range(10) for _ in range(9)]
    baskets = [*singleton_baskets, [0, 1], [50, 51], [51, 50], [50, 51, 52]]
    holdings_df = spark.createDataFrame(
        [(*row, SEASON) for row in enumerate(baskets)],
        ["manager_id", "owned", "season"],
    )
    assert collect_rows(find_frequent_pairs(holdings_df, 1)) == [(SEASON, 50, 51, 3)]


def test_versions_are_partially_deduplicated_before_shuffle(spark, small_dir, capsys):
    plan = get_physical_plan(
        newest_versions(InputTables(spark, small_dir).stats), capsys
    )
    assert plan.index("row_number(), 1, Partial") < plan.index(
        "Arguments: hashpartitioning"
    )


def test_leaderboards_push_down_season_filter_and_prune_columns(
    spark, small_dir, capsys
):
    plan = get_physical_plan(leaderboards.top_predictions(spark, small_dir), capsys)
    scan = next(node for node in plan.split("\n\n") if "playerstats.parquet" in node)
    assert "EqualTo(season," in scan and "news" not in scan


def test_salted_joins_preserve_column_pruning(spark, configure, small_dir, capsys):
    configure(NO_BROADCAST)
    plan = get_physical_plan(
        schedule.opponent_strength_effect(spark, small_dir), capsys
    )
    assert "_salt" in plan and "news" not in plan


def test_stats_are_scanned_once_when_broadcast_is_disabled(
    spark, configure, small_dir, capsys, monkeypatch
):
    configure(NO_BROADCAST)
    original_stage, input_files = workspace._stage, []

    def spy_stage(df, owner):
        input_files.extend(df.inputFiles())
        return original_stage(df, owner)

    monkeypatch.setattr(workspace, "_stage", spy_stage)
    plan = get_physical_plan(
        training.compute_training_table(InputTables(spark, small_dir)), capsys
    )
    assert input_files and not any("playerstats" in file for file in input_files)
    assert plan.count("playerstats.parquet") == 1


def test_adaptive_execution_splits_hot_key_in_derived_dataframe(
    spark, configure, skewed
):
    size_configs = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure(
        NO_BROADCAST
        | NO_COALESCE
        | {f"spark.sql.adaptive.{name}": "1k" for name in size_configs}
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    joined_df = lookup(
        skewed.repartition(8),
        spark.range(400).selectExpr("id AS key", "id AS value"),
        ["key"],
        "left",
    )
    by_partition = joined_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    assert (
        max(
            row[1]
            for row in by_partition.agg(
                F.count("*"), F.max("id"), F.max("value")
            ).collect()
        )
        < 6_000 / 6
    )


def test_workspace_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_workspace_root(cluster_session)
