"""Tests that updating the stored training tables shuffles the wide statistics rows only once."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from touchline.operators.model import TreeSettings
from touchline.plans.modelling import next_week_model
from touchline.plans.training import refresh_training_table, compute_training_table
from touchline.sources.tables import InputTables
from touchline.streaming.players import stream_training_rows


@pytest.fixture
def wide_shuffles(configure, monkeypatch) -> list[int]:
    """Disable broadcast joins and AQE, and record how many shuffles carry ``ict_index`` in each Parquet write."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def count_shuffles(plan) -> int:
        children = [
            plan.children().apply(index) for index in range(plan.children().size())
        ]
        return (
            plan.nodeName() == "Exchange" and "ict_index" in plan.schema().toDDL()
        ) + sum(map(count_shuffles, children))

    def write_spy(writer, *args, **kwargs):
        shuffle_counts.append(
            count_shuffles(writer._df._jdf.queryExecution().executedPlan())
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return shuffle_counts


def test_micro_batch_is_shuffled_once(spark, messy_dir, wide_shuffles):
    assert stream_training_rows(spark, messy_dir).count() > 0
    assert sum(wide_shuffles) == 1


def test_backfill_and_weekly_refresh_each_shuffle_once(spark, messy_dir, wide_shuffles):
    assert refresh_training_table(spark, messy_dir).count() > 0
    assert max(wide_shuffles) == 1 and sum(wide_shuffles) <= 2


def test_training_table_sorts_stats_once_and_does_not_explode_by_gameweek(
    spark, messy_dir, wide_shuffles
):
    plan = (
        compute_training_table(InputTables(spark, messy_dir))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert len(re.findall(r"Sort \[.*stat_id", plan)) == 1
    assert not re.search(r"Generate explode.*\[gw#", plan)


def test_previous_gameweek_lookup_adds_no_shuffle(spark, messy_dir, wide_shuffles):
    assert (
        next_week_model(spark, messy_dir, TreeSettings(trees=1, max_depth=1)).count()
        > 0
    )
    assert sum(wide_shuffles) == 1
