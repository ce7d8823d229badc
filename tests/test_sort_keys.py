"""Tests that sorts of the player stats lead with a high-cardinality key."""

import re

import pytest

from touchline.operators.versions import (
    forecast_pairs,
    latest_per_player,
    newest_versions,
)


@pytest.mark.parametrize(
    "reduce_feed", [newest_versions, latest_per_player, forecast_pairs]
)
def test_player_id_is_leading_sort_key(spark, reduce_feed):
    columns = ["season", "player_id", "gw", "stat_id", "ep_next", "event_points"]
    reduced_df = reduce_feed(
        spark.createDataFrame([("2024-2025", 1, 1, 1, 2.0, 3)], columns)
    )
    assert set(
        re.findall(
            r"Sort \[(\w+)", reduced_df._jdf.queryExecution().executedPlan().toString()
        )
    ) == {"player_id"}
