"""Tests that size estimates for parsed squad documents are accurate enough for join planning."""

import json
import random

from tests.leagues import SEASON
from touchline.operators.sizing import fits_broadcast, estimate_input_bytes
from touchline.sources.squad_documents import filter_usable_responses
from touchline.workspace import stage


def test_large_responses_stay_above_broadcast_threshold_after_parsing(spark, configure):
    rng = random.Random(4)

    def make_response_body() -> str:
        # Build a synthetic squad document.
        picks = [{"element": element} for element in rng.sample(range(10**6), 15)]
        return json.dumps({"picks": picks, "transfers": {"limit": 1, "bank": 5}})

    rows = [
        (manager_id, SEASON, 200, make_response_body()) for manager_id in range(500)
    ]
    responses_df = stage(
        spark.createDataFrame(
            rows, "manager_id long, season string, http_status int, body string"
        )
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_input_bytes(responses_df) // 8
            )
        }
    )
    squads_df = filter_usable_responses(responses_df).select(
        "manager_id", "season", "picks"
    )
    assert squads_df.count() == len(rows) and not fits_broadcast(squads_df)
