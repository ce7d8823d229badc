"""Tests for enriching squads with player details when the player pool is too large to broadcast."""

from pyspark.sql import functions as F

from touchline.operators import squads


def test_array_columns_are_shuffled_with_only_one_pick_per_row(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pool_df = spark.createDataFrame(
        [("a", n, n / 2) for n in range(5)],
        "season string, player_id bigint, xp double",
    )
    manager_rows = [
        (1, "a", [3, 1, 9, None, 1], ["first"]),
        (1, "a", [3, 1, 9, None, 1], ["second"]),
        (2, "a", [], None),
        (2, "a", None, []),
        (None, "a", [4, 0], []),
        (3, None, [2], []),
    ]
    managers_df = spark.createDataFrame(
        manager_rows,
        "manager_id bigint, season string, owned array<bigint>, notes array<string>",
    )
    original_lookup, lookup_inputs = squads.lookup, []

    def spy_lookup(picks_df, *args):
        lookup_inputs.extend(
            row_json
            for (row_json,) in picks_df.select(F.to_json(F.struct("*"))).collect()
        )
        return original_lookup(picks_df, *args)

    monkeypatch.setattr(squads, "lookup", spy_lookup)
    actual = (
        squads.with_squad_details(managers_df, "owned", pool_df, ["xp"])
        .withColumn("squad", F.col("squad.xp"))
        .collect()
    )
    expected = [
        (*row, xp)
        for row, xp in zip(
            manager_rows, [[0.5, 0.5, 1.5], [0.5, 0.5, 1.5], [], [], [0.0, 2.0], []]
        )
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert sum("first" in row_json for row_json in lookup_inputs) == 1
