"""Find pairs of players that are frequently owned together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import lookup
from touchline.operators.ranking import top_n
from touchline.operators.versions import PLAYER_KEY
from touchline.workspace import stage

_PAIR_KEY = ["season", "player_a", "player_b"]


def find_frequent_pairs(holdings: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` pairs per season that occur in the most ``owned`` arrays, with exact ``owners`` counts.

    The first pass counts pairs among the most-owned players only, which sets a minimum support threshold.
    A pair cannot have more owners than either of its players, so players at or below the threshold are
    pruned. A second pass over the remaining candidates runs only if the first pass missed any of them.
    """
    picks = holdings.select(
        "manager_id", "season", F.explode("owned").alias("player_id")
    )
    owner_counts = stage(picks.groupBy(*PLAYER_KEY).agg(F.count("*").alias("owners")))
    top_players = top_n(
        owner_counts, ["season"], [F.desc("owners"), "player_id"], limit + 1
    )
    initial_pairs = stage(_select_top_pairs(_count_pairs(picks, top_players), limit))
    thresholds = initial_pairs.groupBy("season").agg(
        F.when(F.count("*") == limit, F.min("owners")).alias("bar")
    )
    candidates = lookup(owner_counts, thresholds, ["season"], "left").filter(
        F.col("owners") > F.zeroifnull("bar")
    )
    if lookup(candidates, top_players, PLAYER_KEY, "left_anti").isEmpty():
        return initial_pairs
    return _select_top_pairs(
        initial_pairs.unionByName(_count_pairs(picks, candidates)).distinct(), limit
    )


def _count_pairs(picks: DataFrame, players: DataFrame) -> DataFrame:
    """Count the owners of each pair of ``players``. Identical player sets are grouped so each is exploded only once."""
    itemset_counts = (
        lookup(picks, players.select(*PLAYER_KEY), PLAYER_KEY, "left_semi")
        .groupBy("manager_id", "season")
        .agg(F.sort_array(F.collect_list("player_id")).alias("core"))
        .groupBy("season", "core")
        .agg(F.count("*").alias("copies"))
    )
    return (
        itemset_counts.select("*", F.posexplode("core").alias("index", "player_a"))
        .withColumn(
            "player_b", F.explode(F.slice("core", F.col("index") + 2, F.size("core")))
        )
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("copies").alias("owners"))
    )


def _select_top_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    return top_n(
        pairs, ["season"], [F.desc("owners"), "player_a", "player_b"], limit
    ).drop("rank")
