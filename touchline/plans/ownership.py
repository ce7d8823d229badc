"""Player ownership statistics across managers' squads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.picks import owned_ids, starter_ids
from touchline.operators.joins import lookup
from touchline.operators.pairs import find_frequent_pairs
from touchline.operators.versions import PLAYER_KEY, PLAYER_WEEK_KEY
from touchline.sources.squad_documents import filter_usable_responses
from touchline.sources.tables import InputTables

POPULAR_PAIRS_LIMIT = 100
# A sketch with 2^13 entries is exact up to that many owners, and accurate to about 1% above that.
_SKETCH_BITS = 13


def player_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the managers who own, start and captain each player."""
    tables = InputTables(spark, data_dir)
    picks = F.col("picks")
    player_id = F.col("player_id")
    ownership_counts = (
        tables.managers.withColumns(
            {
                "starting": starter_ids(picks),
                "leading": starter_ids(
                    F.filter(picks, lambda pick: pick["is_captain"])
                ),
            }
        )
        .withColumn("player_id", F.explode(owned_ids(picks)))
        .groupBy(*PLAYER_KEY)
        .agg(
            F.count("*").alias("owners"),
            F.count_if(F.array_contains("starting", player_id)).alias("starters"),
            F.count_if(F.array_contains("leading", player_id)).alias("captains"),
        )
    )
    manager_counts = tables.managers.groupBy("season").agg(
        F.count("*").alias("managers")
    )
    players = (
        lookup(tables.players.select(*PLAYER_KEY), manager_counts, ["season"])
        .join(ownership_counts, PLAYER_KEY, "left")
        .fillna(0)
    )
    return players.withColumns(
        {
            "owned_pct": 100 * F.col("owners") / F.col("managers"),
            "effective_pct": 100
            * (F.col("starters") + F.col("captains"))
            / F.col("managers"),
        }
    ).drop("managers")


def approx_distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's cumulative number of distinct owners after every gameweek.

    Theta sketches are built before the shuffle, so popular players do not cause skew. The estimate
    is unaffected by response order or duplicate responses.
    """
    responses = filter_usable_responses(InputTables(spark, data_dir).responses)
    picks = responses.select(
        "manager_id", "season", "gw", F.explode("picks.element").alias("player_id")
    )
    weekly_sketches = picks.groupBy(*PLAYER_WEEK_KEY).agg(
        F.theta_sketch_agg("manager_id", _SKETCH_BITS).alias("owners")
    )
    cumulative_sketch = F.theta_union_agg("owners", _SKETCH_BITS).over(
        Window.partitionBy(*PLAYER_KEY).orderBy("gw")
    )
    return weekly_sketches.select(
        *PLAYER_WEEK_KEY,
        F.theta_sketch_estimate(cumulative_sketch).alias("owners_to_date")
    )


def approx_popular_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequently co-owned player pairs, which form the core of the most common squads."""
    baskets = InputTables(spark, data_dir).managers.select(
        "manager_id", "season", owned_ids(F.col("picks")).alias("owned")
    )
    return find_frequent_pairs(baskets, POPULAR_PAIRS_LIMIT)
