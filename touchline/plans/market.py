"""Transfer market jobs: the overall player pool and per-manager recommendations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.numbers import to_millions
from touchline.operators import squads
from touchline.operators.calendar import filter_matching_seasons
from touchline.operators.joins import lookup
from touchline.operators.market import possible_sales, with_best_replacement
from touchline.operators.ranking import with_rank
from touchline.operators.versions import PLAYER_KEY
from touchline.rules import POSITION_LABELS
from touchline.sources.tables import InputTables
from touchline.workspace import stage

SHORTLIST_LENGTH = 3


def build_managers_pool(
    tables: InputTables, forecasts: DataFrame | None = None
) -> DataFrame:
    """Build the player pool for seasons that have managers, materialised once for reuse in downstream joins."""
    stats = filter_matching_seasons(tables.stats, tables.managers)
    return stage(
        squads.build_player_pool(stats, tables.players, tables.teams, forecasts)
    )


def player_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players available for planning, with latest price, position, team, name and expected points."""
    tables = InputTables(spark, data_dir)
    return squads.build_player_pool(tables.stats, tables.players, tables.teams).drop(
        "team_code", "price"
    )


def value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players on each position's Pareto frontier of price and expected points.

    Only the maximum xp at each price is compared with lower prices, which avoids a pairwise self-join of players.
    """
    pool = stage(
        player_pool(spark, data_dir).filter(F.col("position").isin(*POSITION_LABELS))
    )
    lower_price_window = (
        Window.partitionBy("season", "position")
        .orderBy("now_cost")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = (
        pool.groupBy("season", "position", "now_cost")
        .agg(F.max("xp").alias("xp"))
        .withColumn("extra_xp", F.col("xp") - F.max("xp").over(lower_price_window))
        .filter(F.isnull("extra_xp") | (F.col("extra_xp") > 0))
    )
    frontier_players = lookup(pool, frontier, ["season", "position", "now_cost", "xp"])
    return frontier_players.select(
        *PLAYER_KEY, "position", "now_cost", "xp", "extra_xp"
    )


def best_unowned_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's shortlist: the top three players per position that they do not own.

    The pool is ranked once. Each shortlist takes the top ranks left after excluding the manager's own players.
    """
    tables = InputTables(spark, data_dir)
    eligible = build_managers_pool(tables).filter(
        F.col("position").isin(*POSITION_LABELS)
    )
    ranked = stage(
        with_rank(
            eligible, ["season", "position"], [F.desc("xp"), "player_id"], "pool_rank"
        )
    )
    owners = squads.with_squad_details(
        squads.get_holdings(tables.managers), "owned", ranked, ["position", "pool_rank"]
    )
    owned_ranks = F.filter(
        "squad", lambda player: player["position"] == F.col("position")
    )["pool_rank"]
    unowned_ranks = F.array_except(
        F.sequence(F.lit(1), F.size("taken") + SHORTLIST_LENGTH).cast("array<bigint>"),
        "taken",
    )
    shortlist = (
        owners.withColumn("position", F.explode(F.lit(list(POSITION_LABELS))))
        .select("manager_id", "season", "position", owned_ranks.alias("taken"))
        .select(
            "*",
            F.posexplode(F.slice(unowned_ranks, 1, SHORTLIST_LENGTH)).alias(
                "index", "pool_rank"
            ),
        )
    )
    return lookup(shortlist, ranked, ["season", "position", "pool_rank"]).select(
        "manager_id",
        "position",
        (F.col("index") + 1).alias("rank"),
        "player_id",
        "now_cost",
        "xp",
    )


def upgrade_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best affordable, eligible replacement for each owned player, if it has higher expected points."""
    tables = InputTables(spark, data_dir)
    pool = build_managers_pool(tables)
    sales = possible_sales(squads.full_squads(tables.managers, pool)).withColumn(
        "position", F.col("sale.position")
    )
    upgrades = with_best_replacement(sales, pool).filter(
        F.col("buy.xp") > F.col("sale.xp")
    )
    return upgrades.select(
        "manager_id",
        F.col("sale.player_id").alias("sell_id"),
        F.col("buy.player_id").alias("buy_id"),
        (F.col("buy.xp") - F.col("sale.xp")).alias("xp_gain"),
        to_millions(F.col("funds") - F.col("buy.price")).alias("bank_after"),
    )
