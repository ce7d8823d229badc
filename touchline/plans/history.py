"""Jobs that analyse managers' historical squads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.numbers import to_millions
from touchline.functions.picks import is_starting
from touchline.functions.scoring import clamped_hit, linear_hit
from touchline.operators.calendar import filter_matching_seasons
from touchline.operators.joins import lookup
from touchline.operators.ranking import with_shared_rank
from touchline.operators.squad_history import (
    MANAGER_SEASON,
    MANAGER_WEEK,
    in_played_gameweeks,
    lineup_points,
    with_points,
    with_price_when_fetched,
    with_transfers,
)
from touchline.operators.versions import (
    GAMEWEEK_KEY,
    PLAYER_KEY,
    PLAYER_WEEK_KEY,
    newest_versions,
)
from touchline.sources.squad_documents import filter_usable_responses, get_weekly_squads
from touchline.sources.tables import InputTables
from touchline.workspace import stage


def transfer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers between each manager's successive squads, with the points hit they incurred."""
    transfers = with_transfers(
        get_weekly_squads(InputTables(spark, data_dir).responses)
    ).filter(F.isnotnull("previous_gw"))
    buy_count = F.size("bought")
    free_transfers = F.col("free_transfers")
    return transfers.select(
        *MANAGER_WEEK,
        "previous_gw",
        "sold",
        "bought",
        "free_transfers",
        linear_hit(buy_count, free_transfers).alias("hit_linear"),
        clamped_hit(buy_count, free_transfers).alias("hit_clamped"),
    )


def transfer_market_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count owners, buys and sells per player and gameweek. Transfers across a gap have no known week and are ignored."""
    squads = with_transfers(get_weekly_squads(InputTables(spark, data_dir).responses))
    is_consecutive = F.col("previous_gw") + 1 == F.col("gw")
    transfer_cols = {
        name: F.when(is_consecutive, F.col(name)).otherwise(F.array())
        for name in ("sold", "bought")
    }
    is_sold = F.array_contains("sold", F.col("player_id"))
    return (
        squads.withColumns(transfer_cols)
        .withColumn("player_id", F.explode(F.concat("picks.element", "sold")))
        .groupBy(*GAMEWEEK_KEY, "player_id")
        .agg(
            F.count_if(~is_sold).alias("owners"),
            F.count_if(F.array_contains("bought", F.col("player_id"))).alias("buys"),
            F.count_if(is_sold).alias("sells"),
        )
        .withColumn("net", F.col("buys") - F.col("sells"))
    )


def transfer_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manager's first-week transfer gain: points of players bought minus players sold, net of hits."""
    tables = InputTables(spark, data_dir)
    stats = filter_matching_seasons(tables.stats, tables.responses)
    buy_count = F.size("bought")
    squads = with_transfers(get_weekly_squads(tables.responses))
    transfers = squads.filter(
        (F.col("previous_gw") + 1 == F.col("gw")) & (buy_count > 0)
    )
    transferred_players = in_played_gameweeks(transfers, stats).select(
        *MANAGER_WEEK,
        "bought",
        F.coalesce(clamped_hit(buy_count, F.col("free_transfers")), F.lit(0)).alias(
            "hit"
        ),
        F.posexplode(F.concat("bought", "sold")).alias("index", "player_id"),
    )
    is_first = F.col("index") == 0
    is_bought = F.col("index") < buy_count
    return (
        with_points(transferred_players, stats)
        .groupBy(*MANAGER_SEASON)
        .agg(
            F.count_if(is_first).alias("moves"),
            F.count_if(is_bought).alias("buys"),
            F.sum(F.when(is_bought, F.col("points"))).alias("points_in"),
            F.sum(F.when(~is_bought, F.col("points"))).alias("points_out"),
            F.sum(F.when(is_first, F.col("hit"))).alias("hits"),
        )
        .withColumn("payoff", F.col("points_in") - F.col("points_out") - F.col("hits"))
    )


def squad_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of each fetched squad from the prices published as of its fetch time."""
    tables = InputTables(spark, data_dir)
    stats = filter_matching_seasons(tables.stats, tables.responses)
    response_key = ["response_id", *MANAGER_WEEK]
    squads = (
        filter_usable_responses(tables.responses)
        .select(*response_key, "fetched_at", "picks.element")
        .distinct()
    )
    picks = squads.select(
        *response_key, "fetched_at", F.explode("element").alias("player_id")
    )
    return (
        with_price_when_fetched(picks, stats)
        .groupBy(*response_key)
        .agg(
            F.count("price").cast("int").alias("priced"),
            to_millions(F.sum("price")).alias("squad_value"),
        )
    )


def manager_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score past line-ups with actual points and rank managers by cumulative season points after each gameweek."""
    tables = InputTables(spark, data_dir)
    stats = filter_matching_seasons(tables.stats, tables.responses)
    cumulative_window = Window.partitionBy(*MANAGER_SEASON).orderBy("gw")
    weekly_points = lineup_points(get_weekly_squads(tables.responses), stats)
    running_totals = stage(
        weekly_points.withColumn(
            "season_points", F.sum("gw_points").over(cumulative_window)
        )
    )
    return with_shared_rank(running_totals, GAMEWEEK_KEY, "season_points")


def captaincy_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare managers' captains with the forecast's recommendation and the top-scoring starter, per gameweek."""
    tables = InputTables(spark, data_dir)
    stats = filter_matching_seasons(tables.stats, tables.responses)
    squads = in_played_gameweeks(
        get_weekly_squads(tables.responses).filter(F.col("gw") > 1), stats
    )
    picks = squads.select(*MANAGER_WEEK, F.inline("picks")).withColumnRenamed(
        "element", "player_id"
    )
    forecasts = newest_versions(stats).select(
        *PLAYER_KEY, (F.col("gw") + 1).alias("gw"), "ep_next"
    )
    starters = lookup(
        with_points(picks.filter(is_starting(F.col("slot"))), stats),
        forecasts,
        PLAYER_WEEK_KEY,
        "left",
    )
    forecast_sort_key = F.struct(F.isnull("ep_next"), -F.col("ep_next"), "player_id")
    lineups = starters.groupBy(*MANAGER_WEEK).agg(
        F.count_if("is_captain").alias("captains"),
        F.max(F.when(F.col("is_captain"), F.col("points"))).alias("chosen"),
        F.min_by(F.struct("points", "is_captain"), forecast_sort_key).alias("advised"),
        F.max("points").alias("best"),
    )
    return (
        lineups.filter(F.col("captains") == 1)
        .groupBy(*GAMEWEEK_KEY)
        .agg(
            F.count("*").alias("squads"),
            F.count_if("advised.is_captain").alias("followed"),
            F.sum("chosen").alias("chosen_points"),
            F.sum("advised.points").alias("advised_points"),
            F.sum("best").alias("best_points"),
        )
    )
