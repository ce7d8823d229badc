"""Evaluate the accuracy of the published forecasts and the form blend, and profile the input distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import metrics
from touchline.functions.columns import map_lookup
from touchline.functions.scoring import blend_weight, blended_form
from touchline.operators.context import with_player
from touchline.operators.form import past_seasons, with_prior_ppg
from touchline.operators.predictions import LEADERBOARD_SIZE
from touchline.operators.ranking import top_n
from touchline.operators.versions import (
    GAMEWEEK_KEY,
    PLAYER_KEY,
    forecast_pairs,
    newest_versions,
    shift_by_gameweeks,
)
from touchline.sources.tables import InputTables

CANDIDATE_WEIGHTS_PCT = (0, 20, 40, 60, 85, 100)
QUANTILE_MEASURES = ("now_cost", "form", "ep_next", "event_points")
REPORTED_PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, MAE, RMSE and R squared of the published forecasts per season and position, with rollup totals."""
    tables = InputTables(spark, data_dir)
    pairs = forecast_pairs(tables.stats).join(
        tables.players.select(*PLAYER_KEY, "position"), PLAYER_KEY, "left"
    )
    actual = F.col("actual")
    forecast = F.col("forecast")
    error_metrics = (
        pairs.fillna({"position": "none"})
        .rollup("season", "position")
        .agg(
            map_lookup(F.grouping_id(), {0: "position", 1: "season", 3: "total"}).alias(
                "level"
            ),
            F.count("*").alias("pairs"),
            F.avg(forecast - actual).alias("bias"),
            metrics.mae(actual, forecast).alias("mae"),
            metrics.rmse(actual, forecast).alias("rmse"),
            metrics.r2(actual, forecast).alias("r2"),
        )
    )
    labelled = error_metrics.fillna("all", ["season", "position"])
    return labelled.select(
        "level", "season", "position", "pairs", "bias", "mae", "rmse", "r2"
    )


def leaderboard_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 50 players by forecast with the top 50 by actual points for each past gameweek."""
    ranking_scores = F.array(
        F.struct(F.lit(True).alias("is_tip"), F.col("forecast").alias("merit")),
        F.struct(
            F.lit(False).alias("is_tip"), F.col("actual").cast("double").alias("merit")
        ),
    )
    entries = forecast_pairs(InputTables(spark, data_dir).stats).select(
        *GAMEWEEK_KEY, "player_id", "actual", F.inline(ranking_scores)
    )
    leaderboards = top_n(
        entries,
        [*GAMEWEEK_KEY, "is_tip"],
        [F.desc("merit"), "player_id"],
        LEADERBOARD_SIZE,
    )
    return leaderboards.groupBy(*GAMEWEEK_KEY).agg(
        F.count_if("is_tip").cast("int").alias("tipped"),
        (F.count("*") - F.count_distinct("player_id")).cast("int").alias("hits"),
        F.sum(F.when(F.col("is_tip"), F.col("actual"))).alias("tipped_points"),
        F.sum(F.when(~F.col("is_tip"), F.col("actual"))).alias("best_points"),
    )


def blend_weight_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate prior-season weight by its RMSE against next week's points, per gameweek."""
    tables = InputTables(spark, data_dir)
    weekly_stats = newest_versions(tables.stats).withColumn(
        "actual", shift_by_gameweeks("event_points", 1)
    )
    enriched = with_player(
        weekly_stats.dropna(subset=["form", "actual"]), tables.players, listed_name=True
    )
    samples = with_prior_ppg(
        enriched, past_seasons(tables.stats, tables.players)
    ).filter(F.isnotnull("prior_season"))
    weight = F.col("weight_pct") / 100
    prediction = blended_form(F.col("ppg_last_season"), F.col("form"), weight)
    return (
        samples.withColumn("weight_pct", F.explode(F.lit(list(CANDIDATE_WEIGHTS_PCT))))
        .groupBy("gw", "weight_pct")
        .agg(
            F.count("*").alias("cases"),
            metrics.rmse(F.col("actual"), prediction).alias("rmse"),
        )
        .withColumn(
            "scheduled", F.col("weight_pct") == F.round(100 * blend_weight(F.col("gw")))
        )
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of price, form, forecast and points per season and position, using mergeable sketches."""
    tables = InputTables(spark, data_dir)
    weekly_stats = with_player(newest_versions(tables.stats), tables.players)
    values = weekly_stats.unpivot(
        ["season", "position"], list(QUANTILE_MEASURES), "measure", "value"
    ).dropna()
    probabilities = [pct / 100 for pct in REPORTED_PERCENTILES]
    summaries = values.groupBy("season", "position", "measure").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    quantiles = F.map_from_arrays(F.lit(list(REPORTED_PERCENTILES)), "estimates")
    return summaries.select("*", F.explode(quantiles).alias("pct", "estimate")).select(
        "season", "position", "measure", "pct", "n", "estimate"
    )
