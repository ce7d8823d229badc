"""Streaming jobs that incrementally update tables from the player statistics feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.numbers import to_millions, to_tenths
from touchline.operators.calendar import (
    filter_upcoming_gameweeks,
    filter_seasons,
    get_next_gameweeks,
    with_next_gameweek,
)
from touchline.operators.context import Schedule, build_sorted_training_rows
from touchline.operators.form import past_seasons, scoring_rows
from touchline.operators.joins import lookup
from touchline.operators.model import predict_points
from touchline.operators.predictions import with_adjusted_xp
from touchline.operators.versions import (
    PLAYER_KEY,
    PLAYER_WEEK_KEY,
    latest_first_order,
    latest_per_player,
    newest_versions,
)
from touchline.operators.wishes import CONSIDER
from touchline.plans.forecasts import saved_model
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.outputs import OutputPaths
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import InputTables
from touchline.streaming.feeds import process_available_batches, stats_feed
from touchline.workspace import scratch, stage

LATE_AFTER_SECONDS = 3600

_VERSION_SCHEMA = {
    "season": "string",
    "player_id": "bigint",
    "gw": "int",
    "stat_id": "bigint",
}
_PLAYER_STATE_SCHEMA = {
    **_VERSION_SCHEMA,
    "web_name": "string",
    "now_cost": "double",
    "selected_by_percent": "double",
    "form": "double",
    "ep_next": "double",
    "total_points": "int",
    "status": "string",
    "chance_of_playing_next_round": "int",
}
_LIVE_PREDICTIONS_SCHEMA = {
    "season": "string",
    "player_id": "bigint",
    "next_gw": "int",
    "gw": "int",
    "stat_id": "bigint",
    "xp": "double",
    "defensive_bonus": "double",
    "xp_adjusted": "double",
}
_WEEKLY_PRICES_SCHEMA = {
    **_VERSION_SCHEMA,
    "price": "bigint",
    "previous_gw": "int",
    "previous_price": "bigint",
}
_DELIVERIES_SCHEMA = {
    "update_month": "string",
    "batch_id": "bigint",
    "update_day": "date",
    "season": "string",
    "player_id": "bigint",
    "stat_id": "bigint",
    "delay_seconds": "bigint",
    "deliveries": "bigint",
}
_DAILY_HEALTH_SCHEMA = {
    "update_month": "string",
    "update_day": "date",
    "deliveries": "bigint",
    "versions": "bigint",
    "players_seen": "bigint",
    "late_versions": "bigint",
    "max_delay_seconds": "bigint",
}


def refresh_player_state(
    tables: InputTables, outputs: OutputPaths, files_per_batch: int | None = None
) -> KeyedTable:
    """Upsert the latest feed updates into the player state table and return the table."""
    table = KeyedTable(
        tables.spark,
        outputs.table("player_state"),
        _PLAYER_STATE_SCHEMA,
        PLAYER_KEY,
        latest_first_order(),
    )
    updates_df = stats_feed(tables, files_per_batch).select(*_PLAYER_STATE_SCHEMA)
    process_available_batches(
        updates_df,
        outputs.progress("player_state"),
        lambda batch_df, _: table.upsert(latest_per_player(batch_df)),
    )
    return table


def stream_latest_player_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each player's current price, form and availability up to date."""
    return refresh_player_state(
        InputTables(spark, data_dir), OutputPaths(spark, output_dir), files_per_batch
    ).read()


def watchlist_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the current state and ``watchers`` count of each player that managers have watchlisted by ID.

    The state table is read by key, which skips the files for other seasons and players.
    """
    tables = InputTables(spark, data_dir)
    watchlist_df = (
        tables.prefs.filter(F.col("kind") == CONSIDER)
        .select("manager_id", "player_id")
        .dropna()
        .distinct()
    )
    with_season_df = lookup(
        watchlist_df, tables.managers.select("manager_id", "season"), ["manager_id"]
    )
    watcher_counts_df = stage(
        with_season_df.groupBy(*PLAYER_KEY).agg(F.count("*").alias("watchers"))
    )
    state_table = refresh_player_state(
        tables, OutputPaths(spark, output_dir), files_per_batch
    )
    return state_table.read_matching(watcher_counts_df, PLAYER_KEY).join(
        watcher_counts_df, PLAYER_KEY
    )


def stream_training_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally upsert training rows, replacing earlier versions when corrections arrive."""
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    schema = _VERSION_SCHEMA | schemas.TRAINING
    table = KeyedTable(
        spark,
        outputs.table("live_training"),
        schema,
        PLAYER_WEEK_KEY,
        [F.desc("stat_id")],
    )
    with scratch():
        schedule = Schedule.of(tables.fixtures).staged()

        def process_batch(batch_df: DataFrame, _: int) -> None:
            table.upsert(
                build_sorted_training_rows(
                    batch_df, tables.players, tables.teams, schedule, PLAYER_WEEK_KEY
                )
            )

        process_available_batches(
            stats_feed(tables, files_per_batch),
            outputs.progress("live_training"),
            process_batch,
        )
    return table.read().select(
        *_VERSION_SCHEMA,
        "event_points",
        "total_points",
        "now_cost",
        "form",
        "position",
        "team_id",
        "team_elo",
        "opponent_elo",
        "is_home",
    )


def stream_rescore_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Refresh a player's prediction with the saved model whenever statistics for them arrive."""
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    table = KeyedTable(
        spark,
        outputs.table("live_predictions"),
        _LIVE_PREDICTIONS_SCHEMA,
        PLAYER_KEY,
        latest_first_order(),
    )
    model = saved_model(tables, outputs, model_path)
    next_gameweeks_df = get_next_gameweeks(tables.gameweeks)
    active_season_stats_df = filter_seasons(
        stats_feed(tables, files_per_batch), next_gameweeks_df
    ).select(*_VERSION_SCHEMA, "web_name", *schemas.MEASURES)
    with scratch():
        history = past_seasons(tables.stats, tables.players, next_gameweeks_df)
        history = replace(history, ppg=stage(history.ppg))
        schedule = Schedule.of(
            filter_upcoming_gameweeks(tables.fixtures, next_gameweeks_df)
        ).staged()

        def process_batch(batch_df: DataFrame, _: int) -> None:
            latest_df = with_next_gameweek(
                latest_per_player(batch_df), next_gameweeks_df
            )
            features_df = schedule.with_opponent(
                scoring_rows(latest_df, history, tables.players, tables.teams),
                gw="next_gw",
            )
            table.upsert(with_adjusted_xp(predict_points(model, features_df)))

        process_available_batches(
            active_season_stats_df, outputs.progress("live_predictions"), process_batch
        )
    return table.read().drop("gw")


def stream_price_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track weekly price changes, recomputing them when late or corrected rows arrive.

    Each row stores a weekly price and the previous price. A batch recomputes only the players it
    contains and upserts only the rows that changed.
    """
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    table = KeyedTable(
        spark, outputs.table("weekly_prices"), _WEEKLY_PRICES_SCHEMA, PLAYER_WEEK_KEY
    )
    prior_weeks_window = (
        Window.partitionBy(*PLAYER_KEY)
        .orderBy("gw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_columns = {
        "previous_gw": F.max(F.when(F.isnotnull("price"), F.col("gw"))).over(
            prior_weeks_window
        ),
        "previous_price": F.last("price", ignorenulls=True).over(prior_weeks_window),
    }

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing_df = stage(table.read_matching(batch_df, PLAYER_KEY))
        merged_df = newest_versions(
            batch_df.unionByName(existing_df.select(*batch_df.columns))
        ).withColumns(lag_columns)
        table.upsert(merged_df.select(*_WEEKLY_PRICES_SCHEMA).exceptAll(existing_df))

    prices_df = stats_feed(tables, files_per_batch).select(
        *_VERSION_SCHEMA, to_tenths(F.col("now_cost")).alias("price")
    )
    process_available_batches(
        prices_df, outputs.progress("weekly_prices"), process_batch
    )
    old_price = F.col("previous_price")
    new_price = F.col("price")
    changes_df = table.read().filter(new_price != old_price)
    return changes_df.select(
        *PLAYER_WEEK_KEY,
        "previous_gw",
        to_millions(old_price).alias("old_cost"),
        to_millions(new_price).alias("new_cost"),
        (new_price - old_price).alias("change_tenths"),
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor feed volume, duplicate deliveries and late arrivals by publication date.

    Exact distinct counts require every version ever seen, which is too large for streaming state.
    Instead, each batch writes its versions to a log table and recomputes the metrics for the affected days.
    """
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    log_table = StoredTable(
        spark,
        outputs.table("deliveries"),
        _DELIVERIES_SCHEMA,
        ["update_month", "batch_id"],
    )
    health_table = StoredTable(
        spark, outputs.table("feed_health"), _DAILY_HEALTH_SCHEMA, ["update_month"]
    )
    day_key = ["update_month", "update_day"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts_df = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("deliveries")
        )
        log_table.replace_partitions(
            delivery_counts_df.withColumn("batch_id", F.lit(batch_id))
        )
        affected_df = lookup(
            log_table.read_partitions(batch_df),
            batch_df.select(*day_key).distinct(),
            day_key,
            "left_semi",
        )
        is_late = F.col("delay_seconds") > LATE_AFTER_SECONDS
        metrics_df = affected_df.groupBy(*day_key).agg(
            F.sum("deliveries").alias("deliveries"),
            F.count_distinct("stat_id").alias("versions"),
            F.count_distinct(*PLAYER_KEY).alias("players_seen"),
            F.count_distinct(F.when(is_late, F.col("stat_id"))).alias("late_versions"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
        health_table.upsert(metrics_df, ["update_day"])

    update_day = F.col("updated_at").cast("date")
    deliveries_df = stats_feed(tables, files_per_batch).select(
        F.date_format(update_day, "yyyy-MM").alias("update_month"),
        update_day.alias("update_day"),
        *PLAYER_KEY,
        "stat_id",
        F.floor((F.col("landed_at") - F.col("updated_at")).cast("decimal(20,6)")).alias(
            "delay_seconds"
        ),
    )
    process_available_batches(
        deliveries_df, outputs.progress("feed_health"), process_batch
    )
    return health_table.read().drop("update_month")
