"""Jobs that build, incrementally refresh and audit the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import filesystem, schemas
from touchline.operators.calendar import all_gameweeks, filter_gameweeks
from touchline.operators.context import (
    CLUB_KEY,
    Schedule,
    get_loaded_gameweeks,
    build_training_rows,
    build_sorted_training_rows,
    build_training_rows_without_shuffle,
    with_opponent,
)
from touchline.operators.joins import lookup
from touchline.operators.model import FEATURES, TARGET, is_complete
from touchline.operators.sizing import fits_broadcast
from touchline.operators.versions import (
    GAMEWEEK_KEY,
    PLAYER_KEY,
    PLAYER_WEEK_KEY,
    repartition_by_player,
    newest_versions,
    shift_by_gameweeks,
)
from touchline.rules import LAST_GAMEWEEK
from touchline.sources.outputs import OutputPaths
from touchline.sources.published import read_training, write_training
from touchline.sources.snapshots import commit
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import InputTables
from touchline.workspace import scratch, stage

_INGESTION_COLUMNS = ("stat_id", "updated_at", "landed_at")


def compute_training_table(
    tables: InputTables, stats: DataFrame | None = None
) -> DataFrame:
    """Return one row per player and gameweek with club and opponent strength. ``stats`` defaults to all statistics."""
    stats_df = tables.stats_with(*FEATURES, TARGET) if stats is None else stats
    dimensions = tables.players, tables.teams, Schedule.of(tables.fixtures)
    if stats is not None or all(
        map(fits_broadcast, (tables.players, tables.teams, tables.fixtures))
    ):
        return build_training_rows(newest_versions(stats_df), *dimensions)
    latest_stats_df = newest_versions(
        stats_df if tables.has_bucketed_stats else repartition_by_player(stats_df)
    )
    return build_training_rows_without_shuffle(
        latest_stats_df, *dimensions, bucketed=tables.has_bucketed_stats
    )


def build_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table for all seasons, write it as CSV and read it back.

    Gameweeks with statistics but no fixtures are skipped and listed in a summary.
    """
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    with scratch(), commit(spark, outputs.root):
        write_training(
            compute_training_table(tables).drop(*_INGESTION_COLUMNS), outputs.training
        )
        gameweeks_df = tables.stats.select(*GAMEWEEK_KEY).distinct()
        outputs.summarise(
            "skipped_gameweeks",
            gameweeks_df.join(
                get_loaded_gameweeks(tables.fixtures), GAMEWEEK_KEY, "left_anti"
            ),
        )
    return read_training(spark, outputs.training).select(*schemas.TRAINING)


def update_training_table(
    tables: InputTables, outputs: OutputPaths, cutoff: str
) -> DataFrame:
    """Rebuild the gameweek partitions that received rows since the last run, up to the ``cutoff`` landing time.

    Returns the affected gameweeks, each labelled ``new`` or ``rebuilt``. The watermark advances only after the rows
    are written, so an interrupted run is safe to retry.
    """
    watermark = filesystem.read_marker(tables.spark, outputs.progress("training"))
    landed_df = tables.stats.filter(
        F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz")
    )
    is_processed = (
        F.col("landed_at") <= F.lit(watermark).cast("timestamp_ntz")
        if watermark
        else F.lit(False)
    )
    actions_df = stage(
        landed_df.groupBy(*GAMEWEEK_KEY)
        .agg(
            F.when(~F.bool_or(is_processed), "new")
            .when(~F.bool_and(is_processed), "rebuilt")
            .alias("action")
        )
        .dropna()
    )
    by_season_df = (
        actions_df.filter(F.col("gw").between(1, LAST_GAMEWEEK))
        .groupBy("season")
        .agg(F.collect_list("gw"))
    )
    pending_df = filter_gameweeks(landed_df, dict(by_season_df.collect()))
    schedule = Schedule.of(tables.fixtures)
    rebuilt_df = build_sorted_training_rows(
        pending_df, tables.players, tables.teams, schedule, [*GAMEWEEK_KEY, "player_id"]
    )
    get_stored_training_table(tables.spark, outputs).replace_partitions(
        schemas.conform_to_schema(rebuilt_df, schemas.TRAINING)
    )
    filesystem.write_marker(tables.spark, outputs.progress("training"), cutoff)
    return actions_df


def get_stored_training_table(spark: SparkSession, outputs: OutputPaths) -> StoredTable:
    """Return the incrementally refreshed training table, partitioned by season and gameweek."""
    return StoredTable(
        spark,
        outputs.table("training"),
        schemas.TRAINING,
        GAMEWEEK_KEY,
        rebalance=False,
    )


def refresh_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored training table and report the action taken for each gameweek.

    On the first run, the table is backfilled to one week before the latest landing time, so that
    the reported actions always describe a single weekly refresh.
    """
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    table = get_stored_training_table(spark, outputs)
    max_landed_at = F.coalesce(
        F.max("landed_at"), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    cutoff, backfill_cutoff = tables.stats.agg(
        max_landed_at.cast("string"),
        (max_landed_at - F.expr("INTERVAL 7 DAYS")).cast("string"),
    ).first()
    if not filesystem.read_marker(spark, outputs.progress("training")):
        update_training_table(tables, outputs, backfill_cutoff)
    actions_df = update_training_table(tables, outputs, cutoff)
    totals_df = (
        table.read()
        .groupBy(*GAMEWEEK_KEY)
        .agg(
            F.count("*").alias("training_rows"),
            F.count("is_home").alias("with_fixture"),
            F.coalesce(F.sum(TARGET), F.lit(0)).alias("points"),
        )
    )
    summary_df = totals_df.join(actions_df, GAMEWEEK_KEY, "left").fillna(
        {"action": "untouched"}
    )
    return summary_df.select(
        *GAMEWEEK_KEY, "action", "training_rows", "with_fixture", "points"
    )


def gameweek_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gameweek as loaded or failed, with the number of player rows excluded by a failed load."""
    tables = InputTables(spark, data_dir)
    fixture_counts_df = tables.fixtures.groupBy(*GAMEWEEK_KEY).agg(
        F.count("*").alias("fixture_rows")
    )
    player_counts_df = tables.stats.groupBy(*GAMEWEEK_KEY).agg(
        F.count_distinct("player_id").alias("player_rows")
    )
    seasons_df = (
        tables.stats.select("season").union(tables.fixtures.select("season")).distinct()
    )
    counts_df = (
        seasons_df.withColumn("gw", F.explode(all_gameweeks()))
        .join(fixture_counts_df, GAMEWEEK_KEY, "left")
        .join(player_counts_df, GAMEWEEK_KEY, "left")
        .fillna(0)
    )
    is_loaded = F.col("fixture_rows") > 0
    return counts_df.select(
        *GAMEWEEK_KEY,
        F.when(is_loaded, "loaded").otherwise("failed").alias("status"),
        "fixture_rows",
        "player_rows",
        F.when(is_loaded, 0).otherwise(F.col("player_rows")).alias("rows_left_out"),
    )


def training_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature and target columns per season: row count, null count, min, max and mean."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.avg(name).alias("mean_value"),
        )
        for name in (*FEATURES, TARGET)
    ]
    numeric_columns = [F.col(name).cast("double") for name in (*FEATURES, TARGET)]
    by_season = (
        compute_training_table(InputTables(spark, data_dir))
        .select("season", *numeric_columns)
        .groupBy("season")
    )
    return by_season.agg(F.array(*profiles).alias("profiles")).select(
        "season", F.inline("profiles")
    )


def training_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statistics rows per gameweek by their first matching exclusion reason, or as ``used`` if none applies."""
    tables = InputTables(spark, data_dir)
    players_df = tables.players.select(
        *PLAYER_KEY, "team_code", F.lit(True).alias("is_listed")
    )
    loaded_gameweeks_df = get_loaded_gameweeks(tables.fixtures).withColumn(
        "is_loaded", F.lit(True)
    )
    joined_df = lookup(
        newest_versions(tables.stats).join(players_df, PLAYER_KEY, "left"),
        tables.teams,
        CLUB_KEY,
        "left",
    )
    reason = (
        F.when(F.isnull("is_listed"), "no_player")
        .when(F.isnull("team_id"), "no_club")
        .when(F.isnull("is_loaded"), "failed_gameweek")
        .when(F.isnull("is_home"), "blank")
        .when(~is_complete(), "incomplete")
        .otherwise("used")
    )
    enriched_df = with_opponent(
        lookup(joined_df, loaded_gameweeks_df, GAMEWEEK_KEY, "left"), tables.fixtures
    )
    reason_counts_df = (
        enriched_df.groupBy(*GAMEWEEK_KEY, reason.alias("reason"))
        .agg(F.count("*").alias("row_count"))
        .groupBy(*GAMEWEEK_KEY)
        .agg(
            F.collect_list(F.struct("reason", "row_count")).alias("fates"),
            F.sum("row_count").alias("newest"),
        )
    )
    # Derive the superseded count by subtraction to avoid shuffling those rows.
    input_counts_df = tables.stats.groupBy(*GAMEWEEK_KEY).agg(
        F.count("*").alias("delivered")
    )
    superseded_count = F.col("delivered") - F.col("newest")
    superseded = F.struct(
        F.lit("superseded").alias("reason"), superseded_count.alias("row_count")
    )
    counts_df = reason_counts_df.join(input_counts_df, GAMEWEEK_KEY).select(
        *GAMEWEEK_KEY, F.inline(F.array_append("fates", superseded))
    )
    return counts_df.filter(F.col("row_count") > 0)


def points_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where the change in season total differs from the points scored, a sign of a partial correction."""
    previous_total = F.when(F.col("gw") == 1, 0).otherwise(
        shift_by_gameweeks("total_points", -1)
    )
    weekly_df = newest_versions(InputTables(spark, data_dir).stats).select(
        *PLAYER_WEEK_KEY,
        previous_total.alias("previous_total"),
        "event_points",
        "total_points",
    )
    difference = (
        F.col("total_points").cast("bigint")
        - F.col("previous_total")
        - F.col("event_points")
    )
    return weekly_df.withColumn("difference", difference).filter(
        F.col("difference") != 0
    )
