"""Maintain a versioned table of deduplicated statistics, and report the inserts and updates from each refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.versions import GAMEWEEK_KEY, PLAYER_WEEK_KEY, newest_versions
from touchline.sources.change_feed import get_row_changes
from touchline.sources.outputs import OutputPaths
from touchline.sources.snapshots import Draft, TableLayout, Snapshot, commit
from touchline.sources.table_store import build_partition_filter
from touchline.sources.tables import InputTables
from touchline.workspace import scratch, stage

CURRENT_STATISTICS = "current_statistics"

_INGESTION_COLUMNS = ["stat_id", "updated_at", "landed_at"]


def refresh_statistics(feed: DataFrame, outputs: OutputPaths) -> Snapshot:
    """Upsert the latest version per player and gameweek, rewriting only the affected gameweek partitions.

    The high-water mark is derived from the stored rows, so an interrupted run can safely be retried. A run that finds
    no new data commits nothing.
    """
    with scratch(), commit(feed.sparkSession, outputs.root) as draft:
        if CURRENT_STATISTICS in draft:
            existing = draft.read(CURRENT_STATISTICS)
            updates = stage(_find_newer_versions(feed, existing))
            if not updates.isEmpty():
                affected_rows = existing.filter(
                    build_partition_filter(updates, GAMEWEEK_KEY)
                )
                _overwrite_gameweeks(
                    draft, affected_rows.unionByName(updates, allowMissingColumns=True)
                )
        else:
            _overwrite_gameweeks(draft, feed)
    return Snapshot.load(feed.sparkSession, outputs.root)


def statistics_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored statistics and return each player-gameweek row that was ``inserted`` or ``updated``.

    For updates, ``corrected`` lists the changed measures and is empty if the row was only republished. A missing table
    is first bootstrapped as of a week before the latest row, so that the first run also reports one weekly refresh.
    """
    feed = InputTables(spark, data_dir).stats_with("event_points", "landed_at")
    outputs = OutputPaths(spark, output_dir)
    previous_snapshot = Snapshot.load(spark, outputs.root)
    if CURRENT_STATISTICS not in previous_snapshot:
        (cutoff,) = feed.agg(
            (F.max("landed_at") - F.expr("INTERVAL 7 DAYS")).cast("string")
        ).first()
        previous_snapshot = refresh_statistics(
            feed.filter(F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz")),
            outputs,
        )
    return get_row_changes(
        previous_snapshot,
        refresh_statistics(feed, outputs),
        CURRENT_STATISTICS,
        PLAYER_WEEK_KEY,
    ).select(
        *PLAYER_WEEK_KEY,
        "change",
        F.array_except("changed_columns", F.lit(_INGESTION_COLUMNS)).alias("corrected"),
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in ("stat_id", "event_points")
            for side in ("old", "new")
        ],
    )


def _find_newer_versions(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest feed rows that landed at or after the high-water mark and are newer than any stored version."""
    (watermark,) = existing.agg(F.max("landed_at").cast("string")).first()
    incoming = (
        feed
        if watermark is None
        else feed.filter(F.col("landed_at") >= F.lit(watermark).cast("timestamp_ntz"))
    )
    stored_ids = existing.filter(build_partition_filter(incoming, GAMEWEEK_KEY)).select(
        *PLAYER_WEEK_KEY, F.col("stat_id").alias("stored_id")
    )
    joined = newest_versions(incoming).join(stored_ids, PLAYER_WEEK_KEY, "left")
    return joined.filter("stored_id IS NULL OR stat_id > stored_id").drop("stored_id")


def _overwrite_gameweeks(draft: Draft, versions: DataFrame) -> None:
    latest = newest_versions(versions).hint("rebalance", *GAMEWEEK_KEY)
    draft.replace_partitions(
        CURRENT_STATISTICS, latest, TableLayout(partition_by=GAMEWEEK_KEY)
    )
