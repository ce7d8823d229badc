"""Streaming jobs that incrementally update tables from incoming squad documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.lineups import lineup_score
from touchline.operators.ranking import first_per_key
from touchline.operators.squad_history import MANAGER_SEASON, MANAGER_WEEK
from touchline.operators.squads import (
    select_best_lineups,
    build_player_pool,
    with_squad_details,
)
from touchline.operators.versions import GAMEWEEK_KEY, PLAYER_KEY
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.outputs import OutputPaths
from touchline.sources.squad_documents import (
    has_squad,
    parse_responses,
    filter_usable_responses,
)
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import InputTables
from touchline.streaming.feeds import process_available_batches, read_response_stream
from touchline.workspace import discard, stage

_RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "manager_id": "bigint",
    "season": "string",
    "gw": "int",
}
_LIVE_SQUADS_SCHEMA = {**_RESPONSE_SCHEMA, "picks": schemas.PICKS_TYPE}
_OWNER_COUNTS_SCHEMA = {
    "season": "string",
    "player_id": "bigint",
    "owners": "bigint",
    "captains": "bigint",
    "batch_id": "bigint",
}
_ADVICE_SCHEMA = {
    **_RESPONSE_SCHEMA,
    "starters": "array<bigint>",
    "captain": "bigint",
    "vice": "bigint",
    "score": "double",
    "batch_id": "bigint",
}


def stream_ownership(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain owner and captain counts per player, retracting a manager's old squad when a newer one arrives.

    Counts are tagged with the batch ID and written before the squads. This makes replays idempotent:
    a replayed batch either skips deltas that were already applied or finds no changed squads.
    """
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    squads_table = KeyedTable(
        spark, outputs.table("live_squads"), _LIVE_SQUADS_SCHEMA, MANAGER_SEASON
    )
    counts_table = KeyedTable(
        spark, outputs.table("live_ownership"), _OWNER_COUNTS_SCHEMA, PLAYER_KEY
    )
    version = F.struct("gw", "response_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_df = (
            batch_df.filter(~has_squad())
            .select(*schemas.SQUAD_RESPONSES, "outcome")
            .distinct()
        )
        quarantine_df.write.parquet(
            f"{outputs.root}/quarantine/live_responses/batch_id={batch_id}", "overwrite"
        )

        incoming_df = first_per_key(
            batch_df.filter(has_squad()), MANAGER_SEASON, [version.desc()]
        )
        existing_df = squads_table.read_matching(batch_df, MANAGER_SEASON).select(
            *MANAGER_SEASON,
            version.alias("old_version"),
            F.col("picks").alias("old_picks"),
        )
        is_newer = F.isnull("old_version") | (version > F.col("old_version"))
        changed_squads_df = stage(
            incoming_df.join(existing_df, MANAGER_SEASON, "left").filter(is_newer)
        )
        counts_table.upsert(
            _apply_ownership_deltas(counts_table, changed_squads_df, batch_id)
        )
        squads_table.upsert(changed_squads_df)

    parsed_df = parse_responses(read_response_stream(tables, files_per_batch))
    process_available_batches(
        parsed_df.withColumn("body", F.when(~has_squad(), F.col("body"))),
        outputs.progress("live_ownership"),
        process_batch,
    )
    return counts_table.read().filter(F.col("owners") > 0).drop("batch_id")


def _apply_ownership_deltas(
    counts_table: KeyedTable, changed_squads_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated counts for the affected players after adding ``picks`` and subtracting ``old_picks``."""
    signed_picks = F.explode(
        F.create_map(F.lit(1), F.col("picks"), F.lit(-1), F.col("old_picks"))
    ).alias("sign", "squad")
    deltas_df = stage(
        changed_squads_df.select("season", signed_picks)
        .select("season", "sign", F.inline("squad"))
        .groupBy("season", F.col("element").alias("player_id"))
        .agg(
            F.sum("sign").alias("owners_step"),
            F.sum(F.when(F.col("is_captain"), F.col("sign"))).alias("captains_step"),
        )
        .filter("owners_step != 0 OR captains_step != 0")
    )
    is_unapplied = ~F.col("batch_id").eqNullSafe(batch_id)
    updated_counts = [
        (
            F.zeroifnull(name)
            + F.zeroifnull(F.when(is_unapplied, F.col(f"{name}_step")))
        ).alias(name)
        for name in ("owners", "captains")
    ]
    existing_df = counts_table.read_matching(deltas_df, PLAYER_KEY)
    return deltas_df.join(existing_df, PLAYER_KEY, "left").select(
        *PLAYER_KEY, *updated_counts, F.lit(batch_id).alias("batch_id")
    )


def stream_lineup_advice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Recommend the best starting lineup, captain and vice-captain exactly once per incoming squad document."""
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    table = StoredTable(
        spark,
        outputs.table("lineup_advice"),
        _ADVICE_SCHEMA,
        [*GAMEWEEK_KEY, "batch_id"],
    )
    player_pool_df = stage(
        build_player_pool(tables.stats, tables.players, tables.teams)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_df = table.read_partitions(batch_df).filter(
            F.col("batch_id") != batch_id
        )
        pending_df = batch_df.distinct().join(processed_df, "response_id", "left_anti")
        starter_ids = F.col("eleven.player_id")
        advice_df = select_best_lineups(
            with_squad_details(pending_df, "owned", player_pool_df, ["position", "xp"])
        ).withColumns(
            {
                "starters": F.sort_array(starter_ids),
                "captain": starter_ids[0],
                "vice": starter_ids[1],
                "score": lineup_score(F.col("eleven.xp")),
                "batch_id": F.lit(batch_id),
            }
        )
        table.replace_partitions(advice_df)

    usable_df = filter_usable_responses(read_response_stream(tables, files_per_batch))
    documents_df = usable_df.select(
        "response_id", *MANAGER_WEEK, F.col("picks.element").alias("owned")
    )
    process_available_batches(
        documents_df, outputs.progress("lineup_advice"), process_batch
    )
    discard(player_pool_df)
    return table.read().drop(*GAMEWEEK_KEY, "batch_id")
