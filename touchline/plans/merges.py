"""Upsert new downloads into stored tables.

Each job seeds its target table from the input table on the first run. Later runs write only
the partitions or rows that have updates, and merging the same downloads again is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.numbers import to_millions
from touchline.operators.ranking import first_per_key
from touchline.operators.versions import GAMEWEEK_KEY, PLAYER_KEY
from touchline.sources import season_files
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.outputs import OutputPaths
from touchline.sources.season_files import load_files, write_quarantine
from touchline.sources.squad_documents import (
    has_squad,
    get_latest_documents,
    parse_responses,
)
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import STATS_KEYS, InputTables
from touchline.workspace import stage


def merge_stats_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded stats into the playerstats table, which has one row per player and gameweek."""
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    merge_keys = ["season", "id", "gw"]
    schema = {"season": "string", **schemas.STATS_FILE, "news": "string"}
    target = StoredTable(spark, outputs.table("playerstats"), schema, GAMEWEEK_KEY)
    if not target.exists():
        latest = first_per_key(
            tables.read("playerstats", STATS_KEYS), merge_keys, [F.desc("stat_id")]
        )
        latest = schemas.conform_to_schema(latest, schema)
        double_cols = [
            name for name, data_type in schema.items() if data_type == "double"
        ]
        target.replace_partitions(
            latest.withColumns(
                {name: F.nanvl(name, F.lit(None)) for name in double_cols}
            )
        )

    load_result = load_files(tables.files, season_files.STATS)
    write_quarantine(outputs, "playerstats", load_result)
    updates = load_result.last_per_key().withColumn("news", F.lit(None).cast("string"))
    existing = target.read_partitions(load_result.records).select(
        *merge_keys, F.lit("replaced").alias("action")
    )
    changes = stage(
        updates.join(existing, merge_keys, "left").fillna({"action": "inserted"})
    )
    target.upsert(changes, merge_keys)

    merged = (
        target.read()
        .join(changes.select(*merge_keys, "action"), merge_keys, "left")
        .fillna({"action": "kept"})
    )
    return merged.select(
        *merge_keys,
        "action",
        "web_name",
        "event_points",
        "total_points",
        "now_cost",
        "form",
        "ep_next",
    )


def merge_player_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded player lists into the players table, and return each player's previous and current team."""
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    target = StoredTable(spark, outputs.table("players"), schemas.PLAYERS, ["season"])
    if not target.exists():
        target.replace_partitions(tables.players)

    load_result = load_files(tables.files, season_files.STRICT_PLAYERS)
    write_quarantine(outputs, "players", load_result)
    tracked_cols = F.struct("web_name", "position", "team_code")
    existing = target.read_partitions(load_result.records).select(
        *PLAYER_KEY, tracked_cols.alias("old")
    )
    action = F.when(F.isnull("old"), "inserted").when(
        F.col("old") != tracked_cols, "updated"
    )
    joined = load_result.last_per_key().join(existing, PLAYER_KEY, "left")
    changes = stage(joined.withColumn("action", action).dropna(subset="action"))
    target.upsert(changes, PLAYER_KEY)

    merged = target.read().join(
        changes.select(*PLAYER_KEY, "old", "action"), PLAYER_KEY, "left"
    )
    return merged.select(
        *schemas.PLAYERS,
        F.when(F.isnull("action"), F.col("team_code"))
        .otherwise(F.col("old.team_code"))
        .alias("old_team_code"),
        F.coalesce("action", F.lit("kept")).alias("action"),
    )


def merge_squad_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched squad documents into the managers table. Failed or stale fetches never overwrite existing rows."""
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    target = KeyedTable(
        spark, outputs.table("managers"), schemas.MANAGERS, ["manager_id"]
    )
    if not target.exists():
        target.upsert(tables.managers)

    is_valid = has_squad() & F.isnotnull("bank_tenths")
    responses = stage(
        parse_responses(tables.responses).withColumn(
            "body", F.when(~is_valid, F.col("body"))
        )
    )
    invalid_responses = (
        responses.filter(~is_valid)
        .select(*schemas.SQUAD_RESPONSES, "outcome")
        .distinct()
    )
    outputs.quarantine("responses", invalid_responses)

    existing = target.read_matching(responses, ["manager_id"]).select(
        "manager_id", F.col("fetched_at").alias("stored_at")
    )
    action = F.when(F.isnull("stored_at"), "inserted").when(
        F.col("fetched_at") > F.col("stored_at"), "updated"
    )
    joined = get_latest_documents(responses.filter(is_valid)).join(
        existing, "manager_id", "left"
    )
    changes = stage(joined.withColumn("action", action).dropna(subset="action"))
    target.upsert(changes)

    merged = target.read().join(
        changes.select("manager_id", "action", "response_id"), "manager_id", "left"
    )
    return merged.select(
        "manager_id",
        F.coalesce("action", F.lit("kept")).alias("action"),
        "season",
        F.col("picks.element").alias("elements"),
        F.col("transfers.limit").alias("free_transfers"),
        to_millions(F.col("transfers.bank")).alias("bank"),
        "response_id",
    )
