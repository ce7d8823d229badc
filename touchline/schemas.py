"""Schema definitions, as ordered mappings from column name to Spark type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import MissingColumnsError

Schema = Mapping[str, str]

# Measures in the statistics feed, per player and gameweek.
MEASURES = {
    "event_points": "int",
    "minutes": "int",
    "total_points": "int",
    "bonus": "int",
    "bps": "int",
    "now_cost": "double",
    "selected_by_percent": "double",
    "form": "double",
    "points_per_game": "double",
    "ep_next": "double",
    "expected_goals_per_90": "double",
    "expected_assists_per_90": "double",
    "expected_goal_involvements_per_90": "double",
    "expected_goals_conceded_per_90": "double",
    "starts_per_90": "double",
    "clean_sheets_per_90": "double",
    "saves_per_90": "double",
    "defensive_contribution_per_90": "double",
    "corners_and_indirect_freekicks_order": "int",
    "direct_freekicks_order": "int",
    "penalties_order": "int",
    "influence": "double",
    "creativity": "double",
    "threat": "double",
    "ict_index": "double",
    "chance_of_playing_next_round": "int",
    "status": "string",
}

PICKS_TYPE = (
    "array<struct<element:bigint,slot:int,is_captain:boolean,is_vice_captain:boolean>>"
)
TRANSFERS_TYPE = "struct<limit:int,bank:int>"

# Downloaded CSV files. The season, and the gameweek for fixture files, come from the file path.
STATS_FILE = {"id": "bigint", "gw": "int", "web_name": "string", **MEASURES}
PLAYERS_FILE = {
    "player_id": "bigint",
    "web_name": "string",
    "position": "string",
    "team_code": "bigint",
}
TEAMS_FILE = {"code": "bigint", "id": "bigint", "name": "string", "elo": "double"}
FIXTURES_FILE = {
    "home_team": "bigint",
    "away_team": "bigint",
    "home_team_elo": "double",
    "away_team_elo": "double",
}
GAMEWEEKS_FILE = {"id": "int", "is_next": "boolean"}

# Input tables.
PLAYERSTATS = {
    "stat_id": "bigint",
    "season": "string",
    **STATS_FILE,
    "news": "string",
    "updated_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
}
PLAYERS = {"season": "string", **PLAYERS_FILE}
TEAMS = {"season": "string", **TEAMS_FILE}
FIXTURES = {"fixture_seq": "bigint", "season": "string", "gw": "int", **FIXTURES_FILE}
GAMEWEEKS = {"season": "string", **GAMEWEEKS_FILE}
MANAGERS = {
    "manager_id": "bigint",
    "season": "string",
    "picks": PICKS_TYPE,
    "transfers": TRANSFERS_TYPE,
    "fetched_at": "timestamp_ntz",
}
MANAGER_PREFS = {
    "manager_id": "bigint",
    "kind": "string",
    "player_id": "bigint",
    "web_name": "string",
}
SQUAD_RESPONSES = {
    "response_id": "bigint",
    "manager_id": "bigint",
    "season": "string",
    "gw": "int",
    "http_status": "int",
    "body": "string",
    "fetched_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
}
SOURCE_FILES = {
    "file_id": "bigint",
    "path": "string",
    "content": "string",
    "landed_at": "timestamp_ntz",
}

# Published tables.
TRAINING = {
    "season": "string",
    "player_id": "bigint",
    "gw": "int",
    **MEASURES,
    "news": "string",
    "web_name": "string",
    "position": "string",
    "team_code": "bigint",
    "team_id": "bigint",
    "team_name": "string",
    "team_elo": "double",
    "opponent_elo": "double",
    "is_home": "boolean",
}
PREDICTIONS = {
    "season": "string",
    "gw": "int",
    "player_id": "bigint",
    "web_name": "string",
    "team_name": "string",
    "position": "string",
    "now_cost": "double",
    "xp": "double",
    "defensive_bonus": "double",
    "xp_adjusted": "double",
    "rank": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def wider_type(left: str, right: str) -> str:
    """Return a common type for two different types: the wider one if both are numeric, otherwise string."""
    numeric_types = ["int", "bigint", "double"]
    return (
        max(left, right, key=numeric_types.index)
        if left in numeric_types and right in numeric_types
        else "string"
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the Spark optimizer can prune from query plans."""
    return (
        spark.range(1)
        .select(
            *[
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in schema.items()
            ]
        )
        .limit(0)
    )


def conform_to_schema(df: DataFrame, schema: Schema, *extra_columns: str) -> DataFrame:
    """Select the schema's columns, filling missing ones with nulls, followed by any ``extra_columns``."""
    missing = {
        name: F.lit(None).cast(data_type)
        for name, data_type in schema.items()
        if name not in df.columns
    }
    return df.withColumns(missing).select(*schema, *extra_columns)


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing all missing columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df
