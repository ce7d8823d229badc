"""Build the input tables from a table of downloaded files, or upsert the downloads into existing tables."""

from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.columns import map_lookup
from touchline.operators.calendar import get_next_gameweeks
from touchline.operators.context import (
    CLUB_KEY,
    CLUB_WEEK_KEY,
    explode_fixture_sides,
    with_player,
)
from touchline.operators.joins import lookup
from touchline.operators.ranking import with_rank
from touchline.operators.versions import GAMEWEEK_KEY, PLAYER_KEY
from touchline.plans.schedule import club_schedule
from touchline.sources import season_files
from touchline.sources.outputs import OutputPaths
from touchline.sources.season_files import (
    FileSpec,
    LoadResult,
    load_files,
    load_fixtures,
    write_quarantine,
)
from touchline.sources.snapshots import commit
from touchline.sources.table_store import (
    STATS_KEY,
    get_latest_stats,
    build_partition_filter,
    write_input_table,
)
from touchline.sources.tables import STATS_KEYS, InputTables
from touchline.workspace import scratch, stage


class _TableUpdate(NamedTuple):
    """All ``rows`` of a table after the upsert, and a predicate matching the ``changed`` partitions."""

    rows: DataFrame
    changed: Column


@dataclass(frozen=True)
class _ParsedDownloads:
    """The valid records for each file type. ``arrivals`` assigns each file a sequence number, oldest first."""

    stats: LoadResult
    players: LoadResult
    teams: LoadResult
    gameweeks: LoadResult
    fixtures: LoadResult
    arrivals: DataFrame

    def numbered(
        self, records: DataFrame, output_col: str, after: int = 0
    ) -> DataFrame:
        """Add ``landed_at`` and a sequence number greater than ``after``, increasing by file and then by line."""
        sequence_number = F.col("file_no") * 2**31 + F.col("line_no") + after
        return lookup(records, self.arrivals, ["file_id"]).withColumn(
            output_col, sequence_number
        )

    def stats_feed(self, after: int = 0) -> DataFrame:
        """Return the statistics records in the ``playerstats`` schema, keeping any extra source columns."""
        feed = self.numbered(self.stats.records, "stat_id", after).withColumn(
            "updated_at", F.col("landed_at")
        )
        conformed = schemas.conform_to_schema(
            feed, schemas.PLAYERSTATS | self.stats.kind.schema
        )
        return conformed.withColumn("news", F.col("news").cast("string"))

    def fixture_list(self, after: int = 0) -> DataFrame:
        """Return the fixture records in the ``fixtures`` schema."""
        return self.numbered(self.fixtures.records, "fixture_seq", after).select(
            *schemas.FIXTURES
        )


def convert_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the player and match input tables from the downloads, and return their row counts per season."""
    return convert_files(InputTables(spark, data_dir).files, output_dir)


def convert_files(files: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Convert any table of downloaded files into the five input tables, and return their row counts.

    The tables are committed atomically under ``<output_dir>/tables``, which other jobs can use as their ``data_dir``.
    Statistics keep all source columns. Rejected records are quarantined and skipped files are listed.
    """
    outputs = OutputPaths(files.sparkSession, output_dir)
    with scratch(), commit(files.sparkSession, outputs.tables) as draft:
        downloads = _load_downloads(files, outputs, season_files.PLAYERS)
        tables = {
            "playerstats": downloads.stats_feed(),
            "players": downloads.players.last_per_key(),
            "teams": downloads.teams.last_per_key(),
            "fixtures": downloads.fixture_list(),
            "gameweeks": downloads.gameweeks.records.groupBy("season", "id").agg(
                F.bool_or("is_next").alias("is_next")
            ),
        }
        for name, df in tables.items():
            write_input_table(draft, name, df)
    committed_tables = InputTables(files.sparkSession, outputs.tables)
    row_counts = [
        committed_tables.read(name)
        .groupBy(F.lit(name).alias("table_name"), "season")
        .count()
        for name in tables
    ]
    return reduce(DataFrame.union, row_counts).withColumnRenamed("count", "row_count")


def apply_weekly_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    downloads_dir: str | None = None,
) -> DataFrame:
    """Upsert a week's downloads into the five tables, and summarise the result per club and gameweek.

    A downloaded statistics row, player or club fully replaces the stored one. A feed's fixture file replaces that
    gameweek's fixtures for the feed's clubs, and a downloaded next gameweek becomes the only one flagged in its season.
    A failed download deletes nothing, and reapplying the same downloads is idempotent. Files are read from
    ``downloads_dir`` if given, otherwise from ``source_files``.

    The tables are committed atomically under ``<output_dir>/tables``, so an interrupted run loses no data. When that
    path is also the ``data_dir``, only the affected gameweek and season partitions are rewritten.
    """
    existing_tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    with scratch(), commit(spark, outputs.tables) as draft:
        downloads = _load_downloads(
            existing_tables.downloads(downloads_dir),
            outputs,
            season_files.STRICT_PLAYERS,
        )
        for name, (df, partition_filter) in _build_table_updates(
            existing_tables, downloads
        ).items():
            output_df = get_latest_stats(df) if name == "playerstats" else df
            write_input_table(
                draft,
                name,
                output_df,
                partition_filter if existing_tables.is_stored_in(draft, name) else None,
            )

    updated_tables = InputTables(spark, outputs.tables)
    club_scores = with_player(updated_tables.stats, updated_tables.players).groupBy(
        *CLUB_KEY, "gw"
    )
    club_scores = club_scores.agg(
        F.count("*").alias("player_rows"), F.sum("event_points").alias("points")
    )
    next_gameweeks = updated_tables.gameweeks.filter("is_next").select(
        "season", F.col("id").alias("gw"), "is_next"
    )
    schedule = club_schedule(spark, updated_tables.data_dir).join(
        updated_tables.teams.select(*CLUB_KEY, "team_elo"), CLUB_KEY
    )
    return (
        lookup(
            schedule.join(club_scores, [*CLUB_KEY, "gw"], "left"),
            next_gameweeks,
            GAMEWEEK_KEY,
            "left",
        )
        .fillna({"is_next": False, "player_rows": 0, "points": 0})
        .select(
            *CLUB_KEY,
            "gw",
            "team_elo",
            "matches",
            "opponent_elo",
            "is_home",
            "is_next",
            "player_rows",
            "points"
        )
    )


def build_prediction_tables(
    existing_tables: InputTables, files: DataFrame, outputs: OutputPaths
) -> InputTables:
    """Return the input tables with the downloads applied, without writing the tables.

    Only the fixture files for each season's next gameweek are read, as prediction needs no others.
    """
    downloads = _load_downloads(
        files,
        outputs,
        season_files.STRICT_PLAYERS,
        only_next_of=existing_tables.gameweeks,
    )
    return InputTables(
        existing_tables.spark,
        existing_tables.data_dir,
        {
            name: update.rows
            for name, update in _build_table_updates(existing_tables, downloads).items()
        },
    )


def _load_downloads(
    files: DataFrame,
    outputs: OutputPaths,
    players_spec: FileSpec,
    only_next_of: DataFrame | None = None,
) -> _ParsedDownloads:
    gameweeks_result = load_files(
        files, replace(season_files.GAMEWEEKS, filled=("id",))
    )
    fixture_files = files
    if only_next_of is not None:
        next_gameweeks = get_next_gameweeks(
            _update_gameweeks(only_next_of, gameweeks_result)
        )
        fixture_files = files.filter(
            season_files.gameweek_from_path()
            == map_lookup(season_files.path_segment(2), next_gameweeks)
        )
    load_results = (
        load_files(files, season_files.STATS, keep_unknown=True),
        load_files(files, players_spec),
        load_files(files, replace(season_files.TEAMS, filled=("id",))),
        gameweeks_result,
        load_fixtures(fixture_files),
    )
    write_quarantine(outputs, "season_files", *load_results)
    return _ParsedDownloads(
        *load_results,
        stage(
            with_rank(files.select("file_id", "landed_at"), [], ["file_id"], "file_no")
        )
    )


def _build_table_updates(
    existing_tables: InputTables, downloads: _ParsedDownloads
) -> dict[str, _TableUpdate]:
    def build_season_update(df: DataFrame, load_result: LoadResult) -> _TableUpdate:
        return _TableUpdate(df, build_partition_filter(load_result.records, ["season"]))

    return {
        "playerstats": _upsert_stats(
            existing_tables.read("playerstats", STATS_KEYS), downloads
        ),
        "players": build_season_update(
            _upsert(existing_tables.players, downloads.players, PLAYER_KEY),
            downloads.players,
        ),
        "teams": build_season_update(
            _upsert(
                existing_tables.read("teams", schemas.TEAMS),
                downloads.teams,
                ["season", "code"],
            ),
            downloads.teams,
        ),
        "fixtures": build_season_update(
            _upsert_fixtures(
                existing_tables.read("fixtures", schemas.FIXTURES), downloads
            ),
            downloads.fixtures,
        ),
        "gameweeks": build_season_update(
            _update_gameweeks(existing_tables.gameweeks, downloads.gameweeks),
            downloads.gameweeks,
        ),
    }


def _upsert(existing: DataFrame, load_result: LoadResult, keys: list[str]) -> DataFrame:
    updates = load_result.last_per_key()
    return existing.join(updates, keys, "left_anti").unionByName(
        updates, allowMissingColumns=True
    )


def _get_max_or_zero(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


def _upsert_stats(existing: DataFrame, downloads: _ParsedDownloads) -> _TableUpdate:
    partition_filter = build_partition_filter(downloads.stats.records, GAMEWEEK_KEY)
    update_keys = downloads.stats.records.select(*STATS_KEY).distinct()
    unchanged = existing.filter(~partition_filter).unionByName(
        lookup(existing.filter(partition_filter), update_keys, STATS_KEY, "left_anti")
    )
    return _TableUpdate(
        _union_with_type_widening(
            unchanged,
            downloads.stats_feed(after=_get_max_or_zero(unchanged, "stat_id")),
        ),
        partition_filter,
    )


def _union_with_type_widening(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Union by name, widening columns whose types differ. A column with only null updates keeps its existing type."""
    existing_types = dict(existing.dtypes)
    update_types = dict(updates.dtypes)
    mismatched_cols = [
        name
        for name in update_types
        if existing_types.get(name, update_types[name]) != update_types[name]
    ]
    non_null_counts = (
        updates.agg(*map(F.count, mismatched_cols)).first() if mismatched_cols else ()
    )
    casts = {
        name: F.col(name).cast(
            schemas.wider_type(existing_types[name], update_types[name])
            if non_null_count
            else existing_types[name]
        )
        for name, non_null_count in zip(mismatched_cols, non_null_counts)
    }
    return existing.withColumns(casts).unionByName(
        updates.withColumns(casts), allowMissingColumns=True
    )


def _upsert_fixtures(existing: DataFrame, downloads: _ParsedDownloads) -> DataFrame:
    updates = downloads.fixtures.records
    feed_key = ["feed", "season"]
    feed_clubs = explode_fixture_sides(updates).select(*feed_key, "team_id").distinct()
    replaced_keys = stage(
        updates.select(*feed_key, "gw")
        .distinct()
        .join(feed_clubs, feed_key)
        .select(*CLUB_WEEK_KEY)
        .distinct()
    )
    for side in ("home_team", "away_team"):
        existing = lookup(
            existing,
            replaced_keys.withColumnRenamed("team_id", side),
            [*GAMEWEEK_KEY, side],
            "left_anti",
        )

    # A fixture with both teams unknown has no club to join on, so only an exact duplicate can replace it.
    fixture_struct = F.struct(*GAMEWEEK_KEY, *schemas.FIXTURES_FILE)
    update_structs = updates.select(fixture_struct.alias("match"))
    unchanged = existing.join(
        update_structs, fixture_struct == update_structs["match"], "left_anti"
    )
    return unchanged.unionByName(
        downloads.fixture_list(after=_get_max_or_zero(unchanged, "fixture_seq")),
        allowMissingColumns=True,
    )


def _update_gameweeks(existing: DataFrame, load_result: LoadResult) -> DataFrame:
    next_gameweeks = (
        load_result.records.filter("is_next")
        .groupBy("season")
        .agg(F.min("id").alias("id"))
    )
    merged = existing.join(next_gameweeks, ["season", "id"], "full").join(
        next_gameweeks.toDF("season", "next_gw"), "season", "left"
    )
    return merged.withColumn(
        "is_next", F.coalesce(F.col("id") == F.col("next_gw"), "is_next")
    ).drop("next_gw")
