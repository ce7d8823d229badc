"""Read and validate the input tables, and normalize their column names for the operators."""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import filesystem, schemas
from touchline.functions.numbers import finite_or_null
from touchline.operators.sizing import spread
from touchline.sources.season_files import list_downloaded_files
from touchline.sources.snapshots import Snapshot, get_current_snapshot

STATS_KEYS = ("stat_id", "season", "id", "gw")


class InputTables:
    """The input tables in a folder, each stored as ``<name>.parquet`` or in a snapshot, which takes precedence.

    Tables are loaded lazily and fail on first access if a declared column is missing. Extra columns
    pass through. Feeds provide different statistics, so a job requires only the ones it reads.
    DataFrames in ``overrides`` are used in place of the stored tables with the same names.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._instead = overrides or {}

    @cached_property
    def snapshot(self) -> Snapshot:
        """The snapshot that all reads are pinned to, regardless of commits made while the job runs."""
        return get_current_snapshot(self.spark, self.data_dir)

    @property
    def has_bucketed_stats(self) -> bool:
        """Whether ``playerstats`` is bucketed by player id, so each player's rows are read by a single task."""
        manifest = self.snapshot.outputs.get("playerstats")
        return (
            "playerstats" not in self._instead
            and manifest is not None
            and manifest.layout.bucket_by == "id"
        )

    def is_stored_in(self, snapshot: Snapshot, name: str) -> bool:
        """Return whether ``snapshot`` references the same files that the table is read from."""
        return (
            name in self.snapshot
            and name in snapshot
            and self.snapshot.folders(name) == snapshot.folders(name)
        )

    def path(self, name: str) -> str:
        """Return the fallback path for a table that is not in a snapshot."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str, required_columns: Iterable[str] = ()) -> DataFrame:
        """Read a table as stored and check that it has the required columns."""
        if name in self._instead:
            df = self._instead[name]
        else:
            df = (
                self.snapshot.read(name)
                if name in self.snapshot
                else self.spark.read.parquet(self.path(name))
            )
        return schemas.require_columns(df, required_columns, name)

    @cached_property
    def stats(self) -> DataFrame:
        """All published versions of each player's gameweek statistics."""
        return normalize_stats(self.read("playerstats", STATS_KEYS))

    def stats_with(self, *required_columns: str) -> DataFrame:
        """Return the statistics after checking that the required columns are present."""
        ordered_columns = [
            name for name in schemas.PLAYERSTATS if name in required_columns
        ]
        return schemas.require_columns(self.stats, ordered_columns, "playerstats")

    @cached_property
    def players(self) -> DataFrame:
        """Name, position and club per season and player."""
        return self.read("players", schemas.PLAYERS)

    @cached_property
    def teams(self) -> DataFrame:
        """One row per season and club."""
        return nullify_non_finite(normalize_teams(self.read("teams", schemas.TEAMS)))

    @cached_property
    def fixtures(self) -> DataFrame:
        """Played and upcoming matches."""
        return nullify_non_finite(self.read("fixtures", schemas.FIXTURES))

    @cached_property
    def gameweeks(self) -> DataFrame:
        """The gameweek calendar, with a flag on the gameweek to predict."""
        return self.read("gameweeks", schemas.GAMEWEEKS)

    @cached_property
    def managers(self) -> DataFrame:
        """Each manager's stored squad document."""
        return with_manager_state(self.read("managers", schemas.MANAGERS))

    @cached_property
    def prefs(self) -> DataFrame:
        """Managers' keep, sell and consider preferences. This is the only optional table."""
        if "manager_prefs" not in self.snapshot and not filesystem.exists(
            self.spark, self.path("manager_prefs")
        ):
            return schemas.empty_dataframe(self.spark, schemas.MANAGER_PREFS)
        return self.read("manager_prefs", schemas.MANAGER_PREFS)

    @cached_property
    def responses(self) -> DataFrame:
        """Raw responses from the squad service."""
        return spread(self.read("squad_responses", schemas.SQUAD_RESPONSES))

    @cached_property
    def files(self) -> DataFrame:
        """Downloaded CSV files, one per row."""
        return spread(self.read("source_files", schemas.SOURCE_FILES))

    def downloads(self, folder: str | None = None) -> DataFrame:
        """List the downloads under ``<folder>/<feed>/<season>``, or return ``source_files`` if no folder is given."""
        return list_downloaded_files(self.spark, str(folder)) if folder else self.files


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name, data_type in df.dtypes
            if data_type == "double"
        }
    )


def normalize_stats(stats: DataFrame) -> DataFrame:
    """Rename ``id`` to ``player_id`` and replace non-finite values with null."""
    return nullify_non_finite(stats.withColumnRenamed("id", "player_id"))


def normalize_teams(teams: DataFrame) -> DataFrame:
    """Prefix team columns with ``team_`` to avoid ambiguity. Players join on ``team_code``, fixtures on ``team_id``."""
    return teams.select(
        "season", *[F.col(name).alias(f"team_{name}") for name in schemas.TEAMS_FILE]
    )


def with_manager_state(documents: DataFrame) -> DataFrame:
    """Add ``free_transfers`` and ``bank_tenths`` from a squad document's ``transfers``."""
    return documents.withColumns(
        {
            "free_transfers": F.col("transfers.limit"),
            "bank_tenths": F.col("transfers.bank"),
        }
    )
