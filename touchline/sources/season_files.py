"""Load downloaded season folders from a table of files: ``file_id``, ``path``, and either ``content`` or ``location``.

Paths have the form ``<feed>/<season>/...``. Completed and in-progress seasons use different folder layouts,
but the last segment always identifies the file type, so both layouts load the same way.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.csv_text import nullify_missing, try_cast_text, split_fields
from touchline.operators.joins import lookup
from touchline.operators.ranking import first_per_key, with_rank
from touchline.rules import LAST_GAMEWEEK
from touchline.sources.csv_lines import InlineFiles, BlockScannedFiles, open_files
from touchline.sources.inferred_columns import (
    infer_column_types,
    profile_columns,
    with_typed_columns,
)
from touchline.sources.outputs import OutputPaths
from touchline.sources.snapshots import commit
from touchline.sources.snapshots import VERSION_COLUMN
from touchline.workspace import stage


@dataclass(frozen=True)
class FileSpec:
    """File names, schema and validation rules for one type of source file.

    ``expected`` lists the columns a file should have to be usable. A file missing any ``needed`` column
    is skipped entirely. The ``keys`` and ``filled`` columns must be non-null in every record.
    """

    name: str
    file_names: tuple[str, ...]
    schema: schemas.Schema
    expected: tuple[str, ...]
    needed: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    filled: tuple[str, ...] = ()


STATS = FileSpec(
    "playerstats",
    ("playerstats.csv",),
    schemas.STATS_FILE,
    expected=("id", "gw", "event_points", "now_cost"),
    keys=("id", "gw"),
)
PLAYERS = FileSpec(
    "players",
    ("players.csv",),
    schemas.PLAYERS_FILE,
    tuple(schemas.PLAYERS_FILE),
    keys=("player_id",),
)
TEAMS = FileSpec(
    "teams",
    ("teams.csv",),
    schemas.TEAMS_FILE,
    tuple(schemas.TEAMS_FILE),
    keys=("code",),
)
FIXTURES = FileSpec(
    "fixtures",
    ("matches.csv", "fixtures.csv"),
    schemas.FIXTURES_FILE,
    expected=tuple(schemas.FIXTURES_FILE),
    needed=tuple(schemas.FIXTURES_FILE),
)
GAMEWEEKS = FileSpec(
    "gameweeks",
    ("gameweek_summaries.csv",),
    schemas.GAMEWEEKS_FILE,
    tuple(schemas.GAMEWEEKS_FILE),
)
FILE_SPECS = (STATS, PLAYERS, TEAMS, FIXTURES, GAMEWEEKS)
# Used for updates: a record replaces the entire stored row, so a missing column would be overwritten with null.
STRICT_PLAYERS = replace(PLAYERS, needed=PLAYERS.expected)

# Column names reserved for columns added during loading and joins.
_RESERVED_COLUMNS = {
    *(
        "file_id",
        "file_no",
        "path",
        "feed",
        "line_no",
        "opponent_team_id",
        "next_gw",
        "is_test",
        "features",
        "price",
    ),
    *(
        "prior_season",
        "prior_player_id",
        "namesakes",
        "ppg_last_season",
        "defaulted",
        "bins",
        VERSION_COLUMN,
    ),
    *schemas.PLAYERSTATS,
    *schemas.TRAINING,
    *schemas.PREDICTIONS,
} - {"news"}


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one file type: typed ``records``, ``rejected`` lines and ``skipped`` files."""

    kind: FileSpec
    records: DataFrame
    rejected: DataFrame
    skipped: DataFrame

    def last_per_key(self) -> DataFrame:
        """Deduplicate by season and key, keeping the last line of the newest file that contains the key."""
        order_by = [F.desc("file_id"), F.desc("line_no")]
        return first_per_key(
            self.records, ["season", *self.kind.keys], order_by
        ).select("season", *self.kind.schema)


def list_downloaded_files(
    spark: SparkSession,
    root: str,
    season: str = "*",
    kinds: Sequence[FileSpec] = FILE_SPECS,
    gameweeks: Sequence[int] | None = None,
) -> DataFrame:
    """List the downloads under ``root``, numbered from oldest to newest. ``gameweeks`` filters the fixture files.

    No file contents are read here. A later load opens only the files that remain after filtering.
    """
    file_names = ",".join(name for kind in kinds for name in kind.file_names)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=f"{{{file_names}}}"
    )
    path_pattern = r"([^/]+/[^/]+/(?:(?:playerstats|players|teams|(?:matches|By Gameweek)/GW\d+)/)?[^/]+)$"
    files = reader.load(f"{root}/*/{season}").select(
        F.regexp_extract("path", path_pattern, 1).alias("path"),
        F.col("_metadata.file_path").alias("location"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
    )
    if gameweeks is not None:
        files = files.filter(
            gameweek_from_path().isNull() | gameweek_from_path().isin(list(gameweeks))
        )
    return stage(with_rank(files, [], ["landed_at", "location"], "file_id"))


def path_segment(index: int) -> Column:
    """Return the segment of ``path`` at a 1-based index. Negative indices count from the end."""
    return F.try_element_at(F.split("path", "/"), F.lit(index))


def gameweek_from_path() -> Column:
    """Extract the gameweek from a file's ``GW<n>`` parent folder. Return null for other files."""
    return F.regexp_extract("path", r"/GW(\d+)/[^/]*$", 1).try_cast("int")


def with_current_flag(files: DataFrame) -> DataFrame:
    """Add ``is_current``, true for the latest download of each path. Only ids and paths are aggregated."""
    latest_files = files.groupBy("path").agg(F.max("file_id").alias("file_id"))
    flags = latest_files.select("file_id", F.lit(True).alias("is_current"))
    return lookup(files, flags, ["file_id"], "left").fillna({"is_current": False})


def missing_columns(wanted: Column) -> Column:
    """Return a sorted array of the ``wanted`` columns that are missing from ``header``."""
    return F.sort_array(F.array_except(wanted.cast("array<string>"), F.col("header")))


def load_files(
    files: DataFrame,
    kind: FileSpec,
    keep_unknown: bool = False,
    keep_texts: bool = False,
) -> LoadResult:
    """Parse the latest version of every file of one type. Invalid lines and files never fail the load.

    With ``keep_unknown``, columns not declared in ``kind`` are added to its schema with inferred types. With
    ``keep_texts`` instead, each record keeps a ``texts`` map with the raw strings of all columns in its file.
    """
    matching_files = files.filter(
        F.col("path").contains("/") & path_segment(-1).isin(*kind.file_names)
    )
    missing = missing_columns(F.lit(list(kind.needed)))
    reader = open_files(with_current_flag(matching_files).filter("is_current"))
    headers = reader.heads.withColumns(
        {
            "feed": path_segment(1),
            "season": path_segment(2),
            "reason": F.when(F.col("header_no").isNull(), "no content")
            .when(
                F.size(missing) > 0,
                F.concat(F.lit("missing columns: "), F.array_join(missing, ", ")),
            )
            .when(F.col("n_lines") == 1, "no records"),
        }
    )
    is_invalid = F.col("reason").isNotNull()
    parsed = _parse_lines(
        reader,
        headers.filter(~is_invalid),
        kind,
        without_text=() if keep_texts else kind.schema,
    )
    lines = stage(parsed if keep_unknown or keep_texts else parsed.drop("texts"))
    result = LoadResult(
        kind,
        records=lines.filter(~is_invalid).drop("reason", "line"),
        rejected=lines.filter(is_invalid).select(
            "file_id", "path", "line_no", "line", "reason"
        ),
        skipped=headers.filter(is_invalid).select("file_id", "path", "reason"),
    )
    return (
        with_unknown_columns(
            result, infer_column_types(profile_columns(result.records))
        )
        if keep_unknown
        else result
    )


def with_unknown_columns(result: LoadResult, types: DataFrame) -> LoadResult:
    """Extract undeclared columns from the ``texts`` map, cast them to the given types and add them to the schema."""
    undeclared_types = types.filter(~F.col("column_name").isin(*result.kind.schema))
    records, schema = with_typed_columns(
        result.records, undeclared_types, _RESERVED_COLUMNS
    )
    return replace(
        result,
        kind=replace(result.kind, schema={**result.kind.schema, **schema}),
        records=records,
    )


def _parse_lines(
    reader: InlineFiles | BlockScannedFiles,
    headers: DataFrame,
    kind: FileSpec,
    without_text: Collection[str],
) -> DataFrame:
    """Parse each record into typed values or a rejection reason. For duplicate column names, the first is used."""

    def header_indices(names: Column) -> Column:
        return F.transform(
            names, lambda name: (F.array_position("header", name) - 1).cast("int")
        )

    lineage_columns = ["file_id", "path", "feed", "season"]
    raw_columns = F.array_except("header", F.lit(["", *without_text]))
    index_columns = {
        "places": header_indices(F.lit(list(kind.schema))),
        "others": F.map_from_arrays(raw_columns, header_indices(raw_columns)),
    }
    lines = (
        reader.lines(
            headers.withColumns({"width": F.size("header"), **index_columns}),
            *lineage_columns,
            "header_no",
            "width",
            *index_columns,
        )
        .filter((F.col("line_no") > F.col("header_no")) & (F.col("line") != ""))
        .withColumn("fields", split_fields(F.col("line")))
    )
    text_columns = {name: f"{name}_text" for name in kind.schema}
    typed_lines = lines.withColumns(
        {
            text_column: nullify_missing(F.get("fields", F.col("places")[index]))
            for index, text_column in enumerate(text_columns.values())
        }
    ).withColumns(
        {
            name: try_cast_text(F.col(text_columns[name]), data_type)
            for name, data_type in kind.schema.items()
        }
    )
    reason = F.coalesce(
        F.when(F.size("fields") != F.col("width"), "wrong field count"),
        *[
            F.when(F.isnull(name) & F.isnotnull(text_column), f"unreadable {name}")
            for name, text_column in text_columns.items()
        ],
        *[
            F.when(F.isnull(key), f"missing {key}")
            for key in (*kind.keys, *kind.filled)
        ],
    )
    value_columns = [
        F.nanvl(name, F.lit(None)).alias(name) if data_type == "double" else name
        for name, data_type in kind.schema.items()
    ]
    raw_values = F.transform_values(
        "others", lambda _, index: nullify_missing(F.get("fields", index))
    ).alias("texts")
    return typed_lines.withColumn("reason", reason).select(
        *lineage_columns,
        "line_no",
        *value_columns,
        raw_values,
        "reason",
        F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
    )


def load_fixtures(
    files: DataFrame, gameweeks: Sequence[int] | None = None
) -> LoadResult:
    """Parse the fixture files for the given gameweeks (all by default).

    Each record gets ``gw`` from its folder name and ``fixture_seq``, its sequence number within the file.
    """
    selected_gameweeks = range(1, LAST_GAMEWEEK + 1) if gameweeks is None else gameweeks
    result = load_files(
        files.filter(gameweek_from_path().isin(list(selected_gameweeks))), FIXTURES
    )
    file_window = Window.partitionBy("file_id").orderBy("line_no")
    records = result.records.withColumns(
        {"gw": gameweek_from_path(), "fixture_seq": F.row_number().over(file_window)}
    )
    return LoadResult(FIXTURES, records, result.rejected, result.skipped)


def write_quarantine(outputs: OutputPaths, name: str, *results: LoadResult) -> None:
    """Quarantine the rejected lines and write a summary of the skipped files, each with its reason."""
    with commit(results[0].records.sparkSession, outputs.root):
        outputs.quarantine(
            name, reduce(DataFrame.unionByName, [result.rejected for result in results])
        )
        outputs.summarise(
            f"skipped_{name}",
            reduce(DataFrame.unionByName, [result.skipped for result in results]),
        )
