"""Infer the schema of the downloaded statistics, then profile and store every column, including unknown ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import map_lookup
from touchline.plans.ingestion import store_training_from_files
from touchline.sources import season_files
from touchline.sources.inferred_columns import (
    infer_column_types,
    profile_columns,
    with_typed_columns,
)
from touchline.sources.outputs import OutputPaths
from touchline.sources.snapshots import VERSION_COLUMN, TableLayout, commit
from touchline.sources.tables import InputTables
from touchline.workspace import scratch

TYPED_STATISTICS = "typed_statistics"


def infer_statistics_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    downloads_dir: str | None = None,
) -> DataFrame:
    """Return the inferred type and per-season profile of each column in the statistics files.

    ``records`` counts a season's valid records, ``present`` those whose file has the column and ``filled`` those with a
    value. The records are stored with all columns cast to their inferred types, in the same commit as a training table
    that includes the unknown columns. Files are read from ``downloads_dir`` if given, otherwise from ``source_files``.
    """
    files = InputTables(spark, data_dir).downloads(downloads_dir)
    outputs = OutputPaths(spark, output_dir)
    with scratch() as persist, commit(spark, outputs.root) as draft:
        load_result = season_files.load_files(
            files, season_files.STATS, keep_texts=True
        )
        profiles = persist(profile_columns(load_result.records))
        column_types = persist(infer_column_types(profiles))
        season_counts = dict(load_result.records.groupBy("season").count().collect())
        raw_records = load_result.records.select(
            "file_id", "line_no", "season", "texts"
        )
        typed_records, _ = with_typed_columns(
            raw_records, column_types, [VERSION_COLUMN]
        )
        draft.replace(
            TYPED_STATISTICS, typed_records, TableLayout(partition_by=["season"])
        )
        store_training_from_files(
            files, season_files.with_unknown_columns(load_result, column_types), outputs
        )

    is_numeric = F.col("data_type").isin("bigint", "double")
    types_by_season = column_types.withColumn(
        "season", F.explode(F.lit(list(season_counts)).cast("array<string>"))
    )
    return types_by_season.join(profiles, ["season", "column_name"], "left").select(
        "season",
        "column_name",
        "data_type",
        map_lookup(F.col("season"), season_counts).cast("bigint").alias("records"),
        *[F.zeroifnull(name).alias(name) for name in ("present", "filled")],
        *[
            F.when(is_numeric, F.col(name)).alias(name)
            for name in ("min_value", "max_value")
        ],
    )
