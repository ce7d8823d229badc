"""Infer the narrowest type that fits all values of each downloaded column, regardless of its name.

Input records have a ``texts`` map from source column name to raw string value, with null for empty fields.
"""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.csv_text import try_cast_text
from touchline.functions.numbers import finite_or_null

MAX_COLUMNS = 1000
# A malformed feed can have any number of columns. Those over the limit are stored here as a JSON object of strings.
OVERFLOW_COLUMN = "further_columns"

_TYPE_INFERENCE_ORDER = ("bigint", "double", "boolean")


def profile_columns(records_df: DataFrame) -> DataFrame:
    """Compute the row count (``present``), non-null count (``filled``) and numeric range per season and column.

    Each candidate type gets a column counting the values that parse as it. Rows are pre-aggregated before the shuffle.
    """
    text, number = F.col("text"), F.col("number")
    fields_df = records_df.select(
        "season", F.explode("texts").alias("column_name", "text")
    )
    # Compare with the double value, because the integer cast would round away a tiny fraction.
    type_checks = (
        try_cast_text(text, "bigint") == number,
        number.isNotNull(),
        F.lower(text).isin("true", "false"),
    )
    return (
        fields_df.withColumn("number", finite_or_null(try_cast_text(text, "double")))
        .groupBy("season", "column_name")
        .agg(
            F.count("*").alias("present"),
            F.count(text).alias("filled"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            *[
                F.count_if(check).alias(type_name)
                for type_name, check in zip(_TYPE_INFERENCE_ORDER, type_checks)
            ],
        )
    )


def infer_column_types(profiles_df: DataFrame) -> DataFrame:
    """Infer each column's ``data_type`` across seasons and count its ``values``. All-null columns default to double."""
    non_null_count = F.sum("filled")
    candidate_types = [
        F.when(F.sum(type_name) == non_null_count, type_name)
        for type_name in _TYPE_INFERENCE_ORDER
    ]
    data_type = F.coalesce(
        F.when(non_null_count == 0, "double"), *candidate_types, F.lit("string")
    )
    return profiles_df.groupBy("column_name").agg(
        data_type.alias("data_type"), non_null_count.alias("values")
    )


def with_typed_columns(
    records_df: DataFrame,
    types: DataFrame,
    reserved_names: Collection[str],
    max_columns: int = MAX_COLUMNS,
) -> tuple[DataFrame, schemas.Schema]:
    """Expand ``texts`` into typed columns using the output of ``infer_column_types``.

    Returns the DataFrame and the schema of the added columns. Names are sanitized, lowercased and suffixed as needed
    to avoid collisions with ``reserved_names`` or existing columns.
    """
    most_populated = (
        types.orderBy(F.desc("values"), "column_name").limit(max_columns + 1).collect()
    )
    selected_types = {
        row.column_name: row.data_type for row in most_populated[:max_columns]
    }
    used_names = {*reserved_names, *records_df.columns, OVERFLOW_COLUMN}
    columns = {}
    schema = {}
    for header in sorted(
        selected_types,
        key=lambda header: (header != _normalize_column_name(header), header),
    ):
        name = _normalize_column_name(header)
        while name in used_names:
            name += "_in_file"
        used_names.add(name)
        columns[name], schema[name] = (
            try_cast_text(F.col("texts")[header], selected_types[header]),
            selected_types[header],
        )
    if len(most_populated) > max_columns:
        columns[OVERFLOW_COLUMN] = F.to_json(
            F.map_filter("texts", lambda header, _: ~header.isin(list(selected_types)))
        )
        schema[OVERFLOW_COLUMN] = "string"
    return records_df.withColumns(columns).drop("texts"), schema


def _normalize_column_name(header: str) -> str:
    return re.sub(r"\W+", "_", header).strip("_").lower() or "unnamed"
