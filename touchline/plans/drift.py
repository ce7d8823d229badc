"""Measure feature drift between the model's training data and its scoring input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.calendar import list_seasons
from touchline.operators.joins import lookup
from touchline.operators.model import FEATURES
from touchline.operators.ranking import with_running_sums
from touchline.plans.features import scoring_features
from touchline.plans.modelling import model_feature_matrix
from touchline.workspace import stage

_GROUP_KEY = ["season", "feature"]
_DATASETS = ("examples", "scored")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's drift between the training examples and the next gameweek's input, per active season.

    Reports both means and counts the scoring values that are ``missing`` or outside the training range. ``distance`` is
    the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between the two empirical CDFs.
    Values are rounded to six decimals, and only distinct values are sorted.
    """
    scoring_counts = stage(
        _count_values(scoring_features(spark, data_dir), "scored", "season")
    )
    exploded_seasons = F.explode(
        F.lit(list_seasons(scoring_counts)).cast("array<string>")
    )
    training_counts = _count_values(
        model_feature_matrix(spark, data_dir), "examples"
    ).withColumn("season", exploded_seasons)
    counts = stage(
        training_counts.join(scoring_counts, [*_GROUP_KEY, "value"], "full").fillna(
            0, list(_DATASETS)
        )
    )

    value = F.col("value")
    training_value = F.when(F.col("examples") > 0, F.col("value"))
    scored_non_null_count = F.sum(
        F.when(F.isnotnull(value), F.col("scored")).otherwise(0)
    )
    totals = stage(
        counts.groupBy(*_GROUP_KEY).agg(
            F.sum("examples").alias("all_examples"),
            F.sum("scored").alias("all_scored"),
            scored_non_null_count.alias("known"),
            F.min(training_value).alias("lowest"),
            F.max(training_value).alias("highest"),
            F.try_divide(F.sum(value * F.col("examples")), F.sum("examples")).alias(
                "example_mean"
            ),
            F.try_divide(F.sum(value * F.col("scored")), scored_non_null_count).alias(
                "scored_mean"
            ),
        )
    )
    value_counts = counts.filter(F.isnotnull(value)).withColumn(
        "scored_here", F.col("scored")
    )
    cdf_diff = F.abs(
        F.try_divide("examples", "all_examples") - F.try_divide("scored", "known")
    )
    out_of_range_count = F.when(
        ~value.between(F.col("lowest"), F.col("highest")), F.col("scored_here")
    )
    drift_metrics = (
        lookup(
            with_running_sums(value_counts, _GROUP_KEY, ["value"], _DATASETS),
            totals,
            _GROUP_KEY,
        )
        .groupBy(*_GROUP_KEY)
        .agg(
            F.sum(out_of_range_count).alias("out_of_range"),
            F.max(cdf_diff).alias("distance"),
        )
    )
    return totals.join(drift_metrics, _GROUP_KEY, "left").select(
        *_GROUP_KEY,
        F.col("all_examples").alias("examples"),
        F.col("all_scored").alias("scored"),
        (F.col("all_scored") - F.col("known")).alias("missing"),
        F.zeroifnull("out_of_range").alias("out_of_range"),
        "example_mean",
        "scored_mean",
        "distance",
    )


def _count_values(df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
    rounded = df.select(
        *group_cols,
        *[
            F.round(F.col(feature).cast("double"), 6).alias(feature)
            for feature in FEATURES
        ],
    )
    unpivoted = rounded.unpivot(list(group_cols), list(FEATURES), "feature", "value")
    return unpivoted.groupBy(*group_cols, "feature", "value").agg(
        F.count("*").alias(count_col)
    )
