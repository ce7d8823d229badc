"""Train, evaluate and tune the expected-points model.

A training row's cumulative totals already include the points of its own gameweek, so errors measured
on such rows are optimistic (target leakage). ``next_week_model`` gives a leakage-free estimate, and
``feature_correlations`` exposes the leakage.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import metrics
from touchline.operators.model import (
    FEATURES,
    PLAYER_FEATURES,
    TARGET,
    TreeSettings,
    profile_bins,
    select_complete_rows,
    evaluate,
    feature_importances,
    is_complete,
    predict_in_bulk,
    rmse_by_ensemble_size,
    fit_concurrently,
    split_train_test,
    train_points_model,
)
from touchline.operators.versions import (
    GAMEWEEK_KEY,
    PLAYER_WEEK_KEY,
    shift_by_gameweeks,
)
from touchline.plans.training import build_training_table, compute_training_table
from touchline.schemas import empty_dataframe
from touchline.sources.outputs import OutputPaths
from touchline.sources.published import CSV_LAYOUT, load_model, save_model
from touchline.sources.snapshots import commit
from touchline.sources.tables import InputTables
from touchline.workspace import discard, stage

RETRAIN_EVERY = 4
CANDIDATE_DEPTHS = (3, 6)
CANDIDATE_ENSEMBLE_SIZES = (25, 50, 100)

_BLOCK_METRICS_SCHEMA = {
    "season": "string",
    "first_gw": "int",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "baseline_rmse": "double",
    "mae": "double",
    "rmse": "double",
}


def split_examples(tables: InputTables) -> DataFrame:
    """Return all complete training rows, with 20% flagged ``is_test``."""
    return split_train_test(select_complete_rows(compute_training_table(tables)))


def fit_and_store(
    examples: DataFrame, outputs: OutputPaths, settings: TreeSettings
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split and commit that model with its error metrics and feature importances."""
    train = examples.filter(~F.col("is_test"))
    test = examples.filter("is_test")
    model = train_points_model(train, settings)
    error_metrics = stage(evaluate(model, train, test))
    with commit(examples.sparkSession, outputs.root) as transaction:
        save_model(model, outputs.model)
        transaction.replace("model_errors", error_metrics, CSV_LAYOUT)
        transaction.replace(
            "feature_importances",
            feature_importances(examples.sparkSession, model),
            CSV_LAYOUT,
        )
    return model, error_metrics


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: complete rows with the 17 features in order, the target and a deterministic 80/20 split."""
    return split_examples(InputTables(spark, data_dir))


def feature_bins(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Profile the bins that the trees use for each feature, over all examples, with the points scored per bin.

    The trees cannot split within a bin, so increase ``bins`` if a wide bin has unusually high or low points.
    """
    return profile_bins(
        stage(
            select_complete_rows(compute_training_table(InputTables(spark, data_dir)))
        ),
        settings.bins,
    )


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit the model on 80% of the examples, save it, and return its error metrics on the held-out 20%."""
    examples = stage(split_examples(InputTables(spark, data_dir)))
    _, error_metrics = fit_and_store(examples, OutputPaths(spark, output_dir), settings)
    discard(examples)
    return error_metrics


def full_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Write a new training table, fit on the stored table, and score every example with the reloaded model.

    The table and model are committed together, and only if the reloaded model reproduces the original predictions.
    """
    outputs = OutputPaths(spark, output_dir)
    with commit(spark, outputs.root):
        examples = stage(
            split_train_test(
                select_complete_rows(
                    build_training_table(spark, data_dir, outputs.root)
                )
            )
        )
        model, _ = fit_and_store(examples, outputs, settings)
        original_predictions = predict_in_bulk(model, examples).withColumnRenamed(
            "xp", "fitted_xp"
        )
        predictions = stage(
            predict_in_bulk(
                load_model(spark, outputs.model), original_predictions
            ).drop(*FEATURES)
        )
        discard(examples)
        if not predictions.filter(F.col("xp") != F.col("fitted_xp")).isEmpty():
            raise RuntimeError(
                f"the model for {outputs.model} does not score as it did before it was saved"
            )
    return predictions.select(*PLAYER_WEEK_KEY, TARGET, "is_test", "xp")


def feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Rank the 17 features by their importance in the fitted model."""
    train = stage(
        split_examples(InputTables(spark, data_dir))
        .filter(~F.col("is_test"))
        .select(*FEATURES, TARGET)
    )
    model = train_points_model(train, settings)
    discard(train)
    return feature_importances(spark, model)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with same-week and next-week points. A large gap indicates target leakage."""
    examples = select_complete_rows(
        compute_training_table(InputTables(spark, data_dir))
    ).withColumn("next_points", shift_by_gameweeks(TARGET, 1))
    unpivoted = examples.unpivot(
        [TARGET, "next_points"], list(FEATURES), "feature", "value"
    )
    correlations = unpivoted.groupBy("feature").agg(
        F.count("*").alias("examples"),
        F.count("next_points").alias("pairs"),
        metrics.correlation(F.col("value"), F.col(TARGET)).alias("corr_same_week"),
        metrics.correlation(F.col("value"), F.col("next_points")).alias(
            "corr_next_week"
        ),
    )
    all_features = spark.range(1).select(
        F.explode(F.lit(list(FEATURES))).alias("feature")
    )
    return all_features.join(correlations, "feature", "left").fillna(
        0, ["examples", "pairs"]
    )


def score_running_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit on finished seasons, then score every training row of the latest season, including incomplete rows."""
    tables = InputTables(spark, data_dir)
    outputs = OutputPaths(spark, output_dir)
    is_latest_season = F.col("season") == tables.stats.agg(F.max("season")).first()[0]
    training = stage(
        compute_training_table(tables).select(*PLAYER_WEEK_KEY, *FEATURES, TARGET)
    )
    save_model(
        train_points_model(
            select_complete_rows(training.filter(~is_latest_season)), settings
        ),
        outputs.model,
    )
    scoring_rows = training.filter(is_latest_season).withColumn(
        "complete", is_complete()
    )
    return predict_in_bulk(load_model(spark, outputs.model), scoring_rows).select(
        *PLAYER_WEEK_KEY, TARGET, "complete", "xp"
    )


def next_week_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Forecast without leakage: lag player features by one gameweek, then score the held-out latest season."""
    examples = select_complete_rows(
        compute_training_table(InputTables(spark, data_dir))
    )
    lagged_examples = stage(
        examples.withColumns(
            {name: shift_by_gameweeks(name, -1) for name in PLAYER_FEATURES}
        ).dropna()
    )
    is_holdout = F.col("season") == lagged_examples.agg(F.max("season")).first()[0]
    model = train_points_model(lagged_examples.filter(~is_holdout), settings)
    return predict_in_bulk(model, lagged_examples.filter(is_holdout)).select(
        *PLAYER_WEEK_KEY, TARGET, "xp"
    )


def get_block_start(gw: int) -> int:
    """Return the first gameweek of the retraining block containing ``gw``. Each block shares one model."""
    return gw - (gw - 1) % RETRAIN_EVERY


def filter_examples_before(examples: DataFrame, season: str, gw: int) -> DataFrame:
    """Return the examples strictly before the given season and gameweek."""
    return examples.filter(
        (F.col("season") < season) | ((F.col("season") == season) & (F.col("gw") < gw))
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Backtest the latest season in four-gameweek blocks, refitting on all earlier data for each block."""
    examples = stage(
        select_complete_rows(compute_training_table(InputTables(spark, data_dir)))
    )
    gameweeks = sorted(
        tuple(row) for row in examples.select(*GAMEWEEK_KEY).distinct().collect()
    )
    blocks = sorted(
        {
            (season, get_block_start(gw))
            for season, gw in gameweeks
            if season == gameweeks[-1][0]
        }
    )
    blocks_with_history = [block for block in blocks if block > gameweeks[0]]

    def evaluate_block(block: tuple[str, int]) -> DataFrame:
        season, first_gw = block
        train = filter_examples_before(examples, season, first_gw)
        test = examples.filter(
            (F.col("season") == season)
            & F.col("gw").between(first_gw, first_gw + RETRAIN_EVERY - 1)
        )
        error_metrics = evaluate(
            train_points_model(train, settings, fits=len(blocks_with_history)),
            train,
            test,
        )
        return error_metrics.withColumns(
            {"season": F.lit(season), "first_gw": F.lit(first_gw)}
        ).select(*_BLOCK_METRICS_SCHEMA)

    return reduce(
        DataFrame.union,
        fit_concurrently(spark, evaluate_block, blocks_with_history),
        empty_dataframe(spark, _BLOCK_METRICS_SCHEMA),
    )


def tune_points_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    sizes: Sequence[int] = CANDIDATE_ENSEMBLE_SIZES,
) -> DataFrame:
    """Grid search tree depths and ensemble sizes on one held-out set, and save the best model.

    A smaller ensemble is a prefix of a larger one, so one fit per depth is enough to evaluate every size.
    """
    outputs = OutputPaths(spark, output_dir)
    examples = stage(split_examples(InputTables(spark, data_dir)))
    train = examples.filter(~F.col("is_test"))
    test = examples.filter("is_test")
    models = fit_concurrently(
        spark,
        lambda depth: train_points_model(train, TreeSettings(max(sizes), depth)),
        depths,
    )

    rmse_by_trial = {}
    for depth, model in zip(depths, models):
        train_rmse, test_rmse = rmse_by_ensemble_size(
            model, train
        ), rmse_by_ensemble_size(model, test)
        rmse_by_trial |= {
            TreeSettings(size, depth): (train_rmse[size], test_rmse[size])
            for size in sizes
        }
    best_trial = min(
        rmse_by_trial,
        key=lambda trial: (rmse_by_trial[trial][1], trial.trees, trial.max_depth),
    )
    best_model = (
        models[depths.index(best_trial.max_depth)]
        if best_trial.trees == max(sizes)
        else train_points_model(train, best_trial)
    )
    save_model(best_model, outputs.model)

    best_metrics = evaluate(best_model, train, test).first()
    return spark.createDataFrame(
        [
            (
                trial.max_depth,
                trial.trees,
                best_metrics.examples,
                *rmse_by_trial[trial],
                best_metrics.baseline_rmse,
                trial == best_trial,
            )
            for trial in rmse_by_trial
        ],
        "max_depth int, trees int, examples bigint, train_rmse double, test_rmse double, "
        "baseline_rmse double, is_best boolean",
    )
