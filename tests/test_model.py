"""Tests for the model and the jobs that use it. Small ensembles keep training fast while exercising the same code path."""

import math
import random
import statistics

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.leagues import SEASON, generate_dirty_league, write_tables
from touchline.errors import NoTrainingDataError
from touchline.operators import model
from touchline.operators.model import FEATURES, TreeSettings
from touchline.plans import modelling
from touchline.plans.shared_sql import PLAYER_CTES
from touchline.sources.published import load_model
from touchline.streaming.players import stream_rescore_players
from touchline.workspace import stage

SMALL_TREE_SETTINGS = TreeSettings(trees=3, max_depth=4)


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    """Train a model on the sample data and return its output directory and held-out metrics."""
    output_dir = tmp_path_factory.mktemp("trained")
    return (
        output_dir,
        modelling.train_and_evaluate(
            spark, medium_dir, output_dir, SMALL_TREE_SETTINGS
        ).first(),
    )


def beats_baseline(predictions, mean: float) -> bool:
    """Return whether the predicted xp has a lower squared error than always predicting the mean."""
    return (
        sum(
            (row.xp - row.event_points) ** 2 - (mean - row.event_points) ** 2
            for row in predictions
        )
        < 0
    )


def test_feature_matrix_keeps_complete_rows_and_split_ignores_row_order(
    spark, messy_dir
):
    features_df = stage(modelling.model_feature_matrix(spark, messy_dir))
    sql = f"WITH {PLAYER_CTES} SELECT season, player_id, gw, {', '.join(FEATURES)}, event_points FROM examples"
    assert_matches_sql(features_df.drop("is_test"), sql, messy_dir)
    rows = collect_rows(features_df)
    assert abs(statistics.mean(row[-1] for row in rows) - 0.2) < 1.6 / math.sqrt(
        len(rows)
    )
    assert_same_rows(
        collect_rows(
            model.split_train_test(features_df.drop("is_test").repartition(5))
        ),
        rows,
    )


def test_model_beats_mean_baseline_on_test_set(trained):
    _, metrics = trained
    assert metrics.examples == metrics.train_rows + metrics.test_rows > 10_000
    assert metrics.mae <= metrics.rmse < metrics.baseline_rmse
    assert 0 < metrics.r2 < 1


def test_model_is_independent_of_cluster_size(
    spark, configure, medium_dir, trained, monkeypatch
):
    output_dir, metrics = trained
    assert metrics.train_rows > 15_000
    monkeypatch.setattr(
        SparkContext,
        "defaultParallelism",
        1 if spark.sparkContext.defaultParallelism > 1 else 4,
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    actual_df = modelling.full_retrain(spark, medium_dir, settings=SMALL_TREE_SETTINGS)
    features_df = modelling.model_feature_matrix(spark, medium_dir)
    expected_df = model.predict_points(
        load_model(spark, f"{output_dir}/model"), features_df
    )
    assert_same_rows(
        collect_rows(actual_df), collect_rows(expected_df.select(*actual_df.columns))
    )


def test_predictions_are_independent_of_training_partition_count(
    spark, medium_dir, trained
):
    features_df = stage(modelling.model_feature_matrix(spark, medium_dir))
    train_df = features_df.filter(~F.col("is_test"))
    saved_model = load_model(spark, f"{trained[0]}/model")

    def collect_predictions(fitted_model):
        return collect_rows(
            model.predict_points(fitted_model, features_df).select(
                "season", "player_id", "gw", "xp"
            )
        )

    expected = collect_predictions(saved_model)
    for num_tasks in (1, 2, 16):
        assert_same_rows(
            collect_predictions(
                model.train_points_model(
                    train_df.repartition(num_tasks), SMALL_TREE_SETTINGS, num_tasks
                )
            ),
            expected,
        )


def test_missing_values_are_imputed_with_exact_training_medians(
    spark, medium_dir, trained
):
    train_table = (
        modelling.model_feature_matrix(spark, medium_dir)
        .filter(~F.col("is_test"))
        .toArrow()
    )
    medians = {
        name: statistics.median_low(train_table[name].to_pylist()) for name in FEATURES
    }
    saved_model = load_model(spark, f"{trained[0]}/model")
    assert saved_model.stages[0].surrogateDF.first().asDict() == medians
    columns = {
        name: F.when(F.col("id") == 0, median)
        for name, median in (medians | {"is_home": 0}).items()
    }
    median_row, null_row = model.predict_points(
        saved_model, spark.range(2).withColumns(columns)
    ).collect()
    assert median_row.xp == null_row.xp


def test_fit_task_count_scales_with_cluster_size():
    assert [model.get_fit_task_count(20_000_000, cores) for cores in (4, 64, 4000)] == [
        10,
        64,
        400,
    ]
    assert (
        model.get_fit_task_count(1, 4000) == 1
        and model.get_fit_task_count(10**9, 4000) == 4000
    )


def test_default_model_has_expected_hyperparameters_and_beats_baseline(
    spark, medium_dir, monkeypatch
):
    fits = []

    def spy_train(train_df, settings):
        fits.append(
            (
                train_df.agg(F.avg("event_points")).first()[0],
                model.train_points_model(train_df, settings),
            )
        )
        return fits[-1][1]

    monkeypatch.setattr(modelling, "train_points_model", spy_train)
    predictions = modelling.next_week_model(spark, medium_dir).collect()
    ((mean, fitted_model),) = fits
    gbt = fitted_model.stages[-1]
    settings = (
        gbt.getNumTrees,
        gbt.getMaxDepth(),
        gbt.getStepSize(),
        gbt.getSeed(),
        gbt.getLossType(),
    )
    assert settings == (100, 6, 0.1, 42, "squared")
    assert beats_baseline(predictions, mean)


def test_current_season_predictions_beat_baseline(spark, medium_dir):
    predictions = (
        modelling.score_running_season(spark, medium_dir, settings=SMALL_TREE_SETTINGS)
        .filter("complete")
        .collect()
    )
    past_seasons_df = modelling.model_feature_matrix(spark, medium_dir).filter(
        F.col("season") < predictions[0].season
    )
    assert beats_baseline(
        predictions, past_seasons_df.agg(F.avg("event_points")).first()[0]
    )


def test_saved_model_exposes_feature_names_and_importances(spark, medium_dir, trained):
    saved_model = load_model(spark, f"{trained[0]}/model")
    assert (
        model.get_feature_names(saved_model) == list(FEATURES)
        and " in {" not in saved_model.stages[-1].toDebugString
    )
    importances = modelling.feature_importance(
        spark, medium_dir, SMALL_TREE_SETTINGS
    ).collect()
    assert_same_rows(
        importances, model.feature_importances(spark, saved_model).collect()
    )
    names, scores, ranks = zip(*importances)
    assert sorted(names) == sorted(FEATURES) and ranks == tuple(range(1, 18))
    assert list(scores) == sorted(scores, reverse=True) and sum(
        scores
    ) == pytest.approx(1)


def test_training_on_empty_data_raises(spark, messy_dir):
    with pytest.raises(NoTrainingDataError):
        model.train_points_model(
            modelling.model_feature_matrix(spark, messy_dir).limit(0)
        )


@pytest.mark.parametrize(
    "job", [modelling.score_running_season, modelling.next_week_model]
)
def test_training_ignores_scored_season_labels_and_row_order(spark, tmp_path, job):
    tables = generate_dirty_league(seed=5)
    original_df = job(
        spark,
        write_tables(tmp_path / "original", **tables),
        settings=SMALL_TREE_SETTINGS,
    ).drop("event_points")
    tables["playerstats"] = [
        (
            row | {"event_points": 99}
            if row["season"] == SEASON and row["event_points"] is not None
            else row
        )
        for row in reversed(tables["playerstats"])
    ]
    altered_df = job(
        spark,
        write_tables(tmp_path / "altered", **tables),
        settings=SMALL_TREE_SETTINGS,
    ).drop("event_points")
    predictions = collect_rows(original_df)
    assert {row[0] for row in predictions} == {SEASON} and all(
        math.isfinite(row[-1]) for row in predictions
    )
    assert_same_rows(collect_rows(altered_df), predictions)


def test_backtest_trains_each_fold_on_all_earlier_data(spark, medium_dir):
    folds = sorted(
        modelling.walk_forward_backtest(
            spark, medium_dir, SMALL_TREE_SETTINGS
        ).collect()
    )
    assert [fold.first_gw for fold in folds] == [1, 5, 9]
    assert [fold.train_rows + fold.test_rows for fold in folds[:-1]] == [
        fold.train_rows for fold in folds[1:]
    ]
    assert all(fold.mae <= fold.rmse < fold.baseline_rmse for fold in folds)


def test_tuning_saves_best_model(spark, messy_dir, tmp_path):
    trials = modelling.tune_points_model(
        spark, messy_dir, tmp_path, depths=(2, 4), sizes=(1, 3)
    ).collect()
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert len(trials) == 4 and best_trial.test_rmse == min(
        trial.test_rmse for trial in trials
    )
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert (
        saved_model.stages[-1].getMaxDepth(),
        saved_model.stages[-1].getNumTrees,
    ) == (best_trial.max_depth, best_trial.trees)
    features_df = modelling.model_feature_matrix(spark, messy_dir)
    metrics = model.evaluate(
        saved_model,
        features_df.filter(~F.col("is_test")),
        features_df.filter("is_test"),
    ).first()
    assert metrics.rmse == pytest.approx(best_trial.test_rmse)
