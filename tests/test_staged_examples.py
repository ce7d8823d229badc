"""Tests for the training data that a job stages on disk for model fitting."""

import pytest

from touchline import filesystem
from touchline.operators.model import FEATURES, TARGET, TreeSettings
from touchline.plans import modelling


def test_feature_importance_stages_only_model_columns_and_cleans_up(
    spark, messy_dir, monkeypatch
):
    original_train = modelling.train_points_model
    columns_by_file = {}

    def train_spy(examples, settings):
        columns_by_file.update(
            {path: spark.read.parquet(path).columns for path in examples.inputFiles()}
        )
        return original_train(examples, settings)

    monkeypatch.setattr(modelling, "train_points_model", train_spy)
    importance_df = modelling.feature_importance(
        spark, messy_dir, TreeSettings(trees=1, max_depth=1, min_leaf_rows=1)
    )
    assert sum(row.importance for row in importance_df.collect()) == pytest.approx(1)
    assert columns_by_file and all(
        columns == [*FEATURES, TARGET] for columns in columns_by_file.values()
    )
    assert not any(filesystem.exists(spark, path) for path in columns_by_file)
