"""Test histogram-based gradient boosting against MLlib's row-based implementation."""

import gc

import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from touchline.operators import boosting, model
from touchline.operators.model import FEATURES, TARGET, TreeSettings, train_points_model


def examples(spark, n_rows: int):
    def make_noise(name: str, levels: int):
        return F.pmod(F.xxhash64("id", F.lit(name)), F.lit(levels)).cast("double")

    features_df = spark.range(n_rows, numPartitions=2).withColumns(
        {name: make_noise(name, 2 + len(name)) for name in FEATURES}
    )
    return features_df.withColumn(
        TARGET,
        F.expr("form * bps - threat * is_home / 3") + make_noise(TARGET, 997) / 100,
    )


def fit_boosted_trees(df, tasks: int, trees: int = 3):
    settings = {"bins": 40, "max_depth": 2, "learning_rate": 0.1, "min_leaf_rows": 20}
    return boosting.boost(
        df, FEATURES, TARGET, trees=trees, tasks=tasks, cores=tasks, **settings
    )


def test_predictions_and_feature_importances_match_mllib(spark):
    df = examples(spark, 3000)
    *feature_stages, histogram_model = train_points_model(
        df, TreeSettings(trees=4, max_depth=5, min_leaf_rows=60)
    ).stages
    binned_df = (
        PipelineModel(feature_stages)
        .transform(df)
        .select("features", TARGET)
        .withMetadata("features", {})
    )
    mllib_model = GBTRegressor(
        labelCol=TARGET, maxIter=4, maxDepth=5, maxBins=33, minInstancesPerNode=60
    ).fit(binned_df)
    predictions = mllib_model.transform(histogram_model.transform(binned_df)).collect()
    assert [row.xp for row in predictions] == pytest.approx(
        [row.prediction for row in predictions], abs=1e-8
    )
    assert histogram_model.totalNumNodes == mllib_model.totalNumNodes
    assert histogram_model.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray()
    )


def test_trees_are_bitwise_identical_regardless_of_aggregation_order(
    spark, monkeypatch
):
    df = examples(spark, 5000)
    expected = fit_boosted_trees(df, tasks=1)
    monkeypatch.setattr(boosting, "_TASKS_PER_SUM", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 1)
    assert fit_boosted_trees(df.orderBy("form", "id"), tasks=5) == expected


def test_predicts_mean_when_too_few_rows_to_split(spark):
    df = examples(spark, 30)
    (tree,) = fit_boosted_trees(df, tasks=2, trees=1)
    assert tree.nodes == {
        1: (30, pytest.approx(df.agg(F.avg(TARGET)).first()[0]), None, 0.0)
    }


def test_concurrent_fits_share_cores(spark, monkeypatch):
    original_grow = boosting._grow
    partition_counts = []

    def grow_spy(blocks, *args):
        partition_counts.append(blocks.getNumPartitions())
        return original_grow(blocks, *args)

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    monkeypatch.setattr(model, "_MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    train_points_model(examples(spark, 300), TreeSettings(trees=1, max_depth=1), fits=8)
    assert partition_counts == [2]


def test_duplicate_examples_are_deduplicated_and_weighted_by_count(spark, monkeypatch):
    distinct_df = examples(spark, 400).coalesce(1)
    original_grow = boosting._grow
    stored_row_counts = []
    df = distinct_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("id") % 4))
    )

    def grow_spy(blocks, *args):
        stored_row_counts.append(blocks.map(lambda block: len(block[1])).sum())
        return original_grow(blocks, *args)

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    deduplicated_trees = fit_boosted_trees(df, tasks=1, trees=2)
    monkeypatch.setattr(boosting, "_PACKS_PER_BLOCK", 1)
    monkeypatch.setattr(boosting, "_ROWS_PER_PACK", 2**17)
    partitioned_rdd = spark.sparkContext.union(
        [df.filter(F.col("copy") == copy).rdd for copy in range(4)]
    )
    assert (
        fit_boosted_trees(partitioned_rdd.toDF(df.schema), tasks=1, trees=2)
        == deduplicated_trees
    )
    assert stored_row_counts == [400, 400, 1000, 1000]


def test_speculative_splits_save_passes_without_changing_trees(spark, monkeypatch):
    df = examples(spark, 3000)
    original_summed = boosting._summed
    pass_counts = []

    def summed_spy(*args):
        pass_counts[-1] += 1
        return original_summed(*args)

    def fit_and_count_passes():
        pass_counts.append(0)
        return fit_boosted_trees(df, tasks=2, trees=6)

    monkeypatch.setattr(boosting, "_summed", summed_spy)
    expected = fit_and_count_passes()
    assert pass_counts[0] <= 9
    # No row falls to the right of the last bin, so these speculative splits produce some empty child nodes.
    monkeypatch.setattr(boosting, "_likely_next_splits", lambda *_: [(0, 39), (1, 39)])
    assert fit_and_count_passes() == expected and pass_counts[1] == 12


def test_histogram_pass_leaves_few_gc_tracked_objects(spark):
    build_histograms = boosting._build_histograms

    def measure_tracked_ratio(_):
        long_lived_objects = [[i] for i in range(50_000)]
        list(build_histograms([], {}, [1], 2, 1.0))
        return len(gc.get_objects()) / len(long_lived_objects)

    assert spark.sparkContext.parallelize([0], 1).map(measure_tracked_ratio).sum() < 0.5
