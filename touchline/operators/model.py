"""The expected-points model: gradient-boosted regression trees in an MLlib pipeline."""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import NoTrainingDataError
from touchline.functions import metrics
from touchline.operators.boosting import boost
from touchline.operators.leaves import BinEdges, ensemble_score, extract_leaves
from touchline.operators.quantiles import Distribution, compute_distributions
from touchline.operators.versions import PLAYER_WEEK_KEY
from touchline.schemas import require_columns
from touchline.sources.ensembles import to_mllib_model

TARGET = "event_points"
# Model inputs, in order: player features, then match features.
PLAYER_FEATURES = (
    "now_cost",
    "selected_by_percent",
    "form",
    "total_points",
    "bonus",
    "bps",
    "expected_goals_per_90",
    "expected_assists_per_90",
    "expected_goal_involvements_per_90",
    "expected_goals_conceded_per_90",
    "influence",
    "creativity",
    "threat",
    "ict_index",
)
MATCH_FEATURES = ("team_elo", "opponent_elo", "is_home")
FEATURES = PLAYER_FEATURES + MATCH_FEATURES

SEED = 42
TEST_FRACTION = 0.2

# Training makes one pass per tree level, so tasks must be large enough to justify the scheduling overhead.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 2_000_000
_MAX_CONCURRENT_FITS = 8
_SPLIT_BUCKETS = 1_000_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of the tree ensemble.

    MLlib does not regularize the values of small leaves, so ``min_leaf_rows`` prevents overfitting to a
    few unusually high scores. Each feature has at most ``bins`` bins and can be split only at their edges.
    """

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    seed: int = SEED
    min_leaf_rows: int = 100
    bins: int = 32


def home_flag() -> Column:
    """Encode ``is_home`` as 0 or 1. A club without a match is scored as playing away."""
    return F.coalesce(F.col("is_home").cast("int"), F.lit(0))


def is_complete() -> Column:
    """Return whether all features and the target are non-null."""
    return ~F.greatest(*[F.isnull(name) for name in (*FEATURES, TARGET)])


def select_complete_rows(training_df: DataFrame) -> DataFrame:
    """Select the key, features and target of the complete training rows."""
    return (
        training_df.filter(is_complete())
        .withColumn("is_home", home_flag())
        .select(*PLAYER_WEEK_KEY, *FEATURES, TARGET)
    )


def split_train_test(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test`` from a hash of the key, so the split does not depend on row order or partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *PLAYER_WEEK_KEY), F.lit(_SPLIT_BUCKETS))
    return examples.withColumn("is_test", bucket < test_fraction * _SPLIT_BUCKETS)


def get_fit_task_count(row_count: int, cores: int) -> int:
    """Return the task count: up to one per core as the row count allows, or more if needed to fit in memory."""
    return max(
        min(math.ceil(row_count / _MIN_ROWS_PER_TASK), cores),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )


def train_points_model(
    examples: DataFrame,
    settings: TreeSettings = TreeSettings(),
    tasks: int | None = None,
    fits: int = 1,
) -> PipelineModel:
    """Fit the model. The pipeline stores its feature names and the exact lower medians used to impute missing values.

    Features are first binned at exact quantiles, so the model does not depend on row order, partitioning or the number
    of ``tasks``. The default task count scales with the cluster. ``fits`` is the number of fits that share the cluster
    through ``fit_concurrently``.
    """
    spark = examples.sparkSession
    row_count = examples.count()
    if row_count == 0:
        raise NoTrainingDataError("there are no complete training rows to fit on")
    preprocessing = _build_preprocessing_stages(
        spark, compute_distributions(examples, FEATURES, settings.bins)
    )
    estimator = GBTRegressor(
        labelCol=TARGET,
        predictionCol="xp",
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.bins + 1,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    cores, (imputer, bucketizer, _) = (
        spark.sparkContext.defaultParallelism,
        preprocessing,
    )
    trees = boost(
        imputer.transform(examples),
        imputer.getOutputCols(),
        TARGET,
        borders=_get_bin_edges(bucketizer),
        bins=settings.bins + 1,
        trees=settings.trees,
        max_depth=settings.max_depth,
        learning_rate=settings.learning_rate,
        min_leaf_rows=settings.min_leaf_rows,
        tasks=tasks or get_fit_task_count(row_count, cores),
        cores=min(cores, math.ceil(2 * cores / min(fits, _MAX_CONCURRENT_FITS))),
    )
    return PipelineModel(
        [*preprocessing, to_mllib_model(spark, trees, len(FEATURES), estimator)]
    )


def profile_bins(examples: DataFrame, bins: int) -> DataFrame:
    """Return one row per feature and bin, numbered from 1, using the same binning as training.

    Each row has the bin's ``lowest`` and ``highest`` value, its count of ``examples`` and their ``mean_points``.
    Missing values are scored in the bin flagged ``holds_median``.
    """
    distributions = compute_distributions(examples, FEATURES, bins)
    if not distributions:
        raise NoTrainingDataError(
            "there are no complete training rows to cut into bins"
        )

    def build_feature_struct(name: str) -> Column:
        value = F.col(name).cast("double")
        bin_index = F.col(f"{name}_bin").cast("int")
        fields = {
            "feature": F.lit(name),
            "bin": bin_index,
            "value": value,
            "is_median": value == distributions[name].median,
        }
        return F.struct(
            *[field.alias(field_name) for field_name, field in fields.items()]
        )

    binned = PipelineModel(
        _build_preprocessing_stages(examples.sparkSession, distributions)
    ).transform(examples)
    return (
        binned.select(TARGET, F.inline(F.array(*map(build_feature_struct, FEATURES))))
        .groupBy("feature", "bin")
        .agg(
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.count("*").alias("examples"),
            F.avg(TARGET).alias("mean_points"),
            F.bool_or("is_median").alias("holds_median"),
        )
    )


def _build_preprocessing_stages(
    spark: SparkSession, distributions: Mapping[str, Distribution]
) -> list[Transformer]:
    """Build the stages that impute missing values, bin each feature and assemble the feature vector."""
    imputed_cols, binned_cols = (
        [f"{name}_{suffix}" for name in FEATURES] for suffix in ("filled", "bin")
    )
    medians = spark.range(1, numPartitions=1).select(
        *[F.lit(distributions[name].median).alias(name) for name in FEATURES]
    )
    # Bins are numbered from 1, so bin 0 is left empty.
    splits = [
        [-math.inf, -sys.float_info.max, *distributions[name].borders, math.inf]
        for name in FEATURES
    ]
    return [
        Imputer(inputCols=list(FEATURES), outputCols=imputed_cols).fit(medians),
        Bucketizer(splitsArray=splits, inputCols=imputed_cols, outputCols=binned_cols),
        VectorAssembler(inputCols=binned_cols, outputCol="features"),
    ]


def fit_concurrently[Item, Result](
    spark: SparkSession,
    fit: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = _MAX_CONCURRENT_FITS,
) -> list[Result]:
    """Run fits in a thread pool. A single fit is a long sequence of short jobs that underutilizes the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), item) for item in items
        ]
        return [future.result() for future in futures]


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the model's input columns in training order."""
    return model.stages[0].getInputCols()


def predict_points(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``xp`` to every row, including those with missing features. ``is_home`` is returned as 0 or 1."""
    return _apply_model(model, df).select(*df.columns, "xp")


def predict_with_bins(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Like ``predict_points``, but also add ``bins``, the binned features that are the trees' only input."""
    return _apply_model(model, df).select(
        *df.columns, "xp", vector_to_array(F.col("features")).alias("bins")
    )


def predict_in_bulk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Like ``predict_points``, but optimized for whole seasons: higher setup cost and much lower cost per row.

    The trees are summed in a different order than in MLlib, so ``xp`` can differ by floating-point rounding.
    """
    imputer, bucketizer, _, gbt_model = model.stages
    xp = ensemble_score(
        extract_leaves(gbt_model), imputer.getOutputCols(), _get_bin_edges(bucketizer)
    )
    return imputer.transform(_prepare_inputs(model, df)).select(
        *df.columns, xp.alias("xp")
    )


def _apply_model(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(_prepare_inputs(model, df))


def _prepare_inputs(model: PipelineModel, df: DataFrame) -> DataFrame:
    require_columns(df, get_feature_names(model), "the input of the model")
    return df.withColumn("is_home", home_flag())


def _get_bin_edges(bucketizer: Bucketizer) -> BinEdges:
    return [list(splits)[1:-1] for splits in bucketizer.getSplitsArray()]


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's share of the error reduction from the trees' splits, highest first."""
    importances = zip(
        get_feature_names(model), model.stages[-1].featureImportances.toArray().tolist()
    )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return spark.createDataFrame(
        rows, "feature string, importance double, rank int"
    ).coalesce(1)


def evaluate(
    model: PipelineModel, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Return one row of metrics on ``test_df``, including the baseline RMSE of predicting the training mean."""
    train_count, train_mean = train_df.agg(F.count("*"), F.avg(TARGET)).first()
    actual, predicted = F.col(TARGET), F.col("xp")
    return predict_in_bulk(model, test_df).agg(
        (F.count("*") + train_count).alias("examples"),
        F.lit(train_count).cast("bigint").alias("train_rows"),
        F.count("*").alias("test_rows"),
        metrics.mae(actual, predicted).alias("mae"),
        metrics.rmse(actual, predicted).alias("rmse"),
        metrics.r2(actual, predicted).alias("r2"),
        metrics.rmse(actual, F.lit(train_mean)).alias("baseline_rmse"),
    )


def rmse_by_ensemble_size(
    model: PipelineModel, examples: DataFrame
) -> dict[int, float]:
    """Return the RMSE after each boosting iteration, computed in one pass over the examples."""
    *preprocessing, gbt_model = model.stages
    mse_by_iteration = gbt_model.evaluateEachIteration(
        PipelineModel(preprocessing).transform(examples), "squared"
    )
    return {size: math.sqrt(mse) for size, mse in enumerate(mse_by_iteration, start=1)}
