"""Convert fitted trees to a native MLlib model for scoring, persistence and inspection."""

import itertools
import json
import math
import uuid
from collections.abc import Iterator

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from touchline import filesystem
from touchline.operators.boosting import Tree
from touchline.workspace import new_workspace_path

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id:int,prediction:double,impurity:double,impurityStats:array<double>,rawCount:bigint,"
    "gain:double,leftChild:int,rightChild:int,"
    "split:struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>>"
)


def to_mllib_model(
    spark: SparkSession, trees: list[Tree], num_features: int, estimator: GBTRegressor
) -> GBTRegressionModel:
    """Write the trees and estimator params in MLlib's model format, then load the model. Node variance is unknown."""

    def build_metadata(model_class: str, params: dict, **extra_fields: int) -> str:
        class_info = {
            "class": f"org.apache.spark.ml.regression.{model_class}",
            "sparkVersion": spark.version,
        }
        instance_info = {
            "uid": f"{model_class}_{uuid.uuid4().hex[:12]}",
            "timestamp": 0,
        }
        return json.dumps(
            class_info
            | instance_info
            | {"paramMap": params, "defaultParamMap": {}}
            | extra_fields
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=num_features, numTrees=len(trees)
    )
    tree_metadata = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), tree.weight)
        for tree_id, tree in enumerate(trees)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _flatten_tree(tree)
    ]
    datasets = {
        "metadata": ([(model_metadata,)], "value string"),
        "treesMetadata": (tree_metadata, _TREE_METADATA_SCHEMA),
        "data": (nodes, _NODE_DATA_SCHEMA),
    }
    model_dir = new_workspace_path(spark, "trees")
    try:
        for name, (rows, schema) in datasets.items():
            df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
            df.write.save(
                f"{model_dir}/{name}", "text" if name == "metadata" else "parquet"
            )
        return GBTRegressionModel.load(model_dir)
    finally:
        filesystem.delete_directory(spark, model_dir)


def _flatten_tree(tree: Tree) -> Iterator[tuple]:
    """Yield the tree's nodes in MLlib's storage format, with IDs assigned in depth-first order."""
    node_ids = dict(zip(sorted(tree.nodes, key=bin), itertools.count()))
    for heap_index, node_id in node_ids.items():
        row_count, prediction, split, gain = tree.nodes[heap_index]
        common_fields = (
            node_id,
            prediction,
            math.nan,
            [float(row_count), row_count * prediction, math.nan],
            row_count,
        )
        if split:
            yield *common_fields, gain, node_ids[2 * heap_index], node_ids[
                2 * heap_index + 1
            ], (split[0], [split[1] + 0.5], -1)
        else:
            yield *common_fields, -1.0, -1, -1, (-1, [], -1)
