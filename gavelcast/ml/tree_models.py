"""Convert trained trees to Spark ML models that support standard save and load."""

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from gavelcast.ml.binning import Bins
from gavelcast.ml.scorer import Forest, TwoClassForest
from gavelcast.ml.trees import Tree, internal_nodes_by_level
from gavelcast.session import run_concurrently, create_local_df
from gavelcast.sources.workspace import scratch_path

NODES_SCHEMA = (
    "treeID int, id int, leftChild int, rightChild int, featureIndex int, threshold double, gain double,"
    " draws double, weight double, total double, squares double"
)

# A node in Spark ML's persistence format. For 0/1 labels, Gini impurity is twice the variance.
NODE_SQL_TEMPLATE = """
struct(
    id, {prediction} AS prediction,
    {scale} * greatest(try_divide(squares - try_divide(total * total, weight), weight), 0) AS impurity,
    array({stats}) AS impurityStats, bigint(draws) AS rawCount, if(leftChild < 0, -1, {scale} * gain) AS gain,
    leftChild, rightChild,
    struct(featureIndex, array_compact(array(threshold)) AS leftCategoriesOrThreshold, -1 AS numCategories) AS split
) AS nodeData
"""
REGRESSION_NODE_SQL = NODE_SQL_TEMPLATE.format(
    prediction="total / greatest(weight, 1)", scale=1, stats="weight, total, squares"
)
BINARY_NODE_SQL = NODE_SQL_TEMPLATE.format(
    prediction="double(2 * total > weight)", scale=2, stats="weight - total, total"
)

FOREST_WRAPPERS = {
    RandomForestRegressionModel: Forest,
    RandomForestClassificationModel: TwoClassForest,
}


def to_spark_model(
    spark: SparkSession,
    model_class: type[Model],
    params: dict[str, Any],
    bins: Bins,
    trees: Sequence[tuple[Tree, np.ndarray]],
    weights: Sequence[float] | None = None,
) -> Forest | Model:
    """Write trees (numbered from 0) and their node statistics in Spark ML format and load them as ``model_class``."""
    is_classifier = model_class is RandomForestClassificationModel
    params = {**params, "impurity": "gini" if is_classifier else "variance"}
    uid = f"{model_class.__name__}_{uuid.uuid4().hex[:12]}"
    base_metadata = {
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": uid,
        "defaultParamMap": {},
    }
    package = model_class.__module__.replace("pyspark", "org.apache.spark")
    sizes = {
        "numFeatures": len(bins.columns),
        "numTrees": len(trees),
        **({"numClasses": 2} if is_classifier else {}),
    }
    model_json = json.dumps(
        {
            "class": f"{package}.{model_class.__name__}",
            "paramMap": params,
            **base_metadata,
            **sizes,
        }
    )
    tree_class = f"{package}.DecisionTree{'Classification' if is_classifier else 'Regression'}Model"
    tree_json = json.dumps(
        {
            "class": tree_class,
            "paramMap": {"maxDepth": params["maxDepth"]},
            **base_metadata,
        }
    )
    tree_rows = [
        (tree_id, tree_json, weight)
        for tree_id, weight in enumerate(weights or [1.0] * len(trees))
    ]

    sc = spark.sparkContext
    broadcast_trees = sc.broadcast((trees, bins))
    tree_ids_df = spark.range(
        len(trees), numPartitions=min(len(trees), sc.defaultParallelism)
    )
    nodes_df = tree_ids_df.mapInArrow(
        partial(_node_batches, broadcast_trees), NODES_SCHEMA
    )
    node_data_df = nodes_df.selectExpr(
        "treeID", BINARY_NODE_SQL if is_classifier else REGRESSION_NODE_SQL
    )
    tree_metadata_df = create_local_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    ).coalesce(1)
    model_metadata_df = create_local_df(
        spark, [(model_json,)], "value string"
    ).coalesce(1)
    path = scratch_path(spark, "trees")
    try:
        run_concurrently(
            spark,
            lambda: node_data_df.write.parquet(f"{path}/data"),
            lambda: tree_metadata_df.write.parquet(f"{path}/treesMetadata"),
            lambda: model_metadata_df.write.text(f"{path}/metadata"),
        )
    finally:
        broadcast_trees.destroy()
    return (
        FOREST_WRAPPERS[model_class].load(spark, path)
        if model_class in FOREST_WRAPPERS
        else model_class.load(path)
    )


def _node_batches(
    shared: Broadcast, numbers: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trees, bins = shared.value
    return (
        _to_node_batch(*trees[tree_id], bins)
        for batch in numbers
        for tree_id in batch["id"].to_pylist()
    )


def _to_node_batch(tree: Tree, node_stats: np.ndarray, bins: Bins) -> pa.RecordBatch:
    """Convert a tree to rows of :data:`NODES_SCHEMA`, with the pre-order node IDs that Spark ML uses."""
    levels = internal_nodes_by_level(tree)
    left = tree.left
    subtree_sizes = np.ones(len(left), int)
    ids = np.zeros(len(left), int)
    gains = np.zeros(len(left))
    children = np.full((2, len(left)), -1)
    weight = node_stats[1]
    mean = node_stats[2] / np.maximum(node_stats[1], 1)
    for nodes in reversed(levels):
        subtree_sizes[nodes] += (
            subtree_sizes[left[nodes]] + subtree_sizes[left[nodes] + 1]
        )
    for nodes in levels:
        left_idx, right_idx = left[nodes], left[nodes] + 1
        ids[left_idx], ids[right_idx] = (
            ids[nodes] + 1,
            ids[nodes] + 1 + subtree_sizes[left_idx],
        )
        children[:, nodes] = ids[left_idx], ids[right_idx]
        gains[nodes] = (
            weight[left_idx]
            * weight[right_idx]
            * ((mean[left_idx] - mean[right_idx]) / weight[nodes]) ** 2
        )
    features = tree.feature.tolist()
    cuts = tree.cut.tolist()
    thresholds = [
        None if feature < 0 else float(bins.thresholds[feature][cut])
        for feature, cut in zip(features, cuts)
    ]
    int_columns = np.array(
        [np.full(len(ids), tree.number), ids, *children, tree.feature], np.int32
    )
    column_names = [column.split()[0] for column in NODES_SCHEMA.split(",")]
    return pa.record_batch(
        [*int_columns, pa.array(thresholds, pa.float64()), gains, *node_stats],
        column_names,
    )
