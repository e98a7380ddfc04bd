"""Vectorized batch scoring for forests.

Spark ML evaluates all trees for one row at a time, so in a large forest nearly every step is a cache miss.
Evaluating one tree for many rows keeps that tree in the CPU cache and gives identical results.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, least, lit

from gavelcast.ml.binning import pick, nonzero_entries
from gavelcast.ml.encoding import features_as_struct
from gavelcast.session import run_concurrently, parallel_map
from gavelcast.sources.library import distribute_library

# Maximum number of rows and of feature values per scoring batch.
BATCH_ROWS = 2048
BATCH_VALUES = 2**23

# Padding after each feature's values. A power-of-two stride would cause cache conflicts between features.
PADDING = 32


@dataclass(frozen=True)
class TreeNodes:
    """The nodes of all trees as arrays. ``children`` has a (left, right) row per node; leaves point to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int
    n_features: int

    @cached_property
    def slots(self) -> np.ndarray:
        """Each feature's row index in the batch matrix. Features that no node uses share row 0."""
        is_used = np.bincount(self.feature, minlength=self.n_features) > 0
        return is_used.cumsum() * is_used

    @cached_property
    def _ranked_thresholds(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct thresholds and each node's rank among them. Ranks preserve order in far fewer bytes."""
        thresholds = np.unique(self.threshold)
        return thresholds, thresholds.searchsorted(self.threshold).astype(
            np.min_scalar_type(len(thresholds))
        )

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Target node, feature offset and transition for each edge (two per node, then one per root), and a bit shift.

        The next edge is ``(transition + rank) >> shift``. A rank above the node's threshold carries out of
        the low bits, which selects the right edge instead of the left.
        """
        thresholds, threshold_ranks = self._ranked_thresholds
        nodes = np.append(self.children, self.roots).astype(np.intp)
        shift = len(thresholds).bit_length()
        offsets = self.slots[self.feature[nodes]] * (self._batch_rows + PADDING)
        return (
            nodes,
            offsets,
            ((2 * nodes + 1) << shift) - 1 - threshold_ranks[nodes],
            shift,
        )

    @cached_property
    def _depths(self) -> np.ndarray:
        """The depth of each tree."""
        depths = np.zeros(len(self.roots), int)
        nodes = self.roots
        for level in range(1, self.depth + 1):
            internal_nodes = nodes[self.children[nodes, 0] != nodes]
            depths[self.roots.searchsorted(internal_nodes, "right") - 1] = level
            nodes = self.children[internal_nodes].ravel()
        return depths

    @cached_property
    def _batch_rows(self) -> int:
        return max(min(BATCH_ROWS, BATCH_VALUES // int(self.slots.max() + 1)), 1)

    def batches(self, rows: pa.Array | pa.RecordBatch) -> Iterator:
        """Split the rows into batches small enough for :meth:`paths`."""
        return (
            rows.slice(start, self._batch_rows)
            for start in range(0, len(rows), self._batch_rows)
        )

    def paths(self, vectors: pa.StructArray) -> Iterator[list[np.ndarray]]:
        """Yield each tree's decision paths: the node that each vector reaches at each level, starting at the root."""
        return (
            [pick(self._edges[0], edges) for edges in edge_path]
            for edge_path in self._walks(vectors)
        )

    def predict(self, vectors: pa.StructArray) -> np.ndarray:
        """Return each vector's mean leaf value across all trees."""
        totals = [
            sum(
                pick(self.value, pick(self._edges[0], edge_path[-1]))
                for edge_path in self._walks(batch)
            )
            for batch in self.batches(vectors)
        ]
        return np.concatenate([[], *totals]) / len(self.roots)

    def _walks(self, vectors: pa.StructArray) -> Iterator[list[np.ndarray]]:
        """Yield :meth:`paths` as edge indices, using three array lookups per level."""
        rows, features, values = nonzero_entries(vectors)
        (thresholds, threshold_ranks), (_, offsets, transitions, shift) = (
            self._ranked_thresholds,
            self._edges,
        )
        ranks = np.full(
            (self.slots.max() + 1, self._batch_rows + PADDING),
            thresholds.searchsorted(0),
            threshold_ranks.dtype,
        )
        # Map NaN to -inf: it exceeds no threshold, but would otherwise sort after all of them.
        ranks[self.slots.take(features), rows] = thresholds.searchsorted(
            np.fmax(values, -np.inf)
        )
        row_indices = np.arange(len(vectors))
        for root_edge, depth in enumerate(self._depths, start=self.children.size):
            edge_path = [np.full(len(vectors), root_edge)]
            for _ in range(depth):
                flat_indices = pick(offsets, edge_path[-1])
                edges = pick(transitions, edge_path[-1])
                flat_indices += row_indices
                edges += pick(ranks, flat_indices)
                edges >>= shift
                edge_path.append(edges)
            yield edge_path


@dataclass(frozen=True)
class Forest:
    """A proxy for a Spark ML regression forest that scores using broadcast :class:`TreeNodes`.

    ``importances`` holds each feature's share of the reduction in squared error.
    Other attributes delegate to the Spark ML :attr:`model`, which is slow to build and so loads lazily from ``path``.
    """

    spark: SparkSession
    path: str
    nodes: Broadcast
    importances: np.ndarray = field(compare=False)

    # SQL expressions for a saved node's value and the total weight of its examples.
    VALUE, WEIGHT = "prediction", "impurityStats[0]"

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a forest saved in Spark ML's format."""
        nodes_df = spark.read.parquet(f"{path}/data").selectExpr("treeID", "nodeData.*")
        split_sql = (
            "greatest(split.featureIndex, 0)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
        )
        weighted_gain_sql = f"if(leftChild < 0, 0, gain * {cls.WEIGHT})"
        projected = nodes_df.selectExpr(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            *split_sql,
            cls.VALUE,
            weighted_gain_sql,
        )
        (metadata_json,), table = run_concurrently(
            spark, spark.read.text(f"{path}/metadata").first, projected.toArrow
        )
        sorted_table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_ids, node_ids, left, right, feature, threshold, value, gain = (
            column.to_numpy() for column in sorted_table.columns
        )
        root_offsets = np.arange(len(node_ids), dtype=np.int32) - node_ids
        children = np.column_stack(
            [
                root_offsets + np.where(child < 0, node_ids, child)
                for child in (left, right)
            ]
        )
        metadata = json.loads(metadata_json)
        dimensions = (metadata["defaultParamMap"] | metadata["paramMap"])[
            "maxDepth"
        ], metadata["numFeatures"]
        nodes = TreeNodes(
            np.flatnonzero(node_ids == 0),
            feature,
            threshold,
            children,
            value,
            *dimensions,
        )
        distribute_library(spark)
        return cls(
            spark,
            path,
            spark.sparkContext.broadcast(nodes),
            _feature_importances(nodes, tree_ids, gain),
        )

    def save(self, path: str) -> None:
        """Write the forest to a new directory in Spark ML's format."""
        formats = {"data": "parquet", "treesMetadata": "parquet", "metadata": "text"}

        def copy_subdir(subdir: str) -> None:
            self.spark.read.load(f"{self.path}/{subdir}", formats[subdir]).write.save(
                f"{path}/{subdir}", formats[subdir]
            )

        parallel_map(self.spark, copy_subdir, formats)

    @cached_property
    def model(self) -> RandomForestRegressionModel:
        return RandomForestRegressionModel.load(self.path)

    def __getattr__(self, name: str) -> Any:
        return getattr(object.__getattribute__(self, "model"), name)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        nodes = self.nodes

        @arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            return pa.array(nodes.value.predict(features))

        return vectors.withColumn("prediction", predict(features_as_struct(vectors)))


class TwoClassForest(Forest):
    """A :class:`Forest` for binary classification. A node's value is the fraction of its examples in class 1."""

    WEIGHT = "(impurityStats[0] + impurityStats[1])"
    VALUE = f"impurityStats[1] / greatest({WEIGHT}, 1)"

    @cached_property
    def model(self) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self.path)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add ``rawPrediction``, ``probability`` and ``prediction``. Trees with an empty sample do not vote."""
        nodes_df = self.spark.read.parquet(f"{self.path}/data").select("nodeData.*")
        n_voting_trees = nodes_df.where(f"id = 0 AND {self.WEIGHT} > 0").count()
        positive_votes = least(
            col("_mean") * len(self.nodes.value.roots), lit(n_voting_trees)
        )
        votes = [n_voting_trees - positive_votes, positive_votes]
        output_cols = {
            "rawPrediction": array_to_vector(array(*votes)),
            "probability": array_to_vector(
                array(*[class_votes / max(n_voting_trees, 1) for class_votes in votes])
            ),
            "prediction": (positive_votes > votes[0]).cast("double"),
        }
        return (
            super()
            .transform(vectors)
            .withColumnRenamed("prediction", "_mean")
            .withColumns(output_cols)
            .drop("_mean")
        )


def _feature_importances(
    nodes: TreeNodes, tree_ids: np.ndarray, gain: np.ndarray
) -> np.ndarray:
    """Compute importances as Spark ML does: normalize gains per tree, then average over the trees that split."""
    is_split = gain > 0
    normalized_gain = gain[is_split] / np.bincount(tree_ids, gain)[tree_ids[is_split]]
    importances = np.bincount(
        nodes.feature[is_split], normalized_gain, nodes.n_features
    )
    return importances / (importances.sum() or 1)
