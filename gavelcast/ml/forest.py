"""Deterministic training of random forests and gradient-boosted trees."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import approx_count_distinct, count, lit, pmod, xxhash64

from gavelcast.functions.metrics import error_metrics
from gavelcast.ml.binning import THRESHOLD_EXAMPLES, WEIGHT, Bins, BinnedChunk
from gavelcast.ml.encoding import FEATURES
from gavelcast.ml.scorer import Forest
from gavelcast.ml.splits import repartition_deterministically
from gavelcast.ml.tree_models import to_spark_model
from gavelcast.ml.trees import TreeGrowthParams, Tree
from gavelcast.settings import SEED
from gavelcast.sources.library import distribute_library
from gavelcast.sources.workspace import is_local

log = logging.getLogger(__name__)

# Examples per block, about 50 MB per task. Larger inputs produce more blocks, not larger ones.
BLOCK_ROWS = 2**18

# Spark's maximum replication factor for a cached block.
MAX_BLOCK_COPIES = 39

FEATURES_PER_NODE = {
    "sqrt": math.sqrt,
    "log2": math.log2,
    "onethird": lambda n_features: n_features / 3,
    "all": int,
}

# Spark ML's maximum tree depth, which already allows a billion leaves per tree.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The defaults match the smallest forest in a full search.

    ``max_depth`` may be None for the maximum supported depth. ``max_features`` is ``sqrt``, ``log2``, ``onethird``
    or ``all``. ``tasks`` is the minimum parallelism, by default one task per cluster core; it does not
    affect the fitted forest.
    """

    n_trees: int = 200
    max_depth: int | None = 12
    min_leaf: int = 4
    max_features: str = "sqrt"
    bootstrap: bool = True
    tasks: int | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "max_depth", clamp_tree_depth(self.max_depth))
        if (
            self.n_trees < 1
            or self.min_leaf < 1
            or self.max_depth < 0
            or self.max_features not in FEATURES_PER_NODE
        ):
            raise ValueError(f"no trees can be grown with {self}")

    def spark_params(self, seed: int = SEED) -> dict[str, Any]:
        """Return keyword arguments for Spark ML's forest estimators."""
        return {
            "numTrees": self.n_trees,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf,
            "featureSubsetStrategy": self.max_features,
            "bootstrap": self.bootstrap,
            "weightCol": WEIGHT,
            "seed": seed,
        }


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree hyperparameters."""

    n_trees: int = 30
    max_depth: int = 4
    step_size: float = 0.2

    def spark_params(self, seed: int = SEED) -> dict[str, Any]:
        """Return keyword arguments for Spark ML's boosting estimators."""
        params = {
            "maxIter": self.n_trees,
            "maxDepth": clamp_tree_depth(self.max_depth),
            "stepSize": self.step_size,
        }
        return {**params, "weightCol": WEIGHT, "seed": seed}


def clamp_tree_depth(depth: int | None) -> int:
    """Cap ``depth`` at :data:`MAX_TREE_DEPTH`, logging a warning if it is greater or unlimited."""
    if depth is not None and depth <= MAX_TREE_DEPTH:
        return depth
    log.warning(
        "depth %s runs as %d, the most that Spark ML grows",
        depth or "unlimited",
        MAX_TREE_DEPTH,
    )
    return MAX_TREE_DEPTH


def prepare_training_examples(
    vectors: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Deduplicate and repartition labelled vectors for training.

    Duplicates collapse into one example weighted by their count, so they cannot cause partition skew.
    """
    examples = vectors.groupBy("loteid", "label", FEATURES).agg(
        count("*").cast("double").alias(WEIGHT)
    )
    return repartition_deterministically(examples, ["loteid", FEATURES, "label"], tasks)


@dataclass(frozen=True)
class Examples:
    """Binned :func:`prepare_training_examples` output in cached ``blocks``, with ``tasks`` as the parallelism."""

    spark: SparkSession
    bins: Bins
    blocks: RDD
    tasks: int

    def growth(self, settings: ForestSettings, seed: int) -> TreeGrowthParams:
        """Build the tree growth parameters for these examples from ``settings``."""
        features_per_node = max(
            math.ceil(FEATURES_PER_NODE[settings.max_features](len(self.bins.columns))),
            1,
        )
        tree_params = (
            settings.max_depth,
            settings.min_leaf,
            features_per_node,
            settings.bootstrap,
        )
        return TreeGrowthParams(
            self.bins.columns, self.bins.counts, *tree_params, seed, self.tasks
        )


@contextmanager
def cached_examples(
    vectors: DataFrame, tasks: int | None = None, rows: DataFrame | None = None
) -> Iterator[Examples]:
    """Bin, partition and cache all labelled vectors for reuse across passes and fits.

    If the unencoded ``rows`` are given, they are counted instead of the vectors, which avoids the level lookups.
    """
    spark = vectors.sparkSession
    df_to_count = vectors if rows is None else rows
    n_rows, n_lots = df_to_count.agg(
        count("*"), approx_count_distinct(xxhash64("loteid"))
    ).first()
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    distribute_library(spark)
    # Sample by lot id to avoid encoding rows that are not used to fit the bin thresholds.
    in_sample = (
        pmod(xxhash64(lit("thresholds"), "loteid"), lit(n_lots)) < THRESHOLD_EXAMPLES
    )
    bins = Bins.fit(prepare_training_examples(vectors.where(in_sample), tasks))
    n_blocks = math.ceil(n_rows / BLOCK_ROWS)
    tasks = tasks or spark.sparkContext.defaultParallelism
    examples = prepare_training_examples(bins.transform(vectors), n_blocks)
    # Tasks wait for data locality, so a few unreplicated blocks would leave the other executors idle.
    replication = (
        1 if is_local(spark) else min(math.ceil(tasks / n_blocks), MAX_BLOCK_COPIES)
    )
    storage_level = StorageLevel(
        useDisk=True,
        useMemory=True,
        useOffHeap=False,
        deserialized=False,
        replication=replication,
    )
    blocks = bins.blocks(examples).persist(storage_level)
    try:
        blocks.count()
        yield Examples(spark, bins, blocks, tasks)
    finally:
        blocks.unpersist()


def fit_forest(
    examples: Examples,
    settings: ForestSettings,
    seed: int = SEED,
    kind: type[Model] = RandomForestRegressionModel,
) -> Forest | Model:
    """Fit a forest on :func:`cached_examples`. For 0/1 labels, ``kind`` may be ``RandomForestClassificationModel``."""
    trees = examples.growth(settings, seed).grow(
        examples.blocks, range(settings.n_trees)
    )
    return to_spark_model(
        examples.spark, kind, settings.spark_params(seed), examples.bins, trees
    )


def fit_boosted(
    examples: Examples, settings: BoostingSettings, seed: int = SEED
) -> GBTRegressionModel:
    """Fit the first tree to the labels of :func:`cached_examples` and later trees to squared-error pseudo-residuals."""
    growth_params = examples.growth(
        ForestSettings(settings.n_trees, settings.max_depth, 1, "all", bootstrap=False),
        seed,
    )
    weights = [1.0] + [settings.step_size] * (settings.n_trees - 1)
    trees, steps, blocks = [], [], examples.blocks
    for tree_id, weight in enumerate(weights):
        ((tree, node_stats),) = growth_params.grow(blocks, [tree_id])
        trees.append((tree, node_stats))
        steps = [*steps, (tree, weight * node_stats[2] / node_stats[1])]
        blocks = examples.blocks.mapValues(
            partial(_with_pseudo_residuals, steps, growth_params.columns)
        )
    params = settings.spark_params(seed)
    return to_spark_model(
        examples.spark, GBTRegressionModel, params, examples.bins, trees, weights
    )


def _with_pseudo_residuals(
    steps: list[tuple[Tree, np.ndarray]], columns: np.ndarray, chunks: list[BinnedChunk]
) -> list[BinnedChunk]:
    routers = [(tree.router(columns), values) for tree, values in steps]

    def predict(chunk: BinnedChunk) -> np.ndarray:
        return sum(
            values.take(find_leaves(chunk, np.arange(len(chunk.keys))))
            for find_leaves, values in routers
        )

    return [
        replace(chunk, labels=2 * (chunk.labels - predict(chunk))) for chunk in chunks
    ]


def fit_forest_from_vectors(
    vectors: DataFrame,
    settings: ForestSettings,
    seed: int = SEED,
    rows: DataFrame | None = None,
) -> Forest:
    """Prepare labelled vectors with :func:`cached_examples` and fit a single regression forest."""
    with cached_examples(vectors, settings.tasks, rows) as examples:
        return fit_forest(examples, settings, seed)


def evaluate(
    predictions: DataFrame, actual: str = "label", predicted: str = "prediction"
) -> Row:
    """Compute ``n_rows``, ``mse``, ``mae`` and ``r2`` for the predictions."""
    return predictions.agg(
        count("*").alias("n_rows"), *error_metrics(actual, predicted)
    ).first()
