"""Explain forest predictions by attributing the value change at each split on a lot's decision paths to its column."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from gavelcast.ml.encoding import FEATURES
from gavelcast.ml.model import BidModel
from gavelcast.ml.scorer import TreeNodes
from gavelcast.sources.workspace import materialize


def contributions(model: BidModel, lots: DataFrame) -> DataFrame:
    """Compute each ``source_column``'s ``contribution`` per lot; these and ``base_value`` sum to ``predicted``.

    ``lots`` has one feature row per ``remid`` and ``loteid``. Contributions are summed within the task that holds
    the lot, so the thousands of decision path steps per lot are never shuffled.
    """
    encoder, nodes = model.encoder, model.forest.nodes
    columns = [*encoder.numeric, *encoder.indicator_counts]
    feature_to_column = np.repeat(
        np.arange(len(columns)),
        [1] * len(encoder.numeric) + list(encoder.indicator_counts.values()),
    )

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in nodes.value.batches(batch):
                predictions, contribs = _compute_contributions(
                    nodes.value, chunk[FEATURES], feature_to_column, len(columns)
                )
                yield chunk.drop_columns(FEATURES).append_column(
                    "predicted", predictions
                ).append_column("shares", contribs)

    vectors = encoder.plain_vectors(lots).select("remid", "loteid", FEATURES)
    schema = f"{vectors.drop(FEATURES).schema.toDDL()}, predicted double, shares array<double>"
    contributions_df = materialize(
        vectors.mapInArrow(explain_batches, schema), "contributions"
    )
    return contributions_df.select(
        "*", posexplode("shares").alias("place", "contribution")
    ).select(
        "remid",
        "loteid",
        lit(columns)[col("place")].alias("source_column"),
        "contribution",
        lit(float(nodes.value.value[nodes.value.roots].mean())).alias("base_value"),
        "predicted",
    )


def _compute_contributions(
    nodes: TreeNodes,
    vectors: pa.StructArray,
    feature_to_column: np.ndarray,
    n_columns: int,
) -> tuple[pa.Array, pa.Array]:
    """Return each vector's prediction and its contributions, aggregated by source column via ``feature_to_column``."""
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_columns
    prediction_sums = np.zeros(len(vectors))
    contrib_sums = np.zeros(offsets[-1])
    for path in nodes.paths(vectors):
        node_values = [nodes.value.take(level) for level in path]
        prediction_sums += node_values[-1]
        for parents, (parent_values, child_values) in zip(path, pairwise(node_values)):
            contrib_sums[
                offsets[:-1] + feature_to_column.take(nodes.feature.take(parents))
            ] += (child_values - parent_values)
    return pa.array(prediction_sums / len(nodes.roots)), pa.ListArray.from_arrays(
        offsets, contrib_sums / len(nodes.roots)
    )
