"""Bin feature vectors into a compact representation for tree training.

A tree only compares values with thresholds, so one byte per feature is enough. Most features are indicators
of rare categories; these *flags* are stored sparsely, so additional categories need no extra storage.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from gavelcast.ml.encoding import FEATURES, features_as_struct

WEIGHT = "weight"

# Spark ML's defaults for the number of bins per feature and the sample size used to compute thresholds.
MAX_BINS = 32
THRESHOLD_EXAMPLES = 10_000

# A feature with two bins is stored as a flag if it is non-zero in at most this fraction of the examples.
FLAG_SHARE = 1 / 16

# Sentinel bin value in the placeholder column shared by all flags.
SEE_FLAGS = 255

# Number of examples processed per chunk, small enough to fit in the CPU cache.
CHUNK_ROWS = 32_768

# Maximum number of bitsets cached per chunk (8 MB in total). Any others are recomputed on each call.
KEPT_ANSWERS = 2048


def example_key() -> Column:
    """Hash a labelled vector so that duplicates share a key. All random sampling of examples uses this key."""
    return xxhash64("loteid", FEATURES, "label")


@dataclass(frozen=True)
class Bins:
    """Each feature's ascending ``thresholds`` and its column index in the bin matrix (0 for all flags)."""

    thresholds: list[np.ndarray]
    columns: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> Bins:
        """Compute quantile thresholds from a sample of up to :data:`THRESHOLD_EXAMPLES` weighted examples.

        A feature that is zero throughout the sample is treated as an indicator, so trees can split on any category.
        """
        sample_df = examples.orderBy(example_key()).limit(THRESHOLD_EXAMPLES)
        sample = sample_df.select(features_as_struct(sample_df), WEIGHT).toArrow()
        vectors = sample[FEATURES].combine_chunks()
        weights = sample[WEIGHT].to_numpy()
        rows, features, values = nonzero_entries(vectors)
        nnz = np.bincount(
            features, minlength=vectors[0]["size"].as_py() or len(vectors[0]["values"])
        )
        indices_by_feature = np.split(np.argsort(features), nnz.cumsum()[:-1])
        total_weight = weights.sum()
        thresholds = [
            _quantile_thresholds(values[idx], weights[rows[idx]], total_weight)
            for idx in indices_by_feature
        ]
        is_flag = (nnz <= FLAG_SHARE * len(sample)) & [
            len(splits) == 1 and splits[0] >= 0 for splits in thresholds
        ]
        return cls(thresholds, np.where(is_flag, 0, np.cumsum(~is_flag)))

    @property
    def counts(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(splits) + 1 for splits in self.thresholds])

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Replace each labelled vector with a struct of the example's ``key``, ``bins`` and active ``flags``."""
        input_df = vectors.select(
            "loteid", "label", example_key().alias("key"), features_as_struct(vectors)
        )
        features_ddl = f"{FEATURES} struct<key bigint, bins binary, flags array<int>>"
        return input_df.mapInArrow(
            self._bin,
            f"loteid {dict(input_df.dtypes)['loteid']}, label double, {features_ddl}",
        )

    def blocks(self, binned_df: DataFrame) -> RDD:
        """Pack each partition of weighted, binned examples into one ``(partition index, chunks)`` record."""
        n_features = len(self.columns)

        def serialise_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches = list(batches)
            rows = pa.concat_batches(batches) if batches else []
            for start in range(0, len(rows), CHUNK_ROWS):
                yield pa.record_batch(
                    [
                        [
                            pickle.dumps(
                                BinnedChunk.of(
                                    rows.slice(start, CHUNK_ROWS), n_features
                                )
                            )
                        ]
                    ],
                    ["chunk"],
                )

        chunks_rdd = (
            binned_df.select(f"{FEATURES}.*", "label", WEIGHT)
            .mapInArrow(serialise_chunks, "chunk binary")
            .rdd
        )
        return chunks_rdd.mapPartitionsWithIndex(
            lambda idx, rows: [(idx, [pickle.loads(row.chunk) for row in rows])]
        )

    def _bin(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flag_thresholds = np.array(
            [
                np.inf if column else splits[0]
                for splits, column in zip(self.thresholds, self.columns)
            ]
        )
        for batch in batches:
            rows, features, values = nonzero_entries(batch[FEATURES])
            dense_values = np.zeros((self.columns.max() + 1, len(batch)))
            dense_values[self.columns[features], rows] = values
            bins = np.full(dense_values.T.shape, SEE_FLAGS, np.uint8)
            for column, feature in enumerate(np.flatnonzero(self.columns), start=1):
                bins[:, column] = self.thresholds[feature].searchsorted(
                    dense_values[column]
                )
            is_set = values > flag_thresholds[features]
            offsets = rows[is_set].searchsorted(np.arange(len(batch) + 1))
            flags = pa.ListArray.from_arrays(
                offsets.astype(np.int32), features[is_set].astype(np.int32)
            )
            packed_bins = pa.Array.from_buffers(
                pa.binary(bins.shape[1]), len(batch), [None, pa.py_buffer(bins)]
            )
            fields = {
                "key": batch["key"],
                "bins": packed_bins.cast(pa.binary()),
                "flags": flags,
            }
            columns = (
                batch["loteid"],
                batch["label"].cast(pa.float64()),
                pa.record_batch(fields).to_struct_array(),
            )
            yield pa.record_batch(list(columns), ["loteid", "label", FEATURES])


@dataclass(frozen=True)
class BinnedChunk:
    """Binned examples as arrays, with ``bins`` in columnar layout because a node reads only a few columns.

    ``flags`` holds ``row * n_features + feature`` for each active flag, in ascending order.
    """

    keys: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    bins: np.ndarray
    flags: np.ndarray
    n_features: int

    @classmethod
    def of(cls, batch: pa.RecordBatch, n_features: int) -> BinnedChunk:
        keys, labels, weights = (
            batch[name].to_numpy() for name in ("key", "label", WEIGHT)
        )
        bins = (
            np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8)
            .reshape(len(batch), -1)
            .T.copy()
        )
        rows = np.repeat(
            np.arange(len(batch)), batch["flags"].value_lengths().to_numpy()
        )
        flags = rows * n_features + batch["flags"].flatten().to_numpy()
        return cls(keys.view(np.uint64), labels, weights, bins, flags, n_features)

    def flags_covering(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row and feature indices of the active flags, filtered to ``features`` unless that saves little."""
        rows, flags, counts, end_offsets = self._by_feature
        lengths = counts.take(features)
        if 2 * lengths.sum() >= len(rows):
            return rows, flags
        indices = np.arange(lengths.sum()) + np.repeat(
            end_offsets.take(features) - lengths.cumsum(), lengths
        )
        return pick(rows, indices), features.repeat(lengths)

    def rows_above(self, feature: int, column: int, split_bin: int) -> bytes:
        """Return a bitset, padded to 64-bit words, of the rows whose bin for the feature exceeds ``split_bin``.

        Feature -1 sets no bits. Results are cached because trees often use the same splits near their roots.
        """
        if (bitset := self._answers.get((feature, split_bin))) is None:
            is_above = np.zeros(len(self.keys) + -len(self.keys) % 64, bool)
            if column:
                np.greater(self.bins[column], split_bin, out=is_above[: len(self.keys)])
            elif feature >= 0:
                rows, _, counts, end_offsets = self._by_feature
                is_above[
                    rows[end_offsets[feature] - counts[feature] : end_offsets[feature]]
                ] = True
            bitset = np.packbits(is_above).tobytes()
            if len(self._answers) < KEPT_ANSWERS:
                self._answers[feature, split_bin] = bitset
        return bitset

    @cached_property
    def _answers(self) -> dict[tuple[int, int], bytes]:
        return {}

    @cached_property
    def _by_feature(self) -> tuple[np.ndarray, ...]:
        """Row and feature indices of the active flags, sorted by feature, with per-feature counts and end offsets."""
        rows, features = np.divmod(self.flags, self.n_features)
        order = np.argsort(
            features.astype(np.min_scalar_type(self.n_features)), kind="stable"
        )
        counts = np.bincount(features, minlength=self.n_features)
        return rows[order], features[order], counts, counts.cumsum()


def pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range, avoiding the slower bounds check."""
    return values.take(indices, mode="wrap")


def nonzero_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, feature and value of each non-zero entry of sparse or dense vectors, ordered by row and feature."""
    lengths = vectors.field("values").value_lengths().to_numpy()
    values = vectors.field("values").flatten().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    features = np.arange(len(values)) - np.repeat(lengths.cumsum() - lengths, lengths)
    features[np.repeat(vectors.field("type").to_numpy() == 0, lengths)] = (
        vectors.field("indices").flatten().to_numpy()
    )
    is_nonzero = values != 0
    return rows[is_nonzero], features[is_nonzero], values[is_nonzero]


def _quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, total: float
) -> np.ndarray:
    """Return midpoints that split a feature into bins of about equal weight; the rest of ``total`` counts as zeros."""
    if not len(values):
        return np.array([0.5])
    unique_values, inverse = np.unique(np.append(values, 0.0), return_inverse=True)
    value_weights = np.bincount(inverse, np.append(weights, total - weights.sum()))
    unique_values = unique_values[value_weights > 0]
    cum_weights = value_weights[value_weights > 0].cumsum()
    midpoints = unique_values[:-1] / 2 + unique_values[1:] / 2
    if len(unique_values) <= MAX_BINS:
        return midpoints
    thresholds = []
    for midpoint, mid_cum_weight in zip(
        midpoints.tolist(), ((cum_weights[:-1] + cum_weights[1:]) / 2).tolist()
    ):
        if mid_cum_weight > (len(thresholds) + 1) * total / MAX_BINS:
            thresholds.append(midpoint)
    return np.array(thresholds)
