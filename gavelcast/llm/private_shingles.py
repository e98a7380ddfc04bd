"""Prune documents that cannot have a match, using private shingles (those found in no other document).

Private shingles sort first in any frequency ordering. If they fill a document's prefix, as they do for most
documents, it has nothing to index. Any subset of private shingles gives a valid bound, so only a fixed fraction
of the hash space is sampled. Documents that cannot be pruned are joined as usual.
"""

from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from gavelcast.llm.ragged import RaggedArray
from gavelcast.llm.tasks import map_chunks
from gavelcast.llm.words import shingle_sets

# Sample about this many times as many shingles as are needed to prune a document.
SAMPLE_MARGIN = Fraction(9, 4)

# A bucket holds as many sampled shingles as there are words in this much text: about a million, at most four million.
BUCKET_BYTES = 8 * 1024 * 1024

# Sentinel hash for a sampled shingle that is already known to be shared.
KNOWN_SHARED = 0


def count_shared_sampled_shingles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, n_shared)``, an upper bound on each document's sampled shingles that occur in other rows.

    Sampled shingles are shuffled as packed arrays of 32-bit hashes, one array per bucket and chunk of text. Hash
    collisions and duplicate or null ids can only increase a count, which may prevent pruning but never loses a match.
    """
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        n_partitions, ceil(n_bytes * _sample_rate(threshold) / BUCKET_BYTES)
    )
    assign_buckets = partial(_bucket_sampled_shingles, width, threshold, n_buckets)
    bucketed = map_chunks(
        docs.select("doc_id", "text"),
        assign_buckets,
        "bucket long, hashes array<int>, owners array<long>",
    )
    shared_occurrences = bucketed.groupBy("bucket").applyInArrow(
        _find_docs_with_shared_shingles, "doc_id long"
    )
    return shared_occurrences.groupBy("doc_id").agg(count("*").alias("n_shared"))


def count_sampled_shingles(sets: RaggedArray, threshold: Fraction) -> np.ndarray:
    return sets.sums(_is_sampled(sets.values, threshold))


def may_have_match(size: Column, n_private: Column, threshold: Fraction) -> Column:
    """Return false for empty sets and for sets that cannot reach the threshold without their private shingles."""
    return (size > 0) & (
        (size - n_private) * threshold.denominator >= size * threshold.numerator
    )


def _sample_rate(threshold: Fraction) -> Fraction:
    return min(max(SAMPLE_MARGIN * (1 - threshold), Fraction(1, 8)), Fraction(1))


def _is_sampled(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (shingles & 0x3F) < ceil(0x40 * _sample_rate(threshold))


def _bucket_sampled_shingles(
    width: int, threshold: Fraction, n_buckets: int, chunk: pa.RecordBatch
) -> list:
    sets = shingle_sets(chunk["text"], width)
    sampled = sets.where(_is_sampled(sets.values, threshold))
    doc_ids = sampled.spread(chunk["doc_id"].fill_null(0).to_numpy())
    hashes = (sampled.values >> 6).astype(np.int32)
    buckets = (sampled.values >> 38) % n_buckets

    # Two occurrences per chunk are enough to detect a shared shingle. Salt the rest across buckets to avoid skew.
    order = sampled.values.argsort()
    excess_indices = order[2:][sampled.values[order[2:]] == sampled.values[order[:-2]]]
    hashes[excess_indices], buckets[excess_indices] = (
        KNOWN_SHARED,
        (doc_ids[excess_indices] + excess_indices // 64) % n_buckets,
    )

    order = buckets.argsort(kind="stable")
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    return [
        bucket_ids,
        RaggedArray.of_sizes(hashes[order], sizes).to_arrow(),
        RaggedArray.of_sizes(doc_ids[order], sizes).to_arrow(),
    ]


def _find_docs_with_shared_shingles(bucket: pa.Table) -> pa.Table:
    hashes, doc_ids = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("hashes", "owners")
    )
    order = hashes.argsort()
    hashes = hashes[order]
    equals_previous = np.concatenate(([False], hashes[1:] == hashes[:-1], [False]))
    is_shared = equals_previous[1:] | equals_previous[:-1] | (hashes == KNOWN_SHARED)
    return pa.table({"doc_id": np.sort(doc_ids[order[is_shared]])})
