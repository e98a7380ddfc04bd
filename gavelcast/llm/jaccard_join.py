"""An exact Jaccard self-join of word shingles, with token-combination prefixes (after Wang et al., 2016).

Shingles are sorted by ascending frequency. A classic prefix filter indexes the first few of each set
individually, which has poor selectivity when even those are frequent. Here frequent shingles are indexed in pairs
and very frequent ones in triples, and the prefix is extended until similar sets are guaranteed to share a signature.
Candidates are then verified against their full sets. Shingles and sets are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnull,
    min_by,
    struct,
    when,
    xxhash64,
)

from gavelcast.llm.components import connected_components
from gavelcast.llm.decisions import join_decisions
from gavelcast.llm.private_shingles import (
    count_sampled_shingles,
    may_have_match,
    count_shared_sampled_shingles,
)
from gavelcast.llm.rows import KEY_TYPE, pack_rows, keyed_texts, unpack_rows
from gavelcast.llm.tasks import map_chunks, map_rows
from gavelcast.llm.verification import (
    all_links,
    candidate_groups,
    exact_threshold,
    spanning_links,
)
from gavelcast.llm.words import mix64, set_fingerprints, shingle_sets
from gavelcast.operators.joins import join_null_safe
from gavelcast.sources.workspace import ScratchSpace, materialize


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity threshold and shingle indexing settings for the Jaccard join.

    ``class_limits`` buckets shingles by the number of sets that contain them: up to the first limit they are
    indexed individually, up to the second in pairs, and so on. It affects performance only, not the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    class_limits: tuple[int, ...] = (8, 256)

    @property
    def threshold(self) -> Fraction:
        return exact_threshold(self.similarity)


def jaccard_components(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``. Words are compared
    after ASCII lowercasing. Null texts and texts without words match nothing. Rows with a duplicate or null id are
    treated as separate documents, and ``component_id`` is null only if every id in the component is null.
    Texts are never truncated, and empty input yields empty output.
    """
    return _compute_components(docs, join).select(
        "key.doc_id", "n_shingles", "component_id", "component_size"
    )


def jaccard_links(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between similar, distinct shingle sets and the mapping from documents to sets.

    Links are ``(doc_id, partner_id, similarity)`` with the smaller id first. Each set is represented by its
    smallest document id, which the membership table ``(doc_id, representative_id)`` gives for every input row.
    A group of n distinct near-duplicates has O(n^2) links; :func:`jaccard_components` avoids enumerating them.
    """
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        profiles, sets, groups = _generate_candidates(docs, join, scratch)
        representatives = (
            profiles.where("id IS NOT NULL")
            .groupBy("id")
            .agg(F.min("key.doc_id").alias("name"))
        )
        representatives = scratch.lookup(representatives, "representatives")
        links = (
            all_links(groups, sets, join.threshold, scratch)
            .join(representatives, "id")
            .join(representatives.toDF("partner", "other"), "partner")
            .selectExpr(
                "least(name, other) AS doc_id",
                "greatest(name, other) AS partner_id",
                "similarity",
            )
        )
        representative_id = coalesce("name", "key.doc_id").alias("representative_id")
        membership = profiles.join(representatives, "id", "left").select(
            "key.doc_id", representative_id
        )
        return materialize(links, "links"), materialize(membership, "membership")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows without words never count as duplicates and are all kept.
    """
    clustered = _compute_components(docs, join).where("component_size > 1")
    decisions = clustered.groupBy("key").agg(
        first("is_first").alias("is_first"), count("*").alias("n_rows")
    )
    duplicates = materialize(
        decisions.where("NOT is_first OR n_rows > 1"), "duplicates"
    )
    unique_rows = (
        join_decisions(pack_rows(docs), duplicates, keep_others=True)
        .where("n_rows IS NULL")
        .select("key", "row")
    )
    repeated_rows = join_decisions(
        pack_rows(docs), materialize(duplicates.where("is_first"), "repeated")
    )
    deduplicated = repeated_rows.groupBy("key").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return unpack_rows(unique_rows.unionByName(deduplicated))


def prefix_signatures(
    size: int, shingles: np.ndarray, frequencies: np.ndarray, join: JaccardJoinConfig
) -> np.ndarray:
    """Return a set's prefix signatures. Any two sets that meet the similarity threshold share at least one.

    ``shingles`` holds only those that also occur in other sets; the rest of the set's ``size`` shingles sort first
    in the prefix and match nothing. A pair collides at the level of its smaller set, a power-of-two size class. The
    level determines how many buckets each frequency class is hashed into. Shingles are only combined within a
    bucket, so the number of signatures grows linearly with set size.
    """
    threshold = join.threshold
    min_overlap = ceil(threshold * size)
    prefix_length = len(shingles) - min_overlap + 1
    order = np.lexsort((shingles, frequencies))
    shingles = shingles[order]
    arity = np.searchsorted(join.class_limits, frequencies[order]) + 1

    signatures = [np.empty(0, np.int64)]
    for level in (
        range(min_overlap.bit_length() - 1, size.bit_length())
        if prefix_length > 0
        else ()
    ):
        # Each bucket of k-combinations needs k - 1 extra shingles, which the level's smallest set must cover.
        max_buckets = (ceil(threshold * 2**level) - 1) // comb(
            len(join.class_limits) + 1, 2
        )
        n_buckets = min(ceil((1 - threshold) * 2**level), max_buckets)
        combine = n_buckets and arity[prefix_length - 1] > 1
        hashes = (
            _prefix_combinations(shingles, arity, n_buckets, prefix_length)
            if combine
            else mix64(shingles[:prefix_length])
        )
        signatures.append(hashes + level)
    return np.concatenate(signatures)


def _prefix_combinations(
    shingles: np.ndarray, arity: np.ndarray, n_buckets: int, min_missing: int
) -> np.ndarray:
    """Hash all per-bucket combinations of the shortest prefix that matches unless ``min_missing`` shingles are absent.

    To share no k-combination from a bucket of n shingles, another set must be missing n - k + 1 of them.
    """
    buckets = arity * n_buckets + shingles % n_buckets
    order = buckets.argsort(kind="stable")
    rank_in_bucket = np.empty(len(buckets), np.int64)
    rank_in_bucket[order] = np.arange(1, len(buckets) + 1) - buckets[
        order
    ].searchsorted(buckets[order])
    prefix_end = np.cumsum(rank_in_bucket >= arity).searchsorted(min_missing)

    prefix = order[order <= prefix_end]
    _, starts, sizes = np.unique(buckets[prefix], return_index=True, return_counts=True)
    hashes = mix64(shingles[prefix])
    bucket_arity = arity[prefix[starts]]
    return np.concatenate(
        [
            hashes[
                starts[(sizes == size) & (bucket_arity == k), None, None]
                + _combination_indices(size, k)
            ]
            .sum(axis=2)
            .ravel()
            for size, k in set(zip(sizes.tolist(), bucket_arity.tolist()))
            if size >= k
        ]
    )


@lru_cache(maxsize=256)
def _combination_indices(size: int, fold: int) -> np.ndarray:
    return np.array(list(combinations(range(size), fold)))


def _generate_candidates(
    docs: DataFrame, join: JaccardJoinConfig, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row profiles, the distinct sets that may have a match, and their candidate groups."""
    texts = keyed_texts(docs)
    profiles = scratch.table(_build_profiles(texts, join), "profiles")
    representative_keys = (
        profiles.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    unique_texts = join_decisions(
        texts, scratch.table(representative_keys, "samples")
    ).dropDuplicates(["key"])
    sets = scratch.table(
        map_chunks(
            unique_texts,
            partial(_shingle_chunk, join),
            "id long, size long, shingles array<long>",
        ),
        "sets",
    )

    postings = sets.select("id", "size", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    shared_shingles = (
        join_null_safe(postings, frequencies, ["shingle"], "inner")
        .repartition("id")
        .groupBy("id", "size")
        .agg(collect_list(struct("shingle", "count")).alias("shared"))
        .select("id", "size", "shared.shingle", "shared.count")
    )
    schema = "id long, size long, shingles array<long>, signatures array<long>"
    set_signatures = scratch.table(
        map_rows(shared_shingles, partial(_generate_signatures, join), schema), "signed"
    )
    return (
        profiles,
        set_signatures,
        scratch.table(candidate_groups(set_signatures), "groups"),
    )


def _compute_components(docs: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        profiles, sets, groups = _generate_candidates(docs, join, scratch)
        components = connected_components(
            spanning_links(groups, sets, join.threshold, scratch), scratch
        )
        indexed = profiles.where("id IS NOT NULL").join(components, "id", "left")
        indexed = indexed.select(
            "key", "size", coalesce("component", "id").alias("component")
        )
        first_key = min_by("key", struct(isnull("key.doc_id"), "key"))
        representatives = indexed.groupBy("component").agg(
            first_key.alias("first"), count("*").alias("component_size")
        )
        singletons = profiles.where("id IS NULL").selectExpr(
            "key", "size", "key AS first", "1L AS component_size"
        )
        assignments = (
            join_null_safe(indexed, representatives, ["component"])
            .drop("component")
            .unionByName(singletons)
        )
        columns = (
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "component_size",
            "key = first AS is_first",
        )
        return materialize(assignments.selectExpr("key", *columns), "components")


def _build_profiles(texts: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and set ``id``, which is null if the row cannot have a match."""
    set_stats = map_chunks(
        texts,
        partial(_profile_chunk, join),
        f"key {KEY_TYPE}, size long, n_witnesses long, id long",
    )
    shared_counts = count_shared_sampled_shingles(
        texts.select("key.doc_id", "text"), join.shingle_words, join.threshold
    )
    profiles = join_null_safe(
        set_stats.select("*", "key.doc_id"), shared_counts, ["doc_id"]
    ).fillna(0, "n_shared")
    # Shared shingles are not counted for null ids, so assume that all shingles of those rows may be shared.
    n_private = when(isnull("doc_id"), 0).otherwise(
        col("n_witnesses") - col("n_shared")
    )
    is_candidate = may_have_match(col("size"), n_private, join.threshold)
    return profiles.select("key", "size", when(is_candidate, col("id")).alias("id"))


def _profile_chunk(join: JaccardJoinConfig, chunk: pa.RecordBatch) -> list:
    sets = shingle_sets(chunk["text"], join.shingle_words)
    return [
        chunk["key"],
        sets.sizes,
        count_sampled_shingles(sets, join.threshold),
        set_fingerprints(sets),
    ]


def _shingle_chunk(join: JaccardJoinConfig, chunk: pa.RecordBatch) -> list:
    sets = shingle_sets(chunk["text"], join.shingle_words)
    return [set_fingerprints(sets), sets.sizes, sets.to_arrow()]


def _generate_signatures(
    join: JaccardJoinConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for set_id, size, shingles, frequencies in rows:
        if len(signatures := prefix_signatures(size, shingles, frequencies, join)):
            yield set_id, size, np.sort(shingles), signatures
