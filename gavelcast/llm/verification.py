"""Verify the Jaccard similarity of sets with colliding signatures, without materialising candidate pairs.

All sets that share a signature form a bucket. Buckets with the same minimum id are merged into one *group*,
so that a set is shuffled once per group rather than once per signature. Each group is compared in tiles of
bounded size using matrix multiplication, and tasks emit only the verified links.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from gavelcast.llm.tasks import map_rows
from gavelcast.operators.joins import join_null_safe
from gavelcast.sources.workspace import ScratchSpace

# A group is split into partitions of about this many sets or shingles, whichever limit is reached first.
PART_SETS = 1024
PART_SHINGLES = 256 * 1024

# About this many members of a split group are replicated to all its partitions to connect them.
SEEDS = 8

# Number of membership matrix columns multiplied per batch.
SLAB = 2048


def exact_threshold(similarity: float) -> Fraction:
    """Convert the similarity to an exact fraction, so that sets exactly at the threshold are linked."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(1_000_000)


def candidate_groups(signatures_df: DataFrame) -> DataFrame:
    """Map persisted ``(id, size, signatures)`` rows to ``(group, id, size)`` so that colliding sets share a group."""
    postings = signatures_df.select(
        "id", "size", explode("signatures").alias("signature")
    )
    buckets = postings.groupBy("signature").agg(
        F.min("id").alias("group"), F.max("id").alias("last")
    )
    collisions = buckets.where("group < last").drop("last")
    return (
        join_null_safe(postings, collisions, ["signature"], "inner")
        .select("group", "id", "size")
        .distinct()
    )


def spanning_links(
    groups: DataFrame, sets: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(id, partner)`` links with the same connected components as all similar pairs within ``groups``.

    ``sets`` has one row per ``id`` with its ``shingles``, which may omit those unique to that set. Each partition
    of a group is first compared internally and against the seeds. Members connected to the highest-degree seed need
    no comparison with each other, so a group of near-duplicates takes linear time. The remaining unmatched members
    (flagged ``stray``) are then compared against the whole group.
    """
    split_groups = scratch.lookup(
        _count_group_partitions(groups).where("parts > 1"), "cut-groups"
    )
    is_seed = (col("id") == col("group")) | (
        pmod(xxhash64("id", "group"), col("members")) < SEEDS
    )
    partition_ids = when(col("seed"), _all_partition_ids("parts")).otherwise(
        array(_partition_id("parts"))
    )
    members = (
        groups.join(sets.select("id", "shingles"), "id")
        .join(split_groups, "group", "left")
        .withColumns(
            {
                "seed": col("parts").isNotNull() & is_seed,
                "parts": coalesce("parts", lit(1)),
            }
        )
        .select(
            "group",
            explode(partition_ids).alias("part"),
            "id",
            "seed",
            "size",
            "shingles",
        )
    )
    tiles = members.repartition("group", "part").sortWithinPartitions(
        "group", "part", "id"
    )
    schema = "group long, id long, size long, partner long, stray boolean"
    first_pass = scratch.table(
        map_rows(tiles, partial(_link_within_partitions, threshold), schema), "settled"
    )
    links = first_pass.select("id", "partner")
    unmatched = first_pass.where("stray").select("group", "id", "size")
    if unmatched.isEmpty():
        return links
    tiles = _build_tiles(unmatched.distinct(), groups, sets, scratch)
    return links.union(
        map_rows(
            tiles, partial(_emit_spanning_links, threshold), "id long, partner long"
        )
    )


def all_links(
    groups: DataFrame, sets: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return all distinct similar pairs within ``groups`` as ``(id, partner, similarity)``."""
    tiles = _build_tiles(groups, groups, sets, scratch)
    return map_rows(
        tiles,
        partial(_emit_all_links, threshold),
        "id long, partner long, similarity double",
    ).distinct()


def _count_group_partitions(members: DataFrame) -> DataFrame:
    required_partitions = ceil(
        greatest(count("*") / PART_SETS, F.sum("size") / PART_SHINGLES)
    )
    n_partitions = least(required_partitions, ceil(count("*") / SEEDS))
    return members.groupBy("group").agg(
        count("*").alias("members"), n_partitions.alias("parts")
    )


def _partition_id(parts: str) -> Column:
    return pmod(xxhash64("id"), col(parts))


def _all_partition_ids(parts: str) -> Column:
    return sequence(lit(0), col(parts) - 1)


def _build_tiles(
    probes: DataFrame, groups: DataFrame, sets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Replicate rows into one tile per (probe partition, member partition) pair of each group."""
    grid = (
        _count_group_partitions(probes)
        .select("group", col("parts").alias("probe_parts"))
        .join(_count_group_partitions(groups), "group")
    )
    tagged_rows = probes.withColumn("probe", lit(True)).unionByName(
        groups.withColumn("probe", lit(False))
    )
    probe_tile_ids = transform(
        _all_partition_ids("parts"),
        lambda part: _partition_id("probe_parts") * col("parts") + part,
    )
    member_tile_ids = transform(
        _all_partition_ids("probe_parts"),
        lambda part: part * col("parts") + _partition_id("parts"),
    )
    return (
        tagged_rows.join(scratch.lookup(grid, "grid"), "group")
        .join(sets.select("id", "shingles"), "id")
        .withColumn(
            "tile",
            explode(when(col("probe"), probe_tile_ids).otherwise(member_tile_ids)),
        )
        .select("group", "tile", "id", "probe", "size", "shingles")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "id")
    )


class _Tile(NamedTuple):
    """The rows of one tile; ``marked`` holds the indices of its seeds or probes."""

    group: int
    ids: np.ndarray
    marked: np.ndarray
    sizes: np.ndarray
    sets: Sequence[np.ndarray]


def _iter_tiles(rows: Iterator[tuple]) -> Iterator[_Tile]:
    for (group, _), tile_rows in groupby(rows, itemgetter(0, 1)):
        _, _, ids, is_marked, sizes, sets = zip(*tile_rows)
        yield _Tile(
            group, np.array(ids), np.flatnonzero(is_marked), np.array(sizes), sets
        )


def _link_within_partitions(
    threshold: Fraction, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for tile in _iter_tiles(rows):
        group, ids, seeds, sizes, _ = tile
        adjacency = _meets_threshold(
            threshold, *_intersection_and_union_sizes(tile, np.arange(len(ids)))
        )
        roots = _find_component_roots(len(ids), *adjacency.nonzero())
        is_unmatched = np.zeros(len(ids), bool)
        if len(seeds):
            best_seed = seeds[adjacency[np.ix_(seeds, seeds)].sum(axis=1).argmax()]
            is_unmatched = roots != roots[best_seed]
        for row in np.flatnonzero(is_unmatched | (ids[roots] != ids)):
            yield group, int(ids[row]), int(sizes[row]), int(ids[roots[row]]), bool(
                is_unmatched[row]
            )


def _emit_spanning_links(threshold: Fraction, rows: Iterator[tuple]) -> Iterator[tuple]:
    for tile in _iter_tiles(rows):
        ids, probes = tile.ids, tile.marked
        probe_idx, member_idx = _meets_threshold(
            threshold, *_intersection_and_union_sizes(tile, probes)
        ).nonzero()
        root_ids = ids[_find_component_roots(len(ids), probes[probe_idx], member_idx)]
        yield from zip(
            ids[root_ids != ids].tolist(), root_ids[root_ids != ids].tolist()
        )


def _emit_all_links(threshold: Fraction, rows: Iterator[tuple]) -> Iterator[tuple]:
    for tile in _iter_tiles(rows):
        ids, probes = tile.ids, tile.marked
        intersection, union = _intersection_and_union_sizes(tile, probes)
        adjacency = _meets_threshold(threshold, intersection, union) & (
            ids[probes, None] < ids
        )
        adjacency[:, probes] = False
        probe_idx, member_idx = adjacency.nonzero()
        yield from zip(
            ids[probes[probe_idx]].tolist(),
            ids[member_idx].tolist(),
            (intersection[adjacency] / union[adjacency]).tolist(),
        )


def _intersection_and_union_sizes(
    tile: _Tile, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the intersection and union sizes of every (probe, set) pair."""
    sets = tile.sets
    sizes = tile.sizes
    shingles = np.concatenate(tile.sets)
    order = shingles.argsort()
    shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    # Only shingles that occur in two or more sets get a matrix column.
    equals_previous = np.concatenate(([False], shingles[1:] == shingles[:-1], [False]))
    is_shared = equals_previous[1:] | equals_previous[:-1]
    set_idx = set_idx[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersection = np.zeros((len(probes), len(sets)), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for offset in range(0, n_columns, SLAB):
        start, end = columns.searchsorted([offset, offset + SLAB])
        membership = np.zeros((len(sets), min(SLAB, n_columns - offset)), np.float32)
        membership[set_idx[start:end], columns[start:end] - offset] = 1
        intersection += (membership[probes] @ membership.T).astype(np.int64)
    intersection[np.arange(len(probes)), probes] = sizes[probes]
    return intersection, sizes[probes, None] + sizes - intersection


def _meets_threshold(
    threshold: Fraction, intersection: np.ndarray, union: np.ndarray
) -> np.ndarray:
    return intersection * threshold.denominator >= union * threshold.numerator


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component within a tile."""
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
