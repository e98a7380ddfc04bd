"""Train regression trees on the full dataset, with one Spark job per level (Panda et al., PLANET, VLDB 2009).

Each task processes one block of examples for a subset of the trees, building a histogram for every frontier node
and sampled feature. Histograms are shuffled by tree and merged, and only the best splits are collected to the
driver. All sampling is seeded by the example or node, so the forest does not depend on how the data is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise, product, starmap
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast

from gavelcast.ml.binning import MAX_BINS, SEE_FLAGS, BinnedChunk, pick

# Maximum number of cells per histogram. Levels that exceed it are split into multiple node ranges.
HISTOGRAM_CELLS = 2**21

# Node ranges are batched to about this many cells, so each chunk is read from memory only once per batch.
CELLS_AT_ONCE = 2**19

# Target number of node ranges per task, to amortize the cost of deserializing a whole block.
PARTS_PER_TASK = 50

# Number of levels traversed using bitsets. Deeper levels have so many nodes that a per-row lookup is cheaper.
BIT_LEVELS = 8

# Lookup table from 16 random bits to a bootstrap sample count: the quantiles of a Poisson(1) distribution.
_TIMES_DRAWN = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class Tree:
    """A decision tree stored in level order; ``levels`` holds each level's start offset and the final end offset.

    An example goes to ``left`` if its bin for ``feature`` is at most ``cut``, and to ``left + 1`` otherwise.
    A leaf points to itself.
    """

    number: int
    feature: np.ndarray = field(default_factory=lambda: np.array([-1]))
    cut: np.ndarray = field(default_factory=lambda: np.array([SEE_FLAGS], np.uint8))
    left: np.ndarray = field(default_factory=lambda: np.array([0]))
    levels: tuple[int, ...] = (0, 1)

    def split(self, nodes: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> Tree:
        """Return a new tree with one more level, created by splitting the given nodes."""
        children = len(self.left) + np.arange(2 * len(nodes))
        feature = np.append(self.feature, np.full(len(children), -1))
        cut = np.append(self.cut, np.full(len(children), SEE_FLAGS, np.uint8))
        left = np.append(self.left, children)
        feature[nodes], cut[nodes], left[nodes] = features, cuts, children[::2]
        return Tree(self.number, feature, cut, left, (*self.levels, len(left)))

    def router(
        self, columns: np.ndarray
    ) -> Callable[[BinnedChunk, np.ndarray], np.ndarray]:
        """Return a function that maps selected rows of a chunk to their leaf nodes.

        Below the first :data:`BIT_LEVELS` levels, a split on a flag first sends every row left, then reassigns
        the few rows with the flag set to the right child.
        """
        is_flag_split = (self.feature >= 0) & (columns[self.feature] == 0)
        node_columns = np.where(self.feature < 0, 0, columns[self.feature])
        flags_by_level = [
            np.unique(self.feature[first:end][is_flag_split[first:end]])
            for first, end in pairwise(self.levels[:-1])
        ]
        # Adding a bin above the cut overflows the low byte and increments the node index.
        transitions = self.left * 256 + np.where(is_flag_split, 0, 255 - self.cut)
        splits_by_level, path_nodes = [], np.array([0])
        for _ in flags_by_level[:BIT_LEVELS]:
            splits_by_level.append(
                list(
                    zip(
                        *(
                            arr[path_nodes].tolist()
                            for arr in (self.feature, node_columns, self.cut)
                        )
                    )
                )
            )
            path_nodes = np.append(
                self.left[path_nodes],
                self.left[path_nodes] + (self.feature[path_nodes] >= 0),
            )

        def find_leaves(chunk: BinnedChunk, rows: np.ndarray) -> np.ndarray:
            nodes = pick(
                path_nodes, pick(_compute_path_bits(chunk, splits_by_level), rows)
            )
            if len(flags_by_level) <= BIT_LEVELS:
                return nodes
            offsets = node_columns * len(chunk.keys)
            row_positions = np.full(len(chunk.keys), -1)
            row_positions[rows] = np.arange(len(rows))
            for level_flags in flags_by_level[BIT_LEVELS:]:
                parents = nodes
                nodes = (
                    pick(transitions, nodes)
                    + pick(chunk.bins, pick(offsets, nodes) + rows)
                ) >> 8
                if len(level_flags) and len(rows):
                    flagged_rows, features = chunk.flags_covering(level_flags)
                    idx = pick(row_positions, flagged_rows)
                    nodes[
                        idx[
                            (
                                pick(self.feature, parents.take(idx, mode="clip"))
                                == features
                            )
                            & (idx >= 0)
                        ]
                    ] += 1
            return nodes

        return find_leaves


class NodeRange(NamedTuple):
    """A range of tree nodes from ``first`` (inclusive) to ``end`` (exclusive)."""

    tree: Tree
    first: int
    end: int


class Aggregator(NamedTuple):
    """An incremental aggregation of size ``cells``: ``add`` accumulates a chunk and ``totals`` returns the result."""

    cells: int
    add: Callable[[BinnedChunk], None]
    totals: Callable[[], np.ndarray]


@dataclass(frozen=True)
class TreeGrowthParams:
    """Hyperparameters and target parallelism for tree training."""

    columns: np.ndarray
    n_bins: np.ndarray
    max_depth: int
    min_leaf: int
    features_per_node: int
    bootstrap: bool
    seed: int
    tasks: int

    def grow(
        self, blocks: RDD, tree_ids: Sequence[int]
    ) -> list[tuple[Tree, np.ndarray]]:
        """Train the trees with the given IDs and return each with a ``(4, n_nodes)`` array of node statistics.

        The statistics are the sample count, total weight, and weighted sums of labels and squared labels.
        """
        trees = {tree_id: Tree(tree_id) for tree_id in tree_ids}
        active_ids = list(trees)
        for _ in range(self.max_depth):
            parts = [
                part
                for tree_id in active_ids
                for part in self._open_parts(trees[tree_id])
            ]
            splits_by_tree = {}
            for part, best_splits in zip(
                parts,
                self._over_blocks(blocks, parts, self._histogram, self._best_splits),
            ):
                if best_splits.size:
                    splits_by_tree.setdefault(part.tree.number, []).append(best_splits)
            trees |= {
                tree_id: trees[tree_id].split(*np.hstack(splits))
                for tree_id, splits in splits_by_tree.items()
            }
            if not (active_ids := list(splits_by_tree)):
                break
        full_ranges = [NodeRange(tree, 0, len(tree.left)) for tree in trees.values()]
        return list(
            zip(
                trees.values(),
                self._over_blocks(blocks, full_ranges, self._leaf_totals, _node_totals),
            )
        )

    def _open_parts(self, tree: Tree) -> list[NodeRange]:
        max_cells_per_node = np.sort(self.n_bins)[-self.features_per_node :].sum()
        step = max(
            HISTOGRAM_CELLS
            // max(int(max_cells_per_node), len(self.n_bins) // MAX_BINS),
            1,
        )
        first, end = tree.levels[-2:]
        return [
            NodeRange(tree, start, min(start + step, end))
            for start in range(first, end, step)
        ]

    def _tasks_per_block(self, n_parts: int, n_blocks: int) -> int:
        """Return enough tasks to use all cores, or up to 4x that for load balancing if each has enough work."""
        min_tasks, max_tasks = (
            math.ceil(waves * self.tasks / n_blocks) for waves in (1, 4)
        )
        return min(
            n_parts,
            self.tasks,
            max_tasks,
            max(min_tasks, math.ceil(n_parts / PARTS_PER_TASK)),
        )

    def _over_blocks(
        self, blocks: RDD, parts: list[NodeRange], count: Callable, finish: Callable
    ) -> list[np.ndarray]:
        """For each node range, aggregate every block with ``count``, sum the results and apply ``finish``."""
        sc = blocks.context
        n_blocks = blocks.getNumPartitions()
        n_slices = self._tasks_per_block(len(parts), n_blocks)
        assignments = sc.parallelize(
            [range(i, len(parts), n_slices) for i in range(n_slices)], n_slices
        )
        broadcast_parts = sc.broadcast(parts)
        try:
            partials = blocks.cartesian(assignments).flatMap(
                partial(_aggregate_block, broadcast_parts, count)
            )
            by_part = partials.groupByKey(min(len(parts), max(self.tasks, n_blocks)))
            results = by_part.map(
                partial(_sum_blocks, broadcast_parts, finish)
            ).collectAsMap()
        finally:
            broadcast_parts.destroy()
        return [results[part_idx] for part_idx in range(len(parts))]

    def _examples(
        self, tree: Tree, chunk: BinnedChunk
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices sampled for a tree and the sample count of every row in the chunk."""
        if not self.bootstrap:
            return np.arange(len(chunk.keys)), np.ones(len(chunk.keys), np.uint8)
        hashes = chunk.keys + np.uint64(
            (self.seed * 2**32 + tree.number + 1) * 0x9E3779B97F4A7C15 % 2**64
        )
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> shift
            hashes *= np.uint64(factor)
        sample_counts = pick(_TIMES_DRAWN, (hashes >> 48).view(np.int64))
        return np.flatnonzero(sample_counts > 0), sample_counts

    def _features(self, part: NodeRange) -> tuple[np.ndarray, np.ndarray]:
        """Sample features for each node using Floyd's algorithm.

        Also return a lookup from (node, feature) to the feature's 1-based position in the sample, or 0 if absent.
        """
        nodes = np.arange(part.end - part.first)
        n_features = len(self.n_bins)
        n_sampled = self.features_per_node
        positions = np.zeros(
            (len(nodes) + 1, n_features), np.min_scalar_type(n_sampled), order="F"
        )
        if n_sampled == n_features:
            positions[:-1] = np.arange(1, n_features + 1)
            return np.tile(np.arange(n_features), (len(nodes), 1)), positions
        rng = np.random.default_rng([self.seed % 2**64, part.tree.number, part.first])
        upper_bounds = np.arange(n_features - n_sampled, n_features)
        sampled_features = (
            rng.random((n_sampled, len(nodes))) * (upper_bounds[:, None] + 1)
        ).astype(np.intp)
        for position, features in enumerate(sampled_features):
            features[positions[nodes, features] > 0] = upper_bounds[position]
            positions[nodes, features] = position + 1
        return sampled_features.T, positions

    def _histogram(self, part: NodeRange) -> Aggregator:
        """Return an aggregator of sample count, weight and label sum per node, followed by those per feature bin.

        The first bin of a flag feature is left empty.
        """
        sampled_features, positions = self._features(part)
        n_nodes = len(sampled_features)
        widths = self.n_bins[sampled_features]
        offsets = n_nodes + widths.cumsum().reshape(sampled_features.shape) - widths
        histogram = _Histogram(n_nodes + widths.sum())

        # Order flags last and rank nodes by flag count, so each pass over dense features covers a prefix of the nodes.
        is_flag = self.columns[sampled_features] == 0
        n_dense = (~is_flag).sum(axis=1)
        node_order = np.argsort(-n_dense, kind="stable")
        feature_order = np.argsort(is_flag[node_order], axis=1, kind="stable")[
            :, : n_dense.max()
        ].T
        columns = self.columns[sampled_features[node_order, feature_order]]
        cells = offsets[node_order, feature_order]
        nodes_per_pass = n_nodes - np.bincount(n_dense).cumsum()
        ranks = np.full(len(part.tree.left), n_nodes)
        ranks[part.first + node_order] = np.arange(n_nodes)
        sampled_flags = np.flatnonzero(np.bincount(sampled_features[is_flag]))
        find_leaves = part.tree.router(self.columns)

        def add_chunk(chunk: BinnedChunk) -> None:
            rows, sample_counts = self._examples(part.tree, chunk)
            rows, group_sizes = _group_by_node_rank(
                rows, find_leaves(chunk, rows), ranks, n_nodes
            )
            nodes = node_order.repeat(group_sizes)
            add = histogram.adder(chunk, rows, sample_counts)
            add(nodes)
            for column, cell, n in zip(
                columns * len(sample_counts), cells, nodes_per_pass
            ):
                source_idx = column[:n].repeat(group_sizes[:n])
                target_idx = cell[:n].repeat(group_sizes[:n])
                source_idx += rows[: len(source_idx)]
                target_idx += pick(chunk.bins, source_idx)
                add(target_idx)

            row_to_node = np.full(len(sample_counts), n_nodes)
            row_to_node[rows] = nodes
            flagged_rows, flags = chunk.flags_covering(sampled_flags)
            flag_positions = pick(
                positions.T, flags * len(positions) + pick(row_to_node, flagged_rows)
            )
            selected = np.flatnonzero(flag_positions > 0)
            rows = flagged_rows[selected]
            histogram.adder(chunk, rows, sample_counts)(
                offsets[row_to_node[rows], flag_positions[selected] - 1] + 1
            )

        return Aggregator(
            max(widths.sum(), positions.size // MAX_BINS), add_chunk, histogram.totals
        )

    def _best_splits(self, part: NodeRange, histogram: np.ndarray) -> np.ndarray:
        """Find the split that most reduces each node's squared error, taking the first on ties.

        Return an array with three rows: nodes, features and cuts.
        """
        sampled_features, _ = self._features(part)
        widths = self.n_bins[sampled_features].ravel()
        last_cells = widths.cumsum() - 1
        pairs = np.repeat(np.arange(sampled_features.size), widths)
        prefix_sums = histogram[:, len(sampled_features) :].cumsum(axis=1)
        n_right = prefix_sums[0, last_cells][pairs] - prefix_sums[0]
        n_left = histogram[0, pairs // sampled_features.shape[1]] - n_right
        valid_cells = np.flatnonzero(np.minimum(n_left, n_right) >= self.min_leaf)
        pairs = pairs[valid_cells]
        nodes = pairs // sampled_features.shape[1]

        right = prefix_sums[1:, last_cells[pairs]] - prefix_sums[1:, valid_cells]
        left = histogram[1:, nodes] - right
        gains = left[0] * right[0] * (left[1] / left[0] - right[1] / right[0]) ** 2
        max_gains = np.zeros(len(sampled_features))
        np.maximum.at(max_gains, nodes, gains)
        best = np.flatnonzero((gains > 0) & (gains == max_gains[nodes]))
        best = best[np.diff(nodes[best], prepend=-1) > 0]
        cuts = valid_cells[best] - (last_cells - widths + 1)[pairs[best]]
        return np.array(
            [part.first + nodes[best], sampled_features.ravel()[pairs[best]], cuts]
        )

    def _leaf_totals(self, part: NodeRange) -> Aggregator:
        totals = np.zeros((4, part.end))
        find_leaves = part.tree.router(self.columns)

        def add_chunk(chunk: BinnedChunk) -> None:
            rows, sample_counts = self._examples(part.tree, chunk)
            row_stats = _compute_row_stats(chunk, rows, sample_counts)
            _add_to_totals(
                totals,
                find_leaves(chunk, rows),
                [*row_stats, row_stats[2] * chunk.labels[rows]],
            )

        return Aggregator(totals.size, add_chunk, lambda: totals)


class _Histogram:
    """Accumulates sample count, weight and label sum per cell with one addition per example.

    Weight and label sum are packed into the real and imaginary parts of a complex number. The sample count differs
    from the weight only for rows that represent multiple copies.
    """

    def __init__(self, size: int):
        self._sums = np.zeros(size, complex)
        self._copies = np.zeros(size)

    def adder(
        self, chunk: BinnedChunk, rows: np.ndarray, sample_counts: np.ndarray
    ) -> Callable[[np.ndarray], None]:
        """Return a function that adds each of the first ``len(cells)`` rows to its corresponding cell."""
        counts = pick(sample_counts, rows)
        weights = pick(chunk.weights, rows)
        packed_stats = np.empty(len(rows), complex)
        np.multiply(counts, weights, out=packed_stats.real)
        np.multiply(packed_stats.real, pick(chunk.labels, rows), out=packed_stats.imag)
        weighted_idx = np.flatnonzero(weights != 1)
        extra_weights = np.subtract(
            packed_stats.real[weighted_idx], counts[weighted_idx]
        )

        def add(cells: np.ndarray) -> None:
            np.add.at(self._sums, cells, packed_stats[: len(cells)])
            if n_weighted := weighted_idx.searchsorted(len(cells)):
                np.add.at(
                    self._copies,
                    cells.take(weighted_idx[:n_weighted]),
                    extra_weights[:n_weighted],
                )

        return add

    def totals(self) -> np.ndarray:
        return np.array(
            [self._sums.real - self._copies, self._sums.real, self._sums.imag]
        )


def _compute_path_bits(
    chunk: BinnedChunk, splits_by_level: list[list[tuple[int, int, int]]]
) -> np.ndarray:
    """Encode each row's decision path as a bitmask in which bit ``n`` is set if the row goes right at level ``n``.

    ``splits_by_level`` holds the split reached by every path prefix. Each bitwise operation routes 64 rows.
    """
    path_bitsets = np.empty(
        (2 ** len(splits_by_level), math.ceil(len(chunk.keys) / 64)), np.uint64
    )
    path_bitsets[0] = ~np.uint64(0)
    paths = np.zeros(len(chunk.keys), np.min_scalar_type(len(path_bitsets) - 1))
    for splits in splits_by_level:
        left = path_bitsets[: len(splits)]
        right = path_bitsets[len(splits) : 2 * len(splits)]
        above_cut = np.frombuffer(
            b"".join(starmap(chunk.rows_above, splits)), np.uint64
        )
        np.bitwise_and(left, above_cut.reshape(left.shape), out=right)
        left ^= right
        went_right = np.unpackbits(
            np.bitwise_or.reduce(right).view(np.uint8), count=len(paths)
        )
        paths += went_right * paths.dtype.type(len(splits))
    return paths


def _group_by_node_rank(
    rows: np.ndarray, nodes: np.ndarray, ranks: np.ndarray, n_ranks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group ascending row indices by node rank, dropping ranks >= ``n_ranks``; return the rows and group sizes."""
    row_bits = int(rows[-1]).bit_length() if len(rows) else 0
    dtype = np.promote_types(np.uint32, np.min_scalar_type((n_ranks + 1) << row_bits))
    keys = pick((ranks << row_bits).astype(dtype), nodes) | rows.astype(dtype)
    keys.sort()
    bounds = keys.searchsorted(np.arange(n_ranks + 1, dtype=dtype) << row_bits)
    return (keys[: bounds[-1]] & (2**row_bits - 1)).astype(np.intp), np.diff(bounds)


def internal_nodes_by_level(tree: Tree) -> list[np.ndarray]:
    """Return the indices of the internal nodes at each level, starting from the root."""
    return [
        first + np.flatnonzero(tree.feature[first:end] >= 0)
        for first, end in zip(tree.levels, tree.levels[1:])
    ]


def _node_totals(part: NodeRange, totals: np.ndarray) -> np.ndarray:
    for nodes in reversed(internal_nodes_by_level(part.tree)):
        totals[:, nodes] = (
            totals[:, part.tree.left[nodes]] + totals[:, part.tree.left[nodes] + 1]
        )
    return totals


def _compute_row_stats(
    chunk: BinnedChunk, rows: np.ndarray, sample_counts: np.ndarray
) -> list[np.ndarray]:
    counts = pick(sample_counts, rows).astype(float)
    # Avoid ``*``: it would reuse its unpickled operand, whose copied dtype triggers a slow path in ``np.add.at``.
    weights = np.multiply(counts, pick(chunk.weights, rows))
    return [counts, weights, np.multiply(weights, pick(chunk.labels, rows))]


def _add_to_totals(
    totals: np.ndarray, cells: np.ndarray, stats: list[np.ndarray]
) -> None:
    for total, stat in zip(totals, stats):
        np.add.at(total, cells, stat[: len(cells)])


def _aggregate_block(parts: Broadcast, count: Callable, work: tuple) -> Iterator[tuple]:
    """Yield a block's partial aggregates for the assigned node ranges.

    Only non-empty cells are shuffled, using the smallest lossless dtype.
    """
    (block_id, chunks), part_indices = work
    for part_idx, stats in zip(
        part_indices,
        _aggregate_chunks(
            (count(parts.value[part_idx]) for part_idx in part_indices), chunks
        ),
    ):
        non_empty = stats[0] > 0
        yield part_idx, (
            block_id,
            stats.shape,
            np.packbits(non_empty),
            list(map(_downcast_if_lossless, stats.compress(non_empty, axis=1))),
        )


def _aggregate_chunks(
    aggregators: Iterator[Aggregator], chunks: list[BinnedChunk]
) -> Iterator[np.ndarray]:
    """Yield each aggregator's totals over all chunks, computed in batches of about :data:`CELLS_AT_ONCE` cells."""
    for first in aggregators:
        batch, n_cells = [first], first.cells
        while n_cells < CELLS_AT_ONCE and (next_aggregator := next(aggregators, None)):
            batch.append(next_aggregator)
            n_cells += next_aggregator.cells
        for chunk, aggregator in product(chunks, batch):
            aggregator.add(chunk)
        yield from (aggregator.totals() for aggregator in batch)


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    downcast = values.clip(0, 2**32 - 1)
    downcast = downcast.astype(np.min_scalar_type(int(downcast.max(initial=0))))
    return downcast if np.array_equal(downcast, values) else values


def _sum_blocks(
    parts: Broadcast, finish: Callable, group: tuple
) -> tuple[int, np.ndarray]:
    """Sum partial aggregates in block order, for deterministic floating-point rounding, then apply ``finish``."""
    part_idx, partials = group
    sorted_partials = sorted(partials, key=lambda entry: entry[0])
    totals = np.zeros(sorted_partials[0][1])
    for _, _, non_empty, values in sorted_partials:
        _add_to_totals(
            totals,
            np.flatnonzero(np.unpackbits(non_empty).view(bool)),
            [arr.astype(float) for arr in values],
        )
    return part_idx, finish(parts.value[part_idx], totals)
