"""Tests for Hilbert keys, and for nearest neighbour search against brute-force results."""

import math
from itertools import product

import numpy as np
import pytest

from gavelcast.llm import neighbours
from gavelcast.llm.hilbert import hilbert_keys
from gavelcast.llm.neighbours import (
    HilbertIndexConfig,
    exact_neighbours,
    nearest_neighbours,
)
from gavelcast.llm.queries import embedding_neighbours
from gavelcast.session import create_local_df
from tests.llm.corpus import read_sample_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def compute_recall(results: list, matrix: np.ndarray, query_ids: range) -> float:
    """Return recall@5, asserting that every result's score is its exact cosine similarity."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = [
        unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in results
    ]
    assert [row.score for row in results] == pytest.approx(similarities, abs=1e-14)
    assert sorted(row[:2] for row in results) == list(product(query_ids, range(1, 6)))
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_narrow_windows_across_blocks_achieve_high_recall_on_low_rank_data(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 4)) @ rng.normal(size=(4, 24))
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    results = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 30 = 0"),
        5,
        HilbertIndexConfig(curves=6, window=16),
    ).collect()
    assert compute_recall(results, matrix, range(0, 3000, 30)) > 0.9


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    rows = [(n, [1.0, 1.0]) for n in range(100, 400)] + [
        (100, [1.0, 1.0]),
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])]
    )
    queries_df = vectors_df.where(
        "vec_id IN (1, 101, 399) OR vec_id BETWEEN 10 AND 20 OR vec_id IS NULL"
    )
    expected = [
        (1, 1, 2),
        (1, 2, 100),
        (101, 1, 100),
        (101, 2, 102),
        (399, 1, 100),
        (399, 2, 101),
    ]
    for search in (nearest_neighbours, exact_neighbours):
        assert (
            sorted(row[:3] for row in search(vectors_df, queries_df, 2).collect())
            == expected
        )


@pytest.mark.parametrize("n_vectors", [0, 1, 3])
def test_returns_all_neighbours_when_fewer_than_k_exist(spark, n_vectors):
    vectors_df = make_vectors_df(
        spark, [(n, [1.0, float(n)]) for n in range(n_vectors)]
    )
    assert nearest_neighbours(vectors_df, vectors_df).count() == n_vectors * (
        n_vectors - 1
    )


def test_query_meets_recall_target(spark, larger_dir):
    rows = sorted(
        read_sample_rows(larger_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            embedding_neighbours(spark, larger_dir).collect(),
            matrix,
            range(0, len(matrix), 50),
        )
        >= 0.9
    )
