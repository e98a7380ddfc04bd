"""Tests for block-wise tree training on small synthetic data: parity with Spark ML and bounded task size."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, expr, lit

from gavelcast.ml import binning, forest, tree_models, trees
from gavelcast.ml.encoding import FeatureEncoder, with_label
from gavelcast.ml.forest import (
    ForestSettings,
    cached_examples,
    fit_forest,
    fit_forest_from_vectors,
    prepare_training_examples,
)
from gavelcast.ml.scorer import TreeNodes

SETTINGS = ForestSettings(n_trees=6, max_depth=4, tasks=2)


@pytest.fixture(scope="module")
def vectors(spark):
    """Feature vectors for 1,500 lots (some duplicated) of 300 vehicle models; one rare model gets far more bids."""
    df = spark.range(0, 1500, 1, 2).selectExpr(
        "id AS loteid",
        "pmod(hash(id, 1), 1000) - 300 AS vpca",
        "pmod(hash(id, 2), 9) AS acum_ofertas",
        "string(id % 300) AS modelo",
        "string(id % 3) AS marca",
        "3 * acum_ofertas + int(abs(vpca) / 40) + if(id % 300 = 7, 400, 0) + pmod(hash(id, 3), 7) AS ofertas",
    )
    df = df.union(df.where("loteid % 10 = 0"))
    return FeatureEncoder.fit(
        df, ["vpca", "acum_ofertas"], ["marca", "modelo"]
    ).stored_vectors(with_label(df))


@pytest.fixture(scope="module")
def examples(vectors):
    with cached_examples(vectors, 2) as cached:
        yield cached


def predictions(model, vectors, column="prediction") -> np.ndarray:
    return np.array(
        [
            row[column]
            for row in model.transform(vectors)
            .orderBy("loteid")
            .select(column)
            .collect()
        ]
    )


def test_tree_matches_spark_ml_without_random_sampling(vectors, examples):
    settings = ForestSettings(1, 5, max_features="all", bootstrap=False)
    expected = RandomForestRegressor(**settings.spark_params()).fit(
        prepare_training_examples(vectors, 2)
    )
    fitted = fit_forest(examples, settings)
    assert predictions(fitted, vectors) == pytest.approx(predictions(expected, vectors))
    assert fitted.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )
    assert fitted.featureImportances.toArray()[examples.bins.columns == 0].any()


def test_one_hot_features_are_stored_sparsely(examples):
    assert len(examples.bins.columns) > 300
    assert examples.blocks.map(lambda block: len(pickle.dumps(block))).sum() < 1500 * 50


def test_flags_covering_returns_only_rows_with_sampled_categories(examples):
    _, (chunk,) = examples.blocks.first()
    rows, features = np.divmod(chunk.flags, chunk.n_features)
    sampled_features = np.unique(features)[[0, 64, -1]]
    expected = [
        (row, feature)
        for row, feature in zip(rows, features)
        if feature in sampled_features
    ]
    assert sorted(zip(*chunk.flags_covering(sampled_features))) == expected
    assert len(chunk.flags_covering(np.unique(features))[0]) == len(rows)


def test_categorical_split_routes_only_matching_sampled_rows_right(examples):
    _, (chunk,) = examples.blocks.first()
    flagged_rows, features = np.divmod(chunk.flags, chunk.n_features)
    route_to_leaves = (
        trees.Tree(0)
        .split(np.array([0]), features[:1], np.array([0]))
        .router(examples.bins.columns)
    )
    matching_rows = flagged_rows[features == features[0]]
    rows = np.delete(np.arange(len(chunk.keys)), matching_rows[0])
    assert (
        np.array_equal(route_to_leaves(chunk, rows), 1 + np.isin(rows, matching_rows))
        and len(matching_rows) == 5
    )
    assert len(route_to_leaves(chunk, rows[:0])) == 0


def test_bootstrap_is_per_tree_and_feature_sampling_is_uniform(examples):
    trainer = examples.growth(SETTINGS, 42)
    fitted_trees = trainer.grow(examples.blocks, range(6))
    sample_sizes = [totals[0, 0] for _, totals in fitted_trees]
    assert len(set(sample_sizes)) > 3 and sample_sizes == pytest.approx(
        [1500] * 6, rel=0.1
    )
    assert min(totals[0].min() for _, totals in fitted_trees) >= SETTINGS.min_leaf

    features, _ = trainer._features(trees.NodeRange(trees.Tree(0), 0, 5000))
    assert {len(set(node_features)) for node_features in features} == {18}
    assert np.bincount(features.ravel()) == pytest.approx(
        [5000 * 18 / 303] * 303, rel=0.25
    )


def test_block_size_is_bounded_and_does_not_affect_predictions(
    vectors, examples, monkeypatch
):
    expected = predictions(fit_forest(examples, SETTINGS), vectors)
    monkeypatch.setattr(forest, "BLOCK_ROWS", 600)
    with cached_examples(vectors.repartition(3), 3) as cached:
        block_sizes = cached.blocks.map(
            lambda block: sum(len(chunk.keys) for chunk in block[1])
        ).collect()
        assert sum(block_sizes) == 1500 and max(block_sizes) <= 600
        assert np.array_equal(
            predictions(fit_forest(cached, SETTINGS), vectors), expected
        )


def test_tree_level_exceeding_histogram_limit_is_aggregated_in_parts(
    examples, monkeypatch
):
    trainer = examples.growth(ForestSettings(1, 4, max_features="all"), 42)
    ((_, expected),) = trainer.grow(examples.blocks, [0])
    monkeypatch.setattr(trees, "HISTOGRAM_CELLS", 1)
    ((_, totals),) = trainer.grow(examples.blocks, [0])
    assert totals.shape[1] > 7 and np.array_equal(totals, expected)


def test_batched_scoring_matches_spark_ml_exactly(vectors, examples):
    fitted = fit_forest(examples, SETTINGS)
    multi_batch_df = vectors.union(vectors).union(vectors).coalesce(1)
    assert np.array_equal(
        predictions(fitted, multi_batch_df), predictions(fitted.model, multi_batch_df)
    )


def test_unused_features_do_not_reduce_batch_size(examples):
    nodes = replace(fit_forest(examples, SETTINGS).nodes.value, n_features=10**6)
    assert [len(batch) for batch in nodes.batches(pa.nulls(3000))] == [2048, 952]


def test_importances_match_spark_ml_without_building_spark_model(examples):
    fitted = fit_forest(examples, SETTINGS)
    assert fitted.importances.sum() == pytest.approx(1) and "model" not in vars(fitted)
    assert fitted.importances == pytest.approx(
        fitted.model.featureImportances.toArray(), rel=1e-12
    )


def test_constant_labels_produce_trees_without_splits(vectors):
    fitted = fit_forest_from_vectors(vectors.withColumn("label", lit(3.0)), SETTINGS)
    assert fitted.totalNumNodes == SETTINGS.n_trees and set(
        predictions(fitted, vectors)
    ) == {3.0}
    assert fitted.importances.tolist() == [0.0] * fitted.numFeatures


@pytest.mark.parametrize("n_lots", [1, 1500])
def test_probabilities_match_spark_ml_without_building_spark_model(vectors, n_lots):
    train_df = vectors.where(col("loteid") < n_lots).withColumn(
        "label", expr("double(label < 20 OR loteid = 0)")
    )
    with cached_examples(train_df, 2) as examples:
        fitted = fit_forest(examples, SETTINGS, kind=RandomForestClassificationModel)
    actual = fitted.transform(vectors).orderBy("loteid").collect()
    assert "model" not in vars(fitted)
    expected = fitted.model.transform(vectors).orderBy("loteid").collect()
    for name in ("rawPrediction", "probability", "prediction"):
        assert np.array([row[name] for row in actual]) == pytest.approx(
            np.array([row[name] for row in expected]), abs=1e-12
        )


@pytest.mark.parametrize(
    "block_rows, tasks, copies", [(2000, 3, 3), (600, 3, 1), (2000, 50, 39)]
)
def test_cluster_replicates_blocks_only_when_fewer_than_tasks(
    vectors, monkeypatch, block_rows, tasks, copies
):
    monkeypatch.setattr(forest, "is_local", lambda spark: False)
    monkeypatch.setattr(forest, "BLOCK_ROWS", block_rows)
    with cached_examples(vectors, tasks) as cached:
        assert cached.blocks.getStorageLevel().replication == copies
        assert (
            cached.blocks.map(
                lambda block: sum(len(chunk.keys) for chunk in block[1])
            ).sum()
            == 1500
        )


def test_tree_converts_to_single_record_batch(examples):
    ((tree, totals),) = examples.growth(SETTINGS, 42).grow(examples.blocks, [3])
    nodes = tree_models._to_node_batch(tree, totals, examples.bins)
    assert isinstance(nodes, pa.RecordBatch) and set(nodes["treeID"].to_pylist()) == {3}
    assert sorted(nodes["id"].to_pylist()) == list(range(len(tree.left)))
    assert nodes["threshold"].is_null().to_pylist() == (tree.feature < 0).tolist()


def test_aggregators_share_chunk_scan_within_histogram_cell_limit(monkeypatch):
    monkeypatch.setattr(trees, "CELLS_AT_ONCE", 20)
    calls = []

    def make_aggregator(name: str) -> trees.Aggregator:
        return trees.Aggregator(
            10, lambda chunk: calls.append(name + chunk), lambda: name
        )

    assert list(trees._aggregate_chunks(map(make_aggregator, "abc"), ["1", "2"])) == [
        "a",
        "b",
        "c",
    ]
    assert calls == ["a1", "b1", "a2", "b2", "c1", "c2"]


@pytest.mark.parametrize("n_ranks", [3, 2**17])
def test_group_by_node_rank_counts_rows_and_preserves_order(n_ranks):
    rows = np.array([0, 3, 4, 9, 32_767])
    nodes = np.array([0, 1, 2, 0, 1])
    ranks = np.array([n_ranks - 1, 0, n_ranks])
    grouped, sizes = trees._group_by_node_rank(rows, nodes, ranks, n_ranks)
    assert grouped.tolist() == [3, 32_767, 0, 9] and sizes.tolist() == [
        2,
        *[0] * (n_ranks - 2),
        2,
    ]
    assert not trees._group_by_node_rank(rows[:0], nodes[:0], ranks, n_ranks)[1].any()


def test_scoring_stops_at_actual_tree_depth_and_routes_ties_left():
    children = np.array([[1, 2], [1, 1], [3, 4], [3, 3], [4, 4], [5, 5]])
    thresholds = np.array([-1.5, 0, 0.1, 0, 0, 0])
    values = np.array([0.0, 2, 0, 4, 6, 0])
    nodes = TreeNodes(
        np.array([0, 5]),
        np.zeros(6, int),
        thresholds,
        children,
        values,
        depth=30,
        n_features=1,
    )
    feature_values = [-1.5, np.nan, -1.4, 0.0, 0.1, np.nextafter(0.1, 1), np.inf]
    vector_type = pa.struct(
        {
            "type": pa.int8(),
            "indices": pa.list_(pa.int32()),
            "values": pa.list_(pa.float64()),
        }
    )
    batch = pa.array(
        [{"type": 1, "values": [value]} for value in feature_values], vector_type
    )
    assert nodes.predict(batch).tolist() == [1, 1, 2, 2, 2, 3, 3]
    assert [len(path) for path in nodes.paths(batch)] == [3, 1]


@pytest.mark.parametrize(
    "n_trees, n_blocks, tasks",
    [(1, 1, 1), (200, 1, 12), (50, 5, 3), (200, 5, 4), (2000, 5, 10), (200, 60, 1)],
)
def test_tasks_per_block_depends_on_tree_count_and_parallelism(
    examples, n_trees, n_blocks, tasks
):
    assert (
        replace(examples.growth(SETTINGS, 42), tasks=12)._tasks_per_block(
            n_trees, n_blocks
        )
        == tasks
    )


@pytest.mark.parametrize("depth", [0, 1, 8, 11])
def test_router_uses_bitsets_for_upper_levels_and_returns_correct_leaves(
    depth, monkeypatch
):
    monkeypatch.setattr(binning, "KEPT_ANSWERS", 20)
    rng = np.random.default_rng(depth)
    n_rows = 1001
    columns = np.array([1, 0, 2, 0, 3])
    values = rng.integers(0, np.where(columns, 32, 2), (n_rows, 5))
    bins = np.vstack(
        [np.full(n_rows, binning.SEE_FLAGS), values.T[columns > 0]]
    ).astype(np.uint8, order="C")
    flags = np.flatnonzero(values * (columns == 0))
    ones = np.ones(n_rows)
    chunk = binning.BinnedChunk(
        np.arange(n_rows, dtype=np.uint64), ones, ones, bins, flags, 5
    )
    tree = trees.Tree(0)
    rows = np.flatnonzero(rng.random(n_rows) < 0.6)
    expected = np.zeros(len(rows), int)
    for _ in range(depth):
        nodes = np.delete(np.arange(*tree.levels[-2:]), np.s_[3::5])
        features = rng.integers(0, 5, len(nodes))
        tree = tree.split(
            nodes, features, rng.integers(0, np.where(columns[features], 31, 1))
        )
        expected = tree.left[expected] + (
            values[rows, tree.feature[expected]] > tree.cut[expected]
        )

    bin_lookups = []
    monkeypatch.setattr(
        trees,
        "pick",
        lambda array, indices: bin_lookups.append(array is bins) or array.take(indices),
    )
    assert np.array_equal(tree.router(columns)(chunk, rows), expected)
    assert sum(bin_lookups) == max(depth - 8, 0) and len(chunk._answers) <= 20
