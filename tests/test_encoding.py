"""Tests for feature vector encoding with built-in Spark expressions, using small synthetic datasets."""

import pytest
from pyspark.sql.functions import xxhash64

from gavelcast.ml.binning import nonzero_entries
from gavelcast.ml.encoding import FEATURES, FeatureEncoder, features_as_struct
from gavelcast.sources.workspace import materialize

NUMERIC = ["vpca", "minimo", "anio", "kilometraje"]


@pytest.fixture(scope="module")
def rows(spark):
    lots = spark.range(0, 120, 1, 2).selectExpr(
        "id AS loteid",
        "array(0D, double('-0.0'), 2.5D, double('NaN'), NULL)[int(id % 5)] AS vpca",
        "id % 3 - 1 AS minimo",
        "array('2015', 'S/I')[int(id % 2)] AS anio",
        "id % 7 AS kilometraje",
        "array('A', ' B', 'C', NULL)[int(id % 4)] AS marca",
        "string(id % 40) AS modelo",
    )
    return materialize(lots, "lots")


@pytest.mark.parametrize(
    "categories, layouts",
    [([], {0, 1}), (["marca"], {0, 1}), (["marca", "modelo"], {0})],
)
def test_plain_vectors_match_spark_ml_values_and_hashes(rows, categories, layouts):
    encoder = FeatureEncoder.fit(rows.where("loteid < 30"), NUMERIC, categories)
    actual, expected = (
        vectors.orderBy("loteid")
        .select(features_as_struct(vectors), xxhash64(FEATURES))
        .collect()
        for vectors in (encoder.plain_vectors(rows), encoder.vectors(rows))
    )
    assert actual == expected and {row[FEATURES].type for row in actual} == layouts
    assert encoder.plain_vectors(rows).columns == [*rows.columns, FEATURES]


@pytest.mark.parametrize("size", [11, 12, 13])
def test_plain_vectors_match_spark_ml_sparse_to_dense_threshold(spark, size):
    feature_names = [f"x{i}" for i in range(size)]
    df = spark.range(0, size + 1, 1, 1).selectExpr(
        *[f"int(id > {i}) AS x{i}" for i in range(size)]
    )
    encoder = FeatureEncoder.fit(df, feature_names, [])
    actual = encoder.plain_vectors(df)
    expected = encoder.vectors(df)
    assert (
        actual.select(FEATURES).collect()
        == expected.select(features_as_struct(expected)).collect()
    )


def test_filters_are_pushed_down_before_encoding(rows, plan_of):
    vectors = FeatureEncoder.fit(rows, NUMERIC, ["marca"]).plain_vectors(rows)
    assert "EqualTo(loteid,7)" in plan_of(vectors.where("loteid = 7"), "formatted")


@pytest.mark.parametrize(
    "numeric, categories",
    [(NUMERIC, []), (NUMERIC, ["marca", "modelo"]), ([], ["modelo"])],
)
def test_non_compact_vectors_have_same_nonzero_entries_without_higher_order_functions(
    rows, plan_of, numeric, categories
):
    encoder = FeatureEncoder.fit(rows.where("loteid < 30"), numeric, categories)
    non_compact_df = encoder.plain_vectors(rows, compact=False)
    actual, expected = (
        nonzero_entries(vectors.orderBy("loteid").toArrow()[FEATURES].combine_chunks())
        for vectors in (non_compact_df, encoder.plain_vectors(rows))
    )
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]
    assert "lambda" not in plan_of(non_compact_df.select(FEATURES))


@pytest.mark.parametrize("numeric", [NUMERIC, ["absent", "vpca"]])
def test_compact_vectors_are_built_without_higher_order_functions(
    rows, plan_of, numeric
):
    encoder = FeatureEncoder.fit(rows, numeric, ["marca", "modelo"])
    actual = encoder.plain_vectors(rows)
    expected = encoder.vectors(rows)
    assert actual.columns == [*rows.columns, FEATURES]
    assert dict(actual.select("loteid", FEATURES).collect()) == dict(
        expected.select("loteid", features_as_struct(expected)).collect()
    )
    assert "lambda" not in plan_of(actual.select(FEATURES))
