"""Tests for gradient-boosted trees trained on the random forest's binned examples, using a small synthetic dataset."""

import pytest
from pyspark.ml.regression import GBTRegressor

from gavelcast.ml.encoding import FeatureEncoder, with_label
from gavelcast.ml.forest import (
    BoostingSettings,
    cached_examples,
    fit_boosted,
    prepare_training_examples,
)


def test_boosting_on_binned_examples_matches_spark_ml(spark):
    df = spark.range(0, 900, 1, 2).selectExpr(
        "id AS loteid",
        "pmod(hash(id, 1), 1000) AS vpca",
        "string(id % 60) AS modelo",
        "int(vpca / 50) + if(id % 60 = 7, 40, 0) + pmod(hash(id, 2), 9) AS ofertas",
    )
    vectors = FeatureEncoder.fit(df, ["vpca"], ["modelo"]).stored_vectors(
        with_label(df)
    )
    settings = BoostingSettings(n_trees=3, max_depth=3)
    with cached_examples(vectors, 2) as examples:
        binned_model = fit_boosted(examples, settings)
    reference_model = GBTRegressor(**settings.spark_params()).fit(
        prepare_training_examples(vectors, 2)
    )
    actual, expected = (
        dict(model.transform(vectors).select("loteid", "prediction").collect())
        for model in (binned_model, reference_model)
    )
    assert actual == pytest.approx(expected)
