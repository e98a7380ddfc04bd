"""Tests for training, scoring and experiment jobs: row counts against SQL and accuracy on held-out auctions."""

import inspect
import json
from collections import Counter
from datetime import date

import numpy as np
import pytest

from gavelcast.columns import curve_columns
from gavelcast.ml.forest import ForestSettings
from gavelcast.plans import training
from gavelcast.plans.features_sql import FEATURE_COLUMNS, TRAINING_FEATURES
from tests.compare import run_sql

FOLDER = "Proyecciones/Subasta_2025-12-11/Proyecciones_-2"

# A small forest is enough because these tests cover the jobs rather than the models.
SMALL_FOREST = ForestSettings(n_trees=12, max_depth=7, max_features="onethird", tasks=2)


@pytest.fixture(scope="module")
def labelled(sample_dir):
    return run_sql(TRAINING_FEATURES, sample_dir).to_pandas()


@pytest.fixture(scope="module")
def train(labelled):
    return labelled[labelled.remid < 1432]


@pytest.fixture(scope="module")
def unseen(labelled):
    return labelled[labelled.remid >= 1432]


@pytest.fixture(scope="module")
def baseline(train, unseen):
    """Return the MSE on held-out auctions when always predicting the training mean."""
    return mse(unseen.ofertas, train.ofertas.mean())


def mse(actual, predicted) -> float:
    return float(np.mean((actual - predicted) ** 2))


def count_lot_keys(df) -> Counter:
    return Counter(zip(df.remid, df.loteid))


def test_curve_features_dominate_feature_importance(spark, sample_dir):
    importances_pdf = training.feature_importances(
        spark, sample_dir, settings=SMALL_FOREST
    ).toPandas()
    assert sorted(importances_pdf.feature) == sorted(
        run_sql(FEATURE_COLUMNS, sample_dir)["feature"].to_pylist()
    )
    assert sorted(importances_pdf[importances_pdf.in_top_20].place) == list(
        range(1, 21)
    )
    assert (
        importances_pdf[
            importances_pdf.feature.isin(curve_columns(-2))
        ].importance.sum()
        > 0.5
    )
