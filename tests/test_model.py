"""Tests for the feature encoder, random forest and hyperparameter search on small synthetic datasets."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, explode, expr, lit

from gavelcast.ml.contributions import contributions
from gavelcast.ml.encoding import FeatureEncoder, with_label
from gavelcast.ml.forest import ForestSettings, prepare_training_examples
from gavelcast.ml.intervals import PredictionInterval
from gavelcast.ml.model import BidModel
from gavelcast.ml.splits import with_auction_fold
from gavelcast.session import create_local_df
from tests.compare import assert_same_rows

SMALL_FOREST = ForestSettings(n_trees=4, max_depth=4, max_features="all")


@pytest.fixture(scope="module")
def rows(spark):
    """Return training rows whose label is twice the bid count at the cutoff, plus five for brand Beta."""
    return spark.range(600).selectExpr(
        "id AS loteid",
        "1300 + id % 12 AS remid",
        "id % 10 AS acum_ofertas",
        "element_at(array('Alfa', ' Beta', NULL), int(id % 3) + 1) AS marca",
        "double('NaN') AS vpca",
        "2 * (id % 10) + if(id % 3 = 1, 5, 0) AS ofertas",
    )


@pytest.fixture(scope="module")
def encoder(rows):
    return FeatureEncoder.fit(rows, ["anio", "acum_ofertas"], ["color", "marca"])


@pytest.fixture(scope="module")
def model(rows):
    return BidModel.fit(rows, -2, SMALL_FOREST)


def test_one_hot_encoding_drops_first_level(encoder):
    assert sorted(encoder.feature_list().collect()) == [
        (0, "anio", "anio"),
        (1, "acum_ofertas", "acum_ofertas"),
        (2, "marca_Beta", "marca"),
        (3, "marca_OTRO", "marca"),
    ]


def test_scoring_rows_are_aligned_to_training_features(spark, encoder):
    lots = [(1, "Beta", "2015.0"), (2, "Aaa", "S/I"), (3, " ", None), (4, "Alfa", "1")]
    scoring_df = create_local_df(
        spark, lots, "loteid int, marca string, anio string"
    ).selectExpr("loteid", "marca", "'x' AS extra", "anio", "'repeated' AS anio")
    assert sorted(encoder.matrix(scoring_df, keep=["loteid"]).collect()) == [
        (1, 2015.0, 0.0, [2], 0),
        (2, 0.0, 0.0, [], 1),
        (3, 0.0, 0.0, [3], 0),
        (4, 1.0, 0.0, [], 0),
    ]
    vectors_df = encoder.vectors(scoring_df).orderBy("loteid")
    assert vectors_df.columns == ["loteid", "marca", "extra", "anio", "features"]
    expected = [[2015, 0, 1, 0], [0, 0, 0, 0], [0, 0, 0, 1], [1, 0, 0, 0]]
    assert [row.features.toArray().tolist() for row in vectors_df.collect()] == expected


@pytest.mark.parametrize("numeric", [["vpca", "vpca"], ["marca_Beta"]])
def test_rejects_feature_names_that_could_collide(rows, numeric):
    with pytest.raises(ValueError, match="must differ"):
        FeatureEncoder.fit(rows, numeric)


def test_fit_rejects_missing_label_and_empty_input(rows):
    with pytest.raises(ValueError, match="no label column 'ofertas'"):
        BidModel.fit(rows.drop("ofertas"), -2)
    with pytest.raises(ValueError, match="no rows to train on"):
        BidModel.fit(rows.limit(0), -2)


def test_duplicate_rows_become_one_weighted_example(rows, encoder):
    duplicated_df = rows.withColumn(
        "copy", explode(expr("sequence(1, if(loteid = 7, 300, 1))"))
    )
    examples_df = prepare_training_examples(encoder.vectors(with_label(duplicated_df)))
    assert Counter(row.weight for row in examples_df.collect()) == {1.0: 599, 300.0: 1}


def test_importances_rank_predictive_features_first(model):
    importances = model.importances().orderBy("place").collect()
    assert [row.feature for row in importances[:2]] == ["acum_ofertas", "marca_Beta"]
    assert [row.place for row in importances] == list(range(1, 98))
    assert importances == sorted(
        importances, key=lambda row: (-row.importance, row.feature)
    )
    assert sum(row.importance for row in importances) == pytest.approx(1)


def test_model_is_independent_of_input_partitioning(rows, model):
    retrained_model = BidModel.fit(
        rows.orderBy(desc("loteid")).repartition(5), -2, SMALL_FOREST
    )
    assert_same_rows(retrained_model.score(rows), model.score(rows))


def test_save_replaces_previous_model_and_preserves_predictions(
    spark, rows, encoder, model, tmp_path, stop_at_commit
):
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError, match="no model has been saved"):
        BidModel.load(spark, path)
    BidModel.fit(rows, -3, ForestSettings(1, 1), encoder).save(path)
    with stop_at_commit(1):
        model.save(path)
    with pytest.raises(ValueError, match="for cut-off day -3, not -2"):
        BidModel.load(spark, path, cutoff_day=-2)

    model.save(path)
    unseen_df = rows.withColumn("marca", expr("if(loteid % 2 = 0, 'Nueva', marca)"))
    reordered_df = unseen_df.select(*reversed(unseen_df.columns))
    scored_df = BidModel.load(spark, path, cutoff_day=-2).score(reordered_df)
    assert_same_rows(
        scored_df.select("loteid", "predicted"),
        model.score(unseen_df).select("loteid", "predicted"),
    )


def test_partition_count_is_configurable_and_independent_of_row_count(
    spark, rows, encoder
):
    for row_count in (5, 600):
        vectors_df = encoder.vectors(with_label(rows.where(col("loteid") < row_count)))
        assert prepare_training_examples(vectors_df, 3).rdd.getNumPartitions() == 3
        assert (
            prepare_training_examples(vectors_df).rdd.getNumPartitions()
            == spark.sparkContext.defaultParallelism
        )


def test_contributions_follow_decision_paths_and_sum_to_prediction(
    spark, rows, model, tmp_path
):
    model.save(str(tmp_path))
    contributions_pdf = contributions(
        BidModel.load(spark, str(tmp_path)), rows.where("loteid < 30")
    ).toPandas()
    pivot_pdf = contributions_pdf.pivot(
        index="loteid", columns="source_column", values="contribution"
    )
    lots_pdf = contributions_pdf.groupby("loteid").first()
    assert pivot_pdf.shape == (30, 104)
    assert (
        lots_pdf.base_value + pivot_pdf.sum(axis=1) - lots_pdf.predicted
    ).abs().max() < 1e-9
    scored_df = model.score(rows.where("loteid < 30"))
    assert lots_pdf.predicted.to_dict() == dict(
        scored_df.select("loteid", "predicted").collect()
    )
    assert list(pivot_pdf.marca) == pytest.approx(
        [10 / 3 if n % 3 == 1 else -5 / 3 for n in range(30)], abs=0.6
    )
    assert not pivot_pdf.drop(columns=["marca", "acum_ofertas"]).to_numpy().any()


def test_contributions_are_aggregated_without_shuffle(
    spark, rows, model, tmp_path, plan_of
):
    model.save(str(tmp_path))
    assert "Exchange" not in plan_of(
        contributions(BidModel.load(spark, str(tmp_path)), rows)
    )


def test_folds_are_balanced_and_grouped_by_auction(rows):
    folds = with_auction_fold(rows).select("remid", "fold").distinct().collect()
    assert Counter(row.fold for row in folds) == {1: 3, 2: 3, 3: 2, 4: 2, 5: 2}


def test_prediction_interval_has_requested_coverage_and_contains_prediction(spark):
    scored_df = spark.range(1000).selectExpr("id AS ofertas", "399D AS predicted")
    assert PredictionInterval.calibrate(scored_df, 0.8).with_bounds(scored_df).first()[
        2:
    ] == pytest.approx((99, 900), abs=1)
    underpredicted_df = scored_df.withColumn("predicted", lit(3.0))
    assert (
        PredictionInterval.calibrate(underpredicted_df, 0.8)
        .with_bounds(underpredicted_df)
        .first()
        .lower_bound
        == 3
    )
