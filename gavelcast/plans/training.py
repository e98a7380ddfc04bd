"""Training jobs: tune hyperparameters, fit and save the bid model, and report feature importances."""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from gavelcast.columns import CUTOFF, LABEL, numeric_features
from gavelcast.functions.metrics import error_metrics, mean_squared_error
from gavelcast.ml.encoding import FeatureEncoder, with_label
from gavelcast.ml.forest import ForestSettings, evaluate, fit_forest_from_vectors
from gavelcast.ml.model import BidModel, model_path_for
from gavelcast.ml.search import Search, best_trial, run_search
from gavelcast.ml.splits import HOLDOUT_FRACTION, with_holdout_and_fold
from gavelcast.operators.lots import select_eligible
from gavelcast.plans.features import build_training_rows, fit_encoder, wide_columns
from gavelcast.session import run_concurrently, parallel_map, create_local_df
from gavelcast.settings import CUTOFF_DAYS, DEFAULT_CUTOFF_DAY, SEED, Eligibility
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import UNPARTITIONED, VersionedTable
from gavelcast.sources.workspace import write_result, scratch_path

log = logging.getLogger(__name__)

TOP_FEATURES = 20

# Column names and types of a training run's summary.
TRAINING_SUMMARY_FIELDS = {
    "n_rows": "bigint",
    "n_features": "int",
    "n_holdout": "bigint",
    "draws": "int",
    "folds": "int",
    "best_params": "string",
    "mse": "double",
    "mae": "double",
    "r2": "double",
}


def train_bid_model(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
    search: Search = Search(),
    model_path: str | None = None,
    holdout: float = HOLDOUT_FRACTION,
    top_n: int = TOP_FEATURES,
) -> DataFrame:
    """Tune the random forest, evaluate the best trial on the holdout set, refit on all rows and save the model.

    Overwrites any model at ``model_path`` and writes the ``importances`` and ``top_features`` tables under that
    path. Returns one row with the dataset sizes, the best hyperparameters and the holdout metrics.
    """
    features, encoder = prepare_training_set(
        Sources(spark, data_dir), [cutoff_day], rules
    )
    summary, _ = _train(
        features,
        encoder,
        cutoff_day,
        search,
        model_path or scratch_path(spark, "model"),
        holdout,
        top_n,
    )
    return create_local_df(
        spark, [summary], ", ".join(map(" ".join, TRAINING_SUMMARY_FIELDS.items()))
    )


def train_daily_models(
    spark: SparkSession,
    data_dir: str,
    cutoff_days: Sequence[int] = CUTOFF_DAYS,
    rules: Eligibility = Eligibility(),
    search: Search = Search(),
    models: str | None = None,
    holdout: float = HOLDOUT_FRACTION,
    top_n: int = TOP_FEATURES,
) -> DataFrame:
    """Train a model per cut-off day of the daily run, as in :func:`train_bid_model`, building the features once.

    Days run concurrently so that cores stay busy while one of them encodes, plans or saves; they share the
    ``search.fits_at_once`` budget. Returns one row per day and feature, with its importance and that day's summary.
    """
    models = models or scratch_path(spark, "models")
    features, base_encoder = prepare_training_set(
        Sources(spark, data_dir), cutoff_days, rules
    )
    days = list(dict.fromkeys(cutoff_days))
    max_workers = min(len(days), search.fits_at_once)
    day_search = replace(
        search, fits_at_once=math.ceil(search.fits_at_once / max_workers)
    )

    def train_for_day(day: int) -> DataFrame:
        day_features = features.where(col(CUTOFF) == day)
        encoder = base_encoder.with_numeric(numeric_features(day))
        summary, importances = _train(
            day_features,
            encoder,
            day,
            day_search,
            model_path_for(models, day),
            holdout,
            top_n,
        )
        summary_cols = [
            lit(value).cast(dtype).alias(name)
            for value, (name, dtype) in zip(summary, TRAINING_SUMMARY_FIELDS.items())
        ]
        return importances.select(
            lit(day).alias(CUTOFF),
            "*",
            (col("place") <= top_n).alias("in_top"),
            *summary_cols,
        )

    return reduce(
        DataFrame.union, parallel_map(spark, train_for_day, days, max_workers)
    ).drop("n_features")


def promote_if_better(
    sources: Sources,
    model_path: str,
    before_auction: int,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
    settings: ForestSettings = ForestSettings(),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Train a candidate on auctions before ``before_auction``; promote it if its MSE is below the serving model's.

    Both are evaluated on later auctions that neither was trained on; if there are none, the serving model is kept.
    Returns one row per model, where ``baseline_mse`` is the error of always predicting its training mean.
    See :func:`prepare_training_set` for ``stored``.
    """
    incumbent = BidModel.load(sources.spark, model_path, cutoff_day)
    if incumbent.last_auction is None:
        raise ValueError(
            f"the model at {model_path} does not record its auctions, so no test of it is fair"
        )
    features, encoder = prepare_training_set(
        sources, [cutoff_day], rules, before_auction, stored
    )
    candidate = BidModel.fit(
        features.where(col("remid") < before_auction), cutoff_day, settings, encoder
    )
    test_df = features.where(
        col("remid") >= max(before_auction, incumbent.last_auction + 1)
    )

    def evaluate_model(model: BidModel) -> tuple:
        return evaluate_on_holdout(
            model, features.where(col("remid") <= model.last_auction), test_df
        )

    incumbent_metrics, candidate_metrics = parallel_map(
        sources.spark, evaluate_model, [incumbent, candidate]
    )
    (*_, incumbent_mse, _, _), (*_, candidate_mse, _, _) = (
        incumbent_metrics,
        candidate_metrics,
    )
    should_promote = candidate_mse is not None and candidate_mse < incumbent_mse
    if should_promote:
        candidate.save(model_path)
        _write_importances(candidate, model_path, TOP_FEATURES)
    log.info(
        "MSE %s against the serving model's %s: %s",
        candidate_mse,
        incumbent_mse,
        "promoted" if should_promote else "not promoted",
    )
    return create_local_df(
        sources.spark,
        [
            ("incumbent", *incumbent_metrics, not should_promote),
            ("candidate", *candidate_metrics, should_promote),
        ],
        "role string, n_train bigint, n_test bigint, baseline_mse double, mse double, mae double, r2 double,"
        " serving boolean",
    )


def evaluate_on_holdout(
    model: BidModel, train_df: DataFrame, test_df: DataFrame
) -> tuple:
    """Return the train and test row counts, the test MSE of the training mean, and the model's MSE, MAE and R2."""
    n_train, train_mean = train_df.agg(count("*"), avg(LABEL)).first()
    scored = model.score(test_df).withColumn(
        "training_mean", lit(train_mean).cast("double")
    )
    metric_cols = mean_squared_error(LABEL, "training_mean"), *error_metrics(
        LABEL, "predicted"
    )
    return n_train, *scored.agg(count("*"), *metric_cols).first()


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
    search: Search = Search(),
    holdout: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Run the random forest search and return one row per trial and fold, with the effective hyperparameters.

    ``min_split`` is always null: Spark ML supports a minimum number of rows per leaf, but not per split.
    """
    features, encoder = prepare_training_set(
        Sources(spark, data_dir), [cutoff_day], rules
    )
    trials = run_search(_split_vectors(features, encoder, search, holdout), search)
    best = best_trial(trials)
    rows = []
    for trial in trials:
        settings = trial.settings
        params = (
            settings.n_trees,
            settings.max_depth,
            None,
            settings.min_leaf,
            settings.max_features,
            settings.bootstrap,
        )
        for fold, metrics in enumerate(trial.folds, start=1):
            rows.append(
                (
                    trial.draw,
                    fold,
                    *params,
                    metrics.n_rows,
                    metrics.r2,
                    trial.mean_r2,
                    trial is best,
                )
            )
    return create_local_df(
        spark,
        rows,
        "draw int, fold int, n_trees int, max_depth int, min_split int, min_leaf int, max_features string,"
        " bootstrap boolean, n_valid bigint, r2 double, mean_r2 double, is_best boolean",
    )


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
    settings: ForestSettings = ForestSettings(),
    output: str | None = None,
    top_n: int = TOP_FEATURES,
) -> DataFrame:
    """Rank all features by importance in a forest fitted on all rows, and write the ``top_n`` to ``output``."""
    features, encoder = prepare_training_set(
        Sources(spark, data_dir), [cutoff_day], rules
    )
    importances = BidModel.fit(features, cutoff_day, settings, encoder).importances()
    _write_top_features(
        importances, output or scratch_path(spark, "top-features"), top_n
    )
    return importances.withColumn(f"in_top_{top_n}", col("place") <= top_n)


def holdout_and_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    seed: int = SEED,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Assign each eligible lot to the 20% holdout set or to a cross-validation fold."""
    sources = Sources(spark, data_dir)
    lots = (
        select_eligible(sources.lots, sources.auctions, rules)
        .groupBy("loteid")
        .agg(count("*").alias("n_rows"))
    )
    return with_holdout_and_fold(lots, folds, seed=seed)


def train_models(
    sources: Sources,
    cutoff_days: Sequence[int],
    rules: Eligibility = Eligibility(),
    settings: ForestSettings = ForestSettings(),
    models: str | None = None,
    stored: DataFrame | None = None,
) -> str:
    """Fit and save one model per cut-off day with fixed hyperparameters, and return their directory.

    See :func:`prepare_training_set` for ``stored``.
    """
    models = models or scratch_path(sources.spark, "models")
    features, base_encoder = prepare_training_set(
        sources, cutoff_days, rules, stored=stored
    )

    def train_for_day(day: int) -> None:
        encoder = base_encoder.with_numeric(numeric_features(day))
        BidModel.fit(features.where(col(CUTOFF) == day), day, settings, encoder).save(
            model_path_for(models, day)
        )

    parallel_map(sources.spark, train_for_day, cutoff_days)
    return models


def materialize_training_rows(
    sources: Sources, cutoff_days: Sequence[int], rules: Eligibility
) -> DataFrame:
    """Materialize the training features and auction dates, since fitting makes many passes over them."""
    features = build_training_rows(sources, cutoff_days, rules)
    return write_result(
        features.select(
            CUTOFF, "remfecha", *wide_columns(max(cutoff_days), labelled=True)
        ),
        "training-features",
    )


def prepare_training_set(
    sources: Sources,
    cutoff_days: Sequence[int],
    rules: Eligibility,
    encoder_before_auction: int | None = None,
    stored: DataFrame | None = None,
) -> tuple[DataFrame, FeatureEncoder]:
    """Return the features from :func:`materialize_training_rows` and a fitted encoder.

    If ``encoder_before_auction`` is set, the encoder is fitted only on auctions before that id.
    Pass features already materialized for the same days and rules as ``stored`` to avoid rebuilding them.
    """
    encoder_sources = (
        sources
        if encoder_before_auction is None
        else sources.where(col("remid") < encoder_before_auction)
    )
    features, encoder = run_concurrently(
        sources.spark,
        lambda: (
            materialize_training_rows(sources, cutoff_days, rules)
            if stored is None
            else stored
        ),
        lambda: fit_encoder(encoder_sources, max(cutoff_days), rules),
    )
    return features, encoder


def _train(
    features: DataFrame,
    encoder: FeatureEncoder,
    cutoff_day: int,
    search: Search,
    path: str,
    holdout: float,
    top_n: int,
) -> tuple[tuple, DataFrame]:
    """Tune, evaluate, refit and save one model; return its :data:`TRAINING_SUMMARY_FIELDS` values and importances."""
    vectors = _split_vectors(features, encoder, search, holdout)
    trials = run_search(vectors, search)
    settings = best_trial(trials).settings
    n_rows, last_auction = features.agg(count("*"), F.max("remid")).first()

    def fit_and_evaluate() -> tuple:
        forest = fit_forest_from_vectors(
            vectors.where("subset = 'train'"), settings, search.seed
        )
        return evaluate(forest.transform(vectors.where("subset = 'holdout'")))

    def refit() -> BidModel:
        return BidModel(
            encoder,
            fit_forest_from_vectors(vectors, settings, search.seed),
            cutoff_day,
            last_auction,
        )

    (n_holdout, *metrics), model = run_concurrently(
        features.sparkSession, fit_and_evaluate, refit
    )
    log.info(
        "day %d, on %d held-out rows: MSE %s, MAE %s, R2 %s",
        cutoff_day,
        n_holdout,
        *metrics,
    )
    model.save(path)
    best_params = json.dumps(
        {name: value for name, value in asdict(settings).items() if name != "tasks"}
    )
    summary = (
        n_rows,
        encoder.size,
        n_holdout,
        len(trials),
        search.folds,
        best_params,
        *metrics,
    )
    return summary, _write_importances(model, path, top_n)


def _split_vectors(
    features: DataFrame, encoder: FeatureEncoder, search: Search, holdout: float
) -> DataFrame:
    """Assign each training row a subset and fold, and encode the rows once for all fits of a search."""
    labelled = with_holdout_and_fold(
        with_label(features), search.folds, holdout, search.seed
    )
    return encoder.stored_vectors(labelled, "subset", "fold", plain=True)


def _write_importances(model: BidModel, model_path: str, top_n: int) -> DataFrame:
    importances = model.importances()
    VersionedTable(
        importances.sparkSession, f"{model_path}/importances", UNPARTITIONED
    ).replace(importances)
    _write_top_features(importances, f"{model_path}/top_features", top_n)
    return importances


def _write_top_features(importances: DataFrame, path: str, top_n: int) -> None:
    top_features = importances.orderBy("place").limit(top_n)
    VersionedTable(importances.sparkSession, path, UNPARTITIONED).replace(top_features)
    log.info(
        "the most important features, written to %s: %s",
        path,
        ", ".join(row.feature for row in top_features.collect()),
    )
