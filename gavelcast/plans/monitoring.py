"""Feature profiling and drift monitoring of recent auctions against the training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gavelcast.columns import CUTOFF, check_cutoff_day, numeric_features
from gavelcast.ml.encoding import level_counts, with_label
from gavelcast.ml.splits import split_at_auction
from gavelcast.operators import statistics
from gavelcast.operators.curves import with_cutoff_totals
from gavelcast.operators.joins import join_null_safe
from gavelcast.operators.lots import (
    derive_lot_features,
    select_eligible,
    filter_usable_lots,
)
from gavelcast.plans.features import build_training_rows
from gavelcast.settings import DEFAULT_CUTOFF_DAY, VALIDATION_AUCTION, Eligibility
from gavelcast.sources.schemas import LOOKUP_TABLES
from gavelcast.sources.tables import Sources
from gavelcast.sources.workspace import materialize

PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
DRIFT_FEATURES = (
    "kilometraje",
    "minimo",
    "vpca",
    "acum_ofertas",
    "acum_visitas_totales",
)


def feature_profile(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Profile each numeric training feature: range, moments and missing values that would be imputed as zero."""
    return statistics.profile(
        _build_numeric_features(spark, data_dir, cutoff_day, rules),
        numeric_features(cutoff_day),
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = PERCENTILES,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Compute approximate percentiles of each numeric training feature, for outlier thresholds and binning."""
    features = _build_numeric_features(spark, data_dir, cutoff_day, rules)
    return statistics.approx_percentiles(
        features, numeric_features(cutoff_day), percentiles
    )


def feature_target_correlation(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the final bid count (``label``)."""
    labelled = with_label(_build_numeric_features(spark, data_dir, cutoff_day, rules))
    return statistics.correlations(labelled, [*numeric_features(cutoff_day), "label"])


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    first_recent_auction: int = VALIDATION_AUCTION,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Compute the population stability index of five key features for each recent auction against the baseline."""
    sources = Sources(spark, data_dir)
    day = check_cutoff_day(cutoff_day)
    lots = select_eligible(sources.lots, sources.auctions, rules).withColumn(
        CUTOFF, lit(day)
    )
    features = with_cutoff_totals(lots, sources.curve, [day]).select(
        "remid", *DRIFT_FEATURES
    )
    baseline, recent = split_at_auction(
        materialize(features, "drift-features"), first_recent_auction
    )
    return statistics.population_stability(baseline, recent, "remid", DRIFT_FEATURES)


def unseen_categories(
    spark: SparkSession,
    data_dir: str,
    first_recent_auction: int = VALIDATION_AUCTION,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Find the brands, models and other categories in recent auctions that are absent from earlier training data."""
    sources = Sources(spark, data_dir).check(["lots", "auctions", *LOOKUP_TABLES])
    baseline_lots, recent_lots = split_at_auction(
        filter_usable_lots(sources.lots), first_recent_auction
    )
    training_lots = derive_lot_features(
        select_eligible(baseline_lots, sources.auctions, rules), sources.lookups
    )
    join_keys = ["source_column", "category"]
    recent_counts = level_counts(
        derive_lot_features(recent_lots, sources.lookups), by=["remid"]
    )
    unseen = join_null_safe(
        recent_counts,
        level_counts(training_lots).select(*join_keys),
        join_keys,
        "left_anti",
    )
    with_totals = join_null_safe(
        unseen, recent_lots.groupBy("remid").count(), ["remid"]
    )
    return with_totals.selectExpr(
        "remid", *join_keys, "n_rows", "n_rows / count AS share"
    )


def _build_numeric_features(
    spark: SparkSession, data_dir: str, cutoff_day: int, rules: Eligibility
) -> DataFrame:
    return build_training_rows(
        Sources(spark, data_dir), [cutoff_day], rules, lookups=False
    )
