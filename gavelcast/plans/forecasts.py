"""Accuracy reports for the external bid forecasts, and a baseline forecast for benchmarking models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, desc, expr, sqrt, when

from gavelcast.columns import CURVE_DAY, LABEL, VEHICLE_KEY, check_cutoff_day
from gavelcast.functions.metrics import (
    error_metrics,
    mean_absolute_error,
    mean_squared_error,
)
from gavelcast.operators.cleaning import normalize_levels
from gavelcast.operators.history import with_trailing_sums
from gavelcast.operators.joins import join_by_vehicle
from gavelcast.operators.lots import (
    get_current_lots,
    derive_lot_features,
    select_eligible,
)
from gavelcast.operators.projections import with_forecast
from gavelcast.operators.ranking import running_totals, top_per_group
from gavelcast.settings import DEFAULT_CUTOFF_DAY, Eligibility
from gavelcast.sources.tables import Sources
from gavelcast.sources.workspace import materialize


def regression_metrics(
    spark: SparkSession, data_dir: str, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Compute MSE, MAE and R2 of the external forecasts per auction; a null ``remid`` marks the overall row."""
    pairs = _forecasts_and_bids(spark, data_dir, rules)
    return pairs.rollup("remid").agg(
        count("*").alias("n_pairs"), *error_metrics(LABEL, "forecast")
    )


def forecast_error_rollup(
    spark: SparkSession, data_dir: str, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Roll up external forecast errors by vehicle family and brand; nulls mark the subtotals."""
    pairs = normalize_levels(
        derive_lot_features(_forecasts_and_bids(spark, data_dir, rules)),
        ["tipo", "marca"],
    )
    return pairs.rollup("tipo", "marca").agg(
        count("*").alias("n_pairs"),
        avg(LABEL).alias("mean_actual"),
        avg("forecast").alias("mean_forecast"),
        mean_absolute_error(LABEL, "forecast").alias("mae"),
        sqrt(mean_squared_error(LABEL, "forecast")).alias("rmse"),
    )


def forecast_calibration(
    spark: SparkSession, data_dir: str, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Compare forecast and actual bids by exact forecast decile; tied forecasts share a decile."""
    by_forecast = _forecasts_and_bids(spark, data_dir, rules).groupBy("forecast")
    counts = by_forecast.agg(
        count("*").alias("pairs"),
        F.sum(LABEL).alias("bids"),
        count_if(col(LABEL) == 0).alias("without_bids"),
    )
    ranked = running_totals(
        materialize(counts, "forecast-counts"), [], "forecast", "pairs"
    )
    n_pairs = F.sum("pairs")
    return ranked.groupBy(
        expr("int(1 + 10 * (running - pairs) DIV total) AS decile")
    ).agg(
        n_pairs.alias("n_pairs"),
        F.min("forecast").alias("min_forecast"),
        F.max("forecast").alias("max_forecast"),
        (F.sum(col("forecast") * col("pairs")) / n_pairs).alias("mean_forecast"),
        (F.sum("bids") / n_pairs).alias("mean_actual"),
        (F.sum("without_bids") / n_pairs).alias("no_bid_share"),
    )


def top_lots_per_auction(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each auction's top ``places`` current lots by forecast, to feature in its catalogue."""
    sources = Sources(spark, data_dir)
    lots = with_forecast(get_current_lots(sources.lots, "patente"), sources.projections)
    top_lots = top_per_group(
        lots, "remid", [desc("forecast"), asc("loteid")], "loteid", places
    )
    return top_lots.select(
        "remid", "place", "loteid", "patente", "forecast", "n_ranked"
    )


def pacing_baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Forecast final bids as the bids at the cut-off multiplied by the vehicle family's historical growth factor.

    The growth factor uses only auctions that closed before the lot's cut-off day.
    """
    sources = Sources(spark, data_dir)
    curve_at_cutoff = sources.curve.where(
        col(CURVE_DAY) == check_cutoff_day(cutoff_day)
    )
    bids = curve_at_cutoff.groupBy(*VEHICLE_KEY).agg(
        F.max("acum_ofertas").alias("bids_at_cutoff")
    )
    lots = normalize_levels(
        derive_lot_features(select_eligible(sources.lots, sources.auctions, rules)),
        ["tipo"],
    )
    columns = ["remid", "loteid", LABEL, "bids_at_cutoff"]
    lot_bids = materialize(
        join_by_vehicle(lots, bids).select(*columns, "tipo", "remfecha"), "paced-lots"
    )

    bids_at_cutoff = col("bids_at_cutoff")
    sum_exprs = {
        "final": when(bids_at_cutoff.isNotNull(), col(LABEL)),
        "early": bids_at_cutoff,
    }
    growth_factor = when(col("early") > 0, col("final") / col("early"))
    history = with_trailing_sums(
        lot_bids, ["tipo"], sum_exprs, nearest_days=1 - cutoff_day
    )
    return history.select(
        *columns,
        growth_factor.alias("growth"),
        (bids_at_cutoff * growth_factor).alias("forecast")
    )


def _forecasts_and_bids(
    spark: SparkSession, data_dir: str, rules: Eligibility
) -> DataFrame:
    sources = Sources(spark, data_dir)
    return with_forecast(
        select_eligible(sources.lots, sources.auctions, rules), sources.projections
    )
