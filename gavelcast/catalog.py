"""Registry of the streams and reports that can be run by name."""

from gavelcast.plans import (
    audience,
    curves,
    demand,
    experiments,
    features,
    forecasts,
    lots,
    market,
    monitoring,
    publications,
    quality,
    training,
)
from gavelcast.streaming.activity import ActivityIngest, DailyActivity, LiveCurve
from gavelcast.streaming.auctions import AuctionConcentration, ForecastError
from gavelcast.streaming.scoring import CurveFeatures, LotScores, PredictionFeed

STREAMS = {
    "activity-ingest": ActivityIngest,
    "live-curve": LiveCurve,
    "daily-activity": DailyActivity,
    "curve-features": CurveFeatures,
    "lot-scores": LotScores,
    "prediction-feed": PredictionFeed,
    "auction-concentration": AuctionConcentration,
    "forecast-error": ForecastError,
}

REPORTS = {
    report.__name__: report
    for report in (
        lots.eligible_lots,
        lots.eligibility_funnel,
        lots.lot_attributes,
        lots.color_buckets,
        lots.blank_to_null,
        lots.normalize_categories,
        lots.keep_last_lots,
        market.similar_lot_counts,
        market.brand_shares,
        market.brand_hhi,
        market.price_band_concentration,
        market.approx_price_band,
        curves.kpi_at_cutoff,
        curves.kpi_curve_pivot,
        curves.kpi_gap_fill,
        curves.kpi_curve_from_activity,
        curves.projection_max,
        curves.curve_shape_clusters,
        quality.feature_join_audit,
        quality.point_in_time_features,
        quality.kpi_curve_quality,
        quality.final_bid_reconciliation,
        monitoring.feature_profile,
        monitoring.approx_feature_quantiles,
        monitoring.feature_target_correlation,
        monitoring.feature_drift,
        monitoring.unseen_categories,
        forecasts.regression_metrics,
        forecasts.forecast_error_rollup,
        forecasts.forecast_calibration,
        forecasts.top_lots_per_auction,
        forecasts.pacing_baseline_forecast,
        demand.bid_pacing_curve,
        demand.low_interest_watchlist,
        demand.relisted_vehicle_history,
        demand.model_demand_history,
        demand.approx_frequent_models,
        demand.auction_brand_effects,
        demand.reserve_price_response,
        audience.approx_unique_visitors,
        audience.suspected_crawlers,
        audience.visitor_conversion,
        publications.published_accuracy,
        publications.publication_audit,
        features.multi_cutoff_features,
        features.feature_columns,
        features.training_matrix,
        features.scoring_matrix,
        training.holdout_and_folds,
        training.hyperparameter_search,
        training.feature_importances,
        experiments.out_of_fold_predictions,
        experiments.rolling_backtest,
        experiments.models_per_cutoff,
        experiments.feature_group_ablation,
        experiments.backward_feature_elimination,
        experiments.model_comparison,
        experiments.prediction_intervals,
        experiments.no_bid_risk,
    )
}
