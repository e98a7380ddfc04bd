"""Streaming jobs that compute curve features, score lots and publish forecasts to the predictions table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from gavelcast.columns import (
    CURVE_DAY,
    CUTOFF,
    FIRST_CURVE_DAY,
    CUMULATIVE_COLUMNS,
    VEHICLE_KEY,
    check_cutoff_day,
)
from gavelcast.ml.model import BidModel
from gavelcast.operators.cleaning import blanks_to_null, deduplicate_keep_last
from gavelcast.operators.curves import pack_series_exprs, partial_pivot_by_day
from gavelcast.operators.features import with_market_features
from gavelcast.operators.joins import join_by_vehicle, filter_with_plate
from gavelcast.operators.lots import (
    get_current_lots,
    derive_lot_features,
    filter_usable_lots,
    with_auction_date,
    with_vehicle_age,
)
from gavelcast.publishing.shaping import (
    OUTPUT_KEY,
    OUTPUT_TYPES,
    PREDICTION,
    check_whole_numbers,
    shape_predictions,
)
from gavelcast.settings import DEFAULT_CUTOFF_DAY
from gavelcast.sources.library import distribute_library
from gavelcast.sources.schemas import LOOKUP_TABLES
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import Layout
from gavelcast.sources.workspace import ScratchSpace, materialize
from gavelcast.streaming.base import StreamingJob

FORECAST_RECENCY_ORDER = ["forecast_loaded", "proyeccion_id"]
PUBLISHING_ORDER = [*FORECAST_RECENCY_ORDER, "fecha_carga"]


class CurveFeatures(StreamingJob):
    """Maintains a wide table of per-vehicle curve features for scoring.

    Every feature is a max aggregate, so the result is independent of arrival order. The ``changed`` column flags
    the vehicles that had a row in the last micro-batch written to their bucket.
    """

    FOLLOWS = ("kpi_curve",)
    CACHES_BATCH = False

    def __init__(
        self,
        sources: Sources,
        output: str,
        cutoff_day: int = DEFAULT_CUTOFF_DAY,
        layout: Layout = Layout(),
    ):
        super().__init__(sources, output, layout)
        self.cutoff_day = check_cutoff_day(cutoff_day)
        self.features = self._table("curve_features", layout.by_bucket("patente"))
        stored_cutoff_day = self.features.snapshot().notes.get("cutoff_day", cutoff_day)
        if stored_cutoff_day != cutoff_day:
            raise ValueError(
                f"the features at {output} are for cut-off day {stored_cutoff_day}, not {cutoff_day}"
            )
        # Files added during a micro-batch are scoped to the stream's own session, which ends with each run.
        distribute_library(sources.spark)

    def prepare(self, curve: DataFrame) -> DataFrame:
        return (
            filter_with_plate(curve)
            .where(col(CURVE_DAY).between(FIRST_CURVE_DAY, self.cutoff_day))
            .drop("fecha_carga")
        )

    def apply(self, batch_df: DataFrame) -> None:
        self._merge_features(batch_df)

    def result(self) -> DataFrame:
        """Return the stored features with each daily series packed into an array."""
        return self.features.read().selectExpr(
            *VEHICLE_KEY, *CUMULATIVE_COLUMNS, *pack_series_exprs(self.cutoff_day)
        )

    def _merge_features(self, batch_df: DataFrame) -> list[int]:
        buckets = self.features.partitions_of(batch_df)
        pivoted_df = partial_pivot_by_day(batch_df, self.cutoff_day)
        updates_df = pivoted_df.withColumn("arrived", lit(True))
        self.features.merge(
            updates_df, _max_per_vehicle, buckets, cutoff_day=self.cutoff_day
        )
        return buckets


class LotScores(CurveFeatures):
    """Scores a current lot when its cut-off day's curve row arrives, and rescores it on late-arriving rows.

    Static features, which do not depend on the curve, are computed once when the job is created. They do not need
    a model, so a caller can run :func:`static_features` on the same sources during training and pass the result
    as ``lots``.
    """

    def __init__(
        self,
        sources: Sources,
        output: str,
        model_path: str,
        layout: Layout = Layout(),
        lots: DataFrame | None = None,
    ):
        self.model = BidModel.load(sources.spark, model_path)
        super().__init__(sources, output, self.model.cutoff_day, layout)
        self.scores = self._table("scores", layout.by_bucket("loteid"))
        self.lots = static_features(sources) if lots is None else lots

    def apply(self, batch_df: DataFrame) -> None:
        buckets = self._merge_features(batch_df)
        auction_ids = sorted(set(map(self.layout.auction_of, buckets)))
        changed_df = self.features.read(buckets).where("reached AND changed")
        features_df = join_by_vehicle(
            self.lots.where(col("remid").isin(auction_ids)), changed_df, "inner"
        )
        scored_df = self.model.score(features_df).select(
            "loteid", "remid", "acum_ofertas", "acum_visitas_totales", "predicted"
        )
        self.scores.upsert(scored_df, ["loteid", "remid"])

    def result(self) -> DataFrame:
        return self.scores.read()


class PredictionFeed(StreamingJob):
    """Joins incoming forecasts to their lots, converts them to the output schema and upserts them.

    Each row stores its source load timestamps, so a stale, late-arriving forecast cannot overwrite a newer one.
    """

    FOLLOWS = ("bi_projections",)

    def __init__(
        self,
        sources: Sources,
        output: str,
        cutoff_day: int = DEFAULT_CUTOFF_DAY,
        layout: Layout = Layout(),
    ):
        super().__init__(sources.check(["lots", "fuel_types"]), output, layout)
        self.cutoff_day = check_cutoff_day(cutoff_day)
        self.predictions = self._table("predictions", layout.by_bucket("loteid"))

    def prepare(self, forecasts_df: DataFrame) -> DataFrame:
        return filter_with_plate(forecasts_df).withColumnsRenamed(
            {"fecha_carga": "forecast_loaded", "proyeccion_bi": PREDICTION}
        )

    def apply(self, batch_df: DataFrame) -> None:
        auction_ids = [
            row.remid for row in batch_df.select("remid").distinct().collect()
        ]
        lots_df = derive_lot_features(
            filter_usable_lots(self.sources.of_auctions(auction_ids).lots),
            [self.sources.lookup("fuel_types")],
        )
        # Only the latest forecast per vehicle can be published, so deduplicate before the join.
        latest_df = deduplicate_keep_last(batch_df, VEHICLE_KEY, FORECAST_RECENCY_ORDER)
        scored_df = blanks_to_null(
            join_by_vehicle(lots_df, latest_df, "inner")
        ).withColumn(CUTOFF, lit(self.cutoff_day))
        check_whole_numbers(scored_df)
        with ScratchSpace(batch_df.sparkSession, "feed") as scratch:
            updates_df = scratch.table(
                shape_predictions(scored_df, PUBLISHING_ORDER), "shaped"
            )
            self.predictions.merge(
                updates_df,
                lambda df: deduplicate_keep_last(df, OUTPUT_KEY, PUBLISHING_ORDER),
            )

    def result(self) -> DataFrame:
        return self.predictions.read().select(*OUTPUT_TYPES)


def _max_per_vehicle(features: DataFrame) -> DataFrame:
    feature_columns = [
        name
        for name in features.columns
        if name not in (*VEHICLE_KEY, "arrived", "changed")
    ]
    max_exprs = [expr(f"max({name}) AS {name}") for name in feature_columns]
    return features.groupBy(*VEHICLE_KEY).agg(
        *max_exprs, (count("arrived") > 0).alias("changed")
    )


def static_features(sources: Sources) -> DataFrame:
    """Materialize current lots with all non-curve features, clustered by auction so a batch can skip other auctions."""
    sources.check(["lots", "auctions", "bi_projections", *LOOKUP_TABLES])
    current_lots_df = derive_lot_features(
        with_auction_date(get_current_lots(sources.lots), sources.auctions),
        sources.lookups,
    )
    usable_lots_df = derive_lot_features(filter_usable_lots(sources.lots))
    features_df = with_market_features(
        with_vehicle_age(current_lots_df), usable_lots_df, sources.projections
    )
    return materialize(
        features_df.hint("rebalance", "remid").sortWithinPartitions("remid"),
        "lot-features",
    )
