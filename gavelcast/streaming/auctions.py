"""Streaming jobs that maintain one row of aggregates per auction as lots are added, updated and withdrawn."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from gavelcast.columns import LABEL, VEHICLE_KEY
from gavelcast.functions.metrics import mean_absolute_error, mean_squared_error
from gavelcast.operators.lots import (
    VERSION_COLUMNS,
    derive_lot_features,
    is_closed,
    latest_loads,
    filter_usable_lots,
    with_auction_date,
)
from gavelcast.operators.market import brand_concentration, brand_counts
from gavelcast.operators.projections import get_max_projections, with_forecast
from gavelcast.session import run_concurrently
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import UNPARTITIONED, Layout, VersionedTable
from gavelcast.streaming.base import StreamingJob

LOT_COLUMNS = [*VERSION_COLUMNS, "patente", LABEL]
FORECAST_COLUMNS = [*VEHICLE_KEY, "proyeccion_bi"]


def upsert_lot_loads(table: VersionedTable, loads: DataFrame) -> None:
    """Upsert the latest load of each lot. If a lot moved to another auction, also rewrite its previous partition.

    Min/max lot ids per partition are stored in the commit metadata for data skipping: only partitions whose range
    overlaps the batch's are scanned for moved lots. As long as ids increase over time, history is never scanned.
    """
    id_ranges = {
        int(bucket): bounds
        for bucket, bounds in table.snapshot().notes.get("lot_ids", {}).items()
    }
    batch_ranges = table.measure_partitions(loads, F.min("loteid"), F.max("loteid"))
    overlapping_buckets = [
        bucket
        for bucket, (low, high) in id_ranges.items()
        if bucket not in batch_ranges
        and any(low <= end and start <= high for start, end in batch_ranges.values())
    ]
    affected_buckets = list(batch_ranges)
    if overlapping_buckets:
        moved_lots = table.read(overlapping_buckets).join(
            loads.select("loteid").distinct(), "loteid", "left_semi"
        )
        affected_buckets += table.partitions_of(moved_lots)
    for bucket, bounds in batch_ranges.items():
        all_bounds = [*bounds, *id_ranges.get(bucket, ())]
        id_ranges[bucket] = (min(all_bounds), max(all_bounds))
    table.merge(loads, latest_loads, affected_buckets, lot_ids=id_ranges)


def refresh_aggregates(
    target: VersionedTable,
    layout: Layout,
    aggregate_fn: Callable[..., DataFrame],
    **inputs: VersionedTable
) -> None:
    """Recompute aggregates for auctions that changed in any input since ``target`` was last written.

    The target records the last processed version of each input, so a failure between commits loses no updates.
    """
    versions = target.snapshot().notes
    buckets = (
        bucket
        for name, table in inputs.items()
        for bucket in table.changed_since(versions.get(name, 0))
    )
    changed_auctions = sorted(set(map(layout.auction_of, buckets)))
    rows = aggregate_fn(
        **{
            name: table.read(layout.buckets_of(changed_auctions))
            for name, table in inputs.items()
        }
    )
    if target.exists():
        rows = (
            target.read().where(~col("remid").isin(changed_auctions)).unionByName(rows)
        )
    target.replace(
        rows, **{name: table.snapshot().version for name, table in inputs.items()}
    )


class AuctionConcentration(StreamingJob):
    """Maintains the count and brand concentration of each auction's current lots."""

    FOLLOWS = ("lots",)

    def __init__(self, sources: Sources, output: str, layout: Layout = Layout()):
        super().__init__(sources, output, layout)
        self.lots = self._table("lots", layout.by_bucket("loteid"))
        self.figures = self._table("concentration", UNPARTITIONED)

    def prepare(self, lots: DataFrame) -> DataFrame:
        return derive_lot_features(lots.select(*VERSION_COLUMNS, "nombremarca"))

    def apply(self, batch: DataFrame) -> None:
        upsert_lot_loads(self.lots, batch)
        refresh_aggregates(self.figures, self.layout, _concentration, lots=self.lots)

    def result(self) -> DataFrame:
        return self.figures.read()


class ForecastError(StreamingJob):
    """Maintains forecast error metrics per auction. Lots and forecasts may arrive in either order.

    A lot is closed, and its bids are final, once it has been loaded on or after its auction date.
    """

    FOLLOWS = ("lots", "bi_projections")

    def __init__(self, sources: Sources, output: str, layout: Layout = Layout()):
        super().__init__(sources, output, layout)
        self.lots = self._table("lots", layout.by_bucket("loteid"))
        self.forecasts = self._table("forecasts", layout.by_bucket("patente"))
        self.figures = self._table("errors", UNPARTITIONED)

    def prepare(self, lots: DataFrame, projections: DataFrame) -> DataFrame:
        """Union both streams so that they share a checkpoint. Only lot rows have a non-null lot id."""
        loads = derive_lot_features(lots.select(*LOT_COLUMNS))
        return loads.unionByName(
            projections.select(*FORECAST_COLUMNS), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame) -> None:
        loads = batch.where("loteid IS NOT NULL").select(*LOT_COLUMNS)
        forecasts = batch.where("loteid IS NULL").select(*FORECAST_COLUMNS)
        run_concurrently(
            batch.sparkSession,
            lambda: upsert_lot_loads(self.lots, loads),
            lambda: self.forecasts.merge(
                forecasts, lambda df: get_max_projections(df).select(*FORECAST_COLUMNS)
            ),
        )
        refresh_aggregates(
            self.figures,
            self.layout,
            self._errors,
            lots=self.lots,
            forecasts=self.forecasts,
        )

    def result(self) -> DataFrame:
        return self.figures.read()

    def _errors(self, lots: DataFrame, forecasts: DataFrame) -> DataFrame:
        closed = is_closed()
        joined_df = with_forecast(
            with_auction_date(filter_usable_lots(lots), self.sources.auctions),
            forecasts,
            "left",
        )
        evaluation_df = joined_df.withColumn("forecast", when(closed, col("forecast")))
        return evaluation_df.groupBy("remid").agg(
            count_if(~closed).alias("n_open"),
            count_if(closed).alias("n_closed"),
            count("forecast").alias("n_pairs"),
            mean_absolute_error(LABEL, "forecast").alias("mae"),
            mean_squared_error(LABEL, "forecast").alias("mse"),
        )


def _concentration(lots: DataFrame) -> DataFrame:
    return brand_concentration(brand_counts(filter_usable_lots(lots)))
