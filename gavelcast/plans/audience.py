"""Visitor behaviour reports built from app events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from gavelcast.columns import VEHICLE_KEY
from gavelcast.functions.dates import days_from_auction
from gavelcast.operators.activity import (
    BID,
    DOWNLOADS,
    VISIT,
    campaign_events,
    estimate_unique_visitors,
    event_type,
    identified_visits,
)
from gavelcast.operators.joins import join_null_safe
from gavelcast.operators.lots import join_dated_auctions
from gavelcast.sources.tables import Sources


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors across each auction's lots by day, which cannot be derived from per-lot totals."""
    sources = Sources(spark, data_dir)
    return estimate_unique_visitors(campaign_events(sources.activity, sources.auctions))


def suspected_crawlers(
    spark: SparkSession,
    data_dir: str,
    min_vehicles: int = 10,
    min_coverage: float = 0.1,
    days: tuple[int, int] | None = None,
) -> DataFrame:
    """Find visitors who view much of an auction's catalogue without bidding, inflating its visit features.

    Returns one row per auction and visitor. The visitor must have viewed at least ``min_vehicles`` vehicles and
    at least a ``min_coverage`` fraction of those viewed by any identified visitor in that auction. ``days``
    optionally limits events to an inclusive range of days relative to the auction.
    """
    events = _identified_events(Sources(spark, data_dir), days)
    is_visit = col("tipo_evento") == VISIT
    visitor_stats = events.groupBy("remid", "visitante_id").agg(
        count_distinct(when(is_visit, col("patente"))).alias("n_vehicles"),
        F.max(col("tipo_evento") == BID).alias("has_bid"),
    )
    candidates = visitor_stats.where(
        (col("n_vehicles") >= min_vehicles) & ~col("has_bid")
    )
    catalogue_sizes = (
        identified_visits(events)
        .select(*VEHICLE_KEY)
        .distinct()
        .groupBy("remid")
        .count()
    )
    with_coverage = join_null_safe(candidates, catalogue_sizes, ["remid"]).withColumn(
        "coverage", col("n_vehicles") / col("count")
    )
    return with_coverage.where(col("coverage") >= min_coverage).select(
        "remid", "visitante_id", "n_vehicles", "coverage"
    )


def visitor_conversion(
    spark: SparkSession, data_dir: str, days: tuple[int, int] | None = None
) -> DataFrame:
    """Compute lead-to-bid conversion rates per auction, with and without a document download.

    A lead is an identified visitor with an event of any type on a vehicle. The two rates show how downloads relate
    to bids. ``days`` optionally limits events to an inclusive range of days relative to the auction.
    """
    events = _identified_events(Sources(spark, data_dir), days)
    leads = (
        events.fillna("", ["tipo_evento"])
        .groupBy(*VEHICLE_KEY, "visitante_id")
        .agg(
            F.max(col("tipo_evento").isin(*DOWNLOADS)).alias("informed"),
            F.max(col("tipo_evento") == BID).alias("bid"),
        )
    )
    has_download = col("informed")
    has_bid = col("bid").cast("int")
    return leads.groupBy("remid").agg(
        count("*").alias("n_leads"),
        count_if(has_download).alias("n_informed"),
        count_if("bid").alias("n_bidding"),
        avg(when(has_download, has_bid)).alias("informed_bid_rate"),
        avg(when(~has_download, has_bid)).alias("other_bid_rate"),
    )


def _identified_events(sources: Sources, days: tuple[int, int] | None) -> DataFrame:
    """Return events with a non-null vehicle key and visitor id, with the event type normalised."""
    events = sources.activity.dropna(subset=[*VEHICLE_KEY, "visitante_id"]).withColumn(
        "tipo_evento", event_type()
    )
    if days is None:
        return events
    return join_dated_auctions(events, sources.auctions).where(
        days_from_auction("ocurrido_en").between(*days)
    )
