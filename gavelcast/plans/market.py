"""Reports on competition between lots within an auction."""

from pyspark.sql import DataFrame, SparkSession

from gavelcast.operators import market
from gavelcast.operators.joins import join_null_safe
from gavelcast.operators.lots import (
    get_current_lots,
    derive_lot_features,
    filter_usable_lots,
)
from gavelcast.sources.tables import Sources
from gavelcast.sources.workspace import materialize_lookup


def similar_lot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable lot row with its auction's row counts, for the same brand and model and in total."""
    lots = _load_offered_lots(spark, data_dir).select(
        "remid", "loteid", "marca", "modelo"
    )
    counts = market.auction_mix(lots).drop("hhi_marca_remate")
    return join_null_safe(
        lots, materialize_lookup(counts, "auction-mix"), market.MODEL_KEY
    )


def brand_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's count and share of usable lot rows per auction."""
    return market.with_brand_share(
        market.brand_counts(_load_offered_lots(spark, data_dir))
    )


def brand_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl-Hirschman index per auction: 1 for a single brand, near 0 for many small ones."""
    return market.brand_concentration(
        market.brand_counts(_load_offered_lots(spark, data_dir))
    )


def price_band_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vehicle's direct competitors: lots in the same family and auction within 10% of its price."""
    return market.price_concentration(_load_offered_lots(spark, data_dir)).where(
        "concentracion_tipo_vpca > 0"
    )


def approx_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current lot's similarly priced competitors, approximating the band edges to reduce cost."""
    lots = derive_lot_features(
        get_current_lots(Sources(spark, data_dir).lots, "familiadescripcion", "vpca")
    )
    return market.with_estimated_competitors(lots).select(
        "loteid", "remid", "vpca", "competitors"
    )


def _load_offered_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_lot_features(filter_usable_lots(Sources(spark, data_dir).lots))
