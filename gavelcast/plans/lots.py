"""Lot reports covering training eligibility and attribute cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from gavelcast.columns import CATEGORICAL_COLUMNS
from gavelcast.functions.vehicles import color_bucket
from gavelcast.operators.cleaning import (
    blanks_to_null,
    deduplicate_keep_last,
    normalize_levels,
)
from gavelcast.operators.lots import (
    derive_lot_features,
    select_eligible,
    filter_usable_lots,
    with_auction_date,
    with_exclusion_reason,
    with_vehicle_age,
)
from gavelcast.settings import Eligibility
from gavelcast.sources.schemas import LOOKUP_TABLES
from gavelcast.sources.tables import Sources

ATTRIBUTES = [
    "remid",
    "patente",
    "loteid",
    "tipo",
    "marca",
    "modelo",
    "comb",
    "anio",
    "kilometraje",
    "minimo",
    "montomultas",
    "color",
    "cilindescripcion",
    "tracciondescripcion",
    "unidadnegociodescripcion",
    "transmisiondescripcion",
    "vpca",
    "antiguedad_vehiculo",
]


def eligible_lots(
    spark: SparkSession, data_dir: str, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Return lot rows eligible for training: confirmed, with non-null mileage, from past non-test vehicle auctions."""
    sources = Sources(spark, data_dir)
    lots = select_eligible(sources.lots, sources.auctions, rules)
    return lots.select(
        "loteid", "remid", "patente", "kilometraje", "remfecha", "ofertas"
    )


def eligibility_funnel(
    spark: SparkSession, data_dir: str, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Count lot rows and auctions by the first eligibility rule they fail, to explain training set exclusions."""
    sources = Sources(spark, data_dir)
    by_reason = with_exclusion_reason(sources.lots, sources.auctions, rules).groupBy(
        "reason"
    )
    counts = by_reason.agg(
        count("*").alias("n_rows"), count_distinct("remid").alias("n_auctions")
    )
    return counts.withColumn(
        "share", col("n_rows") / sources.lots.agg(count("*")).scalar()
    )


def lot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable lot rows enriched with lookup descriptions, normalized colour, fines and vehicle age."""
    sources = Sources(spark, data_dir).check(["lots", "auctions", *LOOKUP_TABLES])
    lots = with_auction_date(filter_usable_lots(sources.lots), sources.auctions)
    return with_vehicle_age(derive_lot_features(lots, sources.lookups)).select(
        *ATTRIBUTES
    )


def color_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw colour value with its normalized bucket and row count."""
    color_counts = (
        Sources(spark, data_dir).lots.groupBy("color").agg(count("*").alias("n_rows"))
    )
    return color_counts.select(
        "color", color_bucket(col("color")).alias("bucket"), "n_rows"
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string columns of every lot row, replacing empty and whitespace-only values with null."""
    lots = Sources(spark, data_dir).lots
    return blanks_to_null(
        lots.select(
            "loteid",
            "remid",
            *[name for name, dtype in lots.dtypes if dtype == "string"]
        )
    )


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine categorical columns of each usable lot row, normalized as in training and scoring."""
    sources = Sources(spark, data_dir).check(["lots", *LOOKUP_TABLES])
    lots = derive_lot_features(filter_usable_lots(sources.lots), sources.lookups)
    return normalize_levels(lots).select("remid", "loteid", *CATEGORICAL_COLUMNS)


def keep_last_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by auction, plate and lot, keeping the latest loaded row and counting the rows removed."""
    dedup_key = ["remid", "patente", "loteid"]
    lots = Sources(spark, data_dir).lots.select(
        *dedup_key, "estadobiendescripcion", "minimo", "ofertas", "fecha_carga"
    )
    return deduplicate_keep_last(lots, dedup_key, ["fecha_carga"], removed="n_removed")
