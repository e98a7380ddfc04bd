"""Competition features for each lot within its auction, by model, brand and price.

Input lots must already have the derived lot features. Counts are aggregated first and then joined back,
because a window partitioned by auction would put the largest auction into a single task.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log

from gavelcast.columns import VEHICLE_KEY
from gavelcast.functions.numbers import is_finite
from gavelcast.operators.joins import join_null_safe
from gavelcast.operators.ranking import running_totals
from gavelcast.sources.workspace import materialize_lookup

MODEL_KEY = ["remid", "marca", "modelo"]
FAMILY_KEY = ["remid", "tipo"]
PRICE_KEY = [*FAMILY_KEY, "vpca"]

# Lower and upper bounds on a competitor's price, as multiples of the lot's own price.
PRICE_BAND = (0.9, 1.1)

# Log-scale width of a price bin in the estimate. The error at the band edges is under 0.6%.
PRICE_STEP = 0.005


def brand_counts(lots: DataFrame) -> DataFrame:
    """Count lots per auction and brand as ``n_lots``, treating null as a separate brand."""
    return lots.groupBy("remid", "marca").agg(count("*").alias("n_lots"))


def with_brand_share(counts: DataFrame) -> DataFrame:
    """Add each brand's share of its auction to the output of :func:`brand_counts`."""
    totals = counts.groupBy("remid").agg(F.sum("n_lots").alias("_total"))
    return (
        join_null_safe(counts, totals, ["remid"])
        .withColumn("share_marca", col("n_lots") / col("_total"))
        .drop("_total")
    )


def brand_concentration(counts: DataFrame) -> DataFrame:
    """Compute each auction's lot count, brand count and Herfindahl index from :func:`brand_counts`."""
    # Use decimals: squaring counts in the billions overflows 64 bits, and decimal sums are order-independent.
    n_lots = col("n_lots").cast("decimal(18, 0)")
    total = F.sum("n_lots").cast("double")
    return counts.groupBy("remid").agg(
        F.sum("n_lots").alias("n_lots"),
        count("*").alias("n_brands"),
        (F.sum(n_lots * n_lots).cast("double") / (total * total)).alias(
            "hhi_marca_remate"
        ),
    )


def auction_mix(lots: DataFrame) -> DataFrame:
    """Count lots per auction, brand and model, and add the auction's size and brand concentration."""
    model_totals = lots.groupBy(*MODEL_KEY).agg(
        count("*").alias("cant_similares_en_remate")
    )
    brand_totals = model_totals.groupBy("remid", "marca").agg(
        F.sum("cant_similares_en_remate").alias("n_lots")
    )
    auction_stats = brand_concentration(brand_totals).selectExpr(
        "remid", "n_lots AS cant_lotes_en_remate", "hhi_marca_remate"
    )
    return join_null_safe(model_totals, auction_stats, ["remid"])


def competitors_by_price(lots: DataFrame) -> DataFrame:
    """Count ``competitors`` within the price band (inclusive) for each auction, family and price.

    Uses a sweep line to avoid a self-join. Each distinct price emits three points: its lot count and the two
    bounds of its band. The competitor count is the difference between the running totals at the bounds.
    """
    price = col("vpca")
    price_counts = (
        lots.where(col("tipo").isNotNull() & (price >= 0) & is_finite(price))
        .groupBy(*PRICE_KEY)
        .count()
    )
    low, high = PRICE_BAND
    points = price_counts.selectExpr(
        *PRICE_KEY,
        f"stack(3, vpca * {low}D, -1, 0L, vpca, 0, count, vpca * {high}D, 1, 0L) AS (point, edge, lots)",
    )
    edge_totals = running_totals(
        points, FAMILY_KEY, "point", "lots", then_by=["edge"]
    ).where("edge != 0")
    return edge_totals.groupBy(*PRICE_KEY).agg(
        F.sum(col("edge") * col("running")).alias("competitors")
    )


def price_concentration(lots: DataFrame) -> DataFrame:
    """Sum :func:`competitors_by_price` over each vehicle's rows. The sum is null if none has a family and price."""
    competitors = materialize_lookup(competitors_by_price(lots), "competitors")
    joined = join_null_safe(lots.select("patente", *PRICE_KEY), competitors, PRICE_KEY)
    return joined.groupBy(*VEHICLE_KEY).agg(
        F.sum("competitors").alias("concentracion_tipo_vpca")
    )


def with_estimated_competitors(lots: DataFrame) -> DataFrame:
    """Keep lots with a family and a positive price, and estimate ``competitors`` from log-scale price bins.

    The histogram size does not grow with the number of lots or distinct prices.
    """
    price = col("vpca")
    priced_lots = lots.where(col("tipo").isNotNull() & (price > 0) & is_finite(price))
    binned_lots = priced_lots.withColumn("_step", floor(log(price) / PRICE_STEP))
    keys = [*FAMILY_KEY, "_step"]
    low, high = (round(math.log(bound) / PRICE_STEP) for bound in PRICE_BAND)
    band_window = (
        Window.partitionBy(*FAMILY_KEY).orderBy("_step").rangeBetween(low, high)
    )
    histogram = (
        binned_lots.groupBy(*keys)
        .count()
        .select(*keys, F.sum("count").over(band_window).alias("competitors"))
    )
    return join_null_safe(
        binned_lots, materialize_lookup(histogram, "price-steps"), keys
    ).drop("_step")
