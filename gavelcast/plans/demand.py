"""Demand reports for the sales and marketing teams: bid pacing, low-interest lots and historical demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    posexplode,
)

from gavelcast.columns import (
    CURVE_DAY,
    FIRST_CURVE_DAY,
    LABEL,
    VEHICLE_KEY,
    check_cutoff_day,
)
from gavelcast.functions.numbers import finite_or_null
from gavelcast.functions.vehicles import vehicle_identity
from gavelcast.ml.effects import fit_crossed_factors
from gavelcast.operators.cleaning import deduplicate_keep_last, normalize_levels
from gavelcast.operators.curves import by_day
from gavelcast.operators.history import with_previous_attempt, with_trailing_sums
from gavelcast.operators.joins import join_null_safe, join_by_vehicle, filter_with_plate
from gavelcast.operators.lots import (
    get_current_lots,
    derive_lot_features,
    join_dated_auctions,
    select_eligible,
)
from gavelcast.operators.market import FAMILY_KEY
from gavelcast.operators.ranking import median, running_totals
from gavelcast.settings import DEFAULT_CUTOFF_DAY, Eligibility
from gavelcast.sources.tables import Sources
from gavelcast.sources.workspace import materialize_lookup, materialize


def bid_pacing_curve(
    spark: SparkSession, data_dir: str, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Compute the cumulative share of final bids by day and vehicle family, to help choose the cut-off day."""
    sources = Sources(spark, data_dir)
    lots = _normalized_eligible_lots(sources, rules, "tipo").where(col(LABEL) > 0)
    # Aggregate to one row per vehicle to keep the join small, then explode into daily rows.
    curve = sources.curve.where(col(CURVE_DAY).between(FIRST_CURVE_DAY, 0))
    bids = curve.groupBy(*VEHICLE_KEY).agg(
        by_day("acum_ofertas", range(FIRST_CURVE_DAY, 1)).alias("by_day")
    )
    observations = (
        join_by_vehicle(lots, bids, "inner")
        .select("tipo", LABEL, posexplode("by_day").alias("position", "bids"))
        .where("bids IS NOT NULL")
        .withColumns(
            {
                CURVE_DAY: col("position") + FIRST_CURVE_DAY,
                "share": col("bids") / col(LABEL),
            }
        )
    )
    group_cols = ["tipo", CURVE_DAY]
    counts = observations.groupBy(*group_cols, "share").agg(
        count("*").alias("lots"),
        F.sum("bids").alias("bids"),
        F.sum(LABEL).alias("final_bids"),
    )
    ranked = running_totals(
        materialize(counts, "pacing-counts"), group_cols, "share", "lots"
    )
    return ranked.groupBy(*group_cols).agg(
        F.sum("lots").alias("n_lots"),
        (F.sum("bids") / F.sum("final_bids")).alias("pooled_share"),
        median("share").alias("median_share"),
    )


def low_interest_watchlist(
    spark: SparkSession, data_dir: str, cutoff_day: int = DEFAULT_CUTOFF_DAY
) -> DataFrame:
    """Return current lots that need marketing: no bids by the cut-off day and visits below their family's median."""
    sources = Sources(spark, data_dir)
    interest = (
        sources.curve.where(col(CURVE_DAY) <= check_cutoff_day(cutoff_day))
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.max("acum_ofertas").alias("bids"),
            F.max("acum_visitas_totales").alias("visits"),
        )
        .where("bids IS NOT NULL AND visits IS NOT NULL")
    )
    lots = normalize_levels(
        derive_lot_features(
            get_current_lots(sources.lots, "patente", "familiadescripcion")
        ),
        ["tipo"],
    )
    joined = join_by_vehicle(lots, interest, "inner")
    lot_metrics = materialize(
        joined.select("loteid", *FAMILY_KEY, "visits", "bids"), "lot-interest"
    )

    ranked = running_totals(
        lot_metrics.groupBy(*FAMILY_KEY, "visits").count(),
        FAMILY_KEY,
        "visits",
        "count",
    )
    peer_stats = ranked.groupBy(*FAMILY_KEY).agg(
        F.sum("count").alias("n_peers"), median("visits").alias("peer_median")
    )
    no_bid_lots = lot_metrics.where("bids = 0").drop("bids")
    return join_null_safe(
        no_bid_lots, materialize_lookup(peer_stats, "peer-medians"), FAMILY_KEY
    ).where("visits < peer_median")


def relisted_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track plates across auctions, returning each current lot's attempt number and its previous attempt's result."""
    sources = Sources(spark, data_dir)
    lots = (
        join_dated_auctions(
            derive_lot_features(
                get_current_lots(sources.lots, "patente", "minimo", LABEL)
            ),
            sources.auctions,
        )
        .select(
            "loteid",
            "remid",
            vehicle_identity(col("patente")).alias("vehicle"),
            "remfecha",
            "minimo",
            LABEL,
        )
        .where("vehicle IS NOT NULL")
    )
    return with_previous_attempt(
        lots, "vehicle", ["remfecha", "loteid"], ["minimo", LABEL]
    ).selectExpr(
        "loteid",
        "remid",
        "vehicle",
        "attempt",
        *[
            f"previous.{name} AS previous_{name}"
            for name in ("loteid", "minimo", LABEL)
        ],
        "datediff(remfecha, previous.remfecha) AS days_since",
    )


def model_demand_history(
    spark: SparkSession,
    data_dir: str,
    days_back: int = 365,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Compute trailing bid statistics for each eligible lot's brand and model, from auctions closed by its cut-off."""
    model_key = ["marca", "modelo"]
    lots = _normalized_eligible_lots(Sources(spark, data_dir), rules, *model_key)
    sum_exprs = {
        "lots": lit(1),
        "bids": col(LABEL),
        "without_bids": (col(LABEL) == 0).cast("int"),
    }
    return with_trailing_sums(
        lots, model_key, sum_exprs, 1 - check_cutoff_day(cutoff_day), days_back
    ).selectExpr(
        "remid",
        "loteid",
        "coalesce(lots, 0) AS n_history",
        "bids / lots AS mean_bids",
        "without_bids / lots AS no_bid_share",
    )


def approx_frequent_models(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the brand and model pairs that account for at least ``min_share`` of app events.

    Deduplicating redelivered events is the only large shuffle. The data is then reduced to a count per vehicle,
    so an approximate sketch would save nothing and the counts are exact.
    """
    sources = Sources(spark, data_dir)
    traffic = (
        filter_with_plate(sources.activity)
        .select("evento_id", *VEHICLE_KEY)
        .distinct()
        .groupBy(*VEHICLE_KEY)
        .count()
    )
    model_key = ["marca", "modelo"]
    order_cols = ["fecha_carga", "loteid"]
    listings = deduplicate_keep_last(
        filter_with_plate(derive_lot_features(sources.lots)).select(
            *VEHICLE_KEY, *order_cols, *model_key
        ),
        VEHICLE_KEY,
        order_cols,
    )
    by_model = normalize_levels(traffic.join(listings, VEHICLE_KEY), model_key).groupBy(
        *model_key
    )
    counts = materialize(
        by_model.agg(F.sum("count").alias("n_events")), "model-traffic"
    )
    return counts.where(
        col("n_events") / counts.agg(F.sum("n_events")).scalar() >= min_share
    )


def auction_brand_effects(
    spark: SparkSession,
    data_dir: str,
    passes: int = 10,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Estimate auction and brand effects on demand as multiplicative factors on the mean bid count."""
    lots = _normalized_eligible_lots(
        Sources(spark, data_dir), rules, "marca"
    ).withColumn(LABEL, greatest(LABEL, lit(0)))
    auction_factors, brand_factors = fit_crossed_factors(
        lots, "remid", "marca", LABEL, passes
    )
    return auction_factors.selectExpr(
        "'auction' AS kind", "string(remid) AS member", "n_rows", "factor"
    ).union(brand_factors.selectExpr("'brand'", "marca", "n_rows", "factor"))


def reserve_price_response(
    spark: SparkSession, data_dir: str, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Aggregate bids by vehicle family and ratio of reserve price to price level, to help set reserve prices.

    ``reserve_percent`` is that ratio as a percentage, rounded down to a multiple of 10 and capped at 100.
    Lots are excluded unless both prices are positive and finite.
    """
    lots = _normalized_eligible_lots(Sources(spark, data_dir), rules, "tipo")
    reserve_price = finite_or_null(col("minimo"))
    price_level = finite_or_null(col("vpca"))
    reserve_percent = (
        floor(least(reserve_price / price_level, lit(1.0)) * 10) * 10
    ).cast("int")
    priced_lots = lots.where((reserve_price > 0) & (price_level > 0))
    return priced_lots.groupBy("tipo", reserve_percent.alias("reserve_percent")).agg(
        count("*").alias("n_lots"),
        avg(LABEL).alias("mean_bids"),
        (count_if(col(LABEL) == 0) / count("*")).alias("no_bid_share"),
    )


def _normalized_eligible_lots(
    sources: Sources, rules: Eligibility, *categorical_cols: str
) -> DataFrame:
    return normalize_levels(
        derive_lot_features(select_eligible(sources.lots, sources.auctions, rules)),
        categorical_cols,
    )
