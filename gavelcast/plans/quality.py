"""Data quality audits for source issues that would silently degrade the model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from gavelcast.columns import (
    CURVE_DAY,
    FIRST_CURVE_DAY,
    VEHICLE_KEY_PLATE_FIRST,
    VEHICLE_KEY,
    check_cutoff_day,
)
from gavelcast.functions.dates import days_from_auction
from gavelcast.operators import checks
from gavelcast.operators.curves import audit_curves
from gavelcast.operators.joins import filter_with_plate
from gavelcast.operators.lots import (
    join_eligible_auctions,
    select_eligible,
    filter_usable_lots,
    with_auction_date,
)
from gavelcast.operators.projections import get_max_projections, finite_projection
from gavelcast.session import parallel_map, create_local_df
from gavelcast.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF_DAY, Eligibility
from gavelcast.sources.schemas import FEATURE_TABLES
from gavelcast.sources.tables import Sources
from gavelcast.sources.workspace import write_result, scratch_path


def validate_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count orphaned rows, duplicate keys and invalid values; quarantine failed rows under ``output``, by table.

    A schema mismatch, or a duplicate id in the auctions or a lookup table, fails the job instead.
    """
    sources = Sources(spark, data_dir).check(FEATURE_TABLES)
    output = output or scratch_path(spark, "quarantine")
    flagged = {
        "lots": checks.check_lots(sources.lots, sources.auctions, sources.lookups),
        "kpi_curve": checks.check_curve(sources.curve, sources.lots),
        "bi_projections": checks.check_projections(sources.projections, sources.lots),
    }

    def quarantine_failed_rows(table: str) -> list[tuple[str, int, int]]:
        failed_rows = checks.get_failed_rows(flagged[table], checks.CHECKS[table])
        quarantined = write_result(
            failed_rows, f"quarantined {table}", f"{output}/{table}"
        )
        failure_counts = dict(quarantined.groupBy("check_name").count().collect())
        n_checked = sources.table(table).count()
        return [
            (check, n_checked, failure_counts.get(check, 0))
            for check in checks.CHECKS[table]
        ]

    counts = [
        row
        for rows in parallel_map(spark, quarantine_failed_rows, flagged)
        for row in rows
    ]
    return create_local_df(
        spark, counts, "check_name string, n_checked bigint, n_failed bigint"
    )


def feature_join_audit(
    spark: SparkSession, data_dir: str, cutoff_day: int = DEFAULT_CUTOFF_DAY
) -> DataFrame:
    """Count, per auction, lots with no curve or projection (zero-filled for scoring) and lots with join fan-out.

    Every table is aggregated to one row per vehicle before the joins, so the audit itself does not fan out.
    """
    sources = Sources(spark, data_dir)
    day = col(CURVE_DAY)
    curve = (
        filter_with_plate(sources.curve)
        .where(day.between(FIRST_CURVE_DAY, check_cutoff_day(cutoff_day)))
        .groupBy(*VEHICLE_KEY)
        .agg(
            count_if(day == cutoff_day).alias("at_cutoff"),
            count_if(day < cutoff_day).alias("earlier"),
        )
    )
    vehicles = (
        filter_usable_lots(sources.lots)
        .groupBy(*VEHICLE_KEY)
        .agg(count("*").alias("lots"))
        .join(curve, VEHICLE_KEY, "left")
        .join(
            get_max_projections(filter_with_plate(sources.projections)),
            VEHICLE_KEY,
            "left",
        )
        .fillna(0, ["at_cutoff", "earlier"])
    )
    per_lot_exprs = {
        "n_lots": "1",
        "n_without_cutoff": "int(at_cutoff = 0)",
        "n_multiplied": "int(at_cutoff > 1)",
        "n_feature_rows": "greatest(at_cutoff, 1)",
        "n_without_history": "int(earlier = 0)",
        "n_without_projection": "int(proyeccion_bi IS NULL)",
    }
    agg_exprs = [
        F.expr(f"sum(lots * {expr}) AS {name}") for name, expr in per_lot_exprs.items()
    ]
    return vehicles.groupBy("remid").agg(*agg_exprs)


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Compare each training vehicle's values as loaded by the cut-off day with the values used in training.

    A difference indicates data leakage: the model trains on information that is unavailable at inference time.
    """
    sources = Sources(spark, data_dir)
    auctions, day = sources.auctions, col(CURVE_DAY)
    loaded_by_cutoff = days_from_auction("fecha_carga") <= check_cutoff_day(cutoff_day)
    curve = (
        join_eligible_auctions(sources.curve.where(day <= cutoff_day), auctions, rules)
        .groupBy(*VEHICLE_KEY_PLATE_FIRST)
        .agg(
            F.max(when(loaded_by_cutoff, struct(day, "acum_ofertas"))).alias("bids"),
            F.max(when(loaded_by_cutoff, struct(day, "acum_visitas_totales"))).alias(
                "visits"
            ),
            F.max(when(day == cutoff_day, col("acum_ofertas"))).alias("bids_hindsight"),
        )
    )
    projections = (
        join_eligible_auctions(sources.projections, auctions, rules)
        .groupBy(*VEHICLE_KEY_PLATE_FIRST)
        .agg(
            F.max(when(loaded_by_cutoff, finite_projection())).alias(
                "projection_known"
            ),
            F.max(finite_projection()).alias("projection_hindsight"),
        )
    )
    vehicles = (
        filter_with_plate(select_eligible(sources.lots, auctions, rules))
        .select(*VEHICLE_KEY_PLATE_FIRST)
        .distinct()
    )
    joined = vehicles.join(curve, VEHICLE_KEY, "left").join(
        projections, VEHICLE_KEY, "left"
    )
    return joined.selectExpr(
        *VEHICLE_KEY,
        f"bids.{CURVE_DAY} AS day_used",
        "bids.acum_ofertas AS bids_known",
        "visits.acum_visitas_totales AS visits_known",
        "projection_known",
        "bids_hindsight",
        "projection_hindsight",
        "NOT (bids.acum_ofertas <=> bids_hindsight AND projection_known <=> projection_hindsight) AS differs",
    )


def kpi_curve_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each vehicle's curve for gaps, duplicate or conflicting days, decreasing visit totals and late rows."""
    sources = Sources(spark, data_dir)
    return audit_curves(with_auction_date(sources.curve, sources.auctions))


def final_bid_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile final bid counts between the lots and the curve, counting vehicles by past auction and status."""
    sources = Sources(spark, data_dir)
    closing_curve = sources.curve.where(f"{CURVE_DAY} = 0 AND acum_ofertas IS NOT NULL")
    bid_counts = sources.lots.selectExpr(
        *VEHICLE_KEY, "bigint(coalesce(ofertas, 0)) AS lot"
    ).unionByName(
        closing_curve.selectExpr(*VEHICLE_KEY, "acum_ofertas AS curve"),
        allowMissingColumns=True,
    )
    final_bids = filter_with_plate(bid_counts).join(
        sources.auctions.where(col("remfecha") <= as_of), "remid", "left_semi"
    )
    vehicles = final_bids.groupBy(*VEHICLE_KEY).agg(
        F.max("lot").alias("lot"), F.max("curve").alias("curve")
    )

    lot_bids = col("lot")
    curve_bids = col("curve")
    status = (
        when(curve_bids.isNull(), "only_lot")
        .when(lot_bids.isNull(), "only_curve")
        .when(lot_bids > curve_bids, "lot_higher")
        .when(lot_bids < curve_bids, "curve_higher")
        .otherwise("equal")
    )
    return vehicles.groupBy("remid", status.alias("status")).agg(
        count("*").alias("n_vehicles"),
        F.sum(F.abs(lot_bids - curve_bids)).alias("bid_gap"),
    )
