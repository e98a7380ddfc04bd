"""Build the wide feature rows, using the same code for training and scoring."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from gavelcast.columns import (
    CURVE_DAY,
    CUTOFF,
    SERIES,
    CUMULATIVE_COLUMNS,
    VEHICLE_KEY,
    check_cutoff_day,
)
from gavelcast.operators.cleaning import blanks_to_null
from gavelcast.operators.curves import (
    CURVE_KEY,
    pivot_history,
    unpack_series_exprs,
    with_cutoff_totals,
)
from gavelcast.operators.joins import join_null_safe, join_by_vehicle
from gavelcast.operators.market import MODEL_KEY, auction_mix, price_concentration
from gavelcast.operators.projections import get_max_projections
from gavelcast.session import run_concurrently
from gavelcast.sources.workspace import materialize_lookup, materialize

BY_VEHICLE = "vehicle"


def with_market_features(
    df: DataFrame,
    offered_lots: DataFrame,
    projections: DataFrame,
    *vehicle_tables: DataFrame,
    multiply: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add competition features computed from ``offered_lots``, and the external forecast (0 if missing).

    ``df`` must already have the derived lot features. ``vehicle_tables`` are additional tables with one row
    per vehicle. All per-vehicle tables are aggregated on the same key, so they are combined without another
    shuffle and then joined to ``df`` once. ``multiply`` is applied just before that join, so rows replicated
    by a join on the :data:`BY_VEHICLE` route are not shuffled.
    """
    mix, vehicle_features = run_concurrently(
        df.sparkSession,
        lambda: materialize_lookup(auction_mix(offered_lots), "auction-mix"),
        lambda: price_concentration(offered_lots),
    )
    for table in (
        get_max_projections(projections).drop("n_projections"),
        *vehicle_tables,
    ):
        vehicle_features = vehicle_features.join(table, VEHICLE_KEY, "left")
    joined = join_by_vehicle(
        multiply(join_null_safe(df, mix, MODEL_KEY)), vehicle_features, route=BY_VEHICLE
    )
    return joined.withColumn("proyeccion_bi", coalesce("proyeccion_bi", lit(0.0)))


def assemble_features(
    lots: DataFrame,
    curve: DataFrame,
    projections: DataFrame,
    cutoff_days: Sequence[int],
) -> DataFrame:
    """Add market, forecast and curve features to ``lots`` for each cut-off day (``dia_remate``).

    ``lots`` must contain complete auctions and already have the derived lot features.

    A row is repeated for each matching curve row on its cut-off day. Market features are computed from
    ``lots``, so this fan-out does not affect them. The history is pivoted once, for the latest cut-off, and
    masked for earlier cut-offs to prevent leakage. Blank strings are converted to null only after all joins.

    The narrow lot and cut-off rows are materialized first, so the lots source is scanned once and the curve twice.
    """
    days = sorted({check_cutoff_day(day) for day in cutoff_days})
    at_cutoff = curve.where(col(CURVE_DAY).isin(days)).select(
        *CURVE_KEY, *CUMULATIVE_COLUMNS
    )
    base_lots, cutoff_totals = run_concurrently(
        lots.sparkSession,
        lambda: materialize(lots, "lots"),
        lambda: materialize(at_cutoff, "cutoff-totals"),
    )
    add_cutoff_totals = partial(
        with_cutoff_totals, curve=cutoff_totals, cutoff_days=days, route=BY_VEHICLE
    )
    history = pivot_history(curve, days[-1])
    features = with_market_features(
        base_lots.drop(CUTOFF),
        base_lots,
        projections,
        history,
        multiply=add_cutoff_totals,
    )
    array_columns = ", ".join(f"{series}_days" for series in SERIES)
    return blanks_to_null(features).selectExpr(
        f"* EXCEPT ({array_columns})", *unpack_series_exprs(days[-1], days[0])
    )
