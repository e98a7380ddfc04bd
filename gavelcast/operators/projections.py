"""External bid forecasts supplied by another team. A vehicle can have zero or more."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gavelcast.columns import VEHICLE_KEY
from gavelcast.functions.numbers import finite_or_null
from gavelcast.operators.joins import join_by_vehicle


def finite_projection() -> Column:
    """Return the forecast if finite, otherwise null, because ``max`` treats NaN as the largest value."""
    return finite_or_null(col("proyeccion_bi"))


def get_max_projections(projections: DataFrame) -> DataFrame:
    """Return each vehicle's maximum finite ``proyeccion_bi`` (null if none) and total count, ``n_projections``."""
    return projections.groupBy(*VEHICLE_KEY).agg(
        F.max(finite_projection()).alias("proyeccion_bi"),
        count("*").alias("n_projections"),
    )


def with_forecast(
    lots: DataFrame, projections: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the vehicle's maximum forecast as ``forecast``. By default, lots without one are dropped."""
    forecasts = get_max_projections(projections).select(
        *VEHICLE_KEY, col("proyeccion_bi").alias("forecast")
    )
    return join_by_vehicle(lots, forecasts.where("forecast IS NOT NULL"), how)
