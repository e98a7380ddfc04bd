"""Row-level data quality checks for source tables. Each check adds a boolean column that is true on failure."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from gavelcast.columns import VEHICLE_KEY
from gavelcast.functions.numbers import finite_or_null
from gavelcast.functions.text import null_if_blank
from gavelcast.operators.curves import CURVE_KEY
from gavelcast.operators.joins import join_null_safe, filter_with_plate
from gavelcast.operators.projections import finite_projection

# Check names by source table.
CHECKS = {
    "lots": [
        "lot_without_auction",
        "lot_repeated_id",
        "lot_blank_plate",
        "lot_unknown_code",
        "lot_bad_price",
    ],
    "kpi_curve": ["curve_repeated_day", "curve_without_lot"],
    "bi_projections": ["projection_not_finite", "projection_without_lot"],
}


def check_lots(
    lots: DataFrame, auctions: DataFrame, lookups: Sequence[DataFrame]
) -> DataFrame:
    """Flag lots with an unmatched foreign key, a duplicate ID, a blank plate or an invalid price."""
    df = _flag_matching_keys(
        lots, _find_duplicate_keys(lots, ["loteid"]), "lot_repeated_id"
    )
    df = _flag_matching_keys(df, auctions.select("remid"), "_known_remid")
    lookup_keys = [lookup.columns[0] for lookup in lookups]
    for key, lookup in zip(lookup_keys, lookups):
        df = _flag_matching_keys(df, lookup.select(key), f"_known_{key}")
    unknown_code_conditions = [
        col(key).isNotNull() & ~col(f"_known_{key}") for key in lookup_keys
    ]
    flagged_df = df.withColumns(
        {
            "lot_without_auction": ~col("_known_remid"),
            "lot_blank_plate": null_if_blank(col("patente")).isNull(),
            "lot_unknown_code": reduce(or_, unknown_code_conditions, lit(False)),
            "lot_bad_price": coalesce(finite_or_null(col("vpca")) <= 0, lit(True)),
        }
    )
    return flagged_df.select(*lots.columns, *CHECKS["lots"])


def check_curve(curve: DataFrame, lots: DataFrame) -> DataFrame:
    """Flag curve rows with a duplicate (vehicle, day) key or no matching lot."""
    df = _flag_matching_keys(
        curve, _find_duplicate_keys(curve, CURVE_KEY), "curve_repeated_day"
    )
    return _flag_orphans(df, lots, "curve_without_lot")


def check_projections(projections: DataFrame, lots: DataFrame) -> DataFrame:
    """Flag projections that are not finite numbers or have no matching lot."""
    df = projections.withColumn("projection_not_finite", finite_projection().isNull())
    return _flag_orphans(df, lots, "projection_without_lot")


def get_failed_rows(flagged_df: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Return one row per source row and failed check, with the source columns and ``check_name``."""
    failed_checks = array_compact(array(*[when(col(check), check) for check in checks]))
    return (
        flagged_df.where(" OR ".join(checks))
        .withColumn("check_name", explode(failed_checks))
        .drop(*checks)
    )


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).count().where("count > 1").drop("count")


def _flag_matching_keys(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``keys_df``, which must have distinct keys."""
    joined_df = join_null_safe(
        df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns
    )
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def _flag_orphans(df: DataFrame, lots: DataFrame, flag_col: str) -> DataFrame:
    return _flag_matching_keys(
        df, filter_with_plate(lots).select(*VEHICLE_KEY).distinct(), flag_col
    ).withColumn(flag_col, ~col(flag_col))
