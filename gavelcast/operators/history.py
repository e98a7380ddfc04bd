"""Point-in-time lot features from earlier auctions, with no leakage from the same or later auctions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lit,
    row_number,
    struct,
    unix_date,
)

from gavelcast.operators.joins import join_null_safe
from gavelcast.operators.ranking import sort_into_blocks
from gavelcast.sources.workspace import materialize_lookup


def with_trailing_sums(
    lots: DataFrame,
    group_cols: Sequence[str],
    sum_exprs: Mapping[str, Column],
    nearest_days: int,
    farthest_days: int | None = None,
) -> DataFrame:
    """Add trailing sums of ``sum_exprs`` over lots with the same ``group_cols``.

    The window covers auctions from ``farthest_days`` to ``nearest_days`` days earlier, inclusive, and sums
    are null if it is empty. It runs over one pre-aggregated row per auction date instead of individual lots.
    """
    keys = [*group_cols, "remfecha"]
    daily_sums = lots.groupBy(*keys).agg(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    start = Window.unboundedPreceding if farthest_days is None else -farthest_days
    trailing_window = (
        Window.partitionBy(*group_cols)
        .orderBy(unix_date("remfecha"))
        .rangeBetween(start, -nearest_days)
    )
    trailing_sums = daily_sums.withColumns(
        {name: F.sum(name).over(trailing_window) for name in sum_exprs}
    )
    return join_null_safe(
        lots, materialize_lookup(trailing_sums, "trailing-sums"), keys
    )


def with_previous_attempt(
    lots: DataFrame, vehicle_col: str, order_by: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Add a per-vehicle row number, ``attempt``, and a struct of the preceding row's values, ``previous``.

    The struct holds the ``order_by`` and ``lag_cols`` columns. ``order_by`` must be unique within a vehicle.
    To handle skew, rows are sorted into equally sized blocks so that one vehicle can span many tasks. Each
    block then needs only the last row of the preceding block.
    """
    record = struct(*order_by, *lag_cols)
    block_window = Window.partitionBy("block", vehicle_col).orderBy("position")
    sorted_lots = sort_into_blocks(lots, [vehicle_col, *order_by])
    block_attempts = sorted_lots.withColumns(
        {
            "attempt": row_number().over(block_window),
            "previous": lag(record).over(block_window),
        }
    )

    block_stats = sorted_lots.groupBy("block", vehicle_col).agg(
        count("*").alias("_rows"), F.max(record).alias("_last")
    )
    preceding_window = (
        Window.partitionBy(vehicle_col)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = block_stats.select(
        "block",
        vehicle_col,
        F.sum("_rows").over(preceding_window).alias("_rows"),
        last("_last").over(preceding_window).alias("_last"),
    ).where("_rows IS NOT NULL")

    return join_null_safe(
        block_attempts,
        materialize_lookup(block_offsets, "continued-vehicles"),
        ["block", vehicle_col],
    ).select(
        *lots.columns,
        (col("attempt") + coalesce("_rows", lit(0))).cast("int").alias("attempt"),
        coalesce("previous", "_last").alias("previous"),
    )
