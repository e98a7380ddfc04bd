"""Interest curves: six running totals per vehicle and day relative to the auction.

The source contains duplicate and missing days. Window functions run only after aggregating to one row per
vehicle and day, so window partitions are bounded by the number of days regardless of duplicates.
"""

from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    last,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from gavelcast.columns import (
    CURVE_DAY,
    CUTOFF,
    FIRST_CURVE_DAY,
    VEHICLE_KEY_PLATE_FIRST,
    SERIES,
    CUMULATIVE_COLUMNS,
    VEHICLE_KEY,
    day_column,
    history_days,
    series_columns,
)
from gavelcast.functions.dates import days_from_auction
from gavelcast.operators.joins import skew_safe_left_join, filter_with_plate
from gavelcast.sources.library import distribute_library

CURVE_KEY = [*VEHICLE_KEY, CURVE_DAY]

# Maps each daily delta column to the cumulative column it is derived from.
DAILY_DELTA_COLUMNS = {"new_bids": "acum_ofertas", "new_visits": "acum_visitas_totales"}


def by_day(column: str, days: Iterable[int]) -> Column:
    """Aggregate ``column`` into an array of its maximum on each of ``days``, with null for days without a value."""
    max_exprs = ", ".join(
        f"max({column}) FILTER (WHERE {CURVE_DAY} <=> {day})" for day in days
    )
    return expr(f"array({max_exprs})")


def pivot_history(curve: DataFrame, cutoff_day: int) -> DataFrame:
    """Pivot the days before the cutoff into one row per vehicle with an array per series, such as ``vt_days``.

    All six series share one scan and one shuffle. Arrays are also cheap to carry through downstream joins.
    """
    days = history_days(cutoff_day)
    history_df = curve.where(col(CURVE_DAY).between(days[0], days[-1]))
    return history_df.groupBy(*VEHICLE_KEY).agg(
        *[by_day(total, days).alias(f"{name}_days") for name, total in SERIES.items()]
    )


def unpack_series_exprs(cutoff_day: int, earliest_cutoff: int = 0) -> list[str]:
    """Return SQL expressions that unpack the :func:`pivot_history` arrays into day columns, such as ``vt15``.

    Days on or after ``earliest_cutoff`` are null unless they precede the row's own ``dia_remate``.
    """
    days = history_days(cutoff_day)

    def build_day_expr(series: str, day: int) -> str:
        element = f"{series}_days[{days.index(day)}]"
        return (
            element
            if day < earliest_cutoff
            else f"if({day} < {CUTOFF}, {element}, NULL)"
        )

    return [
        f"{build_day_expr(series, day)} AS {day_column(series, day)}"
        for series in SERIES
        for day in days
    ]


def pack_series_exprs(cutoff_day: int) -> list[str]:
    """Return SQL expressions that pack the day columns into the :func:`pivot_history` arrays."""
    return [
        f"array({', '.join(series_columns(series, cutoff_day))}) AS {series}_days"
        for series in SERIES
    ]


def partial_pivot_by_day(curve: DataFrame, cutoff_day: int) -> DataFrame:
    """Pivot the curve map-side into wide feature rows. A vehicle may have several; take the maximum to merge them.

    ``reached`` flags rows that include the cutoff day. Each partition is first sorted by a hash of the vehicle key,
    so that a vehicle's rows are adjacent and collapse into one wide row instead of one each.
    """
    days = history_days(cutoff_day)
    cells = [(total, cutoff_day, total) for total in CUMULATIVE_COLUMNS]
    cells += [
        (total, day, day_column(series, day))
        for series, total in SERIES.items()
        for day in days
    ]
    schema_df = curve.selectExpr(
        *VEHICLE_KEY,
        *[f"{total} AS {name}" for total, _, name in cells],
        "true AS reached",
    )
    distribute_library(curve.sparkSession)
    sorted_df = curve.select(*CURVE_KEY, *CUMULATIVE_COLUMNS).sortWithinPartitions(
        xxhash64(*VEHICLE_KEY)
    )
    return sorted_df.mapInArrow(
        partial(map, partial(_pivot_batch, cells, cutoff_day)),
        schema_df.schema.toNullable(),
    )


def _pivot_batch(
    cells: list[tuple[str, int, str]], cutoff_day: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Pivot a batch to one row per vehicle, with the maximum for each (column, day, output name) in ``cells``."""
    daily = (
        pa.table(batch)
        .group_by(CURVE_KEY, use_threads=False)
        .aggregate([(total, "max") for total in CUMULATIVE_COLUMNS])
    )
    indexed = daily.append_column("row", pa.array(np.arange(len(daily))))
    vehicles = indexed.group_by(VEHICLE_KEY, use_threads=False).aggregate(
        [("row", "list")]
    )
    row_lists = vehicles["row_list"].combine_chunks()
    row_idx = row_lists.flatten().to_numpy()
    vehicle_idx = row_lists.value_parent_indices().to_numpy()
    days = daily[CURVE_DAY].to_numpy()[row_idx]

    def get_row_indices(day: int) -> pa.Array:
        indices = np.full(len(vehicles), -1)
        indices[vehicle_idx[days == day]] = row_idx[days == day]
        return pa.array(indices, mask=indices < 0)

    indices_by_day = {
        day: get_row_indices(day) for day in range(FIRST_CURVE_DAY, cutoff_day + 1)
    }
    columns = {key: vehicles[key].combine_chunks() for key in VEHICLE_KEY}
    totals = {
        total: daily[f"{total}_max"].combine_chunks() for total in CUMULATIVE_COLUMNS
    }
    columns |= {
        name: totals[total].take(indices_by_day[day]) for total, day, name in cells
    }
    return pa.record_batch(columns | {"reached": indices_by_day[cutoff_day].is_valid()})


def with_cutoff_totals(
    lots: DataFrame, curve: DataFrame, cutoff_days: Sequence[int], route: str = ""
) -> DataFrame:
    """Left join each lot to all curve rows for its ``dia_remate``; unmatched lots get null totals.

    If ``lots`` lacks that column, rows are produced for each of ``cutoff_days``. The join key is then the vehicle
    alone, so the next join on the same ``route`` can reuse the shuffle.
    """
    totals_df = curve.where(col(CURVE_DAY).isin(list(cutoff_days))).withColumnRenamed(
        CURVE_DAY, CUTOFF
    )
    if CUTOFF in lots.columns:
        return skew_safe_left_join(
            lots,
            totals_df.select(*VEHICLE_KEY, CUTOFF, *CUMULATIVE_COLUMNS),
            [*VEHICLE_KEY, CUTOFF],
        )
    cutoff_spec = CUTOFF, sorted(set(cutoff_days))
    return skew_safe_left_join(
        lots,
        totals_df.select(*VEHICLE_KEY, col(CUTOFF).cast("int"), *CUMULATIVE_COLUMNS),
        VEHICLE_KEY,
        cutoff_spec,
        route,
    )


def latest_statements(curve: DataFrame) -> DataFrame:
    """Deduplicate to the latest load per vehicle and day, taking the maximum of each total within that load.

    Safe to run incrementally: applying it to its own output plus new rows is equivalent to a full recompute.
    """
    agg_exprs = [
        F.max(struct("fecha_carga", total))[total].alias(total)
        for total in CUMULATIVE_COLUMNS
    ]
    latest_df = curve.groupBy(*VEHICLE_KEY_PLATE_FIRST, CURVE_DAY).agg(
        *agg_exprs, F.max("fecha_carga").alias("fecha_carga")
    )
    return latest_df.select(*CURVE_KEY, *CUMULATIVE_COLUMNS, "fecha_carga")


def forward_fill_series(curve: DataFrame, last_day: int) -> DataFrame:
    """Return a forward-filled array per vehicle and total for days -16 to ``last_day``, defaulting to 0.

    Day -16 also covers all earlier days. Bit ``n`` of ``stated`` is set if day ``-n`` has any row.
    """
    day = col(CURVE_DAY)
    baseline_day = FIRST_CURVE_DAY - 1
    df = filter_with_plate(curve).select(*CURVE_KEY, *CUMULATIVE_COLUMNS)
    latest_exprs = [
        F.max(when(col(total).isNotNull(), struct(day, total)))[total].alias(total)
        for total in CUMULATIVE_COLUMNS
    ]
    baseline_df = (
        df.where(day <= baseline_day)
        .groupBy(*VEHICLE_KEY_PLATE_FIRST)
        .agg(lit(baseline_day).alias(CURVE_DAY), *latest_exprs)
    )
    by_vehicle = (
        df.where(day.between(FIRST_CURVE_DAY, last_day))
        .unionByName(baseline_df)
        .groupBy(*VEHICLE_KEY)
    )
    observed_df = by_vehicle.agg(
        expr(f"bit_or(shiftleft(1, -{CURVE_DAY})) AS stated"),
        *[
            by_day(total, range(baseline_day, last_day + 1)).alias(total)
            for total in CUMULATIVE_COLUMNS
        ],
    )
    last_non_null_template = (
        "aggregate(slice({0}, 1, n), 0L, (known, later) -> coalesce(later, known))"
    )
    fill_template = (
        "transform({0}, (value, n) -> coalesce(value, " + last_non_null_template + "))"
    )
    return observed_df.withColumns(
        {total: expr(fill_template.format(total)) for total in CUMULATIVE_COLUMNS}
    )


def fill_gaps(curve: DataFrame, last_day: int) -> DataFrame:
    """Return a row per vehicle and day from -15 to ``last_day`` with forward-filled totals and bid and visit deltas."""
    days = posexplode(sequence(lit(FIRST_CURVE_DAY), lit(last_day))).alias(
        "day_before", CURVE_DAY
    )
    exploded_df = forward_fill_series(curve, last_day).select("*", days)
    return exploded_df.selectExpr(
        *CURVE_KEY,
        *[f"{total}[day_before + 1] AS {total}" for total in CUMULATIVE_COLUMNS],
        f"getbit(stated, -{CURVE_DAY}) = 0 AS filled",
        *[
            f"{total}[day_before + 1] - {total}[day_before] AS {delta}"
            for delta, total in DAILY_DELTA_COLUMNS.items()
        ],
    )


def audit_curves(curve: DataFrame) -> DataFrame:
    """Count each vehicle's missing, duplicate and conflicting days, decreases in total visits and late-arriving rows.

    ``curve`` must include ``remfecha``.
    """
    visits = col("acum_visitas_totales")
    day = col(CURVE_DAY)
    daily_df = (
        filter_with_plate(curve)
        .groupBy(*CURVE_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min(visits).alias("least"),
            F.max(visits).alias("most"),
            F.sum((days_from_auction("fecha_carga") > day).cast("bigint")).alias(
                "n_late"
            ),
        )
    )
    previous_visits = last("most", ignorenulls=True).over(
        vehicle_day_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_df.withColumn("previous", previous_visits)
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            (F.max(day).cast("bigint") - F.min(day) + 1 - count("*")).alias(
                "n_missing_days"
            ),
            count_if(col("n_rows") > 1).alias("n_repeated_days"),
            count_if(col("least") < col("most")).alias("n_conflicting_days"),
            count_if(col("most") < col("previous")).alias("n_falls"),
            F.sum("n_late").alias("n_late_rows"),
        )
    )


def vehicle_day_window() -> WindowSpec:
    """Return a window partitioned by vehicle and ordered by day. Assumes one row per vehicle and day."""
    return Window.partitionBy(*VEHICLE_KEY_PLATE_FIRST).orderBy(CURVE_DAY)
