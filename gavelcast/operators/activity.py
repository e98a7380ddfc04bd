"""Classify and validate raw app events and aggregate them into interest curves.

The row-level functions support both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lead,
    lit,
    lower,
    sequence,
    trim,
    when,
)

from gavelcast.columns import (
    CURVE_DAY,
    FIRST_CURVE_DAY,
    CUMULATIVE_COLUMNS,
    VEHICLE_KEY,
)
from gavelcast.functions.dates import days_from_auction
from gavelcast.operators.curves import CURVE_KEY, vehicle_day_window
from gavelcast.operators.joins import filter_with_plate
from gavelcast.operators.lots import join_dated_auctions

VISIT = "visita"
BID = "oferta"
DOWNLOADS = ("descarga_cav", "descarga_insp")

# Maps each event type to the cumulative column it increments.
EVENT_TOTALS = {
    "visita": "acum_visitas_totales",
    "oferta": "acum_ofertas",
    "descarga_cav": "acum_descargascav",
    "descarga_insp": "acum_descargasinsptotales",
    "mi": "acum_mi",
}

DAILY_COUNTS = ["n_visits", "n_bids", "n_downloads", "n_other", "n_late"]

FIRST_ACTIVITY_DAY = -30
LATE_AFTER_HOURS = 24
IMPLAUSIBLE_AFTER_HOURS = 720

# 2^14 registers per visitor sketch give a standard error of about 0.8%.
SKETCH_BITS = 14


def event_type() -> Column:
    """Return the event type, trimmed and lowercased."""
    return lower(trim("tipo_evento"))


def with_status(events: DataFrame, auctions: DataFrame) -> DataFrame:
    """Normalize the event type and add ``status``: the first failed validation, or ``ok``."""
    event_time = col("ocurrido_en")
    has_invalid_time = (
        event_time.isNull()
        | (event_time > col("recibido_en"))
        | _is_delayed(IMPLAUSIBLE_AFTER_HOURS)
    )
    status = (
        when(col("remid").isNull() | col("patente").isNull(), "no_lot")
        .when(has_invalid_time, "bad_time")
        .when(event_type().isNull() | ~event_type().isin(*EVENT_TOTALS), "unknown_type")
        .when(col("_listed").isNull(), "unknown_auction")
        .otherwise("ok")
    )
    joined_df = events.join(
        auctions.select("remid", lit(True).alias("_listed")), "remid", "left"
    )
    return joined_df.withColumns(
        {"tipo_evento": event_type(), "status": status}
    ).select(*events.columns, "status")


def with_daily_count(events: DataFrame) -> DataFrame:
    """Add ``event_date`` and ``counted_in``, the daily metric name; drop events missing an auction or event time."""
    metric_name = (
        when(_is_delayed(LATE_AFTER_HOURS), "n_late")
        .when(event_type() == VISIT, "n_visits")
        .when(event_type() == BID, "n_bids")
        .when(event_type().isin(*DOWNLOADS), "n_downloads")
        .otherwise("n_other")
    )
    valid_df = events.where("remid IS NOT NULL AND ocurrido_en IS NOT NULL")
    return valid_df.withColumns(
        {"event_date": col("ocurrido_en").cast("date"), "counted_in": metric_name}
    )


def campaign_events(events: DataFrame, auctions: DataFrame) -> DataFrame:
    """Filter to events of known types in the 30 days up to their auction and add ``dias_remate``.

    Curves start on day -15, so earlier events are clamped to that day.
    """
    day = days_from_auction("ocurrido_en")
    known_type_df = events.withColumn("tipo_evento", event_type()).where(
        col("tipo_evento").isin(*EVENT_TOTALS)
    )
    return (
        join_dated_auctions(known_type_df, auctions)
        .where(day.between(FIRST_ACTIVITY_DAY, 0))
        .withColumn(CURVE_DAY, greatest(day, lit(FIRST_CURVE_DAY)))
        .drop("remfecha", "ocurrido_en")
    )


def cumulative_curve(events: DataFrame) -> DataFrame:
    """Build each vehicle's curve for days -15 to 0 from :func:`campaign_events`, deduplicating redelivered events.

    A visitor's first visit is treated as an extra event, so distinct visitors can also be computed as a running sum.
    """
    events = filter_with_plate(events)
    deduplicated_df = (
        events.select("evento_id", *CURVE_KEY, "tipo_evento")
        .distinct()
        .drop("evento_id")
    )
    first_visits_df = (
        identified_visits(events)
        .groupBy(*VEHICLE_KEY, "visitante_id")
        .agg(F.min(CURVE_DAY).alias(CURVE_DAY))
        .select(*CURVE_KEY, lit("first_visit").alias("tipo_evento"))
    )
    columns_by_type = {**EVENT_TOTALS, "first_visit": "acum_visitas_unicas"}
    daily_df = (
        deduplicated_df.unionByName(first_visits_df)
        .groupBy(*CURVE_KEY)
        .agg(
            *[
                count_if(col("tipo_evento") == type_name).alias(total)
                for type_name, total in columns_by_type.items()
            ]
        )
    )
    return _compute_cumulative_totals(daily_df)


def estimate_unique_visitors(events: DataFrame) -> DataFrame:
    """Estimate cumulative distinct ``visitors`` per auction for days -15 to 0 from :func:`campaign_events`.

    Each task shuffles only one fixed-size HyperLogLog sketch per auction and day, never the visitor IDs.
    """
    sketches_df = (
        identified_visits(events)
        .groupBy("remid", col(CURVE_DAY).alias("seen_on"))
        .agg(hll_sketch_agg("visitante_id", SKETCH_BITS).alias("sketch"))
        .withColumn(CURVE_DAY, explode(sequence(lit(FIRST_CURVE_DAY), lit(0))))
    )
    cumulative_sketch = hll_union_agg(
        when(col("seen_on") <= col(CURVE_DAY), col("sketch"))
    )
    # An unmerged sketch's estimate depends on input order; union it with itself to make it deterministic.
    visitors = hll_sketch_estimate(hll_union(cumulative_sketch, cumulative_sketch))
    return sketches_df.groupBy("remid", CURVE_DAY).agg(visitors.alias("visitors"))


def identified_visits(events: DataFrame) -> DataFrame:
    """Filter the output of :func:`campaign_events` to visits with a non-null visitor ID."""
    return events.where((col("tipo_evento") == VISIT) & col("visitante_id").isNotNull())


def _compute_cumulative_totals(daily_df: DataFrame) -> DataFrame:
    """Compute running totals for every day through day 0, forward-filling days without events."""
    day = col(CURVE_DAY)
    window = vehicle_day_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    span_start = when(lag(day).over(window).isNull(), FIRST_CURVE_DAY).otherwise(day)
    spans_df = daily_df.select(
        *VEHICLE_KEY,
        day.alias("busy_day"),
        sequence(span_start, lead(day, 1, 1).over(window) - 1).alias("span"),
        *[
            F.sum(total).over(cumulative_window).alias(total)
            for total in CUMULATIVE_COLUMNS
        ],
    )
    total_exprs = [
        f"if({CURVE_DAY} < busy_day, 0, {total}) AS {total}"
        for total in CUMULATIVE_COLUMNS
    ]
    return spans_df.withColumn(CURVE_DAY, explode("span")).selectExpr(
        *CURVE_KEY, *total_exprs
    )


def _is_delayed(hours: int) -> Column:
    return expr(f"recibido_en > ocurrido_en + INTERVAL {hours} HOURS")
