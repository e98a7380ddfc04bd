"""Jobs and reports for the interest curves, their underlying app events and the external forecasts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from gavelcast.columns import (
    CURVE_DAY,
    CUMULATIVE_COLUMNS,
    VEHICLE_KEY,
    check_cutoff_day,
)
from gavelcast.functions.dates import timestamp_ntz_literal
from gavelcast.ml.shapes import fit_centroids, visit_shapes, with_nearest_centroid
from gavelcast.operators import activity, curves
from gavelcast.operators.joins import (
    join_by_vehicle,
    skew_safe_left_join,
    filter_with_plate,
)
from gavelcast.operators.lots import filter_usable_lots
from gavelcast.operators.projections import get_max_projections
from gavelcast.session import run_concurrently, create_local_df
from gavelcast.settings import DEFAULT_CUTOFF_DAY
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import MAX_PARTITIONS, Layout, VersionedTable
from gavelcast.sources.workspace import write_result, materialize, scratch_path


def kpi_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff_day: int = DEFAULT_CUTOFF_DAY
) -> DataFrame:
    """Join each usable lot row to its totals on the cut-off day. ``n_matches`` above 1 indicates join fan-out."""
    sources = Sources(spark, data_dir)
    at_cutoff = sources.curve.where(col(CURVE_DAY) == check_cutoff_day(cutoff_day))
    lots = filter_usable_lots(sources.lots).select("remid", "loteid", "patente")
    match_counts = at_cutoff.groupBy(*VEHICLE_KEY).agg(count("*").alias("n_matches"))
    cutoff_totals = materialize(
        join_by_vehicle(
            at_cutoff.select(*VEHICLE_KEY, *CUMULATIVE_COLUMNS), match_counts, "inner"
        ),
        "cutoff-totals",
    )
    joined = skew_safe_left_join(lots, cutoff_totals, VEHICLE_KEY).fillna(
        0, ["n_matches"]
    )
    return joined.select("remid", "loteid", "patente", *CUMULATIVE_COLUMNS, "n_matches")


def kpi_curve_pivot(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    output: str | None = None,
) -> DataFrame:
    """Return each vehicle's six daily series before the cut-off as arrays, writing one column per day to ``output``."""
    pivoted = curves.pivot_history(Sources(spark, data_dir).curve, cutoff_day)
    wide_df = write_result(
        pivoted.selectExpr(*VEHICLE_KEY, *curves.unpack_series_exprs(cutoff_day)),
        "curve-pivot",
        output,
    )
    return wide_df.selectExpr(*VEHICLE_KEY, *curves.pack_series_exprs(cutoff_day))


def kpi_gap_fill(
    spark: SparkSession, data_dir: str, cutoff_day: int = DEFAULT_CUTOFF_DAY
) -> DataFrame:
    """Forward-fill the curves and add daily increments, so that missing days are not read as zero interest."""
    return curves.fill_gaps(
        Sources(spark, data_dir).curve, check_cutoff_day(cutoff_day)
    )


def kpi_curve_from_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's cumulative interest curve for days -15 to 0 from raw app events."""
    sources = Sources(spark, data_dir)
    return activity.cumulative_curve(
        activity.campaign_events(sources.activity, sources.auctions)
    )


def projection_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's maximum finite external forecast and total forecast count."""
    return get_max_projections(Sources(spark, data_dir).projections)


def merge_curve_load(
    batch: DataFrame,
    table: VersionedTable,
    quarantine: VersionedTable,
    partitions: Sequence[int] | None = None,
    quarantine_partitions: Sequence[int] | None = None,
) -> None:
    """Upsert a batch into a table with one row per vehicle and day, rewriting only the affected partitions.

    Rows without a plate are deduplicated and quarantined. The merge is idempotent and accepts batches in any order.
    Pass the affected partitions of either table to skip the scan that would find them.
    """
    run_concurrently(
        batch.sparkSession,
        lambda: quarantine.merge(
            batch.where("patente IS NULL"),
            lambda df: df.distinct(),
            quarantine_partitions,
        ),
        lambda: table.merge(
            filter_with_plate(batch), curves.latest_statements, partitions
        ),
    )


def kpi_curve_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Upsert the curve into ``output``, one load year at a time, so restated rows no longer duplicate lots in joins."""
    output = output or scratch_path(spark, "merged-curve")
    table = VersionedTable(
        spark, f"{output}/curve", layout.by_bucket("patente"), layout.keep_versions
    )
    quarantine = VersionedTable(
        spark, f"{output}/quarantine", partition_by="year(fecha_carga)"
    )
    curve = Sources(spark, data_dir).curve
    yearly_stats = _collect_yearly_partition_stats(curve, table, quarantine)
    for year in quarantine.partitions_of(curve):
        year_start = timestamp_ntz_literal(datetime.min.replace(year=year))
        year_end = timestamp_ntz_literal(datetime.max.replace(year=year))
        batch = curve.where(col("fecha_carga").between(year_start, year_end))
        min_auction_id, max_auction_id, has_rejects, buckets = yearly_stats[year]
        # This filter drops no rows from the batch. Spark can skip Parquet row groups by auction id, but not by TIMESTAMP_NTZ.
        pushdown_filter = (
            col("remid").between(min_auction_id, max_auction_id) | col("remid").isNull()
        )
        merge_curve_load(
            batch.where(pushdown_filter),
            table,
            quarantine,
            buckets,
            [year] if has_rejects else [],
        )
    return table.read() if table.exists() else curves.latest_statements(curve)


def curve_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 3,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    output: str | None = None,
) -> DataFrame:
    """Cluster vehicles by visit curve shape (late, steady or early) and write the centroids to ``output``."""
    shapes = materialize(
        visit_shapes(Sources(spark, data_dir).curve, check_cutoff_day(cutoff_day)),
        "shapes",
    )
    centroids = fit_centroids(shapes, clusters)
    write_result(
        create_local_df(
            spark, enumerate(centroids, start=1), "cluster_id int, centre array<double>"
        ),
        "centres",
        output,
    )
    return with_nearest_centroid(shapes, centroids).drop("shape")


def _collect_yearly_partition_stats(
    curve: DataFrame, table: VersionedTable, quarantine: VersionedTable
) -> dict[int, tuple]:
    """Collect each load year's min and max auction id, whether any plate is null, and the buckets of rows with a plate."""
    has_rejects = bool_or(col("patente").isNull())
    # Unlike collect_set, DISTINCT deduplicates the rows in a plain hash aggregate before anything is collected.
    affected_buckets = expr(
        f"array_agg(DISTINCT if(patente IS NULL, NULL, {table.partition_by}))"
    )
    yearly_stats = quarantine.measure_partitions(
        curve, F.min("remid"), F.max("remid"), has_rejects, affected_buckets
    )
    if any(len(buckets) > MAX_PARTITIONS for *_, buckets in yearly_stats.values()):
        raise ValueError(
            f"{table.partition_by} must take at most {MAX_PARTITIONS} values"
        )
    return yearly_stats
