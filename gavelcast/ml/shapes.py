"""Cluster vehicles by the shape of their cumulative visit curve before the auction."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    expr,
    lit,
)

from gavelcast.columns import FIRST_CURVE_DAY, VEHICLE_KEY
from gavelcast.ml.splits import repartition_deterministically
from gavelcast.operators.curves import forward_fill_series
from gavelcast.settings import SEED

# K-means converges once no centroid moves further than this. Curves are normalized to peak at 1.
CENTROID_TOLERANCE = 1e-3


def visit_shapes(curve: DataFrame, last_day: int) -> DataFrame:
    """Return each visited vehicle's ``peak_visits`` and ``shape``, its forward-filled visits divided by that peak."""
    return (
        forward_fill_series(curve, last_day)
        .select(
            *VEHICLE_KEY,
            F.slice("acum_visitas_totales", 2, last_day - FIRST_CURVE_DAY + 1).alias(
                "visits"
            ),
        )
        .withColumn("peak_visits", array_max("visits"))
        .where("peak_visits > 0")
        .selectExpr(
            *VEHICLE_KEY,
            "peak_visits",
            "transform(visits, so_far -> so_far / peak_visits) AS shape",
        )
    )


def fit_centroids(
    shapes: DataFrame,
    n_clusters: int,
    seed: int = SEED,
    n_partitions: int | None = None,
) -> list[list[float]]:
    """Fit k-means centroids, latest-rising curve first. Returns at most one centroid per distinct shape."""
    sample = [row.shape for row in shapes.take(1)]
    if not sample or shapes.where(col("shape") != lit(sample[0])).isEmpty():
        # Spark's k-means fails with fewer than two distinct points.
        return sample
    points = repartition_deterministically(shapes, VEHICLE_KEY, n_partitions).select(
        array_to_vector(col("shape")).alias("features")
    )
    try:
        model = KMeans(k=n_clusters, tol=CENTROID_TOLERANCE, seed=seed).fit(
            points.persist()
        )
    finally:
        points.unpersist()
    return sorted((centroid.tolist() for centroid in model.clusterCenters()), key=sum)


def with_nearest_centroid(shapes: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the nearest centroid's 1-based ``cluster_id`` and ``squared_distance``. Ties go to the lowest id."""
    distances = [
        expr(
            " + ".join(
                f"pow(shape[{day}] - {value!r}D, 2)"
                for day, value in enumerate(centroid)
            )
        )
        for centroid in centroids
    ]
    min_distance = array_min("_distances")
    cluster_id = array_position("_distances", min_distance).cast("int")
    distances_df = shapes.withColumn(
        "_distances", array(*distances).cast("array<double>")
    )
    return distances_df.withColumns(
        {"cluster_id": cluster_id, "squared_distance": min_distance}
    ).drop("_distances")
