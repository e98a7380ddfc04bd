"""Minimum covariance determinant (MCD) estimation per group, using only DataFrame operations.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's rows with the smallest
covariance determinant. It is approximated with concentration steps (Rousseeuw and Van Driessen, 1999): select
the rows closest to the current estimate and refit. Each step is one aggregation over all rows. Each estimate is
stored as one row, with the mean in ``m<i>`` and the Cholesky factor of the covariance in ``l<i>_<j>``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, count
from math import exp, lgamma, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    log1p,
    median,
    rint,
    row_number,
)

from gavelcast.sources.workspace import ScratchSpace, materialize_lookup

# Squared distances within about 3% of each other share a bin. Each step selects whole bins, closest first, plus
# a fraction of the last bin, which avoids sorting the rows and handles any number of ties.
BINS_PER_E_FOLD = 32

# Convergence threshold: stop once no estimate's log-determinant decreases by more than this.
TOLERANCE = 0.01


@dataclass(frozen=True)
class MCDConfig:
    """MCD settings. ``support`` is the fraction of rows used for the estimate; the rest may be outliers."""

    support: float = 0.6
    max_steps: int = 30
    reweighting: float = 0.975


def fit_robust_covariance(
    points: DataFrame, n_features: int, config: MCDConfig = MCDConfig()
) -> DataFrame:
    """Fit one reweighted MCD estimate per ``cohort``.

    ``points`` must be materialized and have finite feature columns ``x0``, ``x1``, ...

    The identity matrix is added to every covariance, as in the regularised estimator of Boudt et al. (2020), so
    scale features such that a difference of one unit is negligible. This keeps the matrix non-singular when a
    feature is constant in most rows. Two deterministic initial estimates are refined, and the one with the
    smaller determinant is selected.
    """
    dims = range(n_features)
    with ScratchSpace(points.sparkSession, "covariance") as scratch:
        estimates = scratch.lookup(_initial_estimates(points, dims), "estimates")
        for _ in range(config.max_steps):
            estimates = scratch.lookup(
                _run_concentration_step(points, estimates, dims, config.support),
                "estimates",
            )
            if not estimates.where(
                col("previous") - col("log_det") > TOLERANCE
            ).count():
                break
        is_best = (
            row_number().over(
                Window.partitionBy("cohort").orderBy(F.round("log_det", 6), "start")
            )
            == 1
        )
        raw_estimates = (
            estimates.withColumn("best", is_best)
            .where("best")
            .select("cohort", *_moment_names(dims))
        )
        raw_estimates = scratch.lookup(
            _with_cholesky_factor(
                raw_estimates, dims, _consistency_factor(config.support, n_features)
            ),
            "raw",
        )

        is_inlier = col("distance2") <= chi_square_quantile(
            config.reweighting, n_features
        )
        inliers = with_distances(
            points.join(raw_estimates, "cohort"), n_features
        ).where(is_inlier)
        moments = inliers.groupBy("cohort").agg(
            *(avg(expr(term)).alias(name) for name, term in _moment_terms(dims))
        )
        return materialize_lookup(
            _with_cholesky_factor(
                moments, dims, _consistency_factor(config.reweighting, n_features)
            ),
            "estimates",
        )


def with_distances(points: DataFrame, n_features: int) -> DataFrame:
    """Add ``distance2``, the squared Mahalanobis distance, to points already joined with their estimate."""
    for i in range(n_features):
        substitution_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
        points = points.withColumn(
            f"z{i}", expr(f"(x{i} - m{i}{substitution_terms}) / l{i}_{i}")
        )
    return points.withColumn(
        "distance2", expr(" + ".join(f"z{i} * z{i}" for i in range(n_features)))
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    total = 0.0
    for shape in count(dof / 2):
        term = exp(shape * log(value / 2) - value / 2 - lgamma(shape + 1))
        if shape > value and term < 1e-17:
            return total
        total += term


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _consistency_factor(fraction: float, n_features: int) -> float:
    """Return the factor by which the central ``fraction`` of normally distributed rows underestimates covariance."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, n_features), n_features + 2
    )


def _moment_terms(dims: Sequence[int]) -> list[tuple[str, str]]:
    """Return the column name and the SQL expression to average for each first and second moment."""
    products = [
        (f"s{i}_{j}", f"x{i} * x{j}") for j, i in combinations_with_replacement(dims, 2)
    ]
    return [(f"m{i}", f"x{i}") for i in dims] + products


def _moment_names(dims: Sequence[int]) -> list[str]:
    return [name for name, _ in _moment_terms(dims)]


def _with_cholesky_factor(
    moments: DataFrame, dims: Sequence[int], scale: float = 1.0
) -> DataFrame:
    """Add the Cholesky factor and log-determinant (``log_det``) of ``I + scale * covariance``."""
    for j in dims:
        residuals = {
            i: f"{scale}D * (s{i}_{j} - m{i} * m{j})"
            + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            for i in dims[j:]
        }
        moments = moments.withColumn(
            f"l{j}_{j}", expr(f"sqrt(1 + greatest({residuals.pop(j)}, 0))")
        )
        moments = moments.withColumns(
            {f"l{i}_{j}": expr(f"({term}) / l{j}_{j}") for i, term in residuals.items()}
        )
    return moments.withColumn(
        "log_det", expr(" + ".join(f"2 * ln(l{i}_{i})" for i in dims))
    )


def _initial_estimates(points: DataFrame, dims: Sequence[int]) -> DataFrame:
    """Return the classical estimate and a spherical, median-centred one that is robust to clustered outliers."""
    classical_moments = [
        avg(expr(term)).alias(name) for name, term in _moment_terms(dims)
    ]
    medians = [median(rint(f"x{i}")).alias(f"m{i}") for i in dims]
    median_moments = {
        name: expr(term.replace("x", "m")) for name, term in _moment_terms(dims)
    }
    initial_moments = (
        points.groupBy("cohort")
        .agg(lit("classical").alias("start"), *classical_moments)
        .unionByName(
            points.groupBy("cohort")
            .agg(lit("median").alias("start"), *medians)
            .withColumns(median_moments)
        )
    )
    return _with_cholesky_factor(initial_moments, dims).withColumn(
        "log_det", lit(float("inf"))
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, dims: Sequence[int], support: float
) -> DataFrame:
    distances = with_distances(points.join(estimates, "cohort"), len(dims))
    bins = distances.groupBy(
        "cohort", "start", floor(log1p("distance2") * BINS_PER_E_FOLD).alias("bin")
    ).agg(
        F.count("*").alias("n"),
        F.max("log_det").alias("previous"),
        *(avg(expr(term)).alias(name) for name, term in _moment_terms(dims)),
    )
    estimate_window = Window.partitionBy("cohort", "start")
    n_closer = F.sum("n").over(estimate_window.orderBy("bin")) - col("n")
    weighted_bins = bins.withColumn(
        "taken", least("n", ceil(F.sum("n").over(estimate_window) * support) - n_closer)
    )
    weighted_means = (
        (F.sum(col(name) * col("taken")) / F.sum("taken")).alias(name)
        for name in _moment_names(dims)
    )
    moments = (
        weighted_bins.where("taken > 0")
        .groupBy("cohort", "start")
        .agg(F.max("previous").alias("previous"), *weighted_means)
    )
    return _with_cholesky_factor(moments, dims)
