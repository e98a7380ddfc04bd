"""Statistics over many numeric columns at once."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    transform,
)

from gavelcast.operators.cleaning import numeric_values
from gavelcast.operators.joins import join_null_safe
from gavelcast.operators.ranking import running_totals, value_at_rank
from gavelcast.session import create_local_df
from gavelcast.sources.workspace import materialize_lookup, materialize

# A quantile's relative rank error is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

DRIFT_BINS = 10


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing, present and zero values per ``feature``, with the min, max, mean and stddev of present values."""
    value = col("value")
    by_feature = _unpivot_columns(df, columns, missing=None).groupBy("position")
    stats = by_feature.agg(
        count_if(value.isNull()).alias("n_missing"),
        count(value).alias("n_present"),
        count_if(value == 0).alias("n_zero"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
        stddev_pop(value).alias("std_value"),
    )
    all_features = create_local_df(
        df.sparkSession, enumerate(columns), "position int, feature string"
    )
    feature_stats = all_features.join(stats, "position", "left").drop("position")
    return feature_stats.fillna(0, ["n_missing", "n_present", "n_zero"])


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute an ``estimate`` per ``feature`` and ``percentile`` with mergeable sketches, treating missing values as 0."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    by_feature = _unpivot_columns(df, columns).groupBy("position")
    feature_estimates = by_feature.agg(
        count("*").alias("n_rows"), estimates.alias("estimate")
    )
    pairs = inline(arrays_zip(lit(list(percentiles)).alias("percentile"), "estimate"))
    return feature_estimates.select(_feature_name(columns), "n_rows", pairs).select(
        "feature", "percentile", "n_rows", "estimate"
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair of columns, or null if either is constant.

    Missing values are treated as 0. Tasks exchange only a Gramian matrix, whose size depends solely on the
    number of columns.
    """
    columns = sorted(columns)
    matrix = None
    # Materialize one array per row so that the values are cheap to reread in each pass below.
    values = materialize(
        df.select(array(*numeric_values(df, columns).values()).alias("values")),
        "variables",
    )
    summary = Summarizer.metrics("count", "min", "max", "mean").summary(
        array_to_vector(col("values"))
    )
    # Summarizer fails on empty input. Grouping by a constant returns no rows instead.
    summary_row = values.groupBy(lit(True)).agg(summary.alias("summary")).first()
    if summary_row and summary_row.summary["count"] > 1:
        matrix = _correlation_matrix(values, summary_row.summary)
    pairs = [
        (
            columns[a],
            columns[b],
            None if matrix is None or math.isnan(matrix[a, b]) else float(matrix[a, b]),
        )
        for a, b in combinations(range(len(columns)), 2)
    ]
    return create_local_df(
        df.sparkSession,
        pairs,
        "variable_a string, variable_b string, correlation double",
    )


def population_stability(
    baseline: DataFrame, recent: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (``psi``) per ``feature`` for each group of ``recent``.

    Bin edges are the baseline's exact deciles. Counts are smoothed by adding 0.5 to each bin, so that empty
    bins give a finite index.
    """
    counts = _unpivot_columns(baseline, columns).groupBy("position", "value").count()
    ranks = [
        f"(total * {k} + {DRIFT_BINS - 1}) DIV {DRIFT_BINS}"
        for k in range(1, DRIFT_BINS)
    ]
    deciles = array(*[value_at_rank("value", rank) for rank in ranks])
    ranked = running_totals(counts, ["position"], "value", "count")
    edges = materialize_lookup(
        ranked.groupBy("position").agg(deciles.alias("edges")), "deciles"
    )

    def compute_bin_shares(
        df: DataFrame, group_cols: list[str], output_col: str
    ) -> DataFrame:
        bin_expr = " + ".join(f"int(edges[{k}] < value)" for k in range(DRIFT_BINS - 1))
        with_edges = join_null_safe(
            _unpivot_columns(df, columns, group_cols), edges, ["position"], "inner"
        )
        share_exprs = [
            f"(count_if(bin = {k}) + 0.5D) / (count(*) + {DRIFT_BINS / 2}D)"
            for k in range(DRIFT_BINS)
        ]
        return (
            with_edges.withColumn("bin", expr(bin_expr))
            .groupBy(*group_cols, "position")
            .agg(
                count("*").alias("n_rows"),
                expr(f"array({', '.join(share_exprs)}) AS {output_col}"),
            )
        )

    joined = join_null_safe(
        compute_bin_shares(recent, [group_col], "now"),
        compute_bin_shares(baseline, [], "usual").drop("n_rows"),
        ["position"],
        "inner",
    )
    psi = " + ".join(
        f"(now[{k}] - usual[{k}]) * ln(now[{k}] / usual[{k}])"
        for k in range(DRIFT_BINS)
    )
    return joined.select(
        group_col, _feature_name(columns), "n_rows", expr(psi).alias("psi")
    )


def _correlation_matrix(df: DataFrame, summary: Row) -> np.ndarray:
    """Compute the Pearson correlation matrix of the ``values`` arrays in one pass. Constant features give NaN."""
    minimums, maximums, means = (
        summary[metric].toArray().tolist() for metric in ("min", "max", "mean")
    )
    # Centre to avoid catastrophic cancellation and rescale to avoid overflow. A mean may itself have overflowed.
    centres = lit(np.nan_to_num(means).clip(minimums, maximums).tolist())
    scales = lit(
        [
            1 / (high - low) if low < high else 0.0
            for low, high in zip(minimums, maximums)
        ]
    )
    scaled = transform(
        "values", lambda value, position: (value - centres[position]) * scales[position]
    )
    # Append a column of ones so that the Gramian includes the column sums, which correct for inexact centring.
    vectors = MLUtils.convertVectorColumnsFromML(
        df.select(array_to_vector(array_append(scaled, 1.0)).alias("v"))
    )
    gramian = (
        RowMatrix(vectors, numCols=len(means) + 1).computeGramianMatrix().toArray()
    )
    sums, n_rows = gramian[-1, :-1], gramian[-1, -1]
    comoments = gramian[:-1, :-1] - np.outer(sums, sums) / n_rows
    with np.errstate(invalid="ignore"):
        norms = np.sqrt(comoments.diagonal())
        return (comoments / np.outer(norms, norms)).clip(-1, 1)


def _unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    missing: float | None = 0.0,
) -> DataFrame:
    """Unpivot to long format, so that one small aggregate by ``position`` replaces hundreds of per-column ones."""
    values = array(*numeric_values(df, columns, missing).values())
    return df.select(*id_cols, posexplode(values).alias("position", "value"))


def _feature_name(columns: Sequence[str]) -> Column:
    return lit(list(columns))[col("position")].alias("feature")
