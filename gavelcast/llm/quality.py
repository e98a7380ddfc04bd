"""Reject documents whose text statistics are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from gavelcast.llm.robust_covariance import (
    MCDConfig,
    chi_square_quantile,
    fit_robust_covariance,
    with_distances,
)
from gavelcast.llm.text_statistics import with_text_statistics
from gavelcast.sources.workspace import materialize_lookup, materialize

# Maps each feature expression to its scale: a difference that is negligible however low a group's variance is.
# Length is deliberately excluded, since a long document is no worse than a short one.
FEATURES = {
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "n_dup_lines / n_lines": 0.08,
    "n_repeat_words / n_words": 0.08,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules and for per-group outlier detection.

    ``level`` is the fraction of normally distributed documents that would be kept. A source with fewer than
    ``min_group`` documents in a language is pooled with that language's other small sources.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    level: float = 0.999
    min_group: int = 25
    concentration: MCDConfig = MCDConfig()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, text statistics, ``base_failed``, ``distance`` and ``kept`` per row.

    A document fails the base rules if it is too short (including null and empty texts) or too repetitive.
    The rest are kept unless their Mahalanobis ``distance`` from their group's minimum covariance determinant
    estimate exceeds the chi-square cutoff. If the pooled small sources still have too few documents for an
    estimate, those documents are kept with a null distance.

    A null language or source is treated as a regular value. Duplicate rows are all counted, and identical rows
    get identical results. Texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    is_too_short = col("n_words") < max(rules.min_words, 1)
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    doc_stats = with_text_statistics(
        docs.select("doc_id", "lang", "source", "text")
    ).drop("text")
    doc_stats = materialize(
        doc_stats.withColumn("base_failed", is_too_short | is_repetitive), "statistics"
    )

    valid_docs = doc_stats.where("NOT base_failed").withColumn(
        "group", struct("lang", "source")
    )
    features = {
        f"x{index}": expr(expression) / scale
        for index, (expression, scale) in enumerate(FEATURES.items())
    }
    points = materialize(
        valid_docs.join(
            _assign_cohorts(valid_docs, rules.min_group), "group"
        ).withColumns(features),
        "points",
    )
    estimates = fit_robust_covariance(
        points.where("has_peers"), len(FEATURES), rules.concentration
    )

    is_outlier = col("distance2") > chi_square_quantile(rules.level, len(FEATURES))
    scored_docs = with_distances(
        points.join(estimates, "cohort", "left"), len(FEATURES)
    ).select(
        *doc_stats.columns,
        sqrt("distance2").alias("distance"),
        (~coalesce(is_outlier, lit(False))).alias("kept"),
    )
    return scored_docs.unionByName(
        doc_stats.where("base_failed").withColumn("kept", lit(False)),
        allowMissingColumns=True,
    )


def _assign_cohorts(valid_docs: DataFrame, min_group_size: int) -> DataFrame:
    """Assign each group to a ``cohort``, pooling small sources, and flag whether the cohort has enough documents."""
    is_small = col("count") < min_group_size
    cohort_key = struct(
        "group.lang",
        when(~is_small, col("group.source")).alias("source"),
        is_small.alias("pooled"),
    )
    groups = (
        valid_docs.groupBy("group")
        .count()
        .withColumn("cohort", xxhash64(to_json(cohort_key)))
    )
    cohorts = groups.groupBy("cohort").agg(
        (F.sum("count") >= min_group_size).alias("has_peers")
    )
    return materialize_lookup(groups.join(cohorts, "cohort").drop("count"), "cohorts")
