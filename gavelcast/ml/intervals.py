"""Prediction intervals by split conformal calibration (Lei et al., JASA 2018)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, sqrt

from gavelcast.columns import LABEL
from gavelcast.operators.ranking import running_totals, value_at_rank
from gavelcast.sources.workspace import materialize


@dataclass(frozen=True)
class PredictionInterval:
    """Interval margins ``below`` and ``above`` a predicted bid count, in units of its Poisson scale."""

    below: float
    above: float

    @classmethod
    def calibrate(cls, predictions: DataFrame, coverage: float) -> PredictionInterval:
        """Calibrate from exact residual quantiles. The predictions must be labelled and held out from training."""
        scaled_residual = (col(LABEL) - col("predicted")) / _poisson_scale()
        counts = materialize(
            predictions.groupBy(scaled_residual.alias("error")).count(),
            "calibration-errors",
        )
        tail_prob = (1 - coverage) / 2
        lower_quantile, upper_quantile = (
            running_totals(counts, [], "error", "count")
            .agg(
                value_at_rank("error", f"floor((total + 1) * {tail_prob}D)"),
                value_at_rank(
                    "error", f"least(ceil((total + 1) * {1 - tail_prob}D), total)"
                ),
            )
            .first()
        )
        if lower_quantile is None:
            raise ValueError("there are no rows to calibrate the intervals on")
        return cls(max(-lower_quantile, 0.0), max(upper_quantile, 0.0))

    def with_bounds(self, predictions: DataFrame) -> DataFrame:
        """Add ``lower_bound`` and ``upper_bound`` around ``predicted``, keeping all three non-negative."""
        predicted = greatest("predicted", lit(0.0))
        return predictions.withColumns(
            {
                "predicted": predicted,
                "lower_bound": greatest(
                    predicted - self.below * _poisson_scale(), lit(0.0)
                ),
                "upper_bound": predicted + self.above * _poisson_scale(),
            }
        )


def _poisson_scale() -> Column:
    """Return the residual scale. Bids are counts, so their standard deviation grows as the square root of the mean."""
    return sqrt(greatest("predicted", lit(0.0)) + 1)
