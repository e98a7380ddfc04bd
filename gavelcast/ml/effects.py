"""A multiplicative demand model: bids = overall mean x auction factor x brand factor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gavelcast.operators.joins import join_null_safe
from gavelcast.sources.workspace import materialize_lookup, materialize


def fit_crossed_factors(
    df: DataFrame, first_col: str, second_col: str, outcome_col: str, n_iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit one ``factor`` per distinct value of each of two columns, using alternating updates.

    Factors are shrunk towards 1 with a pseudocount of 1, which keeps them positive for rare values.
    The input is scanned once; iterations run on an aggregate with one cell per pair of values.
    """
    if n_iterations < 1:
        raise ValueError("at least one pass is needed")
    totals = df.groupBy(first_col, second_col).agg(
        count("*").alias("n_rows"), F.sum(outcome_col).alias("outcome")
    )
    cells = materialize(totals, "cells")
    mean = cells.agg(F.sum("outcome") / F.sum("n_rows")).first()[0] or 0.0

    def update_factors(group_col: str, cells_with_factor: DataFrame) -> DataFrame:
        expected = mean * F.sum(col("n_rows") * col("factor"))
        factor = (1 + F.sum("outcome")) / (1 + expected)
        return cells_with_factor.groupBy(group_col).agg(
            F.sum("n_rows").alias("n_rows"), factor.alias("factor")
        )

    cells_with_second = cells.withColumn("factor", lit(1.0))
    for _ in range(n_iterations):
        first_factors = update_factors(first_col, cells_with_second)
        # Materializing the factors also truncates the lineage, so the plan does not grow with each iteration.
        second_factors = materialize_lookup(
            update_factors(
                second_col,
                join_null_safe(cells, first_factors.drop("n_rows"), [first_col]),
            ),
            "factors",
        )
        cells_with_second = join_null_safe(
            cells, second_factors.drop("n_rows"), [second_col]
        )
    return first_factors, second_factors
