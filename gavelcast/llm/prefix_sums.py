"""Exclusive prefix sums over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gavelcast.operators.ranking import sort_into_blocks
from gavelcast.sources.workspace import materialize_lookup


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, str],
) -> DataFrame:
    """For each ``name: column`` in ``sums``, add the column's sum over the group's preceding rows by ``order_cols``.

    Rows are range-partitioned, so a large group spans many blocks. Each block is summed independently and
    offset by the totals of the preceding blocks. Group columns must not be null, but structs may contain nulls.
    The input is read twice and should be materialized.
    """
    partitioned = sort_into_blocks(df, [*group_cols, *order_cols])
    block_totals = partitioned.groupBy(*group_cols, "block").agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = block_totals.withColumns(
        {name: coalesce(F.sum(name).over(preceding_blocks), lit(0)) for name in sums}
    )

    running_window = (
        Window.partitionBy("block", *group_cols)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(
            materialize_lookup(block_offsets, "carries"), [*group_cols, "block"]
        )
        .withColumns(
            {
                name: col(name) + F.sum(column).over(running_window) - col(column)
                for name, column in sums.items()
            }
        )
        .drop("block", "position")
    )
