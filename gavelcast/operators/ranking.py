"""Exact running totals, order statistics and ranks that never sort a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    signum,
    spark_partition_id,
    xxhash64,
)

from gavelcast.operators.joins import join_null_safe
from gavelcast.sources.workspace import materialize

# Values within about 0.1% of each other share a block. Regardless of row count, the full range of doubles
# needs fewer than 1.5 million blocks, and amounts up to a billion need about 20,000.
BLOCKS_PER_LOG_UNIT = 1024

# Number of salt buckets per group in a top-k report, regardless of group size.
TOP_SALTS = 1024

# Number of low bits that ``monotonically_increasing_id`` uses for a row's position within its partition.
POSITION_BITS = 33


def running_totals(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running``, each group's inclusive cumulative weight ordered by ``value_col``, and the group's ``total``.

    ``counts`` should have one row per distinct non-null value. Values are bucketed into narrow blocks that are
    summed independently, each starting from an offset row with the total weight of all preceding blocks.
    A task therefore holds only distinct values within 0.1% of each other, or one row per block.
    """
    signed_log = signum(value_col) * log1p(F.abs(col(value_col).cast("double")))
    bucketed = counts.withColumn("_block", floor(signed_log * BLOCKS_PER_LOG_UNIT))

    block_weights = bucketed.groupBy(*group_cols, "_block").agg(
        F.sum(weight_col).alias(weight_col)
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    preceding_weight = F.sum(weight_col).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total_weight = F.sum(weight_col).over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    block_offsets = block_weights.withColumns(
        {weight_col: preceding_weight, "total": total_weight}
    )

    block_window = Window.partitionBy("_block", *group_cols).orderBy(
        asc_nulls_first(value_col), *then_by
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "running": F.sum(weight_col).over(running_window),
                "total": F.max("total").over(running_window),
            }
        )
        .where(col(value_col).isNotNull())
        .drop("_block")
    )


def value_at_rank(value_col: str, rank_expr: str) -> Column:
    """Aggregate :func:`running_totals` output to the value at a 1-based rank, given as SQL in terms of ``total``."""
    return expr(f"min({value_col}) FILTER (WHERE running >= {rank_expr})")


def median(value_col: str) -> Column:
    """Aggregate :func:`running_totals` output to the median, averaging the two middle values for an even total."""
    lower = value_at_rank(value_col, "(total + 1) DIV 2")
    upper = value_at_rank(value_col, "total DIV 2 + 1")
    return (lower.cast("double") + upper) / 2


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], id_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order_by``, with their rank (``place``) and group size (``n_ranked``).

    Each group is salted by ``id_col``, and only the top rows of each salt bucket reach the final ranking task.
    Group sizes are counted separately, which lets Spark drop the remaining rows before each shuffle.
    """
    salted_window = Window.partitionBy(
        group_col, pmod(xxhash64(id_col), lit(TOP_SALTS))
    )
    top_rows = df
    for window in (salted_window, Window.partitionBy(group_col)):
        rank = F.row_number().over(window.orderBy(*order_by))
        top_rows = top_rows.withColumn("place", rank).where(col("place") <= k)
    return join_null_safe(
        top_rows, df.groupBy(group_col).agg(count("*").alias("n_ranked")), [group_col]
    )


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally and add each row's partition id (``block``) and ``position`` within that partition.

    Partition boundaries are sampled, so the result is materialized before anything depends on them.
    """
    position = monotonically_increasing_id() % (1 << POSITION_BITS)
    sorted_df = df.orderBy(*order_by).withColumns(
        {"block": spark_partition_id(), "position": position}
    )
    return materialize(sorted_df, "sorted")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number ordered by ``order_by``, collecting only one count per block."""
    sorted_df = sort_into_blocks(df, order_by)
    block_sizes = dict(sorted_df.groupBy("block").count().collect())
    block_offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=0,
    )
    row_number = expr(f"array({', '.join(map(str, block_offsets))})[block] + position")
    return sorted_df.withColumn(output_col, row_number).drop("block", "position")
