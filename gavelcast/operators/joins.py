"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, explode_outer, expr, lit, when

from gavelcast.columns import VEHICLE_KEY


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    route: str = "",
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, adding the non-key columns of ``right`` to ``left``.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle that nothing else depends on. A plain join to an aggregate on the same keys reuses the aggregate's
    partitioning, which leaves the hot key in one task. Adding a join-specific hash of the keys to the
    condition forces dedicated shuffles that AQE can split.

    Consecutive joins with the same keys and ``route`` (the hash seed) shuffle the left side only once. If AQE
    splits the first join, Spark reshuffles the rows and can then split the next one as well.
    """
    seed = route or next((name for name in right.columns if name not in keys), "")
    right_aliases = {key: f"_fact_{key}" for key in keys}
    # Equal numbers of different types hash differently, so cast both sides to their common type first.
    key_types = [
        dtype for _, dtype in left.select(*keys).union(right.select(*keys)).dtypes
    ]
    cast_exprs = (
        ", ".join(f"CAST({key} AS {dtype})" for key, dtype in zip(side, key_types))
        for side in (keys, right_aliases.values())
    )
    hash_condition = " = ".join(f"xxhash64('{seed}', {side})" for side in cast_exprs)
    condition = " AND ".join(
        [
            hash_condition,
            *(f"{key} <=> {alias}" for key, alias in right_aliases.items()),
        ]
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def filter_with_plate(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null plate, which can be linked to a vehicle."""
    return df.where(col("patente").isNotNull())


def join_by_vehicle(
    left: DataFrame, right: DataFrame, how: str = "left", route: str = ""
) -> DataFrame:
    """Join on auction and exact plate using :func:`join_null_safe`. Null plates never match."""
    return join_null_safe(left, filter_with_plate(right), VEHICLE_KEY, how, route)


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    expand_by: tuple[str, Sequence[int]] | None = None,
    route: str = "",
) -> DataFrame:
    """Left join two DataFrames, handling key skew on either side. Null keys never match.

    Spark can split only the left side of a left join. Padding the right side with a row of nulls for each
    unmatched key allows an equivalent inner join to be used instead.

    ``expand_by`` is an additional key column of ``right`` and all of its values. Each left row is joined once
    per value, but replicated only after the shuffle. For ``route``, see :func:`join_null_safe`.
    """
    extra_key, values = expand_by or (None, [0])
    right = right.dropna(subset=[*keys, extra_key] if extra_key else keys)
    right_keys = right.select(
        *keys, (col(extra_key) if extra_key else lit(0)).alias("_value")
    )
    all_keys = left.select(*keys).unionByName(right_keys, allowMissingColumns=True)
    missing_exprs = [
        when(~bool_or(col("_value").eqNullSafe(value)), value) for value in values
    ]
    missing_by_key = all_keys.groupBy(*keys).agg(
        array(*missing_exprs).alias("_lacking")
    )
    unmatched = missing_by_key.select(
        *keys, explode_outer("_lacking").alias("_value")
    ).dropna(subset="_value")
    unmatched = (
        unmatched.withColumnRenamed("_value", extra_key)
        if extra_key
        else unmatched.drop("_value")
    )
    return join_null_safe(
        left,
        right.unionByName(unmatched, allowMissingColumns=True),
        keys,
        "inner",
        route,
    )
