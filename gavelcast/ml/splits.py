"""Deterministic train/test splits, fold assignment and partitioning for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from gavelcast.operators.joins import join_null_safe
from gavelcast.operators.ranking import number_rows
from gavelcast.settings import SEED
from gavelcast.sources.workspace import materialize_lookup

HOLDOUT_FRACTION = 0.2
_HASH_BUCKETS = 1_000_000


def with_holdout_and_fold(
    df: DataFrame,
    n_folds: int = 5,
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``subset`` (``holdout`` or ``train``) and, for training rows, a 1-based ``fold``.

    Rows are assigned by a hash of the lot id, so the split is reproducible and duplicates of a lot cannot
    leak across it and inflate the evaluation scores.
    """
    if not 0 < holdout_fraction < 1:
        raise ValueError(
            f"the held-out share must lie between 0 and 1, not {holdout_fraction}"
        )
    is_holdout = (
        pmod(xxhash64(lit(seed), lit("holdout"), "loteid"), lit(_HASH_BUCKETS))
        < holdout_fraction * _HASH_BUCKETS
    )
    fold = (
        pmod(xxhash64(lit(seed), lit("fold"), "loteid"), lit(n_folds)).cast("int") + 1
    )
    return df.withColumns(
        {
            "subset": when(is_holdout, "holdout").otherwise("train"),
            "fold": when(~is_holdout, fold),
        }
    )


def with_auction_fold(df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Assign whole auctions to folds round-robin, so that every ``fold`` spans the full history."""
    auctions = number_rows(df.select("remid").distinct(), ["remid"], "number")
    auction_folds = auctions.select(
        "remid", (col("number") % n_folds + 1).cast("int").alias("fold")
    )
    return join_null_safe(
        df, materialize_lookup(auction_folds, "auction-folds"), ["remid"]
    )


def split_at_auction(
    df: DataFrame, first_test_auction: int
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set before ``first_test_auction`` and a test set from that auction onwards."""
    return df.where(col("remid") < first_test_auction), df.where(
        col("remid") >= first_test_auction
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Repartition and sort within partitions by a hash of the unique ``keys``. Defaults to one partition per core.

    Floating-point sums depend on row order. A fixed order keeps the model reproducible after executor
    loss and regardless of how the input is stored.
    """
    key_hash = xxhash64(*keys)
    repartitioned = df.repartition(
        n_partitions or df.sparkSession.sparkContext.defaultParallelism, key_hash
    )
    return repartitioned.sortWithinPartitions(key_hash, *keys)
