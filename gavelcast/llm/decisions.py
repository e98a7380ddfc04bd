"""Join per-document decisions back to their documents while shuffling as little text as possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from gavelcast.sources.workspace import is_broadcastable, materialize

# Maximum number of 64-bit words in a Bloom filter, which limits its broadcast size.
FILTER_WORDS = 2**20

# Keys per word. The false positive rate is under 2% at the usual load and 40% at the highest.
USUAL_LOAD, HIGHEST_LOAD = 4, 32


def join_decisions(
    rows: DataFrame, decisions: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Join materialized ``decisions`` to ``rows`` on ``key``: a left join if ``keep_others``, otherwise inner.

    A small ``decisions`` table is broadcast. For a larger one, a Bloom filter is broadcast and only candidate rows
    are shuffled. If there are too many keys for a filter, all rows are shuffled. The result is the same in each case.
    """
    how = "left" if keep_others else "inner"
    if is_broadcastable(decisions):
        return rows.join(broadcast(decisions), "key", how)
    n_keys = decisions.count()
    if n_keys > FILTER_WORDS * HIGHEST_LOAD:
        return rows.join(decisions, "key", how)
    candidates, unmatched = split_by_bloom_filter(
        rows, decisions, min(n_keys // USUAL_LOAD + 1, FILTER_WORDS)
    )
    joined = candidates.join(decisions, "key", how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_others
        else joined
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches for ``keys``."""
    word_index = pmod(xxhash64("key"), lit(n_words))
    bitmask = expr(
        "shiftleft(1L, pmod(hash(key, 1), 64)) | shiftleft(1L, pmod(hash(key, 2), 64))"
    )
    bloom = materialize(
        keys.groupBy(word_index.alias("word")).agg(bit_or(bitmask).alias("bits")),
        "filter",
    )
    joined = rows.join(broadcast(bloom), word_index == col("word"), "left")
    might_contain = col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.where(might_contain).drop("word", "bits"), joined.where(
        ~might_contain
    ).drop("word", "bits")
