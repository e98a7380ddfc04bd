"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Every step is a DataFrame operation, so the number of sources can be as large as the number of documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gavelcast.llm.prefix_sums import with_exclusive_prefix_sums
from gavelcast.llm.rows import pack_rows, document_key, unpack_rows
from gavelcast.llm.words import word_count
from gavelcast.operators.ranking import number_rows
from gavelcast.sources.workspace import (
    materialize_lookup,
    broadcast_if_small,
    materialize,
)


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``budget`` is the output size relative to the corpus; ``max_epochs`` caps passes per source."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 42


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources sorted by code point, nulls last."""
    numbered = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source", weights[(col("number") % len(cycle)).cast("int")].alias("weight")
    )


def plain_text_score(text: Column | str) -> Column:
    """Return a quality weight in [0, 1]: the squared fraction of characters that are letters or whitespace."""
    return F.pow(
        1 - try_divide(regexp_count(text, lit(r"[^\p{L}\s]")), length(text)), 2
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Compute how many times each row is sampled, given ``weights`` with columns ``source`` and ``weight``.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies * size).
    ``size`` defaults to the word count and ``quality`` to :func:`plain_text_score`. The budget is allocated by
    weight, and whatever a source cannot supply within ``max_epochs`` is redistributed to the others. Each source
    first contributes as many full epochs as fit in its target. The remainder is filled in order of exponential
    sampling keys divided by quality, so each source ends within half a document of its target. Keys are derived
    from hashes, so the result is deterministic.

    Null is a valid source, and sources without a positive weight contribute nothing. Null or negative sizes count
    as 0, and rows of size 0 are never sampled. Rows without a positive quality are sampled last. Duplicate rows and
    null ids are treated like any others. Other columns are ignored, and empty input yields empty output.
    """
    columns = (
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )
    return _build_plan(docs, weights, config, size, quality).selectExpr(*columns)


def apply_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Repeat each row as many times as :func:`plan_mix` specifies, preserving the input columns."""
    plan = _build_plan(docs, weights, config, size, quality)
    # Rows with the same id, text and source share a key, but the sampling cutoff may fall between them.
    extra = F.sum("copies") - F.min("copies") * count("*")
    copy_counts = materialize_lookup(
        plan.groupBy("key").agg(F.min("copies").alias("copies"), extra.alias("extra")),
        "copies",
    )
    rows = pack_rows(docs, "source")
    extra_rows = (
        rows.join(copy_counts.where("extra > 0"), "key")
        .dropDuplicates(["key"])
        .select("row", "extra")
    )
    sampled = rows.join(copy_counts, "key").select("row", "copies").union(extra_rows)
    return unpack_rows(
        sampled.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    size: Column | None,
    quality: Column | None,
) -> DataFrame:
    size = word_count("text") if size is None else size
    quality = plain_text_score("text") if quality is None else quality
    doc_stats = docs.select(
        document_key("source"),
        struct("source").alias("origin"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        nanvl(quality.cast("double"), lit(0.0)).alias("quality"),
    )
    uniform = (
        shiftrightunsigned(xxhash64("key", lit(config.seed)), 12) + 0.5
    ) / 2.0**52
    sampling_key = when(col("quality") > 0, -log(uniform) / col("quality")).otherwise(
        float("inf")
    )
    draws = materialize(
        doc_stats.withColumn("draw", sampling_key).drop("quality"), "draws"
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    in_partial_epoch = col("before") + col("size") / 2 < col(
        "target"
    ) - full_epochs * col("source_size")
    return (
        with_exclusive_prefix_sums(
            draws, ["origin"], ["draw", "key"], {"before": "size"}
        )
        .join(_compute_source_targets(draws, weights, config), "origin")
        .withColumn(
            "copies",
            when(
                col("size") > 0, full_epochs + in_partial_epoch.cast("long")
            ).otherwise(0),
        )
    )


def _compute_source_targets(
    draws: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target, redistributing the budget until no more sources hit the epoch cap."""
    valid_weights = weights.where(nanvl(col("weight").cast("double"), lit(0.0)) > 0)
    source_weights = valid_weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = draws.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(source_weights, "origin", "left").fillna(0, "weight"), "sources"
    )

    limit = col("source_size") * config.max_epochs
    size_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * size_per_weight >= limit)
        totals = (
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, col("weight"))),
        )
        corpus_size, capped_size, uncapped_weight = (
            total or 0 for total in sources.agg(*totals).first()
        )
        next_size_per_weight = (
            (corpus_size * config.budget - capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_size_per_weight <= size_per_weight:
            target = least(col("weight") * size_per_weight, limit).alias("target")
            return broadcast_if_small(sources).select("origin", "source_size", target)
        size_per_weight = next_size_per_weight
