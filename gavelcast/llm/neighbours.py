"""Approximate nearest neighbours by cosine similarity, using shifted Hilbert curves (after Liao et al., 2001).

Each curve projects the unit vectors onto a few random directions, shifts them, and sorts them by Hilbert key.
Spark range-partitions the keys to assign every vector a position on every curve. A query is compared with the
vectors in a window around its own position; candidates from all curves are merged and ranked by exact cosine.
"""

import logging
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from gavelcast.llm.hilbert import hilbert_keys
from gavelcast.llm.tasks import map_chunks
from gavelcast.operators.ranking import number_rows
from gavelcast.sources.workspace import ScratchSpace, materialize

log = logging.getLogger(__name__)

# Number of consecutive curve positions per search block, and number of queries scored per batch.
BLOCK_ROWS = 2048
QUERIES_AT_ONCE = 256

# Rounding in matrix products varies by position, so candidates this close to the top-k cutoff are rescored.
ROUNDING = 1e-12

_SCORED = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class HilbertIndexConfig:
    """Settings for the Hilbert curves and the search window.

    Projections are centred and scaled on a sample of at most ``fit_rows`` vectors; all vectors are indexed.
    ``window`` is the number of positions searched on each side of a query. If unset, ``calibration_queries`` queries
    are answered by brute force and the smallest window that reaches the target ``recall`` is used for all queries.
    Vectors with little structure need many curves or wide windows; each curve shuffles the vectors once.
    """

    curves: int = 24
    dimensions: int = 10
    bits: int = 6
    window: int | None = None
    recall: float = 0.96
    fit_rows: int = 4096
    calibration_queries: int = 256
    seed: int = 42


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    index: HilbertIndexConfig = HilbertIndexConfig(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding`` columns; a query never matches its own id. The score is the cosine
    similarity in double precision, with ties broken by the smaller id. Rows are skipped if the id is null or the
    vector is null, zero, contains a null or non-finite value, or does not have the most common length. Duplicate
    ids count once, with their best score. Other columns are ignored, and the result is empty if either input is.
    """
    vectors, queries = _filter_valid_embeddings(vectors, queries)
    if vectors.isEmpty() or queries.isEmpty():
        return _rank_matches(vectors.sparkSession.createDataFrame([], _SCORED), k)
    with ScratchSpace(vectors.sparkSession, "neighbours") as scratch:
        points = _limit_duplicate_vectors(vectors, k).withColumn("is_query", lit(False))
        points = points.unionByName(
            queries.distinct().withColumn("is_query", lit(True))
        )
        # Queries sort before vectors with the same key, which puts them next to the smallest ids.
        point = struct(
            (~col("is_query")).alias("is_indexed"),
            "vec_id",
            F.hash("embedding").alias("digest"),
        )
        points = scratch.table(
            points.select(point.alias("point"), "embedding"), "points"
        )

        curves = _fit_curves(points.where("point.is_indexed"), index)
        schema = (
            f"point {points.schema['point'].dataType.simpleString()}, keys array<long>"
        )
        keyed = scratch.table(
            map_chunks(
                points, partial(_curve_keys, curves, index), schema, by="embedding"
            ),
            "keys",
        )
        entries = keyed.select("point", posexplode("keys").alias("curve", "key"))
        positions = number_rows(entries, ["curve", "key", "point"], "place").drop("key")

        window = index.window or _calibrate_window(points, positions, k, index)
        return materialize(
            _rank_matches(_search_windows(points, positions, window, k), k),
            "neighbours",
        )


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, max_queries: int = 4096
) -> DataFrame:
    """Compute exact neighbours by brute force, to measure the recall of :func:`nearest_neighbours` on a sample."""
    vectors, queries = _filter_valid_embeddings(vectors, queries)
    query_table = queries.limit(max_queries + 1).toArrow()
    if len(query_table) > max_queries:
        raise ValueError(
            f"every task holds all queries, so there may be {max_queries} at most"
        )
    return _search_brute_force(vectors, query_table, k)


def _filter_valid_embeddings(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def filter_valid(df: DataFrame) -> DataFrame:
        # NaN sorts above infinity, and array_contains returns null if the value is absent and the array has a null.
        max_abs = greatest(array_max("embedding"), -array_min("embedding"))
        has_no_nulls = array_contains("embedding", float("inf")).isNotNull()
        with_ids = df.select(col("vec_id").cast("long"), "embedding").where(
            "vec_id IS NOT NULL"
        )
        return with_ids.where(has_no_nulls & (max_abs > 0) & (max_abs < float("inf")))

    length_counts = (
        filter_valid(vectors).groupBy(size("embedding").alias("length")).count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    has_expected_length = size("embedding") == (
        most_common.length if most_common else 0
    )
    return filter_valid(vectors).where(has_expected_length), filter_valid(
        queries
    ).where(has_expected_length)


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector, since tie-breaking means no query can return a larger one.

    Spark also applies this limit before the shuffle, so a vector with millions of duplicates does not cause skew.
    """
    by_embedding = Window.partitionBy(F.hash("embedding"), "embedding").orderBy(
        "vec_id"
    )
    return (
        vectors.withColumn("copy", dense_rank().over(by_embedding))
        .where(col("copy") <= k + 1)
        .drop("copy")
        .distinct()
    )


def _fit_curves(
    points: DataFrame, index: HilbertIndexConfig
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return each curve's projection directions (scaled to unit variance), projected mean and random shift."""
    sample = _l2_normalise(
        points.orderBy(xxhash64("point")).limit(index.fit_rows).toArrow()["embedding"]
    )
    rng = np.random.default_rng(index.seed)
    curves = []
    for _ in range(index.curves):
        directions = np.linalg.qr(
            rng.normal(size=(sample.shape[1], index.dimensions))
        ).Q
        directions /= np.maximum((sample @ directions).std(axis=0), 1e-6)
        curves.append(
            (
                directions,
                (sample @ directions).mean(axis=0),
                rng.random(directions.shape[1]) / 4,
            )
        )
    return curves


def _curve_keys(curves: list, index: HilbertIndexConfig, chunk: pa.RecordBatch) -> list:
    unit_vectors = _l2_normalise(chunk["embedding"])
    keys = []
    for directions, centre, shift in curves:
        # Map roughly Gaussian projections uniformly onto three quarters of the grid, leaving the rest for the shift.
        coordinates = (1 + np.tanh(0.85 * (unit_vectors @ directions - centre))) * 3 / 8
        keys.append(
            hilbert_keys(
                ((coordinates + shift) * 2**index.bits).astype(np.int64), index.bits
            )
        )
    return [
        chunk["point"],
        pa.FixedSizeListArray.from_arrays(np.column_stack(keys).ravel(), len(keys)),
    ]


def _calibrate_window(
    points: DataFrame, positions: DataFrame, k: int, index: HilbertIndexConfig
) -> int:
    """Return the smallest window that reaches the target recall on the calibration queries."""
    sample = (
        points.where("NOT point.is_indexed")
        .orderBy(xxhash64("point"))
        .limit(index.calibration_queries)
    )
    indexed = points.where("point.is_indexed").select("point.vec_id", "embedding")
    ground_truth = materialize(
        _search_brute_force(
            indexed, sample.select("point.vec_id", "embedding").toArrow(), k
        ),
        "truth",
    )

    query_positions = positions.where("NOT point.is_indexed").selectExpr(
        "point.vec_id AS query_id", "curve", "place AS origin"
    )
    vector_positions = positions.where("point.is_indexed").select(
        "point.vec_id", "curve", "place"
    )
    # Both broadcasts are bounded: k rows per calibration query, and those same rows once per curve.
    pairs = vector_positions.join(
        broadcast(query_positions.join(broadcast(ground_truth), "query_id")),
        ["vec_id", "curve"],
    )
    min_distances = pairs.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(col("place") - col("origin"))).alias("apart")
    )
    distances = sorted(row.apart for row in min_distances.collect()) or [0]
    window = max(distances[ceil(index.recall * len(distances)) - 1], 4 * k)
    achieved_recall = np.mean(np.array(distances) <= window)
    log.info(
        "a window of %d places finds %.3f of %d true neighbours",
        window,
        achieved_recall,
        len(distances),
    )
    return window


def _search_windows(
    points: DataFrame, positions: DataFrame, window: int, k: int
) -> DataFrame:
    """Group vectors into blocks along each curve and score each query against the blocks its windows overlap."""

    def block_id(position: Column) -> Column:
        return floor(greatest(position, lit(0)) / BLOCK_ROWS)

    entries = points.join(
        positions.groupBy("point").agg(collect_list("place").alias("places")), "point"
    )
    entries = entries.select(
        "point.is_indexed",
        "point.vec_id",
        "embedding",
        explode("places").alias("place"),
    )
    radius = when(col("is_indexed"), 0).otherwise(window)
    blocks = sequence(block_id(col("place") - radius), block_id(col("place") + radius))

    def search_block(rows: pa.Table) -> pa.Table:
        vectors = rows.filter(rows["is_indexed"])
        queries = rows.filter(pc.invert(rows["is_indexed"]))
        return pa.table(
            _top_k_matches(queries, vectors, k, window), ["query_id", "vec_id", "score"]
        )

    return (
        entries.withColumn("block", explode(blocks))
        .groupBy("block")
        .applyInArrow(search_block, _SCORED)
    )


def _search_brute_force(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    return _rank_matches(
        map_chunks(
            vectors,
            lambda chunk: _top_k_matches(queries, chunk, k),
            _SCORED,
            by="embedding",
        ),
        k,
    )


def _top_k_matches(
    queries: pa.Table,
    vectors: pa.Table | pa.RecordBatch,
    k: int,
    window: int | None = None,
) -> list:
    """Return each query's top ``k`` matches, optionally restricted to vectors within ``window`` positions of it."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(vectors) and len(queries):
        vectors = vectors.sort_by("vec_id")
        ids = vectors["vec_id"].to_numpy()
        unit_vectors = _l2_normalise(vectors["embedding"])
        n_best = min(len(ids), k + np.count_nonzero(ids[1:] == ids[:-1]))
        for batch in queries.combine_chunks().to_batches(QUERIES_AT_ONCE):
            query_ids = batch["vec_id"].to_numpy()
            query_vectors = _l2_normalise(batch["embedding"])
            is_eligible = query_ids[:, None] != ids
            if window is not None:
                is_eligible &= (
                    np.abs(
                        batch["place"].to_numpy()[:, None] - vectors["place"].to_numpy()
                    )
                    <= window
                )
            approx_scores = np.where(
                is_eligible, query_vectors @ unit_vectors.T, -np.inf
            )
            cutoffs = (
                np.partition(approx_scores, -n_best, axis=1)[:, [-n_best]] - ROUNDING
            )
            for query_index, is_candidate in enumerate(
                is_eligible & (approx_scores >= cutoffs)
            ):
                scores = (unit_vectors[is_candidate] * query_vectors[query_index]).sum(
                    axis=1
                )
                best = np.argsort(-scores, kind="stable")[:n_best]
                matches.append(
                    (
                        np.full(len(best), query_ids[query_index]),
                        ids[is_candidate][best],
                        scores[best],
                    )
                )
    return [np.concatenate(column) for column in zip(*matches)]


def _rank_matches(scored: DataFrame, k: int) -> DataFrame:
    best_scores = scored.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _l2_normalise(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.sqrt(np.square(rows).sum(axis=1, keepdims=True))
