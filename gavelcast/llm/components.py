"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from gavelcast.operators.joins import join_null_safe
from gavelcast.sources.workspace import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``id`` with its ``component``: the smallest id reachable through ``(id, partner)`` edges.

    The smallest id itself is omitted. Each step aggregates a minimum and joins it back, so no task collects a
    node's neighbours. The edge count never grows, and a path of n edges converges in about log n steps.
    """
    oriented_edges = input_edges.select(
        greatest("id", "partner").alias("id"), least("id", "partner").alias("partner")
    )
    edges = scratch.table(oriented_edges.where("id != partner").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("partner", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("partner").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    joined = join_null_safe(
        edges, _min_neighbours(edges).withColumnRenamed("id", "partner"), ["partner"]
    )
    return joined.select("id", coalesce("lowest", "partner").alias("partner"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source_id = when(col("partner") == col("lowest"), col("id")).otherwise(
        col("partner")
    )
    joined = join_null_safe(edges, _min_neighbours(edges), ["id"])
    return joined.select(
        source_id.alias("id"), col("lowest").alias("partner")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, id, true, partner, false) AS (node, is_upper)"
    )
    is_unconverged = bool_or("is_upper") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("is_open"))
        .where("is_open")
        .count()
        == 0
    )
