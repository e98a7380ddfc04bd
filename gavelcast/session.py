"""SparkSession configuration and helpers for this library's jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings never affect results.
PLAN_DEFAULTS = {
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The data compresses so well that the 1 MB default leaves most cores idle on a daily load.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # With whole-stage codegen, the 78 curve aggregates form one method that takes about 30 seconds to JIT-compile.
    "spark.sql.codegen.maxFields": "60",
    # Avoid a sort and spill in tasks that write up to three partitions, such as the cut-off days.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Without a limit, partition discovery starts one task per auction.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Settings that can only be set at session startup.
SESSION_SETTINGS = {
    # Recording a Python call site per column makes plans of a hundred columns slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single feature build generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "gavelcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; master, memory and partition counts are left to the deployment."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    apply_plan_defaults(spark)
    return spark


def apply_plan_defaults(spark: SparkSession) -> None:
    """Apply :data:`PLAN_DEFAULTS` without overriding values already set on the session."""
    for key, value in PLAN_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Map ``func`` over ``items`` in a thread pool, so independent Spark jobs use cores left idle between stages."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently with :func:`parallel_map`."""
    return parallel_map(spark, lambda action: action(), actions)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as metrics, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
