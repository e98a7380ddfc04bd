"""Run numpy and Arrow code inside Spark tasks on chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gavelcast.llm.ragged import sizes_to_offsets
from gavelcast.sources.library import distribute_library

# Bytes of text passed to vectorised code per chunk. Intermediate arrays use roughly 20x as much memory.
CHUNK_BYTES = 2 * 1024 * 1024

# Number of rows converted between Arrow and Python objects at a time.
CHUNK_ROWS = 256

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of about :data:`CHUNK_BYTES` of column ``by``. Its output must match ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, by):
            yield pa.record_batch(func(chunk), schema=arrow_schema)

    return map_batches(rows, process_partition, schema)


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, passing numeric arrays as numpy arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(func(iter_rows(batches)))
        while batch_rows := list(islice(results, CHUNK_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch_rows)], schema=arrow_schema
            )

    return map_batches(rows, process_partition, schema)


def map_batches(rows: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Call ``mapInArrow`` after making this library available on the executors."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def iter_chunks(batches: Iterable[pa.RecordBatch], by: str) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most :data:`CHUNK_BYTES` of text or array column ``by``, plus one row."""
    for batch in batches:
        is_array = pa.types.is_list(batch[by].type)
        sizes = (
            pc.multiply(pc.list_value_length(batch[by]), 8)
            if is_array
            else pc.binary_length(batch[by])
        )
        chunk_ids = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // CHUNK_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each batch as tuples. Null numeric arrays become empty arrays."""
    for batch in batches:
        for start in range(0, len(batch), CHUNK_ROWS):
            yield from zip(
                *map(_column_to_list, batch.slice(start, CHUNK_ROWS).columns)
            )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to executors and cap Arrow batches at :data:`CHUNK_BYTES`, unless a limit is already set.

    Spark's default batches can reach 64 MB, and several copies of each are held outside the JVM heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, CHUNK_BYTES)
    distribute_library(spark)


def _column_to_list(column: pa.Array) -> list:
    if not (
        pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type)
    ):
        return column.to_pylist()
    values = column.values.to_numpy()
    return [values[start:end] for start, end in pairwise(column.offsets.to_pylist())]
