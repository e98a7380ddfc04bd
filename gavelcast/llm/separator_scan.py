"""Count tokens per document in flat token files that have no index."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    size,
)

from gavelcast.llm.tasks import map_rows
from gavelcast.sources.workspace import materialize

# Target number of blocks scanned per task.
BLOCKS_PER_TASK = 4

_BLOCK_SCAN_SCHEMA = "file string, first long, end long, separators array<long>"


@dataclass(frozen=True)
class TokenFormat:
    """Token file layout: a flat array of ids of one numpy ``dtype``, with ``separator_id`` ending each document."""

    separator_id: int = 0
    dtype: str = "<u2"
    block_tokens: int = 4 * 1024 * 1024

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize


def index_token_files(
    spark: SparkSession, path: str, layout: TokenFormat = TokenFormat()
) -> DataFrame:
    """Index the documents in all files matching a path or glob; see :func:`index_token_blocks` for the output.

    Spark lists the files and tasks read individual blocks by byte range, so files can be any size. This requires
    a file system supported by Arrow (local or mounted, HDFS, S3, GCS, Azure). For other file systems, read the
    files as ``binaryFile`` and pass them to :func:`index_token_blocks`.
    """
    block_bytes = layout.block_tokens * layout.token_bytes
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("path").alias("file"), "length")
        .where("length > 0")
    )
    n_blocks = files.agg(F.sum(ceil(col("length") / block_bytes))).first()[0] or 0
    offsets = sequence(lit(0), col("length") - 1, lit(block_bytes))
    n_partitions = max(
        n_blocks // BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    blocks = files.select("file", explode(offsets).alias("offset")).repartition(
        n_partitions, "file", "offset"
    )

    def read_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (file, offset, _read_range(file, offset, block_bytes))
            for file, offset in rows
        )

    return _resolve_document_boundaries(
        map_rows(
            blocks,
            lambda rows: _find_separators(layout, read_blocks(rows)),
            _BLOCK_SCAN_SCHEMA,
        )
    )


def index_token_blocks(
    blocks: DataFrame, layout: TokenFormat = TokenFormat()
) -> DataFrame:
    """Index the documents in ``(file, offset, content)`` rows: contiguous, token-aligned blocks at byte offsets.

    Returns one row per document with its ``file``, zero-based ``doc_index`` within the file, ``start`` token
    offset, ``n_tokens`` (excluding the separator) and ``terminated`` flag. Consecutive separators produce an empty
    document. Tokens after a file's last separator form an unterminated document, and trailing bytes after the last
    complete token are ignored. A document may span any number of blocks. Rows containing nulls are dropped, blocks
    are deduplicated and extra columns are ignored. Empty files or empty input produce no rows.
    """
    valid_blocks = blocks.select("file", col("offset").cast("long"), "content").dropna()
    return _resolve_document_boundaries(
        map_rows(
            valid_blocks, partial(_find_separators, layout), _BLOCK_SCAN_SCHEMA
        ).dropDuplicates(["file", "first", "end"])
    )


def _read_range(uri: str, offset: int, n_bytes: int) -> bytes:
    if uri.startswith("file:"):
        filesystem = fs.LocalFileSystem()
        path = uri.removeprefix("file:")
    else:
        filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    with filesystem.open_input_file(path) as stream:
        return stream.read_at(n_bytes, offset)


def _find_separators(layout: TokenFormat, blocks: Iterator[tuple]) -> Iterator[tuple]:
    for file, offset, content in blocks:
        token_offset, misaligned = divmod(offset, layout.token_bytes)
        if misaligned:
            raise ValueError(
                f"the block at byte {offset} of {file} begins inside an id"
            )
        ids = np.frombuffer(content, layout.dtype, len(content) // layout.token_bytes)
        yield file, token_offset, token_offset + len(
            ids
        ), token_offset + np.flatnonzero(ids == layout.separator_id)


def _resolve_document_boundaries(scanned_blocks: DataFrame) -> DataFrame:
    """Resolve document boundaries across blocks using an exclusive prefix scan over per-block summaries."""
    blocks = materialize(scanned_blocks.where("end > first"), "separators")
    summaries = blocks.select(
        "file",
        "first",
        size("separators").alias("n"),
        array_max("separators").alias("last"),
    )
    file_window = Window.partitionBy("file").orderBy("first")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_summaries = summaries.select(
        "file",
        "first",
        coalesce(F.sum("n").over(preceding_window), lit(0)).alias("docs_before"),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("last_before"),
        lead("first").over(file_window).isNull().alias("ends_file"),
    )
    # Each separator ends a document. A block's final pair has no closing separator and is kept only at end of file.
    boundary_pairs = arrays_zip(
        array_prepend("separators", col("last_before")).alias("opens"), "separators"
    )
    start = col("pair.opens") + 1
    stop = coalesce("pair.separators", "end")
    is_terminated = col("pair.separators").isNotNull()
    return (
        blocks.join(prefix_summaries, ["file", "first"])
        .select(
            "file",
            "end",
            "docs_before",
            "ends_file",
            posexplode(boundary_pairs).alias("index", "pair"),
        )
        .where(is_terminated | (col("ends_file") & (stop > start)))
        .select(
            "file",
            (col("docs_before") + col("index")).alias("doc_index"),
            start.alias("start"),
            (stop - start).alias("n_tokens"),
            is_terminated.alias("terminated"),
        )
    )
