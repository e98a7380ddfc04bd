"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss and gives the planner accurate size statistics. Each
process writes to its own scratch directory, which :func:`clear_workspace` deletes.
"""

import atexit
import logging
import re
import shutil
import tempfile
import uuid
from itertools import accumulate
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from gavelcast.sources.locations import Location

log = logging.getLogger(__name__)

# Maximum on-disk size, in bytes, of a table to broadcast.
BROADCAST_BYTES = 8 * 1024 * 1024

_OWN_FOLDER = f"gavelcast-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return _process_scratch_folder(spark).unique_child(label).path


def clear_workspace(spark: SparkSession) -> None:
    """Delete this process's intermediate tables. Call only when DataFrames that read them are no longer needed."""
    fs, path = _process_scratch_folder(spark).resolve()
    fs.delete(path, True)


def materialize(rows: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads it, avoiding recomputation."""
    spark = rows.sparkSession
    path = path or scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_result(rows: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write a result to a new directory, log its path and shape, and return the materialized DataFrame."""
    path = path or scratch_path(rows.sparkSession, label)
    stored = materialize(rows, label, path)
    log.info(
        "%s: %d rows and %d columns in %s",
        label,
        stored.count(),
        len(stored.columns),
        path,
    )
    return stored


def fits_broadcast(n_bytes: int) -> bool:
    return n_bytes <= BROADCAST_BYTES


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's input files is within the broadcast threshold."""
    sizes = accumulate(
        Location(stored.sparkSession, unquote(file)).size()
        for file in stored.inputFiles()
    )
    return all(map(fits_broadcast, sizes))


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if it is small enough; otherwise return it unchanged."""
    return broadcast(stored) if is_broadcastable(stored) else stored


def materialize_lookup(lookup_df: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate for joining back to the rows it was computed from.

    If the written files are small, as they usually are, it is broadcast to avoid shuffling the large side.
    """
    return broadcast_if_small(materialize(lookup_df, label))


class ScratchSpace:
    """Context manager for intermediate tables that are deleted on exit. Final results must be written elsewhere."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = _process_scratch_folder(spark).unique_child(label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        fs, path = self._folder.resolve()
        fs.delete(path, True)

    @property
    def path(self) -> str:
        return self._folder.path

    def table(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows`` in this scratch space. See :func:`materialize`."""
        return materialize(rows, label, self._folder.unique_child(label).path)

    def lookup(self, lookup_df: DataFrame, label: str) -> DataFrame:
        """Materialize a lookup table in this scratch space. See :func:`materialize_lookup`."""
        return broadcast_if_small(self.table(lookup_df, label))


def _process_scratch_folder(spark: SparkSession) -> Location:
    return Location(spark, shared_folder(spark)) / _OWN_FOLDER


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="gavelcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
