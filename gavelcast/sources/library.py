"""Distribute this library to a cluster's Python workers."""

import io
import threading
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from gavelcast.sources.locations import Location
from gavelcast.sources.workspace import shared_folder

_DISTRIBUTION_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Distribute this library as a zip in the shared folder, so executors can import it without installing it."""
    with _DISTRIBUTION_LOCK:
        _distribute_once(spark)


def _distribute_once(spark: SparkSession) -> None:
    archives = _list_archives(spark.sparkContext)
    if archives:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = (
        Location(spark, shared_folder(spark))
        / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    target.create(buffer.getvalue())
    fs, path = target.resolve()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    archives.append(target.path)


@cache
def _list_archives(context: SparkContext) -> list[str]:
    return []
