"""Paths on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def unique_child(self, prefix: str) -> Location:
        """Return a child path with a UUID suffix to avoid collisions between runs."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the file size in bytes."""
        fs, path = self.resolve()
        return fs.getFileStatus(path).getLen()

    def total_size(self) -> int:
        """Return the total size in bytes of all files under this directory, recursively."""
        fs, path = self.resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def read_json(self) -> Any:
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content).encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. Fail if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        fs, path = temp_file.resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, creating its parent directories. Fail if it already exists."""
        fs, path = self.resolve()
        _, target_path = target.resolve()
        if fs.exists(target_path):
            raise FileExistsError(f"{target} already exists")
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"could not move {self} to {target}")

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
