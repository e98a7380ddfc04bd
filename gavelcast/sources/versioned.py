"""Versioned Parquet tables with atomic writes.

Each write goes to a new directory and is published by a small commit file that lists the current
directories of each partition. Uncommitted output from an interrupted run is never read, and existing
files are never overwritten. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from gavelcast.operators.joins import join_null_safe
from gavelcast.sources.locations import Location
from gavelcast.sources.workspace import ScratchSpace

PARTITION = "part"
WRITE_FOLDER = re.compile(r"v\d+-[0-9a-f]{32}")

# Partition expression for tables that are always rewritten in full.
UNPARTITIONED = "int(0)"

# Partitions are auction buckets or days, so exceeding this limit indicates a bad partition key, not a large table.
MAX_PARTITIONS = 1_000_000

MAX_PIECES = 64


@dataclass(frozen=True)
class Layout:
    """Partitioning settings that limit read and write amplification in frequently updated tables.

    Each auction has ``buckets`` partitions, and event logs have one partition per ``log_days`` days. Neither affects
    results, and both are fixed at table creation. For ``keep_versions``, see :class:`VersionedTable`.
    """

    buckets: int = 8
    log_days: int = 1
    keep_versions: int | None = None

    def by_bucket(self, column: str) -> str:
        """Return a SQL expression that partitions by auction and a hash bucket of ``column``."""
        return f"remid * {self.buckets} + pmod(xxhash64({column}), {self.buckets})"

    def by_day(self, column: str) -> str:
        """Return a SQL expression that partitions by the date of ``column``, in ``log_days`` intervals."""
        return f"floor(unix_date(date({column})) / {self.log_days})"

    def auction_of(self, partition: int) -> int:
        return partition // self.buckets

    def buckets_of(self, auction_ids: Iterable[int]) -> list[int]:
        return [
            auction_id * self.buckets + bucket
            for auction_id in auction_ids
            for bucket in range(self.buckets)
        ]


class CommitLog:
    """A directory of sequentially numbered JSON commit records. The highest version is current."""

    def __init__(self, root: Location):
        self._folder = root / "_commits"

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        # Streaming jobs commit frequently, so use exponential and binary search instead of listing the log.
        upper = 1
        while self._record(upper).exists():
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._record(n).exists(),
            )
            - 1
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the commit record for ``version``."""
        return self._record(version).read_json()

    def write(self, version: int, record: dict[str, Any]) -> None:
        """Write a commit record. Fail if another job has already committed this version."""
        self._record(version).create_json(record)

    def _record(self, version: int) -> Location:
        return self._folder / f"{version:012d}.json"


@dataclass(frozen=True)
class Snapshot:
    """Table state at one version. ``notes`` holds job progress metadata, committed atomically with the data."""

    version: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[int, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    partition_by: str | None = None

    def all_folders(self) -> set[str]:
        return {path for paths in self.folders.values() for path in paths}

    def folders_of(self, partitions: Iterable[int] | None) -> list[str]:
        """Return the directories of the given partitions (all if ``None``), ordered by partition."""
        selected = self.folders if partitions is None else set(partitions)
        return [path for key in sorted(selected) for path in self.folders.get(key, [])]


class VersionedTable:
    """A table partitioned by an integer SQL expression. Writes modify only the targeted partitions.

    Superseded directories are retained for readers of earlier versions. With ``keep_versions``, those written by this
    instance are deleted that many commits after being superseded, which bounds storage for long-running streams.
    With ``rebalance=False``, tasks write their rows without a shuffle, which suits a few large partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str = "remid",
        keep_versions: int | None = None,
        rebalance: bool = True,
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError(
                "at least one earlier version must be kept for running readers"
            )
        self.spark = spark
        self.root = Location(spark, path)
        self.partition_by = partition_by
        self.keep_versions = keep_versions
        self.rebalance = rebalance
        self._commits = CommitLog(self.root)
        self._own_last_used: dict[str, int] = {}

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        version = self._commits.latest_version() if version is None else version
        if version == 0:
            return Snapshot()
        record = self._commits.read(version)
        folders = {
            int(partition): paths for partition, paths in record["folders"].items()
        }
        return Snapshot(
            version,
            record["schema"],
            folders,
            record["notes"],
            record.get("partition_by"),
        )

    def exists(self) -> bool:
        return self._commits.latest_version() > 0

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruning to ``partitions`` before any files are listed."""
        return self._read(self.snapshot(), partitions)

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows that were appended or rewritten after ``version``."""
        current = self.snapshot()
        return self._scan(
            current,
            sorted(current.all_folders() - self.snapshot(version).all_folders()),
        )

    def changed_since(self, version: int) -> set[int]:
        """Return the partitions written or emptied after ``version``."""
        new = self.snapshot().folders
        old = self.snapshot(version).folders
        return {
            partition
            for partition in new.keys() | old.keys()
            if new.get(partition) != old.get(partition)
        }

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted directories, for a retention job to delete between writes."""
        active_folders = self.snapshot().all_folders()
        write_dirs = [
            self.root / name
            for name in self.root.names()
            if WRITE_FOLDER.fullmatch(name)
        ]
        all_folders = [
            f"{write_dir.name}/{name}"
            for write_dir in write_dirs
            for name in _partition_names(write_dir)
        ]
        return [
            (self.root / folder).path
            for folder in all_folders
            if folder not in active_folders
        ]

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows`` in ascending order."""
        return sorted(self.measure_partitions(rows, count("*")))

    def measure_partitions(
        self, rows: DataFrame, *aggregates: Column
    ) -> dict[int, tuple]:
        """Compute ``aggregates`` over ``rows``, grouped by partition value."""
        stats = (
            rows.groupBy(expr(self.partition_by))
            .agg(*aggregates)
            .take(MAX_PARTITIONS + 1)
        )
        if len(stats) > MAX_PARTITIONS or any(row[0] is None for row in stats):
            raise ValueError(
                f"{self.partition_by} must never be null and take at most {MAX_PARTITIONS} values"
            )
        return {row[0]: row[1:] for row in stats}

    def append(self, rows: DataFrame) -> None:
        """Append rows, compacting small files in partitions with at least ``MAX_PIECES`` directories."""
        base = self.snapshot()
        small = [
            path
            for paths in base.folders.values()
            if len(paths) >= MAX_PIECES
            for path in self._small(paths)
        ]
        self._commit(
            base,
            rows.unionByName(self._scan(base, small)) if small else rows,
            small,
            {},
        )

    def replace(
        self, rows: DataFrame, partitions: Iterable[int] | None = None, **metadata: Any
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with ``rows``."""
        base = self.snapshot()
        self._commit(base, rows, base.folders_of(partitions), metadata)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitions: Sequence[int] | None = None,
        **metadata: Any,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn`` applied to the union of new and existing rows.

        Pass ``partitions`` if they are already known or cheaper to determine than by evaluating ``rows``.
        Columns missing from either side are filled with nulls.
        """
        base = self.snapshot()
        if base.folders:
            partitions = self.partitions_of(rows) if partitions is None else partitions
            rows = rows.unionByName(
                self._read(base, partitions), allowMissingColumns=True
            )
        self._commit(base, merge_fn(rows), base.folders_of(partitions or ()), metadata)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[int] | None = None,
    ) -> None:
        """Insert rows, replacing all existing rows with matching keys. The keys must determine the partition."""
        base = self.snapshot()
        if not base.folders:
            return self._commit(base, rows, (), {})
        with ScratchSpace(self.spark, "upsert") as scratch:
            rows = scratch.table(rows, "rows")
            partitions = self.partitions_of(rows) if partitions is None else partitions
            unmatched = join_null_safe(
                self._read(base, partitions), rows.select(*keys), keys, "left_anti"
            )
            self._commit(
                base,
                rows.unionByName(unmatched, allowMissingColumns=True),
                base.folders_of(partitions),
                {},
            )

    def _small(self, folders: list[str]) -> list[str]:
        """Select directories to compact, limiting rewrites by skipping the largest while it exceeds the rest's sum."""
        sizes = {folder: (self.root / folder).total_size() for folder in folders}
        candidates = sorted(folders, key=sizes.get)
        while len(candidates) > 2 and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        return candidates

    def _read(self, snapshot: Snapshot, partitions: Iterable[int] | None) -> DataFrame:
        if partitions is not None:
            self._check_partitioning(snapshot)
        return self._scan(snapshot, snapshot.folders_of(partitions))

    def _check_partitioning(self, snapshot: Snapshot) -> None:
        if snapshot.partition_by not in (None, self.partition_by):
            raise ValueError(
                f"{self.root} is partitioned by {snapshot.partition_by}, not by {self.partition_by}"
            )

    def _scan(self, snapshot: Snapshot, folders: list[str]) -> DataFrame:
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.root}")
        reader = self.spark.read.schema(StructType.fromJson(snapshot.schema))
        rows = reader.parquet(*[(self.root / folder).path for folder in folders])
        return rows if folders else rows.limit(0)

    def _commit(
        self,
        base: Snapshot,
        rows: DataFrame,
        replaced: Iterable[str],
        metadata: dict[str, Any],
    ) -> None:
        self._check_partitioning(base)
        version = base.version + 1
        write_dir = self.root.unique_child(f"v{version}")
        output_df = rows.withColumn(PARTITION, expr(self.partition_by))
        if self.rebalance and self.partition_by != UNPARTITIONED:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            output_df = output_df.hint("rebalance", PARTITION)
        output_df.write.partitionBy(PARTITION).parquet(write_dir.path)

        replaced = set(replaced)
        retained = {
            key: [path for path in paths if path not in replaced]
            for key, paths in base.folders.items()
        }
        folders = {key: paths for key, paths in retained.items() if paths}
        for name in _partition_names(write_dir):
            folders.setdefault(int(name.partition("=")[2]), []).append(
                f"{write_dir.name}/{name}"
            )
        snapshot = Snapshot(
            version,
            rows.schema.jsonValue(),
            folders,
            {**base.notes, **metadata},
            self.partition_by,
        )
        self._commits.write(version, asdict(snapshot))
        if self.keep_versions:
            self._expire_own_folders(
                snapshot, snapshot.all_folders() - base.all_folders()
            )

    def _expire_own_folders(self, head: Snapshot, added: set[str]) -> None:
        self._own_last_used |= dict.fromkeys(
            added | (self._own_last_used.keys() & head.all_folders()), head.version
        )
        for folder, last_used_version in list(self._own_last_used.items()):
            if last_used_version < head.version - self.keep_versions:
                fs, path = (self.root / folder).resolve()
                fs.delete(path, True)
                del self._own_last_used[folder]


def _partition_names(write_dir: Location) -> list[str]:
    return [name for name in write_dir.names() if name.startswith(f"{PARTITION}=")]
