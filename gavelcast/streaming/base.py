"""Base class for streaming jobs that read a landing directory and process checkpointed micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gavelcast.sources.schemas import SCHEMAS
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import Layout, VersionedTable


class StreamingJob(ABC):
    """Streams Parquet files from ``<landing_dir>/<table>`` and maintains tables under ``output``.

    ``FOLLOWS`` lists the streaming input tables. Other tables are static reads from ``sources``, as of
    job start. Each micro-batch rewrites only the affected partitions of ``layout``.
    Disable ``CACHES_BATCH`` when a job reuses a batch so little that rereading its files is cheaper than caching.
    """

    FOLLOWS: tuple[str, ...]
    CACHES_BATCH = True

    def __init__(self, sources: Sources, output: str, layout: Layout = Layout()):
        self.sources = sources
        self.output = output
        self.layout = layout

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into one and apply all stateless, row-level transformations."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the tables with one prepared micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint. Without a trigger ``interval`` (e.g. ``"1 minute"``), stop once caught up."""
        # By default, Spark skips files more than a week older than the newest file it has seen.
        options = {"maxFileAge": "36500d"} | (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        streams = [
            self.sources.spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(f"{landing_dir}/{table}")
            for table in self.FOLLOWS
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.output}/checkpoint").start()

    def catch_up(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process all available files, blocking until the query terminates."""
        self.start(landing_dir, files_per_batch=files_per_batch).awaitTermination()

    def _table(self, name: str, partition_by: str) -> VersionedTable:
        return VersionedTable(
            self.sources.spark,
            f"{self.output}/{name}",
            partition_by,
            self.layout.keep_versions,
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        try:
            self.apply(batch.persist() if self.CACHES_BATCH else batch)
        finally:
            batch.unpersist()
