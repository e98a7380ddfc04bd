"""Streaming jobs over raw app events. Duplicate deliveries may arrive weeks apart."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gavelcast.columns import VEHICLE_KEY
from gavelcast.operators import activity
from gavelcast.operators.joins import join_null_safe, filter_with_plate
from gavelcast.session import run_concurrently
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import Layout, VersionedTable
from gavelcast.streaming.base import StreamingJob


def deduplicate_events(
    batch: DataFrame, partitions: list[int], *event_logs: VersionedTable
) -> DataFrame:
    """Deduplicate the batch and drop events already present in any of the event logs.

    A redelivered event is an exact copy, so it maps to the same partition as the original. Only the id
    column of the batch's ``partitions`` needs to be read.
    """
    new_events = batch.distinct()
    for event_log in event_logs:
        if event_log.exists():
            new_events = new_events.join(
                event_log.read(partitions).select("evento_id"), "evento_id", "left_anti"
            )
    return new_events


class ActivityIngest(StreamingJob):
    """Deduplicates events, appending valid ones to ``events`` and invalid ones with their status to ``quarantine``."""

    FOLLOWS = ("lot_activity",)

    def __init__(self, sources: Sources, output: str, layout: Layout = Layout()):
        super().__init__(sources, output, layout)
        self.events = self._table("events", layout.by_day("recibido_en"))
        self.quarantine = self._table("quarantine", layout.by_day("recibido_en"))

    def prepare(self, events: DataFrame) -> DataFrame:
        return activity.with_status(events, self.sources.auctions)

    def apply(self, batch: DataFrame) -> None:
        new_events = deduplicate_events(
            batch, self.events.partitions_of(batch), self.events, self.quarantine
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.events.append(new_events.where("status = 'ok'")),
            lambda: self.quarantine.append(new_events.where("status <> 'ok'")),
        )

    def result(self) -> DataFrame:
        """Return the union of accepted and quarantined events."""
        return (
            self.events.read().unionByName(self.quarantine.read()).drop("recibido_en")
        )


class LiveCurve(StreamingJob):
    """Maintains each vehicle's cumulative interest curve, correcting earlier days when late events arrive."""

    FOLLOWS = ("lot_activity",)

    def __init__(self, sources: Sources, output: str, layout: Layout = Layout()):
        super().__init__(sources, output, layout)
        self.events = self._table("events", layout.by_bucket("patente"))
        self.curve = self._table("curve", layout.by_bucket("patente"))

    def prepare(self, events: DataFrame) -> DataFrame:
        return activity.campaign_events(
            filter_with_plate(events).drop("recibido_en"), self.sources.auctions
        )

    def apply(self, batch: DataFrame) -> None:
        buckets = self.events.partitions_of(batch)
        new_events = deduplicate_events(batch, buckets, self.events)
        changed_keys = batch.select(*VEHICLE_KEY).distinct()
        # Read the log snapshot before appending so that it excludes the new events.
        logged_events = (
            self.events.read(buckets) if self.events.exists() else batch.limit(0)
        )
        prior_events = join_null_safe(
            logged_events, changed_keys, VEHICLE_KEY, "left_semi"
        )
        with _persist_temporarily(new_events), _persist_temporarily(prior_events):
            self.events.append(new_events)
            # A late visit can change a visitor's first-seen day, so recompute changed vehicles in full.
            curves = activity.cumulative_curve(prior_events.unionByName(new_events))
            if self.curve.exists():
                curves = curves.unionByName(
                    self.curve.read(buckets).join(
                        changed_keys, VEHICLE_KEY, "left_anti"
                    )
                )
            self.curve.replace(curves, buckets)

    def result(self) -> DataFrame:
        return self.curve.read()


class DailyActivity(StreamingJob):
    """Counts visits, bids and downloads per auction and calendar day. Late events are counted separately."""

    FOLLOWS = ("lot_activity",)

    def __init__(self, sources: Sources, output: str, layout: Layout = Layout()):
        super().__init__(sources, output, layout)
        self.events = self._table("events", layout.by_day("recibido_en"))
        self.counts = self._table("counts", "year(event_date)")

    def prepare(self, events: DataFrame) -> DataFrame:
        return activity.with_daily_count(events).select(
            "evento_id", "recibido_en", "remid", "event_date", "counted_in"
        )

    def apply(self, batch: DataFrame) -> None:
        version = self.events.snapshot().version + 1
        new_events = deduplicate_events(
            batch, self.events.partitions_of(batch), self.events
        )
        self.events.append(new_events.withColumn("logged_in", lit(version)))
        # The counts table records the last log version it includes, which prevents double counting.
        counted_version = self.counts.snapshot().notes.get("counted_version", 0)
        pending = self.events.written_since(counted_version).where(
            col("logged_in") > counted_version
        )
        deltas = [
            (col("counted_in") == name).cast("bigint").alias(name)
            for name in activity.DAILY_COUNTS
        ]
        self.counts.merge(
            pending.select("remid", "event_date", *deltas),
            _sum_daily_counts,
            counted_version=version,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


@contextmanager
def _persist_temporarily(rows: DataFrame) -> Iterator[None]:
    """Persist a reused DataFrame to executor disk for the duration of the ``with`` block."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("remid", "event_date").agg(
        *[F.sum(name).alias(name) for name in activity.DAILY_COUNTS]
    )
