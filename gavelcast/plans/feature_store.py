"""Feature store holding the scoring features of all auctions, partitioned by auction.

Features depend only on their own auction's data, so partitions can be built, read or overwritten independently.
"""

import logging
import math
from collections.abc import Sequence
from datetime import datetime, time, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat_ws, count, lit, sort_array

from gavelcast.columns import check_cutoff_day
from gavelcast.plans.features import (
    build_scoring_rows,
    packed_column_exprs,
    wide_columns,
)
from gavelcast.settings import DEFAULT_CUTOFF_DAY, VALIDATION_DATE
from gavelcast.sources.schemas import LOADED_TABLES
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import MAX_PARTITIONS, VersionedTable
from gavelcast.sources.workspace import scratch_path

log = logging.getLogger(__name__)


class FeatureStore:
    """Wide scoring features for one cut-off day. Progress metadata is committed atomically with the data."""

    def __init__(
        self, spark: SparkSession, path: str, cutoff_day: int = DEFAULT_CUTOFF_DAY
    ):
        self.table = VersionedTable(spark, path)
        self.cutoff_day = check_cutoff_day(cutoff_day)
        stored_day = self._note("cutoff_day", cutoff_day)
        if stored_day != cutoff_day:
            raise ValueError(
                f"the features at {path} are for cut-off day {stored_day}, not {cutoff_day}"
            )

    def read(self, auction_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the stored features for the given auctions, or for all auctions by default."""
        return self.table.read(auction_ids)

    def committed_auctions(self) -> list[int]:
        """Return the ids of committed auctions, including those with no usable lots."""
        return sorted(map(int, self._note("built_from", {})))

    def refresh(
        self, sources: Sources, commits: int = 1, stop_after: int | None = None
    ) -> list[int]:
        """Fully rebuild each auction whose source data has changed, and return the rebuilt ids.

        Each auction is committed with a fingerprint (row count and latest load time per source), which detects
        partial loads, backdated rows and deletes. On a new store this is a backfill, best split across several
        ``commits`` to limit the work lost to an interruption; the next call resumes with the pending auctions.
        ``stop_after`` ends the run after that many commits.
        """
        fingerprints, committed = _collect_source_fingerprints(sources), self._note(
            "built_from", {}
        )
        pending = sorted(
            int(key)
            for key in fingerprints.keys() | committed.keys()
            if fingerprints.get(key) != committed.get(key)
        )

        rebuilt_ids = []
        batch_size = math.ceil(len(pending) / commits)
        for _ in range(commits if stop_after is None else stop_after):
            if not pending and self.table.exists():
                break
            auction_ids, pending = pending[:batch_size], pending[batch_size:]
            committed |= {key: fingerprints.get(key) for key in map(str, auction_ids)}
            features_df = build_scoring_rows(
                sources.of_auctions(auction_ids), [self.cutoff_day]
            )
            wide_df = features_df.select(*wide_columns(self.cutoff_day))
            self.table.replace(
                wide_df, auction_ids, built_from=committed, cutoff_day=self.cutoff_day
            )
            log.info(
                "built the features of %d auctions; %d are pending",
                len(auction_ids),
                len(pending),
            )
            rebuilt_ids += auction_ids
        return rebuilt_ids

    def _note(self, name: str, default: Any) -> Any:
        return self.table.snapshot().notes.get(name, default)


def resumable_feature_backfill(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    output: str | None = None,
) -> DataFrame:
    """Backfill a feature store in two runs: the first stops halfway and the second resumes from its commit."""
    sources = Sources(spark, data_dir)
    output = output or scratch_path(spark, "feature-store")
    FeatureStore(spark, output, cutoff_day).refresh(sources, commits=2, stop_after=1)
    resumed_store = FeatureStore(spark, output, cutoff_day)
    resumed_store.refresh(sources)
    return resumed_store.read().selectExpr(*packed_column_exprs(cutoff_day))


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    first_built_at: datetime = datetime.combine(
        VALIDATION_DATE + timedelta(days=1), time.min
    ),
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    output: str | None = None,
) -> DataFrame:
    """Build a feature store as of ``first_built_at``, refresh it incrementally and flag the ``rebuilt`` rows."""
    sources = Sources(spark, data_dir)
    store = FeatureStore(
        spark, output or scratch_path(spark, "feature-store"), cutoff_day
    )
    store.refresh(sources.loaded_before(first_built_at))
    rebuilt_ids = store.refresh(sources)
    return (
        store.read()
        .selectExpr(*packed_column_exprs(cutoff_day))
        .withColumn("rebuilt", col("remid").isin(rebuilt_ids))
    )


def _collect_source_fingerprints(sources: Sources) -> dict[str, list[str]]:
    """Map each auction id to its row count and latest load time per source, reading only two columns of each."""
    load_dfs = [
        sources.table(name).select(lit(name).alias("source"), "remid", "fecha_carga")
        for name in LOADED_TABLES
    ]
    fingerprint_expr = concat_ws(" ", "source", count("*"), F.max("fecha_carga")).alias(
        "extent"
    )
    fingerprints_df = (
        reduce(DataFrame.union, load_dfs)
        .groupBy("remid", "source")
        .agg(fingerprint_expr)
    )
    rows = (
        fingerprints_df.groupBy("remid")
        .agg(sort_array(collect_list("extent")))
        .take(MAX_PARTITIONS + 1)
    )
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"the sources name more than {MAX_PARTITIONS} auctions")
    return {str(auction_id): fingerprint for auction_id, fingerprint in rows}
