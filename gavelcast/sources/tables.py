"""Readers for one auction house's source tables, stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gavelcast.functions.dates import timestamp_ntz_literal
from gavelcast.session import apply_plan_defaults, parallel_map
from gavelcast.sources.schemas import (
    LOADED_TABLES,
    LOOKUP_TABLES,
    SCHEMAS,
    SourceError,
    check_schema,
    id_column,
)
from gavelcast.sources.workspace import broadcast_if_small


@dataclass(frozen=True)
class Sources:
    """Lazily loads each source table with its declared schema and raises on a schema mismatch."""

    spark: SparkSession
    folder: str
    conditions: tuple[tuple[str, Column], ...] = ()
    opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    checked: set[str] = field(default_factory=set, repr=False)

    def __post_init__(self) -> None:
        apply_plan_defaults(self.spark)

    def table(self, name: str) -> DataFrame:
        """Return a table's declared columns, applying any filters set with :meth:`where`."""
        if name not in self.opened:
            check_schema(name, self.spark.read.parquet(self._path(name)).schema)
            self.opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self._path(name)
            )
        conditions = [
            condition for table, condition in self.conditions if table == name
        ]
        return reduce(DataFrame.where, conditions, self.opened[name])

    def lookup(self, name: str) -> DataFrame:
        """Return a table for a lookup join, with a broadcast hint if its files are small enough."""
        return broadcast_if_small(self.table(name))

    @property
    def lots(self) -> DataFrame:
        return self.table("lots")

    @property
    def curve(self) -> DataFrame:
        return self.table("kpi_curve")

    @property
    def projections(self) -> DataFrame:
        return self.table("bi_projections")

    @property
    def activity(self) -> DataFrame:
        return self.table("lot_activity")

    @property
    def published(self) -> DataFrame:
        return self.table("published_predictions")

    @property
    def auctions(self) -> DataFrame:
        return self.lookup("auctions")

    @property
    def lookups(self) -> list[DataFrame]:
        return [self.lookup(name) for name in LOOKUP_TABLES]

    def check(self, names: Iterable[str]) -> Sources:
        """Fail fast on schema mismatches, or on duplicate join keys that would fan out lot rows."""
        names = [name for name in names if name not in self.checked]
        parallel_map(self.spark, self.table, names)
        id_dfs = [
            self.table(name).select(
                lit(name).alias("source"), col(id_column(name)).alias("id")
            )
            for name in names
            if name in ("auctions", *LOOKUP_TABLES)
        ]
        if id_dfs:
            duplicate = (
                reduce(DataFrame.union, id_dfs)
                .groupBy("source", "id")
                .count()
                .where("count > 1")
                .first()
            )
            if duplicate:
                raise SourceError(
                    f"table {duplicate.source} holds the id {duplicate.id} more than once"
                )
        self.checked.update(names)
        return self

    def where(
        self, condition: Column, tables: Iterable[str] = LOADED_TABLES
    ) -> Sources:
        """Return a view of the sources with the given tables filtered by ``condition``."""
        return replace(
            self,
            conditions=(*self.conditions, *((table, condition) for table in tables)),
        )

    def of_auctions(self, auction_ids: Iterable[int]) -> Sources:
        """Return a view with ``LOADED_TABLES`` filtered to the given auctions, using predicate pushdown."""
        return self.where(col("remid").isin(list(auction_ids)))

    def loaded_before(self, cutoff: datetime) -> Sources:
        """Return a point-in-time view of the sources, limited to loads before ``cutoff``."""
        return self.where(col("fecha_carga") < timestamp_ntz_literal(cutoff))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
