"""File-based and JDBC sinks for predictions, including existing tables with their own column names."""

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gavelcast.publishing.publish import PredictionsTable
from gavelcast.sources.database import Database, DatabaseTable
from gavelcast.sources.names import as_stored, stored_names, with_plain_names
from gavelcast.sources.versioned import VersionedTable

DATABASE_VARIABLE = "GAVELCAST_PREDICTIONS_DATABASE"
TABLE_VARIABLE = "GAVELCAST_PREDICTIONS_TABLE"


@dataclass(frozen=True)
class FolderTable:
    """A versioned table that preserves its original schema: column names, order and types."""

    stored: VersionedTable

    def read(self) -> DataFrame:
        return with_plain_names(self.stored.read())

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        schema = self.stored.read([]).schema if self.stored.exists() else rows.schema
        self.stored.upsert(
            as_stored(rows, schema), [stored_names(schema)[key] for key in keys]
        )


def open_predictions(
    spark: SparkSession, database: str | None = None, table: str | None = None
) -> PredictionsTable:
    """Open the predictions ``table`` in ``database``, which is a JDBC URL or a directory.

    The arguments fall back to the two environment variables above, and then to the ``predictions`` directory.
    """
    database = database or os.environ.get(DATABASE_VARIABLE, "")
    table = table or os.environ.get(TABLE_VARIABLE, "predictions")
    if database.startswith("jdbc:"):
        return DatabaseTable(
            Database.from_environment(spark, url=database), table, split_by=["loteid"]
        )
    return FolderTable(
        VersionedTable(spark, f"{database}/{table}" if database else table)
    )
