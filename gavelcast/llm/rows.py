"""Helpers for joining decisions computed on narrow tables back to full document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

KEY_TYPE = "struct<doc_id: long, digest: long>"


def document_key(*extra_cols: Column | str) -> Column:
    """Build a join key from the document id and a text hash, usable even when ids are null or duplicated."""
    digest = xxhash64("text", *extra_cols)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    ).alias("key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each document."""
    return docs.select(document_key(), col("text").cast("string"))


def row_struct() -> Column:
    """Pack all columns into a single ``row`` struct to avoid column name collisions."""
    return struct("*").alias("row")


def pack_rows(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the ``key`` and ``row`` struct of each document."""
    return docs.select(document_key(*extra_cols), row_struct())


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing the given ``columns``."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
