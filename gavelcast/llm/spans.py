"""Remove duplicate spans from texts. A span is the UTF-8 byte range ``[start, end)`` of the text for ``key``."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from gavelcast.llm.decisions import join_decisions
from gavelcast.llm.rows import KEY_TYPE, pack_rows, unpack_rows
from gavelcast.sources.workspace import materialize

CUTS_SCHEMA = f"key {KEY_TYPE}, cuts array<struct<start: int, end: int>>"


def place() -> Column:
    """Return the corpus-wide sort key for spans: document id (nulls last), then position."""
    return struct(isnull("key.doc_id").alias("unnamed"), "key", "start", "end")


def merged(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge adjacent or overlapping spans within each text. Spans must not be nested."""
    doc_window = Window.partitionBy("key").orderBy("start")
    is_run_start = coalesce(col("start") > lag("end").over(doc_window), lit(True))
    runs = spans.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(doc_window)
    )
    return runs.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *aggregates
    )


def subtract_cuts(spans: DataFrame, cuts: DataFrame) -> DataFrame:
    """Return the parts of ``spans`` not covered by ``cuts``, a :data:`CUTS_SCHEMA` table."""

    def clip_to_span(start: Column, end: Column) -> Column:
        return struct(
            greatest(start, "start").alias("start"), least(end, "end").alias("end")
        )

    gaps = zip_with(
        array_prepend("cuts.end", 0),
        array_append("cuts.start", col("end")),
        clip_to_span,
    )
    remaining_spans = coalesce(gaps, array(struct("start", "end")))
    return (
        spans.join(cuts, "key", "left")
        .select("key", inline(remaining_spans))
        .where(col("start") < col("end"))
    )


def materialise_cuts(spans: DataFrame) -> DataFrame:
    """Materialize disjoint ``spans`` as a :data:`CUTS_SCHEMA` table, with one sorted array per text that has spans."""
    cuts = sort_array(collect_list(struct("start", "end")))
    return materialize(spans.groupBy("key").agg(cuts.alias("cuts")), "cuts")


def apply_cuts(docs: DataFrame, **cuts: DataFrame) -> DataFrame:
    """Remove the spans in the given :data:`CUTS_SCHEMA` tables in one pass. Cuts must not overlap.

    The text removed by each table is listed in a column named after its keyword argument.
    """
    renamed_cuts = (
        table.withColumnRenamed("cuts", name) for name, table in cuts.items()
    )
    joined_cuts = materialize(
        reduce(lambda left, right: left.join(right, "key", "full"), renamed_cuts),
        "cuts",
    )
    rows = join_decisions(pack_rows(docs), joined_cuts, keep_others=True).withColumn(
        "text", col("row.text")
    )
    all_cuts = sort_array(flatten(array_compact(array(*cuts))))
    removed_text_cols = (_removed_text(col(name)).alias(name) for name in cuts)
    rows = with_remaining_text(
        rows.select(
            "row",
            "text",
            when(coalesce(*cuts).isNotNull(), all_cuts).alias("cuts"),
            *removed_text_cols,
        )
    )
    return unpack_rows(rows, **{name: col(name) for name in ["text", *cuts]})


def with_remaining_text(rows: DataFrame) -> DataFrame:
    """Remove the ``cuts`` spans from ``text`` and drop ``cuts``. Text is unchanged where ``cuts`` is null."""
    starts = array_prepend("cuts.end", 0)
    ends = array_append("cuts.start", octet_length("text"))
    remaining_text = when(isnull("cuts"), col("text")).otherwise(
        array_join(_slice_text(starts, ends), "")
    )
    return rows.select(*rows.drop("text", "cuts").columns, remaining_text.alias("text"))


def _removed_text(cuts: Column) -> Column:
    return when(isnull(cuts), array()).otherwise(
        _slice_text(cuts["start"], cuts["end"])
    )


def _slice_text(starts: Column, ends: Column) -> Column:
    def slice_bytes(text_bytes: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    # Wrap the text in a single-element array so it is cast to binary once instead of once per slice.
    return transform(array(col("text").cast("binary")), slice_bytes)[0]
