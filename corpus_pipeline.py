"""Turn raw documents into packed training sequences in five stages, each reading the previous stage's output."""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, size, struct, when

from gavelcast.llm.jaccard_join import drop_near_duplicates
from gavelcast.llm.mixing import apply_mix, cyclic_weights
from gavelcast.llm.packing import pack_sequences
from gavelcast.llm.paragraph_dedup import remove_duplicate_text
from gavelcast.llm.queries import (
    SOURCE_WEIGHTS,
    piece_index,
    read_table,
    severity_model,
)
from gavelcast.llm.rows import unpack_rows
from gavelcast.llm.toxicity import drop_toxic
from gavelcast.llm.words import WORD_PATTERN
from gavelcast.session import build_session
from gavelcast.sources.workspace import clear_workspace, write_result


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``; null and empty texts are kept."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles).

    Identical rows are deduplicated. Texts without words never match and are kept.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages, and update ``n_chars`` for the modified documents.

    A document is dropped only if the removals leave it with no words; null and empty texts are unchanged.
    """
    deduped = remove_duplicate_text(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    is_modified = size(concat("removed_paragraphs", "removed_passages")) > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    return unpack_rows(
        deduped.where(~is_modified | col("text").rlike(WORD_PATTERN)),
        text=col("text"),
        n_chars=n_chars,
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times with its original id.

    Documents without words add nothing to a word budget and are dropped. Null is treated as a separate source.
    """
    return apply_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, treating null text as empty, and return the piece index; ``copy`` distinguishes duplicates."""
    return piece_index(pack_sequences(docs))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``output_dir`` or the workspace.

    Every stage except the last preserves its input columns, regardless of their names. All stages accept
    empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_result(
            stage(spark, docs, sf_dir), name, output_dir and f"{output_dir}/{name}"
        )
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    options = parser.parse_args()
    spark = build_session("corpus-pipeline")
    try:
        run(spark, options.data, options.output)
    finally:
        clear_workspace(spark)


if __name__ == "__main__":
    main()
