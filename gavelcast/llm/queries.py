"""Queries that run the operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    inline,
    length,
    substring,
    transform,
)

from gavelcast.llm.html_extraction import extract_main_text
from gavelcast.llm.jaccard_join import JaccardJoinConfig, jaccard_components
from gavelcast.llm.mixing import cyclic_weights, plan_mix
from gavelcast.llm.neighbours import nearest_neighbours
from gavelcast.llm.packing import pack_sequences
from gavelcast.llm.paragraph_dedup import remove_duplicate_text
from gavelcast.llm.quality import evaluate_quality
from gavelcast.llm.toxicity import SeverityModel, fit_severity_to_flags, with_severity
from gavelcast.llm.words import word_count
from gavelcast.session import apply_plan_defaults

# Mix weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)

# Every vector whose id is a multiple of this is a query.
QUERY_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_plan_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.85 on 4-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"),
        JaccardJoinConfig(shingle_words=4, similarity=0.85),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_results.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that occur earlier in the corpus, and report the removed text per document."""
    deduplicated = remove_duplicate_text(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed = concat("removed_paragraphs", "removed_passages")
    n_removed_words = word_count(array_join(removed, " "))
    return deduplicated.select(
        "doc_id",
        "text",
        n_removed_words.alias("n_removed_words"),
        removed.alias("removed"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 1024-token training sequences."""
    return piece_index(pack_sequences(read_table(spark, data_dir, "documents")))


def piece_index(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with a checksum of the piece's token ids."""

    def with_checksum(piece: Column) -> Column:
        return piece.withField(
            "ids_crc32", crc32(substring("ids", 4 * piece.offset + 1, 4 * piece.length))
        )

    pieces_with_checksums = transform("pieces", with_checksum)
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )
    return sequences.select("sequence_id", inline(pieces_with_checksums)).select(
        *columns
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each query vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(col("vec_id") % QUERY_STRIDE == 0), k=5
    )


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit the toxicity model on the labelled documents in ``data_dir``."""
    return fit_severity_to_flags(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_severity(docs, severity_model(spark, data_dir)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
