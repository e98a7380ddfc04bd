"""Remove exact and near-duplicate paragraphs using MinHash LSH banding."""

from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list

from gavelcast.llm.components import connected_components
from gavelcast.llm.decisions import join_decisions
from gavelcast.llm.embedded_passages import find_passage_cuts
from gavelcast.llm.ragged import RaggedArray, sizes_to_offsets
from gavelcast.llm.rows import KEY_TYPE, keyed_texts
from gavelcast.llm.spans import apply_cuts, merged, place, materialise_cuts
from gavelcast.llm.tasks import map_chunks
from gavelcast.llm.verification import candidate_groups, exact_threshold, spanning_links
from gavelcast.llm.words import (
    mix64,
    set_fingerprints,
    shingle_sets,
    shingle_sets_from_hashes,
    word_hashes,
)
from gavelcast.operators.joins import join_null_safe
from gavelcast.sources.workspace import ScratchSpace


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Similarity threshold and recall settings for paragraph deduplication.

    ``recall`` is the minimum probability that two paragraphs exactly at ``similarity`` collide in at least one
    band; more similar pairs are more likely to collide. Consecutive duplicates are removed only if they total at
    least ``min_words`` words, so that common greetings and headings are retained.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.99
    max_hashes: int = 48
    min_words: int = 50


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the band count and rows per band that reach the target recall with the fewest false positives."""
    similarity_grid = np.linspace(0, similarity, 200)
    candidates = []
    for rows_per_band in range(1, max_hashes + 1):
        n_bands = (
            1
            if similarity == 1
            else ceil(log(1 - recall) / np.log1p(-(similarity**rows_per_band)))
        )
        if n_bands * rows_per_band <= max_hashes:
            candidates.append(
                (
                    np.mean(1 - (1 - similarity_grid**rows_per_band) ** n_bands),
                    n_bands,
                    rows_per_band,
                )
            )
    if not candidates:
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )
    return min(candidates)[1:]


def remove_duplicate_text(
    docs: DataFrame, dedup: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Remove duplicate paragraphs, and long exact duplicates within or overlapping otherwise distinct paragraphs.

    Both are detected in the original texts and removed in one pass. ``removed_passages`` lists the text removed
    in addition to the paragraphs.
    """
    texts = keyed_texts(docs)
    paragraph_cuts = find_paragraph_cuts(texts, dedup)
    passage_cuts = find_passage_cuts(texts, paragraph_cuts, dedup.min_words)
    return apply_cuts(
        docs, removed_paragraphs=paragraph_cuts, removed_passages=passage_cuts
    )


def remove_duplicate_paragraphs(
    docs: DataFrame, dedup: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Remove duplicate paragraphs from ``text`` and list each removed run in ``removed_paragraphs``.

    A paragraph is a line with at least one word. Paragraphs are linked if they collide in a band and the exact
    Jaccard similarity of their shingles meets the threshold. Each connected component keeps its first paragraph,
    by ``doc_id`` (nulls last) and position; the rest are duplicates, even within the same document.

    All rows and columns are returned, and any existing ``removed_paragraphs`` column is overwritten. Null and
    empty texts are unchanged, and long texts are not truncated. Rows with the same id and text count as one
    document and get the same result. Empty input gives empty output.
    """
    return apply_cuts(
        docs, removed_paragraphs=find_paragraph_cuts(keyed_texts(docs), dedup)
    )


def find_paragraph_cuts(texts: DataFrame, dedup: ParagraphDedupConfig) -> DataFrame:
    """Return the spans of consecutive duplicate paragraphs to remove from ``texts``."""
    with ScratchSpace(texts.sparkSession, "paragraphs") as scratch:
        schema = f"key {KEY_TYPE}, start int, end int, n_words int, id long, size long, signatures array<long>"
        paragraphs = scratch.table(
            map_chunks(texts, partial(_band_paragraphs, dedup), schema), "paragraphs"
        )
        groups = scratch.table(candidate_groups(paragraphs), "groups")

        # Paragraphs with identical shingle sets share a node. Keep only nodes that repeat or collide in a band.
        node_counts = (
            paragraphs.select("id").union(groups.select("id")).groupBy("id").count()
        )
        candidates = paragraphs.join(
            scratch.lookup(node_counts.where("count > 1").select("id"), "nodes"), "id"
        )
        candidates = scratch.table(
            candidates.select("id", "key", "start", "end", "n_words"), "involved"
        )

        node_shingles = _recompute_node_shingles(
            texts, candidates.join(groups, "id", "left_semi"), dedup, scratch
        )
        edges = spanning_links(
            groups, node_shingles, exact_threshold(dedup.similarity), scratch
        )
        clustered = candidates.join(connected_components(edges, scratch), "id", "left")
        clustered = clustered.withColumn("component", coalesce("component", "id"))
        first_occurrences = clustered.groupBy("component").agg(
            F.min(place()).alias("first")
        )
        duplicates = join_null_safe(clustered, first_occurrences, ["component"]).where(
            place() != col("first")
        )

        duplicates = (
            duplicates.select("key", "start", "end", "n_words")
            .repartition("key")
            .distinct()
        )
        merged_spans = merged(duplicates, F.sum("n_words").alias("n_words"))
        return materialise_cuts(merged_spans.where(col("n_words") >= dedup.min_words))


def band_hashes(sets: RaggedArray, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute one hash per set and band from ``rows_per_band`` MinHash values. All sets must be non-empty."""
    multipliers = (
        (mix64(np.arange(n_bands * rows_per_band)) | 1)
        .astype(np.uint32)
        .reshape(n_bands, rows_per_band)
    )
    shingles = sets.values.astype(np.uint32)
    hashes = np.empty((len(sets.sizes), n_bands), np.int64)
    for band in range(n_bands):
        combined = mix64(np.full(len(sets.sizes), band))
        for multiplier in multipliers[band]:
            combined = mix64(
                combined ^ np.minimum.reduceat(shingles * multiplier, sets.bounds[:-1])
            )
        hashes[:, band] = combined
    return hashes


def _band_paragraphs(dedup: ParagraphDedupConfig, chunk: pa.RecordBatch) -> list:
    lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
    line_lengths = RaggedArray(
        pc.binary_length(lines.values).to_numpy() + 1, lines.offsets.to_numpy()
    )
    words = word_hashes(lines.values)
    nonblank_indices = np.flatnonzero(words.sizes)
    words = RaggedArray.of_sizes(words.values, words.sizes[nonblank_indices])

    # A paragraph's span extends to the next paragraph, so trailing blank lines are kept or removed with it.
    offsets = sizes_to_offsets(line_lengths.values)
    doc_indices = line_lengths.spread(np.arange(len(chunk)))[nonblank_indices]
    text_starts = offsets[line_lengths.bounds[doc_indices]]
    text_ends = offsets[line_lengths.bounds[doc_indices + 1]] - 1
    starts = offsets[nonblank_indices]
    ends = np.minimum(np.append(starts, offsets[-1])[1:], text_ends)

    sets = shingle_sets_from_hashes(words, dedup.shingle_words)
    n_bands, rows_per_band = tune_bands(
        dedup.similarity, dedup.recall, dedup.max_hashes
    )
    signatures = RaggedArray.of_sizes(
        band_hashes(sets, n_bands, rows_per_band).ravel(),
        np.full(len(nonblank_indices), n_bands),
    )
    spans = chunk["key"].take(doc_indices), starts - text_starts, ends - text_starts
    return [
        *spans,
        words.sizes,
        set_fingerprints(sets),
        sets.sizes,
        signatures.to_arrow(),
    ]


def _recompute_node_shingles(
    texts: DataFrame,
    paragraphs: DataFrame,
    dedup: ParagraphDedupConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Recompute shingles for one paragraph per node; storing all shingles would take twice the corpus size."""
    representatives = (
        paragraphs.groupBy("id").agg(F.min(place()).alias("first")).select("first.*")
    )
    spans_by_doc = representatives.groupBy("key").agg(
        collect_list(array("start", "end")).alias("spans")
    )

    def compute_shingles(chunk: pa.RecordBatch) -> list:
        documents = zip(
            chunk["text"].cast(pa.binary()).to_pylist(), chunk["spans"].to_pylist()
        )
        paragraph_texts = pa.array(
            [text[start:end] for text, spans in documents for start, end in spans],
            pa.binary(),
        )
        sets = shingle_sets(paragraph_texts.view(pa.string()), dedup.shingle_words)
        return [set_fingerprints(sets), sets.to_arrow()]

    texts_with_spans = join_decisions(texts, scratch.table(spans_by_doc, "wanted"))
    return scratch.table(
        map_chunks(
            texts_with_spans, compute_shingles, "id long, shingles array<long>"
        ).dropDuplicates(["id"]),
        "sets",
    )
