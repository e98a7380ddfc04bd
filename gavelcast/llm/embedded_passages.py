"""Remove long duplicate passages embedded in otherwise different paragraphs.

Paragraphs that share such a passage have low overall similarity, so each sliding window of words is treated as a
paragraph with a single LSH band: the minimum hash of its long shingles. Adjacent windows usually share a band,
which leaves few bands to join (winnowing, Schleimer et al., 2003). Identical windows always collide, and
colliding windows are verified by a hash of all their words.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    when,
)

from gavelcast.llm.decisions import join_decisions
from gavelcast.llm.ragged import RaggedArray, sizes_to_offsets
from gavelcast.llm.rows import KEY_TYPE, keyed_texts
from gavelcast.llm.spans import (
    CUTS_SCHEMA,
    apply_cuts,
    merged,
    subtract_cuts,
    place,
    materialise_cuts,
)
from gavelcast.llm.tasks import map_chunks
from gavelcast.llm.words import window_hashes, word_hashes
from gavelcast.operators.joins import join_null_safe
from gavelcast.session import create_local_df
from gavelcast.sources.workspace import ScratchSpace


def remove_duplicate_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then position. Matching ignores ASCII case and differences
    in whitespace. Removed passages are listed in ``removed_passages``. Edge-case rows are handled as in
    :func:`gavelcast.llm.paragraph_dedup.remove_duplicate_paragraphs`.
    """
    empty_cuts = create_local_df(docs.sparkSession, [], CUTS_SCHEMA)
    return apply_cuts(
        docs,
        removed_passages=find_passage_cuts(keyed_texts(docs), empty_cuts, min_words),
    )


def find_passage_cuts(
    texts: DataFrame, existing_cuts: DataFrame, min_words: int
) -> DataFrame:
    """Return the spans of duplicate passages in the original ``texts``, minus the spans in ``existing_cuts``."""
    with ScratchSpace(texts.sparkSession, "passages") as scratch:
        texts_with_cuts = join_decisions(texts, existing_cuts, keep_others=True)
        schema = f"key {KEY_TYPE}, band array<long>, uncut array<boolean>"
        doc_bands = scratch.table(
            map_chunks(texts_with_cuts, partial(_distinct_bands, min_words), schema),
            "bands",
        )
        bands = doc_bands.select("key", inline(arrays_zip("band", "uncut")))
        colliding_bands = scratch.lookup(_find_colliding_bands(bands), "colliding")
        candidate_bands = (
            bands.join(colliding_bands, "band")
            .groupBy("key")
            .agg(collect_set("band").alias("bands"))
        )

        schema = f"key {KEY_TYPE}, start int, end int, words long"
        candidate_texts = join_decisions(
            texts, scratch.table(candidate_bands, "wanted")
        )
        windows = scratch.table(
            map_chunks(
                candidate_texts, partial(_find_colliding_windows, min_words), schema
            ),
            "windows",
        )
        unverified = windows.where("words IS NOT NULL")
        first_occurrences = unverified.groupBy("words").agg(
            F.min(place()).alias("first"), count("*").alias("n")
        )
        cross_doc_duplicates = join_null_safe(
            unverified, first_occurrences.where("n > 1"), ["words"], "inner"
        ).where(place() != col("first"))
        duplicates = windows.where("words IS NULL").union(
            cross_doc_duplicates.select(*windows.columns)
        )
        return materialise_cuts(subtract_cuts(merged(duplicates), existing_cuts))


def _find_colliding_bands(bands: DataFrame) -> DataFrame:
    """Return the bands in which a window that is not yet fully cut may duplicate an earlier window.

    A band that is uncut only in its first document, as with most duplicate paragraphs, cannot produce new cuts.
    """
    doc_order = coalesce("key.doc_id", lit(np.iinfo(np.int64).max))
    is_uncut = col("uncut")
    follows_cut = F.max(when(is_uncut, doc_order)) >= F.min(when(~is_uncut, doc_order))
    has_collision = (count_if(is_uncut) > 1) | follows_cut
    return (
        bands.groupBy("band")
        .agg(has_collision.alias("collides"))
        .where("collides")
        .select("band")
    )


def _compute_window_bands(
    words: RaggedArray, width: int
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each window's start index, its band, and whether its first shingle has the minimum hash."""
    shingle_size = max(1, width * 2 // 5)
    shingles = window_hashes(words.values, shingle_size)
    min_hashes = shingles.copy()
    n_covered = 1
    shingles_per_window = width - shingle_size + 1
    while n_covered < shingles_per_window:
        step = min(n_covered, shingles_per_window - n_covered)
        min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    starts = RaggedArray.of_ranges(
        words.bounds[:-1], np.maximum(words.sizes - width + 1, 0)
    )
    return starts, min_hashes[starts.values], (min_hashes == shingles)[starts.values]


def _distinct_bands(width: int, chunk: pa.RecordBatch) -> list:
    """Return one band per run of windows that share it, and whether any of the run lies outside ``cuts``."""
    words = word_hashes(chunk["text"])
    starts, bands, first_is_min = _compute_window_bands(words, width)
    # A band that persists after its shingle leaves the window comes from a duplicate and must collide with itself.
    is_run_start = np.ones(len(bands), bool)
    is_run_start[1:] = (bands[1:] != bands[:-1]) | first_is_min[:-1]
    is_run_start[starts.bounds[:-1][starts.sizes > 0]] = True
    runs = RaggedArray(bands, starts.bounds).where(is_run_start)
    uncut_cumsum = sizes_to_offsets(_is_uncut(chunk, words))
    is_uncut = (
        uncut_cumsum[starts.values[np.roll(is_run_start, -1)] + width]
        > uncut_cumsum[starts.values[is_run_start]]
    )
    return [
        chunk["key"],
        runs.to_arrow(),
        RaggedArray(is_uncut, runs.bounds).to_arrow(),
    ]


def _is_uncut(chunk: pa.RecordBatch, words: RaggedArray) -> np.ndarray:
    """Return a mask of the words that lie at least partly outside their document's ``cuts``."""
    is_uncut = np.ones(len(words.values), bool)
    rows_with_cuts = np.flatnonzero(
        chunk["cuts"].is_valid().to_numpy(zero_copy_only=False)
    )
    word_indices = RaggedArray.of_ranges(
        words.bounds[rows_with_cuts], words.sizes[rows_with_cuts]
    )
    byte_offsets = _word_spans(chunk["text"].take(rows_with_cuts), word_indices)
    for (low, high), cuts in zip(
        pairwise(word_indices.bounds), chunk["cuts"].take(rows_with_cuts).to_pylist()
    ):
        indices, (starts, ends) = (
            word_indices.values[low:high],
            byte_offsets[low:high].T,
        )
        for cut in cuts:
            is_uncut[
                indices[
                    starts.searchsorted(cut["start"]) : ends.searchsorted(
                        cut["end"], "right"
                    )
                ]
            ] = False
    return is_uncut


def _find_colliding_windows(width: int, chunk: pa.RecordBatch) -> list:
    """Return the span and hash of each window whose band collides.

    Duplicates within a document need no join, so each run of them is emitted as one span with a null hash.
    """
    words = word_hashes(chunk["text"])
    starts, bands, _ = _compute_window_bands(words, width)
    starts = starts.where(
        pc.is_in(bands, chunk["bands"].flatten()).to_numpy(zero_copy_only=False)
    )
    row_indices = starts.spread(np.arange(len(chunk)))
    hashes = window_hashes(words.values, width)[starts.values]

    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes + row_indices, return_index=True)[1]] = False
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = ~(
        is_duplicate[1:] & is_duplicate[:-1] & (np.diff(starts.values) == 1)
    )
    first = np.flatnonzero(is_run_start[:-1])
    last = np.flatnonzero(is_run_start[1:])

    byte_offsets = _word_spans(chunk["text"], words)
    spans = (
        byte_offsets[starts.values[first], 0],
        byte_offsets[starts.values[last] + width - 1, 1],
    )
    return [
        chunk["key"].take(row_indices[first]),
        *spans,
        pa.array(hashes[first], mask=is_duplicate[first]),
    ]


def _word_spans(texts: pa.Array, words: RaggedArray) -> np.ndarray:
    """Return the start and end byte offsets of each word within its text."""
    text_bytes = np.frombuffer(b" ".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    in_word = (text_bytes != 0x20) & ((text_bytes < 0x09) | (text_bytes > 0x0D))
    byte_offsets = np.flatnonzero(
        np.diff(in_word, prepend=False, append=False)
    ).reshape(-1, 2)
    return (
        byte_offsets
        - words.spread(sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1])[
            :, None
        ]
    )
