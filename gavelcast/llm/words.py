"""Word tokenisation and shingling. Words are delimited by ASCII whitespace."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count
from xxhash import xxh3_64_intdigest

from gavelcast.llm.ragged import RaggedArray

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = values.view(np.uint64) + GOLDEN
    bits = (bits ^ (bits >> 30)) * MIX_1
    bits = (bits ^ (bits >> 27)) * MIX_2
    return (bits ^ (bits >> 31)).view(np.int64)


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split each text into ASCII-lowercased words and return their vocabulary indices with the vocabulary."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.values.dictionary_encode()
    word_ids = RaggedArray(encoded.indices.to_numpy(), tokens.offsets.to_numpy())
    return (
        word_ids.where(pc.binary_length(tokens.values).to_numpy() > 0),
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    digests = map(
        xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(digests, np.uint64, len(strings)).view(np.int64)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the 64-bit hashes of each text's ASCII-lowercased words."""
    word_ids, vocabulary = split_words(texts)
    return RaggedArray(hash_strings(vocabulary)[word_ids.values], word_ids.bounds)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of the ``width`` hashes starting at each position, zero-padding past the end."""
    rolling = hashes.copy()
    for offset in range(1, width):
        rolling *= GOLDEN.view(np.int64)
        rolling[:-offset] += hashes[offset:]
    return mix64(rolling)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    A shorter text yields one shingle containing all its words. A null text, or one without words, yields none.
    """
    return shingle_sets_from_hashes(word_hashes(texts), width)


def shingle_sets_from_hashes(hashes: RaggedArray, width: int) -> RaggedArray:
    """Compute :func:`shingle_sets` from the output of :func:`word_hashes`."""
    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    padded = np.insert(hashes.values, np.repeat(hashes.bounds[1:], width), 0)
    starts = hashes.bounds[:-1] + np.arange(len(hashes.sizes)) * width
    indices = RaggedArray.of_ranges(
        starts, np.maximum(hashes.sizes - width + 1, np.minimum(hashes.sizes, 1))
    )
    return distinct(
        RaggedArray(window_hashes(padded, width)[indices.values], indices.bounds)
    )


def distinct(rows: RaggedArray) -> RaggedArray:
    """Sort each row in place and return the rows with their values deduplicated."""
    for start, end in pairwise(rows.bounds.tolist()):
        rows.values[start:end].sort()
    is_first_occurrence = np.ones(len(rows.values), bool)
    is_first_occurrence[1:] = rows.values[1:] != rows.values[:-1]
    is_first_occurrence[rows.bounds[:-1][rows.sizes > 0]] = True
    return rows.where(is_first_occurrence)


def set_fingerprints(sets: RaggedArray) -> np.ndarray:
    """Compute a 64-bit fingerprint of each shingle set."""
    return sets.sums(sets.values)
