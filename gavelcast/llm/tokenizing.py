"""Batch-encode texts into token ids using a ``tokenizers`` file."""

import json
import os
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gavelcast.llm.ragged import RaggedArray, sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Size limit for the tokenizer file, since it is broadcast to every executor.
MAX_FILE_BYTES = 64 * 1024 * 1024

# Each process clears its cache of text segments and their token ids once it exceeds this size.
MEMORY_BYTES = 32 * 1024 * 1024

# Number of segments per tokenizer call, limited because each result is a large object.
PIECES_PER_CALL = 4096

# Leading UTF-8 bytes of ASCII letters and of U+00C0 to U+07FF, none of which is whitespace.
_LETTER = np.array([chr(byte).isascii() and chr(byte).isalpha() for byte in range(256)])
_OPENS_WORD = _LETTER | np.isin(np.arange(256), np.arange(0xC3, 0xE0))


class Encoder:
    """Tokenizer wrapper that caches token ids per word. Output matches the tokenizer with no special tokens added.

    A byte-level tokenizer never merges across the space or newline before a word, or between a letter and a
    following period or comma. Texts are split at those boundaries and the segments are looked up in the cache.
    Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cuts_words = _is_plain_byte_level(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Null texts produce no tokens."""
        segments, bounds = self._pieces(texts.fill_null(""))
        dict_encoded = segments.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy()[bounds])

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of segments and return it with each text's offset into it."""
        if not self._cuts_words:
            return texts, np.arange(len(texts) + 1)
        text_bytes = np.frombuffer(
            b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8
        )
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        space_indices = np.flatnonzero(
            (text_bytes[:-1] == ord(" ")) | (text_bytes[:-1] == ord("\n"))
        )
        punct_indices = (
            np.flatnonzero((text_bytes[1:] == ord(".")) | (text_bytes[1:] == ord(",")))
            + 1
        )
        (
            is_boundary[space_indices],
            is_boundary[punct_indices],
            is_boundary[text_offsets],
        ) = (
            _OPENS_WORD[text_bytes[space_indices + 1]],
            _LETTER[text_bytes[punct_indices - 1]],
            True,
        )
        segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(segment_offsets) - 1,
            pa.py_buffer(segment_offsets),
            pa.py_buffer(text_bytes),
        )
        return segments, segment_offsets.searchsorted(text_offsets)

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > MEMORY_BYTES:
            self._forget()
        # Build the hash table on this chunk's segments (the small side) and probe it with the larger cache.
        matches = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = segments.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        encoded = [self._known_ids]
        for start in range(0, len(cache_misses), PIECES_PER_CALL):
            batch = cache_misses.slice(start, PIECES_PER_CALL).to_pylist()
            results = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded.append(
                pa.array([result.ids for result in results], self._known_ids.type)
            )
        self._known, self._known_ids = pa.concat_arrays(
            [self._known, cache_misses]
        ), pa.concat_arrays(encoded)
        return self._known_ids.take(cache_indices)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that tasks call to get their per-process encoder.

    The file only needs to exist on the driver. ``path`` defaults to :data:`DEFAULT_TOKENIZER` in the directory
    set by the ``TOKENIZER_DIR`` environment variable.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to be copied to every executor")
    return partial(
        _get_encoder, spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))
    )


def append_separators(ids: RaggedArray, separator_id: int) -> RaggedArray:
    """Append the end-of-document token id to each row."""
    return RaggedArray(
        np.insert(ids.values, ids.bounds[1:], separator_id),
        ids.bounds + np.arange(len(ids.bounds)),
    )


def _get_encoder(definition: Broadcast) -> Encoder:
    return _load_encoder(definition.value)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    may_cross_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        or _OPENS_WORD[token["content"].encode()[0]]
        for token in definition["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or may_cross_boundary
    )
