"""Pack documents, in order, into training sequences, choosing cut points by dynamic programming."""

import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gavelcast.llm.prefix_sums import with_exclusive_prefix_sums
from gavelcast.llm.ragged import RaggedArray, sizes_to_offsets
from gavelcast.llm.tasks import map_batches, iter_rows
from gavelcast.llm.tokenizing import Encoder, broadcast_encoder, append_separators
from gavelcast.sources.workspace import materialize_lookup, materialize

SEQUENCES_SCHEMA = """
    sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, copy: long, start: long, length: long, offset: long, doc_tokens: long>>
"""

# Matches a sentence-ending token: it contains a newline, or ends in terminal punctuation and optional closing marks.
SENTENCE_END_RE = re.compile(r"\n|[.!?…。]['\")\]»”’]*$")

# Documents are assigned to shards in runs of 2 ** 6 consecutive ids, which keeps the shard lookup table small.
RUN_BITS = 6

# Number of low bits in a sequence id that hold its index within the shard. The high bits hold the shard.
NUMBER_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Context window size and cut penalties, measured in padding tokens. Cuts between documents have no penalty.

    Documents are packed in independent shards of about ``shard_bytes`` of text. Sequences never span shards.
    """

    window: int = 1024
    separator_id: int = 0
    padding_id: int = 0
    sentence_cut_penalty: int = 16
    forced_cut_penalty: int = 256
    shard_bytes: int = 2 * 1024 * 1024


def pack_sequences(
    docs: DataFrame,
    packing: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and its document ``pieces``.

    Each document is encoded as its token ids plus a separator. Documents are ordered by ``doc_id`` and sequences
    by ``sequence_id``, and no token is dropped. Cuts fall on document or sentence boundaries, unless a sentence is
    longer than the window, and minimise padding plus penalties within each shard. ``ids`` are little-endian
    unsigned 32-bit integers, padded to the window size unless ``n_tokens`` is a power of two.

    Null or empty text produces only a separator, and rows with a null id come first. Rows with duplicate ids are
    all packed and numbered by ``copy``. A shard packs all first copies before any second copy, so duplicates rarely
    share a sequence. Other columns are ignored, empty input gives empty output, and the result does not depend on
    input partitioning.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    # Any number of rows may have a null id, so salt them by text hash to spread them across shards.
    salt = when(isnull("doc_id"), xxhash64("text")).alias("salt")
    texts = texts.withColumn(
        "run", struct(shiftright("doc_id", RUN_BITS).alias("number"), salt)
    )
    run_sizes = materialize(
        texts.groupBy("run").agg(F.sum(octet_length("text") + 1).alias("bytes")), "runs"
    )
    shard = expr(f"before DIV {packing.shard_bytes}").alias("shard")
    shard_lookup = materialize_lookup(
        with_exclusive_prefix_sums(run_sizes, [], ["run"], {"before": "bytes"}).select(
            "run", shard
        ),
        "shards",
    )

    copy_index = (
        row_number().over(Window.partitionBy("shard", "doc_id").orderBy("text")) - 1
    )
    sorted_texts = (
        texts.join(shard_lookup, "run")
        .repartition("shard")
        .select("shard", "doc_id", copy_index.alias("copy"), col("text").cast("binary"))
        .sortWithinPartitions("shard", "copy", "doc_id")
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))
    pack_partition = partial(
        _pack_shards,
        broadcast_encoder(docs.sparkSession, tokenizer_path),
        packing,
        arrow_schema,
    )
    return map_batches(sorted_texts, pack_partition, SEQUENCES_SCHEMA)


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Select the cuts from ascending ``positions``, including both ends, that minimise padding plus penalties.

    Padding is total window capacity minus the token count, so each cut costs one window plus its penalty. The
    best previous cut is a sliding-window minimum, which a monotonic queue gives in constant time.
    Ties go to the latest cut. Adjacent positions must be at most one window apart.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += window + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _pack_shards(
    encoder: Callable[[], Encoder],
    packing: PackingConfig,
    fields: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(iter_rows(batches), itemgetter(0)):
        next_id = shard << NUMBER_BITS
        for chunk in _split_shard(rows, 2 * packing.shard_bytes):
            _, doc_ids, copy_indices, texts = zip(*chunk)
            tokens = append_separators(
                encoder().encode(pa.array(texts).view(pa.string())),
                packing.separator_id,
            )
            cuts = np.array(
                find_optimal_cuts(
                    *_find_cut_candidates(
                        tokens, _sentence_end_mask(encoder()), packing
                    ),
                    packing.window,
                )
            )
            pieces = _pieces(
                cuts,
                tokens,
                pa.array(doc_ids, pa.int64()),
                np.array(copy_indices),
                fields.field("pieces").type,
            )
            sequence_ids = next_id + np.arange(len(cuts) - 1)
            yield pa.record_batch(
                [
                    sequence_ids,
                    np.diff(cuts),
                    _pad_sequences(cuts, tokens, packing),
                    pieces,
                ],
                schema=fields,
            )
            next_id += len(sequence_ids)


def _split_shard(rows: Iterator[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """Split a shard into chunks to limit memory use. Only very large texts or heavily duplicated ids cause a split."""
    chunk, n_bytes = [], 0
    for row in rows:
        chunk.append(row)
        n_bytes += len(row[-1]) + 1
        if n_bytes >= max_bytes:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


@lru_cache(maxsize=1)
def _sentence_end_mask(encoder: Encoder) -> np.ndarray:
    """Return a mask of the token ids that end a sentence. An extra last entry covers out-of-vocabulary ids."""
    decoded_tokens = encoder.tokenizer.decode_batch(
        [[token_id] for token_id in range(encoder.tokenizer.get_vocab_size())]
    )
    return np.array(
        [*(bool(SENTENCE_END_RE.search(text)) for text in decoded_tokens), False]
    )


def _find_cut_candidates(
    tokens: RaggedArray, sentence_ends: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    penalties = np.full(len(tokens.values) + 1, -1, np.int32)
    penalties[1:][sentence_ends.take(tokens.values, mode="clip")] = (
        packing.sentence_cut_penalty
    )
    penalties[tokens.bounds] = 0
    positions = np.flatnonzero(penalties >= 0)
    for long_gap_index in np.flatnonzero(np.diff(positions) > packing.window):
        penalties[positions[long_gap_index] + 1 : positions[long_gap_index + 1]] = (
            packing.forced_cut_penalty
        )
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pieces(
    cuts: np.ndarray,
    tokens: RaggedArray,
    doc_ids: pa.Array,
    copy_indices: np.ndarray,
    list_type: pa.ListType,
) -> pa.Array:
    boundaries = np.union1d(cuts, tokens.bounds)
    starts = boundaries[:-1]
    doc_indices = tokens.bounds.searchsorted(starts, "right") - 1
    sequence_indices = cuts.searchsorted(starts, "right") - 1
    span_columns = (
        starts - tokens.bounds[doc_indices],
        np.diff(boundaries),
        starts - cuts[sequence_indices],
        tokens.sizes[doc_indices],
    )
    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(doc_indices), copy_indices[doc_indices], *span_columns],
        fields=list(list_type.value_type),
    )
    return pa.ListArray.from_arrays(
        pa.array(boundaries.searchsorted(cuts), pa.int32()), pieces, list_type
    )


def _pad_sequences(
    cuts: np.ndarray, tokens: RaggedArray, packing: PackingConfig
) -> pa.Array:
    lengths = np.diff(cuts)
    padded_lengths = np.where(lengths & (lengths - 1), packing.window, lengths)
    ids = np.insert(
        tokens.values, np.repeat(cuts[1:], padded_lengths - lengths), packing.padding_id
    ).astype("<u4", copy=False)
    offsets = (sizes_to_offsets(padded_lengths) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
