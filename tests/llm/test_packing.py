"""Tests for token ids against the reference tokenizer, cuts against exhaustive search, and packing round trips."""

import os
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelcast.llm import tokenizing
from gavelcast.llm.packing import PackingConfig, find_optimal_cuts, pack_sequences
from gavelcast.llm.queries import packed_pieces
from gavelcast.llm.tokenizing import DEFAULT_TOKENIZER, Encoder
from tests.llm.corpus import documents, generate_text, read_sample_rows

FRAGMENTS = [
    *" \n\t.,'sa1é×\x1c\x85\xa0 中\N{AUTOMOBILE}",
    "the",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def load_test_encoder(name: str) -> Encoder:
    return Encoder(Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def encoder():
    return load_test_encoder(DEFAULT_TOKENIZER)


def reference_token_ids(encoder: Encoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist() == [
        reference_token_ids(encoder, t) for t in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 100)
    encoder = load_test_encoder(name)
    for text in (generate_text(0, 50), generate_text(0, 90)):
        assert encoder.encode(pa.array([text])).values.tolist() == reference_token_ids(
            encoder, text
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_monotonic_queue_finds_minimum_cost_cuts(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = [0, *(penalty for _, penalty in steps)]

    def compute_cost(cuts) -> float:
        fits_window = all(end - start <= 10 for start, end in pairwise(cuts))
        return (
            sum(
                10 - end + start + penalties[positions.index(end)]
                for start, end in pairwise(cuts)
            )
            if fits_window
            else np.inf
        )

    candidates = (
        [0, *inner, positions[-1]]
        for n in range(len(steps))
        for inner in combinations(positions[1:-1], n)
    )
    assert compute_cost(find_optimal_cuts(positions, penalties, 10)) == min(
        map(compute_cost, candidates)
    )


def test_packing_preserves_all_tokens_in_order_and_splits_at_sentence_boundaries(
    spark, as_if_large, encoder
):
    config = PackingConfig(
        window=48,
        separator_id=50256,
        padding_id=7,
        sentence_cut_penalty=2,
        shard_bytes=2000,
    )
    rows = [(n * 9, "A short one. " * (n % 30)) for n in range(80)]
    rows += [
        (-3, None),
        (-2, ""),
        (None, "no id"),
        (-1, "word " * 20_000),
        (1, "twice"),
        (1, "twice"),
        (1, "other"),
    ]
    docs_df = documents(spark, rows)
    sequences = sorted(pack_sequences(docs_df, config).collect())
    assert sorted(pack_sequences(docs_df.repartition(5), config).collect()) == sequences

    unpacked = defaultdict(list)
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (48 - n_tokens)
        )
        offsets = [piece.offset for piece in sequence.pieces]
        assert [0, *accumulate(piece.length for piece in sequence.pieces)] == [
            *offsets,
            n_tokens,
        ]
        for piece in sequence.pieces:
            assert piece.start == len(unpacked[piece.doc_id, piece.copy])
            unpacked[piece.doc_id, piece.copy] += ids[
                piece.offset : piece.offset + piece.length
            ]
        assert piece.doc_id == -1 or ids[n_tokens - 1] in (
            50256,
            *reference_token_ids(encoder, "."),
        )
    expected = Counter(
        (doc_id, *reference_token_ids(encoder, text), 50256) for doc_id, text in rows
    )
    assert Counter((doc_id, *ids) for (doc_id, _), ids in unpacked.items()) == expected
    first_copy_doc_ids = [doc_id for doc_id, copy in unpacked if copy == 0]
    assert first_copy_doc_ids == [None, *sorted(first_copy_doc_ids[1:])]


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(documents(spark, [])).collect() == []


def test_query_covers_every_token_once_with_low_padding(spark, sample_dir, encoder):
    rows = read_sample_rows(sample_dir, "documents")
    ids_by_doc = {
        row["doc_id"]: np.array([*reference_token_ids(encoder, row["text"]), 0], "<u4")
        for row in rows
    }
    pieces = sorted(packed_pieces(spark, sample_dir).collect())
    token_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (token_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == crc32(ids_by_doc[doc_id][start : start + length])
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert token_counts.total() > 0.96 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )
