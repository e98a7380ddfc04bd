"""Tests for indexing document boundaries in synthetic token files."""

import random

import numpy as np
import pytest

from gavelcast.llm.separator_scan import (
    TokenFormat,
    index_token_blocks,
    index_token_files,
)
from gavelcast.session import create_local_df
from tests.llm.corpus import with_conflicting_columns

BLOCKS = "file string, offset long, content binary"


def build_reference_index(token_ids: list[int], separator_id: int) -> list[tuple]:
    entries, start = [], 0
    for pos, token in enumerate(token_ids):
        if token == separator_id:
            entries.append((len(entries), start, pos - start, True))
            start = pos + 1
    return entries + [(len(entries), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    "layout", [TokenFormat(1, "<u2", 7), TokenFormat(70_000, ">u4", 1000)]
)
def test_indexes_documents_across_block_boundaries(spark, tmp_path, layout):
    rng = random.Random(4)
    separator_id = layout.separator_id
    files = {
        # With 2-byte tokens, 256 followed by 512 contains the bytes of ID 1 across the token boundary.
        "mixed 100%.bin": rng.choices([separator_id, 256, 512], [1, 3, 3], k=2100),
        "long.bin": [5] * 3000 + [separator_id] * 3,
        "open.bin": [5] * 14,
        "empty.bin": [],
    }
    for name, token_ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(token_ids, layout.dtype).tobytes() + b"\1" * (name == "open.bin")
        )
    index = index_token_files(spark, str(tmp_path), layout).collect()
    actual = sorted((file.rpartition("/")[2], *rest) for file, *rest in index)
    assert actual == sorted(
        (name, *row)
        for name, token_ids in files.items()
        for row in build_reference_index(token_ids, separator_id)
    )


def test_ignores_null_and_duplicate_blocks(spark):
    first = ("f", 0, bytes([9, 0, 9]))
    second = ("f", 3, bytes([9, 0, 9]))
    rows = [
        second,
        first,
        first,
        ("f", 6, b""),
        (None, 0, b"\0"),
        ("f", None, b"\0"),
        ("g", 0, None),
    ]
    index_df = index_token_blocks(
        with_conflicting_columns(create_local_df(spark, rows, BLOCKS)),
        TokenFormat(0, "u1"),
    )
    assert sorted(index_df.collect()) == [
        ("f", 0, 0, 1, True),
        ("f", 1, 2, 2, True),
        ("f", 2, 5, 1, False),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert index_token_files(spark, str(tmp_path)).collect() == []
    assert index_token_blocks(create_local_df(spark, [], BLOCKS)).collect() == []
