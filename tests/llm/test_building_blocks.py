"""Tests for shingling, prefix sums and connected components against brute-force implementations."""

import random
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelcast.llm import tasks
from gavelcast.llm.components import connected_components
from gavelcast.llm.prefix_sums import with_exclusive_prefix_sums
from gavelcast.llm.words import shingle_sets
from gavelcast.session import create_local_df
from gavelcast.sources.workspace import ScratchSpace
from tests.llm.corpus import find_component_roots, get_shingles

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\v\x1c\N{NO-BREAK SPACE}", max_size=30), max_size=5
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = (
        shingle_sets(pa.array(["skipped", *texts], pa.string())[1:], width)
        .to_arrow()
        .to_pylist()
    )
    unhashed = [get_shingles(text, width) for text in texts]
    assert [len(set(a) & set(b)) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]
    assert all(row == sorted(set(row)) for row in hashed)


def test_chunks_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 10)
    texts = ["x" * size for size in (0, 4, 4, 4, 50, 1, 9)] + [None]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in tasks.iter_chunks([pa.record_batch({"text": texts})], "text")
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(filter(None, chunk[:-1]))) <= 10 for chunk in chunks)


def test_prefix_sums_carry_across_blocks_of_skewed_group(spark, as_if_large):
    rows = [("hot" if n % 5 else f"g{n % 7}", n, n % 11) for n in range(900)]
    result_df = with_exclusive_prefix_sums(
        create_local_df(spark, rows, "g string, n int, w long"),
        ["g"],
        ["n"],
        {"before": "w"},
    )
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        expected += [
            (*row, prefix_sum)
            for row, prefix_sum in zip(
                group_rows, accumulate((row[2] for row in group_rows), initial=0)
            )
        ]
    assert sorted(result_df.select("g", "n", "w", "before").collect()) == sorted(
        expected
    )


def test_connected_components_of_shuffled_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (45, 45),
        (46, 47),
        (47, 46),
    ]
    with ScratchSpace(spark, "test") as scratch:
        actual = connected_components(
            create_local_df(spark, edges, "id long, partner long"), scratch
        ).collect()
    assert sorted(actual) == [
        (node, root)
        for node, root in enumerate(find_component_roots(100, edges))
        if node != root
    ]
