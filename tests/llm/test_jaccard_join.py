"""Tests for the Jaccard similarity join against brute-force results on synthetic texts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelcast.llm import verification
from gavelcast.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
    prefix_signatures,
)
from gavelcast.llm.queries import similar_documents
from gavelcast.llm.queries_sql import SIMILAR_DOCUMENTS
from tests.compare import assert_same_tables
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    generate_text,
    find_component_roots,
    read_sample_rows,
    get_shingles,
    run_documents_sql,
)

JOIN = JaccardJoinConfig(shingle_words=3, similarity=0.8, class_limits=(2, 20))


@pytest.fixture(scope="module")
def rows():
    """Return near-duplicates around the threshold, a chain of overlapping texts, very short texts and edge cases."""
    rng = random.Random(3)
    base_text = generate_text(1, 100)
    chain_words = generate_text(2, 200).split()
    long_text = generate_text(3, 60_000)
    texts = [
        replace_words(base_text, rng.sample(range(100), rng.randint(1, 4)), n % 40)
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 9)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(40)]
    texts += [" ".join(generate_text(4, 102).split()[:n]) for n in (102, 82, 65)]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "One",
        "oNE",
        "É",
        "é",
        long_text,
        replace_words(long_text, range(0, 60_000, 40), 0),
    ]
    rng.shuffle(texts)
    edge_cases = [
        (-5, generate_text(5, 30)),
        (-5, generate_text(5, 30)),
        (-5, generate_text(6, 30)),
        (None, generate_text(6, 30)),
        (None, generate_text(7, 30)),
    ]
    return [*enumerate(texts), *edge_cases]


@pytest.fixture(scope="module")
def links(rows):
    shingle_sets = [get_shingles(text, JOIN.shingle_words) for _, text in rows]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    similarities = {
        (a, b): Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for a, b, n in overlaps
        if n
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= JOIN.threshold
    }


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(verification, "PART_SETS", 10)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.sampled_from([0.3, 0.5, 0.8, 0.85, 1.0]),
    st.integers(0, 2**32),
    st.booleans(),
)
def test_smallest_similar_subset_shares_a_signature(
    size, similarity, seed, drop_rarest
):
    rng = np.random.default_rng(seed)
    config = JaccardJoinConfig(similarity=similarity, class_limits=(2, 5, 9))
    shingles = np.sort(rng.integers(-(2**63), 2**63, size))
    frequencies = rng.choice([2, 3, 4, 7, 20], size, p=rng.dirichlet([0.5] * 5))
    order = frequencies.argsort(kind="stable") if drop_rarest else rng.permutation(size)
    subset_idx = np.sort(order[-ceil(config.threshold * size) :])
    shared_idx = np.union1d(subset_idx, order[::2])
    full_signatures = prefix_signatures(
        size, shingles[shared_idx], frequencies[shared_idx], config
    )
    assert np.intersect1d(
        full_signatures,
        prefix_signatures(
            len(subset_idx), shingles[subset_idx], frequencies[subset_idx], config
        ),
    ).size


def test_single_frequent_shingle_yields_no_candidate_and_signature_count_is_bounded():
    rng = np.random.default_rng(0)
    config = JaccardJoinConfig()
    left, right = (
        np.sort(np.append(rng.integers(0, 2**63, 4999), -1)) for _ in range(2)
    )
    # Possible matches of 4000 to 5000 shingles span two levels, and a rare shingle is indexed at both.
    for frequency, collisions in ((2, 2), (100, 0), (10_000, 0)):
        signatures = [
            prefix_signatures(5000, shingles, np.full(5000, frequency), config)
            for shingles in (left, right)
        ]
        assert (
            np.intersect1d(*signatures).size == collisions
            and len(signatures[0]) < 2 * 5000
        )


def test_components_match_brute_force_when_groups_are_split(
    spark, as_if_large, small_tiles, rows, links
):
    roots = find_component_roots(len(rows), links)
    ids_by_root = {
        root: [row[0] for row, row_root in zip(rows, roots) if row_root == root]
        for root in roots
    }
    expected = [
        (
            doc_id,
            len(get_shingles(text, 3)),
            min((n for n in ids_by_root[root] if n is not None), default=None),
            len(ids_by_root[root]),
        )
        for (doc_id, text), root in zip(rows, roots)
    ]
    assert JOIN.threshold in links.values()
    assert Counter(
        jaccard_components(documents(spark, rows).repartition(3), JOIN).collect()
    ) == Counter(expected)


def test_join_returns_all_similar_pairs_of_distinct_sets(
    spark, small_tiles, rows, links
):
    unique_id_rows = [row for row in rows if row[0] is not None and row[0] >= 0]
    canonical_ids = find_component_roots(
        len(unique_id_rows),
        (
            pair
            for pair, similarity in links.items()
            if similarity == 1 and pair[1] < len(unique_id_rows)
        ),
    )
    links_df, membership_df = jaccard_links(documents(spark, unique_id_rows), JOIN)
    assert sorted(membership_df.collect()) == list(enumerate(canonical_ids))
    assert sorted(links_df.collect()) == [
        (*pair, float(similarity))
        for pair, similarity in links.items()
        if {*pair} <= {*canonical_ids}
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (7, text),
        (3, replace_words(text, [50], 0)),
        (None, text),
        (4, other_text),
        (4, other_text),
        (5, None),
        (6, None),
        (8, ""),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(deduplicated) == [
        (*rows[index], *CONFLICTING_COLUMNS) for index in (1, 3, 5, 6, 7)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_documents_sql(
        SIMILAR_DOCUMENTS,
        pa.Table.from_pylist(read_sample_rows(sample_dir, "documents")),
    )
    assert_same_tables(similar_documents(spark, sample_dir).toArrow(), expected)
