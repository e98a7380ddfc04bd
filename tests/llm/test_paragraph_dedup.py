"""Tests for paragraph and passage deduplication on synthetic text."""

import random
from collections import Counter

import numpy as np
import pytest

from gavelcast.llm.embedded_passages import remove_duplicate_passages
from gavelcast.llm.paragraph_dedup import (
    band_hashes,
    remove_duplicate_paragraphs,
    remove_duplicate_text,
    tune_bands,
)
from gavelcast.llm.ragged import RaggedArray
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    generate_text,
    words_of,
)


def test_tuned_bands_meet_target_recall_with_few_false_positives():
    bands, rows_per_band = tune_bands(0.8, 0.99, 48)
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, (4000, 100))

    def collision_rate(shift: int) -> float:
        sizes = np.full(len(hashes), 100 - shift)
        left, right = (
            RaggedArray.of_sizes(side.ravel(), sizes)
            for side in (hashes[:, shift:], hashes[:, :-shift])
        )
        return (
            (
                band_hashes(left, bands, rows_per_band)
                == band_hashes(right, bands, rows_per_band)
            )
            .any(axis=1)
            .mean()
        )

    assert collision_rate(10) > 0.985 and collision_rate(45) < 0.01
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 0.999, 4)


def test_keeps_only_first_paragraph_of_each_duplicate_cluster(spark, as_if_large):
    shared = f"Ñandú {generate_text(0, 119)}"
    unique = [generate_text(seed, 60) for seed in range(1, 12)]
    near_duplicate = replace_words(shared, [20, 60], 0)
    transitive_duplicate = replace_words(shared, [20, 60, 80, 100], 0)
    short_lines = "\n".join(generate_text(seed, 20) for seed in (20, 21, 22))
    long_text = generate_text(30, 50_000)
    cases = [
        (1, f"{unique[0]}\n{shared}\n{short_lines}\n{long_text}", None),
        (
            2,
            f"é {unique[1]}\n\n{shared}\n\n{unique[2]}",
            f"é {unique[1]}\n\n{unique[2]}",
        ),
        (3, f"{near_duplicate}\n{unique[3]}", unique[3]),
        (4, f"{unique[4]}\n{transitive_duplicate}", f"{unique[4]}\n"),
        (5, replace_words(shared, range(5, 120, 10), 1), None),
        (6, f"{unique[5]}\n{short_lines}\n{unique[6]}", f"{unique[5]}\n{unique[6]}"),
        (7, f"{generate_text(20, 20)}\n{unique[7]}\n{generate_text(22, 20)}", None),
        (
            8,
            f"{unique[8]}\n{unique[9]}\n{unique[8].upper()}",
            f"{unique[8]}\n{unique[9]}\n",
        ),
        (9, replace_words(long_text, [7], 0), ""),
        *[(10, unique[10], None)] * 2,
        *[(11, f"{shared}\nend", "end")] * 2,
        (None, shared, ""),
        (12, None, None),
        (13, " \n", None),
    ]
    cleaned = remove_duplicate_paragraphs(
        documents(spark, [case[:2] for case in cases]).repartition(3)
    ).collect()
    expected = [
        (doc_id, text if remaining is None else remaining, *CONFLICTING_COLUMNS)
        for doc_id, text, remaining in cases
    ]
    assert Counter(row[:-1] for row in cleaned) == Counter(expected)
    removed = {row.doc_id: row.removed_paragraphs for row in cleaned}
    assert (removed[1], removed[6]) == ([], [f"{short_lines}\n"])


def test_passage_deduplication_matches_brute_force_reference(spark):
    rng, window_size = random.Random(5), 12
    passages = [
        generate_text(seed, size).split() for seed, size in enumerate([11, 12, 13, 40])
    ] + [["la"] * 30, ["é", "b"] * 9]
    texts = []
    for seed in range(100, 160):
        words = generate_text(seed, rng.randint(0, 60)).split()
        for passage in rng.sample(passages, rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            words[pos:pos] = passage[rng.choice([0, 0, 5]) :]
        texts.append(
            "".join(rng.choice([" ", " ", "\n", " \t"]) + word for word in words)
        )

    seen, expected = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for pos in range(len(words) - window_size + 1):
            removed_positions.update(
                range(pos, pos + window_size)
                if tuple(words[pos : pos + window_size]) in seen
                else ()
            )
            seen.add(tuple(words[pos : pos + window_size]))
        expected.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    cleaned = sorted(
        remove_duplicate_passages(
            documents(spark, enumerate(texts)).repartition(3), window_size
        ).collect()
    )
    assert [words_of(row.text) for row in cleaned] == expected
    assert [len(row.text + "".join(row.removed_passages)) for row in cleaned] == list(
        map(len, texts)
    )


def test_removes_shared_passage_from_later_paragraph(spark):
    passage = generate_text(0, 51)
    texts = [
        f"{generate_text(1, 80)} {passage} {generate_text(2, 80)}",
        f"{generate_text(3, 80)} {passage} {generate_text(4, 80)}",
        None,
        "",
    ]
    cleaned = sorted(
        remove_duplicate_text(documents(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in cleaned] == [
        texts[0],
        f"{generate_text(3, 80)}  {generate_text(4, 80)}",
        None,
        "",
    ]
    assert [row.removed_passages for row in cleaned] == [[], [passage], [], []]


def test_removes_duplicate_paragraph_and_subsequent_passage_from_same_document(
    spark, as_if_large
):
    paragraph = f"é {generate_text(0, 70)}"
    passage = generate_text(1, 55)
    unique = [generate_text(seed, 80) for seed in range(2, 6)]
    first, second = (
        f"{paragraph}\n{before} {passage} {after}"
        for before, after in (unique[:2], unique[2:])
    )
    cleaned = remove_duplicate_text(
        documents(spark, [(1, first), (2, second), (2, second), (None, None)])
    ).collect()
    assert Counter(
        (row.text, *row.removed_paragraphs, *row.removed_passages) for row in cleaned
    ) == {
        (first,): 1,
        (f"{unique[2]}  {unique[3]}", f"{paragraph}\n", passage): 2,
        (None,): 1,
    }


def test_removes_entire_passage_extending_beyond_duplicate_paragraph(spark):
    head = f"é {generate_text(0, 20)}"
    middle = generate_text(1, 60)
    tail = generate_text(2, 1)
    unique = [generate_text(seed, 80) for seed in range(3, 10)]
    inserted = generate_text(10, 50)
    long_text = generate_text(11, 2000)
    texts = [
        f"{before} {head}\n{middle}\n{tail} {after}"
        for before, after in (unique[:2], unique[2:4])
    ]
    texts += [
        f"{unique[4]}\n{middle}\n{unique[5]}",
        long_text,
        f"{long_text} {inserted}",
        f"{unique[6]} {inserted}",
    ]
    cleaned = sorted(
        remove_duplicate_text(
            documents(spark, enumerate(texts)).repartition(3)
        ).collect()
    )
    assert [
        (row.text, row.removed_paragraphs, row.removed_passages) for row in cleaned
    ] == [
        (texts[0], [], []),
        (f"{unique[2]}  {unique[3]}", [f"{middle}\n"], [f"{head}\n", tail]),
        (f"{unique[4]}\n{unique[5]}", [f"{middle}\n"], []),
        (long_text, [], []),
        ("", [texts[4]], []),
        (f"{unique[6]} ", [], [inserted]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_text(documents(spark, [])).collect() == []
