"""Tests for weighted mixing of synthetic sources."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from gavelcast.llm.mixing import MixConfig, apply_mix, cyclic_weights, plan_mix
from gavelcast.llm.queries import source_mix
from gavelcast.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    read_sample_rows,
    words_of,
)


def compute_capped_targets(sizes: dict, weights: dict) -> dict:
    """Allocate the total by weight, capping each source at three times its size and redistributing the excess."""
    targets = {}
    while True:
        remaining_budget, uncapped_weight = sum(sizes.values()) - sum(
            targets.values()
        ), sum(weights[s] for s in sizes.keys() - targets)
        shares = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes.keys() - targets
        }
        capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped


def assert_valid_mixing_plan(plan: list, texts: list[tuple]) -> None:
    sizes = Counter()
    for text, source in texts:
        sizes[source] += len(words_of(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    )
    assert Counter((row.size, row.source) for row in plan) == Counter(
        (len(words_of(text)), s) for text, s in texts
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.copies - target // sizes[source] in (0, 1) and row.copies <= 3
            for row in source_rows
            if row.size
        )


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(
    spark, as_if_large
):
    counts = {
        "Z": 2,
        "a": 400,
        "b": 30,
        "é": 25,
        "\N{FULLWIDTH TILDE}": 60,
        "\N{AUTOMOBILE}": 9,
        None: 50,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 5 + n % 40), source) for n, source in enumerate(sources)
    ]
    rows += [
        (None, "no id", "b"),
        (-1, None, "b"),
        (-2, "", "c"),
        (-3, "word " * 3000, "a"),
        rows[9],
        rows[9],
    ]
    docs_df = documents(spark, rows, "source string")
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, (5, 2, 1)))
    assert_valid_mixing_plan(plan_df.collect(), [row[1:] for row in rows])
    assert_same_rows(
        plan_mix(docs_df.repartition(5), cyclic_weights(docs_df, (5, 2, 1))), plan_df
    )


def test_documents_are_sampled_in_proportion_to_quality(spark, plan_of):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    quality = expr("element_at(array(NULL, 1, 4), int(doc_id % 3) + 1)")
    weights_df = create_local_df(spark, [("web", 1.0)], "source string, weight double")
    plan_df = plan_mix(docs_df, weights_df, MixConfig(budget=0.05), quality=quality)
    sample_counts = Counter(
        row.doc_id % 3 for row in plan_df.where("copies = 1").collect()
    )
    assert (
        sample_counts.total() == 1500
        and sample_counts[0] == 0
        and sample_counts[2] / sample_counts[1] == pytest.approx(3.8, abs=0.6)
    )
    assert "Python" not in plan_of(plan_df) and "Arrow" not in plan_of(plan_df)


def test_mix_upsamples_and_downsamples_even_with_duplicate_rows(spark):
    rows = [
        (1, "a b", "rare"),
        *[(2, "a b", "common")] * 8,
        (3, "a b", "unweighted"),
        (4, None, "rare"),
    ]
    weights_df = create_local_df(
        spark,
        [("rare", 1.0), ("common", 1.0), ("absent", 9.0)],
        "source string, weight double",
    )
    mixed = apply_mix(documents(spark, rows, "source string"), weights_df).collect()
    assert Counter(mixed) == {
        (*rows[0], *CONFLICTING_COLUMNS): 3,
        (*rows[1], *CONFLICTING_COLUMNS): 7,
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [], "source string")
    assert plan_mix(docs_df, cyclic_weights(docs_df, (5, 2, 1))).collect() == []


def test_query_meets_every_target(spark, sample_dir):
    texts = [
        (row["text"], row["source"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_valid_mixing_plan(source_mix(spark, sample_dir).collect(), texts)
