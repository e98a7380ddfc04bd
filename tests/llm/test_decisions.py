"""Tests for joining decisions back to documents with the broadcast, Bloom filter and shuffle strategies."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from gavelcast.llm import decisions
from gavelcast.llm.decisions import USUAL_LOAD, join_decisions, split_by_bloom_filter
from gavelcast.llm.rows import keyed_texts
from gavelcast.sources import workspace
from gavelcast.sources.workspace import materialize
from tests.llm.corpus import documents


@pytest.fixture(params=["broadcast", "filter", "shuffle"])
def each_way(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(workspace, "BROADCAST_BYTES", 0)
        # A two-word Bloom filter yields many false positives; one word is too small and forces a shuffle join.
        monkeypatch.setattr(
            decisions, "FILTER_WORDS", 2 if request.param == "filter" else 1
        )


def test_each_strategy_matches_plain_join(spark, each_way):
    rows = [(n, "x" * (n % 4)) for n in range(200)] + [
        (3, "xxx"),
        (3, "x"),
        (None, "xxx"),
        (None, "x"),
        (7, None),
    ]
    texts_df = keyed_texts(documents(spark, rows))
    decisions_df = materialize(
        texts_df.where("text = 'xxx'")
        .select("key", lit(1).alias("verdict"))
        .distinct(),
        "decided",
    )
    empty_df = materialize(decisions_df.limit(0), "nothing")

    def count_joined_rows(right_df, keep_unmatched: bool) -> Counter:
        return Counter(
            join_decisions(texts_df, right_df, keep_unmatched)
            .select("key.doc_id", "text", "verdict")
            .collect()
        )

    assert count_joined_rows(decisions_df, False) == Counter(
        (n, text, 1) for n, text in rows if text == "xxx"
    )
    assert count_joined_rows(decisions_df, True) == Counter(
        (n, text, 1 if text == "xxx" else None) for n, text in rows
    )
    assert count_joined_rows(empty_df, True) == Counter(
        (n, text, None) for n, text in rows
    )


def test_bloom_filter_avoids_shuffle_and_has_few_false_positives(
    spark, as_if_large, plan_of
):
    texts_df = keyed_texts(
        spark.range(20_000).selectExpr("id AS doc_id", "'same' AS text")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        texts_df, texts_df.where("key.doc_id < 2000"), 2000 // USUAL_LOAD
    )
    assert unmatched_df.where("key.doc_id < 2000").isEmpty()
    assert (
        2000
        <= candidates_df.count()
        == 20_000 - unmatched_df.count()
        < 2000 + 0.025 * 18_000
    )
    assert "hashpartitioning" not in plan_of(candidates_df) + plan_of(unmatched_df)
