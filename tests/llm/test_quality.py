"""Tests for text statistics, robust covariance estimation and quality filtering on synthetic data."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from gavelcast.llm.quality import evaluate_quality
from gavelcast.llm.queries import quality_outliers, read_table
from gavelcast.llm.queries_sql import TEXT_STATISTICS
from gavelcast.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_distances,
)
from gavelcast.llm.text_statistics import with_text_statistics
from tests.compare import assert_same_tables
from tests.llm.corpus import documents, generate_text, run_documents_sql


def test_text_statistics_match_known_values(spark):
    row = with_text_statistics(
        documents(spark, [(1, "a b c #É\n \n\n \na b c #É\nx a b \N{AUTOMOBILE}")])
    ).first()
    assert row[-7:] == (12, 14, 2, 2, 3, 1, 8)


def test_text_statistics_match_reference_sql_on_repetitive_and_edge_case_texts(
    spark, capsys
):
    rng = random.Random(2)
    fragments = [
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        "\r\n",
        "\v",
        "<é>",
        "\N{NO-BREAK SPACE}",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    docs = documents(
        spark,
        enumerate([*texts, None, "a a a", "a a a a", f"{generate_text(0, 3000)} " * 2]),
    )
    expected = run_documents_sql(TEXT_STATISTICS, docs.toArrow()).drop(["base_failed"])
    assert_same_tables(
        with_text_statistics(docs).select(*expected.column_names).toArrow(), expected
    )


def test_long_text_is_fully_counted_without_python_udf_or_shuffle(spark, plan_of):
    text_expr = "repeat(concat('one two three ', id, ' '), 50000) AS text"
    stats_df = with_text_statistics(spark.range(1).selectExpr(text_expr))
    assert (stats_df.first().n_words, stats_df.first().n_repeat_words) == (
        200_000,
        200_000,
    )
    assert "Python" not in plan_of(stats_df) and "Exchange" not in plan_of(stats_df)


def test_chi_square_quantiles_match_tabulated_values():
    assert [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.999, 5),
    ] == pytest.approx([7.3778, 20.515], abs=1e-3)


def test_covariance_estimate_is_robust_to_one_third_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    inliers = rng.multivariate_normal([10, -20], covariance, 2000)
    contaminated = np.vstack([inliers, rng.normal([70, -80], 2, (1000, 2))])
    cohorts = enumerate([contaminated, np.ones((50, 2))])
    frames = [
        pd.DataFrame(rows, columns=["x0", "x1"]).assign(cohort=n) for n, rows in cohorts
    ]
    points = spark.createDataFrame(pd.concat(frames))
    scored = with_distances(
        points.join(fit_robust_covariance(points, 2), "cohort"), 2
    ).toPandas()
    assert (scored[scored.cohort == 1].distance2 == 0).all()

    scored = scored[scored.cohort == 0]
    estimate = scored.iloc[0]
    mean = np.array([estimate.m0, estimate.m1])
    cholesky = np.array([[estimate.l0_0, 0], [estimate.l1_0, estimate.l1_1]])
    assert mean == pytest.approx(
        [10, -20], abs=2
    ) and cholesky @ cholesky.T == pytest.approx(covariance, rel=0.2)
    centered = scored[["x0", "x1"]].to_numpy() - mean
    squared_distances = (
        centered @ np.linalg.inv(cholesky @ cholesky.T) * centered
    ).sum(axis=1)
    assert scored.distance2.to_numpy() == pytest.approx(squared_distances)
    assert 1000 <= (scored.distance2 > chi_square_quantile(0.999, 2)).sum() < 1010


def test_quality_is_evaluated_per_language_and_source(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", " | ")

    rows = [(n, generate_text(n, 150), "en", "news", True) for n in range(40)] + [
        (40, generate_table_text(40), "en", "news", False)
    ] * 2
    rows += [(n, generate_table_text(n), None, None, True) for n in range(50, 90)] + [
        (None, generate_text(90, 150), None, None, False)
    ]
    rows += [
        (n, generate_text(n, 150), "de", f"blog{n}", True) for n in range(100, 140)
    ]
    rows += [
        (140, generate_table_text(1), "de", "blog", False),
        (200, generate_table_text(2), "fr", "news", True),
    ]
    rows += [(201, None, "en", "news", False), (202, "la " * 99, "en", "news", False)]
    results = evaluate_quality(
        documents(spark, rows, "lang string, source string, kept boolean")
    ).collect()
    assert Counter((row.doc_id, row.kept) for row in results) == Counter(
        (row[0], row[-1]) for row in rows
    )
    unscored = {row.doc_id: row.base_failed for row in results if row.distance is None}
    assert unscored == {200: False, 201: True, 202: True}


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(documents(spark, [], "lang string, source string")).collect()
        == []
    )


def test_quality_outliers_matches_reference_sql_and_labels(spark, sample_dir):
    quality_df = quality_outliers(spark, sample_dir)
    expected = run_documents_sql(
        TEXT_STATISTICS, read_table(spark, sample_dir, "documents").toArrow()
    )
    assert_same_tables(quality_df.drop("kept", "distance").toArrow(), expected)
    labeled = (
        quality_df.where("NOT base_failed")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    retention_rate = labeled.groupby("quality").kept.mean()
    assert retention_rate[1] > 0.97 and retention_rate[0] < 0.1
