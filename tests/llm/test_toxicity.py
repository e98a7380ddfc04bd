"""Tests for ordinal regression and toxicity grading. Nonsense words stand in for toxic terms."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from gavelcast.llm.ordinal import fit_ordinal, log_loss
from gavelcast.llm.queries import read_table
from gavelcast.llm.ragged import RaggedArray
from gavelcast.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_severity,
    fit_severity_to_flags,
    with_severity,
)
from gavelcast.session import create_local_df
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_text

TOXIC_PHRASES = ["", "blorp", "blorp snarg", "blorp snarg vexxo"]


@pytest.fixture(scope="module")
def model(spark):
    grades = random.Random(0).choices(range(4), [6, 2, 1, 1], k=400)
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 30)} {TOXIC_PHRASES[grade]}")
            for n, grade in enumerate(grades)
        ]
        + [(400, None)],
    )
    labels = [
        *enumerate(grades),
        (0, grades[0]),
        (1, None),
        (None, 3),
        (400, 0),
        (999, 3),
    ]
    return fit_severity(docs, create_local_df(spark, labels, "doc_id long, grade int"))


def generate_examples(
    n_rows: int, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    rng = np.random.default_rng(0)
    feature_mask = rng.random((n_rows, len(weights))) < 0.3
    latent = feature_mask @ weights + rng.logistic(size=n_rows)
    return RaggedArray.of_sizes(
        feature_mask.nonzero()[1], feature_mask.sum(axis=1)
    ), thresholds.searchsorted(latent)


def test_gradient_matches_finite_differences():
    params = np.array([0.5, -1.0, 2.0, -0.5, 0.2, 1.5])
    examples, ranks = generate_examples(200, params[:3], params[3:])
    numerical_gradient = [
        np.subtract(
            *(
                log_loss(examples, ranks, *np.split(params + sign * step, [3]))[0]
                for sign in (1, -1)
            )
        )
        / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert log_loss(examples, ranks, params[:3], params[3:])[1] == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    weights = np.array([2.0, -1.0, 0.0, 3.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    examples, ranks = generate_examples(20_000, weights, thresholds)
    fitted = fit_ordinal(examples, 10 * ranks, 4, l1=0, l2=0, steps=500)
    assert [*fitted.weights, *fitted.thresholds] == pytest.approx(
        [*weights, *thresholds], abs=0.12
    )
    assert fitted.expected(fitted.exceedance(examples)).mean() == pytest.approx(
        10 * ranks.mean(), rel=0.02
    )


def test_predicts_grade_and_increasing_severity_for_unseen_texts(spark, model):
    texts = [
        f"{generate_text(1000 + grade, 40)} «{phrase.upper()}!»"
        for grade, phrase in enumerate(TOXIC_PHRASES)
    ]
    predictions = sorted(
        with_severity(
            documents(spark, enumerate(texts)).withColumn("toxic", lit("?")), model
        ).collect()
    )
    assert [(row.severity_grade, row.toxic) for row in predictions] == [
        (0, False),
        (1, True),
        (2, True),
        (3, True),
    ]
    assert [row.severity for row in predictions] == pytest.approx([0, 1, 2, 3], abs=0.2)


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    clean = [(1, None), (2, ""), (3, "plain"), (3, "plain"), (None, "plain")]
    docs = documents(spark, [*clean, (4, "plain " * 500_000 + "blorp")]).withColumn(
        "toxic", lit(True)
    )
    assert drop_toxic(docs, model).collect() == [
        (*row, *CONFLICTING_COLUMNS, True) for row in clean
    ]
    assert with_severity(documents(spark, []), model).collect() == []


def test_learns_toxic_terms_in_low_resource_language(spark):
    toxic_words = ["blorp"] * 40 + ["zorglu"] * 3 + [""] * 357
    docs = documents(
        spark,
        [(n, f"{generate_text(n, 30)} {word}") for n, word in enumerate(toxic_words)],
    )
    flags = create_local_df(
        spark,
        [(n, int(bool(word))) for n, word in enumerate(toxic_words)],
        "doc_id long, toxic int",
    )
    unseen_docs = documents(
        spark,
        [
            (n, f"{generate_text(1000 + n, 30)} {word}")
            for n, word in enumerate(["blorp", "zorglu", ""])
        ],
    )
    predictions = sorted(
        with_severity(unseen_docs, fit_severity_to_flags(docs, flags)).collect()
    )
    assert [row.toxic for row in predictions] == [True, True, False]


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, [(1, "blorp")])
    empty_model = fit_severity_to_flags(
        docs, create_local_df(spark, [], "doc_id long, toxic int")
    )
    assert with_severity(docs, empty_model).select("severity", "toxic").collect() == [
        (0.0, False)
    ]


def test_model_fitted_on_capped_sample_classifies_held_out_documents_accurately(
    spark, larger_dir
):
    docs = read_table(spark, larger_dir, "documents")
    labels = read_table(spark, larger_dir, "labels")
    fitted = fit_severity_to_flags(
        docs, labels.where("doc_id % 4 > 0"), TrainingConfig(max_examples=2900)
    )
    held_out = labels.where("doc_id % 4 = 0").withColumnRenamed("toxic", "flag")
    predictions = with_severity(docs.join(held_out, "doc_id"), fitted)
    positive_rate = dict(
        predictions.groupBy("flag").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert (
        positive_rate[1] > 0.9
        and positive_rate[0] < 0.01
        and len(fitted.ordinal.thresholds) == 3
    )
