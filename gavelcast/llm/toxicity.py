"""Score text toxicity using ordinal regression on term-presence features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    when,
    xxhash64,
)

from gavelcast.llm.ordinal import OrdinalModel, fit_ordinal
from gavelcast.llm.ragged import RaggedArray
from gavelcast.llm.rows import unpack_rows, row_struct
from gavelcast.llm.tasks import iter_chunks, map_chunks, prepare_workers
from gavelcast.llm.words import distinct, hash_strings, shingle_sets, split_words
from gavelcast.sources.workspace import ScratchSpace

# Leading and trailing punctuation and symbols, stripped from a word to form its term.
EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pN]+|[^\pL\pN]+$"

# Shingle width in words. Examples with the same minimum shingle hash are treated as near-duplicates.
NEAR_DUPLICATE_SHINGLE_WIDTH = 5

# Set below 0.5 to favour recall: dropping a harmless text is better than keeping a toxic one.
TOXICITY_THRESHOLD = 0.1

PREDICTION_COLUMN_TYPES = {
    "severity": "double",
    "severity_grade": "int",
    "toxic_probability": "double",
    "toxic": "boolean",
}


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularisation settings for training.

    At most ``max_examples`` labelled documents are sampled by id hash. Near-duplicates count once; otherwise
    every word in a heavily duplicated toxic text would look abusive. Spark selects the ``max_terms`` terms most
    strongly associated with higher grades. Only the resulting bounded sparse matrix is collected for fitting.

    Terms with at least ``min_evidence`` standard errors of evidence get the base ``l1`` penalty; at the default,
    one term in 30,000 reaches that by chance. For weaker terms, such as those from a language with few labels, the
    penalty is inversely proportional to the likelihood ratio, so they are kept only if they explain examples that
    no stronger term does.
    """

    max_examples: int = 20_000
    max_terms: int = 2_000
    min_evidence: float = 4.0
    l1: float = 0.02
    l2: float = 0.01
    steps: int = 500


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with one binary presence feature per term hash in ``terms``."""

    terms: np.ndarray
    ordinal: OrdinalModel


def fit_severity(
    docs: DataFrame, grades: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a severity model to ``grades``: rows of ``doc_id`` and an integer ``grade``, where 0 means harmless.

    Labels with a null in either column or no matching document are ignored. Duplicate labels resolve to the
    highest grade. With no training examples, the model predicts every text as harmless.
    """
    terms, l1, examples, labels = _build_training_set(docs, grades, config)
    return SeverityModel(
        terms, fit_ordinal(examples, labels, len(terms), l1, config.l2, config.steps)
    )


def fit_severity_to_flags(
    docs: DataFrame,
    flags: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    grade_thresholds: tuple[int, ...] = (3, 6),
) -> SeverityModel:
    """Fit a severity model like :func:`fit_severity`, but from binary ``toxic`` labels (0 or 1).

    An initial binary model identifies abusive terms: those whose weight exceeds half its decision threshold. Each
    flagged text then gets grade 1, plus one for each of ``grade_thresholds`` that its count of distinct abusive
    terms exceeds.
    """
    terms, l1, examples, labels = _build_training_set(
        docs, flags.select("doc_id", col("toxic").alias("grade")), config
    )
    fit_args = len(terms), l1, config.l2, config.steps
    binary_model = fit_ordinal(examples, labels, *fit_args)
    is_abusive = binary_model.weights > binary_model.thresholds.max(initial=0) / 2
    grades = np.where(
        labels > 0,
        1
        + np.searchsorted(grade_thresholds, examples.sums(is_abusive[examples.values])),
        0,
    )
    return SeverityModel(terms, fit_ordinal(examples, grades, *fit_args))


def with_severity(
    docs: DataFrame, model: SeverityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``severity`` (expected grade), ``severity_grade`` (median grade), ``toxic_probability`` and ``toxic``.

    ``toxic_probability`` is the probability of a grade above 0. A text is toxic if its terms reduce its probability
    of being harmless by more than the fraction ``threshold``, so null texts, empty texts and texts with no known
    terms are never toxic. Each row is scored independently on its full text, without a shuffle. Duplicate rows get
    identical results, and empty input produces no rows. Existing columns with these four names are replaced.
    """
    prepare_workers(docs.sparkSession)
    ordinal = model.ordinal
    (prior,) = ordinal.chance_above(
        0, ordinal.exceedance(RaggedArray.of_sizes(np.empty(0, int), [0]))
    )
    prob_threshold = prior + threshold * (1 - prior)

    def score_chunk(chunk: pa.RecordBatch) -> pa.StructArray:
        exceedance_probs = ordinal.exceedance(
            _features(_hash_terms(chunk["text"], model.terms), model.terms)
        )
        toxic_probs = ordinal.chance_above(0, exceedance_probs)
        columns = (
            ordinal.expected(exceedance_probs),
            ordinal.median(exceedance_probs).astype(np.int32),
            toxic_probs,
            toxic_probs > prob_threshold,
        )
        return pa.StructArray.from_arrays(columns, list(PREDICTION_COLUMN_TYPES))

    @arrow_udf(", ".join(map(" ".join, PREDICTION_COLUMN_TYPES.items())))
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_chunk(chunk)
                for chunk in iter_chunks([pa.record_batch({"text": texts})], "text")
            ]
        )

    scored_docs = docs.select(
        row_struct(), score_texts(col("text").cast("string")).alias("verdict")
    )
    return unpack_rows(
        scored_docs, **{name: col("verdict")[name] for name in PREDICTION_COLUMN_TYPES}
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out toxic rows, preserving the input columns."""
    scored_docs = with_severity(docs.select(row_struct(), "text"), model, threshold)
    return unpack_rows(scored_docs.where("NOT toxic"))


def _build_training_set(
    docs: DataFrame, grades: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, RaggedArray, np.ndarray]:
    """Return the selected terms, their L1 penalties, and each example's term indices and label."""
    labels = (
        grades.select("doc_id", col("grade").cast("int"))
        .dropna()
        .join(docs, "doc_id", "left_semi")
    )
    sample = (
        labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"))
    )
    texts = docs.select("doc_id", col("text").cast("string"))
    labelled_docs = texts.join(broadcast(sample.limit(config.max_examples)), "doc_id")

    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        examples = map_chunks(
            labelled_docs, _examples, "family long, grade int, terms array<long>"
        )
        examples = scratch.table(
            examples.groupBy("family", "grade").agg(F.max("terms").alias("terms")),
            "examples",
        )
        terms, g_statistics = _select_informative_terms(examples, config)

        def featurize_chunk(chunk: pa.RecordBatch) -> list:
            return [
                chunk["family"],
                chunk["grade"],
                _features(RaggedArray.of_lists(chunk["terms"]), terms).to_arrow(),
            ]

        matrix = map_chunks(
            examples,
            featurize_chunk,
            "family long, grade int, features array<int>",
            by="terms",
        )
        matrix = matrix.orderBy("family", "grade").limit(config.max_examples).toArrow()
    l1 = config.l1 * np.exp(np.maximum(config.min_evidence**2 - g_statistics, 0) / 2)
    return (
        terms,
        l1,
        RaggedArray.of_lists(matrix["features"]),
        matrix["grade"].to_numpy(),
    )


def _examples(chunk: pa.RecordBatch) -> list:
    shingles = shingle_sets(chunk["text"], NEAR_DUPLICATE_SHINGLE_WIDTH)
    min_hashes = np.append(shingles.values, 0)[shingles.bounds[:-1]] * (
        shingles.sizes > 0
    )
    return [min_hashes, chunk["grade"], _hash_terms(chunk["text"]).to_arrow()]


def _select_informative_terms(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms and their G-statistics (twice the log-likelihood ratio).

    Unlike a z-score, the G-statistic does not overstate the significance of rare terms.
    """
    is_positive = (col("grade") > lit(examples.agg(F.min("grade")).first()[0])).cast(
        "int"
    )
    base_rate = examples.agg(avg(is_positive)).first()[0]
    if not base_rate:
        return np.empty(0, np.int64), np.empty(0)
    positive_rate = avg(is_positive)
    divergence = positive_rate * log(positive_rate / base_rate) + coalesce(
        (1 - positive_rate) * log((1 - positive_rate) / (1 - base_rate)), lit(0)
    )
    top_terms = (
        examples.select("grade", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            when(positive_rate > base_rate, 2 * count("*") * divergence).alias("ratio")
        )
        .where(isnotnull("ratio"))
        .orderBy(desc("ratio"), "term")
        .limit(config.max_terms)
        .collect()
    )
    return np.array([row.term for row in top_terms], np.int64), np.array(
        [row.ratio for row in top_terms]
    )


def _hash_terms(
    texts: pa.Array, allowed_terms: np.ndarray | None = None
) -> RaggedArray:
    """Hash each text's distinct terms: its words, lowercased and stripped of surrounding punctuation."""
    words, vocabulary = split_words(texts)
    hashes = hash_strings(
        pc.replace_substring_regex(
            pc.utf8_lower(vocabulary), EDGE_PUNCTUATION_PATTERN, ""
        )
    )
    if allowed_terms is not None:
        words = words.where(
            pc.is_in(hashes, pa.array(allowed_terms)).to_numpy(zero_copy_only=False)[
                words.values
            ]
        )
    return distinct(RaggedArray(hashes[words.values], words.bounds))


def _features(doc_terms: RaggedArray, terms: np.ndarray) -> RaggedArray:
    indices = pc.index_in(doc_terms.values, pa.array(terms)).fill_null(-1).to_numpy()
    return RaggedArray(indices, doc_terms.bounds).where(indices >= 0)
