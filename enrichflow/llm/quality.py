"""Quality filtering: two heuristic rules, then a calibrated classifier over hashed n-grams.

The classifier is a Spark ML logistic regression trained on a bounded sample of labelled rows.
Scoring needs no shuffle: each task receives the weights (1 MB) and processes Arrow batches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from enrichflow.llm.steps import run_step, repartition_if_small
from enrichflow.llm.text_measures import (
    NUM_FEATURES,
    METRICS_SCHEMA,
    compute_text_metrics,
    extract_ngram_features,
)
from enrichflow.llm.texts import (
    WHITESPACE_TABLE,
    Columns,
    TextBatch,
    WordBatch,
    map_batches,
    map_texts,
    lengths_to_offsets,
)

# Hold out one in this many labelled rows for probability calibration.
_HOLDOUT_MODULUS = 5
_ROWS_PER_TASK = 1000


@dataclass(frozen=True)
class QualityThresholds:
    """The fixed thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram weights and an intercept, scaled to give calibrated log odds."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: TextBatch, words: WordBatch) -> np.ndarray:
        """Predict the probability that each text is labelled good."""
        log_odds = np.full(len(texts), self.intercept)
        for rows, columns, values in extract_ngram_features(texts, words):
            log_odds += np.bincount(rows, self.weights[columns] * values, len(texts))
        return _sigmoid(log_odds)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    regularization: float = 1e-4,
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled ids, sampled by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Other values and null ids are
    ignored, and an id with both labels counts as bad. If either class is missing, returns a model
    that predicts 0.5 for every text, which passes the default probability threshold.
    """
    examples = _sample_training_examples(docs, labels, max_rows)
    split_labels = examples.select("held_out", "label").distinct().collect()
    if len({row["label"] for row in split_labels}) < 2:
        return QualityModel(np.zeros(NUM_FEATURES), 0.0)

    can_calibrate = len(split_labels) == 4
    estimator = LogisticRegression(regParam=regularization, maxIter=30, tol=1e-4)
    lr_model = estimator.fit(
        examples.where("NOT held_out") if can_calibrate else examples
    )
    weights = lr_model.coefficients.toArray()
    if not can_calibrate:
        return QualityModel(weights, lr_model.intercept)
    margins, holdout_labels = _compute_margins(examples.where("held_out"), weights)
    slope, offset = fit_platt_scaling(margins + lr_model.intercept, holdout_labels)
    return QualityModel(slope * weights, slope * lr_model.intercept + offset)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map held-out margins to log odds (Platt, 1999).

    Labels are smoothed by class size, so separable margins give a finite slope. A non-positive
    slope falls back to the identity mapping, so a few noisy rows cannot invert the ranking.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(50):
        predictions = _sigmoid(inputs @ params)
        hessian = (inputs.T * predictions * (1 - predictions)) @ inputs + 1e-6 * np.eye(
            2
        )
        params -= np.linalg.solve(hessian, inputs.T @ (predictions - targets))
    return (float(params[0]), float(params[1])) if params[0] > 0 else (1.0, 0.0)


def build_quality_report(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, text metrics and the filter decision per input row.

    Words are split on whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and
    ``n_repeat_words`` the words in repeated trigrams. ``base_failed`` flags texts that are too
    short or too repetitive, including null and empty ones. Any other text is ``kept`` if its
    ``probability`` meets the threshold. Rows are scored on their text alone.
    """
    scored = _score_documents(docs, model, thresholds, ["doc_id"])
    return scored.select("row.doc_id", *scored.columns[1:])


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``build_quality_report`` marks as ``kept``, with all their columns."""
    return (
        _score_documents(docs, model, thresholds, docs.columns)
        .where("kept")
        .select("row.*")
    )


def _score_documents(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds,
    keep: Sequence[str],
) -> DataFrame:
    def score_batch(texts: TextBatch) -> Columns:
        words = WordBatch(texts, WHITESPACE_TABLE)
        metrics = compute_text_metrics(texts, words)
        probability = model.probabilities(texts, words)
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > thresholds.max_repeat_percent * words.counts
        )
        base_failed = (words.counts < thresholds.min_words) | is_repetitive
        passed = ~base_failed & (probability >= thresholds.min_probability)
        return {
            **metrics,
            "base_failed": base_failed,
            "kept": passed,
            "probability": probability,
        }

    schema = f"{METRICS_SCHEMA}, base_failed boolean, kept boolean, probability double"
    return map_texts(repartition_if_small(docs), score_batch, schema, keep)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled documents and return their ``label``, ``features`` and ``held_out`` flag."""
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    sampled_labels = run_step(sampled_labels, "labels")
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels.as_lookup(), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("held_out", F.hash("doc_id") % _HOLDOUT_MODULUS == 0)
        .repartition(1 + sampled_labels.size // _ROWS_PER_TASK)
    )
    schema = StructType().add("features", VectorUDT())
    vectors = map_texts(
        texts, _build_feature_vectors, schema, keep=["label", "held_out"]
    )
    return run_step(vectors.select("row.*", "features"), "examples").rows


def _build_feature_vectors(texts: TextBatch) -> Columns:
    """Build each text's features in Spark ML's sparse vector layout."""
    rows, columns, values = map(
        np.concatenate,
        zip(*extract_ngram_features(texts, WordBatch(texts, WHITESPACE_TABLE))),
    )
    row_order = np.argsort(rows, kind="stable")
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
        np.int32
    )
    fields = list(to_arrow_type(VectorUDT.sqlType()))
    arrays = [
        pa.array(np.zeros(len(texts), np.int8)),
        pa.array(np.full(len(texts), NUM_FEATURES, np.int32)),
        pa.ListArray.from_arrays(
            offsets, columns[row_order].astype(np.int32), fields[2].type
        ),
        pa.ListArray.from_arrays(offsets, values[row_order], fields[3].type),
    ]
    return {"features": pa.StructArray.from_arrays(arrays, fields=fields)}


def _compute_margins(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return a 2 x N array of each example's margin (excluding the intercept) and label."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            columns, values = (
                batch["features"].field(name) for name in ("indices", "values")
            )
            products = (
                weights[columns.flatten().to_numpy()] * values.flatten().to_numpy()
            )
            rows = np.repeat(np.arange(len(batch)), columns.value_lengths().to_numpy())
            yield {
                "margin": np.bincount(rows, products, len(batch)),
                "label": batch["label"],
            }

    return np.array(
        sorted(
            map_batches(
                examples, score_batches, "margin double, label double"
            ).collect()
        )
    ).T


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
