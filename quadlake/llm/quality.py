"""Text quality classifier trained with weak supervision instead of labelled data.

The labelling functions in `weak_labels` vote on every document, and expectation-maximization over
the vote pattern counts estimates each function's accuracy. The resulting soft labels train a linear
scorer on hashed words and word shapes, which also generalizes to texts on which no rule fires.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.llm.arrays import list_array, mix64, rows_of, iter_text_slices
from quadlake.llm.corpus import (
    select_keyed_texts,
    apply_session_defaults,
    text_bytes,
    with_struct_fields,
)
from quadlake.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabelModel,
    TextView,
    apply_labelling_functions,
    fit_label_model,
    sigmoid,
)

# Approximate size of the scorer's training sample. Each row has at most `NUM_FEATURES` features.
SAMPLE_ROWS = 5000
NUM_FEATURES = 1 << 13

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-6


class QualityModel(NamedTuple):
    """A fitted label model and the linear scorer trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def _hash_features(view: TextView) -> np.ndarray:
    """Return two feature indices per word: one for the word, one for its shape and repetition.

    Words hash to the lower half of the feature space and shapes to the upper half, so a word never
    collides with a shape.
    """
    hashes = view.words.hashes
    repeats_nearby = np.zeros(len(hashes), bool)
    for lag in (2, 3, 4):
        repeats_nearby[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
            view.rows[lag:] == view.rows[:-lag]
        )
    shapes = (view.repeats + 2 * repeats_nearby).view(np.uint64)
    for char_classes in (view.first, view.second, view.last_but_one, view.last):
        shapes = shapes << 3 | char_classes
    half = NUM_FEATURES // 2
    return np.stack([hashes % half, mix64(shapes) % half + half]).view(np.int64)


def _compute_vote_array(texts: pa.Array) -> pa.Array:
    votes = np.concatenate(
        [
            apply_labelling_functions(TextView(chunk))
            for _, chunk in iter_text_slices(texts)
        ]
    )
    return list_array(
        len(LABELLING_FUNCTIONS) * np.arange(len(texts) + 1), votes.ravel()
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], label_model: LabelModel
) -> Iterator[pa.RecordBatch]:
    """Yield soft labels and feature counts normalized by word count, for texts that have words."""
    for batch in batches:
        for start_row, chunk in iter_text_slices(batch["text"]):
            view = TextView(chunk)
            flat_indices, counts = np.unique(
                view.rows * NUM_FEATURES + _hash_features(view), return_counts=True
            )
            rows, feature_indices = np.divmod(flat_indices, NUM_FEATURES)
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
            columns = {
                "draw": batch["draw"].slice(start_row, len(chunk)),
                "label": label_model.posterior(apply_labelling_functions(view)),
                "slots": list_array(offsets, feature_indices.astype(np.int16)),
                "shares": list_array(
                    offsets, (counts / view.n_words[rows]).astype(np.float32)
                ),
            }
            yield pa.record_batch(columns).filter(view.n_words > 0)


def _fit_scorer(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels with full-batch Adam. The bias is the last parameter."""
    labels = examples["label"].to_numpy()
    feature_indices = pc.list_flatten(examples["slots"]).to_numpy().astype(np.int64)
    feature_values = pc.list_flatten(examples["shares"]).to_numpy()
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(examples["slots"]).to_numpy())
    )
    rows, (parameters, first_moment, second_moment) = rows_of(offsets), np.zeros(
        (3, NUM_FEATURES + 1)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        log_odds = (
            np.add.reduceat(parameters[feature_indices] * feature_values, offsets[:-1])
            + parameters[-1]
        )
        errors = (sigmoid(log_odds) - labels) / max(len(labels), 1)
        gradient = np.append(
            np.bincount(feature_indices, errors[rows] * feature_values, NUM_FEATURES),
            errors.sum(),
        )
        gradient += _WEIGHT_DECAY * parameters
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        bias_correction = 1 - 0.9**step
        parameters -= (
            _LEARNING_RATE
            * first_moment
            / bias_correction
            / (np.sqrt(second_moment / bias_correction) + 1e-4)
        )
    return parameters[:-1], float(parameters[-1])


def fit_quality_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the label model on all texts and the scorer on a sample of about ``sample_rows``.

    Texts are deduplicated for both steps so that duplicates cannot skew the votes or dominate the
    sample. Sampling uses a hash of the text and is independent of partitioning and row order. An
    empty table produces a model that scores every text 0.5.
    """
    texts = select_keyed_texts(docs, text_bytes())
    votes_df = texts.select(
        "text_key",
        F.arrow_udf(_compute_vote_array, "array<tinyint>")("text").alias("votes"),
    )
    # At most one row per vote pattern is collected to the driver.
    patterns = sorted(votes_df.distinct().groupBy("votes").count().collect())
    counts = np.array([count for _, count in patterns], float)
    votes = np.array([votes for votes, _ in patterns]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    label_model = fit_label_model(votes, counts)
    keyed_df = texts.select(F.col("text_key").alias("draw"), "text")
    sample_df = keyed_df.filter(
        F.pmod("draw", F.lit(int(counts.sum()) or 1)) < sample_rows
    ).distinct()
    examples_df = sample_df.mapInArrow(
        lambda batches: _build_training_examples(batches, label_model),
        "draw long, label double, slots array<smallint>, shares array<float>",
    )
    return QualityModel(
        label_model, *_fit_scorer(examples_df.toArrow().sort_by("draw"))
    )


def quality_score(model: QualityModel) -> Column:
    """Return the probability that ``text`` is high quality, or 0 if it is null, empty or blank."""

    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for _, chunk in iter_text_slices(texts):
            view = TextView(chunk)
            weight_sums = np.bincount(
                view.rows, model.weights[_hash_features(view)].sum(0), len(chunk)
            )
            log_odds = model.bias + weight_sums / np.maximum(view.n_words, 1)
            scores.append(sigmoid(log_odds) * (view.n_words > 0))
        return pa.array(np.concatenate(scores))

    return F.arrow_udf(score, "double")(text_bytes())


def with_quality_score(docs: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """Add a `quality_score` column, fitting a model on ``docs`` if none is provided.

    The score depends only on the full, untruncated text, so duplicate rows get the same score and
    IDs may be null. An existing ``quality_score`` column is replaced; all others are preserved.
    """
    score = quality_score(model or fit_quality_model(docs))
    return with_struct_fields(
        apply_session_defaults(docs), F.struct(score.alias("quality_score"))
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose `quality_score` is at least ``min_score``, without modifying them."""
    return apply_session_defaults(docs).filter(
        quality_score(model or fit_quality_model(docs)) >= min_score
    )
