import math
import os

import numpy as np
import pyarrow as pa
import pytest

from quadlake.llm.arrays import flatten, mix64
from quadlake.llm.corpus import read_table
from quadlake.llm.quality import (
    _WEIGHT_DECAY,
    NUM_FEATURES,
    drop_low_quality,
    fit_quality_model,
    with_quality_score,
)
from quadlake.llm.weak_labels import (
    _MAX_ACCURACY,
    _PRIOR_RIGHT,
    _PRIOR_VOTES,
    TextView,
    _byte_class,
    apply_labelling_functions,
    fit_label_model,
)
from quadlake.llm.words import split_words
from tests.helpers import assert_same_rows
from tests.llm.texts import (
    TextGenerator,
    make_edge_case_rows,
    input_columns_preserved,
    table,
    with_clashing_columns,
)

# Transformations that deliberately produce low-quality text.
JUNK_GENERATORS = (
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:6] for _ in range(20)),
)


def corpus(seed, num_docs):
    """Generate (doc_id, text) rows in which every fifth document is low quality."""
    generator = TextGenerator(seed)
    texts = [
        generator.text(generator.random.choice([8, 40, 200])) for _ in range(num_docs)
    ]
    return [
        (i, JUNK_GENERATORS[i % 4](t.split()) if i % 5 == 0 else t)
        for i, t in enumerate(texts)
    ]


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = true_labels * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.6
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_label_model_matches_per_document_reference_fit():
    votes = apply_labelling_functions(
        TextView(pa.array([text for _, text in corpus(2, 200)]))
    ).tolist()
    class_prior, accuracies = 0.5, [_PRIOR_RIGHT / _PRIOR_VOTES] * len(votes[0])

    def likelihood(row, label):
        return math.prod(
            a if vote == label else 1 - a for vote, a in zip(row, accuracies) if vote
        )

    for _ in range(200):
        weighted_ratios = [
            class_prior * likelihood(row, 1) / likelihood(row, -1) for row in votes
        ]
        posteriors = [ratio / (ratio + 1 - class_prior) for ratio in weighted_ratios]
        for i, function_votes in enumerate(zip(*votes)):
            correct_probs = [
                p if vote == 1 else 1 - p
                for vote, p in zip(function_votes, posteriors)
                if vote
            ]
            smoothed = (sum(correct_probs) + _PRIOR_RIGHT) / (
                len(correct_probs) + _PRIOR_VOTES
            )
            accuracies[i] = min(max(smoothed, 0.5), _MAX_ACCURACY)
        class_prior = (sum(posteriors) + 1) / (len(posteriors) + 2)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=1e-3)
    assert model.posterior(np.array(votes)) == pytest.approx(posteriors, abs=1e-3)


def compute_reference_features(text):
    """Return hashed feature counts normalized by word count, followed by a bias term of 1."""
    words = text.encode().split()
    counts = np.zeros(NUM_FEATURES)
    num_buckets = NUM_FEATURES // 2
    hashes = split_words(flatten(pa.array(words))).hashes.tolist()
    for i, word in enumerate(words):
        prev_words = words[max(i - 4, 0) : i]
        shape = (word in prev_words[-1:]) + 2 * (word in prev_words[:-1])
        for byte in (word[0], word[:2][-1], word[-2:][0], word[-1]):
            shape = 8 * shape + _byte_class(byte)
        counts[hashes[i] % num_buckets] += 1
        counts[
            num_buckets + mix64(np.array([shape], np.uint64)).item() % num_buckets
        ] += 1
    return [*(counts / len(words)), 1]


def test_scores_match_reference_features_and_newton_fit(spark):
    rows = corpus(3, 120)
    texts = [text for _, text in rows]
    docs_df = table(spark, rows)
    model = fit_quality_model(docs_df)
    features = np.array([compute_reference_features(text) for text in texts])
    scores = np.array(
        [
            row.quality_score
            for row in sorted(with_quality_score(docs_df, model).collect())
        ]
    )
    assert scores == pytest.approx(
        1 / (1 + np.exp(-features @ [*model.weights, model.bias]))
    )
    labels = model.labels.posterior(
        apply_labelling_functions(TextView(pa.array(texts)))
    )
    kernel = features @ features.T / (_WEIGHT_DECAY * len(rows))
    log_odds = np.zeros(len(rows))
    for _ in range(30):
        expected = 1 / (1 + np.exp(-log_odds))
        slopes = expected * (1 - expected)
        target = kernel @ (slopes * log_odds + labels - expected)
        log_odds = np.linalg.solve(np.eye(len(rows)) + kernel * slopes, target)
    assert ((scores >= 0.5) == (expected >= 0.5)).all() and abs(
        scores - expected
    ).mean() < 0.02


def test_classifies_held_out_documents_regardless_of_partitioning(spark):
    train_df = table(spark, corpus(0, 600))
    model = fit_quality_model(train_df, sample_rows=300)
    assert (
        fit_quality_model(train_df.coalesce(1), sample_rows=300).weights
        == model.weights
    ).all()
    retained_ids = {
        row.doc_id
        for row in drop_low_quality(table(spark, corpus(1, 300)), model).collect()
    }
    assert len(retained_ids ^ {i for i in range(300) if i % 5}) <= 3


def test_heavy_duplication_does_not_affect_model_or_predictions(spark):
    docs_df = table(spark, [*corpus(0, 300), (300, "Page not found.")])
    duplicates_df = spark.range(200_000).selectExpr(
        "300 + id % 1000", "'Page not found.'"
    )
    baseline_model, skewed_model = (
        fit_quality_model(df) for df in (docs_df, docs_df.union(duplicates_df))
    )
    assert (
        baseline_model.weights == skewed_model.weights
    ).all() and baseline_model.bias == skewed_model.bias
    assert drop_low_quality(
        docs_df.filter("doc_id % 5 = 0 AND doc_id < 300"), skewed_model
    ).isEmpty()


def test_scores_match_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored_df = with_quality_score(read_table(spark, data_dir, "documents"))
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    assert (
        labelled_df.selectExpr(
            "avg(int((quality_score >= 0.5) = (quality = 1)))"
        ).first()[0]
        > 0.98
    )


def test_handles_edge_case_rows_in_clean_corpus(spark):
    text = TextGenerator(1).text(50)
    long_text = TextGenerator(2).text(200_000)
    docs_df = with_clashing_columns(
        table(spark, make_edge_case_rows(text, long_text)[:-1]),
        "quality_score",
        "votes",
    )
    actual = with_quality_score(docs_df).collect()
    for row in actual:
        assert (
            row.quality_score > 0.9
            if row.text in (text, long_text)
            else row.quality_score == 0
        )
    assert input_columns_preserved(actual)
    assert_same_rows(
        drop_low_quality(docs_df),
        [r for r in docs_df.collect() if r.text in (text, long_text)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert_same_rows(
        with_quality_score(table(spark, rows)), [(*row, 0.0) for row in rows]
    )
