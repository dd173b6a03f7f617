"""Quality labelling functions, and a label model that weights their votes without ground truth."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quadlake.llm.arrays import GOLDEN_RATIO_64, flatten, rows_of, run_start_mask
from quadlake.llm.words import SPACE, Words, sort_within_texts, split_words

GOOD, ABSTAIN, BAD = 1, 0, -1
_BLANK, _LOWER, _UPPER, _DIGIT, _SENTENCE_END, _PUNCTUATION, _SYMBOL = range(7)

# The accuracy prior for each labelling function is nine correct votes out of ten.
_PRIOR_RIGHT, _PRIOR_VOTES = 9, 10
# Cap accuracy: labelling functions are correlated, so the model overweights their agreement.
_MAX_ACCURACY = 0.99
_TOLERANCE = 1e-7
_MAX_STEPS = 1000


def _byte_class(byte: int) -> int:
    """Classify a byte. Non-ASCII counts as lower case, so no script is mistaken for symbols."""
    character = chr(byte)
    if byte <= SPACE:
        return _BLANK
    if byte > 127 or character.islower():
        return _LOWER
    if character.isalnum():
        return _UPPER if character.isupper() else _DIGIT
    if character in ".!?":
        return _SENTENCE_END
    return _PUNCTUATION if character in ",;:'\"()-" else _SYMBOL


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))


class TextView:
    """A word-level view of a slice of texts, used by labelling functions and feature extraction.

    Attributes:
        first, last, last_but_one: the class of that byte in each word.
        repeats: whether each word equals the previous word.
    """

    def __init__(self, texts: pa.Array):
        flat = flatten(texts)
        self.words: Words = split_words(flat)
        self.rows = rows_of(self.words.offsets)
        self.n_words = np.diff(self.words.offsets)
        classes = np.frombuffer(flat.data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        starts, ends = self.words.starts, self.words.ends
        self.lengths = ends - starts
        self.first = classes[starts]
        self.last = classes[ends - 1]
        self.second = classes[np.minimum(starts + 1, ends - 1)]
        self.last_but_one = classes[np.maximum(ends - 2, starts)]
        self.repeats = ~run_start_mask(self.words.hashes, self.rows)

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of words in each text for which ``mask`` is true."""
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), self.words.offsets))
        return counts / np.maximum(self.n_words, 1)

    def variety(self, hashes: np.ndarray) -> np.ndarray:
        """Return the fraction of distinct hashes in each text, given one hash per word."""
        return self.share(
            run_start_mask(sort_within_texts(hashes, self.words.offsets), self.rows)
        )


class TextMetrics(NamedTuple):
    """Per-text metrics: the number of ``words`` and the fraction of them in each category."""

    words: np.ndarray
    capitals: np.ndarray
    symbols: np.ndarray
    decorated: np.ndarray
    wordless: np.ndarray
    plain: np.ndarray
    short: np.ndarray
    sentence_ends: np.ndarray
    repeated: np.ndarray
    distinct: np.ndarray
    distinct_pairs: np.ndarray


def compute_text_metrics(view: TextView) -> TextMetrics:
    """Compute `TextMetrics` for a slice of texts."""
    hashes = view.words.hashes
    is_letter = (view.first == _LOWER) | (view.first == _UPPER)
    has_plain_end = (view.last == _LOWER) | (view.last_but_one == _LOWER) & (
        view.last != _SYMBOL
    )
    return TextMetrics(
        words=view.n_words,
        capitals=view.share((view.second == _UPPER) & (view.lengths > 1)),
        symbols=view.share((view.first == _SYMBOL) | (view.last == _SYMBOL)),
        decorated=view.share(
            (view.last >= _SENTENCE_END) & (view.last_but_one == view.last)
        ),
        wordless=view.share(~is_letter & (view.second >= _DIGIT)),
        plain=view.share(is_letter & has_plain_end),
        short=view.share((view.lengths <= 4) & (view.last == _LOWER) & ~view.repeats),
        sentence_ends=view.share(
            (view.last == _SENTENCE_END) & has_plain_end & ~view.repeats
        ),
        repeated=view.share(view.repeats),
        distinct=view.variety(hashes),
        distinct_pairs=view.variety(
            hashes * GOLDEN_RATIO_64 + np.roll(hashes, 1) * ~run_start_mask(view.rows)
        ),
    )


class LabellingFunction(NamedTuple):
    """A heuristic that emits its ``vote`` where ``applies`` is true and abstains otherwise."""

    name: str
    vote: int
    applies: Callable[[TextMetrics], np.ndarray]


LABELLING_FUNCTIONS = (
    LabellingFunction("shouting", BAD, lambda m: (m.words >= 3) & (m.capitals > 0.4)),
    LabellingFunction("symbols", BAD, lambda m: m.symbols > 0.2),
    LabellingFunction("decorated_words", BAD, lambda m: m.decorated > 0.2),
    LabellingFunction("few_real_words", BAD, lambda m: m.wordless > 0.3),
    LabellingFunction("few_plain_words", BAD, lambda m: m.plain < 0.6),
    LabellingFunction("stutter", BAD, lambda m: (m.words >= 5) & (m.repeated > 0.3)),
    LabellingFunction(
        "tiny_vocabulary", BAD, lambda m: m.distinct < 2 / np.sqrt(m.words + 50)
    ),
    LabellingFunction(
        "looping_phrases", BAD, lambda m: m.distinct_pairs < 5 / np.sqrt(m.words + 100)
    ),
    LabellingFunction(
        "plain_words", GOOD, lambda m: (m.plain > 0.8) & (m.repeated < 0.2)
    ),
    LabellingFunction(
        "sentences", GOOD, lambda m: (m.sentence_ends > 0.02) & (m.symbols < 0.1)
    ),
    LabellingFunction("function_words", GOOD, lambda m: m.short > 0.2),
    LabellingFunction(
        "varied_wording", GOOD, lambda m: (m.distinct_pairs > 0.6) & (m.decorated < 0.1)
    ),
)


def apply_labelling_functions(view: TextView) -> np.ndarray:
    """Return one row per text with the vote of each of the `LABELLING_FUNCTIONS`."""
    metrics = compute_text_metrics(view)
    return np.stack(
        [lf.vote * lf.applies(metrics) for lf in LABELLING_FUNCTIONS], 1
    ).astype(np.int8)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class LabelModel(NamedTuple):
    """The class prior ``good_share``, and each labelling function's accuracy when it votes."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its row of votes."""
        weights = np.log(self.accuracies / (1 - self.accuracies))
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share)) + votes @ weights
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate the accuracies by expectation-maximisation, following Dawid and Skene (1979).

    The ``counts`` of the distinct vote ``patterns`` are sufficient statistics for the model.
    """
    model = LabelModel(0.5, np.full(patterns.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
    for _ in range(_MAX_STEPS):
        n_good = counts * model.posterior(patterns)
        n_correct = n_good @ (patterns == GOOD) + (counts - n_good) @ (patterns == BAD)
        accuracies = (n_correct + _PRIOR_RIGHT) / (
            counts @ (patterns != ABSTAIN) + _PRIOR_VOTES
        )
        accuracies = np.clip(accuracies, 0.5, _MAX_ACCURACY)
        max_delta = np.abs(accuracies - model.accuracies).max()
        model = LabelModel((n_good.sum() + 1) / (counts.sum() + 2), accuracies)
        if max_delta < _TOLERANCE:
            break
    return model
