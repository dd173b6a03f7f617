"""Rule-based text cleaning: line-level filters followed by document-level filters.

A menu or cookie notice should be removed without discarding the article around it. Each line is
checked against punctuation, navigation and boilerplate rules, and failing lines are removed. A
document is rejected only if it loses too much content that way, is too short or is too repetitive.

Documents are evaluated independently, in one scan with no shuffle. Words are split on ASCII
whitespace, lines on line feeds, and characters are code points. All comparisons are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.llm.arrays import (
    flatten,
    list_array,
    factorize_rows,
    factorize_values,
    lengths_to_offsets,
    rows_of,
    spans_to_array,
    struct_array,
    iter_text_slices,
)
from quadlake.llm.corpus import (
    apply_session_defaults,
    unique_column_name,
    valid_text,
    with_struct_fields,
)

PUNCTUATION, NAVIGATION, BOILERPLATE = FAMILIES = (
    "punctuation",
    "navigation",
    "boilerplate",
)

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"


class LineRule(NamedTuple):
    """A rule that a line fails if the RE2 ``pattern`` matches over ``percent`` times per 100 words.

    Lines longer than ``max_words`` are exempt, since regular prose can mention a privacy policy.
    """

    family: str
    pattern: str
    percent: int = 0
    max_words: int | None = None


# Regex fragments for terminal punctuation, link and button labels, and footer boilerplate.
SENTENCE_ENDS = ".!?…。！？؟।"
LINK_LABELS = (
    "home|menu|search|log ?(in|out)|sign (in|up|out)|subscribe|share this|read more|click here"
    "|next( page)?|previous( page)?|back to top|skip to (main )?content|add to cart"
)
STOCK_PHRASES = (
    "all rights reserved|copyright (©|.c.|[0-9]{4})|licensed under|spdx-license-identifier"
    "|privacy policy|cookie policy|uses? cookies|terms of (use|service)|enable javascript"
    "|lorem ipsum"
)

LINE_RULES = (
    # Short lines must end in terminal punctuation; longer ones may be truncated after a sentence.
    LineRule(PUNCTUATION, rf"""[^{SENTENCE_ENDS}:"'”’»)\s]\s*$""", max_words=10),
    LineRule(PUNCTUATION, f"^[^{SENTENCE_ENDS}:]*$"),
    LineRule(PUNCTUATION, "[!?#*$%&~^=_]{2,}", percent=25),
    LineRule(NAVIGATION, r"\s[|»›·•>/]\s", percent=15),
    LineRule(NAVIGATION, rf"(?i)^\PL*({LINK_LABELS})\PL*$", max_words=6),
    LineRule(BOILERPLATE, f"(?i){STOCK_PHRASES}", max_words=30),
)


@dataclass(frozen=True)
class QualityRules:
    """Line filters and document rejection thresholds.

    Attributes:
        lines: line-level rules. Blank lines are never removed.
        max_lost_percent: maximum percentage of word characters that the line rules may remove.
        min_words: minimum word count per document, both before and after cleaning.
        window_words: word n-gram size used to detect repetition.
        max_repeat_percent: maximum percentage of a document's words covered by repeated n-grams.
    """

    lines: Sequence[LineRule] = LINE_RULES
    max_lost_percent: int = 40
    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20

    def __post_init__(self):
        if unknown := {rule.family for rule in self.lines} - set(FAMILIES):
            raise ValueError(
                f"A rule's family must be one of {FAMILIES}, not {unknown}"
            )


_COUNT_COLUMNS = (
    *(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "lost_chars",
    ),
    *(f"n_{family}_lines" for family in FAMILIES),
)
_REPORT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "base_failed boolean",
        "kept boolean",
        "cleaned string",
    ]
)


class _Lines(NamedTuple):
    """The lines of a batch of texts, with per-line counts and integer-encoded words."""

    texts: pa.Array
    offsets: np.ndarray
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    words: np.ndarray


def _byte_mask(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = bytes(byte in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _split_lines(texts: pa.Array) -> _Lines:
    lines_per_text = pc.split_pattern(texts, "\n")
    data, offsets = flatten(lines := lines_per_text.flatten())
    in_word = ~_byte_mask(data, WHITE_SPACE)
    same_word = np.zeros(len(data) + 1, bool)
    same_word[1:-1] = in_word[1:] & in_word[:-1]
    same_word[offsets] = False
    starts = np.flatnonzero(in_word & ~same_word[:-1])
    ends = np.flatnonzero(in_word & ~same_word[1:]) + 1
    word_offsets = starts.searchsorted(offsets)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(offsets))

    continuation_bytes = count_bytes(data & 0xC0 == 0x80)
    return _Lines(
        lines,
        lengths_to_offsets(pc.list_value_length(lines_per_text).to_numpy()),
        np.diff(word_offsets),
        np.diff(lengths_to_offsets(ends - starts)[word_offsets]) - continuation_bytes,
        count_bytes(_byte_mask(data, SYMBOLS)),
        factorize_values(spans_to_array(data, starts, ends)),
    )


def _violates_rule(rule: LineRule, lines: _Lines) -> np.ndarray:
    """Return a mask of the lines that fail the rule."""
    fails = (lines.n_words > 0) & (lines.n_words <= (rule.max_words or np.inf))
    match_fn = pc.count_substring_regex if rule.percent else pc.match_substring_regex
    n_matches = (
        match_fn(lines.texts.filter(fails), rule.pattern).cast(pa.int64()).to_numpy()
    )
    fails[fails] = 100 * n_matches > rule.percent * lines.n_words[fails]
    return fails


def _is_duplicate(lines: _Lines) -> np.ndarray:
    """Return a mask of the non-blank lines that duplicate an earlier line in the same text."""
    line_keys = factorize_rows(rows_of(lines.offsets), factorize_values(lines.texts))
    duplicate = lines.n_words > 0
    duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return duplicate


def _count_repeated_words(
    words: np.ndarray, n_words: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count, per text, the words covered by n-grams that occur more than once in that text."""
    rows = rows_of(lengths_to_offsets(n_words))
    starts = np.flatnonzero(
        rows[: max(len(rows) - ngram_size + 1, 0)] == rows[ngram_size - 1 :]
    )
    ngrams = factorize_rows(
        rows[starts], *(words[starts + offset] for offset in range(ngram_size))
    )
    repeated = starts[np.bincount(ngrams)[ngrams] > 1]
    covered = np.zeros(len(words), bool)
    for offset in range(ngram_size):
        covered[repeated + offset] = True
    return np.bincount(rows[covered], minlength=len(n_words))


def _review(texts: pa.Array, rules: QualityRules) -> pa.Array:
    lines = _split_lines(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[lines.offsets])

    failures = np.zeros((len(FAMILIES), len(lines.texts)), bool)
    for rule in rules.lines:
        failures[FAMILIES.index(rule.family)] |= _violates_rule(rule, lines)
    is_valid = ~failures.any(axis=0)
    valid_lines = list_array(
        lengths_to_offsets(sum_per_text(is_valid)), lines.texts.filter(is_valid)
    )

    n_words = sum_per_text(lines.n_words)
    word_chars = sum_per_text(lines.word_chars)
    n_repeat_words = _count_repeated_words(lines.words, n_words, rules.window_words)
    lost_chars = sum_per_text(lines.word_chars * ~is_valid)
    base_failed = n_words < rules.min_words
    base_failed |= 100 * n_repeat_words > rules.max_repeat_percent * n_words
    excessive_loss = 100 * lost_chars > rules.max_lost_percent * word_chars
    excessive_loss |= sum_per_text(lines.n_words * is_valid) < rules.min_words
    return struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=sum_per_text(lines.n_symbols),
        n_dup_lines=sum_per_text(_is_duplicate(lines)),
        n_repeat_words=n_repeat_words,
        lost_chars=lost_chars,
        **{
            f"n_{family}_lines": sum_per_text(fails)
            for family, fails in zip(FAMILIES, failures)
        },
        base_failed=base_failed,
        kept=~(base_failed | excessive_loss),
        cleaned=pc.binary_join(valid_lines, "\n"),
    )


def evaluate_rules(rules: QualityRules = QualityRules()) -> Column:
    """Evaluate the ``text`` column and return a struct of the fields `with_rule_report` adds."""

    def apply_rules(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts.cast(pa.string()))
        return pa.concat_arrays([_review(batch, rules) for _, batch in slices])

    return F.arrow_udf(apply_rules, _REPORT_SCHEMA)(valid_text())


def with_rule_report(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``cleaned`` text, a ``kept`` flag and the underlying quality metrics to every row.

    Input metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an
    earlier line), ``n_repeat_words`` and ``base_failed`` (too short or too repetitive). Cleaning
    metrics: ``lost_chars`` and ``n_<family>_lines``; a line can fail several rule families.

    Null text is treated as empty, and empty or blank text has no words and is rejected. Texts are
    evaluated in full regardless of length. Ids are ignored, so duplicate rows get the same result.
    Existing columns with the same names as the added ones are replaced; all others pass through.
    """
    return with_struct_fields(apply_session_defaults(docs), evaluate_rules(rules))


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows `with_rule_report` marks as kept, with the input columns and cleaned text."""
    report_col = unique_column_name(docs, "_review")
    evaluated = apply_session_defaults(docs).select(
        "*", F.explode(F.array(evaluate_rules(rules))).alias(report_col)
    )
    return (
        evaluated.filter(F.col(report_col).kept)
        .withColumn("text", F.col(report_col).cleaned)
        .drop(report_col)
    )
