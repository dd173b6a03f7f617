import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from quadlake.actions import create_small_df
from quadlake.llm import phrase_tree
from quadlake.llm.collocations import (
    PhraseRule,
    find_collocations,
    score_phrases,
    strongest,
)
from quadlake.llm.queries import top_collocations
from quadlake.llm.queries_sql import TOP_COLLOCATIONS
from tests.helpers import assert_same_rows
from tests.llm.texts import TextGenerator, table, with_clashing_columns

TEXT_SCHEMA = "text string, lang string"


def extract_ngrams(words, max_n):
    return [
        tuple(words[start : start + n])
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    ]


def collocations_by_brute_force(rows, rule):
    counts_by_lang = {}
    for text, lang in rows:
        counts = counts_by_lang.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            counts.update(
                extract_ngrams(re.findall(r"[^\x20\x09]+", segment), rule.max_words)
            )
    for lang, counts in counts_by_lang.items():
        n = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            p: a for p, a in counts.items() if len(p) > 1 and a >= rule.min_count
        }
        absorbed = {
            subphrase
            for candidate, count in candidates.items()
            for subphrase in extract_ngrams(candidate, len(candidate) - 1)
            if 100 * count >= rule.absorb_percent * counts[subphrase]
        }
        for phrase in candidates.keys() - absorbed:
            a = counts[phrase]
            split_counts = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            left, right = min(
                split_counts, key=lambda pair: 1000 * a * n // (pair[0] * pair[1])
            )
            yield lang, " ".join(phrase), a, left, right, n, 1000 * a * n // (
                left * right
            )


def make_multilingual_rows():
    rng = random.Random(2)
    words = [*["the"] * 9, "of", "Of", "É", "é", "😀", "a\0", "a", "\xa0"]
    words += ["New York", "on top of it"]
    separators = [*" " * 20, "  ", "\t", ".", ", ", "\r\n", "\v", "?!"]
    rows = [
        (
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(60))
            ),
            lang,
        )
        for lang in rng.choices(["en", "en", "en", "fr", "", "und", None], k=300)
    ]
    rows += [("all rights are kept by the owner", "en")] * 150
    return [
        *rows,
        (None, None),
        ("", "de"),
        (" .\n", "es"),
        ("the " * 400, "en"),
        ("one", "it"),
    ]


@pytest.mark.parametrize(
    ("rule", "group_suffixes"),
    [
        (PhraseRule(min_count=4), 10**6),
        (PhraseRule(min_count=4), 60),
        (PhraseRule(3, 1, 70), 500),
    ],
)
def test_scores_match_brute_force_across_memory_budgets(strained, rule, group_suffixes):
    rows = make_multilingual_rows()
    docs = with_clashing_columns(
        table(strained, rows, TEXT_SCHEMA), "phrase", "count", "lang_key"
    )
    expected = list(collocations_by_brute_force(rows, rule))
    assert_same_rows(find_collocations(docs, rule, group_suffixes), expected)
    assert len(expected) > 300


def test_very_long_text_is_not_truncated(spark):
    rows = [
        (
            f"{'green tea. ' * 250_000}{'no break at all ' * 150_000}the end. the end",
            "en",
        )
    ]
    rule = PhraseRule(max_words=2, min_count=2)
    result = find_collocations(table(spark, rows, TEXT_SCHEMA), rule)
    assert_same_rows(result, collocations_by_brute_force(rows, rule))


def test_frequent_prefixes_are_extended_until_groups_fit_budget(spark):
    text_gen, budget = TextGenerator(), 400
    rows = [
        (" ".join(f"of the {word}" for word in text_gen.words(30)), "en")
        for _ in range(200)
    ]
    texts = phrase_tree.select_text_and_language(table(spark, rows, TEXT_SCHEMA))
    plan = phrase_tree.partition_vertically(texts, depth=5, budget=budget)
    (suffixes,) = phrase_tree._read_suffixes(
        texts.toArrow().combine_chunks().to_batches(), 5
    )
    _, prefix_lengths = phrase_tree._find_unsplit_prefixes(suffixes, plan.split)
    group_sizes = np.array(
        [row["n_leaves"] for row in phrase_tree._pack_leaves(suffixes, plan, 5)]
    )
    assert prefix_lengths.min() == 1 and prefix_lengths.max() >= 3
    assert group_sizes.max() <= budget < 2 * group_sizes.mean()


def test_scores_are_exact_beyond_64_bits(spark):
    n = 9 * 10**16 + 1
    left = 3 * 10**13 + 7
    right = 10**13 + 3
    a = 10**13 - 1
    counts = [
        ("en", "", 0, n),
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, a),
    ]
    counts_df = create_small_df(
        spark, counts, "lang string, phrase string, n_words int, count long"
    )
    score = 1000 * a * n // (left * right)
    assert_same_rows(
        score_phrases(counts_df), [("en", "x y", a, left, right, n, score)]
    )


def test_ties_are_broken_by_count_then_byte_order(spark):
    sorted_rows = [
        ("z", 1, 9),
        ("y", 7, 5),
        ("a", 3, 5),
        ("\uffff", 3, 5),
        ("😀", 3, 5),
        ("b", 9, 4),
    ]
    rows = [(lang, *row) for lang in ("en", "fr") for row in reversed(sorted_rows)]
    ranked = strongest(
        table(spark, rows, "lang string, phrase string, a long, score long"), 5
    )
    top_k = list(enumerate(sorted_rows[:5], 1))
    assert_same_rows(
        ranked, [(lang, rank, *row) for lang in ("en", "fr") for rank, row in top_k]
    )


def test_empty_input_returns_no_phrases(spark):
    assert strongest(find_collocations(table(spark, [], TEXT_SCHEMA)), 10).isEmpty()


def test_top_collocations_matches_reference_sql(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        assert_same_rows(
            top_collocations(spark, data_dir), conn.sql(TOP_COLLOCATIONS).fetchall()
        )
