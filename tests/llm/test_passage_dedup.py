import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quadlake.llm.chaining import (
    Anchor,
    align_chain,
    chain_anchors,
    find_maximal_matches,
)
from quadlake.llm.edits import edit_distance
from quadlake.llm.passage_dedup import (
    PassageRule,
    find_passages,
    remove_repeated_passages,
)
from tests.helpers import assert_same_rows, sum_plan_metric
from tests.llm.texts import (
    TextGenerator,
    levenshtein,
    make_edge_case_rows,
    input_columns_preserved,
    table,
    with_clashing_columns,
)

GAP_COST = 0.25


def gap(before, after):
    return after.start - before.start - before.length, (
        after.source_start - before.source_start - before.length
    )


@given(
    st.sets(st.builds(Anchor, *[st.integers(0, 40)] * 2, st.integers(1, 9)), min_size=1)
)
def test_first_chain_score_matches_quadratic_chaining(anchors):
    best_scores = {}
    for anchor in sorted(anchors):
        predecessors = [prev for prev in best_scores if min(gap(prev, anchor)) >= 0]
        candidate_scores = [
            best_scores[prev] - GAP_COST * sum(gap(prev, anchor))
            for prev in predecessors
        ]
        best_scores[anchor] = anchor.length + max([0, *candidate_scores])
    chains = chain_anchors(list(anchors), GAP_COST)
    gaps = [gap(*pair) for pair in pairwise(chains[0])]
    assert all(min(gap_lengths) >= 0 for gap_lengths in gaps)
    assert sum(a.length for a in chains[0]) - GAP_COST * sum(map(sum, gaps)) == max(
        best_scores.values()
    )
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)


@given(*[st.text("ab", max_size=15)] * 2)
def test_maximal_matches_cover_each_equal_ngram_pair_once(text, source):
    ngrams, source_ngrams = (
        np.array([*map("".join, pairwise(t))], "U2") for t in (text, source)
    )
    actual = [
        (x + i, y + i)
        for x, y, n in find_maximal_matches(ngrams, source_ngrams, 2)
        for i in range(n - 1)
    ]
    expected = [
        (x, y)
        for x, a in enumerate(ngrams)
        for y, b in enumerate(source_ngrams)
        if a == b
    ]
    assert sorted(actual) == expected


def test_chain_is_split_when_gap_exceeds_edit_budget():
    words = [*range(10), *"abcdefgh", *range(10, 20)]
    source = [*range(10), *range(10, 20)]
    aligned = align_chain(
        [Anchor(2, 2, 5), Anchor(20, 12, 5)], words, source, 0.2, reach=50
    )
    assert list(aligned) == [(0, 10, 0, 10, 0), (18, 28, 10, 20, 0)]


def test_finds_fuzzy_passages_with_valid_alignments(spark):
    text_gen = TextGenerator()
    passages = [text_gen.words(text_gen.random.randint(70, 120)) for _ in range(30)]
    rows = [
        (i, " ".join(text_gen.words(40) + words)) for i, words in enumerate(passages)
    ]
    for i, words in enumerate(passages):
        words = text_gen.with_changed_words(" ".join(words), len(words) // 20).split(
            " "
        )
        words[20:22], words[50:50] = [], ["more", "words"]
        rows.append(
            (100 + i, f"{text_gen.text(30)}\n{'  '.join(words)} {text_gen.text(30)}")
        )
    rows += [
        (200 + i, " ".join(original[:35] + text_gen.words(60)))
        for i, original in enumerate(passages)
    ]
    result = find_passages(table(spark, rows), shard_bytes=20_000).collect()
    assert {(p.doc_id, p.source_id) for p in result} == {
        (100 + i, i) for i in range(30)
    }
    for passage in result:
        target = dict(rows)[passage.doc_id].encode()[passage.start : passage.end]
        source = dict(rows)[passage.source_id].encode()[
            passage.source_start : passage.source_end
        ]
        assert len(target.split()) == passage.n_words >= 50
        distance = levenshtein(target.lower().split(), source.lower().split())
        assert distance <= passage.edits <= 0.2 * passage.n_words


def test_finds_exact_passage_when_its_fragments_appear_in_earlier_documents(spark):
    words = [f"w{i}" for i in range(50)]
    texts = [words[:49], words[1:], words, ["before", *words, "after"]]
    result = find_passages(table(spark, enumerate(map(" ".join, texts))))
    assert_same_rows(
        result.select("doc_id", "source_id", "n_words", "edits"), [(3, 2, 50, 0)]
    )


def test_finds_edited_passage_when_its_fragments_appear_in_earlier_documents(spark):
    # Synthetic words. Each case is (spans of earlier fragments, (start, end, replacement words)).
    cases = [
        ([(0, 45)], (27, 28, ["changed"])),
        ([(0, 40), (15, 55)], (27, 28, ["changed"])),
        ([(0, 40), (15, 55)], (24, 31, ["changed"] * 7)),
        ([(0, 45)], (27, 27, ["two", "more"])),
        ([(0, 20), (10, 30), (20, 40), (30, 48), (38, 55)], (22, 23, [])),
    ]
    rows, expected = [], []
    for case_idx, (fragment_spans, (start, end, replacement)) in enumerate(cases):
        words = [f"w{case_idx}-{i}" for i in range(55)]
        edited = words[:start] + replacement + words[end:]
        rows += [*(words[a:b] for a, b in fragment_spans), words, edited]
        expected.append(
            (
                len(rows) - 1,
                len(rows) - 2,
                len(edited),
                max(end - start, len(replacement)),
            )
        )
    result = find_passages(table(spark, enumerate(map(" ".join, rows))))
    assert_same_rows(result.select("doc_id", "source_id", "n_words", "edits"), expected)


def test_finds_passages_with_evenly_spaced_edits_up_to_max_edit_rate(spark):
    rows, expected = [], []
    for step in (4, 5, 6, 7):
        words = [f"w{step}-{i}" for i in range(12 * step + 4)]
        edited = [
            "changed" if i % step == 4 % step else word for i, word in enumerate(words)
        ]
        rows += [words, edited]
        if step >= 5:
            expected.append((len(rows) - 1, len(rows) - 2, len(edited), 12))
    result = find_passages(table(spark, enumerate(map(" ".join, rows))))
    assert_same_rows(result.select("doc_id", "source_id", "n_words", "edits"), expected)


def find_repeated_words(words, source, rule):
    seed_len = rule.seed_words
    repeated_positions = set()
    start_pairs = product(range(len(words) - seed_len + 1), range(len(source)))
    seeds = [
        (x, y)
        for x, y in start_pairs
        if words[x : x + seed_len] == source[y : y + seed_len]
    ]
    for (x, y), (u, v) in combinations(seeds, 2):
        target_span = words[x : u + seed_len]
        source_span = source[y : v + seed_len]
        max_edits = rule.max_edit_rate * len(target_span)
        if (
            len(target_span) >= rule.min_words
            and edit_distance(target_span, source_span) <= max_edits
        ):
            repeated_positions.update(range(x, u + seed_len))
    return repeated_positions


def test_passages_match_brute_force_on_texts_with_shared_lines(spark):
    # Synthetic texts sampled from a few lines, then edited. Each word plus its space is five bytes.
    rng = random.Random(0)
    rule = PassageRule(min_words=25)
    texts = []
    lines = [
        [f"w{line}{pos:02}" for pos in range(rng.randint(6, 11))] for line in range(4)
    ]
    for _ in range(50):
        words = [word for line in rng.choices(lines, k=4) for word in line]
        for pos in rng.sample(range(len(words)), rng.randint(0, 4)):
            words[pos : pos + rng.randint(0, 2)] = [
                f"x{rng.randrange(1000):03}"
            ] * rng.randint(0, 1)
        texts.append(words)
    expected = {
        (doc_id, pos)
        for source_id, doc_id in combinations(range(len(texts)), 2)
        for pos in find_repeated_words(texts[doc_id], texts[source_id], rule)
    }
    docs = table(spark, enumerate(map(" ".join, texts)))
    result = find_passages(docs, rule, tile_rows=5).collect()
    assert {
        (p.doc_id, offset // 5) for p in result for offset in range(p.start, p.end)
    } == expected
    for p in result:
        target = texts[p.doc_id][p.start // 5 : p.end // 5 + 1]
        source = texts[p.source_id][p.source_start // 5 : p.source_end // 5 + 1]
        assert (
            edit_distance(target, source) <= p.edits <= rule.max_edit_rate * len(target)
        )


def test_passages_cover_all_brute_force_matches_on_repetitive_texts(spark):
    # Synthetic texts with long runs of two distinct words. Each word plus its space is two bytes.
    rng = random.Random(1)
    rule = PassageRule(min_words=12)
    texts = [
        "".join(w * rng.randint(1, 8) for w in rng.choices("ab", k=3))
        for _ in range(40)
    ]
    expected = {
        (doc_id, pos)
        for source_id, doc_id in combinations(range(len(texts)), 2)
        for pos in find_repeated_words(texts[doc_id], texts[source_id], rule)
    }
    result = find_passages(
        table(spark, enumerate(map(" ".join, texts))), rule
    ).collect()
    actual = {
        (p.doc_id, offset // 2) for p in result for offset in range(p.start, p.end)
    }
    assert expected and expected <= actual
    for p in result:
        target = texts[p.doc_id][p.start // 2 : p.end // 2 + 1]
        source = texts[p.source_id][p.source_start // 2 : p.source_end // 2 + 1]
        assert p.source_id < p.doc_id and len(target) >= rule.min_words
        assert (
            levenshtein(target, source) <= p.edits <= rule.max_edit_rate * len(target)
        )


def test_long_passages_reach_90_percent_word_recall_up_to_max_edit_rate(spark):
    # Synthetic words. In half the cases, fragments in earlier documents cover the whole original.
    rng, texts, duplicate_ids_by_case = random.Random(2), [], {}
    for edit_percent, has_fragments, length in product(
        (10, 15, 20), (False, True), range(100, 501, 20)
    ):
        words = [f"w{len(texts)}-{i}" for i in range(length)]
        edit_positions = set(
            rng.sample(range(4, length - 4), length * edit_percent // 100)
        )
        texts += [words[i : i + 30] for i in range(0, length, 25) if has_fragments]
        texts += [
            words,
            [
                f"{word}x" if i in edit_positions else word
                for i, word in enumerate(words)
            ],
        ]
        duplicate_ids_by_case.setdefault((edit_percent, has_fragments), []).append(
            len(texts) - 1
        )
    result = remove_repeated_passages(table(spark, enumerate(map(" ".join, texts))))
    remaining_word_counts = {
        row.doc_id: len(row.kept.split()) for row in result.collect()
    }
    recall = {
        case: 1
        - sum(map(remaining_word_counts.pop, doc_ids))
        / sum(len(texts[doc_id]) for doc_id in doc_ids)
        for case, doc_ids in duplicate_ids_by_case.items()
    }
    print(recall)
    assert min(recall.values()) >= 0.9, recall
    assert all(
        count == len(texts[doc_id]) for doc_id, count in remaining_word_counts.items()
    )


def test_cjk_text_is_tokenized_by_character(spark):
    # Synthetic text of random Chinese characters.
    text = "".join(map(chr, random.Random(0).sample(range(0x4E00, 0x9FFF), 300)))
    docs = table(
        spark, [(1, text), (2, f"あ{text[:150]}い{text[151:]}end"), (3, text[:49])]
    )
    deduped_df = remove_repeated_passages(docs).selectExpr(
        "doc_id", "string(kept)", "source_ids"
    )
    assert_same_rows(deduped_df, [(1, text, []), (2, "あend", [1]), (3, text[:49], [])])


def test_keeps_passage_only_in_earliest_document(strained):
    text_gen = TextGenerator(1)
    passage = text_gen.text(50)
    other_text = text_gen.text(70)
    long_text = text_gen.text(100_000)
    cases = [(1, f"{long_text} {passage}", None, []), (2, "again " * 5000, None, [])]
    cases += [
        (3, f"mine {long_text}", "mine ", [1]),
        (4, "again " * 3000 + "end", " end", [2]),
    ]
    cases += [
        (i, f"é{i} {passage} end{i}", f"é{i}  end{i}", [1]) for i in range(10, 60)
    ]
    sources = {(903, passage): [1], (2**63 - 1, other_text): [903]}
    for row in make_edge_case_rows(passage, other_text):
        cases.append((*row, "" if row in sources else None, sources.get(row, [])))
    docs = table(strained, [case[:2] for case in cases])
    docs = with_clashing_columns(docs, "kept", "removed", "source", "source_ids")
    result = remove_repeated_passages(docs, shard_bytes=300_000).collect()
    assert_same_rows(
        [(row.doc_id, bytes(row.kept).decode(), row.source_ids) for row in result],
        [
            (doc_id, (text or "") if expected_text is None else expected_text, ids)
            for doc_id, text, expected_text, ids in cases
        ],
    )
    assert input_columns_preserved(result)


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    result = remove_repeated_passages(table(spark, rows)).select(
        "doc_id", "removed", "source_ids"
    )
    assert_same_rows(result, [(doc_id, [], []) for doc_id, _ in rows])


def test_unchanged_documents_skip_passage_removal_udf(strained):
    text_gen = TextGenerator(2)
    rows = [(doc_id, text_gen.text(60)) for doc_id in range(200)]
    deduped_df = remove_repeated_passages(table(strained, [*rows, (200, rows[0][1])]))
    assert sum_plan_metric(deduped_df, "ArrowEvalPython", "pythonNumRowsReceived") == 1
    assert_same_rows(
        deduped_df.selectExpr("doc_id", "string(kept)"), [*rows, (200, "")]
    )
