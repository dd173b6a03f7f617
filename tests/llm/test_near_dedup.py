import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quadlake.llm import bagminhash, near_dedup
from quadlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    with_duplicate_clusters,
)
from tests.helpers import assert_same_rows
from tests.llm.texts import (
    TextGenerator,
    connected_components,
    make_edge_case_rows,
    input_columns_preserved,
    table,
    with_clashing_columns,
)


def count_shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def dedup_by_brute_force(rows):
    bags = [count_shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [(a, b) for a, b in pairs if jaccard_similarity(bags[a], bags[b]) >= 0.8]
    components = connected_components(len(rows), edges)
    for row, component in zip(rows, components):
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield *row, min(ids, default=None), len(component)


@pytest.mark.parametrize(
    "left, right",
    [
        ([1, 1, 1], [1, 1, 2]),
        ([3, 5, 100], [7, 5, 60]),
        ([1, 1, 10**6], [9, 1, 900_000]),
    ],
)
def test_signature_collision_rate_approximates_weighted_jaccard(left, right):
    trials = 200
    elements = (
        np.random.default_rng(0)
        .integers(2**64, size=(trials, 3), dtype=np.uint64)
        .ravel()
    )
    offsets = 3 * np.arange(trials + 1)
    left_signatures, right_signatures = (
        bagminhash.compute_signatures(
            bagminhash.Bags(elements, np.tile(weights, trials), offsets), 100
        )
        for weights in (left, right)
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (left_signatures == right_signatures).mean() == pytest.approx(
        expected, abs=0.012
    )


def test_exact_similarities_count_repeated_shingles():
    phrase = TextGenerator().text(10)
    texts = [" ".join([phrase] * n_repeats) for n_repeats in (1, 4, 5, 9)] + [
        "",
        "one two",
    ]
    bags = bagminhash.shingle_bags(pa.array(texts), 5)
    expected = np.array(
        [
            [jaccard_similarity(count_shingles(a), count_shingles(b)) for b in texts]
            for a in texts
        ]
    )
    off_diagonal = ~np.eye(len(texts), dtype=bool)
    assert (
        bagminhash.similarity_matrix(bags)[off_diagonal].tolist()
        == expected[off_diagonal].tolist()
    )
    reversed_bags = bagminhash.shingle_bags(pa.array(texts[::-1]), 5)
    assert (
        bagminhash.paired_similarities(bags, reversed_bags) == expected[::-1].diagonal()
    ).all()


def test_clusters_match_brute_force_with_skewed_buckets(strained):
    text_gen = TextGenerator()
    base_text = text_gen.text(100)
    licence = text_gen.text(60)
    long_text = text_gen.text(20_000)
    texts = [
        text_gen.with_changed_words(base_text, text_gen.random.randint(1, 3))
        for _ in range(40)
    ]
    texts += [text_gen.with_changed_words(text, 1) for text in texts[:15]]
    texts += [
        f"{licence} {text_gen.text(text_gen.random.randint(3, 30))}" for _ in range(40)
    ]
    revision = text_gen.text(80)
    texts += [revision := text_gen.with_changed_words(revision, 1) for _ in range(15)]
    texts += ["One, two!", "one two", "one two three", "?!"]
    text_gen.random.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(texts[0], text_gen.text(30))]
    long_rows = [(800, long_text), (801, text_gen.with_changed_words(long_text, 100))]
    docs = with_clashing_columns(
        table(strained, rows + long_rows), "kept", "class_id", "group"
    )
    result = with_duplicate_clusters(docs, SimilarityConfig(tile_nodes=8)).collect()
    expected = [*dedup_by_brute_force(rows), *((*row, 800, 2) for row in long_rows)]
    assert_same_rows(
        [(r.doc_id, r.text, r.class_id, r.class_size) for r in result], expected
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in result)
    assert input_columns_preserved(result)


def test_variants_of_one_document_are_clustered_without_all_pairs_comparison(
    spark, monkeypatch
):
    text_gen = TextGenerator(3)
    original_tile_links = near_dedup._tile_links
    member_counts = []
    base_text = text_gen.text(100)
    texts = [text_gen.with_changed_words(base_text, 2) for _ in range(1000)] + [
        base_text
    ]

    def spy_tile_links(members, *args):
        member_counts.append(members.count())
        return original_tile_links(members, *args)

    monkeypatch.setattr(near_dedup, "_tile_links", spy_tile_links)
    clusters = with_duplicate_clusters(table(spark, enumerate(texts))).select(
        "class_id", "class_size"
    )
    assert_same_rows(clusters, [(0, 1001)] * 1001)
    assert member_counts == [0]


def test_keeps_one_row_per_cluster(spark):
    text = TextGenerator(1).text(60)
    other_text = TextGenerator(2).text(60)
    rows = [
        *make_edge_case_rows(text, other_text),
        (903, text + " more"),
        (None, "all on its own"),
    ]
    docs = with_clashing_columns(table(spark, rows), "kept", "_kept")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id"), zip([900, 903, 903, -(2**63), None]))


def test_empty_input_returns_no_rows(spark):
    assert with_duplicate_clusters(table(spark, [])).collect() == []


def test_cjk_text_is_tokenized_by_character(spark):
    # Synthetic text of consecutive Chinese characters.
    text = "".join(map(chr, range(0x4E00, 0x4F00)))
    docs = table(
        spark, [(1, text), (2, f"{text[:100]}あ{text[101:]}"), (3, text[::-1])]
    )
    assert_same_rows(
        with_duplicate_clusters(docs).select("doc_id", "class_id"),
        [(1, 1), (2, 1), (3, 3)],
    )
