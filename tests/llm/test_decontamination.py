import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadlake.llm import decontamination
from quadlake.llm.arrays import flatten
from quadlake.llm.decontamination import drop_contaminated, with_leaks
from quadlake.llm.edits import edit_distance, substring_distance
from quadlake.llm.screen import build_screen_index, find_candidate_regions
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    TextGenerator,
    levenshtein,
    make_edge_case_rows,
    input_columns_preserved,
    table,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"
small_alphabet_bytes = st.text("abc", max_size=80).map(str.encode)


def normalize_text(text):
    return re.sub(rb"[^a-z0-9\x80-\xff]+", b" ", text.lower().encode()).lstrip()


@given(small_alphabet_bytes, small_alphabet_bytes)
def test_bit_parallel_distances_match_reference_levenshtein(left, right):
    assert edit_distance(left, right) == levenshtein(left, right)
    assert substring_distance(left, right) == levenshtein(left, right, anywhere=True)


def test_fuzzy_matching_meets_target_recall_without_false_positives(spark):
    text_gen = TextGenerator()
    items = [text_gen.text(n_words) for n_words in (5, 8, 12, 17, 24, 33, 45)]
    rows = []
    for doc_id in range(280):
        item = items[doc_id % len(items)]
        edited = text_gen.with_typos(item, len(item) // (10 if doc_id < 210 else 4))
        rows.append(
            (doc_id, f"{text_gen.text(1 + doc_id % 9)} {edited} {text_gen.text(3)}")
        )
    result = with_leaks(
        table(spark, rows), table(spark, enumerate(items), ITEM_SCHEMA)
    ).collect()
    expected = set()
    for doc_id, text in rows:
        item = normalize_text(items[doc_id % len(items)]).rstrip()
        if (edits := substring_distance(item, normalize_text(text))) <= len(item) // 10:
            expected.add((doc_id, doc_id % len(items), edits))
    leaks = {(row.doc_id, *leak) for row in result for leak in row.leaks}
    assert leaks <= expected
    assert len(leaks) >= 0.95 * len(expected) > 150


edit_lists = st.lists(
    st.tuples(st.integers(0, 200), st.integers(0, 1), st.binary(max_size=1))
)


@settings(deadline=None)
@given(
    st.binary(min_size=1, max_size=200),
    edit_lists,
    st.floats(0, 0.49),
    st.integers(0, 220),
)
def test_screen_has_no_false_negatives_for_any_edit_positions(
    item, edits, edit_rate, boundary_offset
):
    edited = bytearray(item)
    for pos, n_replaced, replacement in (edits * 100)[: int(edit_rate * len(item))]:
        edited[pos % len(edited) : pos % len(edited) + n_replaced] = replacement
    # Position the edited item so it can span the boundary between two screening chunks.
    texts = flatten(
        pa.array([b"", b"-" * (2**16 - boundary_offset) + edited + b"-", b"other"])
    )
    screen_index = build_screen_index(
        flatten(pa.array([b"another item", item])), edit_rate
    )
    item_start = 2**16 - boundary_offset
    assert any(
        (item_idx, row_idx) == (1, 1)
        and start <= item_start
        and item_start + len(edited) <= end
        for item_idx, row_idx, start, end in find_candidate_regions(
            screen_index, texts
        ).T
    )


EDIT_PLACEMENTS = {
    "even": lambda rng, length, n_edits: range(rng.randrange(10), length, 10)[:n_edits],
    "clustered": lambda rng, length, n_edits: range(
        rng.randrange(length - n_edits), length
    )[:n_edits],
    "random": lambda rng, length, n_edits: rng.sample(range(length), n_edits),
}


def test_single_scan_meets_target_recall_for_each_edit_placement(spark, monkeypatch):
    text_gen = TextGenerator(3)
    rows = []
    scans = []
    original_screened = decontamination._screened
    word_counts = (12, 20, 30, 45, 70, 150, 600)
    items = [
        normalize_text(text_gen.text(n_words)).decode("ascii", "ignore").strip()
        for n_words in word_counts
    ]
    for (name, pick_positions), item, _ in product(
        EDIT_PLACEMENTS.items(), items, range(15)
    ):
        edited = list(item)
        for pos in sorted(
            pick_positions(text_gen.random, len(item), len(item) // 10), reverse=True
        ):
            edited[pos] = text_gen.random.choice(["x", f"x{item[pos]}", ""])
        rows.append(
            (
                len(rows),
                f"{text_gen.text(5)} {''.join(edited)} {text_gen.text(5)}",
                name,
            )
        )
    monkeypatch.setattr(
        decontamination,
        "_screened",
        lambda *args: scans.append(1) or original_screened(*args),
    )
    docs = table(spark, rows, "doc_id long, text string, placement string")
    result = with_leaks(
        docs, table(spark, enumerate(items), ITEM_SCHEMA), block_bytes=500
    ).collect()
    assert len(scans) == 1 and max(map(len, items)) > 3500
    for name in EDIT_PLACEMENTS:
        expected = {
            (doc_id, item_id, edits)
            for (doc_id, text, placement), (item_id, item) in product(
                rows, enumerate(items)
            )
            if placement == name
            if (edits := substring_distance(item.encode(), normalize_text(text)))
            <= len(item) // 10
        }
        leaks = {
            (r.doc_id, *leak) for r in result if r.placement == name for leak in r.leaks
        }
        assert leaks <= expected and len(leaks) >= 0.95 * len(expected) > 80


def test_finds_exact_matches_across_offsets_and_blocks(strained):
    text_gen = TextGenerator(1)
    item = text_gen.text(40)
    long_item = text_gen.text(600)
    clean_text = text_gen.text(30)
    items = [(1, item), (1, item), (2, item.upper()), (3, long_item)]
    items += [(None, "Zyx?"), (4, None), (5, "?!")]
    item_leaks = [(1, 0), (2, 0)]
    cases = [(offset, "w" * offset + item, item_leaks) for offset in range(40)]
    cases += [
        (50, item.replace(" ", ",\n  "), item_leaks),
        (51, f"{text_gen.text(200_000)} {long_item}", [(3, 0)]),
        (52, "and zyx", [(None, 0)]),
        (53, item[:120], []),
        (54, item[120:], []),
    ]
    cases += [
        (*row, item_leaks if row[1] == item else [])
        for row in make_edge_case_rows(item, clean_text)
    ]
    docs = with_clashing_columns(
        table(strained, [case[:2] for case in cases]), "leaks", "item_id"
    )
    benchmark = table(strained, items, ITEM_SCHEMA)
    result = with_leaks(docs, benchmark, block_bytes=1000, scan_bytes=2500).collect()
    assert_same_rows([(row.doc_id, row.text, row.leaks) for row in result], cases)
    assert input_columns_preserved(result)


def test_only_contaminated_rows_are_dropped(spark):
    item = TextGenerator(2).text(30)
    clean_text = TextGenerator(3).text(30)
    docs = with_clashing_columns(
        table(spark, make_edge_case_rows(item, clean_text)), "leaks"
    )
    clean_df = drop_contaminated(docs, table(spark, [(1, item)], ITEM_SCHEMA))
    assert clean_df.columns == docs.columns and not re.search(
        "SortMergeJoin|Aggregate", get_physical_plan(clean_df)
    )
    assert_same_rows(clean_df, [row for row in docs.collect() if row.text != item])


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "an item of some words")]), ([(1, "text")], [])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, rows, items):
    result = with_leaks(table(spark, rows), table(spark, items, ITEM_SCHEMA))
    assert_same_rows(result, [(*row, []) for row in rows])
