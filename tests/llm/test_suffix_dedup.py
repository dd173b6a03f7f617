import os
import tracemalloc
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadlake.llm import suffix_dedup
from quadlake.llm.external import ExternalPriorityQueue, SpillConfig
from quadlake.llm.induced_sort import suffix_array
from quadlake.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import assert_same_rows
from tests.llm.texts import (
    TextGenerator,
    make_edge_case_rows,
    input_columns_preserved,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def spill(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


def dedup_by_brute_force(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for i in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[i : i + width], doc_id)
    for doc_id, data in texts:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1 if doc_id is not None else 0):
            if first_doc_ids[data[i : i + width]] < doc_id:
                duplicate_mask[i : i + width] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, retained_bytes, [(run[0], run[-1] + 1) for run in runs]


def assert_matches_brute_force(result, rows, width):
    actual = [(row.doc_id, bytes(row.kept), row.removed) for row in result]
    assert_same_rows(actual, dedup_by_brute_force(rows, width))


def test_priority_queue_is_stable_across_spills(spill):
    queue = ExternalPriorityQueue(SpillConfig(spill, memory_bytes=200, block=7))
    rng = np.random.default_rng(0)
    priorities = rng.integers(5, size=300)
    for batch in np.split(np.arange(300), 10):
        queue.push(priorities[batch], batch[None])
    popped = []
    while queue:
        popped += queue.pop()[1][0].tolist()
    assert popped == np.argsort(priorities, kind="stable").tolist()
    assert not os.listdir(spill)


@settings(max_examples=120, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaab", b"a" * 9]), max_size=40
    ),
    st.integers(1, 3),
    st.sampled_from([(64, 2), (256, 16), (1 << 20, 1000)]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(spill, parts, repeats, limits):
    data = b"".join(parts) * repeats
    suffix_offsets, lcp = suffix_array(
        np.frombuffer(data, np.uint8), SpillConfig(spill, *limits)
    )
    suffixes = sorted(data[i:] for i in range(len(data)))
    assert [data[i:] for i in suffix_offsets] == suffixes
    adjacent_pairs = zip([b"", *suffixes], [*suffixes, b""])
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


def test_sort_peak_memory_is_below_suffix_array_size(spill):
    data = (TextGenerator().text(30_000) * 2).encode()
    tracemalloc.start()
    suffix_offsets, _ = suffix_array(
        np.frombuffer(data, np.uint8), SpillConfig(spill, 128 << 10, 2048)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < suffix_offsets.nbytes
    prefixes = [data[i : i + 40] for i in suffix_offsets.tolist()]
    assert prefixes == sorted(prefixes) and len(set(suffix_offsets.tolist())) == len(
        data
    )


def test_handles_exact_and_near_duplicates_long_texts_and_edge_cases(
    strained, spill, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "CROWDED_HOLDERS", 8)
    generator = TextGenerator()
    base = generator.text(90)
    footer = generator.text(12)
    long_text = generator.text(20_000)
    texts = [
        long_text,
        "x" * 49,
        "x" * 50,
        "x" * 49,
        "x" * 5000,
        base + base,
        long_text[5000:90_000],
    ]
    texts += [generator.with_changed_words(base, 2) for _ in range(30)]
    texts += [f"{generator.text(20)} {footer}" for _ in range(30)]
    texts += [long_text[:30], long_text[30:60], "é" * 30, "è" + "é" * 30]
    rows = [*enumerate(texts), *make_edge_case_rows(base, generator.text(40))]
    docs_df = with_clashing_columns(
        table(strained, rows), "kept", "removed", "home", "digest"
    )
    spill_config = SpillConfig(spill, memory_bytes=1 << 17, block=4096)
    result = remove_repeated_bytes(
        docs_df, shard_bytes=50_000, space=spill_config
    ).collect()
    assert_matches_brute_force(result, rows, 50)
    assert input_columns_preserved(result)


@pytest.mark.parametrize("width", [1, 9])
def test_removes_overlapping_repeats_in_binary_alphabet(spark, width):
    rng = TextGenerator(width).random
    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    rows = [(rng.randrange(40), text) for text in texts]
    result = remove_repeated_bytes(
        table(spark, rows), width, shard_bytes=1000
    ).collect()
    assert_matches_brute_force(result, rows, width)


@pytest.mark.parametrize("rows", [[], [(1, "nothing repeats")]])
def test_handles_tables_without_duplicates(spark, rows):
    assert_matches_brute_force(
        remove_repeated_bytes(table(spark, rows)).collect(), rows, 50
    )
