import math
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadlake.llm.hard_negatives import MiningConfig, mine_hard_negatives
from quadlake.llm.strassen import inner_products
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.texts import table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def triplets_by_brute_force(rows, every, config=MiningConfig()):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label, *(vector or ())):
            if all(abs(config.scale * x) < 2**63 for x in vector):
                row = label, [math.floor(config.scale * x) for x in vector]
                valid_by_id[vec_id] = min(row, valid_by_id.get(vec_id, row))
    for anchor, (label, anchor_vector) in valid_by_id.items():
        if anchor % every:
            continue
        scores = {
            other_id: sum(map(mul, anchor_vector, valid_by_id[other_id][1]))
            for other_id in valid_by_id.keys() - {anchor}
        }
        ranked = sorted(
            (-s, other_id) for other_id, s in scores.items() if -(2**63) <= s < 2**63
        )
        positives = [
            other_id for _, other_id in ranked if valid_by_id[other_id][0] == label
        ]
        negatives = [
            other_id for _, other_id in ranked if valid_by_id[other_id][0] != label
        ]
        for positive in positives[: config.positives]:
            low, high = (
                p * scores[positive] for p in (config.low_percent, config.high_percent)
            )
            hard_negatives = [
                other_id
                for other_id in negatives
                if low <= 100 * scores[other_id] <= high
            ]
            for rank, negative in enumerate(hard_negatives[: config.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def make_random_rows(count, width, labels, seed=0):
    """Generate skewed rows: about a third are forced to label 0 and about 10% share a vector."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.3, (count, width)).astype(np.float32)
    vectors[rng.random(count) < 0.1] = vectors[0]
    sampled_labels = rng.integers(labels, size=count) * (rng.random(count) > 1 / 3)
    return list(zip(range(-10, count), vectors.tolist(), sampled_labels.tolist()))


def run_mining(spark, rows, every, **options):
    vectors = with_clashing_columns(
        table(spark, rows, VECTOR_SCHEMA), "tile", "vector", "rank", "scaled"
    )
    return mine_hard_negatives(vectors, F.col("vec_id") % every == 0, **options)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 20), min_size=4, max_size=4),
    st.integers(2, 8),
    st.integers(0, 63),
)
def test_strassen_matches_matmul_including_integer_overflow(dims, leaf_size, bits):
    n_rows, left_width, n_cols, right_width = dims
    rng = np.random.default_rng(dims)
    shared_width = min(left_width, right_width)
    left = rng.integers(-(2**bits), 2**bits, (n_rows, left_width))
    right = rng.integers(-(2**bits), 2**bits, (n_cols, right_width))
    expected = left[:, :shared_width] @ right[:, :shared_width].T
    assert np.array_equal(inner_products(left, right, leaf_size), expected)


@pytest.mark.parametrize("block_values", [2000, 1 << 19])
def test_triplets_match_brute_force_across_block_sizes(spark, block_values):
    rows = make_random_rows(1300, width=37, labels=6)
    expected = list(triplets_by_brute_force(rows, every=13))
    triplets = run_mining(spark, rows, every=13, block_values=block_values)
    assert_same_rows(triplets, expected)
    assert len(expected) > 1000 and "WindowGroupLimit" in get_physical_plan(triplets)
    assert "Cartesian" not in get_physical_plan(
        triplets
    ) and "NestedLoop" not in get_physical_plan(triplets)


def test_ties_are_broken_by_lowest_id_and_score_bounds_are_inclusive(spark):
    rows = make_random_rows(700, width=3, labels=3)
    config = MiningConfig(4, 3, 7, 50, 75)
    assert_same_rows(
        run_mining(spark, rows, 1, mining=config),
        triplets_by_brute_force(rows, 1, config),
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    rows = make_random_rows(30, width=4, labels=2)
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf, 1.0], [2.0**60]]
    edge_case_vectors = [
        [],
        [0.0],
        [1.0],
        [0.5] * 3000,
        [2.0**30] * 4,
        [2.0**31] * 4,
        [-1.0] * 4,
    ]
    rows += [
        (100 + i, vector, i % 2)
        for i, vector in enumerate(2 * invalid_vectors + 2 * edge_case_vectors)
    ]
    rows += [rows[0], (rows[1][0], [1.0] * 4, 1), (None, [1.0], 0), (200, [1.0], None)]
    assert_same_rows(
        run_mining(spark, rows, every=1), triplets_by_brute_force(rows, every=1)
    )


def test_returns_no_triplets_without_rows_or_anchors(spark):
    assert run_mining(spark, [], every=1).isEmpty()
    assert run_mining(spark, [(1, [1.0], 0), (3, [1.0], 0)], every=2).isEmpty()
    with pytest.raises(ValueError, match="window"):
        MiningConfig(low_percent=90, high_percent=80)
