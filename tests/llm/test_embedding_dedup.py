import math
from itertools import combinations

import numpy as np
import pytest

from quadlake.llm.embedding_dedup import (
    MAX_AXES,
    principal_axes,
    find_similar_pairs,
    with_components,
)
from tests.helpers import assert_same_rows
from tests.llm.texts import (
    connected_components,
    input_columns_preserved,
    table,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def cosine(left, right):
    left, right = (np.array(vector) / math.hypot(*vector) for vector in (left, right))
    return left @ right


def dedup_by_brute_force(rows, threshold):
    def is_valid(vector, label):
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        return label is not None and is_finite and any(vector)

    valid_rows = [(i, *row[1:]) for i, row in enumerate(rows) if is_valid(*row[1:])]
    edges = [
        (a, b)
        for (a, left, left_label), (b, right, right_label) in combinations(
            valid_rows, 2
        )
        if left_label == right_label
        and len(left) == len(right)
        and cosine(left, right) >= threshold
    ]
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(rows))
    for (vec_id, *_), degree, component in zip(
        rows, degrees, connected_components(len(rows), edges)
    ):
        min_id = min(
            (rows[m][0] for m in component if rows[m][0] is not None), default=None
        )
        yield vec_id, degree, min_id, vec_id == min_id


def test_degrees_and_components_match_brute_force(strained):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 16)) * np.geomspace(3, 0.3, 16)
    points = centroids[rng.zipf(1.5, 240) % 12] + 0.3 * rng.normal(size=(240, 16))
    rows = [(i, point.tolist(), int(i % 5 == 0)) for i, point in enumerate(points)]
    base_vector = rows[1][1]
    rows += [
        rows[1],
        (1, base_vector, 1),
        (None, base_vector, 0),
        (300, base_vector, None),
        (301, base_vector, None),
    ]
    rows += [
        (302, [x * 1e200 for x in base_vector], 0),
        (303, [1.0], 0),
        (304, [2.0], 0),
    ]
    rows += [(None, [1.0], 7)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [(400 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    vectors = with_clashing_columns(
        table(strained, rows, VECTOR_SCHEMA), "kept", "vector", "n_links"
    )
    result = with_components(vectors, tile_rows=40).collect()
    actual = [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result]
    assert_same_rows(actual, dedup_by_brute_force(rows, 0.93))
    assert input_columns_preserved(result) and sum(row.n_links for row in result) > 1000


@pytest.mark.parametrize("threshold, count", [(0.6, 1), (np.nextafter(0.6, 1), 0)])
def test_cosine_threshold_is_inclusive(threshold, count):
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(2, 2)))[0]
    vectors = np.array([[1.0, 0.0], [3.0, 4.0]])
    ((left, _),) = find_similar_pairs(
        vectors, axes, np.array([0]), np.array([1]), threshold
    )
    assert len(left) == count


def test_first_principal_axis_is_dominant_direction(spark):
    vectors = [[0.0, 5.0, 0.1], [0.1, -4.0, 0.0], [0.0, 1.0, 0.0], [1.0]]
    axes = principal_axes(table(spark, zip(vectors), "vector array<double>"))
    assert np.abs(axes[3][:, 0]) == pytest.approx([0, 1, 0], abs=0.02)
    assert axes.keys() == {1, 3}


def test_projection_preserves_similar_pairs_for_high_and_mixed_dimensions(spark):
    rng, rows = np.random.default_rng(0), []
    for dim, count in [(3072, 30), *((dim, 3) for dim in range(290, 310))]:
        points = rng.normal(size=(count, 2)) @ rng.normal(size=(2, dim))
        points += 0.2 * rng.normal(size=points.shape)
        rows += [
            (vec_id, point, 0)
            for vec_id, point in enumerate(points.tolist(), len(rows))
        ]
    vectors = table(spark, rows, VECTOR_SCHEMA)
    axes = principal_axes(vectors.selectExpr("embedding AS vector"))[3072]
    high_dim_vectors = np.array([vector for _, vector, _ in rows[:30]])
    assert axes.shape == (3072, MAX_AXES)
    assert np.linalg.norm(high_dim_vectors @ axes[:, :2]) > 0.95 * np.linalg.norm(
        high_dim_vectors
    )
    result = (
        with_components(vectors)
        .select("vec_id", "n_links", "component_id", "kept")
        .collect()
    )
    assert_same_rows(result, dedup_by_brute_force(rows, 0.93))
    assert sum(row.n_links for row in result) > 30


def test_empty_input_returns_no_rows(spark):
    assert with_components(table(spark, [], VECTOR_SCHEMA)).collect() == []
