import json
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from quadlake.plans import estimates
from tests.helpers import assert_same_rows, write_inputs
from tests.model.laws import roc_auc

CUTOFF = datetime(2025, 11, 1)


@pytest.fixture(scope="module")
def history():
    """Generate a year of person history with widely varying change rates and three JSON shapes."""
    rng = random.Random(0)
    shapes = ['{"a":1}', '{"b":1,"c":[1]}', '{"d":{"e":1,"f":1}}']
    versions = [
        {
            "person_id": f"P{person_no}",
            "person_data": shapes[person_no % 3],
            "inserted_at": datetime(2025, 1, 1) + timedelta(days=365 * rng.random()),
        }
        for person_no in range(900)
        for _ in range(rng.choice([1, 2, 4, 20]))
    ]
    return [
        version | {"version_id": version_id}
        for version_id, version in enumerate(versions)
    ]


def test_scores_predict_held_out_changes_without_data_leakage(spark, history, tmp_path):
    scored = estimates.change_likelihood_model(
        spark, write_inputs(tmp_path / "all", person_history=history)
    ).collect()
    scores = [row.score for row in scored]
    labels = [row.changed for row in scored]
    assert roc_auc(scores, labels) > 0.7
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.1)

    train_history = [
        version for version in reversed(history) if version["inserted_at"] < CUTOFF
    ]
    rescored_df = estimates.change_likelihood_model(
        spark, write_inputs(tmp_path / "known", person_history=train_history)
    )
    assert_same_rows(
        rescored_df.select("person_id", "score"),
        [(row[0], row.score) for row in scored],
    )


def test_clustering_recovers_common_document_shapes(spark, history, tmp_path):
    input_dir = write_inputs(tmp_path, person_history=history)
    assignments_df = estimates.document_shape_clusters(spark, input_dir)
    cluster_sizes_df = (
        assignments_df.groupBy("cluster_no", "distance").count().drop("cluster_no")
    )
    assert_same_rows(cluster_sizes_df, [(0.0, 300)] * 3)


@pytest.mark.parametrize(
    "documents", [["{}"], ['{"a":1,"b":1}'] * 7, ["{}", '{"a":1,"b":1}'] * 7]
)
def test_clustering_handles_fewer_shapes_than_clusters(spark, documents, tmp_path):
    versions = [
        {
            "version_id": n,
            "person_id": f"P{n}",
            "person_data": document,
            "inserted_at": CUTOFF,
        }
        for n, document in enumerate(documents)
    ]
    input_dir = write_inputs(tmp_path, person_history=versions)
    assignments = estimates.document_shape_clusters(spark, input_dir).collect()
    assert [row.distance for row in assignments] == [0] * len(documents)


def test_clustering_handles_document_with_many_paths(spark, history, tmp_path):
    wide_json = json.dumps({"scores": dict.fromkeys(range(200_000), 1)})
    outlier = {
        "version_id": -1,
        "person_id": "Odd",
        "person_data": wide_json,
        "inserted_at": CUTOFF,
    }
    input_dir = write_inputs(tmp_path, person_history=[*history[:100], outlier])
    assignments = estimates.document_shape_clusters(spark, input_dir).collect()
    assert {row.path_count for row in assignments} == {1, 2, 200_000}
    assert len({row.cluster_no for row in assignments}) == 4
