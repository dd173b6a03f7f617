"""Invariants for queries with no single expected result: batching, approximations and ML models.

Each check takes the brute-force reference model and the rows returned by the query of the same name.
"""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.model.base import parse_response_body, group_rows, sort_rows
from tests.model.people import OBJECTS, build_term_entry
from tests.model.values import dump, envelope_rows, identity, leaves, without


def batch_weights(rows, batch_column="batch_no"):
    """Return each batch's member weights in slot order; assert that slots are consecutive from 1."""
    batches = group_rows(sort_rows(rows, batch_column, "slot"), batch_column)
    for members in batches.values():
        assert [row.slot for row in members] == list(range(1, len(members) + 1))
    if batch_column == "batch_no":
        assert list(batches) == [(batch_no,) for batch_no in range(1, len(batches) + 1)]
    return [[row.weight for row in members] for members in batches.values()]


def assert_capped(batches, cap):
    assert all(sum(batch) <= cap or len(batch) == 1 for batch in batches)
    underfilled_count = sum(
        sum(batch) + next_batch[0] <= cap for batch, next_batch in pairwise(batches)
    )
    assert underfilled_count <= len(batches) // 20


def assert_filled(batches, threshold):
    assert all(sum(batch[:-1]) < threshold for batch in batches)
    assert sum(sum(batch) < threshold for batch in batches) <= 1 + len(batches) // 20


def _get_term_route_rows(model):
    return sorted(
        (*row[:2], row[4]) for row in model.route_by_lookup() if row[5] == "terms"
    )


def batch_weight_cap(model, rows):
    assert sorted(row[:3] for row in rows) == _get_term_route_rows(model)
    for run in group_rows(rows, "run_date").values():
        assert_capped(batch_weights(run), 600)


def batch_weight_threshold(model, rows):
    assert sorted(row[:3] for row in rows) == _get_term_route_rows(model)
    for run in group_rows(rows, "run_date").values():
        assert_filled(batch_weights(run), 600)


def build_term_payloads(model, rows):
    weights = {
        (day, person_id): weight
        for day, person_id, weight in _get_term_route_rows(model)
    }
    assert sorted(
        (row.run_date, person_id) for row in rows for person_id in row.person_ids
    ) == list(weights)
    for (day,), run in group_rows(sort_rows(rows, "batch_no"), "run_date").items():
        assert [row.batch_no for row in run] == list(range(1, len(run) + 1))
        assert_filled(
            [[weights[day, person_id] for person_id in row.person_ids] for row in run],
            600,
        )
        for row in run:
            size = Decimal(
                1 + sum(weights[day, person_id] for person_id in row.person_ids)
            )
            payload = {"objects": OBJECTS}
            payload["options"] = {"response_format": "ndjson", "batch_size": size}
            for role, name in (("student", "uid_car_term"), ("faculty", "emplid_term")):
                entries = [
                    build_term_entry(term, person_id, role)
                    for person_id in row.person_ids
                    for term in model.term_rows(day, person_id, role)
                ]
                if entries:
                    payload[role] = {name: entries}
            assert row.payload == dump(payload)


def build_legacy_payloads(model, rows):
    def build_entries(day, person_id):
        response = model.lookups().get((day, person_id, "student"))
        terms = envelope_rows(response.content) if response else []
        fields = [
            without(term, "attr:rownumber") if isinstance(term, dict) else {}
            for term in terms
        ]
        renamed = [
            {"UID" if k == "CAMPUS_ID" else k: v for k, v in entry.items()}
            for entry in fields
        ]
        return renamed or [{"UID": person_id}]

    requested = sorted(
        (row.run_date, person_id) for row in rows for person_id in row.person_ids
    )
    assert requested == sorted(model.legacy_population())
    for (day,), run in group_rows(sort_rows(rows, "batch_no"), "run_date").items():
        assert [row.batch_no for row in run] == list(range(1, len(run) + 1))
        assert_filled(
            [
                [len(build_entries(day, person_id)) for person_id in row.person_ids]
                for row in run
            ],
            1000,
        )
        for row in run:
            entries = [
                entry
                for person_id in row.person_ids
                for entry in build_entries(day, person_id)
            ]
            options = {
                "response_format": "ndjson",
                "batch_size": Decimal(len(entries) + 1),
            }
            student = {"uid_car_term": entries}
            assert row.payload == dump(
                {"objects": OBJECTS, "options": options, "student": student}
            )


def stream_request_batches(model, rows):
    expected = [(*r[:2], r[4], r[2] + r[3] or 1) for r in model.stream_lookup_bundles()]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    for (_, route), members in group_rows(rows, "run_date", "route").items():
        assert_filled(
            batch_weights(members, "batch_key"), 600 if route == "terms" else 100
        )


def fingerprint_documents(model, rows):
    versions = sort_rows(model.all_versions("person"), "version_id")
    first_version_ids = {}
    expected = [
        (
            row.version_id,
            row.person_id,
            first_version_ids.setdefault(identity(row.document), row.version_id),
        )
        for row in versions
    ]
    assert (
        sorted((row.version_id, row.person_id, row.same_as) for row in rows) == expected
    )
    assert len({row.fingerprint for row in rows}) == len(first_version_ids)
    assert len({(row.fingerprint, row.same_as) for row in rows}) == len(
        first_version_ids
    )
    assert all(0 < len(row.fingerprint) <= 64 for row in rows)


def _approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def approx_source_overlap(model, rows):
    ids_by_source = defaultdict(set)
    for _, source, person_id, _ in model.read_source_ids():
        ids_by_source[source].add(person_id)
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(ids_by_source), 2)
    )
    for row in rows:
        a = ids_by_source[row.source_a]
        b = ids_by_source[row.source_b]
        assert row[2:5] == (
            _approx_count(len(a)),
            _approx_count(len(b)),
            _approx_count(len(a | b)),
        )
        assert (
            0
            <= row.ids_shared
            == pytest.approx(len(a & b), abs=max(4, len(a | b) / 10))
        )


def approx_path_cardinality(model, rows):
    values = defaultdict(list)
    for version in model.all_versions("person"):
        for path, leaf in leaves(version.document):
            values[path].append(identity(leaf))
    expected = [
        (path, len(values[path]), _approx_count(len(set(values[path]))))
        for path in sorted(values)
    ]
    assert sorted(map(tuple, rows)) == expected


def approx_document_sizes(model, rows):
    sizes = defaultdict(list)
    for entity in ("person", "course"):
        for row in model.all_versions(entity):
            size = len(getattr(row, f"{entity}_data").encode())
            sizes[entity, row.time.date().replace(day=1)].append(size)
    assert sorted(row[:5] for row in rows) == sorted(
        (*key, len(group), sum(group), max(group)) for key, group in sizes.items()
    )
    for row in rows:
        group = np.array(sizes[row[:2]])
        for quantile, size in zip((0.5, 0.9, 0.99), row[5:]):
            assert size in group
            assert (group <= size).mean() >= quantile - 0.005
            assert (group < size).mean() <= quantile + 0.005


def roc_auc(scores, labels):
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def change_likelihood_model(model, rows):
    cutoff = datetime(2025, 11, 1)
    times = {
        key[0]: [row.time for row in versions]
        for key, versions in model.versions("person").items()
    }
    expected = [
        (
            person_id,
            sum(t < cutoff for t in ts),
            any(cutoff <= t < cutoff + timedelta(60) for t in ts),
        )
        for person_id, ts in times.items()
        if ts[0] < cutoff
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row.score <= 1 for row in rows)
    labels = [row.changed for row in rows]
    if min(labels.count(True), labels.count(False)) >= 100:
        baseline_auc = roc_auc([row.versions_before for row in rows], labels)
        assert roc_auc([row.score for row in rows], labels) >= baseline_auc - 0.05
        assert np.mean([row.score for row in rows]) == pytest.approx(
            np.mean(labels), abs=0.15
        )


def lookup_time_model(model, rows):
    examples = defaultdict(list)
    for row in model.table("lookup_responses"):
        if (
            content := parse_response_body(row)
        ) is not None and row.elapsed_ms is not None:
            examples[row.lookup_role].append(
                (len(envelope_rows(content)), row.elapsed_ms)
            )
    assert sorted(row[:2] for row in rows) == sorted(
        (k, len(v)) for k, v in examples.items()
    )
    for row in rows:
        x, y = np.array(examples[row.lookup_role], dtype=float).T
        slope, intercept = np.polyfit(x, y, 1) if np.ptp(x) else (0, y.mean())
        rmse = np.sqrt(np.mean((y - intercept - slope * x) ** 2))
        assert row[2:] == pytest.approx((intercept, slope, rmse), rel=1e-9, abs=1e-6)


def _squared_centroid_distances(shapes, assignments):
    sizes = Counter(assignments.values())
    path_counts = defaultdict(Counter)
    for person_id, paths in shapes.items():
        path_counts[assignments[person_id]].update(paths)
    return {
        key: sum(
            ((path in shapes[key]) - n / sizes[cluster]) ** 2
            for path, n in path_counts[cluster].items()
        )
        for key, cluster in assignments.items()
    }


def document_shape_clusters(model, rows):
    shapes = model.shapes()
    assert sorted(row[:2] for row in rows) == sorted(
        (k, len(v)) for k, v in shapes.items()
    )
    assignments = {row.person_id: row.cluster_no for row in rows}
    assert set(assignments.values()) <= set(range(8))
    shape_clusters = {
        (frozenset(paths), assignments[person_id])
        for person_id, paths in shapes.items()
    }
    assert len(shape_clusters) == len(dict(shape_clusters))
    distances = _squared_centroid_distances(shapes, assignments)
    assert {row.person_id: row.distance for row in rows} == pytest.approx(
        distances, abs=1e-9
    )
    sections = {"studentInfo", "employeeInfo"}
    role_assignments = {
        person_id: frozenset(
            sections & {path.split("/")[1] for path in paths if path.count("/") > 1}
        )
        for person_id, paths in shapes.items()
    }
    assert (
        sum(distances.values())
        <= sum(_squared_centroid_distances(shapes, role_assignments).values()) + 1e-6
    )
