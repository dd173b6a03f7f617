"""Tests for scrubbing, replaying and publishing a data lake. All documents are synthetic."""

import json
from contextlib import closing
from datetime import date, datetime

import pytest

from quadlake.actions import create_small_df
from quadlake.entities import PERSON
from quadlake.jobs.export import DatabaseExporter
from quadlake.jobs.ingest import ingest_arrays
from quadlake.jobs.layers import Layers, get_policy_store
from quadlake.jobs.person import LegacyPersonJob
from quadlake.jobs.serving import read_records
from quadlake.operators.policies import Policies
from quadlake.plans.upkeep import load_with_policy_changes
from quadlake.sources.database import sqlite_connection_factory
from quadlake.sources.remote import Retry
from quadlake.sources.tables import SCHEMAS, Inputs
from quadlake.storage.store import Store
from tests.campus_services import FAKE_SSN, SOURCES
from tests.helpers import assert_same_rows, dump_parquet_contents, write_inputs

TODAY = date(2026, 1, 12)


def at(hour):
    # 02:00 on this date does not exist in the session time zone (DST gap).
    return datetime(2025, 3, 9, hour, 0, 0, 1)


def version(hour, person_id, **fields):
    document = json.dumps({"personid": person_id, **fields})
    return dict(
        version_id=hour, person_id=person_id, person_data=document, inserted_at=at(hour)
    )


def start(layers, *versions):
    rows = [row.values() for row in versions]
    layers.start_from(
        create_small_df(layers.store.spark, rows, SCHEMAS["person_history"])
    )


@pytest.fixture
def layers(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/person")
    return Layers(store, PERSON, lambda: Policies({"mail": ["/email"]}))


def test_scrub_publishes_once_and_falls_back_to_latest_retained_version(layers):
    sensitive_version = version(2, "P", email="a", personBasic={"ssn": FAKE_SSN})
    start(layers, version(1, "P", email="a", personBasic=None), sensitive_version)
    store = layers.store
    store_version = layers.store.number
    schemas = {name: store.read(name).dtypes for name in store.tables}
    superseded = layers.scrub(drop_repeats=True)
    assert store.number == store_version + 1
    assert {name: store.read(name).dtypes for name in store.tables} == schemas
    assert len(superseded) == 3 and all(
        FAKE_SSN in dump_parquet_contents(path) for path in superseded
    )
    rows = layers.all_rows().collect()
    assert [(row.version_no, row.stored_at) for row in rows] == [(1, at(1))] * 4
    assert FAKE_SSN not in str(rows)
    layers.scrub(drop_repeats=True)
    assert_same_rows(layers.all_rows(), rows)


def test_policy_applies_only_to_documents_changed_at_or_after_registration(
    spark, tmp_path
):
    history = [
        version(1, "Same", a=1),
        version(3, "Same", a=1.0),
        version(2, "Tied", a=2),
    ]
    policy = {"entity": "person", "service": "desk", "registered_at": at(2)}
    policy_log = [
        policy | {"registration_id": 1, "paths": ["/a"]},
        policy | {"registration_id": 2},
    ]
    inputs = write_inputs(
        tmp_path / "in", person_history=history, service_policies=policy_log
    )
    views = load_with_policy_changes(spark, inputs, lake := f"{tmp_path}/lake")
    desk_views = views.filter("service = 'desk'")
    assert_same_rows(desk_views, [("person", "desk", "Tied", '{"a":2}', at(2))])
    registrations = get_policy_store(spark, lake).read("registrations")
    assert_same_rows(registrations.select("reject_reason"), [(None,), ("no_list",)])
    with pytest.raises(ValueError, match="already holds"):
        load_with_policy_changes(spark, inputs, lake)


def test_export_updates_both_tables_atomically_per_key(layers, tmp_path):
    def execute(statement):
        with closing(connect()) as connection, connection:
            connection.execute(statement)

    def read_exported(person_id):
        return (
            exporter.read()
            .filter(f"person_id = '{person_id}'")
            .select("service", "modified_at")
        )

    connect = sqlite_connection_factory(f"{tmp_path}/campus.sqlite")
    start(
        layers,
        *(version(1, name, email="a") for name in ("Kept", "Changed", "Refused")),
    )
    exporter = DatabaseExporter(
        layers.store, PERSON, connect, batch_size=1, writers=2, retry=Retry(2)
    )
    assert exporter.publish() == (3, 0, 0)

    changes = [version(2, name, phone="1") for name in ("Changed", "Refused")]
    start(layers, version(1, "Kept", email="a"), *changes)
    abort_clause = (
        "WHEN new.person_id = 'Refused' BEGIN SELECT RAISE(ABORT, 'refused'); END"
    )
    execute(f"CREATE TRIGGER refuse BEFORE INSERT ON person_curated {abort_clause}")
    assert exporter.publish() == (2, 1, 1)
    assert_same_rows(read_exported("Changed"), [("", at(2)), ("full", at(2))])
    assert_same_rows(
        read_exported("Refused"), [("", at(1)), ("full", at(1)), ("mail", at(1))]
    )

    execute("DROP TRIGGER refuse")
    assert [exporter.publish(), exporter.publish()] == [(1, 0, 0), (0, 0, 0)]
    assert_same_rows(read_exported("Refused"), read_exported("Changed"))
    assert_same_rows(exporter.read_service("mail"), [("Kept", '{"email":"a"}', at(1))])


def test_export_to_empty_database_skips_diff(layers, tmp_path, monkeypatch):
    start(layers, version(1, "A", email="a"), version(2, "B", phone="1"))
    exporter = DatabaseExporter(
        layers.store, PERSON, sqlite_connection_factory(f"{tmp_path}/campus.sqlite")
    )
    monkeypatch.delattr("quadlake.jobs.export._differences")
    assert exporter.publish() == (2, 0, 0)
    expected = [("A", ""), ("A", "full"), ("A", "mail"), ("B", ""), ("B", "full")]
    assert_same_rows(exporter.read().select("person_id", "service"), expected)


def test_key_lookup_returns_only_views_for_requesting_service(spark, layers, tmp_path):
    start(
        layers,
        version(1, "P", email="a"),
        version(2, "Q", fax=1),
        version(3, "R", email="b"),
    )
    keys = create_small_df(spark, zip(["P", "P", "p", "P ", "Q"]), "person_id string")
    assert_same_rows(
        read_records(str(tmp_path), PERSON, keys, service="mail"),
        [
            ("P", "curated", "mail", '{"email":"a"}', at(1)),
            *((unknown_id, "missing", "", None, None) for unknown_id in ("p", "P ")),
        ],
    )


@pytest.fixture
def replies(spark):
    sensitive_record = {"personid": "S1", "personBasic": {"ssn": FAKE_SSN}}
    payload = json.dumps(
        [sensitive_record, 7, {"personid": ""}, {"personid": "S1", "a": 1.50}]
    )
    rows = [
        (TODAY, n, at(1), body)
        for n, body in enumerate([payload, payload[:-1], "[]", "{}", None])
    ]
    schema = "run_date date, batch_id bigint, received_at timestamp_ntz, body string"
    return create_small_df(spark, rows, schema)


def test_rejects_malformed_array_responses_and_elements_without_keys(
    spark, replies, tmp_path
):
    store = Store(spark, str(tmp_path))
    assert_same_rows(
        ingest_arrays(store, replies).drop("run_date"),
        [
            (0, 1, "loaded", "S1", '{"personBasic":{},"personid":"S1"}'),
            (0, 4, "loaded", "S1", '{"a":1.5,"personid":"S1"}'),
            *((0, position, "no_key", None, None) for position in (2, 3)),
            *((batch_id, 0, "failed", None, None) for batch_id in (1, 3, 4)),
        ],
    )
    assert (
        store.notes == {"failed": 3, "no_key": 2} and store.read("records").count() == 2
    )
    assert FAKE_SSN not in dump_parquet_contents(tmp_path)


def test_legacy_job_loads_array_responses(spark, replies, tmp_path):
    response = {"response_id": 1, "run_date": TODAY, "attempt": 1, "http_status": 200}
    response |= {"received_at": at(1), "body": '{"data":[{"CAMPUS_ID":"S1"}]}'}
    input_dir = write_inputs(
        tmp_path / "in",
        id_sources=SOURCES[:1],
        id_responses=[response | {"source_name": "enrolled", "page_id": 1}],
        lookup_responses=[response | {"person_id": "S1", "lookup_role": "student"}],
    )
    job = LegacyPersonJob(
        Inputs(spark, input_dir), f"{tmp_path}/lake", replies=replies.union(replies)
    )
    assert_same_rows(
        job.run().select("batch_errors", "received", "inserted"), [(3, 2, 2)]
    )
    assert job.store.read("current").first().person_data == '{"a":1.5,"personid":"S1"}'
    assert FAKE_SSN not in dump_parquet_contents(job.lake)
