"""Streaming tests on edge-case data, with restarts between micro-batches and a forced replay."""

import json
import os
import random
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from quadlake.entities import COURSE, PERSON
from quadlake.jobs.ingest import register_policy
from quadlake.jobs.layers import Layers, get_policy_store, read_published_views
from quadlake.operators.feed import FEED_ORDER
from quadlake.plans.population import classify_population
from quadlake.sources.tables import Inputs, read_stream
from quadlake.storage import store as store_module
from quadlake.storage.scratch import stage
from quadlake.storage.store import BUCKET_KEYS_SETTING, Load, Store
from quadlake.streaming import courses, lookups, persons
from tests.helpers import assert_same_rows, count_input_file_rows, write_rows
from tests.model import laws, get_reference_model
from tests.model.base import sort_rows
from tests.odd_inputs import RUN_DATES


@pytest.fixture(scope="module")
def model(odd_dir):
    return get_reference_model(odd_dir)


@pytest.fixture
def reopen(strained, tmp_path):
    return lambda: Store(strained, f"{tmp_path}/store")


@pytest.fixture
def deliver(strained, tmp_path, reopen, monkeypatch):
    """Feed each micro-batch to a new query. The last one fails after publishing and is replayed."""
    original_publish = Load.publish
    input_dir = f"{tmp_path}/inbox"

    def publish_then_fail(load, **notes):
        original_publish(load, **notes)
        raise OSError("The application is gone")

    def run(table, batches, start_query):
        def process_available():
            start_query(
                read_stream(strained, table, input_dir), reopen()
            ).awaitTermination()

        for batch_id, batch in enumerate(batches):
            rows = random.Random(batch_id).sample(batch, len(batch))
            write_rows(Path(input_dir, f"{batch_id}.parquet"), table, map(vars, rows))
            if batch is batches[-1]:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="is gone"
                ):
                    patch.setattr(Load, "publish", publish_then_fail)
                    process_available()
            process_available()

    return run


def split_into_micro_batches(rows):
    """Split rows into two micro-batches, adding late duplicates from the first to the second."""
    first = rows[: len(rows) // 2]
    second = rows[len(rows) // 2 :]
    return [first, second + first[::7]]


@pytest.fixture
def lines(model):
    return split_into_micro_batches(sort_rows(model.table("person_lines"), *FEED_ORDER))


def test_person_layers(strained, odd_dir, model, deliver, reopen, lines):
    def start_query(stream, store):
        return persons.load_layers(
            stream, Layers.set_up(store, PERSON, Inputs(strained, odd_dir))
        )

    deliver("person_lines", lines, start_query)
    assert_same_rows(read_published_views(reopen()), model.stream_layered_load())
    rejected_counts = (
        persons.count_rejected_lines(reopen()).filter("reason = 'malformed'").collect()
    )
    expected_malformed = sum(row[-1] for row in model.stream_load_progress())
    assert sum(row["count"] for row in rejected_counts) == expected_malformed


def test_person_changes(model, deliver, reopen, lines):
    deliver("person_lines", lines, persons.emit_changes)
    columns = ("line_id", "person_id", "received_at", "version_no", "person_data")
    assert_same_rows(
        reopen().read("versions").select(*columns), model.stream_detect_changes()
    )


def test_stream_does_not_skip_new_batches_after_checkpoint_loss(
    spark, model, lines, tmp_path
):
    def process_batch(batch_id, folder):
        write_rows(
            f"{tmp_path}/inbox/{batch_id}.parquet",
            "person_lines",
            map(vars, lines[batch_id]),
        )
        store = Store(spark, f"{tmp_path}/{folder}")
        stream = read_stream(spark, "person_lines", f"{tmp_path}/inbox")
        persons.emit_changes(stream, store).awaitTermination()
        return store

    ignore_checkpoint = shutil.ignore_patterns("_checkpoint")
    shutil.copytree(
        process_batch(0, "original").folder,
        tmp_path / "restored",
        ignore=ignore_checkpoint,
    )
    emitted_df = process_batch(1, "restored").read("versions").select("line_id")
    assert_same_rows(emitted_df, [row[:1] for row in model.stream_detect_changes()])


def test_progress_counts_lines_in_any_order(model, deliver, reopen, lines):
    deliver("person_lines", lines[::-1], persons.track_progress)
    assert_same_rows(reopen().read("progress"), model.stream_load_progress())


def test_progress_uses_no_stateful_operators(strained, model, reopen, tmp_path):
    rows = model.table("person_lines")
    write_rows(tmp_path / "inbox" / "all.parquet", "person_lines", map(vars, rows))
    stream = read_stream(strained, "person_lines", f"{tmp_path}/inbox")
    query = persons.track_progress(stream, reopen())
    query.awaitTermination()
    assert_same_rows(reopen().read("progress"), model.stream_load_progress())
    assert not query.lastProgress.stateOperators


def test_course_layers(strained, odd_dir, model, deliver, reopen):
    def build_layers(store):
        return Layers.set_up(store, COURSE, Inputs(strained, odd_dir))

    rows = model.table("course_responses")
    batches = [
        [r for r in rows if r.run_date in days]
        for days in (RUN_DATES[:2], RUN_DATES[2:])
    ]
    deliver(
        "course_responses",
        batches,
        lambda df, store: courses.load_layers(df, build_layers(store)),
    )
    assert_same_rows(
        build_layers(reopen()).current_with_versions(), model.stream_course_load()
    )


def made_up_line(piece, place, person_id, **fields):
    text = json.dumps({"type": "record", "data": {"personid": person_id, **fields}})
    metadata = {"run_date": RUN_DATES[0], "received_at": datetime(2026, 1, 1, 0, piece)}
    return metadata | {
        "line_id": 1000 * piece + place,
        "batch_id": piece,
        "line_text": text,
    }


def made_up_page(piece, place, course_id, **fields):
    details = {"academicCareer": "UGRD", "term": {"code": 2261}}
    group = {
        "termDetails": details,
        "courses": [{"v2": {"courseId": course_id}, **fields}],
    }
    response = {
        "response_id": piece,
        "attempt": 1,
        "http_status": 200,
        "body": json.dumps([group]),
    }
    return (
        made_up_line(piece, place, course_id)
        | response
        | {"strm": "2261", "page_id": piece}
    )


@pytest.mark.parametrize(
    "entity, table, start, made_up",
    [
        (PERSON, "person_lines", persons.load_layers, made_up_line),
        (COURSE, "course_responses", courses.load_layers, made_up_page),
    ],
)
def test_policy_revocation_applies_to_next_batch_of_running_stream(
    spark, empty_dir, tmp_path, entity, table, start, made_up
):
    def process_batch(piece):
        next_version = store.number + 1
        write_rows(
            tmp_path / "draft.parquet", table, [made_up(piece, 0, str(piece), a=1, b=2)]
        )
        (tmp_path / "draft.parquet").rename(input_dir / f"{piece}.parquet")
        while store.number < next_version:
            query.processAllAvailable()

    lake = f"{tmp_path}/lake"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    register_policy(get_policy_store(spark, lake), entity.name, "old", ["/a"])
    store = Store(spark, f"{lake}/{entity.name}")
    layers = Layers.set_up(store, entity, Inputs(spark, empty_dir), lake)
    query = start(
        read_stream(spark, table, str(input_dir)), layers, every="100 milliseconds"
    )
    try:
        process_batch(1)
        register_policy(get_policy_store(spark, lake), entity.name, "old", [])
        register_policy(get_policy_store(spark, lake), entity.name, "new", ["/b"])
        process_batch(2)
    finally:
        query.stop()
    views = store.read("curated").selectExpr(
        "minute(modified_at)", "service", "policy_version"
    )
    assert_same_rows(
        views, [(1, "old", 1), (1, "full", 1), (2, "new", 3), (2, "full", 3)]
    )
    assert store.notes["policy_version"] == 3


def test_micro_batch_reads_state_only_from_matching_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 3)
    num_batches = 8
    keys_per_bucket = 40
    session = spark.newSession()
    scanned_counts = []
    session.conf.set(BUCKET_KEYS_SETTING, keys_per_bucket)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    for batch_id in range(num_batches):
        new_ids = [f"P{i}" for i in range(300)] if batch_id == 0 else [f"new{batch_id}"]
        rows = [
            made_up_line(batch_id, *item, a=item[0])
            for item in enumerate(new_ids + ["hot"] * 50)
        ]
        write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", "person_lines", rows)
        os.utime(
            tmp_path / "inbox" / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1)
        )

    def read_keys_spy(store, name, keys, read_keys=Store.read_keys):
        scanned_counts.append(count_input_file_rows(df := read_keys(store, name, keys)))
        return df

    monkeypatch.setattr(Store, "read_keys", read_keys_spy)
    store = Store(session, f"{tmp_path}/store")
    stream = read_stream(
        session, "person_lines", f"{tmp_path}/inbox", files_per_piece=1
    )
    persons.emit_changes(stream, store).awaitTermination()
    assert (
        len(scanned_counts) == num_batches - 1
        and max(scanned_counts) <= 2 * keys_per_bucket
    )
    assert len(store.tables["lines"].loads) == 4
    hot_key_df = store.read("versions").filter("person_id = 'hot'").select("version_no")
    assert_same_rows(hot_key_df, zip(range(1, 50 * num_batches + 1)))


@pytest.fixture
def population(strained, odd_dir):
    return stage(classify_population(strained, odd_dir))


@pytest.fixture
def responses(model):
    return split_into_micro_batches(
        sort_rows(model.table("lookup_responses"), "received_at", "response_id")
    )


def test_each_id_is_emitted_exactly_once(model, deliver, reopen, population, responses):
    def start_query(stream, store):
        return lookups.start_bundle_stream(stream, population, store)

    deliver("lookup_responses", responses, start_query)
    assert_same_rows(reopen().read("bundles"), model.stream_lookup_bundles())


def test_full_batches_are_emitted_early_and_remainder_on_flush(
    model, deliver, reopen, population, responses
):
    def start_query(stream, store):
        return lookups.RequestBatcher(store).start(stream, population)

    deliver("lookup_responses", responses, start_query)
    weights_before_flush = laws.batch_weights(
        reopen().read("batches").collect(), "batch_key"
    )
    assert weights_before_flush and all(
        sum(batch) >= 600 for batch in weights_before_flush
    )
    for _ in range(2):
        lookups.RequestBatcher(reopen()).flush()
        laws.stream_request_batches(model, reopen().read("batches").collect())
