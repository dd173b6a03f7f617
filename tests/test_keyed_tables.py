"""Tests that keyed table reads and loads scale with the keys accessed, not the table size."""

import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quadlake.actions import create_small_df
from quadlake.storage import store as store_module
from quadlake.storage.layout import ROOT_BUCKET, split_bucket
from quadlake.storage.store import BUCKET_KEYS_SETTING, PARQUET_PAGE_ROWS, Store
from tests.helpers import assert_same_rows, sum_plan_metric, count_input_file_rows

BUCKET_CAPACITY = 50


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(BUCKET_KEYS_SETTING, BUCKET_CAPACITY)
    return session


@pytest.fixture
def reopen(session, tmp_path):
    return lambda: Store(session, str(tmp_path))


@pytest.fixture
def table(session):
    return lambda rows: create_small_df(
        session, rows, "key int, kind string, value int"
    )


@pytest.fixture
def upsert(reopen, table):
    """Return a function that upserts a list of values per key. An empty list deletes the key."""

    def publish(changes):
        load = reopen().begin()
        keys_df = table((key, None, None) for key in changes)
        load.upsert(
            "things", table(rows_of(changes)), ["key"], keys_df, ["kind"], ["key"]
        )
        load.publish()
        return reopen().tables["things"]

    return publish


def rows_of(values_by_key):
    return [
        (key, f"kind {i}", v)
        for key in values_by_key
        for i, v in enumerate(values_by_key[key])
    ]


@given(
    st.lists(st.tuples(st.integers(0), st.integers(0, 40)), max_size=6), st.integers()
)
def test_each_hash_maps_to_one_bucket_after_any_splits(splits, key_hash):
    buckets = [ROOT_BUCKET]
    for index, key_count in splits:
        buckets += split_bucket(
            buckets.pop(index % len(buckets)), key_count, capacity=10
        )
    assert sum(2**depth + key_hash % 2**depth in buckets for depth in range(30)) == 1


def test_growing_table_splits_buckets_and_preserves_rows(
    reopen, table, upsert, monkeypatch
):
    def upsert_and_verify(keys):
        changes = {key: [rng.randrange(100)] * rng.randrange(3) for key in keys}
        expected.update(changes)
        layout = upsert(changes)
        assert max(map(layout.size, layout.buckets)) <= BUCKET_CAPACITY
        assert max(map(len, layout.buckets.values())) <= 4
        assert_same_rows(reopen().read("things"), rows_of(expected))
        return layout

    monkeypatch.setattr(store_module, "MAX_UPSERTS", 2)
    rng, expected = random.Random(0), {}
    for size in (0, 30, 60, 3, 3, 25):
        balanced = upsert_and_verify(rng.sample(range(150), size))
    assert len(balanced.buckets) >= 4

    hot_bucket = min(balanced.buckets)
    keys_df = table((key, None, None) for key in range(500)).filter(
        balanced.bucket() == hot_bucket
    )
    skewed = upsert_and_verify(row.key for row in keys_df.take(BUCKET_CAPACITY))
    assert balanced.buckets.keys() - skewed.buckets.keys() == {hot_bucket}
    upsert_and_verify(rng.sample(range(300), 20))


def test_small_upsert_reads_writes_and_compacts_only_affected_buckets(
    reopen, table, upsert, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 2)
    upsert({})
    before = upsert(expected := {key: [0, 0] for key in range(400)})
    for changes in ({7: [1], 8: []}, {7: [2]}):
        after, expected = upsert(changes), expected | changes
    changed = [
        parts
        for bucket, parts in after.buckets.items()
        if parts != before.buckets[bucket]
    ]
    assert sorted([part.merged for part in parts] for parts in changed) == [
        [1, 1],
        [1, 2],
    ]

    keys_df = table((key, None, None) for key in (7, 8, None))
    pruned_df = reopen().read("things", near=keys_df)
    matched_df = reopen().read_keys("things", keys_df)
    assert_same_rows(matched_df, [(7, "kind 0", 2)])
    assert {(7, "kind 0", 2)} < set(pruned_df.collect()) < set(rows_of(expected))
    assert (
        max(count_input_file_rows(pruned_df), count_input_file_rows(matched_df))
        < 4 * BUCKET_CAPACITY
    )

    unused_folders = reopen().unused_folders()
    files = reopen().read("things").inputFiles()
    assert any(Path(folder).name.startswith("key_bucket=") for folder in unused_folders)
    assert not any(f"{folder}/" in file for folder in unused_folders for file in files)


def test_key_lookup_skips_parquet_pages_within_bucket(spark):
    load = Store(spark).begin()
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "id % 2 AS a", "md5(string(id)) AS b"
    )
    load.replace("things", df, bucket_by=["a", "b"])
    load.publish()
    expected = df.take(30)
    keys_df = create_small_df(
        spark, [*expected, (1, expected[0].b), (0, "")], "a int, b string"
    )
    matched_df = load.store.read_keys("things", keys_df)
    # Each value of column b is looked up for both values of column a, hence the factor of 2.
    assert (
        sum_plan_metric(matched_df, "Scan parquet", "numOutputRows")
        <= 2 * keys_df.count() * PARQUET_PAGE_ROWS
    )
    assert_same_rows(matched_df, expected)
    assert load.store.read_keys("things", df).count() == 60_000


def test_key_lookup_after_large_upsert_does_not_shuffle_other_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    load = Store(session).begin()
    for step in (1, 2):
        df = session.range(0, 40_000, step).selectExpr("id AS key", f"{step} AS value")
        load.upsert("things", df, ["key"], bucket_by=["key"])
    load.publish()
    matched_df = load.store.read_keys(
        "things", create_small_df(session, zip(range(200)), "key bigint")
    )
    assert sum_plan_metric(matched_df, "Exchange", "shuffleRecordsWritten") < 1000
    assert_same_rows(matched_df, [(key, 2 - key % 2) for key in range(200)])


def test_last_written_scans_only_latest_load(reopen, upsert):
    upsert({key: [0, 0] for key in range(30)})
    upsert(changes := {7: [1], 8: [], 30: [2, 3]})
    written_df = reopen().last_written("things")
    assert_same_rows(written_df, rows_of(changes))
    assert count_input_file_rows(written_df) == 3
    reopen().begin().publish()
    assert reopen().last_written("things").isEmpty()
