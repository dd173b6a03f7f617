from pathlib import Path
from urllib.parse import urlparse

import pytest

from quadlake.actions import create_small_df
from quadlake.storage import store as store_module
from quadlake.storage.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    scratch_scope,
)
from quadlake.storage.store import Store
from tests.helpers import assert_same_rows, list_files


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


@pytest.fixture
def table(spark):
    return lambda *rows: create_small_df(spark, rows, "key string, value int")


def upsert(store, rows, **options):
    load = store.begin()
    load.upsert("things", rows, ["key"], **options)
    load.publish()


def test_load_is_published_atomically(reopen, table):
    upsert(reopen(), table(("a", 1)))
    snapshot_df = reopen().read("things")
    load = reopen().begin()
    load.replace("things", table(("b", 2)))
    load.append("others", table(("c", 3)))
    assert_same_rows(reopen().read("things"), [("a", 1)])
    assert "others" not in reopen()

    load.publish(step=2)
    assert_same_rows(reopen().read("things"), [("b", 2)])
    assert_same_rows(reopen().read("others"), [("c", 3)])
    assert_same_rows(snapshot_df, [("a", 1)])
    assert reopen().notes == {"step": 2}


def test_publish_fails_after_a_concurrent_load_is_published(reopen, table):
    stale_load = reopen().begin()
    stale_load.append("things", table(("late", 1)))
    upsert(reopen(), table(("first", 1)))
    with pytest.raises(FileExistsError):
        stale_load.publish()
    assert_same_rows(reopen().read("things"), [("first", 1)])


def test_upsert_replaces_all_rows_for_changed_keys_without_rewriting_files(
    reopen, table
):
    upsert(reopen(), table(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    files = set(reopen().read("things").inputFiles())
    upsert(
        reopen(), table(("a", 5), ("d", 6)), changed=table(("a", 0), ("b", 0), ("d", 0))
    )
    assert_same_rows(reopen().read("things"), [("a", 5), ("c", 4), ("d", 6)])
    assert files < set(reopen().read("things").inputFiles())


def test_successive_upserts_can_use_different_key_columns(reopen, table):
    upsert(reopen(), table(("a", 1), ("b", 2), ("c", 2)))
    upsert(reopen(), table(("a", 2)))
    load = reopen().begin()
    load.upsert("things", table(("d", 2)), ["value"])
    load.upsert("things", table(("b", 2)), ["key"])
    load.publish()
    assert_same_rows(reopen().read("things"), [("d", 2), ("b", 2)])


def test_small_upserts_are_compacted_without_rewriting_the_base_load(
    reopen, table, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 2)
    expected = {"a": -1, "gone": -1, "kept": -1}
    upsert(reopen(), table(*expected.items()))
    (base_load,) = reopen().tables["things"].loads
    upsert(reopen(), table(), changed=table(("gone", expected.pop("gone"))))
    for count, key in enumerate("abacaba", 2):
        upsert(reopen(), table((key, count)))
        expected[key] = count
        first_load, *delta_loads = reopen().tables["things"].loads
        assert first_load == base_load and len(delta_loads) == count.bit_count()
        assert_same_rows(reopen().read("things"), expected.items())


def test_empty_upsert_is_a_noop(reopen, table):
    upsert(reopen(), table(("a", 1)))
    tables_before = reopen().tables
    upsert(reopen(), table())
    upsert(reopen(), table(), changed=table())
    assert reopen().tables == tables_before


def test_upsert_supports_arbitrary_string_partition_values(reopen, table):
    for value in (1, 2):
        rows = [
            (key, value) for key in ("", "007", "a/b=c", "100% é+", "NULL", "a", "A B")
        ]
        upsert(reopen(), table(*rows), partition_by=["key"])
        assert_same_rows(reopen().read("things"), rows)


def test_upsert_rejects_schema_mismatch(reopen, table):
    upsert(reopen(), table(("a", 1)))
    with pytest.raises(ValueError, match="things is struct"):
        upsert(reopen(), table(("a", 1)).selectExpr("key", "string(value)"))


def test_unused_folders_are_listed_but_not_removed(reopen, table, tmp_path):
    reopen().begin().append("things", table(("stopped", 1)))
    orphaned_folders = [str(folder) for folder in (tmp_path / "things").iterdir()]
    upsert(reopen(), table(("a", 1)))
    upsert(reopen(), table(("a", 2)), changed=table(("a", 2)))
    reopen().begin().append("things", table(("running", 1)))
    files = list_files(tmp_path)
    assert reopen().unused_folders() == orphaned_folders
    assert list_files(tmp_path) == files


def test_scratch_scope_deletes_only_its_own_folders_in_shared_checkpoint_dir(spark):
    outer_dir = Path(urlparse(create_scratch_folder(spark)).path)
    with scratch_scope():
        scoped_dir = Path(urlparse(create_scratch_folder(spark)).path)
        assert scoped_dir.is_dir()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_dir.parent == Path(urlparse(checkpoint_dir).path)
    assert outer_dir.is_dir() and not scoped_dir.exists()
