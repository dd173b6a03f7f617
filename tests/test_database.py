import os
import sqlite3
from collections import Counter
from contextlib import closing
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from quadlake.actions import create_small_df
from quadlake.jobs.export import sync_table
from quadlake.jobs.migration import import_lake, get_source_tables
from quadlake.jobs.term import TermJob
from quadlake.jobs.term_export import TermExporter
from quadlake.operators.policies import get_latest_policies
from quadlake.plans.loads import person_load
from quadlake.sources.database import (
    DatabaseTable,
    sqlite_connection_factory,
    execute_transaction,
)
from quadlake.sources.remote import Retry
from quadlake.sources.tables import Inputs
from quadlake.storage.scratch import stage
from tests.helpers import (
    assert_same_rows,
    list_files,
    sum_plan_metric,
    get_physical_plan,
    write_inputs,
)
from tests.model import get_reference_model


@pytest.fixture
def rows(spark):
    return spark.range(400).selectExpr(
        "id",
        """array('', NULL, repeat('é😀"', 20000), '007')[id % 4] AS text""",
        # This timestamp falls in a DST gap in the session time zone.
        "TIMESTAMP_NTZ '2025-03-09 02:30:00.000001' AS at",
    )


@pytest.fixture
def target(rows, tmp_path):
    table = DatabaseTable(
        sqlite_connection_factory(f"{tmp_path}/test.sqlite"),
        "things",
        rows.schema,
        ["id"],
    )
    table.create()
    return table


def execute(target, statement):
    with closing(target.connect()) as connection, connection:
        connection.execute(statement)


def test_retry_after_unacknowledged_commit_does_not_duplicate_rows(
    spark, rows, target, tmp_path
):
    class LostAckConnection(sqlite3.Connection):
        commits = 0

        def commit(self):
            super().commit()
            type(self).commits += 1
            if self.commits % 2:
                raise ConnectionError

    def connect():
        return sqlite3.connect(
            f"{tmp_path}/test.sqlite", timeout=60, factory=LostAckConnection
        )

    report = replace(target, connect=connect).write(rows, retry=Retry(3)).collect()
    assert {(batch.attempts, batch.error) for batch in report} == {(2, None)}
    assert max(batch.row_count for batch in report) == 50
    assert_same_rows(target.read(spark), rows)


def test_task_crash_mid_write_does_not_lose_or_duplicate_rows(
    spark, rows, target, tmp_path
):
    crash_marker = tmp_path / "died"

    class CrashOnceConnection(sqlite3.Connection):
        def commit(self):
            super().commit()
            if not crash_marker.exists():
                crash_marker.touch()
                os._exit(1)

    def connect():
        return sqlite3.connect(
            f"{tmp_path}/test.sqlite", timeout=60, factory=CrashOnceConnection
        )

    report_df = replace(target, connect=connect).write(rows)
    assert (
        crash_marker.exists()
        and sum(batch.row_count for batch in report_df.collect()) == 400
    )
    assert_same_rows(target.read(spark), rows)


def test_batch_that_exhausts_retries_is_reported_and_written_on_rerun(
    spark, rows, target
):
    trigger_body = "BEGIN SELECT RAISE(ABORT, 'refused'); END"
    execute(
        target,
        f"CREATE TRIGGER refuse BEFORE INSERT ON things WHEN new.id = 77 {trigger_body}",
    )
    (failed_batch,) = (
        target.write(rows, retry=Retry(3)).filter("error IS NOT NULL").collect()
    )
    assert (failed_batch.attempts, failed_batch.error) == (3, "IntegrityError: refused")
    assert target.read(spark).count() == 400 - failed_batch.row_count

    execute(target, "DROP TRIGGER refuse")
    assert target.write(rows).filter("error IS NOT NULL").isEmpty()
    assert_same_rows(target.read(spark), rows)


def test_large_write_sorts_in_smaller_partitions_before_writing(
    spark, rows, target, monkeypatch
):
    def record_and_stage(df):
        staged_plans.append((get_physical_plan(df), df.rdd.getNumPartitions()))
        return stage(df)

    staged_plans = []
    monkeypatch.setattr("quadlake.sources.database.ROWS_PER_SORT", 50)
    monkeypatch.setattr("quadlake.sources.database.stage", record_and_stage)
    assert (
        target.write(rows.repartition(3), writers=2)
        .filter("error IS NOT NULL")
        .isEmpty()
    )
    assert [("Sort" in plan, num_tasks) for plan, num_tasks in staged_plans] == [
        (True, 8),
        (False, 2),
    ]
    assert_same_rows(target.read(spark), rows)


def test_sqlite_requires_mounted_path():
    with pytest.raises(ValueError, match="executors can reach"):
        sqlite_connection_factory("hdfs://cluster/lake/courses.sqlite")


def test_sync_table_sends_only_changed_rows(spark, target):
    schema = "person string, service string, data string"
    before = [("a", "x", "1"), ("a", "y", "2"), ("a", "z", None), ("é", "x", "3")]
    after = [("a", "x", "1"), ("a", "z", ""), ("é", "x", "3"), ("b", "x", "4")]
    table = DatabaseTable(
        target.connect, "v", StructType.fromDDL(schema), ["person", "service"]
    )
    for rows, expected_changes in ((before, 4), (after, 3), (after, 0)):
        assert sync_table(table, create_small_df(spark, rows, schema)) == (
            expected_changes,
            0,
            0,
        )
        assert_same_rows(table.read(spark), rows)


@pytest.fixture
def courses(spark, target):
    df = spark.range(400).selectExpr(
        "if(id < 396, 'UGRD', 'LAW') career", "id", "id % 8 service"
    )
    table = DatabaseTable(target.connect, "courses", df.schema, ["career", "id"])
    table.create(indexed=["service"])
    table.write(df)
    return table


def test_read_balances_skewed_keys_and_pushes_down_filters(spark, courses):
    partition_ids = (
        courses.read(spark, readers=5).selectExpr("spark_partition_id()").collect()
    )
    assert list(Counter(partition_ids).values()) == [80] * 5
    filtered_df = courses.read(
        spark, 3, where={"service": 7, "career": ["UGRD"]}, columns=["id"]
    )
    assert sum_plan_metric(filtered_df, "MapInArrow", "pythonNumRowsReceived") == 49
    assert_same_rows(filtered_df, zip(range(7, 396, 8)))
    assert courses.read(spark, readers=9, where={"career": "LAW"}).count() == 4
    assert courses.read(spark, where={"career": []}).isEmpty()


def test_term_export_is_atomic_and_preserves_other_services(spark, odd_dir, target):
    job = TermJob(Inputs(spark, odd_dir))
    exporter = TermExporter(spark, target.connect)
    last_run = job.run().agg({"run_date": "max"}).first()[0]
    other_row = ("curated", "other", "UGRD", "1", *[None] * 12)
    execute(
        target,
        f"INSERT INTO term_curated (service, acad_career, strm) VALUES {other_row[1:4]}",
    )
    trigger_body = "BEGIN SELECT RAISE(ABORT, 'refused'); END"
    execute(
        target, f"CREATE TRIGGER refuse BEFORE INSERT ON term_curated {trigger_body}"
    )
    with pytest.raises(sqlite3.IntegrityError):
        exporter.publish(job.store)
    assert_same_rows(exporter.read(), [other_row])

    execute(target, "DROP TRIGGER refuse")
    snapshots = get_reference_model(odd_dir).publish_terms_to_database()
    for _ in range(2):
        exporter.publish(job.store)
        assert_same_rows(
            exporter.read(),
            [other_row, *(row[1:] for row in snapshots if row[0] == last_run)],
        )
    assert_same_rows(
        exporter.read_service().select("strm"),
        zip(get_reference_model(odd_dir).term_load()[-1][3]),
    )
    assert not execute_transaction(
        target.connect, [("SELECT 1 FROM sqlite_master WHERE name LIKE 'q%'", ())]
    )


def test_import_is_validated_idempotent_and_bootstraps_loads(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    model = get_reference_model(odd_dir)
    lake = tmp_path / "lake"
    tables = get_source_tables(
        sqlite_connection_factory(f"{tmp_path}/old.sqlite"), person="people"
    )
    for table in tables.values():
        table.create()
    tables["person"].write(inputs.read("person_history"))
    tables["policies"].write(get_latest_policies(inputs.read("service_policies")))
    db_bytes = (tmp_path / "old.sqlite").read_bytes()

    class RowDroppingTable(DatabaseTable):
        def read(self, *args):
            return super().read(*args).offset(1)

    with pytest.raises(RuntimeError, match="people has"):
        import_lake(
            spark,
            tables | {"person": RowDroppingTable(**vars(tables["person"]))},
            str(lake),
        )
    assert not lake.exists()

    import_lake(spark, tables, str(lake), readers=3)
    files = list_files(lake)
    import_lake(spark, tables, str(lake))
    assert (
        list_files(lake) == files and (tmp_path / "old.sqlite").read_bytes() == db_bytes
    )

    landing_tables = ("id_sources", "id_responses", "lookup_responses", "person_lines")
    input_dir = write_inputs(
        tmp_path / "in",
        **{name: map(vars, model.table(name)) for name in landing_tables},
    )
    assert_same_rows(person_load(spark, input_dir, str(lake)), model.person_load())
