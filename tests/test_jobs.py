"""Tests for the operational guarantees of the daily jobs: catch-up, restarts and redaction."""

from datetime import date
from itertools import groupby

import pytest

from quadlake import cli
from quadlake.entities import PERSON
from quadlake.functions.documents import canonical_json
from quadlake.jobs.course import CourseJob
from quadlake.jobs.ingest import ingest_ndjson, register_policies
from quadlake.jobs.lake import LakeInputs
from quadlake.jobs.layers import (
    Layers,
    versions_from_history,
    read_published_views,
    upsert_current,
)
from quadlake.jobs.nightly import run_nightly
from quadlake.jobs.person import PersonJob
from quadlake.jobs.term import TermJob
from quadlake.operators.policies import Policies
from quadlake.operators.views import service_views
from quadlake.plans import feed, publishing
from quadlake.plans.history import history_validity_intervals
from quadlake.sources.tables import Inputs
from quadlake.storage.store import BUCKET_KEYS_SETTING, Store
from tests.helpers import assert_same_rows, list_files, get_physical_plan
from tests.model import get_reference_model, values
from tests.model.base import store as store_changes
from tests.odd_inputs import RUN_DATES


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def model(odd_dir):
    return get_reference_model(odd_dir)


@pytest.fixture
def lake(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="module")
def loaded_lake(inputs, tmp_path_factory):
    """Build a lake by backfilling four dates in one run per job, then loading the rest nightly."""
    lake = str(tmp_path_factory.mktemp("lake"))
    for job_class in (TermJob, CourseJob, PersonJob):
        job_class(inputs, lake).run(last=RUN_DATES[3])
    run_nightly(inputs, lake)
    return lake


def fail(*_):
    raise OSError("The disk is gone")


def test_incremental_loads_match_single_load(spark, model, loaded_lake):
    for job, table, expected in (
        ("term", "runs", model.term_load()),
        ("course", "curated", model.course_load()),
        ("course", "runs", model.course_run_summary()),
        ("person", "curated", model.person_load()),
        ("person", "runs", model.person_run_summary()),
        ("person", "queue", [row[:-1] for row in model.reprocess_queue()]),
    ):
        stored_df = Store(spark, f"{loaded_lake}/{job}").read(table)
        assert_same_rows(stored_df.drop("policy_version"), expected)


def test_nightly_rerun_writes_no_files(inputs, model, loaded_lake):
    files = list_files(loaded_lake)
    assert_same_rows(run_nightly(inputs, loaded_lake), model.nightly_load())
    assert list_files(loaded_lake) == files


def test_healthy_run_requests_each_id_once(spark, model, loaded_lake):
    requests_df = Store(spark, f"{loaded_lake}/person").read("requests")
    population = [key for key in model.roles() if key[0] in model.healthy()]
    assert_same_rows(
        requests_df.selectExpr("run_date", "explode(person_ids)"), population
    )


def test_rejected_records_and_failed_pages_are_persisted(spark, model, loaded_lake):
    person_store, course_store = (
        Store(spark, f"{loaded_lake}/{job}") for job in ("person", "course")
    )
    rejected_lines = [
        row for row in model.quarantine_feed_lines() if row[1] in model.healthy()
    ]
    assert_same_rows(person_store.read("quarantine"), rejected_lines)
    rejected, failed = (
        course_store.read("runs")
        .selectExpr("sum(rejected)", "sum(failed_pages)")
        .first()
    )
    assert course_store.read("quarantine").count() == rejected > 0
    assert course_store.read("failed_pages").count() == failed > 0


def test_new_versions_contain_no_sensitive_fields(spark, loaded_lake):
    history_df = Store(spark, f"{loaded_lake}/person").read("history")
    new_documents = [
        values.load(row.person_data) for row in history_df.collect() if row.run_date
    ]
    assert any("personBasic" in document for document in new_documents)
    assert all(values.redact(document) == (document, 0) for document in new_documents)


def test_queries_can_read_lake_history(strained, odd_dir, model, loaded_lake):
    lake_inputs = LakeInputs(Inputs(strained, odd_dir), loaded_lake)
    versions_df = history_validity_intervals(strained, lake_inputs).join(
        lake_inputs.history(PERSON).drop("person_id"), "version_id"
    )
    assert_same_rows(
        versions_df.select(
            "person_id", "version_no", canonical_json("person_data"), "is_current"
        ),
        [row[:2] + row[3:] for row in model.person_load_resume()],
    )


def test_failure_after_history_write_publishes_nothing(
    inputs, model, lake, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Layers, "refresh", fail)
        PersonJob(inputs, lake).run()
    restarted_job = PersonJob(inputs, lake)
    assert_same_rows(
        read_published_views(restarted_job.store), model.fan_out_services()
    )
    assert restarted_job.store.read("history").count() == len(
        model.all_versions("person")
    )

    restarted_job.run()
    assert_same_rows(read_published_views(restarted_job.store), model.person_load())
    assert restarted_job.store.read("history").count() == len(
        model.person_load_resume()
    )


def test_failed_job_does_not_block_next_job(spark, empty_dir, lake, monkeypatch):
    monkeypatch.setattr(CourseJob, "write", fail)
    with pytest.raises(ExceptionGroup):
        run_nightly(Inputs(spark, empty_dir), lake)
    assert "runs" not in Store(spark, f"{lake}/course")
    assert "runs" in Store(spark, f"{lake}/person")


def test_failed_run_date_preserves_earlier_runs(inputs, model, lake, monkeypatch):
    write = PersonJob.write
    monkeypatch.setattr(CourseJob, "write", fail)
    monkeypatch.setattr(
        PersonJob,
        "write",
        lambda job, dates: fail() if RUN_DATES[1] in dates else write(job, dates),
    )
    with pytest.raises(ExceptionGroup):
        run_nightly(inputs, lake, last=RUN_DATES[2])
    run_log_df = (
        Store(inputs.spark, f"{lake}/nightly").read("runs").filter("job = 'person'")
    )
    expected = [
        run for run in model.nightly_load() if run[:2] == (RUN_DATES[0], "person")
    ]
    assert_same_rows(run_log_df, expected)


def test_row_counts_are_updated_incrementally_from_changed_keys(inputs, model, lake):
    job, (first_date, second_date, *_) = PersonJob(inputs, lake), sorted(
        model.healthy()
    )
    sizes = {
        day: counts
        for day, name, _, *counts in model.nightly_load()
        if name == job.name
    }
    for day in (first_date, second_date):
        job.run([day])
    inflated_sizes = tuple(size + 1000 for size in sizes[first_date])
    sizes_df = job.sizes_after([second_date], inflated_sizes)
    assert_same_rows(
        sizes_df, [(second_date, *(size + 1000 for size in sizes[second_date]))]
    )


def test_aborted_run_writes_only_run_log_row(inputs, model, lake):
    job = PersonJob(inputs, lake)
    tables_before = dict(job.layers.store.tables)
    assert (
        job.run([min(set(RUN_DATES) - set(model.healthy()))]).first().status
        == "aborted"
    )
    assert job.store.tables == tables_before | {"runs": job.store.tables["runs"]}
    assert not job.store.unused_folders()


def test_scrub_redacts_in_place_and_allows_later_loads(
    inputs, model, odd_dir, lake, capsys
):
    old_folders = PersonJob(inputs, lake).layers.store.tables["curated"].loads
    cli.main(["scrub", "person", odd_dir, lake, "--drop-repeats"])
    assert all(folder in capsys.readouterr().out for folder in old_folders)
    job = PersonJob(inputs, lake)
    for table in ("history", "current", "curated"):
        documents = [
            values.load(row.person_data) for row in job.store.read(table).collect()
        ]
        assert documents and not any(
            values.redact(document)[1] for document in documents
        )
    deduped_count = 0
    for versions in model.versions(PERSON.name).values():
        fingerprints = [
            values.identity(values.redact(row.document)[0]) for row in versions
        ]
        deduped_count += len(list(groupby(fingerprints)))
    assert (
        job.store.read("history").count()
        == deduped_count
        < len(model.all_versions(PERSON.name))
    )
    assert job.run(last=RUN_DATES[0]).first().inserted > 0


def test_older_run_cannot_overwrite_newer_run(inputs, lake):
    TermJob(inputs, lake).run(RUN_DATES[-1:])
    with pytest.raises(ValueError, match="would overwrite"):
        TermJob(inputs, lake).run()


def test_replaying_run_date_rewrites_only_its_partition(spark, odd_dir, model, lake):
    for run_dates in (RUN_DATES[:3], RUN_DATES[3:]):
        feed.detect_changes(spark, odd_dir, lake, run_dates)
    files = set(list_files(f"{lake}/changes"))
    replayed_df = feed.detect_changes(spark, odd_dir, lake, RUN_DATES[1:2])
    assert_same_rows(replayed_df, model.detect_changes())
    new_files = set(list_files(f"{lake}/changes")) - files
    partitions = {path.parent.name for path in new_files if path.suffix == ".parquet"}
    assert partitions == {f"run_date={RUN_DATES[1]}"}


def test_upsert_is_idempotent(spark, odd_dir, model, lake):
    publishing.upsert_current(spark, odd_dir, lake)
    store = Store(spark, lake)
    current_df = store.read("current")
    load = store.begin()
    upsert_current(load, PERSON, current_df.filter("run_date IS NOT NULL"))
    load.publish()
    assert_same_rows(store.read("current"), current_df)
    assert_same_rows(
        publishing.upsert_current(spark, odd_dir, lake), model.upsert_current()
    )


def test_replacing_changed_persons_matches_full_rebuild(spark, odd_dir, model, lake):
    publishing.replace_by_key(spark, odd_dir, lake)
    history, _ = store_changes(model.versions(PERSON.name), model.records())
    assert_same_rows(
        read_published_views(Store(spark, lake)), model.curated(PERSON.name, history)
    )


def test_rebuild_overwrites_entire_table(spark, odd_dir, empty_dir, lake):
    publishing.fan_out_services(spark, odd_dir, lake)
    assert publishing.fan_out_services(spark, empty_dir, lake).isEmpty()


def test_backfill_applies_latest_policies_to_views(spark, odd_dir, model, lake):
    assert not publishing.policy_backfill(spark, odd_dir, lake).isEmpty()
    assert_same_rows(read_published_views(Store(spark, lake)), model.fan_out_services())
    assert publishing.policy_backfill(spark, odd_dir, lake).isEmpty()


def test_handles_late_and_duplicate_registrations(inputs, model, lake):
    log_df = inputs.read("service_policies")
    store = Store(inputs.spark, lake)
    register_policies(store, log_df.filter("registration_id % 2 = 1"))
    assert_same_rows(register_policies(store, log_df), model.upsert_service_policy())
    files = list_files(lake)
    assert_same_rows(register_policies(store, log_df), model.upsert_service_policy())
    assert list_files(lake) == files
    rejected_df = (
        store.read("registrations").select("service", "reject_reason").dropna()
    )
    reasons = {
        "storm_alerts": "no_list",
        "everything": "only_empty_paths",
        "full": "reserved_name",
    }
    assert_same_rows(rejected_df, reasons.items())


def test_ndjson_ingest_drops_only_invalid_lines(spark, tmp_path):
    # The SSN and the truncated line are synthetic.
    record = (
        '{"type":"record","data":{"personid":"é","personBasic":{"ssn":"000-00-0000"}}}'
    )
    folder = tmp_path / "run_date=2026-01-12"
    folder.mkdir()
    (folder / "a.ndjson").write_text(f"{record}\n\n{record[:30]}\n", encoding="utf-8")
    (folder / "b.ndjson").write_text(
        f'{{"type":"record"}}\r\n{record}', encoding="utf-8"
    )
    store = Store(spark)
    expected_row = (date(2026, 1, 12), "é", '{"personBasic":{},"personid":"é"}')
    assert_same_rows(ingest_ndjson(store, str(tmp_path)), [expected_row, expected_row])
    assert store.notes == {"malformed": 1, "no_key": 1}


def test_finds_latest_healthy_run_without_checking_earlier_runs(
    inputs, model, monkeypatch
):
    job = PersonJob(inputs)
    checked = []
    latest_date = max(model.healthy())
    monkeypatch.setattr(
        job, "gate", lambda dates, gate=job.gate: checked.extend(dates) or gate(dates)
    )
    healthy_dates, population_df = job.gate_last(RUN_DATES)
    assert healthy_dates == [latest_date] and min(checked) == latest_date
    expected = [key for key in model.roles() if key[0] == latest_date]
    assert_same_rows(population_df.select("run_date", "person_id"), expected)


def test_single_file_run_is_parsed_in_parallel(inputs, model, monkeypatch):
    monkeypatch.setattr("quadlake.actions.MIN_SHARE_ROWS", 5, raising=False)
    job, day = PersonJob(inputs), min(model.healthy())
    intake = job.take_in([day])
    cores = inputs.spark.sparkContext.defaultParallelism
    assert intake.lines.selectExpr("spark_partition_id()").distinct().count() >= min(
        cores, 2
    )
    assert "Exchange" not in get_physical_plan(intake.lines)
    assert_same_rows(intake.lines, inputs.read("person_lines", [day]))
    assert_same_rows(
        intake.queue(), [row[:-1] for row in model.reprocess_queue() if row[0] == day]
    )


def test_view_parallelism_is_not_limited_by_bucket_count(spark, monkeypatch):
    def spy_service_views(df, *args):
        task_rows = df.selectExpr(
            "spark_partition_id() AS task", "hash(person_data)"
        ).collect()
        task_counts.append(len({row.task for row in task_rows}))
        return service_views(df, *args)

    def make_history(load_no):
        return session.range(4000).selectExpr(
            f"id + {4000 * load_no} AS version_id",
            "string(id) AS person_id",
            f"to_json(struct(md5(id || '/{load_no}') AS a, string(id) AS personid)) AS person_data",
            "TIMESTAMP_NTZ '2026-01-01' AS inserted_at",
        )

    session, task_counts = spark.newSession(), []
    session.conf.set(BUCKET_KEYS_SETTING, 6000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("quadlake.jobs.layers.service_views", spy_service_views)
    layers = Layers(Store(session), PERSON, lambda: Policies({}))
    layers.start_from(make_history(0))
    load = layers.store.begin()
    changed_df = make_history(1).filter("version_id < 4500")
    layers.refresh(
        load, layers.append_history(load, versions_from_history(changed_df, PERSON))
    )
    load.publish()
    assert len(load.tables["current"].buckets) == 2
    assert len(task_counts) == 2 and min(task_counts) >= min(
        spark.sparkContext.defaultParallelism, 3
    )
    expected_df = changed_df.union(make_history(0).filter("version_id >= 500"))
    for table in ("current", "curated"):
        stored_df = layers.store.read(table).select("person_id", "person_data")
        assert_same_rows(stored_df, expected_df.select(*stored_df.columns))
