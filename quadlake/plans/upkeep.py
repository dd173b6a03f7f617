"""Lake-wide maintenance between daily loads: scrubbing, replay and database export."""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.actions import run_concurrently, union_all
from quadlake.jobs.course import CourseJob
from quadlake.jobs.export import DatabaseExporter, ExportResult
from quadlake.jobs.person import PersonJob
from quadlake.jobs.replay import replay
from quadlake.jobs.term import TermJob
from quadlake.jobs.term_export import TermExporter
from quadlake.operators.views import to_records
from quadlake.sources.database import (
    BATCH_SIZE,
    DEFAULT_NUM_WRITERS,
    sqlite_connection_factory,
)
from quadlake.sources.tables import Source, open_inputs
from quadlake.storage.scratch import create_scratch_folder, stage

log = logging.getLogger(__name__)


def scrub_lake(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Scrub and compact a person lake in place, load pending runs, and return all its rows.

    The superseded folders, which may still contain sensitive fields, are logged.
    """
    job = PersonJob(open_inputs(spark, source), lake)
    superseded = job.layers.scrub(drop_repeats=True)
    log.warning(
        "Sensitive fields may remain in unused folders: %s", ", ".join(superseded)
    )
    job.run()
    return job.layers.all_rows()


def load_with_policy_changes(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Replay registrations and documents chronologically and return the resulting views.

    A policy change takes effect for a key only when its document next changes.
    """
    stores = replay(open_inputs(spark, source), lake or create_scratch_folder(spark))
    return union_all(
        to_records(store.read("curated"), entity, "service")
        for entity, store in stores.items()
    )


def publish_to_database(
    spark: SparkSession,
    source: Source,
    lake: str | None = None,
    connect: Callable | None = None,
    placeholder: str = "?",
    batch_size: int = BATCH_SIZE,
    writers: int = DEFAULT_NUM_WRITERS,
    report: Callable[[ExportResult], None] | None = None,
) -> DataFrame:
    """Seed a database with current and curated rows, sync new loads to it, and read it back.

    ``connect`` opens a DB-API connection and defaults to a SQLite file in the scratch folder.
    ``report`` is called with the counts of keys sent and of batches and keys that failed all retries.
    """
    inputs = open_inputs(spark, source)
    lake = lake or create_scratch_folder(spark)
    connect = connect or sqlite_connection_factory(
        f"{create_scratch_folder(spark)}/campus.sqlite"
    )
    write_options = {"batch_size": batch_size, "writers": writers}
    person_job = PersonJob(inputs, lake)
    course_job = CourseJob(inputs, lake)
    run_concurrently(
        spark,
        TermJob(inputs, lake).run,
        lambda: person_job.layers,
        lambda: course_job.layers,
    )
    exporters = {
        job: DatabaseExporter(
            job.store, job.layers.entity, connect, placeholder, **write_options
        )
        for job in (person_job, course_job)
    }
    results = [exporter.publish() for exporter in exporters.values()]
    start_dates = {
        job: max(job.finished_dates, default=date.min) + timedelta(days=1)
        for job in exporters
    }
    run_concurrently(spark, person_job.run, course_job.run)
    results += [
        exporter.publish(start_dates[job]) for job, exporter in exporters.items()
    ]
    if report:
        report(ExportResult(*map(sum, zip(*results))))
    return union_all(
        to_records(exporter.read(), exporter.entity, "layer", "service")
        for exporter in exporters.values()
    )


def publish_terms_to_database(
    spark: SparkSession,
    source: Source,
    connect: Callable | None = None,
    placeholder: str = "?",
) -> DataFrame:
    """Export term runs to a database and return a snapshot of its three tables after each run.

    ``connect`` opens a DB-API connection and defaults to a SQLite file in the scratch folder.
    """
    responses = open_inputs(spark, source).read("term_responses")
    connect = connect or sqlite_connection_factory(
        f"{create_scratch_folder(spark)}/terms.sqlite"
    )
    exporter = TermExporter(spark, connect, placeholder)
    db_rows = exporter.read()

    def read_snapshot(run_date: date | None) -> DataFrame:
        return db_rows.select(F.lit(run_date).cast("date").alias("run_date"), "*")

    snapshots = [
        stage(read_snapshot(run_date)) for run_date in exporter.follow(responses)
    ]
    return union_all(snapshots or [read_snapshot(None).filter("false")])
