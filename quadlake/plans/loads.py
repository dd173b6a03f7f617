"""End-to-end daily load pipelines."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quadlake.actions import run_concurrently
from quadlake.functions import documents
from quadlake.jobs.course import CourseJob
from quadlake.jobs.layers import read_published_views
from quadlake.jobs.nightly import run_nightly
from quadlake.jobs.person import LegacyPersonJob, PersonJob
from quadlake.jobs.term import TermJob
from quadlake.operators import payloads
from quadlake.sources.tables import Source, open_inputs
from quadlake.storage.scratch import create_scratch_folder, scratch_scope

RunDates = Iterable[date] | None


def term_load(
    spark: SparkSession,
    source: Source,
    lake: str | None = None,
    run_dates: RunDates = None,
) -> DataFrame:
    """Run the term job and return each run's status, snapshot size and active terms."""
    return TermJob(open_inputs(spark, source), lake).run(run_dates)


def course_load(
    spark: SparkSession,
    source: Source,
    lake: str | None = None,
    run_dates: RunDates = None,
) -> DataFrame:
    """Publish the terms, run the course job and return the curated course table."""
    job = CourseJob(open_inputs(spark, source), lake)
    run_concurrently(spark, TermJob(job.inputs, job.lake).run, lambda: job.layers)
    job.run(run_dates)
    return read_published_views(job.store)


def person_load(
    spark: SparkSession,
    source: Source,
    lake: str | None = None,
    run_dates: RunDates = None,
    id_batch_size: int = payloads.ID_BATCH_SIZE,
    term_batch_rows: int = payloads.TERM_BATCH_ROWS,
) -> DataFrame:
    """Run the person job and return the curated table of per-service person views."""
    job = PersonJob(open_inputs(spark, source), lake, id_batch_size, term_batch_rows)
    job.run(run_dates)
    return read_published_views(job.store)


def person_load_legacy(
    spark: SparkSession,
    source: Source,
    lake: str | None = None,
    run_dates: RunDates = None,
) -> DataFrame:
    """Run the legacy person job and return the current table with version counts."""
    job = LegacyPersonJob(open_inputs(spark, source), lake)
    job.run(run_dates)
    return job.layers.current_with_versions()


def nightly_load(
    spark: SparkSession,
    source: Source,
    lake: str | None = None,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Run the term, course and person jobs and return each run's status and table sizes."""
    return run_nightly(
        open_inputs(spark, source), lake or create_scratch_folder(spark), first, last
    )


def person_load_resume(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate crash recovery and return the history, which must match an uninterrupted load's.

    The last healthy run is interrupted after its history is written but before anything is
    published. A new job then resumes from the stored state, and that run date is resubmitted.
    """
    inputs = open_inputs(spark, source)
    lake = create_scratch_folder(spark)
    interrupted_job = PersonJob(inputs, lake)
    with scratch_scope():
        last_healthy, _ = interrupted_job.gate_last(
            inputs.run_dates(interrupted_job.responses)
        )
    if last_healthy:
        interrupted_job.run(last=last_healthy[0] - timedelta(days=1))
        with scratch_scope():
            interrupted_job.append_history(*interrupted_job.begin(last_healthy))
    resumed_job = PersonJob(inputs, lake)
    resumed_job.run()
    resumed_job.run(last_healthy)
    history = resumed_job.layers.numbered_history().withColumnRenamed(
        "inserted_at", "stored_at"
    )
    document = documents.canonical_json("person_data").alias("person_data")
    return history.select(
        "person_id", "version_no", "stored_at", document, "is_current"
    )
