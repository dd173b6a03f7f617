"""Nightly entry point: load terms and then courses into one lake, with persons in parallel."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import collect_bounded, run_concurrently, union_all
from quadlake.jobs.course import CourseJob
from quadlake.jobs.daily import DailyJob
from quadlake.jobs.person import PersonJob
from quadlake.jobs.term import TermJob
from quadlake.sources.tables import Inputs
from quadlake.storage.scratch import scratch_scope
from quadlake.storage.store import Load, Store

log = logging.getLogger(__name__)

JOBS = {job.name: job for job in (TermJob, CourseJob, PersonJob)}


def _get_missing_log_entries(load: Load, job: DailyJob) -> DataFrame:
    """Return the job's runs that are missing from the run log, with their row counts.

    Counts are carried forward from the job's last entry if it has published only once since.
    """
    run_log = load.store
    counted_at_key = f"{job.name}_counted_at"
    runs = job.store.read("runs").select(
        "run_date", F.lit(job.name).alias("job"), "status"
    )
    missing_dates = job.finished_dates
    previous_sizes = None
    if "runs" in run_log:
        job_log = run_log.read("runs").filter(F.col("job") == job.name)
        entries = collect_bounded(union_all([runs, job_log]), "runs")
        logged_sizes = {
            entry[:3]: entry[3:] for entry in entries if entry.raw_rows is not None
        }
        missing_dates = [
            entry.run_date for entry in entries if entry[:3] not in logged_sizes
        ]
        if missing_dates and run_log.notes.get(counted_at_key) == job.store.number - 1:
            previous_sizes = logged_sizes[max(logged_sizes)]
    if missing_dates:
        load.notes[counted_at_key] = job.store.number
    return runs.join(job.sizes_after(missing_dates, previous_sizes), "run_date")


def _log_runs(run_log: Store, jobs: list[DailyJob]) -> None:
    """Upsert the finished runs missing from the run log, including those from earlier nights."""
    if unlogged_jobs := [
        job for job in jobs if run_log.notes.get(job.name) != job.store.number
    ]:
        load = run_log.begin()
        entries = run_concurrently(
            run_log.spark,
            *(partial(_get_missing_log_entries, load, job) for job in unlogged_jobs),
        )
        load.upsert("runs", union_all(entries).coalesce(1), ["run_date", "job"])
        load.publish(**{job.name: job.store.number for job in unlogged_jobs})


def run_nightly(
    inputs: Inputs,
    lake: str,
    first: date = date.min,
    last: date = date.max,
    prepare: Callable[[DailyJob, date], None] | None = None,
    person_job: Callable[[Inputs, str], PersonJob] = PersonJob,
) -> DataFrame:
    """Run the jobs from ``first`` to ``last`` and return the run log for that date range.

    Each date with landed courses or persons is loaded, counted and logged before the next begins.
    Finished runs are skipped. A job that raises keeps its earlier results, skips later dates and
    does not stop the other jobs; its error is raised once they finish.

    Args:
        prepare: hook called before a job runs up to a date, to fetch inputs not landed upstream.
        person_job: factory for the person job, e.g. to use different batch sizes.
    """
    term = TermJob(inputs, lake)
    course = CourseJob(inputs, lake)
    person = person_job(inputs, lake)
    run_log = Store(inputs.spark, f"{lake}/nightly")
    errors = {}

    def run_sequentially(day: date, *jobs: DailyJob) -> None:
        for job in (job for job in jobs if job not in errors):
            try:
                with scratch_scope():
                    if prepare:
                        prepare(job, day)
                    job.run(first=first, last=day)
            except Exception as error:
                log.exception("The %s job failed", job.name)
                errors[job] = error

    pending_dates = {
        day
        for job in (course, person)
        for day in set(inputs.run_dates(job.responses)) - set(job.finished_dates)
    }
    for day in [*sorted(day for day in pending_dates if first <= day < last), last]:
        job_chains = (
            partial(run_sequentially, day, *jobs)
            for jobs in ((term, course), (person,))
        )
        run_concurrently(inputs.spark, *job_chains)
        _log_runs(run_log, [job for job in (term, course, person) if job not in errors])
    if errors:
        raise ExceptionGroup("Some nightly jobs failed", list(errors.values()))
    return run_log.read("runs").filter(
        f"run_date BETWEEN DATE '{first}' AND DATE '{last}'"
    )
