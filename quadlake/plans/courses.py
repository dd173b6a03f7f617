"""Queries over course responses and stored courses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.actions import run_concurrently, union_all
from quadlake.entities import COURSE
from quadlake.functions import documents
from quadlake.jobs import export
from quadlake.jobs.layers import read_published_views, rebuild_views
from quadlake.operators import courses, relations, terms, views
from quadlake.operators.changes import get_latest_fingerprints, get_latest_versions
from quadlake.operators.courses import COURSE_POSITION
from quadlake.operators.history import diff_versions
from quadlake.operators.policies import get_current_policies
from quadlake.sources.database import DatabaseTable, sqlite_connection_factory
from quadlake.sources.tables import Source, open_inputs
from quadlake.storage.scratch import create_scratch_folder, stage
from quadlake.storage.store import Store


def _read_flattened_courses(spark: SparkSession, source: Source) -> DataFrame:
    return courses.flatten_pages(open_inputs(spark, source).read("course_responses"))


def flatten_courses(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten response pages to one row per course, with its raw string key and group's term."""
    return _read_flattened_courses(spark, source).selectExpr(
        *COURSE_POSITION,
        "run_date",
        "strm",
        "received_at",
        *courses.raw_key_exprs(),
        "course_data",
    )


def cast_or_quarantine(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Write courses to ``accepted`` or ``quarantine`` and return their keys and reject reasons."""
    incoming = stage(courses.cast_keys(_read_flattened_courses(spark, source)))
    load = Store(spark, lake).begin()
    written = run_concurrently(
        spark,
        lambda: load.replace("accepted", courses.filter_accepted_courses(incoming)),
        lambda: load.replace("quarantine", courses.filter_rejected_courses(incoming)),
    )
    load.publish()
    return union_all(written).select(*COURSE_POSITION, *COURSE.keys, "reject_reason")


def course_detect_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming courses, across all terms, that differ from their key's latest version."""
    inputs = open_inputs(spark, source)
    incoming = stage(courses.parse_course_pages(inputs.read("course_responses")))
    changes = courses.detect_changed_courses(
        incoming, get_latest_fingerprints(inputs.history(COURSE), COURSE)
    )
    return changes.select(
        *COURSE_POSITION, "run_date", *COURSE.keys, "change_kind", "course_data"
    )


def filter_meaningful_nested(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored course versions that contain data beyond their identity fields."""
    history = open_inputs(spark, source).history(COURSE)
    meaningful = history.filter(documents.is_meaningful("course_data", COURSE.identity))
    return meaningful.drop("inserted_at")


def course_service_views(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Rebuild the curated course table: each service's view of every current course."""
    inputs = open_inputs(spark, source)
    store = Store(spark, lake)
    current = get_latest_versions(inputs.history(COURSE), COURSE)
    policies = get_current_policies(inputs.read("service_policies"), COURSE)
    rebuild_views(store, COURSE, current, policies)
    return read_published_views(store)


def shred_course_sections(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten current courses' sections into typed rows with enrollment caps and member counts."""
    current = get_latest_versions(open_inputs(spark, source).history(COURSE), COURSE)
    return relations.extract_course_sections(current)


def course_version_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the values added or removed by each course version, per path."""
    return diff_versions(open_inputs(spark, source).history(COURSE), COURSE)


def course_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the course versions that changed each service's view."""
    inputs = open_inputs(spark, source)
    policies = get_current_policies(inputs.read("service_policies"), COURSE)
    return views.build_change_feed(inputs.history(COURSE), COURSE, policies)


def course_run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the course job and summarize what each run fetches, stores, skips and rejects."""
    inputs = open_inputs(spark, source)
    run_dates = inputs.run_dates("course_responses")
    windows = terms.filter_publishable_windows(
        terms.validate_term_calendars(inputs.read("term_responses"))
    )
    undergraduate_windows = windows.filter(F.col("acad_career") == terms.UNDERGRADUATE)
    active_terms = courses.get_active_terms(undergraduate_windows, run_dates)
    responses = courses.filter_to_active_terms(
        inputs.read("course_responses"), active_terms
    )
    incoming = stage(courses.parse_course_pages(responses))
    stored_fingerprints = get_latest_fingerprints(inputs.history(COURSE), COURSE)
    changes = courses.detect_changed_courses(incoming, stored_fingerprints)
    return courses.summarize_runs(run_dates, active_terms, incoming, changes)


def export_courses_to_database(
    spark: SparkSession,
    source: Source,
    connect: Callable | None = None,
    table: str = "course_versions",
    placeholder: str = "?",
    report: Callable[[export.ExportResult], None] | None = None,
) -> DataFrame:
    """Export the course history to a database table and return the table's resulting contents.

    ``connect`` opens a DB-API connection and defaults to a SQLite file in the scratch folder.
    ``report`` is called with the counts of rows sent and of batches and rows that failed after
    retries.
    """
    history = open_inputs(spark, source).history(COURSE)
    connect = connect or sqlite_connection_factory(
        f"{create_scratch_folder(spark)}/courses.sqlite"
    )
    target = DatabaseTable(connect, table, history.schema, ["version_id"], placeholder)
    target.create()
    result = export.summarize(target, target.write(history))
    if report:
        report(result)
    return target.read(spark)
