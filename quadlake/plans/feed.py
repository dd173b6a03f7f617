"""Queries over the incoming person feed."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quadlake.entities import PERSON
from quadlake.jobs.ingest import record_changes
from quadlake.jobs.person import PersonJob
from quadlake.operators import feed
from quadlake.operators.changes import IS_CHANGE, get_latest_fingerprints
from quadlake.sources.tables import Inputs, Source, open_inputs
from quadlake.storage.store import Store


def _get_stored_fingerprints(inputs: Inputs) -> DataFrame:
    return get_latest_fingerprints(inputs.history(PERSON), PERSON)


def read_ndjson_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feed's unredacted person documents. A malformed line fails its whole batch."""
    lines = open_inputs(spark, source).read("person_lines")
    return feed.read_records(lines, redacted=()).select(
        "line_id", *feed.BATCH_KEY, "received_at", "person_id", "person_data"
    )


def redact_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Redact sensitive fields from the feed's person documents and count the fields removed."""
    records = feed.read_records(open_inputs(spark, source).read("person_lines"))
    return records.select(
        "line_id", "run_date", "received_at", "person_id", "person_data", "removed"
    )


def quarantine_feed_lines(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Quarantine and return lines that are malformed, missing a key or in a failed batch."""
    index = feed.index_without_fingerprints(
        open_inputs(spark, source).read("person_lines")
    )
    load = Store(spark, lake).begin()
    quarantined = load.replace(
        "quarantine", feed.get_rejected_lines(feed.mark_failed_batches(index))
    )
    load.publish()
    return quarantined


def detect_changes(
    spark: SparkSession,
    source: Source,
    lake: str | None = None,
    run_dates: Iterable[date] | None = None,
) -> DataFrame:
    """Store and return the redacted documents that differ from each person's latest version."""
    inputs = open_inputs(spark, source)
    replay_dates = inputs.run_dates("person_lines", run_dates)
    lines = inputs.read("person_lines")
    return record_changes(
        Store(spark, lake), lines, _get_stored_fingerprints(inputs), replay_dates
    ).select(
        "line_id", "run_date", "received_at", "person_id", "change_kind", "person_data"
    )


def load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count stored, unchanged and rejected records per response batch, with the affected persons."""
    inputs = open_inputs(spark, source)
    index = feed.index_lines(inputs.read("person_lines"))
    compared = feed.compare_records(
        feed.mark_failed_batches(index), index, _get_stored_fingerprints(inputs)
    )
    return feed.audit_batches(index, compared)


def person_run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the person job and return each run's population, errors, record counts and status."""
    inputs = open_inputs(spark, source)
    ingestion = PersonJob(inputs).take_in(inputs.run_dates("id_responses"))
    return ingestion.summarize(
        ingestion.compare_with(_get_stored_fingerprints(inputs)).filter(IS_CHANGE)
    )
