"""Queries over the history of person versions."""

from pyspark.sql import DataFrame, SparkSession

from quadlake.entities import PERSON
from quadlake.operators import history
from quadlake.operators.changes import get_latest_versions
from quadlake.sources.tables import Source, open_inputs
from quadlake.storage.store import Store


def _history(spark: SparkSession, source: Source) -> DataFrame:
    return open_inputs(spark, source).history(PERSON)


def _write_history_copy(
    table_name: str, versions: DataFrame, lake: str | None
) -> DataFrame:
    """Write ``versions`` to a separate table, since only `Layers` may rewrite a lake's history."""
    load = Store(versions.sparkSession, lake).begin()
    written = load.replace(table_name, versions)
    load.publish()
    return written


def latest_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the current person table from the latest version of each person."""
    return get_latest_versions(_history(spark, source), PERSON)


def history_validity_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return every version with its validity interval (SCD Type 2)."""
    return history.build_validity_intervals(_history(spark, source), PERSON)


def snapshots_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return a snapshot of the person table as of the start of each calendar quarter."""
    return history.build_quarterly_snapshots(_history(spark, source), PERSON)


def compact_history(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Write and return a copy of the history with unchanged versions removed."""
    return _write_history_copy(
        "compacted_history", history.compact(_history(spark, source), PERSON), lake
    )


def redact_history(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Write a redacted copy of the history and return the versions that had sensitive fields."""
    redacted = _write_history_copy(
        "scrubbed_history", history.scrub(_history(spark, source), PERSON), lake
    )
    return history.find_scrubbed_versions(redacted, PERSON)


def version_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the values added or removed by each version, per path."""
    return history.diff_versions(_history(spark, source), PERSON)


def change_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the paths whose changes cause new versions, per month."""
    return history.rank_change_hotspots(_history(spark, source), PERSON)


def reverted_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the versions that revert to an earlier document, a sign of a flapping source."""
    return history.find_reversions(_history(spark, source), PERSON)
